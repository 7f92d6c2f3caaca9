"""Published clean-order tables: by order month, and by export date with
window backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.parse import utc_date
from orderlake.operators.ingest import CLEAN_COLUMNS, clean_orders
from orderlake.sources.sinks import write_parquet_table


def with_order_month(clean: DataFrame) -> DataFrame:
    return clean.select(*CLEAN_COLUMNS, F.date_format("data_pedido", "yyyy-MM").alias("order_month"))


def write_clean_orders_partitioned(clean: DataFrame, table_path: str) -> DataFrame:
    """Write clean orders partitioned by ``order_month`` (NULL dates go to the
    default NULL partition) and return the table as read back.

    Rows are range-partitioned on (month, file, line) before the write, so
    a busy month is split over several tasks while each task writes into
    one or two month folders. Partitions are overwritten dynamically: a
    rerun replaces the months it writes instead of appending to them.
    """
    rows = with_order_month(clean).repartitionByRange("order_month", "export_file", "line_no")
    write_parquet_table(rows, table_path, partition_by=("order_month",))
    return clean.sparkSession.read.parquet(table_path).select(*CLEAN_COLUMNS, "order_month")


def export_dates(manifest: DataFrame) -> DataFrame:
    return manifest.select("export_file", "exported_at", utc_date(F.col("exported_at")).alias("export_date"))


def write_clean_order_table(lines: DataFrame, manifest: DataFrame, table_path: str) -> None:
    """The clean order table partitioned by the export date of each file
    (NULL for files missing from the manifest)."""
    rows = clean_orders(lines).join(export_dates(manifest).drop("exported_at"), "export_file", "left")
    rows.write.mode("overwrite").partitionBy("export_date").parquet(table_path)


def touched_dates(table: DataFrame, window: DataFrame) -> DataFrame:
    """One row per day on which the table holds, or is to hold, rows of the ``window``'s
    files: the date (``touched``; null is a date of its own), and whether the table has rows
    of other files on it too (``shared``)."""
    listed = window.select("export_file", F.lit(True).alias("listed"))
    stored = table.select("export_file", "export_date").distinct().join(listed, "export_file", "left")
    days = stored.select("export_date", F.coalesce("listed", F.lit(False)).alias("listed")).unionByName(
        window.select("export_date", F.lit(True).alias("listed"))
    )
    found = days.groupBy(F.col("export_date").alias("touched")).agg(
        F.bool_or("listed").alias("listed"), (~F.bool_and("listed")).alias("shared")
    )
    return found.where("listed").select("touched", "shared")


def among_days(days: list[dt.date | None]) -> Column:
    """Whether export_date is among ``days``. For such a list Spark opens only the partitions
    of these days, which it doesn't do for a join that has null as a date."""
    dated = F.col("export_date").isin([day for day in days if day is not None])
    return dated | F.col("export_date").isNull() if None in days else dated


def rows_on_dates(table: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows whose export_date is among ``dates`` (touched; null is a date of its own).
    There is one row per day, so they are sent to the table's rows: dealing those by
    their few dates would put whole days into one task."""
    return table.join(F.broadcast(dates), F.col("export_date").eqNullSafe(F.col("touched")), "left_semi")


def reprocess_export_window(
    spark: SparkSession,
    lines: DataFrame,
    manifest: DataFrame,
    table_path: str,
    start: dt.datetime,
    end: dt.datetime,
    staging_path: str,
) -> DataFrame:
    """Re-clean the files exported in ``[start, end)`` and replace exactly
    their rows in the table at ``table_path``; other files keep their rows.

    Only the export-date partitions that hold window files, now or since an
    earlier date in the manifest, are touched: the rows of other files in them are
    carried over, and the window files' rows are recomputed. Stored rows are read in
    full only on days that the window's files share with others. The result is staged
    at ``staging_path`` (a folder this run creates) and then takes the place of those
    partitions, without a rewrite of the others. A log in the table says which staged
    rows are in place. If a run stops while partitions are being replaced, the next one,
    with any window, first puts its staged rows in place, so no row is lost. Keep the
    staging folder until a run has ended. Reruns give the same table.
    """
    _finish_backfills(spark, table_path)
    window = export_dates(manifest).where((F.col("exported_at") >= F.lit(start)) & (F.col("exported_at") < F.lit(end)))
    files = window.select("export_file")
    existing = spark.read.parquet(table_path)
    touched = touched_dates(existing, window).collect()
    dates = spark.createDataFrame(touched, "touched date, shared boolean").coalesce(1)
    fresh = clean_orders(lines.join(files, "export_file", "left_semi")).join(
        window.select("export_file", "export_date"), "export_file"
    )
    on_shared = existing.where(among_days([day.touched for day in touched if day.shared]))
    carried = rows_on_dates(on_shared, dates.where("shared")).join(files, "export_file", "left_anti")
    merged = carried.select(*CLEAN_COLUMNS, "export_date").unionByName(fresh.select(*CLEAN_COLUMNS, "export_date"))
    merged.write.mode("overwrite").parquet(f"{staging_path}/rows")
    dates.write.mode("overwrite").parquet(f"{staging_path}/dates")
    _log_backfill(spark, table_path, staging_path, False)
    _finish_backfills(spark, table_path)
    replaced = spark.read.parquet(table_path).where(among_days([day.touched for day in touched]))
    return replaced.join(files, "export_file", "left_semi").select(*CLEAN_COLUMNS)


BACKFILLS = "staging string, done boolean"


def _log_backfill(spark: SparkSession, table_path: str, staging_path: str, done: bool) -> None:
    # Spark's readers pass over folders whose names begin with an underscore
    row = spark.createDataFrame([(staging_path, done)], BACKFILLS).coalesce(1)
    row.write.mode("append").parquet(f"{table_path.rstrip('/')}/_backfills")


def _finish_backfills(spark: SparkSession, table_path: str) -> None:
    """Put staged rows in place that aren't yet."""
    try:
        log = spark.read.schema(BACKFILLS).parquet(f"{table_path.rstrip('/')}/_backfills")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return
        raise
    # a staging folder may serve several runs, each with two entries
    open_ones = log.groupBy("staging").agg(F.sum(F.when(F.col("done"), -1).otherwise(1)).alias("open")).where("open > 0")
    for row in open_ones.collect():
        _replace_partitions(spark, table_path, row.staging)
        for _ in range(row.open):
            _log_backfill(spark, table_path, row.staging, True)


def _replace_partitions(spark: SparkSession, table_path: str, staging_path: str) -> None:
    """Dates whose rows all belonged to files that now have no clean rows there are
    emptied explicitly, because dynamic overwrite writes nothing for them. There is at
    most one per day of the window and of its files' earlier dates."""
    staged, dates = spark.read.parquet(f"{staging_path}/rows"), spark.read.parquet(f"{staging_path}/dates")
    filled = staged.select("export_date").distinct()
    emptied = dates.join(filled, F.col("export_date").eqNullSafe(F.col("touched")), "left_anti").collect()
    write_parquet_table(staged, table_path, partition_by=("export_date",))
    empty = staged.limit(0).drop("export_date")
    for row in emptied:
        name = row.touched.isoformat() if row.touched else "__HIVE_DEFAULT_PARTITION__"
        empty.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/export_date={name}")
    spark.catalog.refreshByPath(table_path)
