"""The nightly load: four sales tables that readers get together or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.ingest import clean_orders, line_outcomes, quarantined_lines
from orderlake.operators.reports import freight_report_by_status
from orderlake.operators.versions import merge_order_versions
from orderlake.sources.snapshots import make_current, new_folder, read_snapshot

SKIPPED = ("blank", "header")
COUNTS = ("lines", "clean", "rejected", "skipped", "current_orders")


class UnaccountedLines(RuntimeError):
    """Published tables would lack lines of the export files, or hold some twice."""


def publish_sales_tables(spark: SparkSession, path: str, lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Publish ``clean_orders``, ``rejected_lines``, ``latest_order_state`` and
    ``freight_report_by_status`` as one snapshot below ``path`` (read them with
    :func:`orderlake.sources.snapshots.read_snapshot`), and return its account: for every
    export file its lines, how many are clean, rejected and skipped, and the orders whose
    last version it holds.

    The last two tables are built from the clean orders just written. Clean and rejected
    lines are counted in the written tables and compared with the input. If a line is
    missing or doubled, UnaccountedLines is raised and readers keep the run before, as they
    do when a run stops. ``latest_order_state`` also has the file and line of each order's
    last version."""
    folder = new_folder()

    def saved(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{path}/{folder}/{name}")
        return spark.read.parquet(f"{path}/{folder}/{name}")

    clean = saved("clean_orders", clean_orders(lines))
    rejected = saved("rejected_lines", quarantined_lines(lines).where(~F.col("outcome").isin(*SKIPPED)))
    orders = saved("latest_order_state", merge_order_versions(None, clean, manifest))
    saved("freight_report_by_status", freight_report_by_status(clean))

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("export_file").agg(F.count(F.lit(1)).alias(name))

    parts = line_outcomes(lines).groupBy("export_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("outcome").isin(*SKIPPED)).alias("skipped")
    )
    for rows, name in ((clean, "clean"), (rejected, "rejected"), (orders, "current_orders")):
        parts = parts.unionByName(counted(rows, name), allowMissingColumns=True)
    account = saved("account", parts.groupBy("export_file").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]))
    wrong = account.where("lines <> clean + rejected + skipped").first()
    if wrong:
        raise UnaccountedLines(f"{wrong.export_file}: {wrong.lines} lines, but {wrong.clean} clean, {wrong.rejected} rejected, {wrong.skipped} skipped")
    make_current(spark, path, folder)
    return read_snapshot(spark, path, "account")
