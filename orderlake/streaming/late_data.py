"""Daily delivered freight per category from streamed exports, with orders
that arrive too far behind event time set aside.

Files arrive in manifest order (export time, files missing from the
manifest last, ties by name). Before a file, the watermark is the latest
order date among the clean rows of all earlier files minus the allowed
delay; delivered rows dated before it are late. A micro-batch may hold many
files: each file's watermark combines the latest date of earlier batches
with the latest dates of the files before it in the same batch. Late rows
go to a side table; the others are summed per (date, category). All three
outputs (partial sums, late rows, the per-batch latest date) are written
under the batch id, so replays replace their own output and a restart
continues from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.parse import is_finite
from orderlake.operators.ingest import CLEAN_COLUMNS, clean_orders
from orderlake.operators.reports import DELIVERED
from orderlake.streaming.common import batch_path, read_if_present, read_landing


def _latest_before(spark: SparkSession, marks_dir: str, batch_id: int):
    """Latest order date of the batches before ``batch_id`` (None before the
    first dated batch); one small row per batch."""
    marks = read_if_present(spark, marks_dir)
    if marks is None:
        return None
    return marks.where(F.col("batch_id") < batch_id).select(F.max("max_date")).first()[0]


def start_daily_freight_late_data(
    spark: SparkSession,
    landing_dir: str,
    manifest: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    delay_days: int = 30,
    available_now: bool = True,
    max_files_per_trigger: int = 64,
) -> StreamingQuery:
    """Start the stream; outputs live below ``out_dir`` (``sums``, ``late``,
    ``marks``). ``manifest`` gives the export times that order the files."""
    sums_dir, late_dir, marks_dir = (f"{out_dir.rstrip('/')}/{n}" for n in ("sums", "late", "marks"))
    times = manifest.select("export_file", "exported_at")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = clean_orders(batch).persist()
        before = _latest_before(spark, marks_dir, batch_id)
        per_file = rows.groupBy("export_file").agg(F.max("data_pedido").alias("file_max")).join(times, "export_file", "left")
        in_order = Window.orderBy(F.col("exported_at").asc_nulls_last(), F.col("export_file")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        earlier = F.max("file_max").over(in_order)
        latest = F.greatest(earlier, F.lit(before).cast("date")) if before is not None else earlier
        marks = per_file.select("export_file", "file_max", F.date_sub(latest, delay_days).alias("watermark")).persist()
        # This write comes first because its plan reads the rows once. A plan that reads them
        # twice before they are cached can have two executors parse the same lines.
        marks.select(F.max("file_max").alias("max_date")).write.mode("overwrite").parquet(batch_path(marks_dir, batch_id))
        eligible = rows.where(
            (F.col("status_entrega") == DELIVERED) & F.col("data_pedido").isNotNull() & is_finite(F.col("valor_frete"))
        ).join(marks.drop("file_max"), "export_file")
        late_flag = F.coalesce(F.col("data_pedido") < F.col("watermark"), F.lit(False))
        eligible.where(late_flag).select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(batch_path(late_dir, batch_id))
        eligible.where(~late_flag).groupBy("data_pedido", "categoria").agg(
            F.count(F.lit(1)).alias("orders"), F.sum("valor_frete").alias("sum_frete")
        ).write.mode("overwrite").parquet(batch_path(sums_dir, batch_id))
        marks.unpersist()
        rows.unpersist()

    writer = (
        read_landing(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_freight(spark: SparkSession, out_dir: str) -> DataFrame:
    """The final report from the per-batch partial sums."""
    sums = spark.read.parquet(f"{out_dir.rstrip('/')}/sums")
    return sums.groupBy("data_pedido", "categoria").agg(
        F.sum("orders").alias("orders"), F.round(F.sum("sum_frete"), 2).alias("total_frete")
    )


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/late").select(*CLEAN_COLUMNS)
