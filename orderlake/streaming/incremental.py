"""Ingest export files as they arrive: clean rows appended once, rejected
lines quarantined with their reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.ingest import CLEAN_COLUMNS, KEPT, classify_lines
from orderlake.streaming.common import batch_path, read_landing, spread_lines


def start_incremental_clean(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream.

    Each micro-batch classifies its lines once (cached for the two writes),
    then writes the kept rows to ``table_dir/batch_id=N`` and the rejected
    ones to ``quarantine_dir/batch_id=N``. The file source records which
    files belong to batch N before the batch runs, and both writes replace
    batch N's folder, so a stop at any point followed by a restart from
    ``checkpoint_dir`` neither loses nor duplicates a file.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(spread_lines(batch)).persist()
        classified.where(F.col("outcome") == KEPT).select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(
            batch_path(table_dir, batch_id)
        )
        classified.where(F.col("outcome") != KEPT).select("export_file", "line_no", "line", "outcome").write.mode(
            "overwrite"
        ).parquet(batch_path(quarantine_dir, batch_id))
        classified.unpersist()

    writer = (
        read_landing(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested clean order table (all batches)."""
    return spark.read.parquet(table_dir).select(*CLEAN_COLUMNS)
