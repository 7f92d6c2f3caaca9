"""The current-orders table maintained as an upsert while exports stream
in, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.ingest import clean_orders
from orderlake.operators.versions import CURRENT_COLUMNS, MERGED_COLUMNS, merge_order_versions, merge_versions
from orderlake.streaming.common import batch_path, read_landing, spread_lines


def start_latest_state(
    spark: SparkSession,
    landing_dir: str,
    manifest: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``table_dir`` equal to the latest version of every order seen.

    Each micro-batch reduces its rows to one entry per ``id_pedido``: its last version
    there, with the place of that version (manifest time, file, line), and the number of
    versions. The entries go to a folder of their own below ``table_dir``, and readers
    merge those of each order (:func:`read_current_orders`), so a version that arrives
    late can never replace a newer one. Nothing is held in memory between batches, and
    no file that is part of the table is ever rewritten: a stop at any moment loses
    nothing, as a replayed batch replaces its own folder.
    :func:`compact_current_orders` joins the folders into one.
    """

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        changed = merge_order_versions(None, clean_orders(spread_lines(batch)), manifest)
        changed.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))

    writer = (
        read_landing(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _merged_entries(spark: SparkSession, table_dir: str) -> DataFrame:
    return merge_versions(spark.read.parquet(table_dir).select(*MERGED_COLUMNS))


def read_current_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The last version of each order in the table."""
    return _merged_entries(spark, table_dir).select(*CURRENT_COLUMNS)


def compact_current_orders(spark: SparkSession, table_dir: str, new_table_dir: str) -> None:
    """Write the current orders as one folder of a new table. With the stream
    stopped, restart it with the same checkpoint and ``new_table_dir``."""
    _merged_entries(spark, table_dir).write.parquet(batch_path(new_table_dir, -1))
