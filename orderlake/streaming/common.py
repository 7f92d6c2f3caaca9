"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "export_file string, line_no bigint, line string"


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the export-line files that land in ``landing_dir`` (oldest
    first by modification time), however late they arrive.

    By default Spark passes over files a week older than the newest one, and
    forgets their names. Here no file is too old, so the names of all files read
    stay in the driver's memory, some 200 bytes each."""
    reader = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def spread_lines(batch: DataFrame) -> DataFrame:
    """Deal the lines of a micro-batch evenly over the cluster's task slots.

    A landed file is mostly one row group, which a single task reads, so a batch of
    a few files would otherwise be parsed by as many tasks, however large they are."""
    slots = batch.sparkSession.sparkContext.defaultParallelism
    return batch.repartition(max(slots, batch.rdd.getNumPartitions()), "export_file", "line_no")


def batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch_id={batch_id}"


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
