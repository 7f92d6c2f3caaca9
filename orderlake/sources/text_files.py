"""Scan raw CSV export files (text) into the ``export_file, line_no, line`` shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``export_file, line``: one row per physical line of every text file under
    ``path``. A large file is read by many tasks, each taking a part of it.

    Only ``\\n`` ends a line; a ``\\r`` before it is kept, as the cleaning rules
    strip it. A final empty line after the last terminator is not a line. A UTF-8
    byte-order mark at the start of a file is not part of its first line."""
    return spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_path").alias("export_file"), F.col("value").alias("line"))


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of :func:`text_lines` with their exact numbers in the file
    (``line_no``, from 1).

    Each part of a file is read in order by one task, so a line's place in its
    part follows from row ids that only grow within a task. What the parts before
    it hold is summed from one row per part. This reads the text twice; use
    :func:`text_lines` where numbers aren't needed."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("export_file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    parts = lines.groupBy("export_file", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("export_file").orderBy("part")) - F.col("n")
    offsets = parts.select("export_file", "part", (before - F.col("first") + 1).alias("offset"))
    return lines.join(offsets, ["export_file", "part"]).select(
        "export_file", (F.col("row") + F.col("offset")).alias("line_no"), "line"
    )
