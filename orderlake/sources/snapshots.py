"""Stored tables that are replaced as a whole, so that a stop never damages them.

Each publication writes its parts to a new folder and then adds one row to a log;
readers follow the log's last row. A publication that stopped before that row is never
seen, and the table before it is untouched. One job at a time may publish to a path.
Old folders stay until you delete them, for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "number long, folder string"


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG).parquet(f"{path}/log")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def snapshot_folder(spark: SparkSession, path: str, number: int | None = None) -> tuple[int, str] | None:
    """Number and folder of the last snapshot below ``path`` (or the one with that
    number); None if there is none."""
    log = _log(spark, path)
    if log is None:
        return None
    row = (log if number is None else log.where(F.col("number") == number)).orderBy(F.desc("number")).first()
    return (row.number, f"{path}/{row.folder}") if row else None


def new_folder() -> str:
    """A name for the folder of a snapshot that is yet to be written."""
    return uuid.uuid4().hex


def make_current(spark: SparkSession, path: str, folder: str) -> int:
    """Show readers the snapshot whose parts were written to ``folder`` below ``path``."""
    last = snapshot_folder(spark, path)
    number = last[0] + 1 if last else 1
    spark.createDataFrame([(number, folder)], LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")
    return number


def publish_snapshot(spark: SparkSession, path: str, **parts: DataFrame) -> int:
    """Write ``parts`` as the next snapshot below ``path`` and make it the current one."""
    folder = new_folder()
    for name, rows in parts.items():
        rows.write.parquet(f"{path}/{folder}/{name}")
    return make_current(spark, path, folder)


def read_snapshot(spark: SparkSession, path: str, part: str, number: int | None = None) -> DataFrame | None:
    """A part of the current snapshot (or of the one with that number)."""
    found = snapshot_folder(spark, path, number)
    return spark.read.parquet(f"{found[1]}/{part}") if found else None
