"""Reading tables, saving intermediate steps and walking Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from orderlake.session import shared_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, step: str) -> str:
    """A folder name below the cluster's shared folder that no run used yet."""
    return f"{shared_dir(spark)}/orderlake/steps/{step}-{uuid.uuid4().hex}"


def save_step(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps start
    from the files, so a lost executor never replays what came before."""
    path = new_folder(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_text_size(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``max_bytes`` of ``column`` (one row
    at least), so that memory follows the slice and not the batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, n in enumerate(sizes.tolist()):
            if held and held + n > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        yield batch.slice(start)


def groups_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key`` from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for b in batches:
        if not b.num_rows:
            continue
        keys = b.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for i, j in zip(cuts, cuts[1:]):
            if held and keys[i] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(b.slice(i, j - i))
            last = keys[i]
    if held:
        yield pa.Table.from_batches(held)
