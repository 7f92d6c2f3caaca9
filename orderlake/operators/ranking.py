"""Exact global ranks without funnelling all rows into one task.

A window ordered over a whole table runs in a single partition. Here the
(value, weight) table is range-partitioned on the value instead, so every
task holds one contiguous, balanced slice; each slice's total weight gives
the offset of the slices after it, and ranks inside a slice come from a
window partitioned by slice. The range-partitioned table is checkpointed
to the shared folder so its slice numbers stay fixed across the passes.
Unless their number is given, slices follow the size of the data: Spark joins
small ones up to ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, and
``spark.sql.shuffle.partitions`` is the most there can be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import ensure_checkpoint_dir


def weight_before(hist: DataFrame, value: str, weight: str, descending: bool = False, slices: int | None = None) -> DataFrame:
    """``value, before``: for each distinct ``value`` of ``hist``, the total
    ``weight`` of the values strictly before it (ascending order, or
    descending with ``descending=True``). ``hist`` has one row per value."""
    spark = hist.sparkSession
    ensure_checkpoint_dir(spark)
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranged = (
        hist.select(value, weight)
        .repartitionByRange(*([slices] if slices else []), order)
        .withColumn("slice", F.spark_partition_id())
        .checkpoint()
    )
    totals = ranged.groupBy("slice").agg(F.sum(weight).alias("slice_weight"))
    offsets = totals.select(
        "slice",
        F.coalesce(
            F.sum("slice_weight").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
    )
    local = Window.partitionBy("slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.select(value, "slice", F.coalesce(F.sum(weight).over(local), F.lit(0)).alias("local_before"))
    return within.join(offsets, "slice").select(value, (F.col("offset") + F.col("local_before")).alias("before"))


def sequence_within_key(
    rows: DataFrame,
    key: str,
    order_cols: list[str],
    carry: str,
    slices: int | None = None,
    running: str | None = None,
) -> DataFrame:
    """``rows`` plus ``seq`` (1-based position of the row among the rows of
    its ``key``, ordered by ``order_cols`` ascending with NULLs first) and
    ``previous`` (``carry`` of the row before it, NULL for the first); with
    ``running``, also ``running_total``: the sum of that column over the
    key's rows up to and including this one.

    Rows are range-partitioned on ``(key, order...)``, so a key holding a
    large share of all rows is spread over several balanced slices instead
    of one task. Inside a slice each key's rows are numbered by a window
    over that slice only; per (slice, key) counts and last values, a table
    with at most one row per slice for any key, give the offset and the
    previous value at the start of every slice. The range-partitioned rows
    are checkpointed so their slice numbers stay fixed for both passes.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = rows.repartitionByRange(*([slices] if slices else []), F.col(key), *order).withColumn("slice", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("slice", key).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    run_col = F.col(running) if running else F.lit(0.0)
    numbered = ranged.select(
        "*",
        F.row_number().over(local).alias("local_seq"),
        F.lag(carry).over(local).alias("local_prev"),
        F.sum(run_col).over(upto).alias("local_run"),
    )
    last_in_slice = F.max_by(F.col(carry), F.struct(*[F.col(c) for c in order_cols]))
    stats = ranged.groupBy(key, "slice").agg(
        F.count(F.lit(1)).alias("n"), last_in_slice.alias("last"), F.sum(run_col).alias("slice_sum")
    )
    across = Window.partitionBy(key).orderBy("slice")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    before = stats.select(
        key,
        "slice",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
        F.lag("last").over(across).alias("prev_slice_last"),
        F.sum("slice_sum").over(earlier).alias("run_offset"),
    )
    out = numbered.join(before, [key, "slice"])
    previous = F.when(F.col("local_seq") == 1, F.col("prev_slice_last")).otherwise(F.col("local_prev"))
    extra = []
    if running:
        total = F.when(F.col("run_offset").isNull(), F.col("local_run")).otherwise(F.col("run_offset") + F.col("local_run"))
        extra.append(total.alias("running_total"))
    return out.select(
        *[c for c in rows.columns],
        (F.col("offset") + F.col("local_seq")).cast("int").alias("seq"),
        previous.alias("previous"),
        *extra,
    )
