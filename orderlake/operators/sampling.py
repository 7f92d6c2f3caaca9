"""Reproducible stratified sampling of current orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ranking import sequence_within_key


def stratified_sample(
    orders: DataFrame,
    strata: str = "status_entrega",
    fraction: float = 0.01,
    seed: int = 42,
    fractions: dict[str, float] | None = None,
    key: str = "id_pedido",
) -> DataFrame:
    """Draw each stratum's fraction of its rows (``fraction`` unless ``fractions`` names
    the stratum), rounded to whole rows.

    Rows are drawn in the order of a hash of ``seed`` and ``key``, so every row of a
    stratum has the same chance, and the same rows are drawn on every run and cluster.
    The order is taken over ranges of hashes, so a stratum that holds most rows is
    spread over many tasks. Rows without a stratum aren't drawn."""
    hashed = orders.withColumn("draw_", F.xxhash64(F.lit(seed), F.col(key)))
    placed = sequence_within_key(hashed, strata, ["draw_", key], key)
    sizes = orders.groupBy(strata).agg(F.count(F.lit(1)).alias("size_"))
    share = F.lit(fraction)
    for value, f in (fractions or {}).items():
        share = F.when(F.col(strata) == value, F.lit(f)).otherwise(share)
    return placed.join(sizes, strata).where(F.col("seq") <= F.round(F.col("size_") * share)).select(*orders.columns)
