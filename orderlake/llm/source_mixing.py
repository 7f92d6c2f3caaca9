"""Mix sources to target weights.

Every source gets a share of one word budget. Documents are put into a random
but repeatable order within their source by a hash key; the order is cut into
ranges, each range is summed on its own and the sums are added up, which gives
every document the number of words before it. A source is then cut at its exact
budget; a budget above the source's size repeats the whole source first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlake.llm.common import read_table, save_step

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """Target words of each source: ``sizes`` has one row (source, source_size)
    per source.

    Sources in code point order, null last, take the ``weights`` in turn. They
    share ``share`` times all words by weight; none gets more than
    ``max_repeats`` times its size, and what it would have had beyond that goes
    to the others by weight until none is above. In the order of size by
    weight, the sources at their limit come first, so running sums find the
    level at which the rest share what is left.
    """
    by_name, by_fill = W.orderBy(F.col("source").isNull(), "source"), W.orderBy("fill", "nth")
    before = by_fill.rowsBetween(W.unboundedPreceding, -1)
    after = by_fill.rowsBetween(W.currentRow, W.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("nth") % len(weights) + 1).cast("int"))
    everywhere = W.partitionBy()
    return (
        sizes.withColumn("nth", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("fill", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everywhere) * F.lit(float(share)))
        .withColumn("left", F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(after))
        # the first source that the level doesn't fill ends the sources at their limit
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "nth", "level"))).over(everywhere)["level"])
        .withColumn("target", F.when(F.col("level").isNull(), F.col("most")).otherwise(F.least("most", F.col("level") * F.col("weight"))))
        .select("source", "source_size", "weight", "target")
    )


def row_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "source", "text")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 17,
    range_rows: int = 2_000,
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): doc_id, source, size,
    source_size, target, taken and ``row_key``, a hash of the row's own values.

    ``taken`` counts the words that the mix takes from the document, repeats
    included: whole passes over the source, then the documents that come first
    in the random order, the last of them only as far as the budget goes.
    Equal rows are told apart by their place in the order, so copies of one row
    may be taken differently, but the same numbers come out on every run. A
    null text has no words and takes none; a null source is a source. An empty
    table gives an empty result.

    Ranges of the hash key hold about ``range_rows`` rows each, however large
    their source is; only the sums of the ranges are brought together.
    """
    rows = save_step(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row_key(seed).alias("row_key")), "mix-sizes"
    )
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, max_repeats)
    budgets = (
        targets.withColumnRenamed("source", "name")
        .join(sources.select(F.col("source").alias("of"), "n"), F.col("name").eqNullSafe(F.col("of")))
        .select(
            "name", "source_size", "target",
            F.round("target").cast("long").alias("words"),
            F.ceil(F.col("n") / range_rows).alias("ranges"),
        )
    )
    # a key's range: its place among 2^32 keys, in so many equal parts
    place = F.shiftrightunsigned("row_key", 32)
    placed = rows.join(budgets, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "range", F.floor(place * F.col("ranges") / F.lit(float(1 << 32))).cast("long")
    )
    sums = placed.groupBy("name", "range").agg(F.sum("size").alias("range_size"))
    starts = sums.select(
        F.col("name").alias("in_source"),
        F.col("range").alias("in_range"),
        (F.sum("range_size").over(W.partitionBy("name").orderBy("range")) - F.col("range_size")).alias("range_start"),
    )
    in_order = W.partitionBy("source", "range").orderBy("row_key", "doc_id", "size").rowsBetween(W.unboundedPreceding, W.currentRow)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.col("source_size"))).otherwise(0)
    rest = F.col("words") - passes * F.col("source_size")
    cut = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return (
        placed.withColumn("upto", F.sum("size").over(in_order))
        .join(starts, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("range") == F.col("in_range")))
        .withColumn("before", F.col("range_start") + F.col("upto") - F.col("size"))
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (passes * F.col("size") + cut).cast("long").alias("taken"),
            "row_key",
        )
    )


def mixed_documents(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The documents of the mix: rows of ``docs`` with all their columns, each as
    often as the mix takes it. Documents stay whole: one that the mix takes in part
    is in if it takes half of it at least. Rows without words are left out."""
    of_row = W.partitionBy("key").orderBy("key")
    times = mix_sources(docs, seed=seed, **options).where("taken > 0").select(
        F.col("row_key").alias("key"), F.round(F.col("taken") / F.col("size")).cast("int").alias("times")
    )
    # equal rows are paired off by number
    times = times.withColumn("nth", F.row_number().over(of_row)).where("times > 0").withColumnRenamed("key", "taken_key")
    rows = docs.select(row_key(seed).alias("key"), F.struct("*").alias("row")).withColumn("place", F.row_number().over(of_row))
    return (
        rows.join(times, (F.col("key") == F.col("taken_key")) & (F.col("place") == F.col("nth")))
        .select("row", F.explode(F.sequence(F.lit(1), F.col("times"))))
        .select("row.*")
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a 3:1:2 mix of all sources takes."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
