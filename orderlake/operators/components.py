"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a``, ``b``);
    the component is named by its smallest node.

    Two steps alternate until nothing changes: every node links its larger
    neighbours to its smallest one, then itself and its smaller neighbours to
    the smallest. Chains halve each time, so the number of steps grows with the
    logarithm of the longest chain. Links are checkpointed after each pair of
    steps; set ``spark.cleaner.referenceTracking.cleanCheckpoints`` to have
    Spark delete those no longer used.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head())

    # a is always the larger end; saved at once, so that what made the links runs once
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes_alone = links.where("a = b").select("a")
    links = links.where("a <> b")
    before, now = None, state(links)
    while before != now and now[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        # the smallest node itself has no smaller neighbour: its links point to it already
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), "m")
        small = large.join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = least.select(F.col("n").alias("a"), F.col("m").alias("b"))
        links = small.where("a <> b").union(own).distinct().checkpoint()
        before, now = now, state(links)
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    rest = nodes_alone.select(F.col("a").alias("node")).distinct().join(found.union(roots).select("node"), "node", "left_anti")
    return found.union(roots.distinct()).union(rest.select("node", F.col("node").alias("component")))
