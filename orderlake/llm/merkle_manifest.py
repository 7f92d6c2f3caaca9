"""A Merkle manifest of a dataset: one hash that vouches for every row.

Each row has a hash, its leaf. Within each group of rows (a source, say), runs of
consecutive hashes are hashed together, level by level, up to the group's subroot;
the subroots of all groups are hashed together likewise, up to the root. With the
few hashes beside its way to the root, a single row can be checked against the
root without reading any other row.

At each level the first node of every run joins the nodes at the places computed
for its siblings and makes the parent of what it finds. Only hashes are shuffled,
and no run, level or group is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlake.llm.common import save_step

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_PROOF = "array<struct<before: string, after: string>>"


def row_hash(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of values, each written as its UTF-8 byte count, a
    colon and its text, or as ``-`` if null."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the hashes beside its way up."""
    return F.aggregate(proof, leaf, lambda h, level: F.sha2(F.concat(level["before"], h, level["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """One SHA-256 over all hashes of a proof, lowest level first."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def beside(hashes: Column, slot: Column) -> Column:
    """The hashes of a run before and after place ``slot``, each joined to one text."""
    return F.struct(
        F.array_join(F.slice(hashes, F.lit(1), slot), "").alias("before"),
        F.array_join(F.slice(hashes, slot + 2, F.size(hashes)), "").alias("after"),
    )


def number_nodes(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with nth, the place (from 0) of a row within its ``tree``, and n, the
    tree's number of rows.

    Rows are cut into ranges of (tree, ``order``), counted by range, so that a tree
    with most of the rows spreads over many tasks."""
    ranged = save_step(
        rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), "manifest-ranges"
    )
    counts = ranged.groupBy("tree", "range").agg(F.count("*").alias("held"))
    of_tree = W.partitionBy("tree")
    starts = counts.select(
        "tree", "range",
        (F.sum("held").over(of_tree.orderBy("range")) - F.col("held")).alias("start"),
        F.sum("held").over(of_tree).alias("n"),
    )
    place = F.row_number().over(W.partitionBy("tree", "range").orderBy(*order))
    return (
        ranged.withColumn("place", place).join(starts, ["tree", "range"])
        .select(*rows.columns, (F.col("start") + F.col("place") - 1).alias("nth"), "n")
    )


def grow(nodes: DataFrame, fan_out: int) -> tuple[DataFrame, DataFrame]:
    """Grow trees from ``nodes`` (tree, nth, n, hash).

    Returns the runs of the lowest level (tree, run, hashes, above), where above is
    the proof of the run's own hash, and the tops (tree, top)."""
    nodes = nodes.select("tree", "nth", "n", "hash")
    empty = nodes.sparkSession.createDataFrame([], f"tree string, run long, hashes array<string>, above {NO_PROOF}")
    levels, tops = [], nodes.where("n = 1")
    most = nodes.agg(F.max("n")).first()[0]
    while most and most > 1:
        siblings = F.sequence("nth", F.least(F.col("nth") + fan_out, F.col("n")) - 1)
        firsts = nodes.where((F.col("nth") % fan_out == 0) & (F.col("n") > 1)).select(
            F.col("tree").alias("of"), F.floor(F.col("nth") / fan_out).alias("run"), F.explode(siblings).alias("sibling")
        )
        runs = (
            firsts.join(nodes, (F.col("of") == F.col("tree")) & (F.col("sibling") == F.col("nth")))
            .groupBy("tree", "run", "n").agg(F.sort_array(F.collect_list(F.struct("nth", "hash")))["hash"].alias("hashes"))
        )
        levels.append(save_step(runs, "manifest-level"))
        most = -(-most // fan_out)
        nodes = levels[-1].select(
            "tree", F.col("run").alias("nth"), F.ceil(F.col("n") / fan_out).alias("n"),
            F.sha2(F.array_join("hashes", ""), 256).alias("hash"),
        )
        tops = tops.union(nodes.where("n = 1"))
    above = empty
    for level in reversed(levels):
        parent = above.select(F.col("tree").alias("of"), F.col("run").alias("parent"), F.col("hashes").alias("beside"), F.col("above").alias("higher"))
        slot = (F.col("run") % fan_out).cast("int")
        proof = F.concat(F.array(beside(F.col("beside"), slot)), "higher")
        above = level.join(
            parent, (F.col("tree") == F.col("of")) & (F.floor(F.col("run") / fan_out) == F.col("parent")), "left"
        ).select("tree", "run", "hashes", F.coalesce(proof, F.array().cast(NO_PROOF)).alias("above"))
    return above, tops.select("tree", F.col("hash").alias("top"))


def build_manifest(
    rows: DataFrame, fields: Sequence[str] = FIELDS, group: str = "source", key: str = "doc_id",
    keep: Sequence[str] = (), fan_out: int = 16,
) -> DataFrame:
    """One row per row of ``rows``: ``key``, leaf, subroot, root, proof and the columns
    that ``keep`` names.

    leaf hashes ``fields`` (see :func:`row_hash`). Rows of one ``group`` value ascend
    by ``key``, and every ``fan_out`` consecutive hashes, fewer at the end, have one
    parent, until one hash is left. Groups ascend by the UTF-8 bytes of their value.
    proof lists, from the leaf up to the root, the hashes before and after a row's own;
    :func:`fold` leads from a leaf and its proof to the root.

    Nulls come first, as keys and as groups; rows with equal keys are ordered by their
    leaves, so repeated rows change the root but never make it depend on the run. Other
    columns of ``rows`` play no part. An empty table has no rows here."""
    leaves = save_step(
        rows.select(
            # null before all texts
            F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
            F.col(key).alias("key"),
            row_hash(*map(F.col, fields)).alias("hash"),
            F.struct(F.lit(0).alias("_"), *keep).alias("kept"),
        ),
        "manifest-leaves",
    )
    nodes = save_step(number_nodes(leaves, ["key", "hash"]), "manifest-nodes")
    runs, subroots = grow(nodes, fan_out)
    groups = save_step(
        number_nodes(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("hash")), ["name"]),
        "manifest-groups",
    )
    top_runs, root = grow(groups, fan_out)

    def with_proof(nodes: DataFrame, runs: DataFrame) -> DataFrame:
        runs = runs.select(F.col("tree").alias("in_tree"), "run", "hashes", "above")
        slot = (F.col("nth") % fan_out).cast("int")
        proof = F.concat(F.array(beside(F.col("hashes"), slot)), "above")
        return nodes.join(
            runs, (F.col("tree") == F.col("in_tree")) & (F.floor(F.col("nth") / fan_out) == F.col("run")), "left"
        ).withColumn("proof", F.coalesce(proof, F.array().cast(NO_PROOF)))

    tops = with_proof(groups, top_runs).join(root.withColumnRenamed("tree", "all"), F.col("tree") == F.col("all")).select(
        "name", F.col("hash").alias("subroot"), F.col("top").alias("root"), F.col("proof").alias("rest")
    )
    return with_proof(nodes, runs).join(save_step(tops, "manifest-roots"), F.col("tree") == F.col("name")).select(
        F.col("key").alias(key), F.col("hash").alias("leaf"), "subroot", "root",
        F.concat("proof", "rest").alias("proof"), *[F.col("kept")[c].alias(c) for c in keep],
    )
