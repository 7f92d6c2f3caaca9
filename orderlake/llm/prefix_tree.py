"""A tree of all conversations by their common beginnings.

Conversations that start with the same turns share the nodes of those turns, which
tells how much a model server or a packed data set saves by holding them once.

The conversations, in order of their ids, are cut into shards. Each shard is indexed
vertically: for every turn at every position a bitmap of the conversations that have
it there. A node's conversations are a bitmap too, and its children follow from
intersecting that with the bitmaps of the next position, depth first. Nodes of
different shards are then one if their turns are the same.

Sums over whole subtrees need no walk over the joined tree. Of all conversations of a
node the one with the smallest id stands for it; from where a conversation first
stands for a node, it does so to its end. So each conversation carries the values of
its own last nodes, and a second pass over the shards adds them up along its way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import groups_of, save_step

ROOT = bytes(16)
#: A shard has at most so many conversations, and ends once it has so many turns.
SHARD, SHARD_TURNS = 4096, 100_000


def local_nodes(ways: list[list[bytes]]) -> Iterator[tuple[int, int, int, int]]:
    """Nodes of the tree of a shard's conversations, each given as the keys of its
    turns: (parent, depth, members, ends), where parent counts the nodes as they come,
    and members and ends, the conversations that stop there, are bitmaps."""
    postings: dict[tuple[int, bytes], int] = {}
    stops: dict[int, int] = {}
    for i, way in enumerate(ways):
        for at in enumerate(way):
            postings[at] = postings.get(at, 0) | 1 << i
        stops[len(way)] = stops.get(len(way), 0) | 1 << i
    found = 0
    waiting = [(-1, 0, (1 << len(ways)) - 1)]
    while waiting:
        parent, depth, members = waiting.pop()
        ends = members & stops.get(depth, 0)
        yield parent, depth, members, ends
        left = members ^ ends
        while left:
            child = left & postings[depth, ways[first(left)][depth]]
            waiting.append((found, depth + 1, child))
            left ^= child
        found += 1


def first(bitmap: int) -> int:
    return (bitmap & -bitmap).bit_length() - 1


def places(bitmap: int) -> Iterator[int]:
    while bitmap:
        yield first(bitmap)
        bitmap &= bitmap - 1


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    held: list[dict] = []
    turns = 0
    for b in batches:
        for row in b.to_pylist():
            held.append(row)
            turns += len(row["turns"])
            if len(held) == SHARD or turns >= SHARD_TURNS:
                yield held
                held, turns = [], 0
    if held:
        yield held


def _nodes_of_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "parent", "depth", "chars", "conv_id", "n_convs", "ends"]
    types = [pa.binary(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    for shard in shards(batches):
        ids = [r["conv_id"] for r in shard]
        keys: list[bytes] = []
        rows = []
        for parent, depth, members, ends in local_nodes([[t["key"] for t in r["turns"]] for r in shard]):
            one = first(members)
            turn = shard[one]["turns"][depth - 1] if depth else None
            keys.append(blake2b(keys[parent] + turn["key"], digest_size=16).digest() if depth else ROOT)
            above = keys[parent] if depth else None
            stopped = ",".join(str(ids[i]) for i in places(ends)) if ends else None
            rows.append((keys[-1], above, depth, turn["chars"] if depth else 0, ids[one], members.bit_count(), stopped))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _sums_of_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in shards(batches):
        keys: list[bytes] = []
        parents, saved, leaves = [], [], []
        for parent, depth, members, _ in local_nodes([[t["key"] for t in r["turns"]] for r in shard]):
            one = shard[first(members)]
            keys.append(blake2b(keys[parent] + one["turns"][depth - 1]["key"], digest_size=16).digest() if depth else ROOT)
            parents.append(parent)
            # the values of the last nodes of the conversation's way: those that it stands for
            own = one["own"] or []
            at = depth - (len(one["turns"]) + 1 - len(own))
            saved.append(own[at]["saved"] if at >= 0 else 0)
            leaves.append(int(own[at]["leaf"]) if at >= 0 else 0)
        for i in range(len(keys) - 1, 0, -1):  # children come after their parent
            saved[parents[i]] += saved[i]
            leaves[parents[i]] += leaves[i]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(saved, pa.int64()), pa.array(leaves, pa.int64())], ["of", "saved", "leaves"]
        )


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for the lists of each key, which come in order of their ids."""
    last = digest = None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], ["ended", "ends_sha256"])

    for b in batches:
        for key, ends in zip(b.column("key").to_pylist(), b.column("ends").to_pylist()):
            if key == last:
                digest.update(b"," + ends.encode())
                continue
            if digest:
                yield row()
            last, digest = key, sha256(ends.encode())
    if digest:
        yield row()


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn,
    role, text), the empty one (the root) included:

    ==============  =================================================================
    conv_id, depth  smallest conversation that begins so, and the number of turns
    parent_conv_id  conv_id of the beginning without the last turn (root: null)
    n_convs         conversations that begin so
    n_children      different next turns
    n_leaves        beginnings that nothing follows, at or below this one
    saved_tokens    characters held once instead of several times, at or below it
    ends_sha256     SHA-256 of the ids of the conversations that end here, ascending
                    and joined by commas
    ==============  =================================================================

    Turns ascend by turn, nulls first; those with equal numbers by a hash of role and
    text. A null role or text is an empty one. ``conversations`` (conv_id) names conversations that may have no turns:
    they belong to the root. Rows without a conv_id belong to no conversation and are
    left out. Without any conversation there is no root. The keys of one conversation's
    turns, 24 bytes a turn, are held together in a task; texts never are."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.struct("turn", key.alias("key"), F.length(text).cast("long").alias("chars")).alias("t"),
    )
    if conversations is not None:
        alone = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(None).alias("t"))
        rows = rows.union(alone)
    ways = save_step(
        rows.groupBy("conv_id").agg(
            F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["key"].alias("key"), t["chars"].alias("chars"))).alias("turns")
        ),
        "conversation-ways",
    )
    local = save_step(
        ways.repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInArrow(
            _nodes_of_shards, "key binary, parent binary, depth int, chars long, conv_id long, n_convs long, ends string"
        ),
        "shard-nodes",
    )
    nodes = local.groupBy("key").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("chars").alias("chars"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
    )
    children = nodes.groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("n_children"))
    nodes = save_step(
        nodes.join(children, F.col("key") == F.col("of"), "left").drop("of").withColumn("n_children", F.coalesce("n_children", F.lit(0))),
        "tree-nodes",
    )
    own = nodes.groupBy(F.col("conv_id").alias("owner")).agg(
        F.sort_array(
            F.collect_list(
                F.struct("depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), (F.col("n_children") == 0).alias("leaf"))
            )
        ).alias("own")
    )
    sums = (
        ways.join(own, F.col("conv_id") == F.col("owner"), "left").select("conv_id", "turns", "own")
        .repartitionByRange("conv_id").sortWithinPartitions("conv_id")
        .mapInArrow(_sums_of_shards, "of binary, saved long, leaves long")
        .groupBy("of").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))
    )
    ends = (
        local.where("ends is not null").select("key", "conv_id", "ends")
        .repartition("key").sortWithinPartitions("key", "conv_id").select("key", "ends")
        .mapInArrow(_hash_lists, "ended binary, ends_sha256 string")
    )
    above = nodes.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, F.col("key") == F.col("of"))
        .join(ends, F.col("key") == F.col("ended"), "left")
        .join(above, F.col("parent") == F.col("above"), "left")
        .select(
            "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
