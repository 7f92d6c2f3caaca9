"""Approximate nearest neighbours by shifted space-filling curves.

Vectors are projected onto a few random directions, shifted, and strung on a
Hilbert curve: vectors near each other on the curve are near in that projection.
Several curves with directions and shifts of their own make up for what one
projection hides. Each curve is sorted and cut into windows; a query meets the
vectors of its own window and the two beside it, and what the curves bring
together is ranked by exact cosine.

The more vectors there are, the smaller the share that a window holds. So the true
neighbours of a fixed sample of queries are looked up among all vectors, and curves
are added in rounds until enough of them are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlake.llm.common import groups_of, read_table, save_step
from orderlake.operators.ranking import sequence_within_key

DIRECTIONS, BITS = 12, 4
#: Queries whose true neighbours are looked up to measure recall.
SAMPLE = 200


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whole numbers from 0
    to 2**bits - 1 in each column (bits times columns: 63 at most)."""
    x = [c.astype(np.int64) for c in cells.T]
    turn = np.zeros(len(cells), np.int64)
    for b in range(bits - 1, 0, -1):
        below = (1 << b) - 1
        for i in range(len(x)):
            upper = (x[i] >> b & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & below)  # exchange the lower bits of the first axis and this one
            x[0] ^= np.where(upper, below, swapped)  # or turn those of the first over
            if i:
                x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    key = np.zeros(len(cells), np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis ^ turn) >> b & 1
    return key


def curve_keys(vectors: np.ndarray, curve: int, seed: int = 3) -> np.ndarray:
    """Keys of unit vectors on one curve."""
    size = vectors.shape[1]
    rng = np.random.default_rng([seed, curve, size])
    n = min(DIRECTIONS, size)
    directions = np.linalg.qr(rng.normal(size=(size, n)))[0]
    # a projected unit vector spreads by 1 / sqrt(size) around 0; take in 2.5 times that
    places = vectors @ directions * (size**0.5 / 2.5) + rng.uniform(-0.3, 0.3, n)
    return hilbert_keys(np.clip((places + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64), BITS)


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    v = np.asarray(pc.list_flatten(column), float).reshape(len(column), -1)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _closest(query: np.ndarray, unit: np.ndarray, ids: list[list[int]], n: int) -> list[tuple[float, int]]:
    """(-score, id) of the ``n`` vectors nearest to ``query``, nearest first."""
    rough = unit @ query
    least = np.partition(rough, -n)[-n] if len(rough) > n else -2.0
    close = np.flatnonzero(rough >= least - 1e-9)
    # one formula for every pair, so that equal vectors tie wherever they are compared
    exact = np.minimum((unit[close] * query).sum(axis=1), 1.0)
    return sorted((-s, i) for s, c in zip(exact.tolist(), close.tolist()) for i in ids[c])[:n]


def _best(hits: DataFrame, n: int) -> DataFrame:
    """The ``n`` nearest of each query's hits (same, vec_id, score)."""
    nearest_first = W.partitionBy("same").orderBy(F.col("score").desc(), "vec_id")
    return (
        hits.groupBy("same", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("nth", F.row_number().over(nearest_first)).where(F.col("nth") <= n).drop("nth")
    )


def _true_neighbours(points: DataFrame, n: int) -> DataFrame:
    """The ``n`` nearest of all vectors for a fixed sample of the queries."""
    sample = points.where("asked").orderBy(F.xxhash64("same"), "same").limit(SAMPLE).select("same", "embedding").toArrow()
    asked: dict[int, list[tuple[str, np.ndarray]]] = {}
    for i, same in enumerate(sample.column("same").to_pylist()):
        vector = _unit(sample.column("embedding").slice(i, 1))[0]
        asked.setdefault(len(vector), []).append((same, vector))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes = pc.list_value_length(b.column("embedding")).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                part = b.filter(pa.array(sizes == size))
                unit, ids = _unit(part.column("embedding")), part.column("ids").to_pylist()
                found = [(same, i, -s) for same, v in asked.get(size, ()) for s, i in _closest(v, unit, ids, n)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["same", "vec_id", "score"])

    return _best(points.select("embedding", "ids").mapInArrow(compare, "same string, vec_id long, score double"), n)


def _on_curves(points: DataFrame, curves: range, window: int, n: int) -> DataFrame:
    """The ``n`` nearest vectors that each query meets on these curves."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes = b.column("size").to_numpy()
            for size in np.unique(sizes):
                part = b.filter(pa.array(sizes == size))
                unit = _unit(part.column("embedding"))
                keys = np.stack([curve_keys(unit, c) for c in curves], axis=1)
                yield pa.RecordBatch.from_arrays([part.column("same"), part.column("size"), pa.array(keys.tolist(), pa.list_(pa.int64()))], ["same", "size", "keys"])

    on_curves = (
        points.select("same", F.size("embedding").alias("size"), "embedding")
        .mapInArrow(place, "same string, size int, keys array<long>")
        .select("same", "size", F.posexplode("keys").alias("curve", "key"))
        .select("same", "key", (F.col("size").cast("long") * len(curves) + F.col("curve")).alias("line"))
    )
    placed = sequence_within_key(on_curves, "line", ["key", "same"], "key").select(
        "same", "line", F.floor(F.col("seq") / window).alias("part")
    )
    near = placed.join(points, "same").select(
        "line", "same", "embedding", "ids",
        F.explode(F.when(F.col("asked"), F.array(F.struct("part", F.lit(True).alias("own")),
                                                 F.struct((F.col("part") - 1).alias("part"), F.lit(False).alias("own")),
                                                 F.struct((F.col("part") + 1).alias("part"), F.lit(False).alias("own"))))
                  .otherwise(F.array(F.struct("part", F.lit(True).alias("own"))))).alias("at"),
        "asked",
    ).select(F.xxhash64("line", "at.part").alias("window"), "same", "embedding", "ids", "asked", "at.own")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, "window"):
            own = group.filter(group.column("own"))
            asked = group.filter(group.column("asked"))
            if not len(own) or not len(asked):
                continue
            unit, ids = _unit(own.column("embedding")), own.column("ids").to_pylist()
            queries = zip(asked.column("same").to_pylist(), _unit(asked.column("embedding")))
            found = [(same, i, -s) for same, v in queries for s, i in _closest(v, unit, ids, n)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["same", "vec_id", "score"])

    hits = near.repartition("window").sortWithinPartitions("window").mapInArrow(search, "same string, vec_id long, score double")
    return _best(hits, n)


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, curves: int = 12, window: int = 3000, recall: float = 0.95
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank (from 1),
    vec_id, score (cosine in double precision), nearest first and ties to the
    smaller vec_id; ``vectors`` has vec_id and embedding.

    ``is_query`` picks the queries by vec_id; all other ids are candidates.
    Vectors that are null, zero or hold a null or non-finite number, and rows
    without vec_id, take no part. Repeated rows count once. Vectors are compared
    with those of the same length. The search starts with ``curves`` curves cut into
    windows of ``window`` rows, and adds curves until the share ``recall`` of the true
    neighbours of ``SAMPLE`` queries is found.

    Equal vectors are searched as one that carries its ``k + 1`` smallest ids, so
    a vector that is very common doesn't fill the windows."""
    size = F.size("embedding")
    sound = (
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (size > 0)
        & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    )
    rows = vectors.where(F.coalesce(sound, F.lit(False))).select(
        "vec_id", "embedding", F.concat_ws("/", F.xxhash64("embedding"), F.hash("embedding")).alias("same")
    )
    queries = rows.where(is_query).select("vec_id", "same").distinct()
    smallest = W.partitionBy("same").orderBy("vec_id")
    first_ids = (
        rows.select("same", "vec_id", "embedding").dropDuplicates(["same", "vec_id"])
        .withColumn("nth", F.row_number().over(smallest)).where(F.col("nth") <= k + 1)
        .groupBy("same").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.first("embedding").alias("embedding"))
    )
    asked = queries.select("same").distinct().withColumn("asked", F.lit(True))
    points = save_step(first_ids.join(asked, "same", "left").fillna(False, ["asked"]), "distinct-vectors")

    true = {(r.same, r.vec_id) for r in _true_neighbours(points, k + 1).collect()}
    sampled = {same for same, _ in true}
    best, done, upto = None, 0, curves
    while True:
        found = _on_curves(points, range(done, upto), window, k + 1)
        best = save_step(_best(best.union(found), k + 1) if best else found, "nearest-so-far")
        done = upto
        seen = {(r.same, r.vec_id) for r in best.where(F.col("same").isin(list(sampled))).select("same", "vec_id").collect()}
        # every query finds itself, which says nothing
        missed = len(true - seen) / max(1, len(true) - len(sampled))
        if missed <= 1 - recall:
            break
        # as if each curve found the same share of what the others miss; at most twice as many
        wanted = done * log(max(1 - recall, 0.001)) / log(missed) if missed < 1 else 2 * done
        upto = min(2 * done, max(done + 2, ceil(wanted)))

    return (
        queries.withColumnRenamed("vec_id", "query_id").join(best, "same").where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embeddings_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
