"""Near duplicates by a chosen-path join on word shingles.

Texts are sets of five-word shingles, kept as min-hash samples. Each of several
runs splits the texts by one sampled shingle, splits buckets that are still large
by another, and so on; texts of a small bucket are all compared by their samples.
Two similar texts share most samples, so they are together in some run's bucket
with near certainty. What the runs put together is then compared exactly, on
whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlake.llm.common import by_text_size, groups_of, read_table, save_step
from orderlake.operators.components import connected_components

WORD = re.compile(r"\w+")
SHINGLE = 5
#: Shingles sampled from each text. Runs times levels must not exceed it.
SAMPLES = 128
RUNS, LEVELS = 16, 6
#: A bucket of at most so many texts is compared text by text.
SMALL = 500
#: Samples agree for this share at least before texts are compared exactly; at
#: similarity 0.8, fewer agree once in about 100,000 pairs.
LOOSE = 0.65

_rng = np.random.default_rng(11)
MULTIPLIERS = _rng.integers(1, 1 << 63, SAMPLES, dtype=np.uint64) | np.uint64(1)
MIXERS = _rng.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)


class WordHashes:
    """64-bit hashes of words; about ``remembered`` are kept."""

    def __init__(self, remembered: int = 300_000):
        self.remembered = remembered
        self.known: dict[str, int] = {}

    def of(self, words: list[str]) -> np.ndarray:
        known = self.known
        if len(known) > self.remembered:
            known.clear()
        for w in set(words).difference(known):
            known[w] = int.from_bytes(blake2b(w.encode(), digest_size=8).digest(), "little")
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def shingle_hashes(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of five words; a shorter text
    is one run, a text without words has none."""
    h = hashes.of(WORD.findall((text or "").lower()))
    n = max(len(h) - SHINGLE + 1, min(len(h), 1))
    out = np.zeros(n, np.uint64)
    for i, mixer in enumerate(MIXERS):
        part = h[i : i + n]
        out[: len(part)] += (part ^ part >> np.uint64(31)) * mixer
    return np.unique(out ^ out >> np.uint64(29))


def sample(shingles: np.ndarray) -> np.ndarray:
    """For each multiplier the smallest hash of a shingle, as 32 bits."""
    least = np.full(SAMPLES, np.uint64((1 << 64) - 1))
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i : i + 4096, None] * MULTIPLIERS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def linked_to(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member of each one's component."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label, len(label)).min(axis=1, initial=len(label)))
        least = np.minimum(least, least[least])
        if (least == label).all():
            return label
        label = least


def candidate_links(texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect all texts whose samples agree loosely and that
    meet in a bucket; ``texts`` has text_key, samples and sketch, one row per text.
    All texts of a bucket are compared, however many are left in it after the last level.

    Only one byte of each sample goes to the buckets; different samples have the same
    one once in 256 times, which makes texts look hardly more alike."""
    nodes = texts.select(
        "text_key", "samples", F.posexplode(F.slice("samples", 1, RUNS)).alias("run", "first")
    ).select("text_key", "run", F.xxhash64("run", "first").alias("path"))
    buckets = []
    for level in range(1, LEVELS + 1):
        sized = nodes.join(nodes.groupBy("path").agg(F.count("*").alias("n")).where("n > 1"), "path")
        small = sized if level == LEVELS else sized.where(F.col("n") <= SMALL)
        if level == LEVELS:
            # still large, perhaps: each two tiles of such a bucket meet, so that all its texts do
            tiles = F.when(F.col("n") > SMALL, F.ceil(2 * F.col("n") / SMALL)).otherwise(1)
            small = (
                small.withColumn("tiles", tiles).withColumn("tile", F.pmod(F.xxhash64("text_key"), "tiles"))
                .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
                .withColumn("path", F.xxhash64("path", F.least("tile", "with"), F.greatest("tile", "with")))
            )
        buckets.append(small.select("text_key", "path"))
        if level < LEVELS:
            large = save_step(sized.where(F.col("n") > SMALL).select("text_key", "run", "path"), "large-buckets")
            if large.isEmpty():
                break
            place = (F.col("run") + level * RUNS) % SAMPLES + 1
            nodes = large.join(texts, "text_key").select(
                "text_key", "run", F.xxhash64("path", F.element_at("samples", place.cast("int"))).alias("path")
            )
    together = buckets[0]
    for b in buckets[1:]:
        together = together.union(b)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in groups_of(batches, "path"):
            if len(group) < 2:
                continue
            keys = group.column("text_key").to_pylist()
            samples = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(keys), SAMPLES)
            alike = np.stack([(samples == s).mean(axis=1) >= LOOSE for s in samples])
            for i, first in enumerate(linked_to(alike).tolist()):
                if i != first:
                    a.append(keys[i])
                    b.append(keys[first])
            if len(a) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])

    return (
        together.join(texts.select("text_key", "sketch"), "text_key")
        .select("path", "text_key", "sketch")
        .repartition("path")
        .sortWithinPartitions("path")
        .mapInArrow(compare, "a binary, b binary")
        .distinct()
    )


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the number of shingles that each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held[column] > 1  # the others add to no pair
    owner, column = owner[common], column[common]
    order = np.argsort(column, kind="stable")
    owner, (_, column) = owner[order], np.unique(column[order], return_inverse=True)
    out = np.zeros((len(sets), len(sets)), np.float32)
    cuts = np.searchsorted(column, np.arange(0, column[-1] + 2049, 2048)) if len(column) else []
    for k, (i, j) in enumerate(zip(cuts, cuts[1:])):
        part = np.zeros((len(sets), 2048), np.float32)
        part[owner[i:j], column[i:j] - 2048 * k] = 1
        out += part @ part.T
    return out


def exact_links(candidates: DataFrame, least: float, tile_texts: int = 400, tile_chars: int = 2_000_000) -> DataFrame:
    """Compare the whole texts of each group exactly. ``candidates`` has group,
    text_key, text and copies. Returns (text_key, other, links): links counts the
    rows of similar texts; ``other`` ties similar texts into classes.

    A large group is dealt into tiles, and each two tiles are compared in a task
    of their own; only counts and one tie per text leave it."""
    tiles = candidates.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / tile_texts, F.sum(F.length("text")) / tile_chars)).cast("int").alias("tiles")
    )
    tile = F.pmod(F.xxhash64("text_key"), F.col("tiles")).cast("int")
    # a text goes to the pairs of its tile with every tile, its own included
    dealt = (
        candidates.join(tiles, "group")
        .withColumn("tile", tile)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            F.xxhash64("group", F.least("tile", "with"), F.greatest("tile", "with")).alias("pair"),
            "tile", (F.col("tile") == F.col("with")).alias("same"), "text_key", "text", "copies",
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for group in groups_of(batches, "pair"):
            if len(group) < 2:
                continue
            keys, copies = group.column("text_key").to_pylist(), group.column("copies").to_numpy()
            sets = [shingle_hashes(t, hashes) for t in group.column("text").to_pylist()]
            sizes = np.array([len(s) for s in sets], np.float32)
            shared = shared_shingles(sets)
            alike = shared >= np.float32(least) * (sizes[:, None] + sizes - shared) - np.float32(1e-3)
            np.fill_diagonal(alike, False)
            first = linked_to(alike)
            tile = group.column("tile").to_numpy()
            if not group.column("same")[0].as_py():  # pairs within a tile are counted in its own task
                alike &= tile[:, None] != tile
            links = alike @ copies
            out = np.flatnonzero((links > 0) | (first != np.arange(len(keys))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[i] for i in out], pa.binary()), pa.array([keys[i] for i in first[out]], pa.binary()), pa.array(links[out], pa.int64())],
                ["text_key", "other", "links"],
            )

    return dealt.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "text_key binary, other binary, links long")


def text_key() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def near_duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_key, class_key,
    class_id and links.

    Two documents are linked if their texts are equal or share ``least`` of their
    five-word shingles (Jaccard; case and punctuation aside). ``links`` counts the
    other documents that a document is linked to, and ``class_id`` is the smallest
    doc_id that links lead to, so every link lies within a class. Texts without
    words, null ones included, are linked to nothing and are classes of their own.
    ``text_key`` tells equal texts (null: as empty), ``class_key`` is the text_key
    that names the class (null without words). Rows with a null doc_id take part;
    a class of only such rows has a null class_id."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in by_text_size(batches):
            sets = [shingle_hashes(t, hashes) for t in b.column("text").to_pylist()]
            samples = [sample(s) if len(s) else None for s in sets]
            sketches = [None if s is None else s.astype(np.uint8).tobytes() for s in samples]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("text_key"), pa.array(samples, pa.list_(pa.int32())), pa.array(sketches, pa.binary())],
                ["doc_id", "text_key", "samples", "sketch"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", text_key().alias("text_key"))
    rows = save_step(keyed.mapInArrow(sketch, f"doc_id {kind}, text_key binary, samples array<int>, sketch binary"), "text-samples")
    texts = rows.where("samples is not null").groupBy("text_key").agg(F.first("samples").alias("samples"), F.first("sketch").alias("sketch"))
    loose = connected_components(candidate_links(texts))
    copies = rows.groupBy("text_key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("least_id"), F.first("samples").isNull().alias("empty"))
    members = loose.join(copies, F.col("node") == F.col("text_key")).select("component", "node", "copies")
    # one row for each text: that of the smallest id, then any of its equals
    whole = (
        keyed.join(members, F.col("text_key") == F.col("node"))
        .groupBy("text_key").agg(F.first("text").alias("text"), F.first("component").alias("group"), F.first("copies").alias("copies"))
    )
    ties = save_step(exact_links(whole, least), "text-links")
    classes = connected_components(ties.select(F.col("text_key").alias("a"), F.col("other").alias("b")))
    links = ties.groupBy("text_key").agg(F.sum("links").alias("others"))
    of_text = (
        copies.join(links, "text_key", "left")
        .join(classes, F.col("text_key") == F.col("node"), "left")
        .select(
            "text_key", "least_id", "empty",
            F.coalesce("component", "text_key").alias("class"),
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    named = of_text.groupBy("class").agg(F.min("least_id").alias("class_id"))
    return (
        rows.select("doc_id", "text_key")
        .join(of_text.join(named, "class"), "text_key")
        .select(
            "doc_id", "text_key",
            F.when(~F.col("empty"), F.col("class")).alias("class_key"),
            F.when(F.col("empty"), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
            F.when(F.col("empty"), 0).otherwise(F.col("links")).cast("long").alias("links"),
        )
    )


def keep_one_of_each_class(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` with all their columns, but of each class of near
    duplicates only the one with the smallest doc_id (null first, ties by text).
    Texts without words all stay."""
    classes = near_duplicate_classes(docs, least)
    chosen = classes.where("class_key is not null").groupBy("class_key").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    wordless = classes.where("class_key is null").select("doc_id", "text_key").distinct()
    stay = save_step(
        chosen.select(F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key"), F.lit(True).alias("once"))
        .union(wordless.withColumn("once", F.lit(False))),
        "kept-documents",
    )
    # equal rows are told apart by their number among each other
    nth = F.row_number().over(W.partitionBy("key", "id").orderBy("key"))
    rows = docs.select(F.struct("*").alias("row"), text_key().alias("text_key"))
    return (
        rows.join(stay, (F.col("text_key") == F.col("key")) & F.col("row.doc_id").eqNullSafe(F.col("id")))
        .withColumn("nth", nth).where(~F.col("once") | (F.col("nth") == 1)).select("row.*")
    )


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents")).select("doc_id", "class_id", "links")
