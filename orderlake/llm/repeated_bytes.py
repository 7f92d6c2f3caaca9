"""Remove long repeated strings from a corpus, to the byte.

A string of ``length`` bytes that starts at two places anywhere in the corpus is
repeated. To find all of them without sorting the corpus as a whole, every window
of that length is filed under its anchor: the short string in it with the smallest
hash. Equal windows have equal anchors, so they are filed together. Windows next to
each other mostly share an anchor and are kept as one stretch of text, and equal
stretches as one with a count. Where an anchor has stretches that differ, a
Burrows-Wheeler transform over them finds the windows they share, by extending
strings backwards until common prefixes reach the length. Anchors with very many
different stretches are filed anew by longer and longer parts of the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.bwt import repeated_starts
from orderlake.llm.common import by_text_size, groups_of, read_table, save_step

ANCHOR = 32
#: Different stretches of one anchor that are compared in one transform.
TOGETHER = 1000
#: Bytes of a transform at most, but for one anchor's stretches.
TRANSFORM_BYTES = 1 << 20
#: Before a transform, the text around anchors is compared in steps of so many bytes.
CONTEXT_STEP = 23
#: Texts are read in pieces of so many bytes, which take that many bits of a place.
PIECE_BITS = 22

_rng = np.random.default_rng(23)
BYTE_VALUES = _rng.integers(0, 1 << 64, 256, dtype=np.uint64)
BASE = int(_rng.integers(1 << 40, 1 << 62)) * 8 + 5


class StringHashes:
    """64-bit hashes of any part of a text, from running sums over its bytes."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, text: np.ndarray):
        cls, n = type(self), len(text) + 1
        if len(cls.powers) < n:
            cls.powers = np.full(2 * n, BASE % (1 << 64), np.uint64)
            cls.inverses = np.full(2 * n, pow(BASE, -1, 1 << 64), np.uint64)
            for p in (cls.powers, cls.inverses):
                p[0] = 1
                np.multiply.accumulate(p, out=p)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(BYTE_VALUES[text] * cls.powers[: n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.inverses[: len(self.sums)][start]
        h = (h ^ h >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        return h ^ h >> np.uint64(29)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, values.max())]).reshape(-1, width)
    upto = np.minimum.accumulate(padded, axis=1).ravel()
    onward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[:n], upto[width - 1 : width - 1 + n])


STRETCH = ["core", "part", "start", "n", "times", "anchor"]


def stretches(text: bytes, length: int) -> np.ndarray:
    """Columns of ``STRETCH`` for every window of ``length`` bytes: ``n`` windows
    from ``start`` on that share an anchor (``anchor`` bytes after the start), the
    hashes of the anchor and of the text under the windows, and how many times the
    same stretch follows itself without a gap."""
    found = [np.zeros((6, 0), np.int64)]
    step = (1 << PIECE_BITS) - length
    for begin in range(0, len(text) - length + 1, step):
        raw = np.frombuffer(text, np.uint8, min(step + length - 1, len(text) - begin), begin)
        hashes = StringHashes(raw)
        anchors = hashes.of(slice(None, len(raw) - ANCHOR + 1), slice(ANCHOR, None))
        low = np.uint64((1 << PIECE_BITS) - 1)
        place = window_minima(anchors & ~low | np.arange(len(anchors), dtype=np.uint64), length - ANCHOR + 1) & low
        place = place.astype(np.int64)
        start = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
        n = np.diff(np.append(start, len(place)))
        anchor = place[start]
        part = hashes.of(start, start + n - 1 + length)
        rows = np.stack([anchors[anchor].view(np.int64), part.view(np.int64), start + begin, n, np.ones_like(n), anchor - start])
        same = (rows[[0, 1, 3, 5], 1:] == rows[[0, 1, 3, 5], :-1]).all(axis=0)
        first = np.flatnonzero(np.concatenate([[True], ~same]))
        rows[4, first] = np.diff(np.append(first, rows.shape[1]))
        found.append(rows[:, first])
    return np.concatenate(found, axis=1)


def _table(columns: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)


def _ranges(flags: np.ndarray) -> np.ndarray:
    """(from, to) of each run of true flags."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))).reshape(-1, 2)


def comparable_windows(rows: list[dict], length: int) -> list[tuple[int, int]]:
    """(from, to) for each stretch: no window outside is in any other stretch.

    Equal windows have their anchor at the same place, so they agree on both sides of
    it. How far each side agrees with that of another stretch of the same core is
    looked up in steps of ``CONTEXT_STEP`` bytes and rounded up."""
    core, n, anchor = (np.array([r[c] for r in rows], np.int64) for c in ("core", "n", "anchor"))
    end = np.cumsum([len(r["data"]) for r in rows])
    begin = np.concatenate([[0], end[:-1]])
    hashes = StringHashes(np.frombuffer(b"".join(r["data"] for r in rows), np.uint8))
    at, around = begin + anchor, length - ANCHOR
    before, after = np.full((2, len(rows)), -1)
    for context in range(0, around + 1, CONTEXT_STEP):
        for agree, start, stop in ((before, at - context, at + ANCHOR), (after, at, at + ANCHOR + context)):
            inside = np.flatnonzero((start >= begin) & (stop <= end))
            keys = hashes.of(start[inside], stop[inside]) ^ core[inside].view(np.uint64)
            _, group, times = np.unique(keys, return_inverse=True, return_counts=True)
            agree[inside[times[group] > 1]] = context + CONTEXT_STEP - 1
    return list(zip(np.maximum(anchor - before, 0).tolist(), np.minimum(anchor - around + after + 1, n).tolist()))


def shared_windows(parts: DataFrame, length: int, size: int | None = None) -> DataFrame:
    """core, part, from, to: the repeated windows of stretches. ``parts`` has core,
    part, n, anchor, m (places that have the stretch) and data (its bytes), one row
    for each core and part. ``size`` is the number of windows that a stretch can
    have, at first all those with the anchor in them."""
    size = size or length - ANCHOR + 1
    of_core = parts.groupBy("core").agg(F.count("*").alias("different"), F.sum("m").alias("places")).where("places > 1")
    known = parts.join(of_core, "core")
    alone = known.where("different = 1").select("core", "part", F.lit(0).alias("from"), F.col("n").alias("to"))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(rows: list[dict]) -> pa.RecordBatch:
            # stretches with copies are repeated as a whole; others are still compared with them
            out = [(r["core"], r["part"], 0, r["n"]) for r in rows if r["m"] > 1]
            cut = [(r, i, j) for r, (i, j) in zip(rows, comparable_windows(rows, length)) if i < j]
            if cut:
                text = np.frombuffer(b"".join(r["data"][i : j - 1 + length] + b"\xff" for r, i, j in cut), np.uint8)
                begins = np.cumsum([0] + [j - i + length for _, i, j in cut]).tolist()
                weights = np.zeros(len(text), np.int64)
                for (r, i, j), b in zip(cut, begins):
                    weights[b : b + j - i] = min(r["m"], 2)
                hit = repeated_starts(text, weights, length)
                for (r, i, j), b in zip(cut, begins):
                    if r["m"] == 1:
                        out += [(r["core"], r["part"], i + k, i + l) for k, l in _ranges(hit[b : b + j - i]).tolist()]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            return _table([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 4, kinds)], ["core", "part", "from", "to"])

        held: list[dict] = []
        for group in groups_of(batches, "core"):
            held += group.to_pylist()
            if sum(len(r["data"]) for r in held) >= TRANSFORM_BYTES:
                yield flush(held)
                held = []
        if held:
            yield flush(held)

    few = (
        known.where(F.col("different").between(2, TOGETHER)).select("core", "part", "n", "anchor", "m", "data")
        .repartition("core").sortWithinPartitions("core").mapInArrow(transform, "core long, part long, from int, to int")
    )
    found = alone.union(few)
    many = save_step(known.where(F.col("different") > TOGETHER).select("core", "part", "n", "anchor", "m", "data"), "common-anchors")
    if many.isEmpty():
        return found

    # file windows anew by what those share whose anchor lies in the same ``smaller`` places
    smaller = -(-size // 8)

    def refile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_text_size(batches, "data", 1 << 20):
            out = []
            for r in b.to_pylist():
                hashes = StringHashes(np.frombuffer(r["data"], np.uint8))
                offsets = (r["anchor"] - np.arange(r["n"])) // smaller
                cuts = [0, *(np.flatnonzero(np.diff(offsets)) + 1).tolist(), r["n"]]
                for i, j in zip(cuts, cuts[1:]):
                    first = r["anchor"] - int(offsets[i]) * smaller  # the last window that can be filed here
                    common = hashes.of(np.array([first]), np.array([first - smaller + 1 + length]))
                    part = hashes.of(np.array([i]), np.array([j - 1 + length]))
                    out.append((r["core"], r["part"], i, int(common.view(np.int64)[0]), int(part.view(np.int64)[0]), j - i, r["anchor"] - i, r["m"], r["data"][i : j - 1 + length]))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
            yield _table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["core", "part", "at", "core2", "part2", "n", "anchor", "m", "data"])

    pieces = save_step(
        many.mapInArrow(refile, "core long, part long, at int, core2 long, part2 long, n int, anchor int, m long, data binary"), "refiled"
    )
    repeated = pieces.groupBy("core2").agg(F.sum("m").alias("m")).where("m > 1").select("core2")
    again = pieces.join(repeated, "core2", "left_semi").groupBy(F.col("core2").alias("core"), F.col("part2").alias("part")).agg(
        F.first("n").alias("n"), F.first("anchor").alias("anchor"), F.sum("m").alias("m"), F.first("data").alias("data")
    )
    deeper = shared_windows(again, length, smaller).select(F.col("core").alias("core2"), F.col("part").alias("part2"), "from", "to")
    return found.union(
        pieces.select("core", "part", "at", "core2", "part2").join(deeper, ["core2", "part2"])
        .select("core", "part", (F.col("at") + F.col("from")).alias("from"), (F.col("at") + F.col("to")).alias("to"))
    )


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """text_key, spans: for each text that has repeated windows, their starts as an
    array of (from, to), in no order. ``texts`` has text_key and text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_text_size(batches):
            keys, rows = [], []
            for k, t in zip(b.column("text_key"), b.column("text").to_pylist()):
                rows.append(stretches((t or "").encode(), length))
                keys += [k] * rows[-1].shape[1]
            columns = np.concatenate(rows, axis=1)
            yield _table([pa.array(keys, pa.binary()), columns[0], columns[1], *columns[2:].astype(np.int32)], ["text_key", *STRETCH])

    kinds = "text_key binary, core long, part long, start int, n int, times int, anchor int"
    rows = save_step(texts.mapInArrow(cut, kinds), "stretches")
    parts = rows.groupBy("core", "part").agg(
        F.sum("times").alias("m"), F.min(F.struct("text_key", "start", "n", "anchor")).alias("at")
    )
    of_core = parts.groupBy("core").agg(F.count("*").alias("different"), F.sum("m").alias("places")).where("places > 1")
    known = save_step(parts.join(of_core, "core"), "repeated-anchors")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_text_size(batches):
            out = [
                (w["core"], w["part"], w["n"], w["anchor"], w["m"], raw[w["start"] : w["start"] + w["n"] - 1 + length])
                for t, wanted in zip(b.column("text").to_pylist(), b.column("wanted").to_pylist())
                for raw in [t.encode()]
                for w in wanted
            ]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
            yield _table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["core", "part", "n", "anchor", "m", "data"])

    wanted = known.where("different > 1").groupBy(F.col("at.text_key").alias("in_text")).agg(
        F.collect_list(F.struct("core", "part", "m", "at.start", "at.n", "at.anchor")).alias("wanted")
    )
    differing = save_step(
        texts.join(wanted, F.col("text_key") == F.col("in_text")).select("text", "wanted")
        .mapInArrow(fetch, "core long, part long, n int, anchor int, m long, data binary")
        .dropDuplicates(["core", "part"]),  # a text that stands in several rows is fetched from each
        "differing-stretches",
    )
    shared = shared_windows(differing, length).union(
        known.where("different = 1").select("core", "part", F.lit(0).alias("from"), F.col("at.n").alias("to"))
    )
    return (
        rows.join(shared, ["core", "part"])
        .select("text_key", F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("n") * (F.col("times") - 1) + F.col("to")).alias("to")).alias("span"))
        .groupBy("text_key").agg(F.collect_set("span").alias("spans"))
    )


def removed_ranges(spans: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Byte ranges covered by windows whose starts are given, joined and sorted."""
    out: list[tuple[int, int]] = []
    for i, j in sorted((s["from"], s["to"] - 1 + length) for s in spans or ()):
        if out and i <= out[-1][1]:
            out[-1] = out[-1][0], max(j, out[-1][1])
        else:
            out.append((i, j))
    return out


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, n_bytes, removed (array of byte ranges from, to) and kept (the bytes
    left) of every row of ``docs`` (doc_id, text).

    Each byte goes that lies in a string of ``length`` bytes which starts anywhere
    else as well, in the same text or another; strings are judged on the input, so
    all copies go. Matches never cross texts. Null texts are empty; texts shorter
    than ``length`` keep everything. Repeated rows are copies of each other."""
    keyed = docs.select("doc_id", "text", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"))
    spans = repeated_windows(keyed.select("text_key", "text"), length).withColumnRenamed("text_key", "in_text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_text_size(batches):
            sizes, removed, kept = [], [], []
            for t, s in zip(b.column("text").to_pylist(), b.column("spans").to_pylist()):
                raw, gone = (t or "").encode(), removed_ranges(s, length)
                sizes.append(len(raw))
                removed.append([{"from": i, "to": j} for i, j in gone])
                kept.append(b"".join(raw[i:j] for i, j in zip([0, *(j for _, j in gone)], [*(i for i, _ in gone), len(raw)])))
            ranges = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
            yield _table([b.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, ranges), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return (
        keyed.join(spans, F.col("text_key") == F.col("in_text"), "left").select("doc_id", "text", "spans")
        .mapInArrow(remove, f"doc_id {kind}, n_bytes long, removed array<struct<from:long,to:long>>, kept binary")
    )


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated strings of 400 bytes leaves of every document."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["to"] - r["from"])
    return remove_repeated_bytes(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
