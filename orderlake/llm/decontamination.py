"""Benchmark decontamination by SimHash fingerprints of item-sized windows.

A benchmark item is fingerprinted over a window of nearly its own length, at a few
neighbouring starts; document windows of the same length are fingerprinted at
every fourth word, so one of them lines up with a copy wherever it begins. Two
fingerprints of 64 bits within ``RADIUS`` bits of each other agree in at least one
of four blocks up to ``RADIUS // 4`` bits; each block value's near values are
looked up in a table, so no pair within the radius is missed. The candidates are
then compared exactly: by the weighted share of the item's five-word shingles that
the passage holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.common import by_text_size, read_table

WORD = re.compile(r"\w+")
STEP = 4
RADIUS = 11
BLOCKS = 4
#: Letters that count towards a word's weight.
LONGEST = 10
SHINGLE = 5
#: Window lengths in words; an item takes the longest that leaves ``STEP - 1`` words free.
LENGTHS = [4, 8, 12, 20, 32, 48, 80, 128, 256, 512, 1024]
LEAKS = "array<struct<item_id:{}, start:int, words:int, similarity:double>>"

#: All 16-bit patterns with at most RADIUS // BLOCKS bits set.
NEAR = np.array([sum(1 << b for b in bits) for k in range(RADIUS // BLOCKS + 1) for bits in combinations(range(16), k)], np.int64)


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def word_weight(word: str) -> int:
    """Long words are rare and say more about where a text comes from."""
    return min(len(word), LONGEST)


def window_sums(sums: dict[int, np.ndarray], span: int) -> np.ndarray:
    """Sums of each ``span`` rows in a row of ``sums[1]``, put together from sums of
    1, 2, 4 and so on, which ``sums`` keeps for the next span."""
    total = np.zeros((max(len(sums[1]) - span + 1, 0), sums[1].shape[1]), np.int16)
    at, size = 0, 1
    while at < span and len(total):
        if size not in sums:
            half = sums[size // 2]
            sums[size] = half[: -(size // 2)] + half[size // 2 :]
        if span & size:
            total += sums[size][at : at + len(total)]
            at += size
        size *= 2
    return total


class WordVotes:
    """The 64 signed votes of each word on the bits of a fingerprint."""

    def __init__(self, remembered: int = 400_000):
        self.remembered = remembered
        self.known: dict[str, int] = {}
        self.votes = np.zeros((1024, 64), np.int8)

    def numbers(self, words: list[str]) -> list[int]:
        """Row numbers in ``votes``; row 0 has no votes."""
        known = self.known
        if len(known) > self.remembered:
            known.clear()
        new = [w for w in set(words) if w not in known]
        if new:
            at = len(known) + 1
            if at + len(new) > len(self.votes):
                self.votes = np.concatenate([self.votes, np.zeros((at + len(new), 64), np.int8)])
            hashes = np.frombuffer(b"".join(blake2b(w.encode(), digest_size=8).digest() for w in new), np.uint8)
            signs = np.unpackbits(hashes.reshape(-1, 8), axis=1).astype(np.int8) * 2 - 1
            self.votes[at : at + len(new)] = signs * np.minimum(list(map(len, new)), LONGEST).astype(np.int8)[:, None]
            known.update(zip(new, range(at, at + len(new))))
        return list(map(known.__getitem__, words))

    def of(self, words: list[str]) -> np.ndarray:
        numbers = self.numbers(words)
        return self.votes[numbers]

    def fingerprints(self, sums: np.ndarray) -> np.ndarray:
        return np.packbits(sums > 0, axis=1).view(">u8").ravel().astype(np.uint64)


class BenchmarkIndex:
    """Fingerprints of benchmark items (id, text), found by block values."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        self.votes = WordVotes()
        self.ids = [i for i, _ in items]
        self.words = [words_of(t) for _, t in items]
        self.shingles = [self._shingles(w) for w in self.words]
        by_length: dict[int, list[tuple[int, int]]] = {}
        for n, w in enumerate(self.words):
            fits = [c for c in LENGTHS if c <= len(w) - STEP + 1]
            if fits:
                by_length.setdefault(fits[-1], []).extend((n, o) for o in range(len(w) - fits[-1] + 1) if o < STEP or o % STEP == 0)
        # items too short for any window are looked up by their words
        self.short: dict[tuple[str, ...], list[int]] = {}
        for n, w in enumerate(self.words):
            if 0 < len(w) < LENGTHS[0] + STEP - 1:
                self.short.setdefault(tuple(w), []).append(n)
        self.tables = {}
        for length, entries in by_length.items():
            sums = np.stack([self.votes.of(self.words[n][o : o + length]).sum(axis=0, dtype=np.int32) for n, o in entries])
            prints = self.votes.fingerprints(sums)
            blocks = []
            for b in range(BLOCKS):
                values = (prints >> np.uint64(16 * b) & np.uint64(0xFFFF)).astype(np.int64)
                near = (values[:, None] ^ NEAR).ravel()
                order = np.argsort(near, kind="stable")
                starts = np.searchsorted(near[order], np.arange((1 << 16) + 1)).astype(np.int32)
                blocks.append((starts, (order // len(NEAR)).astype(np.int32)))
            self.tables[length] = prints, np.array(entries), blocks

    @staticmethod
    def _shingles(words: list[str]) -> dict[tuple[str, ...], int]:
        n = min(SHINGLE, len(words))
        return {tuple(s): sum(map(word_weight, s)) for i in range(len(words) - n + 1) if (s := words[i : i + n])}

    def similarity(self, n: int, passage: list[str]) -> float:
        """Weighted share of item ``n``'s shingles that the passage holds."""
        own, held = self.shingles[n], self._shingles(passage)
        return sum(w for s, w in own.items() if s in held) / sum(own.values())

    def leaks(self, texts: list[str | None], least: float) -> list[list[tuple]]:
        """For each text, (item id, first word, words, similarity) of each item
        of which it holds a copy at least that similar; the best place of each."""
        texts_words = [words_of(t) for t in texts]
        best: list[dict[int, tuple[float, int]]] = [{} for _ in texts]

        def consider(d: int, n: int, start: int) -> None:
            words, size = texts_words[d], len(self.words[n])
            start = max(0, min(start, len(words) - size))
            share = self.similarity(n, words[start : start + size])
            if share >= least and (share, -start) > best[d].get(n, (0.0, 0)):
                best[d][n] = (share, -start)

        # each text takes whole blocks of STEP words; places without a word have no votes
        sizes = [-(-len(w) // STEP) for w in texts_words]
        numbers: list[int] = []
        flat = self.votes.numbers([w for ws in texts_words for w in ws])
        at = 0
        for ws, size in zip(texts_words, sizes):
            numbers += flat[at : at + len(ws)] + [0] * (size * STEP - len(ws))
            at += len(ws)
        ends = np.cumsum(sizes)
        sums = {1: self.votes.votes[np.array(numbers, np.int64)].reshape(-1, STEP, 64).sum(axis=1, dtype=np.int16)}
        last = np.repeat(ends, sizes)  # the block after each block's text
        for length, (prints, entries, blocks) in self.tables.items():
            span = length // STEP
            own = self.votes.fingerprints(window_sums(sums, span))
            pairs = []
            for b, (starts, order) in enumerate(blocks):
                values = (own >> np.uint64(16 * b) & np.uint64(0xFFFF)).astype(np.int64)
                first, n = starts[values], starts[values + 1] - starts[values]
                hit = np.flatnonzero(n)
                n = n[hit]
                window = np.repeat(hit, n)
                place = np.repeat(first[hit] - np.cumsum(n) + n, n) + np.arange(n.sum())
                entry = order[place]
                near = np.bitwise_count(own[window] ^ prints[entry]) <= RADIUS
                pairs.append(np.stack([window[near], entry[near]]))
            for window, entry in np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist():
                if window + span <= last[window]:
                    d = int(np.searchsorted(ends, window, side="right"))
                    n, offset = entries[entry]
                    consider(d, int(n), (window - int(ends[d] - sizes[d])) * STEP - int(offset))
        if self.short:
            for d, ws in enumerate(texts_words):
                for size in {len(s) for s in self.short}:
                    for i in range(len(ws) - size + 1):
                        for n in self.short.get(tuple(ws[i : i + size]), ()):
                            consider(d, n, i)
        return [
            [(self.ids[n], -start, len(self.words[n]), share) for n, (share, start) in sorted(found.items())] for found in best
        ]


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, block_items: int = 20_000) -> DataFrame:
    """All rows and columns of ``docs``, which has text, and ``leaks``: an array
    of (item_id, start, words, similarity), empty for clean documents. A column
    already named leaks is replaced.

    ``benchmark`` has item_id and text; it is held against the documents in
    blocks of ``block_items``, so that each task keeps one block in memory.
    Items that are null, empty or have no word match nothing; a null or empty
    document is clean. Repeated items are each reported. Items of fewer than
    seven words count only where all their words stand together."""
    kept = docs.drop("leaks")
    kind = LEAKS.format(benchmark.schema["item_id"].dataType.simpleString())
    found = kept.withColumn("leaks", F.array().cast(kind))
    schema = found.schema
    arrow_type = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("words", pa.int32()), ("similarity", pa.float64())]))

    def search(items: list[tuple]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(items)
            for b in by_text_size(batches, max_bytes=2 << 20):
                rows = index.leaks(b.column("text").to_pylist(), least)
                # items of earlier blocks come first
                rows = [[tuple(x.values()) for x in old] + new for old, new in zip(b.column("leaks").to_pylist(), rows)]
                names = ["item_id", "start", "words", "similarity"]
                column = pa.array([[dict(zip(names, x)) for x in r] for r in rows], arrow_type)
                yield pa.RecordBatch.from_arrays([*b.columns[:-1], column], names=b.schema.names)

        return found.mapInArrow(run, T.StructType(list(schema)))

    block: list[tuple] = []
    for row in benchmark.where(F.length("text") > 0).select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        if len(block) == block_items:
            found, block = search(block), []
    return search(block) if block else found


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items: doc_id, item_id, the place
    of the copy in words and its similarity."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
