"""Remove passages that repeat across documents, by runs of sentences and of words.

Every short run of consecutive sentences is hashed and counted over the whole
corpus. Passages that begin and end within long sentences are found by runs of
words, which start at places that the words there alone decide, so that all copies
of a passage have the same ones. The first place of a repeated run stays; the text
of every other place is removed.

Runs are hashed and shuffled once. A run that a task meets several times is settled
there but for its first place, so one that most documents share doesn't fill a task.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.common import by_text_size, read_table, save_step

#: A sentence ends after these marks before white space, or after a line break; the
#: rest of its line and blank lines belong to it if there is nothing else on them.
SENTENCE_END = re.compile(r"(?:(?<=[.!?…。！？])(?=\s)|(?<=\n))(?![^\S\n]*(?:\n|\Z))")
#: A run of words has RUN_WORDS; of each START_AMONG words in a row, one at least starts
#: a run. So every passage of over 50 words holds a run that its copies have too.
RUN_WORDS, START_AMONG = 24, 27
SPACE = np.array([chr(c).isspace() for c in range(0x3002)])


def sentences_of(text: str | None) -> list[str]:
    """The sentences of a text, which joined give the text again."""
    return SENTENCE_END.split(text) if text else []


def _placed_sentences(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, sentence without white space around it) of each that isn't blank."""
    found, at = [], 0
    for s in sentences_of(text):
        if plain := s.strip():
            found.append((at, at + len(s), plain))
        at += len(s)
    return found


def sentence_runs(text: str, run: int, least_chars: int) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, content) of the shortest runs of ``run`` sentences and
    ``least_chars`` characters or more, from each sentence on and up to each."""
    placed = _placed_sentences(text)
    before = [0]
    for *_, plain in placed:
        before.append(before[-1] + len(plain) + 1)

    def enough(i: int, j: int) -> bool:
        return j - i >= run and before[j] - before[i] - 1 >= least_chars

    i = 0
    for j in range(1, len(placed) + 1):
        first = i
        while enough(i, j):
            i += 1
        # those from ``first`` on reach their length here; the last is the shortest up to here
        starts = range(first, i) if i > first else [i - 1] if i else []
        for start in starts:
            yield placed[start][0], placed[j - 1][1], "\n".join(p[2] for p in placed[start:j]).encode()


def word_runs(text: str) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, content) of runs of ``RUN_WORDS`` words, white space aside."""
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    seen = np.flatnonzero(~SPACE[np.minimum(letters, len(SPACE) - 1)])
    starts = np.flatnonzero(np.diff(seen, prepend=-2) > 1)
    if len(starts) < max(RUN_WORDS, START_AMONG):
        return
    plain = letters[seen]
    plain[starts] |= 1 << 24  # keeps words apart without the white space
    ahead = np.append(plain, np.zeros(8, np.uint32)).astype(np.uint64)
    value = np.zeros(len(starts), np.uint64)
    for k in range(8):
        value = (value ^ ahead[starts + k]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(31)
    windows = np.lib.stride_tricks.sliding_window_view(value, START_AMONG)
    chosen = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    chosen = chosen[chosen <= len(starts) - RUN_WORDS]
    edges = np.append(starts, len(plain))
    ends_at = np.append(0, seen + 1)  # where the letter before each one ends
    first, after = edges[chosen], edges[chosen + RUN_WORDS]
    for i, j, start, end in zip(first.tolist(), after.tolist(), ends_at[first].tolist(), ends_at[after].tolist()):
        yield start, end, plain[i:j].tobytes()


def _without(text: str, ranges: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without these ranges, and how many sentences went whole."""
    starts, ends = [], []
    for start, end in sorted(ranges):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    gone = 0
    for start, end, plain in _placed_sentences(text):
        begin = text.index(plain, start)
        at = bisect_right(starts, begin) - 1
        gone += at >= 0 and ends[at] >= begin + len(plain)
    return "".join(text[i:j] for i, j in zip([0, *ends], [*starts, len(text)])), gone


def unused(name: str, docs: DataFrame) -> str:
    """``name`` with as many underscores as keep it apart from the columns of ``docs``."""
    while name in docs.columns:
        name += "_"
    return name


def remove_repeated_spans(docs: DataFrame, run: int = 2, least_chars: int = 80) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text and others), with ``text``
    left without repeated passages, and sentences, removed_sentences (those removed
    whole) and removed_chars.

    A passage repeats if the same sentences stand together elsewhere, white space
    around them aside: ``run`` or more with ``least_chars`` characters or more, which
    leaves alone stock phrases of a few words. So does one of over 50 words wherever
    its sentences begin and end; up to ``START_AMONG`` words at either end of it may
    stay. The place that stays is in the row with the smallest doc_id (null first),
    then the earliest in it. Of repeated rows one keeps its text. A null text stays
    null."""
    added = ["sentences", "removed_sentences", "removed_chars"]
    docs = docs.drop(*added)
    number, in_row, runs = (unused(name, docs) for name in ("number", "in_row", "runs"))
    rows = save_step(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-rows")

    def spans_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_text_size(batches):
            row, starts, ends, hashes = [], [], [], []
            for i, text in enumerate(b.column("text").to_pylist()):
                for start, end, content in chain(sentence_runs(text, run, least_chars), word_runs(text)) if text else ():
                    row.append(i)
                    starts.append(start)
                    ends.append(end)
                    hashes.append(blake2b(content, digest_size=16).digest())
            h = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).copy()
            # places of one run next to each other, in their order of precedence
            rank = np.argsort(pc.sort_indices(b, sort_keys=[("doc_id", "ascending"), ("row", "ascending")], null_placement="at_start"))
            order = np.lexsort((starts, rank[row], h[:, 1], h[:, 0]))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (h[order[1:]] == h[order[:-1]]).all(axis=1)
            own = b.select(["doc_id", "row"]).take(pa.array(row, pa.int64()))
            # a settled place needs no company: it goes anywhere
            h[again, 0] = (own.column("row").to_numpy()[again] << 24) + np.flatnonzero(again)
            place = np.array(starts, np.int64) << 32 | np.array(ends, np.int64)
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(place), pa.array(h[:, 0]), pa.array(h[:, 1].astype(np.int32)), pa.array(again)],
                ["doc_id", "row", "place", "h", "h2", "again"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = rows.select("doc_id", F.col(number).alias("row"), "text").mapInArrow(
        spans_of, f"doc_id {kind}, row long, place long, h long, h2 int, again boolean"
    )
    nth = F.row_number().over(W.partitionBy("h", "h2").orderBy(F.col("doc_id").asc_nulls_first(), "row", "place"))
    repeated = spans.withColumn("nth", nth).where("again or nth > 1")
    removed = repeated.groupBy(F.col("row").alias(in_row)).agg(F.collect_list("place").alias(runs))

    plain = T.StructType([*docs.schema, *(T.StructField(c, T.LongType()) for c in added)])
    text_at, width, names = docs.columns.index("text"), len(docs.columns), plain.names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_text_size(batches):
            texts, counts = [], []
            for text, gone_runs in zip(b.column(text_at).to_pylist(), b.column(runs).to_pylist()):
                left, gone = _without(text, [(r >> 32, r & 0xFFFFFFFF) for r in gone_runs]) if gone_runs else (text, 0)
                texts.append(left)
                counts.append((len(_placed_sentences(text)), gone, len(text or "") - len(left or "")))
            columns = b.columns[:width]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c, pa.int64()) for c in zip(*counts))], names=names)

    return (
        rows.join(removed, F.col(number) == F.col(in_row), "left")
        .select(*docs.columns, runs)
        .mapInArrow(cut, plain)
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has already."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs)
