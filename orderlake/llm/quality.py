"""Text quality by a generalised additive model with pairwise interactions.

Each document becomes a few numbers (length, share of symbols, repeated words
and so on). Training cuts every number into bins and visits the numbers in turn,
round after round; each visit fits one small tree to the current errors and
adds it to that number's lookup table. The pairs of numbers whose errors
depend most on each other get tables of two bins the same way. A score is then
a sum of table entries, looked up for a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import by_text_size, read_table

FEATURES = [
    "log_words", "word_length", "upper", "digits", "symbols", "marks", "lines", "distinct_words", "repeated_neighbours",
    "top_word", "marked_words", "capital_words",
]

# class of each byte: 0 other, 1 upper case, 2 digit, 3 symbol, 4 punctuation mark, 5 line break
BYTE_CLASS = np.zeros(256, np.uint8)
for _class, _bytes in enumerate([b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+/<=>@[\\]^_`{|}~", b"!\"'(),-.:;?", b"\n\r"], 1):
    BYTE_CLASS[list(_bytes)] = _class


def text_features(text: str | None) -> list[float]:
    """The numbers named in ``FEATURES``; a null text counts as empty."""
    words = (text or "").split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    raw = np.frombuffer(text.encode(), np.uint8)
    upper, digits, symbols, marks, lines = (np.bincount(BYTE_CLASS[raw], minlength=6)[1:] / len(raw)).tolist()
    counts: dict[str, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    again = sum(map(str.__eq__, words, words[1:]))
    marked = sum(not w[-1].isalnum() for w in words)
    capital = sum(map(str.isupper, words))
    return [
        float(np.log1p(n)), len(text) / n, upper, digits, symbols, marks, lines, len(counts) / n, again / n,
        max(counts.values()) / n, marked / n, capital / n,
    ]


@dataclass
class AdditiveModel:
    """Lookup tables over binned features: ``tables[j]`` by the bin of feature j,
    ``pair_tables`` by the bins of two."""

    cuts: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pair_tables: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(self.cuts)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for j, t in enumerate(self.tables):
            total += t[b[:, j]]
        for (j, k), t in self.pair_tables.items():
            total += t[b[:, j], b[:, k]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _steps(gradient: np.ndarray, weight: np.ndarray, splits: int, shrink: float) -> np.ndarray:
    """A tree of ``splits`` splits over one feature's bins, from the sums of
    gradient and weight in each bin: the step for each bin."""
    edges = [0, len(gradient)]
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])

    def fit(i: int | np.ndarray, j: int | np.ndarray) -> np.ndarray:
        return (g[j] - g[i]) ** 2 / (w[j] - w[i] + 1.0)

    for _ in range(splits):
        gains = [
            (float(gain.max()), i + 1 + int(gain.argmax()))
            for i, j in zip(edges, edges[1:])
            if j - i > 1
            for gain in [fit(i, np.arange(i + 1, j)) + fit(np.arange(i + 1, j), j) - fit(i, j)]
        ]
        if not gains or max(gains)[0] <= 1e-9:
            break
        edges = sorted([*edges, max(gains)[1]])
    out = np.empty(len(gradient))
    for i, j in zip(edges, edges[1:]):
        out[i:j] = shrink * (g[j] - g[i]) / (w[j] - w[i] + 1.0)
    return out


def fit_additive_model(
    x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 6, shrink: float = 0.15
) -> AdditiveModel:
    """Cyclic boosting on features ``x`` and labels ``y`` (0 or 1)."""
    y = np.asarray(y, float)
    share = (y.sum() + 1) / (len(y) + 2)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), [np.zeros(len(c) + 1) for c in cuts], {})
    b = model.bins(x)
    total = np.full(len(y), model.base)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, w = errors()
            step = _steps(np.bincount(b[:, j], g, len(table)), np.bincount(b[:, j], w, len(table)), 2, shrink)
            table += step
            total += step[b[:, j]]

    def cells(j: int, k: int, values: np.ndarray) -> np.ndarray:
        shape = len(model.tables[j]), len(model.tables[k])
        return np.bincount(b[:, j] * shape[1] + b[:, k], values, shape[0] * shape[1]).reshape(shape)

    def cross(g: np.ndarray, w: np.ndarray) -> tuple[float, int, int]:
        """The best cut of a pair's bins into four quarters."""
        gs, ws = (np.pad(a.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for a in (g, w))
        gain = sum(
            (part(gs) ** 2) / (part(ws) + 1.0)
            for part in (
                lambda s: s[1:-1, 1:-1],
                lambda s: s[1:-1, -1:] - s[1:-1, 1:-1],
                lambda s: s[-1:, 1:-1] - s[1:-1, 1:-1],
                lambda s: s[-1, -1] - s[1:-1, -1:] - s[-1:, 1:-1] + s[1:-1, 1:-1],
            )
        )
        if not gain.size:
            return 0.0, 0, 0
        i, k = np.unravel_index(int(gain.argmax()), gain.shape)
        return float(gain[i, k]), int(i) + 1, int(k) + 1

    g, w = errors()
    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -cross(cells(*p, g), cells(*p, w))[0])
    model.pair_tables = {p: np.zeros((len(model.tables[p[0]]), len(model.tables[p[1]]))) for p in ranked[:pairs]}
    for _ in range(rounds // 3):
        for (j, k), table in model.pair_tables.items():
            g, w = errors()
            gc, wc = cells(j, k, g), cells(j, k, w)
            gain, i, m = cross(gc, wc)
            if not gain:
                continue
            step = np.zeros_like(table)
            for part in ((slice(None, i), slice(None, m)), (slice(None, i), slice(m, None)), (slice(i, None), slice(None, m)), (slice(i, None), slice(m, None))):
                step[part] = shrink * gc[part].sum() / (wc[part].sum() + 1.0)
            table += step
            total += step[b[:, j], b[:, k]]
    return model


def training_features(docs: DataFrame, labels: DataFrame, label: str, learn: Column, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``max_rows`` labelled documents, those with
    the smallest hashes of their id. Rows without a label or an id don't count."""
    chosen = (
        labels.where(F.col(label).isin(0, 1) & learn)
        .select("doc_id", F.col(label).alias("label"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_text_size(batches):
            rows = [text_features(t) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), b.column("label").cast(pa.float64())], ["x", "y"])

    rows = texts.mapInArrow(features, "x array<double>, y double").toArrow()
    x = np.array(rows.column("x").to_pylist(), float).reshape(-1, len(FEATURES))
    return x, rows.column("y").to_numpy()


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs`` (doc_id, text). Null and
    empty texts are scored by their features, which are all 0."""
    out = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_text_size(batches):
            x = np.array([text_features(t) for t in b.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, out)


def fold(doc_id: Column, parts: int) -> Column:
    """Which of ``parts`` folds a document is in, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def documents_quality(spark: SparkSession, tables_dir: str, max_training_rows: int = 20_000) -> DataFrame:
    """Quality score of every document by a model learned from at most
    ``max_training_rows`` labelled ones; a third of the ids is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    x, y = training_features(docs, read_table(spark, tables_dir, "labels"), "quality", ~held_out, max_training_rows)
    return score_quality(docs, fit_additive_model(x, y)).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
