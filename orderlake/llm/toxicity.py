"""Toxicity by a small recurrent network over characters and word windows.

A text is read in overlapping windows of words. Two gated recurrent layers spell
each word, one from its first character and one from its last; what they end with
enters the window together with how much more often training texts labelled toxic
hold the word than others do. Two more layers read the window forwards and
backwards, attention decides which words count, and the window gets a probability.
Inflected and unknown words are thus judged by their spelling. A document scores as its worst window, so a short insult in a very
long text isn't diluted. All layers are trained together here, in numpy, on a
bounded sample of labelled documents.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.common import by_text_size, read_table
from orderlake.llm.quality import fold

WINDOW, STRIDE = 32, 16
#: A longer word is read as several.
WORD = re.compile(r"\w{1,16}")
#: Characters are told apart by their code points modulo 255.
LETTERS = 256
#: Numbers for a word as a whole: its evidence, and 1 (0 where a text has ended).
EVIDENCE = 2
#: A document counts as toxic from this score on.
TOXIC_FROM = 0.3


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def letters_of(words: list[str]) -> np.ndarray:
    """Characters of each word as numbers from 1 on, for both directions of
    reading: (2, words, longest word), with zeros before the first character."""
    longest = max(1, *map(len, words))

    def codes(padded: list[str]) -> np.ndarray:
        points = np.array(padded, f"<U{longest}").view("<u4").reshape(len(words), longest)
        return np.where(points, points % (LETTERS - 1) + 1, 0).astype(np.uint8)

    return np.stack([codes([w.rjust(longest, "\0") for w in words]), codes(words)[:, ::-1]])


def window_starts(n_words: int) -> np.ndarray:
    """Windows start every ``STRIDE`` words; the last one ends with the text."""
    last = max(0, n_words - WINDOW)
    return np.append(np.arange(0, last, STRIDE), last)


def word_evidence(texts: list[list[str]], toxic: np.ndarray, least: int = 4) -> dict[str, float]:
    """Log-odds of being in a toxic text, for telling words that ``least`` texts hold."""
    seen: tuple[Counter, Counter] = Counter(), Counter()
    for t, label in zip(texts, toxic):
        seen[int(label)].update(set(t))
    n_clean, n_toxic = (toxic == 0).sum() + 1, (toxic == 1).sum() + 1
    odds = {
        w: float(np.log((seen[1][w] + 0.5) / n_toxic) - np.log((seen[0][w] + 0.5) / n_clean))
        for w in seen[0].keys() | seen[1].keys()
        if seen[0][w] + seen[1][w] >= least
    }
    return {w: v for w, v in odds.items() if abs(v) > 0.5}


def evidence_rows(evidence: dict[str, float], words: list[str]) -> np.ndarray:
    return np.array([(evidence.get(w, 0.0) / 3, 1.0) for w in words], np.float32)


class WordRows:
    """The numbers that describe each word, remembered from text to text."""

    def __init__(self, describe: Callable[[list[str]], np.ndarray], width: int, remembered: int = 300_000):
        self.describe, self.remembered = describe, remembered
        self.known: dict[str, int] = {}
        self.rows = np.zeros((1024, width), np.float32)

    def numbers(self, words: list[str]) -> np.ndarray:
        """Row numbers of the words in ``rows``; row 0 stands for no word."""
        known = self.known
        if len(known) > self.remembered:
            known.clear()
        new = sorted({w for w in words if w not in known}, key=lambda w: (len(w), w))
        at = len(known) + 1
        if at + len(new) > len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros((at + len(new), self.rows.shape[1]), np.float32)])
        if new:
            self.rows[at : at + len(new)] = self.describe(new)
            known.update(zip(new, range(at, at + len(new))))
        return np.fromiter(map(known.__getitem__, words), np.int32, len(words))

    def windows(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of all windows of all texts, and each text's first window."""
        numbers = self.numbers([w for t in texts for w in t])
        starts, firsts, at = [], [], 0
        for t in texts:
            firsts.append(at)
            at += len(s := window_starts(len(t)))
            starts.append(s)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        first = np.repeat(offsets[:-1], [len(s) for s in starts]) + np.concatenate(starts)
        end = np.repeat(offsets[1:], [len(s) for s in starts])
        places = first[:, None] + np.arange(WINDOW)
        inside = places < end[:, None]
        padded = np.append(numbers, 0)
        return np.where(inside, padded[np.minimum(places, len(numbers))], 0), np.array(firsts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read_steps(a: np.ndarray, u: np.ndarray, kept: list | None = None) -> np.ndarray:
    """States of a gated recurrent layer after each step (steps, units, rows).
    ``a`` is what the inputs add to its gates (steps, 3 x units, rows), ``u`` weighs
    the state before. While inputs add nothing, the first state stays zero."""
    n = u.shape[1]
    h = np.zeros((n, a.shape[2]), a.dtype)
    out = np.empty((len(a), n, a.shape[2]), a.dtype)
    for t, given in enumerate(a):
        c = u @ h
        gates = _sigmoid(given[: 2 * n] + c[: 2 * n])
        z, r = gates[:n], gates[n:]
        new = np.tanh(given[2 * n :] + r * c[2 * n :])
        if kept is not None:
            kept.append((h, z, r, new, c[2 * n :]))
        h = new + z * (h - new)
        out[t] = h
    return out


def steps_gradients(to_h: np.ndarray, u: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients for ``a`` and ``u`` of ``read_steps`` from those for its states."""
    to_a, to_u, carried = np.empty((len(to_h), len(u), to_h.shape[2]), to_h.dtype), np.zeros_like(u), 0
    for t in range(len(to_h) - 1, -1, -1):
        before, z, r, new, c = kept[t]
        e = carried + to_h[t]
        e_new = e * (1 - z) * (1 - new * new)
        e_z = e * (before - new) * z * (1 - z)
        e_r = e_new * c * r * (1 - r)
        to_a[t] = np.concatenate([e_z, e_r, e_new])
        through = np.concatenate([e_z, e_r, e_new * r])
        to_u += through @ before.T
        carried = e * z + u.T @ through
    return to_a, to_u


class SpellingNetwork:
    """Recurrent layers in both directions over the characters of words and over
    the words of windows, attention over the latter and a logistic output."""

    def __init__(self, units: int = 8, spelled: int = 4, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.units, self.spelled = units, spelled
        self.p: dict[str, np.ndarray] = {"out": rng.normal(0, 0.3, 2 * units), "bias": np.zeros(1), "look": rng.normal(0, 0.3, 2 * units)}
        for d in "fb":
            self.p[f"w{d}"] = rng.normal(0, 0.5, (3 * units, EVIDENCE + 2 * spelled))
            self.p[f"u{d}"] = rng.normal(0, units**-0.5, (3 * units, units))
            self.p[f"letters{d}"] = rng.normal(0, 0.5, (LETTERS, 3 * spelled))
            self.p[f"letters{d}"][0] = 0
            self.p[f"spell{d}"] = rng.normal(0, spelled**-0.5, (3 * spelled, spelled))
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def spell(self, letters: np.ndarray, kept: dict[str, list] | None = None) -> np.ndarray:
        """What the layers over characters end with (words, 2 x spelled)."""
        ends = [
            read_steps(self.p[f"letters{d}"][codes.T].transpose(0, 2, 1), self.p[f"spell{d}"], None if kept is None else kept[d])[-1]
            for d, codes in zip("fb", letters)
        ]
        return np.concatenate(ends).T

    def _read(self, x: np.ndarray, kept: dict[str, list] | None = None) -> np.ndarray:
        """States of both layers at each word of ``x`` (steps, inputs, windows)."""
        f = read_steps(self.p["wf"] @ x, self.p["uf"], None if kept is None else kept["f"])
        b = read_steps(self.p["wb"] @ x[::-1], self.p["ub"], None if kept is None else kept["b"])
        return np.concatenate([f, b[::-1]], axis=1)

    def _attend(self, h: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        looks = np.einsum("tub,u->tb", h, self.p["look"]) + np.where(present, 0, -1e4).astype(np.float32)
        share = np.exp(looks - looks.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tub,tb->ub", h, share)
        return share, pooled, _sigmoid(self.p["out"] @ pooled + self.p["bias"])

    def score(self, rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Probability of each window of ``numbers`` (windows, steps), which name
        ``rows`` of evidence and spelling."""
        x = rows[numbers].transpose(1, 2, 0).copy()
        return self._attend(self._read(x), x[:, EVIDENCE - 1] > 0)[2]

    def gradients(self, evidence: np.ndarray, letters: np.ndarray, numbers: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over windows with labels ``y``. Words
        without letters, such as row 0, are spelled as zeros."""
        n, read, spelled = self.units, {"f": [], "b": []}, {"f": [], "b": []}
        x = np.concatenate([evidence, self.spell(letters, spelled)], axis=1)[numbers].transpose(1, 2, 0).copy()
        h = self._read(x, read)
        share, pooled, p = self._attend(h, x[:, EVIDENCE - 1] > 0)
        error = (p - y) / len(y)
        g = {"out": pooled @ error, "bias": np.array([error.sum()])}
        to_pooled = np.outer(self.p["out"], error)
        to_share = np.einsum("tub,ub->tb", h, to_pooled)
        to_looks = share * (to_share - (share * to_share).sum(axis=0))
        g["look"] = np.einsum("tub,tb->u", h, to_looks)
        to_h = share[:, None] * to_pooled + to_looks[:, None] * self.p["look"][None, :, None]
        to_a, g["uf"] = steps_gradients(to_h[:, :n], self.p["uf"], read["f"])
        to_b, g["ub"] = steps_gradients(to_h[::-1, n:], self.p["ub"], read["b"])
        g["wf"] = np.matmul(to_a, x.transpose(0, 2, 1)).sum(axis=0)
        g["wb"] = np.matmul(to_b, x[::-1].transpose(0, 2, 1)).sum(axis=0)
        to_x = (self.p["wf"].T @ to_a + (self.p["wb"].T @ to_b)[::-1])[:, EVIDENCE:]
        words = numbers.T.ravel()
        to_spelled = np.stack([np.bincount(words, to_x[:, i].ravel(), len(evidence)) for i in range(2 * self.spelled)]).astype(x.dtype)
        for i, (d, codes) in enumerate(zip("fb", letters)):
            to_ends = np.zeros((codes.shape[1], self.spelled, len(codes)), x.dtype)
            to_ends[-1] = to_spelled[i * self.spelled : (i + 1) * self.spelled]
            to_gates, g[f"spell{d}"] = steps_gradients(to_ends, self.p[f"spell{d}"], spelled[d])
            seen = codes.T.ravel()
            g[f"letters{d}"] = np.stack([np.bincount(seen, to_gates[:, k].ravel(), LETTERS) for k in range(3 * self.spelled)], axis=1)
            g[f"letters{d}"][0] = 0
        return g

    def train(self, evidence: np.ndarray, letters: np.ndarray, numbers: np.ndarray, y: np.ndarray, steps: int = 500, batch: int = 96, rate: float = 0.01, decay: float = 0.005, seed: int = 6) -> None:
        """Adam on random batches of windows; weights shrink by ``decay`` each step,
        so that the layers over characters don't learn single words by heart."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for i in range(1, steps + 1):
            chosen = rng.integers(0, len(y), min(batch, len(y)))
            words, places = np.unique(numbers[chosen], return_inverse=True)
            places = places.reshape(len(chosen), -1)
            for k, g in self.gradients(evidence[words], letters[:, words], places, y[chosen]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                step = rate * (mean[k] / (1 - 0.9**i)) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-7)
                self.p[k] -= (step + decay * self.p[k]).astype(np.float32)


class ToxicityModel:
    """Evidence and network, with the rows of words met lately."""

    def __init__(self, evidence: dict[str, float], network: SpellingNetwork):
        self.evidence, self.network = evidence, network
        self.words = WordRows(self.describe, EVIDENCE + 2 * network.spelled)

    def describe(self, words: list[str], at_once: int = 4096) -> np.ndarray:
        """Evidence and spelling of words sorted by length."""
        parts = [words[i : i + at_once] for i in range(0, len(words), at_once)]
        return np.concatenate([np.concatenate([evidence_rows(self.evidence, w), self.network.spell(letters_of(w))], axis=1) for w in parts])

    @classmethod
    def fit(cls, texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
        """Learn from whole texts and their labels (0 or 1). Near copies of a
        text count once. Labels are for texts, so a toxic text teaches its most
        suspicious window, another text its most suspicious one and two others."""
        read = [words_of(t) for t in texts]
        seen: set[int] = set()
        own = []
        for i, t in enumerate(read):
            marks = sorted({zlib.crc32(" ".join(t[k : k + 5]).encode()) for k in range(max(1, len(t) - 4))})[:3]
            if not seen.intersection(marks):
                own.append(i)
            seen.update(marks)
        read, toxic = [read[i] for i in own], np.asarray(toxic)[own]
        evidence = word_evidence(read, toxic)
        network = SpellingNetwork()
        if 0 < toxic.sum() < len(toxic):
            rng = np.random.default_rng(7)
            words = WordRows(partial(evidence_rows, evidence), EVIDENCE)
            numbers, firsts = words.windows(read)
            suspicion = np.maximum(words.rows[:, 0], 0)[numbers].sum(axis=1)
            chosen, labels = [], []
            for i, j, label in zip(firsts, [*firsts[1:], len(numbers)], toxic):
                worst = i + int(suspicion[i:j].argmax())
                picks = [worst] if label else [worst, *rng.integers(i, j, 2)]
                chosen += picks
                labels += [int(label)] * len(picks)
            network.train(words.rows, letters_of(["", *words.known]), numbers[chosen], np.array(labels, np.float32))
        else:  # one label only: nothing to tell apart
            network.p["out"][:] = 0
            network.p["bias"][:] = 4 if toxic.sum() else -4
        return cls(evidence, network)

    def window_scores(self, texts: list[list[str]], at_once: int = 2048) -> tuple[np.ndarray, np.ndarray]:
        """Scores of all windows of texts given as words (0 without any), and each
        text's first window."""
        numbers, firsts = self.words.windows(texts)
        scores = np.zeros(len(numbers))
        for i in range(0, len(numbers), at_once):
            some = numbers[i : i + at_once]
            scores[i : i + at_once] = np.where(some[:, 0] > 0, self.network.score(self.words.rows, some), 0)
        return scores, firsts

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The score of each text's worst window."""
        return np.maximum.reduceat(*self.window_scores([words_of(t) for t in texts]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, max_rows: int = 3600, max_chars: int = 20_000) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled documents, a third of them toxic if
    there are so many, each of at most ``max_chars`` characters."""
    known = labels.where(F.col("doc_id").isNotNull() & (F.lit(True) if learn is None else learn)).dropDuplicates(["doc_id"])
    parts = [
        known.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        for label, n in ((1, max_rows // 3), (0, max_rows - max_rows // 3))
    ]
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars).join(parts[0].union(parts[1]), "doc_id")
    rows = texts.select("doc_id", "text", "toxic").limit(2 * max_rows).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return ToxicityModel.fit(rows.column("text").to_pylist(), rows.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs``, which has text, and toxicity (0 to 1) last. Null,
    empty and wordless texts score 0. A column already named toxicity is replaced."""
    kept = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_text_size(batches):
            yield b.append_column("toxicity", pa.array(model.score(b.column("text").to_pylist())))

    return kept.mapInArrow(score, T.StructType([*kept.schema, T.StructField("toxicity", T.DoubleType())]))


def documents_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a network that never saw the labels of a
    quarter of the ids (held_out)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
