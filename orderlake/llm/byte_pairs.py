"""Byte-pair encoding and decoding of whole texts, long ones in parallel.

A long text is cut in halves, these again, and so on, whether or not there is a
space to cut at, and the parts are encoded by different tasks. Neighbouring parts
are then put together in pairs, as in a tree. Only ids near a join can be wrong, so
a window around it is encoded anew and grows until its first and last id are those
that the two parts have in the same places.

That makes the whole exact: in byte-pair encoding a row of ids is the encoding of its
bytes if each two neighbours are, and every pair is now found together in a window or
in a part. What the splitting into words looks at, a few characters on either side,
lies within the window too.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import by_text_size, groups_of, read_table
from orderlake.llm.token_files import byte_letters

#: Bytes on each side of a join that a window covers at least: more than four
#: characters, which is as far as the splitting into words looks.
NEAR = 20


class ByteEncoder:
    """Encodes texts with a byte-level tokenizer file, whole or in parts.

    No id holds characters from both sides of a single space, so what stands between
    two of them is encoded once and remembered, up to about ``remembered`` characters."""

    def __init__(self, tokenizer_file: str, remembered: int = 2_000_000):
        # one thread a task: Spark already runs a task on every core
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered = remembered
        self.words: dict[str, bytes] = {}
        self.held = 0
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.whole_strings = [s for s in added.values() if len(s) > 1]
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        self.bytes_of = [b""] * (max(self.tokenizer.get_vocab().values()) + 1)
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes_of[i] = added[i].encode() if i in added else bytes(map(byte_of.__getitem__, token))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # several spaces are one word, so texts that have them are not cut
        split = [[t] if "  " in t or t[-1:] == " " else t.split(" ") for t in texts]
        known = self.words
        self._remember({w for ws in split for w in ws[1:] if w not in known})
        starts = self._ids([ws[0] for ws in split])
        found = [np.frombuffer(b"".join([start, *map(known.__getitem__, ws[1:])]), "<u4") for start, ws in zip(starts, split)]
        if self.held > self.remembered:
            known.clear()
            self.held = 0
        return found

    def _remember(self, words: set[str]) -> None:
        ordered = list(words)
        self.held += sum(map(len, ordered))
        for i in range(0, len(ordered), 10_000):
            part = ordered[i : i + 10_000]
            self.words.update(zip(part, self._ids([" " + w for w in part])))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in found]

    def as_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))

    def halves(self, text: str, longest: int) -> list[str]:
        """``text`` in 2, 4, 8 ... parts of about equal length, ``longest`` at most. No
        cut falls into a special token's string, which the tokenizer takes whole."""
        if len(text) <= longest:
            return [text]
        middle = len(text) // 2
        for s in self.whole_strings:
            at = text.find(s, max(0, middle - len(s) + 1), middle + len(s) - 1)
            if 0 <= at < middle:
                middle = at or len(s)
        if middle == len(text):
            return [text]
        return self.halves(text[:middle], longest) + self.halves(text[middle:], longest)

    def join(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The ids of a text from those of its two parts."""
        reach = 8
        while len(a) and len(b):
            i, j = max(len(a) - reach, 0), min(reach, len(b))
            while i and self._within_character(a[i]):
                i -= 1
            while j < len(b) and self._within_character(b[j]):
                j += 1
            before, after = self.as_bytes(a[i:]), self.as_bytes(b[:j])
            text = (before + after).decode()
            window = self.encode([text])[0]
            # a quote could start a contraction ('s) here that it doesn't start in the text
            starts = not i or len(before) >= NEAR and window[0] == a[i] and text[0] != "'"
            # the last of several spaces may be a word of its own: it must not be half an id
            whole = not text[-1].isspace() or not self._within_character(window[-1])
            ends = j == len(b) or len(after) >= NEAR and window[-1] == b[j - 1] and whole
            if starts and ends:
                return np.concatenate([a[:i], window, b[j:]])
            reach *= 2
        return np.concatenate([a, b])

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        while len(parts) > 1:
            pairs = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = pairs + parts[len(pairs) * 2 :]
        return parts[0]

    def _within_character(self, token: int) -> bool:
        return self.bytes_of[token][0] & 0xC0 == 0x80


@lru_cache(1)
def _encoder(tokenizer_file: str) -> ByteEncoder:
    return ByteEncoder(tokenizer_file)


def encode_texts(docs: DataFrame, tokenizer_file: str, part_chars: int = 16_384) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and ids, the whole text's ids
    as little-endian unsigned 32-bit integers one after the other.

    ids are those of the tokenizer itself, without special tokens at the ends; their
    strings in a text do count as special. Null and empty texts have no ids. Equal and
    null doc_ids are kept apart. Texts above ``part_chars`` characters are encoded in
    parts by several tasks. ``tokenizer_file`` must hold a byte-level vocabulary without
    normalisation and be readable on every executor."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for b in by_text_size(batches):
            ids = encoder.encode([t or "" for t in b.column("text").to_pylist()])
            held = pa.array([x.tobytes() for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*b.drop_columns("text").columns, held], [*b.drop_columns("text").schema.names, "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for b in by_text_size(batches):
            for i, text in enumerate(b.column("text").to_pylist()):
                parts = encoder.halves(text, part_chars)
                rows = b.slice(i, 1).select(["row", "doc_id"]).take(pa.array([0] * len(parts)))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.string())],
                    ["row", "doc_id", "part", "text"],
                )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for group in groups_of(batches, "row"):
            ids = encoder.join_all([np.frombuffer(x, "<u4") for x in group.column("ids").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [group.column("doc_id").slice(0, 1).combine_chunks(), pa.array([ids.tobytes()], pa.binary())], ["doc_id", "ids"]
            )

    rows = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text") > part_chars, F.lit(False))
    short = rows.where(~is_long).mapInArrow(encode, f"doc_id {kind}, ids binary")
    parts = (
        rows.where(is_long).withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(cut, f"row long, doc_id {kind}, part int, text string")
        .repartition("row", "part")
        .mapInArrow(encode, f"row long, doc_id {kind}, part int, ids binary")
    )
    joined = parts.repartition("row").sortWithinPartitions("row", "part").mapInArrow(join, f"doc_id {kind}, ids binary")
    return short.union(joined)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids as :func:`encode_texts` returns them) with the text that
    the ids stand for. Special tokens become their strings, and bytes that form no
    character become U+FFFD. Null ids give a null text."""
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for b in by_text_size(batches, "ids"):
            texts = [
                None if x is None else encoder.as_bytes(np.frombuffer(x, "<u4")).decode(errors="replace")
                for x in b.column("ids").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, text string")


def documents_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents: the number of ids, and hashes of the ids and of
    the decoded text. ``TOKENIZER_DIR`` names the folder of the tokenizer file."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_file)
    return decode_ids(encoded, tokenizer_file).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
