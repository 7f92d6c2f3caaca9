"""Token ids of a corpus as binary files.

The corpus is cut by document id into files. A file holds the ids of its
documents one after the other, ready to be mapped into memory, and the places
where documents begin and the document ids as Elias-Fano sequences:

    bytes 0-7     the letters TOKENS01
    bytes 8-31    three 64-bit numbers: bytes of an id (2 or 4), ids, documents without an id
    then          the ids, the document starts (one more than documents, the last
                  is the number of ids), the document ids; a final line feed

All numbers are little-endian. The files are in document order by the two numbers in
their names, that of the task and that of the file within it (part-00012-...-c003);
documents without an id come first.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlake.llm.common import by_text_size, new_folder, read_table, save_step
from orderlake.llm.elias_fano import EliasFano

MAGIC = b"TOKENS01"
HEAD = struct.Struct("<8sqqq")
#: Spark's names: the number of the task, then that of the file, which gains digits from 1,000 on
FILE_NAME = r"part-(\d+)-[^/]*-c(\d+)[^/]*$"


# letters that normalisation leaves as they are but for their case, then marks that form no token with them
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*#$%&|]*)")


def byte_letters() -> dict[int, str]:
    """The letters that stand for bytes in byte-level vocabularies: printable
    Latin-1 characters for themselves, the other bytes from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {b: chr(b if b in shown else next(hidden)) for b in range(256)}


class WordEncoder:
    """Encodes texts word by word and remembers words.

    The tokenizer must never form a token across a space, tab or line break,
    as those that drop white space don't; then the ids of a text are those of
    its words. Plain words go straight to the tokenizer's model where that is
    found to give the same ids as the whole tokenizer. About ``remembered``
    words are kept."""

    def __init__(self, tokenizer_file: str, remembered: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.letters = byte_letters()
        self.remembered = remembered
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        probes = ["The", "tokenisation", "Für", "éthère", "AÑO", "xqzjv"]
        self.direct = [self._letters_ids(w.lower()) for w in probes] == self._full(probes)

    def _bytes(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.kind.itemsize == 2 else 'I'}", *ids)

    def _full(self, words: list[str]) -> list[bytes]:
        return [self._bytes(e.ids) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _letters_ids(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return self._bytes([t.id for t in self.model.tokenize(word)])

    def _part(self, part: str, letters: bool) -> bytes:
        if (ids := self.parts.get(part)) is None:
            ids = self.parts[part] = self._letters_ids(part) if letters else self._full([part])[0]
        return ids

    def _learn(self, words: list[str]) -> None:
        others = []
        for w in words:
            if self.direct and (m := PLAIN.fullmatch(w)):
                self.words[w] = self._part(m[1].lower(), True) + (self._part(m[2], False) if m[2] else b"")
            else:
                others.append(w)
        for i in range(0, len(others), 10_000):
            part = others[i : i + 10_000]
            self.words.update(zip(part, self._full(part)))

    def encode(self, texts: list[str | None], end_id: int) -> list[bytes]:
        """The ids of each text and ``end_id``, as bytes of type ``kind``."""
        words = [_split(t or "") for t in texts]
        end, known = self._bytes([end_id]), self.words
        self._learn(list({w for ws in words for w in ws if w not in known}))
        out = [b"".join(map(known.__getitem__, ws)) + end for ws in words]
        for held in (self.words, self.parts):
            if len(held) > self.remembered:
                held.clear()
        return out


def _split(text: str) -> list[str]:
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


@lru_cache(1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def pack_file(doc_ids: list[int | None], ids: list[bytes], kind: np.dtype) -> bytes:
    """One file's bytes, without the final line feed. ``doc_ids`` ascend, nulls first."""
    starts = np.concatenate([[0], np.cumsum([len(x) // kind.itemsize for x in ids])])
    known = np.array([d for d in doc_ids if d is not None], np.int64)
    head = HEAD.pack(MAGIC, kind.itemsize, int(starts[-1]), len(doc_ids) - len(known))
    return b"".join([head, *ids, EliasFano.encode(starts).to_bytes(), EliasFano.encode(known).to_bytes()])


def unpack_file(data: bytes) -> tuple[list[int | None], EliasFano, np.ndarray]:
    """Document ids, document starts and the ids of a file's bytes."""
    view = memoryview(data)
    magic, width, n_ids, without = HEAD.unpack_from(view)
    if magic != MAGIC:
        raise ValueError("not a token file")
    ids = np.frombuffer(view, f"<u{width}", n_ids, HEAD.size)
    starts, at = EliasFano.read(view, HEAD.size + width * n_ids)
    known, _ = EliasFano.read(view, at)
    return [None] * without + known.values().tolist(), starts, ids


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, file_bytes: int = 16 << 20
) -> None:
    """Encode the whole text of every row of ``docs`` (doc_id, text), each with
    ``end_id`` after it, into files of about ``file_bytes`` of ids below ``path``.

    A null or empty text has the end id alone. Rows with equal doc_id lie next
    to each other in the order of a hash of their text. An empty table writes
    no documents. ``tokenizer_file`` must be readable on every executor."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        held = 0
        for b in by_text_size(batches, max_bytes=2 << 20):
            doc_ids += b.column("doc_id").to_pylist()
            ids += (new := encoder.encode(b.column("text").to_pylist(), end_id))
            held += sum(map(len, new))
            if held >= file_bytes:
                yield pa.RecordBatch.from_arrays([pa.array([pack_file(doc_ids, ids, encoder.kind)], pa.binary())], ["file"])
                doc_ids, ids, held = [], [], 0
        if doc_ids:
            yield pa.RecordBatch.from_arrays([pa.array([pack_file(doc_ids, ids, encoder.kind)], pa.binary())], ["file"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    files = (
        ordered.repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
        .mapInArrow(encode, "file binary")
    )
    # Spark's text writer commits whole files and copies a string's bytes as they are
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files below ``path``: doc_id, start (ids of
    all documents before it), n_tokens, ids_crc32 (of the ids as unsigned
    little-endian 32-bit numbers), file and nth, its place in the file."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for file, content in zip(b.column("path"), b.column("content")):
                doc_ids, starts, ids = unpack_file(content.as_py())
                at = starts.values()
                crcs = [zlib.crc32(ids[i:j].astype("<u4").tobytes()) for i, j in zip(at[:-1].tolist(), at[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([file.as_py()] * len(doc_ids), pa.string()), pa.array(range(len(doc_ids)), pa.int64()),
                        pa.array(doc_ids, pa.int64()), pa.array(at[:-1], pa.int64()), pa.array(np.diff(at), pa.int64()),
                        pa.array(crcs, pa.int64()),
                    ],
                    names=["file", "nth", "doc_id", "start_in_file", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    docs = save_step(
        files.select("path", "content").mapInArrow(
            decode, "file string, nth long, doc_id long, start_in_file long, n_tokens long, ids_crc32 long"
        ),
        "token-index",
    )
    # one row per file: files are large, so this table stays small
    totals = docs.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    task, number = (F.regexp_extract("file", FILE_NAME, i).cast("long") for i in (1, 2))
    before = totals.select(
        F.col("file").alias("of"), (F.sum("n").over(W.orderBy(task, number)) - F.col("n")).alias("ids_before")
    )
    return docs.join(before, F.col("file") == F.col("of")).select(
        "doc_id", (F.col("ids_before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32", "file", "nth"
    )


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents to token files and read their index back.
    ``TOKENIZER_DIR`` names the folder of the tokenizer file."""
    path = new_folder(spark, "token-files")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
