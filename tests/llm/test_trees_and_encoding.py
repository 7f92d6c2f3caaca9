"""The conversation tree, the Merkle manifest and byte-pair encoding against plain
versions. All rows are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import prefix_tree
from orderlake.llm.byte_pairs import ByteEncoder, decode_ids, encode_texts
from orderlake.llm.merkle_manifest import build_manifest, fold, proof_hash, row_hash
from orderlake.llm.prefix_tree import conversation_tree


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# ---- conversation tree

TURNS = "conv_id long, turn long, role string, text string, depth int, key string"


def plain_tree(conversations):
    members, saved, leaves = defaultdict(list), Counter(), Counter()
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = Counter(way[:-1] for way in members if way)
    for way, held in members.items():
        for d in range(len(way) + 1):
            saved[way[:d]] += (len(held) - 1) * len(way[-1][1]) if way else 0
            leaves[way[:d]] += way not in children
    return Counter(
        (
            held[0], len(way), members[way[:-1]][0] if way else None, len(held), children[way], leaves[way], saved[way],
            sha(",".join(str(c) for c in held if conversations[c] == way)),
        )
        for way, held in members.items()
    )


@pytest.mark.parametrize("shard", [4096, 3])  # with 3, most nodes are found in several shards
def test_conversation_tree_against_plain_version(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_tree, "SHARD", shard)
    rng = random.Random(3)
    conversations = {
        c: tuple((rng.choice(["user", "bot", ""]), rng.choice(["hi", "höhe", ""])) for _ in range(rng.choice([1, 2, 3, 5])))
        for c in range(0, 120, 3)
    }
    conversations |= {c: (("user", "the same"),) * 2 for c in range(200, 240)} | {300: (("user", "long"),) * 90}
    rows = [
        (c, i if i else None, role or None, text or None, 1, "a clashing name")
        for c, turns in conversations.items() for i, (role, text) in enumerate(turns)
    ]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", 1, "")], TURNS)
    alone = spark.createDataFrame([(7,), (0,), (None,)], "conv_id long")
    got = Counter(tuple(r) for r in conversation_tree(turns, alone).collect())
    assert got == plain_tree(conversations | {7: ()})
    assert conversation_tree(turns.limit(0)).count() == 0


# ---- Merkle manifest

ROWS = "doc_id long, source string, lang string, n_chars long, text string, tree string, nth int"


def plain_manifest(rows, fan_out):
    """leaf, subroot, root and hash of the proof for every row."""

    def grow(level):
        proofs, at = ["" for _ in level], list(range(len(level)))
        while len(level) > 1:
            for k, i in enumerate(at):
                start = i // fan_out * fan_out
                proofs[k] += "".join(level[start:i] + level[i + 1 : start + fan_out])
                at[k] = i // fan_out
            level = [sha("".join(level[i : i + fan_out])) for i in range(0, len(level), fan_out)]
        return level[0], proofs

    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [grow([x[2] for x in sorted(groups[s])]) for s in names]
    root, tops = grow([top for top, _ in trees])
    return Counter(
        (x[0] and x[1] or (0 if x[0] else None), x[2], top, root, sha(proof + rest))
        for s, (top, proofs), rest in zip(names, trees, tops)
        for x, proof in zip(sorted(groups[s]), proofs)
    )


@pytest.mark.parametrize("fan_out", [2, 16])
def test_manifest_against_plain_version(spark, fan_out):
    rows = [(i, ["web", "é", None, "zz"][i % 4 if i % 3 else 0], "de", i, f"Text {i} ü", "clash", 1) for i in range(150)]
    rows += [(None, "web", None, None, None, None, None), (500, "alone", "", 0, "", "", 0), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, ROWS)
    found = build_manifest(docs, keep=["tree"], fan_out=fan_out)
    got = found.select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("proof"))).collect()
    assert Counter(tuple(r) for r in got) == plain_manifest(rows, fan_out)
    assert found.where(fold(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    other = row_hash(F.lit("another row"))
    assert found.where(fold(other, F.col("proof")) == F.col("root")).count() == 0
    assert found.where("tree = 'clash'").count() == 152


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, "a", "b", 2, "c", "", 0)], ROWS)
    row = build_manifest(docs).first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert build_manifest(docs.limit(0)).count() == 0


# ---- byte-pair encoding

PARTS = ["a", "ab", "the", " ", "  ", "\n", "\t", "'", "'s", "'ll", "l", "s", "1", "23", "!", "...", "é", "漢", "🙂", " ", "<|endoftext|>", "|>"]


def test_joined_parts_equal_the_whole(tokenizer_file):
    encoder, rng = ByteEncoder(tokenizer_file), random.Random(8)
    for _ in range(1500):
        some = rng.sample(PARTS, rng.choice([2, 4, len(PARTS)]))
        text = "".join(rng.choice(some) for _ in range(rng.choice([20, 300]))) + rng.choice(some) * rng.choice([0, 200])
        parts = encoder.halves(text, rng.choice([7, 40]))
        assert "".join(parts) == text
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text])[0].tolist() == whole
        assert encoder.join_all(encoder.encode(parts)).tolist() == whole
        assert encoder.as_bytes(np.array(whole)).decode() == encoder.tokenizer.decode(whole, skip_special_tokens=False)


def test_encoding_and_decoding_of_documents(spark, tokenizer_file):
    encoder, rng = ByteEncoder(tokenizer_file), random.Random(9)
    unsplit = "".join(rng.choice("abcxyz") for _ in range(20_000))
    texts = [None, "", "one two", "one two", " " * 5000 + "x", unsplit, unsplit, "Grüße, 漢字! " * 900]
    docs = spark.createDataFrame([(i or None, t, 1, b"clash") for i, t in enumerate(texts)], "doc_id long, text string, row int, ids binary")
    found = decode_ids(encode_texts(docs, tokenizer_file, part_chars=1000), tokenizer_file).collect()
    expected = Counter((i or None, np.array(encoder.tokenizer.encode(t or "").ids, "<u4").tobytes(), t or "") for i, t in enumerate(texts))
    assert Counter((r.doc_id, bytes(r.ids), r.text) for r in found) == expected
    assert encode_texts(docs.limit(0), tokenizer_file).count() == 0
