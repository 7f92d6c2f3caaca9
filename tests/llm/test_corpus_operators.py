"""Corpus operators on small rows made up here, against brute-force versions,
exact round trips and held-out labels. All texts are invented for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import (
    bwt, decontamination, elias_fano, main_text, quality, repeated_bytes, sentence_spans, shingle_join, source_mixing,
    toxicity, vector_search,
)

DOCS = "doc_id long, text string, source string, text_key string"


def words(rng, n):
    return " ".join(rng.choice(["lor", "mip", "dax", "tov", "wug"]) + rng.choice("abcdefghij") * 2 for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = words(rng, 90)
    near = base.replace(base.split()[44], "changed", 1)
    passage = words(rng, 80)
    return [base, base, near, None, "", "one", "one", words(rng, 20) + " " + passage, passage + ". " + words(rng, 30), words(rng, 3000), "ab " * 400]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["a", "b", None][i % 3], "a clashing name") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0], "a", None), rows[7]], DOCS)


def test_elias_fano_round_trip():
    rng = np.random.default_rng(1)
    for values in ([], [0], [5, 5, 5], [-7, 0, 1 << 40], np.sort(rng.integers(0, 10**6, 3000)).tolist()):
        coded = elias_fano.EliasFano.encode(np.array(values, np.int64))
        again, end = elias_fano.EliasFano.read(memoryview(coded.to_bytes()))
        assert again.values().tolist() == values and [again[i] for i in range(len(values))] == values
        assert end == len(coded.to_bytes())


def test_repeated_starts_against_counting():
    rng = np.random.default_rng(2)
    for letters in (1, 2, 4):
        parts = [bytes(rng.integers(97, 97 + letters, int(rng.integers(5, 60))).astype(np.uint8)) for _ in range(9)]
        counts = Counter(p[i : i + 5] for p in parts for i in range(len(p) - 4))
        expected = [c for p in parts for c in [*(counts[p[i : i + 5]] > 1 for i in range(len(p) - 4)), *[False] * 5]]
        weights = np.array([w for p in parts for w in [1] * (len(p) - 4) + [0] * 5])
        text = np.frombuffer(b"".join(p + b"\xff" for p in parts), np.uint8)
        assert bwt.repeated_starts(text, weights, 5).tolist() == expected


def removed_by_counting(texts, length):
    raw = [(t or "").encode() for t in texts]
    counts = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = {k for i in range(len(r) - length + 1) if counts[r[i : i + length]] > 1 for k in range(i, i + length)}
        out.append((len(r), hashlib.sha256(bytes(b for i, b in enumerate(r) if i not in gone)).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("together", [1000, 1])  # with 1, every differing stretch is filed anew by longer parts
def test_repeated_bytes_against_counting(docs, monkeypatch, together):
    monkeypatch.setattr(repeated_bytes, "TOGETHER", together)
    got = repeated_bytes.remove_repeated_bytes(docs, 120).collect()
    expected = removed_by_counting([r.text for r in docs.collect()], 120)
    assert Counter((r.n_bytes, hashlib.sha256(r.kept).hexdigest()) for r in got) == expected
    assert repeated_bytes.remove_repeated_bytes(docs.limit(0), 120).count() == 0


def test_only_windows_that_may_be_shared_are_transformed():
    rng = np.random.default_rng(6)
    anchor, *sides = (bytes(rng.integers(97, 123, n).astype(np.uint8)) for n in (32, *[88] * 8))
    a, b, c, d, e, f, g, h = sides
    # the second agrees with the first on 40 bytes before and 60 after the anchor; the others share the anchor alone, or one side
    whole = [a + anchor + b, c[:48] + a[48:] + anchor + b[:60] + d[60:], e + anchor + f, g + anchor + b[:30] + h[30:]]
    rows = [{"core": 1, "n": 89, "anchor": 88, "data": w} for w in whole] + [{"core": 2, "n": 89, "anchor": 88, "data": whole[0]}]
    got = repeated_bytes.comparable_windows(rows, 120)
    shared = [i for i in range(89) if whole[0][i : i + 120] == whole[1][i : i + 120]]
    assert shared == list(range(48, 61))
    for i, j in got[:2]:
        assert i <= 48 and 61 <= j and j - i < 13 + 2 * repeated_bytes.CONTEXT_STEP
    assert all(i >= j for i, j in got[2:])


def test_near_duplicates_against_all_pairs(docs):
    hashes = shingle_join.WordHashes()
    rows = [(r.doc_id, r.text, set(shingle_join.shingle_hashes(r.text, hashes).tolist())) for r in docs.collect()]
    links = [[j for j, o in enumerate(rows) if i != j and r[2] and len(r[2] & o[2]) >= 0.8 * len(r[2] | o[2])] for i, r in enumerate(rows)]
    got = shingle_join.near_duplicate_classes(docs).collect()
    assert Counter((r.doc_id, r.links) for r in got) == Counter((r[0], len(x)) for r, x in zip(rows, links))
    assert {r.doc_id: r.class_id for r in got if r.doc_id in (0, 1, 2, 3, 5, 6)} == {0: 0, 1: 0, 2: 0, 3: 3, 5: 5, 6: 5}
    kept = shingle_join.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    # the copy without an id comes first in its class; texts without words stay
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in kept.collect()) == [(False, 0), (True, 3), (True, 4), (True, 5), (True, 7), (True, 8), (True, 9), (True, 10)]


def test_benchmark_items_are_found_wherever_they_stand(spark):
    rng = random.Random(8)
    items = [(i, words(rng, n)) for i, n in enumerate([3, 7, 11, 26, 57])] + [(9, None), (10, "")]
    clean = [words(rng, 150) for _ in range(5)]
    held = [(100 * i + k, f"{words(rng, k)} {t} {words(rng, 9)}") for i, t in items[:5] for k in range(6)]
    edited = items[4][1].replace(items[4][1].split()[50], "other", 1)
    rows = [*held, (900, edited), *((1000 + i, t) for i, t in enumerate([*clean, None, ""]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("leaks", F.lit("replaced"))
    for block in (20_000, 2):
        found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), block_items=block)
        got = {r.doc_id: {x.item_id for x in r.leaks} for r in found.collect()}
        assert all(k // 100 in got[k] for k, _ in held) and got[900] == {4}
        assert all(not got[1000 + i] for i in range(7))


def test_repeated_passages_keep_their_first_place(spark):
    rng = random.Random(5)
    passage = ". ".join(words(rng, 12) for _ in range(6)) + "."
    rows = [(3, f"Own start here. {passage}"), (1, f"{passage} Own end."), (2, words(rng, 40)), (4, None), (5, "")]
    got = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[1][1] and got[3].text == "Own start here." and got[3].removed_sentences == 6
    assert (got[2].text, got[4].text, got[5].text) == (rows[2][1], None, "")


def test_passages_of_short_lines_or_long_sentences_are_found(spark):
    rng = random.Random(12)
    lines = "\n".join(words(rng, 2) for _ in range(40))  # no two lines have 80 characters
    unbroken = words(rng, 51)
    rows = [
        (1, f"{words(rng, 9)}.\n{lines}\n{words(rng, 9)}"), (2, f"{words(rng, 30)}.\n{lines}\nOwn end"),
        (3, f"{words(rng, 25)} {unbroken} {words(rng, 25)}"), (4, f"{words(rng, 40)} {unbroken}  {words(rng, 3)}"),
        (5, f"{'a' * 90}.\nOwn line here."), (6, f"{'a' * 90}.\nAnother line."),
    ]
    got = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].text == rows[i - 1][1] for i in (1, 3, 5, 6))  # one repeated sentence is no passage
    assert got[2].text == rows[1][1].replace(f"{lines}\n", "") and got[2].removed_sentences == 40
    assert len(got[4].text.split()) <= 94 - sentence_spans.RUN_WORDS and got[4].text.startswith(rows[3][1][:200])
    for n in range(40):  # wherever a passage of 51 words stands, its copies share a run
        runs = [{c for *_, c in sentence_spans.word_runs(f"{words(rng, n)} {unbroken} {words(rng, k)}")} for k in (0, 35)]
        assert runs[0] & runs[1]


def test_mix_meets_targets_and_repeats_itself(docs):
    def run():
        return source_mixing.mix_sources(docs, range_rows=2).collect()

    got = run()
    assert len(got) == docs.count() and Counter(map(tuple, got)) == Counter(map(tuple, run()))
    total = sum(r.size for r in got)
    by_source = {s: [r for r in got if r.source == s] for s in ("a", "b", None)}
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(1.5 * total)
    for rows in by_source.values():
        assert sum(r.taken for r in rows) == pytest.approx(rows[0].target, abs=1) and rows[0].target <= 2 * rows[0].source_size + 1e-6
        assert all(r.taken <= 2 * r.size for r in rows)
    assert source_mixing.mixed_documents(docs).columns == docs.columns


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 8))
    x[200:260] = x[0]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None]), (None, [1.0] * 8), rows[5]]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest_vectors(df, F.col("vec_id") % 50 == 0, window=100).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert sorted(got) == [0, 50, 100, 150, 200, 250]
    for q, found in got.items():
        scores = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:5]
        assert [i for _, i, _ in sorted(found)] == best and np.allclose([s for *_, s in sorted(found)], scores[best])


def test_curves_are_added_until_neighbours_are_found(spark):
    x = np.random.default_rng(6).normal(size=(3000, 32))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in vector_search.nearest_vectors(df, F.col("vec_id") % 20 == 0, curves=3, window=100).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = {(q, i) for q in range(0, 3000, 20) for i in np.argsort(-(unit @ unit[q]))[1:6].tolist()}
    assert len(found & true) >= 0.9 * len(true)


def test_main_text_of_pages(spark):
    html = (
        "<html><head><title>no</title><script>var t='</p>';</script></head><body><header>top</header><nav><ul><li>menu</ul></nav>"
        "<div class='ad'>Buy, buy, buy!</div><article><h1>Head &amp; line</h1><p>First <b>part</b>,\n still<br>first.<p>Short.</article>"
        "<section id=comments><p>A reader says, this is so long, and so punctuated, that it might pass.</p></section><footer>end</footer>"
    )
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<p>Open &lt;end"), (5, "u", "no tags, just text.")]
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1][0] == "Head & line\n\nFirst part, still first.\n\nShort."
    assert got[2] == got[3] == ("", 0) and got[4][0] == "Open <end" and got[5][0] == "no tags, just text."


LONG_PARTS = [f"So it goes, on and on, {k}. " + "More of it, as ever. " * 9 + "End." for k in range(6)]


@pytest.mark.parametrize("holder", ["article", "main", "div id=related", "body"])
def test_names_within_the_article_drop_nothing(holder):
    named = (
        "<h2 id='related-work'>Related</h2><h2 id=search-engines>Search</h2><section id=social-impact><p>Social.</p></section>"
        "<p class=notice>Notice.</p><p title='it's fine'>Not lost.</p><p title='a > b' title=x>Nor this.</p><p class='comments'>Me too!</p>"
    )
    expected = [*LONG_PARTS, "Related", "Search", "Social.", "Notice.", "Not lost.", "Nor this."]
    if holder == "body":  # no element but the page holds the text, so side parts can't be told from it
        expected = [t for t in expected if t not in ("Social.", "Notice.")]
    page = f"<div class=sidebar><p>Side, side.</p></div><{holder}>{''.join(f'<p>{t}' for t in LONG_PARTS)}{named}</{holder.split()[0]}><div class=cookies>Cookies, sorry.</div>"
    assert main_text.main_text(page).split("\n\n") == expected


def test_ratios_find_the_article_on_a_page_without_any_names():
    text = "".join(f"<p>{t}</p>" for t in LONG_PARTS)
    page = f"<div><div><ul><li>Home<li>News<li>Sport</ul></div><table><tr><td>{text}<td>Weather<td>Stars</table><div>Imprint</div></div>"
    assert main_text.main_text(page).split("\n\n") == LONG_PARTS


@pytest.mark.parametrize("holder", ["article", "main", "div"])
def test_short_parts_of_a_long_article_stay(holder):
    long = ["So it goes, on and on. " * 17 + str(i) for i in range(20)]
    parts = [
        "<header><h1>Headline</h1></header>", *(f"<p>{t}</p>" for t in long), "<ul><li>one<li>two</ul>", "<blockquote><p>Quoted.</p></blockquote>",
        "<figure><img src=a><figcaption>Caption</figcaption></figure>", "<section id=end><p>Last words.</p></section>",
    ]
    if holder == "div":
        parts[0] = "<div><h1>Headline</h1></div>"  # a header outside article and main is the page's
    page = f"<body><div><ul><li>Home<li>News</ul></div><{holder}>{''.join(parts)}<nav>next</nav><div class=ad>Buy!</div></{holder}><div><ul><li>Imprint</ul></div>"
    assert main_text.main_text(page).split("\n\n") == ["Headline", *(t.strip() for t in long), "one", "two", "Quoted.", "Caption", "Last words."]
    assert main_text.main_text("<div><ul><li>Home</ul></div><article>Bare text, long enough.<ul><li>one</ul></article>") == "Bare text, long enough.\n\none"


def test_additive_model_learns_a_pair(spark):
    rng = np.random.default_rng(9)
    x = rng.uniform(size=(3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive_model(x[:2000], y[:2000], rounds=60)
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
    empty = quality.score_quality(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), quality.fit_additive_model(np.zeros((0, 12)), np.zeros(0)))
    assert all(0 <= r.score <= 1 for r in empty.collect())


def test_network_gradients_match_differences():
    net, rng = toxicity.SpellingNetwork(3, 2), np.random.default_rng(0)
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    evidence, letters = rng.normal(size=(5, toxicity.EVIDENCE)), toxicity.letters_of(["", "a", "bab", "ab", "cc"])
    evidence[:, -1] = [0, 1, 1, 1, 1]
    numbers, y = rng.integers(1, 5, (7, 6)), np.array([0, 1, 1, 0, 1, 0, 1])
    numbers[:3, 4:] = 0

    def loss():
        p = net.score(np.concatenate([evidence, net.spell(letters)], axis=1), numbers)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, g in net.gradients(evidence, letters, numbers, y).items():
        for at in [(toxicity.letters_of(["a"])[0, 0, 0], 1), (0, 1)] if name.startswith("letters") else [(0,) * g.ndim, (-1,) * g.ndim]:
            if name.startswith("letters") and at[0] == 0:
                assert not g[0].any()  # before its first character a word is nothing
                continue
            kept = net.p[name][at]
            net.p[name][at] = kept + 1e-3
            up = loss()
            net.p[name][at] = kept - 1e-3
            down = loss()
            net.p[name][at] = kept
            assert (up - down) / 2e-3 == pytest.approx(g[at], abs=1e-5)


def test_insults_are_known_by_their_spelling_in_texts_of_any_length(spark):
    rng = random.Random(21)
    insults = [f"zorg{a}{b}" for a in "aeiou" for b in "bdklmnprst"]  # made up, like all words here
    texts = [words(rng, 200) for _ in range(400)]
    toxic = np.arange(400) % 2
    texts = [f"{t} {rng.choice(insults[:40])} {words(rng, 9)}" if y else t for t, y in zip(texts, toxic)]
    model = toxicity.ToxicityModel.fit(texts, toxic)
    unseen = [f"{words(rng, n)} {w} {words(rng, n)}" for w in insults[40:] for n in (0, 20, 20_000)]
    rows = [*enumerate([None, "", "?!", *(words(rng, n) for n in (1, 31, 32, 33, 40_000))]), *((100 + i, t) for i, t in enumerate(unseen)), (None, unseen[0])]
    docs = spark.createDataFrame([(*r, "a clashing name") for r in rows], "doc_id long, text string, toxicity string")
    found = toxicity.score_toxicity(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r.toxicity <= 1 for r in found)
    called = {r.doc_id: r.toxicity >= toxicity.TOXIC_FROM for r in found}
    assert not any(called[i] for i in range(8)) and np.mean([called[100 + i] for i in range(len(unseen))]) > 0.9
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("job, label", [(toxicity.documents_toxicity, "toxic"), (quality.documents_quality, "quality")])
def test_scores_on_held_out_labels(spark, data_root, job, label):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = job(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert np.mean([p == t for p, t in held]) > 0.95


def test_documents_called_toxic_leave_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *a: None)
    monkeypatch.setattr(corpus_pipeline, "fit_toxicity", lambda *a: None)
    monkeypatch.setattr(corpus_pipeline, "score_toxicity", lambda docs, model: docs.withColumn("toxicity", F.col("doc_id") / 10))
    docs = spark.range(10).withColumnRenamed("id", "doc_id")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, "").collect()) == [0, 1, 2]


def test_token_files_hold_what_the_tokenizer_gives(docs, spark, scratch_dir):
    import os

    from tokenizers import Tokenizer

    from orderlake.llm import token_files

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = spark.createDataFrame([(-5, "It's <|endoftext|>x \x1c y\x0bz İstanbul ΟΔΟΣ\té 12a-b"), (50, "Für, AÑO... ")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(odd)
    token_files.write_token_files(rows, f"{scratch_dir}/tokens", file, file_bytes=4000)
    got = token_files.read_token_files(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    encode = Tokenizer.from_file(file).encode
    ids = [(r.doc_id, [*encode(r.text or "", add_special_tokens=False).ids, 1]) for r in rows.collect()]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter((d, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for d, x in ids)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    known = [r.doc_id for r in got if r.doc_id is not None]
    assert known == sorted(known) and got[0].doc_id is None


def test_shared_shingles_at_the_edges_of_blocks():
    for n in (1, 2048, 2049, 4097):
        one, other = np.arange(n, dtype=np.uint64), np.arange(n + 1, dtype=np.uint64)
        assert shingle_join.shared_shingles([one, other])[0, 1] == n


def test_short_texts_that_differ_in_case_are_linked(spark):
    rows = [(1, "Just Four Short words"), (2, "just four short words!"), (3, "something else")]
    found = shingle_join.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.class_id, r.links) for r in found.collect()} == {(1, 1, 1), (2, 1, 1), (3, 3, 0)}


def test_columns_with_the_names_of_inner_ones_stay(docs):
    named = docs.withColumns({c: F.lit(c) for c in ("key", "id", "once", "nth", "row", "times", "place", "size", "row_key")})
    for operator in (shingle_join.keep_one_of_each_class, source_mixing.mixed_documents):
        plain, found = operator(docs), operator(named)
        assert found.columns == named.columns
        assert Counter(found.select(docs.columns).collect()) == Counter(plain.collect())
        assert found.where("nth <> 'nth' or key <> 'key' or row <> 'row'").count() == 0
        assert operator(named.limit(0)).count() == 0


def test_token_files_stay_in_order_past_a_thousand(spark, scratch_dir):
    from orderlake.llm import token_files

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, "word " * (i % 7)) for i in range(1100)], "doc_id long, text string")
    rows_a_batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows_a_batch)
    spark.conf.set(rows_a_batch, "1")
    try:
        token_files.write_token_files(docs, f"{scratch_dir}/many", file, file_bytes=1)
    finally:
        spark.conf.set(rows_a_batch, before)
    found = token_files.read_token_files(spark, f"{scratch_dir}/many").orderBy("doc_id").collect()
    assert max(int(r.file.split("-c")[-1].split(".")[0]) for r in found) > 1000
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()


def test_no_passage_of_over_50_words_is_left_twice(spark):
    rng = random.Random(31)
    passages = [words(rng, n) for n in (51, 51, 60, 120)]
    texts = [f"{words(rng, rng.randrange(40))}{rng.choice(['. ', ' ', chr(10)])}{rng.choice(passages)} {words(rng, rng.randrange(30))}" for _ in range(120)]
    texts += [words(rng, n) for n in range(30)]
    rows = [*enumerate([*texts, *["the same. " * 30] * 20]), (None, texts[0]), (500, None), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumns({c: F.lit(c) for c in ("in_row", "runs", "number")})
    found = sentence_spans.remove_repeated_spans(docs).collect()
    held = Counter(" ".join(ws[i : i + 51]) for r in found for ws in [(r.text or "").replace(".", " ").split()] for i in range(len(ws) - 50))
    assert len(found) == len(rows) and max(held.values()) == 1
    assert all((r.in_row, r.runs, r.number) == ("in_row", "runs", "number") for r in found)
    assert [r.text for r in found if r.doc_id is None] == [texts[0]]  # the smallest doc_id keeps its text
    before = {d: len((t or "").split()) for d, t in rows}
    assert all(before[r.doc_id] - len((r.text or "").split()) <= 160 for r in found if r.doc_id != 0)
    assert sentence_spans.remove_repeated_spans(docs.limit(0)).count() == 0


def test_alike_texts_meet_in_a_bucket_that_stays_large(spark):
    rng = np.random.default_rng(4)
    run, others = np.arange(shingle_join.LEVELS) * shingle_join.RUNS, np.arange(1, shingle_join.RUNS)
    rows, pairs = [], set()
    for i in range(600):  # samples made up for the test: all texts share the first run's path, pairs no other
        one = rng.integers(0, 1 << 31, shingle_join.SAMPLES).astype(np.int32)
        one[run] = 7
        two = one.copy()
        two[others] += 1
        keys = [bytearray(f"{i}{x}".encode()) for x in "ab"]
        rows += [(k, s.tolist(), bytearray(s.astype(np.uint8).tobytes())) for k, s in zip(keys, (one, two))]
        pairs.add(frozenset(map(bytes, keys)))
    found = shingle_join.candidate_links(spark.createDataFrame(rows, "text_key binary, samples array<int>, sketch binary"))
    assert {frozenset((bytes(r.a), bytes(r.b))) for r in found.collect()} == pairs
