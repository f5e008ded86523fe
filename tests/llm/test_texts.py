"""Languages, toxicity, token counts, packing, mixing, archives and vector search."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cafeflow.llm import language, mixing, packing, search, tokens, toxicity, warc

DOCS = "doc_id long, text string, lang string"
ODD_TEXTS = [None, "", " ", "a<|endoftext|>b", "\r\n\t x\x85y", "日本語 １２３", "İstanbul ΑΣ é", "a" * 5000, " " * 3000, "it's we'll"]


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def made_up(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


ENGLISH, GERMAN = ["the", "ing", "tion", "an", "or"], ["sch", "ein", "ung", "lich", "über"]


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, GERMAN if i % 2 else ENGLISH, 40), "de" if i % 2 else "en") for i in range(120)]
    rows += [(500, made_up(rng, ["жи", "шо", "ва"], 30), "ru"), (501, None, "en"), (502, "no label", None)]
    model = language.fit(spark.createDataFrame(rows, DOCS))
    mixed = made_up(rng, ENGLISH, 60) + " " + made_up(rng, GERMAN, 30)
    texts = [made_up(rng, GERMAN, 20), made_up(rng, ENGLISH, 20), mixed, None, "", "12 + 3 = ?", "✓ → €", "вашожи", "Тhe"]
    df = spark.createDataFrame([(i, t, "-") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    got = {r.doc_id: r for r in language.identify(df, model).collect()}
    assert [got[i].lang_pred for i in range(8)] == ["de", "en", "en", "und", "und", "und", "und", "ru"]
    assert [s.lang for s in got[2].lang_spans] == ["en", "de"]
    begin = got[2].lang_spans[1].begin
    assert abs(begin - len(mixed.encode()) * 2 // 3) < 80 and 0.4 < got[2].lang_score < 0.9
    assert got[3].lang_score == 0 and got[3].lang_spans == []


def test_viterbi_matches_trying_all_paths():
    rng, cost = np.random.default_rng(2), 1.5
    scores = rng.standard_normal((9, 3)) * 2
    text = np.array([0] * 5 + [2] * 4)  # text 1 has no words

    def best(s):
        paths = np.array(np.meshgrid(*[range(3)] * len(s))).reshape(len(s), -1).T
        value = s[np.arange(len(s)), paths].sum(axis=1) - cost * (np.diff(paths, axis=1) != 0).sum(axis=1)
        return paths[value.argmax()].tolist()

    assert language.viterbi(scores, text, 3, cost).tolist() == best(scores[:5]) + best(scores[5:])


def test_toxic_words_are_found_in_disguise_and_excused(spark):
    # Invented texts; "grumph" and "blorp" stand for insults, "blorp cake" for a harmless phrase.
    rng = random.Random(4)
    rows = []
    for i in range(900):
        words = made_up(rng, ENGLISH, 60).split()
        if i % 5 == 0:
            words[10:12] = rng.choice([["grumph", "you"], ["such", "blorp"]])
        elif i % 5 == 1:
            words[20:22] = ["blorp", "cake"]
        rows.append((" ".join(words), int(i % 5 == 0)))
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    assert "grumph" in model.words
    plain = made_up(rng, ENGLISH, 60)
    texts = [plain, plain + " grumph", plain + " GRUMPH!", plain + " grumрh", None, "", plain + " grumphs"]  # the fourth has a Cyrillic letter
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score(df, model).collect()}
    assert got[1] == got[2] == got[3] > 0.7 and all(got[i] < 0.5 for i in (0, 4, 5, 6))
    assert toxicity.fold("1D10T, сlоwn @ 5cum") == " idiot clown a scum "


def test_automaton_subtracts_excused_words():
    model = toxicity.ToxicityModel({"blorp": 4.0}, {"blorp cake": 4.0})
    weights = [toxicity.measure(t, model.automaton())[0] for t in ("a blorp", "a blorp cake", "blorp blorp cake")]
    assert weights[0] == weights[2] > 0 == weights[1]


def test_token_counts_equal_the_tokenizer_and_are_stored_once(spark, tmp_path, tokenizers_dir):
    from tokenizers import Tokenizer

    path, cache = os.path.join(tokenizers_dir, "word_bpe_49k.json"), str(tmp_path / "cache")
    texts = [*ODD_TEXTS, "two\r\nlines", "two\nlines", "copy", "copy"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    exact = Tokenizer.from_file(path)
    want = {i: len(exact.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    for _ in range(2):
        got = tokens.token_counts(df, path, cache, limit=300).collect()
        assert {r.doc_id: r.n_tokens for r in got} == want
        assert all(r.over_limit == (r.n_tokens > 300) and r.n_bytes == len((texts[r.doc_id] or "").encode()) for r in got)
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("text_digest").distinct().count() == len({(t or "").replace("\r\n", "\n") for t in texts})


def test_packed_pieces_join_to_the_tokenizer_ids_without_padding(spark, tokenizers_dir):
    from tokenizers import Tokenizer

    path, rng = os.path.join(tokenizers_dir, "byte_bpe_50k.json"), random.Random(6)
    texts = [*ODD_TEXTS, "\n " * 60_000, *(made_up(rng, ENGLISH, rng.randint(1, 900)) for _ in range(60))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    exact, rows = Tokenizer.from_file(path), packing.pack(df, path, length=256, range_bytes=40_000).collect()
    docs, sequences = {}, {}
    for r in rows:
        docs.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, t in enumerate(texts):
        pieces = sorted(docs[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == [*exact.encode(t or "", add_special_tokens=False).ids, 0] and pieces[0].doc_tokens == len(ids)
    for pieces in sequences.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == at
            at += len(p.ids) // 4
        assert at <= 256 and at & (at - 1) == 0
    digests = packing.piece_digests(spark.createDataFrame(rows[:3])).collect()
    assert [d.ids_crc32 for d in digests] == [zlib.crc32(r.ids) for r in rows[:3]]


def test_hilbert_curve_visits_neighbours():
    grid = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    index = packing.hilbert_index(grid, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_mix_meets_targets_and_repeats_documents(spark):
    rng = random.Random(8)
    rows = [(i, made_up(rng, GERMAN if i % 4 == 0 else ENGLISH, 50), "de" if i % 4 == 0 else "en") for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None, None)], DOCS)
    labelled, targets = docs.select("text", F.col("lang").alias("domain")), {"en": 0.5, "de": 0.5}
    got = mixing.mix(docs, labelled, targets)
    total = got.agg(*[F.sum(F.col("rate") * F.col("tokens") * F.col("shares")[i]) for i in range(2)]).first()
    assert total[0] == pytest.approx(total[1], rel=0.01) and got.agg(F.min("rate")).first()[0] >= 0
    sizes = {r.lang: r["count"] for r in mixing.resample(docs, labelled, targets).groupBy("lang").count().collect()}
    assert sizes["en"] >= 298 and 270 < sizes["de"] < 330
    assert mixing.mix(docs.limit(0), labelled, targets).count() == 0
    assert "Python" not in got._jdf.queryExecution().toString() and "Arrow" not in got._jdf.queryExecution().toString()


def test_mix_repeats_a_rare_domain_up_to_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LEAST_ROWS", 8)
    rng = random.Random(9)
    rows = [(i, made_up(rng, GERMAN if i % 300 == 0 else ENGLISH, 50), "de" if i % 300 == 0 else "en") for i in range(1500)]
    docs = spark.createDataFrame(rows, DOCS)
    labelled, targets = docs.select("text", F.col("lang").alias("domain")), {"fr": 0.2, "en": 0.65, "de": 0.15}
    got = mixing.mix(docs, labelled, targets)
    total = got.agg(*[F.sum(F.col("rate") * F.col("tokens") * F.col("shares")[i]) for i in range(3)]).first()
    assert total[0] == 0 and total[2] / sum(total) == pytest.approx(0.15 / 0.8, rel=0.01)
    copies = {r.lang: r.n for r in got.join(docs, "doc_id").groupBy("lang").agg(F.sum("copies").alias("n")).collect()}
    assert copies["en"] >= 1480 and copies["de"] / sum(copies.values()) == pytest.approx(0.15 / 0.8, rel=0.05)
    odds = mixing.fit_domains(labelled, ["en", "de"], max_rows=100)
    assert np.ptp(odds[1][1:]) > 1  # learned from its five rows, of which a plain sample holds none or one


def test_a_rare_domain_that_no_document_belongs_to_costs_no_other(spark):
    docs = spark.createDataFrame([(i, 50, [0.999, 0.001 + i * 1e-5]) for i in range(50)], "doc_id long, tokens long, shares array<double>")
    assert {round(r.rate, 1) for r in mixing.fit_rates(docs, [0.5, 0.5]).collect()} == {1.0}


def test_archives_give_back_pages_whatever_they_hold(spark, tmp_path):
    # Payloads made up to look like archive records.
    fake = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    long = "é" * 700
    rows = [(1, "u\r\nX: y", long), (2, "u", long), (3, None, None), (4, "u", ""), (5, "u", fake * 40), (6, "u", fake * 40), (7, "u", "a" + fake + "WARC/1.0\r\n"),
            (8, "u", "WARC/1.0\r\n"), (9, "u", "\r\n\r\n"), (9, "u", "\r\n\r\n"), (None, "u", "zz"), (10, "u", long + "1"), (10, "u", long), (11, "u", "\x00é")]
    latest = {}
    for i, _, h in rows:
        if h and len(h.encode()) >= 1000:
            latest[h] = max(i, latest.get(h, i))
    want = [(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
             *(("revisit", latest[h]) if h in latest and i < latest[h] else ("response", None))) for i, _, h in rows]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), folder, records_per_file=3)
    assert sorted(map(tuple, warc.read_archives(spark, folder).collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("page_rows", [2048, 1])
def test_search_equals_brute_force(spark, monkeypatch, page_rows):
    monkeypatch.setattr(search, "PAGE_ROWS", page_rows)  # one row a page gives nodes with several shelves
    monkeypatch.setattr(search, "ROUTES", 64 if page_rows > 1 else 4)
    rng = np.random.default_rng(9)
    x = rng.standard_normal((700, 16)).round(1)  # rounded, so that scores tie
    x[5:40] = x[4]
    odd = [(800, None), (900, [float("inf")] * 16), (1000, [None] * 16), (1100, [1.0])]
    df = spark.createDataFrame([*enumerate(x.tolist()), *odd, (0, x[0].tolist())], "vec_id long, embedding array<double>")
    got = sorted(map(tuple, search.top_k(df, F.col("vec_id") % 100 == 0, k=7).collect()))
    whole, want = np.floor(x * 1024).astype(int), []
    for q in range(0, 700, 100):
        score = whole @ whole[q]
        order = [j for j in np.lexsort((np.arange(700), -score)) if j != q][:7]
        want += [(q, rank + 1, int(j), int(score[j])) for rank, j in enumerate(order)]
    assert got == want
    few = search.top_k(df.filter("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2] and search.top_k(df.limit(0), F.lit(True)).count() == 0


def test_ranges_of_the_packing_curve_grow_with_the_corpus(spark, tokenizers_dir):
    rng = random.Random(12)
    texts = [" ".join(rng.choices(["coffee", "cup", "bean", "été", "milk"], k=rng.randrange(20, 60))) for _ in range(600)] + ["same words again"] * 600
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = packing.pack(docs, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), range_bytes=4000, sample_rows=10)
    sizes = [r[1] for r in packed.groupBy(F.shiftright("sequence_id", 36)).agg(F.sum(F.octet_length("ids"))).collect()]
    ranges = sum(map(len, texts)) // 4000
    assert 0.8 * ranges <= len(sizes) and max(sizes) < 5 * sum(sizes) / ranges


def test_vectors_of_every_length_are_searched(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [2.0, 1.0]), (3, [1.0]), (4, [3.0]), (5, [4.0]), (6, [1.0, 1.0, 1.0])]
    found = search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 3 == 0, k=1)
    assert sorted((r.query_id, r.vec_id, r.score) for r in found.collect()) == [(0, 2, 2 << 20), (3, 5, 4 << 20)]


def test_a_text_labelled_both_ways_has_the_label_of_most_rows(spark):
    rows = [(f"{'grumblefrock ' * 3}word{i}", label) for i in range(60) for label in (1, 0, 1)] + [(f"plain word{i}", label) for i in range(60) for label in (0, 1, 0)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    for order in (F.col("toxic"), F.desc("toxic")):
        model = toxicity.fit(labelled.orderBy(order))
        scores = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame([(0, "a grumblefrock"), (1, "a plain cup")], "doc_id long, text string"), model).collect()}
        assert scores[0] > 0.5 > scores[1]
