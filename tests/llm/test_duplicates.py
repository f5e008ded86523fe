"""Near duplicates, repeated passages and connected components against brute force."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cafeflow.llm import embeddings, simhash, suffixes
from cafeflow.llm.common import connected_components

DOCS = "doc_id long, text string, lang string"


def smallest_reachable(ids, linked):
    """Component of each id by repeated minimum over a boolean link matrix."""
    label = np.array(ids)
    while True:
        new = np.array([min([label[i], *label[linked[i]]]) for i in range(len(label))])
        if (new == label).all():
            return label.tolist()
        label = new


def slow_fingerprint(text, words=4):
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = [b" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, n) for n in range(101, 140)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{n: 10 for n in range(10, 61)}, **{n: 100 for n in range(100, 140)}}


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    for text in texts[:25]:  # near copies, many of one text
        for _ in range(12 if text is texts[0] else 2):
            parts = text.split()
            parts[rng.randrange(len(parts))] = "changed"
            texts.append(" ".join(parts))
    texts += [None, "", " \t\n", "One", "one", "É a b c d", "x " * 30_000, texts[0]]
    rows = [(i + 5, t, "xx") for i, t in enumerate(texts)]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    fps = [slow_fingerprint(t) for _, t, _ in rows]
    linked = np.array([[(a ^ b).bit_count() <= 4 for b in fps] for a in fps])
    want = smallest_reachable([r[0] for r in rows], linked)
    assert got == {r[0]: (f"{f:016x}", c) for r, f, c in zip(rows, fps, want)}


@pytest.mark.parametrize("crowd", [8, 8192])
def test_crowded_blocks_lose_no_link(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(8)
    starts = [rng.getrandbits(64) for _ in range(6)]
    prints = sorted({s ^ sum({1 << rng.randrange(20) for _ in range(rng.randrange(7))}) for s in starts for _ in range(60)})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.block_links(spark.createDataFrame([(f,) for f in signed], "fingerprint long"), 4)
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in links.collect())
    roots = {r.node: r.root for r in connected_components(links).collect()}
    linked = np.array([[((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for b in signed] for a in signed])
    assert [roots.get(f, f) for f in signed] == list(smallest_reachable(signed, linked))


def test_keep_one_leaves_one_document_of_each_group(spark):
    rows = [(3, "a b c d e f", "x"), (1, "a b c d e f", "y"), (2, "quite another text than that", None), (2, "quite another text than that", None),
            (None, "lost its id but not its text", "z"), (2, "the same id with other words", "q")]
    kept = simhash.keep_one(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [
        ("a b c d e f", 1), ("lost its id but not its text", None), ("quite another text than that", 2), ("the same id with other words", 2)]


def covered(rows, length):
    """Documents without every byte under a string of ``length`` bytes that starts earlier too."""
    texts, first, out = [(d, (t or "").encode()) for d, t in rows], {}, []
    for doc, raw in texts:
        for i in range(len(raw) - length + 1):
            first[raw[i:i + length]] = min(first.get(raw[i:i + length], (doc, i)), (doc, i))
    for doc, raw in texts:
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - length + 1):
            if first[raw[i:i + length]] < (doc, i):
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out.append((doc, len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_match_brute_force(spark, seed):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("ab cdeé", k=rng.randint(40, 400))) for _ in range(30)]
    rows = [(i, "".join(rng.choice(passages) if rng.random() < 0.6 else "".join(rng.choices("xyz ", k=rng.randint(1, 80)))
                        for _ in range(rng.randint(0, 8)))) for i in range(120)]
    rows += [(200, "a" * 3000), (201, "a" * 500), (202, None), (203, "ab" * 700), (204, "x" * 99), (205, "x" * 99)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_bytes", F.lit("clash"))
    got = suffixes.remove_repeats(df).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert sorted(map(tuple, got)) == covered(rows, 100)


def test_the_earliest_copy_stays_whatever_order_documents_come_in(spark):
    rng = random.Random(6)
    passages = ["".join(rng.choices("ab cde", k=rng.randint(120, 400))) for _ in range(12)]
    rows = [(i, "".join("".join(rng.choices("xyz ", k=rng.randint(1, 300))) + rng.choice(passages) for _ in range(rng.randint(1, 4)))) for i in range(80, 0, -1)]
    batch_rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")  # several slices in each of the partitions
    try:
        df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id long, text string")
        got = suffixes.remove_repeats(df).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    assert sorted(map(tuple, got)) == covered(rows, 100)


def test_the_earliest_of_strings_with_one_hash_stays(monkeypatch):
    monkeypatch.setattr(suffixes, "_string_hash", lambda words, at, length: np.zeros(len(at), np.uint64))
    one, other = b"a1b2c3d4" * 13, b"z9y8x7w6" * 13
    doc, start, size = np.array([50, 7, 5, 9]), np.array([0, 300, 300, 0]), np.full(4, 100)
    spans = suffixes.covered_spans(b"".join(t[:100] for t in (one, other, one, other)), doc, doc, start, size, 100)
    assert sorted(zip(*(x.tolist() for x in spans))) == [(9, 9, 0, 100), (50, 50, 0, 100)]


def test_difference_cover_has_every_difference():
    cover = suffixes.COVER.tolist()
    assert {(a - b) % suffixes.PERIOD for a in cover for b in cover} == set(range(suffixes.PERIOD))


def test_texts_cut_in_place_hold_whole_characters(spark):
    core = "".join(f"{i}ß" for i in range(40))
    # "é" and "è" share their first byte, which goes with the passage before it.
    rows = [(1, core + "é"), (2, "start " + core + "è end"), (None, "no id")]
    got = {r.doc_id: r.text for r in suffixes.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), in_place=True).collect()}
    assert got == {1: core + "é", 2: "start  end", None: "no id"}


def test_large_cells_are_compared_in_blocks_and_every_pair_once(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 20)
    filed = spark.createDataFrame([(i // 150, i, str(i).encode()) for i in range(160)], "cell long, id long, packed binary")
    parts = {}
    for r in embeddings.in_blocks(filed, filed.groupBy("cell").agg(F.count("id").alias("n"))).collect():
        parts.setdefault(r.part, []).append((r.side, r.id))
    assert max(map(len, parts.values())) < 80
    pairs = [(min(i, j), max(i, j)) for p in parts.values() for s, i in p for t, j in p if (s, t) == (1, 2) or (s == t == 0 and i < j)]
    assert sorted(pairs) == [(i, j) for i in range(160) for j in range(i + 1, 160) if i // 150 == j // 150]


@pytest.mark.parametrize("block_rows", [8192, 7])
def test_vector_links_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(5)
    base = rng.standard_normal((150, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    near = base[:60] + rng.standard_normal((60, 64)) * rng.uniform(0.01, 0.05, (60, 1))
    vectors = np.concatenate([base, near, base[:20], base[:1] + rng.standard_normal((40, 64)) * 0.03])
    odd = [(900, None), (901, [0.0] * 64), (902, [float("nan")] * 64), (903, []), (904, [1.0, None]), (905, [1.0, 2.0])]
    df = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embeddings.near_duplicates(df).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.95 * linked.sum()
    want = smallest_reachable(range(len(vectors)), linked)
    assert np.mean([got[i].component_id == c for i, c in enumerate(want)]) > 0.95
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _ in odd)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicates(docs).count() == suffixes.remove_repeats(docs).count() == 0
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
