"""Folds of the corpus queries: what is held out is never learned from."""

import random
import zlib

import pytest

from cafeflow.llm import queries

WORDS = {"en": ["the", "and", "with", "from"], "de": ["und", "nicht", "eine", "wird"]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, place = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    rows, labels = [], []
    for i in range(240):
        lang, toxic = rng.choice(["en", "de"]), int(rng.random() < 0.4)
        text = " ".join(rng.choices(WORDS[lang], k=30) + ["grumblefrock"] * (4 * toxic))
        # Held-out rows carry wrong labels, which would show if anything learned from them.
        wrong_lang, wrong_toxic = zlib.crc32(str(i).encode()) % 4 == 2, zlib.crc32(str(i).encode()) % 3 == 1
        rows.append((i, text, {"en": "de", "de": "en"}[lang] if wrong_lang else lang))
        labels.append((i, 1 - toxic if wrong_toxic else toxic))
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{place}/labels.parquet")
    return place


def test_languages_are_not_learned_from_held_out_documents(spark, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in queries.document_languages(spark, folder).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert r.lang_pred == ("en" if set(texts[r.doc_id].split()) & set(WORDS["en"]) else "de")


def test_toxicity_is_not_learned_from_held_out_labels(spark, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.document_toxicity(spark, folder).collect()
    assert len(rows) == len(texts) and all(r.predicted == (r.score >= 0.7) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    scores = {toxic: [r.score for r in rows if ("grumblefrock" in texts[r.doc_id]) == toxic] for toxic in (True, False)}
    assert min(scores[True]) > max(scores[False])
