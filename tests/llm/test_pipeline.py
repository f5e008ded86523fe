"""The corpus pipeline on a small invented corpus with odd rows, and on an empty one."""

import random

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_and_pack_what_is_left(spark, tmp_path):
    rng = random.Random(2)
    syllables = {"en": ["the", "ing", "tion", "an", "or"], "de": ["sch", "ein", "ung", "lich", "über"]}
    rows = []
    for i in range(60):
        lang = "de" if i % 3 == 0 else "en"
        text = " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(80))
        rows.append((i, text, lang if i % 5 else None, "s", len(text)))
    passage = " ".join("".join(rng.choices(syllables["en"], k=3)) for _ in range(30))
    rows += [(100, rows[1][1], "en", "s", 1), (100, rows[1][1], "en", "s", 1), (101, None, "en", None, None), (102, "", None, "s", 0), (103, "1 2 3", "en", "s", 5),
             (104, rows[2][1] + " " + passage, "en", "s", 1), (105, passage + " " + rows[4][1], "en", "s", 1), (None, "ing the or an tion orthe", None, None, None)]
    folder = str(tmp_path / "corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    assert not {101, 102, 103} & set(ids["language"]) and len(ids["language"]) == len(rows) - 3
    assert sorted(ids["near_duplicates"], key=str) == sorted([*range(60), 104, 105, None], key=str)
    assert sorted(ids["repeated_passages"], key=str) == sorted(ids["near_duplicates"], key=str)
    texts = {r.doc_id: r.text for r in spark.read.parquet(str(tmp_path / "repeated_passages")).collect()}
    assert passage in texts[104] and passage not in texts[105] and rows[2][1] not in texts[104]
    assert set(ids["language_mix"]) == set(ids["near_duplicates"]) == set(ids["packing"])
    lengths = [len(r.ids) // 4 for r in docs.select("ids").collect()]
    assert np.sum(lengths) > 0 and max(lengths) <= 1024


def test_a_corpus_without_language_labels_keeps_its_texts(spark):
    texts = ["plain words", "日本語", "12 + 3 = ?", "", None, "1\né"]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 5]
    assert sorted(r.doc_id for r in corpus_pipeline.mixed_languages(spark, kept, "").collect()) == [0, 1, 5]


def test_an_empty_corpus_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_keep_columns_of_any_name(spark):
    names = ["key", "doc", "_key", "_doc", "_spans", "spans", "copies", "copy", "lang_pred", "kept", "n_bytes", "row", "group"]
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices(["the", "ing", "an", "or", "sch"], k=3)) for _ in range(40)) for _ in range(12)]
    rows = [(i, t, "en" if i % 2 else "de", "s", len(t), *[f"{n} {i}" for n in names]) for i, t in enumerate([*texts, texts[3]])]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", `{n}` string" for n in names))
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns, name
        got = {tuple(r)[5:] for r in found.collect()}
        assert got <= {r[5:] for r in rows} and len(got) >= 12 - (name == "language_mix") * 6, name
