"""Licence scan: places of names against a plain search, notices with changed words, odd texts."""

import random
import re

from cafeflow.llm import licenses

SCHEMA = "doc_id long, text string, key string, words string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PERMISSION = licenses.NOTICES[2][1]


def plain(text):
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    places = [i for i in range(len(words)) for name in licenses.NAMES if words[i:i + len(name.split())] == name.split()]
    return len(words), len(places), min(places, default=None), max(places, default=None)


def test_names_are_found_wherever_they_stand(spark, monkeypatch):
    rng = random.Random(5)
    parts = ["MIT", "License", "license,", "general", "public", "GENERAL-PUBLIC", "apache", "été", "x9", "\n", "…mit", "Ünit mit"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randrange(60))), "k", None) for i in range(200)]
    rows += [(900, None, None, None), (901, "", "", ""), (901, "", "", ""), (None, "MIT license", None, None), (902, "mit license " * 3000, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    index = licenses.build_index(docs)
    want = sorted([(i, *plain(t)) for i, t, *_ in rows], key=str)
    assert sorted([tuple(r)[:5] for r in licenses.scan(docs, index).collect()], key=str) == want
    monkeypatch.setattr(licenses, "CHUNK", 500)  # a long text is read in stretches
    assert [index.find((t or "").encode())[0] for _, t, *_ in rows] == [plain(t)[0] for _, t, *_ in rows]
    count, places, _ = index.find(rows[-1][1].encode())
    assert (count, sorted(p for p, _ in places)) == (6000, list(range(0, 6000, 2)))


def test_notices_need_their_key_phrase_and_bear_other_changes(spark):
    filler = "plain words about coffee and cups " * 20
    texts = [f"{filler}{PERMISSION}. {filler}", f"{filler}{PERMISSION.replace('free of charge', 'without any charge')}; {filler}",
             PERMISSION.replace("copy of this software", "copy of that software"), " ".join(sorted(PERMISSION.split())), filler,
             "Licensed under CC BY-NC 4.0.", "We renewed our apache license plate."]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in licenses.scan(docs, licenses.build_index(docs)).collect()}
    assert [found[i].labels for i in range(7)] == ["mit", "mit", "", "", "", "cc-by-nc", "apache"]
    assert found[0].score == 1 and 0.8 < found[1].score < 1 and found[4].score == 0 and found[6].score == licenses.NAMED
    assert found[5].base_labels == "" and found[0].n_base == 0


def test_an_empty_table_has_no_licences(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert licenses.scan(docs, licenses.build_index(docs)).count() == 0
