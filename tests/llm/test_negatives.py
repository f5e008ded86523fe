"""Hard negatives against a search through all rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from cafeflow.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, block string"


def searched(rows, anchors, scale=256):
    """Every anchor's positives and negatives by the definition."""
    good = sorted({(i, label, tuple(math.floor(scale * x) for x in v)) for i, v, label, *_ in rows
                   if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)})
    out = []
    for i, label, v in good:
        if i % anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other == label) for j, other, w in good if j != i and len(w) == len(v))
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            near = [(n, j) for n, j, same in scored if not same and 50 * -score <= 100 * -n <= 95 * -score]
            out += [(i, positive, rank + 1, j, -score, -n) for rank, (n, j) in enumerate(near[:3])]
    return sorted(out)


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 12))
    rows = [(i, (centres[i % 5] + rng.normal(scale=0.6, size=12)).astype(np.float32).tolist(), int(rng.integers(3)), None, None) for i in range(400)]
    rows += [(1000 + i, rows[7][1], i % 3, None, None) for i in range(30)]  # ties
    rows += [rows[0], rows[10], (2000, None, 1, None, None), (2010, [float("nan")] * 12, 1, None, None), (2020, [1.0, 2.0], 1, None, None),
             (2021, [1.0, 2.0], 1, None, None), (2022, [1.0, 1.0], 2, None, None), (2030, rows[3][1], None, None, None), (None, rows[3][1], 1, None, None),
             (2040, [0.0] * 12, 0, None, None), (2050, [], 1, None, None), (2060, [None] * 12, 1, None, None)]
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == searched(rows, 10)


def test_few_rows_give_what_there_is(spark):
    one = spark.createDataFrame([(0, [1.0], 1, None, None)], SCHEMA)
    assert negatives.hard_negatives(one, F.col("vec_id") >= 0).count() == 0
    assert negatives.hard_negatives(one.limit(0), F.col("vec_id") >= 0).count() == 0


def test_the_scan_drops_rows_before_it_has_read_all_dimensions(monkeypatch):
    rng = np.random.default_rng(1)
    columns = rng.normal(size=(64, 4000)).round(3)
    columns[:, :5] *= 3
    left, possible = [], negatives._possible
    monkeypatch.setattr(negatives, "_possible", lambda *a: left.append(len(a[0])) or possible(*a))
    anchor = columns[:, 0]
    rows, _ = negatives.vertical_scan(anchor, columns, columns.min(axis=1), columns.max(axis=1), np.arange(4000), np.array([negatives.ANY_SCORE]), 1)
    assert list(rows) == [0] and left[-1] < 400 < left[0]
