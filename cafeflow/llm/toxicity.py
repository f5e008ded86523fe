"""Toxicity scores from a weighted lexicon, matched in one pass over the folded text.

Folding undoes common disguises (letters of other scripts that look Latin,
digits and signs in place of letters). An Aho-Corasick automaton finds all
lexicon words and the exception phrases that excuse them; the weight found is
set against the length of the text.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cafeflow.llm.common import as_batch, saved, text_slices

# Letters of other scripts that look like Latin ones, and the letters they stand for.
HOMOGLYPHS = str.maketrans("авеѕіјкмнорстухԁɡοαεικνρτυⅼ", "abesijkmhopctyxdgoaeiknptul")
_LOOKALIKE = "".join(map(chr, HOMOGLYPHS))
# Digits and signs written for letters; a sign that stands for none separates words.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
_ASCII = bytes(c if c > 127 or chr(c).isalpha() else ord(DIGITS.get(chr(c), " ")) for c in range(256))


def fold(text: str | None) -> str:
    """Lower-case words between single separators, with disguises undone and a space at either end."""
    text = (text or "").lower()
    if not text.isascii():
        text = text.translate(HOMOGLYPHS) if any(c in text for c in _LOOKALIKE) else text
    plain = text.encode("utf-8", "replace").translate(_ASCII).decode("utf-8")
    return f" {' '.join(plain.split())} "


@dataclass
class ToxicityModel:
    """Weights of lexicon words and of the phrases that excuse them, and the score's three factors."""
    words: dict[str, float] = field(default_factory=dict)
    exceptions: dict[str, float] = field(default_factory=dict)
    factors: tuple[float, float, float] = (-3.0, 1.0, 0.0)

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for phrase, weight in [*self.words.items(), *((p, -w) for p, w in self.exceptions.items())]:
            found.add_word(f" {phrase} ", weight)
        if len(found):
            found.make_automaton()
        return found


def measure(text: str | None, automaton) -> tuple[float, float]:
    """Features of a text: the weight found, and that weight for each hundred words, both on a log scale."""
    folded = fold(text)
    weight = max(0.0, sum(w for _, w in automaton.iter(folded))) if len(automaton) else 0.0
    return math.log1p(weight), math.log1p(100 * weight / max(20, folded.count(" ") - 1))


def _logistic(features: np.ndarray, label: np.ndarray) -> tuple[float, float, float]:
    """Coefficients of a slightly regularised logistic regression, by Newton steps."""
    x, beta = np.column_stack([np.ones(len(features)), features]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(3) * 0.1, x.T @ (label - p) - 0.1 * beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(beta.tolist())


def fit(labelled: DataFrame, max_rows: int = 20_000, max_words: int = 5_000) -> ToxicityModel:
    """Learn lexicon, exceptions and score from rows of ``text`` and ``toxic`` (0 or 1).

    At most about ``max_rows`` distinct texts are used, chosen by a hash of the
    text, and the ``max_words`` most telling words are kept. Two thirds of the
    texts give the lexicon and the rest the score, so that chance words cannot
    vouch for themselves. A repeated text has the label that most of its rows
    have, and is toxic in a tie. A phrase of a lexicon word and a neighbour excuses the
    word if clean texts use it and toxic ones do not.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).filter("text is not null and toxic in (0, 1)")
    share = min(1.0, max_rows / max(1, rows.count()))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    sample = saved(rows.filter(place < share * 1_000_003).groupBy("text").agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
                   .withColumn("scoring", F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(3)) == 0).repartition(8))
    learning = sample.filter("not scoring")
    toxic, clean = (n or 0 for n in learning.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first())
    schema = pa.schema([("phrase", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])

    def tally(phrases_of):
        def run(batches):
            counts = (Counter(), Counter())
            for batch in text_slices(batches):
                for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                    counts[label].update(set(phrases_of(fold(text).split())))
            names = list(counts[0] | counts[1])
            yield as_batch(schema, names, [counts[1][p] for p in names], [counts[0][p] for p in names])

        return (learning.mapInArrow(run, "phrase string, toxic long, clean long")
                .groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))

    # Log odds of a word in toxic against clean texts; those within three standard errors of chance are left out.
    weight = (F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1)))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    words = {r.phrase: r.weight for r in tally(lambda words: words).withColumn("weight", weight)
             .filter((F.col("weight") > 3 * error) & (F.col("weight") > 1)).orderBy(F.desc(weight / error), "phrase").limit(max_words).collect()}

    def around(tokens):
        for i, w in enumerate(tokens):
            if w in words:
                yield from (" ".join(tokens[a:b]) for a, b in ((i - 1, i + 1), (i, i + 2)) if a >= 0 and b <= len(tokens))

    excuses = tally(around).filter("clean >= 3 and toxic = 0").orderBy(F.desc("clean"), "phrase").limit(max_words).collect()
    exceptions = {r.phrase: sum(words.get(w, 0) for w in r.phrase.split()) for r in excuses}
    model = ToxicityModel(words, exceptions)
    rest = measured(sample.filter("scoring"), model).select("weight", "density", "toxic").toArrow()
    label = rest.column("toxic").to_numpy()
    if 0 < label.sum() < len(label):
        model.factors = _logistic(np.column_stack([rest.column("weight").to_numpy(), rest.column("density").to_numpy()]), label)
    return model


def measured(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``weight`` and ``density`` in place of the text."""
    rest = docs.drop("text")
    schema = StructType([*rest.schema, *StructType.fromDDL("weight double, density double")])

    def run(batches):
        automaton = None
        for batch in text_slices(batches):
            automaton = automaton or model.automaton()
            found = np.array([measure(t, automaton) for t in batch.column("text").to_pylist()])
            others = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n != "text"]
            yield pa.RecordBatch.from_arrays([*(c for _, c in others), pa.array(found[:, 0]), pa.array(found[:, 1])],
                                             names=[*(n for n, _ in others), "weight", "density"])

    return docs.mapInArrow(run, schema)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``weight`` and ``density`` of every row of ``docs``.

    Null and empty texts score as texts without any lexicon word. Repeated rows
    stay, and further columns are ignored.
    """
    base, weight, density = model.factors
    value = base + weight * F.col("weight") + density * F.col("density")
    return measured(docs.select("doc_id", "text"), model).select(
        "doc_id", (1 / (1 + F.exp(-value))).alias("score"), "weight", "density")
