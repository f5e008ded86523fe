"""Mixing documents to target weights of soft domains.

A naive Bayes classifier learned from a labelled table gives every document a
probability for each domain. Projected gradient descent then finds nonnegative
document rates, as close to one as the targets allow, whose expected token
totals by domain match the targets. Everything runs as DataFrame expressions;
only sums by domain reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cafeflow.llm.common import saved, unused_names

SLOTS = 4096
# Labelled rows of a domain that are used at least, so that rare ones are learned too.
LEAST_ROWS = 1000


def _slots(text: str) -> Column:
    """Hash slots of the words of a text, repeats included."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), " ")
    return F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(SLOTS)))


def fit_domains(labelled: DataFrame, domains: list[str], max_rows: int = 20_000) -> list[list[float]]:
    """Log odds of each domain against the first: the prior, then one number for each word slot.

    ``labelled`` has ``text`` and ``domain``; about ``max_rows`` rows, chosen by
    a hash of the text, are used, and more where a domain is rare. Rows without
    text or of other domains are left out. A domain without rows has a prior of minus infinity.
    """
    rows = labelled.filter(F.col("domain").isin(domains) & F.col("text").isNotNull()).select("text", "domain")
    tally = [F.count_if(F.col("domain") == d) for d in domains]
    known = list(rows.agg(*tally).first())
    used = F.lit(0.0)
    for d, n in zip(domains, known):
        used = F.when(F.col("domain") == d, min(1.0, max(max_rows / max(1, sum(known)), LEAST_ROWS / max(1, n)))).otherwise(used)
    rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < used * 1_000_003)
    # Words count once a document, so that one long text does not outweigh the others.
    held = rows.select("domain", F.explode(F.array_distinct(_slots("text"))).alias("slot")).groupBy("slot").agg(*tally)
    sizes = list(rows.agg(*tally).first())
    counts = {r[0]: r[1:] for r in held.collect()}  # SLOTS rows at most

    def odds(n: tuple, i: int) -> float:
        # Rates lean on that of all documents, so a domain with few of them has no say on rare words.
        usual = (sum(n) + 0.5) / (sum(sizes) + 1)
        return math.log((n[i] + usual) / (sizes[i] + 1)) - math.log((n[0] + usual) / (sizes[0] + 1))

    none = (0,) * len(domains)
    return [[math.log((known[i] + 0.5) / (known[0] + 0.5)) if known[i] else -math.inf, *(odds(counts.get(s, none), i) if s in counts else 0.0 for s in range(SLOTS))]
            for i in range(len(domains))]


def posteriors(slots: str, odds: list[list[float]]) -> Column:
    """Probability of each domain given the distinct word slots of a document; zero for domains that nothing taught."""
    def total(prior: float, *weights: float) -> Column:
        # One text constant, which Spark folds into an array once, is much quicker to plan than thousands of numbers.
        table = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")
        return F.aggregate(slots, F.lit(prior), lambda acc, s: acc + F.get(table, s))

    scores = F.array(*[total(*of_domain) if i and of_domain[0] > -math.inf else F.lit(of_domain[0]) for i, of_domain in enumerate(odds)])
    return F.transform(scores, lambda x: F.when(x == -math.inf, 0.0).otherwise(
        1 / F.aggregate(scores, F.lit(0.0), lambda acc, y: acc + F.exp(F.least(y - x, F.lit(500.0))))))


def fit_rates(docs: DataFrame, targets: list[float], steps: int = 60, tolerance: float = 1e-4) -> DataFrame:
    """``docs`` with ``rate``, given ``tokens`` and ``shares`` (probability of each domain).

    Minimises the squared gap between expected and target tokens by domain over
    rates of zero or more, starting from one. The total is one percent above the
    smallest at which no domain with a positive target has to lose tokens.
    Domains without tokens, and those whose target is above their share of every
    document, so that no rates can reach it, are left out and their targets
    shared among the others.
    Stops when all gaps are below ``tolerance`` of the total, or after ``steps`` steps.
    """
    k = len(targets)
    moves: list[list[float]] = []

    def rate() -> Column:
        # Replays the steps so far for a document; each is one number for each domain.
        return F.aggregate(F.lit(moves), F.lit(1.0), lambda r, m: F.greatest(F.lit(0.0), r + sum(m[i] * F.col("shares")[i] for i in range(k)))
                           ) if moves else F.lit(1.0)

    def totals(*more: Column) -> tuple:
        return docs.withColumn("rate", rate()).agg(
            *[F.coalesce(F.sum(F.col("rate") * F.col("tokens") * F.col("shares")[i]), F.lit(0.0)) for i in range(k)], *more).first()

    # A domain's step: its overlaps with all domains bound the curvature in its direction.
    overlap = [F.coalesce(F.sum(F.col("tokens") * F.col("shares")[i] * F.col("shares")[j]), F.lit(0.0)) for i in range(k) for j in range(k)]
    now = totals(*overlap, *[F.coalesce(F.max(F.col("shares")[i]), F.lit(0.0)) for i in range(k)])
    curve = [sum(now[k + i * k:k + (i + 1) * k]) for i in range(k)]
    held = [n > 0 and most >= t / (sum(targets) or 1.0) for n, most, t in zip(now, now[-k:], targets)]
    weight = sum(t for t, h in zip(targets, held) if h) or 1.0
    size = 1.01 * max([n * weight / t for n, t, h in zip(now, targets, held) if h and t > 0] or [0.0])
    for _ in range(steps):
        gaps = [size * t / weight - n if h else 0.0 for n, t, h in zip(now, targets, held)]
        if max(map(abs, gaps)) <= tolerance * size:
            break
        moves.append([g / c if c else 0.0 for g, c in zip(gaps, curve)])
        now = totals()
    return docs.withColumn("rate", rate())


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``doc_id``, ``key`` (hash of the text), ``tokens``, ``shares``, ``rate`` and ``copies`` of every row of ``docs``.

    ``labelled`` (``text``, ``domain``) teaches the domains and ``targets`` names
    them with the weights their tokens should have. Tokens are words between
    spaces. ``copies`` rounds a rate up or down by a hash of the document, so its
    mean is the rate. Null texts count as empty and get the domains' prior.
    Repeated rows are rated alike. An empty table gives no rows.
    """
    domains = list(targets)
    slots = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("key"), _slots("text").alias("slots"))
    shares = posteriors("slots", fit_domains(labelled, domains))
    rated = fit_rates(saved(slots.withColumn("tokens", F.size("slots").cast("long")).withColumn("slots", F.array_distinct("slots"))
                            .select("doc_id", "key", "tokens", shares.alias("shares"))), list(targets.values()))
    chance = F.pmod(F.xxhash64("doc_id", "key"), F.lit(1 << 20)) / float(1 << 20)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def resample(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` with every row as often as ``mix`` gives it copies."""
    doc, key, copies, copy = unused_names(docs, "doc", "key", "copies", "copy")
    drawn = (mix(docs, labelled, targets).select(F.col("doc_id").alias(doc), F.col("key").alias(key), F.col("copies").alias(copies))
             .dropDuplicates([doc, key]))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(doc)) & (F.xxhash64("text") == F.col(key))
    return (docs.join(drawn, same).withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col(copies))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
