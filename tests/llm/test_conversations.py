"""Conversation repair against a plain search for the cheapest edits, row by row."""

import hashlib
import random

from cafeflow.llm import conversations
from cafeflow.llm.conversations import ROLES, STEPS, WHITE

SCHEMA = "conv_id long, turn long, role string, text string, audit string, position string"


def cheapest(rows):
    """Faults, cost, edits and repaired lines of one conversation, trying every edit of every row in turn."""
    rows = sorted(((t, r or " " if r != "" else "", " " if x is None else x) for _, t, r, x, *_ in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
    seen, best, faults = set(), {0: (0, "", ())}, {"blank": 0, "duplicate": 0, "truncated": 0}

    def inserted(states):
        for _ in range(3):
            for (i, role), k in STEPS.items():
                if i in states and role in ROLES:
                    cost, edits, lines = states[i]
                    states[k] = min(states.get(k, (10**9,)), (cost + 5, edits + "I", (*lines, f"{ROLES[role]}:")))
        return states

    for _, role, text in rows:
        stripped = text.rstrip(WHITE)
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        ways = []
        for i, (cost, edits, lines) in inserted(best).items():
            ways.append((i, (cost + 2, edits + "D", lines)))
            if fault in ("blank", "duplicate"):
                continue
            for (j, initial), k in STEPS.items():
                if i == j and role[:1] == initial:
                    ways.append((k, (cost + 5 * (fault is not None), edits + "K", (*lines, f"{role}:{text}"))))
                elif i == j and initial in ROLES:
                    ways.append((k, (cost + 1 + 5 * (fault is not None), edits + "R", (*lines, f"{ROLES[initial]}:{text}"))))
        best = {k: min(way for s, way in ways if s == k) for k in {s for s, _ in ways}}
    cost, edits, lines = min(way for state, way in inserted(best).items() if state in (0, 3))
    turns = {t for t, *_ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *faults.values(), illegal, cost, edits), hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repairs_are_the_cheapest(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_ROWS", 5)  # so that conversations span pieces
    rng = random.Random(9)
    # Made-up chat turns, many of them damaged on purpose.
    texts = ["Fine.", "Really?", "And then", "", " \n", "Well!", None, "été.", "cut off,"]
    rows = [(c, rng.choice([None, *range(8)]) if c % 3 == 0 else t, rng.choice(["user", "assistant", "system", "tool", None, ""]),
             rng.choice(texts) if rng.random() < 0.5 else f"Turn {t}.", None, None) for c in range(150) for t in range(rng.randrange(1, 14))]
    rows += [(500, t, ("user", "assistant")[t % 2], f"Turn {t}.", None, None) for t in range(3000)]
    rows += [(None, 0, "user", "Hello.", None, None), rows[0], rows[0]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    want = {c: cheapest(group) for c, group in groups.items()}
    plan = conversations.plan_repairs(table)
    assert {r.conv_id: tuple(r)[1:] for r in plan.collect()} == {c: w[0] for c, w in want.items()}
    digests = {r.conv_id: r.sha256 for r in conversations.digests(conversations.repair(table, plan)).collect()}
    empty = hashlib.sha256().hexdigest()
    assert digests == {c: w[1] for c, w in want.items() if w[1] != empty}


def test_frequent_sequences_are_written_with_few_rules(spark):
    grammar = conversations.learn_grammar(spark.createDataFrame([("ua" * 64,)] * 3 + [("sua",)], "symbols string"))
    assert len(grammar.written("ua" * 64)) <= 4 and grammar.written("x") == "x"


def test_an_empty_table_has_nothing_to_repair(spark):
    table = spark.createDataFrame([], SCHEMA)
    plan = conversations.plan_repairs(table)
    assert plan.count() == 0 and conversations.digests(conversations.repair(table, plan)).count() == 0
