"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system message followed by user and
assistant in turn. The cheapest edits that lead there depend only on the rows'
roles and faults, so a conversation is read as a sequence of symbols. Pairs of
symbols that are frequent in the whole corpus become rules of a shared grammar
(Re-Pair). Each rule gets one table of least edit costs from every state of the
pattern to every other, put together from those of its two parts, and a
conversation is solved by going through the few rules it is written with.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cafeflow.llm.common import as_batch, group_bounds, saved

WHITE = "\t\n\x0b\x0c\r "
# Rows of one piece; a longer conversation is read by several tasks.
PIECE_ROWS = 4096
DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5
# States of the pattern: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
# One symbol for each role initial (system, user, assistant, other) of sound and of cut-off rows, and one for rows that must go.
SYMBOLS = np.frombuffer(b"suaoSUAOxxxxxxxx", np.uint8)
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

# Costs and edits between states: {(from, to): (cost, rope)}. A rope is a text of edit initials or a pair of ropes.
Costs = dict


def letters(rope) -> str:
    return rope if isinstance(rope, str) else letters(rope[0]) + letters(rope[1])


def _keep_best(found: Costs, way: tuple, cost: int, rope) -> None:
    known = found.get(way)
    if known is None or cost < known[0] or cost == known[0] and letters(rope) < letters(known[1]):
        found[way] = (cost, rope)


def chained(first: Costs, second: Costs) -> Costs:
    """Least costs of going through both; of equally cheap edits those first in ASCII order."""
    found: Costs = {}
    for (start, middle), (cost, rope) in first.items():
        for end in range(4):
            if (middle, end) in second:
                more, rest = second[middle, end]
                _keep_best(found, (start, end), cost + more, (rope, rest))
    return found


def _insertions() -> Costs:
    one = {(i, k): (INSERT, "I") for (i, role), k in STEPS.items() if role in ROLES}
    return chained({(i, i): (0, "") for i in range(4)} | one, {(i, i): (0, "") for i in range(4)} | one)


INSERTIONS = _insertions()


def symbol_costs(symbol: str) -> Costs:
    """Costs of one row, with turns inserted before it where that helps."""
    found: Costs = {(i, i): (DELETE, "D") for i in range(4)}
    if symbol != "x":
        extra = CUT_OFF if symbol.isupper() else 0
        for (i, role), k in STEPS.items():
            if role == symbol.lower():
                _keep_best(found, (i, k), extra, "K")
            elif role in ROLES:
                _keep_best(found, (i, k), REROLE + extra, "R")
    return chained(INSERTIONS, found)


@dataclass
class Grammar:
    """Rules (pair of symbols to new symbol) in the order they apply, and the costs of every symbol."""
    rules: list[tuple[str, str]] = field(default_factory=list)
    costs: dict[str, Costs] = field(default_factory=lambda: {s: symbol_costs(s) for s in "suaoSUAOx"})

    def add(self, pair: str) -> None:
        symbol = chr(0x100 + len(self.rules))
        self.rules.append((pair, symbol))
        self.costs[symbol] = chained(self.costs[pair[0]], self.costs[pair[1]])

    def written(self, symbols: str) -> str:
        for pair, symbol in self.rules:
            symbols = symbols.replace(pair, symbol)
        return symbols


def learn_grammar(sequences: DataFrame, rounds: int = 6) -> Grammar:
    """Grammar of the pairs that occur most in ``symbols``, counted over all rows of ``sequences``.

    A round makes rules of the most frequent pairs that share no symbol, so the
    rules number at most a few in each round. They only save work: results are
    the same with any grammar.
    """
    grammar = Grammar()
    distinct = saved(sequences.groupBy("symbols").agg(F.count(F.lit(1)).alias("n")))
    schema = pa.schema([("pair", pa.string()), ("n", pa.int64())])

    def count(batches):
        total: Counter = Counter()
        for batch in batches:
            for symbols, n in zip(batch.column("symbols").to_pylist(), batch.column("n").to_pylist()):
                text = grammar.written(symbols)
                for pair, times in Counter(map("".join, zip(text, text[1:]))).items():
                    total[pair] += n * times
        yield as_batch(schema, list(total), list(total.values()))

    for _ in range(rounds):
        pairs = distinct.mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n")).filter("n > 1")
        used: set[str] = set()
        for row in pairs.orderBy(F.desc("n"), "pair").limit(64).collect():
            if not used & set(row.pair):
                grammar.add(row.pair)
                used |= set(row.pair)
        if not used:
            break
    return grammar


def _rows(conversations: DataFrame) -> DataFrame:
    """The columns in use, missing roles and texts as one space, and a digest that stands for the text."""
    text = F.coalesce("text", F.lit(" "))
    return conversations.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                                F.unhex(F.md5(text)).alias("digest"))


ORDER = ("conv_id", "turn", "role", "digest")


def _pieces(rows: DataFrame) -> DataFrame:
    """Conversations as pieces of up to PIECE_ROWS rows in order: symbols, counts, and what is needed to put them together."""
    end = F.rtrim("text", F.lit(WHITE))
    fault = F.when(end == "", BLANK).when(F.right(end, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    role = F.when(F.col("role") == "", 3).otherwise((F.instr(F.lit("sua"), F.substring("role", 1, 1)) + 3) % 4)
    marked = saved(rows.select(*ORDER, fault.cast("byte").alias("fault"), role.cast("byte").alias("initial")))
    # The first of equal messages gets a marker right before it, so that later copies are known by having none.
    firsts = marked.groupBy("conv_id", "role", "digest").agg(F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("first"))
    markers = firsts.select("conv_id", "first.turn", "role", "digest", F.lit(-1).cast("byte").alias("fault"), F.lit(0).cast("byte").alias("initial"))
    counts = [(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "turns")]
    schema = pa.schema([("part", pa.int32()), ("number", pa.int64()), ("symbols", pa.string()), ("roles", pa.string()), *counts,
                        ("first_turn", pa.int64()), ("last_turn", pa.int64())])

    def read(batches):
        part, number, after_marker = TaskContext.get().partitionId(), 0, False
        for batch in batches:
            if not batch.num_rows:
                continue
            fault = batch.column("fault").to_numpy()
            marker = fault < 0
            first = np.concatenate([[after_marker], marker[:-1]])
            after_marker = bool(marker[-1])
            use = np.flatnonzero(~marker)
            if not len(use):
                continue
            ids, turns, initial = (batch.column(c).take(pa.array(use)) for c in ("conv_id", "turn", "initial"))
            initial, fault = initial.to_numpy(), np.where((fault[use] != BLANK) & ~first[use], DUPLICATE, fault[use])
            known, turn = turns.is_valid().to_numpy(zero_copy_only=False), turns.fill_null(0).to_numpy()
            same = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
            symbols, roles = SYMBOLS[fault * 4 + initial].tobytes().decode(), SYMBOLS[initial].tobytes().decode()
            new_turn = known & np.concatenate([[True], (turn[1:] != turn[:-1]) | ~known[:-1]])
            starts, sizes = group_bounds(same)
            cuts = [(s + lo, min(lo + PIECE_ROWS, n) - lo) for s, n in zip(starts.tolist(), sizes.tolist()) for lo in range(0, n, PIECE_ROWS)]
            rows = []
            for s, n in cuts:
                e, f = s + n, fault[s:s + n]
                seen = np.flatnonzero(known[s:e])
                rows.append((part, number, symbols[s:e], roles[s] + roles[e - 1], int((f == BLANK).sum()), int((f == DUPLICATE).sum()),
                             int((f == TRUNCATED).sum()), sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(s, e - 1)),
                             # A turn that goes on from the row before counts anew in this piece.
                             int(new_turn[s:e].sum()) + int(bool(known[s]) and not new_turn[s]),
                             int(turn[s + seen[0]]) if len(seen) else None, int(turn[s + seen[-1]]) if len(seen) else None))
                number += 1
            out = as_batch(schema, *map(list, zip(*rows)))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array([s for s, _ in cuts])), *out.columns], names=["conv_id", *schema.names])

    kind = marked.schema["conv_id"].dataType.simpleString()
    return (marked.unionByName(markers).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER, "fault")
            .mapInArrow(read, f"conv_id {kind}, part int, number long, symbols string, roles string, blank long, duplicate long, "
                              "truncated long, illegal long, turns long, first_turn long, last_turn long"))


class _Solver:
    """Goes through the symbols of one conversation, keeping the cheapest edits that lead to each state."""

    def __init__(self, grammar: Grammar):
        self.grammar, self.done, self.best = grammar, [], {0: (0, "")}

    def step(self, costs: Costs) -> None:
        found = chained({(0, state): best for state, best in self.best.items()}, costs)
        self.best = {state: (cost, letters(rope)) for (_, state), (cost, rope) in found.items()}
        # Edits that all candidates begin with are settled.
        settled = len(os.path.commonprefix([audit for _, audit in self.best.values()]))
        if settled:
            self.done.append(next(iter(self.best.values()))[1][:settled])
            self.best = {state: (cost, audit[settled:]) for state, (cost, audit) in self.best.items()}

    def read(self, symbols: str) -> None:
        for symbol in self.grammar.written(symbols):
            self.step(self.grammar.costs[symbol])

    def result(self) -> tuple[int, str]:
        self.step(INSERTIONS)
        cost, audit = min(self.best[state] for state in COMPLETE if state in self.best)
        return cost, "".join(self.done) + audit


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; further columns are
    ignored. Rows are taken by turn (null first), then role and text digest.
    A row's first fault counts: ``blank``, ``duplicate`` (role and text seen
    earlier) or ``truncated`` (does not end in ``.``, ``!`` or ``?``).
    ``gaps`` are the turn numbers missing between the first and the last,
    ``illegal`` the neighbours whose roles may not follow each other. ``audit``
    has the initial of each edit in order: Keep, Rerole (cost 1), Delete (2;
    blank and duplicate rows must go), Insert an empty turn (5); cut-off rows
    that stay cost 5 more. Missing roles and texts count as one space. An
    empty table gives no rows; rows without conv_id form one conversation.
    """
    pieces = saved(_pieces(_rows(conversations)))
    grammar = learn_grammar(pieces)
    schema = pa.schema([(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])

    def solve(symbols: str) -> tuple[int, str]:
        solver = _Solver(grammar)
        solver.read(symbols)
        return solver.result()

    def merge(group, solve):
        """One result row from the pieces of a conversation, in order."""
        first = next(group)
        total, following = dict(first), next(group, None)
        solver = None
        while following is not None:
            if solver is None:
                solver = _Solver(grammar)
                solver.read(first["symbols"])
            solver.read(following["symbols"])
            for name in ("blank", "duplicate", "truncated", "illegal", "turns"):
                total[name] += following[name]
            total["illegal"] += total["roles"][-1] + following["roles"][0] not in ("su", "ua", "au")
            total["turns"] -= following["first_turn"] is not None and following["first_turn"] == total["last_turn"]
            total["roles"] = following["roles"]
            if total["first_turn"] is None:
                total["first_turn"] = following["first_turn"]
            if following["last_turn"] is not None:
                total["last_turn"] = following["last_turn"]
            following = next(group, None)
        gaps = total["last_turn"] - total["first_turn"] + 1 - total["turns"] if total["turns"] else 0
        return (gaps, *(total[c] for c in ("blank", "duplicate", "truncated", "illegal")), *(solver.result() if solver else solve(first["symbols"])))

    def put_together(batches):
        rows, known = (row for batch in batches for row in batch.to_pylist()), lru_cache(1 << 16)(solve)
        held = next(rows, None)
        while held is not None:
            ids, found = [], []
            while held is not None and len(found) < 1024:
                current, after = held["conv_id"], []

                def group():
                    row = held
                    while row is not None and row["conv_id"] == current:
                        yield row
                        row = next(rows, None)
                    after.append(row)

                ids.append(current)
                found.append(merge(group(), known))
                held = after[0]
            out = as_batch(schema, *map(list, zip(*found)))
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), *out.columns], names=["conv_id", *schema.names])

    kind = pieces.schema["conv_id"].dataType.simpleString()
    id_type = to_arrow_type(pieces.schema["conv_id"].dataType)
    return (pieces.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
            .mapInArrow(put_together, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"))


def repair(conversations: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired rows: ``conv_id``, ``position`` (from 0), ``turn``, ``role``, ``text`` and ``edit``.

    ``plan`` comes from ``plan_repairs`` on the same rows. Inserted rows have no
    turn and an empty text. Each conversation lies in one partition, in order;
    a task holds one row of it at a time and its edits.
    """
    rows = _rows(conversations).select(*ORDER, "text", F.lit(None).cast("string").alias("audit"))
    edits = plan.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                        F.lit(None).cast("binary").alias("digest"), F.lit(None).cast("string").alias("text"), "audit")
    schema = pa.schema([("position", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def apply(batches):
        audit, at, last, state, position = "", 0, 0, 0, 0
        for batch in batches:
            ids, out = [], []

            def put(number, turn, role, text, edit):
                nonlocal state, position
                state = STEPS[state, role[:1]]
                ids.append(number)
                out.append((position, turn, role, text, edit))
                position += 1

            def insert(number, until):
                nonlocal at
                while at < until and audit[at] == "I":
                    put(number, None, ROLES["a" if state == 2 else "u"], "", "I")
                    at += 1

            columns = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "audit"))
            for number, turn, role, text, edits in zip(*columns):
                if edits is not None:
                    audit, at, last, state, position = edits, 0, len(edits.rstrip("I")), 0, 0
                    continue
                insert(number, last)
                edit = audit[at]
                at += 1
                if edit != "D":
                    put(number, turn, role if edit == "K" else ROLES["a" if state == 2 else "u"], text, edit)
                if at == last:
                    insert(number, len(audit))
            if out:
                done = as_batch(schema, *map(list, zip(*out)))
                yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("conv_id").type), *done.columns], names=["conv_id", *schema.names])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return (rows.unionByName(edits).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
            .mapInArrow(apply, f"conv_id {kind}, position long, turn long, role string, text string, edit string"))


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 (``sha256``) of each conversation that ``repair`` returns, as ``role:text`` lines.

    Relies on the order in which ``repair`` returns its rows and moves none of them.
    """
    def run(batches):
        current, digest, ids, found = None, None, [], []
        for batch in batches:
            for number, position, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text"))):
                if position == 0:
                    if digest is not None:
                        ids.append(current)
                        found.append(digest.hexdigest())
                    current, digest = number, hashlib.sha256()
                digest.update(("\n" if position else "").encode() + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            kind = batch.schema.field("conv_id").type
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(found, pa.string())], names=["conv_id", "sha256"])
            ids, found = [], []
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

    return repaired.mapInArrow(run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
