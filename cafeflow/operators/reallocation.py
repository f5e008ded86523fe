"""Weekly reassignment of rostered shifts from employees above an hours limit to colleagues with room.

Employees who hold the same shifts in a week are interchangeable, so the plan is
made for groups of them: a week is one small table of shift sets and head
counts, whatever the number of employees. The groups' moves are then handed
out to their members by rank.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cafeflow.plans.model import assignments

# Members of one group that are ranked in one task; larger groups are split.
GROUP_ROWS = 100_000
MOVES = "week date, begin long, shift_id string, giver string, giver_rank long, taker string, taker_rank long, heads long"


@dataclass(frozen=True)
class Crew:
    """``heads`` members of a group, from rank ``first`` on, who hold the same (begin, end, shift_id) in a week."""
    group: str
    first: int
    heads: int
    held: tuple[tuple[int, int, str], ...]

    @property
    def seconds(self) -> int:
        return sum(end - begin for begin, end, _ in self.held)

    def free(self, begin: int, end: int) -> bool:
        return all(e <= begin or end <= b for b, e, _ in self.held)


def plan_week(crews: list[Crew], limit: float) -> list[tuple]:
    """Moves (begin, shift_id, giver, giver_rank, taker, taker_rank, heads) that leave no further one possible.

    Only crews above ``limit`` seconds give, and only those that stay at or below
    it take. Giving can turn a giver into a taker, so shifts are gone through
    until none moves.
    """
    moves, moved = [], True
    shifts = sorted({s for c in crews for s in c.held}, key=lambda s: (s[0] - s[1], s))  # longest first
    while moved:
        moved = False
        for shift in shifts:
            begin, end, name = shift
            givers = sorted((c for c in crews if c.seconds > limit and shift in c.held), key=lambda c: (c.seconds, c.group, c.first))
            if not givers:
                continue
            takers = sorted((c for c in crews if c.seconds + end - begin <= limit and c.free(begin, end)),
                            key=lambda c: (-c.seconds, c.group, c.first))
            gone, now = {*givers, *takers}, []
            while givers and takers:
                giver, taker = givers.pop(), takers.pop()
                n = min(giver.heads, taker.heads)
                moves.append((begin, name, giver.group, giver.first, taker.group, taker.first, n))
                now += [replace(giver, heads=n, held=tuple(s for s in giver.held if s != shift)),
                        replace(taker, heads=n, held=(*taker.held, shift))]
                for crew, rest in ((giver, givers), (taker, takers)):
                    if crew.heads > n:
                        rest.append(replace(crew, first=crew.first + n, heads=crew.heads - n))
                moved = True
            crews = [c for c in crews if c not in gone] + now + givers + takers
    return moves


def shift_reallocation_plan(rota: DataFrame, shift: DataFrame, staff: DataFrame, limit_hours: float = 25) -> DataFrame:
    """Who should work each assignment so that weekly overtime moves to colleagues with hours to spare.

    One row per assignment (``date``, ``shift_id``, ``staff_id``) with
    ``new_staff_id``, the same person if nothing changes. Within a Monday-based
    week only employees above ``limit_hours`` give shifts up, no more than it
    takes to get below the limit. Whoever takes one is rostered that week, stays
    within the limit and has no other shift at that time. No further such move is left.
    """
    week = F.trunc("date", "week")
    day = F.datediff("date", week) * 86400
    rows = (assignments(rota, shift, staff).withColumn("week", week)
            .withColumns({"begin": (day + F.col("start_sec")).cast("long"), "end": (day + F.col("end_sec")).cast("long")}))
    parts = 1 + staff.count() // GROUP_ROWS
    alike = Window.partitionBy("week", "held", F.pmod(F.xxhash64("staff_id"), F.lit(parts))).orderBy("staff_id")
    people = (rows.groupBy("week", "staff_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end", "shift_id"))).alias("held"))
              .withColumns({"group": F.first("staff_id").over(alike), "rank": F.row_number().over(alike).cast("long")}))
    groups = people.groupBy("week", "group").agg(F.any_value("held").alias("held"), F.max("rank").alias("heads"))

    def plan(pdf: pd.DataFrame) -> pd.DataFrame:
        crews = [Crew(g, 1, int(n), tuple((int(s["begin"]), int(s["end"]), s["shift_id"]) for s in held))
                 for g, n, held in zip(pdf["group"], pdf["heads"], pdf["held"])]
        moves = plan_week(crews, limit_hours * 3600)
        return pd.DataFrame([(pdf["week"].iloc[0], *m) for m in moves], columns=[c.split()[0] for c in MOVES.split(", ")])

    each = (groups.groupBy("week").applyInPandas(plan, MOVES).withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("heads") - 1)))
            .select("week", "begin", "shift_id", "giver", (F.col("giver_rank") + F.col("i")).alias("giver_rank"),
                    "taker", (F.col("taker_rank") + F.col("i")).alias("taker_rank")))

    def member(role: str) -> DataFrame:
        return people.select("week", F.col("group").alias(role), F.col("rank").alias(f"{role}_rank"), F.col("staff_id").alias(f"{role}_id"))

    moved = (each.join(member("giver"), ["week", "giver", "giver_rank"]).join(member("taker"), ["week", "taker", "taker_rank"])
             .select("week", "begin", "shift_id", F.col("giver_id").alias("staff_id"), "taker_id"))
    return (rows.join(moved, ["week", "begin", "shift_id", "staff_id"], "left")
            .select("date", "shift_id", "staff_id", F.coalesce("taker_id", "staff_id").alias("new_staff_id")))
