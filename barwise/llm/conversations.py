"""Repair conversations whose turns are missing, repeated, empty or out of role.

A sound conversation reads, by the first letters of its roles, as an optional ``s``
(system) and then ``ua`` (user, assistant) once or more; an empty one is sound too.
Each conversation's turns are aligned with the target strings of every feasible
length (Wagner-Fischer), and the cheapest alignment says which turns to keep, to give
another role or to delete, and where a turn is missing.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import ship_package

SPACES = " \t\n\v\f\r"
ENDINGS = ".!?"
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"
DELETE, INSERT, REROLE, COMPLETE = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
FAR = 1 << 30  # costs more than any alignment

REPAIR = ("audit string, cost long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "turns array<struct<role string, text string>>")


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): blank, duplicate of an earlier one, truncated, or none."""
    seen, found = set(), []
    for turn in turns:
        shown = turn[1].rstrip(SPACES)
        found.append(BLANK if not shown else DUPLICATE if turn in seen else
                     SOUND if shown[-1] in ENDINGS else TRUNCATED)
        seen.add(turn)
    return found


def _keep_costs(role: str, fault: str) -> tuple[int, int, int]:
    """What it costs to let a turn stand as the target's letter u, a or s."""
    if fault in (BLANK, DUPLICATE):
        return FAR, FAR, FAR
    base = COMPLETE * (fault == TRUNCATED)
    return (base + REROLE * (role != "u"), base + REROLE * (role != "a"), base if role == "s" else FAR)


DROP, MEET, ADD = 1, 2, 4  # moves of a table cell that reach its cost: delete a turn, let it stand, insert one


def _tables(keep: list[tuple[int, int, int]], band: int) -> tuple[np.ndarray, np.ndarray]:
    """Align the last i turns with the last j letters of the target, for |i - j| <= ``band``.

    Short targets are endings of long ones, so one table serves every length. Row i holds
    the columns from i - ``band`` on. There are two tables: the second is for targets that still
    begin with s. Returns the costs of the last row and the cheapest moves of all cells.
    """
    moves = np.zeros((2, len(keep) + 1, 2 * band + 1), np.uint8)
    column = np.arange(-band, band + 1)
    plain = np.where(column >= 0, INSERT * column, FAR)
    moves[0, 0] = np.where(column > 0, ADD, 0)
    system = np.full(len(column), FAR)
    for i, (user, assistant, first) in enumerate(reversed(keep), 1):
        column = column + 1
        above = np.append(plain[1:], FAR)  # the same column, one turn fewer
        drop, meet = above + DELETE, plain + np.where(column % 2 == 0, user, assistant)
        best = np.where(column < 0, FAR, np.minimum(drop, meet))
        best = np.minimum.accumulate(best - INSERT * column) + INSERT * column
        add = np.append(FAR, best[:-1]) + INSERT
        moves[0, i] = DROP * (drop == best) + MEET * (meet == best) + ADD * (add == best)
        later = np.append(system[1:], FAR) + DELETE
        start = np.where((column >= 2) & (column % 2 == 0), above + first, FAR)
        system = np.minimum(later, start)
        moves[1, i] = DROP * (later == system) + MEET * (start == system)
        plain, system = np.minimum(best, FAR), np.minimum(system, FAR)
    return np.stack([plain, system]), moves


@lru_cache(maxsize=50_000)
def align(roles: str, kinds: tuple[str, ...]) -> tuple[int, str]:
    """Least cost and the edits (K keep, R give another role, D delete, I insert) that reach it.

    ``roles`` has a letter for each turn, ``kinds`` its fault. Of all cheapest alignments, over
    all lengths, the one whose edits come first in ASCII order counts.
    """
    i, band = len(roles), 4
    while True:
        costs, moves = _tables([_keep_costs(*turn) for turn in zip(roles, kinds)], band)
        lengths = np.arange(i - band, i + band + 1)
        costs[:, (lengths < 0) | (lengths % 2 == 1)] = FAR
        cost = int(costs.min())
        if cost <= INSERT * band:  # outside the band there are more insertions or deletions than that
            break
        band *= 2
    # All cheapest alignments are traced at once; at each edit those with a later letter drop out.
    states = {(int(system), int(lengths[at])) for system, at in np.argwhere(costs == cost)}
    audit = ""
    while i or (0, 0) not in states:
        steps: dict[str, set] = {}
        for system, j in states:
            ways = moves[system, i, j - i + band]
            if ways & ADD:
                steps.setdefault("I", set()).add((system, j - 1))
            if ways & DROP:
                steps.setdefault("D", set()).add((system, j))
            if ways & MEET:
                stays = system or roles[-i] == "ua"[j % 2]
                steps.setdefault("K" if stays else "R", set()).add((0, j - (not system)))
        edit = min(steps)
        audit, states, i = audit + edit, steps[edit], i - (edit != "I")
    return cost, audit


def edited(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns that the edits leave; inserted ones have an empty text."""
    out, rest = [], iter(turns)
    odd = 0  # letters of the target after its s, which says whose turn it is
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["ua"[odd % 2]]
        odd += role[:1] != "s"
        out.append({"role": role, "text": text})
    return out


def repair(rows: list[dict]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, its rows in order."""
    turns = [(row["role"] or "", row["text"] or "") for row in rows]
    roles = "".join(role[:1] or " " for role, _ in turns)
    kinds = faults(turns)
    cost, audit = align(roles, tuple(kinds))
    numbers = {row["turn"] for row in rows} - {None}
    return {"audit": audit, "cost": cost, "turns": edited(turns, audit),
            "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            **{kind: kinds.count(kind) for kind in (BLANK, DUPLICATE, TRUNCATED)}}


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, its faults, the edits, their cost and the repaired turns.

    Turns count in the order of their number, nulls first; equal numbers go by role, then by
    text. Null roles and texts count as empty. ``gaps`` counts the numbers missing between the
    smallest and the largest. Rows of one conversation meet in one task, so a conversation has
    to fit in memory; its alignment takes memory for turns times edits.
    """
    ship_package(turns.sparkSession)
    row = F.struct(turns[turn].cast("long").alias("turn"), turns[role].alias("role"), turns[text].alias("text"))
    grouped = turns.groupBy(turns[conv_id].alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("rows"))

    def repair_batch(rows: pa.Array) -> pa.Array:
        return pa.array([repair(conversation) for conversation in rows.to_pylist()], kind)

    kind = pa.struct([*[(name, pa.int64()) for name in ("cost", "gaps", "blank", "duplicate", "truncated", "illegal")],
                      ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    return grouped.select("conv_id", F.arrow_udf(repair_batch, REPAIR)("rows").alias("r")).select("conv_id", "r.*")
