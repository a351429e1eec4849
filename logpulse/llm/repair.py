"""Damaged conversations repaired by the cheapest edits.

A good conversation is empty, or starts with a user turn, perhaps after a system turn, and alternates until an
assistant turn ends it.  An edit keeps, renames or deletes the next turn, or inserts an empty one.  The edits form a
lattice of (turns read, last role written).  Two Dijkstra searches cross it, one from each end, until no pair of
their heaps' first entries can be part of a cheaper or equally cheap way.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Initials of the roles that may follow each role; the last one is the role that a new or renamed turn gets.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NEW_ROLES = {"u": "user", "a": "assistant"}
COMPLETE = ("", "a")
DONE = "."
# Edits: Keep, Rerole, Delete, Insert.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
# Added for a turn that stays although its text breaks off.
TRUNCATED_COST = 5
INSERTS = [(role, to[-1], COSTS["I"], "I") for role, to in NEXT.items()]

SPACE = " \t\n\v\f\r"
FAULTS = ("blank", "duplicate", "truncated")


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): ``blank``, ``duplicate`` of an earlier turn, ``truncated`` or none."""
    seen, out = set(), []
    for turn in turns:
        last = turn[1].rstrip(SPACE)[-1:]
        out.append("blank" if not last else "duplicate" if turn in seen else None if last in ".!?" else "truncated")
        seen.add(turn)
    return out


@lru_cache(maxsize=10_000)
def _edits(initial: str, fault: str | None) -> list[tuple[str, str, int, str]]:
    """The edits of one turn: role before, role after, cost and letter."""
    out = [(role, role, COSTS["D"], "D") for role in NEXT]
    if fault in (None, "truncated"):
        late = TRUNCATED_COST if fault else 0
        out += [(role, initial, COSTS["K"] + late, "K") for role, to in NEXT.items() if initial and initial in to]
        out += [(role, to[-1], COSTS["R"] + late, "R") for role, to in NEXT.items()]
    return out


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The least cost that makes (role initial, fault) turns a good conversation, and the edits' letters.

    Of equally cheap edits, the letters that come first in ASCII order.
    """
    steps = [*(_edits(*turn) for turn in turns), [(role, DONE, 0, "") for role in COMPLETE]]
    # Entries: cost, steps taken, letters, role.  A free edit always takes a step, so a place is popped after all
    # entries that lead to it, and first with its least letters.
    heaps = [(0, 0, "", "")], [(0, 0, "", DONE)]
    known: tuple[dict, dict] = {(0, ""): (0, "")}, {(len(steps), DONE): (0, "")}
    opened: tuple[set, set] = set(), set()
    best = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        back = heaps[1][0] < heaps[0][0]
        cost, taken, letters, role = heapq.heappop(heaps[back])
        at = len(steps) - taken if back else taken
        if (at, role) in opened[back]:
            continue
        opened[back].add((at, role))
        known[back][at, role] = cost, letters
        moves = [(at, 0, e) for e in INSERTS] if at < len(steps) else []
        if back and at > 0:
            moves += [(at - 1, 1, e) for e in steps[at - 1]]
        elif not back and at < len(steps):
            moves += [(at + 1, 1, e) for e in steps[at]]
        for to, step, (before, after, price, letter) in moves:
            here, there = (after, before) if back else (before, after)
            if here != role:
                continue
            grown = letter + letters if back else letters + letter
            met = known[not back].get((to, there))
            if met:
                whole = cost + price + met[0], met[1] + grown if back else grown + met[1]
                best = whole if best is None else min(best, whole)
            if (to, there) not in opened[back]:
                heapq.heappush(heaps[back], (cost + price, taken + step, grown, there))
    return best


def apply_edits(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The (role, text) turns that the edits leave."""
    out, last, rest = [], "", iter(turns)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        if letter in "RI":
            role = NEW_ROLES[NEXT[last][-1]]
        out.append((role, text))
        last = role[0]
    return out


def repair_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: what is wrong with it, the cheapest edits, and the turns that they leave.

    ``gaps`` are missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault,
    ``illegal`` the neighbours whose roles may not follow each other.  ``audit`` has a letter for each edit (Keep,
    Rerole, Delete, Insert), ``cost`` is their sum, ``repaired`` the resulting turns as an array of (role, text).

    Turns are ordered by number, then role and text, nulls first, so repeated rows are neighbours.  A null role or text
    is empty.  Rows without a conversation id form one conversation with a null id.  A conversation has to fit a row.
    """
    number = F.col(turn).cast("long").alias("turn")
    message = F.struct(number, *[F.coalesce(F.col(c), F.lit("")).alias(to) for c, to in ((role, "role"), (text, "text"))])
    gathered = messages.groupBy(F.col(conversation).alias("key")).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    counts = ["gaps", *FAULTS, "illegal", "cost"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for read in batch.column("messages"):
                read = read.as_py()
                turns = [(m["role"], m["text"]) for m in read]
                found, initials = faults(turns), [r[:1] for r, _ in turns]
                cost, audit = cheapest_edits(list(zip(initials, found)))
                numbers = {m["turn"] for m in read} - {None}
                row = {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "cost": cost, "audit": audit}
                row |= {fault: found.count(fault) for fault in FAULTS}
                row["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))
                row["repaired"] = [{"role": r, "text": t} for r, t in apply_edits(turns, audit)]
                rows.append(row)
            turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
            out = [pa.array([r[c] for r in rows], pa.int64()) for c in counts]
            out += [pa.array([r["audit"] for r in rows], pa.string()), pa.array([r["repaired"] for r in rows], pa.list_(turn_type))]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *out], ["key", *counts, "audit", "repaired"])

    kind = messages.schema[conversation].dataType.simpleString()
    schema = f"key {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired array<struct<role: string, text: string>>"
    return gathered.mapInArrow(repair, schema).withColumnRenamed("key", conversation)


def repair_digests(messages: DataFrame) -> DataFrame:
    """Repairs conversations and replaces the repaired turns by a digest of their lines ``role:text``."""
    found = repair_conversations(messages)
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return found.withColumn("repaired_sha256", F.sha2(F.encode(lines, "UTF-8"), 256)).drop("repaired")
