"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn. Turns are kept (K, free), given the role of user or assistant (R, 2),
deleted (D, 3), or inserted without text as user or assistant (I, 2). Blank turns and
repeated ones must be deleted; each turn left that breaks off before a full stop,
question or exclamation mark adds 1. Of equally cheap repairs, the one whose edits
spell the ASCII-least string counts.

The turns of a conversation meet in one task, sorted, and stream through it twice,
so neither pass holds more than a batch of them, however long a conversation is:

1. From the last turn to the first, dynamic programming carries the cost of the rest
   for each role that may come before. Each turn gets a backpointer, a small integer
   with the best edit for each of those roles, which travels on with the turn.
2. From the first turn to the last, the backpointers are followed and the edits made.

Spark's external sort between the passes spills turns and backpointers to disk where
they don't fit in memory. There is one shuffle, on ``conv_id``.

Turns are ordered by ``turn`` (nulls first), then role and text. Null roles and texts
count as one space, so a turn without text is blank and one without a role needs
another. Rows with a null ``conv_id`` form one conversation. Only the first letter of
a role counts. Columns other than ``conv_id``, ``turn``, ``role`` and ``text`` are not
read. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# Faults of a turn, the first that applies.
SOUND, CUT_SHORT, BLANK, DUPLICATE = range(4)

# What came before a turn: nothing, or a turn of this role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Turns still to be inserted where a conversation ends, by what came last.
MISSING_AT_END = (0, 2, 1, 0)
END_COSTS = tuple(INSERT * n for n in MISSING_AT_END)

# Edits that deal with one turn, in ASCII order.
EDITS = ("D", "IK", "IR", "K", "R")


def best_edits(rest: tuple, kind: int) -> tuple[tuple, int]:
    """Costs from this turn on, less the least of them, and the turn's backpointer.

    ``rest`` holds the costs after the turn and ``kind`` is its role and fault. The
    backpointer has four bits, an index into ``EDITS``, for each thing that may come before.
    """
    role, fault = divmod(kind, 4)
    left = TRUNCATED if fault == CUT_SHORT else 0
    may_stay = fault in (SOUND, CUT_SHORT)

    def stay(before: int) -> list[tuple[int, str]]:
        if not may_stay:
            return []
        edits = [(REROLE + left + rest[NEXT[before]], "R")]
        if role == NEXT[before] or (role == SYSTEM and before == NOTHING):
            edits.append((left + rest[role], "K"))
        return edits

    costs, pointer = [], 0
    for before in range(4):
        inserted = [(INSERT + cost, "I" + edit) for cost, edit in stay(NEXT[before])]
        cost, edit = min([(DELETE + rest[before], "D"), *inserted, *stay(before)])
        costs.append(cost)
        pointer |= EDITS.index(edit) << (4 * before)
    least = min(costs)
    return tuple(cost - least for cost in costs), pointer


def add_backpointers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fill ``pointer`` for turns that arrive from the last to the first of each conversation."""
    costs, known = END_COSTS, {}
    for batch in batches:
        pointers = []
        for position, kind in zip(batch["position"].tolist(), batch["kind"].tolist(), strict=True):
            if (costs, kind) not in known:
                known[costs, kind] = best_edits(costs, kind)
            costs, pointer = known[costs, kind]
            pointers.append(pointer)
            if position == 1:
                costs = END_COSTS
        yield batch.assign(pointer=pointers)


def follow(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Yield (turn, edits) for turns that arrive in order, and (None, edits) at each conversation's end.

    ``edits`` lists (letter, role, text) in order.
    """
    before = None
    for batch in batches:
        for turn in batch.itertuples(index=False):
            if turn.position == 1:
                if before is not None:
                    yield None, ending(before)
                before = NOTHING
            edits = []
            for letter in EDITS[(turn.pointer >> (4 * before)) & 15]:
                if letter == "D":
                    edits.append(("D", None, None))
                    continue
                before = turn.kind // 4 if letter == "K" else NEXT[before]
                role = turn.role if letter == "K" else ROLE_NAMES[before]
                edits.append((letter, role, "" if letter == "I" else turn.text))
            yield turn, edits
    if before is not None:
        yield None, ending(before)


def ending(before: int) -> list[tuple]:
    """The turns to insert at the end of a conversation."""
    return [("I", ROLE_NAMES[role], "") for role in (USER, ASSISTANT)[2 - MISSING_AT_END[before] :]]


def planned_turns(turns: DataFrame) -> DataFrame:
    """The turns in order within each partition, with their faults and backpointers."""
    nothing = F.lit(" ")
    rows = turns.select(
        F.col("conv_id").cast("string").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", nothing).alias("role"),
        F.coalesce("text", nothing).alias("text"),
    ).repartition("conv_id")
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    letter = F.substring("role", 1, 1)
    pair = F.concat(F.lag(letter).over(in_order), letter)
    jump = F.try_subtract("turn", F.lag("turn").over(in_order)) - 1
    rows = rows.select(
        "*",
        F.row_number().over(in_order).alias("position"),
        F.coalesce(F.greatest(jump, F.lit(0)), F.lit(0)).alias("gap"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
    )
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position")) > 1
    written = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(written == "", BLANK)
        .when(again, DUPLICATE)
        .when(~F.substring(written, -1, 1).isin(".", "!", "?"), CUT_SHORT)
        .otherwise(SOUND)
    )
    role = F.when(letter == "s", SYSTEM).when(letter == "u", USER).when(letter == "a", ASSISTANT).otherwise(0)
    rows = rows.select(
        "conv_id", "position", "role", "text", "gap", "illegal", (role * 4 + fault).alias("kind"), F.lit(0).alias("pointer")
    )
    backward = rows.sortWithinPartitions("conv_id", F.desc("position"))
    return backward.mapInPandas(add_backpointers, rows.schema).sortWithinPartitions("conv_id", "position")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, conv_id, count = [], None, 0
        for turn, edits in follow(batches):
            if turn is not None and turn.position == 1:
                conv_id, count = turn.conv_id, 0
            for letter, role, text in edits:
                if letter != "D":
                    rows.append((conv_id, count, role, text))
                    count += 1
            if len(rows) >= 1000:
                yield pd.DataFrame(rows, columns=["conv_id", "turn", "role", "text"])
                rows = []
        yield pd.DataFrame(rows, columns=["conv_id", "turn", "role", "text"])

    repaired = planned_turns(turns).mapInPandas(write, "conv_id string, turn long, role string, text string")
    return repaired.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


REPORT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and letters of its repair, and the repaired text's SHA-256.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal``
    neighbouring turns whose roles may not follow each other. The digest is of the
    repaired turns as ``role:text``, joined by line feeds.
    """
    price = {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}
    columns = ["conv_id", *REPORT_COLUMNS, "audit", "repaired_sha256"]

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = []
        for turn, edits in follow(batches):
            if turn is not None:
                if turn.position == 1:
                    conv_id, counts, audit, digest = turn.conv_id, dict.fromkeys(REPORT_COLUMNS, 0), bytearray(), None
                fault = turn.kind % 4
                counts["gaps"] += turn.gap
                counts["illegal"] += turn.illegal
                counts["blank"] += fault == BLANK
                counts["duplicate"] += fault == DUPLICATE
                counts["truncated"] += fault == CUT_SHORT
            for letter, role, text in edits:
                audit += letter.encode()
                counts["cost"] += price[letter]
                if letter != "D":
                    counts["cost"] += TRUNCATED * (letter != "I" and fault == CUT_SHORT)
                    digest, joint = (hashlib.sha256(), "") if digest is None else (digest, "\n")
                    digest.update(f"{joint}{role}:{text}".encode())
            if turn is None:
                digest = digest or hashlib.sha256()
                done.append((conv_id, *counts.values(), audit.decode(), digest.hexdigest()))
                if len(done) >= 1000:
                    yield pd.DataFrame(done, columns=columns)
                    done = []
        yield pd.DataFrame(done, columns=columns)

    longs = ", ".join(f"{name} long" for name in REPORT_COLUMNS)
    rows = planned_turns(turns).mapInPandas(report, f"conv_id string, {longs}, audit string, repaired_sha256 string")
    return rows.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
