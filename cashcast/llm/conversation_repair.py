"""Repairs the structure of chat conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn.  To get there, a turn may be kept (free), given the role that its place needs
(cost 2) or deleted (3), and an empty user or assistant turn may be inserted anywhere (2).
Blank and repeated turns have to go; a turn that breaks off costs 1 as long as it stays.

One integer stands for each way to repair the rest of a conversation.  Its high digits are the
cost, its low ones the edits' letters in order, with zeros at the end; so the smallest integer
is the cheapest way and, of several, the first in the alphabet.  From the last turn to the
first, the smallest integer for each state of the role pattern decides everything.  The time
grows with the square of a conversation's length, as the integers grow with it.

Only the facts on each turn meet in one task, a few bytes a turn; the texts then pass by the
finished edits in order and are never held together.

A null role or text counts as one space.  Turns are in order of their number, nulls first; equal
ones in order of role and text.  Rows without conversation id are left out.  Equal rows are
repeated turns.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.llm.common import whole_groups

WHITE = " \t\n\x0b\x0c\r"
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
SYSTEM, USER, ASSISTANT, OTHER = range(4)
DELETE, INSERT, KEEP, REROLE = range(1, 5)  # in the order of their letters
LETTERS = "?DIKR"
DIGIT = 3  # bits of an edit

# States of the role pattern: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM_DONE, USER_DONE, PAIR_DONE = range(4)
NEXT = (USER_DONE, USER_DONE, PAIR_DONE, USER_DONE)  # by an inserted turn or one with a new role
NEEDED = (USER, USER, ASSISTANT, USER)

FACTS_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                "audit string")


def cheapest_edits(roles: list[int], faults: list[int]) -> tuple[int, str]:
    """The least cost of a repair and the letters of its edits."""
    width = DIGIT * (3 * len(roles) + 2)  # each turn may have two insertions before it
    low, top = (1 << width) - 1, width - DIGIT

    def after(edit: int, cost: int, rest: int) -> int:
        return ((rest >> width) + cost << width) | (edit << top) | ((rest & low) >> DIGIT)

    def with_insertions(ways: list[int]) -> list[int]:
        user = min(ways[USER_DONE], after(INSERT, 2, ways[PAIR_DONE]))
        pair = min(ways[PAIR_DONE], after(INSERT, 2, ways[USER_DONE]))
        return [min(ways[START], after(INSERT, 2, user)), min(ways[SYSTEM_DONE], after(INSERT, 2, user)), user, pair]

    unfinished = 3 * len(roles) + 5 << width
    best = with_insertions([0, unfinished, unfinished, 0])
    for role, fault in zip(reversed(roles), reversed(faults)):
        ways = []
        for state in range(4):
            way = after(DELETE, 3, best[state])
            if fault <= TRUNCATED:
                way = min(way, after(REROLE, 2 + fault, best[NEXT[state]]))
                if role == NEEDED[state]:
                    way = min(way, after(KEEP, fault, best[NEXT[state]]))
                elif role == SYSTEM and state == START:
                    way = min(way, after(KEEP, fault, best[SYSTEM_DONE]))
            ways.append(way)
        best = with_insertions(ways)
    letters = f"{best[START] & low:0{width // DIGIT}o}".rstrip("0")
    return best[START] >> width, "".join(LETTERS[int(x)] for x in letters)


def _in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with filled nulls and the columns that order equal turn numbers: role, the start of the text, a digest."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    return (turns.where(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)
            .withColumn("start", F.left("text", F.lit(64)))
            .withColumn("digest", F.unhex(F.sha2("text", 256))))


ORDER = ("turn", "role", "start", "digest")  # ascending, nulls first


def find_repairs(turns: DataFrame) -> DataFrame:
    """For each conversation its faults, the least cost of a repair, and ``audit``, the letters of the edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``gaps`` counts missing turn numbers and
    ``illegal`` neighbours whose roles may not follow each other; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault.
    """
    end = F.rtrim("text", F.lit(WHITE))
    repeats = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(*ORDER)) > 1
    initial = F.left("role", F.lit(1))
    facts = (_in_order(turns)
             .select("conv_id", "turn", "role", "start", "digest",
                     (end == "").alias("blank"), F.right(end, F.lit(1)).isin(*".!?").alias("ended"))
             .repartition("conv_id")
             .withColumn("fault", F.when(F.col("blank"), BLANK).when(repeats, DUPLICATE)
                         .when(~F.col("ended"), TRUNCATED).otherwise(SOUND))
             .withColumn("kind", F.when(initial == "s", SYSTEM).when(initial == "u", USER)
                         .when(initial == "a", ASSISTANT).otherwise(OTHER))
             .sortWithinPartitions("conv_id", *ORDER)
             .select("conv_id", "turn", "kind", "fault"))
    return facts.mapInArrow(_repairs, FACTS_SCHEMA)


def _repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    follows = np.zeros((4, 4), bool)
    follows[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True
    for table in whole_groups(batches, "conv_id"):
        ids, kinds, faults = (table[c].to_numpy() for c in ("conv_id", "kind", "fault"))
        numbered = table["turn"].is_valid().to_numpy()
        numbers = table["turn"].fill_null(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
        out = []
        for a, b in zip(cuts, cuts[1:]):
            known = numbers[a:b][numbered[a:b]]
            gaps = int(known[-1] - known[0]) - np.count_nonzero(np.diff(known)) if len(known) else 0
            count = np.bincount(faults[a:b], minlength=4)
            out.append((ids[a], gaps, count[BLANK], count[DUPLICATE], count[TRUNCATED],
                        np.count_nonzero(~follows[kinds[a:b - 1], kinds[a + 1:b]]),
                        *cheapest_edits(kinds[a:b].tolist(), faults[a:b].tolist())))
        *numbers, audits = zip(*out)
        names = [f.split()[0] for f in FACTS_SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in numbers), pa.array(audits)], names)


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` (from 0), ``role``, ``text`` and the ``edit`` that made each.

    The turns of a conversation come one after another, in order, in one partition.
    """
    rows = _in_order(turns).unionByName(repairs.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
               .select("conv_id", "audit", "role", "text"))
    return ordered.mapInArrow(_edited, "conv_id long, place long, role string, text string, edit string")


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    conversation, audit, at, place, state = None, "", 0, 0, START

    def add(edit: str, role: str | None, text: str) -> None:
        nonlocal place, state
        if role is not None and state == START and role[0] == "s":
            state = SYSTEM_DONE
        else:
            role = role or ("assistant" if NEEDED[state] == ASSISTANT else "user")
            state = NEXT[state]
        out.append((conversation, place, role, text, edit))
        place += 1

    def add_missing() -> None:
        nonlocal at
        while audit[at:at + 1] == "I":
            add("I", None, "")
            at += 1

    def batch() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 5
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)],
                                          ["conv_id", "place", "role", "text", "edit"])

    for part in batches:
        for conv_id, edits, role, text in zip(*(c.to_pylist() for c in part.columns)):
            if edits is not None:  # the edits of a conversation come before its turns
                add_missing()
                conversation, audit, at, place, state = conv_id, edits, 0, 0, START
                continue
            add_missing()
            edit = audit[at]
            at += 1
            if edit != "D":
                add(edit, role if edit == "K" else None, text)
        yield batch()
    add_missing()
    yield batch()
