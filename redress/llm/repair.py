"""Repair the structure of conversations with the cheapest edits.

A repaired conversation may open with a system turn and then holds pairs of a
user and an assistant turn. Blank turns and turns said before are deleted; any
other turn is kept, given the role that its place asks for, or deleted; missing
turns are inserted without text.

All rows of a conversation stream through one task in order of their turns,
twice, and neither pass holds more than a batch of them. The first pass runs from
the last turn to the first. It carries the cost of a good end from each state
across the batches and leaves with every row what to do there in each state, a
byte that Spark sorts and spills with the row. The second pass follows these
from the first turn on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

DELETE, INSERT, KEEP, REROLE = range(4)
NAMES = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: States by the role of the turn before: none yet, system, user, assistant. What may come next, by its initial.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = ({"s": AFTER_SYSTEM, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_ASSISTANT}, {"u": AFTER_USER})
#: The state that an inserted or rerolled turn leads to, and its role.
WANTED = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
ROLE = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
#: Turns to insert after the last row in each state, and what they cost.
MISSING = (0, 2, 1, 0)
ENDING = tuple(INSERT_COST * n for n in MISSING)
WHITE = " \t\n\x0b\x0c\r"


def find_faults(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its ``place`` and its first ``fault``.

    Rows stand in order of ``turn``, nulls first, then role and text. A fault is
    "blank" (nothing but white space), "duplicate" (role and text stood earlier in
    the conversation) or "truncated" (the last character ends no sentence), or
    else null. ``misplaced`` marks a role that may not follow the one before it.
    Null roles and texts count as a space.
    """
    conversation = Window.partitionBy("conv_id")
    said = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    order = conversation.orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.left("role", F.lit(1))
    placed = said.select("*", F.row_number().over(order).alias("place"), F.concat(F.lag(initial).over(order), initial).alias("roles"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    rest = F.rtrim("text", F.lit(WHITE))
    fault = F.when(rest == "", "blank").when(again, "duplicate").when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), "truncated")
    misplaced = F.coalesce(~F.col("roles").isin("su", "ua", "au"), F.lit(False))
    return placed.select("conv_id", "turn", "place", "role", "text", fault.alias("fault"), misplaced.alias("misplaced"))


@lru_cache(maxsize=100_000)
def _decide(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Cost of a good end from each state before a row, and the edits that lead there, two bits a state.

    ``after`` holds the costs behind the row. Of equally cheap edits the one
    whose initial comes first is taken.
    """
    more = TRUNCATED_COST if fault == "truncated" else 0
    found = []
    for state in range(4):
        options = [(DELETE_COST + after[state], DELETE)]
        if fault not in ("blank", "duplicate"):
            options.append((REROLE_COST + more + after[WANTED[state]], REROLE))
            if initial in NEXT[state]:
                options.append((more + after[NEXT[state][initial]], KEEP))
        found.append(min(options))
    # An inserted turn leads to another state before the same row; more than three in a row only go round.
    for _ in range(3):
        found = [min(found[s], (INSERT_COST + found[WANTED[s]][0], INSERT)) for s in range(4)]
    return tuple(cost for cost, _ in found), sum(edit << 2 * state for state, (_, edit) in enumerate(found))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``edits`` to rows that come conversation by conversation, the last turn first."""
    current, after = object(), ENDING
    for batch in batches:
        plans = []
        for key, role, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "fault"))):
            if key != current:
                current, after = key, ENDING
            # Only differences matter, so few cases ever arise.
            after, edits = _decide(tuple(c - min(after) for c in after), role[:1], fault)
            plans.append(edits)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(plans, pa.int16())], names=[*batch.schema.names, "edits"])


Edit = tuple[object, int, str, int, str | None, str | None]


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Edit]]:
    """The edits of each conversation in order, from rows with ``edits`` in order of their turns."""
    current, state, number = None, START, 0

    def insert(edits: list[Edit]) -> None:
        nonlocal state, number
        state, number = WANTED[state], number + 1
        edits.append((current, number, "I", INSERT_COST, ROLE[state], ""))

    for batch in batches:
        edits: list[Edit] = []
        for key, place, role, text, fault, plan in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text", "fault", "edits"))):
            if place == 1:
                for _ in range(MISSING[state]):
                    insert(edits)
                current, state, number = key, START, 0
            while (edit := plan >> 2 * state & 3) == INSERT:
                insert(edits)
            number += 1
            more = TRUNCATED_COST if fault == "truncated" else 0
            if edit == DELETE:
                edits.append((key, number, "D", DELETE_COST, None, None))
            elif edit == KEEP:
                state = NEXT[state][role[:1]]
                edits.append((key, number, "K", more, role, text))
            else:
                state = WANTED[state]
                edits.append((key, number, "R", REROLE_COST + more, ROLE[state], text))
        yield edits
    edits = []
    for _ in range(MISSING[state]):
        insert(edits)
    yield edits


def _planned(faults: DataFrame) -> DataFrame:
    """Rows with what to do at each, together by conversation and in order of their turns."""
    backwards = faults.drop("turn", "misplaced").sortWithinPartitions("conv_id", F.col("place").desc())
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in backwards.schema.fields)
    return backwards.mapInArrow(_plan, f"{types}, edits smallint").sortWithinPartitions("conv_id", "place")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that bring each conversation of ``turns`` into order, one row each.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read. The result has ``conv_id``, ``number`` (from 1), ``edit`` (K keep, R give
    another role, D delete, I insert), ``cost``, and the ``role`` and ``text`` of the
    repaired turn, null for a deleted one. Of equally cheap ways the one whose
    letters come first is taken. Null roles never stay; null texts are blank;
    rows with the same turn number are ordered by role and text, and repeated
    ones deleted; a null id is a conversation like any other; an empty table
    gives no rows.
    """
    key = turns.schema["conv_id"].dataType
    types = (to_arrow_type(key), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string())
    names = ["conv_id", "number", "edit", "cost", "role", "text"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edits in _follow(batches):
            columns = list(zip(*edits)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return _planned(find_faults(turns)).mapInArrow(write, f"conv_id {key.simpleString()}, number long, edit string, cost long, role string, text string")


def _digest(faults: DataFrame) -> DataFrame:
    """``cost``, ``audit`` and ``repaired_sha256`` of every conversation; its text is hashed as it streams by."""
    key = faults.schema["conv_id"].dataType
    names = ["conv_id", "cost", "audit", "repaired_sha256"]
    types = (to_arrow_type(key), pa.int64(), pa.string(), pa.string())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit: list[str] = []
        current, cost, sha, gap = None, 0, hashlib.sha256(), b""
        for edits in _follow(batches):
            done = []
            for conversation, number, edit, price, role, text in edits:
                if number == 1 and audit:
                    done.append((current, cost, "".join(audit), sha.hexdigest()))
                    audit, cost, sha, gap = [], 0, hashlib.sha256(), b""
                current = conversation
                audit.append(edit)
                cost += price
                if role is not None:
                    sha.update(gap + f"{role}:{text}".encode())
                    gap = b"\n"
            yield _rows(done, types, names)
        yield _rows([(current, cost, "".join(audit), sha.hexdigest())] if audit else [], types, names)

    return _planned(faults).mapInArrow(digest, f"conv_id {key.simpleString()}, cost long, audit string, repaired_sha256 string")


def _rows(rows: list[tuple], types: tuple[pa.DataType, ...], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _count(fault: str) -> Column:
    return F.count_if(F.col("fault") == fault).alias(fault)


def repair_report(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Faults of the ``turns`` of all ``conversations`` and the repair of each.

    One row per distinct ``conv_id`` of ``conversations``: ``gaps`` (turn numbers
    missing between the first and the last), ``blank``, ``duplicate`` and
    ``truncated`` rows, ``illegal`` (roles that may not follow the one before),
    ``cost`` and ``audit`` (the letters of the edits) of the repair, and
    ``repaired_sha256`` over its turns as ``role:text``, joined by line feeds. A
    conversation without turns has zeros, no edits and the hash of an empty text.
    """
    faults = find_faults(turns)
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).alias("gaps"), _count("blank"), _count("duplicate"), _count("truncated"), F.count_if("misplaced").alias("illegal"))
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    found = ids.join(counts.alias("c"), F.col("id").eqNullSafe(F.col("c.conv_id")), "left")
    found = found.join(_digest(faults).alias("d"), F.col("id").eqNullSafe(F.col("d.conv_id")), "left")
    numbers = [F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    nothing = F.lit(hashlib.sha256().hexdigest())
    return found.select(F.col("id").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
