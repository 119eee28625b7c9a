"""Conversation repair against all edit sequences of small made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from redress.llm import repair

WHITE = " \t\n\x0b\x0c\r"
TURNS = "conv_id long, turn long, role string, text string, fault string, place string"


def faults_of(rows):
    """First fault of each (role, text), in order."""
    found = []
    for i, (role, text) in enumerate(rows):
        rest = text.rstrip(WHITE)
        found.append("blank" if not rest else "duplicate" if (role, text) in rows[:i] else None if rest[-1] in ".!?" else "truncated")
    return found


def cheapest(rows):
    """Cost, audit and repaired turns by trying everything: up to two insertions at every gap and every edit of every row."""
    faults, best = faults_of(rows), None
    gaps = [("",), ("u",), ("a",), ("u", "a"), ("a", "u")]
    choices = [["D"] if f in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for f in faults]
    for edits in product(*choices):
        for inserts in product(gaps, repeat=len(rows) + 1):
            cost, audit, turns = 0, "", []
            for i in range(len(rows) + 1):
                for role in filter(None, inserts[i]):
                    cost, audit = cost + 3, audit + "I"
                    turns.append(({"u": "user", "a": "assistant"}[role], ""))
                if i < len(rows):
                    audit += edits[i][0]
                    cost += {"D": 4, "K": 0, "R": 3}[edits[i][0]] + 3 * (edits[i] != "D" and faults[i] == "truncated")
                    if edits[i] != "D":
                        turns.append(({"K": rows[i][0], "Ru": "user", "Ra": "assistant"}[edits[i]], rows[i][1]))
            if (best is None or (cost, audit) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in turns)):
                best = (cost, audit, turns)
    return best


@pytest.fixture(scope="module")
def conversations():
    # Made-up turns of up to three rows, so that every way can be tried.
    rng = random.Random(11)
    roles, texts = ["system", "user", "assistant", "tool", " "], ["Yes.", "No! ", "cut off", " \t", "", "So?\n", "Ça va"]
    return [[(rng.choice(roles), rng.choice(texts)) for _ in range(rng.choice([1, 2, 3, 3]))] for _ in range(120)]


def test_repairs_equal_trying_everything(spark, conversations):
    rows = [(i, 2 * t if i % 3 else t, role, text, "x", "y") for i, turns in enumerate(conversations) for t, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    ids = spark.range(-1, len(conversations)).select(F.col("id").alias("conv_id"), F.lit(1).alias("cost"))
    got = {r["conv_id"]: r for r in repair.repair_report(ids, spark.createDataFrame(rows, TURNS)).collect()}
    assert len(got) == len(conversations) + 1
    for i, turns in enumerate(conversations):
        cost, audit, repaired = cheapest(turns)
        text = "\n".join(f"{role}:{said}" for role, said in repaired)
        assert (got[i]["cost"], got[i]["audit"]) == (cost, audit), turns
        assert got[i]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        faults = faults_of(turns)
        assert [got[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[0][0] + b[0][0] for a, b in zip(turns, turns[1:])]
        assert got[i]["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)
        assert got[i]["gaps"] == (len(turns) - 1 if i % 3 else 0)
    assert tuple(got[-1])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_repaired_turns_and_nulls(spark):
    rows = [(1, 5, "assistant", "Hi."), (1, None, "system", "Be kind."), (1, 9, None, "What?"), (1, 9, "user", None), (None, 1, "user", "Alone."), (1, 5, "assistant", "Hi.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edits = repair.repair_conversations(table).orderBy("conv_id", "number").collect()
    assert [(e["conv_id"], e["edit"], e["role"], e["text"]) for e in edits] == [
        (None, "K", "user", "Alone."), (None, "I", "assistant", ""), (1, "K", "system", "Be kind."), (1, "R", "user", "Hi."), (1, "D", None, None),
        (1, "R", "assistant", "What?"), (1, "D", None, None)]
    assert repair.repair_conversations(table.limit(0)).collect() == []
    report = {r["conv_id"]: r for r in repair.repair_report(table, table).collect()}
    assert report[1]["cost"] == sum(e["cost"] for e in edits if e["conv_id"] == 1) and report[None]["audit"] == "KI" and report[1]["gaps"] == 3
    assert repair.repair_report(table.limit(0), table.limit(0)).collect() == []


def test_a_conversation_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        turns = spark.range(5000).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"),
                                         F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"))
        report = repair.repair_report(turns, turns.where("turn != 2500")).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    said = [f"{'assistant' if i % 2 else 'user'}:{'' if i == 2500 else f'{i}.'}" for i in range(5000)]
    assert (report["cost"], report["gaps"], report["illegal"]) == (3, 1, 1)
    assert report["audit"] == "K" * 2500 + "I" + "K" * 2499
    assert report["repaired_sha256"] == hashlib.sha256("\n".join(said).encode()).hexdigest()
