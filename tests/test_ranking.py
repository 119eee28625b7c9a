"""Global ranks, running sums and keyed running maxima against brute force, with a hot key that
spans many range partitions."""

from __future__ import annotations

import random

import pytest

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from redress.functions.ranking import rank_rows, running_max_by_key

SETTINGS = settings(max_examples=4, deadline=None,
                    suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
COALESCE = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def uncoalesced(spark):
    """Keep every range partition apart, as on a large input, so keys span several partitions."""
    before = spark.conf.get(COALESCE)
    spark.conf.set(COALESCE, "false")
    yield spark
    spark.conf.set(COALESCE, before)


def test_hot_key_spans_several_partitions(uncoalesced):
    spark = uncoalesced
    rows = [("hot" if i % 10 < 7 else f"k{i % 3}", i, i % 500) for i in range(3000)]
    df = spark.createDataFrame(rows, "key STRING, id INT, ts INT").repartition(16)
    tagged = df.orderBy("key", "ts", "id").select("key", F.spark_partition_id().alias("p"))
    assert tagged.where("key = 'hot'").select("p").distinct().count() > 2


@SETTINGS
@given(st.integers(min_value=0, max_value=10**6))
def test_running_max_with_hot_key(uncoalesced, seed):
    spark = uncoalesced
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.7 else f"k{rng.randrange(20)}"
        value = rng.randrange(10_000) if rng.random() < 0.6 else None
        rows.append((key, i, rng.randrange(500), value))
    df = spark.createDataFrame(rows, "key STRING, id INT, ts INT, value INT").repartition(16)
    out = running_max_by_key(df, "key", [F.col("ts").asc(), F.col("id").asc()], "value", "best")
    got = {r["id"]: r["best"] for r in out.collect()}
    best = {}
    expected = {}
    for key, i, ts, value in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        if value is not None:
            best[key] = max(best.get(key, value), value)
        expected[i] = best.get(key)
    assert got == expected


@SETTINGS
@given(st.integers(min_value=0, max_value=10**6))
def test_global_rank_and_running_sum(uncoalesced, seed):
    spark = uncoalesced
    rng = random.Random(seed)
    rows = [(f"c{i}", rng.randrange(50)) for i in range(2500)]
    df = spark.createDataFrame(rows, "name STRING, n BIGINT").repartition(16)
    out = rank_rows(df, [F.col("n").desc(), F.col("name").asc()], running={"run": "n"}, totals=True).collect()
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    total = sum(r[1] for r in rows)
    running = 0
    expected = {}
    for rank, (name, n) in enumerate(ordered, start=1):
        running += n
        expected[name] = (rank, running, total)
    assert {r["name"]: (r["rank"], r["run"], r["_total_run"]) for r in out} == expected
