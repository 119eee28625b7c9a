"""Distinct counts by period and similar complaints against exact answers."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from redress.operators.periods import distinct_by_period, merge_months, summarize_months
from redress.operators.similar import similar_complaints
from redress.plans import reports
from redress.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_periods_are_close_to_exact_counts(spark, data_root, tables):
    tables_dir = os.path.join(data_root, tables)
    seen = defaultdict(lambda: [0, set(), set()])
    for r in read_table(spark, tables_dir, "complaints").select("date_received", "company", "state").collect():
        month = seen[r["date_received"].strftime("%Y-%m")]
        month[0] += 1
        month[1].add(r["company"])
        month[2].add(r["state"])
    months = sorted(seen)
    got = {(r["from_month"], r["to_month"]): r for r in reports.distinct_companies_by_period_report(spark, tables_dir).collect()}
    assert len(got) == len(months) * (len(months) + 1) // 2
    for i, first in enumerate(months):
        total, companies, states = 0, set(), set()
        for last in months[i:]:
            total += seen[last][0]
            companies |= seen[last][1] - {None}
            states |= seen[last][2] - {None}
            row = got[first, last]
            assert row["complaints"] == total
            assert abs(row["companies"] - len(companies)) <= 0.05 * len(companies) and abs(row["states"] - len(states)) <= 0.05 * len(states)


def test_summaries_merge_and_do_not_depend_on_order(spark):
    rows = spark.range(40000).select(F.expr("date'2024-01-05' + cast(id % 3 as int) * 31").alias("date_received"), F.concat(F.lit("c"), "id").alias("company"), F.lit(None).cast("string").alias("state"))
    once = distinct_by_period(summarize_months(rows)).collect()
    parts = [summarize_months(rows.where(F.col("company").endswith("7") == odd).orderBy(F.rand(3)).coalesce(1)) for odd in (True, False)]
    assert sorted(map(tuple, distinct_by_period(merge_months(*parts)).collect())) == sorted(map(tuple, once))
    assert all(r["states"] == 0 for r in once)


def recall(got, rows, k=5):
    """Share of true neighbour pairs found; checks ranks, numbers of rows and similarities on the way."""
    found = defaultdict(list)
    for r in got:
        found[r["complaint_id"]].append((r["rank"], r["similar_id"], r["similarity"]))
    hits = total = 0
    for model in {r["model"] for r in rows}:
        own = [r for r in rows if r["model"] == model and r["embedding"] and any(r["embedding"])]
        ids, vectors = np.array([r["complaint_id"] for r in own]), np.array([r["embedding"] for r in own], float)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        place = {i: n for n, i in enumerate(ids.tolist())}
        cosine = np.round(vectors @ vectors.T, 7)
        np.fill_diagonal(cosine, -2)
        for i, row in enumerate(cosine):
            best = ids[np.lexsort((ids, -row))][: min(k, len(ids) - 1)]
            mine = sorted(found.pop(int(ids[i]), []))
            assert [m[0] for m in mine] == list(range(1, len(best) + 1))
            assert all(abs(s - row[place[j]]) < 1e-5 for _, j, s in mine)
            assert [m[1] for m in mine] == [j for _, j in sorted((-s, j) for _, j, s in mine)]
            hits += len({m[1] for m in mine} & set(best.tolist()))
            total += len(best)
    assert not found
    return hits / max(total, 1)


@pytest.mark.parametrize("tables,cell_size", [("sf0.1", 1000), ("sf0.1", 100), ("odd", 1000)])
def test_similar_complaints_finds_true_neighbours(spark, data_root, tables, cell_size):
    embeddings = read_table(spark, os.path.join(data_root, tables), "narrative_embeddings")
    assert recall(similar_complaints(embeddings, cell_size=cell_size).collect(), embeddings.collect()) >= 0.95


def test_models_zero_vectors_and_scale(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((60, 8))
    vectors[10:20] = vectors[0]
    rows = [(i, v.tolist(), "a" if i < 57 else "b") for i, v in enumerate(vectors)] + [(90, [0.0] * 8, "a"), (91, None, "a"), (92, [], "b"), (93, [float("nan")] * 8, "b"), (94, vectors[3].tolist(), None)]
    table = spark.createDataFrame(rows, "complaint_id long, embedding array<float>, model string")
    got = similar_complaints(table).collect()
    assert recall(got, table.where("complaint_id < 90").collect()) == 1
    scaled = table.withColumn("embedding", F.transform("embedding", lambda x: (x * 3).cast("float")))
    assert sorted(map(tuple, similar_complaints(scaled).select("complaint_id", "rank", "similar_id").collect())) == sorted(tuple(r)[:3] for r in got)
    assert similar_complaints(table.limit(0)).collect() == []


def test_no_vector_is_copied_for_the_cells_it_searches(spark):
    """Vectors without any groups need nearly all cells; only neighbours found are shuffled then."""
    vectors = np.random.default_rng(6).standard_normal((400, 32))
    table = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(vectors)], "complaint_id long, embedding array<float>, model string")
    got = similar_complaints(table, cell_size=20)
    assert "vector" not in got._jdf.queryExecution().toString()
    assert recall(got.collect(), table.collect()) >= 0.95
