"""Clustering, sampling and splitting: properties and a brute-force cost reference."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from redress.operators import topics as T
from redress.plans import models as M
from redress.sources.tables import read_table


def reference_cost(X, k=8, starts=10, seed=0):
    """Best-of-``starts`` Lloyd iterations from k-means++ seeds, in numpy."""
    rng = np.random.default_rng(seed)
    best = np.inf
    for _ in range(starts):
        centres = [X[rng.integers(len(X))]]
        for _ in range(k - 1):
            d = np.min(((X[:, None, :] - np.array(centres)[None]) ** 2).sum(-1), 1)
            centres.append(X[rng.choice(len(X), p=d / d.sum())])
        C = np.array(centres)
        for _ in range(300):
            a = ((X[:, None, :] - C[None]) ** 2).sum(-1).argmin(1)
            C2 = np.array([X[a == j].mean(0) if (a == j).any() else C[j] for j in range(k)])
            if np.allclose(C2, C):
                break
            C = C2
        best = min(best, ((X - C[a]) ** 2).sum())
    return best


def test_clustering_properties(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    table = M.topic_clustering_job(spark, tables_dir)
    complaints = read_table(spark, tables_dir, "complaints")
    embeddings = read_table(spark, tables_dir, "narrative_embeddings")
    ids = T.embedded_eligible_ids(complaints, embeddings)
    assignment = {r["complaint_id"]: r["topic_cluster_id"] for r in table.select("complaint_id", "topic_cluster_id").distinct().collect()}
    points = embeddings.join(ids, "complaint_id", "left_semi").collect()
    assert {r["complaint_id"] for r in points} == set(assignment)
    X = np.array([r["embedding"] for r in points], dtype=float)
    labels = np.array([assignment[r["complaint_id"]] for r in points])
    assert set(labels) == set(range(8))
    means = np.array([X[labels == j].mean(0) for j in range(8)])
    d = ((X[:, None, :] - means[None]) ** 2).sum(-1)
    own = d[np.arange(len(X)), labels]
    assert np.all(own <= d.min(1) * (1 + 1e-6) + 1e-12)
    cost = own.sum()
    assert cost <= reference_cost(X) * 1.01
    sizes = np.bincount(labels, minlength=8)
    assert list(sizes) == sorted(sizes, reverse=True)


def test_clustering_uses_one_task_a_core_at_most(spark, monkeypatch):
    seen, fit = [], T.KMeans.fit
    monkeypatch.setattr(T.KMeans, "fit", lambda self, points: seen.append(points.rdd.getNumPartitions()) or fit(self, points))
    rows = spark.range(0, 400, 1, 100).select(F.array(F.rand(1), F.rand(2)).alias("embedding"), F.col("id").alias("complaint_id"))
    T.best_kmeans(T.vectors(rows), k=2, n_init=2)
    assert len(seen) == 2 and max(seen) <= spark.sparkContext.defaultParallelism


def test_split_is_stable_and_about_one_in_five(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    emb = read_table(spark, tables_dir, "narrative_embeddings")
    split = T.split_ids(emb)
    again = T.split_ids(emb.repartition(7).orderBy(F.rand(3)))
    a = {r[0]: r[1] for r in split.collect()}
    assert a == {r[0]: r[1] for r in again.collect()}
    assert abs(sum(v == "test" for v in a.values()) / len(a) - 0.2) <= 0.02


def test_sample_is_exact_and_repeatable(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    complaints = read_table(spark, tables_dir, "complaints")
    eligible = T.eligible_rows(complaints).select("complaint_id")
    n_eligible = eligible.distinct().count()
    small = T.sample_ids(eligible, 100)
    shuffled = T.sample_ids(eligible.repartition(5).orderBy(F.rand(1)), 100)
    assert small.count() == 100
    assert sorted(r[0] for r in small.collect()) == sorted(r[0] for r in shuffled.collect())
    assert T.sample_ids(eligible, 10**6).count() == n_eligible


def test_classifier_beats_majority_at_scale(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    predictions = M.issue_predictions(spark, tables_dir)
    rows = predictions.collect()
    accuracy = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
    majority = max(np.unique([r["label"] for r in rows], return_counts=True)[1]) / len(rows)
    assert accuracy >= 0.8 and accuracy > majority
