"""Factorised text vectors against hashed term counts, on held-out complaints, and on odd texts."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from redress.operators.meaning import fit_term_space
from redress.operators.topics import eligible_rows, embed_texts
from redress.sources.tables import read_table


def shared_issues(rows, k: int = 5) -> float:
    """Share of the ``k`` nearest neighbours that were filed under the same issue."""
    vectors, issues = np.array([r["embedding"] for r in rows], float), np.array([r["issue"] for r in rows])
    cosine = vectors @ vectors.T
    np.fill_diagonal(cosine, -2)
    return float((issues[np.argsort(-cosine, axis=1)[:, :k]] == issues[:, None]).mean())


def test_neighbours_share_an_issue_more_often(spark, data_root):
    complaints = read_table(spark, os.path.join(data_root, "sf0.1"), "complaints")
    texts = eligible_rows(complaints).groupBy("complaint_id").agg(F.max("issue").alias("issue"), F.max("narrative_clean").alias("text"))
    held_out = F.pmod(F.xxhash64("complaint_id"), F.lit(5)) == 0
    space = fit_term_space(texts.where(~held_out), "text")
    tested = texts.where(held_out)
    found = shared_issues(tested.select("issue", space.embed(F.col("text")).alias("embedding")).collect())
    assert found > shared_issues(embed_texts(tested, "text").select("issue", "embedding").collect()) + 0.02


def test_odd_texts(spark):
    texts = spark.createDataFrame([(t,) for t in [None, "", " ", "word", "late fee charged", "late fee again", "fee was late", "word " * 5000] * 3], "text string")
    vectors = [np.array(r[0]) for r in texts.select(fit_term_space(texts, "text", 4).embed(F.col("text"))).collect()]
    lengths = [float(np.linalg.norm(v)) for v in vectors]
    assert all(len(v) == 4 for v in vectors) and all(abs(n) < 1e-6 or abs(n - 1) < 1e-5 for n in lengths)
    assert lengths[0] == lengths[1] == lengths[2] == 0 and lengths[4] > 0
    none = texts.limit(0)
    assert none.select(fit_term_space(none, "text").embed(F.col("text"))).collect() == []
