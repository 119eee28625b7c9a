"""Ranked search against scores worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from redress.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, all_terms = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 90 + 90 * c.total() * n_docs // all_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]), i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1) if s]
    return rows


def made_up(seed, number):
    rng = random.Random(seed)
    words = [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(3000)] + ["Été", "ÉTÉ", "日本", "x_y", "A-B", "the"] * 40
    return [(i, rng.choice([" ", "\n", ", "]).join(rng.choices(words, k=rng.choice([1, 3, 20, 20, 20, 200])))) for i in range(number)]


def test_ranks_equal_scoring_every_document(spark, monkeypatch):
    docs = made_up(1, 900)
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, " .,;!")]
    items = [(i, text[:200]) for i, text in made_up(2, 40)] + [(100, docs[5][1]), (101, None), (102, "..."), (103, "nowhere"), (104, "THE the The")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n", F.lit("x")).repartition(5)
    asked = spark.createDataFrame([*items, items[3]], "item_id long, text string").withColumn("doc_id", F.lit(1))
    want = ranked(docs, items)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
    try:
        assert sorted(map(tuple, lexical.search_documents(table, asked).collect())) == sorted(want)
        monkeypatch.setattr(lexical, "BLOCK_BYTES", 2000)
        monkeypatch.setattr(lexical, "SLAB_BYTES", 50)
        assert sorted(map(tuple, lexical.search_documents(table, asked).collect())) == sorted(want)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "b")], "item_id string, text string")
    assert [tuple(r)[:3] for r in lexical.search_documents(docs, items).collect()] == [("q", 1, 1)]
    assert lexical.search_documents(docs.limit(0), items).collect() == []
    assert lexical.search_documents(docs, items.limit(0)).collect() == []
