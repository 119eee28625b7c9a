"""Questions to the whole corpus: right answers over any number of hops, and few messages."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from redress.llm.buckets import Route, ask_corpus
from redress.llm.words import hash_words

COUNTS = pa.schema([("bucket", pa.int64()), ("count", pa.int64()), ("total", pa.float64())])


@pytest.mark.parametrize(("fan_out", "short"), [(1024, ()), (5, ()), (2, ()), (3, (7,))])
def test_words_are_counted_over_any_number_of_hops(spark, fan_out, short):
    number = 20
    texts = {b: " ".join(f"w{i}" for i in range(0, 300, b % 7 + 1)) if b != 4 else "" for b in range(number)}

    def ask(batch):
        keys = np.unique(hash_words(batch["text"].to_pylist())[0])
        return [(7, keys, np.ones(len(keys), "<u4"))]

    def add_up(_kind, places, facts):
        return np.bincount(places, facts).astype("<u4")[places]

    def finish(batch, answers, sums):
        return [(batch["bucket"][0].as_py(), int(answers[7].sum()), sums[0])]

    rows = spark.createDataFrame(list(texts.items()), "bucket long, text string").select("bucket", F.col("text").cast("binary").alias("text"))
    got = ask_corpus(rows, number, ask, add_up, ("<u4", "<u4"), finish, COUNTS, short, (7, 1, lambda _places, facts: np.array([facts.sum()])), fan_out)
    often = Counter(w for t in texts.values() for w in t.split())
    assert {r["bucket"]: (r["count"], r["total"]) for r in got.collect()} == {
        b: (sum(often[w] for w in t.split()), sum(often.values())) for b, t in texts.items()}


def test_messages_grow_with_the_buckets():
    keys = np.sort(np.random.default_rng(1).integers(0, 2**63, 4000).astype(np.uint64) * np.uint64(2))
    sent = []
    for number in (64, 128, 256, 512):
        route = Route(number, 8)
        hops, senders = 0, set(range(number))
        for hop in range(1, route.hops + 1):
            rows = [r for s in senders for r in route.send(hop, s, 0, keys, keys, "<u8")]
            hops, senders = hops + len(rows), {r[0] for r in rows}
        sent.append(hops)
    assert all(rows <= 8 * 3 * number * 1.5 for rows, number in zip(sent, (64, 128, 256, 512)))
