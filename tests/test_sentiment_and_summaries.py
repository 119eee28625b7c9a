"""Lexicon sentiment and extractive summaries on hand-made text."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from redress.operators.sentiment import complaint_sentiment, flatten_scores, prepare_lexicon, score_text
from redress.operators.summaries import summarize_groups

LEXICON = [("good", 1), (" Great", 1), ("bad", -1), ("awful", -1), ("", 1), ("mixed", 1), ("mixed", -1),
           ("not happy", -1), ("good", 1)]


def lexicon(spark):
    return spark.createDataFrame(LEXICON, "term STRING, polarity INT")


def scores(spark, texts, **kw):
    df = spark.createDataFrame(list(enumerate(texts)), "id INT, text STRING")
    out = flatten_scores(score_text(df, ["id"], "text", lexicon(spark), **kw))
    return {r["id"]: r for r in out.collect()}


def test_lexicon_preparation(spark):
    got = {r["term"]: r["polarity"] for r in prepare_lexicon(lexicon(spark)).collect()}
    assert got == {"good": 1, "great": 1, "bad": -1, "awful": -1, "not happy": -1}


def test_labels_and_masses(spark):
    texts = ["Good GOOD great", "bad", "good bad", "nothing here", "", None, "good", "bad awful good", "mixed"]
    got = scores(spark, texts)
    labels = [got[i]["sentiment"] for i in range(len(texts))]
    # "bad awful good": p=1, n=2, so MIXED (2m = 2) outweighs NEGATIVE (n - m = 1).
    assert labels == ["POSITIVE", "NEGATIVE", "MIXED", "NEUTRAL", "NEUTRAL", "NEUTRAL", "POSITIVE", "MIXED",
                      "NEUTRAL"]
    r = got[2]
    assert (r["positive_score"], r["negative_score"], r["mixed_score"], r["neutral_score"]) == (0.0, 0.0, 2 / 3, 1 / 3)
    for r in got.values():
        total = r["positive_score"] + r["negative_score"] + r["mixed_score"] + r["neutral_score"]
        assert abs(total - 1.0) < 1e-12


def test_join_path_agrees_with_inline_path(spark):
    texts = ["Good GOOD great", "bad awful good", "good bad", "nothing", "été good"]
    inline = scores(spark, texts)
    joined = scores(spark, texts, inline_limit=0)
    for i in range(len(texts)):
        assert inline[i].asDict() == joined[i].asDict()


def test_only_first_4900_bytes_count(spark):
    text = "x" * 4899 + " bad"
    assert scores(spark, [text])[0]["sentiment"] == "NEUTRAL"
    assert scores(spark, ["bad " + "x" * 5000])[0]["sentiment"] == "NEGATIVE"


def test_complaint_sentiment_scores_greatest_text(spark):
    rows = [(1, "bad"), (1, "good"), (2, None), (3, "")]
    df = spark.createDataFrame(rows, "complaint_id BIGINT, narrative STRING")
    got = {r["complaint_id"]: r["sentiment"] for r in complaint_sentiment(df, lexicon(spark)).collect()}
    assert got == {1: "POSITIVE", 3: "NEUTRAL"}


def test_summary_sentences_come_from_the_text(spark):
    docs = [
        ("acme", 1, "The card was charged twice. I called twice! Nobody answered? The charge stayed."),
        ("acme", 2, "The card was charged twice. Refund never came."),
        ("beta", 1, "Short."),
        ("gamma", 1, "   "),
    ]
    df = spark.createDataFrame(docs, "company STRING, pos INT, narrative STRING")
    got = {r["company"]: r["summary"] for r in summarize_groups(df, ["company"], "pos", "narrative", 2).collect()}
    assert got["beta"] == "Short."
    assert "gamma" not in got
    chosen = re.findall(r"[^.!?]*[.!?]", got["acme"])
    assert len(chosen) == 2
    source = " ".join(d[2] for d in docs if d[0] == "acme")
    for sentence in chosen:
        assert sentence.strip() in source
    assert got["acme"].startswith("The card was charged twice.")


def test_reference_sql_names_the_same_stop_words(spark):
    from redress.operators import summaries

    assert summaries.STOP_WORDS == summaries.stop_words()


def test_rows_with_the_same_key_keep_their_own_scores(spark):
    df = spark.createDataFrame([(1, "good good"), (1, "bad"), (1, "bad"), (2, None)], "id INT, text STRING")
    found = [sorted(map(str, score_text(df, ["id"], "text", lexicon(spark), **kw).collect())) for kw in ({}, {"inline_limit": 0})]
    assert found[0] == found[1] and len(found[0]) == 4
