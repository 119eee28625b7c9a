"""Stored sentiment-service scores: current score per complaint and reports on it.

The service may score a complaint again later with a newer model. The
current score of a complaint_id is its row with the latest ``scored_at``,
then the greater ``model_version``, then the greater ``sentiment`` (binary
order), then the greater ``positive_score``. It is picked with one
``max_by`` aggregate, whose partial aggregation keeps a hot id cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redress.functions.text import utf8_length, year_month

SCORE_COLUMNS = ["sentiment", "positive_score", "negative_score", "neutral_score", "mixed_score"]
STORED_COLUMNS = SCORE_COLUMNS + ["model_version", "scored_at"]


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per complaint_id: its current score, columns unchanged."""
    order = F.struct("scored_at", "model_version", "sentiment", "positive_score")
    picked = scores.groupBy("complaint_id").agg(F.max_by(F.struct(*STORED_COLUMNS), order).alias("s"))
    return picked.select("complaint_id", *[F.col(f"s.{c}").alias(c) for c in STORED_COLUMNS])


def sentiment_breakdown(scores: DataFrame) -> DataFrame:
    """Current scores counted per label, largest first, ties by label."""
    return (
        latest_scores(scores)
        .groupBy("sentiment")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("sentiment").asc_nulls_last())
    )


def sentiment_with_complaints(complaints: DataFrame, scores: DataFrame) -> DataFrame:
    """Distinct complaint rows joined by id to their current score."""
    # Exact repeats collapse; rows that differ in any column stay separate.
    rows = complaints.distinct().select("complaint_id", "date_received", "company", "issue", "timely_response")
    current = latest_scores(scores).select("complaint_id", *SCORE_COLUMNS)
    return rows.join(current, "complaint_id", "inner")


def method_agreement(lexicon_scores: DataFrame, scores: DataFrame) -> DataFrame:
    """How often each label of the lexicon method meets each current label of the service.

    ``share`` is the part of the service label's complaints.
    """
    service = latest_scores(scores).select("complaint_id", F.col("sentiment").alias("service_sentiment"))
    both = lexicon_scores.select("complaint_id", F.col("sentiment").alias("lexicon_sentiment")).join(service, "complaint_id")
    pairs = both.groupBy("service_sentiment", "lexicon_sentiment").agg(F.count(F.lit(1)).alias("complaints"))
    # At most a few labels on either side.
    total = F.sum("complaints").over(Window.partitionBy("service_sentiment"))
    return pairs.withColumn("share", F.col("complaints") / total)


def unscored_narratives(complaints: DataFrame, scores: DataFrame) -> DataFrame:
    """Complaints with a non-empty narrative and no stored score at all."""
    with_text = complaints.where(F.col("narrative").isNotNull() & (F.col("narrative") != ""))
    per_id = with_text.groupBy("complaint_id").agg(F.max(utf8_length("narrative")).alias("narrative_bytes"))
    # Key columns are de-duplicated before the join, so a repeated id costs one row in the shuffle.
    scored_ids = scores.select("complaint_id").distinct()
    return per_id.join(scored_ids, "complaint_id", "left_anti")


def orphan_sentiment_rows(complaints: DataFrame, scores: DataFrame) -> DataFrame:
    """Stored scores whose complaint_id matches no complaint."""
    per_id = scores.groupBy("complaint_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("scored_at").alias("last_scored_at")
    )
    return per_id.join(complaints.select("complaint_id").distinct(), "complaint_id", "left_anti")


def monthly_sentiment_trend(complaints: DataFrame, scores: DataFrame) -> DataFrame:
    """Per month and label: distinct scored (complaint_id, month) pairs and their share of the month."""
    pairs = complaints.select("complaint_id", year_month("date_received").alias("month")).distinct()
    current = latest_scores(scores).select("complaint_id", "sentiment")
    counted = pairs.join(current, "complaint_id").groupBy("month", "sentiment").agg(
        F.count(F.lit(1)).alias("count")
    )
    month_total = F.sum("count").over(Window.partitionBy("month"))
    return counted.select("month", "sentiment", "count", (F.col("count") / month_total).alias("share"))


def company_sentiment_profile(complaints: DataFrame, scores: DataFrame) -> DataFrame:
    """Per company: scored complaints, how many are NEGATIVE, and the mean negative score."""
    pairs = complaints.select("complaint_id", "company").distinct()
    current = latest_scores(scores).select("complaint_id", "sentiment", "negative_score")
    joined = pairs.join(current, "complaint_id")
    agg = joined.groupBy("company").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("sentiment") == "NEGATIVE").cast("bigint").alias("negative"),
        F.avg("negative_score").alias("mean_negative_score"),
    )
    return agg.select(
        "company", "scored", "negative", (F.col("negative") / F.col("scored")).alias("negative_share"),
        "mean_negative_score",
    )
