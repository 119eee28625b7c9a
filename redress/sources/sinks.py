"""Table sinks of the enrichment jobs.

Each overwrites its own output table: the sentiment scores as CSV with a
header and no index column, and the topic cluster table as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SENTIMENT_COLUMNS = ["complaint_id", "sentiment", "positive_score", "negative_score", "neutral_score", "mixed_score"]
CLUSTER_COLUMNS = ["complaint_id", "company", "product", "issue", "narrative_clean", "topic_cluster_id"]


def write_sentiment_csv(scores: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the complaint sentiment table as CSV with a header row."""
    scores.select(*SENTIMENT_COLUMNS).write.mode("overwrite").option("header", True).csv(path)


def write_clusters(clusters: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the topic cluster table as Parquet."""
    clusters.select(*CLUSTER_COLUMNS).write.mode("overwrite").parquet(path)
