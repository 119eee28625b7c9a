"""Spreading CPU-heavy row-wise work over the cluster's cores.

Parsing upload bodies, decoding payloads, splitting CSV files and scanning
narratives with regular expressions cost far more CPU than their bytes
suggest. A small input file is read as one partition, and adaptive
execution may merge a small shuffle back into one, so such work would run
in a single task. ``spread`` repartitions only when the input has fewer
partitions than the cluster's default parallelism; a large input, already
split across many tasks, is left as it is and pays no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` over at least the default parallelism, hash-partitioned by ``keys`` when given; a stream stays as it is."""
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)
