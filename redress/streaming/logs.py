"""Logs that a stream appends to and reads back by key, a few folders at a time.

Rows lie in folders by a hash of their key, and below by batch. A batch that
needs everything known about its own keys reads the folders of these keys alone,
however long the log has grown. A batch that runs again replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.sources.landing import read_stored

#: More folders leave more of a log unread, but every batch writes a file to each that it touches. A log keeps the number it began with.
BUCKETS = 16


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def append_log(rows: DataFrame, path: str, key: str, batch_id: int) -> None:
    """Write the rows of a batch to the log at ``path``."""
    placed = rows.withColumn("bucket", _bucket(key)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    # One file a folder: otherwise every task writes to every folder.
    (placed.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "batch_id").parquet(path))


def read_batch(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The rows that one batch wrote."""
    return read_stored(spark, path, f"{schema}, bucket int, batch_id bigint").where(F.col("batch_id") == batch_id).drop("bucket", "batch_id")


def read_keys(spark: SparkSession, path: str, schema: str, keys: DataFrame, before: int | None = None) -> DataFrame:
    """All rows of the log whose key is among the distinct ``keys``, a table of that one column; those of batches ``before`` one if given."""
    (key,) = keys.columns
    # At most BUCKETS small numbers reach Spark's driver.
    buckets = [row[0] for row in keys.select(_bucket(key)).distinct().collect()]
    log = read_stored(spark, path, f"{schema}, bucket int, batch_id bigint").where(F.col("bucket").isin(buckets))
    log = log if before is None else log.where(F.col("batch_id") < before)
    return log.drop("bucket", "batch_id").join(keys, key, "left_semi")
