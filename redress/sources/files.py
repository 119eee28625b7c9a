"""Loose files: raw complaint CSV files and stored documents.

CSV fields arrive as text, the usual null tokens become null and typed columns
are cast with ``try_cast``, so a malformed value gives null instead of failing
the job. Convert raw files once to Parquet (``exports.write_curated``) and query
that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.operators.uploads import name_from_key
from redress.sources.csv_ranges import RANGE_BYTES, read_csv_files
from redress.sources.exports import FIELDS, NULL_TOKENS
from redress.sources.landing import LANDING_SCHEMA
from redress.sources.objects import read_objects


def read_complaints_csv(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Raw complaint CSV files (header, quoted commas, doubled quotes, quoted line breaks) as typed rows.

    Columns are found by the header names of each file, whatever their order
    and case; others are left out and missing ones are null. Files of more than
    ``range_bytes`` are read by several tasks.
    """
    rows = read_csv_files(spark, path, FIELDS, range_bytes)
    text = {c: F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c)) for c in FIELDS}
    return rows.select(
        text["complaint_id"].try_cast("bigint").alias("complaint_id"),
        F.try_to_date(text["date_received"], "yyyy-MM-dd").alias("date_received"),
        *[text[c].alias(c) for c in FIELDS[2:]],
    )


def stored_documents(spark: SparkSession, store: str) -> DataFrame:
    """Size and digest of every stored file but results, so that output never becomes input."""
    return read_objects(spark, store).where(~F.col("key").startswith("results/")).select(
        "key", name_from_key(F.col("key")).alias("filename"), F.col("length").alias("n_bytes"), F.sha2("content", 256).alias("sha256"))


def read_documents(spark: SparkSession, path: str, loose_files: bool = False) -> DataFrame:
    """Stored documents as (upload_id, filename, key, content).

    By default ``path`` is the landing table. With ``loose_files`` it is a
    folder of files read with the ``binaryFile`` source; the key is the path
    below that folder and the upload id a hash of it. Stored results, under
    ``results/``, are no documents and are skipped.
    """
    if not loose_files:
        return spark.read.schema(LANDING_SCHEMA).parquet(path)
    files = read_objects(spark, path).where(~F.col("key").startswith("results/"))
    return files.select(
        F.xxhash64("key").alias("upload_id"), name_from_key(F.col("key")).alias("filename"), "key", "content")
