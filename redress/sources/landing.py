"""The append-only landing table of accepted uploads, and the document result store.

The landing table holds ``(upload_id, filename, key, content)``; the document
stream reads it. Appends are idempotent: an upload_id already landed is
never written again, so a repeated or replayed request lands once.

Results are stored as one JSON object per safe file name, at
``results/<name>.json`` below the store's folder; writing a name again
replaces only that name's object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from redress.functions.text import single_json_object
from redress.operators.uploads import result_key, upload_contents, upload_outcomes
from redress.session import cut_lineage
from redress.sources.objects import read_objects, write_objects

LANDING_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

STORED_FIELDS = (
    "filename string, extracted_text string, sentiment string, "
    "sentiment_scores struct<Positive: double, Negative: double, Neutral: double, Mixed: double>, "
    "summary string, error string, request_id string"
)
RESULT_FIELDS = ("filename", "extracted_text", "sentiment", "sentiment_scores", "summary", "error", "request_id")
REJECTED_SCHEMA = "upload_id long, received_at timestamp, raw_filename string, status string"


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored table, or an empty one when nothing has been written to ``path`` yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The landed uploads, or an empty table when nothing has landed yet."""
    return read_stored(spark, path, LANDING_SCHEMA)


def log_rejected(spark: SparkSession, outcomes: DataFrame, path: str) -> None:
    """Append rejected uploads, with their category, that are not in the log yet."""
    rejected = outcomes.where(F.col("status") != "uploaded").select("upload_id", "received_at", "raw_filename", "status")
    known = read_stored(spark, path, REJECTED_SCHEMA).select("upload_id").hint("merge")
    rejected.join(known, "upload_id", "left_anti").write.mode("append").parquet(path)


def append_landing(spark: SparkSession, requests: DataFrame, path: str) -> None:
    """Append the accepted uploads among ``requests`` that have not landed before; only their payloads are decoded."""
    # Every batch asks for all ids landed so far: a merge join does not send them through Spark's driver each time.
    new = requests.join(read_landing(spark, path).select("upload_id").hint("merge"), "upload_id", "left_anti")
    upload_contents(new).select(*LANDING_SCHEMA.fieldNames()).write.mode("append").parquet(path)


def take_in(spark: SparkSession, requests: DataFrame, landing: str, rejected: str) -> DataFrame:
    """Validate requests, land accepted uploads once and log rejected ones once; returns the outcomes."""
    outcomes = cut_lineage(upload_outcomes(requests))
    append_landing(spark, requests, landing)
    log_rejected(spark, outcomes, rejected)
    return outcomes


def write_result_objects(current: DataFrame, store: str) -> None:
    """Write one JSON object per file name to ``results/<name>.json`` below ``store``.

    Null fields are left out, which gives the three stored shapes: success
    (filename, extracted_text, sentiment, sentiment_scores, summary), no text
    (filename, error) and failure (filename, error, request_id).
    """
    content = F.to_json(F.struct(*RESULT_FIELDS))
    write_objects(current.select(result_key(F.col("filename")).alias("key"), content.alias("content")), store)


def read_result_objects(spark: SparkSession, store: str) -> DataFrame:
    """Every stored result with its ``result_key``; ``readable`` is false where the file is not one JSON object."""
    text = F.try_validate_utf8(F.col("content").cast("string"))
    stored = read_objects(spark, f"{store}/results").select(
        F.concat(F.lit("results/"), F.col("key")).alias("result_key"), single_json_object(text, STORED_FIELDS).alias("_r"))
    fields = [F.col(f"_r.{c}").alias(c) for c in RESULT_FIELDS]
    return stored.select("result_key", F.col("_r").isNotNull().alias("readable"), *fields)
