"""Typed readers for the complaint and document tables.

Every table is read with an explicit schema, so a drifted file fails loudly
instead of silently changing types, and Catalyst can prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMPLAINTS = T.StructType([
    T.StructField("complaint_id", T.LongType()),
    T.StructField("date_received", T.DateType()),
    T.StructField("company", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("issue", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("timely_response", T.StringType()),
    T.StructField("narrative", T.StringType()),
])

COMPLAINT_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("csv_text", T.StringType()),
])

NARRATIVE_SENTIMENT = T.StructType([
    T.StructField("complaint_id", T.LongType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("positive_score", T.DoubleType()),
    T.StructField("negative_score", T.DoubleType()),
    T.StructField("neutral_score", T.DoubleType()),
    T.StructField("mixed_score", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
])

NARRATIVE_EMBEDDINGS = T.StructType([
    T.StructField("complaint_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("model", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("polarity", T.IntegerType()),
])

UPLOAD_REQUESTS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("is_base64_encoded", T.BooleanType()),
])

OCR_BLOCKS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("block_type", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("more", T.StringType()),
    T.StructField("limit", T.StringType()),
    T.StructField("offset", T.StringType()),
])

MODEL_CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("called_at", T.TimestampType()),
    T.StructField("response", T.StringType()),
])

MODEL_CALL_TEXTS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("complaint_id", T.LongType()),
])

GENERATOR_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("company", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
    T.StructField("response", T.StringType()),
])

SCHEMAS = {
    "complaints": COMPLAINTS,
    "complaint_exports": COMPLAINT_EXPORTS,
    "narrative_sentiment": NARRATIVE_SENTIMENT,
    "narrative_embeddings": NARRATIVE_EMBEDDINGS,
    "lexicon": LEXICON,
    "upload_requests": UPLOAD_REQUESTS,
    "ocr_blocks": OCR_BLOCKS,
    "api_requests": API_REQUESTS,
    "model_calls": MODEL_CALLS,
    "model_call_texts": MODEL_CALL_TEXTS,
    "generator_replies": GENERATOR_REPLIES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet directory or single file, optionally with a fixed schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def register_tables(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = tuple(SCHEMAS)) -> None:
    """Register the tables of ``tables_dir`` as temporary views under their names."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def query_tables(spark: SparkSession, tables_dir: str, sql: str, params: dict | None = None) -> DataFrame:
    """Run Spark SQL over the complaint tables with named bind parameters (``:name``).

    Parameters are values, never spliced into the query text, so quotes or
    SQL inside them can only fail to match.
    """
    register_tables(spark, tables_dir)
    return spark.sql(sql, args=params or {})
