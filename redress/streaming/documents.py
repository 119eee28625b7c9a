"""Continuous document analysis over the append-only landing table.

A first Structured Streaming query reads upload requests, appends accepted
uploads to the landing table (each upload_id once) and keeps rejected
requests with their category. A second one reads the landing table and the
recogniser's blocks, which may arrive in any order. Both are kept in logs by
upload; every micro-batch analyses the documents it touches, new ones and those
with new blocks, exactly as in batch. Its results go to the result log under its
own batch id, replacing any earlier attempt of the same batch, so a replay after
a crash or restart never duplicates a result. The current store is the log
reduced to the latest result of the largest upload_id per safe file name, which
is the same whatever order the batches ran in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redress.operators.documents import RESULT_SCHEMA, analyze_documents
from redress.session import work_dir
from redress.sources.landing import LANDING_SCHEMA, read_stored, take_in, write_result_objects
from redress.sources.tables import OCR_BLOCKS, UPLOAD_REQUESTS, read_table, table_path
from redress.streaming.logs import append_log, read_batch, read_keys

DOCUMENT_FIELDS = "upload_id long, filename string, key string"
BLOCK_FIELDS = "upload_id long, pos int, block_type string, text string, confidence double"
STORE_COLUMNS = ["filename", "upload_id", "extracted_text", "sentiment", "sentiment_scores", "summary", "error",
                 "request_id"]


def start_intake_stream(spark: SparkSession, requests: str, landing: str, rejected: str, checkpoint: str,
                        files_per_batch: int = 8):
    """Start the stream from the upload requests at ``requests`` (a path or pattern) to the landing table.

    Every batch lands its accepted uploads and logs its rejected ones, each
    upload_id once, so a batch that runs again adds nothing.
    """
    source = spark.readStream.schema(UPLOAD_REQUESTS).option("maxFilesPerTrigger", files_per_batch).parquet(requests)

    def process(batch: DataFrame, _batch_id: int) -> None:
        take_in(batch.sparkSession, batch, landing, rejected)

    return (
        source.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_result_stream(spark: SparkSession, landing: str, blocks: str, lexicon: DataFrame, base: str, files_per_batch: int = 8):
    """Start the stream from the landing table and the blocks at ``blocks`` to the result log below ``base``.

    A document without blocks gets a failure result, and another result once
    blocks arrive. The stream runs until both sources are drained.
    """
    landed = spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    found = spark.readStream.schema(OCR_BLOCKS).option("maxFilesPerTrigger", files_per_batch).parquet(blocks)
    events = landed.select("upload_id", "filename", "key").unionByName(found, allowMissingColumns=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        append_log(batch.where("key IS NOT NULL").select("upload_id", "filename", "key"), f"{base}/documents", "upload_id", batch_id)
        append_log(batch.where("key IS NULL").select(*OCR_BLOCKS.fieldNames()), f"{base}/blocks", "upload_id", batch_id)
        new = [read_batch(session, f"{base}/{name}", fields, batch_id).select("upload_id") for name, fields in (("documents", DOCUMENT_FIELDS), ("blocks", BLOCK_FIELDS))]
        touched = new[0].union(new[1]).distinct()
        documents = read_keys(session, f"{base}/documents", DOCUMENT_FIELDS, touched)
        known = read_keys(session, f"{base}/blocks", BLOCK_FIELDS, touched)
        results = analyze_documents(documents, known, lexicon).withColumn("batch_id", F.lit(batch_id))
        (
            results.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{base}/results_log")
        )

    return (
        events.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current_results(spark: SparkSession, results_log: str) -> DataFrame:
    """The result store: one row per safe file name, the latest result of the largest upload_id."""
    schema = T.StructType(RESULT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    log = read_stored(spark, results_log, schema)
    picked = log.groupBy("filename").agg(F.max_by(F.struct(*STORE_COLUMNS[1:]), F.struct("upload_id", "batch_id")).alias("r"))
    return picked.select("filename", *[F.col(f"r.{c}").alias(c) for c in STORE_COLUMNS[1:]])


def document_result_stream_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Stream the upload requests into the landing table and that into the result store; return the store."""
    base = output or work_dir(spark, "document_stream")
    landing = f"{base}/landing"
    # As a pattern, the path may be one file as well as a folder of files.
    requests, blocks = (table_path(tables_dir, name) + "*" for name in ("upload_requests", "ocr_blocks"))
    start_intake_stream(spark, requests, landing, f"{base}/rejected", f"{base}/intake_checkpoint").awaitTermination()
    start_result_stream(spark, landing, blocks, read_table(spark, tables_dir, "lexicon"), base).awaitTermination()
    current = current_results(spark, f"{base}/results_log")
    write_result_objects(current, base)
    return current
