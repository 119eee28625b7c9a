"""Continuous answers to document status checks.

Status checks (from the API log) and uploads arrive as two streams in any order.
A check is answered by the accepted upload of its safe file name with the largest
upload_id among those received at or before it. The state kept for a name is its
uploads, without those that can never be an answer, and the times of its checks.
A new upload changes only the answers of checks after it that an older upload or
none had answered; these are found in the state and answered again, and nothing
else is read or worked on. The latest answer of each request therefore equals the
batch answer.

Answers go to a log keyed by batch id. Every write replaces the batch's own
earlier attempt, and the state goes back to where the batch began, so restarts
neither lose nor repeat answers. For very many names, keep the state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from redress.operators.documents import blank_routing
from redress.operators.uploads import checked_uploads, sanitize_filename
from redress.session import cut_lineage, work_dir
from redress.sources.landing import read_stored
from redress.sources.tables import API_REQUESTS, UPLOAD_REQUESTS, read_table

ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("upload_id", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])
#: What became of an upload's document, by the number kept in the state.
ERRORS = ("", "processing_failed", "no_text")
#: Answers as the state gives them, without nulls: these would make pandas round the ids.
FOUND = "request_id long, filename string, ready boolean, upload_id long, error string"
#: The checks of a name are dealt into so many states, and its uploads go to each, so that one name polled very often is no single task's work.
SHARES = 8


def stage_in_arrival_order(df: DataFrame, id_col: str, path: str, files: int) -> None:
    """Write a table as ``files`` Parquet files in id order, as a stream source to replay."""
    df.repartitionByRange(files, id_col).sortWithinPartitions(id_col).write.mode("overwrite").parquet(path)


def possible_answers(uploads: np.ndarray) -> np.ndarray:
    """The uploads (rows of time, id and error) that answer some check: each has a larger id than all before it."""
    uploads = uploads[np.lexsort((-uploads[:, 1], uploads[:, 0]))]
    before = np.concatenate(([np.iinfo(np.int64).min], np.maximum.accumulate(uploads[:, 1])[:-1]))
    return uploads[uploads[:, 1] > before]


def _answers(uploads: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Place of the answering upload for checks at ``times``; -1 for none."""
    return np.searchsorted(uploads[:, 0], times, "right") - 1


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in new uploads and checks of one name; return new answers and those that change."""
    kept = [np.frombuffer(part, np.int64) for part in state.get] if state.exists else [np.zeros(0, np.int64)] * 2
    uploads, checks = kept[0].reshape(-1, 3), kept[1].reshape(-1, 2)
    new = pd.concat(list(batches))
    sent = possible_answers(np.vstack((uploads, new.loc[~new["asked"], ["at", "id", "error"]].to_numpy(np.int64))))
    # Only checks at or after the first new answer can change.
    fresh = sent[~np.isin(sent[:, 1], uploads[:, 1]), 0]
    later = checks[np.searchsorted(checks[:, 0], fresh[0]) :] if len(fresh) else checks[:0]
    old = np.append(uploads[:, 1], -1)[_answers(uploads, later[:, 0])]
    changed = later[old != np.append(sent[:, 1], -1)[_answers(sent, later[:, 0])]]
    found = new.loc[new["asked"], ["at", "id"]].to_numpy(np.int64)
    checks = np.vstack((checks, found))
    state.update((sent.tobytes(), checks[np.argsort(checks[:, 0], kind="stable")].tobytes()))
    due = np.vstack((changed, found))
    place = _answers(sent, due[:, 0])
    answer = np.vstack((sent, [0, 0, 0]))[place]
    yield pd.DataFrame({"request_id": due[:, 1], "filename": key[0], "ready": place >= 0, "upload_id": answer[:, 1], "error": np.array(ERRORS)[answer[:, 2]]})


def start_status_stream(
    spark: SparkSession, checks_src: str, uploads_src: str, blocks: DataFrame, base: str, files_per_batch: int = 1
):
    """Start the merged check and upload stream; answers accumulate in ``base``/answers."""
    requests = spark.readStream.schema(API_REQUESTS).option("maxFilesPerTrigger", files_per_batch).parquet(checks_src)
    uploads = spark.readStream.schema(UPLOAD_REQUESTS).option("maxFilesPerTrigger", files_per_batch).parquet(uploads_src)
    routes = cut_lineage(blank_routing(blocks).select("upload_id", "route"))
    error = F.when(F.col("route").isNull(), 1).when(F.col("route") == "no_text", 2).otherwise(0)
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))
    # The task's number keeps the filter above the checks; below them, every body would be parsed again for it.
    checked = checked_uploads(uploads).withColumn("task", F.spark_partition_id()).where("status = 'uploaded' AND task >= 0")
    accepted = checked.join(routes, "upload_id", "left").select(
        "filename", shares.alias("share"), F.unix_micros("received_at").alias("at"), F.lit(False).alias("asked"), F.col("upload_id").alias("id"),
        error.cast("bigint").alias("error"))
    checks = requests.where(F.coalesce("check_name", F.lit("")) != "").select(
        sanitize_filename(F.col("check_name")).alias("filename"), F.pmod(F.xxhash64("request_id"), F.lit(SHARES)).cast("int").alias("share"),
        F.unix_micros("requested_at").alias("at"), F.lit(True).alias("asked"), F.col("request_id").alias("id"), F.lit(0).cast("bigint").alias("error"))
    answers = accepted.unionByName(checks).groupBy("filename", "share").applyInPandasWithState(
        _update, FOUND, "uploads binary, checks binary", "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        found = batch.select(
            "request_id", "filename", F.when(F.col("ready"), "ready").otherwise("processing").alias("status"),
            F.when(F.col("ready"), F.col("upload_id")).alias("upload_id"), F.nullif("error", F.lit("")).alias("error"), F.lit(batch_id).cast("bigint").alias("batch_id"))
        (found.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{base}/answers"))

    return (
        answers.writeStream.foreachBatch(write)
        .outputMode("update")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def latest_answers(spark: SparkSession, base: str) -> DataFrame:
    """The latest answer of every check."""
    log = read_stored(spark, f"{base}/answers", ANSWER_SCHEMA)
    cols = ["filename", "status", "upload_id", "error"]
    picked = log.groupBy("request_id").agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("a"))
    return picked.select("request_id", *[F.col(f"a.{c}").alias(c) for c in cols])


def status_check_stream_job(spark: SparkSession, tables_dir: str, output: str | None = None, files: int = 4) -> DataFrame:
    """Replay the API log and the uploads as streams and return the final answer of every check."""
    base = output or work_dir(spark, "status_stream")
    stage_in_arrival_order(read_table(spark, tables_dir, "api_requests"), "request_id", f"{base}/src_checks", files)
    stage_in_arrival_order(read_table(spark, tables_dir, "upload_requests"), "upload_id", f"{base}/src_uploads", files)
    query = start_status_stream(
        spark, f"{base}/src_checks", f"{base}/src_uploads", read_table(spark, tables_dir, "ocr_blocks"), base
    )
    query.awaitTermination()
    return latest_answers(spark, base)
