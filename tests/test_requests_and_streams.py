"""API request answers against brute force, and the streams against their batch forms."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from redress.operators import uploads as U
from redress.plans import api
from redress.sources.tables import API_REQUESTS, OCR_BLOCKS, UPLOAD_REQUESTS, read_table
from redress.streaming import documents as SD
from redress.streaming import status as SS
from redress.streaming.logs import append_log, read_keys


def as_dict(df):
    return {r["request_id"]: (r["filename"], r["status"], r["upload_id"], r["error"]) for r in df.collect()}


def test_a_batch_answers_only_checks_that_its_uploads_change(spark, tmp_path):
    def at(hour):
        return dt.datetime(2024, 5, 1, hour)

    body = '{"filename": "%s", "file_base64": "QQ=="}'
    arrivals = [  # made-up uploads (id, name, hour), then checks (id, name, hour)
        ([(1, "a.txt", 3)], [(i, "a.txt", i) for i in range(10)]),
        ([(2, "a.txt", 7), (3, "b.txt", 1)], []),
        ([(2, "a.txt", 7)], [(20, "a.txt", 8), (21, "b.txt", 0)]),
        ([(4, "b.txt", 0), (0, "a.txt", 5)], []),
    ]
    blocks = spark.createDataFrame([(1, 0, "LINE", "text", 9.0), (2, 0, "LINE", " ", 9.0)], OCR_BLOCKS)
    for uploads, checks in arrivals:
        spark.createDataFrame([(i, at(h), body % name, False) for i, name, h in uploads], UPLOAD_REQUESTS).write.mode("append").parquet(f"{tmp_path}/uploads")
        spark.createDataFrame([(i, at(h), name, None, None, None, None) for i, name, h in checks], API_REQUESTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/checks")
        SS.start_status_stream(spark, f"{tmp_path}/checks", f"{tmp_path}/uploads", blocks, str(tmp_path), 100).awaitTermination()
    log = spark.read.parquet(f"{tmp_path}/answers").orderBy("batch_id", "request_id").collect()
    batches = sorted({r["batch_id"] for r in log})
    answered = [[(r["request_id"], r["upload_id"], r["error"]) for r in log if r["batch_id"] == b] for b in batches]
    assert answered == [
        [(i, None, None) if i < 3 else (i, 1, None) for i in range(10)],
        [(i, 2, "no_text") for i in (7, 8, 9)],
        [(20, 2, "no_text"), (21, None, None)],
        [(21, 4, "processing_failed")],
    ]


def test_a_batch_reads_only_the_folders_of_its_keys(spark, tmp_path, capsys):
    for batch in range(3):
        append_log(spark.range(batch * 100, batch * 100 + 100).withColumn("text", F.lit("x")), str(tmp_path), "id", batch)
    keys = spark.range(7, 9)
    rows = read_keys(spark, str(tmp_path), "id long, text string", keys)
    assert sorted(r["id"] for r in rows.collect()) == [7, 8]
    capsys.readouterr()
    rows.explain("formatted")
    assert "PartitionFilters: [bucket" in capsys.readouterr().out.replace("isnotnull(bucket", "bucket")


def test_uploads_streamed_in_two_parts_keep_every_outcome(spark, data_root, tmp_path):
    requests = read_table(spark, os.path.join(data_root, "sf0.01"), "upload_requests")
    paths = [str(tmp_path / name) for name in ("landing", "rejected", "checkpoint")]
    for part in range(2):
        # The second part holds some requests of the first again; the stream restarts in between.
        requests.where(F.col("upload_id") % 3 != part).write.mode("append").parquet(str(tmp_path / "requests"))
        SD.start_intake_stream(spark, str(tmp_path / "requests"), *paths).awaitTermination()
    outcomes = {r["upload_id"]: r["status"] for r in U.upload_outcomes(requests).collect()}
    landed = [r[0] for r in spark.read.parquet(paths[0]).select("upload_id").collect()]
    rejected = [tuple(r) for r in spark.read.parquet(paths[1]).select("upload_id", "status").collect()]
    assert sorted(landed) == sorted(i for i, s in outcomes.items() if s == "uploaded")
    assert sorted(rejected) == sorted((i, s) for i, s in outcomes.items() if s != "uploaded")


def test_ranking_walk_tiles_the_ranking(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    pages = api.ranking_page_walk_job(spark, tables_dir).collect()
    names = [c for p in pages for c in p["companies"]]
    complaints = read_table(spark, tables_dir, "complaints")
    groups = complaints.select("company").distinct().count()
    assert len(names) == groups and len(set(names)) == groups
    assert pages[-1]["done"] and not any(p["done"] for p in pages[:-1])
    assert pages[-1]["n_rows"] < 8


def test_summary_requests_notice_for_unknown_company(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    rows = api.company_summary_requests_job(spark, tables_dir).collect()
    assert rows
    for r in rows:
        if r["n_narratives"] == 0:
            assert r["summary"] == f'No complaint narratives found for "{r["company"]}".'
        assert 1 <= r["narrative_limit"] <= 50 and r["n_narratives"] <= r["narrative_limit"]
