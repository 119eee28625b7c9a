"""Round trips and brute-force checks for the jobs that have no reference SQL."""

from __future__ import annotations

import json
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from redress.operators import uploads as U
from redress.operators.sentiment import complaint_sentiment
from redress.plans import complaints, documents, models
from redress.sources import exports as X
from redress.sources.tables import read_table


def test_embeddings_are_unit_vectors_of_fixed_length(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    rows = models.embed_narratives_job(spark, tables_dir, dim=64).collect()
    eligible = complaints.eligible_narratives_job(spark, tables_dir).count()
    assert len(rows) == eligible
    for r in rows:
        v = np.array(r["embedding"])
        assert v.shape == (64,) and abs(np.linalg.norm(v) - 1) < 1e-5


def test_prompts_are_json_ending_with_their_text(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    context = {r["company"]: r["context"] for r in complaints.company_context_job(spark, tables_dir).collect()}
    for r in models.company_summary_prompts_job(spark, tables_dir).collect():
        request = json.loads(r["request"])
        text = request["messages"][0]["content"][0]["text"]
        assert request["messages"][0]["role"] == "user" and request["inferenceConfig"]["maxTokens"] == 400
        assert text.endswith("\n\n" + context[r["company"]]) and f'"{r["company"]}"' in text
    lines = {r["upload_id"]: r["extracted_text"] for r in documents.ocr_line_text_job(spark, tables_dir).collect()}
    for r in documents.document_summary_prompts_job(spark, tables_dir).collect():
        request = json.loads(r["request"])
        assert "inferenceConfig" not in request
        assert request["messages"][0]["content"][0]["text"].endswith("\n\n" + lines[r["upload_id"]][:3000])


def test_upload_reports_agree_with_outcomes(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    requests = read_table(spark, tables_dir, "upload_requests")
    outcomes = U.upload_outcomes(requests).select("upload_id", "received_at", "status", "raw_filename", "filename").collect()
    daily = Counter((o["received_at"].date(), o["status"]) for o in outcomes)
    got = {(r["day"], r["status"]): r["uploads"] for r in documents.upload_rejection_summary_job(spark, tables_dir).collect()}
    assert got == dict(daily)
    accepted = [o for o in outcomes if o["status"] == "uploaded"]
    by_name = {}
    for o in accepted:
        by_name.setdefault(o["filename"], []).append(o)
    expected = {n: (len(v), len({o["raw_filename"] for o in v}), max(o["upload_id"] for o in v))
                for n, v in by_name.items() if len(v) >= 2}
    got = {r["filename"]: (r["n_uploads"], r["n_raw_names"], r["winner_upload_id"])
           for r in documents.filename_collisions_job(spark, tables_dir).collect()}
    assert got == expected
    recognised = {r[0] for r in read_table(spark, tables_dir, "ocr_blocks").select("upload_id").distinct().collect()}
    failed = {r["upload_id"] for r in documents.failed_document_results_job(spark, tables_dir).collect()}
    assert failed == {o["upload_id"] for o in accepted} - recognised


def test_document_scores_sum_to_one(spark, data_root):
    rows = documents.flatten_document_scores_job(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows
    for r in rows:
        total = r["positive_score"] + r["negative_score"] + r["neutral_score"] + r["mixed_score"]
        assert abs(total - 1) < 1e-12


def test_sentiment_csv_round_trip(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.01")
    written = complaints.complaint_sentiment_job(spark, tables_dir, output=str(tmp_path / "scores"))
    direct = complaint_sentiment(read_table(spark, tables_dir, "complaints"), read_table(spark, tables_dir, "lexicon"))
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, direct.select(*written.columns).collect()))
    header = next(p for p in (tmp_path / "scores").iterdir() if p.name.endswith(".csv")).read_text().splitlines()[0]
    assert header == "complaint_id,sentiment,positive_score,negative_score,neutral_score,mixed_score"


def test_curated_table_round_trip(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.01")
    curated = complaints.curate_complaints_job(spark, tables_dir, output=str(tmp_path / "cur"))
    parsed = X.parse_exports(read_table(spark, tables_dir, "complaint_exports"))
    merged = X.merge_exports(read_table(spark, tables_dir, "complaints"), parsed)
    assert curated.count() == merged.count()
    assert curated.where(F.col("year") != F.year("date_received")).count() == 0
    assert {p.name.split("=")[1] for p in (tmp_path / "cur" / "complaints").iterdir() if p.name.startswith("year=")} == {
        str(r[0]) for r in curated.select("year").distinct().collect()}
    rejects = {(r["export_id"], r["reason"]): r["rejected"] for r in complaints.export_rejects_job(spark, tables_dir).collect()}
    counted = Counter((r["export_id"], r["reason"]) for r in parsed.where("reason IS NOT NULL").collect())
    assert rejects == dict(counted)
