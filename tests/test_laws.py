"""Laws that the table-level jobs must keep, checked on the test tables."""

from __future__ import annotations

import os
import re

import duckdb
from pyspark.sql import functions as F

from redress.operators.prompts import apply_model
from redress.plans import complaints, documents, reports


def test_approximate_counts_within_five_percent(spark, data_root):
    for name in ("sf0.01", "odd"):
        tables_dir = os.path.join(data_root, name)
        approx = reports.approx_summary_stats_report(spark, tables_dir).first()
        exact = reports.summary_stats_report(spark, tables_dir).first()
        assert approx["total_complaints"] == exact["total_complaints"]
        for c in ("unique_companies", "states_represented"):
            assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
        monthly = {r["month"]: r for r in reports.approx_monthly_distinct_companies_report(spark, tables_dir).collect()}
        con = duckdb.connect()
        rows = con.execute(
            "SELECT strftime(date_received, '%Y-%m'), COUNT(*), COUNT(DISTINCT company) "
            f"FROM read_parquet('{tables_dir}/complaints.parquet') GROUP BY 1").fetchall()
        assert len(rows) == len(monthly)
        for month, n, companies in rows:
            assert monthly[month]["complaints"] == n
            assert abs(monthly[month]["companies"] - companies) <= 0.05 * companies


def test_profile_matches_first_rows(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    prof = {r["column_name"]: r for r in complaints.complaint_profile_job(spark, tables_dir).collect()}
    con = duckdb.connect()
    path = f"{tables_dir}/complaints.parquet"
    cols = [d[0] for d in con.execute(f"SELECT * FROM read_parquet('{path}') LIMIT 0").description]
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
    head = con.execute(f"SELECT * FROM read_parquet('{path}') ORDER BY {order} LIMIT 3").fetchall()
    total = con.execute(f"SELECT COUNT(*) FROM read_parquet('{path}')").fetchall()[0][0]
    assert [prof[c]["position"] for c in cols] == list(range(1, len(cols) + 1))
    for i, c in enumerate(cols):
        nulls = con.execute(f"SELECT COUNT(*) FROM read_parquet('{path}') WHERE {c} IS NULL").fetchall()[0][0]
        values = ["null" if r[i] is None else (str(r[i])[:60] if c == "narrative" else str(r[i])) for r in head]
        assert prof[c]["total_rows"] == total and prof[c]["null_count"] == nulls
        assert prof[c]["sample"] == " | ".join(values)


def test_object_keys_round_trip(spark, data_root):
    rows = documents.object_keys_job(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows
    for r in rows:
        assert r["name_from_key"] == r["filename"] and not r["incoming_key"].startswith("results/")
        assert r["result_key"] == f"results/{r['filename']}.json"


def joins_sentences(summary, sentences, k):
    """True when ``summary`` is at most ``k`` of ``sentences``, in order, joined by one space."""
    def match(rest, start, used):
        if rest == "":
            return True
        if used == k:
            return False
        for i in range(start, len(sentences)):
            s = sentences[i]
            if rest == s or rest.startswith(s + " "):
                if match(rest[len(s) + 1:], i + 1, used + 1):
                    return True
        return False
    return match(summary, 0, 0)


def test_document_summaries_quote_their_input(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    text = {r["upload_id"]: r["extracted_text"][:3000] for r in documents.ocr_line_text_job(spark, tables_dir).collect()}
    rows = documents.document_summaries_job(spark, tables_dir).collect()
    assert rows
    for r in rows:
        sentences = [p.strip() for p in re.findall(r"[^.!?\n]*[.!?\n]|[^.!?\n]+$", text[r["upload_id"]]) if p.strip()]
        assert joins_sentences(r["summary"], sentences, 3)


def test_company_summaries_quote_chosen_narratives(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    chosen = {}
    for r in complaints.company_narratives_job(spark, tables_dir, limit_first=False).collect():
        chosen.setdefault(r["company"], []).append(r["narrative"])
    for r in complaints.company_summaries_job(spark, tables_dir).collect():
        if r["n_narratives"] == 0:
            assert r["summary"] == f'No complaint narratives found for "{r["company"]}".'
            continue
        assert r["n_narratives"] == len(chosen[r["company"]])
        sentences = [p.strip() for t in chosen[r["company"]] for p in re.findall(r"[^.!?]*[.!?]|[^.!?]+$", t)
                     if p.strip()]
        assert joins_sentences(r["summary"], sentences, 4)


def failing_model(texts):
    """Made-up model for the test: fails for any batch holding the word 'boom'."""
    if any("boom" in t for t in texts):
        raise RuntimeError("service unavailable")
    return [t.upper() for t in texts]


def test_apply_model_batches_keep_ids(spark):
    for n in (0, 1, 25, 26, 51):
        rows = [(i, "boom" if i == 30 else f"text {i}") for i in range(n)]
        df = spark.createDataFrame(rows, "id BIGINT, text STRING")
        out = {r["id"]: r for r in apply_model(df, "id", "text", failing_model, batch_size=25, pause=0.0,
                                               concurrency=1).collect()}
        assert sorted(out) == list(range(n))
        for i, r in out.items():
            if i == 30:
                assert r["answer"] is None and r["error"] == "RuntimeError"
            else:
                assert r["answer"] == f"TEXT {i}" and r["error"] is None
