"""The published dashboard document and its per-dataset error handling."""

from __future__ import annotations

import glob
import json
import os

import pytest

from redress.plans import dashboard
from redress.sources.tables import read_table


def read_document(path):
    parts = [p for p in glob.glob(os.path.join(path, "part-*")) if os.path.getsize(p) > 0]
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        return json.loads(f.read())


def test_document_holds_six_datasets(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.01")
    long_form = dashboard.dashboard_snapshot_job(spark, tables_dir, output=str(tmp_path / "doc"))
    doc = read_document(str(tmp_path / "doc"))
    assert doc["errors"] == {}
    assert set(doc["data"]) == {"monthly_trend", "response_timeliness", "summary_stats", "sentiment_breakdown",
                                "top_companies", "top_issues"}
    rows = {(r["dataset"], r["position"]): (r["label"], r["value"]) for r in long_form.collect()}
    for name, entries in doc["data"].items():
        assert [(e["label"], e["value"]) for e in entries] == [
            rows[(name, i + 1)] for i in range(len(entries))]
    assert len(doc["data"]["top_companies"]) == 8


def test_failed_dataset_is_reported_by_name(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.01")
    complaints = read_table(spark, tables_dir, "complaints").drop("issue")
    long_form, errors = dashboard.build_dashboard(complaints, None)
    assert set(errors) == {"top_issues", "sentiment_breakdown"}
    assert {r["dataset"] for r in long_form.collect()} == {
        "monthly_trend", "response_timeliness", "summary_stats", "top_companies"}
    dashboard.publish_dashboard(long_form, errors, str(tmp_path / "doc"))
    assert set(read_document(str(tmp_path / "doc"))["errors"]) == {"top_issues", "sentiment_breakdown"}


def test_fails_only_when_every_dataset_fails(spark):
    with pytest.raises(RuntimeError):
        dashboard.build_dashboard(None, None)
