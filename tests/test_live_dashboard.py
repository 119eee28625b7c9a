"""The streamed dashboard against figures of the merged table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from redress.functions.text import year_month
from redress.sources.exports import merge_exports, parse_exports
from redress.sources.tables import read_table
from redress.streaming.dashboard import current_figures, start_dashboard_stream


def by_name(value):
    return value is None, value or ""


def expected(merged):
    rows = merged.select(year_month("date_received").alias("month"), "timely_response", "company", "issue", "state").collect()
    counts = {}
    for row in rows:
        for group, label in row.asDict().items():
            counts.setdefault(group, {}).setdefault(label, 0)
            counts[group][label] += 1
    out = []
    for dataset, group in (("monthly_trend", "month"), ("response_timeliness", "timely_response")):
        out += [(dataset, i, k, counts[group][k]) for i, k in enumerate(sorted(counts[group], key=by_name), 1)]
    for dataset, group in (("top_companies", "company"), ("top_issues", "issue")):
        best = sorted(counts[group], key=lambda k: (-counts[group][k], by_name(k)))[:8]
        out += [(dataset, i, k, counts[group][k]) for i, k in enumerate(best, 1)]
    return {*out, ("summary_stats", 1, "total_complaints", len(rows)),
            ("summary_stats", 2, "unique_companies", len(counts["company"].keys() - {None})),
            ("summary_stats", 3, "states_represented", len(counts["state"].keys() - {None}))}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_exports_in_any_order_with_a_restart(spark, data_root, tmp_path, tables):
    folder = os.path.join(data_root, tables)
    complaints, exports = read_table(spark, folder, "complaints"), read_table(spark, folder, "complaint_exports")
    base, source = str(tmp_path / "base"), str(tmp_path / "exports")
    # The newest exports come first; some come again in the second part.
    middle = exports.agg(F.expr("percentile_approx(export_id, 0.5)")).first()[0]
    for part in (exports.where(F.col("export_id") >= middle), exports.where(F.col("export_id") <= middle)):
        part.coalesce(1).write.mode("append").parquet(source)
        start_dashboard_stream(spark, source, complaints, base).awaitTermination()
    parsed = parse_exports(exports)
    found = [tuple(r) for r in current_figures(spark, base).collect()]
    want = expected(merge_exports(complaints, parsed))
    assert set(found) == want and len(found) == len(want)
    rejected = spark.read.parquet(f"{base}/rejected").select("export_id", "record_no", "reason").collect()
    assert sorted(map(tuple, rejected)) == sorted(map(tuple, parsed.where("reason is not null").select(
        "export_id", "record_no", "reason").collect()))
