"""The dashboard snapshot: six datasets from one scan, published as one JSON document.

Five datasets come from the complaint table. They are computed together with
grouping sets over (month), (timely_response), (company), (issue), (state)
and the grand total, so the table is scanned once and partially aggregated
before a single shuffle; ``grouping_id`` tells the sets apart, including a
real null key from the "not grouped" null. The sixth dataset, the sentiment
breakdown, reads the stored scores.

Each dataset is checked for the columns it needs before the scan. A dataset
that cannot be built is reported by name in the document's ``errors``; the
job fails only when no dataset can be built.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redress.functions.text import year_month
from redress.operators.scores import sentiment_breakdown
from redress.session import cut_lineage, work_dir
from redress.sources.tables import read_parquet, table_path

TOP_N = 8
NEEDS = {
    "monthly_trend": {"date_received"},
    "response_timeliness": {"timely_response"},
    "summary_stats": {"company", "state"},
    "top_companies": {"company"},
    "top_issues": {"issue"},
}
# grouping_id bits follow the grouping columns: month, timely_response, company, issue, state.
GROUP_COLUMNS = ["month", "timely_response", "company", "issue", "state"]


def _gid(only: str | None) -> int:
    """grouping_id of the set grouped by ``only`` (None for the grand total)."""
    bits = 0
    for i, c in enumerate(GROUP_COLUMNS):
        if c != only:
            bits |= 1 << (len(GROUP_COLUMNS) - 1 - i)
    return bits


def complaint_datasets(complaints: DataFrame, wanted: list[str]) -> DataFrame:
    """Long-form rows (dataset, position, label, value) of the wanted complaint datasets."""
    cols = set(complaints.columns)
    base = complaints.select(
        (year_month("date_received") if "date_received" in cols else F.lit(None).cast("string")).alias("month"),
        *[(F.col(c) if c in cols else F.lit(None).cast("string")).alias(c) for c in GROUP_COLUMNS[1:]],
    )
    sets = [[F.col(c)] for c in GROUP_COLUMNS] + [[]]
    grouped = base.groupingSets(sets, *GROUP_COLUMNS).agg(
        F.count(F.lit(1)).alias("value"), F.grouping_id().alias("gid")
    )
    grouped = cut_lineage(grouped)

    def part(only: str | None) -> DataFrame:
        return grouped.where(F.col("gid") == _gid(only))

    out = []
    if "monthly_trend" in wanted:
        rows = part("month")
        out.append(rows.select(
            F.lit("monthly_trend").alias("dataset"),
            F.row_number().over(Window.orderBy("month")).alias("position"),
            F.col("month").alias("label"), "value"))
    if "response_timeliness" in wanted:
        rows = part("timely_response")
        out.append(rows.select(
            F.lit("response_timeliness").alias("dataset"),
            F.row_number().over(Window.orderBy(F.col("timely_response").asc_nulls_last())).alias("position"),
            F.col("timely_response").alias("label"), "value"))
    if "summary_stats" in wanted:
        # Grouping sets give no grand total for an empty table; a sum over it still counts 0.
        total = part(None).agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value")).select(
            F.lit(1).alias("position"), F.lit("total_complaints").alias("label"), "value")
        companies = part("company").where(F.col("company").isNotNull()).agg(F.count(F.lit(1)).alias("value")).select(
            F.lit(2).alias("position"), F.lit("unique_companies").alias("label"), "value")
        states = part("state").where(F.col("state").isNotNull()).agg(F.count(F.lit(1)).alias("value")).select(
            F.lit(3).alias("position"), F.lit("states_represented").alias("label"), "value")
        stats = total.unionByName(companies).unionByName(states)
        out.append(stats.select(F.lit("summary_stats").alias("dataset"), "position", "label", "value"))
    for name, key in (("top_companies", "company"), ("top_issues", "issue")):
        if name in wanted:
            rows = part(key)
            order = [F.col("value").desc(), F.col(key).asc_nulls_last()]
            head = rows.orderBy(*order).limit(TOP_N)
            out.append(head.select(
                F.lit(name).alias("dataset"), F.row_number().over(Window.orderBy(*order)).alias("position"),
                F.col(key).alias("label"), "value"))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def build_dashboard(complaints: DataFrame | None, scores: DataFrame | None) -> tuple[DataFrame, dict[str, str]]:
    """All buildable datasets in long form, and an error per dataset that could not be built."""
    errors: dict[str, str] = {}
    parts: list[DataFrame] = []
    if complaints is None:
        for name in NEEDS:
            errors[name] = "complaints table unavailable"
    else:
        cols = set(complaints.columns)
        wanted = []
        for name, needs in NEEDS.items():
            missing = sorted(needs - cols)
            if missing:
                errors[name] = "missing columns: " + ", ".join(missing)
            else:
                wanted.append(name)
        if wanted:
            try:
                parts.append(complaint_datasets(complaints, wanted))
            except Exception as exc:  # the shared scan failed: every complaint dataset reports it
                for name in wanted:
                    errors[name] = type(exc).__name__
    if scores is None:
        errors["sentiment_breakdown"] = "narrative_sentiment table unavailable"
    else:
        try:
            breakdown = cut_lineage(sentiment_breakdown(scores))
            parts.append(breakdown.select(
                F.lit("sentiment_breakdown").alias("dataset"),
                F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("sentiment").asc_nulls_last())).alias(
                    "position"),
                F.col("sentiment").alias("label"), F.col("count").alias("value")))
        except Exception as exc:  # reported by name; other datasets still publish
            errors["sentiment_breakdown"] = type(exc).__name__
    if not parts:
        raise RuntimeError("no dashboard dataset could be built: " + json.dumps(errors, sort_keys=True))
    result = parts[0]
    for df in parts[1:]:
        result = result.unionByName(df)
    result = result.select("dataset", F.col("position").cast("int"), "label", F.col("value").cast("bigint"))
    return result, errors


def publish_dashboard(long_form: DataFrame, errors: dict[str, str], path: str) -> None:
    """Write one JSON document: ``data`` maps each dataset to its rows; ``errors`` names failed ones."""
    # Null labels (a null timely_response, a null company) stay in the document as JSON nulls.
    rows = F.to_json(F.transform(
        F.array_sort(F.collect_list(F.struct("position", "label", "value"))),
        lambda r: F.struct(r["label"].alias("label"), r["value"].alias("value")),
    ), {"ignoreNullFields": "false"})
    per_dataset = long_form.groupBy("dataset").agg(rows.alias("rows"))
    quoted_name = F.regexp_replace(F.to_json(F.array(F.col("dataset"))), r"^\[|\]$", "")
    entries = per_dataset.select(F.concat(quoted_name, F.lit(":"), F.col("rows")).alias("entry"))
    document = entries.agg(
        F.concat(
            F.lit('{"data":{'),
            F.coalesce(F.array_join(F.array_sort(F.collect_list("entry")), ","), F.lit("")),
            F.lit('},"errors":'),
            F.lit(json.dumps(errors, sort_keys=True)),
            F.lit("}"),
        ).alias("value")
    )
    document.coalesce(1).write.mode("overwrite").text(path)


def dashboard_snapshot_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Build and publish the dashboard; returns its datasets in long form."""
    def load(name: str) -> DataFrame | None:
        try:
            return read_parquet(spark, table_path(tables_dir, name))  # with the columns it really has
        except Exception:  # a missing table is reported per dataset, not raised
            return None

    long_form, errors = build_dashboard(load("complaints"), load("narrative_sentiment"))
    long_form = cut_lineage(long_form)
    publish_dashboard(long_form, errors, output or f"{work_dir(spark, 'dashboard')}/snapshot")
    return long_form


# Reference SQL (DuckDB dialect) of the six datasets in long form.
DASHBOARD_SNAPSHOT_SQL = """
WITH current_scores AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY complaint_id
                                 ORDER BY scored_at DESC, model_version DESC, sentiment DESC) AS rn
    FROM narrative_sentiment) WHERE rn = 1),
m AS (SELECT strftime(date_received, '%Y-%m') AS label, COUNT(*) AS value FROM complaints GROUP BY 1),
t AS (SELECT timely_response AS label, COUNT(*) AS value FROM complaints GROUP BY 1),
s AS (SELECT sentiment AS label, COUNT(*) AS value FROM current_scores GROUP BY 1),
c AS (SELECT company AS label, COUNT(*) AS value FROM complaints GROUP BY 1),
i AS (SELECT issue AS label, COUNT(*) AS value FROM complaints GROUP BY 1)
SELECT 'monthly_trend' AS dataset, CAST(ROW_NUMBER() OVER (ORDER BY label) AS INTEGER) AS position, label, value FROM m
UNION ALL
SELECT 'response_timeliness', CAST(ROW_NUMBER() OVER (ORDER BY label NULLS LAST) AS INTEGER), label, value FROM t
UNION ALL
SELECT 'summary_stats', 1, 'total_complaints', COUNT(*) FROM complaints
UNION ALL
SELECT 'summary_stats', 2, 'unique_companies', COUNT(DISTINCT company) FROM complaints
UNION ALL
SELECT 'summary_stats', 3, 'states_represented', COUNT(DISTINCT state) FROM complaints
UNION ALL
SELECT 'sentiment_breakdown', CAST(ROW_NUMBER() OVER (ORDER BY value DESC, label) AS INTEGER), label, value FROM s
UNION ALL
SELECT * FROM (SELECT 'top_companies', CAST(ROW_NUMBER() OVER (ORDER BY value DESC, label NULLS LAST) AS INTEGER) AS p,
                      label, value FROM c) WHERE p <= 8
UNION ALL
SELECT * FROM (SELECT 'top_issues', CAST(ROW_NUMBER() OVER (ORDER BY value DESC, label NULLS LAST) AS INTEGER) AS p,
                      label, value FROM i) WHERE p <= 8
"""
