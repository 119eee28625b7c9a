"""Dashboard and ranking reports, each a job from a tables folder to a DataFrame.

Every function takes the Spark session and the folder holding the Parquet
tables, reads only the columns it needs (Catalyst prunes the scan) and
returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redress.operators import analytics as A
from redress.operators import companies as C
from redress.operators import periods as P
from redress.session import work_dir
from redress.sources.tables import read_table


def _complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "complaints")


def monthly_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_trend(_complaints(spark, tables_dir))


def response_timeliness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.response_timeliness(_complaints(spark, tables_dir))


def timeliness_labels_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.timeliness_labels(_complaints(spark, tables_dir))


def summary_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.summary_stats(_complaints(spark, tables_dir))


def approx_summary_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_summary_stats(_complaints(spark, tables_dir))


def approx_monthly_distinct_companies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_monthly_distinct_companies(_complaints(spark, tables_dir))


def distinct_companies_by_period_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store a summary of every month and answer all periods from these."""
    path = output or f"{work_dir(spark, 'months')}/months"
    months = P.summarize_months(_complaints(spark, tables_dir))
    months.write.mode("overwrite").parquet(path)
    return P.distinct_by_period(spark.read.schema(months.schema).parquet(path))


def on_time_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.on_time_rate(_complaints(spark, tables_dir))


def top_companies_page(spark: SparkSession, tables_dir: str, limit=8, offset=0) -> DataFrame:
    return A.top_companies(_complaints(spark, tables_dir), limit, offset)


def top_issues_page(spark: SparkSession, tables_dir: str, limit=8, offset=0) -> DataFrame:
    return A.top_issues(_complaints(spark, tables_dir), limit, offset)


def company_share_of_total_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.company_share_of_total(_complaints(spark, tables_dir))


def issue_ratio_to_max_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.issue_ratio_to_max(_complaints(spark, tables_dir))


def state_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.state_summary(_complaints(spark, tables_dir))


def company_on_time_rates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.company_on_time_rates(_complaints(spark, tables_dir))


def company_monthly_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.company_monthly_trend(_complaints(spark, tables_dir))


def company_complaint_surges_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's monthly complaints against its preceding year, to spot sudden surges."""
    return C.complaint_surges(_complaints(spark, tables_dir))


def resolve_company_names_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants of each company under one name, so that counts per company are right."""
    return C.resolve_names(_complaints(spark, tables_dir))


# Reference SQL (DuckDB dialect) stating what each report returns, over tables named as in the folder.

TOP_COMPANIES_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, company, complaint_count FROM (
  SELECT company, COUNT(*) AS complaint_count,
         ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, company ASC NULLS LAST) AS rank
  FROM complaints GROUP BY company)
WHERE rank BETWEEN 1 AND 8
"""

TOP_ISSUES_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, issue, issue_count FROM (
  SELECT issue, COUNT(*) AS issue_count,
         ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, issue ASC NULLS LAST) AS rank
  FROM complaints GROUP BY issue)
WHERE rank BETWEEN 1 AND 8
"""

MONTHLY_TREND_SQL = """
SELECT strftime(date_received, '%Y-%m') AS month, COUNT(*) AS complaints
FROM complaints GROUP BY 1 ORDER BY 1
"""

RESPONSE_TIMELINESS_SQL = """
SELECT timely_response, COUNT(*) AS count FROM complaints GROUP BY timely_response
"""

SUMMARY_STATS_SQL = """
SELECT COUNT(*) AS total_complaints, COUNT(DISTINCT company) AS unique_companies,
       COUNT(DISTINCT state) AS states_represented
FROM complaints
"""

ON_TIME_RATE_SQL = """
SELECT yes_rows, all_rows,
       CAST(floor(CAST(yes_rows AS DOUBLE) / NULLIF(all_rows, 0) * 100 + 0.5) AS BIGINT) AS on_time_pct
FROM (SELECT COUNT(*) FILTER (WHERE timely_response = 'Yes') AS yes_rows, COUNT(*) AS all_rows FROM complaints)
"""

TIMELINESS_LABELS_SQL = """
SELECT CASE WHEN timely_response = 'Yes' THEN 'Timely' ELSE 'Untimely' END AS label, COUNT(*) AS count
FROM complaints GROUP BY 1
"""

COMPANY_SHARE_OF_TOTAL_SQL = """
WITH g AS (SELECT company, COUNT(*) AS complaint_count FROM complaints GROUP BY company),
r AS (SELECT company, complaint_count,
             ROW_NUMBER() OVER (ORDER BY complaint_count DESC, company ASC NULLS LAST) AS rank,
             SUM(complaint_count) OVER (ORDER BY complaint_count DESC, company ASC NULLS LAST
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
             SUM(complaint_count) OVER () AS total
      FROM g)
SELECT CAST(rank AS INTEGER) AS rank, company, complaint_count,
       CAST(complaint_count AS DOUBLE) / total AS share, CAST(running AS DOUBLE) / total AS running_share
FROM r
"""

ISSUE_RATIO_TO_MAX_SQL = """
WITH g AS (SELECT issue, COUNT(*) AS issue_count FROM complaints GROUP BY issue)
SELECT issue, issue_count, CAST(issue_count AS DOUBLE) / MAX(issue_count) OVER () AS ratio FROM g
"""

STATE_SUMMARY_SQL = """
SELECT state, COUNT(*) AS complaints, COUNT(DISTINCT company) AS companies,
       CAST(floor(CAST(COUNT(*) FILTER (WHERE timely_response = 'Yes') AS DOUBLE) / COUNT(*) * 100 + 0.5) AS BIGINT)
         AS on_time_pct
FROM complaints GROUP BY state
"""

COMPANY_ON_TIME_RATES_SQL = """
WITH g AS (
  SELECT company, COUNT(*) AS complaints, COUNT(*) FILTER (WHERE timely_response = 'Yes') AS yes_rows
  FROM complaints GROUP BY company),
p AS (SELECT *, CAST(floor(CAST(yes_rows AS DOUBLE) / complaints * 100 + 0.5) AS BIGINT) AS on_time_pct FROM g)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY on_time_pct ASC, complaints DESC, company ASC NULLS LAST) AS INTEGER) AS rank,
       company, complaints, yes_rows, on_time_pct
FROM p
"""

COMPANY_MONTHLY_TREND_SQL = """
WITH c AS (SELECT company, strftime(date_received, '%Y-%m') AS month FROM complaints),
g AS (SELECT company, month, COUNT(*) AS complaints FROM c GROUP BY company, month)
SELECT company, month, complaints, CAST(complaints AS DOUBLE) / SUM(complaints) OVER (PARTITION BY month) AS share
FROM g
"""

COMPANY_COMPLAINT_SURGES_SQL = """
WITH counts AS (SELECT company, date_trunc('month', date_received) AS month, COUNT(*) AS n
                FROM complaints WHERE company IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT company, unnest(generate_series(CAST(MIN(month) AS TIMESTAMP),
                 (SELECT CAST(date_trunc('month', MAX(date_received)) AS TIMESTAMP) FROM complaints), INTERVAL 1 MONTH)) AS month
          FROM counts GROUP BY company),
filled AS (SELECT s.company, s.month, coalesce(n, 0) AS complaints
           FROM spans s LEFT JOIN counts c ON c.company = s.company AND c.month = s.month),
based AS (SELECT *, AVG(complaints) OVER (PARTITION BY company ORDER BY month
                                          ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS baseline FROM filled)
SELECT company, strftime(month, '%Y-%m') AS month, complaints, baseline,
       CASE WHEN baseline > 0 THEN complaints / baseline END AS ratio
FROM based
"""
