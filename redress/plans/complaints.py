"""Complaint-table jobs: narratives, stored scores, lexicon sentiment, exports and curation.

Each function takes the Spark session and the folder holding the Parquet
tables and returns its result as a DataFrame. Jobs that store a table write
it below the session's shared checkpoint folder and return what they wrote,
read back, so the result never depends on recomputing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.operators import narratives as N
from redress.operators import scores as S
from redress.operators.sentiment import LEXICON_SCORES_CTE, complaint_sentiment
from redress.operators.summaries import company_summaries
from redress.session import cut_lineage, work_dir
from redress.sources import exports as X
from redress.sources.sinks import write_sentiment_csv
from redress.sources.tables import read_table

SENTIMENT_CSV_SCHEMA = (
    "complaint_id BIGINT, sentiment STRING, positive_score DOUBLE, negative_score DOUBLE, "
    "neutral_score DOUBLE, mixed_score DOUBLE"
)


def _complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "complaints")


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "narrative_sentiment")


def clean_narratives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.clean_narratives(_complaints(spark, tables_dir)).select(
        "complaint_id", "narrative_clean", "narrative_word_count"
    )


def eligible_narratives_job(spark: SparkSession, tables_dir: str, min_words: int = N.MIN_WORDS) -> DataFrame:
    return N.eligible_narratives(_complaints(spark, tables_dir), min_words)


def truncate_narrative_bytes_job(spark: SparkSession, tables_dir: str, max_bytes: int = 4900) -> DataFrame:
    return N.truncate_narrative_bytes(_complaints(spark, tables_dir), max_bytes)


def first_narratives_job(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    return N.first_narratives(_complaints(spark, tables_dir), n)


def narrative_previews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.narrative_previews(_complaints(spark, tables_dir))


def company_narratives_job(spark: SparkSession, tables_dir: str, limit=15, limit_first: bool = True) -> DataFrame:
    return N.company_narratives(_complaints(spark, tables_dir), limit, limit_first)


def company_context_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.company_context(_complaints(spark, tables_dir)).select("company", "n_narratives", "context")


def company_summaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_summaries(_complaints(spark, tables_dir))


def narrative_length_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.narrative_length_report(_complaints(spark, tables_dir))


def duplicate_complaint_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.duplicate_complaint_ids(_complaints(spark, tables_dir))


def complaint_profile_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return N.complaint_profile(_complaints(spark, tables_dir), n)


def company_complaints_lookup(
    spark: SparkSession, tables_dir: str, company: str = "MERIDIAN INFORMATION SOLUTIONS INC."
) -> DataFrame:
    return N.company_complaints(spark, _complaints(spark, tables_dir), company)


def latest_narrative_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_scores(_scores(spark, tables_dir))


def sentiment_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sentiment_breakdown(_scores(spark, tables_dir))


def sentiment_with_complaints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sentiment_with_complaints(_complaints(spark, tables_dir), _scores(spark, tables_dir))


def unscored_narratives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.unscored_narratives(_complaints(spark, tables_dir), _scores(spark, tables_dir))


def orphan_sentiment_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.orphan_sentiment_rows(_complaints(spark, tables_dir), _scores(spark, tables_dir))


def monthly_sentiment_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.monthly_sentiment_trend(_complaints(spark, tables_dir), _scores(spark, tables_dir))


def company_sentiment_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.company_sentiment_profile(_complaints(spark, tables_dir), _scores(spark, tables_dir))


def sentiment_method_agreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the lexicon method's labels with the sentiment service's on every scored complaint."""
    own = complaint_sentiment(_complaints(spark, tables_dir), read_table(spark, tables_dir, "lexicon"))
    return S.method_agreement(own, _scores(spark, tables_dir))


def complaint_sentiment_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Score every narrative with the lexicon and overwrite the scores as CSV with a header."""
    scores = complaint_sentiment(_complaints(spark, tables_dir), read_table(spark, tables_dir, "lexicon"))
    path = output or work_dir(spark, "complaint_sentiment")
    write_sentiment_csv(scores, path)
    return spark.read.schema(SENTIMENT_CSV_SCHEMA).option("header", True).csv(path)


def parse_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.parse_exports(read_table(spark, tables_dir, "complaint_exports"))


def export_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.export_rejects(read_table(spark, tables_dir, "complaint_exports"))


def merge_exports_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Upsert the accepted export records into the complaint table and write the merged table."""
    # Kept, since the merge reads the records twice.
    parsed = cut_lineage(X.parse_exports(read_table(spark, tables_dir, "complaint_exports")))
    merged = X.merge_exports(_complaints(spark, tables_dir), parsed)
    path = output or work_dir(spark, "merged_complaints")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def curate_complaints_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Build the curated complaint table and write it partitioned by filing year.

    Rejected export records are quarantined beside it, with their reason.
    """
    base = output or work_dir(spark, "curated_complaints")
    parsed = cut_lineage(X.parse_exports(read_table(spark, tables_dir, "complaint_exports")))
    parsed.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{base}/quarantine")
    merged = X.merge_exports(_complaints(spark, tables_dir), parsed)
    curated = X.curate(merged)
    X.write_curated(curated, f"{base}/complaints")
    # With a schema, since a table without rows has no files to take one from.
    return spark.read.schema(curated.schema).parquet(f"{base}/complaints").select(
        *X.FIELDS, "narrative_clean", "narrative_word_count", F.col("year").cast("int").alias("year")
    )


# Reference SQL (DuckDB dialect) stating what each job returns, over tables named as in the folder.
# WS is one Unicode white-space character (the White_Space property plus U+001C..U+001F).
WS = r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NON_WS = WS.replace("[", "[^", 1)

CLEAN_NARRATIVES_SQL = f"""
SELECT complaint_id,
       regexp_replace(regexp_replace(narrative, '{WS}+', ' ', 'g'), '^ | $', '', 'g') AS narrative_clean,
       CAST(coalesce(len(regexp_extract_all(narrative, '{NON_WS}+')), 0) AS INTEGER) AS narrative_word_count
FROM complaints
"""

ELIGIBLE_NARRATIVES_SQL = f"""
SELECT DISTINCT complaint_id, narrative_clean, narrative_word_count FROM ({CLEAN_NARRATIVES_SQL.replace(
    "FROM complaints", "FROM complaints WHERE narrative IS NOT NULL AND narrative <> ''")})
WHERE narrative_word_count >= 5
"""

TRUNCATE_NARRATIVE_BYTES_SQL = """
WITH c AS (
  SELECT complaint_id,
         CASE WHEN strlen(narrative) <= 4900 THEN narrative
              ELSE left(narrative, len(list_filter(range(1, 4901), lambda i: strlen(left(narrative, i)) <= 4900)))
         END AS narrative_cut
  FROM complaints WHERE narrative IS NOT NULL)
SELECT complaint_id, narrative_cut, CAST(strlen(narrative_cut) AS INTEGER) AS n_bytes FROM c
"""

FIRST_NARRATIVES_SQL = """
WITH f AS (SELECT DISTINCT complaint_id, narrative FROM complaints WHERE narrative IS NOT NULL
           ORDER BY complaint_id, narrative LIMIT 500)
SELECT complaint_id,
       CASE WHEN strlen(narrative) <= 4900 THEN narrative
            ELSE left(narrative, len(list_filter(range(1, 4901), lambda i: strlen(left(narrative, i)) <= 4900)))
       END AS narrative
FROM f
"""

NARRATIVE_PREVIEWS_SQL = """
SELECT complaint_id, left(narrative, 60) AS preview_60, left(narrative, 150) AS preview_150
FROM complaints WHERE narrative IS NOT NULL
"""

COMPANY_NARRATIVES_SQL = """
WITH c AS (SELECT DISTINCT company, complaint_id, narrative FROM complaints WHERE company IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY company ORDER BY complaint_id, narrative NULLS FIRST) AS rn FROM c),
k AS (SELECT * FROM r WHERE rn <= 15 AND narrative IS NOT NULL AND narrative <> '')
SELECT company, CAST(ROW_NUMBER() OVER (PARTITION BY company ORDER BY rn) AS INTEGER) AS position,
       complaint_id, narrative
FROM k
"""

COMPANY_CONTEXT_SQL = """
WITH c AS (SELECT DISTINCT company, complaint_id, narrative FROM complaints
           WHERE company IS NOT NULL AND narrative IS NOT NULL AND narrative <> ''),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY company ORDER BY complaint_id, narrative) AS rn FROM c)
SELECT company, CAST(COUNT(*) AS INTEGER) AS n_narratives,
       string_agg(narrative, chr(10) || chr(10) ORDER BY rn) AS context
FROM r WHERE rn <= 15 GROUP BY company
"""

DUPLICATE_COMPLAINT_IDS_SQL = """
WITH v AS (SELECT complaint_id, date_received, company, product, issue, state, timely_response, narrative,
                  COUNT(*) AS n FROM complaints GROUP BY ALL)
SELECT complaint_id, CAST(SUM(n) AS BIGINT) AS n_rows, COUNT(*) AS n_versions, COUNT(*) > 1 AS conflicting
FROM v GROUP BY complaint_id HAVING SUM(n) >= 2
"""

COMPANY_COMPLAINTS_SQL = """
SELECT * FROM complaints WHERE company = 'MERIDIAN INFORMATION SOLUTIONS INC.'
"""

CURRENT_SCORES_CTE = """
current_scores AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY complaint_id
                                 ORDER BY scored_at DESC, model_version DESC, sentiment DESC, positive_score DESC) AS rn
    FROM narrative_sentiment) WHERE rn = 1)
"""

LATEST_NARRATIVE_SENTIMENT_SQL = f"""
WITH {CURRENT_SCORES_CTE}
SELECT complaint_id, sentiment, positive_score, negative_score, neutral_score, mixed_score, model_version,
       CAST(scored_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS scored_at
FROM current_scores
"""

SENTIMENT_BREAKDOWN_SQL = f"""
WITH {CURRENT_SCORES_CTE}
SELECT sentiment, COUNT(*) AS count FROM current_scores GROUP BY sentiment ORDER BY count DESC, sentiment
"""

SENTIMENT_WITH_COMPLAINTS_SQL = f"""
WITH {CURRENT_SCORES_CTE}, rows AS (SELECT DISTINCT * FROM complaints)
SELECT r.complaint_id, r.date_received, r.company, r.issue, r.timely_response,
       s.sentiment, s.positive_score, s.negative_score, s.neutral_score, s.mixed_score
FROM rows r JOIN current_scores s ON r.complaint_id = s.complaint_id
"""

UNSCORED_NARRATIVES_SQL = """
SELECT complaint_id, CAST(MAX(strlen(narrative)) AS INTEGER) AS narrative_bytes
FROM complaints
WHERE narrative IS NOT NULL AND narrative <> ''
  AND complaint_id NOT IN (SELECT complaint_id FROM narrative_sentiment)
GROUP BY complaint_id
"""

ORPHAN_SENTIMENT_ROWS_SQL = """
SELECT complaint_id, COUNT(*) AS n_rows, CAST(MAX(scored_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_scored_at
FROM narrative_sentiment
WHERE complaint_id NOT IN (SELECT complaint_id FROM complaints)
GROUP BY complaint_id
"""

MONTHLY_SENTIMENT_TREND_SQL = f"""
WITH {CURRENT_SCORES_CTE},
pairs AS (SELECT DISTINCT complaint_id, strftime(date_received, '%Y-%m') AS month FROM complaints),
c AS (SELECT p.month, s.sentiment, COUNT(*) AS count FROM pairs p JOIN current_scores s USING (complaint_id)
      GROUP BY p.month, s.sentiment)
SELECT month, sentiment, count, CAST(count AS DOUBLE) / SUM(count) OVER (PARTITION BY month) AS share FROM c
"""

COMPANY_SENTIMENT_PROFILE_SQL = f"""
WITH {CURRENT_SCORES_CTE},
pairs AS (SELECT DISTINCT complaint_id, company FROM complaints),
j AS (SELECT p.company, s.sentiment, s.negative_score FROM pairs p JOIN current_scores s USING (complaint_id))
SELECT company, COUNT(*) AS scored, COUNT(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative,
       CAST(COUNT(*) FILTER (WHERE sentiment = 'NEGATIVE') AS DOUBLE) / COUNT(*) AS negative_share,
       AVG(negative_score) AS mean_negative_score
FROM j GROUP BY company
"""

COMPLAINT_SENTIMENT_JOB_SQL = (
    "WITH texts AS (SELECT complaint_id AS id, MAX(narrative) AS txt FROM complaints "
    "WHERE narrative IS NOT NULL GROUP BY complaint_id),\n"
    + LEXICON_SCORES_CTE
    + "SELECT id AS complaint_id, sentiment, positive_score, negative_score, neutral_score, mixed_score "
    "FROM lexicon_scores"
)

NARRATIVE_LENGTH_REPORT_SQL = f"""
SELECT COUNT(*) AS rows, COUNT(narrative) AS narratives,
       COUNT(*) FILTER (WHERE narrative = '') AS empty,
       COUNT(*) FILTER (WHERE narrative IS NOT NULL AND regexp_full_match(narrative, '{WS}*')) AS blank,
       COUNT(*) FILTER (WHERE strlen(narrative) > 4900) AS over_limit,
       CAST(MAX(strlen(narrative)) AS BIGINT) AS max_bytes, AVG(strlen(narrative)) AS mean_bytes
FROM complaints
"""

_PROFILE_COLUMNS = ["complaint_id", "date_received", "company", "product", "issue", "state", "timely_response", "narrative"]
_PROFILE_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in _PROFILE_COLUMNS)


def _profile_row(position: int, column: str) -> str:
    value = f"left({column}, 60)" if column == "narrative" else f"CAST({column} AS VARCHAR)"
    return (
        f"SELECT CAST({position} AS INTEGER) AS position, '{column}' AS column_name, "
        f"(SELECT COUNT(*) FROM complaints) AS total_rows, "
        f"(SELECT COUNT(*) FROM complaints WHERE {column} IS NULL) AS null_count, "
        f"(SELECT string_agg(coalesce({value}, 'null'), ' | ' ORDER BY rn) FROM head) AS sample"
    )


COMPLAINT_PROFILE_SQL = (
    f"WITH head AS (SELECT *, ROW_NUMBER() OVER (ORDER BY {_PROFILE_ORDER}) AS rn FROM complaints "
    f"QUALIFY rn <= 3)\n"
    + "\nUNION ALL\n".join(_profile_row(i + 1, c) for i, c in enumerate(_PROFILE_COLUMNS))
)

SENTIMENT_METHOD_AGREEMENT_SQL = f"""
WITH texts AS (SELECT complaint_id AS id, MAX(narrative) AS txt FROM complaints WHERE narrative IS NOT NULL GROUP BY 1),
{LEXICON_SCORES_CTE},
service AS (SELECT complaint_id AS id, sentiment AS service_sentiment FROM narrative_sentiment
            QUALIFY ROW_NUMBER() OVER (PARTITION BY complaint_id
                                       ORDER BY scored_at DESC, model_version DESC, sentiment DESC) = 1)
SELECT service_sentiment, sentiment AS lexicon_sentiment, COUNT(*) AS complaints,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY service_sentiment) AS share
FROM service JOIN lexicon_scores USING (id) GROUP BY 1, 2
"""
