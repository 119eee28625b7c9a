"""Document intake and analysis jobs over the upload, recogniser and lexicon tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.operators import documents as D
from redress.operators import prompts as P
from redress.operators import uploads as U
from redress.operators.sentiment import LEXICON_SCORES_CTE, flatten_scores
from redress.operators.summaries import summary_sql_ctes
from redress.session import cut_lineage, work_dir
from redress.sources.landing import (
    LANDING_SCHEMA,
    append_landing,
    read_landing,
    read_result_objects,
    take_in,
    write_result_objects,
)
from redress.sources.tables import read_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upload_requests")


def _blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ocr_blocks")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon")


def unpack_upload_envelopes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.unpack_envelopes(_requests(spark, tables_dir)).drop("received_at")


def decode_upload_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.decode_payloads(U.unpack_envelopes(_requests(spark, tables_dir)))


def sanitize_filenames_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    envelopes = U.unpack_envelopes(_requests(spark, tables_dir))
    return U.raw_file_names(envelopes, read_table(spark, tables_dir, "api_requests"))


def object_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.object_keys(_requests(spark, tables_dir))


def upload_rejection_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.upload_rejection_summary(_requests(spark, tables_dir))


def filename_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.filename_collisions(_requests(spark, tables_dir))


def document_intake_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Validate every upload, land accepted files and keep rejected requests with their category.

    The landing table only grows: an upload_id already landed is skipped, so
    running intake again over the same requests lands nothing new.
    """
    base = output or work_dir(spark, "document_intake")
    outcomes = take_in(spark, _requests(spark, tables_dir), f"{base}/landing", f"{base}/rejected")
    return outcomes.select("upload_id", "status", "filename", "key", "n_bytes")


def land_accepted_uploads_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Append accepted uploads to the landing table and return the table's rows."""
    path = output or f"{work_dir(spark, 'landing')}/landing"
    append_landing(spark, _requests(spark, tables_dir), path)
    return read_landing(spark, path).select(*LANDING_SCHEMA.fieldNames())


def ocr_line_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.line_text(_blocks(spark, tables_dir))


def blank_document_routing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.blank_routing(_blocks(spark, tables_dir))


def text_file_blocks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.text_file_blocks(U.upload_contents(_requests(spark, tables_dir)))


def document_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = D.line_text(_blocks(spark, tables_dir))
    return flatten_scores(D.document_sentiment(text, _lexicon(spark, tables_dir)))


def document_summaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted = cut_lineage(U.accepted_uploads(_requests(spark, tables_dir)).select("upload_id"))
    text = D.line_text(_blocks(spark, tables_dir).join(accepted, "upload_id", "left_semi"))
    return D.document_summaries(text)


def document_summary_prompts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted = U.accepted_uploads(_requests(spark, tables_dir)).select("upload_id")
    text = D.line_text(_blocks(spark, tables_dir).join(accepted, "upload_id", "left_semi"))
    return P.document_prompts(text)


def _analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.analyze_uploads(_requests(spark, tables_dir), _blocks(spark, tables_dir), _lexicon(spark, tables_dir))


def document_analysis_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Analyse every accepted upload; store the current result of each name as one JSON object."""
    base = output or work_dir(spark, "document_analysis")
    results = _analysis(spark, tables_dir)
    results.write.mode("overwrite").parquet(f"{base}/results_log")
    logged = spark.read.parquet(f"{base}/results_log")
    write_result_objects(D.latest_results(logged), base)
    return logged.select(*D.RESULT_SCHEMA.fieldNames())


def latest_document_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.latest_results(_analysis(spark, tables_dir)).select(
        "filename", "upload_id", "sentiment", "error", "n_results"
    )


def failed_document_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.failed_results(_requests(spark, tables_dir), _blocks(spark, tables_dir))


def document_sentiment_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.outcome_breakdown(D.latest_results(_analysis(spark, tables_dir)))


def flatten_document_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _analysis(spark, tables_dir).where(F.col("error").isNull())
    return flatten_scores(scored.select("upload_id", "sentiment", "sentiment_scores"))


def document_result_files_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the current result of each name as one JSON object and read all shapes back."""
    path = output or work_dir(spark, "document_results")
    write_result_objects(D.latest_results(_analysis(spark, tables_dir)), path)
    return D.stored_result_view(read_result_objects(spark, path))


# Reference SQL (DuckDB dialect) stating what each job returns, over tables named as in the folder.
# WS is one Unicode white-space character (the White_Space property plus U+001C..U+001F).
WS = r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

LINE_TEXT_CTE = """
blocks AS (SELECT upload_id, pos, any_value(block_type) AS block_type, any_value(text) AS text
           FROM ocr_blocks GROUP BY upload_id, pos),
line_text AS (
  SELECT upload_id,
         coalesce(string_agg(coalesce(text, ''), chr(10) ORDER BY pos) FILTER (WHERE block_type = 'LINE'), '')
           AS extracted_text,
         CAST(COUNT(*) FILTER (WHERE block_type = 'LINE') AS INTEGER) AS n_lines
  FROM blocks GROUP BY upload_id)
"""

OCR_LINE_TEXT_SQL = f"""
WITH {LINE_TEXT_CTE}
SELECT upload_id, extracted_text, n_lines FROM line_text
"""

BLANK_DOCUMENT_ROUTING_SQL = f"""
WITH {LINE_TEXT_CTE}
SELECT upload_id, CASE WHEN regexp_full_match(extracted_text, '{WS}*') THEN 'no_text' ELSE 'analyse' END AS route
FROM line_text
"""

# Upload outcomes: each distinct upload_id once, the body unwrapped and parsed, the payload checked.
UPLOAD_OUTCOMES_CTE = """
req AS (SELECT DISTINCT ON (upload_id) * FROM upload_requests ORDER BY upload_id),
raw AS (SELECT upload_id, received_at,
               CASE WHEN coalesce(body, '') = '' THEN '{}' ELSE body END AS body,
               coalesce(is_base64_encoded, false) AS wrapped
        FROM req),
unwrapped AS (SELECT upload_id, received_at,
                     CASE WHEN wrapped THEN TRY(decode(from_base64(regexp_replace(body, '[^A-Za-z0-9+/=]', '', 'g'))))
                          ELSE body END AS body
              FROM raw),
env AS (SELECT upload_id, received_at,
               coalesce(TRY(json_valid(body) AND json_type(body) = 'OBJECT'), false) AS readable, body
        FROM unwrapped),
fields AS (SELECT upload_id, received_at, readable,
                  CASE WHEN readable THEN json_extract_string(body, '$.filename') END AS filename,
                  CASE WHEN readable THEN json_extract_string(body, '$.file_base64') END AS file_base64
           FROM env),
payload AS (SELECT *, CASE WHEN regexp_matches(file_base64, '^\\s*data:') AND strpos(file_base64, ',') > 0
                           THEN substr(file_base64, strpos(file_base64, ',') + 1) ELSE file_base64 END AS rest
            FROM fields),
sized AS (SELECT *, CASE WHEN regexp_full_match(rest, '[A-Za-z0-9+/]*={0,2}') AND length(rest) % 4 = 0
                         THEN CAST(length(rest) // 4 * 3 - CASE WHEN suffix(rest, '==') THEN 2
                                                               WHEN suffix(rest, '=') THEN 1 ELSE 0 END AS BIGINT)
                    END AS n_bytes
          FROM payload),
outcomes AS (
  SELECT upload_id, received_at, filename AS raw_filename, n_bytes, rest,
         CASE WHEN NOT readable THEN 'upload_failed'
              WHEN coalesce(filename, '') = '' OR coalesce(file_base64, '') = '' THEN 'missing_fields'
              WHEN n_bytes IS NULL THEN 'invalid_file_data'
              WHEN n_bytes > 8388608 THEN 'file_too_large'
              ELSE 'uploaded' END AS status,
         left(coalesce(nullif(regexp_replace(regexp_replace(regexp_replace(filename, '^.*/', ''),
                                                            '[^A-Za-z0-9._-]', '_', 'g'),
                                             '^[._]+|[._]+$', '', 'g'), ''), 'upload'), 200) AS safe_name
  FROM sized),
accepted AS (SELECT upload_id, received_at, raw_filename, safe_name AS filename, n_bytes FROM outcomes
             WHERE status = 'uploaded')
"""

DOCUMENT_INTAKE_SQL = f"""
WITH {UPLOAD_OUTCOMES_CTE}
SELECT upload_id, status,
       CASE WHEN status = 'uploaded' THEN safe_name END AS filename,
       CASE WHEN status = 'uploaded' THEN 'incoming/' || safe_name END AS key,
       CASE WHEN status = 'uploaded' THEN n_bytes END AS n_bytes
FROM outcomes
"""

OBJECT_KEYS_SQL = f"""
WITH {UPLOAD_OUTCOMES_CTE}
SELECT upload_id, filename, 'incoming/' || filename AS incoming_key, 'results/' || filename || '.json' AS result_key,
       filename AS name_from_key
FROM accepted
"""

FILENAME_COLLISIONS_SQL = f"""
WITH {UPLOAD_OUTCOMES_CTE}
SELECT filename, COUNT(*) AS n_uploads, COUNT(DISTINCT raw_filename) AS n_raw_names, MAX(upload_id) AS winner_upload_id
FROM accepted GROUP BY filename HAVING COUNT(*) >= 2
"""

FAILED_DOCUMENT_RESULTS_SQL = f"""
WITH {UPLOAD_OUTCOMES_CTE}
SELECT upload_id, filename, 'processing_failed' AS error,
       left(sha256('document-result:' || CAST(upload_id AS VARCHAR)), 12) AS request_id
FROM accepted WHERE upload_id NOT IN (SELECT upload_id FROM ocr_blocks)
"""

UPLOAD_REJECTION_SUMMARY_SQL = f"""
WITH {UPLOAD_OUTCOMES_CTE}
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, status, COUNT(*) AS uploads
FROM outcomes GROUP BY 1, 2
"""

DECODE_UPLOAD_PAYLOADS_SQL = f"""
WITH {UPLOAD_OUTCOMES_CTE.replace("coalesce(filename, '') = '' OR coalesce(file_base64, '') = ''", "false")}
SELECT s.upload_id, s.n_bytes IS NOT NULL AS valid, s.n_bytes,
       CASE WHEN s.n_bytes IS NOT NULL THEN sha256(from_base64(s.rest)) END AS sha256
FROM sized s WHERE s.readable AND coalesce(s.file_base64, '') <> ''
"""

UNPACK_UPLOAD_ENVELOPES_SQL = f"""
WITH {UPLOAD_OUTCOMES_CTE}
SELECT upload_id, readable, filename, file_base64 FROM fields
"""

SANITIZE_FILENAMES_SQL = f"""
WITH {UPLOAD_OUTCOMES_CTE},
names AS (SELECT filename AS raw_name FROM fields WHERE readable AND filename IS NOT NULL
          UNION SELECT check_name FROM api_requests WHERE check_name IS NOT NULL)
SELECT raw_name,
       left(coalesce(nullif(regexp_replace(regexp_replace(regexp_replace(raw_name, '^.*/', ''),
                                                          '[^A-Za-z0-9._-]', '_', 'g'),
                                           '^[._]+|[._]+$', '', 'g'), ''), 'upload'), 200) AS safe_name
FROM names
"""

LAND_ACCEPTED_UPLOADS_SQL = f"""
WITH {UPLOAD_OUTCOMES_CTE}
SELECT a.upload_id, a.filename, 'incoming/' || a.filename AS key, from_base64(o.rest) AS content
FROM accepted a JOIN outcomes o USING (upload_id)
"""

TEXT_FILE_BLOCKS_SQL = f"""
WITH {UPLOAD_OUTCOMES_CTE},
texts AS (SELECT a.upload_id, regexp_replace(TRY(decode(from_base64(o.rest))), '^\\x{{FEFF}}', '') AS txt
          FROM accepted a JOIN outcomes o USING (upload_id)),
pieces AS (SELECT upload_id, unnest(string_split(txt, chr(10))) AS piece,
                  unnest(range(len(string_split(txt, chr(10))))) AS pos,
                  len(string_split(txt, chr(10))) AS n
           FROM texts WHERE txt IS NOT NULL)
SELECT upload_id, CAST(pos AS INTEGER) AS pos, 'LINE' AS block_type, regexp_replace(piece, '\\r$', '') AS text
FROM pieces WHERE NOT (pos = n - 1 AND piece = '')
"""

DOCUMENT_SENTIMENT_SQL = f"""
WITH {LINE_TEXT_CTE},
texts AS (SELECT upload_id AS id, extracted_text AS txt FROM line_text WHERE NOT regexp_full_match(extracted_text, '{WS}*')),
{LEXICON_SCORES_CTE}
SELECT id AS upload_id, sentiment, positive_score, negative_score, neutral_score, mixed_score FROM lexicon_scores
"""

DOCUMENT_RESULTS_CTE = f"""
{UPLOAD_OUTCOMES_CTE},
{LINE_TEXT_CTE},
results AS (
  SELECT a.upload_id, a.filename,
         CASE WHEN l.upload_id IS NULL THEN 'processing_failed'
              WHEN regexp_full_match(l.extracted_text, '{WS}*') THEN 'no_text' END AS error,
         l.extracted_text
  FROM accepted a LEFT JOIN line_text l USING (upload_id)),
texts AS (SELECT upload_id AS id, extracted_text AS txt FROM results WHERE error IS NULL),
{LEXICON_SCORES_CTE},
scored AS (SELECT r.upload_id, r.filename, r.error, s.sentiment, s.positive_score, s.negative_score,
                  s.neutral_score, s.mixed_score
           FROM results r LEFT JOIN lexicon_scores s ON s.id = r.upload_id),
latest AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY filename ORDER BY upload_id DESC) AS rn,
                                 COUNT(*) OVER (PARTITION BY filename) AS n_results FROM scored) WHERE rn = 1)
"""

FLATTEN_DOCUMENT_SCORES_SQL = f"""
WITH {DOCUMENT_RESULTS_CTE}
SELECT upload_id, sentiment, positive_score, negative_score, neutral_score, mixed_score FROM scored WHERE error IS NULL
"""

LATEST_DOCUMENT_RESULTS_SQL = f"""
WITH {DOCUMENT_RESULTS_CTE}
SELECT filename, upload_id, sentiment, error, n_results FROM latest
"""

DOCUMENT_SENTIMENT_BREAKDOWN_SQL = f"""
WITH {DOCUMENT_RESULTS_CTE}
SELECT coalesce(error, sentiment) AS outcome, COUNT(*) AS count FROM latest GROUP BY 1 ORDER BY 2 DESC, 1
"""

DOCUMENT_SUMMARIES_SQL = f"""
WITH {UPLOAD_OUTCOMES_CTE},
{LINE_TEXT_CTE},
chosen AS (SELECT upload_id, 0 AS doc, left(extracted_text, 3000) AS narrative FROM line_text
           WHERE upload_id IN (SELECT upload_id FROM accepted) AND NOT regexp_full_match(extracted_text, '{WS}*')),
{summary_sql_ctes("upload_id", "[^.!?\\n]*[.!?\\n]|[^.!?\\n]+$", 3)}
SELECT upload_id, summary FROM summaries
"""

_ANALYSIS_CTE = f"""
{DOCUMENT_RESULTS_CTE},
chosen AS (SELECT upload_id, 0 AS doc, left(extracted_text, 3000) AS narrative FROM results WHERE error IS NULL),
{summary_sql_ctes("upload_id", "[^.!?\\n]*[.!?\\n]|[^.!?\\n]+$", 3)},
analysis AS (
  SELECT r.upload_id, r.filename,
         CASE WHEN r.error IS NULL THEN r.extracted_text END AS extracted_text,
         s.sentiment,
         CASE WHEN r.error IS NULL THEN struct_pack(Positive := s.positive_score, Negative := s.negative_score,
                                                    Neutral := s.neutral_score, Mixed := s.mixed_score) END
           AS sentiment_scores,
         CASE WHEN r.error IS NULL THEN coalesce(m.summary, '') END AS summary,
         r.error,
         CASE WHEN r.error = 'processing_failed'
              THEN left(sha256('document-result:' || CAST(r.upload_id AS VARCHAR)), 12) END AS request_id
  FROM results r LEFT JOIN lexicon_scores s ON s.id = r.upload_id LEFT JOIN summaries m ON m.upload_id = r.upload_id)
"""

DOCUMENT_ANALYSIS_SQL = f"""
WITH {_ANALYSIS_CTE}
SELECT upload_id, filename, extracted_text, sentiment, sentiment_scores, summary, error, request_id FROM analysis
"""

DOCUMENT_RESULT_STREAM_SQL = f"""
WITH {_ANALYSIS_CTE}
SELECT filename, upload_id, extracted_text, sentiment, sentiment_scores, summary, error, request_id FROM analysis
QUALIFY ROW_NUMBER() OVER (PARTITION BY filename ORDER BY upload_id DESC) = 1
"""

DOCUMENT_RESULT_FILES_SQL = f"""
WITH {_ANALYSIS_CTE}
SELECT 'results/' || filename || '.json' AS result_key, filename,
       CASE WHEN error IS NULL THEN 'success' WHEN error = 'no_text' THEN 'no_text' ELSE 'failure' END AS shape,
       sentiment, error
FROM analysis
QUALIFY ROW_NUMBER() OVER (PARTITION BY filename ORDER BY upload_id DESC) = 1
"""
