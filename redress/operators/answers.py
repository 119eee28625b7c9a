"""Recorded replies of hosted models, brought back to what they were asked about.

A batch call to the sentiment model answers a list of texts by their places in
the call; some texts fail, and some calls do as a whole. A text generator is
asked about one company at a time and may fail, too. Texts and companies were
asked about more than once. What counts is the latest answer: a failure after it
takes nothing away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.functions.text import single_json_object

BATCH_REPLY = (
    "ResultList array<struct<Index: int, Sentiment: string, SentimentScore: struct<Positive: double, Negative: double, Neutral: double, Mixed: double>>>, "
    "ErrorList array<struct<Index: int, ErrorCode: string>>"
)
ANSWER = ("sentiment", "positive_score", "negative_score", "neutral_score", "mixed_score", "error", "call_id")


def _entry(entries: str) -> Column:
    """The entry of a reply's list that belongs to the text at ``pos``."""
    return F.try_element_at(F.filter(entries, lambda e: e["Index"] == F.col("pos")), F.lit(1))


def read_batch_replies(calls: DataFrame, texts: DataFrame) -> DataFrame:
    """What became of every text sent to the sentiment model, one row per attempt.

    ``calls`` holds ``call_id``, ``called_at`` and the raw ``response``; ``texts``
    says which complaint was text ``pos`` of which call. ``answered`` attempts have a
    sentiment and its scores. Others have an ``error``: the model's own code for
    that text, ``no_entry`` where the reply passes over it, or ``call_failed`` where
    the call or a readable reply is missing. Repeated rows count once.
    """
    replies = calls.dropDuplicates(["call_id"]).select("call_id", "called_at", single_json_object(F.col("response"), BATCH_REPLY).alias("reply"))
    replies = replies.select("call_id", "called_at", F.col("reply.ResultList").alias("results"), F.col("reply.ErrorList").alias("errors"))
    attempts = texts.select("call_id", "pos", "complaint_id").distinct().join(replies, "call_id", "left")
    found = attempts.select("complaint_id", "call_id", "pos", "called_at", F.col("results").isNull().alias("failed"),
                            _entry("results").alias("result"), _entry("errors").alias("refusal"))
    error = F.when(F.col("failed"), "call_failed").when(F.col("result").isNull(), F.coalesce("refusal.ErrorCode", F.lit("no_entry")))
    score = {f"{name.lower()}_score": F.col(f"result.SentimentScore.{name}") for name in ("Positive", "Negative", "Neutral", "Mixed")}
    return found.select("complaint_id", "call_id", "pos", "called_at", F.col("result").isNotNull().alias("answered"),
                        F.col("result.Sentiment").alias("sentiment"), *[c.alias(n) for n, c in score.items()], error.alias("error"))


def current_answers(attempts: DataFrame) -> DataFrame:
    """One row per complaint: its latest answer, or its latest failure where it has none, and its number of ``attempts``."""
    # A call that was never recorded has no time and counts as the earliest.
    latest = F.max_by(F.struct(*ANSWER), F.struct("answered", "called_at", "call_id", "pos"))
    found = attempts.groupBy("complaint_id").agg(latest.alias("a"), F.count(F.lit(1)).alias("attempts"))
    return found.select("complaint_id", *[F.col(f"a.{c}").alias(c) for c in ANSWER], "attempts")


def generated_text(response: Column) -> Column:
    """The first text of a generator's reply; null unless the reply is whole and holds a text that is not empty."""
    text = F.try_variant_get(single_json_object(response, "output variant")["output"], "$.message.content[0].text", "variant")
    said = F.when(F.schema_of_variant(text) == "STRING", F.try_variant_get(text, "$", "string"))
    return F.when(said != "", said)


def current_summaries(complaints: DataFrame, replies: DataFrame) -> DataFrame:
    """The current generated summary of every company, or why it has none.

    ``status`` is ``no_narratives`` (nothing to summarise; a notice stands in for the
    summary), ``summarised``, ``failed`` (no reply is usable) or ``missing`` (never
    asked). ``replies`` counts the company's distinct replies.
    """
    told = complaints.where("company IS NOT NULL").groupBy("company").agg(F.max(F.coalesce(F.col("narrative") != "", F.lit(False))).alias("has_narratives"))
    read = replies.where("company IS NOT NULL").select("company", "reply_id", "replied_at", generated_text(F.col("response")).alias("summary"))
    # max_by passes over rows whose order is null, here the unusable replies.
    order = F.when(F.col("summary").isNotNull(), F.struct("replied_at", "reply_id"))
    given = read.groupBy("company").agg(F.max_by(F.struct("summary", "reply_id"), order).alias("latest"), F.count_distinct("reply_id").alias("replies"))
    both = told.join(given, "company", "full")
    status = (F.when(~F.coalesce("has_narratives", F.lit(False)), "no_narratives").when(F.col("latest").isNotNull(), "summarised")
              .when(F.col("replies") > 0, "failed").otherwise("missing"))
    notice = F.concat(F.lit('No complaint narratives found for "'), F.col("company"), F.lit('".'))
    return both.withColumn("status", status).select(
        "company", "status",
        F.when(F.col("status") == "no_narratives", notice).when(F.col("status") == "summarised", F.col("latest.summary")).alias("summary"),
        F.when(F.col("status") == "summarised", F.col("latest.reply_id")).alias("reply_id"), F.coalesce("replies", F.lit(0)).cast("long").alias("replies"))


# Reference SQL (DuckDB dialect) stating what the operators return.
CURRENT_ANSWERS_SQL = """
WITH calls AS (
  SELECT DISTINCT call_id, called_at, CASE WHEN json_valid(response) AND json_type(response, '$.ResultList') = 'ARRAY' THEN response END AS reply FROM model_calls),
results AS (SELECT call_id, unnest(CAST(json_extract(reply, '$.ResultList') AS JSON[])) AS entry FROM calls WHERE reply IS NOT NULL),
errors AS (SELECT call_id, unnest(CAST(json_extract(reply, '$.ErrorList') AS JSON[])) AS entry FROM calls WHERE reply IS NOT NULL),
attempts AS (
  SELECT t.complaint_id, t.call_id, t.pos, c.called_at, r.entry IS NOT NULL AS answered, r.entry AS entry,
         CASE WHEN c.reply IS NULL THEN 'call_failed' WHEN r.entry IS NULL THEN coalesce(e.entry->>'ErrorCode', 'no_entry') END AS error
  FROM (SELECT DISTINCT * FROM model_call_texts) t
  LEFT JOIN calls c ON c.call_id = t.call_id
  LEFT JOIN results r ON r.call_id = t.call_id AND CAST(r.entry->>'Index' AS INTEGER) = t.pos
  LEFT JOIN errors e ON e.call_id = t.call_id AND CAST(e.entry->>'Index' AS INTEGER) = t.pos),
ranked AS (
  SELECT *, COUNT(*) OVER (PARTITION BY complaint_id) AS attempts,
         ROW_NUMBER() OVER (PARTITION BY complaint_id ORDER BY answered DESC, called_at DESC NULLS LAST, call_id DESC, pos DESC) AS n
  FROM attempts)
SELECT complaint_id, entry->>'Sentiment' AS sentiment, CAST(entry->'SentimentScore'->>'Positive' AS DOUBLE) AS positive_score,
       CAST(entry->'SentimentScore'->>'Negative' AS DOUBLE) AS negative_score, CAST(entry->'SentimentScore'->>'Neutral' AS DOUBLE) AS neutral_score,
       CAST(entry->'SentimentScore'->>'Mixed' AS DOUBLE) AS mixed_score, error, call_id, attempts
FROM ranked WHERE n = 1
"""

CURRENT_SUMMARIES_SQL = """
WITH replies AS (
  SELECT DISTINCT company, reply_id, replied_at,
         CASE WHEN json_valid(response) AND json_type(response, '$.output.message.content[0].text') = 'VARCHAR'
              THEN nullif(json_extract_string(response, '$.output.message.content[0].text'), '') END AS summary
  FROM generator_replies WHERE company IS NOT NULL),
given AS (
  SELECT company, COUNT(DISTINCT reply_id) AS replies, MAX_BY(summary, (replied_at, reply_id)) FILTER (summary IS NOT NULL) AS summary,
         MAX_BY(reply_id, (replied_at, reply_id)) FILTER (summary IS NOT NULL) AS reply_id
  FROM replies GROUP BY company),
told AS (SELECT company, bool_or(coalesce(narrative <> '', FALSE)) AS has_narratives FROM complaints WHERE company IS NOT NULL GROUP BY company),
both_sides AS (
  SELECT company, CASE WHEN NOT coalesce(has_narratives, FALSE) THEN 'no_narratives' WHEN reply_id IS NOT NULL THEN 'summarised'
                       WHEN replies > 0 THEN 'failed' ELSE 'missing' END AS status, summary, reply_id, coalesce(replies, 0) AS replies
  FROM told FULL JOIN given USING (company))
SELECT company, status, CASE status WHEN 'no_narratives' THEN 'No complaint narratives found for "' || company || '".' WHEN 'summarised' THEN summary END AS summary,
       CASE status WHEN 'summarised' THEN reply_id END AS reply_id, replies
FROM both_sides
"""
