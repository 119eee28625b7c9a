"""Answering the logged analytics-API requests in bulk.

Every request in ``api_requests`` is one of: a ranking page (``more``), a
company summary (``company``) or a document status check (``check_name``).
Instead of one query per request, each kind is answered for all requests
at once by joining the requests to a shared computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redress.functions.params import (
    NARRATIVE_LIMIT_DEFAULT,
    NARRATIVE_LIMIT_RANGE,
    PAGE_LIMIT_DEFAULT,
    PAGE_LIMIT_RANGE,
    PAGE_OFFSET_DEFAULT,
    PAGE_OFFSET_RANGE,
    parse_int,
    parse_int_column,
)
from redress.functions.ranking import running_max_by_key
from redress.functions.text import unicode_trim
from redress.operators import analytics as A
from redress.operators.documents import blank_routing
from redress.plans.documents import LINE_TEXT_CTE, UPLOAD_OUTCOMES_CTE, WS
from redress.operators.narratives import company_narratives
from redress.operators.summaries import no_narratives_notice, summarize_groups, summary_sql_ctes
from redress.operators.uploads import accepted_uploads, sanitize_filename
from redress.session import cut_lineage
from redress.sources.tables import read_table

DATASETS = {"top_companies": ("company", "complaint_count"), "top_issues": ("issue", "issue_count")}
MAX_RANK = PAGE_OFFSET_RANGE[1] + PAGE_LIMIT_RANGE[1]


def _empty(c: str):
    return F.coalesce(F.col(c), F.lit("")) == ""


def ranked_heads(complaints: DataFrame) -> DataFrame:
    """The first ranks of both rankings, as far as any page can reach (offset 10,000 + 50).

    Company and issue counts come from one scan (grouping sets); each ranking
    is then a bounded top-k over its groups, so its size does not grow with
    the data. The result is materialised: every request reads it.
    """
    grouped = complaints.groupingSets([[F.col("company")], [F.col("issue")]], "company", "issue").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_gid")
    )
    heads = []
    for dataset, (key, _) in DATASETS.items():
        # grouping_id is 1 for the company set (issue not grouped) and 2 for the issue set.
        gid = 1 if key == "company" else 2
        counts = grouped.where(F.col("_gid") == gid).select(key, "count")
        order = A.ranking_order(key, "count")
        head = counts.orderBy(*order).limit(MAX_RANK)
        heads.append(
            head.select(
                F.lit(dataset).alias("dataset"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                F.col(key).alias("label"),
                "count",
            )
        )
    return cut_lineage(heads[0].unionByName(heads[1]))


def ranking_page_requests(requests: DataFrame, complaints: DataFrame) -> DataFrame:
    """One row per rank of each requested page; unknown datasets and empty pages get one row."""
    paging = requests.where(_empty("check_name") & _empty("company") & ~_empty("more"))
    known = F.col("more").isin(*DATASETS)
    parsed = paging.select(
        "request_id",
        F.when(known, F.col("more")).alias("dataset"),
        F.when(known, parse_int_column(F.col("limit"), PAGE_LIMIT_DEFAULT, *PAGE_LIMIT_RANGE)).alias("page_limit"),
        F.when(known, parse_int_column(F.col("offset"), PAGE_OFFSET_DEFAULT, *PAGE_OFFSET_RANGE)).alias(
            "page_offset"
        ),
        F.when(~known, F.lit("unknown_dataset")).alias("error"),
    )
    valid = parsed.where(F.col("error").isNull())
    wanted = valid.select(
        "request_id", "dataset", "page_limit", "page_offset",
        F.explode(F.sequence(F.col("page_offset") + 1, F.col("page_offset") + F.col("page_limit"))).alias("rank"),
    )
    rows = cut_lineage(wanted.join(ranked_heads(complaints), ["dataset", "rank"], "inner"))
    answered = rows.select("request_id", "dataset", "page_limit", "page_offset", "rank", "label", "count",
                           F.lit(None).cast("string").alias("error"))
    empty_pages = valid.join(rows.select("request_id").distinct(), "request_id", "left_anti").select(
        "request_id", "dataset", "page_limit", "page_offset",
        F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("bigint").alias("count"), "error",
    )
    unknown = parsed.where(F.col("error").isNotNull()).select(
        "request_id", "dataset", "page_limit", "page_offset",
        F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("bigint").alias("count"), "error",
    )
    return answered.unionByName(empty_pages).unionByName(unknown)


def ranking_page_walk(complaints: DataFrame, limit: int = PAGE_LIMIT_DEFAULT) -> DataFrame:
    """The company ranking loaded page by page until a page is done.

    A page is done when it holds fewer than ``limit`` rows or its next offset
    passes 10,000, so the walk never needs more than the first 10,000 +
    ``limit`` ranks: a bounded top-k.
    """
    lim = parse_int(limit, PAGE_LIMIT_DEFAULT, *PAGE_LIMIT_RANGE)
    key, count = DATASETS["top_companies"]
    counts = A.group_counts(complaints, key, count)
    order = A.ranking_order(key, count)
    head = counts.orderBy(*order).limit(PAGE_OFFSET_RANGE[1] + lim)
    ranked = head.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, count)
    n_ranked = ranked.count()
    pages = []
    page = 1
    while True:
        offset = (page - 1) * lim
        n_rows = max(0, min(lim, n_ranked - offset))
        done = n_rows < lim or offset + n_rows > PAGE_OFFSET_RANGE[1]
        pages.append((page, offset, n_rows, offset + n_rows, done))
        if done:
            break
        page += 1
    spark = complaints.sparkSession
    plan = spark.createDataFrame(pages, "page INT, page_offset INT, n_rows INT, next_offset INT, done BOOLEAN")
    grouped = ranked.withColumn("page", (F.floor((F.col("rank") - 1) / lim) + 1).cast("int")).groupBy("page").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col(key).alias("k"), F.col(count).alias("c")))).alias("_r")
    )
    joined = plan.join(grouped, "page", "left")
    entries = F.coalesce(F.col("_r"), F.array().cast("array<struct<rank:int,k:string,c:bigint>>"))
    return joined.select(
        "page", "page_offset", "n_rows",
        F.transform(entries, lambda x: x["k"]).alias("companies"),
        F.transform(entries, lambda x: x["c"]).alias("counts"),
        "next_offset", "done",
    ).orderBy("page")


def company_summary_requests(requests: DataFrame, complaints: DataFrame) -> DataFrame:
    """An extractive summary for every logged company-summary request.

    Each requested (company, limit) pair is summarised once; the narratives of
    a company are chosen once, up to the largest limit (50).
    """
    asks = requests.where(_empty("check_name") & ~_empty("company")).select(
        "request_id",
        unicode_trim(F.col("company")).alias("company"),
        parse_int_column(F.col("limit"), NARRATIVE_LIMIT_DEFAULT, *NARRATIVE_LIMIT_RANGE).alias("narrative_limit"),
    )
    pairs = asks.select("company", "narrative_limit").distinct()
    wanted = complaints.join(pairs.select("company").distinct(), "company", "left_semi")
    chosen = company_narratives(wanted, NARRATIVE_LIMIT_RANGE[1], limit_first=False)
    per_pair = cut_lineage(pairs.join(chosen, "company").where(F.col("position") <= F.col("narrative_limit")))
    counts = per_pair.groupBy("company", "narrative_limit").agg(F.count(F.lit(1)).cast("int").alias("n_narratives"))
    summaries = summarize_groups(per_pair, ["company", "narrative_limit"], "position", "narrative", 4)
    answers = pairs.join(counts, ["company", "narrative_limit"], "left").join(
        summaries, ["company", "narrative_limit"], "left"
    )
    n = F.coalesce("n_narratives", F.lit(0)).cast("int")
    answers = answers.select(
        "company", "narrative_limit", n.alias("n_narratives"),
        F.when(n == 0, no_narratives_notice(F.col("company"))).otherwise(F.coalesce("summary", F.lit(""))).alias(
            "summary"
        ),
    )
    return asks.join(answers, ["company", "narrative_limit"], "left").select(
        "request_id", "company", "narrative_limit", "n_narratives", "summary"
    )


def document_status_checks(requests: DataFrame, uploads: DataFrame, blocks: DataFrame) -> DataFrame:
    """Whether each checked name had a result at the time of its check, and which one.

    The answer is the accepted upload of that safe name with the largest
    upload_id among those received at or before the check. Checks and
    uploads are merged into one event list per name and scanned in time
    order (uploads first on equal times) with a running maximum, so no
    check is paired with every upload of its name.
    """
    checks = requests.where(~_empty("check_name")).select(
        "request_id", sanitize_filename(F.col("check_name")).alias("filename"), F.col("requested_at").alias("ts")
    )
    accepted = accepted_uploads(uploads).select("upload_id", "filename", F.col("received_at").alias("ts"))
    events = accepted.select(
        "filename", "ts", F.lit(0).alias("kind"), "upload_id", F.lit(None).cast("bigint").alias("request_id")
    ).unionByName(
        checks.select("filename", "ts", F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("upload_id"), "request_id")
    )
    scanned = running_max_by_key(
        events, "filename", [F.col("ts").asc(), F.col("kind").asc(), F.col("upload_id").asc()], "upload_id", "winner"
    )
    answered = scanned.where(F.col("kind") == 1).select("request_id", "filename", F.col("winner").alias("upload_id"))
    # Checks without an answer have nothing to look up; joined on a null id, they would all go to one task.
    unanswered = answered.where("upload_id IS NULL").withColumn("route", F.lit(None).cast("string"))
    joined = answered.where("upload_id IS NOT NULL").join(blank_routing(blocks), "upload_id", "left").unionByName(unanswered)
    ready = F.col("upload_id").isNotNull()
    error = F.when(ready & F.col("route").isNull(), F.lit("processing_failed")).when(
        ready & (F.col("route") == "no_text"), F.lit("no_text")
    )
    return joined.select(
        "request_id", "filename", F.when(ready, F.lit("ready")).otherwise(F.lit("processing")).alias("status"),
        "upload_id", error.alias("error"),
    )


def ranking_page_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking_page_requests(read_table(spark, tables_dir, "api_requests"), read_table(spark, tables_dir, "complaints"))


def ranking_page_walk_job(spark: SparkSession, tables_dir: str, limit: int = PAGE_LIMIT_DEFAULT) -> DataFrame:
    return ranking_page_walk(read_table(spark, tables_dir, "complaints"), limit)


def company_summary_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_summary_requests(read_table(spark, tables_dir, "api_requests"), read_table(spark, tables_dir, "complaints"))


def document_status_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_status_checks(
        read_table(spark, tables_dir, "api_requests"),
        read_table(spark, tables_dir, "upload_requests"),
        read_table(spark, tables_dir, "ocr_blocks"),
    )


# Reference SQL (DuckDB dialect) stating what the paging answers are.
RANKING_PAGE_REQUESTS_SQL = """
WITH req AS (
  SELECT * FROM api_requests
  WHERE coalesce(check_name, '') = '' AND coalesce(company, '') = '' AND coalesce(more, '') <> ''),
p AS (
  SELECT request_id,
         CASE WHEN more IN ('top_companies', 'top_issues') THEN more END AS dataset,
         CASE WHEN more IN ('top_companies', 'top_issues') THEN CAST(least(greatest(
           CASE WHEN regexp_full_match(trim("limit"), '[+-]?[0-9]+') THEN TRY_CAST(trim("limit") AS HUGEINT) ELSE 8 END,
           1), 50) AS INTEGER) END AS page_limit,
         CASE WHEN more IN ('top_companies', 'top_issues') THEN CAST(least(greatest(
           CASE WHEN regexp_full_match(trim("offset"), '[+-]?[0-9]+') THEN TRY_CAST(trim("offset") AS HUGEINT) ELSE 0 END,
           0), 10000) AS INTEGER) END AS page_offset,
         CASE WHEN more IN ('top_companies', 'top_issues') THEN NULL ELSE 'unknown_dataset' END AS error
  FROM req),
ranks AS (
  SELECT 'top_companies' AS dataset, company AS label, COUNT(*) AS count,
         CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, company ASC NULLS LAST) AS INTEGER) AS rank
  FROM complaints GROUP BY company
  UNION ALL
  SELECT 'top_issues', issue, COUNT(*),
         CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, issue ASC NULLS LAST) AS INTEGER)
  FROM complaints GROUP BY issue),
hits AS (
  SELECT p.request_id, p.dataset, p.page_limit, p.page_offset, r.rank, r.label, r.count, p.error
  FROM p JOIN ranks r ON r.dataset = p.dataset AND r.rank > p.page_offset AND r.rank <= p.page_offset + p.page_limit)
SELECT * FROM hits
UNION ALL
SELECT request_id, dataset, page_limit, page_offset, NULL, NULL, NULL, error
FROM p WHERE request_id NOT IN (SELECT request_id FROM hits)
"""

# Reference SQL (DuckDB dialect) of the status answers, batch and streamed alike.
DOCUMENT_STATUS_CHECKS_SQL = f"""
WITH {UPLOAD_OUTCOMES_CTE},
{LINE_TEXT_CTE},
checks AS (
  SELECT request_id, requested_at,
         left(coalesce(nullif(regexp_replace(regexp_replace(regexp_replace(check_name, '^.*/', ''),
                                                            '[^A-Za-z0-9._-]', '_', 'g'),
                                             '^[._]+|[._]+$', '', 'g'), ''), 'upload'), 200) AS filename
  FROM api_requests WHERE coalesce(check_name, '') <> ''),
answers AS (
  SELECT c.request_id, c.filename,
         (SELECT MAX(a.upload_id) FROM accepted a WHERE a.filename = c.filename AND a.received_at <= c.requested_at)
           AS upload_id
  FROM checks c)
SELECT a.request_id, a.filename, CASE WHEN a.upload_id IS NULL THEN 'processing' ELSE 'ready' END AS status,
       a.upload_id,
       CASE WHEN a.upload_id IS NULL THEN NULL
            WHEN l.upload_id IS NULL THEN 'processing_failed'
            WHEN regexp_full_match(l.extracted_text, '{WS}*') THEN 'no_text' END AS error
FROM answers a LEFT JOIN line_text l ON l.upload_id = a.upload_id
"""

RANKING_PAGE_WALK_SQL = """
WITH g AS (SELECT company, COUNT(*) AS c FROM complaints GROUP BY company),
r AS (SELECT company, c, ROW_NUMBER() OVER (ORDER BY c DESC, company ASC NULLS LAST) AS rank FROM g),
total AS (SELECT COUNT(*) AS n FROM g),
sized AS (SELECT CAST(p AS INTEGER) AS page, CAST((p - 1) * 8 AS INTEGER) AS page_offset,
                 CAST(greatest(0, least(8, n - (p - 1) * 8)) AS INTEGER) AS n_rows
          FROM range(1, 1300) t(p), total),
flags AS (SELECT *, page_offset + n_rows AS next_offset, n_rows < 8 OR page_offset + n_rows > 10000 AS done FROM sized),
last AS (SELECT MIN(page) AS last_page FROM flags WHERE done)
SELECT f.page, f.page_offset, f.n_rows,
       coalesce((SELECT list(company ORDER BY rank) FROM r
                 WHERE rank > f.page_offset AND rank <= f.page_offset + 8), []) AS companies,
       coalesce((SELECT list(c ORDER BY rank) FROM r
                 WHERE rank > f.page_offset AND rank <= f.page_offset + 8), []) AS counts,
       f.next_offset, f.done
FROM flags f, last WHERE f.page <= last.last_page
"""

COMPANY_SUMMARY_REQUESTS_SQL = f"""
WITH asks AS (
  SELECT request_id, trim(company) AS company,
         CAST(least(greatest(CASE WHEN regexp_full_match(trim("limit"), '[+-]?[0-9]+')
                                  THEN TRY_CAST(trim("limit") AS HUGEINT) ELSE 15 END, 1), 50) AS INTEGER)
           AS narrative_limit
  FROM api_requests WHERE coalesce(check_name, '') = '' AND coalesce(company, '') <> ''),
pairs AS (SELECT DISTINCT company, narrative_limit FROM asks),
c AS (SELECT DISTINCT company, complaint_id, narrative FROM complaints
      WHERE narrative IS NOT NULL AND narrative <> '' AND company IN (SELECT company FROM pairs)),
numbered AS (SELECT company, narrative, ROW_NUMBER() OVER (PARTITION BY company ORDER BY complaint_id, narrative) AS doc
             FROM c),
chosen AS (SELECT p.company, p.narrative_limit, r.doc, r.narrative
           FROM pairs p JOIN numbered r ON r.company = p.company AND r.doc <= p.narrative_limit),
{summary_sql_ctes("company, narrative_limit", "[^.!?]*[.!?]|[^.!?]+$", 4)},
counts AS (SELECT company, narrative_limit, COUNT(*) AS n FROM chosen GROUP BY ALL)
SELECT a.request_id, a.company, a.narrative_limit, CAST(coalesce(n.n, 0) AS INTEGER) AS n_narratives,
       CASE WHEN coalesce(n.n, 0) = 0 THEN 'No complaint narratives found for "' || a.company || '".'
            ELSE coalesce(s.summary, '') END AS summary
FROM asks a LEFT JOIN counts n USING (company, narrative_limit) LEFT JOIN summaries s USING (company, narrative_limit)
"""
