"""Extractive summaries by word frequency (after Luhn, 1958).

Text is split into sentence pieces, trimmed; empty and repeated sentences
are dropped (the first occurrence stays). A sentence scores the mean, over
its lower-cased words outside Spark's English stop words, of that word's
count in the whole group text. The best ``k`` sentences (ties by earlier
document, then earlier position) are joined by one space in source order.

Every step is a grouped DataFrame operation keyed by the group columns, so
one job summarises every company or document at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redress.functions.text import sentences, unicode_trim, words_lower
from redress.operators.narratives import company_narratives
from redress.session import cut_lineage


def stop_words() -> list[str]:
    """Spark's bundled English stop words, without those that hold an apostrophe: words here never do."""
    return [w for w in StopWordsRemover.loadDefaultStopWords("english") if "'" not in w]


def summarize_groups(
    docs: DataFrame,
    keys: Sequence[str],
    order_col: str,
    text_col: str,
    k: int,
    line_breaks: bool = False,
) -> DataFrame:
    """One row per group of ``keys`` with ``summary`` (null when a group has no sentence).

    ``docs`` holds one text per row; ``order_col`` orders the texts of a group.
    """
    keys = list(keys)
    pieces = docs.select(
        *keys, F.col(order_col).alias("_doc"), F.posexplode(sentences(text_col, line_breaks)).alias("_pos", "_raw")
    )
    trimmed = pieces.select(*keys, "_doc", "_pos", unicode_trim("_raw").alias("sentence")).where(F.col("sentence") != "")
    first = trimmed.groupBy(*keys, "sentence").agg(F.min(F.struct("_doc", "_pos")).alias("_at"))
    unique = first.select(*keys, "sentence", F.col("_at._doc").alias("_doc"), F.col("_at._pos").alias("_pos"))

    stop = stop_words()
    group_words = docs.select(*keys, F.explode(words_lower(text_col)).alias("word")).where(~F.col("word").isin(*stop))
    frequencies = group_words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("_freq"))

    sentence_words = unique.select(*keys, "_doc", "_pos", F.explode(words_lower("sentence")).alias("word")).where(
        ~F.col("word").isin(*stop)
    )
    # Both sides of these joins grow with the texts, so neither is gathered in Spark's driver to be broadcast.
    scored_words = sentence_words.join(frequencies.hint("merge"), [*keys, "word"], "left")
    scores = scored_words.groupBy(*keys, "_doc", "_pos").agg(F.avg(F.coalesce("_freq", F.lit(0))).alias("_score"))
    ranked = unique.join(scores.hint("merge"), [*keys, "_doc", "_pos"], "left").withColumn(
        "_score", F.coalesce("_score", F.lit(0.0))
    )
    best = Window.partitionBy(*keys).orderBy(F.col("_score").desc(), F.col("_doc").asc(), F.col("_pos").asc())
    top = ranked.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k)
    return top.groupBy(*keys).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_doc", "_pos", "sentence"))), lambda x: x["sentence"]),
            " ",
        ).alias("summary")
    )


def no_narratives_notice(company):
    return F.concat(F.lit('No complaint narratives found for "'), company, F.lit('".'))


def company_summaries(complaints: DataFrame, limit: int = 15, k: int = 4) -> DataFrame:
    """Summary of every non-null company's first ``limit`` non-empty narratives."""
    companies = complaints.where(F.col("company").isNotNull()).select("company").distinct()
    chosen = cut_lineage(company_narratives(complaints, limit, limit_first=False))
    counts = chosen.groupBy("company").agg(F.count(F.lit(1)).cast("int").alias("n_narratives"))
    summaries = summarize_groups(chosen, ["company"], "position", "narrative", k)
    out = companies.join(counts, "company", "left").join(summaries, "company", "left")
    n = F.coalesce("n_narratives", F.lit(0)).cast("int")
    return out.select(
        "company",
        n.alias("n_narratives"),
        F.when(n == 0, no_narratives_notice(F.col("company"))).otherwise(F.coalesce("summary", F.lit(""))).alias(
            "summary"
        ),
    )


# Reference SQL (DuckDB dialect) of the company summaries.
_WS = r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# Spark's bundled English stop words in their own order, without those that hold an apostrophe.
STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers "
    "herself it its itself they them their theirs themselves what which who whom this that these those am is are "
    "was were be been being have has had having do does did doing a an the and but if or because as until while of "
    "at by for with about against between into through during before after above below to from up down in out on "
    "off over under again further then once here there when where why how all any both each few more most other "
    "some such no nor not only own same so than too very s t can will just don should now cannot could ought would"
).split()
_STOP_LIST = ", ".join(f"'{w}'" for w in STOP_WORDS)


def summary_sql_ctes(keys: str, pattern: str, k: int) -> str:
    """CTEs turning `chosen(<keys>, doc, narrative)` into `summaries(<keys>, summary)`."""
    return f"""
pieces AS (SELECT {keys}, doc, unnest(regexp_extract_all(narrative, '{pattern}')) AS raw,
                  unnest(range(len(regexp_extract_all(narrative, '{pattern}')))) AS pos
           FROM chosen),
trimmed AS (SELECT {keys}, doc, pos, regexp_replace(raw, '^{_WS}+|{_WS}+$', '', 'g') AS sentence FROM pieces),
firsts AS (SELECT {keys}, doc, pos, sentence FROM trimmed WHERE sentence <> ''
           QUALIFY ROW_NUMBER() OVER (PARTITION BY {keys}, sentence ORDER BY doc, pos) = 1),
group_words AS (SELECT {keys}, unnest(regexp_extract_all(lower(narrative), '[\\p{{L}}\\p{{N}}_]+')) AS word FROM chosen),
freq AS (SELECT {keys}, word, COUNT(*) AS f FROM group_words WHERE word NOT IN ({_STOP_LIST}) GROUP BY ALL),
sentence_words AS (SELECT {keys}, doc, pos,
                          unnest(regexp_extract_all(lower(sentence), '[\\p{{L}}\\p{{N}}_]+')) AS word FROM firsts),
scores AS (SELECT w.{keys}, w.doc, w.pos, AVG(coalesce(f.f, 0)) AS score
           FROM sentence_words w LEFT JOIN freq f USING ({keys}, word)
           WHERE w.word NOT IN ({_STOP_LIST}) GROUP BY ALL),
ranked AS (SELECT s.*, coalesce(sc.score, 0.0) AS score FROM firsts s LEFT JOIN scores sc USING ({keys}, doc, pos)
           QUALIFY ROW_NUMBER() OVER (PARTITION BY {keys} ORDER BY score DESC, doc, pos) <= {k}),
summaries AS (SELECT {keys}, string_agg(sentence, ' ' ORDER BY doc, pos) AS summary FROM ranked GROUP BY ALL)
"""


COMPANY_SUMMARIES_SQL = f"""
WITH c AS (SELECT DISTINCT company, complaint_id, narrative FROM complaints
           WHERE company IS NOT NULL AND narrative IS NOT NULL AND narrative <> ''),
chosen AS (SELECT company, narrative,
                  ROW_NUMBER() OVER (PARTITION BY company ORDER BY complaint_id, narrative) AS doc
           FROM c QUALIFY doc <= 15),
{summary_sql_ctes("company", "[^.!?]*[.!?]|[^.!?]+$", 4)},
counts AS (SELECT company, CAST(COUNT(*) AS INTEGER) AS n FROM chosen GROUP BY company),
companies AS (SELECT DISTINCT company FROM complaints WHERE company IS NOT NULL)
SELECT k.company, CAST(coalesce(n.n, 0) AS INTEGER) AS n_narratives,
       CASE WHEN coalesce(n.n, 0) = 0 THEN 'No complaint narratives found for "' || k.company || '".'
            ELSE coalesce(s.summary, '') END AS summary
FROM companies k LEFT JOIN counts n USING (company) LEFT JOIN summaries s USING (company)
"""
