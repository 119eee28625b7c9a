"""Lexicon sentiment: four-class scores for narratives and documents.

Method (after Hu and Liu, 2004). The text is cut to its longest whole-character
prefix within 4900 UTF-8 bytes, lower-cased and split into maximal runs of
Unicode letters. ``p`` and ``n`` count runs equal to a positive or negative
lexicon term. With ``m = min(p, n)`` the masses are POSITIVE ``p - m``,
NEGATIVE ``n - m``, MIXED ``2m`` and NEUTRAL ``1``; each score is its mass
over ``p + n + 1``, so the four scores sum to 1. The label is the largest
mass, ties resolved NEGATIVE, POSITIVE, MIXED, NEUTRAL.

Small lexicons (the usual case) are applied inside each row with hash-set
membership tests, so scoring needs no shuffle at all. A lexicon past
``inline_limit`` terms is joined to the words of each distinct text instead;
both ways give every row the same scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.functions.text import letter_runs, truncate_utf8, unicode_trim

SERVICE_MAX_BYTES = 4900
INLINE_LIMIT = 20_000
SALTS = 16


def prepare_lexicon(lexicon: DataFrame) -> DataFrame:
    """Terms trimmed and lower-cased, empty ones dropped, repeats once.

    A term listed with both polarities counts for neither.
    """
    terms = lexicon.select(F.lower(unicode_trim("term")).alias("term"), F.col("polarity").cast("int").alias("polarity"))
    terms = terms.where((F.col("term") != "") & F.col("polarity").isin(1, -1))
    grouped = terms.groupBy("term").agg(F.min("polarity").alias("lo"), F.max("polarity").alias("hi"))
    return grouped.where(F.col("lo") == F.col("hi")).select("term", F.col("lo").alias("polarity"))


def masses_to_scores(p: Column, n: Column) -> tuple[Column, Column]:
    """Label and score struct from positive and negative hit counts."""
    m = F.least(p, n)
    pos, neg, mix, neu = p - m, n - m, m * 2, F.lit(1)
    total = (p + n + 1).cast("double")
    label = (
        F.when((neg >= pos) & (neg >= mix) & (neg >= neu), F.lit("NEGATIVE"))
        .when((pos >= mix) & (pos >= neu), F.lit("POSITIVE"))
        .when(mix >= neu, F.lit("MIXED"))
        .otherwise(F.lit("NEUTRAL"))
    )
    scores = F.struct(
        (pos / total).alias("Positive"),
        (neg / total).alias("Negative"),
        (neu / total).alias("Neutral"),
        (mix / total).alias("Mixed"),
    )
    return label, scores


def score_text(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    lexicon: DataFrame,
    max_bytes: int = SERVICE_MAX_BYTES,
    inline_limit: int = INLINE_LIMIT,
) -> DataFrame:
    """Rows of ``keys`` plus ``sentiment`` and a ``sentiment_scores`` struct."""
    terms = prepare_lexicon(lexicon)
    tokens = letter_runs(F.lower(truncate_utf8(F.coalesce(F.col(text_col), F.lit("")), max_bytes)))
    # The lexicon size is checked before it is inlined into the plan.
    n_terms = terms.count()
    if n_terms <= inline_limit:
        rows = terms.collect()
        positive = [r["term"] for r in rows if r["polarity"] == 1]
        negative = [r["term"] for r in rows if r["polarity"] == -1]

        def hits(words: list[str]) -> Column:
            if not words:
                return F.lit(0)
            return F.size(F.filter(tokens, lambda t: t.isin(*words)))

        scored = df.select(*keys, hits(positive).alias("_p"), hits(negative).alias("_n"))
    else:
        scored = df.select(*keys, F.sha2(F.col(text_col), 256).alias("_text"), tokens.alias("_tokens"))
        found = scored.dropDuplicates(["_text"]).select("_text", F.explode("_tokens").alias("term"))
        counts = found.groupBy("_text", "term").agg(F.count(F.lit(1)).alias("_n"))
        # Frequent words are spread over SALTS join keys.
        counts = counts.withColumn("_salt", F.pmod(F.xxhash64("_text"), F.lit(SALTS)))
        salted = terms.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))))
        hit = F.when(F.col("polarity") == 1, F.col("_n")), F.when(F.col("polarity") == -1, F.col("_n"))
        sums = counts.join(salted, ["term", "_salt"]).groupBy("_text").agg(F.sum(hit[0]).alias("_p"), F.sum(hit[1]).alias("_n"))
        scored = scored.drop("_tokens").join(sums, "_text", "left").fillna(0, ["_p", "_n"])
    label, scores = masses_to_scores(F.col("_p"), F.col("_n"))
    return scored.select(*keys, label.alias("sentiment"), scores.alias("sentiment_scores"))


def flatten_scores(df: DataFrame) -> DataFrame:
    """The nested scores as four flat columns."""
    s = F.col("sentiment_scores")
    return df.withColumn("positive_score", s["Positive"]).withColumn("negative_score", s["Negative"]).withColumn(
        "neutral_score", s["Neutral"]
    ).withColumn("mixed_score", s["Mixed"]).drop("sentiment_scores")


def complaint_sentiment(complaints: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One score per complaint_id with a narrative; differing texts score the greatest one."""
    texts = complaints.where(F.col("narrative").isNotNull()).groupBy("complaint_id").agg(
        F.max("narrative").alias("narrative")
    )
    return flatten_scores(score_text(texts, ["complaint_id"], "narrative", lexicon))


# Reference SQL (DuckDB dialect) of the method, over a CTE `texts(id, txt)` and the `lexicon` table.
LEXICON_SCORES_CTE = """
lex AS (SELECT lower(regexp_replace(term, '^\\s+|\\s+$', '', 'g')) AS term, MIN(polarity) AS lo, MAX(polarity) AS hi
        FROM lexicon GROUP BY 1),
terms AS (SELECT term, lo AS polarity FROM lex WHERE lo = hi AND term <> ''),
cut AS (SELECT id,
               CASE WHEN strlen(txt) <= 4900 THEN txt
                    ELSE left(txt, len(list_filter(range(1, 4901), lambda i: strlen(left(txt, i)) <= 4900))) END AS txt
        FROM texts),
tokens AS (SELECT id, unnest(regexp_extract_all(lower(txt), '\\p{L}+')) AS term FROM cut),
hits AS (SELECT id, COUNT(*) FILTER (WHERE polarity = 1) AS p, COUNT(*) FILTER (WHERE polarity = -1) AS n
         FROM tokens JOIN terms USING (term) GROUP BY id),
counts AS (SELECT c.id, coalesce(h.p, 0) AS p, coalesce(h.n, 0) AS n, least(coalesce(h.p, 0), coalesce(h.n, 0)) AS m
           FROM cut c LEFT JOIN hits h USING (id)),
lexicon_scores AS (
  SELECT id,
         CASE WHEN n - m >= p - m AND n - m >= 2 * m AND n - m >= 1 THEN 'NEGATIVE'
              WHEN p - m >= 2 * m AND p - m >= 1 THEN 'POSITIVE'
              WHEN 2 * m >= 1 THEN 'MIXED' ELSE 'NEUTRAL' END AS sentiment,
         (p - m) / (p + n + 1.0) AS positive_score, (n - m) / (p + n + 1.0) AS negative_score,
         1 / (p + n + 1.0) AS neutral_score, 2 * m / (p + n + 1.0) AS mixed_score
  FROM counts)
"""
