"""Companies over time and under their various spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redress.functions.graph import components

MIN_CHARS = 8


def complaint_surges(complaints: DataFrame, months_back: int = 12) -> DataFrame:
    """Each company's complaints in every month beside the mean of its ``months_back`` months before.

    Months run from the company's first complaint to the latest month of any
    complaint; those without complaints count as 0. ``baseline`` is null in
    the first month, ``ratio`` where there is no baseline or it is 0.
    """
    month = F.trunc("date_received", "month")
    counts = complaints.where(F.col("company").isNotNull()).groupBy("company", month.alias("month")).agg(
        F.count(F.lit(1)).alias("complaints"))
    last = complaints.select(F.max(month).alias("last"))
    firsts = counts.groupBy("company").agg(F.min("month").alias("first"))
    # One row holds the latest month.
    spans = firsts.join(F.broadcast(last)).select(
        "company", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    filled = spans.join(counts, ["company", "month"], "left").fillna(0, ["complaints"])
    before = Window.partitionBy("company").orderBy("month").rowsBetween(-months_back, -1)
    based = filled.withColumn("baseline", F.avg("complaints").over(before))
    ratio = F.when(F.col("baseline") > 0, F.col("complaints") / F.col("baseline"))
    return based.select("company", F.date_format("month", "yyyy-MM").alias("month"), "complaints", "baseline", ratio.alias("ratio"))


def plain_name(company: Column) -> Column:
    """Lower-case letters and digits of a name, everything between them as one space."""
    return F.trim(F.regexp_replace(F.lower(company), r"[^\p{L}\p{Nd}]+", " "))


def _spelling_links(names: DataFrame, min_chars: int) -> DataFrame:
    """Links (``u``, ``v``) that connect all names (``plain``, distinct) one edit apart.

    Leaving out one character at a time finds both kinds of edit by equality:
    names that agree without their character at the same place differ by a
    replacement there, and are tied to the smallest of them; a name that is
    left when another loses a character differs from it by an insertion.
    """
    long = names.where(F.length("plain") >= min_chars)
    places = F.explode(F.sequence(F.lit(1), F.length("plain"))).alias("at")
    rest = F.concat(F.substring(F.col("plain"), F.lit(1), F.col("at") - 1), F.substr("plain", F.col("at") + 1))
    cut = long.select("plain", places).select("plain", "at", rest.alias("rest"))
    lowest = cut.groupBy("at", "rest").agg(F.min("plain").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    replaced = cut.join(lowest, ["at", "rest"]).select(F.col("plain").alias("u"), F.col("low").alias("v"))
    inserted = cut.select(F.col("plain").alias("u"), F.col("rest").alias("v")).join(
        long.select(F.col("plain").alias("v")), "v").select("u", "v")
    return replaced.union(inserted)


def resolve_names(complaints: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every company text with the most frequent text of its group of spellings.

    Texts belong together when their plain forms are equal or, from
    ``min_chars`` characters on, one inserted, deleted or replaced character
    apart, also through other texts. Ties go to the smallest text.
    """
    texts = complaints.where(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).alias("complaints"))
    texts = texts.withColumn("plain", plain_name(F.col("company")))
    groups = components(_spelling_links(texts.select("plain").distinct(), min_chars))
    named = texts.join(groups, F.col("plain") == F.col("node"), "left").select(
        "company", "complaints", F.coalesce("component", "plain").alias("group"))
    # The first in order: most rows, then the smallest text.
    best = named.groupBy("group").agg(
        F.min(F.struct((-F.col("complaints")).alias("n"), "company")).alias("best"), F.sum("complaints").alias("group_complaints"))
    return named.join(best, "group").select(
        "company", F.col("best.company").alias("resolved_company"), "complaints", "group_complaints")
