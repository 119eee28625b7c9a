"""Narrative selection, cleaning and profiling over the complaint table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redress.functions.params import NARRATIVE_LIMIT_DEFAULT, NARRATIVE_LIMIT_RANGE, parse_int
from redress.functions.text import clean_text, is_blank, prefix_chars, truncate_utf8, utf8_length, word_count
from redress.sources.tables import COMPLAINTS

SERVICE_MAX_BYTES = 4900
MIN_WORDS = 5


def has_text(col: str = "narrative"):
    """Narrative present and not the empty string (white space alone still counts as text)."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def clean_narratives(complaints: DataFrame) -> DataFrame:
    """Adds narrative_clean (white-space runs to one space, trimmed) and its word count."""
    return complaints.withColumn("narrative_clean", clean_text("narrative")).withColumn(
        "narrative_word_count", word_count("narrative")
    )


def eligible_narratives(complaints: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Distinct (complaint_id, narrative_clean) of narratives with at least ``min_words`` words."""
    cleaned = clean_narratives(complaints.where(has_text()))
    return (
        cleaned.where(F.col("narrative_word_count") >= min_words)
        .select("complaint_id", "narrative_clean", "narrative_word_count")
        .dropDuplicates(["complaint_id", "narrative_clean"])
    )


def truncate_narrative_bytes(complaints: DataFrame, max_bytes: int = SERVICE_MAX_BYTES) -> DataFrame:
    """Each non-null narrative cut to the longest whole-character prefix within ``max_bytes``."""
    cut = truncate_utf8("narrative", max_bytes)
    return complaints.where(F.col("narrative").isNotNull()).select(
        "complaint_id", cut.alias("narrative_cut")
    ).withColumn("n_bytes", utf8_length("narrative_cut"))


def first_narratives(complaints: DataFrame, n: int | None = 500, max_bytes: int = SERVICE_MAX_BYTES) -> DataFrame:
    """The first ``n`` distinct (complaint_id, narrative) pairs by id then text, cut to the byte limit.

    Only the ``n`` smallest ids can contribute, so those are found first from
    the id column alone; the scan is then filtered to ids up to the n-th,
    and only those narratives are deduplicated and sorted.
    """
    rows = complaints.where(F.col("narrative").isNotNull())
    if n is not None:
        first_ids = rows.select("complaint_id").distinct().orderBy("complaint_id").limit(n)
        cutoff = first_ids.agg(F.max("complaint_id")).first()[0]
        if cutoff is None:
            return rows.select("complaint_id", "narrative").limit(0)
        rows = rows.where(F.col("complaint_id") <= F.lit(cutoff))
    pairs = rows.select("complaint_id", "narrative").distinct()
    ordered = pairs.orderBy("complaint_id", "narrative")
    if n is not None:
        ordered = ordered.limit(n)
    return ordered.select("complaint_id", truncate_utf8("narrative", max_bytes).alias("narrative"))


def narrative_previews(complaints: DataFrame) -> DataFrame:
    """First 60 and 150 code points of every non-null narrative."""
    return complaints.where(F.col("narrative").isNotNull()).select(
        "complaint_id",
        prefix_chars("narrative", 60).alias("preview_60"),
        prefix_chars("narrative", 150).alias("preview_150"),
    )


def company_narratives(
    complaints: DataFrame,
    limit: int | str | None = NARRATIVE_LIMIT_DEFAULT,
    limit_first: bool = True,
) -> DataFrame:
    """Up to ``limit`` narratives per company in (complaint_id, narrative) order.

    ``limit_first`` takes the first candidates and then drops null and empty
    text, as the summary route does; otherwise those are dropped first.
    The per-company limit is a dense rank, which Spark plans as a
    ``WindowGroupLimit`` with a partial limit before the shuffle, so a hot
    company sends at most ``limit`` distinct pairs per map task.
    """
    lim = parse_int(limit, NARRATIVE_LIMIT_DEFAULT, *NARRATIVE_LIMIT_RANGE)
    rows = complaints.where(F.col("company").isNotNull()).select("company", "complaint_id", "narrative")
    if not limit_first:
        rows = rows.where(has_text())
    order = Window.partitionBy("company").orderBy(F.col("complaint_id").asc(), F.col("narrative").asc_nulls_first())
    firsts = rows.withColumn("_dr", F.dense_rank().over(order)).where(F.col("_dr") <= lim)
    chosen = firsts.dropDuplicates(["company", "_dr"]).where(has_text())
    position = Window.partitionBy("company").orderBy("_dr")
    return chosen.select(
        "company", F.row_number().over(position).cast("int").alias("position"), "complaint_id", "narrative"
    )


def company_context(complaints: DataFrame, limit: int = NARRATIVE_LIMIT_DEFAULT, separator: str = "\n\n") -> DataFrame:
    """Each company's chosen narratives joined into one context text."""
    chosen = company_narratives(complaints, limit, limit_first=False)
    return chosen.groupBy("company").agg(
        F.count(F.lit(1)).cast("int").alias("n_narratives"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("position", "narrative"))), lambda x: x["narrative"]),
            separator,
        ).alias("context"),
    )


def duplicate_complaint_ids(complaints: DataFrame) -> DataFrame:
    """Ids stored more than once, with the number of distinct versions among their rows."""
    versions = complaints.groupBy(*COMPLAINTS.fieldNames()).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("complaint_id").agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_id.where(F.col("n_rows") >= 2).select(
        "complaint_id", "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting")
    )


def complaint_profile(complaints: DataFrame, n: int = 3, preview_chars: int = 60) -> DataFrame:
    """One row per column: position, name, row count, null count and the first ``n`` values by id."""
    columns = complaints.columns
    counts = complaints.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"_nulls_{i}") for i, c in enumerate(columns)],
    )
    order = [F.col("complaint_id").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in columns if c != "complaint_id"]
    head = complaints.orderBy(*order).limit(n)
    numbered = head.withColumn("_row", F.row_number().over(Window.orderBy(*order)))

    def as_text(c: str):
        value = F.col(c).cast("string")
        if c == "narrative":
            value = prefix_chars(value, preview_chars)
        return F.coalesce(value, F.lit("null"))

    samples = numbered.agg(
        *[
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("_row", as_text(c).alias("v")))), lambda x: x["v"]),
                " | ",
            ).alias(f"_sample_{i}")
            for i, c in enumerate(columns)
        ]
    )
    # Both one-row aggregates become one row per column, joined on the column position.
    per_column = counts.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.col("_total").alias("total_rows"), F.col(f"_nulls_{i}").alias("null_count"))
        for i, c in enumerate(columns)
    ])))
    sample_rows = samples.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.col(f"_sample_{i}").alias("sample"))
        for i in range(len(columns))
    ])))
    joined = per_column.join(sample_rows, "position", "left")
    return joined.select(
        F.col("position").cast("int"), "column_name", "total_rows", "null_count",
        F.coalesce("sample", F.lit("")).alias("sample"),
    )


def company_complaints(spark: SparkSession, complaints: DataFrame, company: str) -> DataFrame:
    """All rows of one company by exact name, with the name bound as a query parameter."""
    return spark.sql(
        "SELECT complaint_id, date_received, company, product, issue, state, timely_response, narrative "
        "FROM {complaints} WHERE company = :company",
        args={"company": company.strip()},
        complaints=complaints,
    )


def narrative_length_report(complaints: DataFrame, max_bytes: int = SERVICE_MAX_BYTES) -> DataFrame:
    """One row: how many narratives are present, empty, blank, or over the service byte limit.

    Blank means white space only. ``over_limit`` narratives are cut before
    scoring, so their tails never reach the sentiment method.
    """
    present = F.col("narrative").isNotNull()
    size = utf8_length("narrative")
    return complaints.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(present).cast("bigint").alias("narratives"),
        F.count_if(present & (F.col("narrative") == "")).cast("bigint").alias("empty"),
        F.count_if(present & is_blank("narrative")).cast("bigint").alias("blank"),
        F.count_if(size > max_bytes).cast("bigint").alias("over_limit"),
        F.max(size).cast("bigint").alias("max_bytes"),
        F.avg(size).alias("mean_bytes"),
    )
