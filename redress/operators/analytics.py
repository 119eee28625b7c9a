"""Dashboard aggregates over the complaint table.

Every function takes the complaint DataFrame and returns a small aggregate.
Counts include repeated rows; text keys are compared exactly (binary order),
and a null key forms its own group placed after all names of equal count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redress.functions.params import (
    PAGE_LIMIT_DEFAULT,
    PAGE_LIMIT_RANGE,
    PAGE_OFFSET_DEFAULT,
    PAGE_OFFSET_RANGE,
    parse_int,
)
from redress.functions.ranking import rank_rows, top_page
from redress.functions.text import year_month

YES = "Yes"


def percent_half_up(numerator: Column, denominator: Column) -> Column:
    """Whole percent as the dashboard shows it: floor(n / d * 100 + 0.5), null when d is 0.

    The division happens before the multiplication, in double precision, so
    29 of 200 gives 14 and 1 of 8 gives 13.
    """
    q = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.floor(q * F.lit(100.0) + F.lit(0.5)).cast("bigint")


def is_yes(c: str = "timely_response") -> Column:
    return F.coalesce(F.col(c) == F.lit(YES), F.lit(False))


def ranking_order(key: str, count: str) -> list[Column]:
    """Count descending, key ascending in binary order, null key last among ties."""
    return [F.col(count).desc(), F.col(key).asc_nulls_last()]


def monthly_trend(complaints: DataFrame) -> DataFrame:
    """Complaints per calendar month (yyyy-MM), ascending; empty months are absent."""
    return (
        complaints.groupBy(year_month("date_received").alias("month"))
        .agg(F.count(F.lit(1)).alias("complaints"))
        .orderBy("month")
    )


def response_timeliness(complaints: DataFrame) -> DataFrame:
    """Row count per exact timely_response value, null included."""
    return complaints.groupBy("timely_response").agg(F.count(F.lit(1)).alias("count"))


def timeliness_labels(complaints: DataFrame) -> DataFrame:
    """Two-way split: 'Timely' when exactly 'Yes', otherwise 'Untimely'."""
    label = F.when(is_yes(), F.lit("Timely")).otherwise(F.lit("Untimely"))
    return complaints.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("count"))


def summary_stats(complaints: DataFrame) -> DataFrame:
    """Total rows and exact distinct non-null companies and states; one row even when empty."""
    return complaints.agg(
        F.count(F.lit(1)).alias("total_complaints"),
        F.count_distinct("company").alias("unique_companies"),
        F.count_distinct("state").alias("states_represented"),
    )


def approx_summary_stats(complaints: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like summary_stats with HyperLogLog++ distinct estimates (order and partition independent)."""
    return complaints.agg(
        F.count(F.lit(1)).alias("total_complaints"),
        F.approx_count_distinct("company", rsd).cast("double").alias("unique_companies"),
        F.approx_count_distinct("state", rsd).cast("double").alias("states_represented"),
    )


def approx_monthly_distinct_companies(complaints: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct companies per month."""
    return complaints.groupBy(year_month("date_received").alias("month")).agg(
        F.count(F.lit(1)).alias("complaints"),
        F.approx_count_distinct("company", rsd).cast("double").alias("companies"),
    )


def on_time_rate(complaints: DataFrame) -> DataFrame:
    """Share of rows answered exactly 'Yes', as a whole percent; null for an empty table."""
    agg = complaints.agg(
        F.count_if(is_yes()).alias("yes_rows"),
        F.count(F.lit(1)).alias("all_rows"),
    )
    return agg.select(
        F.col("yes_rows").cast("bigint").alias("yes_rows"),
        "all_rows",
        percent_half_up(F.col("yes_rows"), F.col("all_rows")).alias("on_time_pct"),
    )


def group_counts(complaints: DataFrame, key: str, count_name: str) -> DataFrame:
    """Row count per key value; partial aggregation absorbs hot keys before the shuffle."""
    return complaints.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def ranking_page(
    complaints: DataFrame,
    key: str,
    count_name: str,
    limit: int | str | None = PAGE_LIMIT_DEFAULT,
    offset: int | str | None = PAGE_OFFSET_DEFAULT,
) -> DataFrame:
    """One page of the ranking of ``key`` groups by volume, with ranks offset+1..offset+limit."""
    lim = parse_int(limit, PAGE_LIMIT_DEFAULT, *PAGE_LIMIT_RANGE)
    off = parse_int(offset, PAGE_OFFSET_DEFAULT, *PAGE_OFFSET_RANGE)
    counts = group_counts(complaints, key, count_name)
    page = top_page(counts, ranking_order(key, count_name), lim, off)
    return page.select("rank", key, count_name).orderBy("rank")


def top_companies(complaints: DataFrame, limit=PAGE_LIMIT_DEFAULT, offset=PAGE_OFFSET_DEFAULT) -> DataFrame:
    return ranking_page(complaints, "company", "complaint_count", limit, offset)


def top_issues(complaints: DataFrame, limit=PAGE_LIMIT_DEFAULT, offset=PAGE_OFFSET_DEFAULT) -> DataFrame:
    return ranking_page(complaints, "issue", "issue_count", limit, offset)


def company_share_of_total(complaints: DataFrame) -> DataFrame:
    """Each company's share of all rows and the running share down the ranking."""
    counts = group_counts(complaints, "company", "complaint_count")
    ranked = rank_rows(
        counts,
        ranking_order("company", "complaint_count"),
        running={"_running": "complaint_count"},
        totals=True,
    )
    return ranked.select(
        "rank",
        "company",
        "complaint_count",
        (F.col("complaint_count") / F.col("_total__running")).alias("share"),
        (F.col("_running") / F.col("_total__running")).alias("running_share"),
    )


def issue_ratio_to_max(complaints: DataFrame) -> DataFrame:
    """Each issue's count relative to the largest issue count."""
    counts = group_counts(complaints, "issue", "issue_count")
    # The window runs over the aggregated rows only: one row per issue of the taxonomy.
    largest = F.max("issue_count").over(Window.partitionBy(F.lit(0)))
    return counts.select(
        "issue",
        "issue_count",
        F.coalesce(F.try_divide(F.col("issue_count").cast("double"), largest), F.lit(0.0)).alias("ratio"),
    )


def state_summary(complaints: DataFrame) -> DataFrame:
    """Per state: rows, distinct non-null companies and the whole on-time percent."""
    agg = complaints.groupBy("state").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_distinct("company").alias("companies"),
        F.count_if(is_yes()).alias("_yes"),
    )
    return agg.select(
        "state", "complaints", "companies", percent_half_up(F.col("_yes"), F.col("complaints")).alias("on_time_pct")
    )


def company_on_time_rates(complaints: DataFrame) -> DataFrame:
    """Companies ranked by on-time percent ascending, then volume descending, then name."""
    agg = complaints.groupBy("company").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(is_yes()).cast("bigint").alias("yes_rows"),
    )
    agg = agg.withColumn("on_time_pct", percent_half_up(F.col("yes_rows"), F.col("complaints")))
    order = [F.col("on_time_pct").asc(), F.col("complaints").desc(), F.col("company").asc_nulls_last()]
    return rank_rows(agg, order).select("rank", "company", "complaints", "yes_rows", "on_time_pct")


def company_monthly_trend(complaints: DataFrame) -> DataFrame:
    """Rows per company and month, with the company's share of that month's rows."""
    per = complaints.groupBy("company", year_month("date_received").alias("month")).agg(
        F.count(F.lit(1)).alias("complaints")
    )
    # A month's total is the sum over its company groups, so one scan serves both.
    month_total = F.sum("complaints").over(Window.partitionBy("month"))
    return per.select("company", "month", "complaints", (F.col("complaints") / month_total).alias("share"))
