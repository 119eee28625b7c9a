"""Distinct counts for any range of months, from one stored summary of each month.

Distinct counts of months can't be added up, since a company complained about in
two months would count twice. So each month keeps a HyperLogLog sketch of its
companies and one of its states. Sketches can be merged: the sketch of a period is
the union of those of its months, and complaints are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redress.functions.text import year_month

#: 2**14 registers: a standard error of 0.8%.
LOG_REGISTERS = 14


def summarize_months(complaints: DataFrame) -> DataFrame:
    """One row per calendar month: ``complaints`` (rows) and sketches of ``companies`` and ``states``; nulls are left out of these."""
    return complaints.groupBy(year_month("date_received").alias("month")).agg(
        F.count(F.lit(1)).alias("complaints"),
        F.hll_sketch_agg("company", F.lit(LOG_REGISTERS)).alias("companies"),
        F.hll_sketch_agg("state", F.lit(LOG_REGISTERS)).alias("states"),
    )


def merge_months(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Add the months of new complaints to stored ones; a month in both is merged."""
    return older.unionByName(newer).groupBy("month").agg(
        F.sum("complaints").alias("complaints"), F.hll_union_agg("companies").alias("companies"), F.hll_union_agg("states").alias("states"))


def _estimate(sketch: Column) -> Column:
    """Estimate of a sketch. Merged with itself, it no longer depends on the order in which it was filled."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).cast("double")


def distinct_by_period(months: DataFrame) -> DataFrame:
    """Every range of months that starts and ends with one of ``months``: its complaints, distinct companies and states.

    The windows run over calendar months, of which there are few however many complaints there are.
    """
    # A period that ends with a month starts with it or with one before it.
    starts = months.withColumn("starts", F.collect_list("month").over(Window.orderBy("month")))
    periods = starts.select("*", F.explode("starts").alias("from_month"))
    upto = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = periods.select("from_month", F.col("month").alias("to_month"), F.sum("complaints").over(upto).alias("complaints"),
                            *[F.hll_union_agg(c).over(upto).alias(c) for c in ("companies", "states")])
    return merged.select("from_month", "to_month", "complaints", _estimate(F.col("companies")).alias("companies"), _estimate(F.col("states")).alias("states"))
