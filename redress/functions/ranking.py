"""Global ranks, running totals and keyed running maxima without a single-task window.

An unpartitioned window sends every row to one task. Instead the rows are
range-partitioned by the sort order; each partition numbers and accumulates
its own rows, and a small table of per-partition totals (one row per
partition, or per partition and key) supplies the carry-in from the
partitions before it. A hot key spread over many range partitions is thus
split across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redress.session import cut_lineage

_PART = "_rk_part"
_SEQ = "_rk_seq"


def _tag_sorted(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort globally and tag each row with its range partition and position.

    The tagged rows are checkpointed so that every later read sees the same
    partition assignment, even after a lost executor forces a recompute.
    """
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_SEQ),
    )
    return cut_lineage(tagged)


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    running: dict[str, str] | None = None,
    totals: bool = False,
) -> DataFrame:
    """Add a 1-based global rank in ``order`` (which must be a total order).

    ``running`` maps an output column to a numeric input column; each output
    holds the sum of that input over ranks 1..rank. With ``totals`` each
    output also gets ``_total_<name>``, the sum over all rows.
    """
    running = running or {}
    tagged = _tag_sorted(df, order)
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.sum(F.col(src)).alias(f"_s_{out}") for out, src in running.items()
    ]
    per_part = tagged.groupBy(_PART).agg(*aggs)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0")] + [
        F.coalesce(F.sum(f"_s_{out}").over(before), F.lit(0)).alias(f"_c_{out}")
        for out in running
    ]
    everything = Window.partitionBy(F.lit(0))
    if totals:
        carry_cols += [F.sum(f"_s_{out}").over(everything).alias(f"_total_{out}") for out in running]
    # One row per range partition: bounded by the partition count, so broadcasting is safe.
    carry = per_part.select(_PART, *carry_cols)
    local = Window.partitionBy(_PART).orderBy(_SEQ)
    local_run = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(F.broadcast(carry), _PART)
    out = out.withColumn(rank_col, (F.col("_n0") + F.row_number().over(local)).cast("int"))
    for name, src in running.items():
        out = out.withColumn(name, F.col(f"_c_{name}") + F.sum(F.col(src)).over(local_run))
    drop = [_PART, _SEQ, "_n0"] + [f"_c_{n}" for n in running]
    return out.drop(*drop)


def running_max_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    value: str,
    out: str,
) -> DataFrame:
    """For each row, the maximum of ``value`` over rows of the same ``key`` up to it in ``order``.

    Rows are sorted globally by key and order; a key that spans several range
    partitions takes its carry-in from the partitions before it.
    """
    tagged = _tag_sorted(df, [F.col(key).asc_nulls_first(), *order])
    local = (
        Window.partitionBy(_PART, key)
        .orderBy(_SEQ)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_local = tagged.withColumn("_local_max", F.max(value).over(local))
    per_part = tagged.groupBy(_PART, key).agg(F.max(value).alias("_part_max"))
    before = Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select(_PART, key, F.max("_part_max").over(before).alias("_carry"))
    joined = with_local.join(carry, [_PART, key], "left")
    result = joined.withColumn(
        out,
        F.when(F.col("_carry").isNull(), F.col("_local_max"))
        .when(F.col("_local_max").isNull(), F.col("_carry"))
        .otherwise(F.greatest("_local_max", "_carry")),
    )
    return result.drop(_PART, _SEQ, "_local_max", "_carry")


def top_page(df: DataFrame, order: Sequence[Column], limit: int, offset: int, rank_col: str = "rank") -> DataFrame:
    """Ranks ``offset + 1`` .. ``offset + limit`` of ``df`` in ``order``.

    Planned as a bounded top-k (``TakeOrderedAndProject``): at most
    ``offset + limit`` rows ever leave the map side, whatever the input size.
    """
    head = df.orderBy(*order).limit(offset + limit)
    numbered = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.where(F.col(rank_col) > offset)
