"""Mix sources to target weights: choose how often each document enters a training mix.

Sources share a budget by weight, none beyond a number of passes over its own
text. Within a source the documents are put in hash-random order, their sizes
are summed up in that order over range partitions, and the mix takes every
document up to the source's budget, after as many whole passes as fit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from redress.llm.words import chunks, hash_words
from redress.session import cut_lineage

SEED = 7


@F.arrow_udf(LongType())
def count_words(text: pa.Array) -> pa.Array:
    """Words (runs other than ASCII white space) of each UTF-8 text; 0 for null."""
    texts = text.to_pylist()
    parts = [hash_words(texts[a:b], lower=False)[1] for a, b in chunks(texts)]
    return pa.array(np.concatenate(parts) if parts else [], pa.int64())


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_passes: float) -> DataFrame:
    """Target of every source from ``(no_source, source, source_size)``.

    Sources take the weights in turn, in code-point order with the null source
    last. A source whose weight would give it more than ``max_passes`` times
    its size gets just that, and the others share the rest: every target is
    ``min(max_passes * size, level * weight)`` for the one level that spends
    the budget. The table has one row per source, not per document.
    """
    place = Window.orderBy("no_source", "source")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(turn, ((F.row_number().over(place) - 1) % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("cap", F.col("source_size") * F.lit(float(max_passes)))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "no_source", "source")
    full = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(full), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", left / open_weight)
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    return levels.withColumn("level", level["level"]).select(
        "no_source", "source", "source_size",
        F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_passes: float = 2,
) -> DataFrame:
    """How many words of each document a weighted mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are not
    read. The result has one row per input row: ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` and ``taken``, a whole multiple of ``size``.
    The last document goes in when more than half of it fits, so a source
    misses its target by half a document at most. A null source is a source
    like any other; null and empty texts have size 0 and take nothing;
    repeated rows count each; an empty table gives no rows. The order depends
    on the ids alone, so reruns agree.
    """
    sized = docs.select(
        F.col("doc_id").alias("doc_id"),
        F.col("source").isNull().alias("no_source"),
        F.coalesce("source", F.lit("")).alias("source"),
        count_words(F.col("text").cast("binary")).alias("size"),
    )
    keyed = sized.withColumn("key", F.xxhash64("doc_id", F.lit(SEED)))
    ordered = keyed.orderBy("no_source", "source", "key", "doc_id", "size")
    # Written once, so that later reads agree on which rows each partition holds.
    ordered = cut_lineage(ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")))
    pieces = ordered.groupBy("no_source", "source", "part").agg(F.sum("size").alias("piece"))
    own = Window.partitionBy("no_source", "source")
    earlier = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before_part = pieces.select("no_source", "source", "part", F.coalesce(F.sum("piece").over(earlier), F.lit(0)).alias("earlier"))
    sizes = pieces.groupBy("no_source", "source").agg(F.sum("piece").alias("source_size"))
    plan = before_part.join(source_targets(sizes, weights, share, max_passes), ["no_source", "source"])
    here = Window.partitionBy("no_source", "source", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ordered.withColumn("upto", F.sum("size").over(here)).join(plan, ["no_source", "source", "part"])
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    middle = F.col("earlier") + F.col("upto") - F.col("size") / 2
    extra = (middle < F.col("target") - passes * F.col("source_size")).cast("long")
    return placed.select("doc_id", "size", "source_size", "target", (F.col("size") * (passes + extra)).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken, with the columns of ``docs``.

    Documents without words take no room and are left out.
    """
    taken = mix_sources(docs, **options).where("taken > 0").groupBy("doc_id").agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("_copies"))
    rows = docs.alias("d").join(taken.alias("t"), F.col("d.doc_id") == F.col("t.doc_id"))
    times = F.explode(F.sequence(F.lit(1), F.col("t._copies")))
    return rows.select(F.struct("d.*").alias("row"), times.alias("copy")).select("row.*")


def mix_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all documents takes from each: sources weigh 5, 2, 1 in turn and share 150% of the corpus."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
