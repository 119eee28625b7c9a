"""Exact top-k search by a Voronoi join.

Pivots cut the vectors into groups. A group's summary (its size and how far it
reaches from its pivot) bounds every score in it from below and from above.
From these bounds alone each query learns which groups can hold one of its best
vectors; it is sent to those only, solved there, and the results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redress.llm.vectors import matrix, packed, unpacked, usable, width
from redress.session import cut_lineage

PIVOTS = 64
SCALE = 1024
BLOCK = 8192
_GROUPED = "vec_id long, is_query boolean, near int, away double, vector binary"


def _summaries(grouped: DataFrame, pivots: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and reach of every group: a row a pivot at most."""
    size, reach = np.zeros(pivots, np.int64), np.zeros(pivots)
    for row in grouped.groupBy("near").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("reach")).collect():
        size[row["near"]], reach[row["near"]] = row["n"], row["reach"]
    return size, reach


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))][:k]
    return np.lexsort((ids, -scores))


def top_scores(vectors: DataFrame, queries: Column, k: int = 10, vector: str = "embedding", pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows.

    ``vectors`` has ``vec_id`` and ``vector``; ``queries`` says which rows ask.
    Components become ``floor(1024 * x)``, so scores are exact integers. The
    result has ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties
    to the smaller ``vec_id``, fewer rows where there are fewer vectors.
    Vectors that are null or hold null or non-finite components take no part;
    shorter vectors end in zeros; a row is never its own neighbour, nor is one
    with the same id; a repeated query id asks once; other columns are not
    read; an empty table gives no rows.
    """
    fit = vectors.where(usable(vector) & F.col("vec_id").isNotNull())
    columns = width(fit, vector)
    rows = fit.select(F.col("vec_id").alias("vec_id"), F.coalesce(queries, F.lit(False)).alias("is_query"), F.col(vector).cast("array<double>").alias("vector"))
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toArrow()  # as many rows as pivots
    if not chosen.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    centres = np.floor(SCALE * matrix(chosen["vector"], columns))

    def assign(batches):
        for batch in batches:
            whole = np.floor(SCALE * matrix(batch.column(2), columns))
            away = np.sqrt(np.maximum((whole**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * whole @ centres.T, 0))
            near = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(near, pa.int32()), pa.array(away[np.arange(len(near)), near]), packed(whole)],
                names=["vec_id", "is_query", "near", "away", "vector"])

    grouped = cut_lineage(rows.mapInArrow(assign, _GROUPED))
    size, reach = _summaries(grouped, len(centres))
    parts = -(-size // BLOCK)

    def send(batches):
        """Each query with the blocks it needs and a score that its k-th best reaches at least."""
        for batch in batches:
            asked = unpacked(batch.column(1), columns)
            middle = asked @ centres.T
            spread = np.sqrt((asked**2).sum(1))[:, None] * reach * (1 + 1e-9) + 1
            low = np.where(size > 0, middle - spread, -np.inf)
            order = np.argsort(-low, axis=1)
            # The best groups that hold k vectors besides the query itself: none of these scores less than the last bound.
            enough = np.minimum((np.cumsum(size[order], axis=1) <= k).sum(1), len(size) - 1)
            floor = np.take_along_axis(low, order, 1)[np.arange(len(order)), enough]
            floor[size.sum() <= k] = -np.inf
            who, group = np.nonzero((middle + spread >= floor[:, None]) & (size > 0))
            times = parts[group]
            part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            who, group = np.repeat(who, times), np.repeat(group, times)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(who)), batch.column(1).take(pa.array(who)), pa.array(floor[who]), pa.array(group, pa.int32()), pa.array(part, pa.int32())],
                names=["query_id", "asked", "floor", "near", "part"])

    def solve(data: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if data.num_rows and asked.num_rows:
            ids, there = data["vec_id"].to_numpy(), unpacked(data["vector"], columns)
            for at in range(0, asked.num_rows, 256):
                some = asked.slice(at, 256)
                here = unpacked(some["asked"], columns)
                exact = columns * np.abs(here).max() * np.abs(there).max() < 2**53
                scores = here @ there.T if exact else here.astype(np.int64) @ there.T.astype(np.int64)
                for query, floor, row in zip(some["query_id"].to_pylist(), some["floor"].to_pylist(), scores):
                    kept = np.flatnonzero((row >= floor) & (ids != query))
                    best = kept[_best(row[kept], ids[kept], k)]
                    out += zip([query] * len(best), ids[best].tolist(), row[best].astype(np.int64).tolist())
        found = list(zip(*out)) or [(), (), ()]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), found)})

    sizes = F.element_at(F.array(*[F.lit(int(max(p, 1))) for p in parts]), F.col("near") + 1)
    data = grouped.select("vec_id", "vector", "near", F.pmod(F.xxhash64("vec_id", "vector"), sizes).cast("int").alias("part"))
    asking = grouped.where("is_query").dropDuplicates(["vec_id"]).select("vec_id", "vector")
    sent = asking.mapInArrow(send, "query_id long, asked binary, floor double, near int, part int")
    found = data.groupBy("near", "part").cogroup(sent.groupBy("near", "part")).applyInArrow(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_scores_job(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors, by integer inner product, of every hundredth vector."""
    return top_scores(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
