"""The most similar other complaints of every complaint, by the cosine of their sentence vectors.

Comparing all pairs would take quadratic work. Instead the vectors are dealt into
cells around k-means centres, and a vector is compared with the cells closest to
it, exactly. How many cells that takes is measured: for a sample of vectors the
true neighbours are found among all, and so many cells are searched as hold nearly
all of them.

Vectors of close cells lie together in blocks. Every block of queries is the work
of one task, which reads the stored blocks one after the other and keeps the best of
each query so far. So however many cells are searched, no vector is copied for them:
only the best neighbours are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from redress.session import cut_lineage

NEIGHBOURS = 5
#: Vectors in a cell on average, centres at most, and vectors that centres are fitted on at most.
CELL_SIZE, MOST_CELLS, FITTED_ON = 1000, 16_384, 200_000
#: Vectors in a block at most, about, and similarities that a task holds at once.
BLOCK, AT_ONCE = 20_000, 2_000_000
#: Vectors whose true neighbours are looked up, and the share of these that the searched cells must hold.
MEASURED_ON, WANTED_SHARE = 300, 0.985
DIGITS = 7
FOUND = "complaint_id long, similar_id long, similarity double"


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """``complaint_id``, ``model`` and the ``vector`` at unit length; vectors that have no direction are left out."""
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    sized = embeddings.select("complaint_id", "model", "embedding", length.alias("length")).where("length > 0 AND length < double('Infinity')")
    # As a variable the length is computed once a vector; as a column Spark would put its expression in place and compute it for every component.
    unit = F.transform(F.array("length"), lambda n: F.transform("embedding", lambda x: (x / n).cast("float")))[0]
    return sized.select("complaint_id", "model", unit.alias("vector"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy().reshape(len(whole), -1).astype(np.float64)


def _centres(vectors: DataFrame, number: int, cells: int) -> np.ndarray:
    """Centres of ``cells`` cells, fitted on a sample of at most ``FITTED_ON`` of the ``number`` vectors."""
    chosen = F.pmod(F.xxhash64("complaint_id"), F.lit(1_000_000)) < 1_000_000 * FITTED_ON / number
    points = vectors.where(chosen).select(array_to_vector("vector").alias("features"))
    return np.array(KMeans(k=cells, seed=1, maxIter=10, initMode="random").fit(cut_lineage(points)).clusterCenters())


def _closest_cell(centres: np.ndarray) -> Column:
    """The cell closest to each vector."""
    half = (centres**2).sum(1) / 2

    @F.arrow_udf(IntegerType())
    def closest(vectors: pa.Array) -> pa.Array:
        return pa.array((half - _matrix(vectors) @ centres.T).argmin(1).astype(np.int32))

    return closest("vector")


def _best(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best of ``ids`` for every query but itself; equal similarities by smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    rows = []
    for at in range(0, len(queries), 500):
        cosine = np.round(queries[at : at + 500] @ vectors.T, DIGITS)
        cosine[query_ids[at : at + 500, None] == ids] = -np.inf
        best = np.argsort(-cosine, axis=1, kind="stable")[:, :k]
        value = np.take_along_axis(cosine, best, 1)
        rows.append((np.repeat(query_ids[at : at + 500], best.shape[1]), ids[best].ravel(), value.ravel()))
    asked, found, value = (np.concatenate(c) for c in zip(*rows)) if rows else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    real = value > -np.inf
    return pa.table({"complaint_id": asked[real], "similar_id": found[real], "similarity": value[real]})


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("complaint_id").orderBy(F.col("similarity").desc(), "similar_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _cells_to_search(placed: DataFrame, centres: np.ndarray, k: int) -> int:
    """How many cells hold nearly all true neighbours, measured on a sample of vectors that is compared with all."""
    sample = placed.orderBy(F.xxhash64("complaint_id")).limit(MEASURED_ON).select("complaint_id", "model", "vector").toArrow()
    asked, queries, models = sample["complaint_id"].to_numpy(), _matrix(sample["vector"]), sample["model"].to_pylist()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array(batch["model"].to_pylist(), object)
            for model in set(models):
                mine, theirs = own == model, np.array([m == model for m in models])
                vectors = _matrix(batch["vector"].filter(pa.array(mine)))
                yield from _best(batch["complaint_id"].to_numpy()[mine], vectors, asked[theirs], queries[theirs], k).to_batches()

    true = _ranked(placed.select("complaint_id", "model", "vector").mapInArrow(compare, FOUND), k)
    cells = placed.select(F.col("complaint_id").alias("id"), "cell")
    pairs = true.join(cells, F.col("similar_id") == F.col("id")).select("complaint_id", "cell").toArrow()
    order = np.argsort((centres**2).sum(1) / 2 - queries @ centres.T, axis=1, kind="stable")
    place = {query: np.argsort(row) for query, row in zip(asked.tolist(), order)}
    needed = sorted(int(place[q][c]) + 1 for q, c in zip(pairs["complaint_id"].to_pylist(), pairs["cell"].to_pylist()))
    return needed[min(int(WANTED_SHARE * len(needed)), len(needed) - 1)] if needed else 1


def _in_blocks(placed: DataFrame, blocks: int) -> DataFrame:
    """About ``blocks`` rows, each with the ids, cells and vectors of many complaints of one model, ordered by cell and id."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        for model in rows["model"].unique().to_pylist() if rows else ():
            own = rows.filter(pc.equal(rows["model"], model)).sort_by([("cell", "ascending"), ("complaint_id", "ascending")])
            ids, cells, vectors = own["complaint_id"].to_numpy(), own["cell"].to_numpy(), _matrix(own["vector"]).astype(np.float32)
            yield pa.RecordBatch.from_pydict({"model": [model], "first": [int(ids[0])], "ids": [ids.tobytes()], "cells": [cells.tobytes()], "vectors": [vectors.tobytes()]})

    dealt = placed.select("complaint_id", "model", "cell", "vector").repartitionByRange(blocks, "model", "cell", F.xxhash64("complaint_id"))
    return dealt.mapInArrow(pack, "model string, first long, ids binary, cells binary, vectors binary")


def _unpacked(block: Row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(block["ids"], np.int64)
    return ids, np.frombuffer(block["cells"], np.int32), np.frombuffer(block["vectors"], np.float32).reshape(len(ids), -1).astype(np.float64)


class _Neighbours:
    """The ``k`` best neighbours so far of every query of a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, centres: np.ndarray | None, search: int):
        self.ids, self.k, self.centres = ids, k, centres
        self.value, self.found = np.full((len(ids), k), -np.inf), np.full((len(ids), k), np.iinfo(np.int64).max)
        if centres is not None:
            self.half = (centres**2).sum(1) / 2
            # How far the last cell lies that a query searches.
            parts = [np.partition(self.half - queries[at : at + 1000] @ centres.T, search - 1, axis=1)[:, search - 1] for at in range(0, len(queries), 1000)]
            self.reach = np.concatenate(parts) + 1e-9

    def compare(self, queries: np.ndarray, ids: np.ndarray, cells: np.ndarray, vectors: np.ndarray) -> None:
        """Compare the queries with the vectors of the cells that they search; a query that has too few neighbours yet takes any cell."""
        starts = np.flatnonzero(np.diff(cells, prepend=-1)) if self.centres is not None else np.zeros(1, int)
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            asking = np.arange(len(queries))
            if self.centres is not None:
                cell = cells[start]
                asking = np.flatnonzero((self.half[cell] - queries @ self.centres[cell] <= self.reach) | np.isinf(self.value[:, -1]))
            step = max(AT_ONCE // (end - start), 1)
            for at in range(0, len(asking), step):
                self._improve(asking[at : at + step], queries, ids[start:end], vectors[start:end])

    def _improve(self, rows: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        k, cosine, least = self.k, queries[rows] @ vectors.T, self.value[rows, -1]
        if np.isin(ids, self.ids[rows]).any():
            cosine[self.ids[rows, None] == ids] = -np.inf
        floor = least
        if len(ids) > k and np.isinf(least).any():
            floor = np.maximum(least, np.partition(cosine, -k, axis=1)[:, -k])
        row, place = np.nonzero(cosine >= floor[:, None] - 10.0**-DIGITS)
        value, found = np.round(cosine[row, place], DIGITS), ids[place]
        better = (value > least[row]) | (value == least[row]) & (found < self.found[rows[row], -1]) & (value > -np.inf)
        row, value, found = rows[row[better]], value[better], found[better]
        changed = np.unique(row)
        row = np.concatenate([np.repeat(changed, k), row])
        value, found = np.concatenate([self.value[changed].ravel(), value]), np.concatenate([self.found[changed].ravel(), found])
        order = np.lexsort((found, -value, row))
        row = row[order]
        best = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
        self.value[changed], self.found[changed] = value[best].reshape(-1, k), found[best].reshape(-1, k)

    def rows(self) -> Iterator[tuple[int, int, float]]:
        real = self.value > -np.inf
        return zip(np.repeat(self.ids, self.k)[real.ravel()].tolist(), self.found[real].tolist(), self.value[real].tolist())


def similar_complaints(embeddings: DataFrame, k: int = NEIGHBOURS, cell_size: int = CELL_SIZE) -> DataFrame:
    """The ``k`` most similar other complaints of each: ``complaint_id``, ``rank``, ``similar_id`` and ``similarity``.

    Only vectors of the same ``model`` are compared. At least 95 of 100 true
    neighbours are found; the next best stand in for others. Vectors that are
    null, empty, zero or not finite take no part, nor do those without a model.
    """
    spark = embeddings.sparkSession
    vectors = cut_lineage(unit_vectors(embeddings.where("model IS NOT NULL")))
    number = vectors.count()
    cells = min(-(-number // cell_size), MOST_CELLS)
    centres, search = None, 1
    placed = vectors.withColumn("cell", F.lit(0))
    if cells > 1:
        centres = _centres(vectors, number, cells)
        placed = cut_lineage(vectors.withColumn("cell", _closest_cell(centres)))
        search = min(_cells_to_search(placed, centres, k), len(centres))
        centres = centres if search < len(centres) else None
    # Blocks are smaller where there would be too few for all cores.
    tasks = min(4 * spark.sparkContext.defaultParallelism, -(-number // CELL_SIZE))
    blocks = cut_lineage(_in_blocks(placed, max(-(-number // BLOCK), tasks, 1)))

    def compare(pairs: Iterator[tuple[Row, Row]]) -> Iterator[tuple[int, int, float]]:
        best: dict[tuple, _Neighbours] = {}
        for asked, held in pairs:
            if asked["model"] == held["model"]:
                ids, cells_of, queries = _unpacked(asked)
                key = (asked["model"], cells_of[0], asked["first"])
                if key not in best:
                    best[key] = _Neighbours(ids, queries, k, centres, search)
                best[key].compare(queries, *_unpacked(held))
        for neighbours in best.values():
            yield from neighbours.rows()

    # A task for every block of queries: as one partition, the other side is read block by block from its stored files.
    found = blocks.rdd.cartesian(blocks.coalesce(1).rdd).mapPartitions(compare)
    return _ranked(spark.createDataFrame(found, FOUND, verifySchema=False), k).select("complaint_id", "rank", "similar_id", "similarity")
