"""Embedding near-duplicates by a forest of random-projection trees.

Each tree halves the vectors again and again along random directions. Vectors
near a cut go to both sides, so that close pairs seldom part, and many trees
catch those that do. Vectors are compared within leaves only; every pair found
is verified, and linked vectors are joined into groups.

The upper cuts are fitted on a sample. Where a branch holds too few rows of it
to go on, further cuts along directions that the whole tree shares keep leaves
small however large the table is, and the forest itself stays small.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.functions.graph import components
from redress.llm.vectors import matrix, packed, unpacked, usable, width
from redress.session import cut_lineage

COSINE = 0.95
TREES = 8
LEAF = 1000
SPILL = 0.15
SAMPLE = 20_000
#: Sample rows that a branch needs for cuts of its own, and the share of rows that a cut leaves on one side.
ENOUGH = 32
SIDE = 0.56
BLOCK = 4096
SEED = 11


def _cut(at: np.ndarray) -> tuple[float, float]:
    """Where the right side of a cut begins and the left one ends."""
    middle, margin = (float(np.median(at)), SPILL * float(at.std())) if len(at) else (0.0, 0.0)
    return middle - margin, middle + margin


class Tree:
    """Cuts of one tree: node 0 is the root; a child below 0 is a leaf, which may have finer cuts."""

    def __init__(self, sample: np.ndarray, share: float, rng: np.random.Generator, first_leaf: int) -> None:
        """Cut ``sample``, in which each row stands for ``share`` rows, down to leaves of about ``LEAF`` rows."""
        self.directions: list[np.ndarray] = []
        self.cuts: list[tuple[float, float]] = []
        self.children: list[list[int]] = []
        self.finer: dict[int, list[tuple[float, float]]] = {}
        self.leaves = first_leaf
        levels = math.ceil(math.log(max(ENOUGH * share / LEAF, 1), 1 / SIDE))
        self.shared = np.random.default_rng((SEED, first_leaf)).standard_normal((levels, sample.shape[1]))
        self.root = self._split(sample, share, rng)

    def _split(self, rows: np.ndarray, share: float, rng: np.random.Generator) -> int:
        direction = rng.standard_normal(rows.shape[1])
        at = rows @ direction
        low, high = _cut(at)
        left, right = at <= high, at > low
        if len(rows) * share <= LEAF or len(rows) < ENOUGH or left.all() or right.all():
            self.leaves += 1
            if len(rows) and len(rows) * share > LEAF:
                levels = math.ceil(math.log(len(rows) * share / LEAF, 1 / SIDE))
                self.finer[self.leaves] = [_cut(rows @ d) for d in self.shared[:levels]]
            return -self.leaves
        node = len(self.cuts)
        self.directions.append(direction)
        self.cuts.append((low, high))
        self.children.append([0, 0])
        self.children[node] = [self._split(rows[left], share, rng), self._split(rows[right], share, rng)]
        return node

    def route(self, rows: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Leaves and the places of the rows in each; the upper half of a leaf's number is its place among the finer cuts."""
        out, waiting = [], [(self.root, np.arange(len(rows)))]
        while waiting:
            node, places = waiting.pop()
            if node < 0:
                within = [(0, places)]
                for direction, (low, high) in zip(self.shared, self.finer.get(-node, ())):
                    cut = [(code, here, rows[here] @ direction) for code, here in within if len(here)]
                    within = [part for code, here, at in cut for part in ((2 * code, here[at <= high]), (2 * code + 1, here[at > low]))]
                out += [(code << 32 | -node, here) for code, here in within]
                continue
            at, (low, high) = rows[places] @ self.directions[node], self.cuts[node]
            waiting += [(self.children[node][0], places[at <= high]), (self.children[node][1], places[at > low])]
        return out


def _compare(key: tuple[pa.Scalar, ...], cell: pa.Table, columns: int, cosine: float) -> pa.Table:
    """Verified links in one cell: how many each vector has, and enough pairs to connect its groups.

    A pair that meets in several leaves counts in the first one only.
    """
    leaf, a, b = (k.as_py() for k in key)
    ids, part, copies = cell["vec_id"].to_numpy(), cell["part"].to_numpy(), cell["copies"].to_numpy()
    rows, leaves = unpacked(cell["unit"], columns), cell["leaves"].to_pylist()
    lengths = np.array([len(x) for x in leaves])
    passed = np.zeros((len(ids), lengths.max()), np.int64)
    passed[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(leaves)
    passed[passed >= leaf] = 0
    known, places = np.unique(np.append(passed, 0), return_inverse=True)  # 0 comes first
    passed = places[:-1].reshape(passed.shape)
    seen, links, group, pairs = np.zeros(len(known), bool), np.zeros(len(ids), np.int64), np.arange(len(ids)), []
    for at in range(0, len(ids), 512):
        near = rows[at : at + 512] @ rows.T >= cosine
        near &= (part[at : at + 512, None] != part) if a != b else True
        near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        for i in np.flatnonzero(near.any(1)) + at:
            others = np.flatnonzero(near[i - at])
            seen[passed[i]] = True
            seen[0] = False
            others = others[~seen[passed[others]].any(1)]
            seen[passed[i]] = False
            links[i] = copies[others].sum()
            for g, j in zip(*np.unique(group[others], return_index=True)):
                if g != group[i]:
                    pairs.append((ids[i], ids[others[j]]))
                    group[group == g] = group[i]
    some = np.flatnonzero(links)
    u, v = zip(*pairs) if pairs else ((), ())
    return pa.table({
        "u": pa.array(np.concatenate((ids[some], np.array(u, np.int64))), pa.int64()),
        "v": pa.array([None] * len(some) + list(v), pa.int64()),
        "links": pa.array(np.concatenate((links[some], np.zeros(len(u), np.int64))), pa.int64())})


def near_vectors(vectors: DataFrame, vector: str = "embedding", cosine: float = COSINE, trees: int = TREES) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group what is linked.

    One row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (whether that
    is the row itself). No pair below ``cosine`` is linked; a pair above it is
    missed when all trees part it. The cuts are fitted on at most ``SAMPLE``
    vectors, drawn by a hash of their ids; every row is then routed, and leaves
    stay near ``LEAF`` rows unless these are too alike to be cut. Equal
    vectors are compared once and counted as often as they occur. Vectors that
    are null, zero, or hold null or non-finite components link with nothing;
    shorter vectors end in zeros; other columns are not read; an empty table
    gives no rows.
    """
    rows = vectors.select(F.col("vec_id").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    fit = rows.where(usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
    columns = width(fit, "vector")
    same = F.xxhash64("vector")
    classes = cut_lineage(fit.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))
    known = classes.count()

    def unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
        whole = matrix(column, columns)
        whole /= np.abs(whole).max(1, keepdims=True, initial=1e-300)  # keeps squares in range
        return whole / np.sqrt((whole**2).sum(1, keepdims=True))

    sample = unit(classes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()["vector"])
    rng, forest = np.random.default_rng(SEED), []
    for _ in range(trees):
        forest.append(Tree(sample, known / max(len(sample), 1), rng, forest[-1].leaves if forest else 0))

    def route(batches):
        for batch in batches:
            here = unit(batch.column(0))
            hits = [hit for tree in forest for hit in tree.route(here)]
            leaf = np.repeat([h[0] for h in hits], [len(h[1]) for h in hits])
            place = np.concatenate([h[1] for h in hits])
            order = np.lexsort((leaf, place))
            own = np.split(leaf[order], np.searchsorted(place[order], np.arange(1, len(here))))
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(own, pa.list_(pa.int64())), packed(here)], names=["vec_id", "copies", "leaves", "unit"])

    routed = classes.select("vector", "vec_id", "copies").mapInArrow(route, "vec_id long, copies long, leaves array<long>, unit binary")
    routed = cut_lineage(routed)
    sizes = routed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    held = routed.select("*", F.explode("leaves").alias("leaf")).join(sizes, "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    cells = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = cells.select("leaf", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "part", "vec_id", "copies", "leaves", "unit")
    found = cut_lineage(cells.groupBy("leaf", "a", "b").applyInArrow(lambda key, cell: _compare(key, cell, columns, cosine), "u long, v long, links long"))

    counts = found.where("v is null").groupBy(F.col("u").alias("first")).agg(F.sum("links").alias("links"))
    groups = components(found.where("v is not null").select("u", "v"))
    firsts = classes.select("vector", F.col("vec_id").alias("first"), "copies").join(counts, "first", "left").join(groups, F.col("first") == F.col("node"), "left")
    firsts = firsts.select(same.alias("same"), F.col("vector").alias("equal"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first").alias("component"))
    joined = rows.join(firsts, (same == F.col("same")) & (F.col("vector") == F.col("equal")) & F.col("vec_id").isNotNull(), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def near_vectors_job(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups among all embeddings: cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
