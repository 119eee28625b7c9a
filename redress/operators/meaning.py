"""Text vectors that capture meaning: a low-rank factorisation of the term matrix.

Two texts can describe the same trouble without sharing a word. Terms that occur
in the same texts are related, though, and latent semantic analysis (Deerwester et
al., 1990) finds the few directions in which the weighted term counts of the texts
vary most. Along these, related terms coincide. The directions are found by
subspace iteration: each pass over the texts multiplies a small matrix by the term
matrix and its transpose, in as many parts as there are tasks.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from redress.session import cut_lineage

#: Terms are hashed to so many rows. A term in fewer texts than ``LEAST_TEXTS`` tells nothing about others.
TERMS, LEAST_TEXTS = 1 << 13, 3
RANK, PASSES = 64, 4
#: Texts that the directions are fitted on at most, chosen by a hash, and the tasks that share them.
FITTED_ON, MOST_TASKS = 1_000_000, 256
ROWS_A_PART = 512
_WORD = re.compile(r"\w+")


def _counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and dampened count of every term of each text."""
    rows, terms, counts = [], [], []
    for i, text in enumerate(texts):
        found = Counter(zlib.crc32(word.encode()) % TERMS for word in _WORD.findall((text or "").lower()))
        rows += [i] * len(found)
        terms += found.keys()
        counts += found.values()
    return np.array(rows, np.int64), np.array(terms, np.int64), np.log1p(np.array(counts, float))


def _weighted(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    """Weighted term counts of each text, at unit length."""
    rows, terms, counts = _counts(texts)
    matrix = np.zeros((len(texts), TERMS), np.float32)
    matrix[rows, terms] = counts * weights[terms]
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _slices(column: pa.Array) -> Iterator[list[str | None]]:
    """A column in pieces, since the term matrix of a whole batch would be large."""
    for at in range(0, len(column), ROWS_A_PART):
        yield column[at : at + ROWS_A_PART].to_pylist()


@dataclass(frozen=True)
class TermSpace:
    """Fitted term weights and directions."""

    weights: np.ndarray
    directions: np.ndarray

    def embed(self, text: Column) -> Column:
        """Unit vector of a text column; all zeros for texts without a known term."""
        weights, directions = self.weights, self.directions

        @F.arrow_udf(ArrayType(FloatType()))
        def vectors(texts: pa.Array) -> pa.Array:
            parts = [_weighted(part, weights) @ directions for part in _slices(texts)]
            found = np.concatenate([np.zeros((0, directions.shape[1]), np.float32), *parts])
            found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)
            return pa.array(list(found.astype(np.float32)), pa.list_(pa.float32()))

        return vectors(text)


def _add_up(parts: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(p, np.float64) for p in parts["part"].to_pylist()], axis=0)
    return pa.table({"place": parts["place"][:1], "part": pa.array([total.tobytes()], pa.binary())})


def _sum_over_texts(texts: DataFrame, multiply, width: int) -> np.ndarray:
    """The sum of ``multiply(texts)``, a matrix of ``TERMS`` rows, over all texts: a few megabytes whatever their number."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TERMS, width))
        for batch in batches:
            for part in _slices(batch.column(0)):
                total += multiply(part)
        pieces = np.split(total, 16)
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(16), pa.int32()), "part": pa.array([p.tobytes() for p in pieces], pa.binary())})

    schema = "place int, part binary"
    summed = texts.mapInArrow(partial, schema).groupBy("place").applyInArrow(_add_up, schema).orderBy("place").collect()
    return np.concatenate([np.frombuffer(row["part"]) for row in summed]).reshape(TERMS, width)


def fit_term_space(texts: DataFrame, text_col: str, rank: int = RANK, seed: int = 1) -> TermSpace:
    """Find the ``rank`` directions in which the texts vary most. Without texts, every vector is zero."""
    number = texts.count()
    chosen = F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < 1_000_000 * FITTED_ON / max(number, 1)
    sample = cut_lineage(texts.where(chosen).select(text_col).repartition(min(max(number // 1000, 1), MOST_TASKS), text_col))
    if sample.isEmpty():
        return TermSpace(np.zeros(TERMS), np.zeros((TERMS, rank), np.float32))

    def holders(part: list[str | None]) -> np.ndarray:
        return np.bincount(_counts(part)[1], minlength=TERMS)[:, None]

    held = _sum_over_texts(sample, holders, 1)[:, 0]
    weights = np.where(held >= LEAST_TEXTS, np.log((sample.count() + 1) / (held + 1)), 0)
    directions = np.linalg.qr(np.random.default_rng(seed).standard_normal((TERMS, rank)))[0].astype(np.float32)
    for _ in range(PASSES):
        def turn(part: list[str | None], directions: np.ndarray = directions) -> np.ndarray:
            matrix = _weighted(part, weights)
            return matrix.T @ (matrix @ directions)

        directions = np.linalg.qr(_sum_over_texts(sample, turn, rank))[0].astype(np.float32)
    return TermSpace(weights, directions)
