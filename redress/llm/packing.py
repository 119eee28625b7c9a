"""Pack tokenised documents into as few fixed-size sequences as possible.

Only the number of pieces of each length matters for the plan, and there are at
most ``capacity`` lengths. So Spark counts the lengths, a small planner fills
sequences from those counts, and Spark hands the places out by each piece's
rank within its length. Neither the planner nor any task ever holds the pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redress.llm.tokens import encoder
from redress.session import cut_lineage

CAPACITY = 4096
END_ID = 1
RANK_SALTS = 64
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of every document: its ids, then an end id, cut into ``capacity`` only where longer."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, step = encoder(tokenizer), np.array([END_ID], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(cut, PIECES)


class _Plan:
    """Filled sequences as runs: pieces ``rank..`` of one length go to sequences ``first..``, ``times`` to each."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts.copy()
        self.used = np.zeros_like(counts)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []

    def place(self, length: int, sequences: int, first: int, offset: int, times: int = 1) -> None:
        self.runs.append((length, int(self.used[length]), first, offset, times))
        self.used[length] += sequences * times
        self.left[length] -= sequences * times

    def fill(self, lengths: tuple[int, ...], sequences: int) -> None:
        """New sequences that each hold one piece of every given length."""
        offset = 0
        for length in lengths:
            self.place(length, sequences, self.sequences, offset)
            offset += length
        self.sequences += sequences

    def most(self, lengths: tuple[int, ...]) -> int:
        """How many such sequences the pieces left allow."""
        return int(min(self.left[x] // lengths.count(x) for x in lengths))


def plan_sequences(counts: np.ndarray) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Plan sequences for ``counts[length]`` pieces: the runs of places and the number of sequences.

    First come exact complements: for every length, from the longest down, one,
    two or three shorter pieces whose sum fills the gap exactly, as often as the
    pieces left allow. What remains goes, longest first, into the sequence with
    the smallest gap that holds it.
    """
    capacity, plan = len(counts) - 1, _Plan(counts)
    plan.fill((capacity,), int(plan.left[capacity]))
    for size in (2, 3, 4):
        for longest in range(capacity - 1, 0, -1):
            while plan.left[longest]:
                lengths = _complement(plan.left, capacity - longest, size - 1, longest)
                if not lengths or not (times := plan.most((longest, *lengths))):
                    break
                plan.fill((longest, *lengths), times)
    open_at: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences that have it
    gaps = np.zeros(capacity + 1, bool)
    for length in range(capacity - 1, 0, -1):
        while left := int(plan.left[length]):
            gap = length + int(np.argmax(gaps[length:]))
            if not gaps[gap]:
                gap = capacity
                times = min(capacity // length, left)
                first, n = plan.sequences, left // times
                plan.sequences += n
            else:
                first, n = open_at[gap].pop()
                gaps[gap] = bool(open_at[gap])
                times = min(gap // length, left)
                if n > left // times:
                    open_at[gap].append((first + left // times, n - left // times))
                    gaps[gap], n = True, left // times
            plan.place(length, n, first, capacity - gap, times)
            rest = gap - times * length
            open_at.setdefault(rest, []).append((first, n))
            gaps[rest] = rest > 0
    return plan.runs, plan.sequences


def _complement(left: np.ndarray, gap: int, pieces: int, most: int) -> tuple[int, ...] | None:
    """``pieces`` lengths still there, each at most ``most``, that sum to ``gap``, the longest first."""
    if pieces == 1:
        return (gap,) if 0 < gap <= most and left[gap] else None
    if pieces == 2:
        low, high = (gap + 1) // 2, min(gap - 1, most)
        if high < low:
            return None
        fits = (left[low : high + 1] > 0) & (left[gap - high : gap - low + 1][::-1] > 0)
        if gap % 2 == 0 and left[gap // 2] < 2:
            fits[0] = False
        return (high - int(np.argmax(fits[::-1])), gap - high + int(np.argmax(fits[::-1]))) if fits.any() else None
    for first in np.flatnonzero(left[: min(gap - 2, most) + 1])[::-1][:SEARCHED]:
        if 3 * first < gap:
            return None
        if rest := _complement(left, gap - int(first), 2, int(first)):
            return (int(first), *rest)
    return None


#: Triples are looked for behind so many of the longest lengths that fit.
SEARCHED = 64


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (any columns, with ``length`` in 1..capacity).

    Ranks within a length are counted per salt, so that one length holding a
    large part of all pieces is spread over many tasks.
    """
    spark = pieces.sparkSession
    key = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_SALTS)).alias("salt")
    # Written once: the counts and the ranks must see the same rows.
    rows = cut_lineage(pieces.select(F.struct("*").alias("row"), F.col("length").cast("int").alias("length"), key))
    cells = rows.groupBy("length", "salt").count()
    found = cells.collect()  # at most capacity * RANK_SALTS rows
    counts, per_salt = np.zeros(capacity + 1, np.int64), np.zeros((capacity + 1, RANK_SALTS), np.int64)
    for length, salt, n in found:
        counts[length] += n
        per_salt[length, salt] = n
    before = np.cumsum(per_salt, axis=1) - per_salt
    runs, _ = plan_sequences(counts)
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    starts = (table[:, 0] << 44) + table[:, 1]
    here = Window.partitionBy("length", "salt").orderBy(F.col("row.doc_id"), F.col("row.piece"))
    ranked = rows.withColumn("rank", F.row_number().over(here) - 1)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, salt: pa.Array, rank: pa.Array) -> pa.Array:
        size = length.to_numpy(zero_copy_only=False).astype(np.int64)
        nth = before[size, salt.to_numpy(zero_copy_only=False)] + rank.to_numpy(zero_copy_only=False)
        run = table[np.searchsorted(starts, (size << 44) + nth, side="right") - 1]
        beyond, times = nth - run[:, 1], run[:, 4]
        return pa.StructArray.from_arrays([pa.array(run[:, 2] + beyond // times), pa.array(run[:, 3] + beyond % times * size)], names=["sequence_id", "offset"])

    return ranked.select("row", place("length", "salt", "rank").alias("at")).select("row.*", "at.sequence_id", "at.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``. A null or empty text is the end
    id alone; repeated rows are packed each; other columns are not read; an
    empty table gives no rows.
    """
    return pack_pieces(token_pieces(docs, tokenizer, capacity), capacity)


def pack_documents_job(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into 4096-token sequences with the word-level BPE in ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), path)
