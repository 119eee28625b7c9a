"""Substring de-duplication: remove passages that an earlier document already holds.

A first pass counts word windows in count-min sketches, one for each part of the
corpus, and merges them. A sketch never counts too low, so the second pass
looks exactly at those windows alone that the merged sketch takes for repeated,
and loses none.

The sketch counts a window by its key: the smallest hash among the shorter runs
of words inside it. Equal windows have equal keys, and neighbouring windows
mostly share theirs, so far fewer keys than windows have to be counted.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from redress.llm.buckets import ask_corpus, bucketed
from redress.llm.words import chunks, gram_hashes, hash_words

WINDOW = 13
KEY_WORDS = 7
#: Cells of a sketch row: one for so many bytes of text, up to a bound that keeps the sketch at 256 MB.
BYTES_PER_CELL = 8
MOST_CELL_BITS = 30
SLICE_BITS = 20
#: One odd factor for each row of a sketch spreads the keys over its cells.
FACTORS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15))
DIGESTS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())])
_WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


def _windows(texts: list[bytes | None], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of ``texts``, words of each, and start and key of every window that lies in one text."""
    words, counts = hash_words(texts, lower=False)
    if len(words) < window:
        return words, counts, np.zeros(0, np.int64), np.zeros(0, np.uint64)
    short = min(KEY_WORDS, window)
    keys = runs = gram_hashes(words, short)
    for shift in range(1, window - short + 1):
        keys = np.minimum(keys[: len(runs) - shift], runs[shift:])
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    starts = np.flatnonzero(left >= window)
    return words, counts, starts, keys[starts]


def _cells(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    """Cell of every key in each row of a sketch."""
    return [((keys * factor) >> np.uint64(64 - bits)).astype(np.int64) for factor in FACTORS]


def repeated_cells(docs: DataFrame, bits: int, window: int = WINDOW) -> list[np.ndarray]:
    """Merged sketch of all ``docs``: for each row, one bit a cell that says whether two keys or more fell there."""
    part = min(bits, SLICE_BITS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, out = batch.column(0).to_pylist(), []
            for first, last in chunks(texts):
                _, counts, starts, keys = _windows(texts[first:last], window)
                # Neighbouring windows of one text count a shared key once; every text counts its own.
                fresh = np.diff(keys, prepend=np.uint64(0)) != 0
                fresh[np.searchsorted(starts, (np.cumsum(counts) - counts)[counts >= window])] = True
                keys = keys[fresh]
                for row, cells in enumerate(_cells(keys, bits)):
                    cells.sort()
                    # A count of two says all there is to know, so a third key in a cell is not sent.
                    cells = cells[np.concatenate(([True, True], cells[2:] != cells[:-2]))[: len(cells)]]
                    ends = np.searchsorted(cells, np.arange((1 << (bits - part)) + 1) << part)
                    low = (cells & ((1 << part) - 1)).astype("<u4")
                    out += [((row << (bits - part)) + i, low[a:b].tobytes()) for i, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
            ids, cells = zip(*out) if out else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(cells, pa.binary())], names=["slice", "cells"])

    def merge(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        counts = np.zeros(1 << part, np.int32)
        for cells in parts["cells"]:
            counts += np.bincount(np.frombuffer(cells.as_py(), "<u4"), minlength=1 << part).astype(np.int32)
        return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([np.packbits(counts > 1).tobytes()], pa.binary())})

    sketches = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(sketch, "slice int, cells binary")
    merged = np.zeros((len(FACTORS) << (bits - part), (1 << part) // 8), np.uint8)
    for row in sketches.groupBy("slice").applyInArrow(merge, "slice int, bits binary").collect():  # as large as the sketch
        merged[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return list(merged.reshape(len(FACTORS), -1))


def _left(text: bytes, mask: list[bool]) -> bytes:
    """The words of ``text`` that stay, with the white space after each."""
    return b"".join(compress(_WORD.findall(text), mask)).strip()


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the passages that start in a document with a smaller id; all columns and rows stay.

    A word goes when a window of ``window`` consecutive words that covers it
    occurs in such a document, too; windows are judged on the texts as given.
    Texts that lose nothing, null ones among them, stay as they are; one that
    repeats others from end to end becomes empty. ``n_chars``, where there is
    such a column, follows the text. A null id counts as the largest; rows with
    one id never remove each other's words; an empty table gives no rows.
    """
    rest = [c for c in docs.columns if c != "text"]
    row = F.struct(*[F.col(f"`{c}`") for c in rest])
    kind = to_arrow_type(docs.select(row.alias("row")).schema["row"].dataType)
    schema = pa.schema([("row", kind), ("text", pa.binary())])
    judged = _judge(docs, window, lambda row, text, _n, mask: (row, text if mask is None else _left(text, mask)), schema, row)
    text = F.col("text").cast("string")
    fresh = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return judged.select(*[fresh[c].alias(c) if c in fresh else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def _judge(docs: DataFrame, window: int, keep: Callable[..., tuple], schema: pa.Schema, carried: Column) -> DataFrame:
    """Rows that ``keep(carried, text, words, mask)`` gives, where ``mask`` says which words stay; no mask: all of them."""
    texts, number, size = bucketed(docs, carried.alias("carried"))
    bits = min(max((size // BYTES_PER_CELL).bit_length(), 10), MOST_CELL_BITS)
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, bits, window))

    def suspects(batch: pa.Table) -> tuple[pa.Table, np.ndarray, list[bytes | None], np.ndarray, np.ndarray, np.ndarray]:
        """The batch by id, its ids and texts, words of each text, and start and hash of the windows taken for repeated."""
        batch = batch.sort_by("doc_id")  # nulls last
        ids = batch["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        texts = batch["text"].to_pylist()
        words, counts, starts, keys = _windows(texts, window)
        often = np.ones(len(keys), np.uint8)
        for bitmap, cells in zip(sketch.value, _cells(keys, bits)):
            often &= bitmap[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)
        starts = starts[often == 1]
        grams = gram_hashes(words, window)[starts]
        return batch, ids, texts, counts, starts, grams

    def ask(batch: pa.Table) -> list[tuple]:
        _, ids, _, counts, starts, grams = suspects(batch)
        keys, first = np.unique(grams, return_index=True)
        return [(0, keys, np.repeat(ids, counts)[starts[first]])]

    def add_up(_kind: int, places: np.ndarray, ids: np.ndarray) -> np.ndarray:
        least = np.full(places.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, places, ids)
        return (least[places] < ids).astype("u1")

    def finish(batch: pa.Table, answers: dict[int, np.ndarray], _sums: np.ndarray) -> list[tuple]:
        batch, ids, texts, counts, starts, grams = suspects(batch)
        _, first, places = np.unique(grams, return_index=True, return_inverse=True)
        owner = np.repeat(ids, counts)
        gone = (answers[0][places] == 1) | (owner[starts[first]][places] < owner[starts])
        edges = np.zeros(len(owner) + 1, np.int32)
        np.add.at(edges, starts[gone], 1)
        np.add.at(edges, starts[gone] + window, -1)
        stays, at, rows = np.cumsum(edges[:-1]) == 0, 0, []
        for row, text, n in zip(batch["carried"].to_pylist(), texts, counts.tolist()):
            own = stays[at : at + n]
            at += n
            rows.append(keep(row, text, n, None if own.all() else own.tolist()))
        return rows

    return ask_corpus(texts, number, ask, add_up, ("<i8", "u1"), finish, schema)


def passage_digests(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What ``remove_repeats`` leaves of each document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``.

    The digest is the lower-case hex of the words left, joined by one space.
    Null and empty texts have no words.
    """

    def digest(doc_id: int, text: bytes | None, n: int, mask: list[bool] | None) -> tuple:
        words = (text or b"").split()
        left = words if mask is None else list(compress(words, mask))
        return doc_id, n, n - len(left), hashlib.sha256(b" ".join(left)).hexdigest()

    return _judge(docs, window, digest, DIGESTS, F.col("doc_id"))


def remove_repeats_job(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 13-word passages of earlier ones."""
    return passage_digests(spark.read.parquet(f"{tables}/documents.parquet"))
