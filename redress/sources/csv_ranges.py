"""CSV files of any size, read by many tasks even where quoted fields hold line breaks.

A line break ends a record only outside quotes, and whether a byte stands inside
quotes depends on everything before it. So a large file is cut into byte
ranges. A first pass finds, for each range and each way to enter it, how it is
left; chained from the start of the file, this tells how every range is really
entered. A second pass then reads, in each range, the records that start there.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.sources.objects import open_store

RANGE_BYTES = 32 << 20
RECORDS_AT_ONCE = 5000
#: Beyond so many ranges, tasks read several each.
MOST_TASKS = 20_000
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
COMPRESSED = r"\.(gz|bz2|zst|lz4)$"
QUOTE, LINE_FEED = b'"'[0], b"\n"[0]
#: How a range is entered: outside quotes, inside them, or inside them between the two quotes that stand for one.
OUTSIDE, INSIDE, BETWEEN = range(3)
_MARKS = re.compile(rb'["\r\n]')


def leave(data: bytes, state: int, before: int, after: int | None) -> int:
    """The state behind ``data``, entered in ``state``; ``before`` and ``after`` are the bytes around it.

    Only a quote at the start of a field opens one, as in Python's csv module.
    """
    at = int(state == BETWEEN)
    inside = state != OUTSIDE
    while (at := data.find(b'"', at)) >= 0:
        if not inside:
            inside = (data[at - 1] if at else before) in b",\r\n"
        elif at + 1 == len(data):
            return BETWEEN if after == QUOTE else OUTSIDE
        elif data[at + 1] == QUOTE:
            at += 1
        else:
            inside = False
        at += 1
    return INSIDE if inside else OUTSIDE


def first_record(data: bytes, state: int, before: int, whole: bool) -> int | None:
    """Where the first record that starts in ``data`` or right behind it starts; None if that can't be seen yet.

    ``whole`` tells that the file ends with ``data``.
    """
    if state == OUTSIDE and before in b"\r\n":
        return 0
    at, inside = int(state == BETWEEN), state != OUTSIDE
    while True:
        if inside:
            at = data.find(b'"', at)
            if at < 0 or at + 1 == len(data):
                return len(data) if whole else None
            inside = data[at + 1] == QUOTE
            at += 2 if inside else 1
        elif mark := _MARKS.search(data, at):
            at = mark.end()
            if mark[0] != b'"':
                return at
            inside = (data[at - 2] if at > 1 else before) in b",\r\n"
        else:
            return len(data) if whole else None


def _byte(file: pa.NativeFile, at: int) -> int | None:
    """One byte of a file; a line feed before its start, None behind its end."""
    if at < 0:
        return LINE_FEED
    found = file.read_at(1, at)
    return found[0] if found else None


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each range how it is left from each state."""
    for batch in batches:
        left = []
        for path, start, end in zip(*(batch[c].to_pylist() for c in ("path", "start", "end"))):
            files, place = open_store(path)
            with files.open_input_file(place) as file:
                data, before, after = file.read_at(end - start, start), _byte(file, start - 1), _byte(file, end)
                data = data if start else data.removeprefix(BYTE_ORDER_MARK)
                left.append([leave(data, state, before, after) for state in (OUTSIDE, INSIDE, BETWEEN)])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(left, pa.list_(pa.int32()))], names=[*batch.schema.names, "left"])


def _chain(ranges: pa.Table) -> pa.Table:
    """How each range of one file is entered and left, from the first on. A row stands for megabytes of the file."""
    ranges = ranges.sort_by("start")
    states = [OUTSIDE]
    for left in ranges["left"].to_pylist():
        states.append(left[states[-1]])
    return ranges.drop_columns("left").append_column("state", pa.array(states[:-1], pa.int32())).append_column("next", pa.array(states[1:], pa.int32()))


def _records_between(file: pa.NativeFile, start: int, end: int, state: int, following: int) -> bytes:
    """The text of all records that start in a range; the last one may end behind it."""
    data = file.read_at(end - start, start)
    size = file.size()
    first = first_record(data, state, _byte(file, start - 1), end == size)
    if first is None or first == len(data):
        return b""
    more, step = b"", 1 << 16
    while (last := first_record(more, following, data[-1], end + len(more) >= size)) is None:
        more += file.read_at(step, end + len(more))
        step *= 2
    return data[first:] + more[:last]


def _header(files: fs.FileSystem, place: str) -> list[str]:
    with io.TextIOWrapper(files.open_input_stream(place), "utf-8-sig", errors="replace", newline="") as text:
        return [name.strip().lower() for name in next(filter(None, csv.reader(text)), [])]


def read_csv_files(spark: SparkSession, path: str, columns: list[str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all CSV files of ``path`` as text, under the names of ``columns``.

    Each file's first record names its fields; case and white space around names
    do not matter, other fields are left out and missing ones are null. Fields
    come back as they are, with quoted commas, quotes and line breaks of any
    kind. Blank lines are no records. A compressed file cannot be cut and is
    streamed by one task. Without files there are no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for file_path, start, end, state, following, whole in zip(*(c.to_pylist() for c in batch.columns)):
                files, place = open_store(file_path)
                header = _header(files, place)
                places = [header.index(c) if c in header else len(header) for c in columns]
                if whole:
                    text = io.TextIOWrapper(files.open_input_stream(place), "utf-8-sig", errors="replace", newline="")
                else:
                    with files.open_input_file(place) as file:
                        found = _records_between(file, start, end, state, following)
                    text = io.TextIOWrapper(io.BytesIO(found), "utf-8" if start else "utf-8-sig", errors="replace", newline="")
                with text:
                    records = islice(filter(None, csv.reader(text)), int(start == 0), None)
                    while part := list(islice(records, RECORDS_AT_ONCE)):
                        fields = [pa.array([r[p] if p < len(r) else None for r in part], pa.string()) for p in places]
                        yield pa.RecordBatch.from_arrays(fields, names=columns)

    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    whole = F.col("path").rlike(COMPRESSED) | (F.col("length") <= range_bytes)
    number = files.agg(F.sum(F.when(whole, 1).otherwise(F.ceil(F.col("length") / range_bytes)))).first()[0] or 1
    tasks = min(int(number), MOST_TASKS)
    small = files.where(whole).selectExpr("path", "0L AS start", "length AS end", "0 AS state", "0 AS next", "true AS whole")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    cut = files.where(~whole).select("path", starts.alias("start"), "length")
    cut = cut.select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    scanned = cut.repartition(tasks).mapInArrow(_scan, "path string, start long, end long, left array<int>")
    large = scanned.groupBy("path").applyInArrow(_chain, "path string, start long, end long, state int, next int").withColumn("whole", F.lit(False))
    return small.unionByName(large).repartition(tasks).mapInArrow(read, ", ".join(f"{c} string" for c in columns))
