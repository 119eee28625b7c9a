"""An object store below a folder: one named file per row, written by the executors.

Spark's own writers choose the file names. Here every row names its file, so
that another program finds a result where it looks for it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.session import cut_lineage

LISTED_AT_ONCE = 10_000
FILES_A_TASK, BYTES_A_TASK, MOST_TASKS = 1000, 128 << 20, 20_000


def open_store(store: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path in it."""
    scheme, _, rest = store.partition(":")
    if "/" in scheme or not rest:
        return fs.LocalFileSystem(), os.path.abspath(store)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(store.replace("s3a://", "s3://", 1))


def write_objects(objects: DataFrame, store: str) -> int:
    """Write ``content`` (binary) of every row to the file ``key`` below ``store``; returns how many.

    An object of the same key is replaced as a whole, others stay. A file gets
    its name only when it is complete, so a task that fails or runs twice
    never leaves half an object. Keys must be distinct and relative.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_store(store)
        for batch in batches:
            for key, content in zip(batch["key"].to_pylist(), batch["content"]):
                folder, _, name = f"{root}/{key}".rpartition("/")
                files.create_dir(folder)
                unfinished = f"{folder}/.{uuid.uuid4().hex}"
                with files.open_output_stream(unfinished) as out:
                    out.write(content.as_buffer())
                files.move(unfinished, f"{folder}/{name}")
            yield pa.RecordBatch.from_pydict({"written": pa.array([batch.num_rows], pa.int64())})

    written = objects.select("key", F.col("content").cast("binary").alias("content")).mapInArrow(write, "written long")
    return written.agg(F.sum("written")).first()[0] or 0


def list_objects(spark: SparkSession, store: str) -> DataFrame:
    """``key`` (the path below ``store``) and ``length`` of every file.

    Folders are listed level by level, each level by many tasks, so that neither
    a task nor Spark's driver ever holds the listing of the whole store. Files and
    folders whose names start with '.' or '_' are left out. A store that nothing
    has been written to has no files.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_store(store)
        root = root.rstrip("/")
        for batch in batches:
            for folder in batch["key"].to_pylist():
                found = files.get_file_info(fs.FileSelector(f"{root}/{folder}".rstrip("/"), allow_not_found=True))
                shown = [f for f in found if f.base_name[0] not in "._"]
                for at in range(0, len(shown), LISTED_AT_ONCE):
                    part = shown[at : at + LISTED_AT_ONCE]
                    yield pa.RecordBatch.from_pydict({
                        "key": pa.array([f.path[len(root) + 1 :] for f in part], pa.string()),
                        "length": pa.array([f.size if f.is_file else None for f in part], pa.int64())})

    tasks = spark.sparkContext.defaultParallelism
    folders, levels = spark.createDataFrame([("",)], "key string").coalesce(1), []
    while not folders.isEmpty():
        found = cut_lineage(folders.mapInArrow(look, "key string, length long"))
        levels.append(found.where("length IS NOT NULL"))
        folders = found.where("length IS NULL").select("key").repartition(tasks)
    return reduce(DataFrame.union, levels)


def read_objects(spark: SparkSession, store: str) -> DataFrame:
    """Every file below ``store``, empty ones too: ``key``, ``length`` and ``content``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_store(store)
        for batch in batches:
            # A file is a batch of its own: files may be large.
            for key in batch["key"].to_pylist():
                with files.open_input_file(f"{root.rstrip('/')}/{key}") as file:
                    content = file.read()
                yield pa.RecordBatch.from_pydict({"key": [key], "length": [len(content)], "content": pa.array([content], pa.binary())})

    listed = list_objects(spark, store)
    size = listed.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")).first()
    tasks = max(size["files"] // FILES_A_TASK, size["bytes"] // BYTES_A_TASK, min(size["files"], spark.sparkContext.defaultParallelism), 1)
    return listed.repartition(min(tasks, MOST_TASKS)).mapInArrow(read, "key string, length long, content binary")
