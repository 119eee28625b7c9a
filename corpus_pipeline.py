"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables, and returns documents with the same columns. The last
stage returns token pieces with their places in the packed sequences. All of
them take null and empty texts, null ids and sources, and empty tables, which
give empty results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.llm.jaccard import near_copies
from redress.llm.mixing import mixed_documents
from redress.llm.packing import pack_documents
from redress.llm.quality import THRESHOLD, fit_quality, quality_score
from redress.llm.repeats import remove_repeats
from redress.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels table, does not reject.

    Null and empty texts get a score like any other text; repeated rows are judged alike.
    """
    model = fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest id.

    Rows that repeat both id and text stay once; different texts under one id
    stay. Texts without words are in no group, and neither are null ids.
    """
    copies = near_copies(docs).where("doc_id != component_id").select(F.col("doc_id").alias("copy"))
    return docs.join(copies, F.col("doc_id") == F.col("copy"), "left_anti").dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the passages that one with a smaller id holds; a null id counts as the largest."""
    return remove_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents mixed to the target weights of their sources, repeated where a source has too little text.

    A null source is a source of its own; documents without words take no room and stay.
    """
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences; a text without tokens is an end mark alone."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    folder, docs = work_dir(spark, "corpus"), spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, tables)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
