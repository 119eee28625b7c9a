"""Raw CSV complaint exports: parse, quarantine, merge and curate.

Each export row holds one whole CSV file. Splitting it into records must
follow RFC 4180 quoting (quoted commas, doubled quotes, quoted line breaks),
which needs a sequential scan of the file; that is the only step done in
Python, inside ``mapInPandas``, one file per row, by the standard ``csv``
module, which also puts the fields under their names. Everything after it
(null tokens, validation, typing, the upsert and the curated write) is DataFrame work.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.functions.parallel import spread
from redress.functions.text import clean_text, word_count

# Text fields equal to one of these tokens are read as null (the usual CSV null markers).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
FIELDS = ["complaint_id", "date_received", "company", "product", "issue", "state", "timely_response", "narrative"]

RECORDS_SCHEMA = "export_id long, record_no int, malformed boolean, " + ", ".join(f"{c} string" for c in FIELDS)
RECORDS_AT_ONCE = 5000


def split_export_records(exports: DataFrame) -> DataFrame:
    """Every record of every distinct export, its fields under the names of ``FIELDS``.

    The first record that is not blank is the header. Its names are trimmed and
    lower-cased, and a U+FEFF before it is dropped. ``malformed`` marks records
    with another number of fields than the header. Fields may have any length.
    """

    def records(export_id: int, text: str) -> Iterator[tuple]:
        # The module's own limit on the length of a field would fail the whole job.
        csv.field_size_limit(2**31 - 1)
        header, number = None, 0
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""), strict=False):
            if not record:
                continue
            if header is None:
                header = [name.strip().lower() for name in record]
                places = [header.index(c) if c in header else len(header) for c in FIELDS]
                continue
            number += 1
            yield (export_id, number, len(record) != len(header), *[record[p] if p < len(record) else None for p in places])

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["export_id", "record_no", "malformed", *FIELDS]
        for batch in batches:
            for export_id, text in zip(batch["export_id"], batch["csv_text"]):
                found = records(export_id, text or "")
                while part := list(islice(found, RECORDS_AT_ONCE)):
                    yield pd.DataFrame(part, columns=names)

    files = spread(exports, "export_id").dropDuplicates(["export_id"]).select("export_id", "csv_text")
    return files.mapInPandas(split, RECORDS_SCHEMA)


def _null_token(value):
    return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def parse_exports(exports: DataFrame) -> DataFrame:
    """Typed complaint records of every export, each accepted or rejected with a reason.

    Header names are trimmed and lower-cased (a leading U+FEFF dropped), so
    column order and case do not matter and extra columns are ignored.
    Reasons, first that applies: ``malformed`` (field count differs from the
    header's), ``bad_id`` (complaint_id not plain ASCII digits), ``bad_date``
    (date_received not a real yyyy-MM-dd date).
    """
    meta = exports.dropDuplicates(["export_id"]).select("export_id", "file_name", "exported_at")
    records = split_export_records(exports)
    raw = records.select("export_id", "record_no", F.col("malformed").alias("_malformed"), *[_null_token(F.col(c)).alias(c) for c in FIELDS])
    id_ok = F.coalesce(F.col("complaint_id").rlike(r"\A[0-9]+\z"), F.lit(False))
    parsed_id = F.when(id_ok, F.col("complaint_id").try_cast("bigint"))
    date_ok = F.coalesce(F.col("date_received").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit(False))
    parsed_date = F.when(date_ok, F.try_to_date(F.col("date_received"), "yyyy-MM-dd"))
    typed = raw.select(
        "export_id", "record_no", "_malformed", parsed_id.alias("_id"), parsed_date.alias("_date"), *FIELDS[2:]
    )
    reason = (
        F.when(F.col("_malformed"), F.lit("malformed"))
        .when(F.col("_id").isNull(), F.lit("bad_id"))
        .when(F.col("_date").isNull(), F.lit("bad_date"))
    )
    typed = typed.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    good = F.col("reason").isNull() | (F.col("reason") != "malformed")
    out = typed.join(meta, "export_id").select(
        "export_id",
        "record_no",
        "exported_at",
        F.when(ok, F.col("_id")).alias("complaint_id"),
        F.when(ok, F.col("_date")).alias("date_received"),
        *[F.when(good, F.col(c)).alias(c) for c in FIELDS[2:]],
        "reason",
    )
    return out


def export_rejects(exports: DataFrame) -> DataFrame:
    """Rejected records counted per export and reason."""
    parsed = parse_exports(exports).where(F.col("reason").isNotNull())
    names = exports.dropDuplicates(["export_id"]).select("export_id", "file_name")
    counts = parsed.groupBy("export_id", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    return counts.join(names, "export_id").select("export_id", "file_name", "reason", "rejected")


def merge_exports(complaints: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert accepted export records into the complaint table.

    The winner per complaint_id is the accepted record with the latest
    exported_at, then the larger export_id, then the later record. Stored
    rows of ids without an accepted record stay as they are, repeats
    included. Merging again with the same exports changes nothing.
    """
    accepted = parsed.where(F.col("reason").isNull())
    order = F.struct("exported_at", "export_id", "record_no")
    winners = accepted.groupBy("complaint_id").agg(F.max_by(F.struct(*FIELDS[1:]), order).alias("w"))
    exported = winners.select("complaint_id", *[F.col(f"w.{c}").alias(c) for c in FIELDS[1:]]).withColumn(
        "source", F.lit("export")
    )
    kept = complaints.join(winners.select("complaint_id"), "complaint_id", "left_anti").select(
        *FIELDS, F.lit("stored").alias("source")
    )
    return kept.unionByName(exported)


def curate(merged: DataFrame) -> DataFrame:
    """Merged complaints plus cleaned narrative, its word count and the filing year."""
    return merged.select(
        *FIELDS,
        clean_text("narrative").alias("narrative_clean"),
        word_count("narrative").alias("narrative_word_count"),
        F.year("date_received").cast("int").alias("year"),
    )


def write_curated(curated: DataFrame, path: str) -> None:
    """Overwrite the curated table as Parquet partitioned by filing year.

    Rows are only sorted within their tasks, not shuffled by year, so a
    year holding most rows is still written by many tasks in parallel.
    """
    curated.sortWithinPartitions("year").write.mode("overwrite").partitionBy("year").parquet(path)
