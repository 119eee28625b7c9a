"""CSV export parsing against a brute-force reading of the same files, and the merge laws."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re

import duckdb
from pyspark.sql import functions as F

from redress.sources import exports as X

FIELDS = X.FIELDS


def brute_force(tables_dir):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT ON (export_id) export_id, csv_text FROM read_parquet('{tables_dir}/complaint_exports.parquet')"
    ).fetchall()
    out = {}
    for export_id, text in rows:
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        header = [h.lstrip("﻿").strip().lower() for h in records[0]]
        for no, rec in enumerate(records[1:], start=1):
            if len(rec) != len(header):
                out[(export_id, no)] = ("malformed", None, None)
                continue
            values = {h: (None if v in X.NULL_TOKENS else v) for h, v in zip(header, rec)}
            cid, day = values.get("complaint_id"), values.get("date_received")
            if cid is None or not re.fullmatch(r"[0-9]+", cid):
                reason = "bad_id"
            else:
                try:
                    ok = day is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day)
                    parsed = dt.date.fromisoformat(day) if ok else None
                except ValueError:
                    parsed = None
                reason = None if parsed else "bad_date"
            out[(export_id, no)] = (reason, values.get("company"), values.get("narrative"))
    return out


def test_parse_matches_brute_force(spark, data_root):
    for name in ("sf0.01", "odd"):
        tables_dir = os.path.join(data_root, name)
        exports = spark.read.parquet(f"{tables_dir}/complaint_exports.parquet")
        got = {(r["export_id"], r["record_no"]): (r["reason"], r["company"], r["narrative"])
               for r in X.parse_exports(exports).collect()}
        assert got == brute_force(tables_dir)


def test_parse_edge_cases(spark):
    # A made-up export exercising quoting, null tokens, BOM, CRLF and bad records.
    text = ("﻿COMPLAINT_ID, date_received ,company,product,issue,state,timely_response,narrative,zip\r\n"
            '1,2020-01-02,"Acme, Inc.",P,I,NY,Yes,"He said ""no""\nthen left",1\r\n'
            "2,2020-02-30,B,P,I,N/A,NA,,2\r\n"
            "x3,2020-01-01,C,P,I,TX,No,text,3\r\n"
            "4,2020-01-01,too,few\r\n"
            "5,01/02/2020,D,P,I,CA,Yes,t,5\r\n")
    exports = spark.createDataFrame([(7, "f.csv", dt.datetime(2021, 1, 1), text)],
                                    "export_id BIGINT, file_name STRING, exported_at TIMESTAMP, csv_text STRING")
    got = {r["record_no"]: r for r in X.parse_exports(exports.unionByName(exports)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1]["reason"] is None and got[1]["company"] == "Acme, Inc." and got[1]["narrative"] == 'He said "no"\nthen left'
    assert got[1]["complaint_id"] == 1 and got[1]["date_received"] == dt.date(2020, 1, 2)
    assert got[2]["reason"] == "bad_date" and got[2]["state"] is None and got[2]["timely_response"] is None
    assert got[2]["complaint_id"] is None and got[2]["company"] == "B"
    assert got[3]["reason"] == "bad_id"
    assert got[4]["reason"] == "malformed" and got[4]["company"] is None
    assert got[5]["reason"] == "bad_date"


def test_merge_latest_export_wins_and_is_idempotent(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    complaints = spark.read.parquet(f"{tables_dir}/complaints.parquet")
    parsed = X.parse_exports(spark.read.parquet(f"{tables_dir}/complaint_exports.parquet"))
    merged = X.merge_exports(complaints, parsed)
    exported = merged.where(F.col("source") == "export")
    assert exported.count() == exported.select("complaint_id").distinct().count()
    again = X.merge_exports(merged.drop("source"), parsed)
    key = FIELDS
    assert sorted(map(tuple, again.select(*key).collect()), key=str) == sorted(
        map(tuple, merged.select(*key).collect()), key=str)


EXPORTS = "export_id BIGINT, file_name STRING, exported_at TIMESTAMP, csv_text STRING"


def test_parse_quoted_header_long_field_and_strict_id(spark):
    # A made-up export: U+FEFF before a quoted header, a very long field, an id that ends in a line feed.
    text = '\ufeff"complaint_id",date_received,narrative\n1,2020-01-02,' + "x" * 200_000 + '\n"12\n",2020-01-02,y\n'
    exports = spark.createDataFrame([(1, "f.csv", dt.datetime(2021, 1, 1), text)], EXPORTS)
    got = {r["record_no"]: r for r in X.parse_exports(exports).collect()}
    assert got[1]["reason"] is None and got[1]["complaint_id"] == 1 and len(got[1]["narrative"]) == 200_000
    assert got[2]["reason"] == "bad_id"


def test_merge_takes_the_latest_version(spark):
    # Made-up exports that revise one complaint; the later export was read first.
    text = "complaint_id,date_received,company\n5,2020-01-02,{}\n"
    exports = spark.createDataFrame([(2, "b", dt.datetime(2022, 1, 1), text.format("new")), (3, "a", dt.datetime(2021, 1, 1), text.format("old"))], EXPORTS)
    complaints = spark.createDataFrame([(5, None, "stored")], "complaint_id BIGINT, date_received DATE, company STRING")
    complaints = complaints.select("*", *[F.lit(None).cast("string").alias(c) for c in FIELDS[3:]])
    assert [r["company"] for r in X.merge_exports(complaints, X.parse_exports(exports)).collect()] == ["new"]
