"""Loose-file sources and parameterised queries. File contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from redress.sources.files import read_complaints_csv, read_documents, stored_documents
from redress.sources.landing import read_result_objects
from redress.sources.objects import list_objects, read_objects, write_objects
from redress.sources.tables import query_tables


def test_read_complaints_csv(spark, tmp_path):
    text = ("complaint_id,date_received,company,product,issue,state,timely_response,narrative\n"
            '1,2020-01-02,"Acme, Inc.",P,I,NY,Yes,"He said ""no""\nthen left"\n'
            "x,2020-13-01,B,P,I,N/A,NA,\n")
    path = tmp_path / "export.csv"
    path.write_text(text)
    rows = read_complaints_csv(spark, str(path)).orderBy("company").collect()
    assert rows[0]["complaint_id"] == 1 and rows[0]["date_received"] == dt.date(2020, 1, 2)
    assert rows[0]["company"] == "Acme, Inc." and rows[0]["narrative"] == 'He said "no"\nthen left'
    assert rows[1]["complaint_id"] is None and rows[1]["date_received"] is None
    assert rows[1]["state"] is None and rows[1]["timely_response"] is None and rows[1]["narrative"] is None


def test_csv_columns_are_found_by_name(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("Company,extra,complaint_id\nAcme,1,7\n")
    row = read_complaints_csv(spark, str(path)).first()
    assert (row["complaint_id"], row["company"], row["date_received"]) == (7, "Acme", None)


def test_every_csv_file_has_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("complaint_id,company\n1,A\n")
    (tmp_path / "b.csv").write_text('\ufeff"Company",x,complaint_id,narrative\n" B\r\n""b""",0,2,nan\n', newline="")
    rows = read_complaints_csv(spark, str(tmp_path)).orderBy("complaint_id").collect()
    assert [(r["complaint_id"], r["company"], r["narrative"]) for r in rows] == [(1, "A", None), (2, ' B\r\n"b"', None)]


def test_stored_documents_leave_out_results(spark, tmp_path):
    objects = [("incoming/A.txt", b"1"), ("incoming/a.txt", b""), ("incoming/a.txt.json", b"{}"), ("results/a.txt.json", b"{}")]
    assert write_objects(spark.createDataFrame(objects, "key string, content binary"), str(tmp_path)) == 4
    found = {r["key"]: (r["filename"], r["n_bytes"], r["sha256"]) for r in stored_documents(spark, str(tmp_path)).collect()}
    assert found == {k: (k.split("/")[1], len(c), hashlib.sha256(c).hexdigest()) for k, c in objects[:3]}


def test_read_loose_documents(spark, tmp_path):
    for key in ("incoming/a.txt", "results/a.txt.json"):
        (tmp_path / key).parent.mkdir()
        (tmp_path / key).write_bytes(b"hello\n")
    docs = read_documents(spark, str(tmp_path), loose_files=True).collect()
    assert [(d["filename"], d["key"], bytes(d["content"])) for d in docs] == [("a.txt", "incoming/a.txt", b"hello\n")]


def test_query_tables_binds_values(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    sql = "SELECT COUNT(*) AS n FROM complaints WHERE company = :company"
    assert query_tables(spark, tables_dir, sql, {"company": "x' OR '1'='1"}).first()["n"] == 0
    assert query_tables(spark, tables_dir, sql, {"company": "MERIDIAN INFORMATION SOLUTIONS INC."}).first()["n"] > 0


def test_stores_are_listed_level_by_level(spark, tmp_path):
    keys = [f"a{i}/b{j}/c{k}.txt" for i in range(3) for j in range(3) for k in range(4)] + ["top.txt", "A0/b0/c0.txt", "é %20?.txt"]
    for key in [*keys, ".hidden/x", "a0/_temporary/x", "a0/.y"]:
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_text("" if key == "top.txt" else key)
    listed = {r["key"]: r["length"] for r in list_objects(spark, str(tmp_path)).collect()}
    assert listed == {key: 0 if key == "top.txt" else len(key.encode()) for key in keys}
    assert {r["key"]: r["content"].decode() for r in read_objects(spark, f"file://{tmp_path}").collect()} == {key: "" if key == "top.txt" else key for key in keys}


def test_a_store_that_does_not_exist_yet(spark, tmp_path):
    assert read_objects(spark, str(tmp_path / "none")).collect() == []
    assert read_result_objects(spark, str(tmp_path / "none")).collect() == []
