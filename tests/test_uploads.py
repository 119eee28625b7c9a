"""Upload intake on hand-made requests. Bodies and names are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import json
import re

from pyspark.sql import functions as F

from redress.operators import uploads as U

SCHEMA = "upload_id BIGINT, received_at TIMESTAMP, body STRING, is_base64_encoded BOOLEAN"


def requests(spark, bodies):
    rows = []
    for i, (body, wrapped) in enumerate(bodies):
        rows.append((i, None, body, wrapped))
    df = spark.createDataFrame(rows, "upload_id BIGINT, received_at STRING, body STRING, is_base64_encoded BOOLEAN")
    return df.withColumn("received_at", F.current_timestamp())


def body(name, payload):
    return json.dumps({"filename": name, "file_base64": payload})


def outcomes(spark, bodies):
    df = U.upload_outcomes(requests(spark, bodies))
    return {r["upload_id"]: r for r in df.collect()}


def test_filename_sanitising(spark):
    cases = {
        "../../results/x.json": "x.json",
        "my scan (1).png": "my_scan__1_.png",
        "C:\\tmp\\a.pdf": "C__tmp_a.pdf",
        ".hidden": "hidden",
        "...": "upload",
        "dir/": "upload",
        "résumé.pdf": "r_sum_.pdf",
        "a😀b.png": "a_b.png",
        "日本.pdf": "pdf",
        "a" * 199 + ".pdf": "a" * 199 + ".",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "name STRING")
    got = {r[0]: r[1] for r in df.select("name", U.sanitize_filename(F.col("name"))).collect()}
    for raw, safe in cases.items():
        assert got[raw] == safe
    assert got[None] == "upload"


def test_validation_categories_in_order(spark):
    cases = [
        ("not json", None),                                   # 0 upload_failed
        ("[1, 2]", False),                                    # 1 upload_failed: not an object
        ('{"filename": "a.txt"} trailing', None),             # 2 upload_failed: trailing text
        (None, None),                                         # 3 missing_fields: empty body is {}
        (body("", "aGk="), False),                            # 4 missing_fields
        (body("a.txt", ""), False),                           # 5 missing_fields
        (body("...", "aGk="), False),                         # 6 uploaded as 'upload'
        (body("a.txt", "aGk="), False),                       # 7 uploaded, 'hi'
        (body("b.txt", "data:text/plain;base64,aGk="), None), # 8 uploaded, 'hi'
        (body("c.txt", "data:text/plain;base64,"), None),     # 9 uploaded, zero bytes
        (body("d.txt", "aGk"), None),                         # 10 invalid_file_data
        (body("e.txt", "aG k="), None),                       # 11 invalid_file_data
        (body("f.txt", "!!!!"), None),                        # 12 invalid_file_data
        (body("g.txt", "aGk=\n"), None),                      # 13 invalid_file_data
        (base64.b64encode(body("w.txt", "aGk=").encode()).decode(), True),  # 14 uploaded after unwrapping
        ("@@not base64@@", True),                             # 15 upload_failed
    ]
    got = outcomes(spark, cases)
    expected = ["upload_failed", "upload_failed", "upload_failed", "missing_fields", "missing_fields",
                "missing_fields", "uploaded", "uploaded", "uploaded", "uploaded", "invalid_file_data",
                "invalid_file_data", "invalid_file_data", "invalid_file_data", "uploaded", "upload_failed"]
    assert [got[i]["status"] for i in range(len(cases))] == expected
    assert got[6]["filename"] == "upload" and got[6]["key"] == "incoming/upload"
    assert got[9]["n_bytes"] == 0
    contents = {r["upload_id"]: bytes(r["content"]) for r in U.upload_contents(requests(spark, cases)).collect()}
    assert contents == {6: b"hi", 7: b"hi", 8: b"hi", 9: b"", 14: b"hi"}
    assert got[10]["filename"] is None and got[10]["key"] is None


def test_size_limit_is_strictly_over_eight_mebibytes(spark):
    exact = base64.b64encode(b"a" * 8388608).decode()
    over = base64.b64encode(b"a" * 8388609).decode()
    got = outcomes(spark, [(body("ok.txt", exact), False), (body("big.txt", over), False)])
    assert got[0]["status"] == "uploaded" and got[0]["n_bytes"] == 8388608
    assert got[1]["status"] == "file_too_large"


def test_repeated_requests_count_once(spark):
    df = requests(spark, [(body("a.txt", "aGk="), False)])
    doubled = df.unionByName(df)
    assert U.upload_outcomes(doubled).count() == 1


def test_counting_outcomes_shuffles_no_payload(spark, capsys):
    U.upload_rejection_summary(requests(spark, [(body("a.txt", "aGk="), False)])).explain("simple")
    plan = capsys.readouterr().out
    shuffled = re.search(r"Exchange hashpartitioning\(upload_id.*\n.*Aggregate\(.*output=\[(.*?)\]\)|Aggregate\(key=\[upload_id[^\n]*", plan)
    assert shuffled and not re.search("payload|base64|content", shuffled[0])


def test_unpack_keeps_non_string_members_as_json(spark):
    got = U.unpack_envelopes(requests(spark, [('{"filename": 12, "file_base64": {"a": 1}}', None)])).first()
    assert got["readable"] is True and got["filename"] == "12" and got["file_base64"] == '{"a":1}'


def test_decode_reports_size_and_digest(spark):
    env = U.unpack_envelopes(requests(spark, [(body("a", "aGk="), None), (body("b", "aGk"), None)]))
    got = {r["upload_id"]: r for r in U.decode_payloads(env).collect()}
    assert got[0]["valid"] and got[0]["n_bytes"] == 2 and got[0]["sha256"] == hashlib.sha256(b"hi").hexdigest()
    assert not got[1]["valid"] and got[1]["n_bytes"] is None and got[1]["sha256"] is None


def test_nothing_may_follow_body_or_payload(spark):
    good = body("a.txt", "aGk=")
    got = outcomes(spark, [(good, None), (good + "]rest", None), (good + "," + good, None), (body("a.txt", "aGk\n"), None), (body("a.txt", "aGk"), None)])
    assert [got[i]["status"] for i in range(4)] == ["uploaded", "upload_failed", "upload_failed", "invalid_file_data"]
