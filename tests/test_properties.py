"""Property tests: column expressions agree with plain-Python statements of the same rules
on random Unicode text. Each example is a batch of strings evaluated in one Spark job."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from redress.functions.params import parse_int, parse_int_column
from redress.functions.text import clean_text, is_blank, truncate_utf8, word_count
from redress.operators.uploads import is_strict_base64, sanitize_filename, strict_base64_size

# Text drawn from all of Unicode except surrogates, plus characters the rules single out.
SPECIAL = st.sampled_from(["/", "\\", ".", "_", "-", " ", "\t", "\n", " ", "　", "\x1c", "é", "😀", "日"])
TEXT = st.lists(st.one_of(st.characters(blacklist_categories=("Cs",)), SPECIAL), max_size=40).map("".join)
BATCH = st.lists(TEXT, min_size=1, max_size=60)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def python_clean(text):
    return " ".join(text.split())


SAFE_NAMES = {
    "report.pdf": "report.pdf",
    "a/b/c.txt": "c.txt",
    "my file (1).pdf": "my_file__1_.pdf",
    "..hidden..": "hidden",
    "C:\\docs\\é.png": "C__docs__.png",
    "日本": "upload",
    "folder/": "upload",
    "": "upload",
    "x" * 250: "x" * 200,
}


def test_safe_names(spark):
    assert evaluate(spark, list(SAFE_NAMES), sanitize_filename) == list(SAFE_NAMES.values())


@SETTINGS
@given(BATCH)
def test_safe_names_hold_safe_characters_only(spark, values):
    names = evaluate(spark, values, sanitize_filename)
    assert all(re.fullmatch(r"[A-Za-z0-9._-]{1,200}", n) and n[0] not in "._" for n in names)


@SETTINGS
@given(BATCH, st.integers(min_value=0, max_value=30))
def test_truncate_is_longest_whole_character_prefix(spark, values, budget):
    got = evaluate(spark, values, lambda c: truncate_utf8(c, budget))
    assert got == [v.encode("utf-8")[:budget].decode("utf-8", errors="ignore") for v in values]


@SETTINGS
@given(BATCH)
def test_cleaning_and_word_count(spark, values):
    assert evaluate(spark, values, clean_text) == [python_clean(v) for v in values]
    assert evaluate(spark, values, word_count) == [len(v.split()) for v in values]
    assert evaluate(spark, values, is_blank) == [v.strip() == "" for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT, st.integers(-10**12, 10**12).map(str),
                          st.integers(-100, 100).map(lambda n: f" {n:+d}\t")), min_size=1, max_size=60))
def test_parameter_parsing(spark, values):
    assert evaluate(spark, values, lambda c: parse_int_column(c, 8, 1, 50)) == [parse_int(v, 8, 1, 50) for v in values]


@SETTINGS
@given(st.lists(st.binary(max_size=30), min_size=1, max_size=40), st.lists(TEXT, max_size=20))
def test_strict_base64_size(spark, payloads, junk):
    import base64

    values = [base64.b64encode(p).decode() for p in payloads] + junk
    sizes = evaluate(spark, values, strict_base64_size)
    strict = evaluate(spark, values, is_strict_base64)
    for v, size, ok in zip(values, sizes, strict):
        expected_ok = re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", v) is not None and len(v) % 4 == 0
        assert ok == expected_ok
        if expected_ok:
            assert size == len(base64.b64decode(v))
        else:
            assert size is None
