"""Text expressions and request parameters on small hand-made rows, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from redress.functions.params import parse_int, parse_int_column
from redress.functions.text import clean_text, is_blank, truncate_utf8, word_count


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_truncate_utf8_keeps_whole_characters(spark):
    values = ["abcd", "abcé", "a€b", "ab€", "a😀", "😀a", "", None]
    assert one_col(spark, values, lambda c: truncate_utf8(c, 4)) == ["abcd", "abc", "a€", "ab", "a", "😀", "", None]


def test_truncate_utf8_is_longest_prefix(spark):
    text = "é€😀a" * 50
    for budget in range(0, 40):
        got = one_col(spark, [text], lambda c: truncate_utf8(c, budget))[0]
        want = text.encode("utf-8")[:budget].decode("utf-8", errors="ignore")
        assert got == want


def test_clean_text_and_word_count(spark):
    values = ["  a\tb\n\nc  ", "x\u00a0\u3000y", "\u3000 \t", "", None, "one"]
    assert one_col(spark, values, clean_text) == ["a b c", "x y", "", "", None, "one"]
    assert one_col(spark, values, word_count) == [3, 2, 0, 0, 0, 1]


def test_clean_text_is_idempotent(spark):
    values = ["  a\tb\n\nc  ", "x\u00a0\u3000y", "\u2028z\u2029"]
    once = one_col(spark, values, clean_text)
    assert one_col(spark, once, clean_text) == once


def test_blank_counts_unicode_space_and_separators(spark):
    values = ["", " \t\n", "\u00a0\u3000", "\x1c\x1f", "a", " x ", None]
    assert one_col(spark, values, is_blank) == [True, True, True, True, False, False, True]


@pytest.mark.parametrize(
    "raw,expected",
    [(None, 8), ("abc", 8), ("2.5", 8), ("0", 1), ("999", 50), (" 12 ", 12), ("-3", 1), ("+7", 7),
     ("99999999999999999999", 50)],
)
def test_limit_parsing(spark, raw, expected):
    assert parse_int(raw, 8, 1, 50) == expected
    assert one_col(spark, [raw], lambda c: parse_int_column(c, 8, 1, 50)) == [expected]


def test_offset_parsing(spark):
    values = ["-1", "99999", "x", None, "10"]
    assert one_col(spark, values, lambda c: parse_int_column(c, 0, 0, 10000)) == [0, 10000, 0, 0, 10]
