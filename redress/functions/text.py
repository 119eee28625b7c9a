"""Column expressions for narrative and document text.

All of these are built-in Spark expressions (JVM side, no Python per row).
White space follows Python's ``str.isspace``: the Unicode White_Space
property plus the separators U+001C to U+001F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character, Unicode aware (Java regex with UNICODE_CHARACTER_CLASS).
WS = r"[\s\x{1c}-\x{1f}]"
NON_WS = r"[^\s\x{1c}-\x{1f}]"
UNICODE = "(?U)"

# Sentence pieces: text up to and including a terminator, or the rest of the text.
SENTENCE_PATTERN = r"[^.!?]*[.!?]|[^.!?]+\z"
LINE_SENTENCE_PATTERN = r"[^.!?\n]*[.!?\n]|[^.!?\n]+\z"
# A word: a run of Unicode letters, digits and underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
LETTER_RUN_PATTERN = r"\p{L}+"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Strip Unicode white space from both ends."""
    return F.regexp_replace(_c(c), f"{UNICODE}^{WS}+|{WS}+$", "")


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(~_c(c).rlike(f"{UNICODE}{NON_WS}"), F.lit(True))


def clean_text(c: Column | str) -> Column:
    """Collapse every run of white space to one space and trim both ends; null stays null."""
    collapsed = F.regexp_replace(_c(c), f"{UNICODE}{WS}+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def word_count(c: Column | str) -> Column:
    """Number of maximal non-white-space runs; 0 for null or blank text."""
    return F.coalesce(F.regexp_count(_c(c), F.lit(f"{UNICODE}{NON_WS}+")), F.lit(0)).cast("int")


def utf8_length(c: Column | str) -> Column:
    return F.octet_length(_c(c)).cast("int")


def truncate_utf8(c: Column | str, max_bytes: int) -> Column:
    """Longest prefix of whole characters whose UTF-8 encoding fits in ``max_bytes``.

    The byte prefix is cut at ``max_bytes``, ``max_bytes - 1``, ... ``max_bytes - 3``;
    the longest cut that is valid UTF-8 ends on a character boundary. Text
    within the budget is returned unchanged.
    """
    col = _c(c)
    raw = col.cast("binary")
    cuts = [
        F.try_validate_utf8(F.substring(raw, 1, max(max_bytes - k, 0)).cast("string"))
        for k in range(4)
    ]
    return F.when(col.isNull(), F.lit(None).cast("string")).when(
        F.octet_length(col) <= max_bytes, col
    ).otherwise(F.coalesce(*cuts, F.lit("")))


def prefix_chars(c: Column | str, n: int) -> Column:
    """First ``n`` code points."""
    return F.substring(_c(c), 1, n)


def sentences(c: Column | str, line_breaks: bool = False) -> Column:
    """Array of sentence pieces ending in '.', '!' or '?' (and optionally a line feed)."""
    pattern = LINE_SENTENCE_PATTERN if line_breaks else SENTENCE_PATTERN
    return F.regexp_extract_all(_c(c), F.lit(pattern), 0)


def words_lower(c: Column | str) -> Column:
    """Array of lower-cased word tokens."""
    return F.regexp_extract_all(F.lower(_c(c)), F.lit(WORD_PATTERN), 0)


def letter_runs(c: Column | str) -> Column:
    """Array of maximal runs of Unicode letters."""
    return F.regexp_extract_all(_c(c), F.lit(LETTER_RUN_PATTERN), 0)


def year_month(c: Column | str) -> Column:
    """Calendar month of a date as yyyy-MM text."""
    return F.date_format(_c(c), "yyyy-MM")


def single_json_object(text: Column, fields: str) -> Column:
    """The JSON object that ``text`` consists of, as a struct of ``fields``; null for any other text.

    Spark's parser stops after the first value, so text behind it would pass
    unseen. The object is therefore read as the first of two array elements,
    the second of which is a value that no text can foresee.
    """
    seal = F.xxhash64(text).cast("string")
    sealed = F.concat(F.lit("["), text, F.lit(', {"_seal": "'), seal, F.lit('"}]'))
    both = F.from_json(sealed, f"array<struct<{fields}, _seal string>>", {"allowSingleQuotes": "false"})
    whole = (F.size(both) == 2) & (F.try_element_at(both, F.lit(2))["_seal"] == seal)
    return F.when(whole, F.try_element_at(both, F.lit(1)))
