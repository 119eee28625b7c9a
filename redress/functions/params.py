"""Request-parameter handling shared by the ranking and summary routes.

Raw values arrive as text. A value is used when, trimmed, it is an optional
sign followed by ASCII digits; anything else falls back to the default. The
result is then clamped to the allowed range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from redress.functions.text import unicode_trim

PAGE_LIMIT_DEFAULT = 8
PAGE_LIMIT_RANGE = (1, 50)
PAGE_OFFSET_DEFAULT = 0
PAGE_OFFSET_RANGE = (0, 10_000)
NARRATIVE_LIMIT_DEFAULT = 15
NARRATIVE_LIMIT_RANGE = (1, 50)


def clamp(value: int, low: int, high: int) -> int:
    return max(low, min(high, value))


def parse_int(raw: str | int | None, default: int, low: int, high: int) -> int:
    """Driver-side version for function arguments."""
    if raw is None:
        return clamp(default, low, high)
    if isinstance(raw, int):
        return clamp(raw, low, high)
    text = str(raw).strip()
    body = text[1:] if text[:1] in "+-" else text
    if body and body.isascii() and body.isdigit():
        return clamp(int(text), low, high)
    return clamp(default, low, high)


def parse_int_column(raw: Column, default: int, low: int, high: int) -> Column:
    """Column version: parse, fall back to the default, then clamp."""
    trimmed = unicode_trim(raw)
    ok = trimmed.rlike(r"^[+-]?[0-9]+$")
    # Very long digit strings overflow; clamp them by sign instead of failing.
    digits = F.regexp_replace(trimmed, r"^[+-]", "")
    too_long = F.length(F.regexp_replace(digits, "^0+", "")) > 9
    negative = trimmed.startswith("-")
    parsed = F.when(~ok | raw.isNull(), F.lit(default)).when(
        too_long, F.when(negative, F.lit(low)).otherwise(F.lit(high))
    ).otherwise(trimmed.try_cast("int"))
    return F.least(F.greatest(parsed, F.lit(low)), F.lit(high)).cast("int")
