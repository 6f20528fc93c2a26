"""Column expressions that validate and split tab-separated log lines.

All of it is built-in Spark SQL, so it stays inside whole-stage code
generation.  Regexes are anchored with ``\\A`` and ``\\z``: ``$`` would also
match before a final carriage return, which must stay part of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text: a 64-bit integer key (optional minus, ASCII digits).
INTEGER_TEXT = r"\A-?[0-9]+\z"

# A decimal number equal to 0 or 1, surrounded by any number of spaces: 1 with an
# optional plus sign, leading zeros and zero fraction; or a signed zero in any
# of its decimal spellings (0, 00, 0., .0, -0.000, ...). The text decides, not its value as a double,
# which would round 1.00000000000000000001 to 1.
BINARY_LABEL_TEXT = r" *(\+?0*1(\.0*)?|[+-]?(0+(\.0*)?|\.0+)) *"
# A whole valid timestamped line: integer key, tab, 0/1 label, then a tab or the end.
VALID_TIMESTAMPED_LINE = r"\A-?[0-9]+\t" + BINARY_LABEL_TEXT + r"(\t|\z)"
# A whole valid untimed line: 0/1 label, then a tab or the end.
VALID_UNTIMED_LINE = r"\A" + BINARY_LABEL_TEXT + r"(\t|\z)"

# Quarantine reasons, in the order they are checked.
REASON_EMPTY = "empty"
REASON_TOO_FEW = "too_few_fields"
REASON_BAD_TIMESTAMP = "bad_timestamp"
REASON_BAD_LABEL = "bad_label"


def strip_trailing_tabs(value: Column) -> Column:
    """Drop every tab at the very end of the text (missing trailing features)."""
    return F.regexp_replace(value, r"\t+\z", "")


def split_fields(value: Column) -> Column:
    """Trailing tabs removed, then split at every tab; inner empty fields are kept."""
    return F.split(strip_trailing_tabs(value), "\t", -1)


def int64_or_null(text: Column) -> Column:
    """The text as BIGINT when it is an optional minus and digits fitting 64 bits, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def binary_label_or_null(text: Column) -> Column:
    """0.0 or 1.0 when the text, spaces trimmed, is a decimal number equal to 0 or 1, else null."""
    return F.when(text.rlike(r"\A" + BINARY_LABEL_TEXT + r"\z"), F.btrim(text, F.lit(" ")).try_cast("double"))


def timestamped_line(value: Column) -> dict[str, Column]:
    """Typed parts and the first failure reason of a ``ts \\t label \\t f0 ...`` line."""
    parts = split_fields(value)
    n = F.size(parts)
    ts = int64_or_null(F.get(parts, 0))
    label = binary_label_or_null(F.get(parts, 1))
    reason = (
        F.when(strip_trailing_tabs(value) == "", F.lit(REASON_EMPTY))
        .when(n < 2, F.lit(REASON_TOO_FEW))
        .when(ts.isNull(), F.lit(REASON_BAD_TIMESTAMP))
        .when(label.isNull(), F.lit(REASON_BAD_LABEL))
    )
    fields = F.slice(parts, 3, F.greatest(n - 2, F.lit(0)))
    return {"parts": parts, "ts_ms": ts, "label": label, "fields": fields, "reason": reason}


def untimed_line(value: Column) -> dict[str, Column]:
    """Typed parts and the first failure reason of a ``label \\t f0 ...`` line."""
    parts = split_fields(value)
    n = F.size(parts)
    label = binary_label_or_null(F.get(parts, 0))
    reason = F.when(strip_trailing_tabs(value) == "", F.lit(REASON_EMPTY)).when(label.isNull(), F.lit(REASON_BAD_LABEL))
    fields = F.slice(parts, 2, F.greatest(n - 1, F.lit(0)))
    return {"parts": parts, "label": label, "fields": fields, "reason": reason}


def is_valid_timestamped(value: Column) -> Column:
    """Cheap single-pass validity test, equal to ``timestamped_line(value)["reason"].isNull()``."""
    ts_text = F.substring_index(value, "\t", 1)
    return value.rlike(VALID_TIMESTAMPED_LINE) & ts_text.try_cast("bigint").isNotNull()


def is_valid_untimed(value: Column) -> Column:
    """Cheap single-pass validity test, equal to ``untimed_line(value)["reason"].isNull()``."""
    return value.rlike(VALID_UNTIMED_LINE)


def first_minute_after(ts_ms: Column, interval_ms: int) -> Column:
    """The first cutoff at which a row at ``ts_ms`` counts: the next multiple strictly after it."""
    return F.floor(ts_ms / F.lit(interval_ms)).cast("bigint") * F.lit(interval_ms) + F.lit(interval_ms)


def ceil_to_interval(ts_ms: Column, interval_ms: int) -> Column:
    """Smallest multiple of ``interval_ms`` at or above ``ts_ms`` (exact multiples map to themselves)."""
    return ts_ms + F.pmod(-ts_ms, F.lit(interval_ms))
