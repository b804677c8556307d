"""Column expressions with exactly defined semantics.

Every helper returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation and behaves the same whatever the session's time zone
or ANSI setting is:

* times are ``timestamp_ntz`` (wall-clock UTC) and durations are computed with
  ``timestampdiff`` on those values, which never consults a time zone;
* strict casts raise through ``raise_error`` instead of relying on ANSI mode;
* lenient casts go through an explicit pattern, so ``'12.0'`` reads as 12 and
  ``'12.5'`` or ``'N/A'`` read as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

# The four event types that drive the journey; anything else is kept but counted as unknown.
EVENT_CREATED = "conversation_created"
EVENT_ASSIGNMENT = "conversation_assignment_changed"
EVENT_RESOLVED = "conversation_resolved"
EVENT_OPENED = "conversation_opened"
KNOWN_EVENT_TYPES = (EVENT_CREATED, EVENT_ASSIGNMENT, EVENT_RESOLVED, EVENT_OPENED)

# Accepted time text: 'YYYY-MM-DD HH:MM:SS' with an optional fraction; the calendar check
# (no 30 February, no hour 24) is left to the cast.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
# Integer text, or an integral decimal such as '12.0', with optional outer spaces.
INTEGER_TEXT_PATTERN = r"^\s*[+-]?\d+(\.0*)?\s*$"
STRICT_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Characters removed by ``trimmed``: ordinary and no-break spaces, not tabs.
_TRIM_CHARS = "  "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Remove outer spaces (ordinary and no-break), keep case and inner text."""
    return F.btrim(_col(c), F.lit(_TRIM_CHARS))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with the empty string turned into null."""
    return F.nullif(trimmed(c), F.lit(""))


def parse_time(c: str | Column, source_type: DataType | None = None) -> Column:
    """Lenient time: text in the accepted form naming a real calendar time, else null.

    Typed inputs (from Parquet or an inferring reader) are converted without parsing.
    """
    col = _col(c)
    if isinstance(source_type, TimestampNTZType):
        return col
    if isinstance(source_type, (TimestampType, DateType)):
        return col.cast("timestamp_ntz")
    text = col.cast("string")
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def lenient_int(c: str | Column, source_type: DataType | None = None) -> Column:
    """Lenient 64-bit integer: an integer or integral decimal text, else null."""
    col = _col(c)
    if isinstance(source_type, IntegralType):
        return col.cast("bigint")
    if isinstance(source_type, NumericType):
        # Not by way of text, which turns large values into an exponent form.
        return F.when(col == F.floor(col), col.try_cast("bigint"))
    text = col.cast("string")
    return F.when(
        text.rlike(INTEGER_TEXT_PATTERN),
        F.regexp_extract(text, r"^\s*([+-]?\d+)", 1).try_cast("bigint"),
    )


def strict_int(c: str, source_type: DataType | None = None, bits: int = 64) -> Column:
    """Strict integer: null stays null, anything unreadable fails the job when evaluated."""
    target = "bigint" if bits == 64 else "int"
    col = F.col(c)
    if isinstance(source_type, IntegralType):
        return col.cast(target)
    text = col.cast("string")
    if isinstance(source_type, NumericType):
        value, readable = col.try_cast(target), col == F.floor(col)
    else:
        value, readable = F.btrim(text).try_cast(target), text.rlike(STRICT_INTEGER_PATTERN)
    return F.when(col.isNull(), F.lit(None).cast(target)).when(
        readable & value.isNotNull(), value
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"unreadable integer in strict column {c}: "), text)).cast(target)
    )


def strict_bool(c: str, source_type: DataType | None = None) -> Column:
    """Strict boolean: true/false in any case, null stays null, anything else fails the job."""
    col = F.col(c)
    if isinstance(source_type, BooleanType):
        return col
    text = F.lower(F.btrim(col.cast("string")))
    return F.when(col.isNull(), F.lit(None).cast("boolean")).when(
        text == "true", F.lit(True)
    ).when(text == "false", F.lit(False)).otherwise(
        F.raise_error(F.concat(F.lit(f"unreadable boolean in strict column {c}: "), text)).cast("boolean")
    )


def is_strict_int_text(c: str | Column) -> Column:
    """True when text reads as a strict integer (used to quarantine instead of failing)."""
    text = _col(c).cast("string")
    return text.rlike(STRICT_INTEGER_PATTERN) & F.btrim(text).try_cast("bigint").isNotNull()


def is_strict_bool_text(c: str | Column) -> Column:
    text = F.lower(F.btrim(_col(c).cast("string")))
    return text.isin("true", "false")


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since 1970 of a ``timestamp_ntz``, without any time zone."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(c)).cast("decimal(38,0)")
    # Exact decimal division, floored, so times before 1970 round down too.
    return F.floor(micros / F.lit(1_000_000).cast("decimal(38,0)")).cast("bigint")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minutes from ``start`` to ``end``: whole-second boundaries crossed, divided by 60.

    Fractions of a second are dropped from both ends before subtracting, so 00.900 to
    01.100 is one second. Null if either end is null. The result is a double.
    """
    return (epoch_seconds(end) - epoch_seconds(start)).cast("double") / F.lit(60.0)


def avg_minutes(c: str | Column) -> Column:
    """Mean of a minutes column whose values are whole seconds divided by 60.

    The seconds are summed as exact integers and divided once, so the mean does not
    depend on how rows are split into partitions or in which order partial sums merge.
    """
    col = _col(c)
    seconds = F.round(col * F.lit(60.0), 0).cast("bigint")
    return F.sum(seconds).cast("double") / F.count(col).cast("double") / F.lit(60.0)


def hour_floor(c: str | Column) -> Column:
    """The whole UTC hour at or before a ``timestamp_ntz``."""
    col = _col(c)
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))


def round2(c: str | Column) -> Column:
    """Round to two places: round(x * 100) / 100, halves away from zero on the double x * 100."""
    return F.round(_col(c) * F.lit(100.0), 0) / F.lit(100.0) + F.lit(0.0)


def fixed2(c: str | Column) -> Column:
    """Text with exactly two decimals and no grouping, such as 1234.50 or -0.50."""
    return _col(c).cast("decimal(38,2)").cast("string")
