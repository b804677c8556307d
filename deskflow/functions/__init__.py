"""Column expressions shared by every layer: parsing, durations, rounding and text."""

from deskflow.functions.expr import (
    EVENT_CREATED,
    EVENT_OPENED,
    EVENT_RESOLVED,
    EVENT_ASSIGNMENT,
    KNOWN_EVENT_TYPES,
    TIME_TEXT_PATTERN,
    avg_minutes,
    blank_to_null,
    epoch_seconds,
    fixed2,
    hour_floor,
    lenient_int,
    minutes_between,
    parse_time,
    round2,
    strict_bool,
    strict_int,
    trimmed,
)

__all__ = [
    "EVENT_CREATED",
    "EVENT_OPENED",
    "EVENT_RESOLVED",
    "EVENT_ASSIGNMENT",
    "KNOWN_EVENT_TYPES",
    "TIME_TEXT_PATTERN",
    "avg_minutes",
    "blank_to_null",
    "epoch_seconds",
    "fixed2",
    "hour_floor",
    "lenient_int",
    "minutes_between",
    "parse_time",
    "round2",
    "strict_bool",
    "strict_int",
    "trimmed",
]
