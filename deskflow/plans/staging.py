"""Staging: type, normalise, then drop rows that are identical after cleaning.

Each raw table gets a rule per column (strict or lenient cast, trim, lower-case,
blank-to-null) followed by a whole-row ``distinct``. Rows that share a key but differ
anywhere all survive; later layers rely on that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from deskflow.functions.expr import (
    blank_to_null,
    lenient_int,
    parse_time,
    strict_bool,
    strict_int,
    trimmed,
)
from deskflow.operators.sequence import ROWS_PER_TASK, chunk_of, frequent_keys
from deskflow.sources.buckets import Layout, placed


def _strict64(c: str, t: DataType) -> Column:
    return strict_int(c, t, 64)


def _strict32(c: str, t: DataType) -> Column:
    return strict_int(c, t, 32)


def _lenient(c: str, t: DataType) -> Column:
    return lenient_int(c, t)


def _time(c: str, t: DataType) -> Column:
    return parse_time(c, t)


def _text(c: str, t: DataType) -> Column:
    return trimmed(F.col(c).cast("string"))


def _lower_text(c: str, t: DataType) -> Column:
    return F.lower(trimmed(F.col(c).cast("string")))


def _blank_null(c: str, t: DataType) -> Column:
    return blank_to_null(F.col(c).cast("string"))


def _blank_null_lower(c: str, t: DataType) -> Column:
    return F.lower(blank_to_null(F.col(c).cast("string")))


def _bool(c: str, t: DataType) -> Column:
    return strict_bool(c, t)


# (staged name, raw name, rule), in staged column order.
ACCOUNT_RULES = [
    ("instance", "instance", _strict64),
    ("account_id", "account_id", _strict64),
    ("account_name", "account_name", _text),
    ("timezone", "timezone", _text),
    ("business_open_hour", "business_open_hour", _strict32),
    ("business_close_hour", "business_close_hour", _strict32),
]

AGENT_RULES = [
    ("agent_record_id", "id", _strict64),
    ("account_id", "account_id", _lenient),
    ("instance", "instance", _strict64),
    ("user_id", "user_id", _strict64),
    ("agent_name", "agent_name", _text),
    ("agent_role", "agent_role", _lower_text),
    ("created_at_utc", "created_at", _time),
    ("updated_at_utc", "updated_at", _time),
    ("active_at_utc", "active_at", _time),
    ("auto_offline", "auto_offline", _bool),
    ("is_ai_agent", "is_ai_agent", _bool),
]

CONVERSATION_RULES = [
    ("conversation_id", "id", _strict64),
    ("instance", "instance", _strict64),
    ("account_id", "account_id", _strict64),
    ("inbox_id", "inbox_id", _strict64),
    ("inbox_name", "inbox_name", _text),
    ("team_name", "team_name", _text),
    ("current_assignee_id", "assignee_id", _lenient),
    ("display_id", "display_id", _strict64),
    ("contact_id", "contact_id", _strict64),
    ("contact_inbox_id", "contact_inbox_id", _strict64),
    ("status", "status", _lower_text),
    ("cached_label_list", "cached_label_list", _blank_null),
    ("resolution_level", "resolution_level", _blank_null_lower),
    ("conversation_uuid", "uuid", _text),
    ("created_at_utc", "created_at", _time),
    ("updated_at_utc", "updated_at", _time),
    ("contact_last_seen_at_utc", "contact_last_seen_at", _time),
    ("agent_last_seen_at_utc", "agent_last_seen_at", _time),
    ("assignee_last_seen_at_utc", "assignee_last_seen_at", _time),
    ("first_reply_created_at_utc", "first_reply_created_at", _time),
    ("first_human_reply_created_at_utc", "first_human_reply_created_at", _time),
]

EVENT_RULES = [
    ("event_id", "id", _strict64),
    ("event_type", "event_type", _lower_text),
    ("account_id", "account_id", _strict64),
    ("inbox_id", "inbox_id", _strict64),
    ("user_id", "user_id", _lenient),
    ("conversation_id", "conversation_id", _strict64),
    ("created_at_utc", "created_at", _time),
    ("updated_at_utc", "updated_at", _time),
    ("instance", "instance", _strict64),
]

# Lenient columns per raw table: (raw name, rule), as checked by the quarantine report.
LENIENT_COLUMNS = {
    "agents": [(raw, rule) for _, raw, rule in AGENT_RULES if rule in (_lenient, _time)],
    "support_conversations": [(raw, rule) for _, raw, rule in CONVERSATION_RULES if rule in (_lenient, _time)],
    "conversation_events": [(raw, rule) for _, raw, rule in EVENT_RULES if rule in (_lenient, _time)],
}

# Strict columns per raw table: (raw name, kind), kind being 'int' or 'bool'.
STRICT_COLUMNS = {
    "accounts": [(raw, "int") for _, raw, rule in ACCOUNT_RULES if rule in (_strict64, _strict32)],
    "agents": [(raw, "int" if rule is not _bool else "bool") for _, raw, rule in AGENT_RULES if rule in (_strict64, _bool)],
    "support_conversations": [(raw, "int") for _, raw, rule in CONVERSATION_RULES if rule is _strict64],
    "conversation_events": [(raw, "int") for _, raw, rule in EVENT_RULES if rule is _strict64],
}

CONVERSATION_KEY = ["instance", "account_id", "conversation_id"]
EVENT_CHUNK = "_time_chunk"
DEFAULT_CHUNK_SECONDS = 3600


def conform(df: DataFrame, rules) -> DataFrame:
    """Apply the column rules; raw columns missing from ``df`` stage as null."""
    schema = df.schema
    names = set(schema.fieldNames())
    cols = []
    for out, raw, rule in rules:
        if raw in names:
            cols.append(rule(raw, schema[raw].dataType).alias(out))
        else:
            cols.append(F.lit(None).alias(out))
    return df.select(*cols)


def stg_accounts(accounts: DataFrame) -> DataFrame:
    return conform(accounts, ACCOUNT_RULES).distinct()


def stg_agents(agents: DataFrame) -> DataFrame:
    return conform(agents, AGENT_RULES).distinct()


def stg_conversations(conversations: DataFrame) -> DataFrame:
    return conform(conversations, CONVERSATION_RULES).distinct()


def frequent_conversations(events: DataFrame, rows: int = ROWS_PER_TASK) -> list[int]:
    """Which conversations of raw events hold so many that their timeline is cut into chunks."""
    wanted = [rule for rule in EVENT_RULES if rule[0] in CONVERSATION_KEY]
    return frequent_keys(conform(events, wanted), CONVERSATION_KEY, rows)


def stg_conversation_events_chunked(
    events: DataFrame, cut: Sequence[int], chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """Staged events plus the time chunk used to order very long conversations in parallel.

    ``cut`` comes from :func:`frequent_conversations`. Rows are hash-partitioned on (conversation key,
    chunk) before the distinct. That partitioning already satisfies the distinct (the chunk is a
    function of the row) and the timeline window, so the events are shuffled once up to the journey
    intervals, and a conversation with a large share of all events still spreads over many tasks.
    """
    staged = conform(events, EVENT_RULES)
    chunk = chunk_of(CONVERSATION_KEY, cut, "created_at_utc", "event_id", chunk_seconds)
    return staged.select("*", chunk.alias(EVENT_CHUNK)).repartition(*CONVERSATION_KEY, EVENT_CHUNK).distinct()


def stg_conversation_events(events: DataFrame) -> DataFrame:
    return conform(events, EVENT_RULES).distinct()


def chunk_staged_events(
    stg_events: DataFrame, cut: Sequence[int] | None = None, chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    time_col: str = "created_at_utc", layout: Layout | None = None,
) -> DataFrame:
    """Already staged (distinct) events with their time chunk, partitioned for the timeline.

    With ``layout``, partitioned so that results can be stored in its buckets without another shuffle.
    """
    cut = frequent_keys(stg_events, CONVERSATION_KEY) if cut is None else cut
    chunk = chunk_of(CONVERSATION_KEY, cut, time_col, "event_id", chunk_seconds)
    chunked = stg_events.select("*", chunk.alias(EVENT_CHUNK))
    if layout:
        return placed(chunked, layout, [*CONVERSATION_KEY, EVENT_CHUNK])
    return chunked.repartition(*CONVERSATION_KEY, EVENT_CHUNK)
