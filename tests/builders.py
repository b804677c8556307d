"""Builders for small raw tables in the exporter's layout (ids as integers, times as text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskflow.sources.tables import RawTables

ACCOUNT_SCHEMA = (
    "instance bigint, account_id bigint, account_name string, timezone string, "
    "business_open_hour int, business_close_hour int"
)
AGENT_SCHEMA = (
    "id bigint, account_id string, instance bigint, user_id bigint, agent_name string, agent_role string, "
    "created_at string, updated_at string, active_at string, auto_offline boolean, is_ai_agent boolean"
)
CONVERSATION_SCHEMA = (
    "id bigint, instance bigint, account_id bigint, inbox_id bigint, inbox_name string, team_name string, "
    "assignee_id string, display_id bigint, contact_id bigint, contact_inbox_id bigint, status string, "
    "cached_label_list string, resolution_level string, uuid string, created_at string, updated_at string, "
    "contact_last_seen_at string, agent_last_seen_at string, assignee_last_seen_at string, "
    "first_reply_created_at string, first_human_reply_created_at string"
)
EVENT_SCHEMA = (
    "id bigint, event_type string, account_id bigint, inbox_id bigint, user_id string, conversation_id bigint, "
    "created_at string, updated_at string, instance bigint"
)

DAY = "2025-01-01"


def at(clock: str | None) -> str | None:
    """Time text on the fixture day, such as at('10:00') or at('13:00:00.900')."""
    if clock is None:
        return None
    if clock.count(":") == 1:
        clock += ":00"
    if "." not in clock:
        clock += ".000"
    return f"{DAY} {clock}"


def account(instance, account_id, name="Acme", tz="UTC", open_h=8, close_h=18):
    return (instance, account_id, name, tz, open_h, close_h)


def agent(record_id, instance, user_id, name, is_ai, role="agent", account_id=""):
    return (record_id, account_id, instance, user_id, name, role, at("08:00"), at("08:00"), at("08:00"), False, is_ai)


def conversation(conv_id, instance, account_id, status, level, created, first_reply=None, first_human_reply=None,
                 inbox_id=1, team="Support", labels=None, contact_id=None, updated="same", assignee=""):
    return (
        conv_id, instance, account_id, inbox_id, f"Inbox {inbox_id}", team, assignee, conv_id, contact_id or conv_id,
        contact_id or conv_id, status, labels, level, f"uuid-{instance}-{account_id}-{conv_id}", at(created),
        at(created if updated == "same" else updated), None, None, None, at(first_reply), at(first_human_reply),
    )


def event(event_id, instance, account_id, conv_id, clock, event_type, user=None, inbox_id=1, updated=None):
    return (event_id, event_type, account_id, inbox_id, None if user is None else str(user), conv_id, at(clock),
            at(updated or clock), instance)


def raw_tables(spark: SparkSession, accounts, agents, conversations, events) -> RawTables:
    def df(rows, schema) -> DataFrame:
        return spark.createDataFrame(rows, schema)

    return RawTables(
        accounts=df(accounts, ACCOUNT_SCHEMA),
        agents=df(agents, AGENT_SCHEMA),
        conversations=df(conversations, CONVERSATION_SCHEMA),
        conversation_events=df(events, EVENT_SCHEMA),
    )
