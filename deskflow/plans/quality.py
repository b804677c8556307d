"""Quality checks in long form: (dataset, check_name, check_value).

Each input table is scanned by a single aggregate that computes all of its counts,
then the one-row result is unpivoted. Counts are reported, never enforced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.functions.expr import KNOWN_EVENT_TYPES
from deskflow.plans.journey import STATE_TERMINAL, STATE_UNKNOWN
from deskflow.plans.staging import CONVERSATION_KEY, EVENT_CHUNK


def count_checks(df: DataFrame, dataset: str, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """One aggregate over ``df`` giving one (dataset, check_name, check_value) row per check."""
    agg = df.agg(*[expr.cast("bigint").alias(f"c{i}") for i, (_, expr) in enumerate(checks)])
    stack = F.explode(
        F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").alias("check_value"))
                  for i, (name, _) in enumerate(checks)])
    ).alias("_check")
    return agg.select(stack).select(
        F.lit(dataset).alias("dataset"), F.col("_check.check_name"), F.col("_check.check_value")
    )


def rows() -> Column:
    return F.count(F.lit(1))


def flagged(cond: Column) -> Column:
    return F.count_if(cond)


def union_checks(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chunk_matches(stg_events_chunked: DataFrame, stg_conversations: DataFrame) -> DataFrame:
    """(conversation, time chunk) pairs of the events, flagged when a staged conversation row exists.

    Matching chunks instead of events keeps a conversation with a very large number of
    events from landing in one join task. The list has one row for each conversation, and one per
    hour for those that are cut.
    """
    chunks = stg_events_chunked.select(*CONVERSATION_KEY, EVENT_CHUNK).distinct()
    known = stg_conversations.select(*CONVERSATION_KEY).distinct().select("*", F.lit(True).alias("_known"))
    return chunks.join(known, on=CONVERSATION_KEY, how="left")


def orphan_events(stg_events_chunked: DataFrame, stg_conversations: DataFrame) -> DataFrame:
    """Staged events whose conversation has no staged row (inbox not compared)."""
    matched = chunk_matches(stg_events_chunked, stg_conversations).where(F.col("_known").isNotNull())
    # Events without a whole conversation key match nothing, so they are orphans.
    orphans = stg_events_chunked.join(matched.drop("_known"), on=CONVERSATION_KEY + [EVENT_CHUNK], how="left_anti")
    return orphans.select(*[c for c in stg_events_chunked.columns if c != EVENT_CHUNK])


def data_quality_checks(
    raw_conversations: DataFrame,
    raw_events: DataFrame,
    stg_accounts: DataFrame,
    stg_agents: DataFrame,
    stg_conversations: DataFrame,
    stg_events_chunked: DataFrame,
) -> DataFrame:
    """The twelve staging checks; dataset 'conversations' means support conversations.

    ``stg_events_chunked`` are the staged events with their time chunk. They are counted per
    (conversation, chunk), and those counts are matched with the conversations, so orphans
    need no second pass over the events.
    """
    missing = flagged(F.col("created_at_utc").isNull()).alias("missing")
    conv = stg_conversations.agg(
        rows().alias("rows"), F.count_distinct(F.struct(*CONVERSATION_KEY)).alias("keys"), missing
    ).crossJoin(raw_conversations.agg(rows().alias("raw")))

    unknown = F.col("event_type").isNotNull() & ~F.col("event_type").isin(*KNOWN_EVENT_TYPES)
    chunks = stg_events_chunked.groupBy(*CONVERSATION_KEY, EVENT_CHUNK).agg(
        rows().alias("rows"), missing, flagged(unknown).alias("unknown")
    )
    known = stg_conversations.select(*CONVERSATION_KEY).distinct().withColumn("known", F.lit(True))
    totals = chunks.join(known, CONVERSATION_KEY, "left").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "missing", "unknown")],
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("rows"))), F.lit(0)).alias("orphans"),
    )
    # Counting the copies of each key, not distinct keys, lets Spark read the same shuffle again.
    copies = stg_events_chunked.groupBy("instance", "account_id", "event_id").agg(rows().alias("copies"))
    repeated = copies.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated"))
    ev = totals.crossJoin(repeated).crossJoin(raw_events.agg(rows().alias("raw")))

    def long(df: DataFrame, dataset: str, checks: dict[str, str]) -> DataFrame:
        values = [F.struct(F.lit(n).alias("check_name"), F.expr(e).cast("bigint").alias("check_value")) for n, e in checks.items()]
        return df.select(F.lit(dataset).alias("dataset"), F.inline(F.array(*values)))

    common = {"rows": "rows", "raw_exact_duplicates_removed": "raw - rows", "missing_created_at": "missing"}
    return union_checks([
        count_checks(stg_accounts, "accounts", [("rows", rows())]),
        count_checks(stg_agents, "agents", [("rows", rows())]),
        long(conv, "conversations", common | {"duplicate_conversation_key": "rows - keys"}),
        long(ev, "conversation_events", common | {
            "duplicate_event_key": "repeated",
            "events_without_matching_conversation": "orphans",
            "unknown_event_type": "unknown",
        }),
    ])


def journey_quality_checks(timeline: DataFrame, intervals: DataFrame, journey_summary: DataFrame) -> DataFrame:
    """The nine journey checks; counts are of rows, repeated rows included."""
    state = F.col("interval_state")
    return union_checks([
        count_checks(timeline, "conversation_event_timeline", [("rows", rows())]),
        count_checks(intervals, "conversation_journey_intervals", [
            ("negative_intervals", flagged(F.col("interval_minutes") < 0)),
            ("terminal_intervals", flagged(state == STATE_TERMINAL)),
            ("unknown_assignee_service_intervals", flagged(state == STATE_UNKNOWN)),
        ]),
        count_checks(journey_summary, "conversation_journey_summary", [
            ("rows", rows()),
            ("conversations_without_events", flagged(~F.col("has_events"))),
            ("conversations_without_created_event", flagged(~F.col("has_created_event"))),
            ("conversations_without_resolution_event", flagged(~F.col("has_resolution_event"))),
            ("conversations_without_created_at_fallback",
             flagged(F.col("conversation_created_at_utc").isNull() & F.col("event_created_at_utc").isNull())),
        ]),
    ])


def service_metrics_quality_checks(stm: DataFrame) -> DataFrame:
    return count_checks(stm, "service_time_metrics", [
        ("rows", rows()),
        ("resolved_without_resolution_time",
         flagged(F.col("is_resolved") & F.col("resolution_time_minutes").isNull())),
        ("negative_resolution_time", flagged(F.col("resolution_time_minutes") < 0)),
        ("negative_first_reply_time", flagged(F.col("first_reply_time_minutes") < 0)),
        ("conversations_with_quality_issue", flagged(F.col("has_data_quality_issue"))),
    ])


def human_escalation_quality_checks(hem: DataFrame) -> DataFrame:
    return count_checks(hem, "human_escalation_metrics", [
        ("rows", rows()),
        ("missing_first_human_reply", flagged(F.col("first_human_reply_created_at_utc").isNull())),
        ("negative_human_wait_until_first_reply", flagged(F.col("human_wait_until_first_reply_minutes") < 0)),
        ("reply_before_assignment", flagged(F.col("has_human_reply_before_assignment"))),
        ("conversations_with_quality_issue", flagged(F.col("has_data_quality_issue"))),
    ])
