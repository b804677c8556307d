"""Journey reconstruction: agent dimension, event timeline, state intervals, summaries.

Every event opens an interval that lasts until the conversation's next event. Its
state comes from the event itself (first match wins): no next event -> terminal;
a resolution -> resolved; no assignee -> queue; a bot -> ai_service; a known agent ->
human_service; otherwise unknown_assignee_service. The assignee is not carried
forward, and the last event is always terminal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions.expr import (
    EVENT_CREATED,
    EVENT_OPENED,
    EVENT_RESOLVED,
    epoch_seconds,
    minutes_between,
)
from deskflow.operators.joins import bounded_broadcast
from deskflow.operators.sequence import WHOLE, chunk_table, sequence_with_next
from deskflow.plans.staging import CONVERSATION_KEY, EVENT_CHUNK
from deskflow.sources.buckets import PLACE, Layout, placed

TIMELINE_COLUMNS = [
    "event_id", "instance", "account_id", "inbox_id", "conversation_id", "event_type", "user_id",
    "event_at_utc", "event_sequence", "next_event_at_utc", "next_event_type",
]

CONTEXT_COLUMNS = [
    "instance", "account_id", "account_name", "timezone", "inbox_id", "inbox_name", "team_name",
    "conversation_id", "display_id", "current_status", "resolution_level",
]

INTERVAL_COLUMNS = CONTEXT_COLUMNS + [
    "event_id", "event_sequence", "event_type", "interval_start_at_utc", "interval_end_at_utc",
    "interval_minutes", "assigned_user_id", "assigned_agent_name", "assigned_agent_role", "is_ai_agent",
    "interval_state",
]

# Order of events inside a conversation, each ascending with nulls last. Rows equal in
# all of these are interchangeable.
TIMELINE_ORDER = ["created_at_utc", "event_id", "event_type", "user_id", "inbox_id"]

STATE_TERMINAL = "terminal"
STATE_RESOLVED = "resolved"
STATE_QUEUE = "queue"
STATE_AI = "ai_service"
STATE_HUMAN = "human_service"
STATE_UNKNOWN = "unknown_assignee_service"
SERVICE_STATES = (STATE_AI, STATE_HUMAN, STATE_UNKNOWN)

SUMMARY_KEY = ["instance", "account_id", "inbox_id", "conversation_id"]


def dim_agents_by_user(stg_agents: DataFrame) -> DataFrame:
    """One row per (instance, user_id); any non-null name and role, bot if any record says so.

    ``min`` is the repeatable choice among a user's names and roles.
    """
    return stg_agents.groupBy("instance", "user_id").agg(
        F.min("agent_name").alias("agent_name"),
        F.min("agent_role").alias("agent_role"),
        F.bool_or("is_ai_agent").alias("is_ai_agent"),
    )


NEXT_EVENT = {"next_event_at_utc": "created_at_utc", "next_event_type": "event_type"}


def event_chunks(stg_events_chunked: DataFrame) -> DataFrame:
    """The time chunks of the conversations that are cut, with what joins them together again."""
    return chunk_table(stg_events_chunked, CONVERSATION_KEY, EVENT_CHUNK, TIMELINE_ORDER, NEXT_EVENT)


def timeline_chunked(stg_events_chunked: DataFrame, chunks: DataFrame | None = None) -> DataFrame:
    """Timeline rows that keep the time chunk column, partitioned on (conversation, chunk)."""
    rows = sequence_with_next(
        stg_events_chunked,
        keys=CONVERSATION_KEY,
        chunk_col=EVENT_CHUNK,
        order_cols=TIMELINE_ORDER,
        next_cols=NEXT_EVENT,
        position_col="event_sequence",
        chunks=chunks,
        place=[c for c in PLACE if c in stg_events_chunked.columns],
    )
    return rows.withColumnRenamed("created_at_utc", "event_at_utc")


def conversation_event_timeline(stg_events_chunked: DataFrame) -> DataFrame:
    """Each staged event with its position in the conversation and the next event's time and type."""
    return timeline_chunked(stg_events_chunked).select(*TIMELINE_COLUMNS)


def _interval_state() -> F.Column:
    return (
        F.when(F.col("next_event_at_utc").isNull(), F.lit(STATE_TERMINAL))
        .when(F.col("event_type") == EVENT_RESOLVED, F.lit(STATE_RESOLVED))
        .when(F.col("user_id").isNull(), F.lit(STATE_QUEUE))
        .when(F.coalesce(F.col("dim_is_ai"), F.lit(False)), F.lit(STATE_AI))
        .when(F.col("dim_user_id").isNotNull(), F.lit(STATE_HUMAN))
        .otherwise(F.lit(STATE_UNKNOWN))
    )


def _with_agents(events: DataFrame, dim_agents: DataFrame) -> DataFrame:
    """Events with the name, role and kind of their assignee, if known."""
    agents = bounded_broadcast(
        dim_agents.select(
            F.col("instance").alias("dim_instance"),
            F.col("user_id").alias("dim_user_id"),
            F.col("agent_name").alias("assigned_agent_name"),
            F.col("agent_role").alias("assigned_agent_role"),
            F.col("is_ai_agent").alias("dim_is_ai"),
        )
    )
    same_user = (F.col("instance") == F.col("dim_instance")) & (F.col("user_id") == F.col("dim_user_id"))
    return events.join(agents, on=same_user, how="left")


def event_intervals(timeline: DataFrame, dim_agents: DataFrame) -> DataFrame:
    """One classified interval per timeline event, also for conversations without or with several headers."""
    return _with_agents(timeline, dim_agents).select(
        *CONVERSATION_KEY,
        "inbox_id",
        "event_sequence",
        "event_type",
        F.col("event_at_utc").alias("interval_start_at_utc"),
        F.col("next_event_at_utc").alias("interval_end_at_utc"),
        _interval_state().alias("interval_state"),
    )


def conversation_journey_intervals(
    timeline: DataFrame,
    stg_conversations: DataFrame,
    stg_accounts: DataFrame,
    dim_agents: DataFrame,
    chunks: DataFrame,
    keep_chunk: bool = False,
    layout: Layout | None = None,
) -> DataFrame:
    """One classified interval per timeline row and matching conversation and account row.

    ``timeline`` is the output of :func:`timeline_chunked`, ``chunks`` that of :func:`event_chunks`.
    A conversation's context is repeated for each of its chunks, if it is cut, so the event side
    keeps its (conversation, chunk) partitioning and a conversation holding a large share of
    events is never gathered into one task. Accounts and agents are dimension tables and are
    broadcast after a size check. Give ``layout`` if the timeline was placed by it.
    """
    conv_ctx = stg_conversations.select(
        *CONVERSATION_KEY,
        "inbox_name", "team_name", "display_id",
        F.col("status").alias("current_status"),
        "resolution_level",
    )
    cut = bounded_broadcast(chunks.select(*CONVERSATION_KEY, EVENT_CHUNK))
    chunk_ctx = conv_ctx.join(cut, on=CONVERSATION_KEY, how="left").withColumn(EVENT_CHUNK, F.coalesce(EVENT_CHUNK, F.lit(WHOLE)))

    accounts = bounded_broadcast(
        stg_accounts.select("instance", "account_id", "account_name", "timezone")
    )

    on = CONVERSATION_KEY + [EVENT_CHUNK]
    if layout:
        chunk_ctx, on = placed(chunk_ctx, layout, on), PLACE + on
    with_context = timeline.join(chunk_ctx, on=on, how="left").join(
        accounts, on=["instance", "account_id"], how="left"
    )
    joined = _with_agents(with_context, dim_agents)
    return joined.select(
        *CONTEXT_COLUMNS,
        "event_id",
        "event_sequence",
        "event_type",
        F.col("event_at_utc").alias("interval_start_at_utc"),
        F.col("next_event_at_utc").alias("interval_end_at_utc"),
        minutes_between("event_at_utc", "next_event_at_utc").alias("interval_minutes"),
        F.col("user_id").alias("assigned_user_id"),
        "assigned_agent_name",
        "assigned_agent_role",
        F.col("dim_is_ai").alias("is_ai_agent"),
        _interval_state().alias("interval_state"),
        *([EVENT_CHUNK] if keep_chunk else []),
    )


def _state_seconds(states) -> F.Column:
    """Whole seconds spent in ``states``; null when no interval has one of them."""
    secs = epoch_seconds("interval_end_at_utc") - epoch_seconds("interval_start_at_utc")
    return F.sum(F.when(F.col("interval_state").isin(*states), F.coalesce(secs, F.lit(0))))


def _minutes(seconds_col: str) -> F.Column:
    return F.col(seconds_col).cast("double") / F.lit(60.0)


def conversation_journey_event_summary(intervals: DataFrame) -> DataFrame:
    """Milestones, event counts and minutes per state for each conversation and inbox.

    Durations are summed as whole seconds and divided by 60 once, so the totals do not
    depend on the order in which partial sums are combined.
    """
    created = F.min(F.when(F.col("event_type") == EVENT_CREATED, F.col("interval_start_at_utc")))
    first_res = F.min(F.when(F.col("event_type") == EVENT_RESOLVED, F.col("interval_start_at_utc")))
    last_res = F.max(F.when(F.col("event_type") == EVENT_RESOLVED, F.col("interval_start_at_utc")))
    agg = intervals.groupBy(*SUMMARY_KEY).agg(
        created.alias("created_at_utc"),
        first_res.alias("first_resolved_at_utc"),
        last_res.alias("last_resolved_at_utc"),
        F.count_if(F.col("event_type") == EVENT_OPENED).cast("bigint").alias("reopened_count"),
        F.count_if(F.col("event_type") == EVENT_RESOLVED).cast("bigint").alias("resolved_event_count"),
        _state_seconds((STATE_QUEUE,) + SERVICE_STATES).alias("_active_s"),
        _state_seconds((STATE_QUEUE,)).alias("_queue_s"),
        _state_seconds(SERVICE_STATES).alias("_service_s"),
        _state_seconds((STATE_AI,)).alias("_ai_s"),
        _state_seconds((STATE_HUMAN,)).alias("_human_s"),
        _state_seconds((STATE_UNKNOWN,)).alias("_unknown_s"),
    )
    return agg.select(
        *SUMMARY_KEY,
        "created_at_utc",
        "first_resolved_at_utc",
        "last_resolved_at_utc",
        "reopened_count",
        "resolved_event_count",
        _minutes("_active_s").alias("active_journey_minutes"),
        _minutes("_queue_s").alias("queue_minutes"),
        _minutes("_service_s").alias("service_minutes"),
        _minutes("_ai_s").alias("ai_service_minutes"),
        _minutes("_human_s").alias("human_service_minutes"),
        _minutes("_unknown_s").alias("unknown_service_minutes"),
        minutes_between("created_at_utc", "first_resolved_at_utc").alias("minutes_until_first_resolution"),
        minutes_between("created_at_utc", "last_resolved_at_utc").alias("minutes_until_last_resolution"),
    )


MINUTE_TOTALS = [
    "active_journey_minutes", "queue_minutes", "service_minutes",
    "ai_service_minutes", "human_service_minutes", "unknown_service_minutes",
]


def conversation_journey_summary(
    stg_conversations: DataFrame, stg_accounts: DataFrame, event_summary: DataFrame, carry=(),
    layout: Layout | None = None,
) -> DataFrame:
    """One journey row per staged conversation row, with the creation-time fallback.

    ``created_at_utc`` prefers the created event and falls back to the header; reply
    times are always measured from the header. With ``layout``, the result can be stored in
    its buckets without another shuffle.
    """
    accounts = bounded_broadcast(stg_accounts.select("instance", "account_id", "account_name", "timezone"))
    e = event_summary.select(
        *SUMMARY_KEY,
        F.col("created_at_utc").alias("event_created_at_utc"),
        "first_resolved_at_utc",
        "last_resolved_at_utc",
        "reopened_count",
        "resolved_event_count",
        *MINUTE_TOTALS,
        F.lit(True).alias("_matched"),
    )
    headers, on = stg_conversations, SUMMARY_KEY
    if layout:
        headers, e = (placed(t, layout, SUMMARY_KEY) for t in (headers, e))
        on = PLACE + SUMMARY_KEY
    c = headers.join(accounts, on=["instance", "account_id"], how="left")
    j = c.join(e, on=on, how="left")
    created = F.coalesce(F.col("event_created_at_utc"), F.col("created_at_utc"))
    return j.select(
        "instance", "account_id", "account_name", "timezone", "inbox_id", "inbox_name", "team_name",
        "conversation_id", "display_id", F.col("status").alias("current_status"), "resolution_level",
        F.col("created_at_utc").alias("conversation_created_at_utc"),
        "event_created_at_utc",
        created.alias("created_at_utc"),
        "first_resolved_at_utc",
        "last_resolved_at_utc",
        F.coalesce(F.col("reopened_count"), F.lit(0).cast("bigint")).alias("reopened_count"),
        F.coalesce(F.col("resolved_event_count"), F.lit(0).cast("bigint")).alias("resolved_event_count"),
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MINUTE_TOTALS],
        minutes_between(created, F.col("first_resolved_at_utc")).alias("minutes_until_first_resolution"),
        minutes_between(created, F.col("last_resolved_at_utc")).alias("minutes_until_last_resolution"),
        "first_reply_created_at_utc",
        "first_human_reply_created_at_utc",
        minutes_between("created_at_utc", "first_reply_created_at_utc").alias("minutes_until_first_reply"),
        minutes_between("created_at_utc", "first_human_reply_created_at_utc").alias(
            "minutes_until_first_human_reply"
        ),
        F.col("_matched").isNotNull().alias("has_events"),
        F.col("event_created_at_utc").isNotNull().alias("has_created_event"),
        F.col("first_resolved_at_utc").isNotNull().alias("has_resolution_event"),
        *carry,
    )
