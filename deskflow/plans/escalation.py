"""Human escalation: the first human assignment of each conversation and the waits around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.functions.expr import avg_minutes, minutes_between
from deskflow.operators.rollup import count_true, rollup
from deskflow.plans.journey import CONTEXT_COLUMNS, STATE_HUMAN, SUMMARY_KEY
from deskflow.plans.staging import CONVERSATION_KEY


def first_human_assignment(intervals: DataFrame) -> DataFrame:
    """Earliest human-service interval per conversation (inbox ignored), ties by event id.

    A grouped ``min`` over a struct led by (start, event id) is a partial aggregate, so a
    conversation with a very large number of intervals is reduced map-side instead of
    being sorted in one task. The remaining struct fields only make the choice repeatable
    when two rows tie on time and id.
    """
    human = intervals.where(F.col("interval_state") == STATE_HUMAN)
    first = human.groupBy(*CONVERSATION_KEY).agg(
        F.min(
            F.struct(
                F.col("interval_start_at_utc").alias("start"),
                F.col("event_id").alias("event_id"),
                F.col("inbox_id").alias("inbox_id"),
                F.col("assigned_user_id").alias("user_id"),
                F.col("assigned_agent_name").alias("name"),
            )
        ).alias("_first")
    )
    return first.select(
        "instance",
        "account_id",
        F.col("_first.inbox_id").alias("inbox_id"),
        "conversation_id",
        F.col("_first.user_id").alias("first_human_assignee_id"),
        F.col("_first.name").alias("first_human_assignee_name"),
        F.col("_first.start").alias("first_human_assigned_at_utc"),
    )


def human_escalation_metrics(stm: DataFrame, fha: DataFrame) -> DataFrame:
    """One row per conversation whose first human assignment is under its own inbox."""
    j = stm.join(fha, on=SUMMARY_KEY, how="inner")
    wait = minutes_between("first_human_assigned_at_utc", "first_human_reply_created_at_utc")
    return j.select(
        *CONTEXT_COLUMNS,
        "created_at_utc",
        "first_human_assignee_id",
        "first_human_assignee_name",
        "first_human_assigned_at_utc",
        "first_human_reply_created_at_utc",
        wait.alias("human_wait_until_first_reply_minutes"),
        minutes_between("created_at_utc", "first_human_assigned_at_utc").alias("minutes_until_human_assignment"),
        "resolution_time_minutes",
        "queue_minutes",
        "human_service_minutes",
        "ai_service_minutes",
        "was_reopened",
        "has_data_quality_issue",
        F.col("first_human_reply_created_at_utc").isNotNull().alias("has_first_human_reply"),
        (wait < 0).alias("has_human_reply_before_assignment"),
    )


def escalation_measures() -> dict[str, Column]:
    return {
        "escalated_conversations": F.count(F.lit(1)).cast("bigint"),
        "escalated_conversations_with_human_reply": count_true("has_first_human_reply"),
        "avg_human_wait_until_first_reply_minutes": avg_minutes("human_wait_until_first_reply_minutes"),
        "avg_minutes_until_human_assignment": avg_minutes("minutes_until_human_assignment"),
        "avg_human_service_minutes": avg_minutes("human_service_minutes"),
        "avg_resolution_time_minutes": avg_minutes("resolution_time_minutes"),
        "conversations_with_reply_before_assignment": count_true("has_human_reply_before_assignment"),
        "conversations_with_quality_issue": count_true("has_data_quality_issue"),
    }


WAIT_MEDIAN = {"median_human_wait_until_first_reply_minutes": "human_wait_until_first_reply_minutes"}

AGENT_ORDER = [
    "escalated_conversations", "escalated_conversations_with_human_reply",
    "avg_human_wait_until_first_reply_minutes", "median_human_wait_until_first_reply_minutes",
    "avg_minutes_until_human_assignment", "avg_human_service_minutes", "avg_resolution_time_minutes",
    "conversations_with_reply_before_assignment", "conversations_with_quality_issue",
]
TEAM_ORDER = [m for m in AGENT_ORDER if m != "conversations_with_reply_before_assignment"]


def _agent_keyed(hem: DataFrame) -> DataFrame:
    return hem.withColumnRenamed("first_human_assignee_id", "agent_user_id").withColumnRenamed(
        "first_human_assignee_name", "agent_name"
    )


def human_escalation_by_agent(hem: DataFrame) -> DataFrame:
    """By first human agent; all of a conversation's human minutes count for that agent."""
    measures = {k: v for k, v in escalation_measures().items() if k in AGENT_ORDER}
    return rollup(_agent_keyed(hem), ["instance", "agent_user_id", "agent_name"], measures, WAIT_MEDIAN, AGENT_ORDER)


def human_escalation_by_team(hem: DataFrame) -> DataFrame:
    measures = {k: v for k, v in escalation_measures().items() if k in TEAM_ORDER}
    return rollup(hem, ["account_id", "account_name", "team_name"], measures, WAIT_MEDIAN, TEAM_ORDER)
