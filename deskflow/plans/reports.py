"""Stakeholder report tables and inspection queries.

Averages and medians in reports are rounded to two places. Report tables carry their
own ordering: each report function returns a sorted DataFrame, and the sort must be
kept when exporting (see :func:`deskflow.sources.files.export_csv`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.functions.expr import avg_minutes, fixed2, round2


def _rounded(df: DataFrame, cols) -> list:
    return [round2(c).alias(c) if c.startswith(("avg_", "median_")) else F.col(c) for c in cols]


def report_kpis(stm: DataFrame) -> DataFrame:
    """Exactly one row over the whole fact table, also when it is empty."""
    agg = stm.agg(
        F.count(F.lit(1)).cast("bigint").alias("conversations"),
        F.count_if(F.col("is_resolved")).cast("bigint").alias("resolved_conversations"),
        F.count_if(F.col("was_reopened")).cast("bigint").alias("reopened_conversations"),
        avg_minutes("resolution_time_minutes").alias("avg_resolution_time_minutes"),
        avg_minutes("queue_minutes").alias("avg_queue_minutes"),
        avg_minutes("service_minutes").alias("avg_service_minutes"),
        avg_minutes("ai_service_minutes").alias("avg_ai_service_minutes"),
        avg_minutes("human_service_minutes").alias("avg_human_service_minutes"),
        avg_minutes("first_reply_time_minutes").alias("avg_first_reply_time_minutes"),
        F.count_if(F.col("has_data_quality_issue")).cast("bigint").alias("conversations_with_quality_issue"),
    )
    return agg.select(*_rounded(agg, agg.columns))


RESOLUTION_LEVEL_COLUMNS = [
    "resolution_level", "conversations", "resolved_conversations", "reopened_conversations",
    "avg_resolution_time_minutes", "median_resolution_time_minutes", "avg_queue_minutes",
    "avg_ai_service_minutes", "avg_human_service_minutes", "avg_first_reply_time_minutes",
    "avg_first_human_reply_time_minutes",
]


def report_resolution_level(by_level: DataFrame) -> DataFrame:
    return by_level.select(*_rounded(by_level, RESOLUTION_LEVEL_COLUMNS)).orderBy(
        F.col("resolution_level").asc_nulls_last()
    )


ACCOUNT_RANKING_COLUMNS = [
    "account_name", "conversations", "resolved_conversations", "avg_resolution_time_minutes",
    "avg_queue_minutes", "avg_ai_service_minutes", "avg_human_service_minutes",
    "conversations_with_quality_issue",
]


def report_account_ranking(by_account: DataFrame) -> DataFrame:
    """Accounts by slowest rounded average resolution; ties by name, then volume."""
    return by_account.select(*_rounded(by_account, ACCOUNT_RANKING_COLUMNS)).orderBy(
        F.col("avg_resolution_time_minutes").desc_nulls_last(),
        F.col("account_name").asc_nulls_last(),
        F.col("conversations").desc(),
    )


def account_summary(by_account: DataFrame) -> DataFrame:
    """The account ranking's columns in name order."""
    return by_account.select(*_rounded(by_account, ACCOUNT_RANKING_COLUMNS)).orderBy(
        F.col("account_name").asc_nulls_last(), F.col("conversations").desc()
    )


TEAM_WAIT_COLUMNS = [
    "account_name", "team_name", "escalated_conversations", "avg_human_wait_until_first_reply_minutes",
    "median_human_wait_until_first_reply_minutes", "avg_minutes_until_human_assignment",
    "avg_resolution_time_minutes",
]


def _team_wait_order():
    return [
        F.col("avg_human_wait_until_first_reply_minutes").desc_nulls_last(),
        F.col("account_name").asc_nulls_last(),
        F.col("team_name").asc_nulls_last(),
    ]


def report_human_wait_by_team(by_team: DataFrame) -> DataFrame:
    return by_team.select(*_rounded(by_team, TEAM_WAIT_COLUMNS)).orderBy(*_team_wait_order())


def top_teams_by_wait(by_team: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` teams with the longest average wait after escalation (a top-k report)."""
    cols = [c for c in TEAM_WAIT_COLUMNS if not c.startswith("median_")]
    return by_team.select(*_rounded(by_team, cols)).orderBy(*_team_wait_order()).limit(n)


AGENT_WAIT_COLUMNS = [
    "instance", "agent_user_id", "agent_name", "escalated_conversations",
    "escalated_conversations_with_human_reply", "avg_human_wait_until_first_reply_minutes",
    "median_human_wait_until_first_reply_minutes", "avg_minutes_until_human_assignment",
    "conversations_with_quality_issue",
]


def report_human_wait_by_agent(by_agent: DataFrame) -> DataFrame:
    """Projection of the per-agent rollup, which has the same grouping."""
    return by_agent.select(*_rounded(by_agent, AGENT_WAIT_COLUMNS)).orderBy(
        F.col("avg_human_wait_until_first_reply_minutes").desc_nulls_last(),
        F.col("instance").asc_nulls_last(),
        F.col("agent_user_id").asc_nulls_last(),
        F.col("agent_name").asc_nulls_last(),
    )


INSIGHT_TITLES = {
    1: "Human service: N2 against N1",
    2: "Account with the longest average resolution",
    3: "Longest wait after human escalation",
}


def _first_row(df: DataFrame, order) -> DataFrame:
    """The first row of a ranking, as a top-1 that Spark plans as a bounded sort."""
    return df.orderBy(*order).limit(1)


def report_key_insights(level_report: DataFrame, account_ranking: DataFrame, team_report: DataFrame) -> DataFrame:
    """Three stakeholder sentences; the first always exists, the others need data."""
    levels = level_report.agg(
        F.max(F.when(F.col("resolution_level") == "n2", F.col("avg_human_service_minutes"))).alias("n2"),
        F.max(F.when(F.col("resolution_level") == "n1", F.col("avg_human_service_minutes"))).alias("n1"),
    )
    first = levels.select(
        F.lit(1).alias("insight_order"),
        F.lit(INSIGHT_TITLES[1]).alias("insight_title"),
        F.concat(
            F.lit("N2 averages "), fixed2("n2"), F.lit(" min of human service against "), fixed2("n1"),
            F.lit(" min in N1."),
        ).alias("insight_text"),
    )
    top_account = _first_row(
        account_ranking,
        [F.col("avg_resolution_time_minutes").desc_nulls_last(), F.col("account_name").asc_nulls_last(),
         F.col("conversations").desc()],
    )
    second = top_account.select(
        F.lit(2).alias("insight_order"),
        F.lit(INSIGHT_TITLES[2]).alias("insight_title"),
        F.concat(
            F.col("account_name"), F.lit(" averages "), fixed2("avg_resolution_time_minutes"),
            F.lit(" min to resolution."),
        ).alias("insight_text"),
    )
    top_team = _first_row(team_report, _team_wait_order())
    third = top_team.select(
        F.lit(3).alias("insight_order"),
        F.lit(INSIGHT_TITLES[3]).alias("insight_title"),
        F.concat(
            F.col("account_name"), F.lit(" / "), F.col("team_name"), F.lit(" averages "),
            fixed2("avg_human_wait_until_first_reply_minutes"), F.lit(" min until the first human reply."),
        ).alias("insight_text"),
    )
    return first.unionByName(second).unionByName(third).orderBy("insight_order")


LOOKUP_COLUMNS = [
    "conversation_id", "account_name", "inbox_name", "team_name", "resolution_level", "created_at_utc",
    "first_resolved_at_utc", "last_resolved_at_utc", "first_resolution_time_minutes", "resolution_time_minutes",
]


def conversation_lookup(stm: DataFrame, conversation_id: int) -> DataFrame:
    """Every fact row with this id, in any tenant (ids repeat across tenants)."""
    return stm.where(F.col("conversation_id") == F.lit(conversation_id)).select(*LOOKUP_COLUMNS)


SAMPLE_COLUMNS = [
    "conversation_id", "account_name", "inbox_name", "team_name", "resolution_level", "queue_minutes",
    "service_minutes", "ai_service_minutes", "human_service_minutes", "minutes_until_first_resolution",
    "has_events", "has_created_event", "has_resolution_event",
]


def nth_lowest_id(raw_conversations: DataFrame, n: int) -> int | None:
    """The id that the first ``n`` distinct conversation keys reach; null without conversations."""
    keys = raw_conversations.select("id", "instance", "account_id", "inbox_id").distinct()
    return keys.orderBy("id").limit(n).agg(F.max("id")).first()[0]


def journey_sample(journey_summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` journey rows with the lowest conversation ids (a top-k, planned as a bounded sort)."""
    return (
        journey_summary.orderBy(
            F.col("conversation_id").asc_nulls_last(), F.col("instance").asc_nulls_last(),
            F.col("account_id").asc_nulls_last(), F.col("inbox_id").asc_nulls_last(),
        )
        .limit(n)
        .select(*SAMPLE_COLUMNS)
    )


def top_n_share_of_max(ranked: DataFrame, label_col: str, value_col: str, order, n: int = 10) -> DataFrame:
    """Bar lengths for a ranking: the first ``n`` rows with a value, each as a whole percent
    (at least 2) of the largest kept value; a largest value of 0 counts as 1.

    ``order`` is the ranking's sort order. The kept rows are a top-k, and the share is
    computed with a window over those ``n`` rows only.
    """
    kept = ranked.where(F.col(value_col).isNotNull()).orderBy(*order).limit(n)
    w_all = Window.partitionBy(F.lit(0))
    w_pos = Window.partitionBy(F.lit(0)).orderBy(*order)
    out = kept.select(
        F.row_number().over(w_pos).cast("int").alias("position"),
        F.col(label_col).cast("string").alias("label"),
        F.col(value_col).cast("double").alias("value"),
        F.max(F.col(value_col).cast("double")).over(w_all).alias("_max"),
    )
    largest = F.when(F.col("_max") == 0, F.lit(1.0)).otherwise(F.col("_max"))
    share = F.greatest(F.lit(2), (F.col("value") / largest * F.lit(100.0)).cast("int"))
    return out.select("position", "label", "value", share.cast("int").alias("share_percent")).orderBy("position")
