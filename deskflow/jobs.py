"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

The folder holds the raw exports as ``accounts``, ``agents``, ``support_conversations``
and ``conversation_events`` Parquet files. Every job reads the whole tables; nothing is
sampled or capped unless the job is itself a top-k report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskflow.plans import (
    alerts,
    analysis,
    business_hours,
    dashboard,
    outcomes,
    reports,
    restatement,
    risk,
    runs,
    staging,
)
from deskflow.plans.model import HelpdeskModel
from deskflow.session import configure, ensure_checkpoint_dir
from deskflow.sources import files
from deskflow.sources.tables import read_raw_tables
from deskflow.streaming import waiting


def model(spark: SparkSession, folder: str) -> HelpdeskModel:
    """The lazy derivation graph over the raw tables in ``folder``."""
    configure(spark)
    return HelpdeskModel(read_raw_tables(spark, folder))


# Staging
def stg_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).stg_accounts


def stg_agents(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).stg_agents


def stg_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).stg_conversations


def stg_conversation_events(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).stg_conversation_events


# Journey
def dim_agents_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).dim_agents_by_user


def conversation_event_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).conversation_event_timeline


def conversation_journey_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).conversation_journey_intervals


def conversation_journey_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).conversation_journey_event_summary


def conversation_journey_summary(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).conversation_journey_summary


# Service metrics
def service_time_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).service_time_metrics


def service_time_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).service_time_by_account


def service_time_by_inbox(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).service_time_by_inbox


def service_time_by_team(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).service_time_by_team


def service_time_by_resolution_level(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).service_time_by_resolution_level


# Escalation
def first_human_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).first_human_assignment


def human_escalation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).human_escalation_metrics


def human_escalation_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).human_escalation_by_agent


def human_escalation_by_team(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).human_escalation_by_team


# Reports
def report_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).report_kpis


def report_resolution_level(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).report_resolution_level


def report_account_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).report_account_ranking


def report_human_wait_by_team(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).report_human_wait_by_team


def report_human_wait_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).report_human_wait_by_agent


def report_key_insights(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).report_key_insights


# Checks
def data_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).data_quality_checks


def journey_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).journey_quality_checks


def service_metrics_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).service_metrics_quality_checks


def human_escalation_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).human_escalation_quality_checks


def orphan_events(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).orphan_events


# Inspection
def conversation_lookup(spark: SparkSession, folder: str, conversation_id: int = 1) -> DataFrame:
    configure(spark)
    raw = read_raw_tables(spark, folder).of_conversations(lambda c: c == conversation_id)
    return reports.conversation_lookup(HelpdeskModel(raw).service_time_metrics, conversation_id)


def journey_sample(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` journeys; only conversations up to the n-th lowest id are rebuilt."""
    configure(spark)
    raw = read_raw_tables(spark, folder)
    last = reports.nth_lowest_id(raw.conversations, n)
    return reports.journey_sample(HelpdeskModel(raw.of_conversations(lambda c: c <= last)).conversation_journey_summary, n)


def account_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.account_summary(model(spark, folder).service_time_by_account)


def top_teams_by_wait(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return reports.top_teams_by_wait(model(spark, folder).human_escalation_by_team, n)


def top_n_share_of_max(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Bar lengths for the account ranking by average resolution time."""
    from pyspark.sql import functions as F

    ranking = model(spark, folder).report_account_ranking
    order = [
        F.col("avg_resolution_time_minutes").desc_nulls_last(),
        F.col("account_name").asc_nulls_last(),
        F.col("conversations").desc(),
    ]
    return reports.top_n_share_of_max(ranking, "account_name", "avg_resolution_time_minutes", order, n)


# Analyses
def approx_median_resolution_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_median_resolution_by_level(model(spark, folder).service_time_metrics)


def approx_wait_percentiles_by_team(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_wait_percentiles_by_team(model(spark, folder).human_escalation_metrics)


def approx_distinct_contacts_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_distinct_contacts_by_account(model(spark, folder).stg_conversations)


def resolution_time_percentiles_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.resolution_time_percentiles_by_account(model(spark, folder).service_time_metrics)


def repeat_contacts_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.repeat_contacts_by_account(model(spark, folder).stg_conversations)


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder)
    return analysis.dimension_key_conflicts(m.stg_accounts, m.stg_agents)


def conflicting_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder)
    return analysis.conflicting_key_rows(m.stg_conversations, m.stg_conversation_events)


def journey_path_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.journey_path_frequencies(model(spark, folder).intervals_chunked)


def service_time_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.service_time_by_label(model(spark, folder).facts_with_labels)


def service_minutes_by_assignee(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.service_minutes_by_assignee(model(spark, folder).conversation_journey_intervals)


def daily_service_time_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.daily_service_time_by_account(model(spark, folder).service_time_metrics)


def hourly_queue_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.hourly_queue_backlog(model(spark, folder).conversation_journey_intervals)


def conversation_state_as_of(spark: SparkSession, folder: str, as_of: str = "2025-04-01 00:00:00") -> DataFrame:
    return analysis.conversation_state_as_of(model(spark, folder).conversation_journey_intervals, as_of)


def long_queue_intervals(spark: SparkSession, folder: str, threshold_minutes: float = 30.0) -> DataFrame:
    return analysis.long_queue_intervals(model(spark, folder).conversation_journey_intervals, threshold_minutes)


def agent_daily_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.agent_daily_occupancy(model(spark, folder).conversation_journey_intervals)


def conversation_assignee_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.conversation_assignee_counts(model(spark, folder).intervals_chunked)


def ai_only_resolution_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.ai_only_resolution_by_account(model(spark, folder).service_time_metrics)


def daily_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Daily event-quality counts, published as a stored monitoring table."""
    m = model(spark, folder)
    table = analysis.daily_quality_monitor(m.stg_events_chunked, m.stg_conversations)
    return files.materialize_table(table, scratch_warehouse(spark), "daily_quality_monitor", "monitoring")


def lenient_value_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values lost by lenient staging rules, stored as a quarantine table."""
    raw = read_raw_tables(spark, folder)
    tables = {"agents": raw.agents, "support_conversations": raw.conversations,
              "conversation_events": raw.conversation_events}
    table = analysis.lenient_value_quarantine(tables, staging.LENIENT_COLUMNS)
    return files.materialize_table(table, scratch_warehouse(spark), "lenient_value_quarantine", "quarantine")


def upsert_conversation_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Current conversation headers, merged into the stored table of a new warehouse."""
    return runs.merge_conversation_snapshots(model(spark, folder).stg_conversations, scratch_warehouse(spark))


def orphan_events_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan events, stored as a quarantine table."""
    return files.materialize_table(model(spark, folder).orphan_events, scratch_warehouse(spark), "orphan_events", "quarantine")


# Stored runs
def scratch_warehouse(spark: SparkSession) -> str:
    """A new warehouse folder under the session's shared checkpoint folder."""
    ensure_checkpoint_dir(spark)
    return files.scratch_path(spark, "warehouse")


def staging_run(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return runs.staging_run(read_raw_tables(spark, folder), scratch_warehouse(spark))


def journey_run(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    wh = scratch_warehouse(spark)
    runs.staging_run(read_raw_tables(spark, folder), wh)
    return runs.journey_run(spark, wh)


def service_metrics_run(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    wh = scratch_warehouse(spark)
    runs.staging_run(read_raw_tables(spark, folder), wh)
    runs.journey_run(spark, wh)
    return runs.service_metrics_run(spark, wh)


def human_escalation_run(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    wh = scratch_warehouse(spark)
    runs.staging_run(read_raw_tables(spark, folder), wh)
    runs.journey_run(spark, wh)
    runs.service_metrics_run(spark, wh)
    return runs.human_escalation_run(spark, wh)


def stakeholder_report_run(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    wh = scratch_warehouse(spark)
    runs.staging_run(read_raw_tables(spark, folder), wh)
    runs.journey_run(spark, wh)
    runs.service_metrics_run(spark, wh)
    runs.human_escalation_run(spark, wh)
    return runs.stakeholder_report_run(spark, wh)


def full_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return runs.full_refresh_run(read_raw_tables(spark, folder), scratch_warehouse(spark))


def checked_release_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all tables in a new warehouse and release them if the critical checks pass."""
    configure(spark)
    return runs.checked_release_run(read_raw_tables(spark, folder), scratch_warehouse(spark))


def sql_on_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all stored tables, name them for SQL and return the size of each."""
    configure(spark)
    warehouse = scratch_warehouse(spark)
    runs.full_refresh_run(read_raw_tables(spark, folder), warehouse)
    return runs.sql_table_sizes(spark)


# Sources and sinks
def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts export read with its stored schema."""
    return files.scan_parquet(spark, f"{folder.rstrip('/')}/accounts.parquet")


def materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw events under a name twice (the second write replaces the first) and read back."""
    raw = read_raw_tables(spark, folder).conversation_events
    wh = scratch_warehouse(spark)
    files.materialize_table(raw.limit(0), wh, "conversation_events", "raw")
    return files.materialize_table(raw, wh, "conversation_events", "raw")


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of each of the four raw tables; sample rows are stored beside it."""
    raw = read_raw_tables(spark, folder)
    warehouse = scratch_warehouse(spark)
    parts = [
        runs.store_profile(df, name, warehouse)
        for name, df in [("accounts", raw.accounts), ("agents", raw.agents),
                         ("support_conversations", raw.conversations),
                         ("conversation_events", raw.conversation_events)]
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the account ranking as one CSV file and return its data lines."""
    ranking = model(spark, folder).report_account_ranking
    path = f"{scratch_warehouse(spark)}/exports/report_account_ranking.csv"
    files.export_csv(ranking, path, runs.report_order("report_account_ranking"))
    return files.read_lines(spark, path, header_lines=1)


def partitioned_event_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the raw events by event date and count the rows of each partition read back."""
    from pyspark.sql import functions as F

    raw = read_raw_tables(spark, folder).conversation_events
    path = f"{scratch_warehouse(spark)}/archive/conversation_events"
    files.write_partitioned_archive(raw, path)
    return spark.read.parquet(path).groupBy("event_date").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


# Purpose-built analyses
def business_hours_service_time(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder)
    return business_hours.business_hours_service_time(
        m.conversation_journey_intervals, m.conversation_journey_event_summary, m.stg_accounts
    )


def escalation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the early-escalation model on closed conversations and score the open ones."""
    m = model(spark, folder)
    features = files.materialize_table(
        risk.early_features(m.conversation_journey_intervals, m.stg_conversations),
        scratch_warehouse(spark), "early_features", "analytics",
    )
    fitted = risk.fit_escalation_model(features)
    return risk.score_open_conversations(fitted, features)


def quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder)
    daily = alerts.daily_load_figures(m.stg_events_chunked, m.stg_conversations, m.service_time_metrics)
    return alerts.quality_alerts(daily)


def reply_sla_breaches_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """First replies over 5 minutes and first human replies over 60 minutes, by account and day."""
    return analysis.reply_sla_breaches_by_account(model(spark, folder).service_time_metrics)


def reply_sla_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Replies that missed the tenant's own targets, by tenant and creation day."""
    targets = spark.read.parquet(f"{folder.rstrip('/')}/reply_targets.parquet")
    return analysis.reply_sla_targets(model(spark, folder).service_time_metrics, targets)


def open_adjusted_resolution_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of conversations still unresolved by age, open ones counted as long as they were seen."""
    m = model(spark, folder)
    return analysis.open_adjusted_resolution_curve(
        m.service_time_metrics, analysis.latest_event_time(m.raw.conversation_events)
    )


def first_contact_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """How many first resolutions last a week, per tenant, with and without a human."""
    m = model(spark, folder)
    latest = analysis.latest_event_time(m.raw.conversation_events)
    return outcomes.first_contact_resolution(m.event_intervals, m.stg_conversations, latest)


def ai_first_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Human minutes that answering with AI first saves, per tenant."""
    return outcomes.ai_first_savings(model(spark, folder).event_intervals)


def waiting_board(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations waiting without an agent after the last stored event, per tenant and inbox."""
    return waiting.waiting_board(waiting.open_runs(model(spark, folder).stg_conversation_events))


def dashboard_cube_run(spark: SparkSession, folder: str) -> DataFrame:
    """Service figures for every choice of dashboard filters, stored as one table."""
    return dashboard.dashboard_cube_run(model(spark, folder).service_time_metrics, scratch_warehouse(spark))


def restated_metrics_run(spark: SparkSession, folder: str) -> DataFrame:
    """What late events changed in service times published without them, per tenant and metric."""
    configure(spark)
    return restatement.restated_metrics_run(read_raw_tables(spark, folder), scratch_warehouse(spark))
