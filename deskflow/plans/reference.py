"""Reference SQL for the core tables, written independently of the Spark plans.

Each file in ``sql/`` is one SELECT over the raw tables (``accounts``, ``agents``,
``support_conversations``, ``conversation_events``) or over earlier derived tables by
name. :func:`reference_sql` chains a table's prerequisites as common table expressions,
giving one statement that DuckDB (or another SQL engine with the same dialect) can run
over the raw tables registered as views. Tests compare each Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Derived tables in dependency order; each may read any table before it.
DERIVATION_ORDER = [
    "stg_accounts",
    "stg_agents",
    "stg_conversations",
    "stg_conversation_events",
    "dim_agents_by_user",
    "conversation_event_timeline",
    "conversation_journey_intervals",
    "conversation_journey_event_summary",
    "conversation_journey_summary",
    "service_time_metrics",
    "service_time_by_account",
    "service_time_by_inbox",
    "service_time_by_team",
    "service_time_by_resolution_level",
    "first_human_assignment",
    "human_escalation_metrics",
    "human_escalation_by_agent",
    "human_escalation_by_team",
    "report_kpis",
    "report_resolution_level",
    "report_account_ranking",
    "report_human_wait_by_team",
    "report_human_wait_by_agent",
    "report_key_insights",
    "data_quality_checks",
    "journey_quality_checks",
    "service_metrics_quality_checks",
    "human_escalation_quality_checks",
    "orphan_events",
    "account_summary",
    "conversation_lookup",
    "top_teams_by_wait",
    "top_n_share_of_max",
    "resolution_time_percentiles_by_account",
    "repeat_contacts_by_account",
    "dimension_key_conflicts",
    "conflicting_key_rows",
    "journey_path_frequencies",
    "service_time_by_label",
    "service_minutes_by_assignee",
    "daily_service_time_by_account",
    "hourly_queue_backlog",
    "conversation_state_as_of",
    "long_queue_intervals",
    "conversation_assignee_counts",
    "agent_daily_occupancy",
    "ai_only_resolution_by_account",
    "daily_quality_monitor",
    "lenient_value_quarantine",
    "reply_sla_breaches_by_account",
    "reply_sla_targets",
    "open_adjusted_resolution_curve",
    "first_contact_resolution",
    "ai_first_savings",
    "waiting_board",
    "dashboard_cube_run",
]


def table_sql(name: str) -> str:
    """The SELECT defining one derived table, without its prerequisites."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """One statement computing ``name`` from the raw tables, prerequisites as CTEs."""
    position = DERIVATION_ORDER.index(name)
    ctes = [f"{dep} AS (\n{table_sql(dep)}\n)" for dep in DERIVATION_ORDER[:position]]
    body = table_sql(name)
    if not ctes:
        return body
    if body[:4].upper() == "WITH":
        # The query's own CTEs join the chain after its prerequisites.
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body


def reference_queries() -> dict[str, str]:
    """Reference SQL for every table that has one."""
    return {name: reference_sql(name) for name in DERIVATION_ORDER}
