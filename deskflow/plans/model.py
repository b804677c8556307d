"""The whole derivation graph over one set of raw tables, built lazily.

Each property is a DataFrame defined from earlier ones; nothing runs until an action.
Reading one property plans only the layers it needs, and reusing the same model for
several outputs shares their common plan fragments.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from deskflow.operators.sequence import ROWS_PER_TASK, frequent_keys
from deskflow.plans import escalation, journey, metrics, quality, reports, staging
from deskflow.sources.buckets import Layout
from deskflow.sources.tables import RawTables


class HelpdeskModel:
    """Staged tables, journey, metrics, escalation, reports and checks over ``raw``."""

    def __init__(
        self,
        raw: RawTables | None,
        chunk_seconds: int = staging.DEFAULT_CHUNK_SECONDS,
        staged: RawTables | None = None,
        rows_per_task: int = ROWS_PER_TASK,
        layout: Layout | None = None,
        repeated_events: bool = False,
    ):
        """Build from ``raw`` tables, or from already ``staged`` tables (same four slots).

        Conversations with more than ``rows_per_task`` events are cut into chunks of ``chunk_seconds``.
        With ``layout``, the timeline of staged tables can be stored in its buckets without another shuffle.
        With ``repeated_events``, staged events may hold equal rows, which the timeline counts once.
        """
        if raw is None and staged is None:
            raise ValueError("either raw or staged tables are needed")
        self.raw = raw
        self.staged = staged
        self.chunk_seconds = chunk_seconds
        self.rows_per_task = rows_per_task
        self.layout = layout
        self.repeated_events = repeated_events

    @classmethod
    def from_staged(
        cls, staged: RawTables, chunk_seconds: int = staging.DEFAULT_CHUNK_SECONDS, layout: Layout | None = None,
        repeated_events: bool = False,
    ) -> "HelpdeskModel":
        return cls(None, chunk_seconds, staged=staged, layout=layout, repeated_events=repeated_events)

    # Staging
    @cached_property
    def stg_accounts(self) -> DataFrame:
        if self.staged is not None:
            return self.staged.accounts
        return staging.stg_accounts(self.raw.accounts)

    @cached_property
    def stg_agents(self) -> DataFrame:
        if self.staged is not None:
            return self.staged.agents
        return staging.stg_agents(self.raw.agents)

    @cached_property
    def stg_conversations(self) -> DataFrame:
        if self.staged is not None:
            return self.staged.conversations
        return staging.stg_conversations(self.raw.conversations)

    @cached_property
    def cut_conversations(self) -> list[int]:
        """Hashes of the conversations with very many events."""
        if self.staged is not None:
            return frequent_keys(self.staged.conversation_events, staging.CONVERSATION_KEY, self.rows_per_task)
        return staging.frequent_conversations(self.raw.conversation_events, self.rows_per_task)

    @cached_property
    def stg_events_chunked(self) -> DataFrame:
        if self.staged is not None:
            chunked = staging.chunk_staged_events(
                self.staged.conversation_events, self.cut_conversations, self.chunk_seconds, layout=self.layout
            )
            # Equal rows share a partition already.
            return chunked.distinct() if self.repeated_events else chunked
        return staging.stg_conversation_events_chunked(
            self.raw.conversation_events, self.cut_conversations, self.chunk_seconds
        )

    @cached_property
    def stg_conversation_events(self) -> DataFrame:
        if self.staged is not None:
            events = self.staged.conversation_events
            return events.distinct() if self.repeated_events else events
        return staging.stg_conversation_events(self.raw.conversation_events)

    # Journey
    @cached_property
    def dim_agents_by_user(self) -> DataFrame:
        return journey.dim_agents_by_user(self.stg_agents)

    @cached_property
    def event_chunks(self) -> DataFrame:
        return journey.event_chunks(self.stg_events_chunked)

    @cached_property
    def timeline_chunked(self) -> DataFrame:
        return journey.timeline_chunked(self.stg_events_chunked, self.event_chunks)

    @cached_property
    def conversation_event_timeline(self) -> DataFrame:
        return self.timeline_chunked.select(*journey.TIMELINE_COLUMNS)

    @cached_property
    def event_intervals(self) -> DataFrame:
        """Intervals without headers and accounts, so that none of them repeats an event."""
        return journey.event_intervals(self.timeline_chunked, self.dim_agents_by_user)

    @cached_property
    def intervals_chunked(self) -> DataFrame:
        """Intervals that keep the time chunk, for analyses that split hot conversations."""
        return journey.conversation_journey_intervals(
            self.timeline_chunked, self.stg_conversations, self.stg_accounts, self.dim_agents_by_user,
            self.event_chunks, keep_chunk=True,
        )

    @cached_property
    def conversation_journey_intervals(self) -> DataFrame:
        return journey.conversation_journey_intervals(
            self.timeline_chunked, self.stg_conversations, self.stg_accounts, self.dim_agents_by_user,
            self.event_chunks,
        )

    @cached_property
    def conversation_journey_event_summary(self) -> DataFrame:
        return journey.conversation_journey_event_summary(self.conversation_journey_intervals)

    @cached_property
    def conversation_journey_summary(self) -> DataFrame:
        return journey.conversation_journey_summary(
            self.stg_conversations, self.stg_accounts, self.conversation_journey_event_summary
        )

    # Service metrics
    @cached_property
    def service_time_metrics(self) -> DataFrame:
        return metrics.service_time_metrics(self.conversation_journey_summary)

    @cached_property
    def facts_with_labels(self) -> DataFrame:
        """The fact table plus each row's own cached label list."""
        summary = journey.conversation_journey_summary(
            self.stg_conversations, self.stg_accounts, self.conversation_journey_event_summary,
            carry=["cached_label_list"],
        )
        return metrics.service_time_metrics(summary, carry=["cached_label_list"])

    @cached_property
    def rollup_facts(self) -> DataFrame:
        return metrics.rollup_facts(self.service_time_metrics)

    @cached_property
    def service_time_by_account(self) -> DataFrame:
        return metrics.service_time_by_account(self.rollup_facts)

    @cached_property
    def service_time_by_inbox(self) -> DataFrame:
        return metrics.service_time_by_inbox(self.service_time_metrics)

    @cached_property
    def service_time_by_team(self) -> DataFrame:
        return metrics.service_time_by_team(self.service_time_metrics)

    @cached_property
    def service_time_by_resolution_level(self) -> DataFrame:
        return metrics.service_time_by_resolution_level(self.rollup_facts)

    # Escalation
    @cached_property
    def first_human_assignment(self) -> DataFrame:
        return escalation.first_human_assignment(self.conversation_journey_intervals)

    @cached_property
    def human_escalation_metrics(self) -> DataFrame:
        return escalation.human_escalation_metrics(self.service_time_metrics, self.first_human_assignment)

    @cached_property
    def human_escalation_by_agent(self) -> DataFrame:
        return escalation.human_escalation_by_agent(self.human_escalation_metrics)

    @cached_property
    def human_escalation_by_team(self) -> DataFrame:
        return escalation.human_escalation_by_team(self.human_escalation_metrics)

    # Reports
    @cached_property
    def report_kpis(self) -> DataFrame:
        return reports.report_kpis(self.service_time_metrics)

    @cached_property
    def report_resolution_level(self) -> DataFrame:
        return reports.report_resolution_level(self.service_time_by_resolution_level)

    @cached_property
    def report_account_ranking(self) -> DataFrame:
        return reports.report_account_ranking(self.service_time_by_account)

    @cached_property
    def report_human_wait_by_team(self) -> DataFrame:
        return reports.report_human_wait_by_team(self.human_escalation_by_team)

    @cached_property
    def report_human_wait_by_agent(self) -> DataFrame:
        return reports.report_human_wait_by_agent(self.human_escalation_by_agent)

    @cached_property
    def report_key_insights(self) -> DataFrame:
        return reports.report_key_insights(
            self.report_resolution_level, self.report_account_ranking, self.report_human_wait_by_team
        )

    # Checks
    @cached_property
    def data_quality_checks(self) -> DataFrame:
        return quality.data_quality_checks(
            self.raw.conversations,
            self.raw.conversation_events,
            self.stg_accounts,
            self.stg_agents,
            self.stg_conversations,
            self.stg_events_chunked,
        )

    @cached_property
    def journey_quality_checks(self) -> DataFrame:
        return quality.journey_quality_checks(
            self.conversation_event_timeline, self.conversation_journey_intervals, self.conversation_journey_summary
        )

    @cached_property
    def service_metrics_quality_checks(self) -> DataFrame:
        return quality.service_metrics_quality_checks(self.service_time_metrics)

    @cached_property
    def human_escalation_quality_checks(self) -> DataFrame:
        return quality.human_escalation_quality_checks(self.human_escalation_metrics)

    @cached_property
    def orphan_events(self) -> DataFrame:
        return quality.orphan_events(self.stg_events_chunked, self.stg_conversations)
