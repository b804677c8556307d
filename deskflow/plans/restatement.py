"""How events that were written late changed service times already published.

Two versions of the fact table are built from the same headers, accounts and agents: the published
one without late events, the restated one with all of them. Each header row gets a number that both
versions carry, so that rows are compared one to one even where headers share a key.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.functions.expr import avg_minutes
from deskflow.plans import journey, metrics
from deskflow.plans.model import HelpdeskModel
from deskflow.plans.runs import ANALYTICS
from deskflow.sources.files import materialize_table, stored_once
from deskflow.sources.tables import RawTables

TENANT = ["instance", "account_id"]
HEADER = "header_row"
RESTATED = [
    "resolution_time_minutes", "first_resolution_time_minutes", "queue_minutes", "ai_service_minutes",
    "human_service_minutes",
]
# An event written more than an hour after it happened came too late for the published figures.
LATE_MICROSECONDS = 3_600_000_000
HALF_A_SECOND = 0.5 / 60


def is_late() -> Column:
    delay = F.timestamp_diff("MICROSECOND", F.col("created_at_utc"), F.col("updated_at_utc"))
    return F.coalesce(delay > LATE_MICROSECONDS, F.lit(False))


def _facts(staged: RawTables) -> DataFrame:
    """The fact table with the number of each row's header."""
    summary = journey.conversation_journey_summary(
        staged.conversations, staged.accounts, HelpdeskModel.from_staged(staged).conversation_journey_event_summary,
        carry=[HEADER],
    )
    return metrics.service_time_metrics(summary, carry=[HEADER])


def _changed(metric: str) -> Column:
    before, after = F.col(f"published_{metric}"), F.col(metric)
    return F.coalesce(F.abs(after - before) > HALF_A_SECOND, before.isNull() != after.isNull())


def compare_versions(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Restated fact rows with the published value of each metric.

    Repeated account rows repeat a header's facts with equal times, so one published row of each header is enough.
    """
    before = published.dropDuplicates([HEADER]).select(HEADER, *[F.col(m).alias(f"published_{m}") for m in RESTATED])
    return restated.join(before, HEADER)


def changed_conversations(compared: DataFrame) -> DataFrame:
    """One row per fact row and metric that late events changed, with both values."""
    values = [
        F.struct(F.lit(m).alias("metric"), F.col(f"published_{m}").alias("published_value"),
                 F.col(m).alias("restated_value"), _changed(m).alias("changed"))
        for m in RESTATED
    ]
    rows = compared.select(*TENANT, "inbox_id", "conversation_id", F.inline(F.array(*values)))
    return rows.where("changed").drop("changed")


def restated_metrics(compared: DataFrame) -> DataFrame:
    """Per tenant and metric: rows, changed rows and the average in both versions."""
    figures = [
        F.struct(
            F.lit(m).alias("metric"),
            F.count(F.lit(1)).cast("bigint").alias("conversations"),
            F.count_if(_changed(m)).cast("bigint").alias("changed_conversations"),
            avg_minutes(f"published_{m}").alias("published_average"),
            avg_minutes(m).alias("restated_average"),
        )
        for m in RESTATED
    ]
    return compared.groupBy(*TENANT).agg(F.array(*figures).alias("figures")).select(*TENANT, F.inline("figures"))


def restated_metrics_run(raw: RawTables, warehouse: str) -> DataFrame:
    """Store both fact versions and the changed conversations; return :func:`restated_metrics`.

    The tables are ``service_time_metrics_published``, ``service_time_metrics_restated`` and
    ``restated_conversations`` under ``analytics``.
    """
    model = HelpdeskModel(raw)
    numbered = model.stg_conversations.withColumn(HEADER, F.monotonically_increasing_id())
    # Stored, so that both versions see the same numbers and events are staged once.
    staged = RawTables(
        accounts=model.stg_accounts, agents=model.stg_agents, conversations=stored_once(numbered, "numbered-headers"),
        conversation_events=stored_once(model.stg_conversation_events, "staged-events"),
    )
    in_time = replace(staged, conversation_events=staged.conversation_events.where(~is_late()))
    published = materialize_table(_facts(in_time), warehouse, "service_time_metrics_published", ANALYTICS)
    restated = materialize_table(_facts(staged), warehouse, "service_time_metrics_restated", ANALYTICS)
    compared = compare_versions(published, restated)
    materialize_table(changed_conversations(compared), warehouse, "restated_conversations", ANALYTICS)
    return restated_metrics(compared)
