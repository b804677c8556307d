"""The per-conversation service-time fact table and its rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.functions.expr import avg_minutes
from deskflow.operators.percentiles import GROUP, exact_percentiles, group_struct
from deskflow.operators.rollup import count_true, rollup
from deskflow.plans.journey import CONTEXT_COLUMNS
from deskflow.sources.files import stored_once


def service_time_metrics(journey_summary: DataFrame, carry=()) -> DataFrame:
    """One fact row per journey-summary row; ``carry`` names extra summary columns to keep.

    ``is_resolved`` and ``has_data_quality_issue`` use three-valued logic, so they are null
    when the status is null and nothing else decides them. Negative durations stay.
    """
    status_resolved = F.col("current_status") == F.lit("resolved")
    issue = (
        ~F.col("has_events")
        | ~F.col("has_created_event")
        | (status_resolved & ~F.col("has_resolution_event"))
        | (F.col("unknown_service_minutes") > 0)
    )
    return journey_summary.select(
        *CONTEXT_COLUMNS,
        "created_at_utc",
        "first_resolved_at_utc",
        "last_resolved_at_utc",
        "first_reply_created_at_utc",
        "first_human_reply_created_at_utc",
        "has_events",
        "has_created_event",
        "has_resolution_event",
        (status_resolved | F.col("has_resolution_event")).alias("is_resolved"),
        (F.col("reopened_count") > 0).alias("was_reopened"),
        "reopened_count",
        "resolved_event_count",
        F.col("minutes_until_last_resolution").alias("resolution_time_minutes"),
        F.col("minutes_until_first_resolution").alias("first_resolution_time_minutes"),
        "queue_minutes",
        "service_minutes",
        "ai_service_minutes",
        "human_service_minutes",
        "unknown_service_minutes",
        F.col("minutes_until_first_reply").alias("first_reply_time_minutes"),
        F.col("minutes_until_first_human_reply").alias("first_human_reply_time_minutes"),
        issue.alias("has_data_quality_issue"),
        *carry,
    )


# Measures of the service-time rollups, by output name. Averages skip nulls; queue and
# service minutes are zero-filled upstream, so their averages include conversations
# without events.
def service_measures() -> dict[str, Column]:
    return {
        "conversations": F.count(F.lit(1)).cast("bigint"),
        "resolved_conversations": count_true("is_resolved"),
        "reopened_conversations": count_true("was_reopened"),
        "avg_resolution_time_minutes": avg_minutes("resolution_time_minutes"),
        "avg_queue_minutes": avg_minutes("queue_minutes"),
        "avg_service_minutes": avg_minutes("service_minutes"),
        "avg_ai_service_minutes": avg_minutes("ai_service_minutes"),
        "avg_human_service_minutes": avg_minutes("human_service_minutes"),
        "avg_first_reply_time_minutes": avg_minutes("first_reply_time_minutes"),
        "avg_first_human_reply_time_minutes": avg_minutes("first_human_reply_time_minutes"),
        "conversations_with_quality_issue": count_true("has_data_quality_issue"),
    }

FULL_ORDER = [
    "conversations", "resolved_conversations", "reopened_conversations",
    "avg_resolution_time_minutes", "median_resolution_time_minutes",
    "avg_queue_minutes", "avg_service_minutes", "avg_ai_service_minutes", "avg_human_service_minutes",
    "avg_first_reply_time_minutes", "avg_first_human_reply_time_minutes",
    "conversations_with_quality_issue",
]

SHORT_ORDER = [
    "conversations", "resolved_conversations", "avg_resolution_time_minutes",
    "avg_queue_minutes", "avg_service_minutes", "avg_ai_service_minutes", "avg_human_service_minutes",
    "avg_first_reply_time_minutes", "conversations_with_quality_issue",
]

RESOLUTION_MEDIAN = {"median_resolution_time_minutes": "resolution_time_minutes"}


ROLLUP_KEYS = {
    "service_time_by_account": ["account_id", "account_name"],
    "service_time_by_inbox": ["account_id", "account_name", "inbox_id", "inbox_name"],
    "service_time_by_team": ["account_id", "account_name", "team_name"],
    "service_time_by_resolution_level": ["resolution_level"],
}
WITH_MEDIAN = ["service_time_by_account", "service_time_by_resolution_level"]
ALL_KEYS = list(dict.fromkeys(key for keys in ROLLUP_KEYS.values() for key in keys))


def _measures(names) -> dict[str, Column]:
    registry = service_measures()
    return {n: registry[n] for n in names if n in registry}


def rollup_facts(stm: DataFrame) -> DataFrame:
    """The columns of the fact table that its rollups read, stored.

    Medians need a second pass over the facts; stored, it doesn't read the events again.
    """
    minutes = [c for c in stm.columns if c.endswith("_minutes")]
    return stored_once(stm.select(*ALL_KEYS, "is_resolved", "was_reopened", "has_data_quality_issue", *minutes), "rollup-facts")


def service_time_by_account(stm: DataFrame) -> DataFrame:
    """By (account_id, account_name); instances merge when id and name agree."""
    return _rollup(stm, "service_time_by_account")


def service_time_by_inbox(stm: DataFrame) -> DataFrame:
    return _rollup(stm, "service_time_by_inbox")


def service_time_by_team(stm: DataFrame) -> DataFrame:
    return _rollup(stm, "service_time_by_team")


def service_time_by_resolution_level(stm: DataFrame) -> DataFrame:
    """By resolution level; a null level is its own group."""
    return _rollup(stm, "service_time_by_resolution_level")


def _rollup(stm: DataFrame, name: str) -> DataFrame:
    order, medians = (FULL_ORDER, RESOLUTION_MEDIAN) if name in WITH_MEDIAN else (SHORT_ORDER, None)
    return rollup(stm, ROLLUP_KEYS[name], _measures(order), medians, order)


def _set_number(keys, all_keys) -> int:
    """The grouping id of a set: a bit for each column that is summed out, the first one highest."""
    return sum(1 << i for i, key in enumerate(reversed(all_keys)) if key not in keys)


def service_time_rollups(stm: DataFrame) -> dict[str, DataFrame]:
    """All four rollups by name, from one aggregate over grouping sets and one histogram.

    ``stm`` is best a stored table: it is read once for the measures, and once for the counts of each
    resolution time, which give the exact medians of both rollups that have one.
    """
    sums = stored_once(
        stm.groupingSets([[F.col(k) for k in keys] for keys in ROLLUP_KEYS.values()], *ALL_KEYS).agg(
            *[measure.alias(name) for name, measure in service_measures().items()], F.grouping_id().alias("_set")
        ),
        "rollups",
    )
    (median, value), = RESOLUTION_MEDIAN.items()
    median_keys = list(dict.fromkeys(key for name in WITH_MEDIAN for key in ROLLUP_KEYS[name]))
    sets = [[F.col(k) for k in [*ROLLUP_KEYS[name], value]] for name in WITH_MEDIAN]
    histogram = stm.where(F.col(value).isNotNull()).groupingSets(sets, *median_keys, value).agg(
        F.count(F.lit(1)).alias("_times"), F.grouping_id().alias("_set")
    )
    medians = stored_once(
        exact_percentiles(histogram, [*median_keys, "_set"], value, {median: 0.5}, count_col="_times"), "rollup-medians"
    )
    found = {}
    for name, keys in ROLLUP_KEYS.items():
        one = sums.where(F.col("_set") == _set_number(keys, ALL_KEYS))
        order = FULL_ORDER if name in WITH_MEDIAN else SHORT_ORDER
        if name in WITH_MEDIAN:
            number = _set_number([*keys, value], [*median_keys, value])
            own = medians.where(F.col(f"{GROUP}._set") == number).select(
                F.struct(*[F.col(f"{GROUP}.{k}").alias(k) for k in keys]).alias(GROUP), median
            )
            one = one.withColumn(GROUP, group_struct(keys)).join(own, GROUP, "left")
        found[name] = one.select(*keys, *order)
    return found
