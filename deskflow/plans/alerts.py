"""Quality alerts: compare each day's load with the loads of the week before it.

Daily figures come from the staged events and the fact table: event volume, the share
of events without a conversation row, the share of events whose time could not be read,
and the share of conversations created that day with no resolution time although
resolved. A day raises an alert when its volume falls below half of the trailing
seven-day average, or when one of the shares exceeds twice its trailing average (and
at least one percentage point more). Days without any event count with volume 0; a day
with no earlier day to compare with raises nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.plans.analysis import daily_quality_monitor

TRAILING_DAYS = 7
VOLUME_DROP = 0.5
SHARE_GROWTH = 2.0
SHARE_MARGIN = 0.01


def daily_load_figures(stg_events_chunked: DataFrame, stg_conversations: DataFrame, stm: DataFrame) -> DataFrame:
    stg_events = stg_events_chunked
    monitor = daily_quality_monitor(stg_events_chunked, stg_conversations).where(F.col("event_date").isNotNull())
    null_times = stg_events.groupBy(F.to_date("updated_at_utc").alias("event_date")).agg(
        F.count_if(F.col("created_at_utc").isNull()).alias("_null_times"),
        F.count(F.lit(1)).alias("_written"),
    )
    facts = stm.groupBy(F.to_date("created_at_utc").alias("event_date")).agg(
        F.count_if(F.col("is_resolved") & F.col("resolution_time_minutes").isNull()).alias("_null_res"),
        F.count(F.lit(1)).alias("_created"),
    )
    daily = monitor.join(null_times, "event_date", "left").join(facts, "event_date", "left")
    return daily.select(
        "event_date",
        F.col("events").cast("double").alias("volume"),
        (F.col("orphan_events") / F.col("events")).alias("orphan_share"),
        (F.coalesce(F.col("_null_times"), F.lit(0)) / F.col("_written")).alias("unreadable_time_share"),
        (F.coalesce(F.col("_null_res"), F.lit(0)) / F.col("_created")).alias("missing_resolution_time_share"),
    )


def _without_gaps(daily: DataFrame) -> DataFrame:
    """``daily`` with a row of volume 0 for each day in its range that has none."""
    ends = daily.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last")).where("first is not null")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("event_date"))
    return days.join(daily, "event_date", "left").fillna(0.0, ["volume"])


def quality_alerts(daily: DataFrame) -> DataFrame:
    """One row per day and alerting metric: event_date, alert, value, trailing_average."""
    metrics = ["volume", "orphan_share", "unreadable_time_share", "missing_resolution_time_share"]
    long = _without_gaps(daily).select(
        "event_date",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("_m"),
    ).select("event_date", "_m.metric", "_m.value")
    # Four small groups: one row per day and metric.
    week = Window.partitionBy("metric").orderBy(F.unix_date("event_date")).rangeBetween(-TRAILING_DAYS, -1)
    trailing = long.withColumn("trailing_average", F.avg("value").over(week))
    is_volume = F.col("metric") == "volume"
    alert = F.when(
        is_volume & (F.col("value") < F.col("trailing_average") * VOLUME_DROP), F.lit("volume_drop")
    ).when(
        ~is_volume
        & (F.col("value") > F.col("trailing_average") * SHARE_GROWTH)
        & (F.col("value") > F.col("trailing_average") + SHARE_MARGIN),
        F.concat(F.col("metric"), F.lit("_growth")),
    )
    return trailing.select(
        "event_date", alert.alias("alert"), "metric", "value", "trailing_average"
    ).where(F.col("alert").isNotNull())
