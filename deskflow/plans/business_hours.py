"""Queue, service and resolution minutes counted only within each tenant's staffed hours.

Each tenant has a time zone and daily opening and closing hours (local wall-clock). A
duration [start, end) in UTC is split over the local calendar days it spans; for each
day the staffed window [open, close) is converted back to UTC (so daylight-saving
changes are honoured) and intersected with the duration. Whole seconds are summed. A
closing hour at or before the opening hour lies on the next day. Where a tenant has no
calendar, the staffed minutes are null.

One calendar per tenant: when a tenant's account rows disagree, the alphabetically
first time zone, the earliest opening and the latest closing hour are used.
Intervals repeated by repeated conversation or account rows count once here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions.expr import epoch_seconds
from deskflow.operators.joins import bounded_broadcast
from deskflow.plans.journey import SERVICE_STATES, STATE_AI, STATE_HUMAN, STATE_QUEUE, STATE_UNKNOWN, SUMMARY_KEY


def tenant_calendar(stg_accounts: DataFrame) -> DataFrame:
    """One staffed-hours calendar per (instance, account_id)."""
    return stg_accounts.groupBy("instance", "account_id").agg(
        F.min("timezone").alias("cal_timezone"),
        F.min("business_open_hour").alias("cal_open"),
        F.max("business_close_hour").alias("cal_close"),
    )


def business_seconds(df: DataFrame, keys: Sequence[str], start: str, end: str, label: str) -> DataFrame:
    """Staffed seconds of [start, end) per row, summed by ``keys``.

    ``df`` carries ``cal_timezone``, ``cal_open`` and ``cal_close``. Rows with an unknown
    calendar, a missing end or an end before the start count 0.
    """
    tz = F.col("cal_timezone")
    local_start = F.convert_timezone(F.lit("UTC"), tz, F.col(start))
    local_end = F.convert_timezone(F.lit("UTC"), tz, F.col(end))
    valid = (
        F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) > F.col(start))
        & tz.isNotNull() & F.col("cal_open").isNotNull() & F.col("cal_close").isNotNull()
    )
    days = df.where(valid).select(
        *keys, start, end, "cal_timezone", "cal_open", "cal_close",
        # A night shift that began the day before may still run.
        F.explode(F.sequence(F.date_sub(F.to_date(local_start), 1), F.to_date(local_end))).alias("_day"),
    )
    day_ts = F.make_timestamp_ntz(F.year("_day"), F.month("_day"), F.dayofmonth("_day"), F.lit(0), F.lit(0), F.lit(0))
    open_local = F.timestamp_add("HOUR", F.col("cal_open"), day_ts)
    overnight = F.when(F.col("cal_close") <= F.col("cal_open"), 24).otherwise(0)
    close_local = F.timestamp_add("HOUR", F.col("cal_close") + overnight, day_ts)
    open_utc = F.convert_timezone(tz, F.lit("UTC"), open_local)
    close_utc = F.convert_timezone(tz, F.lit("UTC"), close_local)
    lo = F.greatest(F.col(start), open_utc)
    hi = F.least(F.col(end), close_utc)
    overlap = F.when(hi > lo, epoch_seconds(hi) - epoch_seconds(lo)).otherwise(F.lit(0))
    return days.groupBy(*keys).agg(F.sum(overlap).alias(label))


def business_hours_service_time(intervals: DataFrame, event_summary: DataFrame, stg_accounts: DataFrame) -> DataFrame:
    """Per conversation and inbox: staffed-hours queue, service (AI, human, unknown) and
    resolution minutes, next to the wall-clock totals."""
    # One row per tenant: copied to every task only while the tenant count is within bounds.
    cal = bounded_broadcast(tenant_calendar(stg_accounts))
    events = intervals.where(F.col("interval_state").isin(STATE_QUEUE, *SERVICE_STATES)).select(
        *SUMMARY_KEY, "event_id", "event_sequence", "interval_state", "interval_start_at_utc", "interval_end_at_utc"
    ).distinct()
    with_cal = events.join(cal, on=["instance", "account_id"], how="left")
    per_state = business_seconds(
        with_cal, SUMMARY_KEY + ["interval_state"], "interval_start_at_utc", "interval_end_at_utc", "_secs"
    )
    minutes = F.col("_secs").cast("double") / F.lit(60.0)
    by_state = per_state.groupBy(*SUMMARY_KEY).agg(
        *[F.sum(F.when(F.col("interval_state") == s, minutes)).alias(f"_b_{s}") for s in (STATE_QUEUE,) + SERVICE_STATES]
    )
    resolution = business_seconds(
        event_summary.join(cal, on=["instance", "account_id"], how="left"),
        SUMMARY_KEY, "created_at_utc", "last_resolved_at_utc", "_res_secs",
    )
    out = event_summary.select(*SUMMARY_KEY, "queue_minutes", "service_minutes", "minutes_until_last_resolution")
    out = out.join(by_state, on=SUMMARY_KEY, how="left").join(resolution, on=SUMMARY_KEY, how="left")
    known = F.col("cal_timezone").isNotNull() & F.col("cal_open").isNotNull() & F.col("cal_close").isNotNull()
    out = out.join(cal, on=["instance", "account_id"], how="left")
    zero = F.when(known, F.lit(0.0))
    service = (
        F.coalesce(F.col(f"_b_{STATE_AI}"), zero) + F.coalesce(F.col(f"_b_{STATE_HUMAN}"), zero)
        + F.coalesce(F.col(f"_b_{STATE_UNKNOWN}"), zero)
    )
    has_resolution = F.col("minutes_until_last_resolution").isNotNull()
    return out.select(
        *SUMMARY_KEY,
        F.coalesce(F.col(f"_b_{STATE_QUEUE}"), zero).alias("business_queue_minutes"),
        service.alias("business_service_minutes"),
        F.coalesce(F.col(f"_b_{STATE_AI}"), zero).alias("business_ai_service_minutes"),
        F.coalesce(F.col(f"_b_{STATE_HUMAN}"), zero).alias("business_human_service_minutes"),
        F.when(has_resolution, F.coalesce(F.col("_res_secs").cast("double") / F.lit(60.0), zero)).alias(
            "business_resolution_minutes"
        ),
        F.col("queue_minutes").alias("wall_clock_queue_minutes"),
        F.col("service_minutes").alias("wall_clock_service_minutes"),
        F.col("minutes_until_last_resolution").alias("wall_clock_resolution_minutes"),
    )
