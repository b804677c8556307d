"""Service figures for every choice of a tenant's dashboard filters, computed ahead of time."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.operators.percentiles import GROUP, exact_percentiles, group_struct
from deskflow.operators.rollup import count_true
from deskflow.plans.metrics import FULL_ORDER
from deskflow.plans.runs import ANALYTICS
from deskflow.sources.files import materialize_table, stored_once

TENANT = ["instance", "account_id"]
FILTERS = ["inbox_id", "team_name", "resolution_level", "created_month"]

COUNTED = {
    "resolved_conversations": "is_resolved",
    "reopened_conversations": "was_reopened",
    "conversations_with_quality_issue": "has_data_quality_issue",
}
AVERAGED = [
    "resolution_time_minutes", "queue_minutes", "service_minutes", "ai_service_minutes", "human_service_minutes",
    "first_reply_time_minutes", "first_human_reply_time_minutes",
]
MEDIAN_OF = "resolution_time_minutes"


def _every_choice(df: DataFrame, *more: str):
    """Group by the tenant, ``more`` columns and each subset of the filters."""
    subsets = [chosen for n in range(len(FILTERS) + 1) for chosen in combinations(FILTERS, n)]
    return df.groupingSets([[F.col(c) for c in (*TENANT, *chosen, *more)] for chosen in subsets], *TENANT, *FILTERS, *more)


def _chosen():
    """Names of the filters chosen in a grouping set: a null value and a filter not chosen look alike otherwise."""
    return F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in FILTERS]).alias("filters")


def dashboard_cube(stm: DataFrame) -> DataFrame:
    """One row per tenant, subset of the filters and combination of their values, with the rollup measures.

    The facts are first reduced to sums for each combination of all four filters, and to counts of
    each resolution time there. Only these are repeated for the sixteen subsets. Averages divide
    exact sums of seconds; medians are exact, too.
    """
    month = F.trunc("created_at_utc", "month").alias("created_month")
    facts = stored_once(stm.select(*TENANT, *FILTERS[:-1], month, *COUNTED.values(), *AVERAGED), "dashboard-facts")
    sums = facts.groupBy(*TENANT, *FILTERS).agg(
        F.count(F.lit(1)).alias("conversations"),
        *[count_true(flag).alias(name) for name, flag in COUNTED.items()],
        *[F.sum(F.round(F.col(c) * 60, 0).cast("bigint")).alias(f"seconds_{c}") for c in AVERAGED],
        *[F.count(c).alias(f"known_{c}") for c in AVERAGED],
    )
    added = [c for c in sums.columns if c not in (*TENANT, *FILTERS)]
    cube = _every_choice(sums).agg(_chosen(), *[F.sum(c).alias(c) for c in added])
    means = {f"avg_{c}": F.try_divide(F.col(f"seconds_{c}").cast("double"), F.col(f"known_{c}")) / 60 for c in AVERAGED}

    times = facts.where(F.col(MEDIAN_OF).isNotNull()).groupBy(*TENANT, *FILTERS, MEDIAN_OF).agg(F.count(F.lit(1)).alias("times"))
    # The percentiles read the histogram more than once.
    histogram = stored_once(_every_choice(times, MEDIAN_OF).agg(_chosen(), F.sum("times").alias("times")), "dashboard-times")
    key = [*TENANT, "filters", *FILTERS]
    medians = exact_percentiles(histogram, key, MEDIAN_OF, {f"median_{MEDIAN_OF}": 0.5}, count_col="times")
    figures = cube.select("*", group_struct(key)).join(medians, GROUP, "left").withColumns(means)
    return figures.select(*key, *FULL_ORDER)


def dashboard_cube_run(stm: DataFrame, warehouse: str) -> DataFrame:
    """Store the cube of a fact table as ``analytics/dashboard_cube``, replacing the earlier one whole."""
    return materialize_table(dashboard_cube(stm), warehouse, "dashboard_cube", ANALYTICS)
