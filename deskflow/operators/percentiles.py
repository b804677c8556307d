"""Exact interpolated percentiles that never gather a group's values into one task.

Spark's ``percentile``/``median`` keep every distinct value of a group in one buffer,
and a rollup by resolution level has two or three groups covering all conversations.
Here the work is a radix-style selection over counts instead:

1. count rows per (group, value): a partial aggregate, so hot groups shrink map-side;
2. count rows per (group, coarse bucket) and take running totals per group; the number
   of buckets per group is bounded by the value range divided by the bucket width;
3. for each wanted rank, find the bucket holding it (an equi-join on the group plus a
   range test against that bucket list);
4. inside those buckets only, take running totals over the distinct values and pick
   the value at each rank.

Durations here are whole seconds divided by 60, so a bucket of 60 minutes holds at most
3,600 distinct values, whatever the data size. A q-percentile of N sorted values is
interpolated at position 1 + q(N - 1), which gives the usual median.

Groups are carried as one struct column so that null group values join like values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

GROUP = "_group"


def group_struct(keys: Sequence[str]) -> F.Column:
    """The group key as one struct; struct equality treats null fields as equal."""
    return F.struct(*[F.col(k) for k in keys]).alias(GROUP)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    bucket_width: float = 60.0,
    count_col: str | None = None,
) -> DataFrame:
    """One row per group having a non-null value: ``_group`` plus one column per quantile.

    If ``df`` is a histogram already, ``count_col`` tells how often each of its rows counts.
    """
    count = F.col(count_col) if count_col else F.lit(1)
    vals = df.select(group_struct(keys), F.col(value_col).cast("double").alias("_v"), count.alias("_c")).where(
        F.col("_v").isNotNull()
    )
    hist = vals.groupBy(GROUP, "_v").agg(F.sum("_c").alias("_c"))
    hist = hist.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)).cast("bigint"))

    # Running counts over coarse buckets; each bucket row knows its group's total N.
    coarse = hist.groupBy(GROUP, "_b").agg(F.sum("_c").alias("_bc"))
    running = Window.partitionBy(GROUP).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    coarse = coarse.select(
        GROUP,
        "_b",
        (F.sum("_bc").over(running) - F.col("_bc")).alias("_before"),
        F.sum("_bc").over(running).alias("_through"),
        F.sum("_bc").over(Window.partitionBy(GROUP)).alias("_n"),
    )

    # The ranks each quantile needs: the two neighbours of position 1 + q(N - 1).
    wanted = []
    for i, q in enumerate(quantiles.values()):
        pos = F.lit(1.0) + F.lit(float(q)) * (F.col("_n") - 1)
        wanted.append(F.struct(F.lit(i).alias("q"), F.lit(0).alias("side"), F.floor(pos).cast("bigint").alias("rank"), pos.alias("pos")))
        wanted.append(F.struct(F.lit(i).alias("q"), F.lit(1).alias("side"), F.ceil(pos).cast("bigint").alias("rank"), pos.alias("pos")))
    located = (
        coarse.select(GROUP, "_b", "_before", "_through", F.explode(F.array(*wanted)).alias("_w"))
        .where((F.col("_w.rank") > F.col("_before")) & (F.col("_w.rank") <= F.col("_through")))
        .select(GROUP, "_b", "_before", "_w")
    )

    # Inside the located buckets only: running counts over distinct values.
    fine = hist.join(located.select(GROUP, "_b").distinct(), on=[GROUP, "_b"])
    within = Window.partitionBy(GROUP, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    fine = fine.select(GROUP, "_b", "_v", "_c", F.sum("_c").over(within).alias("_vcum"))
    local_rank = F.col("_w.rank") - F.col("_before")
    picked = located.join(fine, on=[GROUP, "_b"]).where(
        (local_rank > F.col("_vcum") - F.col("_c")) & (local_rank <= F.col("_vcum"))
    )

    aggs = []
    for i, name in enumerate(quantiles):
        here = F.col("_w.q") == i
        aggs += [
            F.max(F.when(here & (F.col("_w.side") == 0), F.col("_v"))).alias(f"_lo{i}"),
            F.max(F.when(here & (F.col("_w.side") == 1), F.col("_v"))).alias(f"_hi{i}"),
            F.max(F.when(here, F.col("_w.pos"))).alias(f"_pos{i}"),
        ]
    per_group = picked.groupBy(GROUP).agg(*aggs)
    outs = []
    for i, name in enumerate(quantiles):
        lo, hi, pos = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_pos{i}")
        frac = pos - F.floor(pos)
        # Halfway between two values (the median of an even count) is their mean.
        value = F.when(frac == 0.5, (lo + hi) / 2).otherwise(lo + frac * (hi - lo))
        outs.append(value.alias(name))
    return per_group.select(GROUP, *outs)
