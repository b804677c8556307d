"""Grouped rollups built from a registry of named measures, with exact medians."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.operators.percentiles import GROUP, exact_percentiles, group_struct


def count_true(c: str) -> Column:
    """Rows where a boolean column is true; null does not count."""
    return F.count_if(F.col(c)).cast("bigint")


def rollup(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    medians: Mapping[str, str] | None = None,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Group ``df`` by ``keys`` (nulls form groups) and compute ``measures``.

    ``medians`` maps output names to value columns whose exact interpolated median is
    wanted (see :mod:`deskflow.operators.percentiles`). ``order`` lists the output
    measure names in column order; it defaults to measures then medians.
    """
    keys = list(keys)
    medians = dict(medians or {})
    base = df.groupBy(group_struct(keys)).agg(*[expr.alias(name) for name, expr in measures.items()])
    for name, value_col in medians.items():
        med = exact_percentiles(df, keys, value_col, {name: 0.5})
        base = base.join(med, on=GROUP, how="left")
    names = list(order) if order else list(measures) + list(medians)
    return base.select(*[F.col(f"{GROUP}.{k}").alias(k) for k in keys], *names)
