"""Replace the rows of some keys in a table.

The anti-join on the touched keys is an equi-join on the key struct, which spreads evenly over
tasks and matches keys with null parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_keys(stored: DataFrame | None, new_rows: DataFrame, touched_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``stored`` without the rows of ``touched_keys``, plus ``new_rows`` (which hold only touched keys)."""
    if stored is None:
        return new_rows
    key = F.struct(*[F.col(k) for k in keys])
    touched = touched_keys.select(key.alias("_touched")).distinct()
    kept = stored.join(touched, on=key == F.col("_touched"), how="left_anti")
    return kept.unionByName(new_rows.select(*stored.columns))
