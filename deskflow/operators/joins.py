"""Join helpers: broadcast a side only after proving it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (accounts, agents) are a few hundred rows; anything past this bound is
# joined by shuffle instead of being copied to every task.
DEFAULT_BROADCAST_ROWS = 100_000


def is_bounded(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` has at most ``max_rows`` rows.

    The check runs a ``limit(max_rows + 1).count()`` job, which stops reading as soon as
    the bound is exceeded, so it is cheap for both small and large inputs. It runs anew each
    time, since the files behind a plan may have been replaced.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows, else leave it to the planner."""
    if is_bounded(df, max_rows):
        return F.broadcast(df)
    return df
