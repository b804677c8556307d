"""Consecutive row numbers in the order rows are read, computed on the JVM side.

``monotonically_increasing_id`` encodes (partition index, position in partition). A tiny
per-partition count table, with running totals over its (few) rows, turns that into
1, 2, 3, ... across partitions, in the same order as ``RDD.zipWithIndex`` but without
moving rows through Python. Both branches read the same input splits in the same order,
so the ids they compute agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_POS_BITS = 33


def with_row_numbers(df: DataFrame, name: str = "row_number") -> DataFrame:
    """``df`` plus a 1-based ``name`` column numbering rows in read order."""
    tagged = df.select("*", F.monotonically_increasing_id().alias("_mid")).select(
        "*",
        F.shiftright(F.col("_mid"), _POS_BITS).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), _POS_BITS), _POS_BITS)).alias("_pos"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per input partition: a window over it is small whatever the data size.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias(
            "_offset"
        ),
    )
    numbered = tagged.join(F.broadcast(offsets), on="_part")
    return numbered.select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(name)
    )


def with_file_row_numbers(df: DataFrame, name: str = "row_number") -> DataFrame:
    """A scan of files plus a 1-based ``name`` column, through all files in the order of their paths.

    Spark deals files and their blocks to tasks by size, so the numbers follow from each block's
    place and row count: a small table with a row for each block.
    """
    block = ["_file", "_start"]
    tagged = df.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    blocks = tagged.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = F.sum("_n").over(Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")
    offsets = blocks.select(*block, (before - F.col("_first")).alias("_offset"))
    return tagged.join(F.broadcast(offsets), on=block).select(
        *[F.col(c) for c in df.columns], (F.col("_mid") + F.col("_offset") + 1).cast("bigint").alias(name)
    )
