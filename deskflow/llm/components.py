"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.common import stored


def _hang_on_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the least node around it.

    With ``both_ways`` only larger neighbours move (large star), else the smaller ones and the
    node itself (small star). ``links`` and the result have a > b.
    """
    if both_ways:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    if both_ways:
        moved = links.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: (id, component), the least id of all.

    ``links`` has the columns a and b, any way round; a node linked only with itself is left out.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    current, before = stored(ordered, "links"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        current = stored(_hang_on_least(_hang_on_least(current, True), False), "links")
    members = current.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionByName(current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
