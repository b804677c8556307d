"""Balanced sharding by best-fit-decreasing bin packing of indivisible groups.

Rows with equal texts form a group that must not be split. Groups enter the shards largest
first, each into the shard whose remaining room fits it most tightly. Only sizes that
matter one by one are packed one by one: small groups first fall into hashed crates, so the
packing sees a number of items bounded by the number of shards, whatever the input.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.llm.common import stored

# A group above 1/BIG_PARTS of a shard is packed by itself; the rest share the crates.
BIG_PARTS = 128
CRATES_PER_SHARD = 128
# Slots of a shard are numbered in this many chunks.
SLOT_CHUNKS = 16


class RoomTree:
    """A balanced search tree (treap) of (remaining room, bin) pairs."""

    def __init__(self) -> None:
        self.root: list | None = None
        self._random = random.Random(0)

    def _split(self, node: list | None, key: tuple) -> tuple[list | None, list | None]:
        """Nodes below ``key``, and the others. A node is [key, priority, left, right]."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], above = self._split(node[3], key)
            return node, above
        below, node[2] = self._split(node[2], key)
        return below, node

    def _merge(self, a: list | None, b: list | None) -> list | None:
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._merge(a[3], b)
            return a
        b[2] = self._merge(a, b[2])
        return b

    def add(self, room: int, number: int) -> None:
        below, above = self._split(self.root, (room, number))
        self.root = self._merge(self._merge(below, [(room, number), self._random.random(), None, None]), above)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the entry with the least room of at least ``size``."""
        below, above = self._split(self.root, (size, -1))
        if above is None:
            self.root = below
            return None
        first = above
        while first[2] is not None:
            first = first[2]
        _, rest = self._split(above, (first[0][0], first[0][1] + 1))
        self.root = self._merge(below, rest)
        return first[0]


def pack(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """Best-fit decreasing: the bin of each item, and the number of bins opened.

    ``sizes`` must be in descending order; an item above the capacity gets a bin of its own.
    """
    tree, bins, opened = RoomTree(), [], 0
    for size in sizes:
        found = tree.take_tightest(size)
        if found is None:
            found, opened = (max(capacity, size), opened), opened + 1
        tree.add(found[0] - size, found[1])
        bins.append(found[1])
    return bins, opened


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """Spread items over a fixed number of bins at the smallest capacity that needs no more.

    An item at or above an even share of what is left fills a bin alone, so that one large
    group doesn't loosen the capacity of the others. ``sizes`` must be in descending order.
    """
    total, alone = sum(sizes), 0
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) >= total:
        total -= sizes[alone]
        alone += 1
    rest, room = sizes[alone:], shards - alone
    if not rest:
        return list(range(alone))
    low, high = max(rest[0], -(-total // room)), max(rest[0], -(-total // room)) * 2
    best = pack(rest, high)[0]
    while low < high:
        middle = (low + high) // 2
        bins, opened = pack(rest, middle)
        if opened <= room:
            best, high = bins, middle
        else:
            low = middle + 1
        if high - low <= total // (room * 20_000):
            break
    return [*range(alone), *(alone + b for b in best)]


def balanced_shards(
    docs: DataFrame,
    shards: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_bytes: int = 16,
    capacity: int | None = None,
) -> DataFrame:
    """Put every row into a shard, equal texts together.

    Give either ``shards``, for that many shards of near-equal bytes, or ``capacity``, for as few
    shards of at most so many bytes as best-fit decreasing needs.

    Returns doc_id, size (UTF-8 bytes of the text plus ``row_bytes``), text_crc32, shard (from
    0) and slot (0, 1, ... within the shard). A null text has no bytes and goes with the empty
    ones. A group of equal texts larger than an even share, or than the capacity, fills a shard
    alone. Null and repeated ids are placed like any others; other columns are ignored.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    if capacity is not None and capacity < 1:
        raise ValueError("capacity must be positive")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + row_bytes).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("key"),
        ),
        "sized-rows",
    )
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size")), "sized-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    if shards is None:
        shards = max(1, -(-total // capacity))
    crates = shards * CRATES_PER_SHARD
    crate = F.pmod(F.xxhash64("key"), F.lit(crates))
    # At most shards * BIG_PARTS groups can reach this size.
    big = groups.filter(F.col("size") * (shards * BIG_PARTS) > total)
    small = groups.filter(F.col("size") * (shards * BIG_PARTS) <= total)
    units = [(bytes(r["key"]), None, r["size"]) for r in big.collect()]
    units += [(None, r["crate"], r["size"]) for r in small.groupBy(crate.alias("crate")).agg(F.sum("size").alias("size")).collect()]
    units.sort(key=lambda u: (-u[2], u[0] or b"", u[1] or 0))
    sizes = [u[2] for u in units]
    bins = pack_into(sizes, shards) if capacity is None else pack(sizes, capacity)[0]
    placed = [(*u[:2], s) for u, s in zip(units, bins, strict=True)]

    spark = docs.sparkSession
    homes = spark.createDataFrame(placed, "home_key binary, home_crate long, shard int")
    by_key = F.broadcast(homes.filter("home_key is not null").select("home_key", F.col("shard").alias("key_shard")))
    by_crate = F.broadcast(homes.filter("home_key is null").select("home_crate", F.col("shard").alias("crate_shard")))
    sharded = (
        rows.join(by_key, F.col("key") == F.col("home_key"), "left")
        .join(by_crate, crate == F.col("home_crate"), "left")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.coalesce("key_shard", "crate_shard").alias("shard"),
            F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_CHUNKS)).alias("chunk"),
        )
    )
    counts = sharded.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.broadcast(counts.select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32", "size")
    return (
        sharded.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "chunk"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )
