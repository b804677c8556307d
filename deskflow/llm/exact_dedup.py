"""Exact deduplication in two passes with a Bloom filter, built from Spark functions only.

The first pass hashes every text and marks, in a Bloom filter, the slots that more than one
row fell into. In the second pass a row whose slots are not all marked is surely unique and
goes straight to the output; only the others are shuffled and grouped, without their texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.llm.common import stored, with_group_ids
from deskflow.operators.joins import bounded_broadcast

# 32 MB: the filter is broadcast, so its size must not follow the data. A fuller filter only
# sends more rows through the shuffle; results stay the same.
MAX_FILTER_BITS = 1 << 28
SLOTS_PER_ROW = 16
SEEDS = (17, 71)
# Ids and hashes of so many copies take about 50 MB; more are joined by shuffle.
MAX_BROADCAST_COPIES = 500_000


def _slot(hash_col: Column, seed: int, bits: int) -> Column:
    """The 1-based filter slot of a text hash under one hash function."""
    return F.pmod(F.xxhash64(hash_col, F.lit(seed)), F.lit(bits)) + 1


def _repeat_filter(keyed: DataFrame, bits: int) -> DataFrame:
    """Bitmaps of the slots hit more than once: one row for each 32,768 slots in use."""
    slots = keyed.select(F.explode(F.array(*[_slot(F.col("text_sha256"), s, bits) for s in SEEDS])).alias("slot"))
    repeated = slots.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return repeated.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")
    )


def _is_set(bitmap: Column, slot: Column) -> Column:
    """Whether a slot's bit is set; false where no slot of its bucket is."""
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.coalesce(F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1, F.lit(False))


def exact_dedup(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """One row per document with the document that stays of its group of equal texts.

    Returns doc_id, keep_id (largest id of the group), group_size, kept and text_sha256 (of
    the text after ``normalise``, in UTF-8). A null text counts as empty. Ids are expected to
    be unique: rows repeating both id and text share their result. A row without an id stays
    only if no row of its group has one. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    text = normalise(text) if normalise else text
    keyed = stored(docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256")), "text-hashes")
    wanted = max(1 << 15, SLOTS_PER_ROW * keyed.count())
    bits = min(MAX_FILTER_BITS, 1 << (wanted - 1).bit_length())

    marked = F.broadcast(stored(_repeat_filter(keyed, bits), "repeat-filter"))
    tested = keyed
    for i, seed in enumerate(SEEDS):
        part = marked.select(F.col("bucket").alias(f"bucket_{i}"), F.col("bitmap").alias(f"bitmap_{i}"))
        slot = _slot(F.col("text_sha256"), seed, bits)
        tested = (
            tested.join(part, F.bitmap_bucket_number(slot) == F.col(f"bucket_{i}"), "left")
            .withColumn(f"set_{i}", _is_set(F.col(f"bitmap_{i}"), slot))
            .drop(f"bucket_{i}", f"bitmap_{i}")
        )
    maybe_repeated = F.col("set_0") & F.col("set_1")

    unique = tested.filter(~maybe_repeated).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    suspects = with_group_ids(tested.filter(maybe_repeated).select("doc_id", "text_sha256"), ["text_sha256"])
    grouped = suspects.select(
        "doc_id",
        F.col("last_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("last_id")).alias("kept"),
        "text_sha256",
    )
    return unique.unionByName(grouped)


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group with equal texts, all columns unchanged.

    The row with the largest id stays; of rows that share this id, or of a group without ids, any
    one. Ids may repeat or be null. A null text counts as empty.
    """
    key = "text_sha256"
    while key in docs.columns:
        key += "_"
    found = exact_dedup(docs, id_col, text_col).filter("group_size > 1")
    copies = stored(found.select(F.col("doc_id").alias("copy_id"), F.unhex("text_sha256").alias("copy_of"), "kept"), "copies")
    hashed = docs.withColumn(key, F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)))
    dropped = bounded_broadcast(copies.filter("not kept").select("copy_id", "copy_of").distinct(), MAX_BROADCAST_COPIES)
    same = (F.col(key) == F.col("copy_of")) & F.col(id_col).eqNullSafe(F.col("copy_id"))
    left = hashed.join(dropped, same, "left_anti")
    repeated = copies.filter("kept").groupBy(F.col("copy_of").alias(key)).count().filter("count > 1").select(key)
    if not repeated.isEmpty():
        left = left.join(repeated, key, "left_anti").unionByName(left.join(repeated, key, "left_semi").dropDuplicates([key]))
    return left.select(*docs.columns)
