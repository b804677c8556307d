"""Stored tables in key buckets, so that a change rewrites only the buckets it touches.

Layout of a table folder: each write puts its rows into a folder of its own, ``rows=<write>/``, with
one sub-folder for each bucket. A version is a small list of (bucket, folder), written last. Readers
take the newest list that is complete, so they see a change whole or not at all, and a write that
fails leaves the table as it was.

Neighbouring ids share a bucket: a new batch mostly concerns the newest ids, so it touches few. Inside
a file rows are sorted by id, so that a search for one id (:func:`read_id`) reads few pages of few files.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.session import setting
from deskflow.sources.files import (
    BUCKET,
    BUCKETED,
    COMPRESSION,
    bucket_list,
    list_folders,
    new_version_name,
    newest_version,
    read_version,
    table_path,
    written_here,
)

# Ids that differ only in their last 16 bits share a bucket.
BLOCK_BITS = 16
# A table's rows lie in the folders of at most this many writes.
MAX_WRITES = 16
# Rows that must meet are brought together in this many parts of each bucket or more, so that no task gets a whole one.
SLICES = 8
# A part has about this many rows of the table with one row for each id, at most.
ROWS_PER_SLICE = 100_000
SLICE = "_slice"
# A row's place: the columns by which :func:`placed` partitions a table.
PLACE = [BUCKET, SLICE]


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket, from 0 to ``buckets`` - 1, of a row with the id in column ``key`` (null counts as -1)."""
    block = F.shiftright(F.coalesce(F.col(key).cast("bigint"), F.lit(-1)), BLOCK_BITS)
    return F.pmod(F.xxhash64(block), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class Layout:
    """The buckets of the id ``key``, each cut into ``slices``."""

    key: str
    buckets: int
    slices: int


def layout_of(rows: DataFrame, key: str, buckets: int) -> Layout:
    """A layout whose slices suit the largest bucket of ``rows``, since ids may all be close together."""
    largest = rows.groupBy(bucket_of(key, buckets)).count().agg(F.max("count")).first()[0] or 0
    return Layout(key, buckets, max(SLICES, -(-largest // ROWS_PER_SLICE)))


def placed(rows: DataFrame, layout: Layout, within: Sequence[str]) -> DataFrame:
    """``rows`` with the columns ``PLACE`` and partitioned by them; rows equal in ``within`` share a place.

    ``within`` includes the layout's id. A window, or a join of two placed tables, on ``PLACE`` and ``within``
    needs no other shuffle when its result is stored ``in_place``.
    """
    part = F.pmod(F.xxhash64(*within), F.lit(layout.slices))
    return rows.withColumns({BUCKET: bucket_of(layout.key, layout.buckets), SLICE: part}).repartition(*PLACE)


def _gathered(rows: DataFrame, buckets: int, distinct: bool, in_place: bool) -> DataFrame:
    """Bring the rows of a bucket together, and spread large buckets over several tasks."""
    if distinct and buckets > 1:
        # Equal rows share bucket and slice, so this shuffle also serves the distinct.
        part = F.pmod(F.xxhash64(*rows.columns), F.lit(SLICES)).alias(SLICE)
        return rows.select("*", part).repartition(BUCKET, SLICE).distinct().drop(SLICE)
    if distinct:
        return rows.distinct()
    return rows if in_place or buckets == 1 else rows.hint("rebalance", BUCKET)


def _write(
    df: DataFrame, table_dir: str, key: str, buckets: int, kept: dict[int, str],
    distinct: bool = False, in_place: bool = False,
) -> DataFrame:
    """Write ``df`` into buckets, then the list that joins them with the ``kept`` ones."""
    spark = df.sparkSession
    version = new_version_name()
    folder = f"{table_dir}/rows={version[2:]}"
    rows = _gathered(df.withColumn(BUCKET, bucket_of(key, buckets)), buckets, distinct, in_place)
    written_here(folder)
    writer = (rows.sortWithinPartitions(BUCKET, key).write.mode("errorifexists").option("compression", COMPRESSION)
              .partitionBy(BUCKET))
    # Joins of placed tables keep their partitioning instead of dealing out both sides by all join columns.
    with setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", str(not in_place).lower()):
        writer.parquet(folder)
    places = kept | {int(name.split("=")[1]): folder for name in list_folders(spark, folder) if name.startswith(f"{BUCKET}=")}
    # The first row keeps the schema, also of a table without rows.
    entries = [(None, None, buckets, key, df.schema.json())] + [(b, f, None, None, None) for b, f in sorted(places.items())]
    listing = spark.createDataFrame(entries, "bucket int, folder string, buckets int, key string, schema string")
    path = f"{table_dir}/{version}{BUCKETED}"
    written_here(path)
    (listing.coalesce(1).write.mode("errorifexists")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path))
    return read_version(spark, path)


def materialize_buckets(
    df: DataFrame, warehouse: str, name: str, namespace: str | None, key: str, buckets: int,
    distinct: bool = False, in_place: bool = False,
) -> DataFrame:
    """Store ``df`` in ``buckets`` buckets of the id ``key``, replacing any earlier table whole.

    With ``distinct``, equal rows are stored once. Pass ``in_place`` if ``df`` only selects from a table
    in the same buckets, or comes from :func:`placed` tables: its rows lie together already and needn't be shuffled.
    """
    return _write(df, table_path(warehouse, name, namespace), key, buckets, {}, distinct, in_place)


def bucket_count(spark: SparkSession, warehouse: str, name: str, namespace: str | None = None) -> int:
    """In how many buckets a table is stored."""
    return bucket_list(spark, newest_version(spark, warehouse, name, namespace)).buckets


def _to_rewrite(places: dict[int, str], touched: set[int]) -> set[int]:
    """The touched buckets, and those of the smallest earlier writes if too many would stay in use."""
    chosen = set(touched)
    while True:
        in_use = Counter(folder for bucket, folder in places.items() if bucket not in chosen)
        if len(in_use) < MAX_WRITES:
            return chosen
        smallest = min(in_use, key=in_use.get)
        chosen |= {bucket for bucket, folder in places.items() if folder == smallest}


def read_touched(spark: SparkSession, warehouse: str, name: str, namespace: str | None, touched: DataFrame) -> DataFrame:
    """The stored rows of all buckets that the ids in ``touched`` fall into; other files are not read."""
    version = newest_version(spark, warehouse, name, namespace)
    listed = bucket_list(spark, version)
    return read_version(spark, version, _buckets_of(touched, listed.key, listed.buckets))


def read_id(spark: SparkSession, warehouse: str, name: str, namespace: str | None, value: int) -> DataFrame:
    """The stored rows with one id; only its bucket is searched."""
    version = newest_version(spark, warehouse, name, namespace)
    listed = bucket_list(spark, version)
    wanted = spark.range(1).select(F.lit(value).cast("bigint").alias(listed.key))
    return read_version(spark, version, _buckets_of(wanted, listed.key, listed.buckets)).where(F.col(listed.key) == F.lit(value))


def in_touched_buckets(
    spark: SparkSession, warehouse: str, name: str, namespace: str | None, touched: DataFrame
) -> Column:
    """Whether a row lies in a bucket of a stored table that the ids in ``touched`` fall into."""
    listed = bucket_list(spark, newest_version(spark, warehouse, name, namespace))
    return bucket_of(listed.key, listed.buckets).isin(_buckets_of(touched, listed.key, listed.buckets))


def _buckets_of(touched: DataFrame, key: str, buckets: int) -> set[int]:
    # At most one row for each bucket comes back.
    return {r[0] for r in touched.select(bucket_of(key, buckets)).distinct().collect()}


def rewrite_touched(
    spark: SparkSession, warehouse: str, name: str, namespace: str | None, touched: DataFrame,
    change: Callable[[DataFrame], DataFrame], distinct: bool = False, in_place: bool = False,
) -> DataFrame:
    """Replace the rows of the touched buckets by ``change`` of them; returns the whole table.

    ``touched`` holds the ids whose rows change, and ``change`` adds, alters or removes rows of those
    ids only. All other buckets keep their files. Without touched ids nothing is written. ``distinct`` and
    ``in_place`` are as in :func:`materialize_buckets`; a ``change`` that only filters leaves rows in place.
    """
    version = newest_version(spark, warehouse, name, namespace)
    listed = bucket_list(spark, version)
    wanted = _buckets_of(touched, listed.key, listed.buckets)
    if not wanted:
        return read_version(spark, version)
    chosen = _to_rewrite(listed.places, wanted)
    kept = {bucket: folder for bucket, folder in listed.places.items() if bucket not in chosen}
    changed = change(read_version(spark, version, chosen))
    return _write(
        changed, table_path(warehouse, name, namespace), listed.key, listed.buckets, kept, distinct, in_place
    )
