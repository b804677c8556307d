"""A keyed table kept current by small per-batch deltas, merged when read.

Layout under one folder:

* ``base/`` — a versioned full table (see :func:`deskflow.sources.files.materialize_table`);
* ``deltas/_batch=<n>/`` — the new rows of the keys batch ``n`` touched;
* ``touched/_batch=<n>/`` — those keys, written before the rows.

The current table is the base without every key touched by a later batch, plus, for each
touched key, the rows of the latest batch that touched it. Writing a batch costs in
proportion to the batch, not to the table. A batch id is written with overwrite, so a
replayed batch replaces its own delta instead of adding to it, and a batch counts only
once both of its parts are committed. :func:`compact` folds the deltas into a new base
version; older deltas are then ignored by readers because the base records the last
batch it contains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.sources.files import _fs_path, _jvm, materialize_table, read_table, table_exists

BATCH = "_batch"
KEY = "_key"


def _committed_batches(spark: SparkSession, folder: str) -> list[int]:
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(f"{BATCH}=") and fs.exists(
            _jvm(spark).org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def write_base(df: DataFrame, folder: str, last_batch: int = -1) -> None:
    """Store ``df`` as the base, then record the last batch it already contains.

    The record is written second: if a reader sees the new base with the old record, it
    merges deltas the base already holds, which yields the same rows.
    """
    materialize_table(df, folder, "base")
    marker = df.sparkSession.createDataFrame([(int(last_batch),)], f"{BATCH} bigint")
    materialize_table(marker, folder, "base_batch")


def _base_batch(spark: SparkSession, folder: str) -> int:
    if not table_exists(spark, folder, "base_batch"):
        return -1
    return int(read_table(spark, folder, "base_batch").first()[0])


def write_delta(spark: SparkSession, folder: str, batch_id: int, rows: DataFrame, touched: DataFrame,
                keys: Sequence[str]) -> None:
    """Record that ``batch_id`` replaced the rows of the ``touched`` keys with ``rows``."""
    key = F.struct(*[F.col(k) for k in keys]).alias(KEY)
    touched.select(key).distinct().write.mode("overwrite").parquet(f"{folder}/touched/{BATCH}={batch_id}")
    rows.write.mode("overwrite").parquet(f"{folder}/deltas/{BATCH}={batch_id}")


def read_current(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """The current table: base rows of untouched keys plus the latest delta of each touched key."""
    base = read_table(spark, folder, "base") if table_exists(spark, folder, "base") else None
    base_batch = _base_batch(spark, folder)
    batches = [b for b in _committed_batches(spark, f"{folder}/touched")
               if b > base_batch and b in set(_committed_batches(spark, f"{folder}/deltas"))]
    if not batches:
        if base is None:
            raise FileNotFoundError(f"no table under {folder}")
        return base
    touched = _with_batch(spark, folder, "touched", batches, [KEY])
    latest = touched.groupBy(KEY).agg(F.max(BATCH).alias("_latest"))
    deltas = _with_batch(spark, folder, "deltas", batches, None)
    key = F.struct(*[F.col(k) for k in keys])
    fresh = deltas.join(latest, on=(key == F.col(KEY)) & (F.col(BATCH) == F.col("_latest")), how="left_semi")
    columns = [c for c in deltas.columns if c != BATCH]
    out = fresh.select(*columns)
    if base is not None:
        kept = base.join(latest.select(KEY), on=key == F.col(KEY), how="left_anti").select(*columns)
        out = kept.unionByName(out)
    return out


def _with_batch(spark: SparkSession, folder: str, part: str, batches: list[int], columns) -> DataFrame:
    """Rows of the committed batches of one part, each tagged with its batch id."""
    frames = []
    for b in batches:
        df = spark.read.parquet(f"{folder}/{part}/{BATCH}={b}")
        if columns:
            df = df.select(*columns)
        frames.append(df.withColumn(BATCH, F.lit(b).cast("bigint")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def compact(spark: SparkSession, folder: str, keys: Sequence[str]) -> None:
    """Fold every committed delta into a new base version."""
    batches = _committed_batches(spark, f"{folder}/deltas")
    if not batches:
        return
    write_base(read_current(spark, folder, keys), folder, max(batches))


def pending_batches(spark: SparkSession, folder: str) -> int:
    """How many committed deltas a reader has to merge on top of the base."""
    base_batch = _base_batch(spark, folder)
    return len([b for b in _committed_batches(spark, f"{folder}/deltas") if b > base_batch])
