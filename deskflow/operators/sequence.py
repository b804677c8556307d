"""Ordered sequences per key that stay parallel when one key holds a large share of rows.

A ``row_number``/``lead`` window partitioned by the key sends every row of a key to one task.
That suits nearly all keys, but a help-desk integration loop can put a tenth of all events
into a single conversation. So a sketch of frequent items finds the few keys with very many rows
(:func:`frequent_keys`), and only their rows are cut into *chunks*: consecutive ranges of the
leading sort column (event time in whole-hour buckets by default). Then

1. one window partitioned by ``(key, chunk)`` numbers rows and looks one row ahead; a key that
   is not cut is complete after this step;
2. for the cut keys, a small table of chunks (row count and the values of the first row) is
   windowed per key, which gives each chunk its row offset and the first row of the next one;
3. a left join with that table, broadcast after a size check, finishes the cut keys' rows.

The window consumes input that is already hash partitioned on ``(key, chunk)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.functions.expr import epoch_seconds
from deskflow.operators.joins import bounded_broadcast
from deskflow.sources.files import stored_once

# Chunk id of all rows of a key that is not cut; smaller than any real chunk.
WHOLE = -(1 << 62)

# Keys with more rows than this are cut: a task sorts half a million events within seconds.
ROWS_PER_TASK = 500_000
# The sketch misses no key with more than about 1/37,500 of all rows.
MOST_KEYS, TRACKED_KEYS = 1_000, 50_000

# Chunk ids of rows whose ordering time is null start near this value: larger than any real
# chunk, so those rows come last, as an ascending nulls-last order requires.
NULL_TIME_CHUNK = 1 << 62

# Rows without a time are cut by their id instead, into ranges of 2 ** ID_RANGE_BITS ids.
ID_RANGE_BITS = 14


def time_chunk(time_col: str, id_col: str, chunk_seconds: int) -> Column:
    """Chunk id of a ``timestamp_ntz``: whole buckets of ``chunk_seconds`` since 1970.

    ``id_col`` is the sort column after the time. It cuts the rows without a time, so they
    spread over tasks, too; rows without either come last.
    """
    bucket = F.floor(epoch_seconds(F.col(time_col)) / F.lit(chunk_seconds)).cast("bigint")
    id_range = F.coalesce(F.shiftright(id_col, ID_RANGE_BITS), F.lit(1 << (63 - ID_RANGE_BITS)))
    return F.coalesce(bucket, F.lit(NULL_TIME_CHUNK) + id_range)


def frequent_keys(df: DataFrame, keys: Sequence[str], rows: int = ROWS_PER_TASK) -> list[int]:
    """Hashes of the keys with at least about ``rows`` rows, and of the most frequent one in any case.

    Reads only the key columns, into a sketch of bounded size. Null key parts count as values.
    """
    hashes = df.select(F.xxhash64(*keys).alias("key_hash"))
    top = hashes.agg(F.expr(f"approx_top_k(key_hash, {MOST_KEYS}, {TRACKED_KEYS})").alias("top")).first()["top"] or []
    return [found["item"] for i, found in enumerate(top) if i == 0 or found["count"] >= rows]


def chunk_of(keys: Sequence[str], cut: Sequence[int], time_col: str, id_col: str, chunk_seconds: int) -> Column:
    """The time chunk of rows whose key's hash is in ``cut``; all other rows are in one chunk for each key."""
    return F.when(F.xxhash64(*keys).isin(*cut), time_chunk(time_col, id_col, chunk_seconds)).otherwise(F.lit(WHOLE))


def order_struct(order_cols: Sequence[str], payload: dict[str, str]) -> Column:
    """A struct whose natural ordering is ``order_cols`` ascending with nulls last.

    Each column is preceded by its null flag (false sorts before true), so ``min`` of
    the struct is the first row in the window order; ``payload`` fields ride along.
    """
    fields = []
    for i, c in enumerate(order_cols):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"k{i}"))
    fields += [F.col(src).alias(f"p_{out}") for out, src in payload.items()]
    return F.struct(*fields)


def chunk_table(
    df: DataFrame, keys: Sequence[str], chunk_col: str, order_cols: Sequence[str], next_cols: dict[str, str]
) -> DataFrame:
    """One row for each chunk of the cut keys: its size, offset, and the first row after it.

    The table is stored under the session's checkpoint folder, since several steps read it.
    """
    first = F.min(order_struct(order_cols, next_cols)).alias("_first")
    sizes = df.where(F.col(chunk_col) != WHOLE).groupBy(*keys, chunk_col).agg(F.count(F.lit(1)).alias("_chunk_rows"), first)
    order = Window.partitionBy(*keys).orderBy(F.col(chunk_col).asc())
    through = F.sum("_chunk_rows").over(order.rowsBetween(Window.unboundedPreceding, 0))
    table = sizes.select(
        *keys,
        chunk_col,
        "_chunk_rows",
        (through - F.col("_chunk_rows")).alias("_chunk_offset"),
        *[F.lead(F.col(f"_first.p_{out}")).over(order).alias(f"_after_{out}") for out in next_cols],
    )
    return stored_once(table, "event-chunks")


def sequence_with_next(
    df: DataFrame,
    keys: Sequence[str],
    chunk_col: str,
    order_cols: Sequence[str],
    next_cols: dict[str, str],
    position_col: str,
    chunks: DataFrame | None = None,
    place: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``position_col`` and the following row's values per key.

    Rows are ordered by ``order_cols``, each ascending with nulls last; null key parts form keys
    like values do. ``df`` must carry ``chunk_col``: ``WHOLE``, or for keys that are cut a chunk id
    that is non-decreasing along that order (see :func:`chunk_of`). ``next_cols`` maps output names
    to source columns whose next-row value is wanted; the last row of a key gets nulls.
    ``chunks`` is the result of :func:`chunk_table`, if there is one already. ``place`` names columns
    that follow from key and chunk, if ``df`` is partitioned by them.
    """
    keys = list(keys)
    if chunks is None:
        chunks = chunk_table(df, keys, chunk_col, order_cols, next_cols)
    w = Window.partitionBy(*place, *keys, chunk_col).orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    local = df.select(
        "*",
        F.row_number().over(w).cast("bigint").alias("_pos_in_chunk"),
        *[F.lead(src).over(w).alias(f"_lead_{out}") for out, src in next_cols.items()],
    )
    renamed = bounded_broadcast(chunks.select(*[F.col(c).alias(f"_c_{c}") for c in [*keys, chunk_col]], *chunks.columns[len(keys) + 1 :]))
    same = F.col(chunk_col) == F.col(f"_c_{chunk_col}")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_c_{k}"))
    joined = local.join(renamed, same, "left")
    is_last_in_chunk = F.coalesce(F.col("_pos_in_chunk") == F.col("_chunk_rows"), F.lit(False))
    return joined.select(
        *[c for c in df.columns if c != position_col and c not in next_cols],
        (F.coalesce("_chunk_offset", F.lit(0)) + F.col("_pos_in_chunk")).alias(position_col),
        *[F.when(is_last_in_chunk, F.col(f"_after_{out}")).otherwise(F.col(f"_lead_{out}")).alias(out) for out in next_cols],
    )
