"""Helpers shared by the text operators: tables, shared folders and bounded text batches."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.session import ensure_checkpoint_dir

# Python objects made from a text take many times its size, so tasks work on this much at once.
SLICE_BYTES = 2 << 20
# A group of equal rows is counted in this many parts, so that no task gets all of it.
SALTS = 32


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, label: str) -> str:
    """A new path below the folder that the driver and all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, with no lineage left."""
    spark = df.sparkSession
    folder = new_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``most`` bytes of text; a row stays whole."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_text_arrays(
    df: DataFrame,
    id_col: str,
    text_col: str,
    schema: str,
    prepare: Callable[[], Callable[[pa.Array, pa.Array], dict]],
) -> DataFrame:
    """Apply a function of two Arrow arrays (ids, texts) to all rows of ``df`` in bounded batches.

    ``prepare`` runs once in each task and returns the function, which gives the output
    columns by name.
    """
    names = [part.strip().split(" ")[0] for part in re.split(r",(?![^<]*>)", schema)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            for part in text_slices(batch, "text"):
                columns = work(part.column("id"), part.column("text"))
                yield pa.RecordBatch.from_pydict({name: columns[name] for name in names})

    chosen = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(run, schema)


def map_texts(
    df: DataFrame,
    id_col: str,
    text_col: str,
    schema: str,
    prepare: Callable[[], Callable[[pa.Array, list[str | None]], dict]],
) -> DataFrame:
    """As ``map_text_arrays``, for a function that takes the texts as a list of strings."""

    def prepare_lists():
        work = prepare()
        return lambda ids, texts: work(ids, texts.to_pylist())

    return map_text_arrays(df, id_col, text_col, schema, prepare_lists)


def filter_texts(df: DataFrame, text_col: str, prepare: Callable[[], Callable[[list[str | None]], list[bool]]]) -> DataFrame:
    """The rows of ``df``, all columns unchanged, whose text passes a test.

    ``prepare`` runs once in each task and returns the test of a list of texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = prepare()
        place = df_columns.index(text_col)
        for batch in batches:
            named = pa.RecordBatch.from_arrays(batch.columns, [str(i) for i in range(batch.num_columns)])
            for part in text_slices(named, str(place)):
                kept = part.filter(pa.array(passes(part.column(place).to_pylist()), pa.bool_()))
                yield pa.RecordBatch.from_arrays(kept.columns, batch.schema.names)

    df_columns = df.columns
    return df.mapInArrow(run, df.schema)


def with_group_ids(rows: DataFrame, keys: list[str], id_col: str = "doc_id") -> DataFrame:
    """``rows`` with first_id, last_id and group_size of the rows that are equal in ``keys``.

    Large groups are aggregated and joined in parts. Keys must not be null.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(id_col), F.lit(SALTS)))
    parts = salted.groupBy(*keys, "salt").agg(
        F.min(id_col).alias("first_id"), F.max(id_col).alias("last_id"), F.count(F.lit(1)).alias("group_size")
    )
    group = Window.partitionBy(*keys)
    totals = parts.select(
        *keys,
        "salt",
        F.min("first_id").over(group).alias("first_id"),
        F.max("last_id").over(group).alias("last_id"),
        F.sum("group_size").over(group).alias("group_size"),
    )
    return salted.join(totals, [*keys, "salt"]).drop("salt")
