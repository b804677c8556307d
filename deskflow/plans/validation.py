"""Strict-column validation that quarantines bad raw values instead of failing a run.

Staging fails the job on the first unreadable strict value (an id that is not an
integer, a flag that is not true or false). This pass finds every such value up front,
with the data line it came from, so the bad rows can be set apart and fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.expr import is_strict_bool_text, is_strict_int_text
from deskflow.operators.numbering import with_file_row_numbers
from deskflow.plans.staging import STRICT_COLUMNS
from deskflow.sources.files import needs_whole_files


def read_csv_numbered(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """A CSV file with a header, every column as text, plus ``row_number`` (1-based data line).

    The part files of a folder that Spark wrote are numbered on in the order of their names. Files
    are split over many tasks unless a field holds a line break.
    """
    text = (
        spark.read.option("header", True).option("sep", delimiter).option("quote", '"').option("escape", '"')
        .option("multiLine", needs_whole_files(spark, path)).option("inferSchema", False).csv(path)
    )
    return with_file_row_numbers(text, "row_number")


def unreadable_values(table: DataFrame, dataset: str) -> Column:
    """Array of (column_name, raw_value) for a row's strict values that are present but cannot be read."""
    items = []
    for column, kind in STRICT_COLUMNS.get(dataset, []):
        if column not in table.columns:
            continue
        value = F.col(column).cast("string")
        ok = is_strict_bool_text(value) if kind == "bool" else is_strict_int_text(value)
        items.append(
            F.when(value.isNotNull() & ~ok, F.struct(F.lit(column).alias("column_name"), value.alias("raw_value")))
        )
    none = F.lit(None).cast("struct<column_name: string, raw_value: string>")
    return F.array_compact(F.array(*items, none))


def strict_value_validation(numbered_tables: dict[str, DataFrame]) -> DataFrame:
    """One row per raw row and strict column whose non-null value cannot be read.

    ``numbered_tables`` maps raw table names to text tables carrying ``row_number``.
    Output columns: dataset, column_name, row_number, raw_value.
    """
    parts = []
    for dataset, df in numbered_tables.items():
        bad = df.select("row_number", F.explode(unreadable_values(df, dataset)).alias("_bad"))
        parts.append(bad.select(
            F.lit(dataset).alias("dataset"), F.col("_bad.column_name").alias("column_name"),
            "row_number", F.col("_bad.raw_value").alias("raw_value"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
