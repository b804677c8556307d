"""Reading files into tables and writing tables to storage.

Paths go through Hadoop's FileSystem layer (the one Spark uses), so the same code works
on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from deskflow.functions.expr import parse_time
from deskflow.operators.numbering import with_row_numbers
from deskflow.session import ensure_checkpoint_dir

SUPPORTED_EXTENSIONS = {".csv": "csv", ".json": "json", ".jsonl": "json", ".ndjson": "json", ".parquet": "parquet"}
CSV_DELIMITERS = [",", ";", "\t", "|"]


# File system helpers ------------------------------------------------------------------

def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """All files under ``folder``, recursively, as fully qualified paths in sorted order."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        out.append(it.next().getPath().toString())
    return sorted(out)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder``."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def _delete(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the session's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new scratch folder and read back, for results that several steps read."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Scans ----------------------------------------------------------------------------------

def _first_line(spark: SparkSession, path: str) -> str | None:
    rows = spark.read.text(path).limit(1).collect()
    return rows[0][0] if rows else None


def _starts_array(spark: SparkSession, path: str) -> bool:
    """Whether a JSON file begins with an array; only one character of its first line is collected."""
    first = spark.read.text(path).select(F.substring(F.ltrim("value"), 1, 1)).limit(1).collect()
    return bool(first) and first[0][0] == "["


def detect_delimiter(header: str) -> str:
    """The candidate delimiter that splits the header line into the most fields."""
    return max(CSV_DELIMITERS, key=lambda d: (header.count(d), -CSV_DELIMITERS.index(d)))


def needs_whole_files(spark: SparkSession, path: str) -> bool:
    """Whether a CSV field holds a line break, or a line is read differently if files are split.

    Such a line has an odd number of quotes, a carriage return before its end, or only white space.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    returns = F.instr(line, "\r")
    blank = line.rlike(r"^[\x00-\x20]+$") & (line != "\r")
    lines = spark.read.option("lineSep", "\n").text(path)
    return not lines.where((quotes % 2 == 1) | ((returns > 0) & (returns < F.length(line))) | blank).isEmpty()


def scan_csv(
    spark: SparkSession, path: str, delimiter: str | None = None, schema: StructType | str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV with a header row; an empty field reads as null.

    The delimiter is detected from the header line when not given. Without a schema the
    types are inferred, and a column whose values do not all parse as one type stays
    text. Quoted fields may hold delimiters, doubled quotes and line breaks. Line breaks in
    fields make one task read each file; files without any are split over many. A first pass
    over the lines finds out, unless ``multi_line`` tells.
    """
    if multi_line is None:
        multi_line = needs_whole_files(spark, path)
    if delimiter is None:
        header = _first_line(spark, path) or ""
        delimiter = detect_delimiter(header)
    reader = (
        spark.read.option("header", True)
        .option("sep", delimiter)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read newline-delimited JSON objects or one top-level array of objects.

    A key missing from an object reads as null. Without a schema, columns follow the key
    order of the first object (Spark's inference alone would sort them by name).
    """
    array = _starts_array(spark, path)
    reader = spark.read.option("multiLine", array).option("encoding", "UTF-8")
    if schema is not None:
        return reader.schema(schema).json(path)
    df = reader.json(path)
    order = _json_key_order(spark, path, array)
    ordered = [c for c in order if c in df.columns] + [c for c in df.columns if c not in order]
    return df.select(*ordered)


def _json_key_order(spark: SparkSession, path: str, array: bool) -> list[str]:
    if array:
        return []
    first = _first_line(spark, path)
    try:
        obj = json.loads(first) if first else {}
    except ValueError:
        return []
    return list(obj) if isinstance(obj, dict) else []


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with its stored schema."""
    return spark.read.parquet(path)


def scan_file(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Read one supported file by its extension (case ignored); ``multi_line`` as in ``scan_csv``."""
    kind = SUPPORTED_EXTENSIONS[_extension(path)]
    if kind == "csv":
        return scan_csv(spark, path, multi_line=multi_line)
    if kind == "json":
        return scan_json(spark, path)
    return scan_parquet(spark, path)


# Directory ingest -----------------------------------------------------------------------

def _extension(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return ("." + name.rsplit(".", 1)[-1]).lower() if "." in name else ""


def table_name_for(path: str) -> str:
    """Table name from a file stem: lower-cased, runs of other characters as one underscore,
    outer underscores stripped, 'dataset' if empty, 't_' before a leading digit."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    stem = name.rsplit(".", 1)[0] if "." in name else name
    cleaned = re.sub(r"[^a-z0-9_]+", "_", stem.lower()).strip("_")
    if not cleaned:
        cleaned = "dataset"
    if cleaned[0].isdigit():
        cleaned = "t_" + cleaned
    return cleaned


def unique_names(paths: list[str]) -> list[str]:
    """Names for ``paths`` in order, adding _2, _3, ... when a name is already taken."""
    taken: set[str] = set()
    out = []
    for path in paths:
        base = table_name_for(path)
        name, n = base, 1
        while name in taken:
            n += 1
            name = f"{base}_{n}"
        taken.add(name)
        out.append(name)
    return out


@dataclass(frozen=True)
class IngestedTable:
    name: str
    path: str
    table: DataFrame


@dataclass(frozen=True)
class SourceFile:
    """A file to load, the name of its table, and what tells whether it has changed."""

    name: str
    path: str
    length: int
    modified: int


def source_files(spark: SparkSession, folder: str) -> list[SourceFile]:
    """Every supported file under ``folder`` (recursively, sorted).

    A folder that Spark wrote under a file's name, such as ``events.csv/`` with its part files and
    ``_SUCCESS`` marker, counts as one file.
    """
    found = list_files(spark, folder)
    markers = [p.removesuffix("/_SUCCESS") for p in found if p.endswith("/_SUCCESS")]
    written = {p for p in markers if _extension(p) in SUPPORTED_EXTENSIONS}
    parts: dict[str, list[str]] = {}
    for path in found:
        above = [path[:i] for i, c in enumerate(path) if c == "/" and path[:i] in written]
        if above or _extension(path) in SUPPORTED_EXTENSIONS:
            parts.setdefault(above[0] if above else path, []).append(path)
    out = []
    for name, path in zip(unique_names(sorted(parts)), sorted(parts)):
        fs, _ = _fs_path(spark, path)
        statuses = [fs.getFileStatus(_jvm(spark).org.apache.hadoop.fs.Path(p)) for p in parts[path]]
        out.append(SourceFile(
            name, path, sum(s.getLen() for s in statuses), max(s.getModificationTime() for s in statuses)
        ))
    return out


def ingest_directory(spark: SparkSession, folder: str, multi_line: bool | None = None) -> list[IngestedTable]:
    """Every supported file under ``folder`` (recursively, sorted) as a named lazy table.

    ``multi_line`` is as in :func:`scan_csv`.
    """
    return [IngestedTable(f.name, f.path, scan_file(spark, f.path, multi_line)) for f in source_files(spark, folder)]


def ingest_summary(spark: SparkSession, tables: list[IngestedTable], with_columns: bool = False) -> DataFrame:
    """One row per ingested file: table_name, file_path, row_count (and column_count)."""
    rows = []
    for t in tables:
        row = (t.name, t.path, t.table.count())
        rows.append(row + (len(t.table.columns),) if with_columns else row)
    schema = "table_name string, file_path string, row_count bigint"
    if with_columns:
        schema += ", column_count int"
    return spark.createDataFrame(rows, schema)


# Sinks ----------------------------------------------------------------------------------

# Stored tables take about a fifth less room than with Spark's default.
COMPRESSION = "zstd"


def table_path(warehouse: str, name: str, namespace: str | None = None) -> str:
    parts = [warehouse.rstrip("/")] + ([namespace] if namespace else []) + [name]
    return "/".join(parts)


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders of a table (those holding Spark's _SUCCESS marker), oldest first."""
    fs, p = _fs_path(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and fs.exists(
            _jvm(spark).org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            out.append(status.getPath().toString())
    return sorted(out)


def new_version_name() -> str:
    return f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


# Names of the table folders that this process wrote; only these may be removed again.
_written: set[str] = set()


def written_here(path: str) -> None:
    """Note that this process writes the folder ``path``, whose name no other folder has."""
    _written.add(path.rsplit("/", 1)[-1])


def materialize_table(df: DataFrame, warehouse: str, name: str, namespace: str | None = None,
                      partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as Parquet under the name, replacing any earlier table whole.

    Each write goes to a new version folder inside the table folder; readers take the
    newest version that Spark committed (it holds the ``_SUCCESS`` marker). So a reader
    never sees a half-written table, a failed write leaves the earlier table as the one
    read, and nothing earlier is deleted (older versions stay for rollback until the
    storage's retention removes them). Returns the stored table read back.
    """
    spark = df.sparkSession
    version = f"{table_path(warehouse, name, namespace)}/{new_version_name()}"
    writer = (df.write.mode("errorifexists").option("compression", COMPRESSION)
              .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    written_here(version)
    writer.parquet(version)
    return spark.read.parquet(version)


def table_exists(spark: SparkSession, warehouse: str, name: str, namespace: str | None = None) -> bool:
    return bool(_versions(spark, table_path(warehouse, name, namespace)))


def newest_version(spark: SparkSession, warehouse: str, name: str, namespace: str | None = None) -> str:
    """The folder of the newest committed version of a stored table."""
    versions = _versions(spark, table_path(warehouse, name, namespace))
    if not versions:
        raise FileNotFoundError(f"no stored table {namespace + '.' if namespace else ''}{name} in {warehouse}")
    return versions[-1]


def read_table(spark: SparkSession, warehouse: str, name: str, namespace: str | None = None) -> DataFrame:
    """The newest committed version of a stored table."""
    return read_version(spark, newest_version(spark, warehouse, name, namespace))


# Column that names a row's bucket, and the ending of versions that list buckets
# (see :mod:`deskflow.sources.buckets`).
BUCKET = "_bucket"
BUCKETED = "-buckets"


@dataclass(frozen=True)
class BucketList:
    """Where the buckets of one version lie; ``places`` maps each bucket that has rows to its folder."""

    key: str
    buckets: int
    schema: StructType
    places: dict[int, str]


def bucket_list(spark: SparkSession, version: str) -> BucketList:
    """The buckets of a version; there are few, however many rows they hold."""
    if not version.endswith(BUCKETED):
        raise ValueError(f"{version} is not stored in buckets; a full refresh stores it so")
    rows = spark.read.parquet(version).collect()
    head = next(r for r in rows if r["schema"])
    places = {r["bucket"]: r["folder"] for r in rows if r["folder"]}
    return BucketList(head["key"], head["buckets"], StructType.fromJson(json.loads(head["schema"])), places)


def version_query(spark: SparkSession, version: str, buckets: set[int] | None = None) -> str:
    """SQL that reads a version, or only some ``buckets`` of it; Spark skips the files of all others."""
    if not version.endswith(BUCKETED):
        return f"SELECT * FROM parquet.`{version}`"
    listed = bucket_list(spark, version)
    folders: dict[str, list[int]] = {}
    for bucket, folder in listed.places.items():
        if buckets is None or bucket in buckets:
            folders.setdefault(folder, []).append(bucket)
    # A part without rows gives the columns of a table that has none.
    typed = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in listed.schema.fields)
    names = ", ".join(f"`{f.name}`" for f in listed.schema.fields)
    return " UNION ALL ".join([f"SELECT {typed} WHERE false"] + [
        f"SELECT {names} FROM parquet.`{folder}` WHERE {BUCKET} IN ({', '.join(map(str, sorted(found)))})"
        for folder, found in folders.items()
    ])


def read_version(spark: SparkSession, version: str, buckets: set[int] | None = None) -> DataFrame:
    """The rows of one version, or of some of its buckets."""
    if version.endswith(BUCKETED):
        return spark.sql(version_query(spark, version, buckets))
    return spark.read.parquet(version)


def remove_older_versions(spark: SparkSession, warehouse: str, name: str, namespace: str | None = None) -> list[str]:
    """Remove what the newest version of a table no longer uses, as far as this process wrote it.

    Returns the unused folders that other processes wrote. They stay, for the storage's own
    retention to remove.
    """
    folder = table_path(warehouse, name, namespace)
    newest = newest_version(spark, warehouse, name, namespace)
    places = bucket_list(spark, newest).places if newest.endswith(BUCKETED) else {}
    used: dict[str, set[str]] = {}
    for bucket, place in places.items():
        used.setdefault(place.rsplit("/", 1)[-1], set()).add(f"{BUCKET}={bucket}")
    left = []
    for found in list_folders(spark, folder):
        if found == newest.rsplit("/", 1)[-1] or not found.startswith(("v=", "rows=")):
            continue
        inside = used.get(found)
        unused = [found] if inside is None else [
            f"{found}/{part}" for part in list_folders(spark, f"{folder}/{found}") if part not in inside
        ]
        for path in unused:
            if found in _written:
                _delete(spark, f"{folder}/{path}")
            else:
                left.append(f"{folder}/{path}")
    return left


def profile_table(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Describe a table: (one row per column with its position, name, type and the row
    count; five sample rows)."""
    spark = df.sparkSession
    count = df.count()
    rows = [(name, i + 1, f.name, f.dataType.simpleString(), count) for i, f in enumerate(df.schema.fields)]
    desc = spark.createDataFrame(
        rows, "table_name string, column_position int, column_name string, column_type string, row_count bigint"
    )
    return desc, df.limit(5)


def plain_number(c: Column) -> Column:
    """Decimal text without exponent or trailing zeros, such as 12345678.9 or -0.5."""
    text = c.cast("decimal(38,9)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed)


def export_csv(df: DataFrame, path: str, order: list[Column] | None = None) -> str:
    """Write a report table as one UTF-8 CSV file with a header, rows in ``order``.

    Null is an empty field; text holding commas, quotes or line breaks is quoted;
    floating-point numbers are written as plain decimals. Reports are small (one row
    per account, team or agent), so the sorted rows are gathered into one file-writing
    task; the sort itself runs distributed.
    """
    spark = df.sparkSession
    cols = [
        plain_number(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    ordered = df.orderBy(*order) if order else df
    out = ordered.select(*cols)
    folder = f"{path}.__parts_{uuid.uuid4().hex[:12]}"
    (
        out.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", False)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("emptyValue", '""')
        .option("nullValue", "")
        .csv(folder)
    )
    parts = [p for p in list_files(spark, folder) if p.rsplit("/", 1)[-1].startswith("part-")]
    if parts:
        _publish_file(spark, parts[0], path)
    else:
        header = ",".join(df.columns)
        spark.createDataFrame([(header,)], "value string").coalesce(1).write.text(folder + "_header")
        hp = [p for p in list_files(spark, folder + "_header") if p.rsplit("/", 1)[-1].startswith("part-")]
        _publish_file(spark, hp[0], path)
        _delete(spark, folder + "_header")
    _delete(spark, folder)
    return path


def _publish_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move a finished file to its published name, atomically replacing an earlier one."""
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_path, dst_path = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_path.toUri(), conf)
    fc.mkdir(dst_path.getParent(), jvm.org.apache.hadoop.fs.permission.FsPermission.getDirDefault(), True)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    rename_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_options[0] = overwrite
    fc.rename(src_path, dst_path, rename_options)


def read_lines(spark: SparkSession, path: str, header_lines: int = 0) -> DataFrame:
    """A text file as (line_number from 1, line_text), numbered in file order after the header."""
    lines = spark.read.option("lineSep", "\n").text(path)
    numbered = with_row_numbers(lines, "line_number")
    return numbered.filter(F.col("line_number") > header_lines).select(
        (F.col("line_number") - header_lines).alias("line_number"), F.col("value").alias("line_text")
    )


def write_partitioned_archive(events: DataFrame, path: str, time_col: str = "created_at") -> None:
    """Write raw rows unchanged into folders by UTC event date, replacing only those dates.

    Rows whose time does not parse go to the partition for unknown dates. Dynamic
    partition overwrite keeps every date that this write does not touch.
    """
    dated = events.select("*", F.to_date(parse_time(time_col, events.schema[time_col].dataType)).alias("event_date"))
    # Rebalancing brings the rows of a date together, so a date gets few files, and splits
    # large dates over several tasks.
    (
        dated.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )
