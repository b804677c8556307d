"""Sources, sinks and stored tables: round trips in fresh temporary folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import account, agent, conversation, event, raw_tables
from deskflow.plans import analysis, incremental, runs
from deskflow.plans.model import HelpdeskModel
from deskflow.plans.validation import read_csv_numbered
from deskflow.sources import files
from deskflow.sources.tables import RawTables


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="deskflow-test-")


def test_table_names_from_files():
    paths = ["/d/Conversation Events.CSV", "/d/2025-events.json", "/d/x/conversation_events.parquet",
             "/d/___.csv", "/d/a/b/agents.JSONL"]
    assert files.unique_names(paths) == [
        "conversation_events", "t_2025_events", "conversation_events_2", "dataset", "agents",
    ]


def test_ingest_directory_is_recursive_sorted_and_skips_other_files(spark, folder):
    spark.createDataFrame([(1, "a")], "id bigint, v string").write.parquet(os.path.join(folder, "tmp_parts"))
    part = [p for p in os.listdir(os.path.join(folder, "tmp_parts")) if p.endswith(".parquet")][0]
    os.makedirs(os.path.join(folder, "in", "sub"))
    os.rename(os.path.join(folder, "tmp_parts", part), os.path.join(folder, "in", "sub", "Rows.Parquet"))
    with open(os.path.join(folder, "in", "notes.txt"), "w") as f:
        f.write("not a table\n")
    with open(os.path.join(folder, "in", "b.csv"), "w", encoding="utf-8") as f:
        f.write('id,name\n1,"São, Paulo"\n2,"say ""hi"""\n')
    tables = files.ingest_directory(spark, os.path.join(folder, "in"))
    assert [t.name for t in tables] == ["b", "rows"]
    rows = tables[0].table.orderBy("id").collect()
    assert [r["name"] for r in rows] == ["São, Paulo", 'say "hi"']
    assert files.ingest_directory(spark, os.path.join(folder, "empty")) == []


def test_scan_csv_detects_the_delimiter_and_keeps_text_columns(spark, folder):
    path = os.path.join(folder, "e.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("id|note|n\n1|x|10\n2||abc\n")
    df = files.scan_csv(spark, path)
    assert df.columns == ["id", "note", "n"]
    assert dict(df.dtypes)["n"] == "string"
    assert df.orderBy("id").collect()[1]["note"] is None


def test_scan_json_reads_arrays_and_lines(spark, folder):
    lines = os.path.join(folder, "a.jsonl")
    with open(lines, "w", encoding="utf-8") as f:
        f.write('{"b": 1, "a": "Ação"}\n{"b": 2}\n')
    array = os.path.join(folder, "b.json")
    with open(array, "w", encoding="utf-8") as f:
        f.write('[{"b": 1, "a": "x"}, {"b": 2, "a": null}]')
    df = files.scan_json(spark, lines)
    assert df.columns == ["b", "a"] and df.orderBy("b").collect()[0]["a"] == "Ação"
    assert files.scan_json(spark, array).count() == 2


def test_materialize_replaces_whole_and_survives_a_failed_write(spark, folder):
    first = files.materialize_table(spark.range(3), folder, "t", "staging")
    assert first.count() == 3
    files.materialize_table(spark.createDataFrame([("a",)], "other string"), folder, "t", "staging")
    assert files.read_table(spark, folder, "t", "staging").columns == ["other"]
    failing = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        files.materialize_table(failing, folder, "t", "staging")
    assert [r[0] for r in files.read_table(spark, folder, "t", "staging").collect()] == ["a"]


def test_export_csv_writes_one_sorted_file_with_header(spark, folder):
    df = spark.createDataFrame(
        [("b, inc", 2, 12345678.9), ('say "x"', 1, None), ("c", 3, -0.5)], "name string, n bigint, v double"
    )
    path = os.path.join(folder, "out", "report.csv")
    files.export_csv(df, path, [F.col("n").asc()])
    with open(path, encoding="utf-8") as f:
        text = f.read()
    assert text.splitlines() == ["name,n,v", '"say ""x""",1,', '"b, inc",2,12345678.9', "c,3,-0.5"]
    empty = os.path.join(folder, "out", "empty.csv")
    files.export_csv(df.limit(0), empty, [F.col("n").asc()])
    with open(empty, encoding="utf-8") as f:
        assert f.read().splitlines() == ["name,n,v"]
    lines = files.read_lines(spark, path).orderBy("line_number").collect()
    assert [r["line_number"] for r in lines] == [1, 2, 3, 4]


def _raw(spark, convs, events):
    return raw_tables(spark, [account(1, 1, "Acme")], [agent(1, 1, 1, "Bot", True), agent(2, 1, 10, "Ana", False)],
                      convs, events)


def test_incremental_refresh_equals_full_rebuild(spark, folder):
    convs = [conversation(1, 1, 1, "resolved", "n1", "10:00"), conversation(2, 1, 1, "open", "n2", "11:00"),
             conversation(3, 1, 1, "open", "n1", "12:00")]
    events = [event(1, 1, 1, 1, "10:00", "conversation_created"), event(2, 1, 1, 1, "10:05", "conversation_assignment_changed", 1),
              event(3, 1, 1, 2, "11:00", "conversation_created"), event(4, 1, 1, 2, "11:30", "conversation_assignment_changed", 10),
              event(5, 1, 1, 1, "10:20", "conversation_resolved", 1), event(6, 1, 1, 2, "11:10", "conversation_assignment_changed", 1),
              event(7, 1, 1, 3, "12:00", "conversation_created")]
    first = _raw(spark, convs[:2], events[:4])
    second = _raw(spark, convs[1:], events[3:])
    second = RawTables(first.accounts, first.agents, second.conversations, second.conversation_events)
    runs.full_refresh_run(first, folder)
    refreshed = incremental.incremental_refresh(spark, folder, second)
    rebuilt = HelpdeskModel(_raw(spark, convs, events)).service_time_metrics
    assert sorted(map(tuple, refreshed.collect()), key=str) == sorted(map(tuple, rebuilt.collect()), key=str)


def test_snapshot_merge_is_associative(spark):
    convs = [conversation(1, 1, 1, "open", "n1", "10:00", updated="10:00"),
             conversation(1, 1, 1, "resolved", "n1", "10:00", updated="11:00"),
             conversation(2, 1, 1, "open", "n1", "10:00", updated=None),
             conversation(2, 1, 1, "pending", "n1", "10:00", updated="09:00")]
    staged = HelpdeskModel(_raw(spark, convs, [])).stg_conversations
    once = analysis.upsert_conversation_snapshots(None, staged)
    a, b = staged.where(F.col("status").isin("open")), staged.where(~F.col("status").isin("open"))
    twice = analysis.upsert_conversation_snapshots(analysis.upsert_conversation_snapshots(None, b), a)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert {r["conversation_id"]: r["status"] for r in once.collect()} == {1: "resolved", 2: "pending"}


def test_archive_replaces_only_the_dates_written(spark, tmp_path):
    path, schema = str(tmp_path / "archive"), "id int, created_at string"
    first = [(1, "2025-01-01 10:00:00.000"), (2, "2025-01-01 11:00:00.000"), (3, "2025-01-02 10:00:00.000"), (4, "N/A"), (5, None)]
    files.write_partitioned_archive(spark.createDataFrame(first, schema), path)
    files.write_partitioned_archive(spark.createDataFrame([(6, "2025-01-01 12:00:00.000")], schema), path)
    rows = spark.read.parquet(path).collect()
    assert sorted((r["id"], r["created_at"], str(r["event_date"])) for r in rows if r["id"] != 5) == [
        (3, "2025-01-02 10:00:00.000", "2025-01-02"), (4, "N/A", "None"), (6, "2025-01-01 12:00:00.000", "2025-01-01")
    ]
    assert len(rows) == 4


def test_a_json_array_on_one_line(spark, tmp_path):
    (tmp_path / "rows.json").write_text(' [{"b": 1, "a": "x"}, {"b": 2}]')
    rows = files.scan_json(spark, str(tmp_path / "rows.json")).collect()
    assert sorted((r["b"], r["a"]) for r in rows) == [(1, "x"), (2, None)]


def test_csv_without_line_breaks_in_fields_reads_the_same(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('a,b\n1,"x, ""y"""\n2,\n')
    whole, split = (files.scan_csv(spark, str(tmp_path / "rows.csv"), multi_line=m).collect() for m in (True, False))
    assert whole == split == [(1, 'x, "y"'), (2, None)]


def test_large_csv_files_of_a_folder_are_split(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("a,b\n" + "".join(f"{i},x{i}\n" for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        whole, split = (files.ingest_directory(spark, str(tmp_path), multi_line=m)[0].table for m in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert sorted(whole.collect()) == sorted(split.collect())
        stored = runs.load_raw_tables(spark, str(tmp_path), tempfile.mkdtemp(prefix="deskflow-test-"), multi_line=False)
        assert [r["row_count"] for r in stored.collect()] == [20_000]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_files_are_split_unless_a_field_holds_a_line_break(spark, folder):
    """The texts are made up for the test."""
    rows = "".join(f'{i},"a, ""b"""\n' for i in range(5_000))
    texts = {"plain": rows, "windows": rows.replace("\n", "\r\n"), "broken": rows + '5000,"two\nlines"\n', "return": rows + '5000,"x\ry"\n'}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        for name, text in texts.items():
            path = os.path.join(folder, f"{name}.csv")
            with open(path, "w", encoding="utf-8", newline="") as f:
                f.write("id,note\n" + text)
            found = files.scan_csv(spark, path)
            tasks = found.select(F.spark_partition_id()).distinct().count()
            assert (tasks > 1) == (name in ("plain", "windows"))
            assert sorted(map(tuple, found.collect())) == sorted(map(tuple, files.scan_csv(spark, path, multi_line=True).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_a_folder_that_spark_wrote_counts_as_one_file(spark, folder):
    spark.range(10).repartition(3).write.option("header", True).csv(f"{folder}/a/Some Rows.csv")
    spark.range(4).repartition(2).write.json(f"{folder}/b.json")
    spark.range(5).repartition(1).write.parquet(f"{folder}/plain")
    found = files.ingest_summary(spark, files.ingest_directory(spark, folder)).collect()
    assert [(r["table_name"], r["row_count"]) for r in found][:2] == [("some_rows", 10), ("b", 4)]
    assert [r["row_count"] for r in found][2:] == [5]
    assert found[0]["file_path"].endswith("/a/Some Rows.csv")


def test_numbered_csv_is_split_and_numbered_in_file_order(spark, folder):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.range(20_000).coalesce(1).write.option("header", True).option("maxRecordsPerFile", 7_000).csv(f"{folder}/rows.csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = read_csv_numbered(spark, f"{folder}/rows.csv")
        assert rows.where("row_number = id + 1").count() == 20_000
        assert rows.select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
