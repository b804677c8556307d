"""Stored runs: a failure keeps what was stored, and running again gives the same tables.

The rows, including the unreadable id, are made up for the test.
"""

from __future__ import annotations

import tempfile

import pytest

from builders import account, agent, conversation, event, raw_tables
from deskflow.plans import runs, staging
from deskflow.sources import files
from deskflow.sources.tables import RawTables


def _raw(spark):
    return raw_tables(
        spark, [account(1, 1, "Acme")], [agent(1, 1, 1, "Bot", True), agent(2, 1, 10, "Ana", False)],
        [conversation(1, 1, 1, "resolved", "n1", "10:00", "10:01", "10:20")],
        [event(1, 1, 1, 1, "10:00", "conversation_created"), event(2, 1, 1, 1, "10:05", "conversation_assignment_changed", 10),
         event(3, 1, 1, 1, "10:30", "conversation_resolved", 10)],
    )


def _rows(spark, warehouse, name, namespace="analytics"):
    return sorted(map(tuple, files.read_table(spark, warehouse, name, namespace).collect()), key=str)


def test_rerun_gives_identical_tables_and_a_failure_keeps_them(spark):
    warehouse = tempfile.mkdtemp(prefix="deskflow-runs-")
    good = _raw(spark)
    checks = runs.full_refresh_run(good, warehouse).collect()
    assert len(checks) == 31 and len({(r["dataset"], r["check_name"]) for r in checks}) == 31
    first = {n: _rows(spark, warehouse, n) for n in ("service_time_metrics", "human_escalation_metrics")}
    runs.full_refresh_run(good, warehouse).collect()
    assert {n: _rows(spark, warehouse, n) for n in first} == first

    bad_events = spark.createDataFrame(
        [("x12", "conversation_created", "1", "1", "", "1", "2025-01-01 10:00:00", "2025-01-01 10:00:00", "1")],
        "id string, event_type string, account_id string, inbox_id string, user_id string, "
        "conversation_id string, created_at string, updated_at string, instance string",
    )
    bad = RawTables(good.accounts, good.agents, good.conversations, bad_events)
    with pytest.raises(Exception, match="unreadable integer"):
        runs.full_refresh_run(bad, warehouse)
    assert {n: _rows(spark, warehouse, n) for n in first} == first
    kpis = files.read_table(spark, warehouse, "report_kpis", "reports").first()
    assert kpis["conversations"] == 1 and kpis["avg_resolution_time_minutes"] == 30.0


def test_snapshots_merge_into_the_stored_headers(spark):
    warehouse = tempfile.mkdtemp(prefix="deskflow-runs-")
    batches = [
        [conversation(1, 1, 1, "open", "n1", "10:00"), conversation(2, 1, 1, "open", "n1", "10:00", updated="12:00")],
        [conversation(1, 1, 1, "resolved", "n1", "10:00", updated="11:00"), conversation(2, 1, 1, "pending", "n1", "10:00"),
         conversation(3, 1, 1, "snoozed", "n1", "10:00", updated=None)],
    ]
    for rows in batches:
        raw = raw_tables(spark, [], [], rows, []).conversations
        runs.merge_conversation_snapshots(staging.stg_conversations(raw), warehouse)
    stored = files.read_table(spark, warehouse, "current_conversations", "analytics")
    assert {r["conversation_id"]: r["status"] for r in stored.collect()} == {1: "resolved", 2: "open", 3: "snoozed"}
    assert stored.count() == 3


def test_unreadable_rows_are_set_apart_and_the_rest_is_staged(spark):
    warehouse = tempfile.mkdtemp(prefix="deskflow-runs-")
    good = _raw(spark)
    tables = {"accounts": good.accounts, "agents": good.agents, "support_conversations": good.conversations,
              "conversation_events": good.conversation_events}
    numbered = {n: t.selectExpr(*[f"cast({c} AS string) AS {c}" for c in t.columns], "1L AS row_number") for n, t in tables.items()}
    events = numbered["conversation_events"]
    numbered["conversation_events"] = events.selectExpr(
        "if(id = '2', 'x2', id) AS id", *[c for c in events.columns if c not in ("id", "row_number")], "cast(id AS bigint) AS row_number"
    )
    values = runs.validated_staging_run(numbered, warehouse).collect()
    assert list(map(tuple, values)) == [("conversation_events", "id", 2, "x2")]
    assert [r["id"] for r in files.read_table(spark, warehouse, "conversation_events", "quarantine").collect()] == ["x2"]
    assert files.read_table(spark, warehouse, "accounts", "quarantine").count() == 0
    staged = files.read_table(spark, warehouse, "stg_conversation_events", "staging").collect()
    assert sorted(r["event_id"] for r in staged) == [1, 3]


def test_only_new_and_changed_files_are_loaded_again(spark, tmp_path, monkeypatch):
    source, warehouse = tmp_path / "exports", str(tmp_path / "warehouse")
    source.mkdir()
    for name in "ab":
        (source / f"{name}.csv").write_text("x\n1\n")
    read, scan = [], files.scan_file

    def noted(spark, path, multi_line):
        name = path.rsplit("/", 1)[-1]
        read.append(name)
        if name == "b.csv" and len(read) == 2:
            raise RuntimeError("stopped")
        return scan(spark, path, multi_line)

    def load():
        read.clear()
        rows = runs.load_raw_tables(spark, str(source), warehouse, only_changed=True).collect()
        return list(read), {r["table_name"]: r["row_count"] for r in rows}

    monkeypatch.setattr(runs, "scan_file", noted)
    with pytest.raises(RuntimeError, match="stopped"):
        load()
    assert load() == (["b.csv"], {"a": 1, "b": 1})
    (source / "a.csv").write_text("x\n1\n2\n")
    (source / "c.csv").write_text("x\n")
    assert load() == (["a.csv", "c.csv"], {"a": 2, "b": 1, "c": 0})
    assert load() == ([], {"a": 2, "b": 1, "c": 0})


def test_exported_files_become_reports(spark, tmp_path):
    good = _raw(spark)
    for name in ("accounts", "agents", "conversations", "conversation_events"):
        table = getattr(good, name).toPandas()
        table.to_csv(tmp_path / f"{name}.csv", index=False)
    cells = runs.files_to_reports_run(spark, str(tmp_path), tempfile.mkdtemp(prefix="deskflow-runs-")).collect()
    values = {(r["report_name"], r["row_number"], r["column_name"]): r["text_value"] or r["number_value"] for r in cells}
    assert len(values) == len(cells) and {k[0] for k in values} == set(runs.REPORT_NAMES)
    assert values["report_kpis", 1, "conversations"] == 1
    assert values["report_kpis", 1, "avg_resolution_time_minutes"] == 30
    assert values["report_account_ranking", 1, "account_name"] == "Acme"
    assert values["report_resolution_level", 1, "resolution_level"] == "n1"


def test_sql_reads_the_newest_tables_by_name(spark):
    warehouse, raw = tempfile.mkdtemp(prefix="deskflow-runs-"), _raw(spark)
    query = """SELECT m.conversation_id, a.account_name, m.resolution_time_minutes FROM analytics.service_time_metrics m
               JOIN staging.stg_accounts a USING (instance, account_id) ORDER BY 1"""
    runs.full_refresh_run(raw, warehouse)
    assert list(map(tuple, spark.sql(query).collect())) == [(1, "Acme", 30.0)]
    sizes = {(r["table_schema"], r["table_name"]): (r["row_count"], r["column_count"]) for r in runs.sql_table_sizes(spark).collect()}
    assert len(sizes) == 28 and sizes["staging", "stg_conversation_events"] == (3, 9)
    assert sizes["staging", "data_quality_checks"] == (12, 3)

    more = raw_tables(spark, [], [], [conversation(2, 1, 1, "open", "n1", "11:00")], []).conversations
    runs.full_refresh_run(RawTables(raw.accounts, raw.agents, raw.conversations.union(more), raw.conversation_events), warehouse)
    assert [r[0] for r in spark.sql(query).collect()] == [1, 2]


def test_only_a_build_that_passes_its_checks_is_released(spark):
    warehouse, good = tempfile.mkdtemp(prefix="deskflow-runs-"), _raw(spark)
    orphan = raw_tables(spark, [], [], [], [event(9, 1, 1, 99, "10:00", "conversation_created")]).conversation_events
    bad = RawTables(good.accounts, good.agents, good.conversations, good.conversation_events.union(orphan))

    def released_events():
        return _rows(spark, runs.released_warehouse(spark, warehouse), "stg_conversation_events", "staging")

    with pytest.raises(FileNotFoundError):
        released_events()
    assert all(r["is_released"] for r in runs.checked_release_run(good, warehouse).collect())
    assert len(released_events()) == 3
    rejected = runs.checked_release_run(bad, warehouse).collect()
    assert len(rejected) == 7 and not any(r["is_released"] for r in rejected)
    assert [(r["check_name"], r["check_value"], r["row_count"]) for r in rejected if not r["passed"]] == [
        ("events_without_matching_conversation", 1, 4)
    ]
    assert len(released_events()) == 3


def test_a_share_equal_to_the_limit_passes_and_an_empty_table_does_not(spark):
    def released(rows, found, max_share):
        checks = [(dataset, name, found) for dataset, name in runs.CRITICAL_CHECKS]
        checks += [(dataset, "rows", rows) for dataset in ("conversations", "conversation_events", "service_time_metrics")]
        table = spark.createDataFrame(checks, "dataset string, check_name string, check_value bigint")
        return {r["is_released"] for r in runs.critical_checks(table, max_share).collect()}

    assert released(100, 2, 0.02) == {True}
    assert released(100, 3, 0.02) == {False}
    assert released(0, 0, 0.02) == {False}
