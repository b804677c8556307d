"""Partial replacement of stored tables, and the erasure of contacts that builds on it.

All rows are made up for the tests.
"""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import account, agent, conversation, event, raw_tables
from deskflow.plans import erasure, incremental, reports, runs
from deskflow.plans.model import HelpdeskModel
from deskflow.session import setting
from deskflow.sources import buckets, files

FAR = 100_000  # Ids this far apart lie in different blocks.


@pytest.fixture
def warehouse(tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "CONVERSATIONS_PER_BUCKET", 1)
    return str(tmp_path / "warehouse")


def _raw(spark, ids, contacts=None):
    """A header and three events for each conversation, all of them repeated once."""
    contacts = contacts or {}
    headers = [conversation(i, 1, 1, "resolved", "n1", "10:00", "10:01", "10:20", contact_id=contacts.get(i, i + 7)) for i in ids]
    events = [event(3 * i + n, 1, 1, i, clock, kind, user) for i in ids for n, (clock, kind, user) in enumerate([
        ("10:00", "conversation_created", None), ("10:05", "conversation_assignment_changed", 10),
        ("10:30", "conversation_resolved", 10)])]
    return raw_tables(spark, [account(1, 1, "Acme")], [agent(2, 1, 10, "Ana", False)], headers * 2, events * 2)


def _all_tables(spark, warehouse):
    places = set(runs.SQL_NAMES.values())
    return {p: sorted(map(str, files.read_table(spark, warehouse, p[1], p[0]).collect())) for p in places}


def _places(spark, warehouse, name, namespace):
    return files.bucket_list(spark, files.newest_version(spark, warehouse, name, namespace)).places


def test_a_change_rewrites_only_touched_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_WRITES", 3)
    warehouse, rows = str(tmp_path), spark.range(40).selectExpr(f"id * {FAR} AS id", "id AS v").union(spark.sql("SELECT null, -1L"))
    buckets.materialize_buckets(rows, warehouse, "t", None, "id", 16)
    expected = {(r["id"], r["v"]) for r in rows.collect()}
    before = _places(spark, warehouse, "t", None)
    for n in range(5):
        new = spark.createDataFrame([(n * FAR, 1000 + n)], "id bigint, v bigint")
        table = buckets.rewrite_touched(spark, warehouse, "t", None, new, lambda old: old.union(new))
        expected.add((n * FAR, 1000 + n))
        assert sorted(map(str, table.collect())) == sorted(str(r) for r in spark.createDataFrame(list(expected), rows.schema).collect())
        after = _places(spark, warehouse, "t", None)
        if n == 0:
            assert sum(after[b] != before[b] for b in before) == 1
        assert len(set(after.values())) <= 3


def test_a_failed_change_keeps_the_table_and_an_empty_table_keeps_its_columns(spark, tmp_path):
    warehouse, rows = str(tmp_path), spark.range(3).selectExpr("id", "timestamp_ntz'2025-01-01 10:00:00' AS t")
    table = buckets.materialize_buckets(rows, warehouse, "t", None, "id", 4)
    with pytest.raises(Exception, match="stopped"):
        buckets.rewrite_touched(spark, warehouse, "t", None, rows, lambda old: old.selectExpr("id", "if(id = 1, raise_error('stopped'), t) AS t"))
    assert files.read_table(spark, warehouse, "t").count() == 3
    empty = buckets.rewrite_touched(spark, warehouse, "t", None, rows, lambda old: old.where("false"))
    assert empty.dtypes == table.dtypes and empty.count() == 0
    assert buckets.rewrite_touched(spark, warehouse, "t", None, rows, lambda old: old.union(rows)).count() == 3


def test_refresh_leaves_the_files_of_other_conversations(spark, warehouse):
    ids = [1 + n * FAR for n in range(6)]
    runs.full_refresh_run(_raw(spark, ids), warehouse)
    before = {t: _places(spark, warehouse, t[1], t[0]) for t in runs.CONVERSATION_TABLES}
    batch = raw_tables(spark, [], [], [], [event(99, 1, 1, ids[0], "11:00", "conversation_opened")])
    facts = incremental.incremental_refresh(spark, warehouse, batch)
    assert {r["conversation_id"]: r["reopened_count"] for r in facts.collect()} == {i: int(i == ids[0]) for i in ids}
    for (namespace, name), places in before.items():
        after = _places(spark, warehouse, name, namespace)
        changed = [b for b in places if after[b] != places[b]]
        assert len(changed) == (0 if name == "stg_conversations" else 1) and len(places) > 1, name


def test_a_stopped_and_repeated_erasure_equals_a_refresh_without_the_contact(spark, warehouse, tmp_path, monkeypatch):
    ids = [1, 2, 3 + FAR, 4 + 2 * FAR]
    raw = _raw(spark, ids, {1: 8, 3 + FAR: 8})
    runs.full_refresh_run(raw, warehouse)
    contacts = spark.createDataFrame([(1, 1, 8), (1, 1, 555), (1, None, 9)], "instance bigint, account_id bigint, contact_id bigint")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(runs, "store_rollups", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            erasure.erase_contacts(raw, contacts, warehouse)
    facts = erasure.erase_contacts(raw, contacts, warehouse)
    assert sorted(r["conversation_id"] for r in facts.collect()) == [2, 4 + 2 * FAR]

    kept = _raw(spark, [2, 4 + 2 * FAR])
    runs.full_refresh_run(kept, str(tmp_path / "rebuilt"))
    assert _all_tables(spark, warehouse) == _all_tables(spark, str(tmp_path / "rebuilt"))
    # No file that is left, in any version, holds an erased conversation.
    for path in files.list_files(spark, warehouse):
        rows = spark.read.parquet(path) if path.endswith(".parquet") else None
        if rows is not None and "conversation_id" in rows.columns:
            assert rows.where(f"conversation_id IN (1, {3 + FAR})").isEmpty(), path
    assert files.read_table(spark, warehouse, "unused_folders", "erasure").isEmpty()


def test_versions_of_other_processes_are_listed_and_stay(spark, tmp_path, monkeypatch):
    warehouse, rows = str(tmp_path), spark.range(3)
    files.materialize_table(rows, warehouse, "t")
    monkeypatch.setattr(files, "_written", set())
    files.materialize_table(rows, warehouse, "t")
    files.materialize_table(rows, warehouse, "t")
    left = files.remove_older_versions(spark, warehouse, "t")
    assert len(left) == 1 and len(files.list_folders(spark, f"{warehouse}/t")) == 2
    assert files.path_exists(spark, left[0])


def _rows_scanned(df) -> int:
    """Rows that the file scans of an executed query handed on."""
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(s.metrics().apply("numOutputRows").value() for s in scans if s.nodeName().startswith("Scan parquet"))


def test_a_search_for_one_id_reads_few_rows(spark, tmp_path):
    warehouse = str(tmp_path)
    rows = spark.range(1_000_000).selectExpr("pmod(xxhash64(id), 300000) AS id", "id AS v")
    buckets.materialize_buckets(rows, warehouse, "t", None, "id", 4)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = buckets.read_id(spark, warehouse, "t", None, 150_000)
        assert sorted(r["v"] for r in found.collect()) == sorted(r["v"] for r in rows.where("id = 150000").collect())
        # A page of a file holds up to 20,000 rows.
        assert 0 < _rows_scanned(found) <= 100_000
        assert buckets.read_id(spark, warehouse, "t", None, 10**12).isEmpty()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_lookup_in_stored_facts_equals_the_computed_one(spark, tmp_path):
    warehouse, facts = str(tmp_path), HelpdeskModel(_raw(spark, [1, FAR, 2 * FAR])).service_time_metrics
    buckets.materialize_buckets(facts, warehouse, "service_time_metrics", "analytics", "conversation_id", 3)
    found = runs.stored_conversation_lookup(spark, warehouse, FAR).collect()
    expected = reports.conversation_lookup(facts, FAR).collect()
    assert len(found) == 1 and found == expected
    assert runs.stored_conversation_lookup(spark, warehouse, 5).isEmpty()


def test_distinct_rows_are_stored_with_one_shuffle(spark, tmp_path):
    rows = spark.range(0, 1_000_000, 1_000).select("id", F.lit("a").alias("v"))
    twice = rows.unionByName(rows).unionByName(spark.createDataFrame([(None, None)] * 2, "id bigint, v string"))
    stored = buckets.materialize_buckets(twice, str(tmp_path), "t", None, "id", 4, distinct=True)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, twice.distinct().collect()), key=str)
    placed = buckets._gathered(twice.withColumn("_bucket", buckets.bucket_of("id", 4)), 4, distinct=True, in_place=False)
    assert placed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_placed_tables_are_shuffled_once_for_window_join_and_storage(spark):
    rows = spark.range(200).selectExpr("id % 20 AS id", "id AS v")
    layout = buckets.layout_of(rows, "id", 4)
    left = buckets.placed(rows, layout, ["id"])
    numbered = left.withColumn("n", F.row_number().over(Window.partitionBy(*buckets.PLACE, "id").orderBy("v")))
    right = buckets.placed(rows.groupBy("id").count().hint("rebalance"), layout, ["id"])
    with setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"), \
            setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined = numbered.join(right, [*buckets.PLACE, "id"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 200
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(_bucket" in line]
    assert len(dealt) == 2 and all("id#" not in line.split("), ")[0] for line in dealt)


def test_a_layout_cuts_large_buckets_into_more_slices(spark, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_SLICE", 10)
    assert buckets.layout_of(spark.range(1000), "id", 4).slices == 100
    assert buckets.layout_of(spark.range(0), "id", 4).slices == buckets.SLICES


def test_a_refresh_of_very_many_conversations_recomputes_their_buckets(spark, warehouse, tmp_path, monkeypatch):
    """No single conversation is picked out then, and the result still equals a rebuild."""
    ids = [1, 2, 3 + FAR, 4 + 2 * FAR, 5 + 3 * FAR]
    runs.full_refresh_run(_raw(spark, ids), warehouse)
    late = [event(99, 1, 1, 1, "11:00", "conversation_opened"), event(98, 1, 1, 3 + FAR, "11:00", "conversation_opened")]
    batch = raw_tables(spark, [], [], [], late * 2)
    monkeypatch.setattr(incremental, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(incremental, "restrict_to", None)
    incremental.incremental_refresh(spark, warehouse, batch)

    raw = _raw(spark, ids)
    whole = replace(raw, conversation_events=raw.conversation_events.unionByName(batch.conversation_events))
    runs.full_refresh_run(whole, str(tmp_path / "rebuilt"))
    for namespace, name in runs.CONVERSATION_TABLES:
        found, expected = (files.read_table(spark, w, name, namespace) for w in (warehouse, str(tmp_path / "rebuilt")))
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())), name


def test_an_erasure_leaves_the_other_rows_in_place(spark, warehouse, monkeypatch):
    raw = _raw(spark, [1, 2, 3 + FAR], {1: 8})
    runs.full_refresh_run(raw, warehouse)
    seen, gathered = [], buckets._gathered

    def watched(rows, count, distinct, in_place):
        seen.append(in_place)
        return gathered(rows, count, distinct, in_place)

    monkeypatch.setattr(buckets, "_gathered", watched)
    contacts = spark.createDataFrame([(1, 1, 8)], "instance bigint, account_id bigint, contact_id bigint")
    assert erasure.erase_contacts(raw, contacts, warehouse).count() == 2
    assert seen == [True] * len(runs.CONVERSATION_TABLES)
