"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from builders import account, agent, conversation, event, raw_tables
from deskflow import jobs
from deskflow.plans import metrics
from deskflow.plans.analysis import conversation_assignee_counts
from deskflow.plans.model import HelpdeskModel
from deskflow.sources.files import stored_once

CORE = ["conversation_journey_intervals", "service_time_metrics", "service_time_by_resolution_level",
        "human_escalation_by_agent", "journey_path_frequencies", "hourly_queue_backlog"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_evaluation_and_no_single_partition_shuffle(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            # Only a global aggregate may gather into one task, and only its partial results.
            assert "HashAggregate(keys=[]" in lines[i + 1], line


def test_events_are_partitioned_by_conversation_and_time_chunk(spark, data_root):
    plan = _plan(jobs.conversation_event_timeline(spark, os.path.join(data_root, "sf0.001")))
    assert "hashpartitioning(instance" in plan and "_time_chunk" in plan
    window_lines = [line for line in plan.splitlines() if "Window [" in line]
    assert window_lines and all("_time_chunk" in line for line in window_lines if "row_number" in line)


def test_only_very_long_conversations_are_cut(spark, data_root):
    m = jobs.model(spark, os.path.join(data_root, "sf0.01"))
    assert {tuple(r)[:3] for r in m.event_chunks.collect()} == {(1, 1, 1)}
    assert m.stg_events_chunked.where("_time_chunk >= 0").select("conversation_id").distinct().count() == 1


def test_dimensions_are_broadcast(spark, data_root):
    plan = _plan(jobs.conversation_journey_intervals(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("BroadcastHashJoin") >= 2


def test_results_do_not_depend_on_the_partition_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    outputs = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = jobs.service_time_by_resolution_level(spark, folder).collect()
            outputs.append(sorted(map(tuple, rows), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert outputs[0] == outputs[1]


def test_looked_up_ids_reach_the_scans(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for df, test in [(jobs.conversation_lookup(spark, folder, 7), "EqualTo"), (jobs.journey_sample(spark, folder), "LessThanOrEqual")]:
        scans = [line for line in _plan(df).splitlines() if "FileScan" in line and "conversation_events" in line]
        assert scans and all(f"{test}(conversation_id," in line for line in scans)


def test_the_journey_sample_holds_the_lowest_ids(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    summary = jobs.conversation_journey_summary(spark, folder)
    lowest = sorted(r[0] for r in summary.select("conversation_id").collect())
    for n in (1, 25):
        assert [r["conversation_id"] for r in jobs.journey_sample(spark, folder, n).collect()] == lowest[:n]


def test_staging_checks_read_the_events_once(spark, data_root):
    checks = jobs.data_quality_checks(spark, os.path.join(data_root, "sf0.001"))
    checks.collect()
    final = _plan(checks).split("Initial Plan")[0]
    scans = [line for line in final.splitlines() if "FileScan" in line and "conversation_events.parquet" in line]
    # Counting the raw rows reads no column.
    assert len([line for line in scans if "ReadSchema: struct<>" not in line]) == 1


def event_scans(df) -> int:
    """How often the executed plan of ``df`` reads the events, reused stages counted once."""
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    return sum("FileScan" in line and "conversation_events.parquet" in line for line in final.splitlines())


def test_rollups_with_medians_read_stored_facts(spark, data_root):
    m = jobs.model(spark, os.path.join(data_root, "sf0.001"))
    assert event_scans(m.service_time_metrics) == 1
    assert event_scans(m.service_time_by_account) == event_scans(m.service_time_by_resolution_level) == 0


def test_all_rollups_at_once_equal_those_one_by_one(spark, data_root):
    """With rows added that have nulls in keys and values."""
    facts = jobs.model(spark, os.path.join(data_root, "sf0.01")).rollup_facts
    unknown = [F.lit(None).cast(facts.schema[c].dataType).alias(c) if c in ("account_id", "resolution_level") else c for c in facts.columns]
    facts = facts.union(facts.select(*unknown).limit(50)).union(facts.limit(3).select(*[F.lit(None) for _ in facts.columns]))
    facts = stored_once(facts, "test-facts")
    found = metrics.service_time_rollups(facts)
    assert list(found) == list(metrics.ROLLUP_KEYS)
    for name, table in found.items():
        single = getattr(metrics, name)(facts)
        assert table.columns == single.columns
        assert sorted(map(tuple, table.collect()), key=str) == sorted(map(tuple, single.collect()), key=str)


def test_handover_counts_derive_the_intervals_once(spark):
    # Rows made up for the test.
    raw = raw_tables(spark, [account(1, 1, "Acme")], [agent(1, 1, 10, "Ana", False)],
                     [conversation(1, 1, 1, "open", "n1", "10:00")],
                     [event(1, 1, 1, 1, "10:00", "conversation_created"),
                      event(2, 1, 1, 1, "10:05", "conversation_assignment_changed", 10)])
    read = conversation_assignee_counts(HelpdeskModel(raw).intervals_chunked).inputFiles()
    assert read and all("handover-intervals" in path for path in read)
