"""Edge cases of the business rules, each on a few rows made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import account, agent, conversation, event, raw_tables
from deskflow.operators.percentiles import exact_percentiles
from deskflow.operators.sequence import WHOLE, chunk_of, frequent_keys, sequence_with_next
from deskflow.plans.model import HelpdeskModel
from deskflow.plans import staging
from deskflow.plans.analysis import conversation_assignee_counts

CREATED = "conversation_created"
ASSIGN = "conversation_assignment_changed"
RESOLVED = "conversation_resolved"
OPENED = "conversation_opened"


def _model(spark, convs, events, agents=None, accounts=None, chunk_seconds=3600):
    raw = raw_tables(
        spark,
        accounts or [account(1, 1, "Acme")],
        agents or [agent(1, 1, 1, "Bot", True), agent(2, 1, 10, "Ana", False)],
        convs,
        events,
    )
    return HelpdeskModel(raw, chunk_seconds=chunk_seconds)


def _states(model):
    return {r["event_id"]: r["interval_state"] for r in model.conversation_journey_intervals.collect()}


def test_assignee_is_not_carried_forward(spark):
    m = _model(spark, [conversation(1, 1, 1, "open", "n1", "10:00")], [
        event(1, 1, 1, 1, "10:00", CREATED),
        event(2, 1, 1, 1, "10:05", ASSIGN, 10),
        event(3, 1, 1, 1, "10:10", OPENED),
        event(4, 1, 1, 1, "10:20", ASSIGN, 10),
    ])
    assert _states(m) == {1: "queue", 2: "human_service", 3: "queue", 4: "terminal"}


def test_null_times_sort_last_and_end_the_journey_early(spark):
    m = _model(spark, [conversation(1, 1, 1, "open", "n1", "10:00")], [
        event(1, 1, 1, 1, "10:00", CREATED),
        event(2, 1, 1, 1, None, ASSIGN, 10),
        event(3, 1, 1, 1, "10:10", ASSIGN, 1),
    ])
    rows = {r["event_id"]: r for r in m.conversation_event_timeline.collect()}
    assert [rows[i]["event_sequence"] for i in (1, 3, 2)] == [1, 2, 3]
    assert _states(m) == {1: "queue", 3: "terminal", 2: "terminal"}


def test_null_bot_flag_counts_as_human_and_bot_wins_among_records(spark):
    agents = [agent(1, 1, 1, "Bot", None), agent(2, 1, 1, "Bot", True), agent(3, 1, 10, "Ana", None),
              agent(4, 1, 11, "Rui", False), agent(5, 1, 11, "Rui", None)]
    m = _model(spark, [conversation(1, 1, 1, "open", "n1", "10:00")], [
        event(1, 1, 1, 1, "10:00", ASSIGN, 1),
        event(2, 1, 1, 1, "10:05", ASSIGN, 10),
        event(3, 1, 1, 1, "10:10", ASSIGN, 11),
        event(4, 1, 1, 1, "10:15", ASSIGN, 77),
        event(5, 1, 1, 1, "10:20", RESOLVED, 77),
    ], agents=agents)
    assert _states(m) == {1: "ai_service", 2: "human_service", 3: "human_service",
                          4: "unknown_assignee_service", 5: "terminal"}
    dim = {r["user_id"]: r["is_ai_agent"] for r in m.dim_agents_by_user.collect()}
    assert dim == {1: True, 10: None, 11: False}


def test_other_inbox_events_split_the_summary_and_drop_the_escalation(spark):
    m = _model(spark, [conversation(1, 1, 1, "open", "n2", "10:00", None, "10:30")], [
        event(1, 1, 1, 1, "10:00", CREATED),
        event(2, 1, 1, 1, "10:05", ASSIGN, 10, inbox_id=101),
        event(3, 1, 1, 1, "10:20", ASSIGN, 1),
    ])
    summary = m.conversation_journey_summary.collect()
    assert len(summary) == 1 and summary[0]["human_service_minutes"] == 0.0
    assert m.first_human_assignment.collect()[0]["inbox_id"] == 101
    assert m.human_escalation_metrics.count() == 0


def test_repeated_conversation_rows_multiply_intervals(spark):
    convs = [conversation(1, 1, 1, "open", "n1", "10:00"), conversation(1, 1, 1, "resolved", "n1", "10:00")]
    m = _model(spark, convs, [event(1, 1, 1, 1, "10:00", CREATED), event(2, 1, 1, 1, "10:10", ASSIGN, 1)])
    assert m.conversation_journey_intervals.count() == 4
    facts = m.service_time_metrics.collect()
    assert sorted(r["queue_minutes"] for r in facts) == [20.0, 20.0]


def test_three_valued_flags_stay_null(spark):
    m = _model(spark, [conversation(1, 1, 1, None, "n1", "10:00")], [
        event(1, 1, 1, 1, "10:00", CREATED), event(2, 1, 1, 1, "10:10", ASSIGN, 1),
    ])
    row = m.service_time_metrics.first()
    assert row["is_resolved"] is None and row["has_data_quality_issue"] is None


def test_two_creation_clocks(spark):
    m = _model(spark, [conversation(1, 1, 1, "resolved", "n1", "09:50", "10:01", None)], [
        event(1, 1, 1, 1, "10:00", CREATED), event(2, 1, 1, 1, "10:30", RESOLVED, 1),
    ])
    row = m.service_time_metrics.first()
    assert row["resolution_time_minutes"] == 30.0
    assert row["first_reply_time_minutes"] == 11.0


def test_unreadable_strict_value_fails_the_job(spark):
    bad = spark.createDataFrame(
        [("x12", "conversation_created", "1", "1", "", "1", "2025-01-01 10:00:00", "2025-01-01 10:00:00", "1")],
        "id string, event_type string, account_id string, inbox_id string, user_id string, "
        "conversation_id string, created_at string, updated_at string, instance string",
    )
    with pytest.raises(Exception, match="unreadable integer"):
        staging.stg_conversation_events(bad).collect()


def test_chunked_sequence_equals_one_window_per_key(spark):
    """Random events across many chunks give the same positions and next values as a
    plain window over each whole key (the brute-force definition)."""
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = rng.choice([1, 2, 3, None, None])
        minute = rng.randrange(0, 600)
        t = None if rng.random() < 0.05 else f"2025-01-01 {minute // 60:02d}:{minute % 60:02d}:{rng.randrange(60):02d}"
        rows.append((key, (i % 37 << 13) or None, t, rng.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "k bigint, id bigint, t string, v string").select(
        "k", "id", F.col("t").cast("timestamp_ntz").alias("t"), "v"
    )
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last(), F.col("id").asc_nulls_last(), F.col("v").asc_nulls_last())
    expected = df.select("k", "id", "t", "v", F.row_number().over(w).alias("pos"),
                         F.lead("t").over(w).alias("next_t"), F.lead("v").over(w).alias("next_v"))
    cols = ["k", "pos", "id", "t", "v", "next_t", "next_v"]
    b = sorted((tuple(r) for r in expected.select(*cols).collect()), key=str)
    hashes = {r["h"]: r["k"] for r in df.select("k", F.xxhash64("k").alias("h")).distinct().collect()}
    # The most frequent key, here the null one, is always cut; a lower bound cuts all of them.
    for least, cut_keys in ((1_000, {None}), (1, {1, 2, 3, None})):
        cut = frequent_keys(df, ["k"], least)
        assert {hashes[h] for h in cut} == cut_keys
        chunked = df.select("*", chunk_of(["k"], cut, "t", "id", 600).alias("_c"))
        assert {r["k"] for r in chunked.where(F.col("_c") != WHOLE).collect()} == cut_keys
        got = sequence_with_next(chunked, ["k"], "_c", ["t", "id", "v"], {"next_t": "t", "next_v": "v"}, "pos")
        # Rows equal in every ordering column are identical here, so the multisets agree.
        assert sorted((tuple(r) for r in got.select(*cols).collect()), key=str) == b


def test_events_without_a_whole_key_are_kept(spark):
    """Such events form conversations of their own, without a header, whether cut or not."""
    events = [event(i, 1, 1, None, f"1{i}:00", ASSIGN if i % 2 else CREATED, 10 if i % 2 else None) for i in range(6)]
    events += [event(6, 1, None, 1, "10:00", CREATED), event(7, 1, 1, 1, "10:00", CREATED)]
    headers = [conversation(1, 1, 1, "open", "n1", "10:00"), conversation(None, 1, 1, "open", "n1", "10:00")]
    for chunk_seconds in (3600, 1 << 40):
        m = _model(spark, headers, events, chunk_seconds=chunk_seconds)
        rows = {r["event_id"]: r for r in m.conversation_event_timeline.collect()}
        assert [rows[i]["event_sequence"] for i in range(8)] == [1, 2, 3, 4, 5, 6, 1, 1]
        assert _states(m) == {0: "queue", 1: "human_service", 2: "queue", 3: "human_service", 4: "queue",
                              5: "terminal", 6: "terminal", 7: "terminal"}
        assert {r["event_id"] for r in m.orphan_events.collect()} == set(range(7))
        (orphans,) = [r for r in m.data_quality_checks.collect() if r["check_name"] == "events_without_matching_conversation"]
        assert orphans["check_value"] == 7
        counts = {r["conversation_id"]: r for r in conversation_assignee_counts(m.intervals_chunked).collect() if r["account_id"]}
        assert (counts[None]["human_intervals"], counts[None]["queue_returns"]) == (2, 2)


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", None]), None if rng.random() < 0.1 else rng.randrange(-50, 5000) / 60.0)
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p0": 0.0}, bucket_width=5.0).collect()
    for r in got:
        g = r["_group"]["g"]
        values = np.array([v for k, v in rows if k == g and v is not None])
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p0", 0.0)]:
            assert r[name] == pytest.approx(float(np.percentile(values, q * 100)), rel=1e-12, abs=1e-12)
