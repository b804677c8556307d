"""Lasting resolutions, AI-first savings, the dashboard cube, restated metrics and the waiting board.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import EVENT_SCHEMA, account, agent, conversation, event, raw_tables
from deskflow.operators import deltas
from deskflow.plans import analysis, dashboard, outcomes, restatement
from deskflow.plans.model import HelpdeskModel
from deskflow.sources.files import read_table
from deskflow.streaming.waiting import maintain_waiting_board, read_waiting_board

CREATED = "conversation_created"
ASSIGN = "conversation_assignment_changed"
RESOLVED = "conversation_resolved"
OPENED = "conversation_opened"
AGENTS = [agent(1, 1, 1, "Bot", True), agent(2, 1, 10, "Ana", False)]


def on(day: int, row: tuple) -> tuple:
    """The row moved from the first of January to another day of that month."""
    return tuple(v.replace("2025-01-01", f"2025-01-{day:02d}") if isinstance(v, str) else v for v in row)


def _lasting(spark, conversations, events):
    m = HelpdeskModel(raw_tables(spark, [account(1, 1)], AGENTS, conversations, events))
    latest = analysis.latest_event_time(m.raw.conversation_events)
    rows = outcomes.first_contact_resolution(m.event_intervals, m.stg_conversations, latest).collect()
    return {r["had_human"]: (r["resolved_conversations"], r["reopened"], r["recontacted"], r["lasting"]) for r in rows}


END = on(30, event(99, 1, 1, 999, "12:00", CREATED))


def _resolved(conv_id: int, day: int = 1, user: int | None = None, clock: str = "11:00") -> list[tuple]:
    first = on(day, event(conv_id * 10, 1, 1, conv_id, "10:00", CREATED, user))
    return [first, on(day, event(conv_id * 10 + 1, 1, 1, conv_id, clock, RESOLVED, user))]


def test_a_week_ends_exactly_seven_days_after_the_resolution(spark):
    headers = [conversation(i, 1, 1, "resolved", "n1", "10:00", contact_id=i) for i in (1, 2, 3)]
    reopened = [
        on(8, event(18, 1, 1, 1, "11:00", OPENED)),
        on(8, event(28, 1, 1, 2, "11:00:00.001", OPENED)),
        event(38, 1, 1, 3, "11:00", OPENED),
    ]
    events = [e for i in (1, 2, 3) for e in _resolved(i)] + reopened + [END]
    assert _lasting(spark, headers, events + events) == {False: (3, 1, 0, 2)}


def test_only_another_conversation_of_the_contact_counts(spark):
    """Contact 7 has many conversations in one hour; contact 8 one whose created event follows its resolution."""
    crowd = [conversation(i, 1, 1, "open", "n1", f"10:{i}", contact_id=7) for i in range(20, 40)]
    headers = [*crowd, conversation(50, 1, 1, "resolved", "n1", "10:00", contact_id=8)]
    events = [
        event(1, 1, 1, 20, "10:38:30", RESOLVED), event(2, 1, 1, 39, "10:39:30", RESOLVED, 10),
        event(3, 1, 1, 50, "10:00", RESOLVED), event(4, 1, 1, 50, "10:30", CREATED), END,
    ]
    assert _lasting(spark, headers, events) == {False: (3, 0, 1, 2)}


def test_resolutions_of_the_last_week_are_left_out(spark):
    headers = [conversation(i, 1, 1, "resolved", "n1", "10:00", contact_id=i) for i in (1, 2)]
    events = [*_resolved(1, 23, user=10), *_resolved(2, 23, clock="12:00:01"), END]
    assert _lasting(spark, headers, events) == {True: (1, 0, 0, 1)}


def test_savings_compare_within_the_inbox(spark):
    events = [
        # Answered by AI first, then 10 minutes of a human.
        event(1, 1, 1, 1, "10:00", ASSIGN, 1), event(2, 1, 1, 1, "10:05", ASSIGN, 10), event(3, 1, 1, 1, "10:15", RESOLVED),
        # Answered by a human first: 30 and 60 minutes.
        event(4, 1, 1, 2, "10:00", ASSIGN, 10), event(5, 1, 1, 2, "10:30", RESOLVED),
        event(6, 1, 1, 3, "10:00", ASSIGN, 10), event(7, 1, 1, 3, "11:00", RESOLVED),
        # Another inbox without such conversations; then one that nobody answered.
        event(8, 1, 1, 4, "10:00", ASSIGN, 1, inbox_id=2), event(9, 1, 1, 4, "10:30", RESOLVED, inbox_id=2),
        event(10, 1, 1, 5, "10:00", CREATED), event(11, 1, 1, 5, "10:30", RESOLVED),
        event(12, 1, 2, 6, "10:00", ASSIGN, 1), event(13, 1, 2, 6, "10:30", RESOLVED),
    ]
    headers = [conversation(1, 1, 1, status, "n1", "10:00") for status in ("open", "resolved")]
    m = HelpdeskModel(raw_tables(spark, [account(1, 1), account(1, 1, "Again")], AGENTS, headers, events))
    rows = sorted(map(tuple, outcomes.ai_first_savings(m.event_intervals).collect()))
    assert rows == [(1, 1, 2, 1, 10.0, 45.0, 35.0), (1, 2, 1, 0, None, None, None)]


def test_every_filter_choice_counts_all_conversations(spark):
    headers = [
        conversation(1, 1, 1, "resolved", "n1", "10:00"), conversation(2, 1, 1, "open", None, "10:00", team=None),
        conversation(3, 1, 1, "open", None, None, inbox_id=2), conversation(3, 2, 1, "open", "n1", "10:00"),
    ]
    m = HelpdeskModel(raw_tables(spark, [account(1, 1), account(2, 1)], AGENTS, headers, _resolved(1)))
    cube = dashboard.dashboard_cube(m.service_time_metrics).cache()
    totals = cube.groupBy("instance", "filters").agg(F.sum("conversations").alias("n")).collect()
    assert len(totals) == 32
    assert all(r["n"] == {1: 3, 2: 1}[r["instance"]] for r in totals)
    by_level = {r["resolution_level"]: r for r in cube.where("instance = 1 AND filters = 'resolution_level'").collect()}
    assert by_level[None]["conversations"] == 2 and by_level[None]["median_resolution_time_minutes"] is None
    assert by_level["n1"]["median_resolution_time_minutes"] == 60.0
    assert cube.where("instance = 1 AND filters = 'created_month' AND created_month IS NULL").count() == 1


def _restated(spark, events):
    headers = [conversation(1, 1, 1, status, "n1", "10:00") for status in ("open", "resolved")]
    headers += [conversation(2, 1, 1, "open", "n1", "10:00")]
    raw = raw_tables(spark, [account(1, 1), account(1, 1, "Again")], AGENTS, headers, events)
    warehouse = tempfile.mkdtemp(prefix="deskflow-restated-")
    rows = restatement.restated_metrics_run(raw, warehouse).collect()
    return {r["metric"]: tuple(r)[3:] for r in rows}, warehouse


def test_a_late_resolution_changes_its_conversation_only(spark):
    """Conversation 1 has two headers, each with two account rows; its resolution was written two hours late."""
    events = [
        event(1, 1, 1, 1, "10:00", CREATED), event(2, 1, 1, 1, "11:00", RESOLVED, updated="13:00"),
        event(3, 1, 1, 2, "10:00", CREATED), event(4, 1, 1, 2, "10:30", RESOLVED, updated="11:30"),
    ]
    found, warehouse = _restated(spark, events)
    assert found["resolution_time_minutes"] == (6, 4, 30.0, 50.0)
    assert found["human_service_minutes"] == (6, 0, 0.0, 0.0)
    changed = read_table(spark, warehouse, "restated_conversations", "analytics")
    assert {r["conversation_id"] for r in changed.collect()} == {1}
    late = changed.where("metric = 'first_resolution_time_minutes'").select("published_value", "restated_value")
    assert [tuple(r) for r in late.collect()] == [(None, 60.0)] * 4
    for version in ("published", "restated"):
        assert read_table(spark, warehouse, f"service_time_metrics_{version}", "analytics").count() == 6


def test_nothing_is_restated_without_late_events(spark):
    found, warehouse = _restated(spark, _resolved(1))
    assert len(found) == 5 and all(changed == 0 and before == after for _, changed, before, after in found.values())
    assert read_table(spark, warehouse, "restated_conversations", "analytics").isEmpty()


BATCHES = [
    [event(1, 1, 1, 1, "10:00", CREATED), event(2, 1, 1, 1, "10:30", ASSIGN), event(3, 1, 1, 2, "09:00", CREATED)],
    # Conversation 2 is served; conversation 3 waits; an event without a time says nothing.
    [event(4, 1, 1, 2, "09:30", ASSIGN, 10), event(5, 1, 1, 3, "11:00", None, inbox_id=2), event(6, 1, 1, 3, None, RESOLVED)],
    # A late event shows that conversation 1 was served in between, and a first one comes again.
    [event(7, 1, 1, 1, "10:15", ASSIGN, 1), event(3, 1, 1, 2, "09:00", CREATED)],
]


def clock(hour: int, minute: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, hour, minute)


def _board(spark, folder):
    return {r["inbox_id"]: (r["waiting_conversations"], r["oldest_waiting_since_at_utc"]) for r in read_waiting_board(spark, folder).collect()}


def test_board_follows_late_events_and_restarts(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="deskflow-board-")
    source, folder, ckpt = (os.path.join(base, p) for p in ("source", "board", "checkpoint"))
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema
    expected = [
        {1: (2, clock(9, 0))},
        {1: (1, clock(10, 0)), 2: (1, clock(11, 0))},
        {1: (1, clock(10, 30)), 2: (1, clock(11, 0))},
    ]

    def run():
        maintain_waiting_board(spark, source, schema, folder, ckpt, compact_every=2).awaitTermination()

    for rows, board in zip(BATCHES, expected):
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        # The first attempt stops after the batch's rows are stored, before the board is.
        with monkeypatch.context() as stopped:
            stopped.setattr(deltas, "pending_batches", lambda *a: 1 / 0)
            with pytest.raises(Exception, match="ZeroDivisionError"):
                run()
        run()
        assert _board(spark, folder) == board
    run()
    assert _board(spark, folder) == expected[-1]
