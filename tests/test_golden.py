"""A hand-worked fixture: five conversations whose every figure was computed by hand.

The rows are invented for the test. Case A is reopened, B has no created event and an
unknown assignee, C has no events, D ends on a human assignment, E has a human reply
before the assignment; one event belongs to no conversation.
"""

from __future__ import annotations

import pytest

from builders import account, agent, conversation, event, raw_tables
from deskflow.plans.model import HelpdeskModel

CREATED = "conversation_created"
ASSIGN = "conversation_assignment_changed"
RESOLVED = "conversation_resolved"
OPENED = "conversation_opened"


@pytest.fixture(scope="module")
def model(spark):
    accounts = [account(1, 1, "Acme"), account(2, 1, "Beta")]
    agents = [agent(1, 1, 1, "Bot", True), agent(2, 1, 10, "Ana", False), agent(3, 2, 10, "Rui", False)]
    conversations = [
        conversation(100, 1, 1, "resolved", "n2", "10:00", "10:03", "10:25"),
        conversation(100, 2, 1, "resolved", "n1", "09:00", "09:06", None),
        conversation(101, 1, 1, "resolved", "n1", "08:00", None, None),
        conversation(102, 1, 1, "open", "n2", "13:00:00.900", None, None),
        conversation(101, 2, 1, "resolved", "n2", "14:00", "14:02", "14:02"),
    ]
    events = [
        event(1, 1, 1, 100, "10:00", CREATED),
        event(2, 1, 1, 100, "10:02", ASSIGN, 1),
        event(2, 1, 1, 100, "10:02", ASSIGN, 1),
        event(3, 1, 1, 100, "10:10", ASSIGN),
        event(4, 1, 1, 100, "10:15", ASSIGN, 10),
        event(5, 1, 1, 100, "11:00", RESOLVED, 10),
        event(6, 1, 1, 100, "12:00", OPENED, 10),
        event(7, 1, 1, 100, "12:30", RESOLVED, 10),
        event(8, 2, 1, 100, "09:05", ASSIGN, 99),
        event(9, 2, 1, 100, "09:20", RESOLVED, 99),
        event(10, 1, 1, 102, "13:00:00.900", CREATED),
        event(11, 1, 1, 102, "13:01:00.100", ASSIGN, 10),
        event(12, 2, 1, 101, "14:00", CREATED),
        event(13, 2, 1, 101, "14:04", ASSIGN, 10),
        event(14, 2, 1, 101, "14:30", RESOLVED, 10),
        event(15, 1, 1, 999, "15:00", "conversation_snoozed"),
    ]
    return HelpdeskModel(raw_tables(spark, accounts, agents, conversations, events))


def _by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_interval_states_and_minutes(model):
    rows = model.conversation_journey_intervals.collect()
    got = {r["event_id"]: (r["interval_state"], r["interval_minutes"]) for r in rows}
    assert got == {
        1: ("queue", 2.0), 2: ("ai_service", 8.0), 3: ("queue", 5.0), 4: ("human_service", 45.0),
        5: ("resolved", 60.0), 6: ("human_service", 30.0), 7: ("terminal", None),
        8: ("unknown_assignee_service", 15.0), 9: ("terminal", None),
        10: ("queue", 1.0), 11: ("terminal", None),
        12: ("queue", 4.0), 13: ("human_service", 26.0), 14: ("terminal", None),
        15: ("terminal", None),
    }
    orphan = [r for r in rows if r["event_id"] == 15][0]
    assert orphan["account_name"] == "Acme" and orphan["inbox_name"] is None


def test_fact_table(model):
    facts = _by_key(model.service_time_metrics.collect(), "instance", "account_id", "conversation_id")
    expected = {
        # (queue, ai, human, unknown, first resolution, resolution, resolved, issue)
        (1, 1, 100): (7.0, 8.0, 75.0, 0.0, 60.0, 150.0, True, False),
        (2, 1, 100): (0.0, 0.0, 0.0, 15.0, 20.0, 20.0, True, True),
        (1, 1, 101): (0.0, 0.0, 0.0, 0.0, None, None, True, True),
        (1, 1, 102): (1.0, 0.0, 0.0, 0.0, None, None, False, False),
        (2, 1, 101): (4.0, 0.0, 26.0, 0.0, 30.0, 30.0, True, False),
    }
    for key, exp in expected.items():
        r = facts[key]
        got = (r["queue_minutes"], r["ai_service_minutes"], r["human_service_minutes"], r["unknown_service_minutes"],
               r["first_resolution_time_minutes"], r["resolution_time_minutes"], r["is_resolved"],
               r["has_data_quality_issue"])
        assert got == exp, key
        assert r["service_minutes"] == r["ai_service_minutes"] + r["human_service_minutes"] + r["unknown_service_minutes"]


def test_escalations(model):
    rows = _by_key(model.human_escalation_metrics.collect(), "instance", "account_id", "conversation_id")
    assert set(rows) == {(1, 1, 100), (2, 1, 101)}
    a, e = rows[(1, 1, 100)], rows[(2, 1, 101)]
    assert (a["minutes_until_human_assignment"], a["human_wait_until_first_reply_minutes"]) == (15.0, 10.0)
    assert (e["minutes_until_human_assignment"], e["human_wait_until_first_reply_minutes"]) == (4.0, -2.0)
    assert e["has_human_reply_before_assignment"] is True and a["has_human_reply_before_assignment"] is False


def test_report_kpis(model):
    (row,) = model.report_kpis.collect()
    assert tuple(row) == (5, 4, 1, 66.67, 2.4, 24.8, 1.6, 20.2, 3.67, 2)


def _checks(df):
    return {(r["dataset"], r["check_name"]): r["check_value"] for r in df.collect()}


def test_staging_checks(model):
    conversations, events = "conversations", "conversation_events"
    assert _checks(model.data_quality_checks) == {
        ("accounts", "rows"): 2, ("agents", "rows"): 3, (conversations, "rows"): 5, (events, "rows"): 15,
        (conversations, "duplicate_conversation_key"): 0, (events, "duplicate_event_key"): 0,
        (conversations, "raw_exact_duplicates_removed"): 0, (events, "raw_exact_duplicates_removed"): 1,
        (conversations, "missing_created_at"): 0, (events, "missing_created_at"): 0,
        (events, "events_without_matching_conversation"): 1, (events, "unknown_event_type"): 1,
    }


def test_checks_of_later_layers(model):
    intervals, summary = "conversation_journey_intervals", "conversation_journey_summary"
    assert _checks(model.journey_quality_checks) == {
        ("conversation_event_timeline", "rows"): 15, (intervals, "negative_intervals"): 0,
        (intervals, "terminal_intervals"): 5, (intervals, "unknown_assignee_service_intervals"): 1,
        (summary, "rows"): 5, (summary, "conversations_without_events"): 1,
        (summary, "conversations_without_created_event"): 2, (summary, "conversations_without_resolution_event"): 2,
        (summary, "conversations_without_created_at_fallback"): 0,
    }
    facts = "service_time_metrics"
    assert _checks(model.service_metrics_quality_checks) == {
        (facts, "rows"): 5, (facts, "resolved_without_resolution_time"): 1, (facts, "negative_resolution_time"): 0,
        (facts, "negative_first_reply_time"): 0, (facts, "conversations_with_quality_issue"): 2,
    }
    escalated = "human_escalation_metrics"
    assert _checks(model.human_escalation_quality_checks) == {
        (escalated, "rows"): 2, (escalated, "missing_first_human_reply"): 0,
        (escalated, "negative_human_wait_until_first_reply"): 1, (escalated, "reply_before_assignment"): 1,
        (escalated, "conversations_with_quality_issue"): 0,
    }


def test_key_insights(model):
    rows = model.report_key_insights.collect()
    assert [r["insight_order"] for r in rows] == [1, 2, 3]
    # n2 human average: (75 + 0 + 26) / 3 = 33.666..., rounded 33.67; n1: 0.
    assert rows[0]["insight_text"] == "N2 averages 33.67 min of human service against 0.00 min in N1."
    assert rows[1]["insight_text"] == "Acme averages 150.00 min to resolution."
    assert rows[2]["insight_text"] == "Acme / Support averages 10.00 min until the first human reply."
