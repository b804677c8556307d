"""Purpose-built analyses checked by held-out accuracy or by brute force.

All conversations here are made up for the test.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from builders import account, agent, conversation, event, raw_tables
from deskflow.plans import business_hours, risk
from deskflow.plans.model import HelpdeskModel

CREATED = "conversation_created"
ASSIGN = "conversation_assignment_changed"
RESOLVED = "conversation_resolved"


def _clock(minutes: int) -> str:
    return f"{minutes // 60:02d}:{minutes % 60:02d}"


def test_risk_model_learns_an_early_pattern(spark):
    """Long early queues lead to a human; short ones end with the bot. Held-out AUC must be high."""
    rng = random.Random(11)
    convs, events = [], []
    eid = 0
    for cid in range(1, 401):
        start = rng.randrange(0, 600)
        long_queue = rng.random() < 0.5
        wait = rng.randrange(40, 90) if long_queue else rng.randrange(1, 10)
        status = "open" if cid % 10 == 0 else "resolved"
        convs.append(conversation(cid, 1, 1, status, "n1", _clock(start)))
        steps = [(start, CREATED, None), (start + wait, ASSIGN, 1), (start + wait + 5, ASSIGN, 10 if long_queue else 1)]
        if status == "resolved":
            steps.append((start + wait + 20, RESOLVED, 10 if long_queue else 1))
        for t, kind, user in steps:
            eid += 1
            events.append(event(eid, 1, 1, cid, _clock(min(t, 1439)), kind, user))
    raw = raw_tables(spark, [account(1, 1, "Acme")], [agent(1, 1, 1, "Bot", True), agent(2, 1, 10, "Ana", False)],
                     convs, events)
    m = HelpdeskModel(raw)
    features = risk.early_features(m.conversation_journey_intervals, m.stg_conversations)
    fitted = risk.fit_escalation_model(features)
    assert fitted.test_rows > 30
    assert fitted.test_auc > 0.9
    scored = risk.score_open_conversations(fitted, features).collect()
    # Every tenth conversation is open; those that already met a human are not scored.
    waiting = features.where("current_status = 'open' and label = 0").count()
    assert len(scored) == waiting > 0
    assert all(0.0 <= r["escalation_probability"] <= 1.0 for r in scored)


def test_business_hours_count_only_staffed_time(spark):
    """A 08:00-20:00 UTC queue interval with staffed hours 09-17 in UTC counts 8 hours."""
    raw = raw_tables(
        spark,
        [account(1, 1, "Acme", tz="UTC", open_h=9, close_h=17), account(2, 1, "Beta", tz="America/Sao_Paulo", open_h=9, close_h=17)],
        [agent(1, 1, 1, "Bot", True)],
        [conversation(1, 1, 1, "resolved", "n1", "08:00"), conversation(1, 2, 1, "resolved", "n1", "08:00")],
        [event(1, 1, 1, 1, "08:00", CREATED), event(2, 1, 1, 1, "20:00", RESOLVED, 1),
         event(3, 2, 1, 1, "08:00", CREATED), event(4, 2, 1, 1, "20:00", RESOLVED, 1)],
    )
    m = HelpdeskModel(raw)
    out = business_hours.business_hours_service_time(
        m.conversation_journey_intervals, m.conversation_journey_event_summary, m.stg_accounts
    )
    rows = {r["instance"]: r for r in out.collect()}
    assert rows[1]["business_queue_minutes"] == 8 * 60
    assert rows[1]["business_resolution_minutes"] == 8 * 60
    # Sao Paulo is UTC-3: staffed 12:00-20:00 UTC, so 08:00-20:00 UTC holds 8 staffed hours too,
    # while 08:00-12:00 UTC falls before opening.
    assert rows[2]["business_queue_minutes"] == 8 * 60
    assert rows[1]["wall_clock_queue_minutes"] == 12 * 60


def test_quality_alerts_flag_a_volume_drop(spark):
    from deskflow.plans.alerts import quality_alerts

    days = [(f"2025-01-{d:02d}", 100.0 if d != 10 else 20.0, 0.01, 0.0, 0.0) for d in range(1, 12)]
    daily = spark.createDataFrame(days, "event_date string, volume double, orphan_share double, "
                                        "unreadable_time_share double, missing_resolution_time_share double")
    daily = daily.withColumn("event_date", F.to_date("event_date"))
    alerts = quality_alerts(daily).collect()
    assert [(str(r["event_date"]), r["alert"]) for r in alerts] == [("2025-01-10", "volume_drop")]


def test_quality_alerts_flag_a_day_without_events(spark):
    from deskflow.plans.alerts import quality_alerts

    days = [(f"2025-01-{d:02d}", 100.0, 0.01, 0.0, 0.0) for d in (1, 2, 4)]
    daily = spark.createDataFrame(days, "event_date string, volume double, orphan_share double, "
                                        "unreadable_time_share double, missing_resolution_time_share double")
    alerts = quality_alerts(daily.withColumn("event_date", F.to_date("event_date"))).collect()
    assert [(str(r["event_date"]), r["alert"], r["value"]) for r in alerts] == [("2025-01-03", "volume_drop", 0.0)]


def test_large_numeric_ids_keep_their_value(spark):
    from deskflow.functions.expr import lenient_int, strict_int

    df = spark.createDataFrame([(12345678.0,), (10.5,), (None,)], "v double")
    kind = df.schema["v"].dataType
    assert [r[0] for r in df.select(lenient_int("v", kind)).collect()] == [12345678, None, None]
    assert [r[0] for r in df.where("v is null or v > 11").select(strict_int("v", kind)).collect()] == [12345678, None]
