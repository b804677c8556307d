"""Streaming jobs: restarts neither lose nor repeat rows, and results equal batch ones.

The event rows are made up for the test and arrive as separate files.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from builders import EVENT_SCHEMA, account, agent, conversation, event, raw_tables
from deskflow.plans.model import HelpdeskModel
from deskflow.sources.tables import RawTables
from deskflow.streaming.events import maintain_journey_stream, read_stream_output, stage_events_stream

CREATED = "conversation_created"
ASSIGN = "conversation_assignment_changed"

EVENTS = [
    event(1, 1, 1, 1, "10:00", CREATED),
    event(2, 1, 1, 1, "10:05", ASSIGN, 1),
    event(3, 1, 1, 2, "11:00", CREATED),
    event(2, 1, 1, 1, "10:05", " CONVERSATION_ASSIGNMENT_CHANGED ", 1),
    event(4, 1, 1, 2, "11:30", ASSIGN, 10),
    event(5, 1, 1, 1, "10:02", ASSIGN, 10),
]


def _add_file(spark, folder, rows):
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_staging_stream_restart_adds_only_new_rows(spark):
    base = tempfile.mkdtemp(prefix="deskflow-stream-")
    source, sink, ckpt = (os.path.join(base, p) for p in ("source", "sink", "checkpoint"))
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema
    _add_file(spark, source, EVENTS[:3])
    stage_events_stream(spark, source, schema, sink, ckpt).awaitTermination()
    first = spark.read.parquet(sink).count()
    # Restart with the same checkpoint after more files arrived, one of them a repeat
    # that differs only in the case and padding of its type.
    _add_file(spark, source, EVENTS[3:])
    stage_events_stream(spark, source, schema, sink, ckpt).awaitTermination()
    stage_events_stream(spark, source, schema, sink, ckpt).awaitTermination()
    staged = spark.read.parquet(sink)
    assert first == 3
    assert staged.count() == 5
    assert staged.select("event_id").distinct().count() == 5


def test_interval_stream_equals_batch_after_a_late_event(spark):
    base = tempfile.mkdtemp(prefix="deskflow-stream-")
    source = os.path.join(base, "source")
    raw = raw_tables(spark, [account(1, 1, "Acme")], [agent(1, 1, 1, "Bot", True), agent(2, 1, 10, "Ana", False)],
                     [conversation(1, 1, 1, "open", "n1", "10:00"), conversation(2, 1, 1, "open", "n1", "11:00")],
                     EVENTS)
    batch = HelpdeskModel(raw)
    fixed = RawTables(batch.stg_accounts, batch.stg_agents, batch.stg_conversations, batch.stg_conversation_events)
    for rows in (EVENTS[:2], EVENTS[2:5], EVENTS[5:]):
        _add_file(spark, source, rows)
    warehouse = os.path.join(base, "warehouse")
    query = maintain_journey_stream(
        spark, source, raw.conversation_events.schema, fixed, warehouse, os.path.join(base, "ckpt"), compact_every=2
    )
    query.awaitTermination()
    streamed = read_stream_output(spark, warehouse, "conversation_journey_intervals")
    expected = batch.conversation_journey_intervals
    key = sorted
    assert key(map(tuple, streamed.collect()), key=str) == key(map(tuple, expected.collect()), key=str)
    # The late event at 10:02 split the first queue interval.
    first = streamed.where(F.col("event_id") == 1).first()
    assert first["interval_minutes"] == 2.0


def test_a_stop_between_events_and_delta_loses_nothing(spark, monkeypatch):
    import pytest

    from deskflow.operators import deltas

    base = tempfile.mkdtemp(prefix="deskflow-stream-")
    source = os.path.join(base, "source")
    raw = raw_tables(spark, [account(1, 1, "Acme")], [agent(1, 1, 1, "Bot", True), agent(2, 1, 10, "Ana", False)],
                     [conversation(1, 1, 1, "open", "n1", "10:00")], EVENTS)
    batch = HelpdeskModel(raw)
    fixed = RawTables(batch.stg_accounts, batch.stg_agents, batch.stg_conversations, batch.stg_conversation_events)
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema
    _add_file(spark, source, EVENTS)
    for output in ("conversation_journey_intervals", "service_time_metrics"):
        folder, ckpt = os.path.join(base, output), os.path.join(base, f"{output}-checkpoint")

        def run(output=output, folder=folder, ckpt=ckpt):
            maintain_journey_stream(spark, source, schema, fixed, folder, ckpt, output=output).awaitTermination()

        with monkeypatch.context() as stopped:
            stopped.setattr(deltas, "write_delta", lambda *a, **k: 1 / 0)
            with pytest.raises(Exception, match="ZeroDivisionError"):
                run()
        run()
        expected = getattr(batch, output)
        found = read_stream_output(spark, folder, output).select(*expected.columns)
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_many_touched_conversations_are_recomputed_with_their_neighbours(spark, monkeypatch):
    from deskflow.streaming import events as module

    touched = spark.createDataFrame([(1, 1, 5), (1, 1, 7)], "instance bigint, account_id bigint, conversation_id bigint")
    rows = spark.createDataFrame([(1, 1, 5), (1, 1, 6), (1, 1, 5000), (2, 1, 5)], touched.schema)
    near = module.with_neighbours(rows, touched, broadcast_limit=1)
    assert sorted(map(tuple, near.collect())) == [(1, 1, 5), (1, 1, 6)]

    # Rows of neighbours that a batch doesn't touch, and events that come twice, change no result.
    base = tempfile.mkdtemp(prefix="deskflow-stream-")
    raw = raw_tables(spark, [account(1, 1, "Acme")], [agent(1, 1, 1, "Bot", True), agent(2, 1, 10, "Ana", False)],
                     [conversation(i, 1, 1, "open", "n1", "10:00") for i in (1, 2, 3)], EVENTS)
    batch = HelpdeskModel(raw)
    fixed = RawTables(batch.stg_accounts, batch.stg_agents, batch.stg_conversations, batch.stg_conversation_events)
    for rows in (EVENTS[:3], EVENTS[3:5], EVENTS[:1] + EVENTS[5:]):
        _add_file(spark, f"{base}/source", rows)
    plain = module.with_neighbours
    monkeypatch.setattr(module, "with_neighbours", lambda df, keys: plain(df, keys, broadcast_limit=1))
    for output in ("conversation_journey_intervals", "service_time_metrics"):
        maintain_journey_stream(
            spark, f"{base}/source", raw.conversation_events.schema, fixed, f"{base}/{output}", f"{base}/{output}-ckpt", output
        ).awaitTermination()
        expected = getattr(batch, output)
        found = read_stream_output(spark, f"{base}/{output}", output).select(*expected.columns)
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_board_reads_each_batch_from_the_source_once(spark, monkeypatch):
    from deskflow.operators import deltas
    from deskflow.streaming.waiting import maintain_waiting_board

    base = tempfile.mkdtemp(prefix="deskflow-stream-")
    source, board = os.path.join(base, "source"), os.path.join(base, "board")
    _add_file(spark, source, EVENTS)
    reads, write = [], deltas.write_delta

    def observed(session, folder, batch_id, rows, touched, keys):
        reads.extend(touched.inputFiles())
        write(session, folder, batch_id, rows, touched, keys)

    monkeypatch.setattr(deltas, "write_delta", observed)
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema
    maintain_waiting_board(spark, source, schema, board, f"{board}-checkpoint").awaitTermination()
    # The later steps read the rows stored for the batch, not the stream's source.
    assert reads and all(board in file for file in reads)
