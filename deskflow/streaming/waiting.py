"""A live board of conversations that wait without an agent.

A conversation waits if its last event left it without an assignee and wasn't a resolution. It has
waited since the first event after the last one of another kind. Any late event may become that
last other one, so all waiting events after it are kept, as rows of a delta table (see
:mod:`deskflow.operators.deltas`); everything earlier can be forgotten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from deskflow.functions.expr import EVENT_RESOLVED
from deskflow.operators import deltas
from deskflow.operators.sequence import order_struct
from deskflow.plans.incremental import restrict_to
from deskflow.plans.journey import TIMELINE_ORDER
from deskflow.plans.staging import CONVERSATION_KEY, EVENT_RULES, conform
from deskflow.sources.files import materialize_table, read_table, table_exists
from deskflow.streaming.events import event_stream

EVENT_COLUMNS = CONVERSATION_KEY + TIMELINE_ORDER
BOARD = "waiting_board"


def open_runs(stg_events: DataFrame) -> DataFrame:
    """Of each conversation, the last event that doesn't wait and the waiting ones after it.

    Applied to its own result and further events, it gives the same rows as for all events at once.
    Events without a time are ignored.
    """
    waits = F.col("user_id").isNull() & ~F.col("event_type").eqNullSafe(F.lit(EVENT_RESOLVED))
    events = stg_events.where("created_at_utc IS NOT NULL").select(
        *EVENT_COLUMNS, waits.alias("is_waiting"), F.struct(*CONVERSATION_KEY).alias("_conversation"),
        order_struct(TIMELINE_ORDER, {}).alias("_place"),
    ).distinct()
    served = events.where("NOT is_waiting").groupBy("_conversation").agg(F.max("_place").alias("_served"))
    later = F.col("_served").isNull() | (F.col("_place") >= F.col("_served"))
    return events.join(served, "_conversation", "left").where(later).select(*EVENT_COLUMNS, "is_waiting")


def waiting_board(runs: DataFrame) -> DataFrame:
    """Per tenant and inbox: waiting conversations, and since when the first of them has waited.

    ``runs`` comes from :func:`open_runs`. A conversation stands under the inbox of its last event.
    """
    conversations = runs.where("is_waiting").groupBy(*CONVERSATION_KEY).agg(
        F.min("created_at_utc").alias("since"), F.max(order_struct(TIMELINE_ORDER, {"inbox": "inbox_id"})).alias("last")
    )
    return conversations.groupBy("instance", "account_id", F.col("last.p_inbox").alias("inbox_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("waiting_conversations"),
        F.min("since").alias("oldest_waiting_since_at_utc"),
    )


def maintain_waiting_board(
    spark: SparkSession,
    source_dir: str,
    raw_schema: StructType,
    folder: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    compact_every: int = 16,
) -> StreamingQuery:
    """Bring the board stored under ``folder`` up to date with the event files arriving in ``source_dir``.

    Each batch rewrites the open runs of the conversations it touches, then the small board. A batch
    repeated after a restart leaves both as they were. Runs until the files present at start are
    processed; start it again for new ones. Read the board with :func:`read_waiting_board`.
    """
    runs_dir = f"{folder.rstrip('/')}/open_runs"
    staged_stream = conform(event_stream(spark, source_dir, raw_schema, files_per_batch), EVENT_RULES)
    if not table_exists(spark, runs_dir, "base"):
        nothing = open_runs(spark.createDataFrame([], staged_stream.schema))
        deltas.write_base(nothing, runs_dir)
    if not table_exists(spark, folder, BOARD):
        materialize_table(waiting_board(deltas.read_current(spark, runs_dir, CONVERSATION_KEY)), folder, BOARD)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Several steps use these rows, and each would read and clean the source again.
        events = materialize_table(batch.select(*EVENT_COLUMNS), folder, f"events_{batch_id:08d}", "waiting_batches")
        touched = events.select(*CONVERSATION_KEY).distinct()
        known = restrict_to(deltas.read_current(spark, runs_dir, CONVERSATION_KEY), touched)
        # Stored first: a repeated batch reads the very delta that it then replaces.
        runs = materialize_table(
            open_runs(known.select(*EVENT_COLUMNS).unionByName(events)), folder, f"batch_{batch_id:08d}", "waiting_batches"
        )
        deltas.write_delta(spark, runs_dir, batch_id, runs, touched, CONVERSATION_KEY)
        if deltas.pending_batches(spark, runs_dir) >= compact_every:
            deltas.compact(spark, runs_dir, CONVERSATION_KEY)
        materialize_table(waiting_board(deltas.read_current(spark, runs_dir, CONVERSATION_KEY)), folder, BOARD)

    return (
        staged_stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_waiting_board(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BOARD)
