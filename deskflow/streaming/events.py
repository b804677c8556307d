"""Structured Streaming jobs over the conversation-event feed.

* :func:`stage_events_stream` stages events as they arrive and drops repeats, also
  when a repeat comes in a later batch, using Spark's streaming deduplication state.
  The Parquet sink and the checkpoint make the output exactly-once across restarts.
* :func:`maintain_journey_stream` keeps a stored table (the journey intervals or the
  fact table) current: each micro-batch appends its staged events, finds the
  conversations it touches, recomputes those conversations from all of their events and
  records their new rows as a delta (see :mod:`deskflow.operators.deltas`). A late event
  therefore re-splits the interval it falls into. A batch replayed after a restart changes
  nothing: events that are stored twice count once, and its delta is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from deskflow.operators import deltas
from deskflow.operators.joins import is_bounded
from deskflow.plans.incremental import BROADCAST_KEYS, restrict_to
from deskflow.plans.model import HelpdeskModel
from deskflow.plans.staging import CONVERSATION_KEY, EVENT_RULES, conform
from deskflow.sources.files import materialize_table, stored_once, table_exists
from deskflow.sources.tables import RawTables

BUCKET = "_bucket"
DEFAULT_BUCKETS = 64
# Conversations of an instance whose ids differ only in their last 10 bits are neighbours.
NEIGHBOUR_BITS = 10
# What the kept tables take from the conversations.
HEADER_COLUMNS = CONVERSATION_KEY + [
    "inbox_id", "inbox_name", "team_name", "display_id", "status", "resolution_level",
    "created_at_utc", "first_reply_created_at_utc", "first_human_reply_created_at_utc",
]


def bucket_of(keys, buckets: int):
    """A stable bucket of the conversation key, used to partition the staged events."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def with_neighbours(df: DataFrame, touched: DataFrame, broadcast_limit: int = BROADCAST_KEYS) -> DataFrame:
    """Rows of ``df`` of the ``touched`` conversations, and of their neighbours if many are touched.

    More keys than can be broadcast would take a shuffle of all rows. New events mostly concern
    neighbouring ids, so their blocks are few and leave out most other rows where they are read.
    """
    if is_bounded(touched, broadcast_limit):
        return restrict_to(df, touched, broadcast_limit)
    block = F.struct("instance", F.shiftright("conversation_id", NEIGHBOUR_BITS))
    blocks = touched.select(block.alias("_block")).distinct()
    return df.join(F.broadcast(blocks), block == F.col("_block"), "left_semi") if is_bounded(blocks, broadcast_limit) else df


# State for whole-row deduplication lives in RocksDB, off the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def event_stream(spark: SparkSession, source_dir: str, raw_schema: StructType, files_per_batch: int) -> DataFrame:
    """The raw event files arriving in ``source_dir``, at most ``files_per_batch`` in each batch."""
    return spark.readStream.schema(raw_schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def stage_events_stream(
    spark: SparkSession,
    source_dir: str,
    raw_schema: StructType,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Start staging the event files arriving in ``source_dir`` into ``sink_dir``.

    Runs until the files present at start are processed (``availableNow``); start it again
    later to pick up new files. Output rows equal batch staging of all rows read so far.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    staged = conform(event_stream(spark, source_dir, raw_schema, files_per_batch), EVENT_RULES).dropDuplicates()
    return (
        staged.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def maintain_journey_stream(
    spark: SparkSession,
    source_dir: str,
    raw_schema: StructType,
    fixed: RawTables,
    folder: str,
    checkpoint_dir: str,
    output: str = "conversation_journey_intervals",
    files_per_batch: int = 1,
    buckets: int = DEFAULT_BUCKETS,
    compact_every: int = 16,
) -> StreamingQuery:
    """Keep ``output`` (``conversation_journey_intervals`` or ``service_time_metrics``) current.

    ``fixed`` holds the staged accounts, agents and conversations, read whole; its event
    slot is ignored. Under ``folder``, staged events are appended in ``staged_events/`` as they
    arrive, partitioned by a bucket of the conversation key, and the output is a delta table in
    ``<output>/`` (read it with :func:`read_stream_output`). A micro-batch reads only the
    event buckets of the conversations it touches and writes only their rows, or those of
    neighbours too (:func:`with_neighbours`), which readers ignore; every ``compact_every`` batches
    the deltas are folded into a new base.
    """
    events_dir = f"{folder.rstrip('/')}/staged_events"
    out_dir = f"{folder.rstrip('/')}/{output}"
    # Every batch reads these, and would clean the raw tables again.
    accounts, agents, conversations = (
        stored_once(table, "stream-fixed")
        for table in (fixed.accounts, fixed.agents, fixed.conversations.select(*HEADER_COLUMNS))
    )
    if output == "service_time_metrics" and not table_exists(spark, out_dir, "base"):
        # Before any event, every conversation has a fact row with no journey.
        empty = spark.createDataFrame([], fixed.conversation_events.schema)
        start = HelpdeskModel.from_staged(RawTables(accounts, agents, conversations, empty))
        deltas.write_base(start.service_time_metrics, out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        bucket = bucket_of(CONVERSATION_KEY, buckets).alias(BUCKET)
        touched = materialize_table(
            batch.select(*CONVERSATION_KEY).distinct(), folder, f"batch_{batch_id:08d}", "stream_batches"
        )
        touched_buckets = [r[0] for r in touched.select(bucket).distinct().collect()]
        if not touched_buckets:
            return
        batch.select("*", bucket).write.mode("append").partitionBy(BUCKET).parquet(events_dir)
        events = spark.read.parquet(events_dir).where(F.col(BUCKET).isin(touched_buckets)).drop(BUCKET)
        part = HelpdeskModel.from_staged(RawTables(
            accounts=accounts,
            agents=agents,
            conversations=with_neighbours(conversations, touched),
            conversation_events=with_neighbours(events, touched),
        ), repeated_events=True)
        deltas.write_delta(spark, out_dir, batch_id, getattr(part, output), touched, CONVERSATION_KEY)
        if deltas.pending_batches(spark, out_dir) >= compact_every:
            deltas.compact(spark, out_dir, CONVERSATION_KEY)

    staged_stream = conform(event_stream(spark, source_dir, raw_schema, files_per_batch), EVENT_RULES)
    return (
        staged_stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_stream_output(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """The current content of a table kept by :func:`maintain_journey_stream`."""
    return deltas.read_current(spark, f"{folder.rstrip('/')}/{output}", CONVERSATION_KEY)
