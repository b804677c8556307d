"""Bring stored journey and fact tables up to date after a new batch of raw rows.

Only conversations touched by the batch (a new event or a new conversation row) are
recomputed, from all of their staged events; every other stored row is kept as it
is. Because staging is a whole-row distinct and every per-conversation result depends
only on that conversation's rows (plus the small account and agent dimensions), the
result equals a rebuild from scratch over both batches. Account and agent rows in the
batch touch the conversations of their tenants and users. What is touched follows from
the batch alone, so a run repeated after a stop refreshes the same conversations.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.operators.joins import bounded_broadcast, is_bounded
from deskflow.operators.upsert import replace_keys
from deskflow.plans import metrics
from deskflow.plans.model import HelpdeskModel
from deskflow.plans.runs import (
    ANALYTICS,
    STAGING,
    conversation_layout,
    publish_sql_names,
    store_journey,
    store_rollups,
    stored_staging,
)
from deskflow.plans.staging import (
    ACCOUNT_RULES,
    AGENT_RULES,
    CONVERSATION_KEY,
    CONVERSATION_RULES,
    EVENT_RULES,
    conform,
)
from deskflow.sources.buckets import in_touched_buckets, read_touched, rewrite_touched
from deskflow.sources.files import materialize_table, read_table
from deskflow.sources.tables import RawTables


# Largest touched-key set that is broadcast to the scan of all events.
BROADCAST_KEYS = 2_000_000


def restrict_to(df: DataFrame, keys: DataFrame, broadcast_limit: int = BROADCAST_KEYS, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose conversation key is in ``keys`` (a semi-join on the key struct).

    With ``how="left_anti"`` all other rows.

    The touched keys of one batch are usually far fewer than the stored rows; when they
    are within ``broadcast_limit`` (checked with a count), they are broadcast, so the large
    side is filtered where it is read and a conversation with very many events is never
    gathered into one join task. Larger key sets fall back to a shuffle join.
    """
    k = keys.select(F.struct(*CONVERSATION_KEY).alias("_k")).distinct()
    if k.limit(broadcast_limit + 1).count() <= broadcast_limit:
        k = F.broadcast(k)
    return df.join(k, on=F.struct(*[F.col(c) for c in CONVERSATION_KEY]) == F.col("_k"), how=how)


def _touched_keys(batch: RawTables, merged: RawTables) -> DataFrame:
    """Keys of all conversations whose results the staged rows of a batch can change.

    The stored conversations are searched only if the batch has account or agent rows.
    """
    parts = [batch.conversations, batch.conversation_events]
    if not batch.accounts.isEmpty():
        tenants = bounded_broadcast(batch.accounts.select("instance", "account_id").distinct())
        parts += [t.join(tenants, ["instance", "account_id"], "left_semi")
                  for t in (merged.conversations, merged.conversation_events)]
    if not batch.agents.isEmpty():
        users = bounded_broadcast(batch.agents.select("instance", "user_id").distinct())
        parts.append(merged.conversation_events.join(users, ["instance", "user_id"], "left_semi"))
    return reduce(DataFrame.unionByName, [part.select(*CONVERSATION_KEY) for part in parts]).distinct()


def incremental_refresh(spark: SparkSession, warehouse: str, new_raw: RawTables) -> DataFrame:
    """Merge ``new_raw`` into the stored staging and refresh the touched conversations.

    Updates the stored staged tables, agent dimension, timeline, intervals, journey
    summaries, fact table and its rollups; returns the refreshed fact table. Of the tables with
    rows of single conversations, only the buckets of touched conversations are read and rewritten.
    Each table is computed from the one stored before it. If too many conversations are touched to be
    broadcast, their buckets are recomputed whole: picking them out would shuffle each table once more.
    """
    stored = stored_staging(spark, warehouse)
    # Repeated rows of the batch are dropped together with those that are stored already.
    new_staged = RawTables(
        accounts=conform(new_raw.accounts, ACCOUNT_RULES),
        agents=conform(new_raw.agents, AGENT_RULES),
        conversations=conform(new_raw.conversations, CONVERSATION_RULES),
        conversation_events=conform(new_raw.conversation_events, EVENT_RULES),
    )

    def merge(name: str, new: DataFrame) -> DataFrame:
        return rewrite_touched(spark, warehouse, name, STAGING, new, lambda old: old.unionByName(new), distinct=True)

    merged = RawTables(
        accounts=materialize_table(
            stored.accounts.unionByName(new_staged.accounts).distinct(), warehouse, "stg_accounts", STAGING),
        agents=materialize_table(
            stored.agents.unionByName(new_staged.agents).distinct(), warehouse, "stg_agents", STAGING),
        conversations=merge("stg_conversations", new_staged.conversations),
        conversation_events=merge("stg_conversation_events", new_staged.conversation_events),
    )

    touched = materialize_table(_touched_keys(new_staged, merged), warehouse, "touched_conversations", "refresh")
    few = is_bounded(touched, BROADCAST_KEYS)

    def part(name: str, namespace: str) -> DataFrame:
        """The stored rows to compute from."""
        rows = read_touched(spark, warehouse, name, namespace, touched)
        return restrict_to(rows, touched) if few else rows

    def replaced(old: DataFrame, rows: DataFrame, name: str) -> DataFrame:
        if few:
            return replace_keys(old, rows, F.broadcast(touched), CONVERSATION_KEY)
        return old.where(~in_touched_buckets(spark, warehouse, name, ANALYTICS, touched)).unionByName(rows)

    def store(rows: DataFrame, name: str, in_place: bool) -> DataFrame:
        rewrite_touched(
            spark, warehouse, name, ANALYTICS, touched, lambda old: replaced(old, rows, name), in_place=in_place
        )
        return part(name, ANALYTICS)

    dim = materialize_table(
        HelpdeskModel.from_staged(merged).dim_agents_by_user, warehouse, "dim_agents_by_user", ANALYTICS
    )
    changed = replace(
        merged, conversations=part("stg_conversations", STAGING),
        conversation_events=part("stg_conversation_events", STAGING),
    )
    _, _, summary = store_journey(changed, dim, conversation_layout(merged, warehouse), store)
    store(metrics.service_time_metrics(summary), "service_time_metrics", True)
    facts = read_table(spark, warehouse, "service_time_metrics", ANALYTICS)
    store_rollups(facts, warehouse)
    publish_sql_names(spark, warehouse)
    return facts
