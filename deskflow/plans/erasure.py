"""Erase the conversations of given contacts from every stored table, as after a privacy request.

The keys of the conversations are written to a journal before anything is erased, since the
headers that tie them to a contact go first. Erasing twice changes nothing, so a run that follows
an interrupted one takes up the keys it finds in the journal and goes through all tables again. The
journal is emptied at the very end.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from deskflow.operators.joins import is_bounded
from deskflow.plans import quality, runs
from deskflow.plans.incremental import BROADCAST_KEYS, restrict_to
from deskflow.plans.staging import CONVERSATION_KEY, CONVERSATION_RULES, EVENT_RULES, conform
from deskflow.sources.buckets import rewrite_touched
from deskflow.sources.files import list_folders, materialize_table, read_table, remove_older_versions, table_exists
from deskflow.sources.tables import RawTables

JOURNAL = ("pending_conversations", "erasure")
CONTACT = ["instance", "account_id", "contact_id"]
# Stored outside the full refresh, and present only if the jobs that write them have run.
OTHER_TABLES = [(runs.ANALYTICS, "current_conversations"), ("refresh", "touched_conversations")]


def _conversations_to_erase(contacts: DataFrame, warehouse: str) -> DataFrame:
    """Journal the conversations of ``contacts``, with those an interrupted run left behind."""
    spark = contacts.sparkSession
    headers = read_table(spark, warehouse, "stg_conversations", runs.STAGING)
    keys = headers.join(contacts.select(*CONTACT).distinct(), CONTACT, "left_semi").select(*CONVERSATION_KEY)
    if table_exists(spark, warehouse, *JOURNAL):
        keys = keys.unionByName(read_table(spark, warehouse, *JOURNAL))
    return materialize_table(keys.distinct(), warehouse, *JOURNAL)


def _remaining_raw_rows(raw: RawTables, erased: DataFrame) -> RawTables:
    """The keys of the raw headers and events that stay, which the staging checks count."""
    def keys(table: DataFrame, rules) -> DataFrame:
        return restrict_to(conform(table, [r for r in rules if r[0] in CONVERSATION_KEY]), erased, how="left_anti")

    return replace(
        raw, conversations=keys(raw.conversations, CONVERSATION_RULES),
        conversation_events=keys(raw.conversation_events, EVENT_RULES),
    )


def _refresh_derived_tables(raw: RawTables, erased: DataFrame, warehouse: str) -> None:
    """Rollups, escalation tables, checks and reports from the tables without the erased rows."""
    spark = erased.sparkSession

    def stored(name: str) -> DataFrame:
        return read_table(spark, warehouse, name, runs.ANALYTICS)

    facts = stored("service_time_metrics")
    runs.store_rollups(facts, warehouse)
    checks = {
        "staging_checks": runs.staging_checks(_remaining_raw_rows(raw, erased), runs.stored_staging(spark, warehouse)),
        "journey_checks": quality.journey_quality_checks(
            stored("conversation_event_timeline"), stored("conversation_journey_intervals"),
            stored("conversation_journey_summary"),
        ),
        "service_checks": quality.service_metrics_quality_checks(facts),
        "escalation_checks": runs.human_escalation_run(spark, warehouse),
    }
    for name, rows in checks.items():
        runs.store_checks(rows, warehouse, name)
    runs.stakeholder_report_run(spark, warehouse)


def erase_contacts(raw: RawTables, contacts: DataFrame, warehouse: str) -> DataFrame:
    """Erase all conversations with a header that names one of ``contacts``; returns the fact table.

    ``contacts`` has the columns instance, account_id and contact_id. A contact that no header names,
    or that has a null part, erases nothing. Afterwards the stored tables equal a full refresh of
    ``raw``, the exports behind them, without the erased headers and events. The exports themselves
    are not changed. Events without any header name no contact and stay.

    Older versions of the tables are removed as far as the running process wrote them. The table
    ``erasure.unused_folders`` lists all others, which the storage's retention has to remove.
    """
    spark = contacts.sparkSession
    erased = _conversations_to_erase(contacts, warehouse)
    # Broadcast keys only filter the rows, which then stay in their buckets.
    few = is_bounded(erased, BROADCAST_KEYS)
    for namespace, name in runs.CONVERSATION_TABLES:
        rewrite_touched(
            spark, warehouse, name, namespace, erased, lambda rows: restrict_to(rows, erased, how="left_anti"),
            in_place=few,
        )
    for namespace, name in OTHER_TABLES:
        if table_exists(spark, warehouse, name, namespace):
            rows = read_table(spark, warehouse, name, namespace)
            materialize_table(restrict_to(rows, erased, how="left_anti"), warehouse, name, namespace)
    _refresh_derived_tables(raw, erased, warehouse)
    runs.publish_sql_names(spark, warehouse)

    unused = []
    for namespace in (runs.STAGING, runs.ANALYTICS, runs.REPORTS, "checks", "refresh"):
        for name in list_folders(spark, f"{warehouse}/{namespace}"):
            unused += remove_older_versions(spark, warehouse, name, namespace)
    materialize_table(spark.createDataFrame([(path,) for path in unused], "path string"), warehouse, "unused_folders", "erasure")
    materialize_table(erased.limit(0), warehouse, *JOURNAL)
    remove_older_versions(spark, warehouse, *JOURNAL)
    return read_table(spark, warehouse, "service_time_metrics", runs.ANALYTICS)
