"""Layered batch runs that store each layer and report its quality checks.

Layout under a warehouse folder: ``raw/``, ``staging/``, ``analytics/`` and
``reports/`` hold one Parquet table per name, and ``exports/`` the report CSV files.
Each step reads the stored tables of the step before it, so a heavy intermediate (the
interval table, the fact table) is computed once per run, and every table is replaced
whole (see :func:`deskflow.sources.files.materialize_table`). Steps run in order; an
exception stops the run and leaves earlier layers stored. Re-running gives the same
tables, since every step is deterministic and overwrites its outputs.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from deskflow.operators.numbering import with_row_numbers
from deskflow.operators.sequence import WHOLE
from deskflow.plans import analysis, escalation, journey, metrics, quality, reports, validation
from deskflow.plans.model import HelpdeskModel
from deskflow.plans.staging import CONVERSATION_RULES, EVENT_CHUNK, EVENT_RULES, chunk_staged_events, conform
from deskflow.sources.buckets import Layout, bucket_count, layout_of, materialize_buckets, read_id
from deskflow.sources.files import (
    IngestedTable,
    SourceFile,
    export_csv,
    ingest_summary,
    materialize_table,
    new_version_name,
    newest_version,
    path_exists,
    profile_table,
    read_table,
    scan_file,
    source_files,
    table_exists,
    version_query,
)
from deskflow.sources.tables import RawTables

STAGING = "staging"
ANALYTICS = "analytics"
REPORTS = "reports"

# Tables with rows of single conversations. They are stored in buckets of conversation ids, so that
# a refresh or an erasure rewrites only the buckets of the conversations it concerns.
CONVERSATION_TABLES = [
    (STAGING, "stg_conversations"), (STAGING, "stg_conversation_events"),
    (ANALYTICS, "conversation_event_timeline"), (ANALYTICS, "conversation_journey_intervals"),
    (ANALYTICS, "conversation_journey_event_summary"), (ANALYTICS, "conversation_journey_summary"),
    (ANALYTICS, "service_time_metrics"),
]
# The number of buckets grows with the number of conversations.
CONVERSATIONS_PER_BUCKET = 200_000

REPORT_NAMES = [
    "report_kpis", "report_resolution_level", "report_account_ranking",
    "report_human_wait_by_team", "report_human_wait_by_agent", "report_key_insights",
]


def store_profile(table: DataFrame, name: str, warehouse: str) -> DataFrame:
    """Store a table's column profile and five sample rows under ``profiles``; return the profile."""
    columns, sample = profile_table(table, name)
    materialize_table(sample, warehouse, f"{name}_sample", "profiles")
    return materialize_table(columns, warehouse, name, "profiles")


LEDGER_SCHEMA = "name string, path string, length bigint, modified bigint, loaded_at bigint"


def _loaded_files(spark: SparkSession, ledger: str) -> set[SourceFile]:
    """The file behind each raw table, as it was when last loaded."""
    if not path_exists(spark, ledger):
        return set()
    entries = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).orderBy("loaded_at").collect()
    latest = {r["name"]: SourceFile(r["name"], r["path"], r["length"], r["modified"]) for r in entries}
    return set(latest.values())


def load_raw_tables(
    spark: SparkSession, source_folder: str, warehouse: str, multi_line: bool | None = None, only_changed: bool = False
) -> DataFrame:
    """Store every supported file under ``source_folder`` as a raw table and profile it.

    ``multi_line`` is as in :func:`deskflow.sources.files.scan_csv`.
    With ``only_changed``, files that an earlier load into this warehouse finished are not read again,
    unless their length or time of change differs. A ledger notes each file once its table and profile
    are stored, so a load that follows an interrupted one goes on with the next file.
    Returns one row per file: table_name, file_path, row_count, column_count.
    """
    ledger = f"{warehouse.rstrip('/')}/ledger"
    found = source_files(spark, source_folder)
    loaded = _loaded_files(spark, ledger) if only_changed else set()
    for file in found:
        if file in loaded:
            continue
        stored = materialize_table(scan_file(spark, file.path, multi_line), warehouse, file.name, "raw")
        store_profile(stored, file.name, warehouse)
        entry = (*astuple(file), time.time_ns())
        spark.createDataFrame([entry], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger)
    tables = [IngestedTable(f.name, f.path, read_table(spark, warehouse, f.name, "raw")) for f in found]
    return ingest_summary(spark, tables, with_columns=True)


def staging_run(raw: RawTables, warehouse: str) -> DataFrame:
    """Stage the four raw tables, store them, and return the twelve staging checks."""
    model = HelpdeskModel(raw)
    buckets = 1 + raw.conversations.count() // CONVERSATIONS_PER_BUCKET
    stored = RawTables(
        accounts=materialize_table(model.stg_accounts, warehouse, "stg_accounts", STAGING),
        agents=materialize_table(model.stg_agents, warehouse, "stg_agents", STAGING),
        conversations=materialize_buckets(
            conform(raw.conversations, CONVERSATION_RULES), warehouse, "stg_conversations", STAGING,
            "conversation_id", buckets, distinct=True,
        ),
        conversation_events=materialize_buckets(
            conform(raw.conversation_events, EVENT_RULES), warehouse, "stg_conversation_events", STAGING,
            "conversation_id", buckets, distinct=True,
        ),
    )
    return staging_checks(raw, stored)


def staging_checks(raw: RawTables, stored: RawTables) -> DataFrame:
    """The twelve staging checks of stored staged tables; of the raw ones, only rows are counted.

    Events are counted per conversation where they are read, so conversations needn't be cut.
    """
    return quality.data_quality_checks(
        raw.conversations, raw.conversation_events, stored.accounts, stored.agents,
        stored.conversations, stored.conversation_events.withColumn(EVENT_CHUNK, F.lit(WHOLE)),
    )


def stored_staging(spark: SparkSession, warehouse: str) -> RawTables:
    return RawTables(
        accounts=read_table(spark, warehouse, "stg_accounts", STAGING),
        agents=read_table(spark, warehouse, "stg_agents", STAGING),
        conversations=read_table(spark, warehouse, "stg_conversations", STAGING),
        conversation_events=read_table(spark, warehouse, "stg_conversation_events", STAGING),
    )


def _store_by_conversation(table: DataFrame, warehouse: str, name: str, in_place: bool = False) -> DataFrame:
    """Store an analytics table in as many buckets as the staged conversations have.

    ``in_place`` is as in :func:`deskflow.sources.buckets.materialize_buckets`.
    """
    buckets = bucket_count(table.sparkSession, warehouse, "stg_conversations", STAGING)
    return materialize_buckets(table, warehouse, name, ANALYTICS, "conversation_id", buckets, in_place=in_place)


def conversation_layout(staged: RawTables, warehouse: str) -> Layout:
    """How the steps of a run deal out rows, so that they can store them without another shuffle."""
    spark = staged.conversations.sparkSession
    buckets = bucket_count(spark, warehouse, "stg_conversations", STAGING)
    return layout_of(staged.conversations, "conversation_id", buckets)


def store_journey(
    staged: RawTables, dim_agents: DataFrame, layout: Layout, store: Callable[[DataFrame, str, bool], DataFrame]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the four journey tables of the staged conversations one from another.

    ``store`` takes rows, the table's name and whether the rows lie in place, and returns them as stored.
    Returns the timeline, the intervals and the journey summary.
    """
    model = HelpdeskModel.from_staged(staged, layout=layout)
    timeline = store(model.conversation_event_timeline, "conversation_event_timeline", True)
    # The stored timeline gets its time chunk back (a function of the event time), so the
    # interval join keeps conversations with very many events spread over many tasks.
    timeline_chunked = chunk_staged_events(
        timeline, model.cut_conversations, model.chunk_seconds, "event_at_utc", layout
    )
    intervals = store(
        journey.conversation_journey_intervals(
            timeline_chunked, staged.conversations, staged.accounts, dim_agents, model.event_chunks, layout=layout
        ),
        "conversation_journey_intervals", True,
    )
    event_summary = store(
        journey.conversation_journey_event_summary(intervals), "conversation_journey_event_summary", False
    )
    summary = store(
        journey.conversation_journey_summary(staged.conversations, staged.accounts, event_summary, layout=layout),
        "conversation_journey_summary", True,
    )
    return timeline, intervals, summary


def journey_run(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build and store the five journey tables from the stored staging; return nine checks."""
    staged = stored_staging(spark, warehouse)
    dim = materialize_table(
        HelpdeskModel.from_staged(staged).dim_agents_by_user, warehouse, "dim_agents_by_user", ANALYTICS
    )

    def store(rows: DataFrame, name: str, in_place: bool) -> DataFrame:
        return _store_by_conversation(rows, warehouse, name, in_place)

    return quality.journey_quality_checks(*store_journey(staged, dim, conversation_layout(staged, warehouse), store))


def store_rollups(facts: DataFrame, warehouse: str) -> None:
    """Store the four rollups of the stored fact table."""
    for name, table in metrics.service_time_rollups(facts).items():
        materialize_table(table, warehouse, name, ANALYTICS)


def service_metrics_run(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build and store the fact table and its four rollups; return the five service checks."""
    summary = read_table(spark, warehouse, "conversation_journey_summary", ANALYTICS)
    stm = _store_by_conversation(metrics.service_time_metrics(summary), warehouse, "service_time_metrics", in_place=True)
    store_rollups(stm, warehouse)
    return quality.service_metrics_quality_checks(stm)


def human_escalation_run(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build and store the four escalation tables; return the five escalation checks."""
    intervals = read_table(spark, warehouse, "conversation_journey_intervals", ANALYTICS)
    stm = read_table(spark, warehouse, "service_time_metrics", ANALYTICS)
    fha = materialize_table(escalation.first_human_assignment(intervals), warehouse, "first_human_assignment", ANALYTICS)
    hem = materialize_table(escalation.human_escalation_metrics(stm, fha), warehouse, "human_escalation_metrics", ANALYTICS)
    materialize_table(escalation.human_escalation_by_agent(hem), warehouse, "human_escalation_by_agent", ANALYTICS)
    materialize_table(escalation.human_escalation_by_team(hem), warehouse, "human_escalation_by_team", ANALYTICS)
    return quality.human_escalation_quality_checks(hem)


def stored_conversation_lookup(spark: SparkSession, warehouse: str, conversation_id: int) -> DataFrame:
    """Every stored fact row with this id, in any tenant, without reading the rest of the table."""
    found = read_id(spark, warehouse, "service_time_metrics", ANALYTICS, conversation_id)
    return reports.conversation_lookup(found, conversation_id)


def report_order(name: str) -> list:
    """Sort order of a stored report (Parquet keeps no row order, so exports re-apply it)."""
    orders = {
        "report_kpis": [],
        "report_resolution_level": [F.col("resolution_level").asc_nulls_last()],
        "report_account_ranking": [
            F.col("avg_resolution_time_minutes").desc_nulls_last(), F.col("account_name").asc_nulls_last(),
            F.col("conversations").desc(),
        ],
        "report_human_wait_by_team": [
            F.col("avg_human_wait_until_first_reply_minutes").desc_nulls_last(),
            F.col("account_name").asc_nulls_last(), F.col("team_name").asc_nulls_last(),
        ],
        "report_human_wait_by_agent": [
            F.col("avg_human_wait_until_first_reply_minutes").desc_nulls_last(), F.col("instance").asc_nulls_last(),
            F.col("agent_user_id").asc_nulls_last(), F.col("agent_name").asc_nulls_last(),
        ],
        "report_key_insights": [F.col("insight_order").asc()],
    }
    return orders[name]


def stakeholder_report_run(spark: SparkSession, warehouse: str, export_folder: str | None = None) -> DataFrame:
    """Build, store and export the six report tables; return the KPI row."""
    stm = read_table(spark, warehouse, "service_time_metrics", ANALYTICS)
    by_level = read_table(spark, warehouse, "service_time_by_resolution_level", ANALYTICS)
    by_account = read_table(spark, warehouse, "service_time_by_account", ANALYTICS)
    by_team = read_table(spark, warehouse, "human_escalation_by_team", ANALYTICS)
    by_agent = read_table(spark, warehouse, "human_escalation_by_agent", ANALYTICS)
    built = {
        "report_kpis": reports.report_kpis(stm),
        "report_resolution_level": reports.report_resolution_level(by_level),
        "report_account_ranking": reports.report_account_ranking(by_account),
        "report_human_wait_by_team": reports.report_human_wait_by_team(by_team),
        "report_human_wait_by_agent": reports.report_human_wait_by_agent(by_agent),
    }
    stored = {name: materialize_table(df, warehouse, name, REPORTS) for name, df in built.items()}
    stored["report_key_insights"] = materialize_table(
        reports.report_key_insights(
            stored["report_resolution_level"], stored["report_account_ranking"], stored["report_human_wait_by_team"]
        ),
        warehouse, "report_key_insights", REPORTS,
    )
    exports = export_folder or f"{warehouse.rstrip('/')}/exports"
    for name, df in stored.items():
        export_csv(df, f"{exports}/{name}.csv", report_order(name))
    return stored["report_kpis"]


def full_refresh_run(raw: RawTables, warehouse: str, publish: bool = True) -> DataFrame:
    """All five steps in order on the raw tables; the union of the 31 check rows.

    At the end the SQL names change over to the new tables, unless ``publish`` is false.
    """
    spark = raw.accounts.sparkSession
    staged = store_checks(staging_run(raw, warehouse), warehouse, "staging_checks")
    journey_checks = store_checks(journey_run(spark, warehouse), warehouse, "journey_checks")
    service_checks = store_checks(service_metrics_run(spark, warehouse), warehouse, "service_checks")
    escalation_checks = store_checks(human_escalation_run(spark, warehouse), warehouse, "escalation_checks")
    stakeholder_report_run(spark, warehouse)
    if publish:
        publish_sql_names(spark, warehouse)
    return staged.unionByName(journey_checks).unionByName(service_checks).unionByName(escalation_checks)


# Schemas and names under which SQL reads the stored tables, with the place of each table.
SQL_NAMES = {
    ("staging", name): (STAGING, name)
    for name in ("stg_accounts", "stg_agents", "stg_conversations", "stg_conversation_events")
} | {
    ("analytics", name): (ANALYTICS, name)
    for name in (
        "dim_agents_by_user", "conversation_event_timeline", "conversation_journey_intervals",
        "conversation_journey_event_summary", "conversation_journey_summary", "service_time_metrics",
        "service_time_by_account", "service_time_by_inbox", "service_time_by_team", "service_time_by_resolution_level",
        "first_human_assignment", "human_escalation_metrics", "human_escalation_by_agent", "human_escalation_by_team",
    )
} | {
    ("analytics", name): (REPORTS, name)
    for name in REPORT_NAMES
} | {
    ("staging", "data_quality_checks"): ("checks", "staging_checks"),
    ("analytics", "journey_quality_checks"): ("checks", "journey_checks"),
    ("analytics", "service_metrics_quality_checks"): ("checks", "service_checks"),
    ("analytics", "human_escalation_quality_checks"): ("checks", "escalation_checks"),
}


def publish_sql_names(spark: SparkSession, warehouse: str) -> None:
    """Let SQL read the newest stored tables as ``staging.<name>`` and ``analytics.<name>``.

    The names are views in the session's catalog. Every refresh calls this at its end; names whose
    table is not stored yet are left out.
    """
    for schema in (STAGING, ANALYTICS):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for (schema, name), (namespace, stored) in SQL_NAMES.items():
        if not table_exists(spark, warehouse, stored, namespace):
            continue
        query = version_query(spark, newest_version(spark, warehouse, stored, namespace))
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {query}")


def sql_table_sizes(spark: SparkSession) -> DataFrame:
    """Rows and columns of every published name, as SQL sees them."""
    parts = [
        f"SELECT '{schema}' AS table_schema, '{name}' AS table_name, count(*) AS row_count, "
        f"{len(spark.table(f'{schema}.{name}').columns)} AS column_count FROM {schema}.{name}"
        for schema, name in SQL_NAMES
    ]
    return spark.sql(" UNION ALL ".join(parts))


# Checks that decide on a release: (dataset, check name).
CRITICAL_CHECKS = [
    ("conversations", "duplicate_conversation_key"),
    ("conversations", "missing_created_at"),
    ("conversation_events", "duplicate_event_key"),
    ("conversation_events", "missing_created_at"),
    ("conversation_events", "events_without_matching_conversation"),
    ("conversation_events", "unknown_event_type"),
    ("service_time_metrics", "negative_resolution_time"),
]


def critical_checks(checks: DataFrame, max_share: float) -> DataFrame:
    """The critical checks with their dataset's row count, and whether each and all of them pass.

    A check passes if its dataset has rows and it counts at most ``max_share`` of them.
    """
    sizes = checks.where("check_name = 'rows'").select("dataset", F.col("check_value").alias("row_count"))
    critical = F.struct("dataset", "check_name").isin(*[F.struct(F.lit(d), F.lit(c)) for d, c in CRITICAL_CHECKS])
    passed = F.coalesce(F.try_divide("check_value", "row_count") <= F.lit(float(max_share)), F.lit(False))
    judged = checks.where(critical).join(sizes, "dataset").select(
        "dataset", "check_name", "check_value", "row_count", passed.alias("passed")
    )
    return judged.crossJoin(judged.agg(F.bool_and("passed").alias("is_released")))


def checked_release_run(raw: RawTables, warehouse: str, max_share: float = 0.02) -> DataFrame:
    """Rebuild all stored tables and release them together if every critical check passes.

    Each run builds a warehouse of its own under ``builds``. A release stores that folder's
    path in the one-row table ``releases/current``, which :func:`released_warehouse` reads, so
    readers change over at once or keep the earlier version; so do the SQL names. The results of the checks are
    stored under ``checks/release_checks`` of each build, rejected ones included.
    """
    spark = raw.accounts.sparkSession
    build = f"{warehouse.rstrip('/')}/builds/{new_version_name()}"
    checks = store_checks(critical_checks(full_refresh_run(raw, build, publish=False), max_share), build, "release_checks")
    if checks.first()["is_released"]:
        materialize_table(spark.range(1).select(F.lit(build).alias("path")), warehouse, "current", "releases")
        publish_sql_names(spark, build)
    return checks


def released_warehouse(spark: SparkSession, warehouse: str) -> str:
    """The folder holding the released tables; an error if none has been released yet."""
    return read_table(spark, warehouse, "current", "releases").first()["path"]


def store_checks(checks: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Checks are stored with their layer, so a later failure keeps them readable."""
    return materialize_table(checks, warehouse, name, "checks")


def merge_conversation_snapshots(new_rows: DataFrame, warehouse: str) -> DataFrame:
    """Merge staged conversation rows into the stored table of current headers; returns the table."""
    spark, name = new_rows.sparkSession, "current_conversations"
    stored = read_table(spark, warehouse, name, ANALYTICS) if table_exists(spark, warehouse, name, ANALYTICS) else None
    return materialize_table(analysis.upsert_conversation_snapshots(stored, new_rows), warehouse, name, ANALYTICS)


def validated_staging_run(numbered_tables: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Stage the rows whose strict values can be read and store the others under ``quarantine``.

    ``numbered_tables`` maps the four raw table names to text tables with ``row_number``.
    Returns the unreadable values, stored as ``quarantine/strict_values``.
    """
    values = materialize_table(
        validation.strict_value_validation(numbered_tables), warehouse, "strict_values", "quarantine"
    )
    readable = {}
    for name, table in numbered_tables.items():
        bad = F.size(validation.unreadable_values(table, name)) > 0
        materialize_table(table.where(bad), warehouse, name, "quarantine")
        readable[name] = table.where(~bad).drop("row_number")
    raw = RawTables(
        readable["accounts"], readable["agents"], readable["support_conversations"], readable["conversation_events"]
    )
    store_checks(staging_run(raw, warehouse), warehouse, "staging_checks")
    return values


def report_cells(report: DataFrame, name: str) -> DataFrame:
    """A report in long form: one row per report row, numbered in the report's order, and column."""
    order = report_order(name)
    numbered = with_row_numbers(report.orderBy(*order) if order else report, "row_number")
    cells = []
    for field in report.schema.fields:
        text = isinstance(field.dataType, StringType)
        cells.append(F.struct(
            F.lit(field.name).alias("column_name"),
            (F.col(field.name) if text else F.lit(None).cast("string")).alias("text_value"),
            (F.lit(None).cast("double") if text else F.col(field.name).cast("double")).alias("number_value"),
        ))
    return numbered.select(F.lit(name).alias("report_name"), "row_number", F.inline(F.array(*cells)))


def files_to_reports_run(spark: SparkSession, source_folder: str, warehouse: str, multi_line: bool | None = None) -> DataFrame:
    """From a folder of exported files to the six stakeholder reports, every layer stored on the way.

    The folder holds accounts, agents, conversations and conversation_events in any supported
    format; ``multi_line`` is as in ``load_raw_tables``. A failed step stops the run. Returns the
    reports in long form.
    """
    load_raw_tables(spark, source_folder, warehouse, multi_line)
    names = ("accounts", "agents", "conversations", "conversation_events")
    full_refresh_run(RawTables(**{n: read_table(spark, warehouse, n, "raw") for n in names}), warehouse)
    out = None
    for name in REPORT_NAMES:
        cells = report_cells(read_table(spark, warehouse, name, REPORTS), name)
        out = cells if out is None else out.unionByName(cells)
    return out
