"""Further analyses over the staged, journey and fact tables.

All of them are grouped aggregations, joins or explodes over whole tables. Where one
conversation or tenant can hold a large share of rows, the grouping keys include
something that spreads it (an hour, a chunk, an event) before the final reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.functions.expr import (
    KNOWN_EVENT_TYPES,
    avg_minutes,
    epoch_seconds,
    hour_floor,
    minutes_between,
    parse_time,
)
from deskflow.operators.joins import bounded_broadcast
from deskflow.operators.percentiles import GROUP, exact_percentiles, group_struct
from deskflow.operators.rollup import count_true
from deskflow.plans.journey import SERVICE_STATES, STATE_AI, STATE_HUMAN, STATE_QUEUE
from deskflow.plans.quality import chunk_matches
from deskflow.plans.staging import CONVERSATION_KEY, EVENT_CHUNK
from deskflow.sources.files import stored_once

# Relative accuracy of approximate percentiles: 1 / APPROX_ACCURACY of the group size.
APPROX_ACCURACY = 10_000


def approx_median_resolution_by_level(stm: DataFrame) -> DataFrame:
    """Approximate median resolution time per level, from a bounded-size sketch per group."""
    return stm.groupBy("resolution_level").agg(
        F.count(F.lit(1)).cast("bigint").alias("conversations"),
        F.count("resolution_time_minutes").cast("bigint").alias("resolved_with_time"),
        F.percentile_approx("resolution_time_minutes", 0.5, APPROX_ACCURACY).cast("double").alias(
            "approx_median_resolution_time_minutes"
        ),
    )


def approx_wait_percentiles_by_team(hem: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of the wait after escalation, per team."""
    pct = F.percentile_approx("human_wait_until_first_reply_minutes", [0.5, 0.9, 0.99], APPROX_ACCURACY)
    agg = hem.groupBy("account_id", "account_name", "team_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("escalated_conversations"),
        F.count("human_wait_until_first_reply_minutes").cast("bigint").alias("waits"),
        pct.alias("_p"),
    )
    return agg.select(
        "account_id", "account_name", "team_name", "escalated_conversations", "waits",
        F.col("_p")[0].cast("double").alias("p50_wait_minutes"),
        F.col("_p")[1].cast("double").alias("p90_wait_minutes"),
        F.col("_p")[2].cast("double").alias("p99_wait_minutes"),
    )


def approx_distinct_contacts_by_account(stg_conversations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per tenant: exact conversation rows and a HyperLogLog estimate of distinct contacts."""
    return stg_conversations.groupBy("instance", "account_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("conversations"),
        F.approx_count_distinct("contact_id", rsd).cast("bigint").alias("approx_distinct_contacts"),
    )


def resolution_time_percentiles_by_account(stm: DataFrame) -> DataFrame:
    """Exact interpolated p50 and p90 of resolution and first-reply times per account."""
    keys = ["account_id", "account_name"]
    groups = stm.select(group_struct(keys)).distinct()
    res = exact_percentiles(
        stm, keys, "resolution_time_minutes",
        {"p50_resolution_time_minutes": 0.5, "p90_resolution_time_minutes": 0.9},
    )
    reply = exact_percentiles(
        stm, keys, "first_reply_time_minutes",
        {"p50_first_reply_time_minutes": 0.5, "p90_first_reply_time_minutes": 0.9},
    )
    out = groups.join(res, on=GROUP, how="left").join(reply, on=GROUP, how="left")
    return out.select(
        *[F.col(f"{GROUP}.{k}").alias(k) for k in keys],
        "p50_resolution_time_minutes", "p90_resolution_time_minutes",
        "p50_first_reply_time_minutes", "p90_first_reply_time_minutes",
    )


def repeat_contacts_by_account(stg_conversations: DataFrame) -> DataFrame:
    """Per tenant: contacts, contacts with two or more conversations, and the most per contact."""
    tenant = ["instance", "account_id"]
    pairs = (
        stg_conversations.where(F.col("contact_id").isNotNull())
        .select(*tenant, "contact_id", "conversation_id")
        .distinct()
    )
    per_contact = pairs.groupBy(*tenant, "contact_id").agg(F.count(F.lit(1)).alias("n"))
    return per_contact.groupBy(*tenant).agg(
        F.count(F.lit(1)).cast("bigint").alias("contacts"),
        F.count_if(F.col("n") >= 2).cast("bigint").alias("repeat_contacts"),
        F.max("n").cast("bigint").alias("max_conversations_per_contact"),
    )


def _key_conflicts(df: DataFrame, dataset: str, key_col: str, ignore: tuple[str, ...]) -> DataFrame:
    """Keys (instance, key_col) whose staged rows disagree in some column outside ``ignore``."""
    compared = [c for c in df.columns if c not in ("instance", key_col) and c not in ignore]
    # A struct around each value makes null count as a value of its own.
    aggs = [F.count_distinct(F.struct(F.col(c))).alias(f"_d_{c}") for c in compared]
    agg = df.groupBy("instance", key_col).agg(F.count(F.lit(1)).cast("bigint").alias("staged_rows"), *aggs)
    differing = F.array_compact(
        F.array(*[F.when(F.col(f"_d_{c}") > 1, F.lit(c)) for c in sorted(compared)])
    )
    return agg.select(
        F.lit(dataset).alias("dataset"),
        "instance",
        F.col(key_col).alias("key_id"),
        "staged_rows",
        F.array_join(differing, ",").alias("differing_columns"),
    ).where((F.col("staged_rows") >= 2) & (F.col("differing_columns") != ""))


def dimension_key_conflicts(stg_accounts: DataFrame, stg_agents: DataFrame) -> DataFrame:
    """Tenant and agent keys whose staged records disagree, with the columns that differ."""
    return _key_conflicts(stg_accounts, "accounts", "account_id", ()).unionByName(
        _key_conflicts(stg_agents, "agents", "user_id", ("agent_record_id",))
    )


def conflicting_key_rows(stg_conversations: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Conversation and event keys that keep two or more different staged rows."""
    def dup(df: DataFrame, dataset: str, key_col: str) -> DataFrame:
        return (
            df.groupBy("instance", "account_id", key_col)
            .agg(F.count(F.lit(1)).cast("bigint").alias("staged_rows"))
            .where(F.col("staged_rows") >= 2)
            .select(F.lit(dataset).alias("dataset"), "instance", "account_id",
                    F.col(key_col).alias("key_id"), "staged_rows")
        )

    return dup(stg_conversations, "conversations", "conversation_id").unionByName(
        dup(stg_events, "conversation_events", "event_id")
    )


def journey_path_frequencies(intervals_chunked: DataFrame) -> DataFrame:
    """Conversations counted by the sequence of states their journey went through.

    The path is assembled in two steps: per (conversation, time chunk), then per
    conversation from its chunk pieces in order, so no single task sorts all intervals of
    a very long conversation.
    """
    steps = intervals_chunked.select(*CONVERSATION_KEY, EVENT_CHUNK, "event_sequence", "interval_state").distinct()
    pieces = steps.groupBy(*CONVERSATION_KEY, EVENT_CHUNK).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("event_sequence", "interval_state"))),
                lambda s: s["interval_state"],
            ),
            ">",
        ).alias("piece")
    )
    paths = pieces.groupBy(*CONVERSATION_KEY).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(EVENT_CHUNK, "piece"))), lambda s: s["piece"]),
            ">",
        ).alias("path")
    )
    counts = paths.groupBy("path").agg(F.count(F.lit(1)).cast("bigint").alias("conversations"))
    total = paths.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "path", "conversations", (F.col("conversations") / F.col("_total")).cast("double").alias("share")
    )


def service_time_by_label(facts_with_labels: DataFrame) -> DataFrame:
    """Rollup by label; each distinct label of a row's cached list counts once for that row."""
    labels = F.array_distinct(
        F.filter(F.transform(F.split(F.col("cached_label_list"), ","), lambda s: F.btrim(s)), lambda s: s != "")
    )
    exploded = facts_with_labels.select(
        F.explode(labels).alias("label"), "is_resolved", "resolution_time_minutes", "human_service_minutes"
    )
    return exploded.groupBy("label").agg(
        F.count(F.lit(1)).cast("bigint").alias("conversations"),
        count_true("is_resolved").alias("resolved_conversations"),
        avg_minutes("resolution_time_minutes").alias("avg_resolution_time_minutes"),
        avg_minutes("human_service_minutes").alias("avg_human_service_minutes"),
    )


def service_minutes_by_assignee(intervals: DataFrame) -> DataFrame:
    """Service minutes credited to the assignee of each interval (not only the first human)."""
    service = intervals.where(F.col("interval_state").isin(*SERVICE_STATES))
    secs = epoch_seconds("interval_end_at_utc") - epoch_seconds("interval_start_at_utc")
    agg = service.groupBy("instance", "assigned_user_id", "interval_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("intervals"),
        F.count_distinct(F.struct(*CONVERSATION_KEY)).cast("bigint").alias("conversations"),
        F.sum(secs).alias("_secs"),
    )
    total = F.col("_secs").cast("double") / F.lit(60.0)
    return agg.select(
        "instance", "assigned_user_id", "interval_state", "intervals", "conversations",
        total.alias("total_minutes"),
        (total / F.col("intervals")).alias("avg_interval_minutes"),
    )


def daily_service_time_by_account(stm: DataFrame) -> DataFrame:
    """Daily trend per account, by the UTC date each conversation was created."""
    return stm.groupBy("account_id", "account_name", F.to_date("created_at_utc").alias("created_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("conversations"),
        count_true("is_resolved").alias("resolved_conversations"),
        avg_minutes("resolution_time_minutes").alias("avg_resolution_time_minutes"),
        avg_minutes("queue_minutes").alias("avg_queue_minutes"),
        avg_minutes("ai_service_minutes").alias("avg_ai_service_minutes"),
        avg_minutes("human_service_minutes").alias("avg_human_service_minutes"),
        count_true("has_data_quality_issue").alias("conversations_with_quality_issue"),
    )


def hourly_queue_backlog(intervals: DataFrame) -> DataFrame:
    """Conversations sitting in the queue at each whole UTC hour, per tenant.

    An interval covers the whole hours h with start <= h < end. The intervals of one
    conversation do not overlap, so each event adds one conversation at its first covered
    hour and takes it away after the last. Running sums over the hours at which a tenant's
    backlog changes give the level, so the work does not grow with the length of the waits.
    """
    tenant = ["instance", "account_id"]

    def next_hour(time: str) -> F.Column:
        c = F.col(time)
        return F.when(c == hour_floor(c), c).otherwise(F.timestamp_add("HOUR", F.lit(1), hour_floor(c)))

    waits = (
        intervals.where(F.col("interval_state") == STATE_QUEUE)
        .groupBy(*CONVERSATION_KEY, "event_sequence", "interval_start_at_utc", "interval_end_at_utc")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(*tenant, "copies", next_hour("interval_start_at_utc").alias("first"), next_hour("interval_end_at_utc").alias("after"))
        .where("first < after")
    )
    steps = F.array(
        F.struct(F.col("first").alias("hour_at_utc"), F.lit(1).alias("one"), F.col("copies").alias("rows")),
        F.struct(F.col("after").alias("hour_at_utc"), F.lit(-1).alias("one"), (-F.col("copies")).alias("rows")),
    )
    changes = waits.select(*tenant, F.inline(steps)).groupBy(*tenant, "hour_at_utc").agg(
        F.sum("one").alias("one"), F.sum("rows").alias("rows")
    )
    hours = Window.partitionBy(*tenant).orderBy("hour_at_utc")
    so_far = hours.rowsBetween(Window.unboundedPreceding, 0)
    levels = changes.select(
        *tenant, "hour_at_utc",
        F.sum("one").over(so_far).alias("queued_conversations"),
        F.sum("rows").over(so_far).alias("queue_intervals"),
        F.timestamp_diff("HOUR", F.col("hour_at_utc"), F.lead("hour_at_utc").over(hours)).alias("lasting"),
    ).where("queued_conversations > 0")
    return levels.select(
        *tenant, F.explode(F.sequence(F.lit(0), F.col("lasting").cast("int") - 1)).alias("later"),
        "hour_at_utc", "queued_conversations", "queue_intervals",
    ).select(
        *tenant, F.timestamp_add("HOUR", F.col("later"), F.col("hour_at_utc")).alias("hour_at_utc"),
        "queued_conversations", "queue_intervals",
    )


def agent_daily_occupancy(intervals: DataFrame) -> DataFrame:
    """Busy time of every human agent per UTC day, and how many conversations were held at once.

    Intervals are cut at midnight. Each piece adds one conversation at its first second and
    takes it away at its end; running sums over the seconds at which an agent's load changes
    (86,401 a day at most) give the load. The intervals of one conversation do not overlap,
    so it counts once at any instant.
    """
    day = ["instance", "assigned_user_id", "work_date"]
    start, end = epoch_seconds("interval_start_at_utc"), epoch_seconds("interval_end_at_utc")
    held = (
        intervals.where(F.col("interval_state") == STATE_HUMAN)
        .select(*CONVERSATION_KEY, "assigned_user_id", start.alias("start"), end.alias("end"))
        .where("start < end")
        .distinct()
    )
    days = F.sequence(F.floor(F.col("start") / 86400), F.floor((F.col("end") - 1) / 86400))
    midnight = F.col("day") * 86400
    pieces = held.select("*", F.explode(days).alias("day")).select(
        *CONVERSATION_KEY, "assigned_user_id",
        F.date_from_unix_date(F.col("day").cast("int")).alias("work_date"),
        F.greatest(F.col("start") - midnight, F.lit(0)).alias("start"),
        F.least(F.col("end") - midnight, F.lit(86400)).alias("end"),
    )
    # The first piece of a conversation on a day counts the conversation.
    of_day = Window.partitionBy(*CONVERSATION_KEY, "assigned_user_id", "work_date").orderBy("start")
    steps = F.array(
        F.struct(F.col("start").alias("second"), F.lit(1).alias("one"), F.col("new").alias("new")),
        F.struct(F.col("end").alias("second"), F.lit(-1).alias("one"), F.lit(0).alias("new")),
    )
    changes = (
        pieces.withColumn("new", (F.row_number().over(of_day) == 1).cast("int"))
        .select(*day, F.inline(steps))
        .groupBy(*day, "second")
        .agg(F.sum("one").alias("one"), F.sum("new").alias("new"))
    )
    seconds = Window.partitionBy(*day).orderBy("second")
    loads = changes.select(
        *day, "new",
        F.sum("one").over(seconds.rowsBetween(Window.unboundedPreceding, 0)).alias("load"),
        (F.lead("second").over(seconds) - F.col("second")).alias("lasting"),
    )
    return loads.groupBy(*day).agg(
        (F.sum(F.when(F.col("load") > 0, F.col("lasting"))) / 60.0).cast("double").alias("busy_minutes"),
        (F.sum(F.col("load") * F.col("lasting")) / 60.0).cast("double").alias("conversation_minutes"),
        F.max("load").cast("bigint").alias("peak_conversations"),
        F.sum("new").cast("bigint").alias("conversations"),
    )


def conversation_state_as_of(intervals: DataFrame, as_of: str) -> DataFrame:
    """Each conversation's state, assignee and time in state at the instant ``as_of``."""
    instant = F.lit(as_of).cast("timestamp_ntz")
    started = intervals.where(F.col("interval_start_at_utc") <= instant)
    latest = started.groupBy(*CONVERSATION_KEY).agg(
        F.max_by(
            F.struct("inbox_id", "interval_state", "assigned_user_id", "interval_start_at_utc"),
            F.col("event_sequence"),
        ).alias("_s")
    )
    return latest.select(
        *CONVERSATION_KEY,
        F.col("_s.inbox_id").alias("inbox_id"),
        F.col("_s.interval_state").alias("interval_state"),
        F.col("_s.assigned_user_id").alias("assigned_user_id"),
        F.col("_s.interval_start_at_utc").alias("state_since_at_utc"),
        minutes_between(F.col("_s.interval_start_at_utc"), instant).alias("minutes_in_state"),
    )


def long_queue_intervals(intervals: DataFrame, threshold_minutes: float = 30.0) -> DataFrame:
    """Queue intervals longer than ``threshold_minutes``, for waiting-time alerts."""
    return intervals.where(
        (F.col("interval_state") == STATE_QUEUE) & (F.col("interval_minutes") > F.lit(float(threshold_minutes)))
    ).select(
        "instance", "account_id", "inbox_id", "conversation_id", "event_id",
        "interval_start_at_utc", "interval_end_at_utc", "interval_minutes",
    )


def conversation_assignee_counts(intervals_chunked: DataFrame) -> DataFrame:
    """Handovers per conversation: human and AI intervals, distinct assignees, queue returns.

    Repeated interval rows (from repeated conversation or account rows) are reduced to
    one per event first. The state before an event is looked up within its time chunk, and
    for the first event of a chunk in the last state of the chunk before, so no task
    receives a whole conversation. The intervals are stored first, so that they are derived once and
    no task holds their sorts and those of the counts together.
    """
    chunk = CONVERSATION_KEY + [EVENT_CHUNK]
    intervals = intervals_chunked.select(*chunk, "event_id", "event_sequence", "interval_state", "assigned_user_id")
    events = stored_once(intervals, "handover-intervals").repartition(*chunk).distinct()
    last = events.groupBy(*chunk).agg(F.max_by("interval_state", "event_sequence").alias("last"))
    before = last.select(*chunk, F.lag("last").over(Window.partitionBy(*CONVERSATION_KEY).orderBy(EVENT_CHUNK)).alias("_before"))
    previous = F.lag("interval_state").over(Window.partitionBy(*chunk).orderBy("event_sequence"))
    # Only cut conversations have a chunk before; null key parts match like values.
    before = before.where(F.col("_before").isNotNull()).select(F.struct(*chunk).alias("_chunk"), "_before")
    with_prev = events.withColumn("_prev_state", previous).join(before, F.struct(*chunk) == F.col("_chunk"), "left")
    with_prev = with_prev.withColumn("_prev_state", F.coalesce("_prev_state", "_before"))
    state = F.col("interval_state")
    return with_prev.groupBy(*CONVERSATION_KEY).agg(
        F.count_distinct(F.when(state == STATE_HUMAN, F.col("event_id"))).cast("bigint").alias("human_intervals"),
        F.count_distinct(F.when(state == STATE_AI, F.col("event_id"))).cast("bigint").alias("ai_intervals"),
        F.count_distinct(F.when(state == STATE_HUMAN, F.col("assigned_user_id"))).cast("bigint").alias(
            "distinct_human_assignees"
        ),
        F.count_distinct("assigned_user_id").cast("bigint").alias("distinct_assignees"),
        F.count_distinct(
            F.when((state == STATE_QUEUE) & (F.col("_prev_state") != STATE_QUEUE), F.col("event_id"))
        ).cast("bigint").alias("queue_returns"),
    )


def ai_only_resolution_by_account(stm: DataFrame) -> DataFrame:
    """Per account: resolved conversations handled by AI alone against those reaching a human."""
    resolved = F.col("is_resolved")
    agg = stm.groupBy("account_id", "account_name").agg(
        F.count_if(resolved).cast("bigint").alias("resolved_conversations"),
        F.count_if(resolved & (F.col("ai_service_minutes") > 0) & (F.col("human_service_minutes") == 0)).cast(
            "bigint"
        ).alias("ai_only_resolved"),
        F.count_if(resolved & (F.col("human_service_minutes") > 0)).cast("bigint").alias("human_resolved"),
    )
    share = F.when(F.col("resolved_conversations") > 0, F.col("ai_only_resolved") / F.col("resolved_conversations"))
    return agg.select("*", share.cast("double").alias("ai_only_share"))


def daily_quality_monitor(stg_events_chunked: DataFrame, stg_conversations: DataFrame) -> DataFrame:
    """Daily event-quality counts by UTC event date (null for missing or unreadable times).

    Events are matched to conversations chunk by chunk (see
    :func:`deskflow.plans.quality.chunk_matches`), so no join task holds a whole
    conversation.
    """
    matches = chunk_matches(stg_events_chunked, stg_conversations)
    flagged = stg_events_chunked.join(matches, on=CONVERSATION_KEY + [EVENT_CHUNK], how="left")
    late = F.timestamp_diff("MICROSECOND", F.col("created_at_utc"), F.col("updated_at_utc")) > F.lit(3_600_000_000)
    return flagged.groupBy(F.to_date("created_at_utc").alias("event_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(F.col("_known").isNull()).cast("bigint").alias("orphan_events"),
        F.count_if(F.col("event_type").isNotNull() & ~F.col("event_type").isin(*KNOWN_EVENT_TYPES)).cast(
            "bigint"
        ).alias("unknown_type_events"),
        F.count_if(F.col("user_id").isNull()).cast("bigint").alias("unassigned_events"),
        F.count_if(late).cast("bigint").alias("late_events"),
    )


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the greatest ``order_col`` (null counted as oldest), ties broken
    by the whole row so the choice is stable. A grouped ``max`` over a struct is a
    partial aggregate, so a key with many rows is reduced map-side.
    """
    others = [c for c in df.columns if c not in keys]
    ranked = F.struct(
        F.col(order_col).isNotNull().alias("_has"),
        F.col(order_col).alias("_at"),
        *[F.col(c).alias(c) for c in others],
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in others]).select(*df.columns)


def upsert_conversation_snapshots(stored: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Merge staged conversation rows into the current-header table, the latest update winning.

    The reduction is associative, so merging batch by batch equals taking the union once.
    """
    rows = new_rows if stored is None else stored.unionByName(new_rows)
    return latest_per_key(rows, CONVERSATION_KEY, "updated_at_utc")


def lenient_value_quarantine(raw_tables: dict[str, DataFrame], rules: dict[str, list]) -> DataFrame:
    """Raw values that were present but became null under a lenient staging rule."""
    parts = []
    for dataset, columns in rules.items():
        df = raw_tables[dataset]
        schema = df.schema
        items = []
        for raw, rule in columns:
            if raw not in schema.fieldNames():
                continue
            text = F.col(raw).cast("string")
            lost = text.isNotNull() & (F.btrim(text) != "") & rule(raw, schema[raw].dataType).isNull()
            items.append(F.when(lost, F.struct(F.lit(raw).alias("column_name"), text.alias("raw_value"))))
        if not items:
            continue
        exploded = df.select(
            F.col("instance").cast("bigint").alias("instance"),
            F.col("id").cast("bigint").alias("record_id"),
            F.explode(F.array_compact(F.array(*items))).alias("_q"),
        )
        parts.append(exploded.select(
            F.lit(dataset).alias("dataset"), F.col("_q.column_name").alias("column_name"), "instance",
            "record_id", F.col("_q.raw_value").alias("raw_value"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reply_sla_breaches_by_account(stm: DataFrame, first_reply_minutes: float = 5.0,
                                  first_human_reply_minutes: float = 60.0) -> DataFrame:
    """Per account and UTC creation date: conversations whose first reply or first human
    reply took longer than its target, against those that got such a reply at all."""
    reply = F.col("first_reply_time_minutes")
    human = F.col("first_human_reply_time_minutes")
    agg = stm.groupBy("account_id", "account_name", F.to_date("created_at_utc").alias("created_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("conversations"),
        F.count(reply).cast("bigint").alias("with_first_reply"),
        F.count_if(reply > F.lit(float(first_reply_minutes))).cast("bigint").alias("first_reply_breaches"),
        F.count(human).cast("bigint").alias("with_first_human_reply"),
        F.count_if(human > F.lit(float(first_human_reply_minutes))).cast("bigint").alias("first_human_reply_breaches"),
    )
    def share(n: str, d: str):
        return F.when(F.col(d) > 0, F.col(n) / F.col(d)).cast("double")

    return agg.select(
        "*",
        share("first_reply_breaches", "with_first_reply").alias("first_reply_breach_share"),
        share("first_human_reply_breaches", "with_first_human_reply").alias("first_human_reply_breach_share"),
    )


def reply_sla_targets(stm: DataFrame, reply_targets: DataFrame) -> DataFrame:
    """Per tenant and UTC creation date: first and first human replies later than the tenant's targets.

    Of several target rows of a tenant the smallest value counts. A reply exactly on target is
    in time, and without a target the number of breaches is null.
    """
    tenant, kinds = ["instance", "account_id"], ("", "human_")
    targets = reply_targets.groupBy(*tenant).agg(
        *[F.min(f"first_{k}reply_target_minutes").cast("int").alias(f"first_{k}reply_target_minutes") for k in kinds]
    )
    joined = stm.join(bounded_broadcast(targets), tenant, "left")
    figures = []
    for k in kinds:
        minutes, target = F.col(f"first_{k}reply_time_minutes"), F.col(f"first_{k}reply_target_minutes")
        late = F.count_if(minutes > target).cast("bigint")
        figures += [
            F.min(target).alias(f"first_{k}reply_target_minutes"),
            F.count(minutes).cast("bigint").alias(f"{k}replied_conversations"),
            F.when(F.min(target).isNotNull(), late).alias(f"first_{k}reply_breaches"),
        ]
    return joined.groupBy(*tenant, F.to_date("created_at_utc").alias("created_date")).agg(*figures)


def latest_event_time(raw_events: DataFrame) -> DataFrame:
    """One row: the latest readable event time, as latest_at_utc."""
    time = parse_time("created_at", raw_events.schema["created_at"].dataType)
    return raw_events.agg(F.max(time).alias("latest_at_utc"))


def open_adjusted_resolution_curve(stm: DataFrame, latest: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of conversations unresolved at each age, per resolution level.

    An open conversation counts as unresolved up to its age at the latest event (``latest``, one
    row) and leaves the estimate then. Conversations marked resolved without a resolution time,
    and those of unknown or negative age, are left out. The windows run over one row per level
    and minute of age, a number bounded by the time span of the data.
    """
    resolved_age = F.col("first_resolution_time_minutes")
    still_open = ~F.coalesce(F.col("is_resolved"), F.lit(False))
    age = F.coalesce(resolved_age, F.when(still_open, minutes_between("created_at_utc", "latest_at_utc")))
    counts = (
        stm.crossJoin(F.broadcast(latest))
        .select("resolution_level", age.alias("age"), resolved_age.isNotNull().alias("done"))
        .where("age >= 0")
        .groupBy("resolution_level", F.floor("age").cast("bigint").alias("age_minutes"))
        .agg(F.count(F.lit(1)).alias("leaving"), F.count_if("done").cast("bigint").alias("resolved"))
    )
    level = Window.partitionBy("resolution_level")
    older = level.orderBy(F.col("age_minutes").desc()).rowsBetween(Window.unboundedPreceding, 0)
    younger = level.orderBy("age_minutes").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("leaving").over(older)).where("resolved > 0")
    share = F.product(1 - F.col("resolved") / F.col("at_risk")).over(younger)
    return at_risk.select("resolution_level", "age_minutes", "at_risk", "resolved", share.alias("unresolved_share"))
