"""What came of conversations: resolutions that last, and human time saved by answering with AI first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.functions.expr import EVENT_CREATED, EVENT_OPENED, EVENT_RESOLVED, epoch_seconds
from deskflow.plans.journey import STATE_AI, STATE_HUMAN
from deskflow.plans.staging import CONVERSATION_KEY
from deskflow.sources.files import stored_once

TENANT = ["instance", "account_id"]
# A resolution lasts if nothing more happens for so many days.
LASTING_DAYS = 7


def _week_after(time: str) -> Column:
    return F.col(time) + F.expr(f"INTERVAL '{LASTING_DAYS}' DAY")


def _resolutions(event_intervals: DataFrame, stg_conversations: DataFrame) -> DataFrame:
    """One row per conversation: when it was created and first resolved, and what that resolution was like.

    Reopenings are reduced to the first and last one of each day. A day holds at most one end of the
    week after a resolution, so these two tell whether any of that day's falls into the week.
    """
    start, kind = F.col("interval_start_at_utc"), F.col("event_type")
    opened = F.when(kind == EVENT_OPENED, start)
    days = event_intervals.groupBy(*CONVERSATION_KEY, start.cast("date").alias("day")).agg(
        F.min(F.when(kind == EVENT_CREATED, start)).alias("created"),
        F.min(F.when(kind == EVENT_RESOLVED, start)).alias("resolved"),
        F.min(F.when(F.col("interval_state") == STATE_HUMAN, start)).alias("human"),
        F.min(opened).alias("first_opened"),
        F.max(opened).alias("last_opened"),
    )
    openings = F.when(F.col("first_opened").isNotNull(), F.struct("first_opened", "last_opened"))
    journeys = days.groupBy(*CONVERSATION_KEY).agg(
        *[F.min(c).alias(c) for c in ("created", "resolved", "human")], F.collect_list(openings).alias("openings")
    )
    headers = stg_conversations.groupBy(*CONVERSATION_KEY).agg(F.min("created_at_utc").alias("header_created"))
    in_week = F.exists(
        "openings", lambda day: (day.last_opened > F.col("resolved")) & (day.first_opened <= _week_after("resolved"))
    )
    return headers.join(journeys, CONVERSATION_KEY, "left").select(
        *CONVERSATION_KEY,
        F.coalesce("created", "header_created").alias("created"),
        "resolved",
        F.coalesce(F.col("human") < F.col("resolved"), F.lit(False)).alias("had_human"),
        F.coalesce(in_week, F.lit(False)).alias("reopened"),
    )


def _recontacted(counted: DataFrame, resolutions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Keys of the ``counted`` conversations with a contact who started another one in the week after.

    Of each contact's conversations only the first two and last two of a day are compared, one of them
    perhaps the resolved conversation itself; by the reasoning above that loses none. So a contact
    with very many conversations costs no more than its days.
    """
    day = [*TENANT, "contact_id", "day"]
    started = resolutions.where("created IS NOT NULL").join(contacts, CONVERSATION_KEY).select(
        *TENANT, "contact_id", F.col("created").cast("date").alias("day"), F.struct("created", "conversation_id").alias("start")
    )
    by_time = Window.partitionBy(*day)
    ends = started.select(
        "*",
        F.row_number().over(by_time.orderBy("start")).alias("from_first"),
        F.row_number().over(by_time.orderBy(F.col("start").desc())).alias("from_last"),
    ).where("from_first <= 2 OR from_last <= 2")
    starts = ends.groupBy(*day).agg(F.collect_list("start").alias("starts"))
    week = F.sequence(F.col("resolved").cast("date"), _week_after("resolved").cast("date"))
    asked = counted.join(contacts, CONVERSATION_KEY).select(*CONVERSATION_KEY, "contact_id", "resolved", F.explode(week).alias("day"))
    another = F.exists("starts", lambda s: (
        (s.conversation_id != F.col("conversation_id"))
        & (s.created > F.col("resolved")) & (s.created <= _week_after("resolved"))
    ))
    return asked.join(starts, day).where(another).select(*CONVERSATION_KEY).distinct()


def first_contact_resolution(event_intervals: DataFrame, stg_conversations: DataFrame, latest: DataFrame) -> DataFrame:
    """Per tenant, with and without a human: first resolutions, and how many of them lasted a week.

    A resolution lasts if the conversation isn't reopened and none of its contacts starts another one.
    Resolutions less than a week before the latest event (``latest``, one row) are left out, as
    their week isn't over.
    """
    resolutions = stored_once(_resolutions(event_intervals, stg_conversations), "resolutions")
    contacts = stg_conversations.where("contact_id IS NOT NULL").select(*CONVERSATION_KEY, "contact_id").distinct()
    counted = resolutions.crossJoin(F.broadcast(latest)).where(_week_after("resolved") <= F.col("latest_at_utc"))
    again = _recontacted(counted, resolutions, contacts).withColumn("recontacted", F.lit(True))
    judged = counted.join(again, CONVERSATION_KEY, "left").withColumn("recontacted", F.col("recontacted").isNotNull())
    return judged.groupBy(*TENANT, "had_human").agg(
        F.count(F.lit(1)).cast("bigint").alias("resolved_conversations"),
        F.count_if("reopened").cast("bigint").alias("reopened"),
        F.count_if("recontacted").cast("bigint").alias("recontacted"),
        F.count_if(~F.col("reopened") & ~F.col("recontacted")).cast("bigint").alias("lasting"),
    ).withColumn("lasting_share", F.col("lasting").cast("double") / F.col("resolved_conversations"))


def ai_first_savings(event_intervals: DataFrame) -> DataFrame:
    """Per tenant: human minutes of conversations that AI answered first, against those expected without.

    Expected are the mean human minutes of the conversations in the same inbox that a human answered
    first. Inboxes without such conversations have no match; their AI-first ones are only counted.
    """
    state = F.col("interval_state")
    seconds = epoch_seconds("interval_end_at_utc") - epoch_seconds("interval_start_at_utc")
    answer = F.when(state.isin(STATE_AI, STATE_HUMAN), F.struct("event_sequence", "interval_state", "inbox_id"))
    conversations = event_intervals.groupBy(*CONVERSATION_KEY).agg(
        F.min(answer).alias("first_answer"),
        F.coalesce(F.sum(F.when(state == STATE_HUMAN, seconds)), F.lit(0)).alias("human_seconds"),
    ).where("first_answer IS NOT NULL")
    by_ai = F.col("first_answer.interval_state") == STATE_AI
    inboxes = conversations.groupBy(*TENANT, F.col("first_answer.inbox_id").alias("inbox_id")).agg(
        F.count_if(by_ai).cast("bigint").alias("ai_first"),
        F.sum(F.when(by_ai, F.col("human_seconds"))).alias("actual"),
        F.avg(F.when(~by_ai, F.col("human_seconds"))).alias("usual"),
    ).where("ai_first > 0")
    matched = F.col("usual").isNotNull()
    tenants = inboxes.groupBy(*TENANT).agg(
        F.sum("ai_first").alias("ai_first_conversations"),
        F.sum(F.when(matched, F.col("ai_first")).otherwise(F.lit(0))).alias("matched_conversations"),
        F.sum(F.when(matched, F.col("actual"))).alias("actual"),
        F.sum(F.col("usual") * F.col("ai_first")).alias("expected"),
    )
    return tenants.select(
        *TENANT, "ai_first_conversations", "matched_conversations",
        (F.try_divide("actual", "matched_conversations") / 60).alias("avg_human_minutes"),
        (F.try_divide("expected", "matched_conversations") / 60).alias("expected_human_minutes"),
        ((F.col("expected") - F.col("actual")) / 60).alias("saved_human_minutes"),
    )
