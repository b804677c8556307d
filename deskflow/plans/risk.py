"""Escalation risk: learn from a conversation's first events whether it will need a human.

The prediction is made when a conversation's ``k``-th journey interval starts, or its
last one if it has fewer. Features use what is known by then: minutes in queue and with
the bot in the intervals already over, how many bot intervals began, the channel (the
first word of the inbox name), the team, the creation hour and weekday. The label is
whether a human-service interval comes later; conversations that have a human among the
first ``k`` intervals are left out. Training uses resolved conversations only. A logistic regression (Spark ML,
trained on the executors) is fit on a deterministic 80% of conversations by key hash
and checked on the other 20%; every open conversation without a human yet is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions.expr import epoch_seconds
from deskflow.plans.journey import STATE_AI, STATE_HUMAN, STATE_QUEUE
from deskflow.plans.staging import CONVERSATION_KEY

EARLY_INTERVALS = 2
NUMERIC = ["early_queue_minutes", "early_ai_minutes", "early_ai_intervals", "created_hour", "created_weekday"]
CATEGORICAL = ["channel", "team"]


def early_features(intervals: DataFrame, conversations: DataFrame, k: int = EARLY_INTERVALS) -> DataFrame:
    """One row per conversation key with features from its first ``k`` intervals and its label.

    ``conversations`` holds the staged headers; the latest one gives the current status.
    """
    # Conversations with several header rows repeat their intervals, with other names.
    ev = intervals.groupBy(
        *CONVERSATION_KEY, "event_id", "event_sequence", "interval_state", "interval_start_at_utc", "interval_end_at_utc"
    ).agg(F.min("inbox_name").alias("inbox_name"), F.min("team_name").alias("team_name"))
    secs = F.coalesce(epoch_seconds("interval_end_at_utc") - epoch_seconds("interval_start_at_utc"), F.lit(0))
    early = F.col("event_sequence") <= k
    over = F.col("event_sequence") < k
    state = F.col("interval_state")
    per_conv = ev.groupBy(*CONVERSATION_KEY).agg(
        (F.sum(F.when(over & (state == STATE_QUEUE), secs)) / 60.0).alias("early_queue_minutes"),
        (F.sum(F.when(over & (state == STATE_AI), secs)) / 60.0).alias("early_ai_minutes"),
        F.count_if(early & (state == STATE_AI)).alias("early_ai_intervals"),
        F.count_if(early & (state == STATE_HUMAN)).alias("_early_human"),
        F.count_if(state == STATE_HUMAN).alias("_human"),
        F.min(F.when(F.col("event_sequence") == 1, F.col("interval_start_at_utc"))).alias("_first_at"),
        F.min("inbox_name").alias("_inbox_name"),
        F.min("team_name").alias("_team_name"),
    )
    latest = F.max(F.struct("updated_at_utc", "status"))["status"]
    status = conversations.groupBy(*CONVERSATION_KEY).agg(latest.alias("current_status"))
    feats = per_conv.join(status, on=CONVERSATION_KEY, how="inner").where(F.col("_early_human") == 0)
    return feats.select(
        *CONVERSATION_KEY,
        "current_status",
        F.coalesce(F.col("early_queue_minutes"), F.lit(0.0)).alias("early_queue_minutes"),
        F.coalesce(F.col("early_ai_minutes"), F.lit(0.0)).alias("early_ai_minutes"),
        F.col("early_ai_intervals").cast("double").alias("early_ai_intervals"),
        F.coalesce(F.hour("_first_at"), F.lit(0)).cast("double").alias("created_hour"),
        F.coalesce(F.dayofweek("_first_at"), F.lit(0)).cast("double").alias("created_weekday"),
        F.coalesce(F.split(F.col("_inbox_name"), " ")[0], F.lit("unknown")).alias("channel"),
        F.coalesce(F.col("_team_name"), F.lit("unknown")).alias("team"),
        (F.col("_human") > 0).cast("double").alias("label"),
    )


def _is_training(df: DataFrame) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in CONVERSATION_KEY]), F.lit(10)) < 8


@dataclass
class RiskModel:
    model: PipelineModel
    test_auc: float
    train_rows: int
    test_rows: int


def fit_escalation_model(features: DataFrame) -> RiskModel:
    """Fit on resolved conversations in the 80% split; measure area under ROC on the rest."""
    closed = features.where(F.col("current_status") == "resolved")
    train = closed.where(_is_training(closed))
    test = closed.where(~_is_training(closed))
    stages = [
        StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL]),
        VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    return RiskModel(model, float(auc), train.count(), test.count())


def score_open_conversations(risk: RiskModel, features: DataFrame) -> DataFrame:
    """Escalation probability for every open conversation without a human so far."""
    open_ = features.where((F.col("current_status") == "open") & (F.col("label") == 0))
    scored = risk.model.transform(open_)
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *CONVERSATION_KEY,
        "channel",
        "team",
        "early_queue_minutes",
        "early_ai_minutes",
        probability.alias("escalation_probability"),
        (probability >= 0.5).alias("likely_to_need_human"),
        F.lit(risk.test_auc).alias("model_test_auc"),
    )
