"""Scores of how likely a rep is to respond to a contact, learned from past contacts.

Each contact is described by what the rep did before its day. Reps are dealt to folds, and a past
contact is scored by a model that learned from the other folds only, so its score shows what the model
is worth for reps it doesn't know. The model that scores the targets learns from all past contacts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.rules import DEFAULT, Settings
from outreach.session import run_dir

FOLDS = 3
RECENT_DAYS = 30
_EVENTS = ("requests", "answered", "chats", "read")
FEATURES = (*(f"{name}_{span}" for name in _EVENTS for span in ("before", "lately")), "quiet_days")


def contacts_to_score(outcomes: DataFrame, targets: DataFrame,
                      settings: Settings = DEFAULT) -> DataFrame:
    """``(rep_id, contacted_on, responded)``: past contacts whose 30 days are over, and today's.

    ``outcomes`` comes from ``contact_outcomes``. Today's are the distinct reps of ``targets``, whose
    ``responded`` is null.
    """
    past = outcomes.where("days_after = 30").select(
        "rep_id", "contacted_on", (F.col("answered_after") > 0).alias("responded"))
    today = targets.where("rep_id is not null").select("rep_id").distinct().select(
        "rep_id", F.lit(settings.as_of).alias("contacted_on"), F.lit(None).cast("boolean"))
    return past.union(today)


def contact_features(contacts: DataFrame, event_days: DataFrame) -> DataFrame:
    """``contacts`` with ``FEATURES``, from ``rep_event_days`` before the day of the contact.

    Counts of all earlier days and of the last 30, as logarithms, and the days since the last event.
    """
    since = F.datediff("contacted_on", "day")

    def total(name: str, days: int | None):
        inside = since.between(1, days) if days else since >= 1
        return F.log1p(F.coalesce(F.sum(F.when(inside, F.col(name))), F.lit(0)).cast("double"))

    quiet = F.log1p(F.coalesce(F.min(F.when(since >= 1, since)), F.lit(365)).cast("double"))
    return (contacts.join(event_days, "rep_id", "left").groupBy(*contacts.columns).agg(
        *(total(name, days).alias(f"{name}_{span}") for name in _EVENTS
          for span, days in (("before", None), ("lately", RECENT_DAYS))),
        quiet.alias("quiet_days")))


def train_response_model(past: DataFrame) -> PipelineModel | None:
    """A logistic regression on past contacts, or none unless some responded and some did not.

    The model is written to the shared folder and read back. As fitted it holds a training summary that
    refers to the session, and can't be sent to tasks once the session has observed any counts.
    """
    if past.agg(F.count_distinct("responded")).first()[0] < 2:
        return None
    path = run_dir(past.sparkSession, "work", "response_model")
    Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(labelCol="label", regParam=0.001, maxIter=50),
    ]).fit(past.withColumn("label", F.col("responded").cast("double"))).save(path)
    return PipelineModel.load(path)


def score_contacts(model: PipelineModel | None, contacts: DataFrame) -> DataFrame:
    """``(rep_id, contacted_on, responded, score)``; without a model every score is one half."""
    score = F.lit(0.5)
    if model:
        contacts, score = model.transform(contacts), vector_to_array("probability")[1]
    return contacts.select("rep_id", "contacted_on", "responded", score.alias("score"))


def response_scores(contacts: DataFrame) -> tuple[DataFrame, PipelineModel | None]:
    """Scores all contacts; also returns the model that scored those without an outcome yet.

    ``contacts`` has ``FEATURES`` and is read several times, so it should be a written table.
    """
    past = contacts.where("responded is not null")
    fold = F.pmod(F.xxhash64("rep_id"), F.lit(FOLDS))
    final = train_response_model(past)
    scored = score_contacts(final, contacts.where("responded is null"))
    for k in range(FOLDS):
        model = train_response_model(past.where(fold != k))
        scored = scored.union(score_contacts(model, past.where(fold == k)))
    return scored, final


def quality_share(scored: DataFrame) -> float | None:
    """Of all pairs of a contact that responded and one that did not, the share in which the former
    scores higher; ties count half. None without such a pair."""
    past = scored.where("responded is not null").select(
        F.col("score").alias("rawPrediction"), F.col("responded").cast("double").alias("label"))
    if past.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    return BinaryClassificationEvaluator(numBins=0).evaluate(past)
