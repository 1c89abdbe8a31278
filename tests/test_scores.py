"""Response scores: what they may look at, and how well they rank past contacts."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from outreach.jobs import follow_up
from outreach.plans import history, scores
from outreach.schemas import RAW_SCHEMAS
from outreach.sources import sinks
from outreach.sources.tables import Inputs, table_path
from tests.builders import T, make_inputs, meeting, rep_chat

DAY = dt.date(2025, 2, 10)


def test_features_come_from_before_the_contact(spark):
    inputs = make_inputs(
        spark, meeting_requests=[meeting("7", "1", "FIXED", "MR", T(2025, 2, d)) for d in (9, 10, 11)],
        rep_chats=[rep_chat(1, "7", T(2025, 1, 5)), rep_chat(2, "7", T(2025, 2, 8), "5"),
                   rep_chat(3, "7", T(2025, 2, 10, 0, 1), "5")])
    contacts = spark.createDataFrame([("7", DAY, True), ("8", DAY, None)],
                                     "rep_id string, contacted_on date, responded boolean")
    days = history.rep_event_days(inputs.meeting_requests, inputs.rep_chats)
    rows = {r.rep_id: r for r in scores.contact_features(contacts, days).collect()}
    counted = {f: round(2.718281828459045 ** rows["7"][f] - 1) for f in scores.FEATURES}
    assert counted == {"requests_before": 1, "requests_lately": 1, "answered_before": 1,
                       "answered_lately": 1, "chats_before": 2, "chats_lately": 1, "read_before": 1,
                       "read_lately": 1, "quiet_days": 1}
    assert rows["8"].chats_before == 0 and rows["8"].quiet_days > 5


def test_a_rep_is_scored_without_its_own_contacts(spark):
    """Labels of one rep are turned round; its own scores must not move."""
    rows = [(f"r{i % 20}", dt.date(2024, 5, 1 + i // 20), (i * 7) % 5 < 2, *[float((i * k) % 9) for k in range(9)])
            for i in range(200)]
    schema = "rep_id string, contacted_on date, responded boolean, " + ", ".join(
        f"{f} double" for f in scores.FEATURES)

    def of_rep(rows):
        scored, _ = scores.response_scores(spark.createDataFrame(rows, schema))
        return sorted((r.contacted_on, r.score) for r in scored.collect() if r.rep_id == "r3")

    turned = [(r[0], r[1], (not r[2]) if r[0] == "r3" else r[2], *r[3:]) for r in rows]
    assert [s for _, s in of_rep(rows)] == pytest.approx([s for _, s in of_rep(turned)])


def test_scores_in_a_session_that_observed_counts(spark):
    seen = Observation("rows")
    assert spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).count() == 3 == seen.get["n"]
    schema = "rep_id string, contacted_on date, responded boolean, " + ", ".join(
        f"{f} double" for f in scores.FEATURES)
    rows = [(f"r{i}", DAY, i % 2 == 0 if i < 40 else None, *[float(i % k) for k in range(2, 11)])
            for i in range(50)]
    scored, _ = scores.response_scores(spark.createDataFrame(rows, schema))
    assert sum(r.score > 0.5 for r in scored.collect() if r.responded is not False) == 25


def test_quality_share_counts_ties_half(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (None, 0.3)]
    scored = spark.createDataFrame(rows, "responded boolean, score double")
    assert scores.quality_share(scored) == pytest.approx(3.5 / 4)
    assert scores.quality_share(scored.where("responded")) is None


def test_scores_of_stored_contacts(spark, data_root, tmp_path):
    sf = str(data_root / "sf0.1")
    scored = follow_up.response_scores(spark, sf, str(tmp_path / "model")).cache()
    inputs = Inputs.load(spark, sf)
    outcomes = history.contact_outcomes(inputs.contact_log, inputs.meeting_requests, inputs.rep_chats)
    past = scored.where("responded is not null")
    assert past.count() == outcomes.where("days_after = 30").count() > 1000
    assert scored.where("score is null or score not between 0 and 1").isEmpty()
    assert scored.count() == scored.select("rep_id", "contacted_on").distinct().count()

    chats = inputs.rep_chats.select("rep_id", F.to_date("updated_at").alias("day"))
    plain = past.join(chats, "rep_id", "left").groupBy("rep_id", "contacted_on", "responded").agg(
        F.count_if(F.col("day") < F.col("contacted_on")).cast("double").alias("score"))
    assert scores.quality_share(past) >= scores.quality_share(plain) - 0.03

    folder = sinks.current_version(spark, str(tmp_path / "model"))
    assert spark.read.parquet(f"{folder}/quality").first()[0] == pytest.approx(scores.quality_share(past))
    assert len(PipelineModel.load(f"{folder}/model").stages) == 2


def test_no_contacts(spark, tmp_path):
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(str(tmp_path), name))
    assert follow_up.response_scores(spark, str(tmp_path), str(tmp_path / "model")).isEmpty()
