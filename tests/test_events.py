"""Figures from one pass over the events equal those of separate aggregations."""

from pyspark.sql import functions as F

from outreach.jobs import run
from outreach.plans.doctors import latest_doctor_activity
from outreach.plans.events import doctor_figures, event_figures, rep_figures
from outreach.plans.targets import rep_meeting_figures
from outreach.schemas import RAW_SCHEMAS
from outreach.sources.tables import Inputs, table_path
from tests.bags import as_bag, spark_rows


def test_one_pass_gives_both_sides(spark, data_root):
    for folder in ("sf0.01", "odd"):
        inputs = Inputs.load(spark, str(data_root / folder))
        events = event_figures(inputs.doctor_chats, inputs.meeting_requests).cache()
        assert as_bag(spark_rows(rep_figures(events))) == as_bag(
            spark_rows(rep_meeting_figures(inputs.meeting_requests)))
        assert as_bag(spark_rows(doctor_figures(events))) == as_bag(
            spark_rows(latest_doctor_activity(inputs.doctor_chats, inputs.meeting_requests)))
        assert events.where(F.col("id").isNull()).isEmpty()


def test_empty_inputs_are_counted_too(spark, tmp_path):
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(str(tmp_path), name))
    assert set(run.funnel_metrics(spark, str(tmp_path)).first()) == {0}
    assert run.outreach_run(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
