"""Properties of the chain over a whole scale folder."""

import pytest
from pyspark.sql import functions as F

from outreach.jobs.common import chain
from outreach.plans.chain import Chain
from outreach.sources.tables import Inputs
from tests.bags import as_bag, spark_rows


@pytest.fixture(scope="module")
def full(spark, sf_dir):
    return chain(spark, sf_dir)


def test_report_keeps_target_rows(full):
    assert full.hospital_suggestions.count() == full.target_list.count()
    assert full.opportunity_pattern.count() == full.target_list.count()


def test_no_target_was_contacted_recently(full):
    assert full.target_list.join(full.recent_contacts, "rep_id", "left_semi").count() == 0


def test_suggestion_lists_are_aligned(full):
    rows = full.hospital_suggestions.select("suggested_names", "suggested_ids").collect()
    for names, ids in rows:
        assert (names == "") == (ids == "")
        if ids:
            assert len(ids.split(", ")) <= 3
    assert full.hospital_suggestions.where(
        F.col("suggested_names").isNull() | F.col("suggested_ids").isNull()).count() == 0


def test_factorized_candidates_equal_case2_counts(full):
    direct = (full.other_hospital_doctors.where(F.col("hospital_name").isNotNull())
              .groupBy("rep_id", "hospital_id", "hospital_name").count())
    factored = full.suggestion_candidates.where(F.col("hospital_name").isNotNull())
    assert as_bag(spark_rows(direct)) == as_bag(spark_rows(factored))
    assert (full.other_hospital_doctors.select("rep_id").distinct().count()
            == full.suggestion_candidates.select("rep_id").distinct().count())


def test_results_survive_repartitioning(spark, sf_dir, full):
    inputs = Inputs.load(spark, sf_dir)
    shuffled = Inputs(**{k: df.repartition(7) for k, df in inputs.frames().items()})
    again = Chain(shuffled).hospital_suggestions
    assert as_bag(spark_rows(again)) == as_bag(spark_rows(full.hospital_suggestions))


def test_enriching_twice_equals_once(full):
    once = full.doctor_enrichment
    twice = Chain(Inputs(**{**full.inputs.frames(), "doctor_users": once}))
    assert as_bag(spark_rows(twice.doctor_enrichment)) == as_bag(spark_rows(once))


def test_odd_tables_run_and_keep_invariants(spark, data_root):
    odd = chain(spark, str(data_root / "odd"))
    report = odd.hospital_suggestions
    assert report.count() == odd.target_list.count()
    assert report.where(F.col("pattern").isNull()).count() == 0


def test_suppression_audit_explains_every_exclusion(full):
    from outreach.plans.targets import suppression_audit

    audit = suppression_audit(full.stalled_reps, full.inputs.contact_log, full.settings)
    assert audit.count() == full.stalled_reps.count()
    suppressed = audit.where("suppressed").count()
    assert suppressed == full.stalled_reps.count() - full.target_list.count()
    kept = {r.rep_id for r in audit.where("not suppressed").select("rep_id").collect()}
    assert kept == {r.rep_id for r in full.target_list.select("rep_id").collect()}


def test_report_does_not_depend_on_session_time_zone(spark, sf_dir, full):
    utc = as_bag(spark_rows(full.hospital_suggestions))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        other = as_bag(spark_rows(chain(spark, sf_dir).hospital_suggestions))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_missing_contact_log_suppresses_nobody(spark, data_root):
    import os
    import tempfile

    src = data_root / "sf0.001"
    folder = tempfile.mkdtemp(prefix="outreach-nolog-")
    for f in src.glob("*.parquet"):
        if f.stem != "contact_log":
            os.symlink(f, os.path.join(folder, f.name))
    c = chain(spark, folder)
    assert c.recent_contacts.count() == 0
    assert c.target_list.count() == c.stalled_reps.count()


def test_opportunity_summary_counts_agree_with_case2(spark, sf_dir, full):
    from outreach.jobs.chain_steps import hospital_opportunity_summary

    summary = hospital_opportunity_summary(spark, sf_dir)
    pairs = full.target_coverage.where(F.col("hospital_id").isNotNull()) \
        .select("rep_id", "hospital_id").distinct().count()
    assert summary.agg(F.sum("target_reps")).first()[0] == pairs
    with_doctors = {r.hospital_id for r in full.other_hospital_doctors.select("hospital_id")
                    .distinct().collect()}
    assert {r.hospital_id for r in summary.where("doctor_rows > 0").collect()} == with_doctors
    assert summary.where("active_doctor_rows > doctor_rows").count() == 0
