"""Physical plans of the chain: no Python evaluation, no cartesian product, no window or
sort that gathers a whole table into one partition."""

import re

import pytest

from outreach.jobs.common import chain

STEPS = ("rep_master", "hospital_coverage", "purchase_labels", "doctor_enrichment",
         "active_doctors", "new_buyers", "rep_engagement", "stalled_reps", "recent_contacts",
         "target_list", "purchased_hospital_doctors", "other_hospital_doctors",
         "opportunity_pattern", "hospital_suggestions")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("step", STEPS)
def test_plan_has_no_slow_path(spark, sf_dir, step):
    text = plan_text(getattr(chain(spark, sf_dir), step))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in text, f"{step} plans {bad}"


def test_scans_prune_columns(spark, sf_dir):
    text = plan_text(chain(spark, sf_dir).recent_contacts)
    assert "ReadSchema: struct<rep_id:string,sent_at:string>" in text


def test_event_scans_read_only_needed_columns(spark, sf_dir):
    text = plan_text(chain(spark, sf_dir).rep_engagement)
    chat_schema = "ReadSchema: struct<row_no:bigint,rep_id:string,unread_count:bigint," \
                  "reader_id:string,updated_at:timestamp_ntz>"
    assert chat_schema in text
    assert "ReadSchema: struct<rep_id:string,status:string,requester:string," \
           "requested_at:timestamp_ntz>" in text


def test_small_key_sets_are_broadcast_into_event_scans(spark, sf_dir):
    text = plan_text(chain(spark, sf_dir).rep_engagement)
    assert len(re.findall(r"BroadcastHashJoin \[[^]]*\], \[[^]]*\], LeftSemi", text)) >= 2
