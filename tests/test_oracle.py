"""Every job against its independent DuckDB statement, over a whole scale folder."""

import pytest

from outreach.jobs import chain_steps, follow_up, operators, sql_statements as sql, run, streams
from tests.bags import as_bag, duck_rows, spark_rows

JOBS = {
    "rep_master": chain_steps.rep_master,
    "hospital_coverage": chain_steps.hospital_coverage,
    "purchase_labels": chain_steps.purchase_labels,
    "doctor_activity": chain_steps.doctor_activity,
    "doctor_enrichment": chain_steps.doctor_enrichment,
    "new_buyers": chain_steps.new_buyers,
    "rep_engagement": chain_steps.rep_engagement,
    "stalled_reps": chain_steps.stalled_reps,
    "recent_contacts": chain_steps.recent_contacts,
    "target_list": chain_steps.target_list,
    "suppression_audit": chain_steps.suppression_audit,
    "active_doctors": chain_steps.active_doctors,
    "purchased_hospital_doctors": chain_steps.purchased_hospital_doctors,
    "other_hospital_doctors": chain_steps.other_hospital_doctors,
    "opportunity_pattern": chain_steps.opportunity_pattern,
    "hospital_suggestions": chain_steps.hospital_suggestions,
    "hospital_opportunity_summary": chain_steps.hospital_opportunity_summary,
    "flag_classifier": chain_steps.flag_classifier,
    "reason_labels": chain_steps.reason_labels,
    "required_lookup": chain_steps.required_lookup,
    "threshold_filter": chain_steps.threshold_filter,
    "multi_key_count": chain_steps.multi_key_count,
    "multi_key_sort": chain_steps.multi_key_sort,
    "value_distribution": chain_steps.value_distribution,
    "stall_reason_breakdown": chain_steps.stall_reason_breakdown,
    "top_k_per_group": chain_steps.top_k_chats,
    "rep_outreach_history": follow_up.rep_outreach_history,
    "contact_outcomes": follow_up.contact_outcomes,
    "active_doctor_history": follow_up.active_doctor_history,
    "doctor_call_list": follow_up.doctor_call_list,
    "input_link_audit": follow_up.input_link_audit,
    "funnel_metrics": run.funnel_metrics,
    "master_refresh": run.master_refresh,
    "report_export": run.report_export,
    "doctor_meeting_writeback": run.doctor_meeting_writeback,
    "column_writeback": run.column_writeback,
    "rep_chat_state_stream": streams.rep_chat_state_stream,
    "doctor_contact_state_stream": streams.doctor_contact_state_stream,
    "contact_log_stream": streams.contact_log_stream,
    "chat_stall_alert": streams.chat_stall_alert_stream,
    "buyer_retention": follow_up.buyer_retention,
    "moved_doctor_leads": follow_up.moved_doctor_leads,
}
for _name in ("count_distinct_by_key", "max_by_key", "conditional_counts", "sum_by_key",
              "last_non_null_by_key", "distinct_keys", "ordered_string_agg", "left_lookup",
              "inner_fanout_join", "semi_join", "anti_join", "anti_join_composite",
              "existence_flag_join", "outer_align_counts", "latest_per_key_join",
              "partition_count", "dedupe_keep_first", "union_by_name", "select_rename",
              "drop_if_present", "move_column_last", "masked_assign", "status_filter",
              "null_filter", "calendar_window_flag", "age_filter", "regex_exclude",
              "blank_predicate", "any_rule_filter", "normalize_id", "composite_key",
              "parse_timestamp", "parse_mixed_timestamp", "truncate_to_day", "calendar_offset",
              "age_in_days", "fill_and_cast", "render_as_text", "null_token_normalize",
              "ingest_typed"):
    JOBS[_name] = getattr(operators, _name)

STATEMENTS = {
    "rep_chat_state_stream": sql.REP_CHAT_STATE_SQL,
    "doctor_contact_state_stream": sql.DOCTOR_CONTACT_STATE_SQL,
    "contact_log_stream": sql.RECENT_CONTACTS_SQL,
    "top_k_per_group": sql.TOP_K_PER_GROUP_SQL,
}


def statement(name: str) -> str:
    return STATEMENTS.get(name) or getattr(sql, name.upper() + "_SQL")


@pytest.mark.slow
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, duck, sf_dir, name):
    got = as_bag(spark_rows(JOBS[name](spark, sf_dir)))
    want = as_bag(duck_rows(duck, statement(name)))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
