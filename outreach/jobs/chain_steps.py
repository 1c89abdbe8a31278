"""Jobs for each step of the outreach chain, from masters to the report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.jobs.common import chain, output_dir
from outreach.operators.relational import top_k_per_group
from outreach.plans import doctors, opportunities, targets
from outreach.plans.masters import PURCHASE_LABEL_COLUMNS
from outreach.schemas import CASE2_EXPORT_HEADERS, DOCTOR_EXPORT_HEADERS
from outreach.session import materialize
from outreach.sources import sinks


def _replace_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return sinks.write_table(df, os.path.join(output_dir(spark), name))


def _export(spark: SparkSession, df: DataFrame, name: str, headers: dict[str, str]) -> DataFrame:
    """Writes ``df`` once, exports it as the named text list and returns the written rows."""
    written = materialize(df, name)
    sinks.export_text(written, os.path.join(output_dir(spark), "exports", name), headers)
    return written


def rep_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rep master: roster shard rows of reps with assignments, with distinct hospital count.

    Replaces the rep master table in the output folder; returns it read back.
    """
    return _replace_table(spark, chain(spark, data_dir).rep_master, "rep_master")


def hospital_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage: every shard assignment row with the hospital's prefecture and staff count.

    Replaces the coverage table in the output folder; returns it read back.
    """
    return _replace_table(spark, chain(spark, data_dir).hospital_coverage, "hospital_coverage")


def purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live purchases with the recent-purchase flag and the rep's contract count.

    Replaces the purchase label table in the output folder; returns it read back.
    """
    return _replace_table(spark, chain(spark, data_dir).purchase_labels, "purchase_labels")


def doctor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctor-side fixed meetings from any requester, IDs and codes trimmed."""
    return chain(spark, data_dir).doctor_activity


def doctor_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctor rows with their latest chat and latest fixed-meeting times."""
    return chain(spark, data_dir).doctor_enrichment


def active_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recently seen, engaged doctors outside test and in-house accounts; exported as the
    active doctor list, replacing the previous one."""
    return _export(spark, chain(spark, data_dir).active_doctors, "active_doctors",
                   DOCTOR_EXPORT_HEADERS)


def new_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent single-contract buyers covering at least two hospitals."""
    return chain(spark, data_dir).new_buyers


def rep_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """New buyers with meeting counts, latest open request and chat figures."""
    return chain(spark, data_dir).rep_engagement


def stalled_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """New buyers with a stalled chat or meeting request, labelled with the reason."""
    return chain(spark, data_dir).stalled_reps


def recent_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reps contacted in the suppression window, from the contact log."""
    return chain(spark, data_dir).recent_contacts


def suppression_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stalled rep: latest contact-log time, its age, and whether it suppressed the rep."""
    c = chain(spark, data_dir)
    return targets.suppression_audit(c.stalled_reps, c.inputs.contact_log, c.settings)


def target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stalled reps minus recent contacts, in the report's eleven columns."""
    return chain(spark, data_dir).target_list


def purchased_hospital_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 1: active doctors at a hospital where a target rep just bought a plan; exported as
    the Case 1 list, replacing the previous one."""
    return _export(spark, chain(spark, data_dir).purchased_hospital_doctors, "case1",
                   DOCTOR_EXPORT_HEADERS)


def other_hospital_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 2: target reps' other covered hospitals × every doctor registered there; exported
    as the Case 2 list, replacing the previous one."""
    return _export(spark, chain(spark, data_dir).other_hospital_doctors, "case2",
                   CASE2_EXPORT_HEADERS)


def opportunity_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets classified by Case 1 and Case 2 membership."""
    return chain(spark, data_dir).opportunity_pattern


def hospital_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outreach report: patterned targets with up to three suggested hospitals."""
    return chain(spark, data_dir).hospital_suggestions


def hospital_opportunity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per other hospital of target reps: target reps covering it, doctor and active rows.

    Only the doctors at those hospitals are enriched, from their own events.
    """
    c = chain(spark, data_dir)
    here = opportunities.doctors_at(c.inputs.doctor_users, c.target_coverage)
    enriched = doctors.doctor_enrichment(here, c.inputs.doctor_chats, c.inputs.meeting_requests,
                                         c.settings, events_of_these_only=True)
    return opportunities.hospital_opportunity_summary(
        c.target_coverage, enriched, doctors.active_doctors(enriched, c.settings))


def flag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target's two opportunity flags and the pattern label they map to."""
    c = chain(spark, data_dir)
    flags = c.pattern_flags
    return flags.select("rep_id", "hospital_id", "in_case1", "in_case2",
                        opportunities.classify(F.col("in_case1"), F.col("in_case2"), c.settings)
                        .alias("pattern"))


def reason_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each engagement row's two stall flags and the joined reason label (empty when none)."""
    c = chain(spark, data_dir)
    eng = c.rep_engagement
    chat, meeting = targets.stall_flags(eng, c.settings)
    return eng.select("rep_id", "hospital_id", chat.alias("chat_stall"),
                      meeting.alias("meeting_stall"),
                      targets.stall_reason(chat, meeting, c.settings).alias("stall_reason"))


def required_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase labels joined to the rep master; purchases of unknown reps drop out."""
    c = chain(spark, data_dir)
    return c.purchase_labels.join(c.rep_master.select("rep_id", "assigned_hospital_count"),
                                  "rep_id", "inner") \
        .select(*PURCHASE_LABEL_COLUMNS, "assigned_hospital_count")


def threshold_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent purchases of reps with exactly one contract (a null count fails)."""
    c = chain(spark, data_dir)
    return c.purchase_labels.where(
        F.col("is_recent_purchase")
        & (F.col("contract_count") == c.settings.new_buyer_contracts))


def multi_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 2 rows per (target rep, other hospital, hospital name), named hospitals only."""
    c = chain(spark, data_dir)
    return (opportunities.suggestion_candidates(c.target_coverage, c.doctor_enrichment)
            .where(F.col("hospital_name").isNotNull()))


def multi_key_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggestion candidates in rep, doctor rows (descending), hospital, name order, as a rank.

    The rank is global, so it is computed from a range-partitioned sort plus per-partition
    offsets rather than a window over one partition.
    """
    from outreach.operators.ranking import global_rank

    counts = multi_key_count(spark, data_dir)
    order = [F.col("rep_id").asc(), F.col("doctor_rows").desc(), F.col("hospital_id").asc(),
             F.col("hospital_name").asc()]
    return global_rank(counts, order, "sort_rank")


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of report targets per pattern label."""
    return chain(spark, data_dir).opportunity_pattern.groupBy("pattern") \
        .agg(F.count(F.lit(1)).alias("target_count"))


def stall_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets per (stall reason, pattern), for the run summary."""
    return chain(spark, data_dir).opportunity_pattern.groupBy("stall_reason", "pattern") \
        .agg(F.count(F.lit(1)).alias("target_count"))


def top_k_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep, the three most recent chats, ties broken by the later file line."""
    chats = chain(spark, data_dir).inputs.rep_chats.where(F.col("rep_id").isNotNull())
    order = [F.col("updated_at").desc_nulls_last(), F.col("row_no").desc()]
    return top_k_per_group(chats, "rep_id", order, 3, "chat_rank") \
        .select("rep_id", "row_no", "updated_at", "chat_rank")
