"""Opportunity plans: doctors at purchased and other hospitals, patterns and suggestions.

Case 2 (other covered hospitals × every doctor there) is the one step designed to multiply
rows. Its export is built as such, but the pattern and the suggestions only need per-hospital
doctor counts, so they use a factorized form: (coverage rows per rep and hospital) ×
(doctor rows per hospital), which never materializes the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.operators.relational import (
    existence_flag,
    ordered_string_agg,
    top_k_per_group,
)
from outreach.operators.skew import TASK_PAIRS, block_join
from outreach.plans.targets import TARGET_COLUMNS
from outreach.rules import DEFAULT, Settings

CASE2_COLUMNS = ("rep_id", "hospital_id", "assigned_start_date", "prefecture",
                 "assigned_pic_count", "doctor_id", "hospital_name")
PATTERN_COLUMNS = TARGET_COLUMNS + ("pattern",)
REPORT_COLUMNS = PATTERN_COLUMNS + ("suggested_names", "suggested_ids")


def purchased_hospital_doctors(active: DataFrame, targets: DataFrame) -> DataFrame:
    """Case 1: active doctor rows at any target's purchased hospital, each row at most once."""
    return active.join(targets.select("hospital_id"), "hospital_id", "left_semi") \
        .select(*active.columns)


def target_coverage(coverage: DataFrame, targets: DataFrame) -> DataFrame:
    """Coverage rows of target reps, minus each target's own (rep, purchased hospital) pair."""
    return (coverage.join(targets.select("rep_id"), "rep_id", "left_semi")
            .join(targets.select("rep_id", "hospital_id"), ["rep_id", "hospital_id"],
                  "left_anti"))


def other_hospital_doctors(target_cov: DataFrame, enriched: DataFrame,
                           task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Case 2: target reps' other covered hospitals × every doctor row there, with the name.

    ``target_cov`` is ``target_coverage``. Inactive and test doctors are included; repeated
    coverage or doctor rows multiply. A hospital with more than ``task_pairs`` pairs is spread over
    several tasks.
    """
    cov = target_cov.where(F.col("hospital_id").isNotNull())
    docs = doctors_at(enriched, cov)
    per_hospital = doctors_per_hospital(docs)
    named = cov.join(per_hospital.select("hospital_id", "hospital_name"), "hospital_id", "left")
    pairs = block_join(docs.select("hospital_id", "doctor_id", "row_no"), named, "hospital_id",
                       task_pairs, per_hospital.select(
                           "hospital_id", F.col("hospital_doctor_rows").alias("rows")))
    return pairs.select(*CASE2_COLUMNS)


def doctors_at(enriched: DataFrame, rows: DataFrame) -> DataFrame:
    """Doctor rows at the (non-null) hospitals of ``rows``, columns in input order.

    Reduces the doctor table to the hospitals that matter before any per-hospital grouping;
    the hospital set is broadcast when small.
    """
    return (enriched.where(F.col("hospital_id").isNotNull())
            .join(rows.select("hospital_id"), "hospital_id", "left_semi")
            .select(*enriched.columns))


def doctors_per_hospital(enriched: DataFrame) -> DataFrame:
    """Per non-null hospital: doctor row count and the first row's hospital name."""
    return (enriched.where(F.col("hospital_id").isNotNull()).groupBy("hospital_id")
            .agg(F.count(F.lit(1)).alias("hospital_doctor_rows"),
                 F.min_by("hospital_name", "row_no").alias("hospital_name")))


def suggestion_candidates(target_cov: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per (target rep, other hospital with doctors): name and Case 2 row count.

    Equal to counting Case 2 rows per (rep, hospital, name) of ``other_hospital_doctors``,
    computed from two small aggregates instead of the product.
    """
    cov = (target_cov.where(F.col("hospital_id").isNotNull())
           .groupBy("rep_id", "hospital_id").agg(F.count(F.lit(1)).alias("coverage_rows")))
    per_hospital = doctors_per_hospital(doctors_at(enriched, cov))
    return cov.join(per_hospital, "hospital_id", "inner").select(
        "rep_id", "hospital_id", "hospital_name",
        (F.col("coverage_rows") * F.col("hospital_doctor_rows")).alias("doctor_rows"))


def classify(in_case1, in_case2, settings: Settings = DEFAULT):
    return (F.when(in_case1 & in_case2, F.lit(settings.pattern_both))
            .when(in_case1, F.lit(settings.pattern_case1))
            .when(in_case2, F.lit(settings.pattern_case2))
            .otherwise(F.lit(settings.pattern_none)))


def pattern_flags(targets: DataFrame, case1_hospitals: DataFrame,
                  case2_reps: DataFrame) -> DataFrame:
    """Targets with ``in_case1`` (purchased hospital has Case 1 doctors) and ``in_case2``
    (rep has Case 2 rows); both never null, row count unchanged."""
    flagged = existence_flag(targets, case1_hospitals, "hospital_id", "in_case1")
    return existence_flag(flagged, case2_reps, "rep_id", "in_case2")


def opportunity_pattern(targets: DataFrame, case1_hospitals: DataFrame, case2_reps: DataFrame,
                        settings: Settings = DEFAULT) -> DataFrame:
    flagged = pattern_flags(targets, case1_hospitals, case2_reps)
    return flagged.select(*TARGET_COLUMNS,
                          classify(F.col("in_case1"), F.col("in_case2"), settings).alias("pattern"))


def top_suggestions(candidates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per rep, the first ``max_suggestions`` named candidates, ranked by Case 2 rows
    descending, then hospital ID and name ascending (code-point order)."""
    named = candidates.where(F.col("hospital_name").isNotNull())
    order = [F.col("doctor_rows").desc(), F.col("hospital_id").asc(), F.col("hospital_name").asc()]
    return top_k_per_group(named, "rep_id", order, settings.max_suggestions, "suggestion_rank")


def hospital_suggestions(patterned: DataFrame, candidates: DataFrame,
                         settings: Settings = DEFAULT) -> DataFrame:
    """The report: patterned targets plus aligned suggested hospital names and IDs.

    Only Case 2 patterns get suggestions; everything else, and a rep without a named
    candidate, gets empty text. Neither list is ever null.
    """
    lists = ordered_string_agg(top_suggestions(candidates, settings), "rep_id", "suggestion_rank",
                               {"hospital_name": "suggested_names", "hospital_id": "suggested_ids"},
                               settings.suggestion_separator)
    eligible = F.col("pattern").isin(settings.pattern_case2, settings.pattern_both)
    out = patterned.join(lists, "rep_id", "left")
    return out.select(
        *PATTERN_COLUMNS,
        *[F.when(eligible, F.coalesce(F.col(c), F.lit(""))).otherwise(F.lit("")).alias(c)
          for c in ("suggested_names", "suggested_ids")])


def hospital_opportunity_summary(target_cov: DataFrame, enriched: DataFrame,
                                 active: DataFrame) -> DataFrame:
    """Per other hospital of target reps: how many target reps cover it, and its doctors.

    One row per non-null hospital in ``target_cov`` (``target_coverage``): ``hospital_name``
    (first doctor row's, may be null), ``target_reps`` (distinct reps covering it),
    ``doctor_rows`` (doctor rows registered there) and ``active_doctor_rows`` (those rows that
    are active). Hospitals without doctors have zero counts and a null name.
    """
    cov = target_cov.where(F.col("hospital_id").isNotNull())
    reps = cov.groupBy("hospital_id").agg(F.count_distinct("rep_id").alias("target_reps"))
    docs = doctors_per_hospital(doctors_at(enriched, cov))
    act = (doctors_at(active, cov).groupBy("hospital_id")
           .agg(F.count(F.lit(1)).alias("active_doctor_rows")))
    return (reps.join(docs, "hospital_id", "left").join(act, "hospital_id", "left")
            .select("hospital_id", "hospital_name", "target_reps",
                    F.coalesce("hospital_doctor_rows", F.lit(0)).alias("doctor_rows"),
                    F.coalesce("active_doctor_rows", F.lit(0)).alias("active_doctor_rows")))
