"""Master tables: rep master, hospital coverage and purchase labels.

All three are rebuilt from the raw exports on every run and replace their earlier versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.dates import in_month_window, parse_timestamp
from outreach.functions.text import is_present
from outreach.operators.relational import attach_key_count
from outreach.rules import DEFAULT, Settings

REP_MASTER_COLUMNS = (
    "rep_id", "created", "rep_name", "age", "sex", "job_name", "company_id", "company_name",
    "company_type", "assigned_hospital_count",
)
COVERAGE_COLUMNS = ("rep_id", "hospital_id", "assigned_start_date", "prefecture",
                    "assigned_pic_count")
PURCHASE_LABEL_COLUMNS = ("rep_id", "rep_name", "hospital_id", "purchased_at",
                          "is_recent_purchase", "contract_count")


def shard_rows(df: DataFrame, pattern: str, column: str = "source_file") -> DataFrame:
    """Rows whose source file name fully matches the shard pattern; stray copies drop out."""
    return df.where(F.col(column).rlike(rf"^(?:{pattern})\z"))


def hospital_counts(assignments: DataFrame) -> DataFrame:
    """Per non-null rep: exact number of distinct non-null hospitals (0 when all are null)."""
    return (assignments.where(F.col("rep_id").isNotNull())
            .groupBy("rep_id")
            .agg(F.count_distinct("hospital_id").alias("assigned_hospital_count")))


def rep_master(roster: DataFrame, assignments: DataFrame,
               settings: Settings = DEFAULT) -> DataFrame:
    """One row per roster shard row of a rep that has assignment rows, plus its hospital count.

    Roster rows are not deduplicated: a rep present in two yearly shards is listed twice.
    """
    roster = shard_rows(roster, settings.roster_shard_pattern)
    counts = hospital_counts(shard_rows(assignments, settings.assignment_shard_pattern))
    return roster.join(counts, "rep_id", "inner").select(*REP_MASTER_COLUMNS)


def hospital_coverage(assignments: DataFrame, directory: DataFrame,
                      settings: Settings = DEFAULT) -> DataFrame:
    """Every shard assignment row with the hospital's prefecture and staff count.

    A hospital listed twice in the directory doubles its rows; an unknown or null hospital
    gets nulls.
    """
    rows = shard_rows(assignments, settings.assignment_shard_pattern)
    attrs = directory.where(F.col("hospital_id").isNotNull()).select(
        "hospital_id", "prefecture", "assigned_pic_count")
    return rows.join(attrs, "hospital_id", "left").select(*COVERAGE_COLUMNS)


def live_purchases(purchases: DataFrame) -> DataFrame:
    """Drops purchases whose two cancellation fields are both present (text, never parsed)."""
    both = is_present("cancel_reserved_at") & is_present("cancel_completed_at")
    return purchases.where(~both)


def purchase_labels(purchases: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Live purchases with the recent-purchase flag and the rep's contract count.

    The count is over live rows of any date, repeats included, and is taken before any date
    filter; a null rep gets a null count.
    """
    live = live_purchases(purchases).select(
        "rep_id", "rep_name", "hospital_id",
        parse_timestamp("purchased_at").alias("purchased_at"))
    flagged = live.withColumn(
        "is_recent_purchase",
        in_month_window("purchased_at", settings.as_of, settings.recent_purchase_months))
    return attach_key_count(flagged, "rep_id", "contract_count").select(*PURCHASE_LABEL_COLUMNS)
