"""Run metrics: row counts along the chain, as one row.

Figures of the new buyers are counted while their engagement is written. The others are global
aggregates of one step each; the partial one-row results are stacked by name and folded into a single
row, so no join (and no cross product) is needed to combine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.plans.targets import stall_flags
from outreach.rules import DEFAULT, Settings

FUNNEL_COLUMNS = (
    "new_buyer_rows", "chat_stall_rows", "meeting_stall_rows", "stalled_rows", "suppressed_rows",
    "target_rows", "target_reps", "case1_rows", "case1_hospitals", "case2_rows", "case2_reps",
    "case2_hospitals", "case2_named_rows",
)


def engagement_counts(engagement: DataFrame, settings: Settings = DEFAULT) -> list[Column]:
    """Aggregates to observe while the engagement of the new buyers is written."""
    chat, meeting = stall_flags(engagement, settings)
    return [F.count(F.lit(1)).alias("new_buyer_rows"), F.count_if(chat).alias("chat_stall_rows"),
            F.count_if(meeting).alias("meeting_stall_rows"),
            F.count_if(chat | meeting).alias("stalled_rows")]


def funnel_metrics(chain, counted: dict[str, int]) -> DataFrame:
    """Counts of new buyers, stalls, suppression, targets and both opportunity lists.

    ``counted`` holds the figures of ``engagement_counts``. Case 2 figures come from the factorized
    candidates (rows = coverage rows × doctor rows), which equal the counts over the Case 2 product
    without building it.
    """
    one = F.lit(1)
    cand = chain.suggestion_candidates
    parts = [
        chain.target_list.agg(F.count(one).alias("target_rows"),
                              F.count_distinct("rep_id").alias("target_reps")),
        chain.purchased_hospital_doctors.agg(F.count(one).alias("case1_rows"),
                                             F.count_distinct("hospital_id")
                                             .alias("case1_hospitals")),
        cand.agg(F.sum("doctor_rows").alias("case2_rows"),
                 F.count_distinct("rep_id").alias("case2_reps"),
                 F.count_distinct("hospital_id").alias("case2_hospitals"),
                 F.sum(F.when(F.col("hospital_name").isNotNull(), F.col("doctor_rows")))
                 .alias("case2_named_rows")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    folded = stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
                           for c in FUNNEL_COLUMNS if c in stacked.columns],
                         *[F.lit(counted[c]).cast("bigint").alias(c) for c in counted])
    return folded.select(
        *[(F.col("stalled_rows") - F.col("target_rows")).alias(c) if c == "suppressed_rows"
          else F.col(c) for c in FUNNEL_COLUMNS])
