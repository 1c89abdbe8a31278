"""A hot key holding a third of the rows: results stay exact and whole, and the plans
pre-aggregate before shuffling. All rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from outreach.jobs.common import chain
from outreach.operators.skew import block_join, busy_keys
from outreach.plans.chain import Chain
from outreach.plans.opportunities import other_hospital_doctors
from tests.bags import as_bag, spark_rows
from tests.builders import T, assignment, make_inputs, meeting, purchase, rep, rep_chat


def hot_inputs(spark, n=3000):
    reps = [f"R{i}" for i in range(n // 3)]
    chats, meets = [], []
    for i in range(n):
        owner = "HOT" if i % 3 == 0 else reps[i % len(reps)]
        reader = None if i % 5 else f"D{i}"
        chats.append(rep_chat(i, owner, T(2025, 3, 1 + i % 20), reader, i % 4))
        meets.append(meeting(owner, f"D{i}", ("NEW", "FIXED", "CANCELED")[i % 3], "MR",
                             T(2025, 3, 1 + i % 25), i))
    roster = [rep("HOT")] + [rep(r) for r in reps]
    assigns = [assignment(r, h) for r in ["HOT", *reps] for h in ("H1", "H2")]
    buys = [purchase(r, "H1", "2025-03-25 10:00:00") for r in ["HOT", *reps]]
    return make_inputs(spark, rep_roster=roster, hospital_assignments=assigns,
                       plan_purchases=buys, rep_chats=chats, meeting_requests=meets), chats, meets


def test_hot_rep_figures_are_exact(spark):
    inputs, chats, meets = hot_inputs(spark)
    row = Chain(inputs).rep_engagement.where(F.col("rep_id") == "HOT").first()
    mine = [c for c in chats if c["rep_id"] == "HOT"]
    readers = [c for c in mine if c["reader_id"] is not None]
    assert row.unread_count == sum(c["unread_count"] for c in mine)
    assert row.reader_id == max(readers, key=lambda c: c["row_no"])["reader_id"]
    assert row.last_chat_at == max(c["updated_at"] for c in mine)
    hot_meets = [m for m in meets if m["rep_id"] == "HOT"]
    assert row.new_count == sum(m["status"] == "NEW" for m in hot_meets)
    assert row.fixed_count == sum(m["status"] != "NEW" for m in hot_meets)
    assert Chain(inputs).rep_engagement.count() == 1 + 1000


def test_event_aggregates_are_partial_before_the_shuffle(spark):
    inputs, _, _ = hot_inputs(spark, 300)
    plan = Chain(inputs).rep_engagement._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "partial_count" in plan


@pytest.mark.parametrize("task_pairs", [1, 50, 2500, 10**10])
def test_block_join_is_exact(spark, task_pairs):
    """Key H is busy on the left, key M on the right; both repeat on both sides."""
    left = spark.createDataFrame([("H" if i % 3 else f"K{i % 7}", i) for i in range(300)]
                                 + [("M", 1), ("M", 1), (None, -1)], "k string, v int")
    right = spark.createDataFrame([("H", "a"), ("H", "b"), ("H", "b"), ("K1", "c"), (None, "z")]
                                  + [("M", f"m{i}") for i in range(200)], "k string, w string")
    joined = block_join(left, right, "k", task_pairs)
    plain = left.join(right, "k", "inner")
    assert joined.columns == ["k", "v", "w"]
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, plain.collect()))


def test_no_task_gets_more_than_its_share_of_pairs(spark):
    """Many rows on both sides of one key, few on one side of another."""
    left = spark.range(6000).select(F.lit("both").alias("k"), "id").union(
        spark.range(50_000).select(F.lit("left"), "id"))
    right = spark.range(5000).select(F.lit("both").alias("k"), F.col("id").alias("v")).union(
        spark.range(40).select(F.lit("left"), "id"))
    limit = 500_000
    rows = [df.groupBy("k").agg(F.count("*").alias("rows")) for df in (left, right)]
    blocks = {r.k: (r.left_blocks, r.right_blocks) for r in busy_keys(*rows, "k", limit).collect()}
    assert blocks == {"both": (9, 8), "left": (4, 1)}
    pairs = block_join(left, right, "k", limit)
    per_task = pairs.groupBy(F.spark_partition_id().alias("task"), "k").count().collect()
    assert sum(r["count"] for r in per_task) == 6000 * 5000 + 50_000 * 40
    assert len({r.task for r in per_task if r.k == "both"}) > 1


def test_case2_in_small_blocks_is_unchanged(spark, sf_dir):
    c = chain(spark, sf_dir)
    usual = other_hospital_doctors(c.target_coverage, c.doctor_enrichment)
    cut = other_hospital_doctors(c.target_coverage, c.doctor_enrichment, task_pairs=4)
    assert as_bag(spark_rows(cut)) == as_bag(spark_rows(usual))
