"""The report replayed for past weekdays, as it would have been on each of them.

All days are computed together. A purchase can be reported on at most ``new_buyer_max_age_days`` days,
so it is copied to those days only, and events are first added up per rep and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions.dates import months_before, parse_mixed_timestamp, parse_timestamp, to_day
from outreach.functions.text import is_blank
from outreach.operators.relational import existence_flag, union_by_name
from outreach.plans.history import active_doctor_history, export_dates
from outreach.plans.masters import live_purchases
from outreach.plans.opportunities import classify
from outreach.plans.targets import stall_reason, valid_reader
from outreach.rules import DEFAULT, Settings
from outreach.sources.tables import Inputs

BACKFILL_COLUMNS = ("run_date", "rep_id", "hospital_id", "purchase_date", "stall_reason", "pattern")


def new_buyers_by_day(purchases: DataFrame, master: DataFrame, first: dt.date, last: dt.date,
                      settings: Settings = DEFAULT) -> DataFrame:
    """``(run_date, rep_id, hospital_id, purchase_date)`` of the new buyers of each weekday.

    Only purchases dated before the day count, and those without a readable date.
    """
    live = live_purchases(purchases).where("rep_id is not null").select(
        "rep_id", "hospital_id", to_day(parse_timestamp("purchased_at")).alias("purchase_date"))
    always = F.lit("0001-01-01").cast("date")
    by_day = Window.partitionBy("rep_id").orderBy("counted_from")
    # At most one span per rep, as the number of contracts only grows.
    spans = (live.groupBy("rep_id", F.coalesce("purchase_date", always).alias("counted_from"))
             .agg(F.count(F.lit(1)).alias("n"))
             .select("rep_id", "counted_from", F.sum("n").over(by_day).alias("contracts"),
                     F.lead("counted_from").over(by_day).alias("until"))
             .where(F.col("contracts") == settings.new_buyer_contracts).drop("contracts"))
    start = F.greatest(F.date_add("counted_from", 1), F.lit(first))
    end = F.least("until", F.date_add("purchase_date", settings.new_buyer_max_age_days), F.lit(last))
    covering = master.where(F.col("assigned_hospital_count") >= settings.new_buyer_min_hospitals)
    return (live.join(spans, "rep_id")
            .where((F.col("purchase_date") <= F.col("counted_from")) & (start <= end))
            .join(covering, "rep_id", "left_semi")
            .select(F.explode(F.sequence(start, end)).alias("run_date"), "rep_id", "hospital_id",
                    "purchase_date")
            .where((F.weekday("run_date") < 5) & (
                F.col("purchase_date") >= months_before("run_date", settings.recent_purchase_months)))
            .distinct())


def targets_by_day(buyers: DataFrame, meetings: DataFrame, rep_chats: DataFrame,
                   contact_log: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The buyers of each day who had stalled and had not been contacted, with the reason.

    Chats without a time may still name the last reader; nothing dated on the day or later counts.
    """
    reps = buyers.select("rep_id")

    def days(df: DataFrame, time: Column | str, name: str, *aggs: Column) -> DataFrame:
        grouped = df.join(reps, "rep_id", "left_semi").groupBy("rep_id", to_day(time).alias("day"))
        return grouped.agg(F.count(F.lit(1)).alias("n"), *aggs).withColumn(name, F.col("day")).drop("n")

    opened = meetings.where((F.col("requester") == settings.rep_requester)
                            & (F.col("status") == settings.open_status))
    reader = F.max(F.when(valid_reader("reader_id"), F.struct("row_no", "reader_id"))).alias("reader")
    events = union_by_name([days(opened, "requested_at", "requested"),
                            days(rep_chats, "updated_at", "chatted", reader),
                            days(contact_log, parse_mixed_timestamp("sent_at"), "contacted")])
    counts = F.col("day").isNull() | (F.col("day") < F.col("run_date"))
    seen = (buyers.select("run_date", "rep_id").distinct().join(events, "rep_id").where(counts)
            .groupBy("run_date", "rep_id")
            .agg(*[F.max(c).alias(c) for c in ("requested", "chatted", "contacted", "reader")]))

    def at_least(column: str, days: int) -> Column:
        return F.coalesce(F.datediff("run_date", column) >= days, F.lit(False))

    chat = at_least("chatted", settings.chat_stall_days) & is_blank("reader.reader_id")
    meeting = at_least("requested", settings.meeting_stall_days)
    free = F.col("contacted").isNull() | at_least("contacted", settings.suppression_days + 1)
    return buyers.join(seen.where((chat | meeting) & free), ["run_date", "rep_id"]).select(
        *buyers.columns, stall_reason(chat, meeting, settings).alias("stall_reason"))


def with_patterns(targets: DataFrame, coverage: DataFrame, hospitals: DataFrame,
                  exported_on: list[dt.date], settings: Settings = DEFAULT) -> DataFrame:
    """Adds each target's pattern by the doctors known from the latest export before its day.

    ``hospitals`` is the result of ``active_doctor_history``.
    """
    exports = F.array(*[F.lit(d) for d in exported_on]).cast("array<date>")
    dated = targets.withColumn("export_date",
                               F.array_max(F.filter(exports, lambda d: d < F.col("run_date"))))
    place = ["export_date", "hospital_id"]
    flagged = existence_flag(dated, hospitals.where("active_doctors > 0"), place, "in_case1")
    covered = (coverage.join(targets, "rep_id", "left_semi").where("hospital_id is not null")
               .select("rep_id", F.col("hospital_id").alias("covered_id")).distinct())
    listed = hospitals.select("export_date", F.col("hospital_id").alias("covered_id"),
                              F.lit(True).alias("listed"))
    other = F.col("listed") & ~F.col("covered_id").eqNullSafe(F.col("hospital_id"))
    return (flagged.join(covered, "rep_id", "left").join(listed, ["export_date", "covered_id"], "left")
            .groupBy(*targets.columns, "in_case1")
            .agg(F.coalesce(F.bool_or(other), F.lit(False)).alias("in_case2"))
            .withColumn("pattern", classify(F.col("in_case1"), F.col("in_case2"), settings))
            .select(*BACKFILL_COLUMNS))


def report_backfill(inputs: Inputs, master: DataFrame, coverage: DataFrame, exports: DataFrame,
                    first: dt.date, last: dt.date, stage: Callable[[DataFrame, str], DataFrame],
                    settings: Settings = DEFAULT) -> DataFrame:
    """The reports of all weekdays from ``first`` to ``last``; ``stage`` writes small shared steps."""
    buyers = stage(new_buyers_by_day(inputs.plan_purchases, master, first, last, settings),
                   "buyers_by_day")
    targets = stage(targets_by_day(buyers, inputs.meeting_requests, inputs.rep_chats,
                                   inputs.contact_log, settings), "targets_by_day")
    hospitals = active_doctor_history(exports, inputs.doctor_chats, inputs.meeting_requests, settings)
    return with_patterns(targets, coverage, hospitals, export_dates(exports), settings)
