"""Plans over past runs and exports: who was reported and contacted, whether contacts helped, and
how many doctors were active when.

Times are compared by calendar day. Events are first added up per key and day, so a busy account
has at most one row per day in the joins and windows that follow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outreach.functions.dates import day_start, parse_mixed_timestamp, parse_timestamp, to_day
from outreach.functions.text import normalize_id
from outreach.operators.relational import existence_flag, top_k_per_group
from outreach.plans.doctors import fixed_meetings, is_customer_account
from outreach.plans.targets import valid_reader
from outreach.rules import DEFAULT, Settings


def contact_days(contact_log: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct ``(rep_id, contacted_on)`` of readable log entries up to as_of."""
    return (contact_log.select("rep_id", to_day(parse_mixed_timestamp("sent_at"))
                               .alias("contacted_on"))
            .where(F.col("rep_id").isNotNull() & (F.col("contacted_on") <= F.lit(settings.as_of)))
            .distinct())


# --- report history ------------------------------------------------------------------------

def add_report(archive: DataFrame, targets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The archive with the report of as_of, which replaces any archived for that day.

    All other rows stay as they are. New lines are numbered after the last archived one; their
    pattern is null, as it is not known before the doctors are looked at.
    """
    today = F.lit(settings.as_of)
    kept = archive.where(~F.coalesce(to_day("run_at") == today, F.lit(False)))
    last = kept.agg(F.coalesce(F.max("row_no"), F.lit(0)).alias("last")).first()["last"]
    # Partition number and place in it: distinct and not null, which is all a line number needs.
    line = (F.monotonically_increasing_id() + F.lit(last + 1)).alias("row_no")
    added = targets.select(line, day_start(settings.as_of).alias("run_at"), "rep_id", "rep_name",
                           "hospital_id", "purchase_date", "stall_reason",
                           F.lit(None).cast("string").alias("pattern"))
    return kept.unionByName(added.select(*kept.columns))


def rep_outreach_history(archive: DataFrame, contact_log: DataFrame,
                         settings: Settings = DEFAULT) -> DataFrame:
    """One row per rep and run that listed it, up to as_of.

    ``times_reported`` counts the rep's runs so far. ``contacted`` tells whether a contact belongs
    to the run: each belongs to the latest run listing the rep on or before the contact's day.
    """
    runs = (archive.select(normalize_id("rep_id").alias("rep_id"), "run_at")
            .where(F.col("rep_id").isNotNull() & (to_day("run_at") <= F.lit(settings.as_of)))
            .distinct())
    by_run = Window.partitionBy("rep_id").orderBy("run_at")
    runs = runs.select("rep_id", "run_at", F.unix_date(to_day("run_at")).alias("day"),
                       F.row_number().over(by_run).cast("bigint").alias("times_reported"),
                       F.unix_date(F.lead(to_day("run_at")).over(by_run)).alias("next_run"))
    contacts = contact_days(contact_log, settings).select(
        "rep_id", F.unix_date("contacted_on").alias("day"), F.lit(True).alias("is_contact"))
    onwards = (Window.partitionBy("rep_id").orderBy("day")
               .rangeBetween(Window.currentRow, Window.unboundedFollowing))
    next_contact = F.min(F.when(F.col("is_contact"), F.col("day"))).over(onwards)
    both = runs.unionByName(contacts, allowMissingColumns=True).withColumn("contact", next_contact)
    belongs = F.col("contact").isNotNull() & (
        F.col("next_run").isNull() | (F.col("contact") < F.col("next_run")))
    return both.where(F.col("run_at").isNotNull()).select(
        "rep_id", "run_at", "times_reported", belongs.alias("contacted"))


# --- contact outcomes ----------------------------------------------------------------------

OUTCOME_DAYS = 30


def rep_event_days(meetings: DataFrame, rep_chats: DataFrame,
                   settings: Settings = DEFAULT) -> DataFrame:
    """Per rep and day up to as_of: the rep's ``requests`` and how many were ``answered``, its
    ``chats`` and how many were ``read`` by someone."""
    zero = F.lit(0)
    requests = meetings.where(F.col("requester") == settings.rep_requester).select(
        "rep_id", to_day("requested_at").alias("day"), F.lit(1).alias("requests"),
        F.coalesce(F.col("status").isin(*settings.answered_statuses), F.lit(False))
        .cast("int").alias("answered"), zero.alias("chats"), zero.alias("read"))
    chats = rep_chats.select(
        "rep_id", to_day("updated_at").alias("day"), zero.alias("requests"),
        zero.alias("answered"), F.lit(1).alias("chats"),
        F.coalesce(valid_reader(normalize_id("reader_id")), F.lit(False)).cast("int").alias("read"))
    return (requests.unionByName(chats)
            .where(F.col("rep_id").isNotNull() & (F.col("day") <= F.lit(settings.as_of)))
            .groupBy("rep_id", "day")
            .agg(*[F.sum(c).alias(c) for c in ("requests", "answered", "chats", "read")]))


def contact_outcomes(contact_log: DataFrame, meetings: DataFrame, rep_chats: DataFrame,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Per contact: answered requests and read chats in the 30 days before and after it.

    The day of the contact itself counts on neither side. ``days_after`` tells how many of the
    30 days after it have passed by as_of.
    """
    contacts = contact_days(contact_log, settings)
    reps = contacts.select("rep_id")
    days = rep_event_days(meetings.join(reps, "rep_id", "left_semi"),
                          rep_chats.join(reps, "rep_id", "left_semi"), settings)
    since = F.datediff("day", "contacted_on")

    def total(name: str, low: int, high: int) -> Column:
        return F.coalesce(F.sum(F.when(since.between(low, high), F.col(name))), F.lit(0))

    return (contacts.join(days, "rep_id", "left").groupBy("rep_id", "contacted_on").agg(
        total("answered", -OUTCOME_DAYS, -1).alias("answered_before"),
        total("answered", 1, OUTCOME_DAYS).alias("answered_after"),
        total("read", -OUTCOME_DAYS, -1).alias("read_before"),
        total("read", 1, OUTCOME_DAYS).alias("read_after"))
        .withColumn("days_after", F.least(F.datediff(F.lit(settings.as_of), "contacted_on"),
                                          F.lit(OUTCOME_DAYS)).cast("bigint")))


# --- doctors over time ---------------------------------------------------------------------

def export_dates(exports: DataFrame) -> list[dt.date]:
    """The days with an export: at most one a day, whatever the number of doctors."""
    return [r["d"] for r in exports.select(to_day("exported_at").alias("d")).distinct()
            .where("d is not null").orderBy("d").collect()]


def active_doctor_history(exports: DataFrame, doctor_chats: DataFrame, meetings: DataFrame,
                          settings: Settings = DEFAULT) -> DataFrame:
    """Registered and active doctors per hospital as of each day with an export.

    A doctor's row holds from its export until the next one that lists the doctor. Within that
    span the doctor is active from its first chat or fixed meeting until ``active_doctor_days``
    after its last access, so both counts follow from where spans start and end, and no doctor is
    repeated for every export.
    """
    dates = export_dates(exports) or [settings.as_of]
    ids = exports.withColumns({c: normalize_id(c) for c in ("doctor_id", "hospital_id")}).where(
        "doctor_id is not null and exported_at is not null")
    state = F.struct("hospital_id", "last_access_at",
                     is_customer_account(settings).alias("customer"))
    states = (ids.groupBy("doctor_id", to_day("exported_at").alias("since"))
              .agg(F.max_by(state, F.struct("exported_at", "row_no")).alias("state"))
              .select("doctor_id", "since", "state.*",
                      F.lead("since").over(Window.partitionBy("doctor_id").orderBy("since"))
                      .alias("until")))
    events = doctor_chats.select("doctor_id", to_day("updated_at").alias("day")).unionByName(
        fixed_meetings(meetings, settings).select("doctor_id", to_day("requested_at").alias("day")))
    first = events.where("doctor_id is not null").groupBy("doctor_id").agg(
        F.min("day").alias("first_event"))
    forever = F.date_add(F.lit(dates[-1]), 1)
    until = F.coalesce("until", forever)
    active_from = F.greatest("since", "first_event")
    active_until = F.least(until, F.date_add(to_day("last_access_at"),
                                             settings.active_doctor_days + 1))
    is_active = (F.col("customer") & F.col("first_event").isNotNull()
                 & F.col("last_access_at").isNotNull() & (active_from < active_until))

    def change(day: Column, registered: int, active: int) -> Column:
        return F.struct(day.alias("day"), F.lit(registered).alias("registered"),
                        F.lit(active).alias("active"))

    changes = F.concat(
        F.array(change(F.col("since"), 1, 0), change(until, -1, 0)),
        F.when(is_active, F.array(change(active_from, 0, 1), change(active_until, 0, -1)))
        .otherwise(F.array().cast("array<struct<day:date,registered:int,active:int>>")))
    by_day = (states.where("hospital_id is not null").join(first, "doctor_id", "left")
              .select("hospital_id", F.inline(changes)).groupBy("hospital_id", "day")
              .agg(F.sum("registered").alias("registered"), F.sum("active").alias("active")))
    so_far = Window.partitionBy("hospital_id").orderBy("day")
    spans = by_day.select(
        "hospital_id", "day", F.coalesce(F.lead("day").over(so_far), forever).alias("end"),
        F.sum("registered").over(so_far).alias("registered_doctors"),
        F.sum("active").over(so_far).alias("active_doctors"))
    export_days = F.filter(F.array(*[F.lit(d) for d in dates]),
                           lambda d: (d >= F.col("day")) & (d < F.col("end")))
    return spans.where("registered_doctors > 0").select(
        F.explode(export_days).alias("export_date"), "hospital_id", "registered_doctors",
        "active_doctors")


# --- buyers over time ----------------------------------------------------------------------

def buyer_retention(purchases: DataFrame, rep_chats: DataFrame, meetings: DataFrame,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Per month of first purchase and month since: buyers, active buyers and those who expanded.

    Active reps chatted or made a meeting request in the month. Expanded ones had bought plans for two
    hospitals by its end. Cancelled purchases count too. Months run to the last full one before as_of.
    """
    month_end = settings.as_of.replace(day=1) - dt.timedelta(days=1)
    last = F.lit(month_end.replace(day=1))
    bought = (purchases.select("rep_id", "hospital_id",
                               to_day(parse_timestamp("purchased_at")).alias("day"))
              .where("rep_id is not null and day is not null")
              .groupBy("rep_id", "hospital_id").agg(F.min("day").alias("day")))
    second = top_k_per_group(bought.where("hospital_id is not null"), "rep_id",
                             [F.col("day"), F.col("hospital_id")], 2, "nth").where("nth = 2")
    buyers = (bought.groupBy("rep_id").agg(F.trunc(F.min("day"), "month").alias("cohort_month"))
              .where(F.col("cohort_month") <= last))
    active = (rep_chats.select("rep_id", F.col("updated_at").alias("t")).unionByName(
        meetings.where(F.col("requester") == settings.rep_requester)
        .select("rep_id", F.col("requested_at").alias("t")))
        .select("rep_id", F.trunc(to_day("t"), "month").alias("month")).distinct())

    def counted(reps: DataFrame, name: str) -> DataFrame:
        return (buyers.join(reps, "rep_id").groupBy("cohort_month", "month")
                .agg(F.count(F.lit(1)).alias(name)))

    months = buyers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("buyers")).withColumn(
        "month", F.explode(F.sequence("cohort_month", last, F.expr("interval 1 month"))))
    on = ["cohort_month", "month"]
    expanded = second.select("rep_id", F.trunc("day", "month").alias("month"))
    so_far = Window.partitionBy("cohort_month").orderBy("month")
    return (months.join(counted(active, "active"), on, "left")
            .join(counted(expanded, "expanded"), on, "left")
            .select(*on, "buyers", F.coalesce("active", F.lit(0)).alias("active_buyers"),
                    F.coalesce(F.sum("expanded").over(so_far), F.lit(0)).alias("expanded_buyers")))


# --- doctors who moved ---------------------------------------------------------------------

def moved_doctors(exports: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``(doctor_id, old_hospital_id, new_hospital_id, moved_on)`` of each doctor's latest move.

    Test and in-house accounts, by the names in the doctor's last row, are left out. No step sorts a
    doctor's rows: the last row at each hospital tells where the doctor is and where from.
    """
    rows = exports.select(normalize_id("doctor_id").alias("doctor_id"),
                          normalize_id("hospital_id").alias("hospital_id"), "doctor_name",
                          "hospital_name", F.struct("exported_at", "row_no").alias("at")).where(
        "doctor_id is not null and hospital_id is not null and at.exported_at is not null")
    stays = rows.groupBy("doctor_id", "hospital_id").agg(
        F.max("at").alias("left_at"), F.max_by(F.struct("doctor_name", "hospital_name"), "at")
        .alias("names"))
    latest = top_k_per_group(stays, "doctor_id", [F.col("left_at").desc()], 2, "nth")
    stay = F.struct("hospital_id", "left_at", "names")
    moves = (latest.groupBy("doctor_id")
             .agg(F.max(F.when(F.col("nth") == 1, stay)).alias("new"),
                  F.max(F.when(F.col("nth") == 2, stay)).alias("old"))
             .where("old is not null")
             .select("doctor_id", F.col("old.hospital_id").alias("old_hospital_id"),
                     F.col("new.hospital_id").alias("new_hospital_id"), "old.left_at", "new.names.*")
             .where(is_customer_account(settings)).drop("doctor_name", "hospital_name"))
    since = (rows.select("doctor_id", "at").join(moves, "doctor_id").where("at > left_at")
             .groupBy("doctor_id", "old_hospital_id", "new_hospital_id"))
    return since.agg(to_day(F.min("at.exported_at")).alias("moved_on"))


def moved_doctor_leads(moved: DataFrame, meetings: DataFrame, rep_chats: DataFrame,
                       coverage: DataFrame, labels: DataFrame,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Reps who met a doctor before or after it moved, or whose chats it read.

    Tells whether the rep already covers the new hospital and whether it has a plan there.
    """
    zero = F.lit(0).cast("bigint")
    pair = ["rep_id", "doctor_id"]
    met = fixed_meetings(meetings, settings).join(moved, "doctor_id", "left_semi").groupBy(*pair).agg(
        F.count(F.lit(1)).alias("fixed_count"), zero.alias("read_count"))
    read = (rep_chats.select("rep_id", normalize_id("reader_id").alias("doctor_id"))
            .join(moved, "doctor_id", "left_semi").groupBy(*pair)
            .agg(zero.alias("fixed_count"), F.count(F.lit(1)).alias("read_count")))
    known = (met.unionByName(read).where("rep_id is not null").groupBy(*pair)
             .agg(*[F.sum(c).alias(c) for c in ("fixed_count", "read_count")]))
    leads = known.join(moved, "doctor_id").select(
        *pair, "old_hospital_id", "new_hospital_id", "moved_on", "fixed_count", "read_count")
    place = ["rep_id", "new_hospital_id"]
    for pairs, flag in ((coverage, "covers_hospital"), (labels, "has_plan")):
        leads = existence_flag(leads, pairs.withColumnRenamed("hospital_id", "new_hospital_id"), place,
                               flag)
    return leads
