"""Doctor-side plans: fixed meetings, enrichment with latest activity, active doctors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.functions.dates import age_in_days
from outreach.functions.text import contains_any_text, normalize_id
from outreach.operators.relational import drop_if_present
from outreach.rules import DEFAULT, Settings

ENRICHED_COLUMNS = ("last_message_at", "last_meeting_at")


def fixed_meetings(meetings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Canonical meeting requests whose status is exactly FIXED, from any requester."""
    return meetings.where(F.col("status") == settings.fixed_status)


def latest_doctor_activity(doctor_chats: DataFrame, meetings: DataFrame,
                           settings: Settings = DEFAULT,
                           only: DataFrame | None = None) -> DataFrame:
    """Per doctor: latest chat time and latest fixed-meeting time, from one aggregation.

    Both event streams are stacked and grouped once, so the plan has a single shuffle on
    ``doctor_id``; partial aggregation absorbs heavily skewed senders map-side. With ``only``
    (frames holding ``doctor_id``), events are first reduced to those doctors by a semi-join,
    which the planner broadcasts into the event scans when the doctor set is small.
    """
    if only is not None:
        keys = only.select("doctor_id")
        doctor_chats = doctor_chats.join(keys, "doctor_id", "left_semi")
        meetings = meetings.join(keys, "doctor_id", "left_semi")
    chats = doctor_chats.where(F.col("doctor_id").isNotNull()).select(
        "doctor_id", F.col("updated_at").alias("msg_at"),
        F.lit(None).cast("timestamp_ntz").alias("meet_at"))
    fixed = fixed_meetings(meetings, settings).where(F.col("doctor_id").isNotNull()).select(
        "doctor_id", F.lit(None).cast("timestamp_ntz").alias("msg_at"),
        F.col("requested_at").alias("meet_at"))
    return (chats.unionByName(fixed).groupBy("doctor_id")
            .agg(F.max("msg_at").alias("last_message_at"),
                 F.max("meet_at").alias("last_meeting_at")))


def doctor_enrichment(doctors: DataFrame, doctor_chats: DataFrame, meetings: DataFrame,
                      settings: Settings = DEFAULT, events_of_these_only: bool = False
                      ) -> DataFrame:
    """Each canonical doctor row with fresh ``last_message_at`` and ``last_meeting_at``.

    Stale copies of the two columns are dropped first, so enriching an enriched table gives
    the same table. Column order: input order, the two fresh columns last. When ``doctors``
    is a small subset, ``events_of_these_only`` aggregates only those doctors' events; the
    rows are the same, since each doctor's figures depend only on its own events.
    """
    return with_latest_activity(doctors, latest_doctor_activity(
        doctor_chats, meetings, settings, doctors if events_of_these_only else None))


def with_latest_activity(doctors: DataFrame, latest: DataFrame) -> DataFrame:
    """``doctor_enrichment`` from the figures of ``latest_doctor_activity``."""
    base = drop_if_present(doctors, ENRICHED_COLUMNS)
    return (base.join(latest, "doctor_id", "left")
            .select(*[F.col(c) for c in base.columns], *ENRICHED_COLUMNS))


def doctor_meeting_writeback(raw_doctors: DataFrame, meetings: DataFrame,
                             settings: Settings = DEFAULT) -> DataFrame:
    """The raw doctor table with only ``last_meeting_at`` replaced by the fresh value.

    Matching is on the trimmed doctor ID; the stored ID text and every other column, the stale
    ``last_message_at`` included, keep their values and positions.
    """
    latest = (fixed_meetings(meetings, settings).where(F.col("doctor_id").isNotNull())
              .groupBy("doctor_id").agg(F.max("requested_at").alias("last_meeting_at")))
    return with_latest_meetings(raw_doctors, latest)


def with_latest_meetings(raw_doctors: DataFrame, latest: DataFrame) -> DataFrame:
    """``doctor_meeting_writeback`` from each doctor's ``last_meeting_at``."""
    fresh = latest.select(F.col("doctor_id").alias("__key"), F.col("last_meeting_at").alias("__fresh"))
    joined = raw_doctors.withColumn("__key", normalize_id("doctor_id")).join(fresh, "__key", "left")
    return joined.select(*[F.col("__fresh").alias(c) if c == "last_meeting_at" else F.col(c)
                           for c in raw_doctors.columns])


def is_customer_account(settings: Settings = DEFAULT) -> Column:
    """Neither an in-house hospital nor a test account, by the names of a doctor row.

    Hospital names holding an in-house marker and doctor names holding the test marker (any case)
    are excluded, null names pass.
    """
    in_house = F.coalesce(contains_any_text("hospital_name", settings.in_house_hospital_markers),
                          F.lit(False))
    test_name = F.coalesce(contains_any_text("doctor_name", (settings.test_name_marker,),
                                             ignore_case=True), F.lit(False))
    return ~in_house & ~test_name


def active_doctors(enriched: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Enriched doctors seen recently, with some chat or fixed meeting, not test or in-house.

    Last access at most ``active_doctor_days`` old (future dates pass, null fails); the chat or
    meeting may be of any age.
    """
    seen = F.coalesce(age_in_days("last_access_at", settings.as_of)
                      <= settings.active_doctor_days, F.lit(False))
    engaged = F.col("last_message_at").isNotNull() | F.col("last_meeting_at").isNotNull()
    return enriched.where(seen & engaged & is_customer_account(settings))
