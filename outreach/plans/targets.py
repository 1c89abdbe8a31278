"""Target plans: new buyers, their engagement, stalls, suppression and the target list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.functions.dates import age_between, parse_mixed_timestamp, to_day
from outreach.functions.text import CSV_NULL_TOKENS, is_blank, labels_of_true_rules
from outreach.operators.relational import last_non_null
from outreach.rules import DEFAULT, Settings

NEW_BUYER_COLUMNS = ("rep_id", "rep_name", "hospital_id", "purchase_date", "is_recent_purchase",
                     "contract_count", "assigned_hospital_count")
ENGAGEMENT_COLUMNS = NEW_BUYER_COLUMNS + (
    "last_request_at", "fixed_count", "new_count", "unread_count", "reader_id", "last_chat_at")
STALLED_COLUMNS = ENGAGEMENT_COLUMNS + ("stall_reason",)
TARGET_COLUMNS = ("rep_id", "rep_name", "hospital_id", "purchase_date", "last_request_at",
                  "fixed_count", "new_count", "unread_count", "reader_id", "last_chat_at",
                  "stall_reason")


def new_buyers(labels: DataFrame, master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Recent single-contract purchases of reps covering enough hospitals, recent enough.

    Every matching rep master row gives one output row (a rep in two roster shards gives two).
    """
    recent = labels.where(F.col("is_recent_purchase")
                          & (F.col("contract_count") == settings.new_buyer_contracts))
    covering = master.where(F.col("assigned_hospital_count") >= settings.new_buyer_min_hospitals)
    joined = recent.join(covering.select("rep_id", "assigned_hospital_count"), "rep_id", "inner")
    dated = joined.withColumn("purchase_date", to_day("purchased_at"))
    fresh = F.datediff(F.lit(settings.as_of), F.col("purchase_date")) \
        <= settings.new_buyer_max_age_days
    return dated.where(fresh).select(*NEW_BUYER_COLUMNS)


def rep_meeting_figures(meetings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per rep, over requests the rep made: latest open request and the two status counts.

    One aggregation with conditional counts instead of one pass per status class.
    """
    status = F.col("status")
    mine = meetings.where((F.col("requester") == settings.rep_requester)
                          & F.col("rep_id").isNotNull())
    return mine.groupBy("rep_id").agg(
        F.max(F.when(status == settings.open_status, F.col("requested_at")))
        .alias("last_request_at"),
        F.count_if(status.isin(*settings.answered_statuses)).alias("fixed_count"),
        F.count_if(status == settings.open_status).alias("new_count"))


def valid_reader(reader: Column | str) -> Column:
    """A reader value that counts: not null, not empty, not a CSV null token; blanks count."""
    reader = F.col(reader) if isinstance(reader, str) else reader
    return reader.isNotNull() & ~reader.isin(*CSV_NULL_TOKENS)


def rep_chat_figures(rep_chats: DataFrame) -> DataFrame:
    """Per rep: unread total (0 when all null), last valid reader in file order, latest chat.

    The three figures are independent: the last reader may come from an older chat than the
    latest one.
    """
    return (rep_chats.where(F.col("rep_id").isNotNull()).groupBy("rep_id").agg(
        F.coalesce(F.sum("unread_count"), F.lit(0)).cast("bigint").alias("unread_count"),
        last_non_null("reader_id", "row_no", valid_reader("reader_id")).alias("reader_id"),
        F.max("updated_at").alias("last_chat_at")))


def rep_engagement(buyers: DataFrame, meetings: DataFrame, rep_chats: DataFrame,
                   settings: Settings = DEFAULT) -> DataFrame:
    """New buyers with meeting figures (0 when none) and chat figures (null when no chat).

    Event tables are first reduced to the buyers' reps with a semi-join, which the planner
    broadcasts when the buyer list is small, so the large event tables are never shuffled
    whole; partial aggregation then runs before the only shuffle.
    """
    reps = buyers.select("rep_id")
    meet = rep_meeting_figures(meetings.join(reps, "rep_id", "left_semi"), settings)
    return with_rep_figures(buyers, meet, rep_chats)


def with_rep_figures(buyers: DataFrame, meet: DataFrame, rep_chats: DataFrame) -> DataFrame:
    """``rep_engagement`` from the figures of ``rep_meeting_figures``."""
    chat = rep_chat_figures(rep_chats.join(buyers.select("rep_id"), "rep_id", "left_semi"))
    out = buyers.join(meet, "rep_id", "left").join(chat, "rep_id", "left")
    return out.select(
        *NEW_BUYER_COLUMNS, "last_request_at",
        F.coalesce("fixed_count", F.lit(0)).cast("bigint").alias("fixed_count"),
        F.coalesce("new_count", F.lit(0)).cast("bigint").alias("new_count"),
        "unread_count", "reader_id", "last_chat_at")


def stall_flags(engagement: DataFrame, settings: Settings = DEFAULT) -> tuple[Column, Column]:
    """Chat stall: latest chat old enough and last reader blank. Meeting stall: latest open
    request old enough. Null times never stall; both flags are never null."""
    chat = age_between("last_chat_at", settings.as_of, lower=settings.chat_stall_days) \
        & is_blank("reader_id")
    meeting = age_between("last_request_at", settings.as_of, lower=settings.meeting_stall_days)
    return chat, meeting


def stall_reason(chat: Column, meeting: Column, settings: Settings = DEFAULT) -> Column:
    return labels_of_true_rules(
        [(chat, settings.chat_stall_label), (meeting, settings.meeting_stall_label)],
        settings.label_separator)


def stalled_reps(engagement: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    chat, meeting = stall_flags(engagement, settings)
    return (engagement.where(chat | meeting)
            .withColumn("stall_reason", stall_reason(chat, meeting, settings))
            .select(*STALLED_COLUMNS))


def recent_contacts(contact_log: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct reps logged 0 to ``suppression_days`` days before as_of (future rows ignored)."""
    sent = parse_mixed_timestamp("sent_at")
    counted = contact_log.where(F.col("rep_id").isNotNull()
                                & age_between(sent, settings.as_of, 0, settings.suppression_days))
    return counted.select("rep_id").distinct()


def target_list(stalled: DataFrame, contacts: DataFrame) -> DataFrame:
    """Stalled reps not contacted recently, with the report's eleven columns."""
    return stalled.join(contacts, "rep_id", "left_anti").select(*TARGET_COLUMNS)


def suppression_audit(stalled: DataFrame, contact_log: DataFrame,
                      settings: Settings = DEFAULT) -> DataFrame:
    """Why each stalled rep is or is not in the target list.

    One row per stalled row: the rep's latest parsable contact-log time on or before as_of,
    its age in days, and ``suppressed`` (that age is within the suppression window). The
    latest such contact decides, so this agrees with ``recent_contacts``.
    """
    sent = parse_mixed_timestamp("sent_at")
    logged = (contact_log.join(stalled.select("rep_id"), "rep_id", "left_semi")
              .select("rep_id", sent.alias("sent_ts"))
              .where(age_between("sent_ts", settings.as_of, lower=0)))
    latest = logged.groupBy("rep_id").agg(F.max("sent_ts").alias("last_contact_at"))
    age = F.datediff(F.lit(settings.as_of), to_day("last_contact_at")).cast("bigint")
    return stalled.join(latest, "rep_id", "left").select(
        "rep_id", "rep_name", "hospital_id", "stall_reason", "last_contact_at",
        age.alias("days_since_contact"),
        F.coalesce(age <= settings.suppression_days, F.lit(False)).alias("suppressed"))
