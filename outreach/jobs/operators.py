"""Jobs that apply one operator of the run to a whole input table.

They expose each building block of the outreach chain on its own (keys, joins, aggregates,
filters, parsing), so each can be checked and reused independently of the full chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.functions.dates import (
    age_between,
    age_in_days as age_days_expr,
    days_before,
    in_month_window,
    months_before,
    parse_mixed_timestamp as parse_mixed_expr,
    parse_timestamp as parse_strict_expr,
    to_day,
)
from outreach.functions.render import render_as_text as render_frame
from outreach.functions.text import (
    composite_key as composite_key_expr,
    contains_any_text,
    is_blank,
    normalize_code,
    normalize_id as normalize_id_expr,
    null_tokens_to_null,
    strip_white_space,
)
from outreach.jobs.common import chain
from outreach.operators import relational as R
from outreach.operators.skew import block_join
from outreach.plans import doctors, masters, targets
from outreach.rules import DEFAULT
from outreach.schemas import PURCHASE_EXPORT_NAMES
from outreach.sources.tables import (read_canonical, read_raw, read_reported,
                                     schema_differences)


# --- aggregations --------------------------------------------------------------------------

def count_distinct_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep, the exact number of distinct hospitals over all assignment rows."""
    rows = read_canonical(spark, data_dir, "hospital_assignments")
    return masters.hospital_counts(rows).withColumnRenamed(
        "assigned_hospital_count", "hospital_count")


def max_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per doctor, the latest time the doctor sent a chat."""
    chats = read_canonical(spark, data_dir, "doctor_chats")
    return chats.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id") \
        .agg(F.max("updated_at").alias("last_chat_at"))


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep, meeting requests per status class in one aggregation, any requester.

    Status is trimmed like an ID (blank is null) but otherwise kept as stored, so a code such
    as ``fixed`` or ``NA`` counts as another status.
    """
    raw = read_raw(spark, data_dir, "meeting_requests")
    m = raw.select(normalize_id_expr("rep_id").alias("rep_id"),
                   normalize_id_expr("status").alias("status")).where(F.col("rep_id").isNotNull())
    s = F.col("status")
    known = ("NEW", "FIXED", "CANCELED")
    return m.groupBy("rep_id").agg(
        F.count_if(s == "NEW").alias("new_count"),
        F.count_if(s == "FIXED").alias("fixed_count"),
        F.count_if(s == "CANCELED").alias("canceled_count"),
        F.count_if(s.isNotNull() & ~s.isin(*known)).alias("other_count"),
        F.count_if(s.isNull()).alias("null_status_count"))


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep, the total of unread counts; all-null counts give zero."""
    chats = read_canonical(spark, data_dir, "rep_chats").where(F.col("rep_id").isNotNull())
    return chats.groupBy("rep_id").agg(
        F.coalesce(F.sum("unread_count"), F.lit(0)).cast("bigint").alias("unread_total"))


def last_non_null_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep, the reader of its last chat in file order that has a reader (blanks count)."""
    chats = read_canonical(spark, data_dir, "rep_chats").where(F.col("rep_id").isNotNull())
    return chats.groupBy("rep_id").agg(
        R.last_non_null("reader_id", "row_no", targets.valid_reader("reader_id"))
        .alias("last_reader"))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (rep, hospital) pairs with a purchase row, cancelled ones included."""
    p = read_canonical(spark, data_dir, "plan_purchases")
    return p.select("rep_id", "hospital_id").dropna().distinct()


def ordered_string_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep, its top three covered hospitals by coverage rows, as aligned ID and prefecture
    lists (prefecture: the first in code-point order, empty when none)."""
    cov = chain(spark, data_dir).hospital_coverage.where(
        F.col("rep_id").isNotNull() & F.col("hospital_id").isNotNull())
    per = cov.groupBy("rep_id", "hospital_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.min("prefecture"), F.lit("")).alias("prefecture"))
    top = R.top_k_per_group(per, "rep_id", [F.col("rows").desc(), F.col("hospital_id").asc()],
                            3, "hospital_rank")
    return R.ordered_string_agg(top, "rep_id", "hospital_rank",
                                {"hospital_id": "top_hospital_ids",
                                 "prefecture": "top_prefectures"})


# --- joins ---------------------------------------------------------------------------------

def left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meeting request with its doctor's hospital; doctors listed twice multiply it."""
    m = read_canonical(spark, data_dir, "meeting_requests")
    d = read_canonical(spark, data_dir, "doctor_users").where(F.col("doctor_id").isNotNull()) \
        .select("doctor_id", "hospital_id", "hospital_name")
    return m.join(d, "doctor_id", "left").select("request_id", "doctor_id", "hospital_id",
                                                 "hospital_name")


def inner_fanout_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coverage row paired with every doctor row at the same (non-null) hospital."""
    c = chain(spark, data_dir)
    docs = c.doctor_enrichment.where(F.col("hospital_id").isNotNull()) \
        .select("hospital_id", "doctor_id", "row_no")
    return block_join(docs, c.hospital_coverage, "hospital_id") \
        .select("rep_id", "hospital_id", "doctor_id", "row_no")


def semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctor chat rows, unchanged, whose trimmed sender is a known doctor."""
    chats = read_raw(spark, data_dir, "doctor_chats")
    known = read_canonical(spark, data_dir, "doctor_users").select(F.col("doctor_id").alias("k"))
    return chats.join(known, normalize_id_expr("doctor_id") == F.col("k"), "left_semi")


def anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rep chat rows, unchanged, whose trimmed sender is in no roster file at all."""
    chats = read_raw(spark, data_dir, "rep_chats")
    known = read_canonical(spark, data_dir, "rep_roster").select(F.col("rep_id").alias("k"))
    return chats.join(known, normalize_id_expr("rep_id") == F.col("k"), "left_anti")


def anti_join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage rows whose (rep, hospital) pair is no purchase label's pair."""
    c = chain(spark, data_dir)
    return c.hospital_coverage.join(c.purchase_labels.select("rep_id", "hospital_id"),
                                    ["rep_id", "hospital_id"], "left_anti")


def existence_flag_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each directory row's hospital and whether some doctor is registered there."""
    directory = read_canonical(spark, data_dir, "hospital_directory")
    docs = read_canonical(spark, data_dir, "doctor_users")
    return R.existence_flag(directory, docs, "hospital_id", "has_doctors") \
        .select("hospital_id", "has_doctors")


def outer_align_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rep, fixed (or cancelled) and new requests the rep made, for reps with any of them; a
    missing count is zero. Both counts come from one pass over the requests."""
    s = DEFAULT
    answered, new = F.col("status").isin(*s.answered_statuses), F.col("status") == s.open_status
    return (read_canonical(spark, data_dir, "meeting_requests")
            .where((F.col("requester") == s.rep_requester) & F.col("rep_id").isNotNull()
                   & (answered | new))
            .groupBy("rep_id").agg(F.count_if(answered).alias("fixed_count"),
                                   F.count_if(new).alias("new_count")))


def latest_per_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each doctor row with the doctor's latest chat time, of any date."""
    docs = read_canonical(spark, data_dir, "doctor_users")
    return docs.join(max_by_key(spark, data_dir), "doctor_id", "left") \
        .select("row_no", "doctor_id", "last_chat_at")


# --- windows -------------------------------------------------------------------------------

def partition_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase row with the number of purchase rows of its rep (null rep: null)."""
    raw = read_raw(spark, data_dir, "plan_purchases").select(
        normalize_id_expr("rep_id").alias("rep_id"),
        normalize_id_expr("hospital_id").alias("hospital_id"), "purchased_at")
    return R.attach_key_count(raw, "rep_id", "rep_purchase_rows")


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hospital (null forms its own group), its first doctor row in file order."""
    docs = read_canonical(spark, data_dir, "doctor_users")
    return R.dedupe_keep_first(docs, "hospital_id", "row_no", ["hospital_name"])


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctor and rep chat rows stacked by column name, missing columns null."""
    dc = read_raw(spark, data_dir, "doctor_chats").select(
        F.lit("doctor").alias("sender_kind"), "message_id",
        F.col("doctor_id").alias("sender_id"), "updated_at")
    rc = read_raw(spark, data_dir, "rep_chats").select(
        F.lit("rep").alias("sender_kind"), "message_id", F.col("rep_id").alias("sender_id"),
        "updated_at", "unread_count", "reader_id", "row_no")
    return R.union_by_name([dc, rc]).select(
        "sender_kind", "message_id", "sender_id", "updated_at", "unread_count", "reader_id",
        "row_no")


# --- projections and filters ---------------------------------------------------------------

def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four purchase columns renamed to their export names, values untouched."""
    return R.select_rename(read_raw(spark, data_dir, "plan_purchases"), PURCHASE_EXPORT_NAMES)


def drop_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """The doctor table without its two stale enrichment columns; absent names are ignored."""
    return R.drop_if_present(read_raw(spark, data_dir, "doctor_users"),
                             (*doctors.ENRICHED_COLUMNS, "Updated Date"))


def move_column_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rep chat rows with the reader column moved to the end, others in order."""
    return R.move_column_last(read_raw(spark, data_dir, "rep_chats"), "reader_id")


def masked_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase key and parsed time on every row; the key is blanked where the time is null."""
    raw = read_raw(spark, data_dir, "plan_purchases")
    keyed = raw.withColumns({"rep_id": normalize_id_expr("rep_id"),
                             "hospital_id": normalize_id_expr("hospital_id")})
    derived = {"purchased_ts": parse_strict_expr("purchased_at"),
               "purchase_key": composite_key_expr("rep_id", "hospital_id")}
    out = R.masked_assign(keyed, derived, F.col("purchased_ts").isNull(),
                          {"purchase_key": F.lit("")})
    return out.select("rep_id", "hospital_id", "purchased_ts", "purchase_key")


def status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meeting requests, unchanged, whose trimmed status is exactly FIXED or CANCELED."""
    raw = read_raw(spark, data_dir, "meeting_requests")
    return raw.where(strip_white_space("status").isin(*DEFAULT.answered_statuses))


def null_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctor rows that carry an old chat or meeting time."""
    raw = read_raw(spark, data_dir, "doctor_users")
    return raw.where(F.col("last_message_at").isNotNull() | F.col("last_meeting_at").isNotNull())


def calendar_window_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each doctor row and whether its last access lies in the closed month before as_of."""
    raw = read_raw(spark, data_dir, "doctor_users")
    return raw.select("row_no", in_month_window("last_access_at", DEFAULT.as_of).alias("in_window"))


def age_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meeting requests, unchanged, whose age is 5 to 30 days inclusive."""
    raw = read_raw(spark, data_dir, "meeting_requests")
    return raw.where(age_between("requested_at", DEFAULT.as_of, 5, 30))


def regex_exclude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctor rows whose name does not contain ``test`` in any case; null names pass."""
    raw = read_raw(spark, data_dir, "doctor_users")
    hit = F.coalesce(contains_any_text("doctor_name", (DEFAULT.test_name_marker,), True),
                     F.lit(False))
    return raw.where(~hit)


def blank_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rep chat row and whether its reader is null, empty or only white space."""
    raw = read_raw(spark, data_dir, "rep_chats")
    return raw.select("row_no", is_blank("reader_id").alias("reader_blank"))


def any_rule_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat rows meeting at least one of three rules, one never-null flag per rule."""
    raw = read_raw(spark, data_dir, "rep_chats")
    flagged = raw.select(
        "row_no",
        F.coalesce(F.col("unread_count") >= 5, F.lit(False)).alias("rule_unread"),
        is_blank("reader_id").alias("rule_blank"),
        age_between("updated_at", DEFAULT.as_of, lower=30).alias("rule_old"))
    return flagged.where(F.col("rule_unread") | F.col("rule_blank") | F.col("rule_old"))


# --- scalar functions ----------------------------------------------------------------------

def normalize_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw sender ID of the rep chats and its normalized form."""
    raw = read_raw(spark, data_dir, "rep_chats").select(F.col("rep_id").alias("raw_id")).distinct()
    return raw.select("raw_id", normalize_id_expr("raw_id").alias("norm_id"))


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase row's trimmed rep and hospital and their joined purchase key."""
    p = read_canonical(spark, data_dir, "plan_purchases")
    return p.select("rep_id", "hospital_id",
                    composite_key_expr("rep_id", "hospital_id").alias("purchase_key"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw purchase time and its value in the strict export format."""
    raw = read_raw(spark, data_dir, "plan_purchases").select(
        F.col("purchased_at").alias("raw")).distinct()
    return raw.select("raw", parse_strict_expr("raw").alias("parsed"))


def parse_mixed_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw contact-log time and its value in whichever format it uses."""
    raw = read_raw(spark, data_dir, "contact_log").select(F.col("sent_at").alias("raw")).distinct()
    return raw.select("raw", parse_mixed_expr("raw").alias("parsed"))


def truncate_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rep chat row and the calendar day of its time."""
    raw = read_raw(spark, data_dir, "rep_chats")
    return raw.select("row_no", to_day("updated_at").alias("chat_date"))


def calendar_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day of doctor access, with the day a calendar month and a week earlier."""
    days = read_raw(spark, data_dir, "doctor_users").select(
        to_day("last_access_at").alias("day")).dropna().distinct()
    return days.select("day", months_before("day", 1).alias("month_before"),
                       days_before("day", 7).alias("week_before"))


def age_in_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meeting request and its signed age in days at as_of."""
    raw = read_raw(spark, data_dir, "meeting_requests")
    return raw.select("request_id", age_days_expr("requested_at", DEFAULT.as_of).alias("age_days"))


def fill_and_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rep chat rows with missing unread counts as 0 and missing readers as empty text."""
    raw = read_raw(spark, data_dir, "rep_chats")
    return raw.select("row_no",
                      F.coalesce("unread_count", F.lit(0)).cast("bigint").alias("unread_count"),
                      F.coalesce("reader_id", F.lit("")).alias("reader_id"))


def render_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engagement rows with every cell rendered as export text."""
    return render_frame(chain(spark, data_dir).rep_engagement)


def null_token_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows with exact CSV null tokens in the text columns turned into nulls."""
    raw = read_raw(spark, data_dir, "plan_purchases")
    return raw.select(*[null_tokens_to_null(c).alias(c) for c in raw.columns])


def ingest_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meeting requests under the declared schema, IDs and codes trimmed, tokens nulled.

    Differences between the stored and the declared schema are reported, and the rows per file that
    don't fit it.
    """
    schema_differences(spark, data_dir, "meeting_requests")
    raw = read_reported(spark, data_dir, "meeting_requests")
    coded = ("rep_id", "doctor_id", "status", "requester")
    return raw.select(*[normalize_code(c).alias(c) if c in coded else F.col(c)
                        for c in raw.columns])
