"""Per-key state kept up to date while input rows arrive as streams.

Each stream is a Structured Streaming aggregation in update mode. Every micro-batch emits the
keys whose state changed, with their full current value, and ``foreachBatch`` writes them to
their own ``batch_id=<n>`` folder of a Parquet log. A rerun of a batch after a failure rewrites
the same folder, so the log is exactly-once; the current state is the latest version of each
key in the log. State lives in the streaming checkpoint, so a stopped query resumes where it
stopped, without losing or counting rows twice.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outreach.functions.dates import age_between, parse_mixed_timestamp, to_day
from outreach.functions.text import is_blank, normalize_id
from outreach.operators.relational import last_non_null
from outreach.plans.targets import valid_reader
from outreach.rules import DEFAULT, Settings
from outreach.schemas import RAW_SCHEMAS


def read_stream(spark: SparkSession, location: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams a stored input: a folder of Parquet files, or one Parquet file by name."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, file_name = os.path.split(location)
    stored = spark.read.format("binaryFile").load(location).inputFiles()
    if [unquote(f.rsplit("/", 1)[-1]) for f in stored] == [file_name]:
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(location)


def run_keyed_state(updates: DataFrame, key: str, aggs: Sequence[Column], log_path: str,
                    checkpoint: str, query_name: str | None = None) -> StreamingQuery:
    """Starts ``updates.groupBy(key).agg(*aggs)`` writing changed keys to ``log_path``.

    Runs until the input available now is consumed; call ``awaitTermination`` to wait.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(log_path, f"batch_id={batch_id}"))

    writer = (updates.groupBy(key).agg(*aggs).writeStream.outputMode("update")
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def _latest(log: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id"))
    return log.groupBy(key).agg(latest.alias("__s")).select(
        key, *[F.col(f"__s.{v}").alias(v) for v in values])


def _snapshots(spark: SparkSession, log_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(log_path + "_snapshots")
    except AnalysisException:
        return None


def current_state(spark: SparkSession, log_path: str, key: str,
                  values: Sequence[str]) -> DataFrame:
    """The latest version of each key: the newest snapshot (if any) plus the batches logged
    after it, whose folders are pruned by ``batch_id``."""
    log = spark.read.parquet(log_path)
    snaps = _snapshots(spark, log_path)
    if snaps is None:
        return _latest(log, key, values)
    upto = snaps.agg(F.max("upto")).first()[0]
    newest = snaps.where(F.col("upto") == upto).select(
        key, *values, F.col("upto").alias("batch_id"))
    return _latest(newest.unionByName(log.where(F.col("batch_id") > upto)
                                      .select(key, *values, "batch_id")), key, values)


def compact_state(spark: SparkSession, log_path: str, key: str,
                  values: Sequence[str]) -> int:
    """Writes the current state as a snapshot next to the log; returns the last batch id it
    covers. Later reads start from the snapshot, so they stay proportional to the number of
    keys, not to the number of batches; the covered batch folders are no longer read."""
    upto = spark.read.parquet(log_path).agg(F.max("batch_id")).first()[0]
    snaps = _snapshots(spark, log_path)
    if snaps is not None and snaps.agg(F.max("upto")).first()[0] >= upto:
        return upto  # already covered; never rewrite the snapshot being read
    state = current_state(spark, log_path, key, values)
    state.write.mode("overwrite").parquet(os.path.join(log_path + "_snapshots",
                                                       f"upto={upto}"))
    return upto


# --- the states kept for the outreach run ---------------------------------------------------

REP_CHAT_STATE = ("unread_total", "last_reader", "last_chat_at")
DOCTOR_CONTACT_STATE = ("last_message_at", "last_meeting_at")


def rep_chat_state(rep_chats: DataFrame) -> tuple[str, list[Column], DataFrame]:
    """Per rep: unread total (0 when all null), last valid reader by file line, latest chat."""
    rows = rep_chats.withColumn("rep_id", normalize_id("rep_id")).where(
        F.col("rep_id").isNotNull())
    aggs = [F.coalesce(F.sum("unread_count"), F.lit(0)).cast("bigint").alias("unread_total"),
            last_non_null("reader_id", "row_no", valid_reader("reader_id")).alias("last_reader"),
            F.max("updated_at").alias("last_chat_at")]
    return "rep_id", aggs, rows


def doctor_contact_state(doctor_chats: DataFrame, meetings: DataFrame,
                         settings: Settings = DEFAULT) -> tuple[str, list[Column], DataFrame]:
    """Per doctor seen in either stream: latest chat and latest FIXED meeting (any requester)."""
    chats = doctor_chats.select(normalize_id("doctor_id").alias("doctor_id"),
                                F.col("updated_at").alias("msg_at"),
                                F.lit(None).cast("timestamp_ntz").alias("meet_at"))
    fixed = normalize_id("status") == settings.fixed_status
    meets = meetings.select(normalize_id("doctor_id").alias("doctor_id"),
                            F.lit(None).cast("timestamp_ntz").alias("msg_at"),
                            F.when(fixed, F.col("requested_at")).alias("meet_at"))
    rows = chats.unionByName(meets).where(F.col("doctor_id").isNotNull())
    aggs = [F.max("msg_at").alias("last_message_at"), F.max("meet_at").alias("last_meeting_at")]
    return "doctor_id", aggs, rows


def contact_log_state(contact_log: DataFrame) -> tuple[str, list[Column], DataFrame]:
    """Per rep and day of contact: the number of log rows.

    All days are kept, so the state answers for any as_of date; see ``suppressed_reps``.
    """
    rows = contact_log.select(F.struct(
        normalize_id("rep_id").alias("rep_id"),
        to_day(parse_mixed_timestamp("sent_at")).alias("contacted_on")).alias("contact"))
    known = F.col("contact.rep_id").isNotNull() & F.col("contact.contacted_on").isNotNull()
    return "contact", [F.count(F.lit(1)).alias("log_rows")], rows.where(known)


def suppressed_reps(contacts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct reps with a contact day 0 to ``suppression_days`` days before as_of."""
    return contacts.where(age_between("contact.contacted_on", settings.as_of, 0,
                                      settings.suppression_days)) \
        .select("contact.rep_id").distinct()


CHAT_DAY_STATE = ("first_at", "last_at", "reader")


def chat_day_state(rep_chats: DataFrame) -> tuple[str, list[Column], DataFrame]:
    """Per rep and day with chats: first and last chat, and the last valid reader by file line.

    A row that arrives late only changes the state of its own day; see ``stall_alerts``.
    """
    rows = rep_chats.withColumn("chat_day", F.struct(normalize_id("rep_id").alias("rep_id"),
                                                     to_day("updated_at").alias("day")))
    reader = F.when(valid_reader("reader_id"), F.struct("row_no", "reader_id"))
    aggs = [F.min("updated_at").alias("first_at"), F.max("updated_at").alias("last_at"),
            F.max(reader).alias("reader")]
    known = F.col("chat_day.rep_id").isNotNull() & F.col("chat_day.day").isNotNull()
    return "chat_day", aggs, rows.where(known)


def stall_alerts(chat_days: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Chats after which a rep was silent for ``chat_stall_days`` with a blank last reader.

    An alert needs no later chat: it is due once as_of is reached. Chats of as_of or later don't count.
    ``resumed_at`` is the rep's next chat. Only a day's last chat can be followed by silent days.
    """
    days = chat_days.select("chat_day.*", *CHAT_DAY_STATE).where(F.col("day") < F.lit(settings.as_of))
    by_day = Window.partitionBy("rep_id").orderBy("day")
    alert_date = F.date_add("day", settings.chat_stall_days)
    followed = days.select(
        "rep_id", F.col("last_at").alias("chat_at"), alert_date.alias("alert_date"),
        F.lead("first_at").over(by_day).alias("resumed_at"), F.max("reader").over(by_day).alias("reader"))
    silent = F.col("resumed_at").isNull() | (to_day("resumed_at") >= F.col("alert_date"))
    due = F.col("alert_date") <= F.lit(settings.as_of)
    return followed.where(due & silent & is_blank("reader.reader_id")).select(
        "rep_id", "chat_at", "alert_date", "resumed_at")
