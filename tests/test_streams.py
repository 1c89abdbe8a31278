"""State streams resume after a stop and end equal to the batch result."""

import dataclasses
import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from outreach.jobs import streams
from outreach.plans.targets import rep_chat_figures
from outreach.rules import DEFAULT
from outreach.sources.tables import read_canonical, read_raw
from outreach.streaming import state as S
from tests.bags import as_bag, spark_rows
from tests.builders import frame, rep_chat


def test_rep_chat_state_resumes_without_loss_or_double_count(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="outreach-stream-")
    incoming = os.path.join(work, "incoming")
    raw = read_raw(spark, sf_dir, "rep_chats")
    # Arrival in file order, in three files; the first two land before the stop.
    parts = [raw.where((F.col("row_no") % 3) == i) for i in range(3)]
    state_dir = os.path.join(work, "state")

    def run_once():
        chats = S.read_stream(spark, incoming, "rep_chats", max_files_per_trigger=1)
        key, aggs, rows = S.rep_chat_state(chats)
        q = S.run_keyed_state(rows, key, aggs, os.path.join(state_dir, "log"),
                              os.path.join(state_dir, "checkpoint"))
        q.awaitTermination()
        return S.current_state(spark, os.path.join(state_dir, "log"), key, S.REP_CHAT_STATE)

    for i in range(2):
        parts[i].write.parquet(os.path.join(incoming, f"part{i}"))
    # Files are picked up from the folder itself, one per trigger.
    for i in range(2):
        for f in os.listdir(os.path.join(incoming, f"part{i}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(incoming, f"part{i}", f), os.path.join(incoming, f"{i}-{f}"))
    first = run_once()
    assert first.count() > 0
    parts[2].write.parquet(os.path.join(work, "late"))
    for f in os.listdir(os.path.join(work, "late")):
        if f.endswith(".parquet"):
            os.rename(os.path.join(work, "late", f), os.path.join(incoming, f"2-{f}"))
    final = run_once()
    batch = rep_chat_figures(read_canonical(spark, sf_dir, "rep_chats")).select(
        "rep_id", F.col("unread_count").alias("unread_total"),
        F.col("reader_id").alias("last_reader"), "last_chat_at")
    assert as_bag(spark_rows(final)) == as_bag(spark_rows(batch))


def _land(spark, df, incoming, tag):
    """Writes ``df`` as Parquet files directly into the watched folder."""
    staging = tempfile.mkdtemp(prefix="outreach-landing-")
    df.write.mode("overwrite").parquet(staging)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staging, f), os.path.join(incoming, f"{tag}-{f}"))


def test_doctor_contact_state_resumes(spark, sf_dir):
    from outreach.plans.doctors import latest_doctor_activity

    work = tempfile.mkdtemp(prefix="outreach-stream-")
    chats_in, meets_in = os.path.join(work, "chats"), os.path.join(work, "meets")
    os.makedirs(chats_in)
    os.makedirs(meets_in)
    chats = read_raw(spark, sf_dir, "doctor_chats")
    meets = read_raw(spark, sf_dir, "meeting_requests")
    state = os.path.join(work, "state")

    def run_once():
        key, aggs, rows = S.doctor_contact_state(
            S.read_stream(spark, chats_in, "doctor_chats", 1),
            S.read_stream(spark, meets_in, "meeting_requests", 1))
        S.run_keyed_state(rows, key, aggs, os.path.join(state, "log"),
                          os.path.join(state, "checkpoint")).awaitTermination()
        return S.current_state(spark, os.path.join(state, "log"), key, S.DOCTOR_CONTACT_STATE)

    _land(spark, chats.where(F.col("message_id") % 2 == 0), chats_in, "a")
    _land(spark, meets.where(F.col("request_id") % 2 == 0), meets_in, "a")
    run_once()
    _land(spark, chats.where(F.col("message_id") % 2 == 1), chats_in, "b")
    _land(spark, meets.where(F.col("request_id") % 2 == 1), meets_in, "b")
    # Repeated rows arriving again change nothing.
    _land(spark, chats.limit(50), chats_in, "c")
    final = run_once()
    canon_chats = read_canonical(spark, sf_dir, "doctor_chats")
    canon_meets = read_canonical(spark, sf_dir, "meeting_requests")
    keys = canon_chats.select("doctor_id").union(canon_meets.select("doctor_id")) \
        .where(F.col("doctor_id").isNotNull()).distinct()
    batch = keys.join(latest_doctor_activity(canon_chats, canon_meets), "doctor_id", "left")
    assert as_bag(spark_rows(final)) == as_bag(spark_rows(batch))


def test_contact_log_stream_equals_batch(spark, sf_dir):
    from outreach.plans.targets import recent_contacts

    work = tempfile.mkdtemp(prefix="outreach-stream-")
    incoming = os.path.join(work, "log")
    os.makedirs(incoming)
    log = read_raw(spark, sf_dir, "contact_log")
    state = os.path.join(work, "state")

    def run_once():
        key, aggs, rows = S.contact_log_state(S.read_stream(spark, incoming, "contact_log", 1))
        S.run_keyed_state(rows, key, aggs, os.path.join(state, "log"),
                          os.path.join(state, "checkpoint")).awaitTermination()
        return S.current_state(spark, os.path.join(state, "log"), key, ("log_rows",))

    # Part of the log arrives first; then the whole log again, so every earlier row repeats.
    _land(spark, log.where(F.length(F.coalesce("sent_at", F.lit(""))) % 2 == 0), incoming, "a")
    run_once()
    _land(spark, log, incoming, "b")
    contacts = run_once()
    for days in (-20, 0, 20, 44):
        settings = dataclasses.replace(DEFAULT, as_of=DEFAULT.as_of + dt.timedelta(days))
        batch = recent_contacts(read_canonical(spark, sf_dir, "contact_log"), settings)
        assert as_bag(spark_rows(S.suppressed_reps(contacts, settings))) == \
            as_bag(spark_rows(batch))


def test_missing_contact_log_suppresses_nobody(spark, tmp_path):
    assert streams.contact_log_stream(spark, str(tmp_path)).count() == 0


def test_compacted_state_equals_full_log(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="outreach-stream-")
    incoming = os.path.join(work, "log")
    os.makedirs(incoming)
    chats = read_raw(spark, sf_dir, "rep_chats")
    state = os.path.join(work, "state")
    log_path = os.path.join(state, "log")

    def run_once():
        key, aggs, rows = S.rep_chat_state(S.read_stream(spark, incoming, "rep_chats", 1))
        S.run_keyed_state(rows, key, aggs, log_path,
                          os.path.join(state, "checkpoint")).awaitTermination()

    _land(spark, chats.where(F.col("row_no") % 2 == 0), incoming, "a")
    run_once()
    before = as_bag(spark_rows(S.current_state(spark, log_path, "rep_id", S.REP_CHAT_STATE)))
    upto = S.compact_state(spark, log_path, "rep_id", S.REP_CHAT_STATE)
    assert S.compact_state(spark, log_path, "rep_id", S.REP_CHAT_STATE) == upto
    assert as_bag(spark_rows(S.current_state(spark, log_path, "rep_id",
                                             S.REP_CHAT_STATE))) == before
    _land(spark, chats.where(F.col("row_no") % 2 == 1), incoming, "b")
    run_once()
    final = S.current_state(spark, log_path, "rep_id", S.REP_CHAT_STATE)
    assert spark.read.parquet(log_path).agg(F.max("batch_id")).first()[0] > upto
    batch = rep_chat_figures(read_canonical(spark, sf_dir, "rep_chats")).select(
        "rep_id", F.col("unread_count").alias("unread_total"),
        F.col("reader_id").alias("last_reader"), "last_chat_at")
    assert as_bag(spark_rows(final)) == as_bag(spark_rows(batch))


def _alerts(spark, folder, state_dir, as_of=dt.date(2025, 4, 1)):
    df = streams.chat_stall_alert_stream(spark, folder, state_dir, DEFAULT.with_as_of(as_of))
    return sorted((r.rep_id, r.chat_at.day, r.alert_date, r.resumed_at and r.resumed_at.day)
                  for r in df.collect())


def test_late_chats_withdraw_alerts_and_later_ones_end_them(spark, tmp_path):
    """Chats made up for the test arrive in three steps, each read by a restarted stream."""
    incoming, state_dir = str(tmp_path / "rep_chats.parquet"), str(tmp_path / "state")
    os.mkdir(incoming)

    def march(day, hour=9):
        return dt.datetime(2025, 3, day, hour)

    _land(spark, frame(spark, "rep_chats", [
        rep_chat(1, "7", march(10)), rep_chat(2, " 7 ", march(10, 8), "D1"),
        rep_chat(3, "8", march(20), "　"), rep_chat(4, "9", march(28)), rep_chat(5, None, march(1)),
        rep_chat(6, "8", None, "D2")]), incoming, "a")
    raised = [("8", 20, dt.date(2025, 3, 25), None)]
    assert _alerts(spark, str(tmp_path), state_dir) == raised
    assert _alerts(spark, str(tmp_path), state_dir) == raised
    assert _alerts(spark, str(tmp_path), state_dir, dt.date(2025, 4, 2)) == [
        *raised, ("9", 28, dt.date(2025, 4, 2), None)]
    _land(spark, frame(spark, "rep_chats", [
        rep_chat(7, "8", march(25), "D3"), rep_chat(8, "7", march(9), " ")]), incoming, "b")
    assert _alerts(spark, str(tmp_path), state_dir) == [
        ("7", 10, dt.date(2025, 3, 15), None), ("8", 20, dt.date(2025, 3, 25), 25)]
    _land(spark, frame(spark, "rep_chats", [rep_chat(9, "8", march(24), "D3")]), incoming, "c")
    assert _alerts(spark, str(tmp_path), state_dir) == [("7", 10, dt.date(2025, 3, 15), None)]
