"""History and outcome plans on a few hand-written rows, made up for the tests."""

import datetime as dt

from outreach.plans import history
from outreach.schemas import HISTORY_SCHEMAS
from tests.builders import T, make_inputs, meeting, rep_chat


def _log(rep_id, sent_at):
    return {"rep_id": rep_id, "sent_at": sent_at}


def test_contact_belongs_to_the_latest_run_before_it(spark):
    runs = [(1, T(2025, 3, 3, 9), "7"), (2, T(2025, 3, 3, 15), " 7 "), (3, T(2025, 3, 10, 9), "7"),
            (4, T(2025, 3, 10, 9), "7"), (5, None, "7"), (6, T(2025, 3, 3, 9), None)]
    archive = spark.createDataFrame([(*r, *[None] * 5) for r in runs],
                                    HISTORY_SCHEMAS["report_archive"])
    log = make_inputs(spark, contact_log=[
        _log("7", "2025/3/9"), _log("7", "2025/3/9"), _log("7", "2025-03-01"),
        _log("7", "junk"), _log(None, "2025-03-11")]).contact_log
    rows = history.rep_outreach_history(archive, log).orderBy("run_at").collect()
    assert [tuple(r) for r in rows] == [("7", T(2025, 3, 3, 9), 1, False),
                                        ("7", T(2025, 3, 3, 15), 2, True),
                                        ("7", T(2025, 3, 10, 9), 3, False)]


def test_outcomes_leave_out_the_day_itself_and_the_31st(spark):
    inputs = make_inputs(
        spark, contact_log=[_log("7", "2025-02-15"), _log("8", "2025-03-31")],
        meeting_requests=[meeting("7", "1", "FIXED", "MR", T(2025, 2, d)) for d in (14, 15, 16)]
        + [meeting("7", "1", "FIXED", "MR", T(2025, 3, 17, 23)),
           meeting("7", "1", "CANCELED", "MR", T(2025, 3, 18)),
           meeting("7", "1", None, "MR", T(2025, 2, 16))],
        rep_chats=[rep_chat(1, "7", T(2025, 1, 16), "5"), rep_chat(2, "7", T(2025, 1, 15), "5"),
                   rep_chat(3, "7", T(2025, 2, 1), "　"), rep_chat(4, "7", None, "5")])
    got = history.contact_outcomes(inputs.contact_log, inputs.meeting_requests, inputs.rep_chats)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("7", dt.date(2025, 2, 15), 1, 2, 1, 0, 30), ("8", dt.date(2025, 3, 31), 0, 0, 0, 0, 1)]


def test_no_exports_give_no_history(spark):
    inputs = make_inputs(spark)
    exports = spark.createDataFrame([], HISTORY_SCHEMAS["doctor_exports"])
    assert history.active_doctor_history(exports, inputs.doctor_chats,
                                         inputs.meeting_requests).isEmpty()


def test_only_the_latest_move_counts(spark):
    rows = [(1, T(2025, 1, 1), " 5 ", "A", "H1"), (2, T(2025, 1, 8), "5", "A", "H2"),
            (3, T(2025, 1, 9), "5", "A", " "), (4, T(2025, 1, 15), "5", "A", "H1"),
            (5, T(2025, 1, 15), "5", "A", "H3"), (6, T(2025, 1, 22), "5", "A", "H3"),
            (7, T(2025, 1, 1), "6", "A", "H1"), (8, T(2025, 1, 2), "6", "Test", "H2"),
            (9, T(2025, 1, 1), "8", "A", "H1"), (10, None, "8", "A", "H2")]
    exports = spark.createDataFrame([(n, t, doctor, name, h, None, None) for n, t, doctor, name, h in rows],
                                    HISTORY_SCHEMAS["doctor_exports"])
    moved = history.moved_doctors(exports)
    assert [tuple(r) for r in moved.collect()] == [("5", "H1", "H3", dt.date(2025, 1, 15))]
    inputs = make_inputs(
        spark, meeting_requests=[meeting("7", "5", " FIXED ", "DR", None), meeting("7", "5", "NEW", "MR", None),
                                 meeting(None, "5", "FIXED", "MR", None)],
        rep_chats=[rep_chat(1, "7", None, " 5"), rep_chat(2, "9", None, "5"), rep_chat(3, "9", None, "6")])
    pairs = spark.createDataFrame([("7", "H3"), ("7", "H3"), ("9", "H1"), (None, "H3")],
                                  "rep_id string, hospital_id string")
    leads = history.moved_doctor_leads(moved, inputs.meeting_requests, inputs.rep_chats, pairs,
                                       pairs.where("rep_id = '9'"))
    assert sorted(tuple(r)[0:1] + tuple(r)[5:] for r in leads.collect()) == [
        ("7", 1, 1, True, False), ("9", 0, 1, False, False)]
