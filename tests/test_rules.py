"""Business rules of the chain on small built inputs (all values made up for the tests)."""

import datetime as dt

from outreach.plans.chain import Chain
from outreach.rules import DEFAULT
from tests.builders import (
    D, T, assignment, doctor, make_inputs, meeting, purchase, rep, rep_chat,
)


def buyer_setup(rep_id="R1", purchased_at="2025-03-20 10:00:00", hospitals=("H1", "H2")):
    return dict(
        rep_roster=[rep(rep_id)],
        hospital_assignments=[assignment(rep_id, h) for h in hospitals],
        plan_purchases=[purchase(rep_id, hospitals[0], purchased_at)],
    )


def test_cancellation_needs_both_fields(spark):
    inputs = make_inputs(spark, plan_purchases=[
        purchase("A", "H", "2025-03-20", None, None),
        purchase("B", "H", "2025-03-20", "2025-01-01", None),
        purchase("C", "H", "2025-03-20", "2025-01-01", "2025-01-02"),
        purchase("D", "H", "2025-03-20", "junk", "済"),
        purchase("E", "H", "2025-03-20", " ", "NA"),
    ])
    kept = sorted(r.rep_id for r in Chain(inputs).purchase_labels.collect())
    assert kept == ["A", "B", "E"]


def test_contract_count_counts_live_rows_of_any_date(spark):
    inputs = make_inputs(spark, plan_purchases=[
        purchase("A", "H1", "2025-03-20"), purchase("A", "H2", "2024-05-01"),
        purchase("B", "H1", "2025-03-20"), purchase("B", "H2", "2024-05-01", "x", "y"),
        purchase(None, "H1", "2025-03-20"), purchase(" ", "H1", "2025-03-20"),
    ])
    rows = Chain(inputs).purchase_labels.collect()
    counts = {(r.rep_id, r.hospital_id): r.contract_count for r in rows}
    assert counts[("A", "H1")] == 2 and counts[("B", "H1")] == 1
    assert [r.contract_count for r in rows if r.rep_id is None] == [None, None]


def test_new_buyer_age_boundary_and_hospital_count(spark):
    inputs = make_inputs(spark, rep_roster=[rep("A"), rep("B"), rep("C")],
                         hospital_assignments=[assignment("A", "H1"), assignment("A", "H2"),
                                               assignment("B", "H1"), assignment("B", "H2"),
                                               assignment("C", "H1"), assignment("C", "H1")],
                         plan_purchases=[purchase("A", "H1", "2025-03-17 00:00:00"),
                                         purchase("B", "H1", "2025-03-16 23:59:59"),
                                         purchase("C", "H1", "2025-03-20")])
    got = [(r.rep_id, r.purchase_date) for r in Chain(inputs).new_buyers.collect()]
    assert got == [("A", D(2025, 3, 17))]


def test_rep_in_two_shards_gives_two_rows(spark):
    setup = buyer_setup()
    setup["rep_roster"] = [rep("R1"), rep("R1", "pr_registration_officeusers_2025.csv"),
                           rep("R1", "pr_registration_officeusers_2024_old.csv")]
    assert Chain(make_inputs(spark, **setup)).new_buyers.count() == 2


def test_meeting_counts_use_rep_requests_only(spark):
    setup = buyer_setup()
    setup["meeting_requests"] = [
        meeting("R1", "D1", "FIXED", "MR", T(2025, 3, 1)),
        meeting("R1", "D1", "CANCELED", " MR", T(2025, 3, 2)),
        meeting("R1", "D1", "NEW", "MR", T(2025, 3, 3)),
        meeting("R1", "D1", "NEW", "DR", T(2025, 3, 30)),
        meeting("R1", "D1", "fixed", "MR", T(2025, 3, 4)),
        meeting("R1", "D1", "NEW", "mr", T(2025, 3, 29)),
    ]
    row = Chain(make_inputs(spark, **setup)).rep_engagement.first()
    assert (row.fixed_count, row.new_count, row.last_request_at) == (2, 1, T(2025, 3, 3))


def test_reader_is_last_non_null_in_file_order(spark):
    setup = buyer_setup()
    setup["rep_chats"] = [rep_chat(1, "R1", T(2025, 3, 1), "doc1", None),
                          rep_chat(2, "R1", T(2025, 3, 2), None, None),
                          rep_chat(3, "R1", T(2025, 3, 3), "NA", None)]
    row = Chain(make_inputs(spark, **setup)).rep_engagement.first()
    assert (row.reader_id, row.unread_count) == ("doc1", 0)
    setup["rep_chats"].append(rep_chat(4, "R1", T(2025, 2, 1), " ", 3))
    row = Chain(make_inputs(spark, **setup)).rep_engagement.first()
    assert (row.reader_id, row.unread_count, row.last_chat_at) == (" ", 3, T(2025, 3, 3))


def test_no_chats_gives_null_figures(spark):
    row = Chain(make_inputs(spark, **buyer_setup())).rep_engagement.first()
    assert (row.unread_count, row.reader_id, row.last_chat_at) == (None, None, None)
    assert (row.fixed_count, row.new_count) == (0, 0)


def test_chat_stall_boundary(spark):
    for chat_at, stalled in ((T(2025, 3, 27, 23, 59), True), (T(2025, 3, 28, 0, 0), False)):
        setup = buyer_setup()
        setup["rep_chats"] = [rep_chat(1, "R1", chat_at, "　")]
        rows = Chain(make_inputs(spark, **setup)).stalled_reps.collect()
        assert bool(rows) == stalled
        if rows:
            assert rows[0].stall_reason == "メッセージ"


def test_meeting_stall_uses_latest_open_request(spark):
    setup = buyer_setup()
    setup["meeting_requests"] = [meeting("R1", "D1", "NEW", "MR", T(2025, 3, 10)),
                                 meeting("R1", "D1", "NEW", "MR", T(2025, 3, 30))]
    assert Chain(make_inputs(spark, **setup)).stalled_reps.count() == 0
    setup["meeting_requests"] = setup["meeting_requests"][:1]
    setup["rep_chats"] = [rep_chat(1, "R1", T(2025, 3, 1), None)]
    row = Chain(make_inputs(spark, **setup)).stalled_reps.first()
    assert row.stall_reason == "メッセージ・面会"


def test_suppression_window(spark):
    log = [{"rep_id": r, "sent_at": s} for r, s in (
        ("A", "2025-03-01"), ("B", "2025/3/2"), ("C", "2025-04-01 23:00:00"), ("D", "2025-04-02"),
        ("E", "送信済み"), (" F\t", "2025-03-20T10:00:00+09:00"), ("", "2025-03-20"),
        ("G", None))]
    got = sorted(r.rep_id for r in Chain(make_inputs(spark, contact_log=log))
                 .recent_contacts.collect())
    assert got == ["B", "C", "F"]


def test_suppressed_rep_is_not_a_target(spark):
    setup = buyer_setup()
    setup["rep_chats"] = [rep_chat(1, "R1", T(2025, 3, 1), None)]
    assert Chain(make_inputs(spark, **setup)).target_list.count() == 1
    setup["contact_log"] = [{"rep_id": "R1 ", "sent_at": "2025/03/25 10:00"}]
    assert Chain(make_inputs(spark, **setup)).target_list.count() == 0


def test_active_doctor_rules(spark):
    docs = [doctor(1, "A", "H", last_access_at=T(2025, 3, 24, 23, 59)),
            doctor(2, "B", "H", last_access_at=T(2025, 3, 25)),
            doctor(3, "C", "H", last_access_at=T(2025, 4, 5)),
            doctor(4, "D", "H", hospital_name="Dr.NEXA clinic"),
            doctor(5, "E", "H", hospital_name="dr.nexa clinic"),
            doctor(6, "F", "H", hospital_name="テスト病院"),
            doctor(7, "G", "H", hospital_name=None),
            doctor(8, "I", "H", doctor_name="Contestant"),
            doctor(9, "J", "H", doctor_name=None),
            doctor(10, "K", "H", last_access_at=None)]
    chats = [{"message_id": i, "doctor_id": d["doctor_id"], "updated_at": T(2024, 5, 1)}
             for i, d in enumerate(docs)]
    got = sorted(r.doctor_id for r in Chain(make_inputs(spark, doctor_users=docs,
                                                        doctor_chats=chats))
                 .active_doctors.collect())
    assert got == ["B", "C", "E", "G", "J"]


def test_enrichment_is_idempotent_and_replaces_stale_values(spark):
    docs = [dict(doctor(1, " D1", "H"), last_message_at=T(2020, 1, 1),
                 last_meeting_at=T(2020, 1, 1))]
    chats = [{"message_id": 1, "doctor_id": "D1\t", "updated_at": T(2025, 3, 1)}]
    inputs = make_inputs(spark, doctor_users=docs, doctor_chats=chats)
    once = Chain(inputs).doctor_enrichment
    row = once.first()
    assert (row.doctor_id, row.last_message_at, row.last_meeting_at) == (
        "D1", T(2025, 3, 1), None)
    again = Chain(make_inputs(spark, doctor_users=[r.asDict() for r in once.collect()],
                              doctor_chats=chats)).doctor_enrichment
    assert again.collect() == once.collect()


def report_setup():
    """Target R1 bought at H1 and covers H2..H5; doctors spread over those hospitals."""
    setup = buyer_setup(hospitals=("H1", "H9", "H10", "H3", "H4"))
    setup["rep_chats"] = [rep_chat(1, "R1", T(2025, 3, 1), None)]
    docs = []
    n = 0
    for h, k in (("H9", 2), ("H10", 2), ("H3", 5), ("H4", 1)):
        for _ in range(k):
            n += 1
            docs.append(doctor(n, f"D{n}", h, hospital_name=f"Name {h}"))
    setup["doctor_users"] = docs
    return setup


def test_suggestions_rank_by_rows_then_id_as_text(spark):
    row = Chain(make_inputs(spark, **report_setup())).hospital_suggestions.first()
    assert row.pattern == "Pattern Sα-2"
    assert row.suggested_ids == "H3, H10, H9"
    assert row.suggested_names == "Name H3, Name H10, Name H9"


def test_repeated_assignment_multiplies_rows(spark):
    setup = report_setup()
    setup["hospital_assignments"] += [assignment("R1", "H4")] * 4
    row = Chain(make_inputs(spark, **setup)).hospital_suggestions.first()
    assert row.suggested_ids == "H3, H4, H10"  # 5 rows each: the ID text breaks the tie
    setup["hospital_assignments"] += [assignment("R1", "H4")]
    row = Chain(make_inputs(spark, **setup)).hospital_suggestions.first()
    assert row.suggested_ids == "H4, H3, H10"


def test_null_named_first_doctor_gives_no_suggestion(spark):
    setup = buyer_setup(hospitals=("H1", "H2"))
    setup["rep_chats"] = [rep_chat(1, "R1", T(2025, 3, 1), None)]
    setup["doctor_users"] = [doctor(1, "D1", "H2", hospital_name=None,
                                    last_access_at=T(2020, 1, 1)),
                             doctor(2, "D2", "H2", hospital_name="Later name")]
    c = Chain(make_inputs(spark, **setup))
    row = c.hospital_suggestions.first()
    assert (row.pattern, row.suggested_names, row.suggested_ids) == ("Pattern Sα-2", "", "")
    assert {r.hospital_name for r in c.other_hospital_doctors.collect()} == {None}


def test_case1_only_and_neither(spark):
    setup = buyer_setup(hospitals=("H1", "H2"))
    setup["rep_chats"] = [rep_chat(1, "R1", T(2025, 3, 1), None)]
    setup["doctor_users"] = [doctor(1, "D1", "H1")]
    setup["doctor_chats"] = [{"message_id": 1, "doctor_id": "D1", "updated_at": T(2025, 3, 1)}]
    row = Chain(make_inputs(spark, **setup)).hospital_suggestions.first()
    assert (row.pattern, row.suggested_ids) == ("Pattern Sα-1", "")
    setup["doctor_users"] = []
    row = Chain(make_inputs(spark, **setup)).hospital_suggestions.first()
    assert row.pattern == "Pattern 0"


def test_empty_targets_give_typed_empty_report(spark):
    report = Chain(make_inputs(spark)).hospital_suggestions
    assert report.count() == 0
    assert [f.name for f in report.schema.fields][-3:] == [
        "pattern", "suggested_names", "suggested_ids"]


def test_padded_ids_match_but_digits_are_not_reformatted(spark):
    setup = buyer_setup(rep_id="007", hospitals=("H1", "H2"))
    setup["rep_roster"] = [rep("\t007　")]
    assert Chain(make_inputs(spark, **setup)).new_buyers.count() == 1
    setup["rep_roster"] = [rep("7")]
    assert Chain(make_inputs(spark, **setup)).new_buyers.count() == 0


def test_as_of_is_a_parameter(spark):
    setup = buyer_setup(purchased_at="2024-02-29 12:00:00")
    settings = DEFAULT.with_as_of(dt.date(2024, 3, 1))
    assert Chain(make_inputs(spark, **setup), settings).new_buyers.count() == 1
    assert Chain(make_inputs(spark, **setup)).new_buyers.count() == 0
