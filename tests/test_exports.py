"""Inputs read from CSV exports, on small files made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Observation

from outreach.jobs.run import chat_export_load
from outreach.sources.exports import read_export
from outreach.sources.sinks import read_table


def test_lines_keep_their_order_text_and_types(spark, tmp_path):
    (tmp_path / "mr_chat_status.csv").write_text(
        'Updated Date,送信者ID,既読者ID,未読のメッセージ数\n'
        '2025-03-01 10:00:00,R1,"a\n""b"", c",3\n'
        'soon, R2 , ,many\n'
        ',NULL,,\n', encoding="utf-8")
    rows = read_export(spark, str(tmp_path), "rep_chats").orderBy("row_no").collect()
    assert [(r.rep_id, r.reader_id, r.unread_count, r.updated_at) for r in rows] == [
        ("R1", 'a\n"b", c', 3, dt.datetime(2025, 3, 1, 10)), (" R2 ", " ", None, None),
        (None, None, None, None)]


def test_lines_of_a_large_file_keep_their_order(spark, tmp_path, monkeypatch):
    """Blocks of 200 bytes, read by tasks of their own, over chats of which some hold line breaks."""
    readers = ['"a\n""b"""' if i % 3 else "" for i in range(80)]
    (tmp_path / "mr_chat_status.csv").write_text(
        "送信者ID,既読者ID,未読のメッセージ数\n" + "".join(f"R{i},{r},{i}\n" for i, r in enumerate(readers)),
        encoding="utf-8")
    monkeypatch.setattr("outreach.sources.files.BLOCK_BYTES", 200)
    rows = read_export(spark, str(tmp_path), "rep_chats")
    assert rows.rdd.getNumPartitions() > 4
    assert [(r.rep_id, r.reader_id, r.unread_count) for r in rows.orderBy("row_no").collect()] == [
        (f"R{i}", 'a\n"b"' if i % 3 else None, i) for i in range(80)]


def test_large_shards_are_read_in_blocks(spark, tmp_path, monkeypatch):
    for year in (2024, 2025):
        (tmp_path / f"handlingHospital_{year}.csv").write_text(
            "officeuserid,officeid\n" + "".join(f'R{i},"H\n{year}"\n' for i in range(80)), encoding="utf-8")
    monkeypatch.setattr("outreach.sources.files.BLOCK_BYTES", 200)
    rows = read_export(spark, str(tmp_path), "hospital_assignments")
    assert rows.rdd.getNumPartitions() > 8
    assert sorted((r.source_file, r.rep_id, r.hospital_id) for r in rows.collect()) == sorted(
        (f"handlingHospital_{year}.csv", f"R{i}", f"H\n{year}") for year in (2024, 2025) for i in range(80))


def test_missing_required_file_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Dr_active_user.csv"):
        read_export(spark, str(tmp_path), "doctor_users")


def test_missing_or_short_contact_log_is_empty(spark, tmp_path):
    assert read_export(spark, str(tmp_path), "contact_log").count() == 0
    (tmp_path / "Log.csv").write_text("officeuserid\nR1\n", encoding="utf-8")
    assert read_export(spark, str(tmp_path), "contact_log").count() == 0


def test_contact_log_id_header_in_any_case(spark, tmp_path):
    (tmp_path / "Log.csv").write_text(" OfficeUserID ,送信日時\nR1,2025/3/1 9:05\n",
                                      encoding="utf-8")
    rows = read_export(spark, str(tmp_path), "contact_log").collect()
    assert [(r.rep_id, r.sent_at) for r in rows] == [("R1", "2025/3/1 9:05")]


HEADER = "Updated Date,送信者ID,既読者ID,未読のメッセージ数,message_id\n"


def _numbered(folder, **files):
    for number, lines in files.items():
        (folder / f"rep_chats{number}.csv").write_text(lines, encoding="utf-8")


def test_numbered_files_keep_the_order_of_the_export(spark, tmp_path):
    line = "2025-03-01 10:00:00,R{0},,1,{0}\n"
    files = {f"_{n}": HEADER + line.format(n) for n in range(1, 12)}
    files["_2"] = ("message_id,送信者ID,Updated Date,既読者ID\n"  # other columns in another order
                   '2," R2 ",2025-02-30 00:00:00,NA\n21,"a\n""b""",,NA\n')
    files["_3"] = HEADER
    files["_4"] = HEADER + "2025-03-01 10:00:00,R4\n" + line.format(4)
    _numbered(tmp_path, **files)
    target = str(tmp_path / "out" / "chats")
    rows = chat_export_load(spark, str(tmp_path), target).orderBy("record_no").collect()
    assert [(r.record_no, r.message_id) for r in rows] == [
        (1, 1), (3, 21), (5, 4), (6, 5), (7, 6), (8, 7), (9, 8), (10, 9), (11, 10), (12, 11)]
    assert (rows[1].rep_id, rows[1].reader_id, rows[1].updated_at) == ('a\n"b"', "NA", None)
    aside = read_table(spark, f"{target}_set_aside").orderBy("record_no").collect()
    assert [(r.file_name, r.record_no, r.misfits) for r in aside] == [
        ("rep_chats_2.csv", 2, ["updated_at"]), ("rep_chats_4.csv", 4, ["number of fields"])]
    assert (aside[0].raw_values.rep_id, aside[0].raw_values.updated_at) == (" R2 ", "2025-02-30 00:00:00")
    assert aside[1].broken_record == "2025-03-01 10:00:00,R4"
    counts = {r.file_name: (r.loaded, r.set_aside) for r in read_table(spark, f"{target}_files").collect()}
    assert counts["rep_chats_2.csv"] == (1, 1) and counts["rep_chats_3.csv"] == (0, 0)
    assert len(counts) == 11


def test_gap_in_the_numbers_is_named_and_the_table_stays(spark, tmp_path):
    target = str(tmp_path / "out" / "chats")
    _numbered(tmp_path, _1=HEADER + "2025-03-01,R1,,1,1\n")
    chat_export_load(spark, str(tmp_path), target)
    _numbered(tmp_path, _3=HEADER)
    with pytest.raises(FileNotFoundError, match="rep_chats_2.csv"):
        chat_export_load(spark, str(tmp_path), target)
    assert read_table(spark, target).count() == 1


def test_input_from_numbered_files_counts_its_misfits(spark, tmp_path):
    for n in (1, 2):
        (tmp_path / f"mr_chat_status_{n}.csv").write_text(
            HEADER + f"soon,R{n},,NA,{n}\n2025-03-01,R{n},,many,{n}\n", encoding="utf-8")
    misfits = Observation("misfits")
    rows = read_export(spark, str(tmp_path), "rep_chats", misfits=misfits).collect()
    assert sorted((r.row_no, r.rep_id) for r in rows) == [(1, "R1"), (2, "R1"), (3, "R2"), (4, "R2")]
    assert misfits.get == {"message_id": 0, "unread_count": 2, "updated_at": 2}
