"""Replayed reports against the daily chain run on inputs cut off before the day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from outreach.functions.dates import parse_mixed_timestamp, parse_timestamp, to_day
from outreach.jobs import follow_up
from outreach.plans.chain import Chain
from outreach.rules import DEFAULT
from outreach.schemas import INPUT_NAMES
from outreach.session import materialize
from outreach.sources.sinks import read_table
from outreach.sources.tables import Inputs, read_canonical
from tests.bags import as_bag, spark_rows


def _inputs_before(spark, folder: str, day: dt.date) -> Inputs:
    times = {"plan_purchases": parse_timestamp("purchased_at"),
             "meeting_requests": F.col("requested_at"), "doctor_chats": F.col("updated_at"),
             "rep_chats": F.col("updated_at"), "contact_log": parse_mixed_timestamp("sent_at")}

    def cut(name: str):
        table = read_canonical(spark, folder, name)
        if name not in times:
            return table
        on = to_day(times[name])
        return table.where(on.isNull() | (on < F.lit(day)))

    return Inputs(**{name: cut(name) for name in INPUT_NAMES})


@pytest.mark.slow
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replayed_days_equal_the_chain_of_each_day(spark, data_root, tmp_path, folder):
    folder = str(data_root / folder)
    replayed = materialize(follow_up.report_backfill(spark, folder, target=str(tmp_path)), "replayed")
    listed = follow_up.active_doctor_history(spark, folder).collect()
    coverage = {(r.rep_id, r.hospital_id) for r in
                Chain(Inputs.load(spark, folder)).hospital_coverage.collect()}
    days = sorted(r.run_date for r in replayed.select("run_date").distinct().collect())
    assert all(d.weekday() < 5 for d in days)
    for day in {days[0], days[len(days) // 2], days[-1], dt.date(2025, 4, 1), dt.date(2025, 3, 17)}:
        chain = Chain(_inputs_before(spark, folder, day), DEFAULT.with_as_of(day), materialize)
        export = max((r.export_date for r in listed if r.export_date < day), default=None)
        doctors = {r.hospital_id: r.active_doctors for r in listed if r.export_date == export}
        want = set()
        for t in chain.target_list.collect():
            case1 = doctors.get(t.hospital_id, 0) > 0
            case2 = any(rep == t.rep_id and h in doctors and h != t.hospital_id for rep, h in coverage)
            pattern = {(True, True): DEFAULT.pattern_both, (True, False): DEFAULT.pattern_case1,
                       (False, True): DEFAULT.pattern_case2}.get((case1, case2), DEFAULT.pattern_none)
            want.add((day, t.rep_id, t.hospital_id, t.purchase_date, t.stall_reason, pattern))
        assert as_bag(spark_rows(replayed.where(F.col("run_date") == F.lit(day)))) == as_bag(want)


@pytest.mark.slow
def test_replaying_some_days_keeps_the_others(spark, sf_dir, tmp_path):
    target = str(tmp_path / "reports")
    first = follow_up.report_backfill(spark, sf_dir, dt.date(2025, 3, 3), dt.date(2025, 3, 14), target)
    before = as_bag(spark_rows(first))
    again = follow_up.report_backfill(spark, sf_dir, dt.date(2025, 3, 13), dt.date(2025, 3, 18), target)
    stored = as_bag(spark_rows(read_table(spark, target)))
    assert before and before <= stored
    assert stored == before | as_bag(spark_rows(again))
