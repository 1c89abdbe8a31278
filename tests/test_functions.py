"""Column functions on small built rows, including odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from outreach.functions import (
    age_in_days,
    in_month_window,
    is_blank,
    is_present,
    labels_of_true_rules,
    normalize_id,
    null_tokens_to_null,
    parse_mixed_timestamp,
    parse_timestamp,
    render_as_text,
)

T = dt.datetime


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_id_strips_unicode_white_space(spark):
    values = [" 12\t", "　12　", "007", "7", "  ", "", None, "a b", " x "]
    assert one_col(spark, values, normalize_id) == [
        "12", "12", "007", "7", None, None, None, "a b", "x"]


def test_normalize_id_is_idempotent(spark):
    values = [" 1 ", "\t　", "x"]
    once = one_col(spark, values, normalize_id)
    assert one_col(spark, once, normalize_id) == once


def test_null_tokens_are_exact(spark):
    values = ["NA", " NA", "null", "NULL", "Null", "", " ", "N/A", "#N/A", "x", None]
    assert one_col(spark, values, null_tokens_to_null) == [
        None, " NA", None, None, "Null", None, " ", None, None, "x", None]


def test_presence_of_cancellation_text(spark):
    values = ["2024-01-01", " ", "", "NA", None, "junk"]
    assert one_col(spark, values, is_present) == [True, True, False, False, False, True]


def test_blank_predicate(spark):
    values = [None, "", " ", "　", "\t", "NA", "null", "d1"]
    assert one_col(spark, values, is_blank) == [True, True, True, True, True, False, False, False]


def test_strict_timestamp(spark):
    values = ["2025-03-05 10:11:12", "2025-03-05", " 2025-03-05 ", "2025-3-5", "2025-02-30",
              "2025/03/05", "2025-13-01 00:00:00", "", None, "済"]
    assert one_col(spark, values, parse_timestamp) == [
        T(2025, 3, 5, 10, 11, 12), T(2025, 3, 5), T(2025, 3, 5), None, None, None, None,
        None, None, None]


def test_mixed_timestamp(spark):
    values = ["2025-03-17T04:56:33+09:00", "2025/1/18", "2025/02/20 20:12", "2025-02-31",
              "昨日", "", None, "2025-03-05 10:00:00.5", "2025-03-05Z", "2025-03/05"]
    assert one_col(spark, values, parse_mixed_timestamp) == [
        T(2025, 3, 17, 4, 56, 33), T(2025, 1, 18), T(2025, 2, 20, 20, 12), None, None, None,
        None, T(2025, 3, 5, 10, 0, 0, 500000), T(2025, 3, 5), None]


@pytest.mark.parametrize("as_of,values,expected", [
    (dt.date(2025, 4, 1),
     [T(2025, 2, 28, 23, 59, 59), T(2025, 3, 1), T(2025, 4, 1), T(2025, 4, 1, 0, 0, 1), None],
     [False, True, True, False, False]),
    (dt.date(2024, 3, 31), [T(2024, 2, 28, 23, 59), T(2024, 2, 29)], [False, True]),
])
def test_month_window(spark, as_of, values, expected):
    assert one_col(spark, values, lambda c: in_month_window(c, as_of), "timestamp_ntz") == expected


def test_age_in_days_ignores_time_of_day(spark):
    values = [T(2025, 3, 27, 0, 0), T(2025, 3, 26, 23, 59), T(2025, 4, 3), None]
    ages = one_col(spark, values, lambda c: age_in_days(c, dt.date(2025, 4, 1)), "timestamp_ntz")
    assert ages == [5, 6, -2, None]


def test_reason_labels(spark):
    df = spark.createDataFrame([(True, True), (True, False), (False, True), (False, False),
                                (None, True)], "a boolean, b boolean")
    got = [r[0] for r in df.select(labels_of_true_rules(
        [(F.col("a"), "メッセージ"), (F.col("b"), "面会")])).collect()]
    assert got == ["メッセージ・面会", "メッセージ", "面会", "", "面会"]


def test_render_as_text(spark):
    df = spark.createDataFrame(
        [(3, None, True, dt.date(2025, 3, 1), T(2025, 3, 1, 4, 5, 6), " x ")],
        "n bigint, m bigint, b boolean, d date, t timestamp_ntz, s string")
    assert tuple(render_as_text(df).first()) == (
        "3", "", "True", "2025-03-01", "2025-03-01 04:05:06", " x ")


def test_session_time_zone_does_not_matter(spark):
    values = ["2025-03-31 23:30:00"]
    before = one_col(spark, values, lambda c: parse_timestamp(c).cast("date"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = one_col(spark, values, lambda c: parse_timestamp(c).cast("date"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == [dt.date(2025, 3, 31)]
