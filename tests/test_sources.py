"""File sources and sinks: round trips through files Spark writes to a fresh folder.

All file contents here are made up for the tests.
"""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from outreach.operators.ranking import global_rank
from outreach.operators.relational import drop_junk_columns
from outreach import session
from outreach.functions.render import render_as_text
from outreach.sources import files, sinks
from tests.bags import as_bag, spark_rows

HEADERS = {"officeUserId": "rep_id", "userName": "rep_name", "age": "age"}


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="outreach-test-")


def write(path, text, mode="w"):
    with open(path, mode, encoding=None if "b" in mode else "utf-8") as f:
        f.write(text)


def test_file_catalog_orders_by_name_without_cap(spark, folder):
    names = [f"pr_registration_officeusers_{1900 + i}.csv" for i in range(120)]
    for n in names + ["pr_registration_officeusers_2024_old.csv", "Copy of x.csv",
                      "pr_registration_officeusers_2024 (1).csv"]:
        write(os.path.join(folder, n), "officeUserId\n1\n")
    got = files.file_catalog(spark, folder, r"^pr_registration_officeusers_\d{4}\.csv$")
    rows = sorted((r.file_order, r.file_name) for r in got.collect())
    assert rows == list(enumerate(sorted(names), start=1))
    exact = files.file_catalog(spark, folder, exact_name="Copy of x.csv").collect()
    assert [(r.file_name, r.file_order) for r in exact] == [("Copy of x.csv", 1)]


def test_empty_or_missing_folder_lists_nothing(spark, folder):
    assert files.file_catalog(spark, folder).count() == 0
    assert files.list_files(spark, os.path.join(folder, "absent")).count() == 0


def test_shards_bind_by_header_and_skip_bad_files(spark, folder):
    write(os.path.join(folder, "pr_registration_officeusers_2023.csv"),
          'officeUserId,userName,age\n 1 ,"A, with comma",30\n2,,\n')
    write(os.path.join(folder, "pr_registration_officeusers_2024.csv"),
          'age,officeUserId,userName\n41,3,"say ""hi"""\n')
    write(os.path.join(folder, "pr_registration_officeusers_2020.csv"), "")
    write(os.path.join(folder, "pr_registration_officeusers_2019.csv"), bytes(range(256)), "wb")
    write(os.path.join(folder, "pr_registration_officeusers_2024_old.csv"),
          "officeUserId,userName,age\n9,old,1\n")
    scan = files.scan_shards(spark, folder, r"pr_registration_officeusers_\d{4}\.csv", HEADERS)
    rows = sorted(tuple(r) for r in scan.frame.collect())
    assert rows == [(" 1 ", "A, with comma", "30", "pr_registration_officeusers_2023.csv"),
                    ("2", None, None, "pr_registration_officeusers_2023.csv"),
                    ("3", 'say "hi"', "41", "pr_registration_officeusers_2024.csv")]
    assert {n for n, _ in scan.skipped} == {"pr_registration_officeusers_2019.csv",
                                            "pr_registration_officeusers_2020.csv"}


def test_no_shards_gives_typed_empty_frame(spark, folder):
    scan = files.scan_shards(spark, folder, r"x_\d{4}\.csv", HEADERS)
    assert scan.frame.count() == 0
    assert scan.frame.columns == ["rep_id", "rep_name", "age", "source_file"]


def test_named_file_is_required(spark, folder):
    write(os.path.join(folder, "pay.csv"), ",ユーザーID\n0,1\n1,2\n")
    df = files.read_named_csv(spark, folder, "pay.csv", {"ユーザーID": "rep_id"})
    assert df.columns == ["rep_id"] and sorted(r.rep_id for r in df.collect()) == ["1", "2"]
    with pytest.raises(FileNotFoundError, match="missing.csv"):
        files.read_named_csv(spark, folder, "missing.csv", {})


def test_multiline_csv_keeps_fields_whole(spark, folder):
    schema = "row_no bigint, note string, at timestamp_ntz"
    from pyspark.sql.types import _parse_datatype_string
    path = os.path.join(folder, "d.csv")
    write(path, 'row_no,note,at\n1,"line one\nline ""two"", end",2025-03-01 10:00:00\n'
                '2, padded ,\n3,"",2025-03-02 00:00:00\n')
    rows = files.read_multiline_csv(spark, path, _parse_datatype_string(schema)).collect()
    assert sorted(tuple(r) for r in rows) == [
        (1, 'line one\nline "two", end', dt.datetime(2025, 3, 1, 10)), (2, " padded ", None),
        (3, None, dt.datetime(2025, 3, 2))]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_blocks_of_a_large_file_give_the_records_of_the_whole(spark, folder, monkeypatch, end):
    """Blocks of 100 bytes begin inside fields, records and runs of quotes."""
    notes = ['a', '"b, c"', f'"two{end}lines"', '5" disc', '"say ""hi"", twice"', '""', '', ' "x" ',
             f'"{end}{end}"', f'"long{end}' + f'line, ""{end}' * 12 + '"', '"shut"early', '"""",""""']
    lines = [f"{i},{notes[i * 7 % 12]},{notes[i * 5 % 11]}" for i in range(60)]
    path = os.path.join(folder, "large file.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(end.join(["n,note,é", *lines[:30], "", *lines[30:], ""]))

    def read():
        return files.read_named_csv(spark, folder, "large file.csv", {}, multi_line=True)

    whole = [tuple(r)[:-1] for r in read().orderBy("record_no").collect()]
    monkeypatch.setattr(files, "BLOCK_BYTES", 100)
    blocks = read()
    assert [tuple(r)[:-1] for r in blocks.orderBy("record_no").collect()] == whole and len(whole) == 60
    assert end == "\r" or blocks.rdd.getNumPartitions() > 30


def test_optional_table(spark, folder):
    path = os.path.join(folder, "log")
    spark.createDataFrame([("1", "2025-03-01")], "` OfficeUserID ` string, `送信日時` string") \
        .write.parquet(path)
    got = files.read_optional_table(spark, path, "officeuserid", "送信日時").collect()
    assert [tuple(r) for r in got] == [("1", "2025-03-01")]
    assert files.read_optional_table(spark, path + "_absent", "officeuserid", "x").count() == 0
    assert files.read_optional_table(spark, path, "officeuserid", "absent").count() == 0


def test_junk_columns(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5, 6)],
                               "a int, `Unnamed: 0` int, `Column 12` int, `Column  3` int, "
                               "_c5 int, Column12b int")
    assert drop_junk_columns(df).columns == ["a", "Column12b"]


def test_a_new_table_version_replaces_the_old(spark, folder):
    target = os.path.join(folder, "t")
    old = sinks.write_table(spark.createDataFrame([(1, "x", 2)], "a int, b string, c int"), target)
    new = sinks.write_table(spark.createDataFrame([(5, "y")], "a bigint, b string"), target)
    assert new.columns == ["a", "b"] and [tuple(r) for r in new.collect()] == [(5, "y")]
    assert [tuple(r) for r in sinks.read_table(spark, target).collect()] == [(5, "y")]
    assert [tuple(r) for r in old.collect()] == [(1, "x", 2)]


def test_a_long_shard_header_keeps_its_rows(spark, folder):
    wide = ",".join(f"列{i}" for i in range(20_000))
    write(os.path.join(folder, "pr_registration_officeusers_2023.csv"),
          f"{wide},officeUserId,userName,age\n{',' * 20_000}1,A,30\n")
    scan = files.scan_shards(spark, folder, r"pr_registration_officeusers_\d{4}\.csv", HEADERS)
    assert [tuple(r)[:3] for r in scan.frame.collect()] == [("1", "A", "30")]


def test_a_cluster_needs_a_shared_folder():
    assert session.is_local("local[8]") and session.is_local("local")
    assert not session.is_local("local-cluster[3,2,1024]") and not session.is_local("yarn")


def test_exported_times_do_not_depend_on_the_time_zone(spark):
    """An hour that New York skipped."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.sql("select timestamp_ntz'2025-03-09 02:30:00.25' as t")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert render_as_text(times).first().t == "2025-03-09 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_writing_over_own_input_is_refused(spark, folder):
    target = os.path.join(folder, "t")
    spark.createDataFrame([(1,)], "a int").write.parquet(target)
    with pytest.raises(ValueError, match="refusing"):
        sinks.write_new_version(spark.read.parquet(target), target)


def test_column_writeback(spark):
    target = spark.createDataFrame([(1, " d1", "old"), (2, "d1", "old"), (3, "d2", "keep"),
                                    (4, None, "keep")], "row_no int, id string, v string")
    updates = spark.createDataFrame([("d1", None), ("d1", None), ("d3", "new")],
                                    "id string, v string")
    out = sinks.column_writeback(target, updates, "id", "v", key_of=F.btrim("id"))
    assert out.columns == target.columns
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, " d1", None), (2, "d1", None), (3, "d2", "keep"), (4, None, "keep")]
    clash = spark.createDataFrame([("d1", "a"), ("d1", "b")], "id string, v string")
    with pytest.raises(ValueError, match="conflicting"):
        sinks.column_writeback(target, clash, "id", "v")


def test_only_files_with_changed_rows_are_rewritten(spark, folder):
    """Ten files of ten rows; updates touch rows of two, and one repeats the value of a third."""
    source = os.path.join(folder, "a table")
    rows = spark.range(100, numPartitions=10).select("id", (F.col("id") * 2).alias("v"))
    rows.write.parquet(source)
    table = spark.read.parquet(source)
    updates = spark.createDataFrame([(15, -1), (17, None), (93, 0), (40, 80), (200, 5)], "id long, v long")
    target = os.path.join(folder, "versions")

    def change(df):
        return sinks.replace_by_key(df, updates, "id", "v")

    new = sinks.write_changes(table, change, "v", target)
    want = {i: 2 * i for i in range(100)} | {15: -1, 17: None, 93: 0}
    assert new.columns == ["id", "v"] and new.count() == 100
    assert {r.id: r.v for r in new.collect()} == want
    assert len(set(new.inputFiles()) & set(table.inputFiles())) == 8
    assert {r.id: r.v for r in spark.read.parquet(source).collect()} == {i: 2 * i for i in range(100)}
    same = sinks.write_changes(sinks.read_table(spark, target), change, "v", target)
    assert set(new.inputFiles()) < set(same.inputFiles())
    assert {r.id: r.v for r in sinks.read_table(spark, target).collect()} == want


def test_null_and_value_for_one_key_conflict(spark):
    updates = spark.createDataFrame([("a", None), ("a", None), ("b", 1), ("b", None)], "k string, v int")
    with pytest.raises(ValueError, match="conflicting updates for k='b'"):
        sinks.updates_by_key(updates, "k", "v")


def test_catalog_names_have_versions_too(spark):
    """Also where the name was a table of its own, and with other columns than before."""
    name = f"labels_{uuid.uuid4().hex}"
    spark.range(3).write.saveAsTable(name)
    first = sinks.write_table(spark.createDataFrame([(1, "x")], "a int, b string"), name)
    assert [tuple(r) for r in sinks.read_table(spark, name).collect()] == [(1, "x")]
    second = sinks.write_table(spark.createDataFrame([("y",)], "c string"), name)
    assert spark.table(name).columns == ["c"] and spark.table(name).count() == 1
    assert first.count() == second.count() == 1  # the earlier version still reads
    earlier = [t.name for t in spark.catalog.listTables() if t.name.startswith(f"{name}_until")]
    assert [spark.table(t).count() for t in earlier] == [3]


def test_export_text_round_trip(spark, folder):
    df = spark.createDataFrame([(1, ' a, "b" ', None, dt.date(2025, 3, 1))],
                               "n bigint, s string, m bigint, d date")
    path = os.path.join(folder, "export")
    sinks.export_text(df, path)
    back = files.scan_csv_with_lineage(spark, [path]).drop("source_file").collect()
    assert [tuple(r) for r in back] == [("1", ' a, "b" ', None, "2025-03-01")]


def test_global_rank_is_a_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(9)
    ranked = global_rank(df, [F.col("k").desc()], "r")
    rows = ranked.collect()
    assert sorted(r.r for r in rows) == list(range(1, 5001))
    assert all(r.r == 5000 - r.k for r in rows)


def test_bags_compare_typed_values(spark):
    rows = spark_rows(spark.createDataFrame([(1, "a")], "a bigint, b string"))
    assert as_bag(rows) == as_bag([(1, "a")])


def test_schema_differences_are_reported(spark, folder):
    from outreach.sources.tables import schema_differences

    spark.createDataFrame([(1, "a", "x")], "request_id int, rep_id string, extra string") \
        .write.parquet(os.path.join(folder, "meeting_requests.parquet"))
    notes = schema_differences(spark, folder, "meeting_requests")
    assert any("request_id: stored int, declared bigint" in n for n in notes)
    assert any("status: missing" in n for n in notes)
    assert any("extra: not declared" in n for n in notes)


def test_rows_that_do_not_fit_are_reported_with_their_file(spark, folder, caplog):
    """One of three part files holds request numbers as text, two of them unreadable."""
    from outreach.jobs import operators
    from outreach.schemas import RAW_SCHEMAS

    path = os.path.join(folder, "meeting_requests.parquet")
    declared = RAW_SCHEMAS["meeting_requests"]
    for n in (1, 2):
        spark.createDataFrame([(n, "R1", "D1", "NEW", "MR", None)], declared).coalesce(1) \
            .write.mode("append").parquet(path)
    before = set(os.listdir(path))
    spark.createDataFrame([(t, " R2 ") for t in ("7", "x", "8", "1.5e", None)],
                          "request_id string, rep_id string").coalesce(1).write.mode("append").parquet(path)
    odd = next(f for f in set(os.listdir(path)) - before if f.endswith(".parquet") and f[0] != ".")
    rows = operators.ingest_typed(spark, folder)
    assert [f.dataType for f in rows.schema] == [f.dataType for f in declared]
    assert sorted((r.request_id or 0, r.rep_id) for r in rows.collect()) == [
        (0, "R2"), (0, "R2"), (0, "R2"), (1, "R1"), (2, "R1"), (7, "R2"), (8, "R2")]
    report = next(r.getMessage() for r in caplog.records if "do not fit" in r.getMessage())
    assert "2 of 5 rows" in report and odd in report


def test_stored_inputs_match_declared_schemas(spark, sf_dir):
    from outreach.schemas import INPUT_NAMES
    from outreach.sources.tables import schema_differences

    assert all(schema_differences(spark, sf_dir, n) == [] for n in INPUT_NAMES)


def test_null_tokens_in_codes_follow_each_definition(spark, folder):
    from outreach.jobs import operators
    from outreach.schemas import RAW_SCHEMAS

    rows = [(1, " R1 ", "D1", " NA", "MR", None), (2, "NA", "D2", "fixed", "NULL", None),
            (3, "R1", "D3", "", "MR", None)]
    spark.createDataFrame(rows, RAW_SCHEMAS["meeting_requests"]) \
        .write.parquet(os.path.join(folder, "meeting_requests.parquet"))
    typed = sorted(tuple(r) for r in operators.ingest_typed(spark, folder).collect())
    assert typed == [(1, "R1", "D1", None, "MR", None), (2, None, "D2", "fixed", None, None),
                     (3, "R1", "D3", None, "MR", None)]
    counts = {r.rep_id: tuple(r)[1:] for r in operators.conditional_counts(spark, folder).collect()}
    assert counts == {"R1": (0, 0, 0, 1, 1), "NA": (0, 0, 0, 1, 0)}
