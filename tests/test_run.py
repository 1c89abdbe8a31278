"""The daily run: every output written, the report equal to the chain's, reruns identical."""

import os
import tempfile

import pytest

from outreach.jobs import chain_steps, run
from outreach.sources import files, sinks
from tests.bags import as_bag, spark_rows

OUTPUTS = ("rep_master", "hospital_coverage", "purchase_labels", "doctor_users", "report",
           "run_metrics")
EXPORTS = ("active_doctors", "case1", "case2", "report")


def test_run_writes_everything_and_reruns_identically(spark, data_root):
    sf = str(data_root / "sf0.001")
    out = tempfile.mkdtemp(prefix="outreach-run-")
    report = run.outreach_run(spark, sf, out)
    first = as_bag(spark_rows(report))
    assert first == as_bag(spark_rows(chain_steps.hospital_suggestions(spark, sf)))

    def outputs():
        folder = sinks.current_version(spark, out)
        return folder, {name: as_bag(spark_rows(spark.read.parquet(os.path.join(folder, name))))
                        for name in OUTPUTS}

    folder, written = outputs()
    exported = {name: as_bag(spark_rows(files.scan_csv_with_lineage(
        spark, [os.path.join(folder, "exports", name)]).drop("source_file"))) for name in EXPORTS}
    assert sum(written["report"].values()) == sum(exported["report"].values())

    assert as_bag(spark_rows(run.outreach_run(spark, sf, out))) == first
    later_folder, again = outputs()
    assert later_folder != folder
    assert again == written
    assert as_bag(spark_rows(report)) == first  # the earlier run's frame still reads
    manifest = spark.read.parquet(os.path.join(later_folder, "_manifest")).first()
    assert later_folder.endswith(manifest.run_id)
    assert manifest.target_rows == manifest.report_rows == sum(first.values())
    assert manifest.rep_master_rows == sum(written["rep_master"].values())


def test_an_aborted_run_leaves_the_previous_outputs(spark, data_root, monkeypatch):
    sf = str(data_root / "sf0.001")
    out = tempfile.mkdtemp(prefix="outreach-aborted-")
    run.outreach_run(spark, sf, out)
    folder = sinks.current_version(spark, out)

    def fail(*_):
        raise RuntimeError("made up: storage is full")

    monkeypatch.setattr(sinks, "export_text", fail)
    with pytest.raises(RuntimeError, match="storage"):
        run.outreach_run(spark, sf, out)
    assert sinks.current_version(spark, out) == folder


def test_master_refresh_counts_match_tables(spark, data_root):
    sf = str(data_root / "sf0.001")
    out = tempfile.mkdtemp(prefix="outreach-masters-")
    counts = {r.table_name: r.row_count for r in run.master_refresh(spark, sf, out).collect()}
    again = {r.table_name: r.row_count for r in run.master_refresh(spark, sf, out).collect()}
    assert counts == again
    for name, n in counts.items():
        assert sinks.read_table(spark, os.path.join(out, name)).count() == n
