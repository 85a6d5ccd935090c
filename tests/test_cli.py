"""The command line lists, runs and reports."""

from __future__ import annotations

import os

from crashframe.__main__ import jobs, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "top_speeding_makes:" in out and "crash_report_batch:" in out
    assert len(out.strip().splitlines()) == len(jobs())


def test_run_and_report_write_outputs(spark, sf0001, tmp_path):
    assert main(["run", "top_speeding_makes", "--data", sf0001, "--out", str(tmp_path / "top"),
                 "--format", "csv"]) == 0
    got = spark.read.option("header", "true").csv(str(tmp_path / "top"))
    assert got.columns == ["VEH_MAKE_ID"] and got.count() == 5
    assert main(["report", "--data", sf0001, "--out", str(tmp_path / "rep"), "--format", "json"]) == 0
    assert len(os.listdir(tmp_path / "rep")) == 10
