"""The command-line runner lists the jobs and stores a job's result."""

from __future__ import annotations

import tempfile

from benefitlens.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "deductible_change_report" in out and "extraction_records" in out
    assert "plan_exit_impact" in jobs()


def test_runs_a_job(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/r"
    assert main(["crosswalk_dedup", small_dir, "--out", out, "--param", "year=2024"]) == 0
    assert spark.read.parquet(out).count() > 0
