"""Published runs: manifest, intermediates, and what a failed or repeated run leaves behind."""

from __future__ import annotations

import os
import tempfile

import pytest

from benefitlens.plans import extraction, release, transitions
from benefitlens.sources.runs import Run, published_tables


def test_release_holds_the_results_of_both_studies(spark, small_dir):
    queries = {"deductible_change_detail": transitions.deductible_detail_frame,
               "deductible_change_report": transitions.deductible_change_report,
               "plan_exit_impact": transitions.plan_exit_impact_frame,
               "extraction_records": extraction.extraction_records_frame,
               "extraction_failures_quarantine": extraction.extraction_failures_quarantine}
    first = {r.table_name: r for r in release.study_release(spark, small_dir).collect()}
    assert first.keys() == queries.keys()
    for name, row in first.items():
        table, wanted = spark.read.parquet(row.path), queries[name](spark, small_dir)
        assert table.columns == wanted.columns and table.count() == row.row_count
        assert table.exceptAll(wanted).isEmpty() and wanted.exceptAll(table).isEmpty(), name
    failed, records = (spark.read.parquet(first[n].path) for n in (
        "extraction_failures_quarantine", "extraction_records"))
    same = records.select("article_id", "reply_id", records.error.alias("status"))
    assert failed.select("article_id", "reply_id", "status").exceptAll(same).isEmpty()

    second = {r.path for r in release.study_release(spark, small_dir).collect()}
    assert not second & {r.path for r in first.values()}
    listed = release.released_tables(spark, small_dir)
    assert second | {r.path for r in first.values()} <= {r.path for r in listed.collect()}
    assert not os.listdir(os.path.dirname(first["plan_exit_impact"].path).removeprefix("file:") + "/work")


def test_failed_run_is_not_listed_and_leaves_no_intermediates(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with Run(spark, root) as run:
        run.result("one", spark.range(3))
        run.publish()
    with pytest.raises(ZeroDivisionError), Run(spark, root) as broken:
        broken.intermediate(spark.range(5))
        broken.result("two", spark.range(4))
        1 / 0
    assert [(r.table_name, r.row_count) for r in published_tables(spark, root).collect()] == [("one", 3)]
    assert not os.listdir(broken.path + "/work")
