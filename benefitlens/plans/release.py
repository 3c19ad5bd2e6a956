"""Publish the results of both studies together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from benefitlens.operators import extraction as X
from benefitlens.operators.crosswalk import crosswalk_pairs
from benefitlens.operators.deductibles import cohort_report, deductible_change_detail
from benefitlens.operators.snapshots import latest_snapshot
from benefitlens.plans.transitions import CURR_YEAR, exit_impact
from benefitlens.session import table_path
from benefitlens.sources.runs import Run, published_tables
from benefitlens.sources.tables import ARTICLES, CROSSWALK, ENROLLMENT, LANDSCAPE, REPLIES, read_table


def _root(spark: SparkSession, base: str) -> str:
    return table_path(spark, "study_release", scope=base)


def study_release(spark: SparkSession, base: str, year: int = CURR_YEAR) -> DataFrame:
    """Write the five result tables of both studies and return their manifest.

    Each input is read from one list of files. The enrollment snapshot and the chosen reply of each
    article are stored first, so that all results agree with each other.
    """
    with Run(spark, _root(spark, base)) as run:
        snapshot = run.intermediate(latest_snapshot(read_table(spark, base, ENROLLMENT), "file_date"))
        pairs = run.intermediate(crosswalk_pairs(read_table(spark, base, CROSSWALK), year))
        detail = run.result("deductible_change_detail", deductible_change_detail(
            snapshot, pairs, read_table(spark, base, LANDSCAPE), year, year + 1))
        run.result("deductible_change_report", cohort_report(detail))
        run.result("plan_exit_impact", exit_impact(snapshot, pairs))

        articles = read_table(spark, base, ARTICLES)
        chosen = run.intermediate(
            X.chosen_replies(read_table(spark, base, REPLIES), carry=X.FAILURE_CARRY))
        run.result("extraction_records", X.records_from_chosen(articles, chosen))
        run.result("extraction_failures_quarantine", X.failures_from_chosen(articles, chosen))
        return run.publish()


def released_tables(spark: SparkSession, base: str) -> DataFrame:
    """Every table of every release over ``base``, with the time it was published."""
    return published_tables(spark, _root(spark, base))
