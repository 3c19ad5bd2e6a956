"""Repaired enrollment history, next year's enrollment, and county market concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.operators.crosswalk import crosswalk_pairs
from benefitlens.operators.landscape import sentinel_for
from benefitlens.operators.projection import drug_plan, market_concentration, project_enrollment
from benefitlens.operators.repair import changed_values, repaired_rows
from benefitlens.operators.snapshots import latest_enrollment_versions, latest_snapshot, year_slice
from benefitlens.session import table_path
from benefitlens.sources.runs import Run
from benefitlens.sources.tables import CROSSWALK, ENROLLMENT, LANDSCAPE, read_table


def repair_run(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Write the repaired enrollment history and the log of changed values; returns both."""
    with Run(spark, table_path(spark, "enrollment_repair", scope=base)) as run:
        rows = run.intermediate(repaired_rows(read_table(spark, base, ENROLLMENT),
                                              read_table(spark, base, LANDSCAPE)))
        tables = (run.result("enrollment", latest_enrollment_versions(rows.drop("old"))),
                  run.result("changes", changed_values(rows)))
        run.publish()
        return tables


def enrollment_repair(spark: SparkSession, base: str) -> DataFrame:
    """The enrollment history with repaired plans and places, one row per snapshot key."""
    return repair_run(spark, base)[0]


def _latest_members(spark: SparkSession, base: str) -> DataFrame:
    """The repaired newest snapshot, as a lazy plan. A repair only looks at rows of the same month."""
    latest = latest_snapshot(read_table(spark, base, ENROLLMENT), "file_date")
    rows = repaired_rows(latest, read_table(spark, base, LANDSCAPE)).drop("old")
    return latest_enrollment_versions(rows, latest.count())


def _projection(spark: SparkSession, base: str, members: DataFrame, year: int) -> DataFrame:
    offers = year_slice(read_table(spark, base, LANDSCAPE), year + 1)
    return project_enrollment(members.where("enrollment > 0"),
                              crosswalk_pairs(read_table(spark, base, CROSSWALK), year), offers,
                              sentinel_for(year + 1))


def next_year_enrollment_projection(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Members of every plan and county next year, split into those who followed and those who moved."""
    return _projection(spark, base, _latest_members(spark, base), year)


def county_market_concentration(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """How concentrated each county's market without stand-alone drug plans is, now and next year."""
    with Run(spark, table_path(spark, "county_market_concentration", scope=base)) as run:
        latest = run.intermediate(_latest_members(spark, base))
        now = latest.where("enrollment > 0").where(~drug_plan()).select(
            "state", "county", "contract_id", F.col("enrollment").cast("double").alias("members"))
        following = _projection(spark, base, latest, year).where("not drug_plan")
        organisations = latest.groupBy("contract_id").agg(F.min("parent_organization").alias("organisation"))
        return run.result("markets", market_concentration(now, following, organisations))
