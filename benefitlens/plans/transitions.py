"""Plan-transition study: who loses a plan, and how drug deductibles change.

Every job takes the SparkSession and the folder holding the input tables
(``plan_enrollment``, ``plan_crosswalk``, ``plan_landscape``) and returns a
DataFrame. Years, sentinels and statuses are parameters with the defaults of
the 2024 -> 2025 study.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.functions.states import state_name
from benefitlens.operators import enrollment as enr
from benefitlens.operators.crosswalk import (TERMINATED, attach_successors, crosswalk_pairs,
                                             lineage_closure, normalize_crosswalk,
                                             status_conflicts)
from benefitlens.operators.deductibles import (PDP, cohort_report,
                                               deductible_change_detail, excluding_pdp,
                                               weighted_change_by, weighted_change_summary,
                                               zero_deductible)
from benefitlens.operators.landscape import (county_bounds, county_offers,
                                             landscape_year, plan_choice_by_county,
                                             plans_in_both_years, repeated_keys,
                                             sentinel_for, state_bounds, statewide_offers)
from benefitlens.operators.snapshots import (latest_enrollment_versions, latest_snapshot,
                                             year_slice)
from benefitlens.session import result_path
from benefitlens.sources.sinks import write_table
from benefitlens.sources.tables import (CROSSWALK, ENROLLMENT, LANDSCAPE, REQUIRED_COLUMNS,
                                        read_table, require_columns)

CURR_YEAR = 2024
NEXT_YEAR = 2025


def _enrollment(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, ENROLLMENT)


def _snapshot(spark: SparkSession, base: str, as_of: dt.date | None = None) -> DataFrame:
    return latest_snapshot(_enrollment(spark, base), "file_date", as_of)


def _pairs(spark: SparkSession, base: str, year: int = CURR_YEAR) -> DataFrame:
    return crosswalk_pairs(read_table(spark, base, CROSSWALK), year)


def _landscape(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LANDSCAPE)


# ---------------------------------------------------------------- snapshot and crosswalk

def latest_enrollment_snapshot(spark: SparkSession, base: str,
                               as_of: dt.date | None = None) -> DataFrame:
    """All rows of the newest enrollment file (or the newest not after ``as_of``)."""
    return _snapshot(spark, base, as_of)


def crosswalk_dedup(spark: SparkSession, base: str, year: int = CURR_YEAR) -> DataFrame:
    """One crosswalk row per plan pair of ``year``, with the least status."""
    return _pairs(spark, base, year)


def crosswalk_status_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Plan pairs that a crosswalk year lists with more than one status."""
    return status_conflicts(read_table(spark, base, CROSSWALK))


def crosswalk_normalized(spark: SparkSession, base: str) -> DataFrame:
    """Crosswalk rows with placeholder tokens as NULL, all rows kept."""
    return normalize_crosswalk(read_table(spark, base, CROSSWALK))


def enrollment_state_names(spark: SparkSession, base: str) -> DataFrame:
    """Enrollment rows with the postal code replaced by the full state name."""
    df = _enrollment(spark, base)
    return df.withColumn("state", state_name("state"))


def plan_successors(spark: SparkSession, base: str, year: int = CURR_YEAR) -> DataFrame:
    """Latest-snapshot rows with every successor plan and status."""
    snap = _snapshot(spark, base).select("contract_id", "plan_id", "state", "county",
                                         "plan_type", "enrollment")
    return attach_successors(snap, _pairs(spark, base, year))


def exit_impact(snapshot: DataFrame, pairs: DataFrame) -> DataFrame:
    """Members of an enrollment snapshot by plan type and crosswalk status."""
    snap = snapshot.select("contract_id", "plan_id", "plan_type", "enrollment")
    return attach_successors(snap, pairs).groupBy("plan_type", "cw_status").agg(
        F.sum("enrollment").alias("count"))


def plan_exit_impact_frame(spark: SparkSession, base: str, year: int = CURR_YEAR) -> DataFrame:
    """Members by plan type and crosswalk status, as a lazy plan (not written)."""
    return exit_impact(_snapshot(spark, base), _pairs(spark, base, year))


def plan_exit_impact(spark: SparkSession, base: str, year: int = CURR_YEAR) -> DataFrame:
    """Latest-snapshot members by plan type and crosswalk status; writes the table."""
    return write_table(plan_exit_impact_frame(spark, base, year),
                       result_path(spark, "plan_exit_impact", base))


def successor_plan_inflow(spark: SparkSession, base: str, year: int = CURR_YEAR) -> DataFrame:
    """Latest-snapshot members arriving in each next-year plan, from all predecessors.

    The reverse view of the crosswalk: consolidated plans show several
    predecessors; members of plans without a successor (terminated or
    unmatched) are left out.
    """
    succ = plan_successors(spark, base, year).where(
        F.col("cid_next").isNotNull() & F.col("pid_next").isNotNull())
    return succ.groupBy("cid_next", "pid_next").agg(
        F.count_distinct("contract_id", "plan_id").alias("predecessors"),
        F.sum("enrollment").alias("members"),
        F.array_sort(F.collect_set("cw_status")).alias("statuses"))


def plan_exit_impact_history(spark: SparkSession, base: str) -> DataFrame:
    """Plan exit impact per crosswalk year, each with that year's last snapshot.

    The last file date of each year is looked up first (one value a year), so that it filters
    the enrollment scan; the rows are then joined to that year's crosswalk in one pass.
    """
    enrollment = _enrollment(spark, base).select("contract_id", "plan_id", "plan_type",
                                                 "enrollment", "file_date")
    cw = read_table(spark, base, CROSSWALK)
    norm = normalize_crosswalk(cw.select("crosswalk_year", "PREVIOUS_CONTRACT_ID",
                                         "PREVIOUS_PLAN_ID", "CURRENT_CONTRACT_ID",
                                         "CURRENT_PLAN_ID", "STATUS"))
    pairs = (norm.groupBy(F.col("crosswalk_year"),
                          F.col("PREVIOUS_CONTRACT_ID").alias("cid_curr"),
                          F.col("PREVIOUS_PLAN_ID").alias("pid_curr"),
                          F.col("CURRENT_CONTRACT_ID").alias("cid_next"),
                          F.col("CURRENT_PLAN_ID").alias("pid_next"))
             .agg(F.min("STATUS").alias("cw_status")))
    years = cw.select("crosswalk_year").distinct()
    last_dates = (enrollment.groupBy(F.year("file_date").alias("crosswalk_year"))
                  .agg(F.max("file_date").alias("file_date"))
                  .join(years, "crosswalk_year", "left_semi"))
    snap = (enrollment.where(F.col("file_date").isin([r.file_date for r in last_dates.collect()]))
            .withColumn("crosswalk_year", F.year("file_date")))
    cond = ((snap.crosswalk_year == pairs.crosswalk_year)
            & (snap.contract_id == pairs.cid_curr) & (snap.plan_id == pairs.pid_curr))
    joined = snap.join(pairs, cond, "left").select(snap.crosswalk_year, "plan_type",
                                                   "cw_status", "enrollment")
    return joined.groupBy("crosswalk_year", "plan_type", "cw_status").agg(
        F.sum("enrollment").alias("count"))


def plan_lineage_closure(spark: SparkSession, base: str) -> DataFrame:
    """Where each earliest-year plan's members end up after every crosswalk year."""
    return lineage_closure(read_table(spark, base, CROSSWALK))


def terminated_members_by_county(spark: SparkSession, base: str, year: int = CURR_YEAR,
                                 terminated_status: str = TERMINATED) -> DataFrame:
    """Latest-snapshot members in terminated contracts, by state code and county."""
    snap = _snapshot(spark, base).select("contract_id", "plan_id", "state", "county",
                                         "enrollment")
    kept = attach_successors(snap, _pairs(spark, base, year)).where(
        F.col("cw_status") == terminated_status)
    return kept.groupBy("state", "county").agg(
        F.sum("enrollment").alias("members"),
        F.count_distinct("contract_id", "plan_id").alias("plans"))


def terminated_members_by_organization(spark: SparkSession, base: str, year: int = CURR_YEAR,
                                       terminated_status: str = TERMINATED) -> DataFrame:
    """Per parent organisation: all members, members in terminated contracts, share."""
    snap = _snapshot(spark, base).select("contract_id", "plan_id", "parent_organization",
                                         "enrollment")
    joined = attach_successors(snap, _pairs(spark, base, year))
    term = F.col("cw_status") == terminated_status
    agg = joined.groupBy("parent_organization").agg(
        F.sum("enrollment").alias("all_members"),
        F.coalesce(F.sum(F.when(term, F.col("enrollment"))), F.lit(0)).cast("bigint")
         .alias("terminated_members"))
    return agg.withColumn("share", F.try_divide(F.col("terminated_members").cast("double"),
                                                F.col("all_members")))


def organization_market_share(spark: SparkSession, base: str) -> DataFrame:
    """Each parent organisation's share of latest-snapshot members per state."""
    snap = _snapshot(spark, base).select("state", "parent_organization", "enrollment")
    return enr.market_share(snap)


# ---------------------------------------------------------------- enrollment table

def classified_enrollment(spark: SparkSession, base: str) -> DataFrame:
    """Every enrollment row with its outcome, clean or quarantine, and the first failing rule as reason.

    Written, partitioned by outcome, to a new folder for each run. Each outcome is written by itself,
    as a writer of several partitions would first sort all rows of a task.
    """
    df = _enrollment(spark, base)
    classified = df.select(*df.columns, enr.validation_reason().alias("reason"))
    path = result_path(spark, "enrollment_validation", base)
    write_table(classified.where("reason is null"), f"{path}/outcome=clean")
    write_table(classified.where("reason is not null"), f"{path}/outcome=quarantine")
    return spark.read.schema(classified.schema.add("outcome", "string")).parquet(path)


def enrollment_validation(spark: SparkSession, base: str) -> DataFrame:
    """Rows failing the key-format rules, with the first failing rule as reason."""
    return (classified_enrollment(spark, base).where(F.col("outcome") == "quarantine")
            .select("contract_id", "plan_id", "state", "county", "file_date", "reason"))


def enrollment_validation_clean(spark: SparkSession, base: str) -> DataFrame:
    """The rows that keep all key-format rules."""
    return classified_enrollment(spark, base).where(F.col("outcome") == "clean").drop("reason", "outcome")


def enrollment_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly members by plan type, each plan location counted once per month."""
    return enr.monthly_trend(_enrollment(spark, base))


def enrollment_month_over_month_change(spark: SparkSession, base: str) -> DataFrame:
    """Members per plan and month with the change from the preceding month."""
    return enr.month_over_month(_enrollment(spark, base))


def enrollment_latest_versions(spark: SparkSession, base: str) -> DataFrame:
    """The newest load of every snapshot key, over the whole table."""
    return latest_enrollment_versions(_enrollment(spark, base))


def counties_per_contract_approx(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct counties per contract, across all snapshots."""
    return enr.counties_per_contract(
        _enrollment(spark, base).select("contract_id", "state", "county"))


# ---------------------------------------------------------------- landscape

def landscape_plan_year(spark: SparkSession, base: str, year: int = CURR_YEAR) -> DataFrame:
    """Landscape offers of one plan year."""
    return landscape_year(_landscape(spark, base), year)


def statewide_drug_plan_offers(spark: SparkSession, base: str, year: int = CURR_YEAR,
                               sentinel: str | None = None) -> DataFrame:
    """State-wide offers of a plan year, found by that year's sentinel county."""
    return statewide_offers(_landscape(spark, base), year, sentinel)


def county_deductible_bounds(spark: SparkSession, base: str, year: int = NEXT_YEAR) -> DataFrame:
    """Lowest and highest deductible per (state, county) in a plan year."""
    return county_bounds(year_slice(_landscape(spark, base), year))


def state_deductible_bounds(spark: SparkSession, base: str, year: int = NEXT_YEAR) -> DataFrame:
    """Lowest and highest deductible per state in a plan year, over all its rows."""
    return state_bounds(year_slice(_landscape(spark, base), year))


def landscape_repeated_keys(spark: SparkSession, base: str) -> DataFrame:
    """Offer keys held more than once in a plan year."""
    return repeated_keys(_landscape(spark, base))


def plans_in_both_years_job(spark: SparkSession, base: str, curr_year: int = CURR_YEAR,
                            next_year: int = NEXT_YEAR) -> DataFrame:
    """Plans offered in both plan years, with reach and deductible range."""
    return plans_in_both_years(_landscape(spark, base), curr_year, next_year)


def plan_choice_by_county_job(spark: SparkSession, base: str, curr_year: int = CURR_YEAR,
                              next_year: int = NEXT_YEAR) -> DataFrame:
    """Distinct plans offered per county in both plan years, and the change."""
    return plan_choice_by_county(_landscape(spark, base), curr_year, next_year)


def unmatched_enrollment_offers(spark: SparkSession, base: str,
                                year: int = CURR_YEAR) -> DataFrame:
    """Latest-snapshot plan locations with no current-year offer, county or state-wide."""
    snap = (_snapshot(spark, base).select("contract_id", "plan_id", "state", "county",
                                          "enrollment")
            .withColumn("state", state_name("state")))
    offers = year_slice(_landscape(spark, base), year)
    by_county = offers.select("state", "county", "contract_id", "plan_id").distinct()
    statewide = (offers.where(F.col("county") == sentinel_for(year))
                 .select("state", "contract_id", "plan_id").distinct())
    unmatched = (snap.join(by_county, ["state", "county", "contract_id", "plan_id"], "left_anti")
                 .join(statewide, ["state", "contract_id", "plan_id"], "left_anti"))
    return unmatched.groupBy("contract_id", "plan_id", "state", "county").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("enrollment").alias("members"))


def service_area_reductions(spark: SparkSession, base: str, year: int = CURR_YEAR) -> DataFrame:
    """Counties a plan leaves: offered this year, successor not offered there next year."""
    landscape = _landscape(spark, base)
    pairs = _pairs(spark, base, year).where(F.col("cid_next").isNotNull()
                                            & F.col("pid_next").isNotNull())
    curr = (county_offers(year_slice(landscape, year))
            .select("state", "county", F.col("contract_id").alias("cid_curr"),
                    F.col("plan_id").alias("pid_curr")).distinct())
    nxt = (year_slice(landscape, year + 1)
           .select("state", "county", F.col("contract_id").alias("cid_next"),
                   F.col("plan_id").alias("pid_next")).distinct())
    left = pairs.join(curr, ["cid_curr", "pid_curr"], "inner")
    reduced = left.join(nxt, ["cid_next", "pid_next", "state", "county"], "left_anti")
    snap = (_snapshot(spark, base)
            .select(F.col("contract_id").alias("cid_curr"), F.col("plan_id").alias("pid_curr"),
                    state_name("state").alias("state"), "county", "enrollment")
            .groupBy("cid_curr", "pid_curr", "state", "county")
            .agg(F.sum("enrollment").alias("members")))
    out = reduced.join(snap, ["cid_curr", "pid_curr", "state", "county"], "left")
    return out.select("cid_curr", "pid_curr", "cid_next", "pid_next", "state", "county",
                      "cw_status", "members")


def new_county_offers(spark: SparkSession, base: str, year: int = CURR_YEAR) -> DataFrame:
    """Next-year county offers that no current-year offer there leads to: market entries."""
    landscape = _landscape(spark, base)
    cw = normalize_crosswalk(read_table(spark, base, CROSSWALK)
                             .where(F.col("crosswalk_year") == year))
    links = cw.select(F.col("PREVIOUS_CONTRACT_ID").alias("cid_curr"),
                      F.col("PREVIOUS_PLAN_ID").alias("pid_curr"),
                      F.col("CURRENT_CONTRACT_ID").alias("contract_id"),
                      F.col("CURRENT_PLAN_ID").alias("plan_id")).distinct()
    curr = (county_offers(year_slice(landscape, year))
            .select("state", "county", F.col("contract_id").alias("cid_curr"),
                    F.col("plan_id").alias("pid_curr")).distinct())
    continued = (links.join(curr, ["cid_curr", "pid_curr"], "inner")
                 .select("state", "county", "contract_id", "plan_id").distinct())
    nxt = county_offers(year_slice(landscape, year + 1))
    entries = nxt.join(continued, ["state", "county", "contract_id", "plan_id"], "left_anti")
    return entries.groupBy("state", "county", "contract_id", "plan_id").agg(
        F.count(F.lit(1)).alias("offers"))


# ---------------------------------------------------------------- deductible change

def deductible_detail_frame(spark: SparkSession, base: str, curr_year: int = CURR_YEAR,
                            crosswalk_year: int | None = None,
                            sentinel_curr: str | None = None,
                            sentinel_next: str | None = None) -> DataFrame:
    """The deductible-change detail as a lazy plan (not written)."""
    cw_year = curr_year if crosswalk_year is None else crosswalk_year
    return deductible_change_detail(
        _snapshot(spark, base), _pairs(spark, base, cw_year), _landscape(spark, base),
        curr_year, curr_year + 1, sentinel_curr, sentinel_next)


def deductible_change_detail_job(spark: SparkSession, base: str,
                                 curr_year: int = CURR_YEAR) -> DataFrame:
    """Per snapshot row and successor: deductible bounds and changes; writes the table."""
    return write_table(deductible_detail_frame(spark, base, curr_year),
                       result_path(spark, "deductible_change_detail", base))


def deductible_change_overall(spark: SparkSession, base: str) -> DataFrame:
    """Weighted average change over every detail row."""
    return weighted_change_summary(deductible_detail_frame(spark, base))


def deductible_change_excluding_pdp(spark: SparkSession, base: str) -> DataFrame:
    """Weighted average change leaving out stand-alone drug plans."""
    return weighted_change_summary(deductible_detail_frame(spark, base), excluding_pdp(PDP))


def deductible_change_zero_deductible(spark: SparkSession, base: str) -> DataFrame:
    """Weighted average change for members whose current deductible is zero."""
    return weighted_change_summary(deductible_detail_frame(spark, base), zero_deductible())


def deductible_change_report(spark: SparkSession, base: str, curr_year: int = CURR_YEAR,
                             crosswalk_year: int | None = None,
                             sentinel_curr: str = "(All Counties)",
                             sentinel_next: str = "All Counties") -> DataFrame:
    """Entry point of the deductible study.

    Checks the inputs' columns, writes the detail once, and computes all three
    cohort summaries from the stored detail in one aggregation; both tables
    are replaced on a rerun.
    """
    for name in (ENROLLMENT, CROSSWALK, LANDSCAPE):
        require_columns(read_table(spark, base, name), REQUIRED_COLUMNS[name], name)
    detail = write_table(
        deductible_detail_frame(spark, base, curr_year, crosswalk_year, sentinel_curr,
                                sentinel_next),
        result_path(spark, "deductible_change_report/detail", base))
    return write_table(cohort_report(detail), result_path(spark, "deductible_change_report/summary", base))


def deductible_change_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Weighted change bounds per state (full name or Unknown)."""
    return weighted_change_by(deductible_detail_frame(spark, base), "state")


def deductible_change_by_organization(spark: SparkSession, base: str) -> DataFrame:
    """Weighted change bounds per parent organisation."""
    return weighted_change_by(deductible_detail_frame(spark, base), "parent_organization")


def deductible_change_by_plan_type(spark: SparkSession, base: str) -> DataFrame:
    """Weighted change bounds per plan type, to compare MA and drug-plan members."""
    return weighted_change_by(deductible_detail_frame(spark, base), "plan_type")


def continuing_plans_without_offer(spark: SparkSession, base: str,
                                   terminated_status: str = TERMINATED) -> DataFrame:
    """Continuing plans whose successor has no next-year offer (unknown change)."""
    d = deductible_detail_frame(spark, base)
    kept = d.where(F.col("cw_status").isNotNull() & (F.col("cw_status") != terminated_status)
                   & F.col("dd_next_min").isNull())
    return kept.groupBy("cid_curr", "pid_curr", "cw_status", "state", "county").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("enrollment").alias("members"))


def zero_deductible_loss_top_organizations(spark: SparkSession, base: str,
                                           top: int = 10) -> DataFrame:
    """The organisations with the most members certain to lose a $0 deductible."""
    from pyspark.sql import Window

    d = deductible_detail_frame(spark, base)
    kept = d.where((F.col("dd_curr") == 0) & (F.col("dd_next_min") > 0)
                   & F.col("parent_organization").isNotNull())
    per_org = (kept.groupBy("parent_organization").agg(F.sum("enrollment").alias("members"))
               .where(F.col("members").isNotNull()))
    # A top-k report: the limit is the feature. Spark plans it as a
    # TakeOrderedAndProject, keeping k rows per task before one merge.
    ranked = per_org.orderBy(F.col("members").desc(), F.col("parent_organization").asc()).limit(top)
    w = Window.orderBy(F.col("members").desc(), F.col("parent_organization").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "parent_organization", "members")


def zero_deductible_loss_overall(spark: SparkSession, base: str) -> DataFrame:
    """Members with a $0 deductible: how many will lose it for certain, and how many may."""
    def members(keep):
        return F.coalesce(F.sum(F.when(keep, F.col("enrollment"))), F.lit(0)).cast("bigint")

    return deductible_detail_frame(spark, base).where(zero_deductible()).agg(
        members(F.lit(True)).alias("members"),
        members(F.col("dd_next_min") > 0).alias("certain_members"),
        members(F.col("dd_next_max") > 0).alias("possible_members"),
        members(F.col("dd_next_max").isNull()).alias("unknown_members"))


def premium_change_bounds(spark: SparkSession, base: str, curr_year: int = CURR_YEAR) -> DataFrame:
    """Weighted average change in monthly premium for all members and two cohorts."""
    detail = deductible_change_detail(
        _snapshot(spark, base), _pairs(spark, base, curr_year), _landscape(spark, base),
        curr_year, curr_year + 1, amount="monthly_premium")
    report = cohort_report(detail, zero_cohort="zero_premium")
    return report.toDF(*(c.replace("_dd_diff", "_diff") for c in report.columns))


def deductible_change_histogram(spark: SparkSession, base: str, width: float = 50.0) -> DataFrame:
    """Members over fixed-width buckets of the lower and upper change."""
    d = deductible_detail_frame(spark, base)
    both = d.select("enrollment", F.explode(F.array(
        F.struct(F.lit("min").alias("bound"), F.col("dd_diff_min").alias("v")),
        F.struct(F.lit("max").alias("bound"), F.col("dd_diff_max").alias("v")))).alias("b"))
    bucket = (F.floor(F.col("b.v") / F.lit(width)) * F.lit(width)).cast("double")
    return (both.select(F.col("b.bound").alias("bound"), bucket.alias("bucket_low"), "enrollment")
            .groupBy("bound", "bucket_low")
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("enrollment").alias("members")))


QUANTILE_LEVELS = (0.1, 0.25, 0.5, 0.75, 0.9)


def deductible_change_quantiles_approx(spark: SparkSession, base: str,
                                       levels: tuple[float, ...] = QUANTILE_LEVELS) -> DataFrame:
    """Enrollment-weighted quantiles of the lower and upper change.

    Computed exactly from per-value weight sums (see ``weighted_quantiles``),
    which is within any approximation tolerance.
    """
    d = deductible_detail_frame(spark, base).where(F.col("enrollment") > 0)
    vals = d.select("enrollment", F.explode(F.array(
        F.struct(F.lit("min").alias("bound"), F.col("dd_diff_min").alias("v")),
        F.struct(F.lit("max").alias("bound"), F.col("dd_diff_max").alias("v")))).alias("b"))
    vals = (vals.select(F.col("b.bound").alias("bound"), F.col("b.v").alias("value"),
                        "enrollment").where(F.col("value").isNotNull()))
    q = enr.weighted_quantiles(vals, "bound", "value", "enrollment", levels)
    grid = spark.createDataFrame([(b, float(p)) for b in ("min", "max") for p in levels],
                                 "bound string, p double")
    return grid.join(q, ["bound", "p"], "left").select("bound", "p", "value")

