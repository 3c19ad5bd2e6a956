"""Plan landscape: offers per plan year, state-wide rows, regional bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlens.operators.snapshots import in_year, year_slice

# County value marking a state-wide (drug plan) offer; the spelling changed
# between the 2024 and 2025 landscape files.
SENTINEL_BY_YEAR = {2024: "(All Counties)", 2025: "All Counties"}
SENTINELS = tuple(SENTINEL_BY_YEAR.values())
DEDUCTIBLE = "part_d_drug_deductible"


def sentinel_for(year: int) -> str:
    return SENTINEL_BY_YEAR.get(year, "All Counties")


def landscape_year(landscape: DataFrame, year: int) -> DataFrame:
    """Offers whose file date falls in ``year``, with ``plan_year`` in front."""
    return year_slice(landscape, year).select(
        F.lit(year).cast("int").alias("plan_year"), *landscape.columns)


def statewide_offers(landscape: DataFrame, year: int, sentinel: str | None = None) -> DataFrame:
    """State-wide offers of a plan year: rows whose county is that year's sentinel."""
    sentinel = sentinel_for(year) if sentinel is None else sentinel
    return (landscape.where(in_year("file_date", year) & (F.col("county") == sentinel))
            .select(F.lit(year).cast("int").alias("plan_year"), "state", "contract_id",
                    "plan_id", DEDUCTIBLE))


def county_bounds(offers: DataFrame, amount: str = DEDUCTIBLE) -> DataFrame:
    """Min and max deductible and offer count per (state, county), sentinels included."""
    return offers.groupBy("state", "county").agg(
        F.min(amount).alias("dd_min"), F.max(amount).alias("dd_max"),
        F.count(F.lit(1)).alias("offers"))


def state_bounds(offers: DataFrame, amount: str = DEDUCTIBLE) -> DataFrame:
    """Min and max deductible and offer count per state over all of its rows."""
    return offers.groupBy("state").agg(
        F.min(amount).alias("dd_min"), F.max(amount).alias("dd_max"),
        F.count(F.lit(1)).alias("offers"))


def county_offers(landscape: DataFrame) -> DataFrame:
    """Offers listed per county (neither state-wide sentinel)."""
    return landscape.where(~F.col("county").isin(list(SENTINELS)))


def repeated_keys(landscape: DataFrame) -> DataFrame:
    """Offer keys held by two or more rows in one plan year."""
    keyed = landscape.withColumn("plan_year", F.year("file_date"))
    keys = ["plan_year", "state", "county", "contract_id", "plan_id"]
    return (keyed.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("segment_id").alias("segments"),
                 F.countDistinct(DEDUCTIBLE).alias("deductibles"))
            .where(F.col("row_count") >= 2))


def plans_in_both_years(landscape: DataFrame, curr_year: int, next_year: int) -> DataFrame:
    """Plans offered in both years with their reach and deductible range in each.

    Two partial aggregations: first per (plan, year, region) -- which collapses
    the many rows of a national plan before any shuffle -- then per plan.
    """
    rows = (landscape.where(in_year("file_date", curr_year) | in_year("file_date", next_year))
            .withColumn("is_curr", in_year("file_date", curr_year)))
    regions = (rows.groupBy("contract_id", "plan_id", "is_curr", "state", "county")
               .agg(F.min(DEDUCTIBLE).alias("lo"), F.max(DEDUCTIBLE).alias("hi")))
    cur, nxt = F.col("is_curr"), ~F.col("is_curr")
    per_plan = regions.groupBy("contract_id", "plan_id").agg(
        F.count(F.when(cur, 1)).alias("regions_curr"),
        F.count(F.when(nxt, 1)).alias("regions_next"),
        F.min(F.when(cur, F.col("lo"))).alias("dd_min_curr"),
        F.max(F.when(cur, F.col("hi"))).alias("dd_max_curr"),
        F.min(F.when(nxt, F.col("lo"))).alias("dd_min_next"),
        F.max(F.when(nxt, F.col("hi"))).alias("dd_max_next"))
    return per_plan.where((F.col("regions_curr") > 0) & (F.col("regions_next") > 0))


def plan_choice_by_county(landscape: DataFrame, curr_year: int, next_year: int,
                          sentinel_curr: str | None = None,
                          sentinel_next: str | None = None) -> DataFrame:
    """Distinct plans offered per county, and state-wide, in two plan years."""
    s_curr = sentinel_for(curr_year) if sentinel_curr is None else sentinel_curr
    s_next = sentinel_for(next_year) if sentinel_next is None else sentinel_next
    plan = F.struct("contract_id", "plan_id")
    both = landscape.where(in_year("file_date", curr_year) | in_year("file_date", next_year))
    is_curr = in_year("file_date", curr_year)
    county = (county_offers(both).groupBy("state", "county").agg(
        F.count_distinct(F.when(is_curr, plan)).alias("plans_curr"),
        F.count_distinct(F.when(~is_curr, plan)).alias("plans_next")))
    statewide = (both.where((is_curr & (F.col("county") == s_curr))
                            | (~is_curr & (F.col("county") == s_next)))
                 .groupBy("state").agg(
                     F.count_distinct(F.when(is_curr, plan)).alias("statewide_curr"),
                     F.count_distinct(F.when(~is_curr, plan)).alias("statewide_next")))
    out = county.join(statewide, "state", "left").fillna(0, ["statewide_curr", "statewide_next"])
    return out.select(
        "state", "county", "plans_curr", "plans_next", "statewide_curr", "statewide_next",
        (F.col("plans_next") + F.col("statewide_next") - F.col("plans_curr")
         - F.col("statewide_curr")).alias("change"))
