"""Members who lose their plan: how many there are, who must choose, and from what.

A plan continues if any line of the yearly crosswalk names a successor for it. Members of a plan
that neither continues nor is offered anywhere next year must choose a plan themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.functions.states import REGION_NAMES, code_lookup
from benefitlens.functions.unicode import without_accents
from benefitlens.operators.crosswalk import (TERMINATED, attach_successors, crosswalk_pairs,
                                             normalize_crosswalk, pair_columns)
from benefitlens.operators.deductibles import PDP
from benefitlens.operators.landscape import DEDUCTIBLE, sentinel_for
from benefitlens.operators.snapshots import latest_snapshot, year_slice
from benefitlens.sources.tables import CROSSWALK, ENROLLMENT, LANDSCAPE, read_table


def stranded_members(snapshot: DataFrame, crosswalk: DataFrame, landscape: DataFrame,
                     year: int) -> DataFrame:
    """``snapshot`` rows whose plan has no successor in ``year`` and no offer in the year after.

    Adds in_crosswalk: whether the crosswalk lists the plan at all. Lines and offers are reduced to
    one row per plan before they are joined, so repeated ones never repeat a member.
    """
    lines = pair_columns(normalize_crosswalk(crosswalk.where(F.col("crosswalk_year") == year)))
    plans = lines.groupBy(F.col("cid_curr").alias("contract_id"), F.col("pid_curr").alias("plan_id")).agg(
        F.max(F.col("cid_next").isNotNull() & F.col("pid_next").isNotNull()).alias("continues"))
    offered = year_slice(landscape, year + 1).select("contract_id", "plan_id").distinct()
    return (snapshot.join(plans, ["contract_id", "plan_id"], "left")
            .where(~F.coalesce("continues", F.lit(False)))
            .join(offered, ["contract_id", "plan_id"], "left_anti")
            .withColumn("in_crosswalk", F.col("continues").isNotNull()).drop("continues"))


def _stranded(spark: SparkSession, base: str, year: int) -> DataFrame:
    snapshot = latest_snapshot(read_table(spark, base, ENROLLMENT), "file_date").select(
        "contract_id", "plan_id", "plan_type", "state", "county", "enrollment")
    return stranded_members(snapshot, read_table(spark, base, CROSSWALK),
                            read_table(spark, base, LANDSCAPE), year)


def members_who_must_choose(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Members and plans without successor or next-year offer, by plan type."""
    return _stranded(spark, base, year).groupBy("plan_type", "in_crosswalk").agg(
        F.sum("enrollment").alias("members"),
        F.count_distinct("contract_id", "plan_id").alias("plans"))


def replacement_plan_options(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """What members who must choose can choose from: next-year plans of the same product nearby.

    Drug plans are offered state-wide, all others by county. Where product or place is unknown,
    the options are NULL rather than zero.
    """
    keys = ["is_drug_plan", "region", "place"]
    is_drug_plan = F.col("plan_type") == PDP
    place = F.when(is_drug_plan, F.lit("")).otherwise(without_accents("county"))
    offers = (year_slice(read_table(spark, base, LANDSCAPE), year + 1)
              .where(F.col("plan_type").isNotNull()
                     & (~is_drug_plan | (F.col("county") == sentinel_for(year + 1))))
              .select(is_drug_plan.alias("is_drug_plan"), F.col("state").alias("region"),
                      place.alias("place"), "contract_id", "plan_id", DEDUCTIBLE, "monthly_premium"))
    plans = offers.groupBy(*keys, "contract_id", "plan_id").agg(
        F.max(F.col(DEDUCTIBLE) == 0).alias("free"), F.min(DEDUCTIBLE).alias("low"),
        F.max(DEDUCTIBLE).alias("high"), F.min("monthly_premium").alias("premium"))
    choice = plans.groupBy(*keys).agg(
        F.count("*").alias("options"), F.count(F.when(F.col("free"), 1)).alias("zero_deductible_options"),
        F.min("low").alias("dd_min"), F.max("high").alias("dd_max"), F.min("premium").alias("premium_min"))

    members = (_stranded(spark, base, year)
               .groupBy("contract_id", "plan_id", "plan_type", "state", "county")
               .agg(F.sum("enrollment").alias("members"))
               .withColumns({"is_drug_plan": is_drug_plan, "place": place,
                             "region": code_lookup("state", REGION_NAMES, None)}))
    known = F.col("is_drug_plan").isNotNull() & F.col("region").isNotNull() & F.col("place").isNotNull()
    counts = [F.when(known, F.coalesce(c, F.lit(0))).alias(c)
              for c in ("options", "zero_deductible_options")]
    return members.join(choice, keys, "left").select(
        "contract_id", "plan_id", "plan_type", "state", "county", "members", *counts,
        "dd_min", "dd_max", "premium_min")


def terminated_members_by_plan_type_and_state(spark: SparkSession, base: str, year: int = 2024,
                                              terminated_status: str = TERMINATED) -> DataFrame:
    """Members in contracts that end, and their share of all members, by state and plan type."""
    snapshot = latest_snapshot(read_table(spark, base, ENROLLMENT), "file_date").select(
        "contract_id", "plan_id", "state", "plan_type", "enrollment")
    joined = attach_successors(snapshot, crosswalk_pairs(read_table(spark, base, CROSSWALK), year))
    ends = F.col("cw_status") == terminated_status
    lost = F.when(F.count(F.when(ends, 1)) == 0, F.lit(0)).otherwise(
        F.sum(F.when(ends, F.col("enrollment")))).cast("bigint")
    return joined.groupBy("state", "plan_type").agg(
        F.sum("enrollment").alias("all_members"), lost.alias("terminated_members"),
        F.count_distinct(F.when(ends, F.struct("contract_id", "plan_id"))).alias("terminated_plans"),
    ).withColumn("share", F.try_divide(F.col("terminated_members").cast("double"), F.col("all_members")))
