"""Enrollment-table analytics: validation, trends, shares, weighted quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benefitlens.operators.snapshots import latest_enrollment_versions

CONTRACT_ID_PATTERN = r"\A[A-Z][0-9]{4}\z"
PLAN_ID_PATTERN = r"\A[0-9]{3}\z"


def validation_reason(contract_pattern: str = CONTRACT_ID_PATTERN,
                      plan_pattern: str = PLAN_ID_PATTERN):
    """First failing rule of an enrollment row, NULL when the row is valid."""
    cid, pid = F.col("contract_id"), F.col("plan_id")
    return (F.when(cid.isNull() | ~cid.rlike(contract_pattern), "bad_contract_id")
            .when(pid.isNull() | ~pid.rlike(plan_pattern), "bad_plan_id")
            .when(F.col("county").isNull(), "null_county")
            .when(F.col("enrollment") < 0, "negative_enrollment"))


def monthly_trend(enrollment: DataFrame) -> DataFrame:
    """Members, locations and suppressed counts per month and plan type."""
    kept = latest_enrollment_versions(enrollment)
    return kept.groupBy("file_date", "plan_type").agg(
        F.sum("enrollment").alias("members"),
        F.count(F.lit(1)).alias("locations"),
        F.count(F.when(F.col("enrollment").isNull(), 1)).alias("suppressed"))


def month_over_month(enrollment: DataFrame) -> DataFrame:
    """Plan members per snapshot month and the change from the preceding month.

    The preceding month comes from the table's own months, of which there are few. So a plan
    absent last month gets NULL rather than its last month present.
    """
    kept = latest_enrollment_versions(enrollment)
    per_plan = kept.groupBy("contract_id", "plan_id", "file_date").agg(
        F.sum("enrollment").alias("members"))
    months = [r.file_date for r in enrollment.select("file_date").distinct()
              .where("file_date is not null").sort("file_date").collect()]
    prev_date = F.lit(None).cast("date")
    if len(months) > 1:
        before = F.create_map(*(F.lit(d) for pair in zip(months[1:], months) for d in pair))
        prev_date = F.try_element_at(before, F.col("file_date"))
    w = Window.partitionBy("contract_id", "plan_id").orderBy("file_date")
    with_prev = (per_plan.where("file_date is not null").withColumn("prev_date", prev_date)
                 .withColumn("lag_date", F.lag("file_date").over(w))
                 .withColumn("lag_members", F.lag("members").over(w)))
    prev = F.when(F.col("lag_date") == F.col("prev_date"), F.col("lag_members"))
    return with_prev.select(
        "contract_id", "plan_id", "file_date", "members", prev.alias("prev_members"),
        (F.col("members") - prev).alias("change"))


def market_share(snapshot: DataFrame) -> DataFrame:
    """Each organisation's share of a state's members."""
    per_org = snapshot.groupBy("state", "parent_organization").agg(
        F.sum("enrollment").alias("members"))
    per_state = snapshot.groupBy("state").agg(F.sum("enrollment").alias("state_members"))
    out = per_org.join(per_state, "state", "left")
    return out.select("state", "parent_organization", "members", "state_members",
                      F.try_divide(F.col("members").cast("double"),
                                   F.col("state_members")).alias("share"))


def counties_per_contract(enrollment: DataFrame) -> DataFrame:
    """Rows and distinct (state, county) pairs per contract.

    Rows are first counted per place. A contract has few places, so this exact count moves
    less data than one sketch per contract and task would.
    """
    places = enrollment.groupBy("contract_id", "state", "county").agg(F.count("*").alias("n"))
    return places.groupBy("contract_id").agg(
        F.sum("n").alias("row_count"), F.count("county").alias("counties"))


def weighted_quantiles(values: DataFrame, group_col: str, value_col: str, weight_col: str,
                       levels: Sequence[float]) -> DataFrame:
    """Weighted quantiles: the smallest value whose cumulative weight reaches p*W.

    Weights are first summed per distinct value (a partial aggregate), so the
    running sum works on the distinct values of each group -- bounded by the
    value domain (dollar differences), not by the number of members.
    """
    per_value = values.groupBy(group_col, value_col).agg(F.sum(weight_col).alias("w"))
    w_all = Window.partitionBy(group_col)
    w_cum = Window.partitionBy(group_col).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = (per_value.withColumn("cum", F.sum("w").over(w_cum))
           .withColumn("total", F.sum("w").over(w_all)))
    lv = F.explode(F.array(*[F.lit(float(p)) for p in levels])).alias("p")
    candidates = cum.select(group_col, value_col, "cum", "total", lv)
    return (candidates.where(F.col("cum") >= F.col("p") * F.col("total"))
            .groupBy(group_col, "p").agg(F.min(value_col).alias("value")))
