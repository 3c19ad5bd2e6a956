"""Bounds on the change in drug deductible from one plan year to the next.

Members are followed through the crosswalk into their successor plans. A
continuing plan's next-year deductible is known; a terminated plan (or one
without a crosswalk status) gets the lowest and highest deductible offered in
its county, else its state, next year -- hence a lower and an upper bound.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitlens.functions.states import STATE_NAMES, UNKNOWN_STATE, state_name
from benefitlens.operators.crosswalk import TERMINATED
from benefitlens.operators.landscape import DEDUCTIBLE, county_bounds, sentinel_for, state_bounds
from benefitlens.operators.snapshots import year_slice

PDP = "Medicare Prescription Drug Plan"

DETAIL_COLUMNS = (
    "plan_type", "offers_part_d", "parent_organization", "organization_marketing_name",
    "state", "county", "cid_curr", "pid_curr", "enrollment", "dd_curr", "dd_next_max",
    "dd_next_min", "dd_diff_max", "dd_diff_min", "wt_dd_diff_max", "wt_dd_diff_min", "cw_status")

SUMMARY_COLUMNS = ("avg_dd_diff_max", "avg_dd_diff_min", "sum_wt_dd_diff_max",
                   "sum_wt_dd_diff_min", "members", "matched_members")


def _place(state: str | Column, county: str | Column) -> Column:
    """A region as one string, which maps find much faster than a struct."""
    return F.concat(state, F.lit("\n"), county)


def _by_plan(offers: DataFrame, amount: str) -> DataFrame:
    """One row per plan with a map from each region to the plan's offers there, repeated ones included."""
    here = (offers.where("contract_id is not null and plan_id is not null and state is not null "
                         "and county is not null")
            .groupBy("contract_id", "plan_id", _place("state", "county").alias("place"))
            .agg(F.collect_list(F.struct(F.col(amount).alias("value"))).alias("found")))
    return here.groupBy("contract_id", "plan_id").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "found"))).alias("offers"))


def plan_profiles(pairs: DataFrame, curr: DataFrame, nxt: DataFrame,
                  amount: str = DEDUCTIBLE) -> DataFrame:
    """All that the lookups need to know about a plan, in one row per plan (cid_curr, pid_curr).

    ``offers`` are the plan's own offers in ``curr``. ``successors`` holds the ids and status of each
    successor with its offers in ``nxt``. A plan is offered in so many counties at most, so rows
    stay small; only these lookup tables are shuffled to build them.
    """
    after = _by_plan(nxt, amount).withColumnsRenamed(
        {"contract_id": "cid_next", "plan_id": "pid_next", "offers": "offers_next"})
    successors = (pairs.where("cid_curr is not null and pid_curr is not null")
                  .join(after, ["cid_next", "pid_next"], "left")
                  .groupBy("cid_curr", "pid_curr")
                  .agg(F.collect_list(F.struct("cw_status", "offers_next")).alias("successors")))
    own = _by_plan(curr, amount).withColumnsRenamed({"contract_id": "cid_curr", "plan_id": "pid_curr"})
    return own.join(successors, ["cid_curr", "pid_curr"], "full")


def _values_at(offers: str | Column, sentinel: str) -> Column:
    """The values found for a row's place: each county match with each state-wide one.

    A county value comes before a state-wide one. A lookup without any match counts as one NULL.
    """
    def matches(county: Column) -> Column:
        found = F.try_element_at(offers, _place("state", county))["value"]
        return F.coalesce(found, F.array(F.lit(None)))

    offers = F.col(offers) if isinstance(offers, str) else offers
    wide = matches(F.lit(sentinel))
    return F.flatten(F.transform(matches(F.col("county")),
                                 lambda x: F.transform(wide, lambda y: F.coalesce(x, y))))


def broadcast_small(lookup: DataFrame, rows: int = 100_000) -> DataFrame:
    """``lookup`` marked for a broadcast if it has at most ``rows`` narrow rows, else as it is."""
    few = lookup.limit(rows + 1).count() <= rows
    return F.broadcast(lookup) if few else lookup


def deductible_change_detail(snapshot: DataFrame, pairs: DataFrame, landscape: DataFrame,
                             curr_year: int, next_year: int,
                             sentinel_curr: str | None = None, sentinel_next: str | None = None,
                             state_names: Mapping[str, str] = STATE_NAMES,
                             terminated_status: str = TERMINATED,
                             amount: str = DEDUCTIBLE) -> DataFrame:
    """One row per snapshot row and successor, with deductible bounds and changes.

    Every lookup is a left join on exact keys; repeated landscape keys fan out
    (they are real offers, so they are never made unique silently). Crosswalk and offers come as
    one profile per plan, so the snapshot is shuffled by plan once at most, whatever its
    size. ``amount`` names the landscape column to follow, such as the monthly premium.
    """
    s_curr = sentinel_for(curr_year) if sentinel_curr is None else sentinel_curr
    s_next = sentinel_for(next_year) if sentinel_next is None else sentinel_next
    facts = snapshot.select(
        F.col("contract_id").alias("cid_curr"), F.col("plan_id").alias("pid_curr"),
        state_name("state", state_names).alias("state"), "county", "plan_type", "offers_part_d",
        "parent_organization", "organization_marketing_name", "enrollment")
    curr, nxt = (year_slice(landscape, year).select("state", "county", "contract_id", "plan_id", amount)
                 for year in (curr_year, next_year))

    cb = broadcast_small(county_bounds(nxt, amount).select(
        "state", "county", F.col("dd_min").alias("cb_min"), F.col("dd_max").alias("cb_max")))
    # One row for each name that a state code can have, so it is always small enough to broadcast.
    names = [*state_names.values(), UNKNOWN_STATE]
    sb = F.broadcast(state_bounds(nxt.where(F.col("state").isin(names)), amount).select(
        "state", F.col("dd_min").alias("sb_min"), F.col("dd_max").alias("sb_max")))

    placed = (facts.join(plan_profiles(pairs, curr, nxt, amount), ["cid_curr", "pid_curr"], "left")
              .join(cb, ["state", "county"], "left").join(sb, ["state"], "left"))
    kept = ("plan_type", "offers_part_d", "parent_organization", "organization_marketing_name",
            "state", "county", "cid_curr", "pid_curr", "enrollment", "cb_min", "cb_max", "sb_min", "sb_max")
    followed = placed.select(*kept, _values_at("offers", s_curr).alias("values"),
                             F.explode_outer("successors").alias("to"))
    joined = (followed.select(*kept, F.col("to.cw_status").alias("cw_status"),
                              _values_at(F.col("to.offers_next"), s_next).alias("values_next"),
                              F.explode("values").alias("dd_curr"))
              .select(*kept, "cw_status", "dd_curr", F.explode("values_next").alias("dd_next")))

    continuing = F.col("cw_status").isNotNull() & (F.col("cw_status") != F.lit(terminated_status))
    hi = F.when(continuing, F.col("dd_next")).otherwise(F.coalesce("cb_max", "sb_max"))
    lo = F.when(continuing, F.col("dd_next")).otherwise(F.coalesce("cb_min", "sb_min"))
    staged = joined.select(
        "plan_type", "offers_part_d", "parent_organization", "organization_marketing_name",
        "state", "county", "cid_curr", "pid_curr", "enrollment", "cw_status",
        "dd_curr", hi.alias("dd_next_max"), lo.alias("dd_next_min"))
    enrollment = F.col("enrollment").cast("double")
    return staged.select(
        *DETAIL_COLUMNS[:10], "dd_next_max", "dd_next_min",
        (F.col("dd_next_max") - F.col("dd_curr")).alias("dd_diff_max"),
        (F.col("dd_next_min") - F.col("dd_curr")).alias("dd_diff_min"),
        ((F.col("dd_next_max") - F.col("dd_curr")) * enrollment).alias("wt_dd_diff_max"),
        ((F.col("dd_next_min") - F.col("dd_curr")) * enrollment).alias("wt_dd_diff_min"),
        "cw_status")


def summary_parts(keep: Column | None = None) -> dict[str, Column]:
    """Aggregates of the weighted-change summary over rows where ``keep`` holds.

    Rows with a NULL change leave the sums but stay in ``members``; a zero or
    NULL ``members`` gives NULL averages (``try_divide``, safe under ANSI).
    """
    def only(c: Column) -> Column:
        return c if keep is None else F.when(keep, c)

    return {
        "sum_wt_dd_diff_max": F.sum(only(F.col("wt_dd_diff_max"))),
        "sum_wt_dd_diff_min": F.sum(only(F.col("wt_dd_diff_min"))),
        "members": F.sum(only(F.col("enrollment"))).cast("bigint"),
        "matched_members": F.sum(only(F.when(F.col("wt_dd_diff_min").isNotNull(),
                                             F.col("enrollment")))).cast("bigint"),
    }


def summary_aggs(keep: Column | None = None) -> list[Column]:
    return [c.alias(name) for name, c in summary_parts(keep).items()]


def finish_summary(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(
        *keys,
        F.try_divide("sum_wt_dd_diff_max", "members").alias("avg_dd_diff_max"),
        F.try_divide("sum_wt_dd_diff_min", "members").alias("avg_dd_diff_min"),
        "sum_wt_dd_diff_max", "sum_wt_dd_diff_min", "members", "matched_members")


def weighted_change_summary(detail: DataFrame, keep: Column | None = None) -> DataFrame:
    """One-row enrollment-weighted average change, lower and upper bound."""
    return finish_summary(detail.agg(*summary_aggs(keep)))


def weighted_change_by(detail: DataFrame, *keys: str) -> DataFrame:
    """The weighted-change summary per group of ``keys`` (NULL its own group)."""
    return finish_summary(detail.groupBy(*keys).agg(*summary_aggs()), *keys)


def excluding_pdp(plan_type: str = PDP) -> Column:
    return F.col("plan_type").isNotNull() & (F.col("plan_type") != F.lit(plan_type))


def zero_deductible() -> Column:
    return F.col("dd_curr") == 0


def cohort_report(detail: DataFrame, pdp_type: str = PDP,
                  zero_cohort: str = "zero_deductible") -> DataFrame:
    """All three cohort summaries from one pass over the detail.

    Conditional sums compute every cohort in a single aggregation (one scan,
    one partial aggregate per task); ``stack`` then turns the wide row into
    one row per cohort.
    """
    cohorts = [("all", None), ("excluding_pdp", excluding_pdp(pdp_type)),
               (zero_cohort, zero_deductible())]
    aggs = [c.alias(f"{name}__{part}") for name, keep in cohorts
            for part, c in summary_parts(keep).items()]
    wide = detail.agg(*aggs)
    parts = ", ".join(
        f"'{name}', `{name}__sum_wt_dd_diff_max`, `{name}__sum_wt_dd_diff_min`, "
        f"`{name}__members`, `{name}__matched_members`" for name, _ in cohorts)
    long = wide.selectExpr(
        f"stack({len(cohorts)}, {parts}) as (cohort, sum_wt_dd_diff_max, sum_wt_dd_diff_min, "
        "members, matched_members)")
    return finish_summary(long, "cohort")
