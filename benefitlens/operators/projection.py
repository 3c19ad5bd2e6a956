"""Where members will be next year, and how concentrated county markets become."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benefitlens.operators.deductibles import PDP


def serving_plans(places: DataFrame, offers: DataFrame, sentinel: str) -> DataFrame:
    """Which plans (with drug_plan of the offer) serve each of ``places`` (place: state and county).

    Offers under the ``sentinel`` county serve their whole state, others their county only.
    """
    offers = offers.select("state", "county", "contract_id", "plan_id", drug_plan()).distinct()
    known = places.select("place", F.col("place.state").alias("state"), F.col("place.county").alias("county"))
    columns = ("place", "contract_id", "plan_id", "drug_plan")
    near = known.join(offers.where(F.col("county") != sentinel), ["state", "county"]).select(*columns)
    wide = known.drop("county").join(offers.where(F.col("county") == sentinel).drop("county"), "state")
    return near.union(wide.select(*columns)).distinct()


def drug_plan() -> Column:
    """Whether a plan is a stand-alone drug plan; an unknown plan type counts as no."""
    return F.coalesce(F.col("plan_type") == PDP, F.lit(False)).alias("drug_plan")


def project_enrollment(members: DataFrame, pairs: DataFrame, offers: DataFrame, sentinel: str) -> DataFrame:
    """Next year's members of every plan and place.

    Members follow the crosswalk ``pairs``, equally to each successor that serves their place. Without one,
    they move to the plans of their product there, in proportion to the members who followed to each,
    or equally if none did. Where there is no such plan, they stay in a row without plan.
    """
    held = members.groupBy(F.struct("state", "county").alias("place"), drug_plan(), "contract_id", "plan_id").agg(
        F.sum("enrollment").cast("double").alias("held"))
    serving = serving_plans(held.select("place").distinct(), offers, sentinel)
    successors = pairs.where("cid_next is not null and pid_next is not null").select(
        F.col("cid_curr").alias("contract_id"), F.col("pid_curr").alias("plan_id"), "cid_next", "pid_next").distinct()
    local = serving.select("place", F.col("contract_id").alias("cid_next"), F.col("plan_id").alias("pid_next")).distinct()
    own = ["place", "drug_plan", "contract_id", "plan_id"]
    led = held.select(*own).join(successors, ["contract_id", "plan_id"]).join(local, ["place", "cid_next", "pid_next"])
    to = led.groupBy(*own).agg(F.collect_list(F.struct("cid_next", "pid_next")).alias("to"))
    spread = held.join(to, own, "left")

    followed = spread.where("to is not null").select(
        "place", "drug_plan", (F.col("held") / F.size("to")).alias("part"), F.explode("to").alias("x")).groupBy(
            "place", "drug_plan", F.col("x.cid_next").alias("contract_id"), F.col("x.pid_next").alias("plan_id")).agg(
                F.sum("part").alias("followed"))
    left = spread.where("to is null").groupBy("place", "drug_plan").agg(F.sum("held").alias("left"))
    # Each plan that members of a product can move to, with those who followed to it.
    here = Window.partitionBy("place", "drug_plan")
    keys = ["place", "drug_plan", "contract_id", "plan_id"]
    options = serving.join(followed, keys, "left").withColumn("weight", F.coalesce("followed", F.lit(0.0)))
    share = F.when(F.sum("weight").over(here) > 0, F.col("weight") / F.sum("weight").over(here)).otherwise(
        1 / F.count(F.lit(1)).over(here))
    moved = left.join(options.select(*keys, share.alias("share")), ["place", "drug_plan"], "left").select(
        *keys, (F.col("left") * F.coalesce("share", F.lit(1.0))).alias("moved"))
    none = F.lit(0.0)
    both = followed.select(*keys, "followed", none.alias("moved")).union(
        moved.select(*keys, none.alias("followed"), "moved"))
    return (both.groupBy(*keys).agg(F.sum("followed").alias("followed"), F.sum("moved").alias("moved"))
            .withColumn("members", F.col("followed") + F.col("moved")).where("members > 0")
            .select("place.state", "place.county", "drug_plan", "contract_id", "plan_id", "followed", "moved",
                    "members"))


def market_concentration(now: DataFrame, projected: DataFrame, organisations: DataFrame) -> DataFrame:
    """Members, organisations and concentration of each county's market, now and next year.

    ``now`` has enrollment, ``projected`` members, per state, county and contract_id. ``organisations`` names the
    organisation of a contract; a contract without one stands for itself. Concentration is the sum
    of the squared percentages of the county's members that each organisation holds.
    """
    def held(rows: DataFrame, year: str) -> DataFrame:
        named = rows.where("county is not null and contract_id is not null").join(organisations, "contract_id", "left")
        per = named.groupBy("state", "county", F.coalesce("organisation", "contract_id").alias("o")).agg(
            F.sum("members").alias("m"))
        total = F.sum("m")
        return per.groupBy("state", "county").agg(
            total.alias(f"members_{year}"), F.count(F.lit(1)).alias(f"organizations_{year}"),
            # Rounded, as the order of summing changes the last digits.
            F.round(10_000 * F.sum(F.col("m") * F.col("m")) / (total * total), 9).alias(f"concentration_{year}"))

    both = held(now, "now").join(held(projected, "next"), ["state", "county"], "full")
    zero = F.lit(0).cast("long")
    return both.select(
        "state", "county", F.coalesce(F.round("members_now").cast("long"), zero).alias("members_now"),
        F.coalesce("organizations_now", zero).alias("organizations_now"),
        F.coalesce("organizations_next", zero).alias("organizations_next"),
        "concentration_now", "concentration_next",
        (F.col("concentration_next") - F.col("concentration_now")).alias("change"))
