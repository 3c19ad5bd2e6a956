"""Repair enrollment rows so that their plans and places match crosswalk and landscape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benefitlens.functions.states import REGION_NAMES, code_lookup
from benefitlens.functions.unicode import without_accents
from benefitlens.operators.deductibles import broadcast_small

#: Attributes that all rows of a plan and month share.
PLAN_ATTRIBUTES = ("plan_type", "offers_part_d", "parent_organization", "organization_marketing_name")
REPAIRED = ("plan_id", "state", "county", *PLAN_ATTRIBUTES)


def _folded(county: Column | str) -> Column:
    return F.lower(without_accents(F.regexp_replace(county, r"(?U)^\s+|\s+$", "")))


def repaired_rows(enrollment: DataFrame, landscape: DataFrame) -> DataFrame:
    """Every row of ``enrollment`` repaired, with the values it had before in the struct ``old``.

    Short plan ids get their leading zeros and state codes become names. A county that the landscape doesn't
    list takes the listed spelling, if there is just one that differs only in case, accents and
    outer blanks. A missing attribute takes the value that all other rows of the plan and month
    agree on. The rows are shuffled once, by plan and month.
    """
    spellings = broadcast_small(landscape.groupBy(
        "state", _folded("county").alias("folded")).agg(F.collect_set("county").alias("spellings")))
    plan_id = F.when(F.col("plan_id").rlike("^[0-9]{1,2}$"), F.lpad("plan_id", 3, "0")).otherwise(F.col("plan_id"))
    named = F.coalesce(code_lookup("state", REGION_NAMES, None), F.col("state"))
    spelt = F.when((F.size("spellings") == 1) & ~F.array_contains("spellings", F.col("county")),
                   F.element_at("spellings", 1)).otherwise(F.col("county"))
    placed = (enrollment.withColumn("old", F.struct(*REPAIRED))
              .withColumns({"plan_id": plan_id, "state": named, "folded": _folded("county")})
              .join(spellings, ["state", "folded"], "left").withColumn("county", spelt))
    month = Window.partitionBy("contract_id", "plan_id", "file_date")
    filled = {c: F.coalesce(c, F.when(F.min(c).over(month) == F.max(c).over(month), F.min(c).over(month)))
              for c in PLAN_ATTRIBUTES}
    return placed.withColumns(filled).select(*enrollment.columns, "old")


def changed_values(repaired: DataFrame) -> DataFrame:
    """One row per repaired value: the row's new key, the column, and its old and new value."""
    changes = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col("old")[c].alias("old_value"),
                                 F.col(c).alias("new_value")) for c in REPAIRED))
    differ = F.filter(changes, lambda x: ~x.old_value.eqNullSafe(x.new_value))
    return repaired.select("file_date", "contract_id", "plan_id", "state", "county", "loaded_at",
                           F.explode(differ).alias("c")).select(
        "file_date", "contract_id", "plan_id", "state", "county", "loaded_at", "c.*")
