"""Link enforcement records that report the same case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benefitlens.functions.states import REGION_NAMES, code_lookup
from benefitlens.operators.enforcement import subject_keys, successful
from benefitlens.session import cut_lineage


def linked_groups(links: DataFrame) -> DataFrame:
    """item and leader (the smallest item that links lead to) for all items that ``links`` (a, b) connect.

    Links are redrawn until each item is linked with its leader only. In turn, items pass their larger
    and their smaller neighbours on to their smallest one, which halves long chains again and again.
    """
    def redrawn(held: DataFrame) -> DataFrame:
        smallest = held.groupBy("a").agg(F.least("a", F.min("b")).alias("leader"))
        return held.join(smallest, "a")

    now = cut_lineage(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        up = redrawn(now.union(now.select("b", "a"))).where("b > a").select(
            F.col("b").alias("a"), F.col("leader").alias("b")).distinct()
        down = redrawn(up).select(F.explode(F.array("a", "b")).alias("a"), F.col("leader").alias("b"))
        after = cut_lineage(down.where("a <> b").distinct())
        if after.exceptAll(now).isEmpty() and now.exceptAll(after).isEmpty():
            leaders = now.select(F.col("b").alias("a"), "b").distinct()
            return now.union(leaders).toDF("item", "leader")
        now = after


def _state_key(state: Column | str) -> Column:
    """A state's name in lower case, whether it is given by code or name; NULL if empty."""
    text = F.lower(F.regexp_replace(state, r"(?U)^\s+|\s+$", ""))
    named = F.coalesce(code_lookup(F.upper(text), {k: v.lower() for k, v in REGION_NAMES.items()}, None), text)
    return F.when(named != "", named)


def enforcement_cases(records: DataFrame) -> DataFrame:
    """One row per case: its records, first and last action, latest status and largest amounts.

    Records belong together if they are from one page, or share a subject and a state and their years of
    violation overlap, directly or through others. Subjects are compared as in
    ``subject_keys``. Years that overlap form one stretch, so no pairs of records are made.
    """
    ok = cut_lineage(successful(records).select(
        "article_id", "page_url", "subject_name", "location_state", "violation_start_date",
        "violation_end_date", "resolution_date", "case_status", "settlement_amount",
        "restitution_amount", "error"))
    same_page = Window.partitionBy("page_url")
    pages = ok.select(F.col("article_id").alias("a"), F.min("article_id").over(same_page).alias("b"))

    years = [F.year(c) for c in ("violation_start_date", "violation_end_date")]
    placed = subject_keys(ok).select("article_id", "subject_key").join(ok.select(
        "article_id", _state_key("location_state").alias("state"), F.least(*years).alias("low"),
        F.greatest(*years).alias("high")), "article_id").where("state is not null and low is not null")
    subject = Window.partitionBy("subject_key", "state").orderBy("low", "high", "article_id")
    reached = F.max("high").over(subject.rowsBetween(Window.unboundedPreceding, -1))
    apart = placed.withColumn("new", F.coalesce((F.col("low") > reached).cast("int"), F.lit(0)))
    stretch = apart.withColumn("stretch", F.sum("new").over(subject))
    together = Window.partitionBy("subject_key", "state", "stretch")
    subjects = stretch.select(F.col("article_id").alias("a"), F.min("article_id").over(together).alias("b"))

    groups = linked_groups(pages.union(subjects))
    return (ok.join(groups.withColumnRenamed("item", "article_id"), "article_id", "left")
            .groupBy(F.coalesce("leader", "article_id").alias("case_id")).agg(
                F.count(F.lit(1)).alias("records"), F.min("resolution_date").alias("first_action"),
                F.max("resolution_date").alias("last_action"),
                F.max_by("case_status", F.struct("resolution_date", "article_id")).alias("last_status"),
                F.max("settlement_amount").alias("settlement_amount"),
                F.max("restitution_amount").alias("restitution_amount")))
