"""Data-dictionary analytics and catalog-grounded prompts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TRIM = r"(?U)^\s+|\s+$"


def category_summary(fields: DataFrame) -> DataFrame:
    return fields.groupBy("doc_id", "category_pos").agg(
        F.first("dataset").alias("dataset"), F.first("category").alias("category"),
        F.count(F.lit(1)).alias("fields"),
        F.count(F.when(F.col("description").isNull() | (F.col("description") == ""), 1))
         .alias("undescribed"),
        F.max(F.length("field_name")).cast("int").alias("longest_name"))


def field_search(fields: DataFrame, term: str) -> DataFrame:
    """Fields whose name or description contains ``term``, ignoring case."""
    if not term:
        raise ValueError("the search term must not be empty")
    t = F.lower(F.lit(term))
    in_name = F.coalesce(F.contains(F.lower("field_name"), t), F.lit(False))
    in_desc = F.coalesce(F.contains(F.lower("description"), t), F.lit(False))
    matched = (F.when(in_name & in_desc, "both").when(in_name, "name")
               .when(in_desc, "description"))
    return (fields.withColumn("matched_in", matched).where(F.col("matched_in").isNotNull())
            .select("doc_id", "category_pos", "field_pos", "dataset", "category", "field_name",
                    "description", "matched_in"))


def repeated_fields(fields: DataFrame) -> DataFrame:
    return (fields.groupBy("doc_id", "field_name").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.count_distinct("description").alias("descriptions"))
        .where(F.col("occurrences") >= 2))


def catalog_bundle(documents: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """One row: the chosen readable catalogs joined with blank lines, and their count.

    The chosen files are a caller-supplied list, so the bundle is bounded by
    that choice; identical texts are kept once, at their first position.
    """
    docs = documents.where(F.col("file_name").isin(list(file_names)))
    first = (docs.groupBy("xml_text")
             .agg(F.min(F.struct("file_name", "doc_id")).alias("pos")))
    agg = first.agg(F.array_sort(F.collect_list(F.struct("pos", "xml_text"))).alias("b"))
    bundle = F.array_join(F.transform("b", lambda s: s["xml_text"]), "\n\n")
    return agg.select(bundle.alias("bundle"), F.size("b").cast("int").alias("catalogs"))


def catalog_prompts(prompts: DataFrame, bundle: DataFrame) -> DataFrame:
    """Each filled prompt followed by the bundle.

    The bundle is one row, so it enters as scalar subqueries: computed once
    and shipped to every task, with no join.
    """
    text = bundle.select("bundle").scalar()
    count = bundle.select("catalogs").scalar()
    message = F.when(count > 0, F.concat("prompt", F.lit("\n\n"), text)).otherwise(F.col("prompt"))
    return prompts.select("profile_id", message.alias("message"), count.alias("catalogs"))


def profile_dedup(profiles: DataFrame) -> DataFrame:
    """Collapse repeated submissions of the same form into the earliest one."""
    def norm(c: str):
        return F.lower(F.regexp_replace(F.col(c), _TRIM, ""))

    keyed = profiles.select("profile_id", "submitted_at", norm("company_type").alias("k1"),
                            norm("core_business").alias("k2"), norm("objective").alias("k3"))
    groups = keyed.groupBy("k1", "k2", "k3").agg(
        F.min(F.struct("submitted_at", "profile_id")).alias("keep"),
        F.array_sort(F.collect_list("profile_id")).alias("ids"),
        F.count(F.lit(1)).alias("copies"))
    keep = F.col("keep.profile_id")
    return groups.select(keep.alias("profile_id"),
                         F.filter("ids", lambda i: i != keep).alias("copy_ids"), "copies")

