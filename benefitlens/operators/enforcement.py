"""Analytics over the typed enforcement records and the crawled articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benefitlens.functions import json_fields as J
from benefitlens.functions.unicode import name_parts

CASE_STATUSES = ("Settlement", "Criminal Charges", "Guilty Plea", "Sentencing", "Indictment",
                 "Arrest")
SUBJECT_TYPES = ("Individual", "Organization")


def successful(records: DataFrame) -> DataFrame:
    return records.where(F.col("error").isNull())


def case_status_counts(records: DataFrame) -> DataFrame:
    ok = successful(records)
    return ok.groupBy("case_status").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("subject_type") == "Individual", 1)).alias("subjects_individual"),
        F.count(F.when(F.col("subject_type") == "Organization", 1)).alias("subjects_organization"))


def top_settlements(records: DataFrame, n: int = 20) -> DataFrame:
    """The n largest settlements; the limit is the report's purpose."""
    ok = successful(records).where(F.col("settlement_amount").isNotNull())
    order = [F.col("settlement_amount").desc(), F.col("article_id").asc()]
    top = ok.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "article_id", "page_url", "subject_name", "location_state",
                      "settlement_amount", "resolution_date")


def totals_by_state_year(records: DataFrame) -> DataFrame:
    ok = successful(records)
    return ok.groupBy("location_state", F.year("resolution_date").alias("resolution_year")).agg(
        F.count(F.lit(1)).alias("cases"),
        F.sum("settlement_amount").alias("settlement_total"),
        F.sum("restitution_amount").alias("restitution_total"))


def _normalized_items(col: str) -> F.Column:
    return F.filter(F.transform(col, lambda x: F.lower(F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))),
                    lambda x: x.isNotNull() & (x != ""))


def violation_type_counts(records: DataFrame) -> DataFrame:
    ok = successful(records).select("article_id",
                                    F.explode(_normalized_items("violation_types"))
                                    .alias("violation_type"))
    return ok.groupBy("violation_type").agg(
        F.count_distinct("article_id").alias("articles"), F.count(F.lit(1)).alias("mentions"))


def violation_type_heavy_hitters(records: DataFrame, k: int = 10) -> DataFrame:
    """Top violation types by records naming them.

    Counts are exact: per-type partial counts merge like a sketch would, and
    only the k largest leave the final aggregation.
    """
    counts = violation_type_counts(records)
    order = [F.col("articles").desc(), F.col("violation_type").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "violation_type", F.col("articles").alias("articles_est"))


def restitution_by_program(records: DataFrame) -> DataFrame:
    ok = successful(records).select(
        "article_id", "restitution_amount", "settlement_amount",
        F.explode(F.array_distinct(_normalized_items("affected_programs"))).alias("program"))
    return ok.groupBy("program").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("restitution_amount").alias("restitution_total"),
        F.sum("settlement_amount").alias("settlement_total"))


def subject_keys(records: DataFrame) -> DataFrame:
    ok = successful(records).where(F.col("subject_name").isNotNull())
    return ok.select("article_id", "page_url", "resolution_date",
                     F.explode(name_parts("subject_name")).alias("subject_key"))


def subject_repeat_offenders(records: DataFrame) -> DataFrame:
    keys = subject_keys(records)
    agg = keys.groupBy("subject_key").agg(
        F.count_distinct("page_url").alias("pages"),
        F.count_distinct("article_id").alias("records"),
        F.min("resolution_date").alias("first_resolution"),
        F.max("resolution_date").alias("last_resolution"))
    return agg.where(F.col("pages") >= 2)


def distinct_subjects(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Records with a subject, and the approximate number of distinct subjects.

    One aggregation: each record is exploded into its name parts, the first
    part (or the empty placeholder) counts the record once, and a
    HyperLogLog++ sketch counts the distinct parts.
    """
    ok = successful(records).where(F.col("subject_name").isNotNull())
    parts = ok.select(F.posexplode_outer(name_parts("subject_name")).alias("pos", "p"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return parts.agg(F.count(F.when(first, 1)).alias("records"),
                     F.approx_count_distinct("p", rsd).alias("subjects"))


def enum_violations(usable: DataFrame) -> DataFrame:
    """Usable replies whose subject type or case status is outside the allowed values."""
    vals = J.with_cleaned_fields(usable, F.col("span"), ["reply_id", "article_id"],
                                 ("subject_type", "case_status"))
    checks = F.array(
        F.when(F.col("subject_type").isNotNull() & ~F.col("subject_type").isin(list(SUBJECT_TYPES)),
               F.struct(F.lit("subject_type").alias("field"), F.col("subject_type").alias("value"))),
        F.when(F.col("case_status").isNotNull() & ~F.col("case_status").isin(list(CASE_STATUSES)),
               F.struct(F.lit("case_status").alias("field"), F.col("case_status").alias("value"))))
    exploded = vals.select("reply_id", "article_id", F.explode(checks).alias("v"))
    return exploded.where(F.col("v").isNotNull()).select("reply_id", "v.field", "article_id",
                                                         "v.value")


def model_call_attempts(parsed: DataFrame) -> DataFrame:
    """Calls, outcomes and truncations per model and UTC day."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))
    s = F.col("status")
    return parsed.groupBy("model", day.alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(s == J.STATUS_OK, 1)).alias("ok"),
        F.count(F.when(s == J.STATUS_CALL_FAILED, 1)).alias("call_failed"),
        F.count(F.when(s == J.STATUS_NO_JSON, 1)).alias("no_json"),
        F.count(F.when(s == J.STATUS_BAD_JSON, 1)).alias("bad_json"),
        F.count(F.when(F.col("stop_reason") == "max_tokens", 1)).alias("truncated"),
        F.count_distinct("article_id").alias("articles"))


def url_duplicates(articles: DataFrame) -> DataFrame:
    """Pages crawled under two or more ids, with the id to keep."""
    agg = articles.groupBy("page_url").agg(
        F.array_sort(F.collect_list("article_id")).alias("article_ids"),
        F.count(F.lit(1)).alias("copies"),
        F.min("article_id").alias("kept_article_id"),
        F.count_distinct(F.sha2("content", 256)).alias("n_contents"),
        F.count(F.when(F.col("content").isNull(), 1)).alias("n_null"))
    same = (((F.col("n_null") == 0) & (F.col("n_contents") == 1))
            | (F.col("n_null") == F.col("copies")))
    return (agg.where(F.col("copies") >= 2)
            .select("page_url", "article_ids", "copies", "kept_article_id",
                    same.alias("same_content")))


def text_stats(articles: DataFrame) -> DataFrame:
    """Code points, words and lines of each article's content."""
    c = F.col("content")
    words = F.size(F.filter(F.split(c, r"(?U)[\s\x{1c}-\x{1f}]+", -1), lambda x: x != ""))
    lines = F.when(F.length(c) == 0, 0).otherwise(
        F.length(c) - F.length(F.regexp_replace(c, "\n", "")) + 1)
    return articles.select(
        "article_id", F.length(c).cast("bigint").alias("chars"),
        F.when(c.isNotNull(), words).cast("bigint").alias("words"),
        lines.cast("bigint").alias("lines"), F.length("title").cast("bigint").alias("title_chars"))


def monthly_trend(articles: DataFrame) -> DataFrame:
    return articles.groupBy(F.trunc("published_on", "month").alias("month"), "agency").agg(
        F.count(F.lit(1)).alias("articles"), F.count_distinct("page_url").alias("pages"))
