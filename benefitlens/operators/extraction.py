"""From stored model replies to one typed record per article.

Replies are append-only: every call attempt is a row. The record of an
article comes from the newest usable reply, else the newest attempt, so a
later failure never displaces an earlier success. All parsing is native
(regular expressions and Spark's JSON functions), so the whole chain stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlens.functions import json_fields as J

ARTICLE_COLUMNS = ("article_id", "page_url", "title", "content", "published_on", "agency",
                   "fetched_at")
NO_REPLY = "no_reply"


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One row per reply_id (rows sharing a reply_id are copies)."""
    return replies.dropDuplicates(["reply_id"])


def parsed_replies(replies: DataFrame) -> DataFrame:
    """Distinct replies with their JSON span and status."""
    r = distinct_replies(replies).withColumn("span", J.json_span("reply_text"))
    return r.withColumn("status", J.reply_status("reply_text", "span"))


def usable_records(replies: DataFrame) -> DataFrame:
    """Replies with status ok; their ``span`` holds exactly one JSON object."""
    return parsed_replies(replies).where(F.col("status") == J.STATUS_OK)


def _choice_order() -> F.Column:
    # Usable replies first, then the newest request, then the largest id.
    return F.struct((F.col("status") == J.STATUS_OK).alias("usable"), "requested_at", "reply_id")


def chosen_replies(replies: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per article: the reply whose record counts, and the number of attempts.

    ``max_by`` is a partial aggregate, so each task keeps one candidate per
    article before the shuffle, whatever the number of retries.
    """
    p = parsed_replies(replies)
    picked = F.struct("reply_id", "status", "requested_at", *carry)
    agg = p.groupBy("article_id").agg(
        F.max_by(picked, _choice_order()).alias("c"),
        F.count("reply_id").alias("attempts"))
    return agg.select("article_id", "c.*", "attempts")


def records_from_chosen(articles: DataFrame, chosen: DataFrame) -> DataFrame:
    """The typed record table from articles and their chosen replies (with ``span``)."""
    base = articles.select(*ARTICLE_COLUMNS).join(
        chosen.select("article_id", "reply_id", "status", "span"), "article_id", "left")
    ok = F.col("status") == J.STATUS_OK
    error = F.when(F.col("reply_id").isNull(), F.lit(NO_REPLY)).when(~ok, F.col("status"))
    withrec = base.select(*ARTICLE_COLUMNS, "reply_id", error.alias("error"),
                          F.when(ok, F.col("span")).alias("span"))
    out = J.with_cleaned_fields(withrec, F.col("span"), [*ARTICLE_COLUMNS, "reply_id", "error"])
    fields = [n for n, k in J.RECORD_FIELDS if k != "key"]
    return out.select(*ARTICLE_COLUMNS, "reply_id", *fields, "error")


def failures_from_chosen(articles: DataFrame, chosen: DataFrame) -> DataFrame:
    """Articles whose chosen reply is not usable, with the raw reply kept."""
    failed = chosen.where(F.col("status") != J.STATUS_OK)
    return (failed.join(articles.select("article_id"), "article_id", "left_semi")
            .select("article_id", "reply_id", "status", "attempts", "reply_text",
                    "error_message"))


FAILURE_CARRY = ("span", "reply_text", "error_message")


def records(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """The typed record table: article columns, chosen reply id, 18 fields, error."""
    return records_from_chosen(articles, chosen_replies(replies, carry=("span",)))


def failures(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """Articles whose chosen reply is not usable, with the raw reply kept."""
    return failures_from_chosen(articles, chosen_replies(replies, carry=FAILURE_CARRY))


def pending(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """Articles without a usable reply: the next run's work list."""
    p = parsed_replies(replies)
    per_article = p.groupBy("article_id").agg(
        F.max(F.col("status") == J.STATUS_OK).alias("has_ok"),
        F.count("reply_id").alias("attempts"),
        F.max_by("status", F.struct("requested_at", "reply_id")).alias("last_status"))
    joined = articles.select("article_id").join(per_article, "article_id", "left")
    return (joined.where(~F.coalesce(F.col("has_ok"), F.lit(False)))
            .select("article_id", F.coalesce("attempts", F.lit(0)).cast("bigint")
                    .alias("attempts"), "last_status"))


def article_documents(articles: DataFrame) -> DataFrame:
    """The text sent to the model per article: labelled id, title, content."""
    doc = F.concat(F.lit("article_id: "), F.col("article_id").cast("string"), F.lit("\n\n"),
                   F.coalesce("title", F.lit("")), F.lit("\n"),
                   F.coalesce("content", F.lit("")), F.lit("\n"))
    return articles.select("article_id", doc.alias("document"))


# Columns of the continuously maintained records table.
UPSERT_FIELDS = ("case_status", "subject_name", "subject_type", "settlement_amount",
                 "restitution_amount", "resolution_date", "violation_types")
UPSERT_COLUMNS = ("article_id", "reply_id", *UPSERT_FIELDS, "error")


def reply_candidates(replies: DataFrame) -> DataFrame:
    """Each reply as a candidate record, with its rank columns.

    Candidates compete per article by (usable, requested_at, reply_id): a
    usable reply beats any failure and newer beats older.
    """
    p = parsed_replies(replies)
    ok = F.col("status") == J.STATUS_OK
    staged = p.select("article_id", "reply_id", ok.alias("usable"), "requested_at",
                      F.when(~ok, F.col("status")).alias("error"),
                      F.when(ok, F.col("span")).alias("span"))
    out = J.with_cleaned_fields(staged, F.col("span"),
                                ["article_id", "reply_id", "usable", "requested_at", "error"],
                                UPSERT_FIELDS)
    return out.select("article_id", "reply_id", "usable", "requested_at", *UPSERT_FIELDS, "error")


def candidate_order() -> list[F.Column]:
    return [F.col("usable").desc_nulls_last(), F.col("requested_at").desc_nulls_last(),
            F.col("reply_id").desc_nulls_last()]


def records_view(articles: DataFrame, chosen: DataFrame) -> DataFrame:
    """Every article with its chosen record; articles without replies say no_reply."""
    joined = articles.select("article_id").join(chosen.drop("usable", "requested_at"),
                                                "article_id", "left")
    error = F.when(F.col("reply_id").isNull(), F.lit(NO_REPLY)).otherwise(F.col("error"))
    return joined.select("article_id", "reply_id", *UPSERT_FIELDS, error.alias("error"))
