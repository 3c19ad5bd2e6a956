"""Enforcement-text extraction: prompts, pending work, reply parsing, records.

Jobs take the SparkSession and the folder holding ``enforcement_articles`` and
``extraction_replies`` and return DataFrames; the record and quarantine jobs
also write their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.functions import json_fields as J
from benefitlens.operators import enforcement as E
from benefitlens.operators import extraction as X
from benefitlens.operators import prompts as P
from benefitlens.operators.cases import enforcement_cases as link_cases
from benefitlens.operators.grounding import grounding
from benefitlens.operators.status_prediction import predict_status
from benefitlens.session import cut_lineage, result_path
from benefitlens.sources.sinks import write_table
from benefitlens.sources.tables import ARTICLES, REPLIES, read_table


def _articles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, ARTICLES)


def _replies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, REPLIES)


def article_documents(spark: SparkSession, base: str) -> DataFrame:
    """The text sent to the model for each article."""
    return X.article_documents(_articles(spark, base))


def extraction_prompts(spark: SparkSession, base: str,
                       system_prompt: str = P.EXTRACTION_SYSTEM_PROMPT,
                       user_template: str = P.EXTRACTION_USER_TEMPLATE) -> DataFrame:
    """The shared instruction and the per-article user message."""
    return P.extraction_prompts(_articles(spark, base), system_prompt, user_template)


def pending_articles(spark: SparkSession, base: str) -> DataFrame:
    """Articles without a usable reply, with attempts so far and the last status."""
    return X.pending(_articles(spark, base), _replies(spark, base))


def preview_articles(spark: SparkSession, base: str, n: int = 1) -> DataFrame:
    """The n pending articles with the smallest ids, with their documents.

    A capped trial batch: the limit is the feature, applied before any call.
    """
    ids = pending_articles(spark, base).select("article_id").orderBy("article_id").limit(n)
    return X.article_documents(_articles(spark, base)).join(ids, "article_id", "left_semi")


def reply_json_span(spark: SparkSession, base: str) -> DataFrame:
    """The candidate JSON text of each distinct stored reply."""
    r = X.distinct_replies(_replies(spark, base))
    return r.select("reply_id", "article_id", J.json_span("reply_text").alias("span"))


def reply_parse_status(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct reply classified as ok, call_failed, no_json or bad_json."""
    return X.parsed_replies(_replies(spark, base)).select("reply_id", "article_id",
                                                          "requested_at", "status")


def latest_reply_per_article(spark: SparkSession, base: str) -> DataFrame:
    """The reply whose record counts for each article present in the replies."""
    return X.chosen_replies(_replies(spark, base)).select(
        "article_id", "reply_id", "status", "requested_at", "attempts")


def extraction_records_frame(spark: SparkSession, base: str) -> DataFrame:
    """The typed record table as a lazy plan (not written)."""
    return X.records(_articles(spark, base), _replies(spark, base))


def extraction_records(spark: SparkSession, base: str) -> DataFrame:
    """The typed record table; writes it and the quarantine of failed articles."""
    return records_and_quarantine(spark, base)[0]


def records_and_quarantine(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The typed record table and the articles whose extraction failed, both written.

    Replies are parsed and chosen once per article; that table is stored and
    both outputs are derived from it.
    """
    articles = _articles(spark, base)
    chosen = cut_lineage(X.chosen_replies(_replies(spark, base), carry=X.FAILURE_CARRY))
    folder = result_path(spark, "extraction_records", base)
    return (write_table(X.records_from_chosen(articles, chosen), folder + "/records"),
            write_table(X.failures_from_chosen(articles, chosen), folder + "/quarantine"))


def extraction_failures_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Articles whose chosen reply failed, with the raw reply; writes the table."""
    return write_table(X.failures(_articles(spark, base), _replies(spark, base)),
                       result_path(spark, "extraction_failures_quarantine", base))


def _usable(spark: SparkSession, base: str) -> DataFrame:
    return X.usable_records(_replies(spark, base))


def extracted_text_fields(spark: SparkSession, base: str) -> DataFrame:
    """The ten free-text fields of each usable reply as strings."""
    u = _usable(spark, base)
    return J.with_cleaned_fields(u, F.col("span"), ["reply_id"], J.TEXT_FIELDS)


def extracted_amount_fields(spark: SparkSession, base: str) -> DataFrame:
    """Money and count fields of each usable reply as numbers."""
    u = _usable(spark, base)
    return J.with_cleaned_fields(u, F.col("span"), ["reply_id"], J.AMOUNT_FIELDS)


def extracted_date_fields(spark: SparkSession, base: str) -> DataFrame:
    """The three date fields of each usable reply as dates."""
    u = _usable(spark, base)
    return J.with_cleaned_fields(u, F.col("span"), ["reply_id"], J.DATE_FIELDS)


def extracted_list_fields(spark: SparkSession, base: str) -> DataFrame:
    """Violation types and affected programs of each usable reply as string arrays."""
    u = _usable(spark, base)
    return J.with_cleaned_fields(u, F.col("span"), ["reply_id"], J.LIST_FIELDS)


def extraction_enum_violations(spark: SparkSession, base: str) -> DataFrame:
    """Usable replies whose subject type or case status is outside the allowed values."""
    return E.enum_violations(_usable(spark, base))


def model_call_attempts(spark: SparkSession, base: str) -> DataFrame:
    """Daily calls, outcomes and truncations per model."""
    return E.model_call_attempts(X.parsed_replies(_replies(spark, base)))


def extraction_grounding_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether each record's subjects and dollar amounts are stated in its article."""
    return grounding(extraction_records_frame(spark, base))


def enforcement_cases(spark: SparkSession, base: str) -> DataFrame:
    """Records that report the same case, linked, so that its money is counted once."""
    return link_cases(extraction_records_frame(spark, base))


def case_status_from_text(spark: SparkSession, base: str) -> DataFrame:
    """Each article's case status as its text suggests it, beside the extracted one."""
    finished = extraction_records_frame(spark, base).where("error is null")
    return predict_status(_articles(spark, base), finished.select("article_id", "case_status"))


def case_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Successfully extracted records per case status, with subject-type counts."""
    return E.case_status_counts(extraction_records_frame(spark, base))


def top_settlements(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The n records with the largest settlement amounts (a top-n report)."""
    return E.top_settlements(extraction_records_frame(spark, base), n)


def enforcement_totals_by_state_year(spark: SparkSession, base: str) -> DataFrame:
    """Records and settlement/restitution dollars per state and resolution year."""
    return E.totals_by_state_year(extraction_records_frame(spark, base))


def violation_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records and mentions per normalised violation type."""
    return E.violation_type_counts(extraction_records_frame(spark, base))


def violation_type_heavy_hitters_approx(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k violation types named by the most records."""
    return E.violation_type_heavy_hitters(extraction_records_frame(spark, base), k)


def restitution_by_program(spark: SparkSession, base: str) -> DataFrame:
    """Restitution and settlement dollars per affected health program."""
    return E.restitution_by_program(extraction_records_frame(spark, base))


def subject_repeat_offenders(spark: SparkSession, base: str) -> DataFrame:
    """Named subjects found on two or more different pages."""
    return E.subject_repeat_offenders(extraction_records_frame(spark, base))


def distinct_subjects_approx(spark: SparkSession, base: str) -> DataFrame:
    """Records with a subject and the approximate number of distinct subjects."""
    return E.distinct_subjects(extraction_records_frame(spark, base))


def article_url_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Pages crawled under two or more ids, with the id to keep."""
    return E.url_duplicates(_articles(spark, base))


def article_text_stats(spark: SparkSession, base: str) -> DataFrame:
    """Characters, words and lines per article, to plan model cost and spot empty pages."""
    return E.text_stats(_articles(spark, base))


def enforcement_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Articles and distinct pages per publication month and agency."""
    return E.monthly_trend(_articles(spark, base))
