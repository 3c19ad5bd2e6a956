"""Named Parquet tables under a base folder, with required-column checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

ENROLLMENT = "plan_enrollment"
CROSSWALK = "plan_crosswalk"
LANDSCAPE = "plan_landscape"
ARTICLES = "enforcement_articles"
REPLIES = "extraction_replies"
CATALOGS = "catalog_documents"
PROFILES = "org_profiles"

# Columns each job relies on; checked before any plan is built.
REQUIRED_COLUMNS = {
    ENROLLMENT: ("contract_id", "plan_id", "state", "county", "plan_type", "offers_part_d",
                 "parent_organization", "organization_marketing_name", "enrollment",
                 "file_date", "loaded_at"),
    CROSSWALK: ("crosswalk_year", "PREVIOUS_CONTRACT_ID", "PREVIOUS_PLAN_ID",
                "PREVIOUS_PLAN_NAME", "CURRENT_CONTRACT_ID", "CURRENT_PLAN_ID",
                "CURRENT_PLAN_NAME", "STATUS"),
    LANDSCAPE: ("state", "county", "contract_id", "plan_id", "segment_id", "plan_name",
                "plan_type", "organization_name", "monthly_premium",
                "part_d_drug_deductible", "file_date"),
    ARTICLES: ("article_id", "page_url", "title", "content", "published_on", "agency",
               "fetched_at"),
    REPLIES: ("reply_id", "article_id", "attempt", "requested_at", "model", "stop_reason",
              "reply_text", "error_message"),
    CATALOGS: ("doc_id", "file_name", "xml_text", "uploaded_at"),
    PROFILES: ("profile_id", "company_type", "core_business", "objective", "submitted_at"),
}


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail early, with the missing names, when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {missing}")
    return df


def table_location(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``.

    Column pruning and filters reach the Parquet scan, so callers select and
    filter on the returned frame rather than reading whole rows.
    """
    df = spark.read.parquet(table_location(base, name))
    if name in REQUIRED_COLUMNS:
        require_columns(df, REQUIRED_COLUMNS[name], name)
    return df
