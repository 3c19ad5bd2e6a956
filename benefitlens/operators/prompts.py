"""Request texts for the extraction model and for the catalog-grounded prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlens.functions.templates import fill_template
from benefitlens.operators.extraction import article_documents

# Shared instruction text: the same for every request, so a provider-side
# prompt cache can reuse it.
EXTRACTION_SYSTEM_PROMPT = """\
You read press releases about health-care enforcement actions and return the facts of each one \
as a single JSON object, with no text before or after it.

Return exactly these 19 keys:
  article_id            integer  - the id given with the article
  case_status           string   - one of: Settlement, Criminal Charges, Guilty Plea, Sentencing, \
Indictment, Arrest
  subject_name          string   - the person or organisation the action is against
  subject_type          string   - "Individual" or "Organization", nothing else
  subject_role          string   - the subject's role, for example "physician" or "owner"
  location_city         string
  location_state        string
  settlement_amount     number   - US dollars, digits only
  restitution_amount    number   - US dollars, digits only
  violation_types       array of strings - each violation the article names
  violation_start_date  string   - YYYY-MM-DD, or YYYY when only the year is known
  violation_end_date    string   - YYYY-MM-DD, or YYYY when only the year is known
  affected_programs     array of strings
  resolution_type       string
  resolution_date       string   - YYYY-MM-DD, or YYYY when only the year is known
  prison_term           string
  probation_term        string
  victims_affected      integer  - number of victims or patients
  victim_type           string

Use null for anything the article does not state; never guess and never leave a value empty."""

EXTRACTION_USER_TEMPLATE = """\
Extract the enforcement action described in the article below as one JSON object that follows \
the schema in your instructions.

{document}"""

# Project-ideas request filled per organisation.
PROJECT_IDEAS_TEMPLATE = """\
Which questions should we answer with data first?

We are: {company_type}
We mainly do: {core_business}
This year we want to: {objective}

Only use fields that the data catalogs below define, and name each one you rely on. Rank your \
suggestions by what they would save or earn us against the work they take, and say what could \
prove each of them wrong."""


def extraction_prompts(articles: DataFrame, system_prompt: str = EXTRACTION_SYSTEM_PROMPT,
                       user_template: str = EXTRACTION_USER_TEMPLATE) -> DataFrame:
    """(article_id, system_prompt, user_prompt) per article."""
    if user_template.count("{document}") != 1:
        raise ValueError("the user template must contain {document} exactly once")
    docs = article_documents(articles)
    return docs.select("article_id", F.lit(system_prompt).alias("system_prompt"),
                       fill_template(user_template, {"document": F.col("document")})
                       .alias("user_prompt"))


def profile_prompts(profiles: DataFrame, template: str = PROJECT_IDEAS_TEMPLATE) -> DataFrame:
    """(profile_id, prompt): the template filled with each organisation's answers."""
    values = {c: F.col(c) for c in ("company_type", "core_business", "objective")}
    return profiles.select("profile_id", fill_template(template, values).alias("prompt"))
