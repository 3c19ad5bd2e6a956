"""Check extracted records against the text they were read from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitlens.functions.unicode import name_parts, nfc
from benefitlens.operators.enforcement import successful

#: "$" and digits, single commas between them, an optional decimal part; then perhaps a unit.
_AMOUNT = r"(?iU)\$[0-9]++(?:,[0-9]++)*+(?:\.[0-9]++)?+(?:\s++(?:million|billion)\b)?"


def _spelling(text: Column) -> Column:
    """Curly apostrophes as straight ones, and any run of white space as one blank."""
    return F.regexp_replace(F.translate(text, "’", "'"), r"(?U)\s+", " ")


def stated_amounts(text: Column | str) -> Column:
    """All dollar amounts in a text as doubles: "$1.2 million" is 1200000."""
    def value(found: Column) -> Column:
        digits = F.replace(F.regexp_extract(found, r"[0-9][0-9,.]*", 0), F.lit(","), F.lit(""))
        unit = F.lower(F.substring(found, -7, 7))
        return digits.cast("double") * F.when(unit == "million", 1e6).when(unit == "billion", 1e9).otherwise(1.0)

    return F.transform(F.regexp_extract_all(text, F.lit(_AMOUNT), F.lit(0)), value)


def grounding(records: DataFrame) -> DataFrame:
    """Whether the subjects and dollar amounts of each usable record stand in its article.

    Title and content are searched one by one. All subjects must be named, in whatever case; amounts may
    differ by less than a dollar. What the record doesn't give is NULL.
    """
    texts = [F.coalesce(c, F.lit("")) for c in ("title", "content")]
    read = successful(records).select(
        "article_id", "settlement_amount", "restitution_amount",
        F.transform(name_parts("subject_name"), _spelling).alias("subjects"),
        *(_spelling(F.lower(nfc(t))).alias(f"text{i}") for i, t in enumerate(texts)),
        F.concat(*(stated_amounts(t) for t in texts)).alias("amounts"))

    def stated(amount: str) -> Column:
        near = F.exists("amounts", lambda a: F.round(F.abs(a - F.col(amount)), 6) < 1)
        return F.when(F.col(amount).isNotNull(), near)

    named = F.forall("subjects", lambda s: F.contains(F.col("text0"), s) | F.contains(F.col("text1"), s))
    return read.select(
        "article_id", F.when(F.size("subjects") > 0, named).alias("subject_stated"),
        stated("settlement_amount").alias("settlement_stated"),
        stated("restitution_amount").alias("restitution_stated"))
