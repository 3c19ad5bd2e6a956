"""Turning placeholder tokens of text files into SQL NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values the plan crosswalk files use for "no value".
DEFAULT_NULL_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "NULL")


def null_if_token(col: Column | str, tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> Column:
    """NULL when the value equals one of ``tokens`` exactly; nothing is trimmed."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)
