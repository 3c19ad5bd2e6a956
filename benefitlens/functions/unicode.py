"""Unicode normalisation, the one text step Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Any character but those that never change in NFC: all below the combining marks, and common punctuation.
_MAY_CHANGE = r"[^\x00-\u02FF\u2010-\u205E]"


@F.arrow_udf(T.StringType())
def _nfc(texts: pa.Array) -> pa.Array:
    # A few texts at a time, as Python strings take several times the room of Arrow's.
    parts = (texts.slice(i, 100).to_pylist() for i in range(0, len(texts), 100))
    return pa.concat_arrays([pa.array([], pa.string()), *(
        pa.array([x and unicodedata.normalize("NFC", x) for x in part], pa.string()) for part in parts)])


def without_accents(col: Column | str) -> Column:
    """Latin letters without their accents: "ñ" becomes "n". Everything else stays."""
    letters = [c for c in map(chr, range(0xC0, 0x250)) if unicodedata.normalize("NFD", c)[0] != c]
    plain = "".join(unicodedata.normalize("NFD", c)[0] for c in letters)
    return F.translate(F.regexp_replace(col, r"[\u0300-\u036f]", ""), "".join(letters), plain)


def nfc(col: Column | str) -> Column:
    """NFC-normalise text; NULL stays NULL. Only texts that may change go through Python."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(_nfc(F.when(F.rlike(col, F.lit(_MAY_CHANGE)), col)), col)


def name_parts(col: Column | str, sep: str = "; ") -> Column:
    """Split a joined name list into trimmed, lower-cased, NFC parts; empties dropped."""
    col = F.col(col) if isinstance(col, str) else col
    parts = F.split(nfc(col), sep.replace(";", r"\;"), -1)
    cleaned = F.transform(parts, lambda p: F.lower(F.regexp_replace(p, r"(?U)^\s+|\s+$", "")))
    return F.filter(cleaned, lambda p: p != "")
