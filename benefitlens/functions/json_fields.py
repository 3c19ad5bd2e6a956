"""Native column expressions that turn model replies into typed fields.

A reply is expected to hold one JSON object. The candidate text is cut from
the first ``{`` to the last ``}``; it is accepted only when it is exactly one
strict JSON object.

Spark's JSON readers rewrite numbers (``1.50`` becomes ``1.5``), and VARIANT sorts keys. Values
are therefore read as text whose scalars are tagged: an accepted object is first rewritten so
that ``"a"`` becomes ``"Sa"`` and ``1.50`` becomes ``"N1.50"``. After that, one ``from_json`` reads
all fields, each value's first character tells its kind, and nested values keep
their key order and their numbers as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS_OK = "ok"
STATUS_CALL_FAILED = "call_failed"
STATUS_NO_JSON = "no_json"
STATUS_BAD_JSON = "bad_json"

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_span(text: Column | str) -> Column:
    """Text from the first ``{`` through the last ``}``; NULL when there is none."""
    span = F.regexp_extract(_c(text), r"(?s)\{.*\}", 0)
    return F.when(span != "", span)


def _wrapped(span: Column, sentinel: int) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), span, F.lit(f",{sentinel}]")))


def is_single_object(span: Column | str) -> Column:
    """True when ``span`` is exactly one strict JSON object.

    The JSON parser rejects single quotes, trailing commas, NaN and repeated
    keys, but stops after the first complete value. Parsing the span inside
    an array followed by a sentinel, once with 0 and once with 1, proves the
    parser read through the end of the span: a parse that stopped early would
    see the same second element both times.
    """
    span = _c(span)
    a, b = _wrapped(span, 0), _wrapped(span, 1)
    size_a = F.array_size(F.try_variant_get(a, "$", "array<variant>"))
    return (F.coalesce(size_a == 2, F.lit(False))
            & F.coalesce(F.try_variant_get(a, "$[1]", "int") == 0, F.lit(False))
            & F.coalesce(F.try_variant_get(b, "$[1]", "int") == 1, F.lit(False)))


def reply_status(text: Column | str, span: Column | str) -> Column:
    """``call_failed``, ``no_json``, ``ok`` or ``bad_json`` for a stored reply."""
    return (F.when(_c(text).isNull(), STATUS_CALL_FAILED)
            .when(_c(span).isNull(), STATUS_NO_JSON)
            .when(is_single_object(span), STATUS_OK)
            .otherwise(STATUS_BAD_JSON))


_STRING = r'"(?:[^"\\]++|\\.)*+"'
_TOKENS = rf"({_STRING}\s*+:)|({_STRING})|(-?[0-9][0-9.eE+-]*+)"


def tagged(json: Column | str) -> Column:
    """Valid JSON with ``S`` in front of each string value and numbers as strings that start with ``N``.

    Keys stay as they are. The marks in between are control characters, which valid JSON can't hold.
    """
    marked = F.regexp_replace(_c(json), _TOKENS, "$1\u0002$2\u0003$3\u0004")
    for old, new in (("\u0002\u0003\u0004", ""), ('\u0002"', '"S'), ("\u0003\u0004", ""),
                     ("\u0002\u0003", '"N'), ("\u0004", '"')):
        marked = F.replace(marked, F.lit(old), F.lit(new))
    return marked


# An escaped surrogate pair, and the same inside a JSON string, after whole escaped backslashes.
_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_QUOTED_PAIR = (r"(?<!\\)((?:\\{4})*+)\\\\(u[dD][89abAB][0-9a-fA-F]{2})"
                r"\\\\(u[dD][c-fC-F][0-9a-fA-F]{2})")


def _with_pairs(text: Column) -> Column:
    """Characters beyond U+FFFF, which Spark escapes in nested values, as they were written."""
    quoted = F.regexp_replace(F.to_json(F.struct(text.alias("t"))), _QUOTED_PAIR, r"$1\\$2\\$3")
    return F.when(text.rlike(_PAIR), F.from_json(quoted, "t string")["t"]).otherwise(text)


def _json_text(v: Column) -> Column:
    """The compact JSON text that a tagged value other than a string stands for."""
    numbers = F.regexp_replace(v, r'"N(-?[0-9][0-9.eE+-]*+)"(?!:)', "$1")
    nested = F.regexp_replace(numbers, r'"S((?:[^"\\]++|\\.)*+)"(?!:)', '"$1"')
    return F.when(_is_number(v), _scalar(v)).otherwise(_with_pairs(nested))


def record_fields(span: Column | str, names: tuple[str, ...] | None = None) -> Column:
    """The tagged values of a span under ``names`` (all record fields if None), keys matched exactly.

    Call it only where the status is ok. A missing key and a JSON null both give NULL.
    """
    names = names or tuple(n for n, _ in RECORD_FIELDS)
    return F.from_json(tagged(span), ", ".join(f"`{n}` string" for n in names))


def field(rec: Column, name: str) -> Column:
    """The tagged value of one field of ``record_fields``."""
    return rec[name]


def _scalar(v: Column) -> Column:
    return F.substring(v, 2, 2**31 - 1)


def _is_string(v: Column) -> Column:
    return v.startswith("S")


def _is_number(v: Column) -> Column:
    return v.startswith("N")


def _is_list(v: Column) -> Column:
    return v.startswith("[")


def _items(v: Column) -> Column:
    return F.from_json(F.when(_is_list(v), v), "array<string>")


def _item_text(x: Column) -> Column:
    """A list item as text: strings as they are, anything else as compact JSON."""
    return F.when(_is_string(x), _scalar(x)).otherwise(_json_text(x))


def _falsy(x: Column) -> Column:
    """JSON null, "", numeric zero, false, [] or {}."""
    zero = _is_number(x) & (_scalar(x).try_cast("double") == 0)
    return x.isNull() | x.isin("S", "false", "[]", "{}") | F.coalesce(zero, F.lit(False))


def text_value(v: Column) -> Column:
    """A free-text field as one string.

    A string is kept unchanged; a number, boolean or object gives its JSON
    text; a list keeps its truthy items, joined with ``'; '``.
    """
    joined = F.array_join(F.transform(F.filter(_items(v), lambda x: ~_falsy(x)), _item_text), "; ")
    return F.when(_is_list(v), joined).otherwise(_item_text(v))


def clean_number_text(s: Column) -> Column:
    """Money text to a number: ``$`` and ``,`` removed, blanks trimmed, then a
    plain decimal number or NULL."""
    stripped = F.regexp_replace(F.translate(s, "$,", ""), r"(?U)^\s+|\s+$", "")
    return F.when(stripped.rlike(PLAIN_NUMBER), stripped.try_cast("double"))


def _scalar_amount(x: Column) -> Column:
    return (F.when(_is_number(x), _scalar(x).try_cast("double"))
            .when(_is_string(x), clean_number_text(_scalar(x))))


def amount_value(v: Column) -> Column:
    """A money or count field as a double; lists give their largest clean item."""
    cleaned = F.filter(F.transform(_items(v), _scalar_amount), lambda x: x.isNotNull())
    return F.when(_is_list(v), F.array_max(cleaned)).otherwise(_scalar_amount(v))


# Month names and their three-letter forms, matched case-insensitively.
MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december")


def _month_number(name: Column) -> Column:
    pairs = []
    for i, m in enumerate(MONTHS, start=1):
        pairs += [F.lit(m), F.lit(i)]
        if m[:3] != m:
            pairs += [F.lit(m[:3]), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), F.lower(name))


def _ymd(y: Column, m: Column, d: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", y.cast("int"), m.cast("int"), d.cast("int"))
    return F.try_to_date(text, "yyyy-MM-dd")


_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?))?$"
_COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"
_SLASHED = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_NAMED_DAY = r"^([A-Za-z]+) +([0-9]{1,2}), *([0-9]{4})$"
_NAMED_MONTH = r"^([A-Za-z]+) +([0-9]{4})$"
_YEAR_MONTH = r"^([0-9]{4})-([0-9]{2})$"
_YEAR = r"^([0-9]{4})$"


def parse_date_text(s: Column) -> Column:
    """Date from text, by the first form that fits; missing month or day is 1.

    Forms: ISO date (optionally with a time and offset), yyyyMMdd, M/d/yyyy
    (then d/M/yyyy when that is no valid date), month-name d, yyyy,
    month-name yyyy, yyyy-MM and yyyy. Impossible dates give NULL.
    """
    t = F.regexp_replace(s, r"(?U)^\s+|\s+$", "")

    def g(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i)

    slashed_md = _ymd(g(_SLASHED, 3), g(_SLASHED, 1), g(_SLASHED, 2))
    slashed_dm = _ymd(g(_SLASHED, 3), g(_SLASHED, 2), g(_SLASHED, 1))
    return (F.when(t.rlike(_ISO), _ymd(g(_ISO, 1), g(_ISO, 2), g(_ISO, 3)))
            .when(t.rlike(_COMPACT), _ymd(g(_COMPACT, 1), g(_COMPACT, 2), g(_COMPACT, 3)))
            .when(t.rlike(_SLASHED), F.coalesce(slashed_md, slashed_dm))
            .when(t.rlike(_NAMED_DAY), _ymd(g(_NAMED_DAY, 3), _month_number(g(_NAMED_DAY, 1)),
                                            g(_NAMED_DAY, 2)))
            .when(t.rlike(_NAMED_MONTH), _ymd(g(_NAMED_MONTH, 2),
                                              _month_number(g(_NAMED_MONTH, 1)), F.lit(1)))
            .when(t.rlike(_YEAR_MONTH), _ymd(g(_YEAR_MONTH, 1), g(_YEAR_MONTH, 2), F.lit(1)))
            .when(t.rlike(_YEAR), _ymd(g(_YEAR, 1), F.lit(1), F.lit(1))))


def date_value(v: Column) -> Column:
    """A date field: strings and numbers are read as text; anything else is NULL."""
    return parse_date_text(F.when(_is_string(v) | _is_number(v), _scalar(v)))


def list_value(v: Column) -> Column:
    """A list field as ``array<string>``: a scalar becomes a one-item list."""
    return (F.when(_is_list(v), F.transform(_items(v), _item_text))
            .when(v.isNotNull(), F.array(_item_text(v))))


TEXT_FIELDS = ("case_status", "subject_name", "subject_type", "subject_role", "location_city",
               "location_state", "resolution_type", "prison_term", "probation_term",
               "victim_type")
AMOUNT_FIELDS = ("settlement_amount", "restitution_amount", "victims_affected")
DATE_FIELDS = ("violation_start_date", "violation_end_date", "resolution_date")
LIST_FIELDS = ("violation_types", "affected_programs")

# The 19 fields of an extracted record, in schema order, with their kinds.
RECORD_FIELDS: tuple[tuple[str, str], ...] = (
    ("article_id", "key"), ("case_status", "text"), ("subject_name", "text"),
    ("subject_type", "text"), ("subject_role", "text"), ("location_city", "text"),
    ("location_state", "text"), ("settlement_amount", "amount"),
    ("restitution_amount", "amount"), ("violation_types", "list"),
    ("violation_start_date", "date"), ("violation_end_date", "date"),
    ("affected_programs", "list"), ("resolution_type", "text"), ("resolution_date", "date"),
    ("prison_term", "text"), ("probation_term", "text"), ("victims_affected", "amount"),
    ("victim_type", "text"),
)

CLEANERS = {"text": text_value, "amount": amount_value, "date": date_value, "list": list_value}


def _wanted(names):
    return [(n, k) for n, k in RECORD_FIELDS if k != "key" and (names is None or n in names)]


def with_cleaned_fields(df, span: Column, keep, names=None):
    """``keep`` columns of ``df`` plus the cleaned fields of the object in ``span``.

    A NULL ``span`` gives NULL fields. The object is read once: as a generator, ``inline`` keeps the
    optimizer from reading it again for each field.
    """
    wanted = _wanted(names)
    fields = record_fields(span, tuple(n for n, _ in wanted))
    read = df.select(*keep, F.inline_outer(F.array(fields)).alias(*(f"__v_{n}" for n, _ in wanted)))
    return read.select(*keep, *[CLEANERS[k](F.col(f"__v_{n}")).alias(n) for n, k in wanted])
