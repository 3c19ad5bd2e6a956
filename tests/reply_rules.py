"""Plain-Python statement of the reply rules, used to check the Spark jobs.

Each function handles one value at a time with the standard json module; the
jobs must agree with it row for row.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re

PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MONTHS = {m.lower(): i for i, m in enumerate(calendar.month_name) if m}
MONTHS.update({m.lower(): i for i, m in enumerate(calendar.month_abbr) if m})


def span(text):
    if text is None:
        return None
    i, j = text.find("{"), text.rfind("}")
    return text[i:j + 1] if i >= 0 and j > i else None


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _constant(name):
    raise ValueError(name)


def strict_object(s):
    try:
        v = json.loads(s, object_pairs_hook=_pairs, parse_constant=_constant)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def status(text):
    if text is None:
        return "call_failed"
    s = span(text)
    if s is None:
        return "no_json"
    return "ok" if strict_object(s) is not None else "bad_json"


def _compact(x):
    return json.dumps(x, separators=(",", ":"), ensure_ascii=False)


def _falsy(x):
    if x is None or x is False or x == "" or x == [] or x == {}:
        return True
    return isinstance(x, (int, float)) and not isinstance(x, bool) and x == 0


def text_value(v, present=True):
    if not present or v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, list):
        return "; ".join(x if isinstance(x, str) else _compact(x) for x in v if not _falsy(x))
    return _compact(v)


def _clean(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str):
        t = x.replace("$", "").replace(",", "").strip()
        return float(t) if PLAIN.match(t) else None
    return None


def amount_value(v):
    if isinstance(v, list):
        vals = [c for c in (_clean(x) for x in v) if c is not None]
        return max(vals) if vals else None
    return _clean(v)


def _date(y, m, d):
    try:
        return dt.date(int(y), int(m), int(d))
    except (ValueError, TypeError):
        return None


def date_value(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        v = _compact(v)
    if not isinstance(v, str):
        return None
    t = v.strip()
    if m := re.match(r"^(\d{4})-(\d{2})-(\d{2})(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?))?$", t):
        return _date(m[1], m[2], m[3])
    if m := re.match(r"^(\d{4})(\d{2})(\d{2})$", t):
        return _date(m[1], m[2], m[3])
    if m := re.match(r"^(\d{1,2})/(\d{1,2})/(\d{4})$", t):
        return _date(m[3], m[1], m[2]) or _date(m[3], m[2], m[1])
    if m := re.match(r"^([A-Za-z]+) +(\d{1,2}), *(\d{4})$", t):
        return _date(m[3], MONTHS.get(m[1].lower()), m[2])
    if m := re.match(r"^([A-Za-z]+) +(\d{4})$", t):
        return _date(m[2], MONTHS.get(m[1].lower()), 1)
    if m := re.match(r"^(\d{4})-(\d{2})$", t):
        return _date(m[1], m[2], 1)
    if m := re.match(r"^(\d{4})$", t):
        return _date(m[1], 1, 1)
    return None


def list_value(v):
    if v is None:
        return None
    if isinstance(v, list):
        return [None if x is None else (x if isinstance(x, str) else _compact(x)) for x in v]
    return [v if isinstance(v, str) else _compact(v)]
