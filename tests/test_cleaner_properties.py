"""Property test: the native cleaners agree with the plain-Python rules on
generated JSON values (batched, one Spark job per example)."""

from __future__ import annotations

import json
import re

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from benefitlens.functions import json_fields as J
from tests import reply_rules as R

_text = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12)
_money = st.builds(lambda n, c: f"{'$' if c else ''}{n:,}", st.integers(-10**9, 10**9), st.booleans())
_dates = st.sampled_from(["2019-03-05", "March 5, 2019", "mar 2019", "03/05/2019", "13/05/2019",
                          "20190305", "2019", "2019-03", " 2019 ", "2019-02-30", "unknown", "",
                          "2019-03-05T23:00:00-08:00", "Sept 5, 2019", "5/13/2019"])
_scalar = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12), _text, _money, _dates,
                    st.just(""), st.just(0), st.just(" 12 "), st.just("1e3"), st.just(-0.5), st.just(2.0),
                    st.sampled_from(["N1", '"N1"', '"S', "[1]", "{}", "null", ", 1, ", "\\", "S"]))
_value = st.recursive(_scalar, lambda inner: st.one_of(
    st.lists(inner, max_size=4),
    st.dictionaries(st.sampled_from(["c", "a", "N1", "S b", 'q"S":']), inner, max_size=3)), max_leaves=6)


def _same_escapes(text):
    """JSON writes a control character in either case of hex digits."""
    return text and re.sub(r"\\u00[0-9a-fA-F]{2}", lambda m: m[0].lower(), text)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_value, min_size=1, max_size=40))
@example([{"a": "\x1f"}, ["x", {"b": "\x02"}], "2019-03-05T10:00"])
def test_cleaners_agree_with_rules(spark, values):
    rows = [(i, json.dumps({"v": v}, ensure_ascii=False)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, j string")
    v = J.field(J.record_fields("j", ("v",)), "v")
    got = {r.i: r for r in df.select("i", J.text_value(v).alias("t"), J.amount_value(v).alias("a"),
                                     J.date_value(v).alias("d"), J.list_value(v).alias("l"))
           .collect()}
    for i, value in enumerate(values):
        r = got[i]
        assert _same_escapes(r.t) == _same_escapes(R.text_value(value)), (value, r.t)
        want_a = R.amount_value(value)
        assert (r.a is None and want_a is None) or abs(r.a - want_a) <= 1e-9 * max(1, abs(want_a)), \
            (value, r.a)
        assert r.d == R.date_value(value), (value, r.d)
        want_l = R.list_value(value)
        assert (r.l and [*map(_same_escapes, r.l)]) == (want_l and [*map(_same_escapes, want_l)]), \
            (value, r.l)


def test_nested_values_keep_their_text(spark):
    texts = {
        '{"b":1.50,"a":[1,2.0]}': '{"b":1.50,"a":[1,2.0]}',
        '[ {"b" : 1.50, "a" : [1, 2.0]}, 0.00, 1E+5 ]': '{"b":1.50,"a":[1,2.0]}; 1E+5',
        "12345678901234567890.10": "12345678901234567890.10",
        '{"N1": "N1", "S": "S 1, 2", "x": true, "y": null, "z": "😀\\\\ud83d\\\\ude00"}': '{"N1":"N1","S":"S 1, 2","x":true,"y":null,'
                                                             '"z":"😀\\\\ud83d\\\\ude00"}',
    }
    df = spark.createDataFrame([(t, f'{{"k": 1, "v" : {t}}}') for t in texts], "t string, j string")
    v = J.field(J.record_fields("j", ("v",)), "v")
    assert {r.t: r.v for r in df.select("t", J.text_value(v).alias("v")).collect()} == texts
    assert {r.t: r.v for r in df.select("t", J.list_value(v).alias("v")).collect()}[
        '{"b":1.50,"a":[1,2.0]}'] == ['{"b":1.50,"a":[1,2.0]}']
