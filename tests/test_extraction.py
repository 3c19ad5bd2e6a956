"""Reply parsing and field cleaning against the plain-Python rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from benefitlens.functions import json_fields as J
from benefitlens.plans import extraction as X
from tests import reply_rules as R
from tests.conftest import data_root


def _replies(spark, base):
    return spark.read.parquet(f"{base}/extraction_replies.parquet")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_and_fields_match_rules(spark, folder):
    base = os.path.join(data_root(), folder)
    raw = {r.reply_id: r.reply_text for r in _replies(spark, base).select(
        "reply_id", "reply_text").collect()}
    status = {r.reply_id: r.status for r in X.reply_parse_status(spark, base).collect()}
    assert status == {k: R.status(v) for k, v in raw.items()}
    objs = {k: R.strict_object(R.span(v)) for k, v in raw.items() if status[k] == "ok"}

    text = {r.reply_id: r for r in X.extracted_text_fields(spark, base).collect()}
    amounts = {r.reply_id: r for r in X.extracted_amount_fields(spark, base).collect()}
    dates = {r.reply_id: r for r in X.extracted_date_fields(spark, base).collect()}
    lists = {r.reply_id: r for r in X.extracted_list_fields(spark, base).collect()}
    assert set(text) == set(objs) == set(amounts) == set(dates) == set(lists)
    for rid, o in objs.items():
        for f in J.TEXT_FIELDS:
            assert text[rid][f] == R.text_value(o.get(f), f in o), (rid, f, o.get(f))
        for f in J.AMOUNT_FIELDS:
            want = R.amount_value(o.get(f))
            got = amounts[rid][f]
            assert (got is None and want is None) or abs(got - want) <= 1e-9 * max(1, abs(want)), \
                (rid, f, o.get(f), got)
        for f in J.DATE_FIELDS:
            assert dates[rid][f] == R.date_value(o.get(f)), (rid, f, o.get(f))
        for f in J.LIST_FIELDS:
            assert lists[rid][f] == R.list_value(o.get(f)), (rid, f, o.get(f))


CASES = [
    # (reply text, expected status) -- invented replies covering each failure kind.
    ('ok {"a":{"b":1}} bye', "ok"), ('[{"a":1}]', "ok"), ("none", "no_json"), ("} {", "no_json"),
    ('{"a":1} and {"b":2}', "bad_json"), ("{'a':1}", "bad_json"), ('{"a":1,}', "bad_json"),
    ('{"a":1,"a":2}', "bad_json"), ('{"a":NaN}', "bad_json"), ('{"a":1},0] [{"b":2}', "bad_json"),
    ('{"a":1}] [{"b":2}', "bad_json"), ('{"a": {"b": 1, "b": 2}}', "bad_json"), (None, "call_failed"),
]


def test_status_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r.s for r in df.select(J.reply_status("t", J.json_span("t")).alias("s")).collect()]
    assert got == [s for _, s in CASES]


VALUE_CASES = [
    # (JSON value, text, amount, date) -- invented field values.
    ('["a","",null,0,"0","b"]', "a; 0; b", 0.0, None),
    ("[]", "", None, None),
    ('"$1,250.50"', "$1,250.50", 1250.5, None),
    ('" 12 "', " 12 ", 12.0, None),
    ('"1e3"', "1e3", 1000.0, None),
    ('"1.2 million"', "1.2 million", None, None),
    ('"(500)"', "(500)", None, None),
    ('"12d"', "12d", None, None),
    ('"nan"', "nan", None, None),
    ('"1_000"', "1_000", None, None),
    ('[5,20]', "5; 20", 20.0, None),
    ('["900","1000"]', "900; 1000", 1000.0, None),
    ('["$1,000"]', "$1,000", 1000.0, None),
    ('[1,null]', "1", 1.0, None),
    ('"2019-03-05"', "2019-03-05", None, "2019-03-05"),
    ('"March 5, 2019"', "March 5, 2019", None, "2019-03-05"),
    ('"03/05/2019"', "03/05/2019", None, "2019-03-05"),
    ('"20190305"', "20190305", 20190305.0, "2019-03-05"),
    ('"2019-03-05T23:00:00-08:00"', "2019-03-05T23:00:00-08:00", None, "2019-03-05"),
    ('"13/05/2019"', "13/05/2019", None, "2019-05-13"),
    ('"2019"', "2019", 2019.0, "2019-01-01"),
    ("2019", "2019", 2019.0, "2019-01-01"),
    ('"2019-03"', "2019-03", None, "2019-03-01"),
    ('"mar 2019"', "mar 2019", None, "2019-03-01"),
    ('"2019-02-30"', "2019-02-30", None, None),
    ('"2018-2020"', "2018-2020", None, None),
    ('"unknown"', "unknown", None, None),
    ('""', "", None, None),
    ("true", "true", None, None),
]


def test_value_cases(spark):
    df = spark.createDataFrame([(f'{{"v": {j}}}',) for j, *_ in VALUE_CASES], "j string")
    v = J.field(J.record_fields("j", ("v",)), "v")
    rows = df.select(J.text_value(v).alias("t"), J.amount_value(v).alias("a"),
                     J.date_value(v).cast("string").alias("d")).collect()
    for (j, t, a, d), r in zip(VALUE_CASES, rows):
        assert (r.t, r.a, r.d) == (t, a, d), j


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_value_cases_under_ansi_settings(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        test_value_cases(spark)
        test_status_cases(spark)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
