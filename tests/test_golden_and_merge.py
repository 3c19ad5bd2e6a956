"""A hand-sized golden case for the deductible study, lineage against brute
force, and the keyed merge's independence from batch split and order."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from benefitlens.operators.snapshots import latest_enrollment_versions
from benefitlens.plans import transitions as T
from benefitlens.streaming.jobs import current_enrollment
from benefitlens.streaming.merge import append_batch
from tests.conftest import data_root

PDP = "Medicare Prescription Drug Plan"
TERM = "Terminated/Non-renewed Contract"
OCT, SEP = dt.date(2024, 10, 1), dt.date(2024, 9, 1)
LOADED = dt.datetime(2024, 10, 15)

# Invented plans, counties and deductibles chosen to exercise each rule.
ENROLLMENT = [
    ("H1", "001", "CA", "Alameda", "HMO", 100, OCT), ("H2", "001", "CA", "Alameda", "HMO", 50, OCT),
    ("H2", "001", "CA", "Kern", "HMO", 10, OCT), ("S1", "001", "CA", "Alameda", PDP, 200, OCT),
    ("H3", "001", "CA", "Alameda", "PPO", 30, OCT), ("H4", "001", "CA", "Alameda", "PPO", 20, OCT),
    ("H5", "001", "PR", "San Juan", "HMO", 40, OCT), ("H1", "001", "CA", "Butte", "HMO", None, OCT),
    ("H1", "001", "CA", "Alameda", "HMO", 999, SEP),
]
CROSSWALK = [
    ("H1", "001", "H1", "001", "Renewal"), ("H1", "001", "H1", "001", "Renewal"),
    ("H2", "001", "NA", "", TERM), ("S1", "001", "S1", "001", "Renewal"),
    ("H4", "001", "H4", "002", "Split"), ("H4", "001", "H4", "003", "Split"),
    ("H5", "001", "H5", "001", "Renewal"),
]
LANDSCAPE = [
    (2024, "California", "Alameda", "H1", "001", 0.0), (2024, "California", "Alameda", "H2", "001", 200.0),
    (2024, "California", "Alameda", "H3", "001", 0.0), (2024, "California", "Alameda", "H4", "001", 100.0),
    (2024, "California", "Kern", "H2", "001", 200.0),
    (2024, "California", "(All Counties)", "S1", "001", 500.0),
    (2024, "Puerto Rico", "San Juan", "H5", "001", 0.0),
    (2025, "California", "Alameda", "H1", "001", 100.0), (2025, "California", "Alameda", "H4", "002", 400.0),
    (2025, "California", "Alameda", "H4", "003", 300.0),
    (2025, "California", "All Counties", "S1", "001", 590.0),
    (2025, "Puerto Rico", "San Juan", "H5", "001", 50.0),
]


@pytest.fixture(scope="module")
def golden(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(
        [(c, p, s, co, t, "Yes", "Org", "Brand", e, d, LOADED) for c, p, s, co, t, e, d in ENROLLMENT],
        "contract_id string, plan_id string, state string, county string, plan_type string, "
        "offers_part_d string, parent_organization string, organization_marketing_name string, "
        "enrollment bigint, file_date date, loaded_at timestamp").write.parquet(
        f"{base}/plan_enrollment.parquet")
    spark.createDataFrame(
        [(2024, a, b, "old", c, d, "new", s) for a, b, c, d, s in CROSSWALK],
        "crosswalk_year int, PREVIOUS_CONTRACT_ID string, PREVIOUS_PLAN_ID string, "
        "PREVIOUS_PLAN_NAME string, CURRENT_CONTRACT_ID string, CURRENT_PLAN_ID string, "
        "CURRENT_PLAN_NAME string, STATUS string").write.parquet(f"{base}/plan_crosswalk.parquet")
    spark.createDataFrame(
        [(s, co, c, p, "000", "n", "t", "o", 10.0, dd, dt.date(y, 1, 1))
         for y, s, co, c, p, dd in LANDSCAPE],
        "state string, county string, contract_id string, plan_id string, segment_id string, "
        "plan_name string, plan_type string, organization_name string, monthly_premium double, "
        "part_d_drug_deductible double, file_date date").write.parquet(
        f"{base}/plan_landscape.parquet")
    return base


def test_golden_plan_exit(spark, golden):
    got = {(r.plan_type, r.cw_status): r["count"] for r in T.plan_exit_impact(spark, golden).collect()}
    assert got == {("HMO", "Renewal"): 140, ("HMO", TERM): 60, (PDP, "Renewal"): 200,
                   ("PPO", "Split"): 40, ("PPO", None): 30}


def test_golden_detail(spark, golden):
    got = sorted((r.cid_curr, r.county, r.dd_curr, r.dd_next_min, r.dd_next_max)
                 for r in T.deductible_detail_frame(spark, golden).collect())
    want = sorted([("H1", "Alameda", 0.0, 100.0, 100.0), ("H1", "Butte", None, None, None),
                   ("H2", "Alameda", 200.0, 100.0, 400.0), ("H2", "Kern", 200.0, 100.0, 590.0),
                   ("H3", "Alameda", 0.0, 100.0, 400.0), ("H4", "Alameda", 100.0, 300.0, 300.0),
                   ("H4", "Alameda", 100.0, 400.0, 400.0), ("H5", "San Juan", None, None, None),
                   ("S1", "Alameda", 500.0, 590.0, 590.0)], key=str)
    assert sorted(got, key=str) == want


def test_golden_cohorts(spark, golden):
    rows = {r.cohort: r for r in T.deductible_change_report(spark, golden).collect()}
    want = {"all": (35000, 63900, 470, 430), "excluding_pdp": (17000, 45900, 270, 230),
            "zero_deductible": (13000, 22000, 130, 130)}
    for cohort, (lo, hi, members, matched) in want.items():
        r = rows[cohort]
        assert (r.sum_wt_dd_diff_min, r.sum_wt_dd_diff_max, r.members, r.matched_members) == \
            (lo, hi, members, matched)
        assert r.avg_dd_diff_min == pytest.approx(lo / members)
        assert r.avg_dd_diff_min <= r.avg_dd_diff_max


def test_latest_snapshot_as_of(spark, golden):
    assert T.latest_enrollment_snapshot(spark, golden).select("file_date").distinct() \
        .collect()[0][0] == OCT
    assert T.latest_enrollment_snapshot(spark, golden, as_of=dt.date(2024, 9, 30)).count() == 1
    assert T.latest_enrollment_snapshot(spark, golden, as_of=dt.date(2020, 1, 1)).count() == 0


def _lineage_brute_force(rows):
    norm = [tuple(None if v in ("", "NA", "N/A", "NULL") else v for v in r) for r in rows]
    pairs = collections.defaultdict(set)
    for y, pc, pp, cc, cp in norm:
        pairs[y].add((pc, pp, cc, cp))
    succ = collections.defaultdict(list)
    for y, ps in pairs.items():
        for pc, pp, cc, cp in ps:
            succ[(y, pc, pp)].append((cc, cp))
    y0 = min(pairs)
    out = collections.Counter()

    def walk(origin, plan, year):
        nexts = succ.get((year, *plan)) if year in pairs else None
        if not nexts:
            out[(*origin, *plan, year)] += 1
            return
        for cc, cp in nexts:
            if cc is None or cp is None:
                out[(*origin, None, None, year + 1)] += 1
            else:
                walk(origin, (cc, cp), year + 1)

    origins = {(pc, pp) for pc, pp, _, _ in pairs[y0] if pc is not None and pp is not None}
    for o in origins:
        walk(o, o, y0)
    return dict(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lineage_matches_brute_force(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/plan_crosswalk.parquet").select(
        "crosswalk_year", "PREVIOUS_CONTRACT_ID", "PREVIOUS_PLAN_ID", "CURRENT_CONTRACT_ID",
        "CURRENT_PLAN_ID").collect()]
    got = {(r.origin_contract_id, r.origin_plan_id, r.final_contract_id, r.final_plan_id,
            r.final_year): r.paths for r in T.plan_lineage_closure(spark, base).collect()}
    assert got == _lineage_brute_force(rows)


def test_merge_ignores_batch_split_and_order(spark, small_dir):
    src = spark.read.parquet(f"{small_dir}/plan_enrollment.parquet")
    want = latest_enrollment_versions(src)
    rng = random.Random(7)
    for trial in range(2):
        target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
        parts = src.withColumn("b", (F.xxhash64(*src.columns) % 3 + 3) % 3)
        order = [0, 1, 2]
        rng.shuffle(order)
        for b in order + [order[0]]:  # the last batch is a replay
            append_batch(parts.where(F.col("b") == b).drop("b"), target)
        got = current_enrollment(spark, target, src.schema)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, trial


def test_upsert_resumes_on_a_kept_target(spark, small_dir):
    from benefitlens.plans import upserts
    from benefitlens.streaming.merge import BatchProgress

    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    first = upserts.enrollment_snapshot_upsert(spark, small_dir, target=target)
    done = BatchProgress(spark, target).done()
    assert done
    again = upserts.enrollment_snapshot_upsert(spark, small_dir, target=target)
    assert BatchProgress(spark, target).done() == done
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    want = latest_enrollment_versions(spark.read.parquet(f"{small_dir}/plan_enrollment.parquet"))
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_upsert_after_a_stop_and_more_loads(spark, small_dir, monkeypatch):
    """A run that stops between adding a batch and recording it, and loads that come later."""
    from benefitlens.plans import upserts
    from benefitlens.streaming.merge import BatchProgress

    src = spark.read.parquet(f"{small_dir}/plan_enrollment.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = F.xxhash64(*src.columns) % 5 != 0
    src.where(early).write.parquet(f"{root}/in/plan_enrollment.parquet")

    def stop(self, batch):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BatchProgress, "mark", stop)
        upserts.enrollment_snapshot_upsert(spark, f"{root}/in", target=f"{root}/t")
    for rows in (src.where(early), src):
        got = upserts.enrollment_snapshot_upsert(spark, f"{root}/in", target=f"{root}/t")
        want = latest_enrollment_versions(rows)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        if rows is not src:  # More loads land in periods that are already in the table.
            src.where(~early).write.mode("append").parquet(f"{root}/in/plan_enrollment.parquet")


def test_records_upsert_with_articles_after_their_replies(spark, small_dir):
    from benefitlens.operators import extraction as X
    from benefitlens.plans import extraction, upserts

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    articles = spark.read.parquet(f"{small_dir}/enforcement_articles.parquet")
    spark.read.parquet(f"{small_dir}/extraction_replies.parquet").write.parquet(
        f"{root}/in/extraction_replies.parquet")
    articles.where("article_id % 2 = 0").write.parquet(f"{root}/in/enforcement_articles.parquet")
    upserts.extraction_records_upsert(spark, f"{root}/in", target=f"{root}/t")
    articles.where("article_id % 2 <> 0").write.mode("append").parquet(
        f"{root}/in/enforcement_articles.parquet")
    got = upserts.extraction_records_upsert(spark, f"{root}/in", target=f"{root}/t")
    want = extraction.extraction_records_frame(spark, small_dir).select(*X.UPSERT_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_lineage_over_many_years_cuts_lineage(spark):
    # Invented six-year chain: A renews each year, B is split in year 2 and
    # terminated in year 4, C appears only as a successor.
    rows = []
    for y in range(2020, 2026):
        rows.append((y, "A", "001", "A", "001", "Renewal Plan"))
    rows += [(2020, "B", "001", "B", "001", "Renewal Plan"),
             (2021, "B", "001", "B", "001", "Split Plan"), (2021, "B", "001", "C", "001", "Split Plan"),
             (2022, "B", "001", "B", "001", "Renewal Plan"), (2022, "C", "001", "C", "001", "Renewal Plan"),
             (2023, "B", "001", "", "NA", "Terminated/Non-renewed Contract")]
    df = spark.createDataFrame(
        [(y, a, b, "n", c, d, "n", s) for y, a, b, c, d, s in rows],
        "crosswalk_year int, PREVIOUS_CONTRACT_ID string, PREVIOUS_PLAN_ID string, "
        "PREVIOUS_PLAN_NAME string, CURRENT_CONTRACT_ID string, CURRENT_PLAN_ID string, "
        "CURRENT_PLAN_NAME string, STATUS string")
    from benefitlens.operators.crosswalk import lineage_closure

    rows_out = lineage_closure(df, checkpoint_every=2).collect()
    got = {(r.origin_contract_id, r.final_contract_id, r.final_year): r.paths for r in rows_out}
    assert got == {("A", "A", 2026): 1, ("B", None, 2024): 1, ("B", "C", 2023): 1}
    full = {(r.origin_contract_id, r.origin_plan_id, r.final_contract_id, r.final_plan_id,
             r.final_year): r.paths for r in rows_out}
    assert full == _lineage_brute_force([(y, a, b, c, d) for y, a, b, c, d, _ in rows])
