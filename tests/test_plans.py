"""Plan shape and invariants of the deductible study."""

from __future__ import annotations

from pyspark.sql import functions as F

from benefitlens.operators import snapshots
from benefitlens.plans import transitions as T
from benefitlens.operators.snapshots import latest_version, year_slice


def test_year_range_reaches_the_scan(spark, sf_dir, capsys):
    df = year_slice(spark.read.parquet(f"{sf_dir}/plan_landscape.parquet"), 2024)
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(file_date,2024-01-01)" in plan
    assert "LessThan(file_date,2025-01-01)" in plan


def test_deductible_plan_stays_in_the_jvm(spark, sf_dir, capsys):
    T.deductible_detail_frame(spark, sf_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "EqualTo(file_date,ScalarSubquery" in plan


def test_bounds_are_ordered(spark, sf_dir):
    d = T.deductible_detail_frame(spark, sf_dir)
    assert d.where(F.col("dd_next_min") > F.col("dd_next_max")).count() == 0
    assert d.where(F.col("dd_diff_min") > F.col("dd_diff_max")).count() == 0


def test_exit_impact_counts_each_successor(spark, sf_dir):
    succ = T.plan_successors(spark, sf_dir)
    total = T.plan_exit_impact_frame(spark, sf_dir).agg(F.sum("count")).first()[0]
    assert total == succ.agg(F.sum("enrollment")).first()[0]
    single = succ.groupBy("contract_id", "plan_id", "state", "county").count() \
        .where("count > 1").count()
    snap = T.latest_enrollment_snapshot(spark, sf_dir).agg(F.sum("enrollment")).first()[0]
    if single == 0:
        assert total == snap
    else:
        assert total >= snap


def test_partition_count_changes_nothing(spark, sf_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = T.deductible_change_by_state(spark, sf_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = T.deductible_change_by_state(spark, sf_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

    def key(rows):
        return sorted((r.state, r.members, round(r.sum_wt_dd_diff_max or 0, 6)) for r in rows)
    assert key(one) == key(seven)


def test_validation_splits_the_input_exactly(spark, sf_dir):
    quarantine = T.enrollment_validation(spark, sf_dir)
    clean = T.enrollment_validation_clean(spark, sf_dir)
    src = spark.read.parquet(f"{sf_dir}/plan_enrollment.parquet")
    assert quarantine.count() + clean.count() == src.count()
    assert clean.exceptAll(src).count() == 0
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_rows_are_dealt_by_key_before_they_are_sorted(spark):
    rows = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (None, 2, "c"), (None, 1, "d")], "k int, t int, v string")
    first = latest_version(rows, ["k"], ["t"])
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Sort ")
    assert {r.v for r in first.collect()} == {"b", "c"}


def test_large_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "ROWS_PER_TASK", 100)
    rows = spark.range(4000).selectExpr("id % 2000 as k", "id as t")
    first = latest_version(rows, ["k"], ["t"])
    sizes = first.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) <= 100
    assert sorted(r.t for r in first.collect()) == list(range(2000, 4000))


def test_outcomes_are_written_one_by_one(spark, sf_dir, monkeypatch):
    """A writer of several partitions sorts all rows of a task by partition first."""
    written, write = [], T.write_table
    monkeypatch.setattr(T, "write_table", lambda df, path, **how: written.append(how) or write(df, path, **how))
    classified = T.classified_enrollment(spark, sf_dir)
    assert written == [{}, {}]
    assert classified.where("(outcome = 'clean') <> (reason is null)").isEmpty()
    assert {r.outcome for r in classified.select("outcome").distinct().collect()} == {"clean", "quarantine"}
