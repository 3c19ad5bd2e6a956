"""File streams, crosswalk text files and model calls, with inputs the tests
land themselves."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from benefitlens.operators import extraction as XO
from benefitlens.operators.crosswalk import STRING_COLUMNS, normalize_crosswalk
from benefitlens.operators.snapshots import latest_enrollment_versions
from benefitlens.plans import extraction, model_runs
from benefitlens.sources.delimited import ingest_crosswalk_files
from benefitlens.streaming import jobs


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_enrollment_stream_with_restart(spark, sf_dir):
    src = spark.read.parquet(f"{sf_dir}/plan_enrollment.parquet")
    root = _scratch()
    cut = F.col("loaded_at") < F.lit("2023-09-01").cast("timestamp")
    src.where(cut).repartitionByRange(3, "loaded_at").write.parquet(f"{root}/in/a")
    jobs.enrollment_latest_stream(spark, f"{root}/in/*", src.schema, f"{root}/t", f"{root}/c",
                                  max_files_per_trigger=1)
    # Stop, more loads land (including late reloads of old months), restart.
    src.where(~cut).repartitionByRange(3, "loaded_at").write.parquet(f"{root}/in/b")
    out = jobs.enrollment_latest_stream(spark, f"{root}/in/*", src.schema, f"{root}/t",
                                        f"{root}/c", max_files_per_trigger=1)
    _same(out, latest_enrollment_versions(src))


def test_monthly_totals_stream(spark, small_dir):
    src = spark.read.parquet(f"{small_dir}/plan_enrollment.parquet")
    root = _scratch()
    src.repartitionByRange(4, "loaded_at").write.parquet(f"{root}/in")
    out = jobs.enrollment_monthly_totals_stream(spark, f"{root}/in", src.schema, f"{root}/t",
                                                f"{root}/c", max_files_per_trigger=1)
    want = (latest_enrollment_versions(src).groupBy("file_date", "state")
            .agg(F.sum("enrollment").alias("members"), F.count(F.lit(1)).alias("locations")))
    _same(out, want.select(*out.columns))


def test_article_and_reply_streams(spark, sf_dir):
    arts = spark.read.parquet(f"{sf_dir}/enforcement_articles.parquet")
    reps = spark.read.parquet(f"{sf_dir}/extraction_replies.parquet")
    root = _scratch()
    arts.repartitionByRange(3, "fetched_at").write.parquet(f"{root}/a")
    reps.repartitionByRange(3, "requested_at").write.parquet(f"{root}/r")
    dedup = jobs.article_dedup_stream(spark, f"{root}/a", arts.schema, f"{root}/at", f"{root}/ac",
                                      max_files_per_trigger=1)
    w = Window.partitionBy("page_url").orderBy("fetched_at", "article_id")
    _same(dedup, arts.withColumn("r", F.row_number().over(w)).where("r = 1").drop("r"))
    recs = jobs.extraction_records_stream(spark, f"{root}/r", reps.schema, arts, f"{root}/rt",
                                          f"{root}/rc", max_files_per_trigger=1)
    _same(recs, extraction.extraction_records_frame(spark, sf_dir).select(*XO.UPSERT_COLUMNS))


def test_crosswalk_text_files(spark, sf_dir):
    cw = spark.read.parquet(f"{sf_dir}/plan_crosswalk.parquet")
    root = _scratch()
    files = {}
    for y in (2023, 2024, 2025):
        path = f"{root}/files/{y}"
        (cw.where(F.col("crosswalk_year") == y).select(*STRING_COLUMNS).coalesce(1).write
         .option("header", "true").option("sep", "\t").option("encoding", "ISO-8859-1")
         .option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false").csv(path))
        files[y] = path
    target = f"{root}/table"
    out = ingest_crosswalk_files(spark, files, target)
    _same(out, normalize_crosswalk(cw).select(*out.columns))
    # Re-ingesting one year replaces only that year.
    again = ingest_crosswalk_files(spark, {2024: files[2024]}, target)
    _same(again, normalize_crosswalk(cw).select(*out.columns))


def _document_model(system, user):
    # Invented replies: a usable record unless the article has no content.
    head, _, rest = user.partition("article_id: ")
    article_id = int(rest.split("\n", 1)[0])
    body = rest.split("\n\n", 1)[1]
    title, _, content = body.partition("\n")
    if not content.strip():
        raise RuntimeError("empty article")
    return '{"article_id": %d, "subject_name": %s, "settlement_amount": "$1,000"}' % (
        article_id, '"' + title.replace('"', "'") + '"')


def test_model_run_calls_pending_once(spark, sf_dir):
    ws = _scratch() + "/ws"
    before = extraction.pending_articles(spark, sf_dir).select("article_id")
    run = model_runs.enforcement_extraction_run(spark, sf_dir, lambda: _document_model,
                                                model_name="test", workspace=ws)
    ok_ids = run.where(F.col("error").isNull()).select("article_id")
    called = spark.read.parquet(ws + "/replies_appended")
    assert called.count() == before.count()
    assert called.select("article_id").exceptAll(before).count() == 0
    again = model_runs.model_extraction_calls(spark, sf_dir, lambda: _document_model,
                                              workspace=ws)
    # Only articles still without a usable reply are called again.
    assert again.join(ok_ids, "article_id", "left_semi").count() == 0
    failed = called.where(F.col("reply_text").isNull())
    assert again.count() == failed.count()
    assert set(r.attempt for r in again.collect()) <= {
        r.attempt + 1 for r in called.collect()}
    assert spark.read.parquet(ws + "/quarantine").count() >= 0


def test_stopped_run_keeps_finished_rounds(spark, sf_dir):
    store = _scratch() + "/ws"

    def stops_after_one_round():
        if os.path.exists(store + "/replies_appended/_SUCCESS"):
            raise SystemError("stopped by the test")
        return _document_model

    pending = extraction.pending_articles(spark, sf_dir).select("article_id")
    half = -(-pending.count() // 2)
    with pytest.raises(Exception, match="stopped by the test"):
        model_runs.model_extraction_calls(spark, sf_dir, stops_after_one_round, workspace=store,
                                          round_size=half)
    kept = spark.read.parquet(store + "/replies_appended").where("reply_text is not null")
    kept = {r.article_id for r in kept.select("article_id").collect()}
    assert kept
    again = model_runs.model_extraction_calls(spark, sf_dir, lambda: _document_model,
                                              workspace=store, round_size=half)
    called = [r.article_id for r in again.collect()]
    assert len(called) == len(set(called))
    assert set(called) == {r.article_id for r in pending.collect()} - kept
    stored = spark.read.parquet(store + "/replies_appended")
    assert stored.select("reply_id").distinct().count() == stored.count()


def test_preview_caps_calls(spark, sf_dir):
    ws = _scratch() + "/ws"
    out = model_runs.model_extraction_calls(spark, sf_dir, lambda: _document_model, n=2,
                                            workspace=ws)
    first_two = extraction.preview_articles(spark, sf_dir, n=2).select("article_id")
    _same(out.select("article_id"), first_two)
    assert os.path.isdir(ws + "/replies_appended")


def _project_model(system, user):
    # Invented answer: echoes how many catalogs the request carried.
    return f"{user.count('<dataset ')} catalogs"
