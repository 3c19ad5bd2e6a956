"""Compaction of kept tables: readers, later batches, stops and repeats notice nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from benefitlens.operators import snapshots
from benefitlens.streaming import merge

SCHEMA = "k int, v int, w string"


def read(spark, target):
    rows = merge.current_rows(spark, target, spark.createDataFrame([], SCHEMA).schema, ["k"], order())
    return sorted(map(tuple, rows.collect()), key=str)


def order():
    return [F.col("v").desc_nulls_last(), F.col("w").desc_nulls_last()]


def add(spark, target, *rows):
    merge.append_batch(spark.createDataFrame(rows, SCHEMA), target)


def compact(spark, target):
    return merge.compact(spark, target, spark.createDataFrame([], SCHEMA).schema, ["k"], order())


def test_compaction_keeps_current_rows_only(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/kept"
    assert compact(spark, target) == (0, 0, 0, 0)
    add(spark, target, (1, 1, "a"), (1, 3, "b"), (2, 5, "c"), (None, 1, "n"))
    add(spark, target, (1, 2, "d"), (2, 5, "c"), (None, None, "m"))
    before = read(spark, target)
    rows, rows_after, files, files_after = compact(spark, target)
    assert (rows, rows_after) == (7, 3) and files_after < files
    assert read(spark, target) == before and not merge.superseded_folders(spark, target)
    assert compact(spark, target)[:2] == (3, 3)
    add(spark, target, (1, 2, "old"), (2, 9, "new"))
    assert read(spark, target) == sorted([(1, 3, "b"), (2, 9, "new"), (None, 1, "n")], key=str)

    # Folders of an earlier process are no longer read, but only named, never deleted.
    monkeypatch.setattr(merge, "_written", set())
    wanted = read(spark, target)
    compact(spark, target)
    assert read(spark, target) == wanted and len(merge.superseded_folders(spark, target)) == 2


def test_compaction_by_many_tasks_leaves_few_files(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "ROWS_PER_TASK", 5)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/kept"
    add(spark, target, *((k, k, "a") for k in range(200)))
    rows, rows_after, files, files_after = compact(spark, target)
    assert rows == rows_after == 200 and files_after <= files
    assert len(read(spark, target)) == 200


def test_stopped_compaction_changes_nothing(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/kept"
    add(spark, target, (1, 1, "a"), (1, 3, "b"))
    add(spark, target, (1, 2, "d"), (2, 5, "c"))
    before = read(spark, target)
    monkeypatch.setattr(merge, "_superseded", lambda target: 1 / 0 if stopping else target + "__superseded")
    stopping = False
    original = merge.append_batch

    def stop_after(batch, target):
        nonlocal stopping
        original(batch, target)
        stopping = True

    monkeypatch.setattr(merge, "append_batch", stop_after)
    with pytest.raises(ZeroDivisionError):
        compact(spark, target)
    stopping = False
    assert read(spark, target) == before


def test_compacted_records_read_the_same(spark, small_dir):
    from benefitlens.plans import upserts
    from benefitlens.streaming import jobs

    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/records"
    articles = spark.read.parquet(f"{small_dir}/enforcement_articles.parquet")
    replies = spark.read.parquet(f"{small_dir}/extraction_replies.parquet")
    jobs.append_replies(replies.where("reply_id % 2 = 0"), target)
    jobs.compact_records(spark, target, replies.schema, articles)
    jobs.append_replies(replies.where("reply_id % 2 = 1"), target)
    found = jobs.current_records(spark, target, replies.schema, articles)
    wanted = upserts.extraction_records_upsert(spark, small_dir)
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()
    assert jobs.compact_records(spark, target, replies.schema, articles)[1] == wanted.count()
