"""Batch upserts: keep a keyed table current as batches of rows arrive.

The replay jobs below append a table's history to the target one arrival period
at a time, recording each batch so a stopped run resumes after the last one. A batch
appended twice, or in another split, gives the same result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from benefitlens.operators import extraction as X
from benefitlens.session import table_path
from benefitlens.sources.tables import ARTICLES, ENROLLMENT, REPLIES, read_table
from benefitlens.streaming.jobs import append_replies, current_enrollment, current_records
from benefitlens.streaming.merge import BatchProgress, append_batch, period_batches


def _target(spark: SparkSession, name: str, target: str | None) -> str:
    # Without an explicit target each call replays into a fresh table.
    return target or table_path(spark, f"{name}/{uuid.uuid4().hex}")


def enrollment_snapshot_upsert(spark: SparkSession, base: str, unit: str = "quarter",
                               target: str | None = None) -> DataFrame:
    """Merge enrollment loads, period by period of ``loaded_at``, into the current table.

    Pass ``target`` to keep one table current across runs: batches already in it are
    skipped unless they have gained rows, so a stopped run resumes after the last one.
    """
    source = read_table(spark, base, ENROLLMENT)
    target = _target(spark, "enrollment_snapshot_upsert", target)
    progress = BatchProgress(spark, target)
    done = progress.done()
    for name, batch in period_batches(source, "loaded_at", unit):
        name = f"{name}-{batch.count()}"  # A period that has gained rows is added again.
        if name not in done:
            append_batch(batch, target)
            progress.mark(name)
    return current_enrollment(spark, target, source.schema)


def extraction_records_upsert(spark: SparkSession, base: str, unit: str = "month",
                              target: str | None = None) -> DataFrame:
    """Merge replies, period by period of ``requested_at``, into the records table.

    ``target`` works as in ``enrollment_snapshot_upsert``.
    """
    articles = read_table(spark, base, ARTICLES)
    replies = read_table(spark, base, REPLIES)
    target = _target(spark, "extraction_records_upsert", target)
    progress = BatchProgress(spark, target)
    done = progress.done()
    for name, batch in period_batches(replies, "requested_at", unit):
        name = f"{name}-{batch.count()}"  # A period that has gained rows is added again.
        if name not in done:
            append_replies(batch, target)
            progress.mark(name)
    return current_records(spark, target, replies.schema, articles)
