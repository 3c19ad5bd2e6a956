"""Keyed upserts on plain Parquet: batches are appended, and the best row per key is read.

A table kept this way is a folder to which every batch only adds files; nothing is
rewritten or deleted, so a stop at any point loses no row. Reading it keeps one row per key by a
fixed order. That makes a batch that was appended twice, in part, or late change nothing:
the result is the rule applied to all rows that ever arrived.

Each batch has a folder of its own in the table. Compaction adds one more folder with the current rows,
then lists the others as superseded, so readers find the same rows at any moment.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benefitlens.operators.snapshots import extra_tasks, keep_first
from benefitlens.sources.runs import delete_folder


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


#: Folders that this process has written, and may delete.
_written: set[str] = set()


def append_batch(batch: DataFrame, target: str) -> None:
    """Add the rows of ``batch`` to the table at ``target``, without a shuffle."""
    folder = f"{target.rstrip('/')}/{uuid.uuid4().hex}"
    _written.add(folder)
    batch.write.parquet(folder)


def _folders(spark: SparkSession, target: str) -> list[str]:
    """Folders of the table at ``target`` that no compaction has superseded."""
    where = spark._jvm.org.apache.hadoop.fs.Path(target)
    files = where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(where):
        return []
    names = {f.getPath().getName() for f in files.listStatus(where) if f.isDirectory()}
    replaced = read_if_exists(spark, _superseded(target), T.StructType([T.StructField("folder", T.StringType())]))
    names -= set() if replaced is None else {r[0] for r in replaced.collect()}
    return [f"{target.rstrip('/')}/{n}" for n in sorted(names) if not n.startswith(("_", "."))]


def _superseded(target: str) -> str:
    return target.rstrip("/") + "__superseded"


def current_rows(spark: SparkSession, target: str, schema: T.StructType,
                 key_cols: Sequence[str], ordering: Sequence[Column]) -> DataFrame:
    """The first row by ``ordering`` of each key in the table at ``target``.

    A table without any batch yet has no rows.
    """
    folders = _folders(spark, target)
    if not folders:
        return spark.createDataFrame([], schema)
    return keep_first(spark.read.schema(schema).parquet(*folders), key_cols, ordering)


def compact(spark: SparkSession, target: str, schema: T.StructType, key_cols: Sequence[str],
            ordering: Sequence[Column],
            finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> tuple[int, int, int, int]:
    """Replace all row versions in the table at ``target`` by its current rows, in few files.

    ``finish`` may still change these rows, as long as readers get the same result from them.

    Returns rows before and after, then files before and after. Current rows are added first; only then are the
    old folders listed as superseded, so a stop in between changes no result, and neither does a batch
    that arrives meanwhile. Old folders that this process has written are deleted. Those of
    earlier runs are no longer read, and ``superseded_folders`` names them for a clean-up.
    """
    def size(folders: list[str]) -> tuple[int, int]:
        stored = spark.read.schema(schema).parquet(*folders)
        return stored.count(), len(stored.inputFiles())

    old = _folders(spark, target)
    if not old:
        return 0, 0, 0, 0
    rows, files = size(old)
    current = finish(current_rows(spark, target, schema, key_cols, ordering))
    if extra_tasks(spark, rows):  # Files need not be as many as these.
        current = current.hint("rebalance", *key_cols)
    append_batch(current, target)
    spark.createDataFrame([(f.rsplit("/", 1)[1],) for f in old], "folder string").coalesce(1).write.mode(
        "append").parquet(_superseded(target))
    for folder in _written.intersection(old):
        delete_folder(spark, folder)
        _written.discard(folder)
    rows_after, files_after = size(_folders(spark, target))
    return rows, rows_after, files, files_after


def superseded_folders(spark: SparkSession, target: str) -> list[str]:
    """Folders in the table at ``target`` that compaction has replaced and nothing reads any more."""
    kept, where = set(_folders(spark, target)), spark._jvm.org.apache.hadoop.fs.Path(target)
    files = where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    every = {f"{target.rstrip('/')}/{f.getPath().getName()}" for f in files.listStatus(where) if f.isDirectory()}
    return sorted(every - kept)


def period_batches(df: DataFrame, time_col: str, unit: str = "month"
                   ) -> Iterator[tuple[str, DataFrame]]:
    """Split a table into arrival batches by the period of ``time_col``.

    Replays history as the loads arrived (oldest period first). Each batch is
    a half-open range on ``time_col``, which reaches the Parquet scan as a
    pushed filter, so a batch reads only the row groups of its period. The
    period list is collected on the driver; it is bounded by the time span,
    not by the rows.
    """
    period = F.date_trunc(unit, F.col(time_col))
    starts = sorted(r[0] for r in df.select(period.alias("p")).distinct().collect())
    has_null = any(p is None for p in starts)
    starts = [p for p in starts if p is not None]
    for i, p in enumerate(starts):
        cond = F.col(time_col) >= F.lit(p)
        if i + 1 < len(starts):
            cond = cond & (F.col(time_col) < F.lit(starts[i + 1]))
        yield p.isoformat(), df.where(cond)
    if has_null:
        yield "none", df.where(F.col(time_col).isNull())


class BatchProgress:
    """Names of the batches already merged into a target, stored beside it."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.path = target.rstrip("/") + "__progress"

    def done(self) -> set[str]:
        df = read_if_exists(self.spark, self.path, T.StructType([T.StructField("batch", T.StringType())]))
        return set() if df is None else {r[0] for r in df.collect()}

    def mark(self, batch: str) -> None:
        self.spark.createDataFrame([(batch,)], "batch string").write.mode("append").parquet(self.path)
