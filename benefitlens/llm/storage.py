"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from benefitlens.session import output_root

#: Frames returned by ``store`` in this run that ``discard`` may be asked to delete.
_written: dict[int, tuple[DataFrame, str]] = {}

#: Rows of numbers that may go to every machine for a join.
BROADCAST_ROWS = 200_000


def store(df: DataFrame, partition_by: str | None = None, passing: bool = False) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and return a frame that reads it.

    Later steps then start from the written rows: a lost executor costs them no
    recomputation, and rows are read as they were written. A ``passing`` table can be
    deleted with ``discard`` once nothing reads it any more.
    """
    path = f"{output_root(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    if passing:
        _written[id(stored)] = stored, path
    return stored


def by_key(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` for a join in which both sides are dealt by key, unless it has few ``rows``.

    Spark takes the size of a stored table from its files. Ids compress so well that many millions of
    rows can look small enough to pass through the driver to every machine.
    """
    return df if (df.count() if rows is None else rows) <= BROADCAST_ROWS else df.hint("merge")


def discard(stored: DataFrame) -> None:
    """Delete the files behind a frame that ``store`` returned in this run; nothing else."""
    frame, path = _written.pop(id(stored), (None, None))
    if frame is stored:
        where = stored.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(stored.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(
            where, True)
