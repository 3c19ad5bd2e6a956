"""The tables that one run writes: results with a manifest, and intermediates that it deletes."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.sources.sinks import write_table

MANIFEST = "table_name string, path string, row_count bigint"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Only for folders that the caller has written in this run."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(where, True)


class Run:
    """Tables under a new folder in ``root``.

    As a context manager, it deletes its intermediate tables at the end, even after an error. Results stay.
    They count as published once ``publish`` has written the manifest, which it does last and as
    a single file. So a stopped run is never listed, and runs never touch each other's tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{uuid.uuid4().hex}"
        self._results: list[str] = []
        self._passing: list[str] = []

    def __enter__(self) -> Run:
        return self

    def __exit__(self, *error) -> None:
        while self._passing:
            delete_folder(self.spark, self._passing.pop())

    def intermediate(self, df: DataFrame, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Write a table that only this run reads."""
        path = f"{self.path}/work/{uuid.uuid4().hex}"
        self._passing.append(path)
        return write_table(df, path, partition_by=partition_by)

    def result(self, name: str, df: DataFrame) -> DataFrame:
        """Write the result table ``name``."""
        stored = write_table(df, f"{self.path}/{name}")
        self._results.append(name)
        return stored

    def publish(self) -> DataFrame:
        """Write and return the manifest: name, path and number of rows of each result."""
        counted = [(name, f"{self.path}/{name}") for name in self._results]
        rows = [(name, path, self.spark.read.parquet(path).count()) for name, path in counted]
        return write_table(self.spark.createDataFrame(rows, MANIFEST).coalesce(1), f"{self.path}/manifest")


def published_tables(spark: SparkSession, root: str) -> DataFrame:
    """The manifests of all runs published under ``root``, with the time of each."""
    found = spark.read.schema(MANIFEST).parquet(f"{root.rstrip('/')}/*/manifest")
    return found.select("*", F.col("_metadata.file_modification_time").alias("published_at"))
