"""Tab-separated crosswalk text files: all-string rows with NULL tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benefitlens.functions.nulls import DEFAULT_NULL_TOKENS, null_if_token
from benefitlens.operators.crosswalk import STRING_COLUMNS
from benefitlens.sources.sinks import write_table


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str], sep: str = "\t",
                   encoding: str = "ISO-8859-1") -> DataFrame:
    """Read header-carrying delimited text with every column as a string.

    The schema is given, never inferred, so ids keep their leading zeros. A
    doubled quote inside a quoted value is one quote character.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema)
            .option("header", "true").option("sep", sep).option("encoding", encoding)
            .option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
            .option("enforceSchema", "false")
            .csv(path))


def read_crosswalk_file(spark: SparkSession, path: str, year: int,
                        tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """One yearly crosswalk file as rows of the crosswalk table for ``year``."""
    raw = read_delimited(spark, path, STRING_COLUMNS)
    return raw.select(F.lit(year).cast("int").alias("crosswalk_year"),
                      *[null_if_token(c, tokens).alias(c) for c in STRING_COLUMNS])


def ingest_crosswalk_files(spark: SparkSession, files_by_year: dict[int, str], target: str,
                           tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Load yearly crosswalk files into a table partitioned by ``crosswalk_year``.

    Only the partitions of the loaded years are replaced, so re-ingesting one
    year never touches the others.
    """
    frames = [read_crosswalk_file(spark, path, year, tokens)
              for year, path in sorted(files_by_year.items())]
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    written = write_table(df, target, partition_by=["crosswalk_year"], dynamic_partitions=True)
    return written.select("crosswalk_year", *STRING_COLUMNS)
