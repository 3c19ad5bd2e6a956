"""Structured Streaming jobs: file streams kept as keyed tables.

Each job reads a folder of Parquet files as a stream (new files are new
micro-batches), appends every micro-batch to its target, and records progress in a
checkpoint folder. A stopped job restarted on the same checkpoint resumes after the last
committed batch; a batch that was interrupted is appended again, which changes no result. No
row is ever dropped for arriving late: the "best row wins" rule, not event
time, decides what is kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benefitlens.operators import extraction as X
from benefitlens.operators.snapshots import ENROLLMENT_KEY, ENROLLMENT_ORDER
from benefitlens.streaming.merge import append_batch, compact, current_rows


def run_file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, checkpoint: str,
                    on_batch: Callable[[DataFrame, int], None],
                    max_files_per_trigger: int | None = None) -> None:
    """Process every file available in ``source_dir`` and stop (available-now)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def enrollment_ordering(columns):
    rest = [c for c in columns if c not in ENROLLMENT_KEY and c not in ENROLLMENT_ORDER]
    return [F.col(c).desc_nulls_last() for c in list(ENROLLMENT_ORDER) + rest]


def current_enrollment(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The latest version of every enrollment snapshot key loaded into ``target``."""
    return current_rows(spark, target, schema, ENROLLMENT_KEY,
                        enrollment_ordering(schema.fieldNames())).select(*schema.fieldNames())


def enrollment_latest_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                             target: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest version of every enrollment snapshot key as loads stream in."""
    run_file_stream(spark, source_dir, schema, checkpoint,
                    lambda b, _id: append_batch(b, target), max_files_per_trigger)
    return current_enrollment(spark, target, schema)


def monthly_totals(latest: DataFrame) -> DataFrame:
    return latest.groupBy("file_date", "state").agg(
        F.sum("enrollment").alias("members"), F.count(F.lit(1)).alias("locations"))


def enrollment_monthly_totals_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                                     target: str, checkpoint: str,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Members per month and state as loads stream in.

    Totals are taken over the latest versions, so a late reload replaces a stale count rather
    than adding to it.
    """
    return monthly_totals(enrollment_latest_stream(spark, source_dir, schema, target, checkpoint,
                                                   max_files_per_trigger))


def article_rule():
    """Key of a crawled page, and which of its fetches counts: the earliest, then the least id."""
    return ["page_url"], [F.col("fetched_at").asc_nulls_last(), F.col("article_id").asc_nulls_last()]


def article_dedup_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                         target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per page as crawled articles stream in: the earliest fetch, then the least id."""
    run_file_stream(spark, source_dir, schema, checkpoint,
                    lambda b, _id: append_batch(b, target), max_files_per_trigger)
    return current_rows(spark, target, schema, *article_rule()).select(*schema.fieldNames())


def append_replies(batch: DataFrame, target: str) -> None:
    """Add a batch of stored replies to the table of candidate records."""
    append_batch(X.reply_candidates(batch), target)


def current_records(spark: SparkSession, target: str, reply_schema: T.StructType,
                    articles: DataFrame) -> DataFrame:
    """Every article with the best of the candidate records in ``target``."""
    schema = candidate_schema(spark, reply_schema)
    return X.records_view(articles, current_rows(spark, target, schema, ["article_id"],
                                                 X.candidate_order()))


def candidate_schema(spark: SparkSession, reply_schema: T.StructType) -> T.StructType:
    """Columns of the table of candidate records that ``append_replies`` fills."""
    return X.reply_candidates(spark.createDataFrame([], reply_schema)).schema


def extraction_records_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                              articles: DataFrame, target: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """The typed records table, maintained while model replies stream in."""
    run_file_stream(spark, source_dir, schema, checkpoint,
                    lambda b, _id: append_replies(b, target), max_files_per_trigger)
    return current_records(spark, target, schema, articles)


def compact_enrollment(spark: SparkSession, target: str, schema: T.StructType) -> tuple[int, int, int, int]:
    """Compact a table of enrollment loads; see ``merge.compact`` for what it returns."""
    return compact(spark, target, schema, ENROLLMENT_KEY, enrollment_ordering(schema.fieldNames()))


def compact_records(spark: SparkSession, target: str, reply_schema: T.StructType,
                    articles: DataFrame) -> tuple[int, int, int, int]:
    """Compact a table of candidate records to one row for each of ``articles``.

    Articles without a reply get an empty row, which any reply replaces; records of
    articles that no longer exist go.
    """
    schema = candidate_schema(spark, reply_schema)
    return compact(spark, target, schema, ["article_id"], X.candidate_order(),
                   lambda rows: articles.select("article_id").join(rows, "article_id", "left")
                   .select(*schema.fieldNames()))


def compact_articles(spark: SparkSession, target: str, schema: T.StructType) -> tuple[int, int, int, int]:
    """Compact a table of crawled pages."""
    return compact(spark, target, schema, *article_rule())
