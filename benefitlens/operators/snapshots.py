"""Dated snapshot tables: latest file, calendar-year slices, latest versions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_snapshot(df: DataFrame, date_col: str = "file_date",
                    as_of: dt.date | None = None) -> DataFrame:
    """All rows of the newest snapshot (optionally the newest not after ``as_of``).

    The newest date is a scalar subquery, so the comparison reaches the Parquet
    scan as a pushed filter and, on input partitioned by ``date_col``, prunes
    every other partition. No row-per-key logic: a key missing from the newest
    file is absent.
    """
    dates = df.select(date_col)
    if as_of is not None:
        dates = dates.where(F.col(date_col) <= F.lit(as_of))
    newest = dates.agg(F.max(date_col)).scalar()
    return df.where(F.col(date_col) == newest)


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def in_year(col: Column | str, year: int) -> Column:
    """Half-open date range for a calendar year (pushes down, unlike ``year()``)."""
    col = F.col(col) if isinstance(col, str) else col
    lo, hi = year_bounds(year)
    return (col >= F.lit(lo)) & (col < F.lit(hi))


def year_slice(df: DataFrame, year: int, date_col: str = "file_date") -> DataFrame:
    """Every row whose date falls in calendar ``year``."""
    return df.where(in_year(date_col, year))


#: Rows that one task sorts at a time; of enrollment rows these take about 250 MB.
ROWS_PER_TASK = 1_000_000


def extra_tasks(spark: SparkSession, rows: int) -> int:
    """Tasks for so many ``rows`` if the session's shuffle partitions are too few, else 0."""
    tasks = -(-rows // ROWS_PER_TASK)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else 0


def keep_first(df: DataFrame, key_cols: Sequence[str], ordering: Sequence[Column],
               rows: int | None = None) -> DataFrame:
    """One row per key: the first by ``ordering``; NULL keys group together.

    Rows are dealt by key before they are sorted. Else each task would first sort all it reads from
    a file, and well-compressed files hold many times their size in rows. Large tables are dealt to
    more tasks than the session's shuffle partitions, so that the memory of a task doesn't grow with
    the table. Pass the number of ``rows``, at least roughly, where counting them would be costly.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*key_cols).orderBy(*ordering)
    tasks = extra_tasks(df.sparkSession, df.count() if rows is None else rows)
    dealt = df.repartition(tasks, *key_cols) if tasks else df.repartition(*key_cols)
    return (dealt.withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") == 1).drop("__rn"))


def latest_version(df: DataFrame, key_cols: Sequence[str],
                   order_cols: Sequence[str], rows: int | None = None) -> DataFrame:
    """One row per key: the greatest by ``order_cols``, then by the remaining
    columns in table order; NULL sorts lowest everywhere.

    NULL keys group together. ``rows`` is as in ``keep_first``.
    """
    rest = [c for c in df.columns if c not in key_cols and c not in order_cols]
    return keep_first(df, key_cols, [F.col(c).desc_nulls_last() for c in list(order_cols) + rest], rows)


# Key and tie-break order of one enrollment snapshot row (file date, plan, place).
ENROLLMENT_KEY = ("file_date", "contract_id", "plan_id", "state", "county")
ENROLLMENT_ORDER = ("loaded_at", "enrollment")


def latest_enrollment_versions(enrollment: DataFrame, rows: int | None = None) -> DataFrame:
    """Per snapshot key keep the newest load; reloads and exact repeats collapse."""
    return latest_version(enrollment, ENROLLMENT_KEY, ENROLLMENT_ORDER, rows)
