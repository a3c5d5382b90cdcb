"""Storage layout for large tables: partition a time-stamped table by its wall-clock day.

A table written with ``write_by_day`` carries a derived ``<ts>_day`` DATE column and one folder per
day. The day filters of the nightly jobs (``functions.in_day_range``) add the same range on that
column, so the streak reset reads one day's folder instead of the whole activity history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions.predicates import day_column, wall_date


def with_day(df: DataFrame, ts_column: str = "reg_dt") -> DataFrame:
    """``df`` plus the derived day column of ``ts_column``."""
    return df.withColumn(day_column(ts_column), wall_date(F.col(ts_column)))


def write_by_day(df: DataFrame, path: str, ts_column: str = "reg_dt") -> DataFrame:
    """Write ``df`` partitioned by the day of ``ts_column`` (rows with a NULL time go to a NULL partition).

    No shuffle by day: a busy day would land in one task. Each task sorts its own rows by day and
    writes one file per day it holds, which for time-ordered input is one or two. Returns the
    written table.
    """
    day = day_column(ts_column)
    out = with_day(df, ts_column).sortWithinPartitions(day)
    out.write.mode("errorifexists").partitionBy(day).parquet(path)
    return df.sparkSession.read.parquet(path)
