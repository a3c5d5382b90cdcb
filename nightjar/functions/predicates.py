"""Predicates with the null rules of the nightly jobs.

Soft-deleted tables mark a row live only when its flag is exactly ``'N'``: NULL, ``'Y'``, ``'n'`` and
``'N '`` are all not live. Filter predicates are kept as plain comparisons (NULL where SQL gives
NULL) so that Catalyst can push them into the Parquet scan; a filter and a ``when`` treat NULL as
false anyway. Use ``live_flag`` where the value is negated or aggregated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIVE = "N"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(flag: str | Column = "del_yn") -> Column:
    """The soft-delete flag equals ``'N'`` (binary comparison); NULL for a NULL flag. For filters and ``when``."""
    return _col(flag) == F.lit(LIVE)


def live_flag(flag: str | Column = "del_yn") -> Column:
    """Like ``is_live`` but never NULL: safe to negate, compare or aggregate."""
    return F.coalesce(is_live(flag), F.lit(False))


def differs(a: str | Column, b: str | Column) -> Column:
    """Null-safe inequality: NULL differs from any value and equals NULL."""
    return ~_col(a).eqNullSafe(_col(b))


def _as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def _bound(df: DataFrame | None, column: str, moment: dt.datetime) -> Column:
    """A timestamp literal of the same flavour as ``column`` so the comparison needs no cast.

    Keeping both sides the same type lets Catalyst push the range into the Parquet scan.
    """
    text = moment.strftime("%Y-%m-%d %H:%M:%S")
    if df is not None and isinstance(df.schema[column].dataType, T.TimestampType):
        return F.lit(text).cast("timestamp")
    return F.lit(text).cast("timestamp_ntz")


DAY_SUFFIX = "_day"


def day_column(column: str) -> str:
    """The name of the derived day column a table may be partitioned by (``reg_dt`` -> ``reg_dt_day``)."""
    return column + DAY_SUFFIX


def in_day_range(df: DataFrame | None, column: str, first: str | dt.date, last: str | dt.date) -> Column:
    """``column`` falls on a wall-clock day from ``first`` to ``last``, both inclusive.

    Written as a half-open timestamp range rather than ``to_date(column)`` so that it is a plain
    range predicate on the raw column (pushed to Parquet, prunes row groups). A NULL timestamp
    gives NULL, which a filter drops. When the table also carries the derived day column
    (``<column>_day``, as written by ``sources.layout.write_by_day``), the same range is added on
    it, so a table partitioned by day is pruned to the partitions in range.
    """
    lo = dt.datetime.combine(_as_date(first), dt.time())
    hi = dt.datetime.combine(_as_date(last) + dt.timedelta(days=1), dt.time())
    c = F.col(column)
    cond = (c >= _bound(df, column, lo)) & (c < _bound(df, column, hi))
    if df is not None and day_column(column) in df.columns:
        d = F.col(day_column(column))
        cond = cond & (d >= F.lit(_as_date(first).isoformat()).cast("date")) & (
            d <= F.lit(_as_date(last).isoformat()).cast("date"))
    return cond


def on_day(df: DataFrame | None, column: str, day: str | dt.date) -> Column:
    """``column`` falls on wall-clock ``day`` (00:00 inclusive to the next 00:00 exclusive)."""
    return in_day_range(df, column, day, day)


def wall_date(column: str | Column) -> Column:
    """The wall-clock calendar date of a timestamp column."""
    return F.to_date(_col(column))
