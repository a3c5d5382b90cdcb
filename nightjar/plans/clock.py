"""The run clock of a nightly job.

The nightly schedule fires the streak reset at 00:05 and the catalog insert at 02:30, business
time, and "yesterday" is the day before the run date. The clock is an input: an explicit argument, or
the session settings ``spark.nightjar.runDate`` / ``spark.nightjar.runTs``. It is never guessed from
the data, because the reset runs before the night's feed is fetched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

RUN_DATE_KEY = "spark.nightjar.runDate"
RUN_TS_KEY = "spark.nightjar.runTs"
# Time of day of the catalog sync on the run date (its slot in the nightly schedule).
SYNC_TIME = dt.time(2, 30)


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def resolve_run_date(spark: SparkSession, run_date: str | dt.date | None = None) -> dt.date:
    value = run_date if run_date is not None else _conf(spark, RUN_DATE_KEY)
    if value is None:
        raise ValueError(f"no run date: pass run_date or set {RUN_DATE_KEY}")
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def resolve_run_ts(spark: SparkSession, run_ts: str | dt.datetime | None = None,
                   run_date: str | dt.date | None = None) -> dt.datetime:
    """The catalog sync's time; without one, its usual slot on the run date.

    An argument always comes before the session's settings, so a given date is never overridden by a stored time.
    """
    value = run_ts if run_ts is not None or run_date is not None else _conf(spark, RUN_TS_KEY)
    if value is not None:
        return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)
    if run_date is None and _conf(spark, RUN_DATE_KEY) is None:
        raise ValueError(f"no run time: pass run_ts or set {RUN_TS_KEY} or {RUN_DATE_KEY}")
    return dt.datetime.combine(resolve_run_date(spark, run_date), SYNC_TIME)
