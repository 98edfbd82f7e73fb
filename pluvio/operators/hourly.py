"""The silver layer: one trusted value per station and clock hour.

An hour's value is the rainfall of its **earliest** reading -- not a sum, a
mean or the last one.  Readings overlap ("rain over the past hour" every ten
minutes), so summing bronze would count the same rain several times.

``min_by`` plans as a partial + final hash aggregate: each task reduces its
rows to one per (city, hour) before the shuffle, so a station holding a large
share of all readings costs no more than any other -- the shuffle carries at
most one row per task, station and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions import hour_start, instant, utc_day


def first_in_group(value: str, order: Column | str) -> Column:
    """Value of the row with the least ``order`` in each group."""
    return F.min_by(F.col(value), order)


def hourly_first_reading(readings: DataFrame) -> DataFrame:
    """``[city, hour_ts, rainfall_mm]``: the earliest reading of each clock hour.

    ``(city, record_ts)`` is unique in readings, so there are no ties.  A
    late-loaded but earlier reading replaces its hour's value because the
    choice depends on event time only.
    """
    return (
        readings.select("city", "record_ts", "rainfall_mm")
        .where(F.col("record_ts").isNotNull())
        .groupBy("city", hour_start("record_ts").alias("hour_ts"))
        .agg(first_in_group("rainfall_mm", F.col("record_ts")).alias("rainfall_mm"))
    )


def hourly_winners(readings: DataFrame) -> DataFrame:
    """``[city, hour_ts, rainfall_mm, record_ts]``: hourly values with the time of their reading.

    The time lets values from several sets of readings be merged: of two values
    for an hour, the one read earlier is right.
    """
    return (
        readings.where(F.col("record_ts").isNotNull())
        .groupBy("city", hour_start("record_ts").alias("hour_ts"))
        .agg(
            first_in_group("rainfall_mm", F.col("record_ts")).alias("rainfall_mm"),
            F.min("record_ts").alias("record_ts"),
        )
    )


def in_date_range(hourly: DataFrame, start, end, ts_col: str = "hour_ts") -> DataFrame:
    """Keep hours from ``start`` 00:00 up to, not including, ``end`` + 1 day.

    Both dates are included.  The bound is a plain range on the timestamp
    so it reaches the Parquet scan as a pushed filter.
    """
    lo = instant(start)
    hi = F.to_timestamp(F.date_add(F.lit(str(end)).cast("date"), 1))
    return hourly.where((F.col(ts_col) >= lo) & (F.col(ts_col) < hi))


def readings_in_hour_range(readings: DataFrame, start, end) -> DataFrame:
    """Readings whose clock hour lies in the closed date range.

    Truncating to the hour never moves an instant across a day boundary, so
    the hour range equals the same range on ``record_ts``; filtering
    readings before aggregating lets the scan skip everything else.
    """
    return in_date_range(readings, start, end, ts_col="record_ts")


def hourly_for_range(readings: DataFrame, start, end) -> DataFrame:
    """Hourly values with ``hour_ts`` in the closed date range."""
    return hourly_first_reading(readings_in_hour_range(readings, start, end))


def hourly_for_day(readings: DataFrame, day) -> DataFrame:
    """Hourly values of one UTC day; hours without readings stay absent."""
    return hourly_for_range(readings, day, day)


def with_day(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("day", utc_day("hour_ts"))


def hourly_revisions(readings: DataFrame, since) -> DataFrame:
    """Hours whose trusted value changed because of readings loaded at/after ``since``.

    Before = readings with ``ingestion_ts`` earlier than ``since`` (a null
    load time counts as not before); after = all readings.  Only hours that
    hold a reading loaded since can change, so readings are first cut to
    those (station, hour) keys with a semi join, and only they are
    aggregated.  ``min_by`` ignores rows whose ordering value is null, which
    gives the "before" value in the same pass.  Output ``[city, hour_ts, old_mm, new_mm]``; old_mm is
    null for a new hour, and unchanged hours are absent.
    """
    since_ts = instant(since)
    loaded_since = F.col("ingestion_ts").isNull() | (F.col("ingestion_ts") >= since_ts)
    r = readings.where(F.col("record_ts").isNotNull()).select(
        "city",
        "record_ts",
        "rainfall_mm",
        hour_start("record_ts").alias("hour_ts"),
        (~loaded_since).alias("before"),
    )
    touched = r.where(~F.col("before")).select("city", "hour_ts").distinct()
    per_hour = r.join(touched, ["city", "hour_ts"], "left_semi").groupBy("city", "hour_ts").agg(
        F.min_by(F.col("rainfall_mm"), F.col("record_ts")).alias("new_mm"),
        F.min_by(F.col("rainfall_mm"), F.when(F.col("before"), F.col("record_ts"))).alias("old_mm"),
        F.max(F.col("before")).alias("had_before"),
    )
    return per_hour.where(
        ~F.col("had_before") | (F.col("old_mm") != F.col("new_mm"))
    ).select(
        "city",
        "hour_ts",
        F.when(F.col("had_before"), F.col("old_mm")).alias("old_mm"),
        "new_mm",
    )


def touched_days(readings: DataFrame, since) -> DataFrame:
    """UTC event days holding a reading loaded at or after ``since`` (or unstamped)."""
    since_ts = instant(since)
    return (
        readings.where(
            F.col("ingestion_ts").isNull() | (F.col("ingestion_ts") >= since_ts)
        )
        .where(F.col("record_ts").isNotNull())
        .select(utc_day("record_ts").alias("day"))
        .distinct()
    )


def refresh_rows_for_days(readings: DataFrame, days: DataFrame) -> DataFrame:
    """Hourly rows of every station for the given days, from all readings.

    The day list is one row per calendar day, bounded by the span of the
    data rather than its volume, and is broadcast into a semi join.
    """
    r = readings.withColumn("day", utc_day("record_ts"))
    picked = r.join(F.broadcast(days), "day", "left_semi").drop("day")
    return hourly_first_reading(picked)


def pending_refresh_days(readings: DataFrame, last_publish) -> DataFrame:
    """Days needing republication: loaded into at/after ``last_publish``.

    ``[day, loaded, cities]`` per UTC event day; unstamped rows count as
    loaded since.
    """
    since_ts = instant(last_publish)
    return (
        readings.where(
            F.col("ingestion_ts").isNull() | (F.col("ingestion_ts") >= since_ts)
        )
        .where(F.col("record_ts").isNotNull())
        .groupBy(utc_day("record_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("loaded"), F.count_distinct("city").alias("cities"))
    )


def default_range(as_of=None, days: int = 30) -> tuple:
    """The default dashboard range: ``days`` before the as-of date up to that date, both included.

    With the end included this spans ``days + 1`` calendar days.
    """
    import datetime as dt

    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    elif isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    end = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    return end - dt.timedelta(days=days), end


def report_range(start=None, end=None) -> tuple:
    """The given dates; a missing end is today (UTC), a missing start lies 30 days before the end."""
    earliest, latest = default_range(str(end) if end else None)
    return start or earliest, end or latest


def filter_date_range(hourly: DataFrame, start=None, end=None, as_of=None, ts_col: str = "hour_ts") -> DataFrame:
    """Keep ``start`` 00:00 up to, not including, ``end`` + 1 day (both dates included).

    Without bounds, the range is the 30 days before ``as_of`` (default: today,
    UTC) up to ``as_of``'s date.
    """
    if start is None or end is None:
        start, end = default_range(as_of)
    return in_date_range(hourly, start, end, ts_col)
