"""What a rainfall dashboard asks: the station menu and one station's panels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions import utc_day
from pluvio.operators import daily as D
from pluvio.operators import hourly as H
from pluvio.sources import tables as T

DAYS_SHOWN = 30


def list_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations that have readings, as the station menu offers them."""
    return D.list_stations(T.readings(spark, tables_dir))


LIST_STATIONS_SQL = "SELECT DISTINCT city FROM readings ORDER BY city"


def station_dashboard(
    spark: SparkSession,
    tables_dir: str,
    city: str,
    as_of: str | dt.datetime | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    day: dt.date | None = None,
) -> DataFrame:
    """All panels of one station: ``[panel, item, value]``.

    ``live``: the latest reading, null without one.  ``daily``: each date's
    total from ``start`` to ``end``, 0 without data, and their ``total``.
    ``hourly``: the hours of ``day`` that have a value.  ``dry_wet``: how many
    dates with data had no rain and how many had some.

    ``as_of`` is UTC and defaults to now; ``end`` and ``day`` default to its
    date, ``start`` to 30 days before.
    """
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    today = (dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of).date()
    start, end, day = start or today - dt.timedelta(days=DAYS_SHOWN), end or today, day or today
    readings = T.readings(spark, tables_dir).where(F.col("city") == city)

    def panel(name: str, item, value) -> list:
        return [F.lit(name).alias("panel"), item.alias("item"), value.cast("decimal(16,2)").alias("value")]

    live = readings.agg(F.max_by("rainfall_mm", "record_ts").alias("mm"))
    hours = H.hourly_for_range(readings, start, end)
    totals = hours.groupBy(utc_day("hour_ts").alias("day")).agg(F.sum("rainfall_mm").alias("mm"))
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    daily = dates.join(totals, "day", "left").withColumn("mm", F.coalesce("mm", F.lit(0)))
    counts = totals.agg(F.count_if(F.col("mm") == 0).alias("dry"), F.count_if(F.col("mm") > 0).alias("wet"))
    kinds = F.explode(F.create_map(F.lit("Dry days"), "dry", F.lit("Wet days"), "wet")).alias("item", "n")
    parts = [
        live.select(*panel("live", F.lit("latest"), F.col("mm"))),
        daily.select(*panel("daily", F.date_format("day", "yyyy-MM-dd"), F.col("mm"))),
        daily.agg(F.sum("mm").alias("mm")).select(*panel("daily", F.lit("total"), F.col("mm"))),
        H.hourly_for_range(readings, day, day).select(
            *panel("hourly", F.date_format("hour_ts", "HH"), F.col("rainfall_mm"))
        ),
        counts.where("dry + wet > 0").select(kinds).select(*panel("dry_wet", F.col("item"), F.col("n"))),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


STATION_DASHBOARD_SQL = """
WITH r AS (SELECT timezone('UTC', record_ts) AS ts, rainfall_mm AS mm FROM readings WHERE city = 'Ostravel,NO'),
hours AS (SELECT date_trunc('hour', ts) AS hour, arg_min(mm, ts) AS mm FROM r GROUP BY 1),
days AS (SELECT CAST(hour AS DATE) AS day, sum(mm) AS mm FROM hours
         WHERE hour >= DATE '2026-11-30' AND hour < DATE '2026-12-31' GROUP BY 1),
shown AS (SELECT CAST(d AS DATE) AS day, coalesce(mm, 0) AS mm
          FROM generate_series(DATE '2026-11-30', DATE '2026-12-30', INTERVAL 1 DAY) AS g(d)
          LEFT JOIN days ON days.day = CAST(d AS DATE)),
counts AS (SELECT count(*) FILTER (WHERE mm = 0) AS dry, count(*) FILTER (WHERE mm > 0) AS wet FROM days)
SELECT panel, item, CAST(value AS DECIMAL(16,2)) AS value FROM (
  SELECT 'live' AS panel, 'latest' AS item, arg_max(mm, ts) AS value FROM r
  UNION ALL SELECT 'daily', strftime(day, '%Y-%m-%d'), mm FROM shown
  UNION ALL SELECT 'daily', 'total', sum(mm) FROM shown
  UNION ALL SELECT 'hourly', strftime(hour, '%H'), mm FROM hours
            WHERE CAST(hour AS DATE) = DATE '2026-12-30'
  UNION ALL SELECT 'dry_wet', 'Dry days', dry FROM counts WHERE dry + wet > 0
  UNION ALL SELECT 'dry_wet', 'Wet days', wet FROM counts WHERE dry + wet > 0)
"""
