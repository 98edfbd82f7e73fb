"""Dashboard and reporting jobs over the stored readings.

Each job takes ``(spark, tables_dir)`` plus optional parameters and returns a
lazy DataFrame.  Reports cover the last 30 days unless told otherwise, profiles
of a single day today (UTC).

Beside each job is a DuckDB statement computing the same answer over the
tables registered as views under their names, for December 2026 or the 30th of
that month; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions import interval_end_hour, interval_start_hour
from pluvio.operators import daily as D
from pluvio.operators import hourly as H
from pluvio.plans.report import daily_rainfall_report as _daily_rainfall_report
from pluvio.session import run_folder
from pluvio.sources import tables as T

# DuckDB: one trusted value per station and UTC clock hour (earliest reading).
HOURLY_FIRST_READING_SQL = """
SELECT city,
       date_trunc('hour', timezone('UTC', record_ts)) AS hour_ts,
       arg_min(rainfall_mm, record_ts) AS rainfall_mm
FROM readings
WHERE record_ts IS NOT NULL
GROUP BY 1, 2
"""

_HOURLY_CTE = f"hourly AS ({HOURLY_FIRST_READING_SQL})"
_IN_REPORT = (
    "hour_ts >= TIMESTAMP '2026-12-01 00:00:00' AND hour_ts < TIMESTAMP '2027-01-01 00:00:00'"
)
_DAILY_CTE = f"""daily AS (
    SELECT city, CAST(hour_ts AS DATE) AS day, sum(rainfall_mm) AS total_mm
    FROM hourly WHERE {_IN_REPORT} GROUP BY 1, 2)"""


def hourly_first_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly (silver) table derived from all readings."""
    return H.hourly_first_reading(T.readings(spark, tables_dir))


DAILY_TOTALS_SQL = f"""
WITH {_HOURLY_CTE}
SELECT city, CAST(hour_ts AS DATE) AS day, CAST(sum(rainfall_mm) AS DECIMAL(6,2)) AS total_mm
FROM hourly WHERE {_IN_REPORT}
GROUP BY 1, 2 ORDER BY city, day
"""


def daily_totals(
    spark: SparkSession, tables_dir: str, start=None, end=None
) -> DataFrame:
    """Rain per station and UTC day over a closed date range, ordered by city, day."""
    start, end = H.report_range(start, end)
    hourly = H.hourly_for_range(T.readings(spark, tables_dir), start, end)
    return D.daily_totals(hourly).orderBy("city", "day")


FILL_MISSING_DAYS_SQL = f"""
WITH {_HOURLY_CTE}, {_DAILY_CTE},
cities AS (SELECT DISTINCT city FROM readings),
days AS (SELECT CAST(d AS DATE) AS day
         FROM range(DATE '2026-12-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d))
SELECT c.city, d.day, CAST(coalesce(daily.total_mm, 0) AS DOUBLE) AS total_mm
FROM cities c CROSS JOIN days d
LEFT JOIN daily ON daily.city = c.city AND daily.day = d.day
"""


def fill_missing_days(
    spark: SparkSession, tables_dir: str, start=None, end=None
) -> DataFrame:
    """Gap-filled daily series: every station with readings x every day in range."""
    start, end = H.report_range(start, end)
    readings = T.readings(spark, tables_dir)
    daily = D.daily_sums(H.hourly_for_range(readings, start, end)).select("city", "day", "total_mm")
    return D.fill_missing_days(daily, D.station_keys(readings), start, end)


PERIOD_TOTAL_SQL = f"""
WITH {_HOURLY_CTE},
sums AS (SELECT city, sum(rainfall_mm) AS s FROM hourly WHERE {_IN_REPORT} GROUP BY 1)
SELECT c.city, CAST(coalesce(s, 0) AS DECIMAL(18,2)) AS total_mm,
       CAST(CAST(coalesce(s, 0) AS DECIMAL(18,2)) AS VARCHAR) AS total_text
FROM (SELECT DISTINCT city FROM readings) c LEFT JOIN sums USING (city)
"""


def period_total(
    spark: SparkSession, tables_dir: str, start=None, end=None
) -> DataFrame:
    """Total rain per station over the range, with two-decimal display text."""
    start, end = H.report_range(start, end)
    readings = T.readings(spark, tables_dir)
    return D.period_total(H.hourly_for_range(readings, start, end), D.station_keys(readings))


DRY_WET_DAYS_SQL = f"""
WITH {_HOURLY_CTE}, {_DAILY_CTE},
counts AS (SELECT city, count(*) FILTER (WHERE total_mm = 0) AS dry,
                  count(*) FILTER (WHERE total_mm > 0) AS wet FROM daily GROUP BY 1)
SELECT c.city, CAST(coalesce(dry, 0) AS BIGINT) AS dry_days, CAST(coalesce(wet, 0) AS BIGINT) AS wet_days,
       CAST(coalesce(dry, 0) + coalesce(wet, 0) AS BIGINT) AS total_days
FROM (SELECT DISTINCT city FROM readings) c LEFT JOIN counts USING (city)
"""


def dry_wet_days(
    spark: SparkSession, tables_dir: str, start=None, end=None
) -> DataFrame:
    """Observed dry and wet days per station over the range."""
    start, end = H.report_range(start, end)
    readings = T.readings(spark, tables_dir)
    daily = D.daily_sums(H.hourly_for_range(readings, start, end))
    return D.dry_wet_days(daily, D.station_keys(readings))


DRY_WET_BREAKDOWN_SQL = f"""
WITH {_HOURLY_CTE}, {_DAILY_CTE},
counts AS (SELECT city, count(*) FILTER (WHERE total_mm = 0) AS dry,
                  count(*) FILTER (WHERE total_mm > 0) AS wet FROM daily GROUP BY 1)
SELECT city, 'Wet days' AS type, CAST(wet AS BIGINT) AS count FROM counts WHERE dry + wet > 0
UNION ALL
SELECT city, 'Dry days' AS type, CAST(dry AS BIGINT) AS count FROM counts WHERE dry + wet > 0
"""


def dry_wet_breakdown(
    spark: SparkSession, tables_dir: str, start=None, end=None
) -> DataFrame:
    """Dry/wet day counts as two rows per station, for charting."""
    return D.dry_wet_breakdown(dry_wet_days(spark, tables_dir, start, end))


SERIES_PEAK_SQL = f"""
WITH {_HOURLY_CTE}
SELECT city, CAST(max(rainfall_mm) AS DOUBLE) AS peak_mm,
       CASE WHEN max(rainfall_mm) = 0 THEN 1.0 ELSE CAST(max(rainfall_mm) AS DOUBLE) END * 1.1
         AS ceiling_mm
FROM hourly
WHERE hour_ts >= TIMESTAMP '2026-12-30 00:00:00' AND hour_ts < TIMESTAMP '2026-12-31 00:00:00'
GROUP BY 1
"""


def series_peak(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Peak hourly value per station on one UTC day and the chart ceiling."""
    day = day or H.report_range()[1]
    return D.series_peak(H.hourly_for_day(T.readings(spark, tables_dir), day))


STATION_RAIN_RANKING_SQL = f"""
WITH {_HOURLY_CTE},
totals AS (SELECT city, CAST(sum(rainfall_mm) AS DECIMAL(18,2)) AS total_mm
           FROM hourly WHERE {_IN_REPORT} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_mm DESC, city) AS INTEGER) AS rank, city, total_mm
FROM totals ORDER BY rank LIMIT 10
"""


def station_rain_ranking(
    spark: SparkSession, tables_dir: str, start=None, end=None, top: int = 10
) -> DataFrame:
    """The ``top`` wettest stations over the range."""
    start, end = H.report_range(start, end)
    return D.station_rain_ranking(H.hourly_for_range(T.readings(spark, tables_dir), start, end), top)


DAILY_PEAK_HOUR_SQL = f"""
WITH {_HOURLY_CTE}
SELECT city, CAST(hour_ts AS DATE) AS day,
       arg_max(hour_ts, (rainfall_mm, -epoch_us(hour_ts))) AS peak_hour_ts,
       max(rainfall_mm) AS peak_mm,
       CAST(sum(rainfall_mm) AS DECIMAL(16,2)) AS day_total_mm,
       CASE WHEN sum(rainfall_mm) <> 0
            THEN CAST(max(rainfall_mm) AS DOUBLE) / CAST(sum(rainfall_mm) AS DOUBLE) END AS share
FROM hourly GROUP BY 1, 2
"""


def daily_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wettest hour per station and day, with its share of the day's total."""
    return D.daily_peak_hour(H.hourly_first_reading(T.readings(spark, tables_dir)))


YEAR_OVER_YEAR_TOTALS_SQL = f"""
WITH {_HOURLY_CTE},
lab AS (SELECT city, rainfall_mm,
               CAST(hour_ts AS DATE) BETWEEN DATE '2026-12-01' AND DATE '2026-12-31' AS cur,
               CAST(hour_ts AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' AS prior
        FROM hourly)
SELECT city,
       CAST(sum(rainfall_mm) FILTER (WHERE cur) AS DECIMAL(18,2)) AS total_mm,
       CAST(sum(rainfall_mm) FILTER (WHERE prior) AS DECIMAL(18,2)) AS prior_mm,
       CAST(count(*) FILTER (WHERE cur) AS BIGINT) AS hours,
       CAST(count(*) FILTER (WHERE prior) AS BIGINT) AS prior_hours
FROM lab WHERE cur OR prior GROUP BY 1
"""


def year_over_year_totals(
    spark: SparkSession, tables_dir: str, start=None, end=None
) -> DataFrame:
    """Rain over the range beside the same dates one year earlier."""
    start, end = H.report_range(start, end)
    return D.year_over_year_totals(T.readings(spark, tables_dir), start, end)


MONTHLY_TOTALS_SQL = f"""
WITH {_HOURLY_CTE},
daily AS (SELECT city, CAST(hour_ts AS DATE) AS day, sum(rainfall_mm) AS total_mm FROM hourly GROUP BY 1, 2)
SELECT city, CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(sum(total_mm) AS DECIMAL(16,2)) AS total_mm,
       CAST(count(*) AS BIGINT) AS observed_days,
       CAST(count(*) FILTER (WHERE total_mm = 0) AS BIGINT) AS dry_days,
       CAST(count(*) FILTER (WHERE total_mm > 0) AS BIGINT) AS wet_days,
       CAST(max(total_mm) AS DECIMAL(16,2)) AS peak_day_mm
FROM daily GROUP BY 1, 2
"""


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals with observed, dry and wet day counts and the wettest day."""
    return D.monthly_totals(H.hourly_first_reading(T.readings(spark, tables_dir)))


RAIN_SPELLS_SQL = f"""
WITH {_HOURLY_CTE},
daily AS (SELECT city, CAST(hour_ts AS DATE) AS day, sum(rainfall_mm) AS total_mm FROM hourly GROUP BY 1, 2),
k AS (SELECT *, CASE WHEN total_mm > 0 THEN 'wet' WHEN total_mm = 0 THEN 'dry' END AS kind FROM daily),
isl AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY city, kind ORDER BY day) AS INTEGER) AS run
        FROM k WHERE kind IS NOT NULL)
SELECT city, kind, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(total_mm) AS DECIMAL(16,2)) AS total_mm
FROM isl GROUP BY city, kind, run
"""


def rain_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive wet days and of consecutive dry days per station."""
    daily = D.daily_sums(H.hourly_first_reading(T.readings(spark, tables_dir)))
    return D.rain_spells(daily)


ROLLING_24H_RAINFALL_SQL = f"""
WITH {_HOURLY_CTE}
SELECT city, hour_ts,
       CAST(sum(rainfall_mm) OVER w AS DECIMAL(16,2)) AS rain_24h_mm,
       CAST(count(*) OVER w AS INTEGER) AS hours_24h
FROM hourly
WINDOW w AS (PARTITION BY city ORDER BY hour_ts
             RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
"""


def rolling_24h_rainfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station hour, the rain of the 24 hours ending at that hour."""
    return D.rolling_24h_rainfall(H.hourly_first_reading(T.readings(spark, tables_dir)))


HOUR_OF_DAY_PROFILE_SQL = f"""
WITH {_HOURLY_CTE}
SELECT city, CAST(hour(hour_ts) AS INTEGER) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS hours,
       CAST(count(*) FILTER (WHERE rainfall_mm > 0) AS BIGINT) AS wet_hours,
       avg(CAST(rainfall_mm AS DOUBLE)) AS mean_mm,
       max(rainfall_mm) AS max_mm
FROM hourly GROUP BY 1, 2
"""


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical rain per station by UTC hour of day."""
    return D.hour_of_day_profile(H.hourly_first_reading(T.readings(spark, tables_dir)))


HOURLY_DAY_PROFILE_SQL = f"""
WITH {_HOURLY_CTE}
SELECT city, hour_ts, CAST(rainfall_mm AS DOUBLE) AS rainfall_mm,
       CAST((hour(hour_ts) + 23) % 24 AS INTEGER) AS start_hour,
       CAST(hour(hour_ts) AS INTEGER) AS end_hour
FROM hourly
WHERE hour_ts >= TIMESTAMP '2026-12-30 00:00:00' AND hour_ts < TIMESTAMP '2026-12-31 00:00:00'
ORDER BY city, hour_ts
"""


def hourly_day_profile(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """One UTC day's hourly values per station, labelled with the hour they cover.

    A value covers the hour ending at ``hour_ts``: the 00:00 value is
    labelled 23 -> 0 and still belongs to the day it starts.
    """
    day = day or H.report_range()[1]
    hourly = H.hourly_for_day(T.readings(spark, tables_dir), day)
    return hourly.select(
        "city",
        "hour_ts",
        F.col("rainfall_mm").cast("double").alias("rainfall_mm"),
        interval_start_hour("hour_ts").cast("int").alias("start_hour"),
        interval_end_hour("hour_ts").cast("int").alias("end_hour"),
    ).orderBy("city", "hour_ts")


LIVE_RAIN_PANEL_SQL = """
SELECT city, timezone('UTC', max(record_ts)) AS latest_ts,
       arg_max(rainfall_mm, record_ts) AS latest_mm,
       CAST(arg_max(rainfall_mm, record_ts) AS VARCHAR) AS latest_text
FROM readings WHERE record_ts IS NOT NULL
GROUP BY 1 ORDER BY city
"""


def live_rain_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reading per station, whatever its date, with display text."""
    return D.live_rain_panel(T.readings(spark, tables_dir))


def daily_rainfall_report(
    spark: SparkSession, tables_dir: str, start=None, end=None, csv_dir=None
) -> DataFrame:
    """Per station: days, period total, peak day and chart ceiling; exports CSVs."""
    start, end = H.report_range(start, end)
    return _daily_rainfall_report(spark, T.readings(spark, tables_dir), start, end, csv_dir)


DAILY_RAINFALL_REPORT_SQL = f"""
WITH {_HOURLY_CTE}, {_DAILY_CTE},
cities AS (SELECT DISTINCT city FROM readings),
days AS (SELECT CAST(d AS DATE) AS day
         FROM range(DATE '2026-12-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
filled AS (SELECT c.city, d.day, coalesce(daily.total_mm, 0) AS total_mm
           FROM cities c CROSS JOIN days d
           LEFT JOIN daily ON daily.city = c.city AND daily.day = d.day)
SELECT city, CAST(count(*) AS INTEGER) AS days, CAST(sum(total_mm) AS DOUBLE) AS total_mm,
       CAST(max(total_mm) AS DOUBLE) AS peak_mm,
       CASE WHEN max(total_mm) = 0 THEN 1.0 ELSE CAST(max(total_mm) AS DOUBLE) END * 1.1 AS ceiling_mm
FROM filled GROUP BY 1
"""


def daily_rainfall_report_csv(
    spark: SparkSession, tables_dir: str, start=None, end=None
) -> DataFrame:
    """Export one CSV file per station; its lines as read back: ``[city, line, text]``."""
    start, end = H.report_range(start, end)
    folder = f"{run_folder(spark, 'daily-csv')}/csv"
    _daily_rainfall_report(spark, T.readings(spark, tables_dir), start, end, folder)
    files = spark.read.schema("value STRING, city STRING").text(folder, wholetext=True)
    lines = F.split(F.rtrim("value", F.lit("\n")), "\n")
    return files.select("city", F.posexplode(lines).alias("place", "text")).select(
        "city", (F.col("place") + 1).alias("line"), "text"
    )


DAILY_RAINFALL_REPORT_CSV_SQL = f"""
WITH {_HOURLY_CTE}, {_DAILY_CTE},
cities AS (SELECT DISTINCT city FROM readings),
days AS (SELECT CAST(d AS DATE) AS day
         FROM range(DATE '2026-12-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d))
SELECT city, 1 AS line, 'day,total_mm' AS text FROM cities
UNION ALL
SELECT c.city, CAST(d.day - DATE '2026-12-01' AS INTEGER) + 2,
       strftime(d.day, '%Y-%m-%d') || ',' || CAST(CAST(coalesce(daily.total_mm, 0) AS DOUBLE) AS VARCHAR)
FROM cities c CROSS JOIN days d LEFT JOIN daily ON daily.city = c.city AND daily.day = d.day
"""
