"""Station registry and readings audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import stations as S
from pluvio.sources import tables as T


def station_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations to poll this cycle: active stations as display name and country."""
    return S.station_table(T.stations(spark, tables_dir))


STATION_TABLE_SQL = "SELECT city, name, country FROM stations WHERE active"


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: readings, clock hours with a reading and coverage."""
    return S.station_coverage(T.readings(spark, tables_dir))


STATION_COVERAGE_SQL = """
SELECT city, CAST(timezone('UTC', record_ts) AS DATE) AS day, count(*) AS n_readings,
       CAST(count(DISTINCT date_trunc('hour', timezone('UTC', record_ts))) AS INTEGER) AS hours,
       count(DISTINCT date_trunc('hour', timezone('UTC', record_ts))) / 24.0 AS coverage
FROM readings WHERE record_ts IS NOT NULL GROUP BY 1, 2
"""


def ingestion_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: how late readings were loaded after their event time."""
    return S.ingestion_lag(T.readings(spark, tables_dir))


INGESTION_LAG_SQL = """
SELECT city, count(*) AS n_readings, count(*) - count(ingestion_ts) AS unstamped,
       count(*) FILTER (WHERE epoch(ingestion_ts) - epoch(record_ts) > 3600) AS late,
       CAST(max(epoch(ingestion_ts) - epoch(record_ts)) AS BIGINT) AS max_lag_s
FROM readings GROUP BY 1
"""


def reading_gaps(spark: SparkSession, tables_dir: str, min_gap_s: int = 3600) -> DataFrame:
    """Outages: consecutive readings of a station more than an hour apart."""
    return S.reading_gaps(T.readings(spark, tables_dir), min_gap_s)


READING_GAPS_SQL = """
WITH n AS (SELECT city, timezone('UTC', record_ts) AS gap_start,
                  lead(timezone('UTC', record_ts)) OVER (PARTITION BY city ORDER BY record_ts) AS gap_end
           FROM readings WHERE record_ts IS NOT NULL)
SELECT city, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_s
FROM n WHERE gap_end IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 3600
"""


def orphan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored station keys the registry does not know."""
    return S.orphan_readings(T.readings(spark, tables_dir), T.stations(spark, tables_dir))


ORPHAN_READINGS_SQL = """
SELECT city, count(*) AS n_readings, timezone('UTC', min(record_ts)) AS first_ts,
       timezone('UTC', max(record_ts)) AS last_ts
FROM readings r WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.city = r.city)
GROUP BY 1
"""


def legacy_station_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy bare station keys beside the registered stations of the same display name."""
    return S.legacy_station_keys(T.readings(spark, tables_dir), T.stations(spark, tables_dir))


LEGACY_STATION_KEYS_SQL = """
WITH l AS (SELECT city AS legacy_key, count(*) AS n_readings FROM readings
           WHERE NOT contains(city, ',') GROUP BY 1)
SELECT l.legacy_key, s.city AS station, l.n_readings
FROM l LEFT JOIN stations s ON s.name = l.legacy_key
"""


def stale_stations(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Active stations silent for the last hour before ``as_of`` (default: now), or never heard from."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    return S.stale_stations(T.stations(spark, tables_dir), T.readings(spark, tables_dir), as_of)


STALE_STATIONS_SQL = """
WITH last AS (SELECT city, max(record_ts) AS last_ts FROM readings
              WHERE record_ts <= TIMESTAMPTZ '2026-12-31 00:00:00+00' GROUP BY 1)
SELECT s.city, timezone('UTC', l.last_ts) AS last_ts,
       CAST(epoch(TIMESTAMPTZ '2026-12-31 00:00:00+00') - epoch(l.last_ts) AS BIGINT) AS silent_s
FROM stations s LEFT JOIN last l USING (city)
WHERE s.active AND (l.last_ts IS NULL OR l.last_ts < TIMESTAMPTZ '2026-12-30 23:00:00+00')
"""
