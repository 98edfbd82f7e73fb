"""Jobs over the dense gauge network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import storms
from pluvio.operators.hourly import hourly_first_reading
from pluvio.session import run_folder
from pluvio.sources import tables as T


def storm_events(spark: SparkSession, tables_dir: str, max_km: float = 30.0) -> DataFrame:
    """Storms over each district of the network: when they began and ended, and their rain."""
    folder = run_folder(spark, "storms")
    districts = storms.gauge_districts(T.network_stations(spark, tables_dir), f"{folder}/districts", max_km)
    # Used several times: computed once.
    hourly_first_reading(T.network_readings(spark, tables_dir)).write.parquet(f"{folder}/hourly")
    return storms.storm_events(spark.read.parquet(f"{folder}/hourly"), districts)


STORM_EVENTS_SQL = """
WITH RECURSIVE placed AS (
  SELECT city, radians(latitude) AS lat, radians(longitude) AS lon
  FROM network_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
near AS (
  SELECT a.city, b.city AS other FROM placed a JOIN placed b ON a.city = b.city OR 6371 * acos(least(1,
    sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lon - b.lon))) <= 30),
reached AS (
  SELECT city, other FROM near
  UNION SELECT r.city, n.other FROM reached r JOIN near n ON n.city = r.other),
districts AS (SELECT city, min(other) AS district FROM reached GROUP BY 1),
hourly AS (
  SELECT city, date_trunc('hour', timezone('UTC', record_ts)) AS hour_ts, arg_min(rainfall_mm, record_ts) AS mm
  FROM network_readings GROUP BY 1, 2),
known AS (SELECT * FROM hourly JOIN districts USING (city) WHERE mm BETWEEN 0 AND 500),
stormy AS (
  SELECT district, hour_ts, avg(mm) AS mean_mm, max(mm) AS peak_mm,
         list(city) FILTER (WHERE mm > 0) AS wet
  FROM known GROUP BY 1, 2 HAVING count(*) FILTER (WHERE mm > 0) * 2 >= count(*)),
runs AS (
  SELECT *, hour_ts - to_hours(row_number() OVER (PARTITION BY district ORDER BY hour_ts)) AS run FROM stormy)
SELECT district, min(hour_ts) AS start_ts, max(hour_ts) AS end_ts,
       CAST(len(list_distinct(flatten(list(wet)))) AS INTEGER) AS wet_cities,
       sum(mean_mm) AS mean_mm, max(peak_mm) AS peak_mm
FROM runs GROUP BY district, run
"""
