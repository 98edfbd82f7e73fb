"""Approximate reports over the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import approx as X
from pluvio.operators import hourly as H
from pluvio.sources import tables as T

AUDIT_FRACTION = 0.001
AUDIT_SEED = 20261230


def approx_hourly_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of each station's trusted hourly rain."""
    return X.approx_quantiles(H.hourly_first_reading(T.readings(spark, tables_dir)))


def approx_daily_station_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: readings and an estimate of the distinct stations that reported."""
    return X.approx_daily_station_count(T.readings(spark, tables_dir))


def approx_heavy_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations holding at least 1% of all readings (skew report)."""
    return X.heavy_stations(T.readings(spark, tables_dir))


def sample_readings_audit(
    spark: SparkSession, tables_dir: str, fraction: float = AUDIT_FRACTION, seed: int = AUDIT_SEED
) -> DataFrame:
    """A reproducible one-in-a-thousand sample of stored readings for manual audit."""
    return X.sample_rows(T.readings(spark, tables_dir), fraction, seed).select(
        "id", "city", "record_ts", "rainfall_mm", "ingestion_ts"
    )
