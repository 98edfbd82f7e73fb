"""Stored readings of one station, and of one day, lie in few files."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pluvio.sources.layout import by_station_and_time, station_bounds


def network(spark, stations=40, days=30):
    """Made-up readings of every hour; every other one comes from the same station."""
    n = stations * days * 24
    city = F.when(F.col("id") % 2 == 0, "Busy,XX").otherwise(F.format_string("S%02d,XX", F.col("id") % stations))
    return spark.range(n).select(
        "id",
        city.alias("city"),
        F.timestamp_seconds(F.lit(1_748_736_000) + F.floor(F.col("id") / stations) * 3600).alias("record_ts"),
        F.lit(1).cast("decimal(6,2)").alias("rainfall_mm"),
    )


def test_few_files_are_needed_for_a_station_or_a_day(spark, tmp_path):
    readings = network(spark)
    folder = tmp_path / "readings"
    laid_out = by_station_and_time(readings, rows_per_task=400)
    laid_out.write.partitionBy("part").parquet(str(folder))
    assert spark.read.parquet(str(folder)).select(*readings.columns).exceptAll(readings).isEmpty()
    ranges = []
    for path in folder.glob("part=*/*.parquet"):
        rows = pq.read_table(path, columns=["city", "record_ts"], partitioning=None).to_pylist()
        ranges.append([(min(r[c] for r in rows), max(r[c] for r in rows)) for c in ("city", "record_ts")])
    assert len(ranges) > 50
    day = ranges[0][1][0].replace(year=2025, month=6, day=17, hour=0, minute=0)
    of_station = [c for c, _ in ranges if c[0] <= "S21,XX" <= c[1]]
    of_day = [t for _, t in ranges if t[0] < day + dt.timedelta(days=1) and t[1] >= day]
    assert 0 < len(of_station) < len(ranges) / 3
    assert 0 < len(of_day) < len(ranges) / 3


def test_readings_without_station_or_time_are_kept(spark):
    rows = [(1, None, None), (2, "A,XX", None), (3, None, dt.datetime(2025, 3, 31, 23)), (3, None, dt.datetime(2025, 3, 31, 23))]
    readings = spark.createDataFrame(rows, "id bigint, city string, record_ts timestamp")
    for grain in ("month", "day"):
        assert sorted(r.id for r in by_station_and_time(readings, grain).collect()) == [1, 2, 3, 3]
    nothing = readings.where("id < 0")
    assert station_bounds(nothing, 0) == [] and by_station_and_time(nothing).count() == 0
