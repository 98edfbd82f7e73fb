"""Storms over a dense gauge network: which gauges stand together, and when it rained on them.

A single wet gauge says little: showers are local and gauges misread.  Gauges
close to each other form a district, and a storm is a time in which at least
half of a district's gauges report rain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def placed(stations: DataFrame) -> DataFrame:
    """``[city, latitude, longitude]`` of the stations whose position is known."""
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("latitude", "longitude")]
    return stations.where(known[0] & known[1]).select("city", "latitude", "longitude")


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance along the surface of a sphere, by the haversine formula."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def neighbours(stations: DataFrame, max_km: float) -> DataFrame:
    """``[city, other]``: stations at most ``max_km`` apart, each pair in both directions.

    Space is cut into cubes with edges of ``max_km``.  The straight line between
    two stations is no longer than the way along the surface, so neighbours lie
    in the same or in touching cubes, at the poles and across the date line too.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = placed(stations).withColumns(
        {axis: F.floor(along * EARTH_RADIUS_KM / max_km) for axis, along in axes.items()}
    )
    looking = cubes.withColumnsRenamed({"city": "other", "latitude": "lat", "longitude": "lon"})
    for axis in axes:
        steps = F.array(*(F.col(axis) + step for step in (-1, 0, 1)))
        looking = looking.withColumn(axis, F.explode(steps))
    near = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")) <= max_km
    return cubes.join(looking, list(axes)).where(near & (F.col("city") != F.col("other"))).select("city", "other")


def gauge_districts(stations: DataFrame, folder: str, max_km: float = 30.0) -> DataFrame:
    """``[city, district]``: stations linked by steps of at most ``max_km`` share a district.

    A district is named after its first station.  A station without neighbours
    is a district by itself; one without a known position has none.  In each
    pass a station takes the first name among its neighbours', then the name
    which the station of that name has taken, so long chains need few passes.
    Passes are written to ``folder``, where a lost executor's work is read again.
    """
    spark = stations.sparkSession
    neighbours(stations, max_km).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    named = placed(stations).select("city", F.col("city").alias("district")).distinct()
    passes = 0
    while True:
        heard = (
            links.join(named.withColumnRenamed("city", "other"), "other")
            .groupBy("city")
            .agg(F.min("district").alias("heard"))
        )
        told = named.join(heard, "city", "left").select(
            "city", F.col("district").alias("before"), F.least("district", "heard").alias("district")
        )
        names = told.select(F.col("city").alias("district"), F.col("district").alias("its_own"))
        step = f"{folder}/pass={passes}"
        told.join(names, "district").select("city", F.col("its_own").alias("district"), "before").write.parquet(step)
        renamed = spark.read.parquet(step)
        named = renamed.select("city", "district")
        if renamed.where("district <> before").isEmpty():
            return named
        passes += 1


def storm_events(hourly: DataFrame, districts: DataFrame, low: float = 0, high: float = 500) -> DataFrame:
    """Unbroken runs of hours in which at least half of a district's stations report rain.

    ``[district, start_ts, end_ts, wet_cities, mean_mm, peak_mm]``; ``start_ts``
    and ``end_ts`` are the starts of the first and last hour.  An hourly value
    outside ``low`` to ``high`` leaves the hour unknown for the station.  Only stations that know an hour count in it, and an hour
    that none knows ends a storm.  ``mean_mm`` adds up the hours' mean values.

    Values are reduced to district hours before any are put in order, so a
    window sorts at most one row per hour of the calendar.  ``hourly`` is read
    more than once and should be a stored table.
    """
    known = hourly.where(F.col("rainfall_mm").between(low, high)).join(districts, "city")
    wet = F.col("rainfall_mm") > 0
    hours = known.groupBy("district", "hour_ts").agg(
        (F.sum("rainfall_mm").cast("double") / F.count(F.lit(1))).alias("mean_mm"),
        F.max("rainfall_mm").alias("peak_mm"),
        (F.count_if(wet) * 2 >= F.count(F.lit(1))).alias("stormy"),
    )
    in_order = Window.partitionBy("district").orderBy("hour_ts")
    # Hours in a row keep the same distance from their number in the order.
    run = F.unix_seconds("hour_ts") / 3600 - F.row_number().over(in_order)
    stormy = hours.where("stormy").withColumn("run", run.cast("long"))
    rain = stormy.groupBy("district", "run").agg(
        F.min("hour_ts").alias("start_ts"),
        F.max("hour_ts").alias("end_ts"),
        F.sum("mean_mm").alias("mean_mm"),
        F.max("peak_mm").alias("peak_mm"),
    )
    cities = (
        known.where(wet)
        .join(stormy.select("district", "hour_ts", "run"), ["district", "hour_ts"])
        .groupBy("district", "run")
        .agg(F.count_distinct("city").cast("int").alias("wet_cities"))
    )
    return rain.join(cities, ["district", "run"]).select(
        "district", "start_ts", "end_ts", "wet_cities", "mean_mm", "peak_mm"
    )
