"""Station-level audits of the stored readings: coverage, lag, gaps, keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions import display_name, hour_start, instant, utc_day


def station_table(stations: DataFrame) -> DataFrame:
    """Stations to poll this cycle: ``[city, name, country]`` of active rows.

    A null ``active`` means not polled.  Stations sharing a display name in
    different countries stay separate rows.
    """
    return stations.where(F.col("active")).select("city", "name", "country")


def station_coverage(readings: DataFrame) -> DataFrame:
    """Per station and UTC day: readings, distinct clock hours and hours / 24."""
    return (
        readings.where(F.col("record_ts").isNotNull())
        .groupBy("city", utc_day("record_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_distinct(hour_start("record_ts")).cast("int").alias("hours"),
        )
        .withColumn("coverage", F.col("hours") / F.lit(24.0))
    )


def ingestion_lag(readings: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per station: rows, unstamped rows, rows loaded over an hour late, worst lag (s)."""
    lag = F.unix_seconds("ingestion_ts") - F.unix_seconds("record_ts")
    return readings.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("ingestion_ts").isNull()).alias("unstamped"),
        F.count_if(lag > late_after_s).alias("late"),
        F.max(lag).cast("bigint").alias("max_lag_s"),
    )


def consecutive_pairs(df: DataFrame, ts_col: str, value_col: str | None = None) -> DataFrame:
    """Each station's consecutive rows by ``ts_col``: ``[city, prev_ts, next_ts(, prev_v, next_v)]``.

    No task sorts a station's whole history.  Pairs are found within each
    (station, UTC day) -- a window over one station-day of rows -- and across
    days through one (first, last) row per station and day, whose window
    follows the calendar span.  Together they are exactly the consecutive
    pairs of each station's full sequence.
    """
    cols = [F.col(ts_col).alias("ts")] + ([F.col(value_col).alias("v")] if value_col else [])
    r = df.where(F.col(ts_col).isNotNull()).select("city", *cols, utc_day(ts_col).alias("day"))
    point = F.struct(*[F.col(c) for c in (["ts", "v"] if value_col else ["ts"])])
    in_day = Window.partitionBy("city", "day").orderBy("ts")
    within = r.select("city", point.alias("prev"), F.lead(point).over(in_day).alias("next"))
    days = r.groupBy("city", "day").agg(F.min(point).alias("first"), F.max(point).alias("last"))
    by_day = Window.partitionBy("city").orderBy("day")
    across = days.select("city", F.col("last").alias("prev"), F.lead("first").over(by_day).alias("next"))
    pairs = within.unionByName(across).where(F.col("next").isNotNull())
    out = [F.col("prev.ts").alias("prev_ts"), F.col("next.ts").alias("next_ts")]
    if value_col:
        out += [F.col("prev.v").alias("prev_v"), F.col("next.v").alias("next_v")]
    return pairs.select("city", *out)


def reading_gaps(readings: DataFrame, min_gap_s: int = 3600) -> DataFrame:
    """Outages: consecutive readings of a station more than ``min_gap_s`` apart.

    Consecutive readings come from :func:`consecutive_pairs`, which pairs
    rows per station-day and links days through one row each, so a station
    with a long, dense history is still spread over many tasks.
    """
    pairs = consecutive_pairs(readings, "record_ts").select(
        "city", F.col("prev_ts").alias("gap_start"), F.col("next_ts").alias("gap_end")
    )
    gap = F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    return pairs.select("city", "gap_start", "gap_end", gap.cast("bigint").alias("gap_s")).where(
        F.col("gap_s") > min_gap_s
    )


def orphan_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Stored keys the registry does not know (exact comparison, no trimming)."""
    known = stations.select("city")
    return (
        readings.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
        )
        .join(known, "city", "left_anti")
    )


def legacy_station_keys(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Legacy bare keys (no comma) beside registered stations with that display name.

    One row per (legacy key, matching station), or one row with a null
    station when no display name matches.  Nothing is merged.
    """
    legacy = (
        readings.where(~F.col("city").contains(","))
        .groupBy(F.col("city").alias("legacy_key"))
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )
    names = stations.select(F.col("name").alias("legacy_key"), F.col("city").alias("station"))
    return legacy.join(names, "legacy_key", "left").select("legacy_key", "station", "n_readings")


def legacy_names(stations: DataFrame) -> DataFrame:
    """Display names that a single station has: ``[name, station]``.

    Only these tell which station a bare legacy key means.
    """
    return (
        stations.where(~F.col("name").contains(","))
        .groupBy("name")
        .agg(F.min("city").alias("station"), F.count(F.lit(1)).alias("n"))
        .where("n = 1 AND station IS NOT NULL")
        .select("name", "station")
    )


def merge_legacy_history(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Give readings under a bare legacy key the key of their station.

    All readings with all their columns, plus ``moved`` (the key changed) and
    ``kept``: of readings that then share station and time, the one with the
    least id is kept, since the first write wins.  Rows without a station or
    time share them with none.
    """
    names = legacy_names(stations)
    resolved = (
        readings.join(names, readings["city"] == names["name"], "left")
        .withColumn("moved", F.col("station").isNotNull())
        .withColumn("city", F.coalesce("station", "city"))
        .drop("name", "station")
    )
    same = Window.partitionBy("city", "record_ts").orderBy("id")
    first = F.row_number().over(same) == 1
    return resolved.withColumn("kept", first | F.col("city").isNull() | F.col("record_ts").isNull())


def stale_stations(stations: DataFrame, readings: DataFrame, as_of, silent_after_s: int = 3600) -> DataFrame:
    """Active stations with no reading in the hour before ``as_of``, or none ever.

    Only readings at or before ``as_of`` under the exact station key count.
    """
    as_of_ts = instant(as_of)
    last = (
        readings.where(F.col("record_ts") <= as_of_ts)
        .groupBy("city")
        .agg(F.max("record_ts").alias("last_ts"))
    )
    active = stations.where(F.col("active")).select("city")
    joined = active.join(last, "city", "left")
    silent = F.unix_seconds(as_of_ts) - F.unix_seconds("last_ts")
    return joined.where(
        F.col("last_ts").isNull()
        | (F.col("last_ts") < as_of_ts - F.expr(f"INTERVAL {silent_after_s} SECONDS"))
    ).select("city", "last_ts", silent.cast("bigint").alias("silent_s"))


def station_requests(stations: DataFrame, base_url: str) -> DataFrame:
    """Metric-units request address per active station: ``[city, url]``.

    ``name,country`` is percent-encoded byte by byte (UTF-8), keeping ASCII
    letters, digits, ``-._~`` and the comma.  ``url_encode`` uses form
    encoding (space -> ``+``, ``*`` kept, ``~`` and comma encoded), so those
    four are put right.  The
    access key is never stored; it is added when a request is sent.
    """
    q = F.concat_ws(",", F.col("name"), F.col("country"))
    encoded = F.url_encode(q)
    for form, wanted in (("+", "%20"), ("*", "%2A"), ("%7E", "~"), ("%2C", ",")):
        encoded = F.replace(encoded, F.lit(form), F.lit(wanted))
    url = F.concat(F.lit(base_url), F.lit("?q="), encoded, F.lit("&units=metric"))
    return station_table(stations).select("city", url.alias("url"))


def raw_file_stem(city) -> F.Column:
    """Lower-cased display name, the stem of a landed file's name."""
    return F.lower(display_name(city))
