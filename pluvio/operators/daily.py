"""Daily and longer roll-ups of the trusted hourly values.

Every grouping keeps ``city`` in its key, so the work spreads over stations
and days; the hot station's rows are reduced map-side (partial aggregation)
before any shuffle.  Date ranges are closed: the end date is included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions import amount_text, calendar, chart_ceiling, checked_amount, utc_day
from pluvio.operators.hourly import hourly_first_reading


def _sum_by_day(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("city", utc_day("hour_ts").alias("day")).agg(
        F.sum("rainfall_mm").alias("total_mm"), F.count(F.lit(1)).alias("hours")
    )


def daily_totals(hourly: DataFrame) -> DataFrame:
    """``[city, day, total_mm]``: sum of the day's hourly values as ``decimal(6,2)``.

    Days without hourly values are absent.  The 00:00 value counts toward the
    day it starts.  A total beyond 9999.99 in magnitude fails the job, like a
    ``numeric(6,2)`` cast, instead of wrapping or rounding.
    """
    return (
        _sum_by_day(hourly)
        .select("city", "day", checked_amount("total_mm", "daily total").alias("total_mm"))
    )


def daily_sums(hourly: DataFrame) -> DataFrame:
    """``[city, day, total_mm decimal(16,2), hours]`` with no overflow limit."""
    return _sum_by_day(hourly)


def station_keys(readings: DataFrame) -> DataFrame:
    """Distinct station keys present in readings (exact, case-sensitive)."""
    return readings.select("city").distinct()


def fill_missing_days(daily: DataFrame, stations: DataFrame, start, end) -> DataFrame:
    """Every station x every day from ``start`` to ``end``; absent days are 0.0.

    ``[city, day, total_mm double]``.  A station with no rows in range still
    gets all days; a reversed range gives no rows.  The calendar is generated
    per station with ``explode(sequence(...))``, so nothing is broadcast and
    the join is co-partitioned on ``(city, day)``.
    """
    days = calendar(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    grid = stations.select("city", F.explode(days).alias("day"))
    return grid.join(daily, ["city", "day"], "left").select(
        "city", "day", F.coalesce(F.col("total_mm").cast("double"), F.lit(0.0)).alias("total_mm")
    )


def period_total(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """``[city, total_mm decimal(18,2), total_text]`` per station; 0.00 when no data.

    Summing the hourly values equals summing the gap-filled daily series, since
    filled days add zero.
    """
    sums = hourly.groupBy("city").agg(F.sum("rainfall_mm").alias("s"))
    total = F.coalesce(F.col("s"), F.lit(0)).cast("decimal(18,2)")
    return stations.join(sums, "city", "left").select(
        "city", total.alias("total_mm"), amount_text(total).alias("total_text")
    )


def dry_wet_days(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """``[city, dry_days, wet_days, total_days]`` over observed days.

    Dry is a total of exactly 0, wet above 0; a negative total and a day
    without data are neither.  A station without data gets zeros.
    """
    counts = daily.groupBy("city").agg(
        F.count_if(F.col("total_mm") == 0).alias("dry"),
        F.count_if(F.col("total_mm") > 0).alias("wet"),
    )
    dry = F.coalesce(F.col("dry"), F.lit(0)).cast("bigint")
    wet = F.coalesce(F.col("wet"), F.lit(0)).cast("bigint")
    return stations.join(counts, "city", "left").select(
        "city", dry.alias("dry_days"), wet.alias("wet_days"), (dry + wet).alias("total_days")
    )


def dry_wet_breakdown(counts: DataFrame) -> DataFrame:
    """Long form of dry/wet counts: ``[city, type, count]``, two rows per station.

    Stations with no counted day give no rows.
    """
    kept = counts.where(F.col("dry_days") + F.col("wet_days") > 0).select(
        "city", F.col("wet_days").alias("Wet days"), F.col("dry_days").alias("Dry days")
    )
    return kept.unpivot("city", ["Wet days", "Dry days"], "type", "count")


def series_peak(series: DataFrame, value_col: str = "rainfall_mm") -> DataFrame:
    """``[city, peak_mm, ceiling_mm]``: greatest value and a chart ceiling of 1.1 x peak.

    A peak of exactly 0 uses 1.0 (ceiling 1.1); a negative peak is kept as is.
    """
    peak = F.max(F.col(value_col)).cast("double")
    return series.groupBy("city").agg(peak.alias("peak_mm")).select(
        "city", "peak_mm", chart_ceiling("peak_mm").alias("ceiling_mm")
    )


def station_rain_ranking(hourly: DataFrame, top: int = 10) -> DataFrame:
    """``[rank, city, total_mm]`` for the ``top`` wettest stations.

    Ties on the total go to the city earlier in byte order.  The top-k is a
    ``TakeOrderedAndProject``: each task keeps its own ``top`` rows.
    """
    totals = hourly.groupBy("city").agg(F.sum("rainfall_mm").cast("decimal(18,2)").alias("total_mm"))
    best = totals.orderBy(F.col("total_mm").desc(), F.col("city").asc()).limit(top)
    w = Window.orderBy(F.col("total_mm").desc(), F.col("city").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "city", "total_mm")


def daily_peak_hour(hourly: DataFrame) -> DataFrame:
    """Per station and day: the wettest hour, its value, the day total and its share.

    Ties go to the earliest hour.  Within one station-day the hour of day
    (0-23) orders the hours, so the value in hundredths and the hour pack
    into one long -- ``cents * 32 + (31 - hour)`` -- and ``max_by`` over it
    picks the greatest value and, among equals, the earliest hour.  A
    fixed-width ordering keeps this a hash aggregate (a struct ordering
    would force a sort-based one).
    """
    cents = (F.col("rainfall_mm") * 100).cast("bigint")
    order = cents * 32 + (31 - F.hour("hour_ts"))
    agg = hourly.groupBy("city", utc_day("hour_ts").alias("day")).agg(
        F.max_by(F.col("hour_ts"), order).alias("peak_hour_ts"),
        F.max("rainfall_mm").alias("peak_mm"),
        F.sum("rainfall_mm").alias("day_total_mm"),
    )
    share = F.when(
        F.col("day_total_mm") != 0,
        F.col("peak_mm").cast("double") / F.col("day_total_mm").cast("double"),
    )
    return agg.select(
        "city", "day", "peak_hour_ts", "peak_mm",
        F.col("day_total_mm").cast("decimal(16,2)").alias("day_total_mm"),
        share.alias("share"),
    )


def year_over_year_totals(readings: DataFrame, start, end) -> DataFrame:
    """Rain over ``[start, end]`` beside the same dates one year earlier.

    ``[city, total_mm, prior_mm, hours, prior_hours]``; sums are null for a
    range without hourly values.  Both ranges are read in one pass: readings
    in either range (a pushed-down OR of two time ranges) become hourly values,
    each labelled with the range it belongs to.  The prior range moves each
    bound back one calendar year (29 February -> 28 February).
    """
    s = F.lit(str(start)).cast("date")
    e = F.lit(str(end)).cast("date")
    ps, pe = F.add_months(s, -12), F.add_months(e, -12)
    ts = F.col("record_ts")
    in_cur = (ts >= F.to_timestamp(s)) & (ts < F.to_timestamp(F.date_add(e, 1)))
    in_prior = (ts >= F.to_timestamp(ps)) & (ts < F.to_timestamp(F.date_add(pe, 1)))
    hourly = hourly_first_reading(readings.where(in_cur | in_prior))
    day = utc_day("hour_ts")
    labelled = hourly.select(
        "city",
        "rainfall_mm",
        ((day >= s) & (day <= e)).alias("cur"),
        ((day >= ps) & (day <= pe)).alias("prior"),
    )
    agg = labelled.groupBy("city").agg(
        F.sum(F.when(F.col("cur"), F.col("rainfall_mm"))).cast("decimal(18,2)").alias("total_mm"),
        F.sum(F.when(F.col("prior"), F.col("rainfall_mm"))).cast("decimal(18,2)").alias("prior_mm"),
        F.count_if(F.col("cur")).cast("bigint").alias("hours"),
        F.count_if(F.col("prior")).cast("bigint").alias("prior_hours"),
    )
    return agg


def monthly_totals(hourly: DataFrame) -> DataFrame:
    """Per station and UTC month: total, observed/dry/wet days and wettest day."""
    daily = daily_sums(hourly)
    return daily.groupBy("city", F.trunc("day", "month").alias("month")).agg(
        F.sum("total_mm").cast("decimal(16,2)").alias("total_mm"),
        F.count(F.lit(1)).alias("observed_days"),
        F.count_if(F.col("total_mm") == 0).alias("dry_days"),
        F.count_if(F.col("total_mm") > 0).alias("wet_days"),
        F.max("total_mm").cast("decimal(16,2)").alias("peak_day_mm"),
    )


def rain_spells(daily: DataFrame) -> DataFrame:
    """Maximal runs of consecutive wet days and of consecutive dry days.

    A day is wet above 0 and dry at exactly 0; a negative total or a missing
    day breaks any run.  Gaps-and-islands: within a station and kind,
    ``day - row_number`` is constant along a run of consecutive days.  The
    window is partitioned by (city, kind), and each run is then one group.
    """
    kinded = daily.select(
        "city", "day", "total_mm",
        F.when(F.col("total_mm") > 0, F.lit("wet"))
        .when(F.col("total_mm") == 0, F.lit("dry")).alias("kind"),
    ).where(F.col("kind").isNotNull())
    w = Window.partitionBy("city", "kind").orderBy("day")
    islands = kinded.withColumn("run", F.date_sub(F.col("day"), F.row_number().over(w)))
    return islands.groupBy("city", "kind", "run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("total_mm").cast("decimal(16,2)").alias("total_mm"),
    ).drop("run")


def rolling_24h_rainfall(hourly: DataFrame) -> DataFrame:
    """Per station hour: the sum and count of hourly values in the 24 hours ending there.

    A range frame over epoch hours (``[h - 23, h]``) counts missing hours as
    nothing.  The lookback of an hour never reaches further than the
    previous day, so every day's hours (except 00:00) are also copied into
    the next day, and the window is partitioned by (station, day): each
    partition holds at most 47 rows and the work spreads over station-days
    instead of stations.  Only each day's own rows are kept.
    """
    h = hourly.select("city", "hour_ts", "rainfall_mm", utc_day("hour_ts").alias("day"))
    own = h.withColumn("own", F.lit(True))
    carried = h.where(F.hour("hour_ts") >= 1).select(
        "city", "hour_ts", "rainfall_mm", F.date_add("day", 1).alias("day"), F.lit(False).alias("own")
    )
    epoch_hour = (F.unix_seconds("hour_ts") / 3600).cast("bigint")
    w = Window.partitionBy("city", "day").orderBy(epoch_hour).rangeBetween(-23, 0)
    return own.unionByName(carried).select(
        "city",
        "hour_ts",
        "own",
        F.sum("rainfall_mm").over(w).cast("decimal(16,2)").alias("rain_24h_mm"),
        F.count(F.lit(1)).over(w).cast("int").alias("hours_24h"),
    ).where("own").drop("own")


def hour_of_day_profile(hourly: DataFrame) -> DataFrame:
    """Per station and UTC hour of day: count, wet count, mean and max of hourly values."""
    return hourly.groupBy("city", F.hour("hour_ts").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("rainfall_mm") > 0).alias("wet_hours"),
        F.avg(F.col("rainfall_mm").cast("double")).alias("mean_mm"),
        F.max("rainfall_mm").alias("max_mm"),
    )


def latest_reading(readings: DataFrame) -> DataFrame:
    """``[city, latest_ts, latest_mm]``: each station's newest reading by event time."""
    return readings.where(F.col("record_ts").isNotNull()).groupBy("city").agg(
        F.max("record_ts").alias("latest_ts"),
        F.max_by("rainfall_mm", "record_ts").alias("latest_mm"),
    )


def live_rain_panel(readings: DataFrame) -> DataFrame:
    """Latest reading per station with display text, ascending by city (byte order)."""
    return latest_reading(readings).select(
        "city", "latest_ts", "latest_mm", amount_text("latest_mm").alias("latest_text")
    ).orderBy("city")


def filter_station(df: DataFrame, city: str) -> DataFrame:
    """Rows of one station: exact, case-sensitive match on the station key."""
    return df.where(F.col("city") == F.lit(city))


def list_stations(readings: DataFrame) -> DataFrame:
    """Distinct station keys of the readings table, ascending in byte order."""
    return station_keys(readings).orderBy("city")


def ordered_series(df: DataFrame, *keys: str) -> DataFrame:
    """A result in ascending order of the given keys (station, then day or hour)."""
    return df.orderBy(*keys)


def hour_intervals(hourly: DataFrame) -> DataFrame:
    """Hourly values labelled with the hour each covers: ``start_hour`` -> ``end_hour``.

    A value covers the hour ending at ``hour_ts``; the 00:00 value is
    labelled 23 -> 0 and still belongs to the day that starts at 00:00.
    """
    from pluvio.functions import interval_end_hour, interval_start_hour

    return hourly.select(
        "*",
        interval_start_hour("hour_ts").cast("int").alias("start_hour"),
        interval_end_hour("hour_ts").cast("int").alias("end_hour"),
    )


def amount_display(x) -> "F.Column":
    """Display text of an amount: two decimals, or an en dash when there is no reading."""
    c = F.col(x) if isinstance(x, str) else x
    return F.coalesce(amount_text(c), F.lit("–"))
