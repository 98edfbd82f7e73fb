"""Estimates with bounded error: quantiles, distinct counts, heavy hitters, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions import utc_day

# percentile_approx accuracy: rank error at most n / accuracy (0.01% of n).
QUANTILE_ACCURACY = 10_000


def approx_quantiles(hourly: DataFrame, probs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per station: count of hourly values and approximate quantiles of them.

    ``percentile_approx`` keeps a mergeable summary per station on each task
    and returns actual values of the data; its rank error is bounded by
    ``n / accuracy``, here 0.01% of n, far inside a 1% budget.  A station with
    a third of all rows costs a summary of bounded size, not a sort.
    """
    q = F.percentile_approx(
        F.col("rainfall_mm").cast("double"), list(probs), QUANTILE_ACCURACY
    ).alias("q")
    names = [f"p{int(round(p * 100))}_mm" for p in probs]
    agg = hourly.groupBy("city").agg(F.count(F.lit(1)).alias("hours"), q)
    return agg.select("city", "hours", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_daily_station_count(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact readings count and a HyperLogLog++ estimate of distinct stations.

    With ``rsd`` = 1% the estimate is well within 5%; small counts are
    handled by HLL++'s sparse, nearly exact mode.
    """
    return readings.where(F.col("record_ts").isNotNull()).groupBy(
        utc_day("record_ts").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.approx_count_distinct("city", rsd).cast("bigint").alias("stations_est"),
    )


def heavy_stations(readings: DataFrame, share: float = 0.01, margin: float = 0.001) -> DataFrame:
    """Stations holding at least ``share`` of all rows: ``[city, count_est, share_est]``.

    1. ``freqItems`` (one distributed pass, a frequent-items summary of
       bounded size per task) returns every station above
       ``share - margin`` of the rows, possibly with a few extra candidates;
       it holds at most ``1 / (share - margin)`` keys, so the candidate list
       is small by construction.
    2. One more pass counts the candidates exactly (and all rows, as the
       ``null`` group), so the reported counts carry no error at all.
    """
    support = share - margin
    candidates = readings.stat.freqItems(["city"], support).first()[0]
    candidates = [c for c in candidates if c is not None]
    key = F.when(F.col("city").isin(candidates), F.col("city")) if candidates else F.lit(None).cast("string")
    counts = readings.groupBy(key.alias("city")).agg(F.count(F.lit(1)).alias("n"))
    # At most len(candidates) + 1 rows: bounded by 1 / support.
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    shares = counts.select("city", F.col("n").alias("count_est"), (F.col("n") / total).alias("share_est"))
    return shares.where(F.col("city").isNotNull() & (F.col("share_est") >= share))


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str = "id") -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    The coin for a row is a hash of its key and the seed, so the same seed
    on the same table gives the same rows whatever the file layout or the
    number of tasks.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    unit = (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")) / F.lit(float(2**63))
    return df.where(unit < F.lit(fraction))
