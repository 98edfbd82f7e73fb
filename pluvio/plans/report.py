"""The daily rainfall report: gap-filled series, summary and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions import chart_ceiling
from pluvio.operators import daily as D
from pluvio.operators import hourly as H
from pluvio.session import run_folder


def export_daily_csv(filled: DataFrame, path: str) -> None:
    """Write one CSV per station: header ``day,total_mm``, ascending by day, no index.

    ``partitionBy('city')`` puts each station in its own folder; hashing by
    city first gives each folder a single file, sorted by day within its task.
    A station's series has one row per day of the range, so no task grows
    with the volume of readings.
    """
    (
        filled.select("city", "day", "total_mm")
        .repartition("city")
        .sortWithinPartitions("city", "day")
        .write.mode("overwrite")
        .option("header", True)
        .partitionBy("city")
        .csv(path)
    )


def summarize_series(filled: DataFrame) -> DataFrame:
    """``[city, days, total_mm, peak_mm, ceiling_mm]`` of a gap-filled daily series.

    The total is summed exactly as a decimal and then turned into a double.
    """
    return filled.groupBy("city").agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum(F.col("total_mm").cast("decimal(16,2)")).cast("double").alias("total_mm"),
        F.max("total_mm").alias("peak_mm"),
    ).withColumn("ceiling_mm", chart_ceiling("peak_mm"))


def daily_rainfall_report(
    spark: SparkSession, readings: DataFrame, start, end, csv_dir: str | None = None
) -> DataFrame:
    """Gap-filled daily series per station for ``[start, end]``: summary plus CSV files.

    The series is materialised once as Parquet in the run folder, so the CSV
    export and the summary read it instead of recomputing it from readings.
    """
    folder = run_folder(spark, "daily-report")
    hourly = H.hourly_for_range(readings, start, end)
    daily = D.daily_sums(hourly).select("city", "day", "total_mm")
    filled = D.fill_missing_days(daily, D.station_keys(readings), start, end)
    filled.write.mode("overwrite").parquet(f"{folder}/series")
    series = spark.read.parquet(f"{folder}/series")
    export_daily_csv(series, csv_dir or f"{folder}/csv")
    return summarize_series(series)
