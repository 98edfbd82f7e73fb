"""Table store grains and input spreading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pluvio.operators import hourly as H
from pluvio.plans.store import TableStore
from pluvio.sources.tables import spread

T = dt.datetime


def _readings(spark, rows):
    # Made-up readings for the test.
    return spark.createDataFrame(rows, "id bigint, city string, record_ts timestamp, v string").select(
        "id", "city", "record_ts", F.col("v").cast("decimal(6,2)").alias("rainfall_mm"),
        F.lit(None).cast("timestamp").alias("ingestion_ts"),
    )


def test_day_grain_replaces_only_touched_days(spark, tmp_path):
    base = _readings(spark, [(1, "A,XX", T(2025, 3, 1, 0, 10), "1.00"), (2, "A,XX", T(2025, 3, 2, 5, 0), "2.00")])
    store = TableStore(spark, str(tmp_path / "s"), base, grain="day")
    store.publish_hourly(H.hourly_first_reading(store.readings()))
    parts = {r.part for r in store.hourly(with_part=True).select("part").distinct().collect()}
    assert parts == {dt.date(2025, 3, 1), dt.date(2025, 3, 2)}
    # A late but earlier reading for 1 March replaces that hour; 2 March is kept.
    late = _readings(spark, [(3, "A,XX", T(2025, 3, 1, 0, 5), "0.00")])
    days = spark.createDataFrame([(dt.date(2025, 3, 1),)], "day date")
    rows = H.refresh_rows_for_days(base.unionByName(late), days)
    store.replace_hourly_days(rows, days)
    got = {(r.hour_ts, str(r.rainfall_mm)) for r in store.hourly().collect()}
    assert got == {(T(2025, 3, 1, 0), "0.00"), (T(2025, 3, 2, 5), "2.00")}


def test_spread_only_splits_coarse_inputs(spark):
    one = spark.range(1000).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    many = spark.range(1000).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread(many) is many


def test_spread_deals_out_a_file_that_one_task_would_read(spark, tmp_path):
    """A file with a single row group has many splits, all but one of them empty."""
    spark.range(100_000).coalesce(1).write.parquet(str(tmp_path / "one"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        one = spark.read.parquet(str(tmp_path / "one"))
        assert one.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        tasks = spread(one).groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks >= spark.sparkContext.defaultParallelism
