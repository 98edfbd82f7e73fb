"""Readings under bare legacy keys move to their stations.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pluvio.operators import hourly as H
from pluvio.plans.legacy import merge_legacy_history
from pluvio.plans.store import READINGS_SCHEMA, TableStore


def at(hour, minute=0, month=1):
    return dt.datetime(2025, month, 3, hour, minute)


def table(spark, rows):
    return spark.createDataFrame([(i, c, t, None, None) for i, c, t in rows], READINGS_SCHEMA).withColumn(
        "rainfall_mm", F.col("id").cast("decimal(6,2)")
    )


def hours(df):
    return sorted(map(tuple, df.select("city", "hour_ts", "rainfall_mm").collect()))


def test_merge_replaces_readings_and_hours_and_keeps_later_loads(spark, tmp_path):
    stations = spark.createDataFrame(
        [("Ulm,DE", "Ulm"), ("Bray,IE", "Bray"), ("Bray,GB", "Bray"), ("Oslo,NO", "Oslo")], "city string, name string"
    )
    base = [
        (1, "Ulm", at(1)), (2, "Ulm", at(2)), (3, "Ulm,DE", at(2)), (4, "Ulm,DE", at(2, 30)),
        (5, "Bray", at(1)), (6, "ulm", at(1)), (7, "Oslo,NO", at(1, month=5)),
    ]
    store = TableStore(spark, str(tmp_path / "store"), table(spark, base))
    store.ensure_tables()
    store.write_batch("first", table(spark, [(8, "Ulm,DE", at(1)), (9, "Ulm", at(4))]))
    store.commit_batch("first")
    store.publish_hourly(H.hourly_first_reading(store.readings()))
    before = store.readings()

    merged = merge_legacy_history(store, stations)
    assert sorted((r.id, r.city, r.moved) for r in merged.collect()) == [
        (1, "Ulm,DE", True), (2, "Ulm,DE", True), (4, "Ulm,DE", False), (5, "Bray", False),
        (6, "ulm", False), (7, "Oslo,NO", False), (9, "Ulm,DE", True),
    ]
    assert before.count() == 9  # a reader of the table before keeps it whole
    assert {r.id for r in store.readings().collect()} == {1, 2, 4, 5, 6, 7, 9}
    review = spark.read.option("recursiveFileLookup", "true").parquet(store.path("quarantine"))
    assert {r.id for r in review.collect()} == {3, 8}
    assert hours(store.hourly()) == hours(H.hourly_first_reading(store.readings()))
    folders = {f.part.month: f.version for f in store.hourly_versions().orderBy("version").tail(1)[0].folders}
    assert folders == {1: 2, 5: 1}  # May holds no hour of a merged station

    store.write_batch("second", table(spark, [(12, "Oslo,NO", at(9))]))
    store.commit_batch("second")
    again = merge_legacy_history(store, stations)
    assert again.where("moved").count() == 0 and again.count() == 8
    assert store.readings().count() == 8 and store.last_id() == 12 and store.is_committed("first")
    assert store.current_version() == 2
