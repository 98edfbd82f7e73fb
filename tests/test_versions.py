"""Tables that change while they are read, and loads that leave off halfway.

All readings and landed files are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from pluvio.operators import hourly as H
from pluvio.plans import cycles
from pluvio.plans.publish import publish_loaded
from pluvio.plans.store import TableStore
from pluvio.sources.raw_zone import landed_files
from pluvio.sources.weather_api import fetch_observations
from pluvio.streaming.state import HourlyUpserter

HOURLY = "city string, hour_ts timestamp, v string"


def hours(spark, *rows):
    df = spark.createDataFrame([("A,XX", dt.datetime(2025, m, 1, h), v) for m, h, v in rows], HOURLY)
    return df.select("city", "hour_ts", F.col("v").cast("decimal(6,2)").alias("rainfall_mm"))


def content(df):
    return sorted((r.hour_ts.month, r.hour_ts.hour, str(r.rainfall_mm)) for r in df.collect())


def test_a_stopped_update_of_a_stream_loses_nothing(spark, tmp_path, monkeypatch):
    sink = HourlyUpserter(spark, str(tmp_path), with_daily=True)
    sink(hours(spark, (1, 0, "1.00"), (1, 1, "2.00"), (2, 0, "3.00")), 0)
    opened = sink.hourly()

    class Stop(Exception):
        pass

    def stop(*args):
        raise Stop

    with monkeypatch.context() as m:
        m.setattr(spark, "createDataFrame", stop)  # after the partitions, before the log
        with pytest.raises(Stop):
            sink._hourly.upsert(opened.where("part < '2025-02-01'"), ["city", "hour_ts"])
    assert content(sink.hourly()) == [(1, 0, "1.00"), (1, 1, "2.00"), (2, 0, "3.00")]
    late = hours(spark, (1, 1, "9.00"))
    for _ in range(2):  # the micro-batch is repeated
        sink(late, 1)
        assert content(sink.hourly()) == [(1, 0, "1.00"), (1, 1, "9.00"), (2, 0, "3.00")]
        assert sorted(str(r.total_mm) for r in sink.daily().collect()) == ["10.00", "3.00"]
    assert content(opened) == [(1, 0, "1.00"), (1, 1, "2.00"), (2, 0, "3.00")]


def load(store, name, *rows):
    """Rows (minute from the start of 2025, amount) as a batch of readings."""
    start = dt.datetime(2025, 1, 1)
    readings = store.spark.createDataFrame(
        [(t, "A,XX", start + dt.timedelta(minutes=t), v) for t, v in rows],
        "id bigint, city string, record_ts timestamp, v string",
    ).select("id", "city", "record_ts", F.col("v").cast("decimal(6,2)").alias("rainfall_mm"))
    store.write_batch(name, readings.withColumn("ingestion_ts", F.lit(None).cast("timestamp")))
    store.commit_batch(name)


def test_new_readings_merged_into_the_hourly_table_equal_a_full_refresh(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    load(store, "load-1", (10, "1.00"), (70, "2.00"), (60_000, "5.00"))
    publish_loaded(store, store.unpublished_readings(), store.readings())
    assert store.unpublished_readings().count() == 0
    load(store, "load-2", (5, "3.00"), (75, "4.00"))
    load(store, "load-3", (200, "6.00"))
    new = store.unpublished_readings()
    assert new.count() == 3
    # Only the first of both waits for the next publish.
    publish_loaded(store, new.where("id < 100"), store.readings(), held=["load-3"])
    assert [r.id for r in store.unpublished_readings().collect()] == [200]
    publish_loaded(store, store.unpublished_readings(), store.readings())
    assert content(store.hourly()) == content(H.hourly_first_reading(store.readings()))
    last = store.hourly_versions().orderBy("version").tail(1)[0]
    assert {f.part.month: f.version for f in last.folders} == {1: 3, 2: 1}


def test_small_batches_are_merged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for i in range(12):
        load(store, f"load-{i:02d}", (i, "1.00"))
        if i == 8:
            opened = store.readings()
        store.merge_batches(at_once=3)
    assert sorted(r.id for r in store.readings().collect()) == list(range(12))
    assert len(store.current_batches()) <= 6
    assert opened.count() == 9 and store.last_id() == 11


def test_only_new_files_are_opened(spark, tmp_path):
    folder = tmp_path / "zone"
    folder.mkdir()

    def land(name, minute, padding=""):
        record = {"city": "A,XX", "record_ts": f"2025-06-01 11:{minute}:00+00:00", "rainfall_mm": 1, "x": padding}
        (folder / name).write_text(json.dumps(record))
        landed = dt.datetime(2025, 6, 1, 12, minute, tzinfo=dt.timezone.utc).timestamp()
        os.utime(folder / name, (landed, landed))

    store = TableStore(spark, str(tmp_path / "store"))
    land("a_1.json", 10)
    cycles.run_cycles(store, landed_files(spark, str(folder)), None, validate=False)
    land("a_1.json", 10, "long" * 100)
    land("a_2.json", 30)
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, 200)  # the first file can't be opened any more
    try:
        cycles.run_cycles(store, landed_files(spark, str(folder)), None, validate=False)
        assert sorted(r.record_ts.minute for r in store.readings().collect()) == [10, 30]
    finally:
        spark.conf.unset(limit)


def test_a_failed_request_is_tried_once_more(spark, tmp_path):
    folder = str(tmp_path)

    def service(url, timeout):
        seen = os.path.join(folder, url)
        if url == "down" or (url == "once" and not os.path.exists(seen)):
            open(seen, "a").write("x")
            return 500, None
        return 200, "{}"

    requests = spark.createDataFrame([(u, u) for u in ("up", "once", "down")], "city string, url string")
    found = fetch_observations(requests, service, retry_after_s=0).collect()
    assert {r.city: r.http_status for r in found} == {"up": 200, "once": 200, "down": 500}
    assert os.path.getsize(os.path.join(folder, "down")) == 2
