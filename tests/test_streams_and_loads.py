"""Streams equal batch answers; loads are idempotent; restarts lose and repeat nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pluvio.jobs import streams as S
from pluvio.operators import hourly as H
from pluvio.operators import ingest as I
from pluvio.operators import quality as Q
from pluvio.plans.load import load_raw_zone, stored_in_span
from pluvio.plans.store import TableStore
from pluvio.sources import tables as T
from pluvio.streaming import ingest as SI
from pluvio.streaming import state as SS


def split_by_time(df, col: str, parts: int, path: str) -> str:
    """Write a table as several files in time order, to feed a file stream.

    A file stream reads files in modification-time order, so the ranges are
    appended one after another, one file each.
    """
    value = F.col(col).cast("double") if dict(df.dtypes)[col] != "timestamp" else F.unix_micros(col)
    cuts = df.agg(F.percentile_approx(value, [i / parts for i in range(1, parts)], 10_000)).first()[0]
    bounds = [None, *sorted(set(cuts)), None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = df
        if lo is not None:
            part = part.where(value >= lo)
        if hi is not None:
            part = part.where(value < hi)
        part.coalesce(1).sortWithinPartitions(col).write.mode("append").parquet(path)
    return path


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_load_twice_equals_load_once(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), T.readings(spark, small_dir))
    landed = T.landed_records(spark, small_dir)
    first = load_raw_zone(store, landed)
    after_first = store.readings().count()
    second = load_raw_zone(store, landed)
    assert first.inserted > 0 and second.inserted == 0
    assert first.attempted == second.attempted == landed.count()
    assert store.readings().count() == after_first
    keys = store.readings().groupBy("city", "record_ts").count().where("count > 1")
    assert keys.count() == 0


def test_load_fails_on_empty_zone(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), T.readings(spark, small_dir))
    with pytest.raises(I.EmptyBatch):
        load_raw_zone(store, T.landed_records(spark, small_dir).limit(0))


def test_retried_batch_replaces_its_own_unrecorded_folder(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), T.readings(spark, small_dir))
    landed = T.landed_records(spark, small_dir)
    # A first attempt wrote its folder but stopped before recording it.
    parsed = I.parse_landed(landed)
    insert = I.insert_batch(I.good_records(parsed), store.readings())
    store.write_batch("b1", I.stamp_ingestion(insert, store.last_id(), dt.datetime(2027, 1, 1)))
    assert store.appended_readings().count() == 0
    result = load_raw_zone(store, landed, batch="b1")
    assert store.appended_readings().count() == result.inserted == insert.count()


def test_landing_stream_equals_batch_load_and_survives_restart(spark, small_dir, tmp_path):
    landed = T.landed_records(spark, small_dir)
    source = split_by_time(landed, "modified_ts", 6, str(tmp_path / "landed"))
    base = T.readings(spark, small_dir)
    rules = Q.load_rules(T.rule_suite(spark, small_dir))
    batch_store = TableStore(spark, str(tmp_path / "batch"), base)
    want = rows(load_raw_zone(batch_store, landed).rows, ["city", "record_ts", "rainfall_mm"])

    folder = str(tmp_path / "stream")
    S.ingest_landing_stream(spark, source, base, rules, folder, max_files=1, stop_after_batches=2)
    partial = TableStore(spark, f"{folder}/store", base).appended_readings().count()
    store = S.ingest_landing_stream(spark, source, base, rules, folder, max_files=1)
    got = rows(store.appended_readings(), ["city", "record_ts", "rainfall_mm"])
    assert 0 < partial <= len(want)
    assert got == want
    # The hourly table covers the readings that existed before the stream
    # plus every day refreshed by a passing gate.
    hourly = {(r.city, r.hour_ts): r.rainfall_mm for r in store.hourly().collect()}
    before = {(r.city, r.hour_ts): r.rainfall_mm for r in H.hourly_first_reading(base).collect()}
    assert set(before) <= set(hourly)


def test_micro_batch_of_one_file_is_parsed_by_all_cores(spark, small_dir, tmp_path):
    source = str(tmp_path / "landed")
    T.landed_records(spark, small_dir).coalesce(1).write.parquet(source)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")  # many splits, of which one has the row group
    try:
        store = S.ingest_landing_stream(spark, source, T.readings(spark, small_dir), None, str(tmp_path / "stream"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    parsed = spark.read.parquet(f"{store.root}/staging/{SI.batch_name('stream', 0)}/parsed")
    assert len(parsed.inputFiles()) >= spark.sparkContext.defaultParallelism


def test_stored_readings_are_looked_up_by_key(spark, small_dir, tmp_path):
    base = T.readings(spark, small_dir)
    store = TableStore(spark, str(tmp_path / "store"), base)
    some = base.where("id % 50 = 0").select("city", "record_ts")
    sent_twice = some.union(some).union(some.withColumn("city", F.lit("Nowhere,XX")))
    assert rows(stored_in_span(store, sent_twice), ["id"]) == rows(base.where("id % 50 = 0"), ["id"])


def test_readings_streams_equal_batch(spark, small_dir, tmp_path):
    readings = T.readings(spark, small_dir)
    source = split_by_time(readings, "id", 5, str(tmp_path / "readings"))
    folder = str(tmp_path / "hourly")
    sink = SS.HourlyUpserter(spark, folder, with_daily=True)
    stream = SI.file_stream(spark, source, T.READINGS_SCHEMA, max_files=1)
    q = SS.start_update_stream(SS.hourly_updates(stream), sink, f"{folder}/checkpoint")
    q.awaitTermination()
    batch_hourly = H.hourly_first_reading(readings)
    assert rows(sink.hourly(), ["city", "hour_ts", "rainfall_mm"]) == rows(
        batch_hourly, ["city", "hour_ts", "rainfall_mm"]
    )
    batch_daily = batch_hourly.groupBy("city", F.to_date("hour_ts").alias("day")).agg(
        F.sum("rainfall_mm").alias("total_mm"), F.count(F.lit(1)).alias("hours")
    )
    assert rows(sink.daily(), ["city", "day", "total_mm", "hours"]) == rows(
        batch_daily, ["city", "day", "total_mm", "hours"]
    )

    latest_folder = str(tmp_path / "latest")
    latest = SS.LatestUpserter(spark, latest_folder)
    stream = SI.file_stream(spark, source, T.READINGS_SCHEMA, max_files=1)
    SS.start_update_stream(SS.latest_updates(stream), latest, f"{latest_folder}/checkpoint").awaitTermination()
    batch_latest = readings.groupBy("city").agg(
        F.max("record_ts").alias("latest_ts"), F.max_by("rainfall_mm", "record_ts").alias("latest_mm")
    )
    assert rows(latest.table(), ["city", "latest_ts", "latest_mm"]) == rows(
        batch_latest, ["city", "latest_ts", "latest_mm"]
    )


def test_observation_stream_inserts_each_key_once(spark, small_dir, tmp_path):
    answers = T.api_responses(spark, small_dir)
    source = split_by_time(answers, "fetched_ts", 4, str(tmp_path / "answers"))
    store = TableStore(spark, str(tmp_path / "store"))
    SI.start_observation_stream(spark, source, store, str(tmp_path / "checkpoint"), max_files=1).awaitTermination()
    got = SI.observations(store)
    assert got.groupBy("city", "record_ts").count().where("count > 1").count() == 0
    from pluvio.sources import weather_api as W

    parsed = W.parse_observations(answers).where("ok")
    first = parsed.join(answers.select("response_id", "fetched_ts"), "response_id").groupBy(
        "city", "record_ts"
    ).agg(F.min_by("response_id", F.struct("fetched_ts", "response_id")).alias("response_id"))
    assert rows(got, ["city", "record_ts", "response_id"]) == rows(first, ["city", "record_ts", "response_id"])


def test_repeated_micro_batches_change_nothing(spark, small_dir, tmp_path):
    """Each body runs twice with the same id, as after a stop before Spark's commit."""
    store = TableStore(spark, str(tmp_path / "store"), T.readings(spark, small_dir))
    store.ensure_tables()
    loader = SI.LandingLoader(store, list(Q.DEFAULT_RULES))
    answers = SI.ObservationLoader(store)
    latest = SS.LatestUpserter(spark, str(tmp_path / "latest"))
    readings = T.readings(spark, small_dir).limit(5000)

    def state():
        tables = [store.appended_readings(), store.results(), loader.gate_log(), store.committed_batches(),
                  store.hourly(), SI.observations(store), latest.table()]
        return [sorted(map(str, t.collect())) for t in tables]

    for number in range(2):
        seen = []
        for _ in range(2):
            loader(T.landed_records(spark, small_dir).where(f"length(raw_name) % 2 = {number}"), number)
            answers(T.api_responses(spark, small_dir).where(f"response_id % 2 = {number}"), number)
            latest(SS.latest_updates(readings.where(f"id % 2 = {number}")), number)
            seen.append(state())
        assert seen[0] == seen[1]
