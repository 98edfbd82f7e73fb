"""Publishing: by-day refresh equals a full refresh; a failed gate keeps the old version."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pluvio.operators import hourly as H
from pluvio.operators import quality as Q
from pluvio.plans import publish as P
from pluvio.plans.load import load_raw_zone
from pluvio.plans.store import TableStore
from pluvio.sources import tables as T


def rows(df):
    return sorted(tuple(r) for r in df.select("city", "hour_ts", "rainfall_mm").collect())


def test_refresh_by_day_equals_full_refresh(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), T.readings(spark, small_dir))
    store.ensure_tables()
    store.publish_hourly(H.hourly_first_reading(store.readings()))
    before = dt.datetime.now(dt.timezone.utc) - dt.timedelta(seconds=1)
    result = load_raw_zone(store, T.landed_records(spark, small_dir))
    assert result.inserted > 0
    opened, old = store.hourly(), rows(store.hourly())
    assert P.refresh_days_since(store, before) == 2
    assert rows(opened) == old  # a reader of the table before keeps it whole
    assert rows(store.hourly()) == rows(H.hourly_first_reading(store.readings()))


def test_failed_gate_keeps_previous_version_and_loaded_rows(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), T.readings(spark, small_dir))
    rules = Q.load_rules(T.rule_suite(spark, small_dir))
    landed = T.landed_records(spark, small_dir)
    # The bundled history holds out-of-range values in its last days, so a
    # run at the end of the history fails its gate.
    outcome = P.run_cycle(store, landed, rules, "2026-12-30 12:00:00")
    assert outcome.inserted > 0 and outcome.gate.success is False
    # The table was created from the readings stored before the load and kept.
    assert store.current_version() == 1 and outcome.gate.version is None
    assert rows(store.hourly()) == rows(H.hourly_first_reading(T.readings(spark, small_dir)))
    assert store.appended_readings().count() == outcome.inserted
    assert store.results().where(F.col("run_name") == "rainfall_run_20261230").count() == len(rules)
    # A run whose scope holds no reading passes and publishes everything loaded.
    later = P.run_cycle(store, landed, rules, "2030-01-01 00:00:00")
    assert later.inserted == 0 and later.gate.success is True and later.gate.version == 2
    # No day stays pending after a passing run.
    last = store.hourly_versions().agg(F.max("published_ts")).first()[0]
    assert H.touched_days(store.appended_readings(), last).count() == 0
    # The passing run refreshes the days loaded since the last publish, so the
    # table now equals a full recompute.
    assert rows(store.hourly()) == rows(H.hourly_first_reading(store.readings()))


def test_a_repeated_run_can_pass_after_a_repair(spark, tmp_path):
    """Readings made up for the test: one is out of range, then repaired."""
    schema = "id bigint, city string, record_ts timestamp, rainfall_mm decimal(6,2), ingestion_ts timestamp"
    at = dt.datetime(2026, 3, 1, 12)
    bad, good = ([(1, "A,XX", at, Decimal(v), at)] for v in ("700.00", "7.00"))
    store = TableStore(spark, str(tmp_path / "store"), spark.createDataFrame(bad, schema))
    assert P.publish_if_valid(store, list(Q.DEFAULT_RULES), at).success is False
    store.base = spark.createDataFrame(good, schema)
    again = P.publish_if_valid(store, list(Q.DEFAULT_RULES), at)
    assert (again.success, again.rules_failed, again.version) == (True, 0, 1)
    assert store.results().count() == 2 * len(Q.DEFAULT_RULES)


def test_a_month_is_written_by_several_tasks(spark, tmp_path):
    month = spark.range(200_000).select(
        F.concat(F.lit("S"), F.col("id") % 300, F.lit(",XX")).alias("city"),
        (F.lit(dt.datetime(2026, 3, 1)) + F.expr("make_interval(0, 0, 0, 0, id div 300)")).alias("hour_ts"),
        (F.rand(1) * 100).cast("decimal(6,2)").alias("rainfall_mm"),
    )
    store = TableStore(spark, str(tmp_path / "store"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        store.publish_hourly(month)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = store.hourly().where("hour_ts < '2026-03-20'").select(F.input_file_name()).distinct().count()
    assert files > 1
