"""Hand-computed cases over a dozen made-up readings.

Arrival order is ``seq``.  The rows cover a duplicate key, a later reading
in the same hour, the last second of a day, a late but earlier reading that
turns a day dry, both range bounds, out-of-range values, a reading before
the suite's date bound and a negative total.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pluvio.operators import daily as D
from pluvio.operators import hourly as H
from pluvio.operators import ingest as I
from pluvio.operators import quality as Q

T = dt.datetime

# Made up for the test.
ROWS = [
    (1, "A,XX", T(2025, 3, 1, 0, 0, 0), "1.00"),
    (2, "A,XX", T(2025, 3, 1, 0, 0, 0), "9.00"),
    (3, "A,XX", T(2025, 3, 1, 0, 50, 0), "5.00"),
    (4, "A,XX", T(2025, 3, 1, 23, 59, 59), "0.25"),
    (5, "A,XX", T(2025, 3, 2, 10, 20, 0), "3.00"),
    (6, "A,XX", T(2025, 3, 2, 10, 5, 0), "0.00"),
    (7, "A,XX", T(2025, 3, 4, 23, 0, 0), "500.00"),
    (8, "A,XX", T(2025, 3, 5, 0, 0, 0), "2.00"),
    (9, "B,YY", T(2025, 3, 5, 6, 0, 0), "500.01"),
    (10, "B,YY", T(2025, 3, 5, 7, 0, 0), "-0.01"),
    (11, "B,YY", T(2024, 12, 31, 23, 59, 59), "0.00"),
    (12, "C,ZZ", T(2025, 3, 1, 5, 0, 0), "-1.00"),
]


@pytest.fixture(scope="module")
def arrivals(spark):
    df = spark.createDataFrame(ROWS, "seq bigint, city string, record_ts timestamp, v string")
    return df.select(
        F.col("seq").cast("timestamp").alias("modified_ts"),
        F.col("seq").cast("string").alias("raw_name"),
        "city",
        "record_ts",
        F.col("v").cast("double").alias("rainfall_mm"),
    )


@pytest.fixture(scope="module")
def readings(spark, arrivals):
    firsts = I.first_arrivals(arrivals)
    return firsts.select(
        F.monotonically_increasing_id().alias("id"),
        "city",
        "record_ts",
        F.col("rainfall_mm").cast("decimal(6,2)").alias("rainfall_mm"),
        F.lit(None).cast("timestamp").alias("ingestion_ts"),
    )


def stations(spark):
    return spark.createDataFrame([("A,XX",), ("B,YY",), ("C,ZZ",)], "city string")


def test_first_arrival_and_first_in_hour(readings):
    assert readings.count() == 11
    hourly = H.hourly_first_reading(readings)
    assert hourly.count() == 9
    first = hourly.where((F.col("city") == "A,XX") & (F.col("hour_ts") == T(2025, 3, 1, 0))).first()
    assert first["rainfall_mm"] == Decimal("1.00")


def test_daily_totals_include_end_date(readings):
    daily = D.daily_totals(H.hourly_for_range(readings, "2025-03-01", "2025-03-04"))
    got = {(r.city, r.day.isoformat(), str(r.total_mm)) for r in daily.collect()}
    assert got == {
        ("A,XX", "2025-03-01", "1.25"),
        ("A,XX", "2025-03-02", "0.00"),
        ("A,XX", "2025-03-04", "500.00"),
        ("C,ZZ", "2025-03-01", "-1.00"),
    }


def test_fill_missing_days_and_period_total(spark, readings):
    hourly = H.hourly_for_range(readings, "2025-03-01", "2025-03-04")
    daily = D.daily_sums(hourly).select("city", "day", "total_mm")
    filled = D.fill_missing_days(daily, stations(spark), "2025-03-01", "2025-03-04")
    a = [r.total_mm for r in filled.where("city = 'A,XX'").orderBy("day").collect()]
    b = [r.total_mm for r in filled.where("city = 'B,YY'").orderBy("day").collect()]
    assert a == [1.25, 0.0, 0.0, 500.0]
    assert b == [0.0, 0.0, 0.0, 0.0]
    totals = {r.city: r.total_text for r in D.period_total(hourly, stations(spark)).collect()}
    assert totals == {"A,XX": "501.25", "B,YY": "0.00", "C,ZZ": "-1.00"}
    reversed_range = D.fill_missing_days(daily, stations(spark), "2025-03-04", "2025-03-01")
    assert reversed_range.count() == 0


def test_dry_wet_days_and_breakdown(spark, readings):
    daily = D.daily_sums(H.hourly_for_range(readings, "2025-03-01", "2025-03-04"))
    counts = {r.city: (r.dry_days, r.wet_days, r.total_days)
              for r in D.dry_wet_days(daily, stations(spark)).collect()}
    assert counts == {"A,XX": (1, 2, 3), "B,YY": (0, 0, 0), "C,ZZ": (0, 0, 0)}
    long = D.dry_wet_breakdown(D.dry_wet_days(daily, stations(spark)))
    assert {(r.city, r.type, r["count"]) for r in long.collect()} == {
        ("A,XX", "Wet days", 2), ("A,XX", "Dry days", 1)
    }


def test_latest_reading_ignores_range(readings):
    latest = {r.city: str(r.latest_mm) for r in D.latest_reading(readings).collect()}
    assert latest == {"A,XX": "2.00", "B,YY": "-0.01", "C,ZZ": "-1.00"}


def test_hour_labels_for_one_day(readings):
    hourly = H.hourly_for_day(readings, "2025-03-01").where("city = 'A,XX'").orderBy("hour_ts")
    from pluvio.functions import interval_end_hour, interval_start_hour

    got = hourly.select(interval_start_hour("hour_ts"), interval_end_hour("hour_ts"), "rainfall_mm")
    assert [tuple(r) for r in got.collect()] == [(23, 0, Decimal("1.00")), (22, 23, Decimal("0.25"))]


@pytest.mark.parametrize(
    "as_of,in_scope,q2,q3,ok",
    [
        ("2025-01-01 12:00:00", 11, 3, 1, False),
        ("2025-03-05 12:00:00", 4, 2, 0, False),
        ("2025-03-06 07:00:00", 1, 1, 0, False),
        ("2025-03-06 07:00:01", 0, 0, 0, True),
    ],
)
def test_validation_scope_and_gate(readings, as_of, in_scope, q2, q3, ok):
    results = {r.rule_id: r for r in Q.validate(Q.trailing_window(readings, as_of), Q.DEFAULT_RULES).collect()}
    assert results[1].element_count == in_scope
    assert results[4].unexpected_count == q2
    assert results[3].unexpected_count == q3
    assert all(r.success for r in results.values()) is ok


def test_quality_gate_matches_per_run_validation(spark, readings):
    gate = Q.quality_gate(spark, readings, list(Q.DEFAULT_RULES), "2025-03-04 00:00:00", "2025-03-07 00:00:00")
    for row in gate.collect():
        per_run = Q.validate(Q.trailing_window(readings, row.run_ts), Q.DEFAULT_RULES).collect()
        assert row.in_scope == per_run[0].element_count
        assert row.rules_failed == sum(not r.success for r in per_run)


def test_full_day_of_maximum_rain_overflows_daily_total_but_counts_wet(spark):
    rows = [("D,XX", T(2025, 3, 1, h, 0, 0), "500.00") for h in range(24)]
    df = spark.createDataFrame(rows, "city string, record_ts timestamp, v string").select(
        "city", "record_ts", F.col("v").cast("decimal(6,2)").alias("rainfall_mm")
    )
    hourly = H.hourly_first_reading(df)
    with pytest.raises(Exception, match="overflows"):
        D.daily_totals(hourly).collect()
    counts = D.dry_wet_days(D.daily_sums(hourly), spark.createDataFrame([("D,XX",)], "city string"))
    assert counts.first().wet_days == 1


@pytest.mark.parametrize(
    "row",
    [
        ("E,XX", T(2025, 3, 1), None),
        ("X" * 65, T(2025, 3, 1), 1.0),
        ("E,XX", T(2025, 3, 1), 10000.0),
        (None, T(2025, 3, 1), 1.0),
    ],
)
def test_schema_check_rejects_bad_batches(spark, row):
    df = spark.createDataFrame([row], "city string, record_ts timestamp, rainfall_mm double")
    with pytest.raises(I.SchemaViolation):
        I.enforce_schema(df)


def test_schema_check_rejects_empty_batch(spark):
    with pytest.raises(I.EmptyBatch):
        I.enforce_schema(spark.createDataFrame([], "city string, record_ts timestamp, rainfall_mm double"))


def test_small_user_operators(spark, readings):
    import datetime as _dt

    assert [r.city for r in D.list_stations(readings).collect()] == ["A,XX", "B,YY", "C,ZZ"]
    assert D.filter_station(readings, "a,xx").count() == 0
    assert D.filter_station(readings, "A,XX").count() == 7
    start, end = H.default_range("2025-03-31 08:00:00")
    assert (start, end) == (_dt.date(2025, 3, 1), _dt.date(2025, 3, 31))
    in_range = H.filter_date_range(H.hourly_first_reading(readings), as_of="2025-03-31 08:00:00")
    assert in_range.count() == 8
    labelled = D.hour_intervals(H.hourly_for_day(readings, "2025-03-01").where("city = 'A,XX'"))
    assert sorted((r.start_hour, r.end_hour) for r in labelled.collect()) == [(22, 23), (23, 0)]
    shown = spark.createDataFrame([("1.5",), (None,)], "x string").select(
        D.amount_display(F.col("x").cast("decimal(6,2)"))
    )
    assert [r[0] for r in shown.collect()] == ["1.50", "–"]
    results = Q.validate(Q.trailing_window(readings, "2025-03-06 07:00:01"), Q.DEFAULT_RULES)
    assert Q.gate_decision(results).first().success is True
    results = Q.validate(Q.trailing_window(readings, "2025-03-05 12:00:00"), Q.DEFAULT_RULES)
    assert Q.gate_decision(results).first().success is False


def test_gap_fill_keeps_totals_and_gives_every_day(spark, mid_dir):
    from pluvio.jobs import analytics as A

    filled = A.fill_missing_days(spark, mid_dir, "2026-12-01", "2026-12-31")
    per_city = {r.city: (r.n, r.s) for r in filled.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_mm").alias("s")).collect()}
    unfilled = {r.city: float(r.s) for r in A.daily_totals(spark, mid_dir, "2026-12-01", "2026-12-31")
                .groupBy("city").agg(F.sum("total_mm").alias("s")).collect()}
    stations = {r.city for r in spark.read.parquet(f"{mid_dir}/readings.parquet").select("city").distinct().collect()}
    assert set(per_city) == stations
    for city, (n, s) in per_city.items():
        assert n == 31
        assert abs(s - unfilled.get(city, 0.0)) < 1e-6


def test_inventory_names(spark, arrivals, readings):
    assert I.dedup_readings(arrivals).count() == 11
    assert I.new_readings(arrivals, readings).count() == 0
    with pytest.raises(I.EmptyBatch):
        I.require_rows(arrivals.limit(0))
    results = Q.validate_readings(readings, list(Q.DEFAULT_RULES), "2025-03-05 12:00:00")
    assert {r.rule_id: r.unexpected_count for r in results.collect()}[4] == 2
