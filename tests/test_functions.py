"""Column expressions: rounding, formats, hour labels and record parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pluvio.functions import (
    PARSED_BODY,
    amount_text,
    calendar,
    chart_ceiling,
    checked_amount,
    interval_end_hour,
    interval_start_hour,
    landed_fields,
    landed_reason,
    round2_exact_binary,
    round2_half_away,
    with_parsed,
)


def _round_all(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    return [r[0] for r in df.select(round2_exact_binary("x")).collect()]


def test_exact_binary_rounding_matches_python_on_ties(spark):
    values = [2.675, 0.125, 0.005, 0.015, 1.005, 0.375, -2.675, -0.125, 123.455, 1.151, 0.0, 2.0]
    assert _round_all(spark, values) == [round(v, 2) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-2_000_000, max_value=2_000_000), min_size=1, max_size=200))
def test_exact_binary_rounding_matches_python_on_three_decimals(spark, millis):
    values = [m / 1000 for m in millis]
    assert _round_all(spark, values) == [round(v, 2) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=-1e4, max_value=1e4, allow_nan=False), min_size=1, max_size=100))
def test_exact_binary_rounding_matches_python_on_any_double(spark, values):
    assert _round_all(spark, values) == [round(v, 2) for v in values]


def test_half_away_rounding_uses_decimal_text(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (-0.125,), (0.351872,)], "x double")
    got = [r[0] for r in df.select(round2_half_away("x")).collect()]
    assert got == [2.68, 0.13, -0.13, 0.35]


def test_amount_text_has_two_decimals_and_no_separator(spark):
    df = spark.createDataFrame([("0",), ("-1.25",), ("2500",), ("1234567.5",)], "x string")
    got = [r[0] for r in df.select(amount_text(F.col("x").cast("decimal(18,2)"))).collect()]
    assert got == ["0.00", "-1.25", "2500.00", "1234567.50"]


def test_chart_ceiling_counts_zero_peak_as_one(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (-1.0,)], "p double")
    got = [round(r[0], 9) for r in df.select(chart_ceiling("p")).collect()]
    assert got == [1.1, 2.2, -1.1]


def test_interval_labels_wrap_at_midnight(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 1, 0, 0),), (dt.datetime(2025, 3, 1, 23, 0),)], "h timestamp"
    )
    got = df.select(interval_start_hour("h"), interval_end_hour("h")).collect()
    assert [tuple(r) for r in got] == [(23, 0), (22, 23)]


def test_calendar_is_closed_and_empty_when_reversed(spark):
    row = spark.range(1).select(
        F.size(calendar(F.lit("2025-03-01").cast("date"), F.lit("2025-03-04").cast("date"))),
        F.size(calendar(F.lit("2025-03-04").cast("date"), F.lit("2025-03-01").cast("date"))),
    ).first()
    assert tuple(row) == (4, 0)


def test_checked_amount_raises_on_overflow(spark):
    ok = spark.createDataFrame([("9999.99",)], "t string").select(
        checked_amount(F.col("t").cast("decimal(16,2)"), "total")
    )
    assert str(ok.first()[0]) == "9999.99"
    bad = spark.createDataFrame([("12000.00",)], "t string").select(
        checked_amount(F.col("t").cast("decimal(16,2)"), "total")
    )
    with pytest.raises(Exception, match="overflows"):
        bad.collect()


# Bodies made up for the test: both record shapes and the broken kinds.
BODIES = [
    ('{"city": "Quillmoor,IE", "record_ts": "2025-02-06 07:30:00+00:00", "rainfall_mm": 0.25}',
     (True, "current", "Quillmoor,IE", dt.datetime(2025, 2, 6, 7, 30), 0.25, None)),
    ('{\n  "city": "Quillmoor",\n  "timestamp": 1738749750,\n  "datetime_iso": "2025-02-05T10:02:30Z",\n'
     '  "rainfall_mm": 1.23456\n}',
     (True, "legacy", "Quillmoor", dt.datetime(2025, 2, 5, 10, 2, 30), 1.23456, None)),
    ('{"city": "A,XX", "record_ts": "2025-0', (False, None, None, None, None, "not_json")),
    ("[1, 2]", (False, None, None, None, None, "not_json")),
    ('{"city": null, "record_ts": "2025-03-01 00:00:00+00:00", "rainfall_mm": 1}',
     (True, "current", None, dt.datetime(2025, 3, 1), 1.0, "null_city")),
    ('{"city": "A,XX", "rainfall_mm": 1}', (True, "current", "A,XX", None, 1.0, "null_time")),
    ('{"city": "A,XX", "record_ts": "2025-03-01 00:00:00+00:00", "rainfall_mm": "1.5"}',
     (True, "current", "A,XX", dt.datetime(2025, 3, 1), None, "null_rainfall")),
    ('{"city": "' + "X" * 65 + '", "record_ts": "2025-03-01 00:00:00+00:00", "rainfall_mm": 1}',
     (True, "current", "X" * 65, dt.datetime(2025, 3, 1), 1.0, "city_too_long")),
    ('{"city": "A,XX", "record_ts": "2025-03-01 00:00:00+00:00", "rainfall_mm": 12345.67}',
     (True, "current", "A,XX", dt.datetime(2025, 3, 1), 12345.67, "overflow")),
    ('{"city": "A,XX", "record_ts": "2025-03-01 00:00:00+00:00", "rainfall_mm": 9999.994}',
     (True, "current", "A,XX", dt.datetime(2025, 3, 1), 9999.994, None)),
]


def test_landed_record_parsing(spark):
    df = with_parsed(spark.createDataFrame([(b,) for b, _ in BODIES], "body string"))
    f = landed_fields(F.col(PARSED_BODY))
    cols = [f[k].alias(k) for k in ("parsed", "shape", "city", "record_ts", "rainfall_mm")]
    parsed = df.select(*cols)
    got = parsed.select("*", landed_reason("parsed", "city", "record_ts", "rainfall_mm").alias("r"))
    assert [tuple(r) for r in got.collect()] == [want for _, want in BODIES]
