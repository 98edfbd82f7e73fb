"""Districts of gauges and the storms that crossed them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pluvio.jobs import network
from pluvio.operators import storms
from pluvio.operators.hourly import hourly_first_reading
from tests.oracle import assert_matches

PLACES = "city string, latitude double, longitude double"
READINGS = "city string, record_ts timestamp, rainfall_mm decimal(6,2)"


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_storms_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches(network.storm_events(spark, tables_dir), tables_dir, network.STORM_EVENTS_SQL)


def districts(spark, tmp_path, rows):
    stations = spark.createDataFrame(rows, PLACES)
    return dict(map(tuple, storms.gauge_districts(stations, str(tmp_path / "districts")).collect()))


def test_a_long_chain_is_one_district(spark, tmp_path):
    # Some 22 km from one to the next, with names out of order along the chain.
    chain = [(f"S{(i * 7) % 20:02d},XX", 10 + i * 0.2, 20.0) for i in range(20)]
    assert set(districts(spark, tmp_path, chain).values()) == {"S00,XX"}


def test_districts_cross_the_date_line_and_the_pole(spark, tmp_path):
    found = districts(
        spark,
        tmp_path,
        [
            ("West,XX", 5.0, 179.95), ("East,XX", 5.0, -179.95),
            ("Pole A,XX", 89.9, 0.0), ("Pole B,XX", 89.9, 180.0),
            ("Lone,XX", 40.0, 40.0), ("Lost,XX", None, 40.0),
        ],
    )
    assert found == {
        "West,XX": "East,XX", "East,XX": "East,XX", "Pole A,XX": "Pole A,XX", "Pole B,XX": "Pole A,XX", "Lone,XX": "Lone,XX",
    }


def test_no_stations_give_no_districts_and_no_storms(spark, tmp_path):
    none = storms.gauge_districts(spark.createDataFrame([], PLACES), str(tmp_path / "none"))
    assert storms.storm_events(hourly_first_reading(spark.createDataFrame([], READINGS)), none).collect() == []


def test_unknown_hours_end_a_storm_but_do_not_count_as_dry(spark):
    def at(city, hour, mm, minute=0):
        return city, dt.datetime(2026, 5, 1, hour, minute, tzinfo=dt.timezone.utc), Decimal(mm)

    readings = [
        at("A", 1, "2.00"), at("B", 1, "0.00"), at("B", 1, "9.00", 30),  # half are wet; the later reading is no value
        at("A", 2, "4.00"), at("B", 2, "900.00"),  # B does not know this hour
        at("A", 3, "-1.00"),  # nobody knows this hour
        at("B", 4, "1.00"),
        at("A", 5, "0.00"), at("B", 5, "0.00"),
    ]
    both = spark.createDataFrame([("A", "A"), ("B", "A")], "city string, district string")
    hourly = hourly_first_reading(spark.createDataFrame(readings, READINGS))
    found = storms.storm_events(hourly, both).orderBy("start_ts")
    found = found.select(F.hour("start_ts"), F.hour("end_ts"), "wet_cities", "mean_mm", "peak_mm")
    assert [tuple(row) for row in found.collect()] == [
        (1, 2, 1, 5.0, Decimal("4.00")),
        (4, 4, 1, 1.0, Decimal("1.00")),
    ]
