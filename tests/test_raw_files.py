"""Raw JSON files of both record shapes, one object per file, read back and loaded."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from pluvio.operators import daily as D
from pluvio.operators import hourly as H
from pluvio.plans.load import event_spans, load_raw_zone
from pluvio.plans.store import TableStore
from pluvio.sources import raw_zone as Z

UTC = dt.timezone.utc

# Made up for the test: legacy records (bare city, epoch, unrounded value) and
# current ones (city with country, offset text), as landed files.
LEGACY = [
    ("2025-02-03 04:15:00", 0.0),
    ("2025-02-05 10:02:30", 1.23456),
    ("2025-02-05 10:44:10", 0.9),
    ("2025-02-05 11:00:00", 0.1251),
]
CURRENT = [
    ("2025-02-06 00:00:00", 3.5),
    ("2025-02-06 00:59:59", 4.0),
    ("2025-02-06 07:30:00", 0.25),
    ("2025-02-08 23:10:00", 0.0),
    ("2025-02-08 23:50:00", 6.0),
]


def write_files(folder):
    folder.mkdir()
    for text, mm in LEGACY:
        ts = dt.datetime.fromisoformat(text).replace(tzinfo=UTC)
        epoch = int(ts.timestamp())
        body = {"city": "Quillmoor", "timestamp": epoch,
                "datetime_iso": ts.strftime("%Y-%m-%dT%H:%M:%SZ"), "rainfall_mm": mm}
        (folder / f"quillmoor_{epoch}.json").write_text(json.dumps(body, indent=2))
    for text, mm in CURRENT:
        ts = dt.datetime.fromisoformat(text).replace(tzinfo=UTC)
        body = {"city": "Quillmoor,IE", "record_ts": f"{text}+00:00", "rainfall_mm": mm}
        (folder / f"quillmoor_{int(ts.timestamp())}.json").write_text(json.dumps(body, indent=2))


def test_both_shapes_load_and_give_expected_days(spark, tmp_path):
    write_files(tmp_path / "raw")
    records = Z.read_raw_zone(spark, str(tmp_path / "raw"), multiline=True)
    assert records.count() == 9
    assert records.where("record_ts IS NULL OR city IS NULL").count() == 0
    assert {r.shape for r in records.collect()} == {"legacy", "current"}
    readings = records.select(
        "city", "record_ts", F.round("rainfall_mm", 2).cast("decimal(6,2)").alias("rainfall_mm")
    )
    hourly = H.hourly_first_reading(readings)
    per_city = {r.city: r["count"] for r in hourly.groupBy("city").count().collect()}
    assert per_city == {"Quillmoor": 3, "Quillmoor,IE": 3}
    daily = D.daily_totals(H.hourly_for_range(readings, "2025-02-03", "2025-02-08"))
    got = {(r.city, r.day.isoformat()): r.total_mm for r in daily.collect()}
    assert got == {
        ("Quillmoor", "2025-02-03"): Decimal("0.00"),
        ("Quillmoor", "2025-02-05"): Decimal("1.36"),
        ("Quillmoor,IE", "2025-02-06"): Decimal("3.75"),
        ("Quillmoor,IE", "2025-02-08"): Decimal("0.00"),
    }
    stations = D.station_keys(readings)
    counts = {r.city: (r.dry_days, r.wet_days)
              for r in D.dry_wet_days(D.daily_sums(H.hourly_for_range(readings, "2025-02-03", "2025-02-08")),
                                      stations).collect()}
    assert counts == {"Quillmoor": (1, 1), "Quillmoor,IE": (1, 1)}
    latest = {r.city: r.latest_mm for r in D.latest_reading(readings).collect()}
    assert latest == {"Quillmoor": Decimal("0.13"), "Quillmoor,IE": Decimal("6.00")}


def test_json_lines_zone_round_trip(spark, tmp_path):
    rows = [("a_1.json", "A,XX", dt.datetime(2025, 3, 1, 0, 0, 5), 0.25),
            ("a_2.json", "A,XX", dt.datetime(2025, 4, 1, 0, 0, 5), 1.5)]
    df = spark.createDataFrame(rows, "raw_name string, city string, record_ts timestamp, rainfall_mm double")
    Z.write_raw_zone(df, str(tmp_path / "zone"))
    back = {r.raw_name: r for r in Z.read_raw_zone(spark, str(tmp_path / "zone")).collect()}
    assert back["a_1.json"].record_ts == dt.datetime(2025, 3, 1, 0, 0, 5)
    assert back["a_2.json"].rainfall_mm == 1.5
    text = {r.raw_name: r.record_ts for r in Z.read_back(spark, str(tmp_path / "zone")).collect()}
    assert text["a_1.json"] == "2025-03-01 00:00:05+00:00"


def test_the_loader_reads_the_written_zone(spark, tmp_path):
    rows = [("a_1.json", "A,XX", dt.datetime(2025, 3, 1, 0, 0, 5), 0.25),
            ("a_2.json", "A,XX", dt.datetime(2025, 4, 1, 0, 0, 5), 1.5)]
    df = spark.createDataFrame(rows, "raw_name string, city string, record_ts timestamp, rainfall_mm double")
    Z.write_raw_zone(df, str(tmp_path / "zone"))
    store = TableStore(spark, str(tmp_path / "store"))
    assert load_raw_zone(store, Z.landed_files(spark, str(tmp_path / "zone"))).inserted == 2
    assert {(r.record_ts, str(r.rainfall_mm)) for r in store.readings().collect()} == {
        (rows[0][2], "0.25"), (rows[1][2], "1.50")}


def test_old_records_open_only_their_own_months(spark):
    months = [(dt.datetime(2025, m, 3),) for m in (1, 2, 11, 12)] + [(None,)]
    rows = spark.createDataFrame(months, "record_ts timestamp")
    assert event_spans(rows, "month") == [(months[0][0], months[1][0]), (months[2][0], months[3][0])]
    assert event_spans(rows.limit(0), "month") == []


def test_daily_report_writes_one_sorted_csv_per_station(spark, small_dir, tmp_path):
    import csv
    import glob
    import os
    import urllib.parse

    from pluvio.jobs import analytics

    out = str(tmp_path / "csv")
    summary = {r.city: r for r in analytics.daily_rainfall_report(
        spark, small_dir, "2026-12-01", "2026-12-31", csv_dir=out).collect()}
    folders = glob.glob(os.path.join(out, "city=*"))
    assert len(folders) == len(summary)
    for folder in folders:
        city = urllib.parse.unquote(os.path.basename(folder)[len("city="):])
        files = [f for f in glob.glob(os.path.join(folder, "*.csv"))]
        assert len(files) == 1
        with open(files[0], newline="") as fh:
            rows = list(csv.reader(fh))
        assert rows[0] == ["day", "total_mm"]
        days = [r[0] for r in rows[1:]]
        assert days == sorted(days) and len(days) == 31 == summary[city].days
        assert abs(sum(float(r[1]) for r in rows[1:]) - summary[city].total_mm) < 1e-6
