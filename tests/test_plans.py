"""Physical plans: pushed filters, pruned columns, partial aggregation, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from pluvio.jobs import analytics, approx, audits, quality
from pluvio.jobs import api as api_jobs
from pluvio.jobs import ingest as ingest_jobs


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_date_range_reaches_the_scan(spark, small_dir):
    text = plan(analytics.daily_totals(spark, small_dir, "2026-12-01", "2026-12-31"))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(record_ts,2026-12-01 00:00:00" in p for p in pushed)
    assert any("LessThan(record_ts,2027-01-01 00:00:00" in p for p in pushed)
    read_schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schemas
    for line in read_schemas:
        assert "ingestion_ts" not in line and " id:" not in line


def test_hourly_values_are_reduced_before_the_shuffle(spark, small_dir):
    text = plan(analytics.hourly_first_reading(spark, small_dir))
    assert "partial_min_by" in text
    assert "Window" not in text and "Sort " not in text


def test_validation_is_one_pass(spark, small_dir):
    text = plan(quality.validate_readings(spark, small_dir, "2026-12-30 12:00:00"))
    scans = [line for line in text.splitlines() if re.match(r"^\(\d+\) Scan parquet", line)]
    assert len(scans) == 1


JOBS = [
    analytics.daily_totals, analytics.fill_missing_days, analytics.period_total,
    analytics.dry_wet_days, analytics.rain_spells, analytics.rolling_24h_rainfall,
    analytics.year_over_year_totals, analytics.daily_peak_hour, analytics.live_rain_panel,
    ingest_jobs.read_raw_zone, ingest_jobs.dedup_readings, ingest_jobs.new_readings,
    ingest_jobs.duplicate_key_conflicts, ingest_jobs.enforce_schema,
    quality.quality_gate, quality.hourly_revisions, quality.refresh_hourly_by_day,
    audits.reading_gaps, audits.stale_stations, api_jobs.parse_observations,
    api_jobs.legacy_records, approx.approx_hourly_quantiles, approx.approx_heavy_stations,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_on_executors(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text
