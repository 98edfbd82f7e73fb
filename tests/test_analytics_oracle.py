"""Each analytics job equals its DuckDB statement on the bundled tables."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest
from pyspark.sql import functions as F

from pluvio.jobs import analytics as A
from tests.oracle import assert_matches

MONTH = {"start": "2026-12-01", "end": "2026-12-31"}

CASES = [
    (A.hourly_first_reading, A.HOURLY_FIRST_READING_SQL, False),
    (partial(A.daily_totals, **MONTH), A.DAILY_TOTALS_SQL, True),
    (partial(A.fill_missing_days, **MONTH), A.FILL_MISSING_DAYS_SQL, False),
    (partial(A.period_total, **MONTH), A.PERIOD_TOTAL_SQL, False),
    (partial(A.dry_wet_days, **MONTH), A.DRY_WET_DAYS_SQL, False),
    (partial(A.dry_wet_breakdown, **MONTH), A.DRY_WET_BREAKDOWN_SQL, False),
    (partial(A.series_peak, day="2026-12-30"), A.SERIES_PEAK_SQL, False),
    (partial(A.station_rain_ranking, **MONTH), A.STATION_RAIN_RANKING_SQL, True),
    (A.daily_peak_hour, A.DAILY_PEAK_HOUR_SQL, False),
    (partial(A.year_over_year_totals, **MONTH), A.YEAR_OVER_YEAR_TOTALS_SQL, False),
    (A.monthly_totals, A.MONTHLY_TOTALS_SQL, False),
    (A.rain_spells, A.RAIN_SPELLS_SQL, False),
    (A.rolling_24h_rainfall, A.ROLLING_24H_RAINFALL_SQL, False),
    (A.hour_of_day_profile, A.HOUR_OF_DAY_PROFILE_SQL, False),
    (partial(A.hourly_day_profile, day="2026-12-30"), A.HOURLY_DAY_PROFILE_SQL, True),
    (A.live_rain_panel, A.LIVE_RAIN_PANEL_SQL, True),
    (partial(A.daily_rainfall_report, **MONTH), A.DAILY_RAINFALL_REPORT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[getattr(c[0], "func", c[0]).__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    assert_matches(job(spark, tables_dir), tables_dir, sql, ordered=ordered)


def test_reports_cover_the_last_30_days_by_default(spark, small_dir):
    today = dt.datetime.now(dt.timezone.utc).date()
    span = A.fill_missing_days(spark, small_dir).agg(F.min("day"), F.max("day")).first()
    assert span[1] - span[0] == dt.timedelta(days=30)
    assert abs(span[1] - today) <= dt.timedelta(days=1)  # midnight may pass in between
    span = A.fill_missing_days(spark, small_dir, end="2026-12-31").agg(F.min("day"), F.max("day")).first()
    assert tuple(span) == (dt.date(2026, 12, 1), dt.date(2026, 12, 31))
    assert A.hourly_day_profile(spark, small_dir).columns[0] == "city"
