"""Validation, publication and audit jobs equal their DuckDB statements."""

from __future__ import annotations

from functools import partial

import pytest

from pluvio.jobs import analytics as A
from pluvio.jobs import audits as U
from pluvio.jobs import dashboard as B
from pluvio.jobs import quality as Q
from tests.oracle import assert_matches

AS_OF = "2026-12-30 12:00:00"

CASES = [
    (partial(Q.trailing_window, as_of=AS_OF), Q.TRAILING_WINDOW_SQL),
    (Q.check_not_null, Q.CHECK_NOT_NULL_SQL),
    (Q.check_between, Q.CHECK_BETWEEN_SQL),
    (Q.check_not_before, Q.CHECK_NOT_BEFORE_SQL),
    (partial(Q.validate_readings, as_of=AS_OF), Q.VALIDATE_READINGS_SQL),
    (partial(Q.quality_gate, first_run="2026-12-01", last_run="2026-12-31"), Q.QUALITY_GATE_SQL),
    (Q.quarantine_failed_readings, Q.QUARANTINE_FAILED_READINGS_SQL),
    (Q.repair_bad_readings, Q.REPAIR_BAD_READINGS_SQL),
    (Q.rule_violations_by_day, Q.RULE_VIOLATIONS_BY_DAY_SQL),
    (partial(Q.validate_recent_readings, as_of=AS_OF), Q.VALIDATE_RECENT_READINGS_SQL),
    (partial(Q.publish_hourly, as_of=AS_OF), Q.PUBLISH_HOURLY_SQL),
    (Q.refresh_hourly, Q.REFRESH_HOURLY_SQL),
    (partial(Q.refresh_hourly_by_day, since="2026-12-30"), Q.REFRESH_HOURLY_BY_DAY_SQL),
    (partial(Q.hourly_revisions, since="2026-12-30"), Q.HOURLY_REVISIONS_SQL),
    (partial(Q.pending_refresh_days, last_publish="2026-12-29 12:00:00"), Q.PENDING_REFRESH_DAYS_SQL),
    (U.station_table, U.STATION_TABLE_SQL),
    (U.station_coverage, U.STATION_COVERAGE_SQL),
    (U.ingestion_lag, U.INGESTION_LAG_SQL),
    (U.reading_gaps, U.READING_GAPS_SQL),
    (U.orphan_readings, U.ORPHAN_READINGS_SQL),
    (U.legacy_station_keys, U.LEGACY_STATION_KEYS_SQL),
    (partial(U.stale_stations, as_of="2026-12-31"), U.STALE_STATIONS_SQL),
    (partial(A.daily_rainfall_report_csv, start="2026-12-01", end="2026-12-31"), A.DAILY_RAINFALL_REPORT_CSV_SQL),
    (B.list_stations, B.LIST_STATIONS_SQL),
    (partial(B.station_dashboard, city="Ostravel,NO", as_of=AS_OF), B.STATION_DASHBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[getattr(c[0], "func", c[0]).__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches(job(spark, tables_dir), tables_dir, sql)


def test_gate_covers_the_runs_of_the_last_30_days_by_default(spark, small_dir):
    runs = Q.quality_gate(spark, small_dir)
    assert runs.count() == 30 * 24 + 1
