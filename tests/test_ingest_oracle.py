"""Each landing-zone job equals its DuckDB statement on the bundled tables."""

from __future__ import annotations

import pytest

from pluvio.jobs import ingest as J
from tests.oracle import assert_matches

CASES = [
    (J.read_raw_zone, J.READ_RAW_ZONE_SQL),
    (J.quarantine_raw_records, J.QUARANTINE_RAW_RECORDS_SQL),
    (J.raw_name_collisions, J.RAW_NAME_COLLISIONS_SQL),
    (J.enforce_schema, J.ENFORCE_SCHEMA_SQL),
    (J.dedup_readings, J.DEDUP_READINGS_SQL),
    (J.new_readings, J.NEW_READINGS_SQL),
    (J.duplicate_key_conflicts, J.DUPLICATE_KEY_CONFLICTS_SQL),
    (J.load_raw_zone, J.LOAD_RAW_ZONE_SQL),
    (J.append_readings, J.APPEND_READINGS_SQL),
    (J.rebuild_readings_from_zone, J.REBUILD_READINGS_FROM_ZONE_SQL),
    (J.landing_stragglers, J.LANDING_STRAGGLERS_SQL),
    (J.reconcile_raw_zone, J.RECONCILE_RAW_ZONE_SQL),
    (J.merge_legacy_history, J.MERGE_LEGACY_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches(job(spark, tables_dir), tables_dir, sql)
