"""Validation, gating and publication jobs.

A run time ``as_of`` is UTC and defaults to now; what was loaded "since" a time
is by default what was loaded in the day before now.  The statements beside the
jobs are for runs at the end of December 2026.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions import instant, utc_day

from pluvio.operators import hourly as H
from pluvio.operators import quality as Q
from pluvio.plans import repair
from pluvio.plans.publish import publish_if_valid, refresh_days_since, store_run
from pluvio.plans.store import TableStore
from pluvio.session import run_folder
from pluvio.sources import tables as T


def _rules(spark: SparkSession, tables_dir: str) -> list[Q.Rule]:
    return Q.load_rules(T.rule_suite(spark, tables_dir))


def _run_time(as_of) -> str | dt.datetime:
    return as_of or dt.datetime.now(dt.timezone.utc)


def _days_before(as_of, days: int) -> dt.datetime:
    run = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    return (run if run.tzinfo else run.replace(tzinfo=dt.timezone.utc)) - dt.timedelta(days=days)


def trailing_window(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Readings a validation run at ``as_of`` checks (last 24 h, no upper bound)."""
    return Q.trailing_window(T.readings(spark, tables_dir), _run_time(as_of))


TRAILING_WINDOW_SQL = """
SELECT id, city, timezone('UTC', record_ts) AS record_ts, rainfall_mm,
       timezone('UTC', ingestion_ts) AS ingestion_ts
FROM readings WHERE record_ts >= TIMESTAMPTZ '2026-12-29 12:00:00+00'
"""


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station key, event time and rain value never null, over the whole table."""
    return Q.check_not_null(T.readings(spark, tables_dir))


CHECK_NOT_NULL_SQL = """
SELECT column_name, element_count, unexpected_count,
       CASE WHEN element_count > 0 THEN unexpected_count * 100.0 / element_count END AS unexpected_percent,
       unexpected_count = 0 AS success
FROM (
  SELECT 'city' AS column_name, count(*) AS element_count, count(*) - count(city) AS unexpected_count FROM readings
  UNION ALL
  SELECT 'record_ts', count(*), count(*) - count(record_ts) FROM readings
  UNION ALL
  SELECT 'rainfall_mm', count(*), count(*) - count(rainfall_mm) FROM readings)
"""


def check_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rain value within 0-500 mm (bounds included), over the whole table."""
    return Q.check_between(T.readings(spark, tables_dir))


CHECK_BETWEEN_SQL = """
SELECT 'rainfall_mm' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE rainfall_mm < 0 OR rainfall_mm > 500) AS unexpected_count,
       CASE WHEN count(rainfall_mm) > 0
            THEN count(*) FILTER (WHERE rainfall_mm < 0 OR rainfall_mm > 500) * 100.0 / count(rainfall_mm) END
         AS unexpected_percent,
       count(*) FILTER (WHERE rainfall_mm < 0 OR rainfall_mm > 500) = 0 AS success
FROM readings
"""


def check_not_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No reading dated before 2025-01-01, over the whole table."""
    return Q.check_not_before(T.readings(spark, tables_dir))


CHECK_NOT_BEFORE_SQL = """
SELECT 'record_ts' AS column_name, count(*) AS element_count,
       count(*) FILTER (WHERE record_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS unexpected_count,
       CASE WHEN count(record_ts) > 0
            THEN count(*) FILTER (WHERE record_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00') * 100.0
                 / count(record_ts) END AS unexpected_percent,
       count(*) FILTER (WHERE record_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00') = 0 AS success
FROM readings
"""


def validate_readings(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The whole rule suite on the last day of readings: one row per rule."""
    scope = Q.trailing_window(T.readings(spark, tables_dir), _run_time(as_of))
    return Q.validate(scope, _rules(spark, tables_dir))


VALIDATE_READINGS_SQL = """
WITH s AS (SELECT * FROM readings WHERE record_ts >= TIMESTAMPTZ '2026-12-29 12:00:00+00'),
c AS (
  SELECT 1 AS rule_id, 'not_null' AS rule_type, 'city' AS column_name,
         count(*) AS n, count(*) - count(city) AS bad, count(*) AS div FROM s
  UNION ALL SELECT 2, 'not_null', 'record_ts', count(*), count(*) - count(record_ts), count(*) FROM s
  UNION ALL SELECT 3, 'between', 'record_ts', count(*),
         count(*) FILTER (WHERE record_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'), count(record_ts) FROM s
  UNION ALL SELECT 4, 'between', 'rainfall_mm', count(*),
         count(*) FILTER (WHERE rainfall_mm < 0 OR rainfall_mm > 500), count(rainfall_mm) FROM s
  UNION ALL SELECT 5, 'not_null', 'rainfall_mm', count(*), count(*) - count(rainfall_mm), count(*) FROM s)
SELECT CAST(rule_id AS INTEGER) AS rule_id, rule_type, column_name, n AS element_count, bad AS unexpected_count,
       CASE WHEN div > 0 THEN bad * 100.0 / div END AS unexpected_percent, bad = 0 AS success
FROM c
"""


def quality_gate(
    spark: SparkSession, tables_dir: str, first_run=None, last_run=None
) -> DataFrame:
    """Gate decision for every hourly run time from ``first_run`` to ``last_run``.

    By default these are the runs of the last 30 days, at full hours.
    """
    last_run = last_run or _run_time(None).replace(minute=0, second=0, microsecond=0)
    first_run = first_run or _days_before(last_run, 30)
    return Q.quality_gate(
        spark, T.readings(spark, tables_dir), _rules(spark, tables_dir), first_run, last_run
    )


QUALITY_GATE_SQL = """
WITH runs AS (
  SELECT r AS run_ts FROM range(TIMESTAMP '2026-12-01 00:00:00', TIMESTAMP '2026-12-31 01:00:00',
                                INTERVAL 1 HOUR) t(r)),
rd AS (SELECT city, timezone('UTC', record_ts) AS ts, rainfall_mm FROM readings),
per AS (
  SELECT run_ts, count(ts) AS in_scope,
         count(*) FILTER (WHERE city IS NULL AND ts IS NOT NULL) AS b1,
         count(*) FILTER (WHERE ts < TIMESTAMP '2025-01-01') AS b3,
         count(*) FILTER (WHERE rainfall_mm < 0 OR rainfall_mm > 500) AS b4,
         count(*) FILTER (WHERE rainfall_mm IS NULL AND ts IS NOT NULL) AS b5
  FROM runs LEFT JOIN rd ON rd.ts >= runs.run_ts - INTERVAL 24 HOURS
  GROUP BY 1)
SELECT run_ts, CAST(in_scope AS BIGINT) AS in_scope,
       CAST((b1 > 0)::INT + (b3 > 0)::INT + (b4 > 0)::INT + (b5 > 0)::INT AS INTEGER) AS rules_failed,
       (b1 + b3 + b4 + b5) = 0 AS success
FROM per
"""


def quarantine_failed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading breaking a rule, with the rules it breaks.

    The rows are written to a quarantine table of the run's store; readings
    keep them.
    """
    rows = Q.quarantine_failed_readings(T.readings(spark, tables_dir), _rules(spark, tables_dir))
    store = TableStore(spark, run_folder(spark, "quarantine-readings"))
    store.quarantine(rows, "failed_readings")
    return spark.read.parquet(f"{store.path('quarantine')}/failed_readings")


QUARANTINE_FAILED_READINGS_SQL = """
WITH f AS (
  SELECT id, city, timezone('UTC', record_ts) AS record_ts, rainfall_mm,
         list_filter([CASE WHEN city IS NULL THEN 1 END,
                      CASE WHEN record_ts IS NULL THEN 2 END,
                      CASE WHEN record_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 3 END,
                      CASE WHEN rainfall_mm < 0 OR rainfall_mm > 500 THEN 4 END,
                      CASE WHEN rainfall_mm IS NULL THEN 5 END], lambda x: x IS NOT NULL) AS failed_rules
  FROM readings)
SELECT id, city, record_ts, rainfall_mm, CAST(failed_rules AS INTEGER[]) AS failed_rules
FROM f WHERE len(failed_rules) > 0
"""


def repair_bad_readings(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Move readings that break a rule to quarantine; the hourly values that this corrects."""
    store = TableStore(spark, store_dir or run_folder(spark, "repair-readings"), T.readings(spark, tables_dir))
    return repair.repair_bad_readings(store, _rules(spark, tables_dir))


REPAIR_BAD_READINGS_SQL = """
WITH r AS (SELECT id, city, timezone('UTC', record_ts) AS ts, rainfall_mm,
                  city IS NULL OR rainfall_mm IS NULL OR record_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
                    OR rainfall_mm < 0 OR rainfall_mm > 500 AS bad
           FROM readings WHERE record_ts IS NOT NULL)
SELECT city, date_trunc('hour', ts) AS hour_ts, (arg_min({'v': rainfall_mm}, (ts, id))).v AS old_mm,
       (arg_min({'v': rainfall_mm}, (ts, id)) FILTER (WHERE NOT bad)).v AS new_mm,
       count(*) FILTER (WHERE bad) AS removed
FROM r GROUP BY 1, 2 HAVING arg_min(bad, (ts, id))
"""


def rule_violations_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range-rule violations per event day across the whole history."""
    return Q.rule_violations_by_day(T.readings(spark, tables_dir))


RULE_VIOLATIONS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', record_ts) AS DATE) AS day, count(*) AS n_readings,
       count(*) FILTER (WHERE rainfall_mm < 0) AS below_zero,
       count(*) FILTER (WHERE rainfall_mm > 500) AS above_500,
       count(*) FILTER (WHERE record_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS before_bound
FROM readings WHERE record_ts IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE rainfall_mm < 0 OR rainfall_mm > 500
                        OR record_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00') > 0
"""


def store_validation_results(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Validate at ``as_of`` and append the per-rule results to a results store."""
    store = TableStore(spark, run_folder(spark, "validation-results"))
    store.ensure_tables()
    as_of = _run_time(as_of)
    results = validate_readings(spark, tables_dir, as_of)
    store.store_results(Q.stamp_results(results, as_of))
    return store.results().select("run_name", "run_ts", "rule_id", "success", "unexpected_count")


def validate_recent_readings(
    spark: SparkSession, tables_dir: str, as_of=None, store: TableStore | None = None
) -> DataFrame:
    """Validate the last day, store the per-rule results, and summarise the run.

    A failed run is stored like a passing one; the summary's ``success``
    tells the caller whether the hourly refresh may go ahead.
    """
    store = store or TableStore(spark, run_folder(spark, "validate-recent"))
    store.ensure_tables()
    as_of = _run_time(as_of)
    return store_run(store, validate_readings(spark, tables_dir, as_of), as_of)


VALIDATE_RECENT_READINGS_SQL = f"""
WITH r AS ({VALIDATE_READINGS_SQL})
SELECT 'rainfall_run_20261230' AS run_name, CAST(coalesce(max(element_count), 0) AS BIGINT) AS evaluated,
       CAST(count(*) FILTER (WHERE NOT success) AS INTEGER) AS rules_failed,
       count(*) FILTER (WHERE NOT success) = 0 AS success
FROM r
"""


def publish_hourly(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Recompute the hourly table and publish it only when validation at ``as_of`` passes.

    On a failed gate the previous version stays current (empty on a first
    run).  Returns the published table as readers see it.
    """
    store = TableStore(spark, run_folder(spark, "publish-hourly"), T.readings(spark, tables_dir))
    publish_if_valid(store, _rules(spark, tables_dir), _run_time(as_of))
    return store.hourly()


def refresh_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute and publish the hourly table from all readings; the published table."""
    store = TableStore(spark, run_folder(spark, "refresh-hourly"), T.readings(spark, tables_dir))
    store.publish_hourly(H.hourly_first_reading(store.readings()))
    return store.hourly()


def refresh_hourly_by_day(spark: SparkSession, tables_dir: str, since=None) -> DataFrame:
    """Publish the hourly table as of ``since``, then refresh the days loaded into since then.

    Returns the rows of the refreshed days, as readers of the table see them.
    """
    since = since or _days_before(_run_time(None), 1)
    readings = T.readings(spark, tables_dir)
    store = TableStore(spark, run_folder(spark, "refresh-by-day"), readings)
    store.publish_hourly(H.hourly_first_reading(readings.where(F.col("ingestion_ts") < instant(since))))
    refresh_days_since(store, since)
    days = H.touched_days(readings, since)
    return store.hourly().withColumn("day", utc_day("hour_ts")).join(days, "day", "left_semi").drop("day")


REFRESH_HOURLY_BY_DAY_SQL = """
WITH touched AS (
  SELECT DISTINCT CAST(timezone('UTC', record_ts) AS DATE) AS day FROM readings
  WHERE (ingestion_ts IS NULL OR ingestion_ts >= TIMESTAMPTZ '2026-12-30 00:00:00+00')
    AND record_ts IS NOT NULL)
SELECT city, date_trunc('hour', timezone('UTC', record_ts)) AS hour_ts,
       arg_min(rainfall_mm, record_ts) AS rainfall_mm
FROM readings
WHERE CAST(timezone('UTC', record_ts) AS DATE) IN (SELECT day FROM touched)
GROUP BY 1, 2
"""


def hourly_revisions(spark: SparkSession, tables_dir: str, since=None) -> DataFrame:
    """Hours whose trusted value changed because of readings loaded since ``since``."""
    return H.hourly_revisions(T.readings(spark, tables_dir), since or _days_before(_run_time(None), 1))


HOURLY_REVISIONS_SQL = """
WITH r AS (SELECT city, record_ts, rainfall_mm,
                  coalesce(ingestion_ts < TIMESTAMPTZ '2026-12-30 00:00:00+00', false) AS before,
                  date_trunc('hour', timezone('UTC', record_ts)) AS hour_ts
           FROM readings WHERE record_ts IS NOT NULL),
a AS (SELECT city, hour_ts, arg_min(rainfall_mm, record_ts) AS new_mm FROM r GROUP BY 1, 2),
b AS (SELECT city, hour_ts, arg_min(rainfall_mm, record_ts) AS old_mm FROM r WHERE before GROUP BY 1, 2)
SELECT a.city, a.hour_ts, b.old_mm, a.new_mm
FROM a LEFT JOIN b USING (city, hour_ts)
WHERE b.old_mm IS NULL OR b.old_mm <> a.new_mm
"""


def pending_refresh_days(spark: SparkSession, tables_dir: str, last_publish=None) -> DataFrame:
    """Days needing republication because readings were loaded into them since the last publish."""
    last_publish = last_publish or _days_before(_run_time(None), 1)
    return H.pending_refresh_days(T.readings(spark, tables_dir), last_publish)


PENDING_REFRESH_DAYS_SQL = """
SELECT CAST(timezone('UTC', record_ts) AS DATE) AS day, count(*) AS loaded, count(DISTINCT city) AS cities
FROM readings
WHERE (ingestion_ts IS NULL OR ingestion_ts >= TIMESTAMPTZ '2026-12-29 12:00:00+00') AND record_ts IS NOT NULL
GROUP BY 1
"""

PUBLISH_HOURLY_SQL = """
WITH s AS (SELECT * FROM readings WHERE record_ts >= TIMESTAMPTZ '2026-12-29 12:00:00+00'),
gate AS (SELECT count(*) FILTER (WHERE city IS NULL OR rainfall_mm IS NULL
                                   OR record_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
                                   OR rainfall_mm < 0 OR rainfall_mm > 500) = 0 AS ok FROM s)
SELECT city, date_trunc('hour', timezone('UTC', record_ts)) AS hour_ts,
       arg_min(rainfall_mm, record_ts) AS rainfall_mm
FROM readings WHERE record_ts IS NOT NULL AND (SELECT ok FROM gate)
GROUP BY 1, 2
"""

REFRESH_HOURLY_SQL = """
SELECT city, date_trunc('hour', timezone('UTC', record_ts)) AS hour_ts,
       arg_min(rainfall_mm, record_ts) AS rainfall_mm
FROM readings WHERE record_ts IS NOT NULL GROUP BY 1, 2
"""
