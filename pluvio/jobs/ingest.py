"""Landing-zone and loading jobs.

Jobs that write (loads, cycle replays, exports) open a table store, seeded with
the given ``readings`` table, and return what they wrote, read back.  The store
lies in ``store_dir``, where later runs find its tables again, or else in a fresh
folder under the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions import cycle_start
from pluvio.operators import ingest as I
from pluvio.operators.hourly import hourly_winners
from pluvio.operators.quality import load_rules
from pluvio.plans import cycles as C
from pluvio.plans import legacy
from pluvio.plans.load import load_raw_zone as _load_raw_zone
from pluvio.plans.load import stamped_batch
from pluvio.plans.store import TableStore
from pluvio.session import run_folder
from pluvio.sources import tables as T


def _store(
    spark: SparkSession,
    tables_dir: str,
    job: str,
    seeded: bool = True,
    grain: str = "month",
    store_dir: str | None = None,
) -> TableStore:
    base = T.readings(spark, tables_dir) if seeded else None
    return TableStore(spark, store_dir or run_folder(spark, job), base, grain=grain)


def read_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file of either record shape, parsed with a declared schema."""
    parsed = I.parse_landed(T.landed_records(spark, tables_dir))
    return parsed.select(
        "raw_name", "modified_ts", "parsed", "shape", "city", "record_ts", "rainfall_mm"
    )


def quarantine_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that cannot enter readings, with the first reason each fails.

    The failing bodies are kept unchanged beside their reason in the
    quarantine table of the run's store.
    """
    bad = I.bad_records(I.parse_landed(T.landed_records(spark, tables_dir)))
    store = _store(spark, tables_dir, "quarantine-raw", seeded=False)
    store.quarantine(bad, "raw_records")
    return spark.read.parquet(f"{store.path('quarantine')}/raw_records").select(
        "raw_name", "modified_ts", "reason"
    )


def raw_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names landed more than once with differing content."""
    return I.raw_name_collisions(T.landed_records(spark, tables_dir))


def enforce_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each 10-minute landing batch as a whole."""
    return I.batch_acceptance(I.parse_landed(T.landed_records(spark, tables_dir)))


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival per key among good landed records, with the number of sends."""
    good = I.good_records(I.parse_landed(T.landed_records(spark, tables_dir)))
    return I.first_arrivals(good)


def new_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good landed records (repeats included) whose key is not stored."""
    good = I.good_records(I.parse_landed(T.landed_records(spark, tables_dir)))
    return I.unseen(good, T.readings(spark, tables_dir)).select(
        "raw_name", "modified_ts", "city", "record_ts", "rainfall_mm"
    )


def duplicate_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that arrived with differing values: kept value and ignored corrections."""
    good = I.good_records(I.parse_landed(T.landed_records(spark, tables_dir)))
    return I.duplicate_key_conflicts(good, T.readings(spark, tables_dir))


def stamp_ingestion(spark: SparkSession, tables_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Keys a load would insert, with unique ids above the stored ones and one load time."""
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    return stamped_batch(
        T.readings(spark, tables_dir), T.landed_records(spark, tables_dir), load_time
    )


def load_raw_zone(
    spark: SparkSession, tables_dir: str, grain: str = "month", store_dir: str | None = None
) -> DataFrame:
    """Bulk-load the landing zone; returns the inserted keys, rounded for storage.

    ``grain`` is the partition grain of the written readings (``month`` or ``day``).
    """
    store = _store(spark, tables_dir, "load-raw-zone", grain=grain, store_dir=store_dir)
    result = _load_raw_zone(store, T.landed_records(spark, tables_dir))
    return result.rows.select("city", "record_ts", "rainfall_mm")


def append_readings(
    spark: SparkSession, tables_dir: str, grain: str = "month", store_dir: str | None = None
) -> DataFrame:
    """Insert-if-absent merge of the zone; the readings table after the load."""
    store = _store(spark, tables_dir, "append-readings", grain=grain, store_dir=store_dir)
    _load_raw_zone(store, T.landed_records(spark, tables_dir))
    return store.readings().select("city", "record_ts", "rainfall_mm")


def ingest_cycle(
    spark: SparkSession,
    tables_dir: str,
    max_cycles: int | None = None,
    grain: str = "month",
    store_dir: str | None = None,
) -> DataFrame:
    """Load, validate, gate and publish per 10-minute landing cycle, in order.

    Returns one row per cycle: attempted, inserted, rejected, gate_passed.
    With ``max_cycles`` the pending cycles are committed in chunks of that
    many, each recorded before the next starts.
    """
    store = _store(spark, tables_dir, "ingest-cycle", grain=grain, store_dir=store_dir)
    rules = load_rules(T.rule_suite(spark, tables_dir))
    landed = T.landed_records(spark, tables_dir)
    while True:
        run = C.run_cycles(store, landed, rules, max_cycles=max_cycles)
        if not max_cycles or run.cycles.limit(1).count() == 0:
            break
    return C.cycles_log(store).select(
        "cycle_ts", "attempted", "inserted", "rejected", "gate_passed"
    )


def rebuild_readings_from_zone(
    spark: SparkSession, tables_dir: str, max_cycles: int | None = None, grain: str = "month"
) -> DataFrame:
    """Rebuild readings from an empty table by replaying every landing cycle."""
    store = _store(spark, tables_dir, "rebuild-readings", seeded=False, grain=grain)
    landed = T.landed_records(spark, tables_dir)
    while True:
        run = C.run_cycles(store, landed, None, max_cycles=max_cycles, validate=False)
        if not max_cycles or run.cycles.limit(1).count() == 0:
            break
    return store.readings().select("city", "record_ts", "rainfall_mm")


def landing_stragglers(
    spark: SparkSession, tables_dir: str, run_after: int = 9, store_dir: str | None = None
) -> DataFrame:
    """Load every ten minutes, ``run_after`` minutes into the slot; late files come with the next run.

    Returns the log of batches: those of a slot's own files, and those of
    stragglers, which landed in the slot after its run.
    """
    store = _store(spark, tables_dir, "landing-stragglers", store_dir=store_dir)
    C.run_cycles(store, T.landed_records(spark, tables_dir), None, validate=False, run_after=run_after)
    slot = cycle_start("cycle_ts")
    return C.cycles_log(store).select(
        slot.alias("slot_ts"),
        (F.col("cycle_ts") > slot).alias("straggler"),
        C.run_time("cycle_ts", run_after=run_after).alias("run_ts"),
        "attempted",
        "inserted",
        "rejected",
    )


def reconcile_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare stored readings with the landed files, both ways, per station and day."""
    return I.reconcile(I.parse_landed(T.landed_records(spark, tables_dir)), T.readings(spark, tables_dir))


# DuckDB statements stating what the landing-zone jobs return, over the
# tables registered as views under their names.  The first part parses each
# landed body the same way the jobs do: a JSON object, "city" text,
# "record_ts" text in the offset format or else "timestamp" epoch seconds,
# "rainfall_mm" a number; amounts round half away from zero on the value's
# shortest decimal text.
_PARSED_CTE = """
src AS (
    SELECT raw_name, timezone('UTC', modified_ts) AS modified_ts, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS parsed
    FROM landed_records),
parsed AS (
    SELECT raw_name, modified_ts, body, parsed,
      CASE WHEN parsed THEN CASE WHEN json_exists(body, '$.timestamp') THEN 'legacy' ELSE 'current' END END
        AS shape,
      CASE WHEN parsed AND json_type(body, '$.city') = 'VARCHAR' THEN json_extract_string(body, '$.city') END
        AS city,
      CASE WHEN parsed THEN coalesce(
          timezone('UTC', try_strptime(json_extract_string(body, '$.record_ts'), '%Y-%m-%d %H:%M:%S%z')),
          CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
               THEN timezone('UTC', to_timestamp(CAST(json_extract(body, '$.timestamp') AS BIGINT))) END)
      END AS record_ts,
      CASE WHEN parsed AND json_type(body, '$.rainfall_mm') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           THEN CAST(json_extract(body, '$.rainfall_mm') AS DOUBLE) END AS rainfall_mm
    FROM src),
checked AS (
    SELECT *,
      round(CAST(CAST(rainfall_mm AS VARCHAR) AS DECIMAL(38,10)), 2) AS amount,
      CASE WHEN NOT parsed THEN 'not_json'
           WHEN city IS NULL THEN 'null_city'
           WHEN record_ts IS NULL THEN 'null_time'
           WHEN rainfall_mm IS NULL THEN 'null_rainfall'
           WHEN length(city) > 64 THEN 'city_too_long'
           WHEN abs(round(CAST(CAST(rainfall_mm AS VARCHAR) AS DECIMAL(38,10)), 2)) > 9999.99 THEN 'overflow'
      END AS reason
    FROM parsed),
good AS (SELECT * FROM checked WHERE reason IS NULL),
firsts AS (
    SELECT city, record_ts,
           arg_min(rainfall_mm, (modified_ts, raw_name, rainfall_mm)) AS rainfall_mm,
           arg_min(raw_name, (modified_ts, raw_name, rainfall_mm)) AS raw_name,
           min(modified_ts) AS modified_ts,
           count(*) AS sends
    FROM good GROUP BY 1, 2)
"""

READ_RAW_ZONE_SQL = f"""
WITH {_PARSED_CTE}
SELECT raw_name, modified_ts, parsed, shape, city, record_ts, rainfall_mm FROM parsed
"""

QUARANTINE_RAW_RECORDS_SQL = f"""
WITH {_PARSED_CTE}
SELECT raw_name, modified_ts, reason FROM checked WHERE reason IS NOT NULL
"""

RAW_NAME_COLLISIONS_SQL = """
SELECT raw_name, CAST(count(*) AS BIGINT) AS files, CAST(count(DISTINCT body) AS BIGINT) AS bodies,
       timezone('UTC', min(modified_ts)) AS first_ts, timezone('UTC', max(modified_ts)) AS last_ts
FROM landed_records GROUP BY 1 HAVING count(DISTINCT body) >= 2
"""

ENFORCE_SCHEMA_SQL = f"""
WITH {_PARSED_CTE}
SELECT to_timestamp(floor(epoch(modified_ts) / 600) * 600)::TIMESTAMPTZ AT TIME ZONE 'UTC' AS cycle_ts,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(reason) AS BIGINT) AS bad_rows,
       count(reason) = 0 AS accepted
FROM checked GROUP BY 1
"""

DEDUP_READINGS_SQL = f"""
WITH {_PARSED_CTE}
SELECT city, record_ts, rainfall_mm, raw_name, modified_ts, CAST(sends AS BIGINT) AS sends FROM firsts
"""

NEW_READINGS_SQL = f"""
WITH {_PARSED_CTE}
SELECT g.raw_name, g.modified_ts, g.city, g.record_ts, g.rainfall_mm
FROM good g ANTI JOIN readings r ON r.city = g.city AND timezone('UTC', r.record_ts) = g.record_ts
"""

DUPLICATE_KEY_CONFLICTS_SQL = f"""
WITH {_PARSED_CTE},
vals AS (SELECT city, record_ts, CAST(amount AS DECIMAL(6,2)) AS v FROM good
         UNION ALL
         SELECT r.city, timezone('UTC', r.record_ts), r.rainfall_mm FROM readings r
         SEMI JOIN good g ON g.city = r.city AND g.record_ts = timezone('UTC', r.record_ts)),
counts AS (SELECT city, record_ts, count(DISTINCT v) AS distinct_values FROM vals GROUP BY 1, 2),
landed AS (SELECT city, record_ts, count(*) AS sends,
                  arg_min(CAST(amount AS DECIMAL(6,2)), (modified_ts, raw_name, rainfall_mm)) AS first_mm
           FROM good GROUP BY 1, 2)
SELECT l.city, l.record_ts, CAST(l.sends AS BIGINT) AS sends,
       CAST(c.distinct_values AS BIGINT) AS distinct_values,
       r.rainfall_mm AS stored_mm, coalesce(r.rainfall_mm, l.first_mm) AS kept_mm
FROM landed l JOIN counts c USING (city, record_ts)
LEFT JOIN readings r ON r.city = l.city AND timezone('UTC', r.record_ts) = l.record_ts
WHERE c.distinct_values >= 2
"""

LOAD_RAW_ZONE_SQL = f"""
WITH {_PARSED_CTE}
SELECT f.city, f.record_ts, CAST(round(CAST(CAST(f.rainfall_mm AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(6,2))
         AS rainfall_mm
FROM firsts f ANTI JOIN readings r ON r.city = f.city AND timezone('UTC', r.record_ts) = f.record_ts
"""

APPEND_READINGS_SQL = f"""
WITH {_PARSED_CTE}
SELECT city, timezone('UTC', record_ts) AS record_ts, rainfall_mm FROM readings
UNION ALL
SELECT f.city, f.record_ts, CAST(round(CAST(CAST(f.rainfall_mm AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(6,2))
FROM firsts f ANTI JOIN readings r ON r.city = f.city AND timezone('UTC', r.record_ts) = f.record_ts
"""

REBUILD_READINGS_FROM_ZONE_SQL = f"""
WITH {_PARSED_CTE},
cyc AS (SELECT *, floor(epoch(modified_ts) / 600) AS cycle FROM checked),
accepted AS (SELECT cycle FROM cyc GROUP BY 1 HAVING count(reason) = 0)
SELECT city, record_ts,
       CAST(round(CAST(CAST(arg_min(rainfall_mm, (modified_ts, raw_name, rainfall_mm)) AS VARCHAR)
                  AS DECIMAL(38,10)), 2) AS DECIMAL(6,2)) AS rainfall_mm
FROM cyc SEMI JOIN accepted USING (cycle)
GROUP BY 1, 2
"""

LANDING_STRAGGLERS_SQL = f"""
WITH {_PARSED_CTE},
late AS (SELECT *, make_timestamp(CAST(floor(epoch(modified_ts) / 600) * 600000000 AS BIGINT)) AS slot_ts,
                epoch(modified_ts) % 600 >= 540 AS straggler
         FROM checked),
batches AS (SELECT slot_ts, straggler, count(*) AS attempted, count(reason) > 0 AS rejected FROM late GROUP BY 1, 2),
firsts_kept AS (SELECT city, record_ts, arg_min({{'s': slot_ts, 'l': straggler}}, (modified_ts, raw_name, rainfall_mm)) AS b
           FROM late SEMI JOIN (FROM batches WHERE NOT rejected) k
             ON k.slot_ts = late.slot_ts AND k.straggler = late.straggler
           GROUP BY 1, 2),
new AS (SELECT b.s AS slot_ts, b.l AS straggler, count(*) AS inserted
        FROM firsts_kept f ANTI JOIN readings r ON r.city = f.city AND timezone('UTC', r.record_ts) = f.record_ts
        GROUP BY 1, 2)
SELECT slot_ts, straggler, slot_ts + CASE WHEN straggler THEN INTERVAL 19 MINUTES ELSE INTERVAL 9 MINUTES END AS run_ts,
       attempted, coalesce(inserted, 0) AS inserted, rejected
FROM batches LEFT JOIN new USING (slot_ts, straggler)
"""

RECONCILE_RAW_ZONE_SQL = f"""
WITH {_PARSED_CTE},
files AS (SELECT city, record_ts, list(CASE WHEN abs(amount) <= 9999.99 THEN amount END) AS amounts FROM checked
          WHERE city IS NOT NULL AND record_ts IS NOT NULL AND rainfall_mm IS NOT NULL GROUP BY 1, 2),
stored AS (SELECT city, timezone('UTC', record_ts) AS record_ts, list(rainfall_mm) AS amounts FROM readings
           WHERE city IS NOT NULL AND record_ts IS NOT NULL GROUP BY 1, 2),
keys AS (SELECT city, CAST(record_ts AS DATE) AS day, f.amounts IS NOT NULL AS landed, s.amounts IS NOT NULL AS kept,
                coalesce(list_has_any(f.amounts, s.amounts), false) AS same
         FROM files f FULL JOIN stored s USING (city, record_ts))
SELECT city, day, count(*) FILTER (WHERE same) AS same,
       count(*) FILTER (WHERE landed AND kept AND NOT same) AS altered,
       count(*) FILTER (WHERE NOT kept) AS not_stored, count(*) FILTER (WHERE NOT landed) AS no_file
FROM keys GROUP BY 1, 2
"""


def merge_legacy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings under a bare legacy name move to the station that alone has the name.

    The readings table is replaced at once, readings that gave way stay for
    review, and the hourly table follows.  Returns the readings left, with
    whether each was moved.
    """
    store = _store(spark, tables_dir, "legacy-history")
    store.publish_hourly(hourly_winners(store.readings()))
    merged = legacy.merge_legacy_history(store, T.stations(spark, tables_dir))
    return merged.select("id", "city", "record_ts", "rainfall_mm", "moved")


MERGE_LEGACY_HISTORY_SQL = """
WITH names AS (SELECT name, min(city) AS station FROM stations
               WHERE NOT contains(name, ',') GROUP BY 1 HAVING count(*) = 1),
resolved AS (SELECT id, coalesce(station, city) AS city, timezone('UTC', record_ts) AS record_ts,
                    rainfall_mm, station IS NOT NULL AS moved
             FROM (SELECT id, city, record_ts, rainfall_mm FROM readings) r LEFT JOIN names ON r.city = names.name)
SELECT * FROM resolved QUALIFY row_number() OVER (PARTITION BY city, record_ts ORDER BY id) = 1
"""
