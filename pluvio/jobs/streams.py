"""Streaming jobs, each stated by its final result after the stream drains.

The stored tables are read as file streams (``availableNow``), results are
kept in a fresh folder under the checkpoint root, and each job returns the
result table read back once the stream has processed everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.jobs.analytics import HOURLY_FIRST_READING_SQL
from pluvio.jobs.ingest import LOAD_RAW_ZONE_SQL
from pluvio.operators.quality import load_rules
from pluvio.plans.store import TableStore
from pluvio.session import configure, run_folder
from pluvio.sources import tables as T
from pluvio.streaming import ingest as SI
from pluvio.streaming import state as SS


def _stream_path(tables_dir: str, name: str) -> str:
    """A table's files as a stream source (a glob, so single-file tables work too)."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def ingest_landing_stream(
    spark: SparkSession,
    source: str,
    base_readings: DataFrame,
    rules,
    folder: str,
    max_files: int | None = None,
    stop_after_batches: int | None = None,
) -> TableStore:
    """Run the landing stream over ``source`` into a store in ``folder``.

    With ``stop_after_batches`` the query is stopped once that many
    micro-batches completed, as an interruption would; calling again with
    the same folder restarts it from its checkpoint.
    """
    configure(spark)
    store = TableStore(spark, f"{folder}/store", base_readings)
    query = SI.start_landing_stream(
        spark, source, store, rules, f"{folder}/checkpoint", max_files=max_files
    )
    if stop_after_batches:
        while query.isActive and (query.lastProgress or {}).get("batchId", -1) + 1 < stop_after_batches:
            query.awaitTermination(1)
        query.stop()
    else:
        query.awaitTermination()
    return store


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records read as a stream into readings; the keys the stream inserted."""
    folder = run_folder(spark, "ingest-stream")
    store = ingest_landing_stream(
        spark,
        _stream_path(tables_dir, T.LANDED_RECORDS),
        T.readings(spark, tables_dir),
        load_rules(T.rule_suite(spark, tables_dir)),
        folder,
    )
    return store.appended_readings().select("city", "record_ts", "rainfall_mm")


def resume_ingest_stream(spark: SparkSession, tables_dir: str, max_files: int | None = 1) -> DataFrame:
    """The landing stream stopped after its first micro-batch, then restarted to the end.

    A file stream takes ``max_files`` files per micro-batch, so a restart has
    something left to resume when the landed zone spans several files; the
    result equals one uninterrupted run either way.
    """
    folder = run_folder(spark, "resume-stream")
    source = _stream_path(tables_dir, T.LANDED_RECORDS)
    base = T.readings(spark, tables_dir)
    rules = load_rules(T.rule_suite(spark, tables_dir))
    ingest_landing_stream(spark, source, base, rules, folder, max_files=max_files, stop_after_batches=1)
    store = ingest_landing_stream(spark, source, base, rules, folder, max_files=max_files)
    return store.appended_readings().select("city", "record_ts", "rainfall_mm")


# DuckDB: the keys a drained landing stream inserts -- good landed records,
# first arrival per key, keys already stored skipped, value rounded.
INGEST_STREAM_SQL = LOAD_RAW_ZONE_SQL

# DuckDB: final states of the readings streams equal the batch answers.
STREAM_HOURLY_FIRST_SQL = HOURLY_FIRST_READING_SQL

STREAM_DAILY_TOTALS_SQL = f"""
WITH hourly AS ({HOURLY_FIRST_READING_SQL})
SELECT city, CAST(hour_ts AS DATE) AS day, CAST(sum(rainfall_mm) AS DECIMAL(16,2)) AS total_mm,
       CAST(count(*) AS INTEGER) AS hours
FROM hourly GROUP BY 1, 2
"""

STREAM_LATEST_READING_SQL = """
SELECT city, timezone('UTC', max(record_ts)) AS latest_ts, arg_max(rainfall_mm, record_ts) AS latest_mm
FROM readings WHERE record_ts IS NOT NULL GROUP BY 1
"""


def stream_hourly_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly table maintained from streamed readings; its final content."""
    configure(spark)
    folder = run_folder(spark, "stream-hourly")
    sink = SS.HourlyUpserter(spark, folder)
    stream = SI.file_stream(spark, _stream_path(tables_dir, T.READINGS), T.READINGS_SCHEMA)
    SS.start_update_stream(SS.hourly_updates(stream), sink, f"{folder}/checkpoint").awaitTermination()
    return sink.hourly().select("city", "hour_ts", "rainfall_mm")


def stream_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals kept current from streamed readings; their final content."""
    configure(spark)
    folder = run_folder(spark, "stream-daily")
    sink = SS.HourlyUpserter(spark, folder, with_daily=True)
    stream = SI.file_stream(spark, _stream_path(tables_dir, T.READINGS), T.READINGS_SCHEMA)
    SS.start_update_stream(SS.hourly_updates(stream), sink, f"{folder}/checkpoint").awaitTermination()
    return sink.daily().select("city", "day", "total_mm", "hours")


def stream_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's latest reading, kept current from streamed readings."""
    configure(spark)
    folder = run_folder(spark, "stream-latest")
    sink = SS.LatestUpserter(spark, folder)
    stream = SI.file_stream(spark, _stream_path(tables_dir, T.READINGS), T.READINGS_SCHEMA)
    SS.start_update_stream(SS.latest_updates(stream), sink, f"{folder}/checkpoint").awaitTermination()
    return sink.table()


def stream_observation_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API answers parsed as they arrive; each new observation inserted once."""
    configure(spark)
    folder = run_folder(spark, "stream-observations")
    store = TableStore(spark, f"{folder}/store")
    SI.start_observation_stream(
        spark, _stream_path(tables_dir, T.API_RESPONSES), store, f"{folder}/checkpoint"
    ).awaitTermination()
    return SI.observations(store)
