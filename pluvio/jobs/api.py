"""Weather-API jobs: requests, fetching, parsing and landing answers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import stations as S
from pluvio.operators.quality import load_rules
from pluvio.plans.polling import load_answers, polls_log, run_due_polls
from pluvio.plans.store import TableStore
from pluvio.session import run_folder
from pluvio.sources import raw_zone as Z
from pluvio.sources import tables as T
from pluvio.sources import weather_api as W

WEATHER_BASE_URL = "http://weather.invalid/data/2.5/weather"


def fetch_observations(
    spark: SparkSession,
    tables_dir: str,
    transport: W.Transport = W.urllib_transport,
    base_url: str = WEATHER_BASE_URL,
    api_key: str | None = None,
) -> DataFrame:
    """Call the weather service once per active station on executors.

    The answers are written once (calls are side effects) and read back;
    any HTTP error or missing answer fails the batch.
    """
    requests = S.station_requests(T.stations(spark, tables_dir), base_url)
    fetched = W.fetch_observations(requests, transport, api_key=api_key)
    folder = run_folder(spark, "fetch")
    fetched.write.mode("overwrite").parquet(folder)
    answers = spark.read.parquet(folder)
    return W.require_all_answered(answers)


def parse_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recorded answer as a reading, or flagged as unusable."""
    return W.parse_observations(T.api_responses(spark, tables_dir))


def legacy_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable answer in the legacy record shape (bare city, epoch, ISO time, raw rain)."""
    return W.legacy_records(T.api_responses(spark, tables_dir))


def _records(responses: DataFrame) -> DataFrame:
    """Usable answers as landing records with their file names."""
    checked = W.observation_checks(responses).where(F.col("problem").isNull())
    return checked.select(
        "response_id",
        "poll_ts",
        "fetched_ts",
        "city",
        F.timestamp_seconds("dt").alias("record_ts"),
        F.coalesce(W.round2_exact_binary("rain_1h"), F.lit(0.0)).alias("rainfall_mm"),
        W.raw_name("city", "dt").alias("raw_name"),
    )


def write_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land usable answers as JSON records; the zone read back, one row per file name.

    When two records share a name (same display name and epoch), the one
    fetched last -- then the greatest response id -- is the file that stays.
    """
    records = _records(T.api_responses(spark, tables_dir))
    latest = Z.latest_per_name(
        records.select("raw_name", "city", "record_ts", "rainfall_mm", "fetched_ts", "response_id"),
        ["fetched_ts", "response_id"],
    )
    folder = run_folder(spark, "raw-zone")
    Z.write_raw_zone(latest, folder)
    return Z.read_back(spark, folder)


def land_api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn each poll cycle's answers into landed records, aborting a cycle on any failure.

    A cycle is the answers sharing ``poll_ts``; one unusable answer fails the
    whole cycle.  Failed cycles and their reasons are recorded beside the
    zone; records of good cycles are landed and returned for the loader.
    """
    responses = T.api_responses(spark, tables_dir)
    checked = W.observation_checks(responses)
    cycles = checked.groupBy("poll_ts").agg(
        F.count_if(F.col("problem").isNotNull()).alias("failures"),
        # At most six distinct reasons exist, so the set stays tiny.
        F.array_sort(F.collect_set("problem")).alias("reasons"),
    )
    folder = run_folder(spark, "land-api")
    cycles.where(F.col("failures") > 0).write.mode("overwrite").parquet(f"{folder}/failed_cycles")
    good_cycles = cycles.where(F.col("failures") == 0).select("poll_ts")
    records = _records(responses).join(good_cycles, "poll_ts", "left_semi")
    records.write.mode("overwrite").parquet(f"{folder}/records")
    landed = spark.read.parquet(f"{folder}/records")
    latest = Z.latest_per_name(
        landed.select("raw_name", "city", "record_ts", "rainfall_mm", "fetched_ts", "response_id"),
        ["fetched_ts", "response_id"],
    )
    Z.write_raw_zone(latest, f"{folder}/zone")
    return landed.select("response_id", "poll_ts", "city", "record_ts", "rainfall_mm", "raw_name")


def poll_weather_into_readings(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Recorded answers for active stations, loaded poll by poll; the readings they add.

    Tables last between runs with the same ``store_dir``.
    """
    store = TableStore(spark, store_dir or run_folder(spark, "polls"), T.readings(spark, tables_dir))
    active = T.stations(spark, tables_dir).where("active").select("city")
    answers = T.api_responses(spark, tables_dir).join(active, "city", "left_semi")
    return load_answers(store, answers, load_rules(T.rule_suite(spark, tables_dir)))


def recurring_polls(
    spark: SparkSession,
    tables_dir: str,
    ask_again: Callable[[DataFrame], DataFrame],
    store_dir: str | None = None,
    retry_after_s: float = 60.0,
) -> DataFrame:
    """Load recorded answers day by day, each UTC midnight those of all polls since the last job.

    The tables last between jobs, and between runs with the same ``store_dir``; a
    run repeated on them adds nothing.  ``ask_again`` asks the weather service
    once more for the answers of failed polls.  Returns the log of polls.
    """
    store = TableStore(spark, store_dir or run_folder(spark, "recurring-polls"), T.readings(spark, tables_dir))
    answers, rules = T.api_responses(spark, tables_dir), load_rules(T.rule_suite(spark, tables_dir))
    new = answers.join(polls_log(store), "poll_ts", "left_anti")
    days = new.select(F.to_date("poll_ts").alias("day")).distinct().where("day IS NOT NULL").orderBy("day").collect()
    for row in days:
        midnight = dt.datetime.combine(row["day"], dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
        run_due_polls(store, answers, rules, midnight, ask_again, retry_after_s)
    return polls_log(store)


def poll_weather(
    spark: SparkSession,
    tables_dir: str,
    store: TableStore | str,
    transport: W.Transport = W.urllib_transport,
    base_url: str = WEATHER_BASE_URL,
    api_key: str | None = None,
    retry_after_s: float = 60.0,
) -> DataFrame:
    """Ask the weather service about every active station now and load what it answers.

    Run it once per poll with the same ``store``, or the folder of one, which is
    created by the first poll.  Returns the readings added.  Failed requests are
    tried once more after ``retry_after_s`` seconds; one that fails again fails
    the poll, whose reasons the store keeps.
    """
    if isinstance(store, str):
        store = TableStore(spark, store, T.readings(spark, tables_dir))
    polled = F.lit(dt.datetime.now(dt.timezone.utc).replace(second=0, microsecond=0))
    requests = S.station_requests(T.stations(spark, tables_dir), base_url)
    folder = run_folder(spark, "poll")
    W.fetch_observations(requests, transport, api_key=api_key, retry_after_s=retry_after_s).withColumns(
        {
            "response_id": F.monotonically_increasing_id(),
            "poll_ts": polled,
            "fetched_ts": F.current_timestamp(),
        }
    ).write.parquet(folder)
    return load_answers(store, spark.read.parquet(folder), load_rules(T.rule_suite(spark, tables_dir)))


def station_requests(spark: SparkSession, tables_dir: str, base_url: str = WEATHER_BASE_URL) -> DataFrame:
    """Metric-units request address per active station, without the access key."""
    return S.station_requests(T.stations(spark, tables_dir), base_url)


