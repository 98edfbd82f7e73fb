"""Poll jobs on lasting tables.  All answers and readings are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pluvio.operators import hourly as H
from pluvio.operators.quality import DEFAULT_RULES
from pluvio.plans import polling as P
from pluvio.plans.store import TableStore
from pluvio.sources.tables import API_RESPONSES_SCHEMA

RULES = list(DEFAULT_RULES)
NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def answers(spark, rows):
    """From ``(id, city, minutes after noon, status, rain)``; the observation is a minute old."""
    made = []
    for i, city, minute, status, rain in rows:
        poll = NOON + dt.timedelta(minutes=minute)
        body = json.dumps({"dt": int(poll.timestamp()) - 60, "rain": {"1h": rain}}) if status == 200 else "down"
        made.append((i, city, poll, poll, status, body))
    return spark.createDataFrame(made, API_RESPONSES_SCHEMA)


def recovered(failed):
    """The service answers again, except for station C."""
    body = F.to_json(F.struct((F.unix_seconds("poll_ts") - 60).alias("dt")))
    down = (F.col("http_status") != 200) & (F.col("city") != "C,XX")
    return failed.withColumn("body", F.when(down, body).otherwise(F.col("body"))).withColumn(
        "http_status", F.when(down, 200).otherwise(F.col("http_status"))
    )


def log(store):
    rows = P.polls_log(store).orderBy("poll_ts").collect()
    return [(r.attempts, r.stored, r.inserted) for r in rows]


def values(df):
    return sorted(map(tuple, df.select("city", "hour_ts", "rainfall_mm").collect()))


def test_jobs_keep_their_tables_and_try_failed_polls_once_more(spark, tmp_path, monkeypatch):
    polled = answers(
        spark,
        [
            (1, "A,XX", 0, 200, 1.5), (2, "B,XX", 0, 200, 0), (3, "A,XX", 10, 200, 2), (4, "B,XX", 10, 500, 0),
            (5, "A,XX", 20, 200, 3), (6, "C,XX", 20, 502, 0), (7, "A,XX", 30, 200, 700), (8, "A,XX", 40, 200, 1),
        ],
    )
    polled.write.parquet(str(tmp_path / "answers"))
    polled = spark.read.parquet(str(tmp_path / "answers"))
    waits = []
    monkeypatch.setattr(P, "time", SimpleNamespace(sleep=waits.append))

    def job(minute):
        # Each job opens the folder anew.
        store = TableStore(spark, str(tmp_path / "tables"))
        P.run_due_polls(store, polled, RULES, NOON + dt.timedelta(minutes=minute), recovered)
        return store

    store = job(25)
    assert log(store) == [(1, True, 2), (2, True, 2), (2, False, 0)] and waits == [60.0]
    reasons = spark.read.parquet(store.path("failed_attempts")).groupBy("poll_ts").count().orderBy("poll_ts")
    assert [r["count"] for r in reasons.collect()] == [1, 2]
    hourly = values(store.hourly())
    assert hourly == values(H.hourly_first_reading(store.readings())) and len(hourly) == 4

    # The job stops once its readings are visible; the next one finishes it and takes the last poll.
    with monkeypatch.context() as stop:
        stop.setattr(P, "validate_and_store", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            job(35)
    store = job(45)
    assert log(store)[3:] == [(1, True, 1), (1, True, 1)] and len(waits) == 1
    assert store.readings().count() == 6
    assert values(store.hourly()) == hourly  # 700 mm in an hour breaks a rule
    assert log(job(45)) == log(store)
