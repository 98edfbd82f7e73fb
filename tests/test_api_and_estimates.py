"""Weather-API parsing against plain Python, and the error bounds of the estimates."""

from __future__ import annotations

import datetime as dt
import json
import math
import urllib.parse

import pytest
from pyspark.sql import functions as F

from pluvio.jobs import api as A
from pluvio.jobs import approx as X
from pluvio.operators import hourly as H
from pluvio.operators import quality as Q
from pluvio.plans.polling import load_answers
from pluvio.plans.store import TableStore
from pluvio.sources import tables as T
from pluvio.sources import weather_api as W

UTC = dt.timezone.utc


def python_parse(status, body):
    """Reference reading of one answer, straight from its text with ``json``."""
    if status != 200 or body is None:
        return None
    try:
        data = json.loads(body)
    except ValueError:
        return None
    if not isinstance(data, dict) or data.get("dt") is None or not isinstance(data["dt"], int):
        return None
    if "rain" in data and data["rain"] is None:
        return None
    rain = data.get("rain", {})
    if isinstance(rain, dict) and "1h" in rain:
        v = rain["1h"]
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return None
        mm = round(float(v), 2)
    else:
        mm = 0.0
    ts = dt.datetime.fromtimestamp(data["dt"], UTC).replace(tzinfo=None)
    return ts, mm


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_parse_observations_matches_python(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    answers = {r.response_id: r for r in T.api_responses(spark, tables_dir).collect()}
    for row in A.parse_observations(spark, tables_dir).collect():
        want = python_parse(answers[row.response_id].http_status, answers[row.response_id].body)
        if want is None:
            assert row.ok is False and row.record_ts is None and row.rainfall_mm is None
        else:
            assert row.ok is True
            assert (row.record_ts, row.rainfall_mm) == want, row


def test_legacy_records_keep_raw_value(spark, small_dir):
    answers = {r.response_id: r for r in T.api_responses(spark, small_dir).collect()}
    got = A.legacy_records(spark, small_dir).collect()
    assert got
    for row in got:
        data = json.loads(answers[row.response_id].body)
        assert row.city == answers[row.response_id].city.split(",")[0]
        assert row.timestamp == data["dt"]
        assert row.datetime_iso == dt.datetime.fromtimestamp(data["dt"], UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        h = (data.get("rain") or {}).get("1h", 0.0)
        assert row.rainfall_mm == (float(h) if isinstance(h, (int, float)) else None)


def test_station_requests_percent_encode_name_and_country(spark, small_dir):
    stations = {r.city: r for r in T.stations(spark, small_dir).collect()}
    for row in A.station_requests(spark, small_dir).collect():
        s = stations[row.city]
        q = urllib.parse.quote(f"{s.name},{s.country}", safe=",-._~")
        assert row.url == f"{A.WEATHER_BASE_URL}?q={q}&units=metric"
        assert "appid" not in row.url


def test_fetch_runs_on_executors_and_fails_batch_on_http_error(spark, small_dir):
    # Made-up answers: every station is dry at a fixed time, except one that errors.
    def fake(url, timeout_s):
        assert "appid=k" in url and timeout_s == 10.0
        return (502, "<html>bad gateway</html>") if "Ostravel" in url else (200, '{"dt": 1798675200}')

    with pytest.raises(W.FetchFailed):
        A.fetch_observations(spark, small_dir, transport=fake, api_key="k")
    ok = A.fetch_observations(spark, small_dir, transport=lambda u, t: (200, '{"dt": 1}'), api_key="k")
    assert ok.count() == T.stations(spark, small_dir).where("active").count()
    assert "appid" not in "".join(r.url for r in ok.collect())


def test_write_raw_zone_round_trips_and_last_write_wins(spark, small_dir):
    zone = {r.raw_name: r for r in A.write_raw_zone(spark, small_dir).collect()}
    parsed = W.parse_observations(T.api_responses(spark, small_dir)).where("ok")
    answers = T.api_responses(spark, small_dir).select("response_id", "fetched_ts")
    latest = {}
    for r in parsed.join(answers, "response_id").collect():
        name = f"{r.city.split(',')[0].lower()}_{int(r.record_ts.replace(tzinfo=UTC).timestamp())}.json"
        if name not in latest or (r.fetched_ts, r.response_id) > latest[name][0]:
            latest[name] = ((r.fetched_ts, r.response_id), r)
    assert set(zone) == set(latest)
    for name, (_, r) in latest.items():
        assert zone[name].city == r.city
        assert zone[name].rainfall_mm == r.rainfall_mm
        assert zone[name].record_ts == r.record_ts.strftime("%Y-%m-%d %H:%M:%S+00:00")


def test_quantiles_within_rank_bound(spark, mid_dir):
    hourly = H.hourly_first_reading(T.readings(spark, mid_dir))
    values = {}
    for r in hourly.select("city", F.col("rainfall_mm").cast("double").alias("v")).collect():
        values.setdefault(r.city, []).append(r.v)
    for row in X.approx_hourly_quantiles(spark, mid_dir).collect():
        vs = values[row.city]
        n = len(vs)
        assert row.hours == n
        for q, v in ((0.5, row.p50_mm), (0.9, row.p90_mm), (0.99, row.p99_mm)):
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x >= v for x in vs) >= (1 - q - 0.01) * n


def test_daily_station_count_within_bound(spark, mid_dir):
    exact = {
        r.day: (r.n, r.c)
        for r in T.readings(spark, mid_dir).groupBy(F.to_date("record_ts").alias("day")).agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("city").alias("c")
        ).collect()
    }
    for row in X.approx_daily_station_count(spark, mid_dir).collect():
        n, c = exact[row.day]
        assert row.n_readings == n
        assert abs(row.stations_est - c) <= (1 if c < 20 else 0.05 * c)


def test_heavy_stations_match_exact_shares(spark, mid_dir):
    readings = T.readings(spark, mid_dir)
    total = readings.count()
    exact = {r.city: r["count"] for r in readings.groupBy("city").count().collect()}
    got = {r.city: r for r in X.approx_heavy_stations(spark, mid_dir).collect()}
    for city, n in exact.items():
        if n >= 0.01 * total:
            assert city in got
        if n < 0.009 * total:
            assert city not in got
    for city, row in got.items():
        assert abs(row.count_est - exact[city]) <= 0.001 * total
        assert math.isclose(row.share_est, row.count_est / total)


def test_sample_is_reproducible_and_near_fraction(spark, mid_dir):
    a = {r.id for r in X.sample_readings_audit(spark, mid_dir).collect()}
    b = {r.id for r in X.sample_readings_audit(spark, mid_dir).collect()}
    n = T.readings(spark, mid_dir).count()
    assert a == b
    assert abs(len(a) - 0.001 * n) <= 4 * math.sqrt(0.001 * n) + 1
    other = {r.id for r in X.sample_readings_audit(spark, mid_dir, seed=1).collect()}
    assert other != a


def test_the_access_key_never_enters_the_data(spark):
    def broken(url, timeout):
        raise ValueError(f"unknown url type: {url}")

    requests = spark.createDataFrame([("A,XX", "weather.invalid?q=A")], "city string, url string")
    (row,) = W.fetch_observations(requests, broken, api_key="made-up-key").collect()
    assert row.body == "ValueError" and "made-up-key" not in str(row)


def test_polls_add_first_answers_of_good_cycles(spark, tmp_path):
    """Answers made up for the test: the second poll fails whole."""
    at = dt.datetime(2026, 3, 1, 12)
    later = dt.timedelta(minutes=10)

    def answer(number, poll, second, status, rain):
        body = f'{{"dt": 177236{number // 2}000, "rain": {{"1h": {rain}}}}}'
        return number, "A,XX", at + poll * later, at + poll * later + dt.timedelta(seconds=second), status, body

    rows = [answer(1, 0, 9, 200, 0.5), answer(0, 0, 9, 200, 0.125), answer(2, 1, 1, 200, 2), answer(4, 1, 1, 500, 2),
            answer(3, 2, 1, 200, 3), answer(6, 2, 1, 200, 900)]
    answers = spark.createDataFrame(rows, T.API_RESPONSES_SCHEMA)
    store = TableStore(spark, str(tmp_path / "store"))
    added = sorted((r.response_id, str(r.rainfall_mm)) for r in load_answers(store, answers, list(Q.DEFAULT_RULES)).collect())
    assert added == [(0, "0.12"), (3, "3.00"), (6, "900.00")]
    assert [str(r.rainfall_mm) for r in store.hourly().collect()] == ["0.12"]  # 900 mm closes the gate
    assert load_answers(store, answers, list(Q.DEFAULT_RULES)).count() == 0
    assert store.readings().count() == 3


def test_a_poll_goes_from_stations_to_stored_readings(spark, small_dir, tmp_path):
    """A made-up service that answers every request with the same observation."""
    at = int(dt.datetime.now(UTC).timestamp())
    store = TableStore(spark, str(tmp_path / "store"))

    def service(url, timeout):
        return 200, json.dumps({"dt": at, "rain": {"1h": 1.5}})

    added = A.poll_weather(spark, small_dir, store, service, api_key="made-up-key")
    active = T.stations(spark, small_dir).where("active").count()
    assert added.count() == active == store.readings().count() == store.hourly().count()
    assert A.poll_weather(spark, small_dir, store, lambda u, t: (500, None), retry_after_s=0).count() == 0
    assert spark.read.parquet(store.path("failed_polls")).count() == 1
