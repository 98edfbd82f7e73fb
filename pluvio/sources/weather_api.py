"""The weather service: requests, fetching on executors, and parsing answers.

An answer becomes a reading: station key, observation time ``dt`` (epoch
seconds, UTC) and the past hour's rain ``rain."1h"`` rounded to 2 places the
way Python rounds floats, or 0 when the answer has no ``rain`` / ``1h``.  A
missing value is dry weather; a broken one (``"rain": null``, ``"1h": null``
or text, no ``dt``, not JSON, an HTTP error) is an error, never dry weather.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.sources.tables import spread
from pluvio.functions import (
    PARSED_BODY,
    display_name,
    iso_z,
    observation_fields,
    round2_exact_binary,
    with_parsed,
)

# A transport sends one GET and returns (HTTP status, body text).
Transport = Callable[[str, float], tuple[int, str | None]]


def observation_checks(responses: DataFrame) -> DataFrame:
    """Answers with their parsed fields and the first reason each is unusable.

    Adds ``dt``, ``rain_1h``, ``rain_1h_present`` and ``problem`` (null for a
    usable answer): ``http_error``, ``no_body``, ``not_json``, ``no_dt``,
    ``rain_null``, ``rain_1h_invalid``.
    """
    f = observation_fields(F.col(PARSED_BODY))
    problem = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(~f["is_object"], F.lit("not_json"))
        .when(~f["has_dt"] | f["dt"].isNull(), F.lit("no_dt"))
        .when(f["rain_null"], F.lit("rain_null"))
        .when(f["rain_1h_present"] & f["rain_1h"].isNull(), F.lit("rain_1h_invalid"))
    )
    record = F.struct(
        f["dt"].alias("dt"),
        f["rain_1h"].alias("rain_1h"),
        f["rain_1h_present"].alias("rain_1h_present"),
        problem.alias("problem"),
    )
    # The fields leave through a one-row generator so that filters on them
    # are not pushed back onto the raw text (see ``parse_landed``).
    cols = [F.col(c) for c in responses.columns]
    return with_parsed(spread(responses)).select(*cols, F.inline(F.array(record)))


def parse_observations(responses: DataFrame) -> DataFrame:
    """``[response_id, city, record_ts, rainfall_mm, ok]``, one row per answer.

    ``record_ts`` and ``rainfall_mm`` are null when the answer is unusable.
    """
    checked = observation_checks(responses)
    ok = F.col("problem").isNull()
    rain = F.coalesce(round2_exact_binary("rain_1h"), F.lit(0.0))
    return checked.select(
        "response_id",
        "city",
        F.when(ok, F.timestamp_seconds("dt")).alias("record_ts"),
        F.when(ok, rain).alias("rainfall_mm"),
        ok.alias("ok"),
    )


def legacy_records(responses: DataFrame) -> DataFrame:
    """The legacy record shape: bare city, epoch and ISO time, unrounded rain.

    Kept: status 200, a JSON object with ``dt`` and a ``rain`` that is not
    null.  ``rainfall_mm`` is ``1h`` as given, 0.0 when absent, null when it
    is null or not a number.
    """
    checked = observation_checks(responses)
    kept = checked.where(F.col("problem").isNull() | (F.col("problem") == "rain_1h_invalid"))
    rain = F.when(~F.col("rain_1h_present"), F.lit(0.0)).otherwise(F.col("rain_1h"))
    return kept.select(
        "response_id",
        display_name("city").alias("city"),
        F.col("dt").alias("timestamp"),
        iso_z(F.timestamp_seconds("dt")).alias("datetime_iso"),
        rain.alias("rainfall_mm"),
    )


def raw_name(city, dt) -> F.Column:
    """Landed file name: lower-cased display name, ``_``, epoch seconds, ``.json``."""
    return F.concat(F.lower(display_name(city)), F.lit("_"), F.col(dt).cast("string"), F.lit(".json"))


def fetch_observations(
    requests: DataFrame,
    transport: Transport,
    api_key: str | None = None,
    timeout_s: float = 10.0,
    concurrency: int = 16,
    retry_after_s: float | None = None,
) -> DataFrame:
    """Call the service once per request row on executors: ``[city, url, http_status, body]``.

    ``requests`` holds ``[city, url]`` (see ``station_requests``).  The rows
    are spread over ``concurrency`` partitions, which bounds the number of
    calls in flight; each task calls ``transport(url, timeout_s)`` for its
    rows and gets back ``(status, body)``.  The access key is appended only
    inside the task, so it never enters a column.  With ``retry_after_s``, a task
    tries its failed calls once more after that time.  Side effects must not be
    repeated by a second action: write the result once and read it back.
    """
    key_part = f"&appid={api_key}" if api_key else ""

    def ask(url: str) -> tuple[int, str | None]:
        try:
            status, body = transport(url + key_part, timeout_s)
        except Exception as exc:  # no answer at all: recorded, then fails the batch
            status, body = -1, type(exc).__name__  # its text may hold the key
        return int(status), body

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers = [ask(url) for url in pdf["url"]]
            if retry_after_s is not None and any(status != 200 for status, _ in answers):
                time.sleep(retry_after_s)
                answers = [a if a[0] == 200 else ask(url) for a, url in zip(answers, pdf["url"])]
            statuses, bodies = zip(*answers) if answers else ((), ())
            yield pd.DataFrame(
                {"city": pdf["city"], "url": pdf["url"], "http_status": statuses, "body": bodies}
            )

    return requests.select("city", "url").repartition(concurrency).mapInPandas(
        call, "city string, url string, http_status int, body string"
    )


class FetchFailed(RuntimeError):
    """At least one station's request failed; nothing of the batch may load."""


def require_all_answered(fetched: DataFrame) -> DataFrame:
    """Fail the whole batch when any request got an HTTP error or no answer."""
    failed = fetched.where(F.col("http_status") != 200).count()
    if failed:
        raise FetchFailed(f"{failed} station request(s) failed")
    return fetched


def urllib_transport(url: str, timeout_s: float) -> tuple[int, str | None]:
    """Plain HTTP GET with the standard library; HTTP errors become their status."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
