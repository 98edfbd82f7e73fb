"""From the weather service's answers to stored readings and the hourly table.

The answers of one poll time form a cycle.  A cycle with an unusable answer
stores nothing; its reasons are recorded.  The answers of all other cycles are
landed as raw JSON and loaded, the first answer for a station and time winning.
After each load the recent readings are checked against the rule suite, and the
hourly table follows the last cycle that passes.  As with landing cycles, the
outcome of running the polls one after another is computed for all of them in
a few jobs.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.operators import ingest as I
from pluvio.operators.quality import Rule
from pluvio.plans.cycles import cycle_results, gate_sweep
from pluvio.plans.load import stored_in_span
from pluvio.plans.publish import publish_loaded, validate_and_store
from pluvio.plans.store import TableStore
from pluvio.plans.versions import read_or_empty
from pluvio.sources import raw_zone as Z
from pluvio.sources import weather_api as W

LONGEST_CITY = 64
LARGEST_AMOUNT = 9999.99
HOURS_CHECKED = 24
POLLS_LOG_SCHEMA = "poll_ts TIMESTAMP, job_ts TIMESTAMP, attempts INT, stored BOOLEAN, inserted BIGINT"


# How a run keeps an intermediate result under a name: it is written once and read back.
Stage = Callable[[DataFrame, str], DataFrame]


def _stage(store: TableStore, batch: str) -> Stage:
    def staged(df: DataFrame, name: str) -> DataFrame:
        path = f"{store.root}/staging/{batch}/{name}"
        df.write.mode("overwrite").parquet(path)
        return store.spark.read.schema(df.schema).parquet(path)

    return staged


def check_answers(answers: DataFrame) -> DataFrame:
    """Answers with their parsed fields and the ``problem`` that keeps one out of the readings."""
    problem = (
        F.when(F.length("city") > LONGEST_CITY, F.lit("city_too_long"))
        .when(F.col("problem").isNotNull(), F.col("problem"))
        .when(F.abs("rain_1h") > LARGEST_AMOUNT, F.lit("rain_1h_invalid"))
    )
    return W.observation_checks(answers).withColumn("problem", problem).drop("body")


def poll_reasons(checked: DataFrame) -> DataFrame:
    """``[poll_ts, reasons]`` for each poll; one without reasons is good."""
    return checked.groupBy("poll_ts").agg(F.array_sort(F.collect_set("problem")).alias("reasons"))


def add_answers(store: TableStore, good: DataFrame, batch: str, staged: Stage) -> DataFrame:
    """Land the answers of good polls as raw JSON and store the readings that are new.

    Returns these: ``[city, record_ts, rainfall_mm, poll_ts, response_id]``.
    """
    records = good.select(
        "response_id",
        "poll_ts",
        "fetched_ts",
        "city",
        F.timestamp_seconds("dt").alias("record_ts"),
        F.coalesce(W.round2_exact_binary("rain_1h"), F.lit(0.0)).cast("decimal(6,2)").alias("rainfall_mm"),
        W.raw_name("city", "dt").alias("raw_name"),
    )
    records = staged(records, "records")
    Z.write_raw_zone(
        Z.latest_per_name(records, ["fetched_ts", "response_id"]), f"{store.path('raw_zone')}/batch={batch}"
    )

    firsts = records.groupBy(*I.KEY).agg(
        F.min_by(
            F.struct("rainfall_mm", "poll_ts", "response_id"), F.struct("poll_ts", "fetched_ts", "response_id")
        ).alias("first")
    )
    known = stored_in_span(store, records, exclude_batch=batch)
    added = staged(I.unseen(firsts, known).select(*I.KEY, "first.*"), "added")
    count = added.count()
    if count:
        load_time = store.spark.range(1).select(F.current_timestamp()).first()[0]
        store.write_batch(batch, I.stamp_ingestion(added, store.last_id(), load_time))
    store.commit_batch(batch, count, attempted=records.count())
    return added


def load_answers(store: TableStore, answers: DataFrame, rules: list[Rule]) -> DataFrame:
    """Load answers ``[response_id, city, poll_ts, fetched_ts, http_status, body]``.

    Returns the readings added: ``[city, record_ts, rainfall_mm, poll_ts,
    response_id]``.  Answers that were loaded before add nothing.
    """
    store.ensure_tables()
    batch = f"polls-{uuid.uuid4().hex[:12]}"
    staged = _stage(store, batch)
    checked = staged(check_answers(answers), "checked")
    cycles = staged(poll_reasons(checked), "cycles")
    cycles.where(F.size("reasons") > 0).write.parquet(f"{store.path('failed_polls')}/batch={batch}")
    good = cycles.where(F.size("reasons") == 0).select("poll_ts")
    stored = store.readings(exclude_batch=batch)
    added = add_answers(store, checked.join(good, "poll_ts", "left_semi"), batch, staged)

    first_poll = good.agg(F.min("poll_ts")).first()[0]
    if first_poll is not None:
        since = F.lit(first_poll) - F.expr(f"INTERVAL {HOURS_CHECKED} HOURS")
        sweep = gate_sweep(
            stored.where(F.col("record_ts") >= since),
            added.withColumnRenamed("poll_ts", "cycle_ts"),
            good.withColumnRenamed("poll_ts", "cycle_ts"),
            rules,
            hours=HOURS_CHECKED,
            delay=0,
        )
        sweep = staged(sweep, "sweep")
        store.store_results(cycle_results(sweep, rules, delay=0), batch)
        broken = sum(F.col(f"b{r.rule_id}") for r in rules)
        passed = sweep.where(broken == 0).agg(F.max("cycle_ts")).first()[0]
        if passed is not None:
            taken = added.where(F.col("poll_ts") <= F.lit(passed)).select(*I.KEY, "rainfall_mm")
            publish_loaded(
                store,
                store.unpublished_readings(exclude_batch=batch).select(*taken.columns).unionByName(taken),
                stored.select(*taken.columns).unionByName(taken),
                held=[batch],
            )
    store.merge_batches()
    return added.select("city", "record_ts", "rainfall_mm", "poll_ts", "response_id")


def polls_log(store: TableStore) -> DataFrame:
    """What became of each poll that a job has taken."""
    return read_or_empty(store.spark, store.path("polls_log"), POLLS_LOG_SCHEMA)


def run_due_polls(
    store: TableStore,
    answers: DataFrame,
    rules: list[Rule],
    job_time: dt.datetime,
    ask_again: Callable[[DataFrame], DataFrame],
    retry_after_s: float = 60.0,
) -> None:
    """Take the polls made before ``job_time`` that no job has taken yet.

    A poll with an unusable answer is tried once more after ``retry_after_s``
    seconds: ``ask_again`` gets the answers of all such polls and returns new
    ones with the same columns.  A poll that fails again stores nothing.  Why an
    attempt failed is kept in ``failed_attempts``.  The hourly table takes in
    the readings only if those of the last day pass all rules.

    A poll counts as taken once it is in :func:`polls_log`, at the very end.  A
    job that stopped after its readings became visible is finished by the next
    one, from what it had staged.
    """
    spark = store.spark
    store.ensure_tables()
    log = polls_log(store)
    # Every job that takes polls adds rows, so only an unfinished one leaves its name to the next.
    batch = f"due_polls-{log.count():012d}"
    stage = f"{store.root}/staging/{batch}"
    staged = _stage(store, batch)
    resumed = store.is_committed(batch)
    if not resumed:
        due = answers.where(F.col("poll_ts") < F.lit(job_time)).join(log, "poll_ts", "left_anti")
        first = staged(check_answers(due), "first")
        if first.isEmpty():
            return
        reasons = staged(poll_reasons(first), "first_reasons")
        failed = reasons.where(F.size("reasons") > 0)
        final, outcome = first, reasons.withColumn("attempts", F.lit(1))
        attempts = outcome
        if not failed.isEmpty():
            time.sleep(retry_after_s)
            second = staged(check_answers(ask_again(due.join(failed, "poll_ts", "left_semi"))), "second")
            again = staged(poll_reasons(second), "second_reasons").withColumn("attempts", F.lit(2))
            final = first.join(failed, "poll_ts", "left_anti").unionByName(second)
            # A poll that got no answer at all the second time keeps its first reasons.
            silent = failed.join(again, "poll_ts", "left_anti").withColumn("attempts", F.lit(2))
            outcome = outcome.where(F.size("reasons") == 0).unionByName(again).unionByName(silent)
            attempts = attempts.unionByName(again)
        attempts.where(F.size("reasons") > 0).write.mode("overwrite").parquet(
            f"{store.path('failed_attempts')}/batch={batch}"
        )
        outcome = staged(outcome.withColumn("job_ts", F.lit(job_time)), "outcome")
        good = outcome.where(F.size("reasons") == 0)
        add_answers(store, final.join(good, "poll_ts", "left_semi"), batch, staged)

    outcome, added = (spark.read.parquet(f"{stage}/{name}") for name in ("outcome", "added"))
    *_, passed = validate_and_store(store, rules, outcome.select("job_ts").first()[0])
    if passed:
        publish_loaded(store, store.unpublished_readings(), store.readings())
    inserted = added.groupBy("poll_ts").agg(F.count(F.lit(1)).alias("inserted"))
    # One file, so that a job is recorded whole or not at all.
    outcome.join(inserted, "poll_ts", "left").select(
        "poll_ts",
        "job_ts",
        "attempts",
        (F.size("reasons") == 0).alias("stored"),
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
    ).coalesce(1).write.mode("append").parquet(store.path("polls_log"))
    store.merge_batches()
    if resumed:
        run_due_polls(store, answers, rules, job_time, ask_again, retry_after_s)
