"""Small totals of stored readings, kept for each batch so that reports needn't read the readings.

A summary reduces readings to few rows, from which a report gives the same
answer as from all of them: the latest reading of each station, or counts of
broken rules for every ten minutes.  Batches never change once they are
committed, so each is reduced once, by the first report after its load.  The
result is written whole and then logged; a report adds up the rows of the
batches in use.

The base table that a store was opened on isn't the store's own and may change.
It is reduced anew for each report, unless :func:`adopt_base` has made it a batch.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import cycle_start
from pluvio.operators import daily as D
from pluvio.operators import quality as Q
from pluvio.plans.store import BASE, TableStore
from pluvio.plans.versions import read_or_empty
from pluvio.sources.tables import READINGS_SCHEMA

SUMMARIES_LOG_SCHEMA = "name STRING, run STRING, batch STRING"
SLOT_MINUTES = 10


@dataclass(frozen=True)
class Summary:
    """``reduce(readings, *keys)`` gives the few rows that stand for the readings of each ``keys``."""

    name: str
    reduce: Callable[..., DataFrame]


def adopt_base(store: TableStore) -> None:
    """Copy the base table into a batch of the store, which takes its place.

    Lasting tables then no longer depend on it.  Nothing happens the second time.
    """
    if BASE not in store.table_batches():
        return
    batch = f"base-{uuid.uuid4().hex[:12]}"
    store.write_batch(batch, store.base)
    store.commit_batch(batch, replaces=[BASE])


def summary_rows(store: TableStore, summary: Summary, since: dt.datetime | None = None) -> DataFrame:
    """The summary of all readings stored, a row set for each batch.

    Batches without one are reduced first, all in one job.  With ``since``, only
    readings of the base table from that time on are read; rows of batches come
    in full, for the caller to choose from.
    """
    spark, root = store.spark, f"{store.path('summaries')}/{summary.name}"
    in_use = store.table_batches()
    batches = [batch for batch in in_use if batch != BASE]
    log = read_or_empty(spark, store.path("summaries_log"), SUMMARIES_LOG_SCHEMA)
    runs = {row["batch"]: row["run"] for row in log.where(F.col("name") == summary.name).collect()}
    missing = [batch for batch in batches if batch not in runs]
    if missing:
        run = uuid.uuid4().hex[:12]
        summary.reduce(store.batch_readings(missing), "batch").write.parquet(f"{root}/run={run}")
        spark.createDataFrame(
            [(summary.name, run, batch) for batch in missing], SUMMARIES_LOG_SCHEMA
        ).coalesce(1).write.mode("append").parquet(store.path("summaries_log"))
        runs |= dict.fromkeys(missing, run)

    base = store.base if BASE in in_use else spark.createDataFrame([], READINGS_SCHEMA)
    if since is not None:
        base = base.where(F.col("record_ts") >= F.lit(since))
    rows = summary.reduce(base)
    folders = sorted({runs[batch] for batch in batches})
    if not folders:
        return rows
    # A batch may have been reduced by two reports at once: its logged run counts.
    wanted = [f"{runs[batch]}/{batch}" for batch in batches]
    stored = (
        spark.read.schema(f"{_ddl(rows)}, batch STRING, run STRING")
        .option("basePath", root)
        .parquet(*(f"{root}/run={run}" for run in folders))
        .where(F.concat_ws("/", "run", "batch").isin(wanted))
    )
    return rows.unionByName(stored.select(*rows.columns))


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)


def _latest(readings: DataFrame, *keys: str) -> DataFrame:
    newest = F.max_by(F.struct("record_ts", "rainfall_mm"), "record_ts").alias("newest")
    return readings.where("record_ts IS NOT NULL").groupBy("city", *keys).agg(newest).select("city", "newest.*", *keys)


LATEST = Summary("latest_reading", _latest)


def live_rain_panel(store: TableStore) -> DataFrame:
    """The latest reading of each station, as :func:`pluvio.operators.daily.live_rain_panel` gives it."""
    return D.live_rain_panel(summary_rows(store, LATEST))


def rule_slots(rules: list[Q.Rule]) -> Summary:
    """Counts of broken rules for every ten minutes of event time.  Another suite makes another summary."""
    suite = hashlib.sha256(repr(sorted(rules, key=lambda rule: rule.rule_id)).encode()).hexdigest()[:12]

    def reduce(readings: DataFrame, *keys: str) -> DataFrame:
        slot = cycle_start("record_ts", SLOT_MINUTES).alias("slot_ts")
        return Q.rule_counts(readings.where("record_ts IS NOT NULL"), rules, slot, *keys)

    return Summary(f"rule_slots_{suite}", reduce)


def validate_recent(store: TableStore, rules: list[Q.Rule], as_of, hours: int = 24) -> DataFrame:
    """The results of :func:`pluvio.operators.quality.validate_readings` for a run at ``as_of``.

    They add up the counts of whole slots.  Readings are read for one slot at
    most, which the first moment of the scope may cut in two.
    """
    start = Q.as_timestamp(as_of) - dt.timedelta(hours=hours)
    size = dt.timedelta(minutes=SLOT_MINUTES)
    cut = (start - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) % size
    whole = start + (size - cut if cut else cut)
    counts = summary_rows(store, rule_slots(rules), since=whole).where(F.col("slot_ts") >= F.lit(whole)).drop("slot_ts")
    if cut:
        edge = store.readings(spans=[(start, whole - dt.timedelta(microseconds=1))])
        counts = counts.unionByName(Q.rule_counts(edge, rules))
    totals = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts.columns))
    return Q.rule_results(totals, rules)
