"""Validate, gate and publish: the hourly table changes only after a passing run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pluvio.operators import hourly as H
from pluvio.operators import quality as Q
from pluvio.plans.store import TableStore
from pluvio.plans.summaries import validate_recent


@dataclass
class GateOutcome:
    run_name: str
    evaluated: int
    rules_failed: int
    success: bool
    version: int | None


def store_run(store: TableStore, results: DataFrame, as_of) -> DataFrame:
    """Keep a run's per-rule results and summarise this run alone.

    Earlier runs at the same time stay stored but don't count: after a repair
    of the data, a repeated run can pass.
    """
    results = Q.stamp_results(results, as_of)
    # One row per rule, evaluated once.
    ran = store.spark.createDataFrame(results.collect(), results.schema)
    store.store_results(ran)
    return Q.run_summary(ran, as_of)


def validate_and_store(store: TableStore, rules: list[Q.Rule], as_of) -> tuple[str, int, int, bool]:
    """Run the suite on the store's last day of readings and keep the per-rule results."""
    store.ensure_tables()
    results = validate_recent(store, rules, as_of)
    summary = store_run(store, results, as_of).first()
    return summary["run_name"], summary["evaluated"], summary["rules_failed"], summary["success"]


def publish_loaded(
    store: TableStore, new: DataFrame, readings: DataFrame, held: list[str] | None = None
) -> int:
    """Publish the hourly table with ``new`` readings, reading only what they touch.

    All ``readings`` that the table should then show are read only if there is
    no table yet that the new ones could be merged into.  ``held`` names batches
    of which some readings wait for a later publish.
    """
    version = store.merge_hourly(H.hourly_winners(new), held)
    return version or store.publish_hourly(H.hourly_winners(readings), held)


def publish_if_valid(store: TableStore, rules: list[Q.Rule], as_of) -> GateOutcome:
    """Validate at ``as_of``; on success publish a new hourly version from all readings.

    A failed gate keeps the previous version current and leaves the loaded
    readings in place.
    """
    name, evaluated, failed, ok = validate_and_store(store, rules, as_of)
    version = None
    if ok:
        version = store.publish_hourly(H.hourly_winners(store.readings()))
    return GateOutcome(name, evaluated, failed, ok, version)


def refresh_days_since(store: TableStore, since) -> int:
    """Replace the hourly rows of the days loaded into since ``since``; keep the rest.

    Readings are read for these days alone: as time spans, they reach the scan.
    """
    days = sorted(r["day"] for r in H.touched_days(store.readings(), since).collect())
    table = store.spark.createDataFrame([(day,) for day in days], "day date")
    spans: list[tuple] = []
    for day in days:
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        end = start + dt.timedelta(days=1, microseconds=-1)
        if spans and start - spans[-1][1] < dt.timedelta(seconds=1):
            spans[-1] = (spans[-1][0], end)
        else:
            spans.append((start, end))
    return store.replace_hourly_days(H.hourly_winners(store.readings(spans=spans)), table)


@dataclass
class CycleOutcome:
    attempted: int
    inserted: int
    gate: GateOutcome


def run_cycle(store: TableStore, landed, rules: list[Q.Rule], as_of, merge: bool = True) -> CycleOutcome:
    """One pass over a landed batch: load, validate, keep results, gate, publish.

    A missing hourly table is first created from the readings already
    stored, as a view over them would be.  Safe to repeat: a replayed batch inserts nothing.  The hourly table is
    refreshed only when the gate passes -- with all readings loaded since the
    last passing publish, so those of failed cycles are caught up, or in full; a failed gate leaves it unchanged and the loaded rows stay.
    """
    from pluvio.plans.load import load_raw_zone

    store.ensure_tables()
    if store.current_version() is None:
        # Created from the readings stored before the load; only later
        # refreshes are gated.
        store.publish_hourly(H.hourly_winners(store.readings()))
    loaded = load_raw_zone(store, landed)
    name, evaluated, failed, ok = validate_and_store(store, rules, as_of)
    version = None
    if ok:
        if merge:
            version = publish_loaded(store, store.unpublished_readings(), store.readings())
        else:
            version = store.publish_hourly(H.hourly_winners(store.readings()))
    return CycleOutcome(loaded.attempted, loaded.inserted, GateOutcome(name, evaluated, failed, ok, version))
