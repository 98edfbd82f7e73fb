"""Repairs of stored readings, and reports from the small totals of each batch."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pluvio.operators import daily as D
from pluvio.operators import hourly as H
from pluvio.operators import quality as Q
from pluvio.plans import summaries as S
from pluvio.plans.repair import quarantined_readings, repair_bad_readings
from pluvio.plans.store import READINGS_SCHEMA, TableStore

RULES = list(Q.DEFAULT_RULES)


def at(hour, minute=0, month=3):
    return dt.datetime(2026, month, 3, hour, minute)


def table(spark, rows):
    """Readings made up for the test, from ``(id, city, time, amount)``."""
    rows = [(i, c, t, None if v is None else Decimal(v), at(0)) for i, c, t, v in rows]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def load(store, batch, rows):
    store.write_batch(batch, table(store.spark, rows))
    store.commit_batch(batch)


def values(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


@pytest.fixture
def store(spark, tmp_path):
    base = [
        (1, "A,XX", at(1, 5), 900), (2, "A,XX", at(1, 20), 4), (3, "A,XX", at(1, 40), -1),
        (4, "B,XX", at(1, 5), 7), (5, "B,XX", at(1, 30), 900), (6, "A,XX", at(1, month=5), 2),
    ]
    store = TableStore(spark, str(tmp_path / "store"), table(spark, base))
    store.ensure_tables()
    store.publish_hourly(H.hourly_winners(store.readings()))
    load(store, "clean", [(7, "C,XX", at(9), 3)])
    load(store, "mixed", [(8, "C,XX", at(10), -5), (9, "C,XX", None, 1), (10, "D,XX", at(23, month=4), 6)])
    return store


def test_a_repair_moves_bad_readings_and_corrects_their_hours(store):
    before = values(store.readings())
    opened = store.readings()
    corrections = values(repair_bad_readings(store, RULES))
    assert corrections == [
        ("A,XX", at(1), Decimal(900), Decimal(4), 2),
        ("C,XX", at(10), Decimal(-5), None, 1),
    ]
    held = quarantined_readings(store)
    assert {row.id: row.failed_rules for row in held.collect()} == {1: [4], 3: [4], 5: [4], 8: [4], 9: [2]}
    # Both tables together hold each reading once, unchanged; a reader of the table before keeps it.
    assert values(store.readings().unionByName(held.drop("failed_rules"))) == before == values(opened)
    assert values(store.hourly()) == values(H.hourly_first_reading(store.readings()))
    assert "clean" in store.current_batches() and "mixed" not in store.current_batches()
    assert repair_bad_readings(store, RULES).isEmpty() and quarantined_readings(store).count() == 5


def test_a_repair_that_stopped_is_repeated(store, monkeypatch):
    before = values(store.readings())
    with monkeypatch.context() as stop:
        stop.setattr(TableStore, "commit_batch", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            repair_bad_readings(store, RULES)
    assert values(store.readings()) == before and quarantined_readings(store).isEmpty()
    assert repair_bad_readings(store, RULES).count() == 2
    assert quarantined_readings(store).count() == 5


def test_readings_loaded_before_a_repair_reach_the_hourly_table_later_too(store):
    repair_bad_readings(store, RULES)
    load(store, "late", [(11, "A,XX", at(1, 1), 8)])
    assert {row.id for row in store.unpublished_readings().collect()} == {11}


def test_reports_from_summaries_equal_those_from_all_readings(store):
    rules = RULES
    for step in ("base", "adopted", "more", "merged"):
        if step == "adopted":
            S.adopt_base(store)
            S.adopt_base(store)
            assert len(store.current_batches()) == 3
        if step == "more":
            load(store, "more-1", [(12, "A,XX", at(2, month=6), 5), (13, "E,XX", at(2), None)])
        if step == "merged":
            for i in range(4):
                load(store, f"small-{i}", [(20 + i, f"S{i},XX", at(3, i), i)])
            store.merge_batches(at_once=3)
        assert values(S.live_rain_panel(store)) == values(D.live_rain_panel(store.readings()))
        for as_of in (at(1, 30) + dt.timedelta(days=1), at(10, 7) + dt.timedelta(days=1), dt.datetime(2030, 1, 1)):
            expected = values(Q.validate_readings(store.readings(), rules, as_of.replace(tzinfo=dt.timezone.utc)))
            assert values(S.validate_recent(store, rules, as_of)) == expected


def test_a_report_reads_no_readings_that_it_has_summed_up_before(store, monkeypatch):
    S.adopt_base(store)
    panel = values(S.live_rain_panel(store))
    monkeypatch.setattr(TableStore, "batch_readings", lambda *args: pytest.fail("readings were opened"))
    again = S.live_rain_panel(store)
    assert values(again) == panel
    assert all("/summaries/" in path for path in again.inputFiles())
    assert again.where(F.col("city") == "D,XX").count() == 1
