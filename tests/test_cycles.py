"""The set-based cycle replay equals running the cycles one by one."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pluvio.operators import ingest as I
from pluvio.operators import quality as Q
from pluvio.plans import cycles as C
from pluvio.plans.store import TableStore
from pluvio.sources import tables as T

CYCLE = dt.timedelta(minutes=10)
DAY = dt.timedelta(hours=24)
LOWER = dt.datetime(2025, 1, 1)


def _breaks(city, ts, mm) -> bool:
    return city is None or mm is None or ts < LOWER or mm < 0 or mm > 500


def sequential(parsed_rows, base_rows, validate=True):
    """Brute force: walk the cycles in order, exactly as a scheduler would."""
    by_cycle: dict[dt.datetime, list] = {}
    for r in parsed_rows:
        ts = r["modified_ts"]
        start = dt.datetime.fromtimestamp((int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) // 600) * 600,
                                          dt.timezone.utc).replace(tzinfo=None)
        by_cycle.setdefault(start, []).append(r)
    stored = {(c, t): m for c, t, m in base_rows}
    rec_ts = np.array([t.timestamp() for (_, t) in stored], dtype=float)
    bad = np.array([_breaks(c, t, float(m)) for (c, t), m in stored.items()], dtype=bool)
    out, inserted_rows = {}, []
    last_pass_state = dict(stored) if validate else None
    for cycle in sorted(by_cycle):
        rows = by_cycle[cycle]
        if any(r["reason"] is not None for r in rows):
            out[cycle] = (len(rows), 0, True, None)
            continue
        new = 0
        for r in sorted(rows, key=lambda r: (r["modified_ts"], r["raw_name"], r["rainfall_mm"])):
            key = (r["city"], r["record_ts"])
            if key in stored:
                continue
            mm = Decimal(repr(r["rainfall_mm"])).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
            stored[key] = mm
            inserted_rows.append((key[0], key[1], mm, cycle))
            rec_ts = np.append(rec_ts, key[1].timestamp())
            bad = np.append(bad, _breaks(key[0], key[1], float(mm)))
            new += 1
        gate = None
        if validate:
            lo = (cycle + CYCLE - DAY).timestamp()
            gate = not bool(np.any(bad & (rec_ts >= lo)))
            if gate:
                last_pass_state = dict(stored)
        out[cycle] = (len(rows), new, False, gate)
    return out, {(c, t): m for (c, t, m, _) in inserted_rows}, last_pass_state


def load_setup(spark, tables_dir):
    landed = T.landed_records(spark, tables_dir)
    parsed = [r.asDict() for r in I.parse_landed(landed).collect()]
    base = [(r.city, r.record_ts, r.rainfall_mm) for r in T.readings(spark, tables_dir).collect()]
    rules = Q.load_rules(T.rule_suite(spark, tables_dir))
    return landed, parsed, base, rules


@pytest.fixture(scope="module")
def setup(spark, small_dir):
    return load_setup(spark, small_dir)


def test_ingest_cycles_equal_sequential_run(spark, small_dir, setup, tmp_path):
    landed, parsed, base, rules = setup
    expected, inserted, last_state = sequential(parsed, base)
    store = TableStore(spark, str(tmp_path / "store"), T.readings(spark, small_dir))
    run = C.run_cycles(store, landed, rules)
    got = {r.cycle_ts: (r.attempted, r.inserted, r.rejected, r.gate_passed) for r in run.cycles.collect()}
    assert got == expected
    results = C.cycle_rule_results(store)
    validated = sum(1 for v in expected.values() if not v[2])
    assert results.count() == validated * len(rules)
    failed_runs = {r.run_ts for r in results.where("NOT success").collect()}
    assert len(failed_runs) == sum(1 for v in expected.values() if v[3] is False)
    appended = {(r.city, r.record_ts): r.rainfall_mm for r in store.appended_readings().collect()}
    assert appended == inserted
    hourly = {(r.city, r.hour_ts): r.rainfall_mm for r in store.hourly().collect()}
    want = {}
    for (city, ts), mm in sorted(last_state.items(), key=lambda kv: kv[0][1]):
        want.setdefault((city, ts.replace(minute=0, second=0, microsecond=0)), mm)
    assert hourly == want


def test_chunked_cycles_equal_one_run(spark, small_dir, setup, tmp_path):
    landed, parsed, base, rules = setup
    expected, inserted, _ = sequential(parsed, base)
    store = TableStore(spark, str(tmp_path / "store"), T.readings(spark, small_dir))
    chunks = 0
    while True:
        run = C.run_cycles(store, landed, rules, max_cycles=250)
        chunks += 1
        if run.cycles.count() == 0:
            break
    assert chunks >= 3
    got = {r.cycle_ts: (r.attempted, r.inserted, r.rejected, r.gate_passed)
           for r in C.cycles_log(store).collect()}
    assert got == expected
    appended = {(r.city, r.record_ts): r.rainfall_mm for r in store.appended_readings().collect()}
    assert appended == inserted
    ids = [r.id for r in store.appended_readings().collect()]
    assert len(ids) == len(set(ids))
    assert min(ids) > max(r.id for r in T.readings(spark, small_dir).select("id").collect())


def test_rebuild_from_empty_equals_sequential(spark, setup, tmp_path):
    landed, parsed, _, _ = setup
    _, inserted, _ = sequential(parsed, [], validate=False)
    store = TableStore(spark, str(tmp_path / "store"))
    C.run_cycles(store, landed, None, validate=False)
    got = {(r.city, r.record_ts): r.rainfall_mm for r in store.readings().collect()}
    assert got == inserted
    again = C.run_cycles(store, landed, None, validate=False)
    assert again.cycles.count() == 0
    assert store.readings().count() == len(inserted)


def test_cycles_on_odd_tables_equal_sequential_run(spark, odd_dir, tmp_path):
    landed, parsed, base, rules = load_setup(spark, odd_dir)
    expected, inserted, _ = sequential(parsed, base)
    store = TableStore(spark, str(tmp_path / "store"), T.readings(spark, odd_dir))
    run = C.run_cycles(store, landed, rules)
    got = {r.cycle_ts: (r.attempted, r.inserted, r.rejected, r.gate_passed) for r in run.cycles.collect()}
    assert got == expected
    appended = {(r.city, r.record_ts): r.rainfall_mm for r in store.appended_readings().collect()}
    assert appended == inserted


def _landed_rows(draw_rows):
    """Landed files built from drawn tuples; bodies are made up for the test."""
    import json

    base_t = dt.datetime(2025, 6, 1, 12, 0, 0)
    rows = []
    for i, (minute, city, rec_min, value, broken) in enumerate(draw_rows):
        modified = base_t + dt.timedelta(minutes=minute, seconds=i)
        record = base_t + dt.timedelta(minutes=rec_min)
        if broken == 1:
            body = '{"city": "' + city + '", "record_ts": '
        elif broken == 2:
            body = json.dumps({"city": None, "record_ts": f"{record:%Y-%m-%d %H:%M:%S}+00:00", "rainfall_mm": value})
        else:
            body = json.dumps({"city": city, "record_ts": f"{record:%Y-%m-%d %H:%M:%S}+00:00", "rainfall_mm": value})
        rows.append((f"{city.split(',')[0].lower()}_{i % 5}.json", modified, body))
    return rows



ROW = st.tuples(
    st.integers(min_value=0, max_value=90),
    st.sampled_from(["A,XX", "B,YY", "a,xx"]),
    st.integers(min_value=-60, max_value=60),
    st.sampled_from([0.0, 0.5, 1.25, 600.0, -1.0, 2.675]),
    st.sampled_from([0, 0, 0, 0, 1, 2]),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_cycle_replay_property(spark, tmp_path_factory, drawn):
    landed = spark.createDataFrame(_landed_rows(drawn), "raw_name string, modified_ts timestamp, body string")
    base = spark.createDataFrame(
        [(1, "A,XX", dt.datetime(2025, 6, 1, 12, 0, 0), "0.10", None)],
        "id bigint, city string, record_ts timestamp, v string, ingestion_ts timestamp",
    ).select("id", "city", "record_ts", F.col("v").cast("decimal(6,2)").alias("rainfall_mm"), "ingestion_ts")
    parsed = [r.asDict() for r in I.parse_landed(landed).collect()]
    expected, inserted, _ = sequential(parsed, [(r.city, r.record_ts, r.rainfall_mm) for r in base.collect()])
    store = TableStore(spark, str(tmp_path_factory.mktemp("store")), base)
    run = C.run_cycles(store, landed, list(Q.DEFAULT_RULES))
    got = {r.cycle_ts: (r.attempted, r.inserted, r.rejected, r.gate_passed) for r in run.cycles.collect()}
    assert got == expected
    appended = {(r.city, r.record_ts): r.rainfall_mm for r in store.appended_readings().collect()}
    assert appended == inserted


def test_files_that_land_in_a_recorded_cycle_are_loaded_later(spark, setup, tmp_path):
    """Two files of one slot, with a run between them; their content is made up for the test."""
    _, _, _, rules = setup
    base_t = dt.datetime(2025, 6, 1, 12, 1)
    rows = [
        (f"a_{i}.json", base_t + dt.timedelta(minutes=i),
         f'{{"city": "A,XX", "record_ts": "2025-06-01 11:5{i}:00+00:00", "rainfall_mm": 1}}')
        for i in range(3)
    ]
    landed = spark.createDataFrame(rows, "raw_name string, modified_ts timestamp, body string")
    store = TableStore(spark, str(tmp_path / "store"))
    for files, inserted in ((1, 1), (2, 1), (2, 0), (3, 1)):
        run = C.run_cycles(store, landed.where(F.col("raw_name") < f"a_{files}"), rules)
        assert sum(r.inserted for r in run.cycles.collect()) == inserted
        assert store.readings().count() == min(files, 3)
    assert store.hourly().count() == 1
    ids = [r.id for r in store.readings().collect()]
    assert len(set(ids)) == 3


class Stop(Exception):
    """Stands for a run that is cut off."""


@pytest.mark.parametrize("max_cycles", [None, 1])
def test_a_run_stopped_after_its_readings_are_visible_is_finished(spark, setup, tmp_path, monkeypatch, max_cycles):
    """Three cycles of one file each, the third landing after the stop; their content is made up for the test."""
    _, _, _, rules = setup
    rows = [
        (f"a_{i}.json", dt.datetime(2025, 6, 1, 12, 10 * i + 1),
         f'{{"city": "A,XX", "record_ts": "2025-06-01 1{i}:00:00+00:00", "rainfall_mm": 1}}')
        for i in range(3)
    ]
    landed = spark.createDataFrame(rows, "raw_name string, modified_ts timestamp, body string")
    store = TableStore(spark, str(tmp_path / "store"))
    commit = store.commit_batch

    def commit_and_stop(*args):
        commit(*args)
        raise Stop

    monkeypatch.setattr(store, "commit_batch", commit_and_stop)
    with pytest.raises(Stop):
        C.run_cycles(store, landed.where("raw_name < 'a_2'"), rules, max_cycles=max_cycles)
    store = TableStore(spark, str(tmp_path / "store"))
    cycles = []
    while found := C.run_cycles(store, landed, rules, max_cycles=max_cycles).cycles.collect():
        cycles += found
    assert sorted((r.cycle_ts, r.attempted, r.inserted, r.gate_passed) for r in cycles) == [
        (dt.datetime(2025, 6, 1, 12, 10 * i), 1, 1, True) for i in range(3)
    ]
    assert sorted(cycles) == sorted(C.cycles_log(store).collect())
    assert sorted(r.record_ts.hour for r in store.readings().collect()) == [10, 11, 12]
    assert store.hourly().count() == 3
    assert C.cycle_rule_results(store).count() == 3 * len(rules)


def test_a_late_file_is_loaded_though_another_of_its_slot_was_replaced(spark, tmp_path):
    """The files' content is made up for the test."""
    def landed(*files):
        rows = [
            (f"a_{i}.json", dt.datetime(2025, 6, 1, 12, minute),
             f'{{"city": "A,XX", "record_ts": "2025-06-01 11:0{i}:00+00:00", "rainfall_mm": 1}}')
            for i, minute in files
        ]
        return spark.createDataFrame(rows, "raw_name string, modified_ts timestamp, body string")

    store = TableStore(spark, str(tmp_path / "store"))
    C.run_cycles(store, landed((0, 1), (1, 2)), None, validate=False)
    C.run_cycles(store, landed((0, 21), (1, 2), (2, 5)), None, validate=False)
    assert sorted(r.record_ts.minute for r in store.readings().collect()) == [0, 1, 2]
