"""Replaying landing cycles: load, validate, gate and publish, in cycle order.

A landing cycle is the set of landed files whose ``modified_ts`` falls in
the same 10-minute slot.  Run one after another, each cycle

1. is rejected whole when any of its records breaks the readings schema;
2. otherwise inserts its keys that are not stored yet (first arrival wins);
3. validates the readings whose event time is in the 24 hours before the
   end of the cycle (no upper bound) against the rule suite;
4. republishes the hourly table only when every rule passes.

Running thousands of cycles as thousands of small jobs would spend all its
time scheduling.  The sequential outcome is instead computed set-based, in
one job per step, with the same result:

- a key is inserted by the first accepted cycle that carries it, from that
  cycle's first arrival -- arrival order (``modified_ts``, ``raw_name``,
  value) already orders cycles, so this is one ``min_by`` per key over the
  good rows of accepted cycles, minus the keys stored before the run;
- a stored row ``r`` (stored from cycle ``a_r`` on, or from the start) is in
  cycle ``c``'s validation scope exactly when ``a_r <= c <= record_ts + 24h -
  10 min``.  Each row therefore adds +1 at the start of an interval of
  cycle slots and -1 after its end; a running sum over slots gives every
  cycle's scope size and per-rule breaking counts (an interval sweep);
- the hourly table a run leaves behind is the hourly table of the readings
  stored at its last passing cycle; when none passes, it is the table as it
  was, created from the readings stored before the first cycle if absent.

Pending cycles can be committed in chunks (``max_cycles``); each chunk
writes its readings batch, its rule results and (when a gate passed) a new
hourly version, then records its cycles in ``cycles_log``.  A rerun takes the
files that no recorded run has processed, so it resumes at the first
unfinished cycle and also loads files that landed in a recorded cycle's slot
after its run; those get a log row of their own.  A run that stopped after its
readings became visible is finished first, from the rows that it staged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions import cycle_start, run_name
from pluvio.operators import hourly as H
from pluvio.operators import ingest as I
from pluvio.operators.quality import Rule
from pluvio.plans.load import stored_in_span
from pluvio.plans.publish import publish_loaded
from pluvio.plans.store import RESULTS_SCHEMA, TableStore, read_or_empty

CYCLES_LOG_SCHEMA = (
    "cycle_ts TIMESTAMP, attempted BIGINT, inserted BIGINT, rejected BOOLEAN, gate_passed BOOLEAN"
)


FILES_SCHEMA = "raw_name STRING, modified_ts TIMESTAMP, batch STRING"


@dataclass
class CycleRun:
    cycles: DataFrame  # one row per cycle processed by this run
    published_version: int | None


def cycles_log(store: TableStore) -> DataFrame:
    return read_or_empty(store.spark, store.path("cycles_log"), CYCLES_LOG_SCHEMA)


def next_batch(store: TableStore) -> str:
    """The batch of the next run, named after the number of rows in ``cycles_log``.

    Every run adds rows, so the batches of recorded runs are those with a
    lower name, and a run that stopped before it was recorded keeps its name.
    """
    return f"cycles-{cycles_log(store).count():012d}"


def pending_files(
    landed: DataFrame, store: TableStore, minutes: int = 10, max_cycles: int | None = None
) -> DataFrame:
    """Landed files that no recorded run has processed.

    A run may come while its last cycle's slot is still filling, and a landed
    file may be replaced later, so every file is compared with the recorded
    ones: by name and time, without its content.  Contents are then read from
    the time of the first pending file on.
    """
    done = read_or_empty(store.spark, store.path("cycle_files"), FILES_SCHEMA)
    done = done.where(F.col("batch") < next_batch(store)).select("raw_name", "modified_ts")
    files = landed.select("raw_name", "modified_ts").where("modified_ts IS NOT NULL").distinct()
    new = files.join(done, _same_file(files, done), "left_anti")
    if max_cycles:
        cycle = cycle_start("modified_ts", minutes).alias("cycle_ts")
        last = new.select(cycle).distinct().orderBy("cycle_ts").limit(max_cycles).agg(F.max("cycle_ts")).first()[0]
        new = new.where(cycle_start("modified_ts", minutes) <= F.lit(last))
    first, last = new.agg(F.min("modified_ts"), F.max("modified_ts")).first()
    recent = landed.where(F.col("modified_ts").between(F.lit(first), F.lit(last)))
    return recent.join(new, _same_file(recent, new), "left_semi").select("raw_name", "modified_ts", "body")


def _same_file(a: DataFrame, b: DataFrame) -> Column:
    return a["raw_name"].eqNullSafe(b["raw_name"]) & (a["modified_ts"] == b["modified_ts"])


def cycle_outcomes(rows: DataFrame) -> DataFrame:
    """``[cycle_ts, attempted, bad_rows, rejected]`` per landing cycle."""
    return rows.groupBy("cycle_ts").agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_rows"),
    ).withColumn("rejected", F.col("bad_rows") > 0)


def cycle_inserts(rows: DataFrame, outcomes: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys inserted by the run, each with the cycle that inserts it."""
    accepted = outcomes.where(~F.col("rejected")).select("cycle_ts")
    good = rows.join(accepted, "cycle_ts", "left_semi")
    firsts = good.groupBy(*I.KEY).agg(
        F.min_by(
            F.struct("rainfall_mm", "raw_name", "modified_ts", "cycle_ts"), I.arrival_key()
        ).alias("w")
    ).select(*I.KEY, "w.rainfall_mm", "w.raw_name", "w.modified_ts", "w.cycle_ts")
    return I.unseen(firsts, stored).select(
        *I.KEY, I.to_amount("rainfall_mm").alias("rainfall_mm"), "raw_name", "modified_ts", "cycle_ts"
    )


def _slot(ts, minutes: int):
    return F.floor(F.unix_seconds(ts) / (minutes * 60)).cast("bigint")


def gate_sweep(
    stored: DataFrame,
    inserted: DataFrame,
    cycles: DataFrame,
    rules: list[Rule],
    minutes: int = 10,
    hours: int = 24,
    delay: int | None = None,
) -> DataFrame:
    """Per cycle: rows in validation scope and per-rule breaking / divisor counts.

    A cycle looks back ``hours`` from ``delay`` minutes after its start, by
    default from its end.  ``stored`` rows are present from the start; ``inserted`` rows from their
    ``cycle_ts`` on.  Events are summed per slot first (partial aggregation,
    at most one row per slot and task); the running sum over slots is then
    taken block by block (:func:`running_totals`).
    """
    reach = F.expr(f"INTERVAL {hours * 60 - (minutes if delay is None else delay)} MINUTES")
    measures = ["n"] + [f"b{r.rule_id}" for r in rules] + [f"d{r.rule_id}" for r in rules]

    def events(df: DataFrame, start_slot) -> DataFrame:
        cols = [F.lit(1).alias("n")]
        cols += [r.breaks().cast("int").alias(f"b{r.rule_id}") for r in rules]
        cols += [
            (F.lit(1) if r.rule_type == "not_null" else F.col(r.column_name).isNotNull().cast("int"))
            .alias(f"d{r.rule_id}")
            for r in rules
        ]
        spans = df.where(F.col("record_ts").isNotNull()).select(
            start_slot.alias("lo"), (_slot(F.col("record_ts") + reach, minutes) + 1).alias("hi"), *cols
        ).where(F.col("lo") < F.col("hi"))
        plus = spans.select(F.col("lo").alias("slot"), *measures)
        minus = spans.select(F.col("hi").alias("slot"), *[(-F.col(m)).alias(m) for m in measures])
        return plus.unionByName(minus)

    base_events = events(stored, F.lit(0).cast("bigint"))
    new_events = events(inserted, _slot(F.col("cycle_ts"), minutes))
    per_slot = base_events.unionByName(new_events).groupBy("slot").agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    marks = cycles.select(_slot(F.col("cycle_ts"), minutes).alias("slot"), "cycle_ts")
    grid = per_slot.join(marks, "slot", "full").select(
        "slot", "cycle_ts", *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in measures]
    )
    return running_totals(grid, measures, block=BLOCK_SLOTS).where(F.col("cycle_ts").isNotNull()).drop("slot")


# Slots per block of the two-level running sum: 30 days of 10-minute slots.
BLOCK_SLOTS = 30 * 144


def running_totals(grid: DataFrame, measures: list[str], block: int = BLOCK_SLOTS) -> DataFrame:
    """Running sums of ``measures`` over ``slot``, computed in blocks.

    Within each block of ``block`` consecutive slots a window (partitioned by
    block) gives the running sum; a running sum over the block totals -- one
    row per block, about a dozen a year -- gives each block's offset.  So no
    partition holds more than one block of slots, however long the span.
    """
    keyed = grid.withColumn("block", F.floor(F.col("slot") / block))
    inside = Window.partitionBy("block").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    within = keyed.select(
        "block", "slot", *[c for c in grid.columns if c not in measures and c != "slot"],
        *[F.sum(m).over(inside).alias(m) for m in measures],
    )
    totals = keyed.groupBy("block").agg(*[F.sum(m).alias(m) for m in measures])
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "block", *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"off_{m}") for m in measures]
    )
    joined = within.join(F.broadcast(offsets), "block")
    return joined.select(
        "slot", *[c for c in grid.columns if c not in measures and c != "slot"],
        *[(F.col(m) + F.col(f"off_{m}")).alias(m) for m in measures],
    )


def cycle_results(sweep: DataFrame, rules: list[Rule], delay: int = 10) -> DataFrame:
    """Per-rule results of every validated cycle, in the results-store shape."""
    run_ts = F.col("cycle_ts") + F.expr(f"INTERVAL {delay} MINUTES")
    rows = [
        F.struct(
            F.lit(r.rule_id).cast("int").alias("rule_id"),
            F.lit(r.rule_type).alias("rule_type"),
            F.lit(r.column_name).alias("column_name"),
            F.col("n").cast("bigint").alias("element_count"),
            F.col(f"b{r.rule_id}").cast("bigint").alias("unexpected_count"),
            F.when(F.col(f"d{r.rule_id}") > 0, F.col(f"b{r.rule_id}") * 100.0 / F.col(f"d{r.rule_id}"))
            .alias("unexpected_percent"),
            (F.col(f"b{r.rule_id}") == 0).alias("success"),
        )
        for r in rules
    ]
    return sweep.select(
        run_name(run_ts).alias("run_name"), run_ts.alias("run_ts"), F.inline(F.array(*rows))
    )


def landing_batch(ts, minutes: int = 10, run_after: int | None = None) -> Column:
    """The time that names the batch a landed file belongs to: the start of its slot.

    With a run ``run_after`` minutes into each slot, files that land after it
    form a batch of their own, named after the time of that run.
    """
    slot = cycle_start(ts, minutes)
    if run_after is None:
        return slot
    run = slot + F.expr(f"INTERVAL {run_after} MINUTES")
    return F.when(F.col(ts) >= run, run).otherwise(slot)


def run_time(batch_ts, minutes: int = 10, run_after: int | None = None) -> Column:
    """When a batch named by :func:`landing_batch` is loaded; by default at the end of its slot."""
    slot = cycle_start(batch_ts, minutes)
    after = minutes if run_after is None else run_after
    own = slot + F.expr(f"INTERVAL {after} MINUTES")
    return F.when(F.col(batch_ts) == slot, own).otherwise(own + F.expr(f"INTERVAL {minutes} MINUTES"))


def _load(
    store: TableStore,
    landed: DataFrame,
    batch: str,
    stage: str,
    minutes: int,
    max_cycles: int | None,
    run_after: int | None,
) -> bool:
    """Stage the pending cycles and commit their readings; false when none is pending.

    A rerun after a stop in here writes the same folders anew.
    """
    spark = store.spark
    rows = I.parse_landed(pending_files(landed, store, minutes, max_cycles))
    rows = rows.withColumn("cycle_ts", landing_batch("modified_ts", minutes, run_after))
    rows.drop("body").write.mode("overwrite").parquet(f"{stage}/rows")
    rows = spark.read.parquet(f"{stage}/rows")
    if rows.isEmpty():
        return False
    rows.select("raw_name", "modified_ts").distinct().write.mode("overwrite").parquet(
        f"{store.path('cycle_files')}/batch={batch}"
    )
    outcomes = cycle_outcomes(rows)
    outcomes.write.mode("overwrite").parquet(f"{stage}/outcomes")
    outcomes = spark.read.parquet(f"{stage}/outcomes")

    inserted = cycle_inserts(rows, outcomes, stored_in_span(store, rows, exclude_batch=batch))
    inserted.write.mode("overwrite").parquet(f"{stage}/inserted")
    inserted = spark.read.parquet(f"{stage}/inserted")

    # Ids ascend in load order; each row's load time is that of its cycle's run.
    load_ts = run_time("cycle_ts", minutes, run_after)
    last_id = store.last_id(exclude_batch=batch)
    ordered = inserted.orderBy("cycle_ts", "modified_ts", "raw_name", "city", "record_ts")
    stamped = ordered.select(
        (F.monotonically_increasing_id() + F.lit(last_id + 1)).alias("id"),
        "city", "record_ts", "rainfall_mm", load_ts.alias("ingestion_ts"),
    )
    # Written even without rows: a stopped run may have left other ones there.
    store.write_batch(batch, stamped)
    # The readings become visible before any hourly value that rests on them.
    store.commit_batch(batch, inserted.count(), None, rows.count())
    return True


def run_cycles(
    store: TableStore,
    landed: DataFrame,
    rules: list[Rule] | None,
    minutes: int = 10,
    hours: int = 24,
    max_cycles: int | None = None,
    validate: bool = True,
    run_after: int | None = None,
) -> CycleRun:
    """Process the pending landing cycles (all of them, or the next ``max_cycles``).

    With ``validate=False`` only the loads run (the cycles still commit in
    order with the all-or-nothing rule); no rule results or hourly versions
    are written.  The batch of a stopped run counts as one chunk.

    By default a cycle runs when its slot has ended.  With ``run_after``, it runs
    that many minutes into the slot; files that land later wait for the next run,
    which loads them first, as a cycle of their own (:func:`landing_batch`).
    """
    if validate and run_after is not None:
        raise ValueError("cycles that run inside their slot are only loaded: pass validate=False")
    spark: SparkSession = store.spark
    store.ensure_tables()
    batch = next_batch(store)
    stage = f"{store.root}/staging/{batch}"
    # Readings that are visible stay as they are: only the later steps are open.
    resumed = store.is_committed(batch)
    if not resumed and not _load(store, landed, batch, stage, minutes, max_cycles, run_after):
        return CycleRun(spark.createDataFrame([], CYCLES_LOG_SCHEMA), None)
    rows, outcomes, inserted = (spark.read.parquet(f"{stage}/{t}") for t in ("rows", "outcomes", "inserted"))
    first = rows.agg(F.min("cycle_ts")).first()[0]
    stored = store.readings(exclude_batch=batch)

    per_cycle = inserted.groupBy("cycle_ts").agg(F.count(F.lit(1)).alias("inserted"))
    summary = outcomes.join(per_cycle, "cycle_ts", "left").select(
        "cycle_ts", "attempted", F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"), "rejected"
    )

    version = None
    if validate:
        accepted = outcomes.where(~F.col("rejected")).select("cycle_ts")
        # No cycle of this run looks further back than the first one does.
        scope = F.lit(first) + F.expr(f"INTERVAL {minutes - hours * 60} MINUTES")
        recent = stored.where(F.col("record_ts") >= scope)
        sweep = gate_sweep(recent, inserted, accepted, rules, minutes, hours)
        sweep.write.mode("overwrite").parquet(f"{stage}/sweep")
        sweep = spark.read.parquet(f"{stage}/sweep")
        cycle_results(sweep, rules, minutes).write.mode("overwrite").parquet(
            f"{store.path('cycle_results')}/batch={batch}"
        )
        failed = sum((F.col(f"b{r.rule_id}") > 0).cast("int") for r in rules)
        gates = sweep.select("cycle_ts", (failed == 0).alias("gate_passed"))
        summary = summary.join(gates, "cycle_ts", "left")
        last_pass = gates.where("gate_passed").agg(F.max("cycle_ts")).first()[0]
        if last_pass is not None:
            taken = inserted.where(F.col("cycle_ts") <= F.lit(last_pass)).select(*I.KEY, "rainfall_mm")
            version = publish_loaded(
                store,
                store.unpublished_readings(exclude_batch=batch).select(*taken.columns).unionByName(taken),
                stored.select(*taken.columns).unionByName(taken),
                held=[batch],
            )
        elif store.current_version() is None:
            # The hourly table is created from the readings stored before the
            # first cycle; only its later refreshes are gated.
            version = store.publish_hourly(H.hourly_winners(stored), held=[batch])
    else:
        summary = summary.withColumn("gate_passed", F.lit(None).cast("boolean"))

    summary = summary.select(
        "cycle_ts", "attempted", "inserted", "rejected",
        F.when(~F.col("rejected"), F.col("gate_passed")).alias("gate_passed"),
    )
    summary.write.mode("overwrite").parquet(f"{stage}/summary")
    summary = spark.read.parquet(f"{stage}/summary")
    # One file (a row per cycle), so that a run is recorded whole or not at all.
    summary.coalesce(1).write.mode("append").parquet(store.path("cycles_log"))
    store.merge_batches()
    if resumed and not max_cycles:
        rest = run_cycles(store, landed, rules, minutes, hours, validate=validate, run_after=run_after)
        return CycleRun(summary.unionByName(rest.cycles), rest.published_version or version)
    return CycleRun(summary, version)


def cycle_rule_results(store: TableStore) -> DataFrame:
    """Per-rule validation results of every recorded cycle (pass or fail)."""
    rows = read_or_empty(store.spark, store.path("cycle_results"), RESULTS_SCHEMA + ", batch STRING")
    done = store.committed_batches().select("batch")
    return rows.join(done, "batch", "left_semi").drop("batch")
