"""Taking readings that break the rule suite out of the tables they have spoiled."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import hour_start, partition_of
from pluvio.operators import hourly as H
from pluvio.operators import quality as Q
from pluvio.plans.store import BASE, READINGS_COLUMNS, READINGS_SCHEMA, TableStore
from pluvio.plans.versions import read_or_empty

CORRECTIONS_SCHEMA = (
    "city STRING, hour_ts TIMESTAMP, old_mm DECIMAL(6,2), new_mm DECIMAL(6,2), removed BIGINT"
)


def hourly_corrections(readings: DataFrame, bad) -> DataFrame:
    """Hours whose earliest reading is bad, with the value that the earliest good one gives.

    ``[city, hour_ts, old_mm, new_mm, removed]``; ``bad`` is a condition,
    ``new_mm`` is null if no good reading is left, ``removed`` counts bad ones.
    """
    order, value = F.struct("record_ts", "id"), F.struct("rainfall_mm", bad.alias("bad"))
    return (
        readings.where("record_ts IS NOT NULL")
        .groupBy("city", hour_start("record_ts").alias("hour_ts"))
        .agg(
            F.min_by(value, order).alias("first"),
            F.min_by(F.when(~bad, F.struct("rainfall_mm")), F.when(~bad, order)).alias("good"),
            F.count_if(bad).alias("removed"),
        )
        .where("first.bad")
        .select("city", "hour_ts", F.col("first.rainfall_mm").alias("old_mm"),
                F.col("good.rainfall_mm").alias("new_mm"), "removed")
    )


def repair_bad_readings(store: TableStore, rules: list[Q.Rule]) -> DataFrame:
    """Move bad readings to quarantine and correct the hourly table; returns the corrections.

    1. Find the readings that break a rule, and the batches that hold them.
    2. Write them under ``quarantine`` with the rules they break, and the other
       readings of those batches as a new batch.
    3. Publish the hourly table with the months concerned computed anew.
    4. Record the new batch in place of the old ones.  This one step moves the
       readings: :func:`quarantined_readings` shows those of recorded repairs.

    A run that stopped before the last step is simply repeated, and a run after
    it finds nothing to do.
    """
    spark, batch = store.spark, f"repair-{uuid.uuid4().hex[:12]}"
    folder = f"{store.root}/staging/{batch}"
    store.ensure_tables()
    sources = store.table_batches()
    readings = store.batch_readings([name for name in sources if name != BASE])
    if BASE in sources:
        readings = readings.unionByName(store.base.select(*READINGS_COLUMNS, F.lit(BASE).alias("batch")))
    failed = Q.failed_rules(rules)
    bad = F.size(failed) > 0

    quarantine = f"{store.path('repaired')}/batch={batch}"
    readings.where(bad).select(*READINGS_COLUMNS, failed.alias("failed_rules"), F.col("batch").alias("source")).write.parquet(
        quarantine
    )
    removed = spark.read.parquet(quarantine)
    spoiled = [row["source"] for row in removed.select("source").distinct().collect()]
    if not spoiled:
        return spark.createDataFrame([], CORRECTIONS_SCHEMA)

    # A bad reading can only spoil hours of its own month.
    parts = [
        row["part"]
        for row in removed.where("record_ts IS NOT NULL")
        .select(partition_of("record_ts", store.grain).alias("part"))
        .distinct()
        .collect()
    ]
    touched = readings.where(partition_of("record_ts", store.grain).isin(parts))
    hourly_corrections(touched, bad).write.parquet(f"{folder}/corrections")
    store.write_batch(batch, readings.where(F.col("batch").isin(spoiled) & ~bad))
    good = readings.where(~bad)
    if store.current_version() is None:
        store.publish_hourly(H.hourly_winners(good))
    else:
        store.replace_hourly_parts(good, parts, sources)
    store.commit_batch(batch, replaces=spoiled)
    return spark.read.schema(CORRECTIONS_SCHEMA).parquet(f"{folder}/corrections")


def quarantined_readings(store: TableStore) -> DataFrame:
    """All readings that repairs have taken out, unchanged, with ``failed_rules``."""
    schema = f"{READINGS_SCHEMA}, failed_rules ARRAY<INT>, batch STRING"
    done = store.committed_batches().select("batch")
    return read_or_empty(store.spark, store.path("repaired"), schema).join(done, "batch", "left_semi").drop("batch")
