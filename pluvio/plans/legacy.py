"""Moving readings under bare legacy keys to their registered stations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pluvio.operators import hourly as H
from pluvio.operators import stations as S
from pluvio.plans.store import TableStore


def merge_legacy_history(store: TableStore, stations: DataFrame) -> DataFrame:
    """Rewrite the readings table with legacy keys resolved; returns it with ``moved``.

    1. Resolve the keys of all readings and write the result once.
    2. Keep readings that gave way to an earlier one under ``quarantine``.
    3. Write the remaining ones as a batch that replaces all batches read, and
       record it: readers see the old table or the new one.  Readings loaded
       meanwhile stay.
    4. Compute the hourly values of the stations concerned anew.  These are
       told by the keys in the hourly table, so a run after a stop between
       both steps makes up for it.

    A run that finds nothing to move leaves the readings as they are.
    """
    spark, batch = store.spark, f"merge-{uuid.uuid4().hex[:12]}"
    folder = f"{store.root}/staging/{batch}"
    readings, batches = store.snapshot()
    S.merge_legacy_history(readings, stations).write.parquet(f"{folder}/resolved")
    resolved = spark.read.parquet(f"{folder}/resolved")
    kept = resolved.where("kept")
    if not resolved.where("moved").isEmpty():
        store.quarantine(resolved.where("NOT kept"), batch)
        store.write_batch(batch, kept)
        store.commit_batch(batch, replaces=batches)

    names = S.legacy_names(stations)
    outdated = store.hourly().select("city").distinct().join(names.withColumnRenamed("name", "city"), "city")
    outdated.selectExpr("explode(array(city, station)) AS city").distinct().write.parquet(f"{folder}/cities")
    cities = spark.read.parquet(f"{folder}/cities")
    if not cities.isEmpty():
        rows = H.hourly_winners(store.readings().join(cities, "city", "left_semi"))
        rows.write.parquet(f"{folder}/hourly")
        store.replace_hourly_stations(spark.read.parquet(f"{folder}/hourly"), cities)
    return kept.drop("kept")
