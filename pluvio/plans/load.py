"""Loading the landing zone into the readings table, once per key."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import partition_of
from pluvio.operators import ingest as I
from pluvio.plans.store import TableStore


def event_spans(rows: DataFrame, grain: str) -> list[tuple]:
    """Spans of ``record_ts`` that hold all ``rows``: one for each run of adjacent partitions.

    A few old records among new ones give a short span of their own, so the
    time between is not read.  There is at most one row per month (or day).
    """
    parts = (
        rows.where("record_ts IS NOT NULL")
        .groupBy(partition_of("record_ts", grain).alias("part"))
        .agg(F.min("record_ts").alias("lo"), F.max("record_ts").alias("hi"))
        .orderBy("part")
        .collect()
    )
    spans: list[tuple] = []
    before = None
    for row in parts:
        if before and (row["part"] - before).days <= (1 if grain == "day" else 31):
            spans[-1] = (spans[-1][0], row["hi"])
        else:
            spans.append((row["lo"], row["hi"]))
        before = row["part"]
    return spans


def stored_in_span(store: TableStore, rows: DataFrame, exclude_batch: str | None = None) -> DataFrame:
    """Stored readings with a key of ``rows``, looked for within their event-time spans.

    Only stored keys inside the incoming spans can collide with it, so the
    stored side is cut to them: ranges on ``record_ts`` that the Parquet scan
    uses to skip row groups, plus the same bounds on the store's partition
    column, which skip whole folders.  The stored readings, usually far more
    than the incoming ones, are then looked up in a hash table of the incoming
    keys, so they needn't be sorted.  ``rows`` should be a stored table, as it
    is read twice.
    """
    stored = store.readings(exclude_batch, spans=event_spans(rows, store.grain))
    return stored.join(rows.select(*I.KEY).distinct().hint("shuffle_hash"), I.KEY, "left_semi")


@dataclass
class LoadResult:
    """Outcome of one load: the inserted rows (read back) and the counts."""

    batch: str
    attempted: int
    inserted: int
    rows: DataFrame


def load_raw_zone(
    store: TableStore,
    landed: DataFrame,
    load_time: dt.datetime | None = None,
    batch: str | None = None,
) -> LoadResult:
    """Insert-if-absent load of landed records into the store's readings.

    1. Fail when there is no landed row.
    2. Parse both record shapes; bad records go to quarantine with their
       raw name, reason and unchanged body.
    3. First arrival per key among good records; keys already stored are
       skipped whatever their value (first write wins).
    4. Check the insert batch against the readings columns before writing.
    5. Stamp ids above the stored maximum and one load time, write the batch
       folder whole, then record it.  A replay of the same zone inserts
       nothing, and a retried batch id replaces its own unrecorded folder.
    """
    spark = store.spark
    batch = batch or f"load-{uuid.uuid4().hex[:12]}"
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    folder = f"{store.root}/staging/{batch}"
    # Parse once: the parsed records feed the count, the quarantine and the load.
    I.parse_landed(landed).write.mode("overwrite").parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    I.require_rows(parsed)
    attempted = parsed.count()
    store.quarantine(I.bad_records(parsed), batch)
    good = I.good_records(parsed)
    stored = stored_in_span(store, good, exclude_batch=batch)
    insert = I.insert_batch(good, stored)
    insert.write.mode("overwrite").parquet(f"{folder}/insert")
    insert = spark.read.parquet(f"{folder}/insert")
    n = insert.count()
    if n:
        I.enforce_schema(insert)
        stamped = I.stamp_ingestion(insert, store.last_id(exclude_batch=batch), load_time)
        store.write_batch(batch, stamped)
    store.commit_batch(batch, n, attempted=attempted)
    store.merge_batches()
    return LoadResult(batch, attempted, n, store.batch_rows(batch))


def append_landed(store: TableStore, landed: DataFrame) -> tuple[DataFrame, LoadResult]:
    """Load the zone and return the readings table as it stands afterwards."""
    result = load_raw_zone(store, landed)
    return store.readings(), result


def stamped_batch(stored: DataFrame, landed: DataFrame, load_time: dt.datetime) -> DataFrame:
    """The keys a load would insert, with ids above ``stored``'s and one load time.

    ``[city, record_ts, id, ingestion_ts]``; nothing is written.
    """
    parsed = I.parse_landed(landed)
    insert = I.insert_batch(I.good_records(parsed), stored)
    last_id = stored.agg(F.max("id")).first()[0]
    return I.stamp_ingestion(insert, last_id, load_time).select(
        "city", "record_ts", "id", "ingestion_ts"
    )
