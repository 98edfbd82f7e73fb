"""Loading landed raw records into the readings table.

The readings table holds each ``(city, record_ts)`` once and the first write
wins.  Parquet has no unique constraint, so uniqueness is built from two
set operations:

1. within the incoming batch, the first arrival per key wins -- least
   ``modified_ts``, then ``raw_name``, then value -- via ``min_by`` over that
   ordering (``dropDuplicates`` would keep an arbitrary row);
2. keys already stored are removed with a left anti join.

Keys compare exactly: case, surrounding spaces and Unicode all count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.sources.tables import spread
from pluvio.functions import (
    PARSED_BODY,
    cycle_start,
    landed_fields,
    landed_reason,
    to_amount,
    with_parsed,
)

KEY = ["city", "record_ts"]

# Arrival order of landed files: landing time, then file name, then value.
ARRIVAL_ORDER = ["modified_ts", "raw_name", "rainfall_mm"]


class SchemaViolation(ValueError):
    """A batch breaks the readings table's column constraints."""


class EmptyBatch(ValueError):
    """A load was asked to run on a batch with no rows."""


def arrival_key() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def parse_landed(landed: DataFrame) -> DataFrame:
    """Landed files with their parsed fields and the first reason each is bad.

    ``[raw_name, modified_ts, body, parsed, shape, city, record_ts,
    rainfall_mm, reason]``; ``reason`` is null for a good record.  Both record
    shapes are read with declared field types; nothing is inferred.

    Each body is parsed once.  The fields leave the parsing step through a
    one-row ``inline`` generator: the optimizer cannot push a filter on them
    (such as ``reason IS NULL``) below a generator, so such a filter runs on
    the parsed fields instead of being rewritten onto the raw text, where
    every condition would parse the body again.
    """
    fields = landed_fields(F.col(PARSED_BODY))
    record = F.struct(*[c.alias(n) for n, c in fields.items()])
    parsed = with_parsed(spread(landed)).select(
        "raw_name", "modified_ts", "body", F.inline(F.array(record))
    )
    return parsed.withColumn(
        "reason", landed_reason("parsed", "city", "record_ts", "rainfall_mm")
    )


def good_records(parsed: DataFrame) -> DataFrame:
    """Records that may enter the readings table (no schema violation)."""
    return parsed.where(F.col("reason").isNull()).select(
        "raw_name", "modified_ts", "city", "record_ts", "rainfall_mm"
    )


def bad_records(parsed: DataFrame) -> DataFrame:
    """Records that cannot enter the readings table, with their first reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "raw_name", "modified_ts", "reason", "body"
    )


def first_arrivals(good: DataFrame) -> DataFrame:
    """One row per key: the first arrival's fields and how often the key was sent.

    ``[city, record_ts, rainfall_mm, raw_name, modified_ts, sends]``.  Exact
    repeats are the same arrival.  Partial aggregation runs before the
    shuffle, so a key re-sent many times costs one row per task.
    """
    winner = F.min_by(
        F.struct("rainfall_mm", "raw_name", "modified_ts"), arrival_key()
    )
    return good.groupBy(*KEY).agg(
        winner.alias("w"), F.count(F.lit(1)).alias("sends")
    ).select(*KEY, "w.rainfall_mm", "w.raw_name", "w.modified_ts", "sends")


def unseen(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose key is not stored, whatever their value.

    A left anti join on ``(city, record_ts)``; the stored side is pruned to
    the key columns (and, with a day-partitioned table, to the batch's days).
    """
    return batch.join(stored.select(*KEY), KEY, "left_anti")


def insert_batch(good: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys a load inserts: first arrivals not already stored, rounded for storage.

    ``[city, record_ts, rainfall_mm decimal(6,2), raw_name, modified_ts]``.
    """
    firsts = first_arrivals(good)
    return unseen(firsts, stored).select(
        *KEY, to_amount("rainfall_mm").alias("rainfall_mm"), "raw_name", "modified_ts"
    )


def schema_violations(batch: DataFrame) -> Column:
    """Count of rows breaking the readings columns' constraints (an aggregate)."""
    return F.count_if(
        F.col("city").isNull()
        | F.col("record_ts").isNull()
        | F.col("rainfall_mm").isNull()
        | (F.char_length("city") > 64)
        | (F.abs(F.col("rainfall_mm")) > 9999.99)
    )


def enforce_schema(batch: DataFrame) -> DataFrame:
    """Check a batch against the readings columns; raise before anything is written.

    One aggregate pass returns the row count and the violations.  Returns the
    batch unchanged when it is clean.
    """
    n, bad = batch.agg(F.count(F.lit(1)), schema_violations(batch)).first()
    if n == 0:
        raise EmptyBatch("no rows to load")
    if bad:
        raise SchemaViolation(f"{bad} of {n} rows break the readings schema")
    return batch


def batch_acceptance(parsed: DataFrame, cycle_minutes: int = 10) -> DataFrame:
    """Landing batches (10-minute cycles) accepted or rejected as a whole.

    ``[cycle_ts, n_rows, bad_rows, accepted]``: a batch is rejected when any
    of its rows breaks the schema.  Range rules are not schema constraints.
    """
    return parsed.groupBy(cycle_start("modified_ts", cycle_minutes).alias("cycle_ts")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_rows"),
    ).withColumn("accepted", F.col("bad_rows") == 0)


def stamp_ingestion(batch: DataFrame, last_id: int | None, load_time: dt.datetime) -> DataFrame:
    """Add a unique ``id`` above ``last_id`` and one shared ``ingestion_ts``.

    Ids come from ``monotonically_increasing_id`` (unique across partitions,
    with gaps), offset past the stored maximum, so no coordination between
    tasks is needed.  The load time is fixed on the driver once, so every
    row -- and every recomputation -- carries the same instant.
    """
    base = (last_id or 0) + 1
    return batch.withColumn("id", F.monotonically_increasing_id() + F.lit(base)).withColumn(
        "ingestion_ts", F.lit(load_time).cast("timestamp")
    )


def duplicate_key_conflicts(good: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys that arrived with differing values: which value is kept, which ignored.

    Per key: ``sends`` (good landed rows), ``distinct_values`` among the
    stored value and the landed values rounded for storage, ``stored_mm`` and
    ``kept_mm`` (the stored value, else the first arrival's).  Only keys with
    at least two distinct values are reported.

    Distinct values are counted without collecting them: landed rows are
    first reduced to one row per (key, value), then to one row per key.
    """
    landed = good.select(*KEY, "raw_name", "modified_ts", "rainfall_mm",
                         to_amount("rainfall_mm").alias("v"))
    per_value = landed.groupBy(*KEY, "v").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(arrival_key()).alias("first"),
    )
    stored_v = stored.select(*KEY, F.col("rainfall_mm").alias("stored_mm"))
    # The join and the per-key aggregate share the (city, record_ts) partitioning.
    per_key = per_value.join(stored_v, KEY, "left").groupBy(*KEY).agg(
        F.sum("n").alias("sends"),
        F.count(F.lit(1)).alias("landed_values"),
        F.min_by(F.col("v"), F.col("first")).alias("first_mm"),
        F.max("stored_mm").alias("stored_mm"),
        F.max(F.coalesce(F.col("v") == F.col("stored_mm"), F.lit(False))).alias("stored_seen"),
    )
    extra = F.when(F.col("stored_mm").isNotNull() & ~F.col("stored_seen"), 1).otherwise(0)
    out = per_key.select(
        *KEY,
        F.col("sends").cast("bigint").alias("sends"),
        (F.col("landed_values") + extra).cast("bigint").alias("distinct_values"),
        "stored_mm",
        F.coalesce(F.col("stored_mm"), F.col("first_mm")).alias("kept_mm"),
    )
    return out.where(F.col("distinct_values") >= 2)


# Reasons that keep a record out of the table although its key and value can be read.
UNSTORABLE = ("city_too_long", "overflow")


def reconcile(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Landed files against stored readings, both ways: keys per station and day.

    ``[city, day, same, altered, not_stored, no_file]``: keys stored with a value
    that one of their files has, with a value that none has, landed but not
    stored, and stored without a file.  Both sides are reduced to one row per key
    and value and added up, so there is no join and repeated files don't count.
    """
    readable = F.col("reason").isNull() | F.col("reason").isin(*UNSTORABLE)
    landed = parsed.where(readable).select(*KEY, to_amount("rainfall_mm").alias("v"), F.lit(True).alias("landed"))
    known = stored.where("city IS NOT NULL AND record_ts IS NOT NULL")
    both = landed.unionByName(known.select(*KEY, F.col("rainfall_mm").alias("v"), F.lit(False).alias("landed")))
    per_value = both.groupBy(*KEY, "v").agg(F.max("landed").alias("landed"), F.min("landed").alias("only_landed"))
    per_key = per_value.groupBy(*KEY).agg(
        F.max("landed").alias("landed"),
        (~F.min("only_landed")).alias("stored"),
        F.max(F.col("landed") & ~F.col("only_landed") & F.col("v").isNotNull()).alias("same"),
    )
    counts = {
        "same": F.col("same"),
        "altered": F.col("landed") & F.col("stored") & ~F.col("same"),
        "not_stored": ~F.col("stored"),
        "no_file": ~F.col("landed"),
    }
    return per_key.groupBy("city", F.to_date("record_ts").alias("day")).agg(
        *(F.count_if(kind).alias(name) for name, kind in counts.items())
    )


def raw_name_collisions(landed: DataFrame) -> DataFrame:
    """File names landed more than once with differing content.

    ``[raw_name, files, bodies, first_ts, last_ts]``; byte-exact body
    comparison, so exact repeats are one body.  Rows are first reduced to one
    per (name, body), then to one per name.
    """
    per_body = landed.groupBy("raw_name", "body").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("modified_ts").alias("lo"),
        F.max("modified_ts").alias("hi"),
    )
    return per_body.groupBy("raw_name").agg(
        F.sum("n").cast("bigint").alias("files"),
        F.count(F.lit(1)).cast("bigint").alias("bodies"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
    ).where(F.col("bodies") >= 2)


def require_rows(batch: DataFrame) -> DataFrame:
    """Fail a load whose batch has no rows; otherwise return the batch unchanged."""
    if batch.isEmpty():
        raise EmptyBatch("no rows to load")
    return batch


def dedup_readings(batch: DataFrame) -> DataFrame:
    """Within a batch the first arrival per ``(city, record_ts)`` wins (see :func:`first_arrivals`)."""
    return first_arrivals(batch)


def new_readings(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Incoming rows whose key is not stored yet, whatever their value (see :func:`unseen`)."""
    return unseen(batch, existing)
