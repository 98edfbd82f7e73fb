"""Structured Streaming loads: landed files and API answers into readings.

Each micro-batch is processed by ``foreachBatch`` against a table store:

- the batch's new keys are written to a batch folder named after the
  micro-batch id and then recorded.  If the query stops after the write but
  before Spark commits the batch, the restarted query replays the same id
  with the same files; the load then excludes its own folder when it looks
  for stored keys and rewrites that folder, so nothing is written twice and
  nothing is lost;
- there is no watermark: a record of any age is accepted, and an earlier
  reading arriving late takes over its hour when the hourly table is
  refreshed;
- empty micro-batches are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvio.functions import partition_of
from pluvio.operators import hourly as H
from pluvio.operators import ingest as I
from pluvio.operators import quality as Q
from pluvio.plans.load import stored_in_span
from pluvio.plans.publish import publish_loaded
from pluvio.plans.store import TableStore, read_or_empty
from pluvio.sources.tables import API_RESPONSES_SCHEMA, LANDED_SCHEMA, dealt_out
from pluvio.sources import weather_api as W

GATE_LOG_SCHEMA = "batch STRING, as_of TIMESTAMP, success BOOLEAN, rules_failed INT"


def batch_name(prefix: str, batch_id: int) -> str:
    return f"{prefix}-{batch_id:010d}"


def file_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (a folder or a glob) read as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


class LandingLoader:
    """``foreachBatch`` body: load, validate, gate and refresh per micro-batch."""

    def __init__(self, store: TableStore, rules: list[Q.Rule] | None, prefix: str = "stream"):
        self.store = store
        self.rules = rules
        self.prefix = prefix

    def gate_log(self) -> DataFrame:
        return read_or_empty(self.store.spark, self.store.path("gate_log"), GATE_LOG_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.store.spark
        name = batch_name(self.prefix, batch_id)
        if not self.gate_log().where(F.col("batch") == name).isEmpty():
            return  # a repeat of a micro-batch that is done
        stage = f"{self.store.root}/staging/{name}"
        # A micro-batch doesn't tell how few files it comes from.
        I.parse_landed(dealt_out(batch)).write.mode("overwrite").parquet(f"{stage}/parsed")
        parsed = spark.read.parquet(f"{stage}/parsed")
        as_of = parsed.agg(F.max("modified_ts")).first()[0]
        if as_of is None:
            return  # empty micro-batch
        if not self.store.is_committed(name):
            self._load(name, parsed, as_of, stage)
        if self.rules is not None:
            self._gate(name, as_of)
        self.store.merge_batches()

    def _load(self, name: str, parsed: DataFrame, as_of: dt.datetime, stage: str) -> None:
        """Insert the micro-batch's new keys; set its bad records aside."""
        spark = self.store.spark
        self.store.quarantine(I.bad_records(parsed), name)
        good = I.good_records(parsed)
        insert = I.insert_batch(good, stored_in_span(self.store, good, exclude_batch=name))
        insert.write.mode("overwrite").parquet(f"{stage}/insert")
        insert = spark.read.parquet(f"{stage}/insert")
        n = insert.count()
        if n:
            I.enforce_schema(insert)
            self.store.write_batch(name, I.stamp_ingestion(insert, self.store.last_id(), as_of))
        self.store.commit_batch(name, n)

    def _gate(self, name: str, as_of: dt.datetime) -> None:
        """Validate at the batch's landing time; on success bring the hourly table up to date.

        It takes in every batch loaded since the last passing gate, so readings
        loaded while the gate was failing show once it passes again.
        """
        spark = self.store.spark
        readings = self.store.readings()
        results = Q.stamp_results(Q.validate(Q.trailing_window(readings, as_of), self.rules), as_of)
        # One row per rule: evaluated once, kept, and read for the gate decision.
        rows = results.collect()
        self.store.store_results(spark.createDataFrame(rows, results.schema), name)
        failed = sum(1 for r in rows if not r["success"])
        ok = failed == 0
        if ok:
            publish_loaded(self.store, self.store.unpublished_readings(), readings)
        spark.createDataFrame([(name, as_of, ok, int(failed))], GATE_LOG_SCHEMA).write.mode(
            "append"
        ).parquet(self.store.path("gate_log"))


def start_landing_stream(
    spark: SparkSession,
    source: str,
    store: TableStore,
    rules: list[Q.Rule] | None,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
    processing_time: str = "10 minutes",
) -> StreamingQuery:
    """Keep readings and the hourly table current as landed files arrive.

    In production the trigger is a ten-minute processing-time trigger; tests
    and catch-up runs use ``availableNow`` to drain what has landed.
    """
    store.ensure_tables()
    if rules is not None and store.current_version() is None:
        # The hourly table's first creation is not gated; afterwards passing
        # gates add only what was loaded since the last one.
        store.publish_hourly(H.hourly_winners(store.readings()))
    stream = file_stream(spark, source, LANDED_SCHEMA, max_files)
    writer = stream.writeStream.foreachBatch(LandingLoader(store, rules)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start()


class ObservationLoader:
    """``foreachBatch`` body: parse answers, set broken ones aside, insert new keys once."""

    def __init__(self, store: TableStore, prefix: str = "answers"):
        self.store = store
        self.prefix = prefix

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.store.spark
        name = batch_name(self.prefix, batch_id)
        if self.store.is_committed(name):
            return  # a repeat of a micro-batch that is done
        stage = f"{self.store.root}/staging/{name}"
        batch.write.mode("overwrite").parquet(f"{stage}/input")
        rows = spark.read.parquet(f"{stage}/input")
        if rows.isEmpty():
            return
        checked = W.observation_checks(rows)
        broken = checked.where(F.col("problem").isNotNull()).select(
            "response_id", "city", "fetched_ts", "http_status", "problem", "body"
        )
        self.store.quarantine(broken, name)
        good = checked.where(F.col("problem").isNull()).select(
            "response_id",
            "fetched_ts",
            "city",
            F.timestamp_seconds("dt").alias("record_ts"),
            F.coalesce(W.round2_exact_binary("rain_1h"), F.lit(0.0)).alias("rainfall_mm"),
        )
        firsts = good.groupBy(*I.KEY).agg(
            F.min_by(
                F.struct("rainfall_mm", "response_id"), F.struct("fetched_ts", "response_id")
            ).alias("w")
        ).select(*I.KEY, "w.rainfall_mm", "w.response_id")
        stored = observations(self.store, exclude_batch=name)
        new = I.unseen(firsts, stored).select(
            *I.KEY, F.col("rainfall_mm").cast("decimal(6,2)").alias("rainfall_mm"), "response_id"
        )
        new.withColumn("part", partition_of("record_ts")).write.mode("overwrite").partitionBy("part").parquet(
            f"{self.store.path('observations')}/batch={name}"
        )
        self.store.commit_batch(name, 0)


OBSERVATIONS_SCHEMA = "city STRING, record_ts TIMESTAMP, rainfall_mm DECIMAL(6,2), response_id BIGINT"


def observations(store: TableStore, exclude_batch: str | None = None) -> DataFrame:
    """Readings loaded from streamed answers, from recorded batches only."""
    rows = read_or_empty(
        store.spark, store.path("observations"), OBSERVATIONS_SCHEMA + ", batch STRING, part DATE"
    )
    done = store.committed_batches().select("batch")
    if exclude_batch is not None:
        done = done.where(F.col("batch") != exclude_batch)
    return rows.join(done, "batch", "left_semi").select(
        "city", "record_ts", "rainfall_mm", "response_id"
    )


def start_observation_stream(
    spark: SparkSession, source: str, store: TableStore, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    """Parse API answers as they arrive and insert each new observation once."""
    store.ensure_tables()
    stream = file_stream(spark, source, API_RESPONSES_SCHEMA, max_files)
    return (
        stream.writeStream.foreachBatch(ObservationLoader(store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
