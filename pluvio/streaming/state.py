"""Incrementally maintained results over a stream of readings.

The per-key state is Spark's own streaming aggregation state (checkpointed
in the state store), with **no watermark**, so a reading of any age still
updates its key.  ``min_by`` / ``max_by`` are plain declarative aggregates,
so a late but earlier reading simply wins its hour, and a late but older
reading never replaces a newer latest value.

Each micro-batch emits the keys it changed (update mode); ``foreachBatch``
upserts them into a result table.  Hourly and daily tables are partitioned
by month and a change writes only the touched months, as a new version of the
table, so the cost of a micro-batch follows the months it touches, not the size
of the table.  A micro-batch that stopped halfway has changed nothing that
readers see, and when it is repeated, (old rows minus updated keys) plus updates
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvio.functions import hour_start, partition_of, utc_day
from pluvio.plans.versions import VersionedTable, read_or_empty
from pluvio.sources.tables import HOURLY_SCHEMA

DAILY_SCHEMA = "city STRING, day DATE, total_mm DECIMAL(16,2), hours INT"
LATEST_SCHEMA = "city STRING, latest_ts TIMESTAMP, latest_mm DECIMAL(6,2)"


def hourly_updates(readings: DataFrame) -> DataFrame:
    """Streaming aggregate: earliest reading per (city, clock hour), no watermark."""
    return readings.where(F.col("record_ts").isNotNull()).groupBy(
        "city", hour_start("record_ts").alias("hour_ts")
    ).agg(F.min_by("rainfall_mm", "record_ts").alias("rainfall_mm"))


def latest_updates(readings: DataFrame) -> DataFrame:
    """Streaming aggregate: newest reading per city by event time, no watermark."""
    return readings.where(F.col("record_ts").isNotNull()).groupBy("city").agg(
        F.max("record_ts").alias("latest_ts"),
        F.max_by("rainfall_mm", "record_ts").alias("latest_mm"),
    )


class HourlyUpserter:
    """Upsert changed hours into the hourly table; optionally refresh daily totals."""

    def __init__(self, spark: SparkSession, root: str, with_daily: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.with_daily = with_daily
        self._hourly = VersionedTable(spark, f"{self.root}/hourly", HOURLY_SCHEMA, ["city", "hour_ts"])
        self._daily = VersionedTable(spark, f"{self.root}/daily", DAILY_SCHEMA, ["city", "day"])

    def hourly(self) -> DataFrame:
        return self._hourly.read()

    def daily(self) -> DataFrame:
        return self._daily.read()

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        stage = f"{self.root}/staging/{batch_id:010d}"
        updates.withColumn("part", partition_of("hour_ts")).write.mode("overwrite").parquet(
            f"{stage}/updates"
        )
        changed = self.spark.read.parquet(f"{stage}/updates")
        if changed.isEmpty():
            return
        self._hourly.upsert(changed, ["city", "hour_ts"])
        if self.with_daily:
            fresh, _ = self._hourly.split(changed)
            totals = fresh.groupBy("city", utc_day("hour_ts").alias("day"), "part").agg(
                F.sum("rainfall_mm").cast("decimal(16,2)").alias("total_mm"),
                F.count(F.lit(1)).cast("int").alias("hours"),
            )
            _, kept = self._daily.split(changed)
            self._daily.publish(totals, kept)


class LatestUpserter:
    """Keep a small per-station table of the latest reading, one version per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, before: int | None = None) -> DataFrame:
        """The newest version, or the newest that micro-batches before ``before`` wrote."""
        versions = read_or_empty(self.spark, f"{self.root}/latest", LATEST_SCHEMA + ", v BIGINT")
        if before is not None:
            versions = versions.where(F.col("v") < before)
        newest = versions.agg(F.max("v")).first()[0]
        if newest is None:
            return self.spark.createDataFrame([], LATEST_SCHEMA)
        return versions.where(F.col("v") == newest).select("city", "latest_ts", "latest_mm")

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        stage = f"{self.root}/staging/{batch_id:010d}"
        updates.write.mode("overwrite").parquet(stage)
        changed = self.spark.read.parquet(stage)
        if changed.isEmpty():
            return
        current = self.table(before=batch_id)  # a repeated micro-batch starts where it did at first
        merged = current.join(changed.select("city"), "city", "left_anti").unionByName(changed)
        merged.write.mode("overwrite").parquet(f"{self.root}/latest/v={batch_id}")


# State store for the per-key streaming state.  With no watermark the state
# keeps every (station, hour) ever seen, so it lives in RocksDB on local disk
# (with checkpointed snapshots) rather than on the executors' JVM heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_disk_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already chose a non-default one."""
    current = spark.conf.get(_STATE_STORE_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def start_update_stream(
    aggregate: DataFrame, sink, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start a stateful aggregate in update mode, feeding each micro-batch's changes to ``sink``."""
    use_disk_state(aggregate.sparkSession)
    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
