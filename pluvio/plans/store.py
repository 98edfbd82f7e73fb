"""Folders holding the tables the load, validate and publish jobs write.

Layout under one root folder (on storage every executor can reach):

- ``readings/batch=<id>/part=<date>/``: readings appended by loads.  A batch
  folder is written whole by one job and is visible only once its id is
  recorded in ``readings_log``; a rerun of an unrecorded batch overwrites
  the same folder, so a retried load never writes a row twice.
- ``readings_log``: one row per committed batch.  A batch may replace earlier
  ones, so that one append switches readers to a rewritten table.  Readers open
  only the folders of batches in use.
- ``hourly`` and ``hourly_log``: a versioned table (:mod:`pluvio.plans.versions`).
  Each hour's value is stored with the time of its reading, so that readings
  loaded later can be merged into it without those loaded before.
- ``validation_results/batch=<id>/``: every validation run's per-rule results.
- ``quarantine``: landed records or readings that broke a rule, with reasons.
- ``summaries/<name>/``: small totals of each batch (:mod:`pluvio.plans.summaries`).

The readings a store serves are the base table it was opened on plus its
committed batches, without those that a later batch replaces.

Tables are partitioned by event time at a chosen grain (``month`` by
default, ``day`` for very large stations networks): a partition should hold
enough rows to make files of a useful size, and day-level rewrites replace
the touched partitions while keeping every other day's rows.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions import partition_of, utc_day
from pluvio.operators.hourly import hourly_winners
from pluvio.plans.versions import LOG_SCHEMA as VERSIONS_SCHEMA
from pluvio.plans.versions import VersionedTable, read_or_empty
from pluvio.sources.layout import by_station_and_time
from pluvio.sources.tables import HOURLY_SCHEMA, READINGS_SCHEMA, balanced

READINGS_COLUMNS = ["id", "city", "record_ts", "rainfall_mm", "ingestion_ts"]
HOURLY_COLUMNS = ["city", "hour_ts", "rainfall_mm"]
# ``replaces`` lists the batches whose rows a rewrite of the table has taken over.
LOG_SCHEMA = (
    "batch STRING, committed_ts TIMESTAMP, rows BIGINT, max_id BIGINT, replaces ARRAY<STRING>, attempted BIGINT"
)
BASE = "base"  # stands for the base table in that list
RESULTS_SCHEMA = (
    "run_name STRING, run_ts TIMESTAMP, rule_id INT, rule_type STRING, column_name STRING, "
    "element_count BIGINT, unexpected_count BIGINT, unexpected_percent DOUBLE, success BOOLEAN"
)


def _within(spans: list[tuple]) -> Column:
    ranges = [F.col("record_ts").between(F.lit(lo), F.lit(hi)) for lo, hi in spans]
    return reduce(Column.__or__, ranges, F.lit(False))


class TableStore:
    """Readings batches, hourly versions, validation results and quarantine."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_readings: DataFrame | None = None,
        grain: str = "month",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base_readings
        self.grain = grain
        self._base_max_id: int | None = None
        self._hourly = VersionedTable(
            spark, f"{self.root}/hourly", HOURLY_SCHEMA + ", record_ts TIMESTAMP", ["city", "hour_ts"]
        )

    # -- paths -----------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- creation --------------------------------------------------------
    def ensure_tables(self) -> None:
        """Create the readings log, hourly log and results tables if absent."""
        for name, folder, schema in (
            ("readings_log", "readings_log", LOG_SCHEMA),
            ("hourly_log", "hourly_log", VERSIONS_SCHEMA),
            ("validation_results", "validation_results/batch=none", RESULTS_SCHEMA),
        ):
            try:
                # Resolving the path is enough: a missing folder fails here, no job runs.
                self.spark.read.schema(schema).parquet(self.path(name))
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                self.spark.createDataFrame([], schema).write.mode("append").parquet(self.path(folder))

    # -- readings --------------------------------------------------------
    def committed_batches(self) -> DataFrame:
        return read_or_empty(
            self.spark, self.path("readings_log"), LOG_SCHEMA
        )

    def appended_readings(self, exclude_batch: str | None = None, spans: list[tuple] | None = None) -> DataFrame:
        """Rows of committed batches (optionally leaving one batch out).

        With ``spans`` of ``(lo, hi)`` only rows with ``lo <= record_ts <= hi``
        for one of them are read; the bounds are also put on the partition
        column, so folders of other months are never opened.
        """
        return self._read_batches(self.current_batches(exclude_batch), spans)

    def _read_batches(self, batches: list[str], spans: list[tuple] | None = None) -> DataFrame:
        """Rows of the named batches; no other folder is listed."""
        return self.batch_readings(batches, spans).select(*READINGS_COLUMNS)

    def batch_readings(self, batches: list[str], spans: list[tuple] | None = None) -> DataFrame:
        """Rows of the named batches, each with its ``batch``."""
        if not batches:
            return self.spark.createDataFrame([], READINGS_SCHEMA + ", batch STRING")
        root = self.path("readings")
        reader = self.spark.read.schema(READINGS_SCHEMA + ", batch STRING, part DATE").option("basePath", root)
        rows = reader.parquet(*(f"{root}/batch={batch}" for batch in batches))
        if spans is not None:
            months = [
                F.col("part").between(partition_of(F.lit(lo), self.grain), partition_of(F.lit(hi), self.grain))
                for lo, hi in spans
            ]
            rows = rows.where(reduce(Column.__or__, months, F.lit(False))).where(_within(spans))
        return rows.select(*READINGS_COLUMNS, "batch")

    def current_batches(self, exclude_batch: str | None = None) -> list[str]:
        """Batches with rows that no later one replaces.  The log has a short row for each load."""
        return self._in_use(self.committed_batches().collect(), exclude_batch)

    def _in_use(self, log: list, exclude_batch: str | None = None) -> list[str]:
        replaced = {batch for row in log for batch in row["replaces"] or ()} | {exclude_batch}
        return [row["batch"] for row in log if row["rows"] and row["batch"] not in replaced]

    def snapshot(self) -> tuple[DataFrame, list[str]]:
        """The readings table as it stands, and the names of the batches that it consists of.

        ``BASE`` among them stands for the base table.
        """
        log = self.committed_batches().collect()
        return self._readings(log), self.table_batches(log)

    def table_batches(self, log: list | None = None) -> list[str]:
        """Names of the batches that the readings table consists of (see :meth:`snapshot`)."""
        log = self.committed_batches().collect() if log is None else log
        return [BASE] * self._uses_base(log) + self._in_use(log)

    def readings(self, exclude_batch: str | None = None, spans: list[tuple] | None = None) -> DataFrame:
        """The readings table: base rows plus committed batches (optionally some time spans)."""
        return self._readings(self.committed_batches().collect(), exclude_batch, spans)

    def _readings(
        self, log: list, exclude_batch: str | None = None, spans: list[tuple] | None = None
    ) -> DataFrame:
        appended = self._read_batches(self._in_use(log, exclude_batch), spans)
        if not self._uses_base(log):
            return appended
        base = self.base.select(*READINGS_COLUMNS)
        if spans is not None:
            base = base.where(_within(spans))
        return base.unionByName(appended)

    def _uses_base(self, log: list) -> bool:
        return self.base is not None and not any(BASE in (row["replaces"] or ()) for row in log)

    def is_committed(self, batch: str) -> bool:
        return not self.committed_batches().where(F.col("batch") == batch).isEmpty()

    def last_id(self, exclude_batch: str = "") -> int:
        """Greatest stored id (0 when empty); one number read on the driver.

        Each committed batch records its greatest id in the batch log, so only
        the base table is scanned for ids, and only once per store.
        """
        if self._base_max_id is None:
            base = self.base.agg(F.max("id")).first()[0] if self.base is not None else None
            self._base_max_id = int(base or 0)
        others = self.committed_batches().where(F.col("batch") != exclude_batch)
        logged = others.agg(F.max("max_id")).first()[0]
        return max(self._base_max_id, int(logged or 0))

    def write_batch(self, batch: str, rows: DataFrame) -> None:
        """Write one batch folder whole (replacing an unrecorded earlier attempt)."""
        rows = rows.select(*READINGS_COLUMNS).withColumn("part", partition_of("record_ts", self.grain))
        self._write_parts(batch, balanced(rows).sortWithinPartitions("part", "city", "record_ts"))

    def _write_parts(self, batch: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").partitionBy("part").parquet(f"{self.path('readings')}/batch={batch}")

    def commit_batch(
        self,
        batch: str,
        rows: int | None = None,
        replaces: list[str] | None = None,
        attempted: int | None = None,
    ) -> None:
        """Record a written batch; from now on its rows are part of the readings table.

        Those of the batches that it ``replaces`` no longer are.  ``attempted``
        counts the records that the load was given.  A batch that is already
        recorded stays as it is.
        """
        if self.is_committed(batch):
            return
        n, max_id = self.batch_rows(batch).agg(F.count(F.lit(1)), F.max("id")).first()
        self.spark.createDataFrame(
            [(batch, dt.datetime.now(dt.timezone.utc), int(n if rows is None else rows), max_id, replaces, attempted)],
            LOG_SCHEMA,
        ).write.mode("append").parquet(self.path("readings_log"))

    def merge_batches(self, at_once: int = 10) -> None:
        """Merge batches of about equal size whenever there are ``at_once`` of them.

        A merged batch counts among larger ones, so a reading is written again
        only a few times (the logarithm of the number of loads), and after any
        number of loads few batches are in use.  The merged ones stay where
        they are, for readers that have opened them.  A merged batch is laid out
        so that one station's or one day's readings lie in few of its pages.

        The latest batch of each kind of load (its name up to the last hyphen)
        is left alone: a load that stopped after its commit may still need it.
        """
        while True:
            log = sorted(self.committed_batches().collect(), key=lambda row: row["committed_ts"])
            sizes = {row["batch"]: row["rows"] for row in log}
            latest = {row["batch"].rsplit("-", 1)[0]: row["batch"] for row in log if not row["replaces"]}
            tiers: dict[int, list[str]] = {}
            for batch in self._in_use(log):
                if batch not in latest.values():
                    tiers.setdefault(int(math.log(sizes[batch], at_once) + 1e-9), []).append(batch)
            full = [tier for tier in sorted(tiers) if len(tiers[tier]) >= at_once]
            if not full:
                return
            merged = f"merged-{uuid.uuid4().hex[:12]}"
            self._write_parts(merged, by_station_and_time(self._read_batches(tiers[full[0]]), self.grain))
            self.commit_batch(merged, replaces=tiers[full[0]])

    def batch_rows(self, batch: str) -> DataFrame:
        return read_or_empty(
            self.spark, f"{self.path('readings')}/batch={batch}", READINGS_SCHEMA + ", part DATE"
        ).select(*READINGS_COLUMNS)

    # -- hourly ----------------------------------------------------------
    def hourly_versions(self) -> DataFrame:
        return self._hourly.log()

    def current_version(self) -> int | None:
        row = self._hourly.current()
        return row["version"] if row else None

    def hourly(self, version: int | None = None, with_part: bool = False) -> DataFrame:
        """The published hourly table (the latest version unless one is named)."""
        rows = self._hourly.read(self._hourly.folders(version))
        return rows.select(*HOURLY_COLUMNS, *(["part"] if with_part else []))

    def _hours(self, rows: DataFrame) -> DataFrame:
        """Hourly rows as they are stored; the time of the reading is null where it isn't given."""
        if "record_ts" not in rows.columns:
            rows = rows.withColumn("record_ts", F.lit(None).cast("timestamp"))
        return rows.select(*HOURLY_COLUMNS, "record_ts", partition_of("hour_ts", self.grain).alias("part"))

    def publish_hourly(self, hourly: DataFrame, held: list[str] | None = None) -> int:
        """Write a complete hourly table beside the old one, then switch readers to it.

        ``held`` names batches of which some readings are left out.
        """
        return self._hourly.publish(self._hours(hourly), {}, held)

    def _unpublished(self) -> list[str]:
        last = self._hourly.current()
        return [
            row["batch"]
            for row in self.committed_batches().where("rows > 0 and replaces is null").collect()
            if last is None or row["committed_ts"] >= last["published_ts"] or row["batch"] in (last["held"] or ())
        ]

    def unpublished_readings(self, exclude_batch: str | None = None) -> DataFrame:
        """Readings of all batches that the hourly table hasn't taken in completely."""
        return self._read_batches([batch for batch in self._unpublished() if batch != exclude_batch])

    def merge_hourly(self, hours: DataFrame, held: list[str] | None = None) -> int | None:
        """Publish the hourly table with ``hours`` merged in; the earliest reading of an hour wins.

        Only partitions that ``hours`` touch are read and written anew.  Merging
        the same readings again changes nothing.  Returns None, with nothing
        done, if there is no table or one whose readings' times aren't known.
        """
        if self._hourly.current() is None:
            return None
        rows = self._hours(hours)
        old, kept = self._hourly.split(rows)
        if not old.where("record_ts is null").isEmpty():
            return None
        merged = old.unionByName(rows).groupBy("city", "hour_ts", "part").agg(
            F.min_by("rainfall_mm", "record_ts").alias("rainfall_mm"), F.min("record_ts").alias("record_ts")
        )
        return self._hourly.publish(merged, kept, held)

    def replace_hourly_parts(self, readings: DataFrame, parts: list[dt.date], batches: list[str]) -> int:
        """Publish the hourly table with some partitions computed anew from ``readings``.

        The partitions of readings that wait for a publish are added, so none of
        ``batches``, which the readings come from, waits any longer.
        """
        waiting = self._unpublished()
        pending = self._read_batches(waiting).select(partition_of("record_ts", self.grain).alias("part")).distinct()
        parts = sorted({*parts, *(row["part"] for row in pending.where("part IS NOT NULL").collect())})
        rows = self._hours(hourly_winners(readings.where(partition_of("record_ts", self.grain).isin(parts))))
        kept = {part: version for part, version in self._hourly.folders().items() if part not in parts}
        return self._hourly.publish(rows, kept, [batch for batch in waiting if batch not in batches])

    def replace_hourly_days(self, rows: DataFrame, days: DataFrame) -> int:
        """Publish the hourly table with the given days replaced and all others kept.

        Only the partitions holding a touched day are written anew, from their
        untouched days' rows plus the new rows.  ``days`` has one row per
        calendar day, so its partitions can be listed on the driver.
        """
        if self.current_version() is None:
            return self.publish_hourly(rows)
        days = days.select("day").where("day IS NOT NULL").distinct()
        old, others = self._hourly.split(days.select(partition_of("day", self.grain).alias("part")))
        kept = old.withColumn("day", utc_day("hour_ts")).join(days, "day", "left_anti").drop("day")
        fresh = self._hours(rows).withColumn("day", utc_day("hour_ts")).join(days, "day", "left_semi").drop("day")
        return self._hourly.publish(kept.unionByName(fresh), others, self._unpublished())

    def replace_hourly_stations(self, rows: DataFrame, cities: DataFrame) -> int:
        """Publish the hourly table with the hours of some stations replaced by ``rows``.

        ``cities`` names the stations.  Only partitions that hold hours of
        theirs, before or after, are written anew.
        """
        fresh = self._hours(rows)
        touched = self._hourly.read().join(cities, "city", "left_semi").select("part").union(fresh.select("part"))
        old, others = self._hourly.split(touched)
        return self._hourly.publish(
            old.join(cities, "city", "left_anti").unionByName(fresh), others, self._unpublished()
        )

    # -- results and quarantine -----------------------------------------
    def store_results(self, results: DataFrame, batch: str | None = None) -> None:
        """Keep a run's results.  A run repeated under the same ``batch`` replaces its own."""
        folder = f"batch={batch or uuid.uuid4().hex}"
        results.write.mode("overwrite").parquet(f"{self.path('validation_results')}/{folder}")

    def results(self) -> DataFrame:
        rows = read_or_empty(
            self.spark, self.path("validation_results"), RESULTS_SCHEMA + ", batch STRING"
        )
        return rows.drop("batch")

    def quarantine(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path('quarantine')}/{name}")
