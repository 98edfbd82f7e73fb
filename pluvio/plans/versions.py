"""A partitioned Parquet table whose every change is a new version.

A version writes only the partitions that change, into a folder of its own, and
then appends one row to a log: the folder of each partition of the whole table
as it now stands.  Readers take the last row, so they move from one complete
table to the next.  Folders are never written again: a table that was opened
before a change stays readable, and a change that stopped halfway is not seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pluvio.sources.tables import balanced

LOG_SCHEMA = (
    "version BIGINT, published_ts TIMESTAMP, rows BIGINT, "
    "folders ARRAY<STRUCT<part: DATE, version: BIGINT>>, held ARRAY<STRING>"
)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet folder read with a declared schema; empty when it does not exist yet.

    Any other failure to read it is raised: a table that can't be read must
    not pass for an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class VersionedTable:
    """Rows of ``schema``, partitioned by the date column ``part``, under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, order: list[str]):
        self.spark = spark
        self.path = path
        self.schema = f"{schema}, part DATE"
        self.order = order

    def log(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}_log", LOG_SCHEMA)

    def current(self, version: int | None = None):
        """The log row of a version, by default the latest; None if there is none."""
        log = self.log() if version is None else self.log().where(f"version = {int(version)}")
        return log.orderBy("version", ascending=False).first()

    def folders(self, version: int | None = None) -> dict[dt.date, int]:
        """Which version wrote each partition: a row for each month or day."""
        row = self.current(version)
        return {f["part"]: f["version"] for f in row["folders"]} if row else {}

    def read(self, folders: dict[dt.date, int] | None = None) -> DataFrame:
        """The given partitions, by default those of the latest version."""
        folders = self.folders() if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/version={version}/part={part}" for part, version in sorted(folders.items())]
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
        return rows.drop("version")

    def publish(self, rows: DataFrame, kept: dict[dt.date, int], held: list[str] | None = None) -> int:
        """Write ``rows`` as new partitions and log them together with the ``kept`` ones.

        The logged time is that before the rows are read.  ``held`` is for the
        caller: names of inputs that the version leaves out, in full or in part.
        """
        started = dt.datetime.now(dt.timezone.utc)
        last = self.current()
        version = (last["version"] if last else 0) + 1
        target = f"{self.path}/version={version}"
        balanced(rows).sortWithinPartitions("part", *self.order).write.mode("overwrite").partitionBy(
            "part"
        ).parquet(target)
        counts = read_or_empty(self.spark, target, self.schema).groupBy("part").count().collect()
        folders = sorted({**kept, **{r["part"]: version for r in counts}}.items())
        self.spark.createDataFrame(
            [(version, started, sum(r["count"] for r in counts), folders, held)], LOG_SCHEMA
        ).write.mode("append").parquet(f"{self.path}_log")
        return version

    def split(self, rows: DataFrame) -> tuple[DataFrame, dict[dt.date, int]]:
        """The stored rows of those partitions that ``rows`` touch, and the folders of all others."""
        touched = {r["part"] for r in rows.select("part").distinct().collect()}
        folders = self.folders()
        return (
            self.read({p: v for p, v in folders.items() if p in touched}),
            {p: v for p, v in folders.items() if p not in touched},
        )

    def upsert(self, rows: DataFrame, keys: list[str]) -> int:
        """Publish the table with ``rows`` in the place of stored ones with equal ``keys``."""
        old, kept = self.split(rows)
        return self.publish(old.join(rows.select(*keys), keys, "left_anti").unionByName(rows), kept)
