"""The raw landing zone: cleaned readings kept as JSON records for audit.

Records are JSON Lines partitioned by UTC event month, one object per line
with the file-name key ``raw_name`` beside the reading.  A name is the
lower-cased display name and the epoch seconds, so same-named stations in
different countries share names; before a write, the latest record per
name wins, as if a later file had replaced an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions import offset_text, partition_of
from pluvio.functions.records import RECORD_TS_FORMAT
from pluvio.sources.tables import balanced

# Declared schema of a landed record; it covers both record shapes.
RAW_RECORD_SCHEMA = (
    "raw_name STRING, city STRING, record_ts STRING, timestamp BIGINT, "
    "datetime_iso STRING, rainfall_mm DOUBLE"
)


def latest_per_name(records: DataFrame, order_cols: list[str]) -> DataFrame:
    """One record per ``raw_name``: the greatest by ``order_cols`` (the last write)."""
    order = F.struct(*[F.col(c) for c in order_cols])
    cols = [c for c in records.columns if c != "raw_name"]
    return records.groupBy("raw_name").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("w")
    ).select("raw_name", *[F.col(f"w.{c}").alias(c) for c in cols])


def write_raw_zone(records: DataFrame, path: str) -> None:
    """Write ``[raw_name, city, record_ts, rainfall_mm]`` records as JSON Lines.

    ``record_ts`` is written as offset text (``2026-12-20 10:05:31+00:00``).
    Partitioned by UTC event month so loaders can read a period at a time.
    """
    (
        balanced(
            records.select(
                "raw_name",
                "city",
                offset_text("record_ts").alias("record_ts"),
                "rainfall_mm",
                partition_of("record_ts").alias("part"),
            )
        )
        .sortWithinPartitions("part", "raw_name")
        .write.mode("overwrite")
        .partitionBy("part")
        .json(path)
    )


def read_raw_zone(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read landed records of either shape with the declared schema.

    ``[raw_name, city, record_ts, rainfall_mm, shape]``: the current shape's
    offset text or else the legacy epoch seconds.  JSON Lines must not use
    ``multiLine``; pretty-printed one-object files need it.
    """
    raw = spark.read.schema(RAW_RECORD_SCHEMA).option("multiLine", multiline).json(path)
    ts = F.coalesce(
        F.try_to_timestamp(F.col("record_ts"), F.lit(RECORD_TS_FORMAT)),
        F.timestamp_seconds("timestamp"),
    )
    shape = F.when(F.col("timestamp").isNotNull(), F.lit("legacy")).otherwise(F.lit("current"))
    return raw.select("raw_name", "city", ts.alias("record_ts"), "rainfall_mm", shape.alias("shape"))


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """The zone's records as the loader takes them: ``[raw_name, modified_ts, body]``.

    A record landed when its file was written.
    """
    lines = spark.read.schema("value STRING, part DATE").text(path)
    return lines.select(
        F.get_json_object("value", "$.raw_name").alias("raw_name"),
        F.col("_metadata.file_modification_time").alias("modified_ts"),
        F.col("value").alias("body"),
    )


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """The zone as written: ``[raw_name, city, record_ts (text), rainfall_mm]``."""
    return spark.read.schema(RAW_RECORD_SCHEMA).json(path).select(
        "raw_name", "city", "record_ts", "rainfall_mm"
    )



def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """A folder of landed JSON files as rows ``[raw_name, modified_ts, body]``.

    Names and times come from the folder's listing.  A file is opened only when
    its ``body`` is asked for, and not at all if a filter on ``modified_ts``
    leaves it out.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(
        F.regexp_extract("path", "[^/]+$", 0).alias("raw_name"),
        F.col("modificationTime").alias("modified_ts"),
        F.col("content").cast("string").alias("body"),
    )
