"""Access to the stored tables.

Every table is one Parquet dataset under a tables folder, named after the
table.  Reads are lazy: Catalyst prunes columns and pushes filters into the
scan, so a caller that needs two columns of ``readings`` reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.session import configure

STATIONS = "stations"
READINGS = "readings"
LANDED_RECORDS = "landed_records"
API_RESPONSES = "api_responses"
RULE_SUITE = "rule_suite"
NETWORK_STATIONS = "network_stations"
NETWORK_READINGS = "network_readings"

# Declared schemas: nothing is inferred from the data.
READINGS_SCHEMA = (
    "id BIGINT, city STRING, record_ts TIMESTAMP, rainfall_mm DECIMAL(6,2), ingestion_ts TIMESTAMP"
)
HOURLY_SCHEMA = "city STRING, hour_ts TIMESTAMP, rainfall_mm DECIMAL(6,2)"
STATIONS_SCHEMA = (
    "city STRING, name STRING, country STRING, latitude DOUBLE, longitude DOUBLE, "
    "elevation_m INT, active BOOLEAN, added_ts TIMESTAMP"
)
LANDED_SCHEMA = "raw_name STRING, modified_ts TIMESTAMP, body STRING"
API_RESPONSES_SCHEMA = (
    "response_id BIGINT, city STRING, poll_ts TIMESTAMP, fetched_ts TIMESTAMP, "
    "http_status INT, body STRING"
)
RULE_SUITE_SCHEMA = "rule_id INT, rule_type STRING, column_name STRING, kwargs STRING"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table (``spark.read.parquet``) with UTC session time."""
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, READINGS)


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, STATIONS)


def landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, LANDED_RECORDS)


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, API_RESPONSES)


def rule_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, RULE_SUITE)


def network_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, NETWORK_STATIONS)


def network_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, NETWORK_READINGS)


def balanced(rows: DataFrame) -> DataFrame:
    """Bring the rows of a ``part`` together for writing, in tasks of about equal size.

    A partition becomes one file, or several where it is larger than
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    return rows.hint("rebalance", F.col("part"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a coarse input over all cores before CPU-heavy per-row work.

    A table stored in few files can scan as a single task, however many splits
    Spark plans for it: a split without the start of a row group stays empty.
    When the input has fewer files or partitions than the cluster has cores,
    its rows are dealt out (see :func:`dealt_out`); an input already split
    into enough of both is left alone, with no shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        return df
    few_files = 0 < len(df.inputFiles()) < cores  # none: the rows don't come straight from files
    return dealt_out(df) if few_files or partitions < cores else df


def dealt_out(df: DataFrame) -> DataFrame:
    """Deal rows round-robin over at least as many partitions as there are cores.

    Spark sorts before such a repartition, so a retried task sees the same rows.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        return df
    return df.repartition(max(cores, partitions))
