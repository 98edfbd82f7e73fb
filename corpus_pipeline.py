"""Turn raw documents into a sharded training corpus, stage by stage.

Each stage works on all documents that the one before it kept.  Its result is
written as Parquet and read again, so that a lost executor never sends the
work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.llm import decontamination, mixing, near_dedup, sharding, toxicity
from pluvio.llm.queries import SHARDS
from pluvio.llm.staging import Staging
from pluvio.sources.tables import scan_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents, by a model fitted on the labelled ones."""
    return toxicity.drop_toxic(docs, scan_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat ten words of a benchmark item."""
    return decontamination.drop_contaminated(docs, scan_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.repeat_to_targets(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that each document is written to."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    staging = Staging(spark, "corpus")
    docs = scan_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staging.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
