"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosines.

Normalised vectors are projected on random directions, and the projections are
quantised: close vectors fall into the same bucket of a table more often than
distant ones.  Several tables make it unlikely that a close pair never meets.
Inside a bucket, cosines are computed exactly.

A pair that meets in several tables counts in the first of them only, so links
can be counted per vector without listing pairs.  Equal vectors are compared
once for all their copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from pluvio.llm.components import connected_components
from pluvio.llm.staging import Staging, whole_groups
from pluvio.llm.words import mix

# At a cosine of 0.9 (a distance of 0.447), one projection agrees with
# probability 0.857, a table's ten with 0.21, and any of 32 tables' with
# 0.999.  Orthogonal vectors meet in a table with 0.003: for billions of
# vectors, take more projections and tables.
TABLES = 32
PROJECTIONS = 10
WIDTH = 2.5
BLOCK_ROWS = 512
GROUP = ["place", "bucket", "low", "high"]


def _buckets(vectors: np.ndarray) -> np.ndarray:
    """The bucket of each normalised vector in each table."""
    random = np.random.default_rng(vectors.shape[1])
    directions = random.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    offsets = random.uniform(0, WIDTH, TABLES * PROJECTIONS)
    cells = np.floor((vectors @ directions + offsets) / WIDTH).astype(np.int64).view(np.uint64)
    cells = cells.reshape(len(vectors), TABLES, PROJECTIONS)
    buckets = np.tile(np.arange(TABLES, dtype=np.uint64) + np.uint64(vectors.shape[1] << 8), (len(vectors), 1))
    for i in range(PROJECTIONS):
        buckets = mix(buckets ^ mix(cells[:, :, i] + np.uint64(i)))
    return buckets.view(np.int64)


def _normalised(column: pa.Array) -> np.ndarray:
    vectors = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch.column("vector")).to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            vectors = _normalised(part.column("vector"))
            digests = [hashlib.blake2b((v + 0.0).tobytes(), digest_size=16).digest() for v in vectors]
            buckets = pa.array(list(_buckets(vectors)), pa.list_(pa.int64()))
            part = part.append_column("digest", pa.array(digests, pa.binary()))
            yield part.append_column("buckets", buckets)


def _first_connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the first node that the pairs (a, b) connect it with."""
    first = np.arange(n)
    while True:
        new = first.copy()
        np.minimum.at(new, a, first[b])
        np.minimum.at(new, b, first[a])
        new = new[new]
        if (new == first).all():
            return first
        first = new


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """For each vector of a bucket: its links there, and one vector that it hangs together with."""
    for table, offsets in whole_groups(batches, GROUP):
        place, low, high, block, copies, ids = (
            table.column(c).to_numpy() for c in ("place", "low", "high", "block", "copies", "id")
        )
        vectors = table.column("vector").combine_chunks()
        buckets = np.stack(table.column("buckets").combine_chunks().to_numpy(zero_copy_only=False))
        found = []
        for lo, hi in zip(offsets[:-1], offsets[1:]):
            if hi - lo == 1:
                continue
            group = slice(lo, hi)
            unit = _normalised(vectors[group])
            linked = np.triu(unit @ unit.T >= least, 1)
            if low[lo] != high[lo]:
                linked &= block[group, None] != block[None, group]
            a, b = np.nonzero(linked)
            earlier = buckets[group, : place[lo]]
            new = ~(earlier[a] == earlier[b]).any(axis=1)
            a, b = a[new], b[new]
            weight = copies[group]
            links = np.bincount(a, weight[b], hi - lo) + np.bincount(b, weight[a], hi - lo)
            first = _first_connected(hi - lo, a, b)
            at = np.flatnonzero(links)
            found.append((ids[group][at], ids[group][first[at]], links[at].astype(np.int64)))
        if found:
            a, b, links = map(np.concatenate, zip(*found))
            yield pa.record_batch({"a": a, "b": b, "links": links})


def near_duplicate_vectors(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    least_cosine: float = 0.9,
) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``least_cosine``.

    Returns a row for each input row: the id column, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id reachable over
    links) and ``kept`` (true for the row with that id).

    Vectors that are null, empty or zero or hold a null or non-finite component
    are linked with nothing, and so are vectors of different lengths.  Rows
    without an id are linked with nothing either; they have a null component
    and are kept.  Other columns are ignored.
    """
    staging = Staging(embeddings.sparkSession, "near-duplicate-vectors")
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    proper = F.expr(
        "id is not null and coalesce(forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(vector, x -> x <> 0), false)"
    )
    hashed = StructType(
        [*rows.schema.fields, StructField("digest", BinaryType()), StructField("buckets", ArrayType(LongType()))]
    )
    features = staging.write(rows.where(proper).mapInArrow(_hash, hashed), "features")
    distinct = staging.write(
        features.groupBy("digest").agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
            F.first("buckets").alias("buckets"),
        ),
        "distinct",
    )

    listed = distinct.select("id", F.posexplode("buckets").alias("place", "bucket"))
    sizes = listed.groupBy("place", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    listed = (
        listed.join(sizes, ["place", "bucket"])
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("n", "other")
    )
    compared = staging.write(
        listed.join(distinct.drop("digest"), "id")
        .repartition(*GROUP)
        .sortWithinPartitions(*GROUP)
        .mapInArrow(lambda batches: _compare(batches, least_cosine), "a long, b long, links long"),
        "compared",
    )
    components = connected_components(compared, staging)
    links = compared.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))

    placed = (
        distinct.select("digest", "id", "copies")
        .join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    found = features.select("id", "digest").join(placed, "digest").drop("digest")
    alone = rows.where(~proper).select("id", F.lit(0).cast("long"), "id")
    return (
        found.union(alone)
        .withColumnRenamed("id", id_column)
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )
