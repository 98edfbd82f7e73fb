"""Tables written between the steps of a job, and sorted groups inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pluvio.session import run_folder


class Staging:
    """A fresh folder on the shared storage that holds one job's intermediate tables.

    A written table cuts the lineage: when an executor is lost, later steps
    read the table again and do not repeat the work before it.  Column sizes
    are then known too, so that Spark broadcasts a table only if it is small.
    """

    def __init__(self, spark, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._tables = 0

    def write(self, df: DataFrame, name: str) -> DataFrame:
        self._tables += 1
        path = f"{self.folder}/{self._tables:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def whole_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from sorted Arrow batches, each with its groups' offsets.

    Rows with equal ``keys`` must be adjacent.  Groups ``i`` of a table are its
    rows ``offsets[i]`` to ``offsets[i + 1]``.
    """
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        new = np.zeros(table.num_rows, dtype=bool)
        new[0] = True
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        starts = np.flatnonzero(new)
        last = int(starts[-1])
        if last:
            yield table.slice(0, last), starts
        rest = table.slice(last)
    if rest is not None:
        yield rest, np.array([0, rest.num_rows])
