"""Columns of documents, whatever they are called."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def spare_name(df: DataFrame, name: str = "found") -> str:
    """A column name that ``df`` does not have yet, whatever the case of its letters."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def map_documents(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """``df.mapInArrow`` for a function that keeps the columns, whose names may hold dots."""
    names, numbers = df.columns, [f"c{i}" for i in range(len(df.columns))]

    def renamed(batches):
        for batch in function(batch.rename_columns(names) for batch in batches):
            yield batch.rename_columns(numbers)

    numbered = df.toDF(*numbers)
    return numbered.mapInArrow(renamed, numbered.schema).toDF(*names)
