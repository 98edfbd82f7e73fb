"""The order of stored readings, chosen so that few of them are read for a station or a day.

Parquet keeps the least and greatest value of every column for each file, row
group and page, and Spark skips those that can't match a filter.  Readings sorted
by station serve one question only: a single day is then spread over everything.
Here a month is cut into station ranges and days, and the resulting cells are
stored along a Z-shaped curve, so that each file holds few stations and few days.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions import partition_of

BITS = 5  # 32 station ranges; the 31 days of a month and the 24 hours of a day fit as well


def station_bounds(readings: DataFrame, rows: int, sampled: int = 20_000) -> list[str]:
    """First stations of up to 32 ranges that hold about equally many readings.

    They come from about ``sampled`` of the ``rows`` readings, since they only
    decide where a reading is stored.  A station with a large share of all
    readings gets a range by itself.
    """
    sample = readings.select("city").where("city IS NOT NULL").sample(min(1.0, sampled / max(rows, 1)), seed=0)
    cities = sorted(row["city"] for row in sample.collect())
    ranges = 2**BITS
    return sorted({cities[len(cities) * i // ranges] for i in range(1, ranges)}) if cities else []


def interleaved(a: Column, b: Column) -> Column:
    """The lowest ``BITS`` bits of two numbers in turn, those of ``a`` first."""
    bits = []
    for i in range(BITS):
        bits.append(F.shiftleft(F.shiftright(b, i).bitwiseAND(1), 2 * i))
        bits.append(F.shiftleft(F.shiftright(a, i).bitwiseAND(1), 2 * i + 1))
    return reduce(Column.bitwiseOR, bits)


def by_station_and_time(readings: DataFrame, grain: str = "month", rows_per_task: int = 1_000_000) -> DataFrame:
    """Readings with their ``part``, in the order in which they are best stored.

    No reading is changed or left out; those without a station or a time come
    first.  Each task gets about ``rows_per_task`` readings, however many belong
    to one station or month.  ``readings`` should be a stored table, as it is
    read once for its size, once for the station ranges and twice to be sorted.
    """
    rows = readings.count()
    station = reduce(
        add, [F.when(F.col("city") >= first, 1).otherwise(0) for first in station_bounds(readings, rows)], F.lit(0)
    )
    time = F.hour("record_ts") if grain == "day" else F.dayofmonth("record_ts") - 1
    cell = interleaved(station, F.coalesce(time, F.lit(0)))
    order = ["part", "cell", "city", "record_ts"]
    return (
        readings.withColumns({"part": partition_of("record_ts", grain), "cell": cell})
        .repartitionByRange(max(1, math.ceil(rows / rows_per_task)), *order)
        .sortWithinPartitions(*order)
        .drop("cell")
    )
