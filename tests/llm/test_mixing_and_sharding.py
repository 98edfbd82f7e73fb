"""Targets, mixture and schedule of sources; the lookup table of shards."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from pluvio.llm import mixing, sharding
from pluvio.llm.staging import Staging


def plain_targets(sizes):
    """Share by weight, stop at three times the size, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, full, left = {}, set(), sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        total = sum(weight[s] for s in open_)
        target |= {s: left * weight[s] / total for s in open_}
        over = [s for s in open_ if target[s] > 3 * sizes[s]]
        if not over:
            return target
        for s in over:
            target[s] = 3 * sizes[s]
            left -= target[s]
            full.add(s)


def documents(spark):
    """One source with most rows, small ones, one without words, and rows without a source or text."""
    rows = [(i, " ".join(["w"] * (i % 700)), "big") for i in range(900)]
    rows += [(1000 + i, "a b\tc " * 40, f"s{i % 7}é") for i in range(150)]
    rows += [(2000 + i, "x y", None) for i in range(20)] + [(3000, None, "empty"), (3001, " ", "s1é")]
    rows += [(3002, "one two", "z"), (3002, "one two", "z"), (3003, "long " * 30000, "s2é")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_sources_reach_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK_ROWS", 50)
    rows, df = documents(spark)
    result = mixing.mix_sources(df).collect()
    source = {i: s for i, _, s in rows}
    sizes = Counter()
    for _, text, name in rows:
        sizes[name] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    expected, taken = plain_targets(sizes), Counter()
    assert len(result) == len(rows)
    for row in result:
        name = source[row.doc_id]
        assert row.source_size == sizes[name]
        assert abs(row.target - expected[name]) < 1e-6 * (1 + expected[name])
        assert 0 <= row.taken <= 3 * row.size
        taken[name] += row.taken
    for name in sizes:
        assert abs(taken[name] - expected[name]) <= max(2, 0.01 * expected[name]), name
    assert sorted(map(tuple, result)) == sorted(map(tuple, mixing.mix_sources(df.repartition(7)).collect()))


def test_every_stretch_of_the_schedule_holds_each_source(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK_ROWS", 64)
    sources = spark.createDataFrame(
        [(1, 100, 250.5), (2, 400, 500.0), (3, 90, 250.0)], "number int, blocks long, plays double"
    )
    rows = sorted(map(tuple, mixing.mixing_schedule(sources, Staging(spark, "test")).collect()))
    played = defaultdict(list)
    for _, number, block, share in rows:
        played[number].append((block, share))
    for number, blocks, plays in sources.collect():
        assert [b for b, _ in played[number]] == [i % blocks for i in range(len(played[number]))]
        assert sum(share for _, share in played[number]) == plays
    for i in range(0, 900, 100):
        counts = Counter(number for _, number, _, _ in rows[i : i + 100])
        assert abs(counts[2] - 50) <= 4 and abs(counts[1] - 25) <= 4


def test_documents_are_repeated_whole(spark):
    rows, df = documents(spark)
    mixed = mixing.repeat_to_targets(df.withColumn("times", F.lit("x")))
    assert mixed.columns == ["doc_id", "text", "source", "times"]
    counts = Counter(r.doc_id for r in mixed.collect())
    assert counts[3000] == 1 and max(counts[i] for i in range(3000)) <= 3
    assert mixing.repeat_to_targets(df.limit(0)).collect() == []


def test_sources_alternate_in_the_mixture(spark):
    rows = [(i, f"w{i} " * 100, "ab"[i % 2]) for i in range(1200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.repeat_to_targets(df, slot="slot").orderBy(F.asc_nulls_last("slot"), "doc_id").collect()
    for i in range(0, 1100, 100):
        assert 14 <= sum(r.source == "b" for r in mixed[i : i + 100]) <= 43  # 2 of 7 on average
    places = defaultdict(list)
    for i, r in enumerate(mixed):
        places[r.doc_id].append(i)
    assert 200 < sum(len(p) == 2 for p in places.values()) < 300
    assert all(p[1] - p[0] > 500 for p in places.values() if len(p) == 2)
    played = sorted((r.slot, r.doc_id) for r in mixing.mix_sources(df).collect() if r.taken)
    assert 42 <= sum(i % 2 for _, i in played[:200]) <= 72


def test_rows_are_repeated_one_by_one_whatever_their_ids(spark):
    rows = [(None if i % 2 else 7, f"text {i} " * 20, "a" if i % 4 < 2 else "b", i) for i in range(200)]
    rows += [(None, None, "a", 200), (7, " ", None, 201)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, `row.no` int")
    mixed = mixing.repeat_to_targets(df)
    assert mixed.columns == df.columns
    counts = Counter(r["source"] for r in mixed.collect())
    # Sources of equal size with weights 5 and 2.
    assert abs(counts["a"] - 1 - 143) <= 4 and abs(counts["b"] - 57) <= 4 and counts[None] == 1


def test_slots_are_shared_evenly_and_mostly_stay():
    names = [f"shard-{i}" for i in range(10)]
    table, fewer = sharding.lookup_table(names, 10_007), sharding.lookup_table(names[:-1], 10_007)
    assert set(Counter(table).values()) == {1000, 1001}
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.2 * len(table)


def test_rows_with_equal_keys_share_a_shard(spark):
    df = spark.createDataFrame([(i % 500, "x") for i in range(1000)] + [(None, "y")] * 2, "doc_id long, shard string")
    placed = sharding.assign_shards(df, ["a", "b", "c"])
    assert placed.columns == ["doc_id", "shard"] and placed.count() == 1002
    assert placed.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n <> 1").count() == 0
    assert all(250 < n < 420 for n in Counter(r.shard for r in placed.collect()).values())
