"""Near-duplicate components against a comparison of all pairs."""

import random
import re

from pluvio.llm import components, near_dedup
from pluvio.llm.staging import Staging


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def brute_force(rows, percent):
    sets = []
    for _, text in rows:
        w = words_of(text)
        n = max(1, len(w) - 4) if w else 0
        sets.append({tuple(w[i : i + 5]) for i in range(n)})
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(rows[i][0]), find(rows[j][0])))
                root[y] = x
    return {i: (len(s), find(i)) for (i, _), s in zip(rows, sets)}


def made_up_rows(seed):
    """Texts made up for the test: families of edited copies, a shared passage and odd rows."""
    r = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(400)]
    passage = " ".join(r.choices(vocabulary, k=60))
    texts = [None, "", " \t\n", "One", "one", "two words", "Two words", "a b c d", "A B C D", "a b c d e"]
    for family in range(12):
        base = r.choices(vocabulary, k=r.choice([6, 30, 120, 400]))
        for _ in range(r.choice([1, 3, 40])):
            copy = list(base)
            for _ in range(r.choice([0, 1, 1, 2, 5])):
                copy[r.randrange(len(copy))] = r.choice(vocabulary)
            texts.append("  ".join(copy).upper() if r.random() < 0.2 else " ".join(copy))
    texts += [passage + " " + " ".join(r.choices(vocabulary, k=r.choice([5, 20, 60]))) for _ in range(60)]
    r.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_components_equal_all_pairs_comparison(spark):
    rows = made_up_rows(1)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for percent in (80, 85):
        assert found(near_dedup.near_duplicates(df, percent=percent)) == brute_force(rows, percent)


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 7)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 3000)
    rows = made_up_rows(2)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(near_dedup.near_duplicates(df, percent=85)) == brute_force(rows, 85)


def test_unrelated_documents_with_a_common_passage_meet_in_no_long_list(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 20)
    r = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(60))
    rows = []
    for i in range(200):
        own = [f"w{r.randrange(10**6)}" for _ in range(r.choice([60, 150, 400]))]
        rows.append((2 * i, " ".join(own[:30]) + " " + passage + " " + " ".join(own[30:])))
        if i % 10 == 0:  # a near copy
            rows.append((2 * i + 1, rows[-1][1] + " and more"))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    lists = []
    links = near_dedup._links
    monkeypatch.setattr(near_dedup, "_links", lambda rows, *rest: lists.append(rows) or links(rows, *rest))
    assert found(near_dedup.near_duplicates(df)) == brute_force(rows, 80)
    assert lists[0].groupBy("key").count().agg({"count": "max"}).first()[0] <= 20


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text, "x"), (2, text + " more", "y"), (3, "other", None), (3, "other", None), (4, None, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    left = near_dedup.drop_near_duplicates(df)
    assert left.columns == df.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4]


def test_rows_without_an_id_stay_and_link_nothing(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text, 1), (None, "other", 2), (None, None, 3), (4, text, 4), (5, text, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    found = near_dedup.near_duplicates(df).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 0, True), (0, 0, True), (4, 4, True), (5, 4, False)
    ]
    assert sorted(r.kept for r in near_dedup.drop_near_duplicates(df).collect()) == [1, 2, 3, 4]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_dedup.near_duplicates(df).collect() == []


def test_long_paths_become_one_component(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, 501), (501, 500), (7, 7)]
    df = spark.createDataFrame(links, "a long, b long")
    result = components.connected_components(df, Staging(spark, "test")).collect()
    assert {r.node: r.component for r in result} == {i: 0 for i in range(101)} | {500: 500, 501: 500}
