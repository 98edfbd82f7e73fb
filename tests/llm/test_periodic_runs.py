"""Periodic runs against a search of every start and period."""

import random
import re

import numpy as np

from pluvio.llm import periodic_runs, queries


def all_runs(words, min_words=12):
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, 2 * period):
                found.setdefault((start, end - start), period)  # the smallest period comes first
            start = max(start + 1, end - period + 1)
    return {(start, length, period) for (start, length), period in found.items()}


def made_up_words(r):
    """Word sequences over few words, made up for the test, with repeated parts."""
    words = []
    while len(words) < r.choice([5, 40, 150]):
        part = r.choices("abcd"[: r.choice([1, 2, 4])], k=r.randrange(1, 12))
        words += part * r.choice([1, 1, 2, 3, 7])
    return words


def test_lyndon_words_are_smaller_than_their_suffixes():
    r = random.Random(1)
    for _ in range(300):
        s = [r.randrange(r.choice([2, 5])) for _ in range(r.randrange(1, 30))]
        longest = [
            max(e - i for e in range(i + 1, len(s) + 1) if all(s[i:e] < s[k:e] for k in range(i + 1, e)))
            for i in range(len(s))
        ]
        assert periodic_runs.lyndon_lengths(s) == longest


def test_runs_equal_exhaustive_search():
    r = random.Random(2)
    for _ in range(300):
        words = made_up_words(r)
        numbers = np.array([ord(w) for w in words])
        for least in (2, 12):
            assert periodic_runs.runs_of(numbers, least) == all_runs(words, least)


def test_documents_equal_exhaustive_search(spark):
    r = random.Random(3)
    texts = [" ".join(made_up_words(r)) for _ in range(150)]
    texts += [None, "", " \t\n", "once", "A a " * 6, "é è\x0b" * 7, "no-break space " * 12, "x " * 30_000]
    texts += [" ".join(f"w{i}" for i in range(500)) + " tail of it" * 5]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = periodic_runs.find_runs(df).collect()
    assert len(rows) == len(texts) and rows[0].__fields__ == ["doc_id", "text", "runs", "periodic"]
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = sorted(all_runs(words) if len(words) < 5000 else {(0, len(words), 1)}, key=lambda x: (x[0], x[2]))
        assert [tuple(x) for x in row.periodic.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.periodic.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_longest_run_is_described(spark):
    text = "p q " * 6 + "a b c " * 4 + "z"
    df = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, none = sorted(queries.periodic_runs(df).collect())
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 0, 12, 2, 6000)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert (none.runs_sha256, none.collapsed_sha256) == (empty, empty)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.find_runs(df).collect() == []
