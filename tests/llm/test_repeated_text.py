"""Repeated passages against a dictionary of all strings of the least length."""

import random

from pluvio.llm import queries, repeated_text


def brute_force(rows, least):
    """For each id, the removed byte places."""
    first, removed = {}, {i: set() for i, _ in rows}
    for i, text in sorted(rows):
        text = (text or "").encode()
        for a in range(len(text) - least + 1):
            if first.setdefault(text[a : a + least], (i, a)) != (i, a):
                removed[i].update(range(a, a + least))
    return removed


def made_up_rows(seed):
    """Texts made up for the test: copies with edits, shared passages, repeated letters and odd rows."""
    r = random.Random(seed)
    vocabulary = [f"w{i}é"[: r.choice([3, 9])] for i in range(300)]
    passage = " ".join(r.choices(vocabulary, k=60))
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 350, "ab" * 200, "\0" * 120 + "ß" * 90, "ß" * 130]
    for _ in range(8):
        base = r.choices(vocabulary, k=r.choice([15, 60, 400]))
        for _ in range(r.choice([1, 3, 20])):
            copy = list(base)
            for _ in range(r.choice([0, 1, 2, 5])):
                copy[r.randrange(len(copy))] = r.choice(vocabulary)
            texts.append(" ".join(copy))
    for _ in range(60):
        start, end = sorted(r.sample(range(len(passage)), 2))
        texts.append(" ".join(r.choices(vocabulary, k=9)) + passage[start:end] + r.choice(vocabulary) * 3)
    r.shuffle(texts)
    return [(i * 3 - 50, t) for i, t in enumerate(texts)]


def check(spark, rows, least):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    removed = brute_force(rows, least)
    found = repeated_text.remove_repeats(df, least=least).collect()
    assert len(found) == len(rows)
    for row in found:
        text = (row.text or "").encode()
        spans = [(s.start, s.end) for s in row.repeats.spans]
        assert {i for a, b in spans for i in range(a, b)} == removed[row.doc_id]
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
        assert bytes(row.repeats.kept) == bytes(c for i, c in enumerate(text) if i not in removed[row.doc_id])
        assert row.repeats.n_bytes == len(text)


def test_repeats_equal_search_of_all_strings(spark):
    check(spark, made_up_rows(1), 100)
    check(spark, made_up_rows(2), 17)


def test_blocks_and_frequent_strings_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "_BLOCK", 1000)
    monkeypatch.setattr(repeated_text, "FREQUENT_SHARE", 1 / 500)
    check(spark, made_up_rows(3), 100)


def test_rows_without_id_repeated_rows_and_other_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text, 1), (None, text, 2), (5, text, 3), (5, text, 4), (9, text + " end", 5), (7, None, 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, id int")
    found = {r.id: len(r.repeats.kept) for r in repeated_text.remove_repeats(df).collect()}
    assert found == {1: len(text), 2: len(text), 3: len(text), 4: len(text), 5: 4, 6: 0}


def test_digests_of_what_is_left(spark):
    df = spark.createDataFrame([(1, "x" * 100), (2, "x" * 100 + "abc"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:4] for r in queries.documents_without_repeats(df).collect()}
    assert rows == {1: (100, 0, 0), 2: (103, 100, 1), 3: (0, 0, 0)}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_text.remove_repeats(df).collect() == []
