"""Spelling variants against a comparison of all pairs of words."""

import random

from pluvio.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(counts):
    forms, rows = {}, {}
    for word, n in counts.items():
        around = sorted((-m, other) for other, m in counts.items() if near(word, other))
        forms[word] = around[0][1] if around and -around[0][0] >= 10 * n else None
        rows[word] = (n, len(around))
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        rows[word] += (form, counts.get(form), root)
    return rows


def made_up_counts(seed):
    """Words over few letters, made up for the test, so that many are near each other."""
    r = random.Random(seed)
    words = {"".join(r.choices("abé", k=r.choice([1, 2, 3, 4, 5, 6]))) for _ in range(300)}
    words |= {"a" * k for k in range(1, 8)} | {"misspelt", "mispelt", "misspellt", "mispellt", "unlike"}
    return {w: r.choice([1, 2, 3, 20, 20, 300, 4000]) for w in words}


def test_variants_equal_all_pairs_comparison(spark):
    for seed in range(2):
        counts = made_up_counts(seed)
        df = spark.createDataFrame(list(counts.items()), "word string, n long")
        found = spelling.group_variants(df).collect()
        assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == brute_force(counts)
        assert len(found) == len(counts)


def test_words_are_runs_of_letters_counted_without_case(spark):
    texts = ["Großmutter großmutter, ÄPFELCHEN äpfelchen ÄPFELCHEN", "under_scores UNDER-Scores", None, "", "1234567"]
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    counted = {r.word: r.n for r in spelling.count_words(df, min_letters=6).collect()}
    # Only A-Z are lower-cased.
    assert counted == {"großmutter": 2, "Äpfelchen": 2, "scores": 2}


def test_empty_table_and_nulls(spark):
    df = spark.createDataFrame([], "word string, n long")
    assert spelling.group_variants(df).collect() == []
    df = spark.createDataFrame([(None, 3), ("word", None), ("ward", 2)], "word string, n long")
    assert [r.root for r in spelling.group_variants(df).collect()] == ["ward"]
