"""Benchmark passages in documents against a search of all windows."""

import random
import re

from pluvio.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_force(text, items):
    found = [(m.group(), m.start(), m.end()) for m in WORD.finditer(lower(text))]
    words, hit, ids = [w for w, _, _ in found], set(), set()
    for item, item_text in items:
        w = WORD.findall(lower(item_text))
        for i in range(max(1, len(w) - 9) if w else 0):
            window = w[i : i + 10]
            for j in range(len(words) - len(window) + 1):
                if words[j : j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    ids.add(str(item))
    spans = []
    for j in sorted(hit):
        if j - 1 in hit:
            spans[-1][1] = found[j][2]
        else:
            spans.append([found[j][1], found[j][2]])
    return len(words), len(hit), sorted(ids), [tuple(s) for s in spans]


def made_up_rows():
    """Questions and documents made up for the test."""
    r = random.Random(3)
    words = [f"Ä{i}x" if i % 3 else f"b{i}" for i in range(30)]
    texts = [" ".join(r.choices(words, k=r.choice([3, 9, 10, 11, 25]))) for _ in range(30)]
    items = list(enumerate(texts)) + [(3, texts[7]), (40, None), (41, "?!"), (42, texts[1]), (10, "b0")]
    documents = [None, "", "...", "b0", "x b0y"]
    for _ in range(80):
        pieces = [r.choice(texts) for _ in range(r.choice([0, 1, 3]))]
        pieces = [" ".join(p.split()[r.choice([0, 0, 2]) :]) for p in pieces]
        pieces += [" ".join(r.choices(words, k=8)) for _ in range(3)]
        r.shuffle(pieces)
        documents.append(r.choice([" ", "\n", "; "]).join(pieces).replace(" ", r.choice([" ", "--"])).upper())
    return items, documents


def found(df):
    return {
        r.doc_id: (r.leaks.n_words, r.leaks.n_hit, r.leaks["items"], [tuple(s) for s in r.leaks.spans])
        for r in df.collect()
    }


def test_leaks_equal_a_search_of_all_windows(spark, monkeypatch):
    items, documents = made_up_rows()
    df = spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: brute_force(text, items) for i, text in enumerate(documents)}
    assert found(decontamination.find_leaks(df, benchmark)) == expected
    monkeypatch.setattr(decontamination, "PART_WORDS", 150)  # several automata
    assert found(decontamination.find_leaks(df, benchmark)) == expected


def test_contaminated_documents_go(spark):
    question = "one two three four five six seven eight nine ten"
    rows = [(1, f"Well: {question.upper()}!", 0), (2, "clean text", 1), (3, None, 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, Found int")
    benchmark = spark.createDataFrame([(7, question)], "item_id long, text string")
    left = decontamination.drop_contaminated(df, benchmark)
    assert left.columns == df.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3]
    named = spark.createDataFrame([("q-7", question), (None, question)], "item_id string, text string")
    leaks = decontamination.find_leaks(df, named).where("doc_id = 1").first().leaks
    assert leaks["items"] == ["", "q-7"]
    assert decontamination.drop_contaminated(df, benchmark.limit(0)).count() == 3
    assert decontamination.drop_contaminated(df.limit(0), benchmark).count() == 0
