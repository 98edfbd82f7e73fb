"""Toxic passages: segments against all segments, and accuracy on held-out labels."""

import random

from pyspark.sql import functions as F

from pluvio.llm import queries, toxicity


def all_maximal_segments(scores):
    """The definition: take the best segment, then go on to its left and right."""
    best = None
    for a in range(len(scores)):
        for b in range(a + 1, len(scores) + 1):
            total = sum(scores[a:b])
            if total > 0 and (best is None or total > best[2]):
                best = (a, b, total)
    if best is None:
        return []
    a, b, _ = best
    right = [(x + b, y + b, s) for x, y, s in all_maximal_segments(scores[b:])]
    return all_maximal_segments(scores[:a]) + [best] + right


def test_segments_equal_the_definition():
    r = random.Random(1)
    for _ in range(300):
        scores = [r.choice([-1, 1]) * r.random() for _ in range(r.randrange(25))]
        found, expected = toxicity.maximal_segments(scores), all_maximal_segments(scores)
        assert [x[:2] for x in found] == [x[:2] for x in expected]


def test_passages_of_toxic_texts(spark):
    """Insults and texts are made up for the test."""
    r = random.Random(2)
    plain = [f"w{i}" for i in range(200)]
    rows, labels = [(1000, None), (1001, ""), (1002, "...")], [(1001, 0), (1002, None), (None, 1)]
    for i in range(300):
        words = r.choices(plain, k=80)
        if i % 3 == 0:
            words[40:43] = ["Grobian!", "trottel", "grobian"]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(df, marks)
    for row in toxicity.find_toxicity(df, model).collect():
        toxic = row.doc_id < 1000 and row.doc_id % 3 == 0
        assert (row.toxicity.score >= 0.5) == toxic
        if toxic:
            (passage,) = row.toxicity.passages
            assert row.text[passage.start : passage.end] == "Grobian! trottel grobian"
    assert toxicity.drop_toxic(df, marks).count() == len(rows) - 100
    assert toxicity.drop_toxic(df, marks.limit(0)).count() == len(rows)
    assert toxicity.drop_toxic(df.limit(0), marks).count() == 0


def test_accuracy_on_held_out_labels(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    scored = queries.document_toxicity(spark, mid_dir).where("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right >= 0.9
