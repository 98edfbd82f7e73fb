"""Toxic passages: segments of a text whose tokens speak most for the toxic class.

Labelled texts give each token its log-odds of standing in a toxic rather than
a clean text, with a Dirichlet prior and lowered by its standard error.  A
token is a word or, for words not seen often enough, its opening letters.  In
a text, tokens that mark toxicity add their log-odds and all others take a
little away; the maximum-scoring segments are its toxic passages.

The best segment of clean text of n words reaches a score S by chance about
n * exp(-S) times, as extreme-value theory has it for log-odds.  A text's
passages are weighed together against that count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.columns import map_documents, spare_name
from pluvio.llm.words import PUNCTUATION, Words, code_points, mix, slices, split_words

TRAINING_TEXTS = 50_000  # labelled texts that a model is fitted on at most
OPENING_BYTES = 4
PRIOR = 0.5  # Dirichlet pseudo-count of each token in each class
LEAST_SCORE = 3.0  # weaker tokens don't count as marks of toxicity
NEUTRAL_SCORE = -0.25

FOUND = "struct<score:double,passages:array<struct<start:bigint,end:bigint,score:double>>>"


@dataclass
class Model:
    """Sorted token hashes and their scores."""

    tokens: np.ndarray
    scores: np.ndarray

    def score(self, tokens: np.ndarray) -> np.ndarray:
        if not len(self.tokens):
            return np.full(len(tokens), NEUTRAL_SCORE)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return np.where(self.tokens[at] == tokens, self.scores[at], NEUTRAL_SCORE)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    return words.hashes(), mix(words.hashes(OPENING_BYTES) + np.uint64(1))


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn token scores from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``documents``.

    Uses at most TRAINING_TEXTS labelled documents, chosen by a hash of their
    id, which bounds what is broadcast.  Equal texts count once, as toxic if
    any copy is.  Rows without an id or label are left out.  If a class is
    missing, the model has no tokens and finds nothing.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_TEXTS)
    )
    texts = documents.select("doc_id", F.col("text").cast("string")).where("text is not null")
    distinct = (
        texts.join(F.broadcast(chosen), "doc_id")
        .groupBy(F.xxhash64("text").alias("copy"))
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").cast("long").alias("toxic"))
        .select("doc_id", "toxic")
    )
    counts = (
        texts.join(F.broadcast(distinct), "doc_id")
        .mapInArrow(_count_texts, "token long, toxic long, clean long")
        .groupBy("token")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    sizes = distinct.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not sizes[0] or not sizes[1]:
        return Model(np.zeros(0, dtype=np.uint64), np.zeros(0))
    odds = [
        F.log((F.col(name) + PRIOR) / (n - F.col(name) + PRIOR))
        for name, n in zip(("toxic", "clean"), sizes)
    ]
    error = F.sqrt(1 / (F.col("toxic") + PRIOR) + 1 / (F.col("clean") + PRIOR))
    rows = (
        counts.select("token", (odds[0] - odds[1] - error).alias("score"))
        .where(F.col("score") >= LEAST_SCORE)
        .collect()
    )
    tokens = np.array([r.token for r in rows], dtype=np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return Model(tokens[order], np.array([r.score for r in rows], dtype=np.float64)[order])


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each token stands."""
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"), PUNCTUATION)
        toxic = batch.column("toxic").to_numpy()
        word, opening = _tokens(words)
        sets = [[], []]
        for label, a, b in zip(toxic, words.first[:-1], words.first[1:]):
            sets[label].append(np.unique(np.concatenate([word[a:b], opening[a:b]])))
        tokens, counts = zip(
            *(np.unique(np.concatenate([np.zeros(0, np.uint64), *s]), return_counts=True) for s in sets)
        )
        for n, (token, count) in enumerate(zip(tokens, counts)):
            none = np.zeros(len(count), dtype=np.int64)
            yield pa.record_batch(
                {
                    "token": token.view(np.int64),
                    "toxic": count if n else none,
                    "clean": none if n else count,
                }
            )


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximum-scoring segments (start, end, score) of a sequence, in linear time.

    No segment can be lengthened or shortened to raise its score.  ``before``
    and ``after`` are running totals at a segment's ends; ``link`` leads to the
    closest earlier segment that begins at a lower total.
    """
    found: list[tuple[float, float, int, int, int]] = []
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        after, start = total, i
        while True:
            link = len(found) - 1
            while link >= 0 and found[link][0] >= before:
                link = found[link][4]
            if link < 0 or found[link][1] >= after:
                found.append((before, after, start, i + 1, link))
                break
            before, start = found[link][0], found[link][2]
            del found[link:]
    return [(start, end, after - before) for before, after, start, end, _ in found]


def find_toxicity(
    documents: DataFrame, model: Model, text_column: str = "text", into: str = "toxicity"
) -> DataFrame:
    """Add a struct column with each text's ``score`` and its toxic ``passages``.

    The score lies between 0 and 1; from 0.5 on, the passages are more than
    clean text of that length shows by chance.  Passages have start and end in
    code points (end exclusive) and a score of their own.  Null and empty
    texts score 0.  An existing column called ``into`` is replaced; all others
    stay.
    """
    found = documents.withColumn(into, F.lit(None).cast(FOUND))
    return map_documents(found, lambda b: _scan(b, model, text_column, into))


def _scan(
    batches: Iterator[pa.RecordBatch], model: Model, column: str, into: str
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, column):
        words = split_words(batch.column(column), PUNCTUATION)
        word, opening = _tokens(words)
        scores = np.maximum(model.score(word), model.score(opening))
        rows = [
            _passages(words, i, scores[a:b])
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:]))
        ]
        place = batch.schema.get_field_index(into)
        kind = batch.schema.field(place)
        yield batch.set_column(place, kind, pa.array(rows, kind.type))


def _passages(words: Words, i: int, scores: np.ndarray) -> dict:
    if not (scores > 0).any():
        return {"score": 0.0, "passages": []}
    segments = maximal_segments(scores.tolist())
    first, text = words.first[i], words.texts[i]
    place = code_points(words.data[text : words.texts[i + 1]])
    passages = [
        {
            "start": int(place[words.start[first + a] - text]),
            "end": int(place[words.end[first + b - 1] - text]),
            "score": score,
        }
        for a, b, score in segments
    ]
    evidence = np.logaddexp.reduce([score for _, _, score in segments]) - np.log(len(scores))
    return {"score": float(1 / (1 + np.exp(-evidence))), "passages": passages}


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Leave out documents that a model fitted on their labelled part takes for toxic."""
    into = spare_name(documents)
    found = find_toxicity(documents, fit(documents, labels), into=into)
    return found.where(F.col(into)["score"] < 0.5).drop(into)
