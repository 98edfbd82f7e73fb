"""Stretches of a text that repeat themselves periodically, word by word.

Every such run contains its Lyndon root: the repeated word sequence in the
rotation that is smaller than its own suffixes.  The longest Lyndon word at
each position follows from the first phase of Baier's suffix sorting, which
groups positions by just these words.  Done for an order of words and for its
reverse, this yields the root of every run, and common extensions of two
neighbouring copies to both sides give the run itself.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.columns import map_documents
from pluvio.llm.words import mix, multipliers, slices

MIN_WORDS = 12
FOUND = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position.

    ``sorted`` positions form groups, which share the Lyndon word found so far.
    From the last group to the first, a group's word is final, and is appended
    to the word of the nearest smaller position before each of its members.
    Positions extended alike leave their group and form the next one.
    """
    n = len(ranks)
    ordered = sorted(range(n), key=ranks.__getitem__)
    place, group, end = [0] * n, [0] * n, [0] * (n + 1)
    first = 0
    for at, i in enumerate(ordered):
        if ranks[i] != ranks[ordered[first]]:
            first = at
        place[i], group[i], end[first] = at, first, at + 1
    length, smaller = [1] * n, [-1] * n
    stop = n
    while stop:
        start = group[ordered[stop - 1]]
        extended: Counter = Counter()
        for i in sorted(ordered[start:stop]) if stop - start > 1 else (ordered[start],):
            before = i - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[i] = before
            if before >= 0:
                extended[before] += 1
        added = length[ordered[start]]
        alike = defaultdict(list)
        for i, times in extended.items():
            alike[times].append(i)
        for times in sorted(alike, reverse=True):
            ends = {}
            for i in alike[times]:
                old = group[i]
                ends.setdefault(old, end[old])
                end[old] -= 1
                last, other = end[old], ordered[end[old]]
                ordered[place[i]], place[other] = other, place[i]
                ordered[last], place[i] = i, last
                length[i] += times * added
            for i in alike[times]:
                group[i] = end[group[i]]
            for old, last in ends.items():
                end[end[old]] = last
        stop = start
    return length


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common prefix."""
    n, at, step = min(len(a), len(b)), 0, 16
    while at < n:
        other = a[at : at + step][: n - at] != b[at : at + step][: n - at]
        if other.any():
            return at + int(other.argmax())
        at, step = at + step, step * 2
    return n


def runs_of(words: np.ndarray, min_words: int = MIN_WORDS) -> set[tuple[int, int, int]]:
    """All runs (start, length, period) of at least two periods and ``min_words`` words."""
    found = set()
    for ranks in (words, -words):
        periods = np.array(lyndon_lengths(ranks.tolist()))
        following = np.arange(len(words)) + periods
        again = following < len(words)
        again[again] = words[following[again]] == words[again]
        seen: dict[int, int] = {}  # where the last stretch of each period ends
        for i in np.flatnonzero(again).tolist():
            period = int(periods[i])
            if seen.get(period, 0) > i + period:
                continue
            start = i - _common(words[:i][::-1], words[: i + period][::-1])
            stop = i + period + _common(words[i:], words[i + period :])
            seen[period] = stop
            if stop - start >= max(min_words, 2 * period):
                found.add((start, stop - start, period))
    return found


def _repetitive(words: np.ndarray, first: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """Stretches (text, start, end) of texts that can hold runs.

    Half of a run's words or more stand one period before others, so each of
    its words lies in a sequence of half the least length that its text has twice.
    """
    n = (min_words + 1) // 2
    if len(words) < n:
        return []
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    factors = multipliers(n + 1)
    sequences = mix(text[: len(words) - n + 1].astype(np.uint64) * factors[n])
    for i in range(n):
        sequences += words[i : len(words) - n + 1 + i].astype(np.uint64) * factors[i]
    order = np.argsort(sequences)
    equal = sequences[order[1:]] == sequences[order[:-1]]
    twice = np.zeros(len(sequences), dtype=bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    at = np.flatnonzero(twice & (text[: len(sequences)] == text[n - 1 :]))
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + n, -1)
    covered = np.cumsum(covered)[:-1] > 0
    edge = np.ones(len(words), dtype=bool)
    edge[1:] = (covered[1:] != covered[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(edge)
    ends = np.append(starts[1:], len(words))
    long = covered[starts] & (ends - starts >= min_words)
    starts, ends = starts[long], ends[long]
    return list(zip(text[starts].tolist(), starts.tolist(), ends.tolist()))


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text without those that repeat the first period of a run."""
    if runs:
        dropped = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(dropped)[:-1] == 0).tolist()]
    return b" ".join(words)


def find_runs(
    documents: DataFrame, text_column: str = "text", min_words: int = MIN_WORDS, into: str = "periodic"
) -> DataFrame:
    """Add what repeats periodically in each text, as a struct.

    A run is a stretch of at least ``min_words`` words and two periods in which
    words one period apart are identical, that no neighbouring word extends.
    Words are separated by ASCII white space and numbered from 0.  The struct
    has ``n_words``, ``runs`` (``start``, ``length``, ``period``, in this order)
    and ``collapsed``, the text without the words that a run repeats after its
    first period, joined by single spaces.

    Null, empty and blank texts have no words, no runs and an empty collapsed
    text.  An existing column called ``into`` is replaced; all others stay.
    """
    found = documents.withColumn(into, F.lit(None).cast(FOUND))
    return map_documents(found, lambda b: _scan(b, text_column, min_words, into))


def _scan(
    batches: Iterator[pa.RecordBatch], column: str, min_words: int, into: str
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, column):
        texts = [(text or "").encode().split() for text in batch.column(column).to_pylist()]
        numbers: dict[bytes, int] = {}
        words = np.array([numbers.setdefault(w, len(numbers)) for text in texts for w in text], dtype=np.int64)
        first = np.cumsum([0] + [len(text) for text in texts])
        runs: list[list] = [[] for _ in texts]
        for text, start, end in _repetitive(words, first, min_words):
            inside = start - int(first[text])
            runs[text] += [(a + inside, *rest) for a, *rest in runs_of(words[start:end], min_words)]
        rows = []
        for text, found in zip(texts, runs):
            found.sort(key=lambda run: (run[0], run[2]))
            listed = [{"start": a, "length": n, "period": p} for a, n, p in found]
            rows.append({"n_words": len(text), "runs": listed, "collapsed": _collapse(text, found).decode()})
        place = batch.schema.get_field_index(into)
        kind = batch.schema.field(place)
        yield batch.set_column(place, kind, pa.array(rows, kind.type))
