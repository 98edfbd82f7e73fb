"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Items and documents are normalised to sequences of words.  The automaton holds
every window of ten consecutive item words (an item of fewer words is one
window) and reads each document once; matches are mapped back to offsets in
the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.columns import map_documents, spare_name
from pluvio.llm.staging import Staging
from pluvio.llm.words import PUNCTUATION, Words, code_points, slices, split_words

WINDOW_WORDS = 10
# Item words whose windows go into one automaton (about 60 bytes for each of
# its ten states a window).  A larger benchmark is searched part by part.
PART_WORDS = 200_000

LEAKS = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:bigint,end:bigint>>>"


@dataclass
class Windows:
    """Windows of benchmark items over numbered words."""

    words: np.ndarray  # sorted word hashes; a word's number is its place plus one
    windows: dict[tuple[int, ...], list[int]]  # with the items that have them
    items: list[str]

    @classmethod
    def of(cls, ids: list[str], texts: list[str]) -> Windows:
        split = split_words(pa.array(texts, pa.string()), PUNCTUATION)
        words, numbers = np.unique(split.hashes(), return_inverse=True)
        numbers = (numbers + 1).tolist()
        windows: dict[tuple[int, ...], list[int]] = {}
        for item, (a, b) in enumerate(zip(split.first[:-1].tolist(), split.first[1:].tolist())):
            if a < b:
                for i in range(a, max(a, b - WINDOW_WORDS) + 1):
                    windows.setdefault(tuple(numbers[i : min(i + WINDOW_WORDS, b)]), []).append(item)
        return cls(words, windows, ids)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", into: str = "leaks"
) -> DataFrame:
    """Add a struct column that says where documents repeat benchmark items.

    ``benchmark`` has the columns ``item_id`` and ``text``.  Words are runs of
    digits, letters and non-ASCII characters, with A-Z as a-z.  Fields of the
    new column: ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``items`` (ids, as sorted strings, of the items with occurring
    windows) and ``spans`` (code point offsets of unbroken hit passages, end
    exclusive).

    Null and empty texts have no words, on both sides.  Items that share an id
    count as one; a null id reads as an empty string.  An existing column
    called ``into`` is replaced; all others stay.
    """
    staging = Staging(documents.sparkSession, "decontamination")
    words = F.regexp_count(F.lower("text"), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    total = benchmark.agg(F.coalesce(F.sum(words), F.lit(0))).first()[0]
    parts = total // PART_WORDS + 1
    part = F.pmod(F.xxhash64(F.col("item_id").cast("string")), F.lit(parts))
    found = documents.withColumn(into, F.lit(None).cast(LEAKS))
    for i in range(parts):
        rows = benchmark.where(part == i).select(F.col("item_id").cast("string"), "text").collect()
        windows = Windows.of([r.item_id or "" for r in rows], [r.text for r in rows])
        found = map_documents(found, _scan(windows, text_column, into))
        if i + 1 < parts:
            found = staging.write(found, "searched")
    return found


def _scan(windows: Windows, column: str, into: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, items in windows.windows.items():
            automaton.add_word(window, (len(window), items))
        automaton.make_automaton()
        shortest = min(map(len, windows.windows), default=0)
        for batch in slices(batches, column):
            words = split_words(batch.column(column), PUNCTUATION)
            numbers = np.zeros(len(words.start), dtype=np.int64)
            if shortest:
                hashes = words.hashes()
                at = np.minimum(np.searchsorted(windows.words, hashes), len(windows.words) - 1)
                numbers = np.where(windows.words[at] == hashes, at + 1, 0)
            rows = batch.column(into).to_pylist()
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                before = rows[i] or {"items": [], "spans": []}
                hit, items = np.zeros(b - a, dtype=bool), set(before["items"])
                for lo, hi in _known_stretches(numbers[a:b], shortest):
                    for end, (length, of) in automaton.iter(tuple(numbers[a + lo : a + hi].tolist())):
                        hit[lo + end + 1 - length : lo + end + 1] = True
                        items.update(windows.items[item] for item in of)
                rows[i] = _leak(words, i, hit, items, before["spans"])
            place = batch.schema.get_field_index(into)
            kind = batch.schema.field(place)
            yield batch.set_column(place, kind, pa.array(rows, kind.type))

    return scan


def _known_stretches(numbers: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Stretches of words that all occur in the benchmark, where alone windows can lie."""
    unknown = np.concatenate([[-1], np.flatnonzero(numbers == 0), [len(numbers)]])
    long = np.diff(unknown) > max(shortest, 1)
    return list(zip((unknown[:-1][long] + 1).tolist(), unknown[1:][long].tolist()))


def _leak(words: Words, i: int, hit: np.ndarray, items: set[str], spans: list[dict]) -> dict:
    """The result for text ``i``; ``spans`` are those of the parts searched before."""
    if spans or hit.any():
        a, b, text = words.first[i], words.first[i + 1], words.texts[i]
        place = code_points(words.data[text : words.texts[i + 1]])
        start, end = place[words.start[a:b] - text], place[words.end[a:b] - text]
        for span in spans:
            hit |= (start >= span["start"]) & (end <= span["end"])
        edges = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
        runs = zip(start[edges[:-1] == 1].tolist(), end[edges[1:] == -1].tolist())
        spans = [{"start": s, "end": e} for s, e in runs]
    return {"n_words": len(hit), "n_hit": int(hit.sum()), "items": sorted(items), "spans": spans}


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text"
) -> DataFrame:
    """Leave out documents that hold a window of a benchmark item."""
    into = spare_name(documents)
    found = find_leaks(documents, benchmark, text_column, into)
    return found.where(F.col(into)["n_hit"] == 0).drop(into)
