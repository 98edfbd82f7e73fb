"""Passages that occur earlier in a corpus, found by sorting suffixes by induction.

Text is taken as bytes, and a window is a string of the least length that counts
as a repeat.  Every window has an anchor, its short string with the smallest
hash value, so equal windows have equal anchors, and the suffixes of all texts
can be sorted shard by shard, a shard being what shares an anchor.

Inside a shard, only suffixes that start at the anchor are sorted by their text.
Spark does this as it sorts the shuffled tuples, on disk where memory ends.  All
other suffixes are induced from them: those that start one byte further left
follow from that byte and the order found before, and so on for each byte to the
left.  Common prefixes of neighbours are carried along and tell which windows
are equal.  The first of equal windows stays, all others are repeats.

Neighbouring windows with the same anchor travel as one segment.  Where equal
segments occur, only the first takes part in the sorting.  Short strings that a
sample finds very frequent are anchors only of windows that hold nothing else,
so that no shard grows with the number of texts that share a line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.columns import map_documents, spare_name
from pluvio.llm.staging import Staging, whole_groups
from pluvio.llm.words import bytes_of, mix, multipliers, slices

LEAST_BYTES = 100
# What is frequent is estimated on about so many texts; it changes the shards, never the result.
SAMPLED_TEXTS = 10_000
FREQUENT_SHARE = 1 / 20_000

_BLOCK = 1 << 18  # windows looked at together
_BITS = 22


def _gram(least: int) -> int:
    """Bytes of an anchor: a power of two, a third of a window at most."""
    return 1 << max(0, (least // 3).bit_length() - 1)


def _segments(texts: pa.Array, least: int, frequent: np.ndarray) -> dict[str, np.ndarray]:
    """Stretches of neighbouring windows that share an anchor, for a column of texts.

    ``text`` numbers the texts, ``start`` is the first window's place in its
    text, ``anchor`` the anchor's distance from there and ``windows`` their number.
    """
    data, offsets = bytes_of(texts)
    gram = _gram(least)
    letters = mix(np.arange(1, 257, dtype=np.uint64))
    avoided = np.zeros(1 << _BITS, dtype=bool)
    avoided[frequent >> np.uint64(64 - _BITS)] = True
    parts = []
    for a in range(0, len(data) - least + 1, _BLOCK):
        hashes, n = letters[data[a : a + _BLOCK + least - 1]], 1
        windows = len(hashes) - least + 1
        for factor in multipliers(gram.bit_length(), seed=100):
            grams = hashes  # of ``gram`` bytes in the end, and ``hashes`` of twice as many
            hashes = hashes[:-n] * factor + hashes[n:]
            hashes ^= hashes >> np.uint64(32)
            n *= 2
        # The smallest value of each window, with its place as the last bits.
        low = np.uint64(32)
        smallest = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33) << low
        smallest |= np.arange(len(grams), dtype=np.uint64)
        smallest |= avoided[grams >> np.uint64(64 - _BITS)].astype(np.uint64) << np.uint64(63)
        width, reach = least - gram + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            reach += step
        anchor = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        crossing = np.zeros(windows + 1, dtype=np.int64)
        ends = offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, a + windows + least)] - a
        np.add.at(crossing, np.clip(ends - least + 1, 0, windows), 1)
        np.add.at(crossing, np.clip(ends, 0, windows), -1)
        crossing = np.cumsum(crossing)[:-1] > 0
        new = np.ones(windows, dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (crossing[1:] != crossing[:-1])
        start = np.flatnonzero(new)
        count = np.diff(np.append(start, windows))
        inside = ~crossing[start]
        start, count = start[inside], count[inside]
        # A segment's hash is put together from those of strings that cover it.
        digest, last = mix(count.astype(np.uint64)), start + count + least - 1 - 2 * gram
        for i in range(0, 2 * least - gram, 2 * gram):
            digest = mix(digest + hashes[np.minimum(start + i, last)])
        text = np.searchsorted(offsets, start + a, side="right") - 1
        parts.append((text, start + a - offsets[text], anchor[start] - start, count, grams[anchor[start]], digest))
    names = ["text", "start", "anchor", "windows", "key", "segment"]
    kinds = [np.int64] * 4 + [np.uint64] * 2
    columns = zip(*parts) if parts else [[np.zeros(0, kind)] for kind in kinds]
    return {name: np.concatenate(column) for name, column in zip(names, columns)}


def _list_segments(
    batches: Iterator[pa.RecordBatch], least: int, frequent: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Segments of texts; ``known`` are those equal to an earlier one in the same batch.

    The latter need no comparison with others, so that their keys only spread them.
    """
    for batch in slices(batches, "text"):
        found = _segments(batch.column("text"), least, frequent)
        ids = batch.column("id").to_numpy()[found["text"]]
        key, segment, start = found["key"], found["segment"], found["start"]
        order = np.lexsort((start, ids, segment, key))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (key[order[1:]] != key[order[:-1]]) | (segment[order[1:]] != segment[order[:-1]])
        first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        known = np.zeros(len(order), dtype=bool)
        known[order] = (ids[order] != ids[first]) | (start[order] != start[first])
        key = np.where(known, mix(ids.astype(np.uint64) + mix(start.astype(np.uint64))), key)
        yield pa.record_batch(
            {
                "key": key.view(np.int64),
                "segment": segment.view(np.int64),
                "id": ids,
                "start": start,
                "anchor": found["anchor"].astype(np.int32),
                "windows": found["windows"].astype(np.int32),
                "known": known,
            }
        )


SEGMENTS = "key long, segment long, id long, start long, anchor int, windows int, known boolean"


def _frequent(texts: DataFrame, least: int) -> np.ndarray:
    """Anchors that are very frequent in a sample: fewer than ``1 / FREQUENT_SHARE``."""
    rows = texts.count()
    sample = texts.sample(min(1.0, SAMPLED_TEXTS / max(rows, 1)), seed=1)
    none = np.zeros(0, dtype=np.uint64)

    def keys(batches):
        for batch in slices(batches, "text"):
            key, n = np.unique(_segments(batch.column("text"), least, none)["key"], return_counts=True)
            yield pa.record_batch({"key": key.view(np.int64), "n": n})

    counts = sample.mapInArrow(keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    share = counts.agg((F.sum("n") * FREQUENT_SHARE).alias("least")).first()["least"] or 0
    found = counts.where(F.col("n") > max(share, 1)).select("key").toPandas()
    return found["key"].to_numpy(dtype=np.int64).view(np.uint64)


def _matrix(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of a matrix, filled up with zeros, and their lengths."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    lengths = np.diff(offsets)
    out = np.zeros((len(values), width), dtype=np.uint8)
    if lengths.any():
        out[np.arange(width) < lengths[:, None]] = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
    return out, lengths


def _repeats(table: pa.Table, least: int) -> np.ndarray:
    """Which windows of a shard's segments are not the first of their kind.

    Rows are sorted by key and by their text from the anchor on.  Column ``r``
    of the result stands for the windows that start ``r`` bytes before the anchor.
    """
    width = least - _gram(least) + 1
    key = table.column("key").to_numpy()
    suffixes, lengths = _matrix(table.column("suffix").combine_chunks(), least)
    before, most = _matrix(table.column("before").combine_chunks(), width)
    fewest = least - lengths
    group = np.cumsum(np.append(0, key[1:] != key[:-1]))
    other = suffixes[1:] != suffixes[:-1]
    common = np.append(0, np.where(other.any(axis=1), other.argmax(axis=1), least))
    common[1:][group[1:] != group[:-1]] = 0
    _, place = np.unique(
        np.rec.fromarrays([table.column("id").to_numpy(), table.column("at").to_numpy()]), return_inverse=True
    )
    repeats = np.zeros((len(key), width), dtype=bool)
    order, alike = np.arange(len(key)), group
    for r in range(width):
        if r:
            further = most[order] >= r
            order, alike = order[further], alike[further]
            if not len(order):
                break
            # Suffixes one byte longer: by that byte, then in the order they had without it.
            byte = group[order] * 256 + before[order, r - 1]
            induced = np.argsort(byte, kind="stable")
            order, byte, alike = order[induced], byte[induced], alike[induced]
            alike = np.cumsum(np.append(0, (byte[1:] != byte[:-1]) | (alike[1:] != alike[:-1])))
        ours = fewest[order] <= r
        rows = order[ours]
        if not len(rows):
            continue
        left, right = alike[ours], np.cumsum(common < least - r)[rows]
        first = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])))
        earliest = np.minimum.reduceat(place[rows], first)
        repeats[rows, r] = place[rows] > np.repeat(earliest, np.diff(np.append(first, len(rows))))
    return repeats


def _sort_shards(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for table, _ in whole_groups(batches, ["key"]):
        repeats = _repeats(table, least)[:, ::-1]  # in the order of the text
        edges = np.diff(np.pad(repeats, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edges == 1)
        _, after = np.nonzero(edges == -1)
        leftmost = table.column("at").to_numpy()[row] - (repeats.shape[1] - 1)
        ids = table.column("id").to_numpy()[row]
        yield pa.record_batch({"id": ids, "start": leftmost + first, "end": leftmost + after - 1 + least})


def _cut_segments(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The text of each wanted segment: from its anchor on, and backwards before it."""
    for batch in slices(batches, "text"):
        rows = []
        for i, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "wanted"))):
            text = (text or "").encode()
            for w in wanted:
                at = w["start"] + w["anchor"]
                end = w["start"] + w["windows"] + least - 1
                rows.append((w["key"], i, at, text[at:end], text[w["start"] : at][::-1]))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.record_batch(
            [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["key", "id", "at", "suffix", "before"]
        )


def repeated_spans(texts: DataFrame, staging: Staging, least: int = LEAST_BYTES) -> DataFrame:
    """Spans (``id``, ``start``, ``end``) of repeats in texts (``id``, ``text``).

    Spans may overlap.  Together they cover what belongs to a string of
    ``least`` bytes that also starts earlier: in a text with a smaller id, or
    further left in the same one.
    """
    frequent = _frequent(texts, least)
    segments = texts.mapInArrow(lambda b: _list_segments(b, least, frequent), SEGMENTS)
    shard, equal = Window.partitionBy("key"), Window.partitionBy("key", "segment")
    segments = (
        segments.withColumn("shared", F.min("segment").over(shard) != F.max("segment").over(shard))
        .withColumn("first", F.struct("id", "start") == F.min(F.struct("id", "start")).over(equal))
        .withColumn("repeat", F.col("known") | ~F.col("first"))
        .where("repeat or shared")
    )
    segments = staging.write(segments.select("key", "id", "start", "anchor", "windows", "repeat"), "segments")
    wanted = segments.where("not repeat").groupBy("id")
    wanted = wanted.agg(F.collect_set(F.struct("key", "start", "anchor", "windows")).alias("wanted"))
    sorted_shards = (
        texts.join(wanted, "id")
        .select("id", "text", "wanted")
        .mapInArrow(lambda b: _cut_segments(b, least), "key long, id long, at long, suffix binary, before binary")
        .repartition("key")
        .sortWithinPartitions("key", "suffix")
        .mapInArrow(lambda b: _sort_shards(b, least), "id long, start long, end long")
    )
    whole = segments.where("repeat").select("id", "start", (F.col("start") + F.col("windows") + least - 1).alias("end"))
    return whole.unionByName(sorted_shards)


def remove_repeats(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    least: int = LEAST_BYTES,
    into: str = "repeats",
) -> DataFrame:
    """Add what is left of each text without passages that occur earlier in the corpus.

    A byte is removed if a string of ``least`` bytes (3 or more) that covers it
    also starts earlier: in a document with a smaller id, or further left in
    the same one.  All strings are judged on the texts as given.  The added
    struct has ``spans`` (of removed bytes, end exclusive, none touching
    another), ``n_bytes`` (of the whole text) and ``kept`` (what is left, as
    bytes, since a span may begin or end inside a character).

    Null and empty texts have no spans.  Rows without an id stay whole and
    don't count as earlier.  Rows that share an id are one document: what is
    removed from one is removed from all.  An existing column called ``into``
    is replaced; all others stay.
    """
    staging = Staging(documents.sparkSession, "repeats")
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")
    ).where("id is not null")
    spans = repeated_spans(texts, staging, least).groupBy("id")
    spans = staging.write(spans.agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")
    documents = documents.drop(into)
    own = spare_name(documents, "id_of_spans")
    empty = (F.lit(None).cast("long").alias("n_bytes"), F.lit(None).cast("binary").alias("kept"))
    spans = spans.select(F.col("id").alias(own), F.struct("spans", *empty).alias(into))
    joined = documents.join(spans, documents[id_column].cast("long") == spans[own], "left").drop(own)
    return map_documents(joined, lambda b: _cut(b, text_column, into))


def _cut(batches: Iterator[pa.RecordBatch], column: str, into: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, column):
        rows = []
        for text, found in zip(batch.column(column).to_pylist(), batch.column(into).to_pylist()):
            text = (text or "").encode()
            spans, kept, at = [], [], 0
            for span in sorted((s["start"], min(s["end"], len(text))) for s in found["spans"]) if found else ():
                if span[0] >= span[1]:
                    continue
                if spans and span[0] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], span[1])
                else:
                    spans.append({"start": span[0], "end": span[1]})
            for span in spans:
                kept.append(text[at : span["start"]])
                at = span["end"]
            rows.append({"spans": spans, "n_bytes": len(text), "kept": b"".join([*kept, text[at:]])})
        place = batch.schema.get_field_index(into)
        kind = batch.schema.field(place)
        yield batch.set_column(place, kind, pa.array(rows, kind.type))
