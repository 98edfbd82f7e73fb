"""Words of whole Arrow text columns as hash values, computed column-wise.

Separators are ASCII characters, which never occur inside a multi-byte UTF-8
character, so words can be cut on bytes.  Letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Every ASCII character but digits and letters.
PUNCTUATION = np.array([i < 0x80 and not chr(i).isalnum() for i in range(256)])
LOWER = np.array([i + 32 if 0x41 <= i <= 0x5A else i for i in range(256)], dtype=np.uint8)

_BLOCK = 1 << 20  # bytes hashed at a time
_SLICE = 4 << 20  # bytes of text handed out at a time, unless one text is longer


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(n: int, seed: int = 0) -> np.ndarray:
    """``n`` odd pseudo-random 64-bit factors."""
    steps = np.arange(1 + seed, n + 1 + seed, dtype=np.uint64)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


@dataclass
class Words:
    """Words of ``texts`` texts; text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    texts: np.ndarray  # byte offsets of the texts into ``data``
    start: np.ndarray  # and of the words
    end: np.ndarray
    data: np.ndarray  # lower-cased bytes

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``prefix`` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        out = np.empty(len(self.start), dtype=np.uint64)
        factors = multipliers(int((end - self.start).max(initial=0)))
        total = np.concatenate([[0], np.cumsum(end - self.start)])
        a = 0
        while a < len(out):
            b = max(a + 1, int(np.searchsorted(total, total[a] + _BLOCK, side="right")) - 1)
            lengths = (end - self.start)[a:b]
            offsets = total[a:b] - total[a]
            place = np.arange(total[b] - total[a]) - np.repeat(offsets, lengths)
            letters = self.data[place + np.repeat(self.start[a:b], lengths)].astype(np.uint64)
            out[a:b] = np.add.reduceat((letters + np.uint64(1)) * factors[place], offsets)
            a = b
        return mix(out)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a text column; nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, separators: np.ndarray) -> Words:
    data, offsets = bytes_of(texts)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    first_bytes = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins = (inside[1:-1] == 1) & (inside[:-2] == 0)
    begins[first_bytes] = inside[1:-1][first_bytes] == 1
    ends = (inside[1:-1] == 1) & (inside[2:] == 0)
    last_bytes = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last_bytes] = inside[1:-1][last_bytes] == 1
    start = np.flatnonzero(begins)
    return Words(
        np.searchsorted(start, offsets), offsets, start, np.flatnonzero(ends) + 1, LOWER[data]
    )


def code_points(data: np.ndarray) -> np.ndarray:
    """For each byte offset of UTF-8 text, its end included, the offset in code points."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds a few megabytes of ``column``, or one longer text."""
    for batch in batches:
        _, offsets = bytes_of(batch.column(column))
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + _SLICE, side="right")) - 1)
            yield batch.slice(a, b - a)
            a = b
