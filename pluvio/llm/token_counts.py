"""Token counts of whole texts for byte-level BPE vocabularies.

Texts are cut into pre-tokens; the distinct ones of a batch are held together
as one ragged array of symbols.  In each round every sequence merges all
occurrences of its own lowest-ranked pair at once, until no pair is left that
the vocabulary merges.  The symbols that survive are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.columns import map_documents
from pluvio.llm.words import slices

# The split pattern of byte-level BPE vocabularies.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_KNOWN_PRE_TOKENS = 300_000  # counts a task remembers before it starts afresh
_NONE = np.iinfo(np.int64).max


@dataclass
class BytePairs:
    """The merge table of a vocabulary: sorted symbol pairs, their ranks and results."""

    bytes: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: list[str]

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        """Read a ``tokenizer.json`` file of a byte-level BPE tokenizer."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        if (
            model["type"] != "BPE"
            or before.get("type") != "ByteLevel"
            or before.get("add_prefix_space")
            or spec["normalizer"]
            or model.get("ignore_merges")
        ):
            raise ValueError(f"{path} does not describe a plain byte-level BPE tokenizer")
        # Files write each byte as a printable character: itself, or one from 256 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        ids = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        return cls(
            np.array([ids[letters[b]] for b in range(256)], dtype=np.int64),
            pairs[order],
            order.astype(np.int64),
            np.array([ids[a + b] for a, b in merges], dtype=np.int64)[order],
            [token["content"] for token in spec["added_tokens"]],
        )

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """The number of tokens of each pre-token."""
        encoded = [p.encode("utf-8", "replace") for p in pre_tokens]
        lengths = np.array([len(e) for e in encoded], dtype=np.int64)
        symbols = self.bytes[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
        counts = lengths.copy()
        active = np.arange(len(lengths))
        while len(active):
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            pair = np.append(symbols[:-1] << 32 | symbols[1:], -1)
            pair[starts[1:] - 1] = -1  # the last symbol of a sequence has no partner
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.where(self.pairs[at] == pair, self.ranks[at], _NONE)
            lowest = np.minimum.reduceat(rank, starts)
            going = lowest < _NONE
            counts[active] = lengths
            match = (rank == np.repeat(lowest, lengths)) & (rank < _NONE)
            # In "aaaa" the pair "aa" matches thrice; every other match merges.
            place = np.arange(len(match))
            run = place - np.maximum.accumulate(np.where(match, -1, place))
            merge = match & (run % 2 == 1)
            symbols[merge] = self.merged[at[merge]]
            keep = np.repeat(going, lengths)
            keep[1:] &= ~merge[:-1]
            gone = np.add.reduceat(merge, starts, dtype=np.int64)
            symbols, lengths, active = symbols[keep], (lengths - gone)[going], active[going]
        return counts


def count_tokens(documents: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to each document.

    ``tokenizer_file`` is a ``tokenizer.json`` of a byte-level BPE tokenizer,
    read where this function is called.  No begin, end or padding tokens are
    added and nothing is truncated.  The names of special tokens inside a text
    count as that one token, as the tokenizer's own library does by default.

    A null or empty text has 0 bytes and 0 tokens.  Columns that are already
    called ``n_bytes`` or ``n_tokens`` are replaced; all others stay.
    """
    table = BytePairs.from_file(tokenizer_file)
    counted = documents.drop("n_bytes", "n_tokens").withColumn("n_tokens", F.lit(None).cast("long"))
    return map_documents(counted, lambda batches: _count(batches, table, text_column)).withColumn(
        "n_bytes", F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    )


def _count(
    batches: Iterator[pa.RecordBatch], table: BytePairs, column: str
) -> Iterator[pa.RecordBatch]:
    find = regex.compile(PRE_TOKENS).findall
    special = regex.compile("|".join(map(regex.escape, table.special)) or r"(?!)")
    known: dict[str, int] = {}
    for batch in slices(batches, column):
        texts, added = [], []
        for text in batch.column(column).to_pylist():
            parts = special.split(text) if text else [""]
            texts.append([p for part in parts for p in find(part)])
            added.append(len(parts) - 1)
        if len(known) > _KNOWN_PRE_TOKENS:
            known.clear()
        new = list(set().union(*texts).difference(known))
        known.update(zip(new, table.count(new).tolist()))
        counts = [sum(map(known.__getitem__, t)) + n for t, n in zip(texts, added)]
        place = batch.schema.get_field_index("n_tokens")
        yield batch.set_column(place, batch.schema.field(place), pa.array(counts, pa.int64()))
