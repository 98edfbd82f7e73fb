"""Place documents on shards through a permutation-filled lookup table.

Shards take turns to claim slots of a prime-sized table, each in an order of
preference of its own, until all slots are taken.  Every shard gets an equal
number of slots, give or take one, and when a shard is added or removed most
slots keep their owner.  A document's key hashes to a slot.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # a prime; also the number of rows that are broadcast


def _hash(name: str, seed: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{seed}:{name}".encode(), digest_size=8).digest(), "big")


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot.  ``slots`` must be prime."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, at least one and at most one for each slot")
    owner = [-1] * slots
    wish = [_hash(s, "first") % slots for s in shards]
    step = [_hash(s, "step") % (slots - 1) + 1 for s in shards]
    for claim in range(slots):
        shard = claim % len(shards)
        while owner[wish[shard]] >= 0:
            wish[shard] = (wish[shard] + step[shard]) % slots
        owner[wish[shard]] = shard
    return owner


def assign_shards(
    documents: DataFrame, shards: list[str], key_column: str = "doc_id", into: str = "shard"
) -> DataFrame:
    """Add the name of each document's shard.

    Rows with equal keys share a shard; so do all rows with a null key.  An
    existing column called ``into`` is replaced; all others stay.
    """
    table = documents.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards))],
        f"slot int, `{into}` string",
    )
    documents = documents.drop(into)
    slot = F.pmod(F.xxhash64(key_column), F.lit(SLOTS)).cast("int")
    placed = documents.join(F.broadcast(table), slot == table["slot"], "left")
    return placed.drop(table["slot"])
