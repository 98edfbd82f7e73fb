"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

A document is the set of its distinct five-word shingles, hashed with one
function.  Its sketch retains the smallest hash values.  An inverted list for
each of the very smallest ones brings similar documents together; the share of
common values in the sketch of a pair's union estimates its similarity and
leaves families of likely copies; inside those, similarity is computed on the
full sets.

Documents with equal sets are represented by one of them from the start.  Long
lists and large families are compared in blocks spread over the cluster, and a
block reports which documents hang together, not every pair.  Documents that
hang together with a common hub are not compared across blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.components import connected_components
from pluvio.llm.staging import Staging, whole_groups
from pluvio.llm.words import WHITE_SPACE, mix, multipliers, slices, split_words

SHINGLE_WORDS = 5
SKETCH_VALUES = 64
# Two documents with Jaccard similarity J share none of their LIST_VALUES
# smallest values with probability (1 - J) ** LIST_VALUES: 2.6e-6 at 0.8.
LIST_VALUES = 8
BLOCK_ROWS = 256
BLOCK_SHINGLES = 1 << 20


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer words than a shingle has its whole word sequence as its
    only shingle; one without words has none.
    """
    words = split_words(texts, WHITE_SPACE)
    hashes = words.hashes()
    factors = multipliers(2 * SHINGLE_WORDS)
    n = len(hashes) - SHINGLE_WORDS + 1
    rolled = np.zeros(max(n, 0), dtype=np.uint64)
    for i in range(SHINGLE_WORDS if n > 0 else 0):
        rolled += hashes[i : i + n] * factors[i]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[a : b - SHINGLE_WORDS + 1]))
        elif b > a:
            some = factors[SHINGLE_WORDS : SHINGLE_WORDS + b - a]
            short = (hashes[a:b] * some).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([short])))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        # The upper half of each value keeps the order and is enough to compare.
        sketches = [(s[:SKETCH_VALUES] >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets]
        yield pa.record_batch(
            {
                "id": batch.column("id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array(
                    [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()
                ),
                "sketch": pa.array(sketches, pa.binary()),
                "retained": pa.array([s[:SKETCH_VALUES].view(np.int64) for s in sets], pa.list_(pa.int64())),
            }
        )


def _linked(
    sets: list[np.ndarray], sizes: np.ndarray, side: np.ndarray, percent: int, k: int | None
) -> np.ndarray:
    """For each set, the first of those that it hangs together with.

    ``side`` tells apart two blocks: where both occur, only pairs across them
    are compared.  With ``k``, the sets are sketches of ``k`` values, and pairs
    count whose estimate lies within five standard errors of the threshold.
    """
    order = np.lexsort((sizes, side))
    sets, sizes, side = [sets[i] for i in order], sizes[order], side[order]
    lengths = np.array([len(s) for s in sets])
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    place = np.arange(len(flat)) - np.repeat(offsets[:-1], lengths) + 1
    across = int(np.searchsorted(side, side[0] + 1))  # where the second block begins
    across = 0 if across == len(sets) else across
    share = percent / 100
    least = share - 5 * math.sqrt(share * (1 - share) / k) if k else share
    group = np.arange(len(sets))
    for i in range(across or len(sets)):
        a = across if across else i + 1
        a += int(np.searchsorted(sizes[a:], sizes[i] * share - 1e-6))
        b = a + int(np.searchsorted(sizes[a:], sizes[i] / share + 1e-6, side="right"))
        if a >= b:
            continue
        mark = np.zeros(len(values) + 1, dtype=bool)
        mark[flat[offsets[i] : offsets[i + 1]]] = True
        theirs = flat[offsets[a] : offsets[b]]
        common = mark[theirs]
        starts = offsets[a:b] - offsets[a]
        both = np.add.reduceat(common, starts, dtype=np.int64)
        union = lengths[i] + lengths[a:b] - both
        if k:
            # Rank of each value in the union of the two sketches; only the k smallest count.
            before = np.concatenate([[0], np.cumsum(common)])
            shared = before[1:] - np.repeat(before[starts], lengths[a:b])
            rank = place[offsets[a] : offsets[b]] + np.cumsum(mark)[theirs] - shared
            both = np.add.reduceat(common & (rank <= k), starts, dtype=np.int64)
            alike = both >= least * np.minimum(union, k) - 1e-9
        else:
            alike = 100 * both >= percent * union
        for g in np.unique(group[a:b][alike]):
            if g != group[i]:
                low, high = sorted((g, group[i]))
                group[group == high] = low
    found = np.empty(len(sets), dtype=np.int64)
    found[order] = order[group]
    return found


def _compare(
    batches: Iterator[pa.RecordBatch], keys: list[str], percent: int, k: int | None
) -> Iterator[pa.RecordBatch]:
    """Links that hold the documents of each group together, found on their ``values``.

    Where ``split`` is set, ``apart`` marks the documents that the group does
    not tie to the hub.  Rows that are neither tied nor apart are left out.
    """
    kind = np.uint32 if k else np.uint64
    for table, offsets in whole_groups(batches, keys):
        ids, sizes = table.column("id").to_numpy(), table.column("n_shingles").to_numpy()
        side, hubs = table.column("side").to_numpy(), table.column("hub").to_numpy()
        values = [np.frombuffer(v, dtype=kind) for v in table.column("values").to_pylist()]
        first = np.arange(len(ids))
        apart = table.column("split").to_numpy().copy()
        for lo, hi in zip(offsets[:-1], offsets[1:]):
            if hi - lo > 1:
                first[lo:hi] = lo + _linked(values[lo:hi], sizes[lo:hi], side[lo:hi], percent, k)
            if apart[lo]:
                at_hub = first[lo:hi][ids[lo:hi] == hubs[lo:hi]]
                apart[lo:hi] = ~np.isin(first[lo:hi], at_hub)
        told = apart | (first != np.arange(len(ids)))
        yield pa.record_batch(
            {
                "key": table.column(keys[0]).to_numpy()[told],
                "a": ids[told],
                "b": ids[first[told]],
                "size": np.array([len(v) for v in values], dtype=np.int64)[told],
                "apart": apart[told],
            }
        )


def _links(rows: DataFrame, percent: int, k: int | None, staging: Staging) -> DataFrame:
    """Compare rows (key, blocks, hub, id, n_shingles, values) with equal ``key``.

    A large group is cut into blocks, and its hub, one of its documents, joins
    each of them.  Documents tied to the hub hang together, whatever their
    block, and need no further comparison with each other.  Only those apart
    from it are then compared with the other blocks.  So a family of copies
    costs as much as it has documents, and no task holds more than two blocks.
    """

    def compare(placed: DataFrame, *groups: str) -> DataFrame:
        return (
            placed.select(*groups, "side", "split", "hub", "id", "n_shingles", "values")
            .repartition(*groups)
            .sortWithinPartitions(*groups)
            .mapInArrow(
                lambda batches: _compare(batches, list(groups), percent, k),
                "key long, a long, b long, size long, apart boolean",
            )
        )

    rows = staging.write(
        rows.withColumns(
            {
                "block": F.expr("pmod(xxhash64(id, 7), blocks)"),
                "side": F.lit(0),
                "split": F.col("blocks") > 1,
            }
        ),
        "compared",
    )
    everywhere = F.expr("if(id = hub, sequence(0L, blocks - 1), array(block))")
    found = staging.write(compare(rows.withColumn("block", F.explode(everywhere)), "key", "block"), "found")

    apart = found.where("apart").select("key", F.col("a").alias("id"), "size").distinct()
    if apart.isEmpty():
        return found.select("a", "b")
    chunks = apart.groupBy("key").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("chunks")
    )
    seekers = apart.join(chunks, "key").select("key", "id", F.expr("pmod(xxhash64(id, 11), chunks)").alias("own"))
    # Each chunk of documents apart visits every block.  Two such documents
    # meet in the chunk of the first of them.
    places = F.expr(
        """concat(
            transform(sequence(0L, coalesce(own, chunks - 1)), c -> struct(1 as side, c as chunk, block as block)),
            transform(
                filter(sequence(0L, blocks - 1), b -> own is not null),
                b -> struct(0 as side, own as chunk, b as block)
            )
        )"""
    )
    visits = (
        rows.drop("side")
        .join(chunks, "key")
        .join(seekers, ["key", "id"], "left")
        .withColumn("place", F.explode(places))
        .select("key", "place.*", F.lit(False).alias("split"), "hub", "id", "n_shingles", "values")
    )
    return found.select("a", "b").unionByName(compare(visits, "key", "chunk", "block").select("a", "b"))


def _inverted_lists(sets: DataFrame, percent: int, staging: Staging) -> DataFrame:
    """The inverted lists that documents join: rows (``id``, ``key``).

    A document joins the lists of its smallest values.  Where these are shared
    by many documents, mostly since all hold the same passage, it joins those
    of rarer values instead, and of the more of them, the less is left for
    similar documents to share.  Only documents that consist of little else than
    common passages also join the lists of frequent values.

    Documents whose set sizes differ by more than the threshold allows are
    never similar, so a list holds one band of sizes.  A document near the
    upper end of its band also joins the next one.
    """
    share = percent / 100
    value = F.explode("retained").alias("value")
    smallest = F.slice("retained", 1, LIST_VALUES).alias("retained")
    crowded = sets.select("id", smallest).select("id", value)
    often = crowded.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS)
    often = staging.write(often.select("value", F.lit(True).alias("small")), "often")
    crowded = staging.write(crowded.join(often, "value", "left_semi").select("id").distinct(), "crowded")

    deeper = sets.join(crowded, "id", "left_semi").select(
        "id", "n_shingles", F.posexplode("retained").alias("rank", "value")
    )
    also = deeper.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS)
    often = often.unionByName(also.select("value", F.lit(False).alias("small")))
    often = often.groupBy("value").agg(F.max("small").alias("small"))
    ordered = F.sort_array(
        F.collect_list(F.struct(F.col("small").isNotNull().alias("often"), "rank", "value", "small"))
    )
    deeper = deeper.join(often, "value", "left").groupBy("id", "n_shingles").agg(ordered.alias("ordered"))
    # Values of similar documents agree at least so often: in a whole set by
    # the threshold, in a sketch up to five standard errors below it.
    sure = share - 5 * math.sqrt(share * (1 - share) / SKETCH_VALUES)
    deeper = (
        deeper.withColumn("n", F.size("ordered"))
        .withColumn("n_often", F.expr("size(filter(ordered, v -> v.often))"))
        .withColumn(
            "enough",
            F.expr(f"n + 1 - if(n_shingles <= {SKETCH_VALUES}, ceil(n * {share} - 1e-9), floor(n * {sure}))"),
        )
        # What similar documents still share of their rare values at the threshold.
        .withColumn("rest", F.expr(f"(n * {share} - n_often) / nullif(n - n_often, 0)"))
        .withColumn(
            "wanted",
            F.expr(f"if(rest > 0, least(enough, ceil({LIST_VALUES * math.log(1 - share)} / ln(1 - rest))), enough)"),
        )
    )
    joined = F.expr(
        f"filter(ordered, (v, i) -> i < wanted or (v.rank < {LIST_VALUES} and not coalesce(v.small, false)))"
    )
    deeper = deeper.select("id", "n_shingles", joined["value"].alias("retained"))
    others = sets.join(crowded, "id", "left_anti").select("id", "n_shingles", smallest)

    width = -3 * math.log(share)
    bands = F.expr(
        f"""sequence(
            cast(floor(ln(n_shingles) / {width}) as int),
            cast(floor((ln(n_shingles / {share}) + 1e-9) / {width}) as int)
        )"""
    )
    listed = others.unionByName(deeper).select("id", F.explode(bands).alias("band"), "retained")
    return listed.select("id", "band", value).select("id", F.xxhash64("value", "band").alias("key"))


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80
) -> DataFrame:
    """Put near-duplicate documents into components.

    Documents are linked if 100 * |A & B| >= ``percent`` * |A | B| holds for
    their sets of distinct five-word shingles (words are runs of anything but
    white space, with A-Z as a-z).  Returns a row for each input row: the id
    column, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links) and ``kept`` (true for the row with that id).

    Null, empty and blank texts have no shingles and are linked with nothing.
    So are rows without an id, which are all kept and have a null component.
    Other columns are ignored.  Rows that share an id share its component.
    An empty table gives an empty result.
    """
    staging = Staging(documents.sparkSession, "near-duplicates")
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")
    )
    features = staging.write(
        texts.mapInArrow(
            _sketch, "id long, n_shingles long, digest binary, sketch binary, retained array<long>"
        ),
        "features",
    )
    # One representative of the documents with equal sets.
    sets = staging.write(
        features.where("n_shingles > 0 and id is not null")
        .groupBy("digest", "n_shingles", "sketch", "retained")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        "sets",
    )

    listed = staging.write(_inverted_lists(sets, percent, staging), "listed")
    lists = listed.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("hub")).where("n > 1")
    lists = lists.select("key", "hub", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"))
    sketches = sets.select("id", "n_shingles", F.col("sketch").alias("values"))
    likely = _links(listed.join(lists, "key").join(sketches, "id"), percent, SKETCH_VALUES, staging)
    families = connected_components(likely, staging)

    members = families.join(sets.select(F.col("id").alias("node"), "n_shingles"), "node")
    sizes = members.groupBy("component").agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
        ).alias("blocks")
    )
    members = staging.write(
        members.join(sizes, "component").select(F.col("node").alias("id"), "component", "blocks"),
        "members",
    )
    full = texts.join(members, "id").mapInArrow(
        _full_sets, "id long, component long, blocks long, n_shingles long, values binary"
    )
    # The component of a family is one of its documents and serves as its hub.
    full = full.withColumnRenamed("component", "key").withColumn("hub", F.col("key"))
    components = connected_components(_links(full, percent, None, staging), staging)

    placed = (
        sets.join(components, sets["id"] == components["node"], "left")
        .where("copies > 1 or component is not null")
        .select("digest", F.coalesce("component", "id").alias("component_id"))
    )
    placed = staging.write(placed, "placed")
    return (
        features.join(placed, "digest", "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        yield pa.record_batch(
            {
                "id": batch.column("id"),
                "component": batch.column("component"),
                "blocks": batch.column("blocks"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "values": pa.array([s.tobytes() for s in sets], pa.binary()),
            }
        )


def drop_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80
) -> DataFrame:
    """Keep one document of each component of near duplicates, with all its columns.

    Exact repeats of a row's id and text are dropped too.  Rows without an id
    are compared with nothing else and stay.
    """
    found = near_duplicates(documents, id_column, text_column, percent)
    kept = found.where("kept").select(id_column).distinct()
    unnamed = documents.where(F.col(id_column).isNull())
    chosen = documents.join(kept, documents[id_column] == kept[id_column], "left_semi")
    # Apart from the others, the chosen rows are already spread by id and aren't shuffled again.
    repeats = [id_column, text_column]
    return chosen.dropDuplicates(repeats).unionByName(unnamed.dropDuplicates(repeats))
