"""Mix sources of documents to target weights with a low-discrepancy schedule.

The words of a source form a stream of shuffled documents, cut into blocks of
equal length.  A schedule of slots decides which source comes next: multiples
of the golden ratio, taken modulo 1, fall into the cumulative weights of the
sources, so that any stretch of the schedule holds every source close to its
share.  A source's slots play its blocks in turn, from the start again after
the last one.

All steps are DataFrame operations.  Running totals are taken within small
chunks first and then over the chunks, so that no task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.columns import spare_name
from pluvio.llm.staging import Staging

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK_WORDS = 1000
CHUNK_ROWS = 2_500
CELLS = 4096
GOLDEN = 0.6180339887498949


def _running_total(df: DataFrame, value: str, group: str, chunk: str, order: list[Column]) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the same group.

    Rows are ordered by chunk, then by ``order``.
    """
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    chunks = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(group, chunk).agg(F.sum(value).alias("total"))
    totals = totals.select(group, chunk, F.coalesce(F.sum("total").over(chunks), F.lit(0)).alias("earlier"))
    return (
        df.withColumn("before", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(totals, [group, chunk])
        .withColumn("before", F.col("before") + F.col("earlier"))
        .drop("earlier")
    )


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of sources: ``number``, ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code point order,
    null last, weigh 5, 2 and 1 in turn and share the total size by weight.  A
    target stops at three times its source's size; what is over goes to the
    others by weight.  This fills all sources to one common level a weight,
    which is the largest of those that follow if the 0, 1, 2, ... sources with
    the least room for their weight are full.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    room = Window.orderBy(F.col("most") / F.col("weight"), "number")
    everything = Window.partitionBy()
    turn = F.pmod(F.col("number") - 1, F.lit(len(WEIGHTS))).cast("int")
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("most").over(room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    sharing = F.sum("weight").over(room.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("number", F.row_number().over(ordered))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), turn + 1))
        .withColumn("most", MOST_PASSES * F.col("source_size"))
        .withColumn("level", left / sharing)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
        .select("number", "source", "source_size", "target")
    )


def mixing_schedule(sources: DataFrame, staging: Staging) -> DataFrame:
    """The order in which sources' blocks are played: ``slot``, ``number``, ``block``, ``share``.

    ``sources`` has ``number``, ``blocks`` (its blocks) and ``plays`` (how many
    of them its target takes, the last one in part).  ``share`` is 1, or less
    for a source's last slot.  Slots that the golden ratio gives a source beyond its
    plays are left out; plays that it still lacks come at the end.
    """
    whole = F.ceil("plays")
    everything = Window.partitionBy()
    upto = F.sum(whole).over(Window.orderBy("number")) / F.sum(whole).over(everything)
    ranges = sources.where("plays > 0").select(
        "number", "blocks", "plays", upto.alias("upto"), whole.alias("slots")
    )
    ranges = ranges.withColumn("since", F.lag("upto", 1, 0.0).over(Window.orderBy("number")))
    ranges = staging.write(ranges, "ranges")
    slots = ranges.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    cells = ranges.withColumn(
        "cell",
        F.explode(F.sequence(F.floor(F.col("since") * CELLS), F.floor(F.col("upto") * CELLS))),
    )
    points = (
        staging.spark.range(slots)
        .select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1).alias("point"))
        .withColumn("cell", F.floor(F.col("point") * CELLS))
    )
    drawn = (
        points.join(cells, "cell")
        .where("point >= since and point < upto")
        .select("slot", "number", F.lit(1).alias("one"), F.floor(F.col("slot") / CHUNK_ROWS).alias("chunk"))
    )
    ranked = _running_total(drawn, "one", "number", "chunk", [F.col("slot")])
    ranked = staging.write(ranked.select("slot", "number", F.col("before").alias("rank")), "slots")
    missing = (
        ranges.join(ranked.groupBy("number").agg(F.count("*").alias("drawn")), "number", "left")
        .withColumn("drawn", F.coalesce("drawn", F.lit(0)))
        .where("drawn < slots")
        .select("number", F.explode(F.sequence("drawn", F.col("slots") - 1)).alias("rank"))
        .select((F.col("rank") + slots).alias("slot"), "number", "rank")
    )
    return (
        ranked.unionByName(missing)
        .join(ranges.select("number", "blocks", "plays"), "number")
        .where("rank < plays")
        .select(
            "slot",
            "number",
            F.pmod("rank", "blocks").alias("block"),
            F.least(F.lit(1.0), F.col("plays") - F.col("rank")).alias("share"),
        )
    )


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How many words the mixture takes from each document.

    Returns a row for each input row: the id column, ``size`` (words, that is
    runs of anything but white space), ``source_size``, ``target``, ``taken``,
    which counts repeats, and ``slot``, the first slot of the schedule that
    plays the document (null if none does).  A source takes its target to within
    a block, and no document is taken more than three times.

    Null and empty texts have size 0 and take nothing; a null source is a
    source of its own.  Other columns are ignored.  Runs over equal rows agree.
    """
    mixed = _mixture(documents, id_column, text_column, source_column)
    return mixed.withColumn("slots", F.get("slots", F.lit(0))).withColumnRenamed("slots", "slot")


def _mixture(documents: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """The rows of :func:`mix_sources` with all ``slots`` that play a document's beginning, in order."""
    staging = Staging(documents.sparkSession, "mixing")
    words = F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+"))
    sized = staging.write(
        documents.select(
            F.col(id_column).alias("id"),
            F.col(source_column).cast("string").alias("source"),
            F.coalesce(words, F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = source_targets(sources)
    sources = staging.write(
        sources.withColumn("blocks", F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.lit(1)))
        .withColumn("length", F.greatest(F.ceil(F.col("source_size") / F.col("blocks")), F.lit(1)))
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("length")))
        .withColumn(
            "plays",
            F.when(F.col("source_size") > 0, F.col("target") * F.col("blocks") / F.col("source_size"))
            .otherwise(0.0),
        ),
        "sources",
    )
    plays = (
        mixing_schedule(sources, staging)
        .groupBy("number", "block")
        .agg(
            F.count(F.when(F.col("share") == 1, 1)).alias("whole"),
            F.sum(F.when(F.col("share") < 1, F.col("share"))).alias("part"),
            F.sort_array(F.collect_list("slot")).alias("slots"),
        )
    )

    chunks = sized.count() // CHUNK_ROWS + 1
    mixed = F.xxhash64("id", F.lit("order"))
    listed = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        "id", "size", "number", "source_size", "target", "length", F.pmod(mixed, F.lit(chunks)).alias("chunk")
    )
    listed = _running_total(listed, "size", "number", "chunk", [mixed, F.col("id"), F.col("size")])
    listed = staging.write(listed.withColumn("row", F.monotonically_increasing_id()), "streams")
    first = F.floor(F.col("before") / F.col("length"))
    last = F.floor((F.col("before") + F.col("size") - 1) / F.col("length"))
    begin = F.col("block") * F.col("length")
    pieces = (
        listed.where("size > 0")
        .withColumn("block", F.explode(F.sequence(first, last)))
        .withColumn("from", F.greatest(F.col("before") - begin, F.lit(0)))
        .withColumn("to", F.least(F.col("before") + F.col("size") - begin, F.col("length")))
    )
    part = F.coalesce(F.round(F.col("part") * F.col("length")), F.lit(0))
    words = F.col("whole") * (F.col("to") - F.col("from")) + F.greatest(
        F.least(F.col("to"), part) - F.col("from"), F.lit(0)
    )
    taken = (
        pieces.join(plays, ["number", "block"])
        .groupBy("row")
        .agg(F.sum(words).cast("long").alias("taken"), F.min_by("slots", "block").alias("slots"))
    )
    return listed.join(taken, "row", "left").select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        F.when(F.col("taken") > 0, F.col("slots")).alias("slots"),
    )


def repeat_to_targets(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    slot: str | None = None,
) -> DataFrame:
    """The mixture itself: whole documents, left out or repeated as often as it takes them.

    A document of which the mixture takes a part counts as taken if that is at
    least half of it.  Documents without words stay as they are.  Rows that
    share both id and text are repeated equally often; a null id is an id too.

    Rows come in no order.  ``slot`` names a column to add: each copy's place in
    the schedule, null for documents without words.  In the order of slots, in
    the whole mixture or any part of it, sources alternate.
    """
    row, times, slots = (spare_name(documents, name) for name in ("row", "times", "slots"))
    named = documents.withColumn(row, F.xxhash64(id_column, text_column))
    mixed = _mixture(named, row, text_column, source_column)
    counts = mixed.groupBy(row).agg(
        F.when(F.sum("size") == 0, 1).otherwise(F.round(F.sum("taken") / F.sum("size"))).cast("int").alias(times),
        F.max(F.struct(F.size("slots").alias("n"), "slots"))["slots"].alias(slots),
    )
    repeated = named.join(counts.where(F.col(times) > 0), row)
    repeated = repeated.withColumn(times, F.explode(F.sequence(F.lit(1), times)))
    if slot:
        repeated = repeated.withColumn(slot, F.get(slots, F.col(times) - 1))
    return repeated.drop(row, times, slots)
