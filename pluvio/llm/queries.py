"""The operators applied to the stored tables: jobs of ``(spark, tables_dir)``."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm import (
    chat,
    decontamination,
    mixing,
    near_dedup,
    periodic_runs as periodic,
    repeated_text,
    secret_scan,
    sharding,
    spelling,
    token_counts,
    toxicity,
    vector_dedup,
    warc,
)
from pluvio.llm.staging import Staging
from pluvio.sources.tables import scan_table

CONTEXT_TOKENS = 512
SHARDS = [f"shard-{i:03d}" for i in range(64)]
FOLDS = 5


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85% of their five-word shingles."""
    return near_dedup.near_duplicates(scan_table(spark, tables_dir, "documents"), percent=85)


def document_tokens(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 512."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = scan_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(documents, os.path.join(folder, "byte_bpe_50k.json"))
    over = F.col("n_tokens") > CONTEXT_TOKENS
    return counted.select("doc_id", "n_bytes", "n_tokens", over.alias("over_limit"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mixture of all sources at their target weights takes from each document."""
    return mixing.mix_sources(scan_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of at least 0.9."""
    return vector_dedup.near_duplicate_vectors(scan_table(spark, tables_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat ten words of a benchmark item, and which items."""
    documents = scan_table(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = decontamination.find_leaks(documents, scan_table(spark, tables_dir, "benchmark"))
    return leaks.select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document, counted by kind."""
    documents = scan_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(documents)
    base = ("assign", "access", "hex")

    def listed(spans):
        texts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(texts, ",")

    def of(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of(*base)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and read every record back."""
    staging = Staging(spark, "archives")
    streams = warc.write_archives(scan_table(spark, tables_dir, "pages"), staging)
    records = warc.read_records(warc.normalise_archives(spark, streams, staging))

    def page(column):
        return F.regexp_extract(column, r"(-?\d+)>$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document, out of 64."""
    documents = scan_table(spark, tables_dir, "documents").select("doc_id", "source")
    return sharding.assign_shards(documents, SHARDS)


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Rebuild and format conversations; describe each as read back from the template.

    Returns per conversation: ``n_turns``, ``turns_sha256`` (of role, line
    feed, text and line feed of each turn), ``loss_chars`` and ``loss_sha256``
    (of the text that a model learns to write) and ``formatted_chars``.
    Events without a conversation id form a conversation of their own.
    """
    formatted = chat.format_messages(chat.fold_events(events))
    read = chat.read_messages(formatted).withColumn("chars", F.length("formatted").cast("long"))
    turns = read.select("conv_id", "message", "role", "text", "learned", "chars")
    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "message")
        .mapInArrow(
            _describe_conversations,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
            "formatted_chars long",
        )
    )


def _describe_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest sorted turns one by one, so that a conversation may be of any length."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current, done = None, []

    def end():
        if current:
            conv_id, turns, all_text, loss, learned, chars = current
            done.append((conv_id, turns, all_text.hexdigest(), loss, learned.hexdigest(), chars))

    def flush():
        batch = pa.record_batch([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
        done.clear()
        return batch

    for batch in batches:
        for row in batch.to_pylist():
            if not current or current[0] != row["conv_id"]:
                end()
                current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            current[1] += 1
            current[2].update(f"{row['role']}\n{row['text']}\n".encode())
            current[3] += len(row["learned"])
            current[4].update(row["learned"].encode())
            current[5] += row["chars"]
        if done:
            yield flush()
    end()
    if done:
        yield flush()


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that never saw a fifth of the labels.

    ``held_out`` marks the documents of that fifth, so that their labels can
    measure the model.
    """
    documents = scan_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    model = toxicity.fit(documents, scan_table(spark, tables_dir, "labels").where(~held_out))
    score = F.col("toxicity.score")
    return toxicity.find_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Words of the documents with the spellings that they most likely stand for."""
    found = spelling.group_variants(spelling.count_words(documents))
    return found.select("word", "form", "root", "n", "n_near", "form_n")


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of words in each document, its longest one, and its text without repetitions."""
    found = periodic.find_runs(documents.select("doc_id", "text")).select("doc_id", "periodic.*")
    order = F.expr("array_min(transform(runs, r -> struct(-r.length, r.start, r.period)))")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.withColumn("longest", order).select(
        "*",
        F.col("longest.start").alias("start"),
        (-F.col("longest.col1")).alias("length"),
        F.col("longest.period").alias("period"),
    )
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "start",
        "length",
        "period",
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def documents_without_repeats(documents: DataFrame) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier."""
    found = repeated_text.remove_repeats(documents.select("doc_id", "text")).select("doc_id", "repeats.*")
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without the passages that earlier ones hold."""
    return documents_without_repeats(scan_table(spark, tables_dir, "documents"))
