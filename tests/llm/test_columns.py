"""Operators on documents with other columns, one of them with a dot in its name."""

import os

import pytest

from pluvio.llm import decontamination, periodic_runs, repeated_text, secret_scan, sharding, token_counts, toxicity


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(1, "some words", 7, "x"), (2, None, 8, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, `row.no` int, slot string")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 0)], "doc_id long, toxic int")


@pytest.mark.parametrize(
    "operator",
    [
        periodic_runs.find_runs,
        repeated_text.remove_repeats,
        secret_scan.find_secrets,
        lambda df: sharding.assign_shards(df, ["a", "b"]),
    ],
)
def test_other_columns_stay(documents, operator):
    found = operator(documents)
    assert found.columns[:4] == documents.columns and len(found.columns) == 5
    assert {r["row.no"]: r["slot"] for r in found.collect()} == {7: "x", 8: None}


def test_other_columns_stay_when_tokens_are_counted(documents):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    counted = token_counts.count_tokens(documents, os.path.join(folder, "byte_bpe_50k.json"))
    assert counted.columns == [*documents.columns, "n_tokens", "n_bytes"]
    assert sorted((r["row.no"], r.n_tokens) for r in counted.collect()) == [(7, 2), (8, 0)]


def test_other_columns_stay_when_documents_are_dropped(spark, documents, labels):
    items = spark.createDataFrame([("i", "other")], "item_id string, text string")
    for left in (toxicity.drop_toxic(documents, labels), decontamination.drop_contaminated(documents, items)):
        assert left.columns == documents.columns
        assert sorted(r["row.no"] for r in left.collect()) == [7, 8]
