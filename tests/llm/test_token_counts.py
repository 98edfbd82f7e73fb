"""Token counts against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from pluvio.llm.token_counts import count_tokens

ODD_TEXTS = [
    None,
    "",
    " ",
    " \n\n  x \t\r\n ",
    "don't WON'T we'll they've I'm you'd",
    "<|endoftext|>",
    "a<|endoftext|><|endoftext|> b<|endoftext",
    "aaaa" * 500,
    "ab" * 3000,
    "naïve Übergrößen  　 ​ \x1c\x85   1234567 ½ ²",
    "emoji 👩‍👩‍👧‍👦 日本語のテキスト العربية हिन्दी",
    "!!! ??? ... --- ***",
    "word " * 5000,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def random_texts():
    r = random.Random(5)
    letters = "aeiou nrstl  \n.,'0159éßñ日 \tABC<|>"
    return ["".join(r.choices(letters, k=r.choice([3, 30, 300]))) for _ in range(400)]


def test_counts_equal_the_library(spark, tokenizer_file):
    texts = ODD_TEXTS + random_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(tokenizer_file)
    for row in count_tokens(df, tokenizer_file).collect():
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids), repr(text[:80])
        assert row.n_bytes == len(text.encode())


def test_other_columns_stay_and_clashing_ones_are_replaced(spark, tokenizer_file):
    df = spark.createDataFrame([("x", "one two", 7)], "extra string, text string, n_tokens long")
    rows = count_tokens(df, tokenizer_file).collect()
    assert [(r.extra, r.text, r.n_tokens, r.n_bytes) for r in rows] == [("x", "one two", 2, 7)]
    assert count_tokens(df.limit(0), tokenizer_file).collect() == []
