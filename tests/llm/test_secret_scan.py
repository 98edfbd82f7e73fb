"""Secret scans against the plain expressions.  All credentials are made up for the test."""

import random
import re

from pluvio.llm.secret_scan import RULES, find_secrets, trigram_query


def expected(text):
    spans = []
    for order, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or "", rule.flags):
            if len(m.group(rule.group)) >= rule.least:
                spans.append((m.start(), order, m.end(), rule.kind))
    return [(kind, a, b) for a, _, b, kind in sorted(spans)]


def test_queries_follow_from_the_expressions():
    assert trigram_query(RULES[0])[1] == [
        (
            "or",
            [
                ("and", ["pas", "ass", "ssw", "swo", "wor", "ord"]),
                ("and", ["pas", "ass", "ssw", "swd"]),
                ("and", ["sec", "ecr", "cre", "ret"]),
                ("and", ["tok", "oke", "ken"]),
                ("and", ["api", "key"]),
            ],
        )
    ]
    assert trigram_query(RULES[1]) == ("and", ["aki", "kia"])
    assert trigram_query(RULES[2]) == ("and", [])  # searched for in every text


def test_spans_equal_the_plain_expressions(spark):
    r = random.Random(2)
    pieces = [
        "password", "PassWd", "secret", "ſecret", "TOKEN", "apikey", "API_key", "to", "ken", "=", ": ", '"', "'",
        "abcdefgh", "abc", "AKIA", "AKIAABCDEFGHIJKL", "AKIAAKIAABCD", "0f" * 16, "0f" * 15, "é", " ", "\n",
        "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1" * 18, "xoxb-1234567890-a", "=secret=",
    ]
    texts = [None, "", "to", "ken=abcdefgh"]
    texts += ["".join(r.choices(pieces, k=r.choice([2, 6, 40]))) for _ in range(600)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_secrets(df).collect()
    assert len(rows) == len(texts) and sum(map(bool, map(expected, texts))) > 100
    for row in rows:
        assert [tuple(s) for s in row.secrets] == expected(texts[row.doc_id]), texts[row.doc_id]
    assert find_secrets(df.limit(0)).collect() == []
