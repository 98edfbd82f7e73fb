"""Find credentials in texts through an inverted index of trigrams.

Every rule is a regular expression.  The trigrams that a match must contain
follow from the expression itself, as a Boolean query: "tok" and "oke" and
"ken" for a rule with "token".  Each batch of texts gets an index of the
trigrams that rules ask for; only texts whose postings satisfy a rule's query
are searched for it.  A rule without mandatory trigrams is searched for in
every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.columns import map_documents
from pluvio.llm.words import LOWER, bytes_of, slices

FOUND = "array<struct<kind:string,start:bigint,end:bigint>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    flags: int = re.ASCII
    group: int = 0
    least: int = 0


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("github", r"ghp_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def trigram_query(rule: Rule) -> tuple:
    """The Boolean query of a rule: ``("and" | "or", parts)`` over lower-case trigrams.

    Parts are trigrams or queries.  An "and" without parts holds for any text.
    """
    return _query(_parser.parse(rule.pattern, rule.flags))


def _query(parsed) -> tuple:
    parts, run = [], ""

    def end_run():
        nonlocal run
        parts.extend(run[i : i + 3].lower() for i in range(len(run) - 2))
        run = ""

    def read(items):
        nonlocal run
        for kind, value in items:
            if kind is op.LITERAL and value < 128:
                run += chr(value)
            elif kind is op.SUBPATTERN:
                read(value[-1])
            else:
                end_run()
                if kind is op.BRANCH:
                    parts.append(("or", [_query(branch) for branch in value[1]]))
                elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
                    repeated = _query(value[2])
                    parts.extend([repeated] if repeated[1] else [])

    read(parsed)
    end_run()
    return "and", parts


def _trigrams(query: tuple | str) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


class TrigramIndex:
    """Which texts of a column hold which of the wanted trigrams."""

    def __init__(self, texts: pa.Array, wanted: list[str], numbers: np.ndarray):
        data, offsets = bytes_of(texts)
        data = LOWER[data].astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        at = np.flatnonzero(numbers[codes])
        text = np.searchsorted(offsets, at, side="right") - 1
        inside = at + 3 <= offsets[text + 1]
        self.texts = len(texts)
        held = np.zeros((len(wanted) + 1, self.texts), dtype=bool)
        held[numbers[codes[at[inside]]], text[inside]] = True
        self.postings = dict(zip(wanted, held[1:]))

    def matches(self, query: tuple | str) -> np.ndarray:
        if isinstance(query, str):
            return self.postings[query]
        kind, parts = query
        found = [self.matches(part) for part in parts]
        if kind == "or":
            return np.logical_or.reduce(found)
        return np.logical_and.reduce([np.ones(self.texts, dtype=bool), *found])


def find_secrets(
    documents: DataFrame,
    text_column: str = "text",
    rules: tuple[Rule, ...] = RULES,
    into: str = "secrets",
) -> DataFrame:
    """Add an array of found spans: rule kind, start and end in code points (end exclusive).

    Matches of a rule are leftmost and do not overlap; those of different
    rules may.  Spans are ordered by start, then by the order of the rules.
    Null and empty texts have none.  An existing column called ``into`` is
    replaced; all others stay.
    """
    found = documents.withColumn(into, F.lit(None).cast(FOUND))
    return map_documents(found, lambda b: _scan(b, text_column, rules, into))


def _scan(
    batches: Iterator[pa.RecordBatch], column: str, rules: tuple[Rule, ...], into: str
) -> Iterator[pa.RecordBatch]:
    queries = [trigram_query(rule) for rule in rules]
    expressions = [re.compile(rule.pattern, rule.flags) for rule in rules]
    wanted = sorted(set().union(*map(_trigrams, queries)))
    numbers = np.zeros(1 << 24, dtype=np.uint16)
    for i, (a, b, c) in enumerate(map(str.encode, wanted), 1):
        numbers[a << 16 | b << 8 | c] = i
    for batch in slices(batches, column):
        texts = batch.column(column)
        index = TrigramIndex(texts, wanted, numbers)
        spans: list[list] = [[] for _ in range(batch.num_rows)]
        for order, (rule, query, expression) in enumerate(zip(rules, queries, expressions)):
            for i in np.flatnonzero(index.matches(query)).tolist():
                for m in expression.finditer(texts[i].as_py() or ""):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        spans[i].append((m.start(), order, m.end()))
        rows = [
            [{"kind": rules[o].kind, "start": a, "end": b} for a, o, b in sorted(found)]
            for found in spans
        ]
        place = batch.schema.get_field_index(into)
        kind = batch.schema.field(place)
        yield batch.set_column(place, kind, pa.array(rows, kind.type))
