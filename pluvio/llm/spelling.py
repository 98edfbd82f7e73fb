"""Spelling variants of words, found by sorting the rotations of marked words.

A word ``ab`` with an end marker has rotations like ``b$a``.  A word with one
more letter between its parts, ``axb``, has the rotation ``b$ax``: the same
text once its last letter is skipped.  So all words that differ by one letter
at that place stand together when rotations are sorted by what precedes their
last letter: other letters in the place of ``x``, and the word without it.
Such a group has one word for each letter of the alphabet, and one more, at
most, however many words there are.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.staging import Staging

LETTERS = r"[A-Za-zÀ-ÿ]+"
END = "$"
# The more frequent form of a misspelt word occurs at least so many times as often.
TIMES = 10


def count_words(
    documents: DataFrame, text_column: str = "text", min_letters: int = 7, min_count: int = 2
) -> DataFrame:
    """Count runs of Latin letters, A-Z as a-z: columns ``word``, ``n``.

    Only words of at least ``min_letters`` letters and ``min_count``
    occurrences are returned.  Null texts have no words.
    """
    words = documents.select(F.explode(F.regexp_extract_all(text_column, F.lit(LETTERS), F.lit(0))).alias("word"))
    words = words.where(F.length("word") >= min_letters)
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return words.groupBy(lower.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _rotations(words: DataFrame) -> DataFrame:
    """Rotations of marked words: ``place``, ``word``, ``n``, ``whole``, ``shorter``.

    A rotation stands once as a whole, and once without its last letter.  For
    the latter, ``shorter`` says whether to look for the word without that
    letter: of equal letters in a row only the first is left out, since all of
    them lead to the same word.
    """
    marked = words.withColumn("marked", F.concat("word", F.lit(END)))
    places = F.expr(
        """flatten(transform(sequence(0, length(word)), i -> array(
            struct(concat(substr(marked, i + 1), left(marked, i)) as place, true as whole, false as shorter),
            struct(
                if(i > 0, concat(substr(marked, i + 1), left(marked, i - 1)), null) as place,
                false as whole,
                i = 1 or substr(marked, i, 1) <> substr(marked, i - 1, 1) as shorter
            )
        )))"""
    )
    return marked.select("word", "n", F.inline(places)).where("place is not null")


def near_words(words: DataFrame) -> DataFrame:
    """For words with a near one, how many there are and the most frequent of them.

    ``words`` has distinct values of ``word`` with their counts ``n``.  Two
    words are near if they differ by exactly one inserted, deleted or replaced
    letter.  Returns ``word``, ``n_near`` and ``nearest``, a struct of the
    negative count and the word, so that the smallest is the most frequent one
    and, of equally frequent ones, the first by code points.
    """
    groups = (
        _rotations(words)
        .groupBy("place")
        .agg(F.collect_list(F.struct("word", "n", "whole", "shorter")).alias("members"))
        .where(F.size("members") > 1)
    )
    near = F.expr(
        """transform(members, m -> struct(
            m.word as word,
            transform(
                filter(members, o -> o.word <> m.word and (
                    (not m.whole and not o.whole) or (m.whole and o.shorter) or (o.whole and m.shorter)
                )),
                o -> struct(-o.n as minus_n, o.word as word)
            ) as near
        ))"""
    )
    return (
        groups.select(F.inline(near))
        .where(F.size("near") > 0)
        .groupBy("word")
        .agg(
            F.sum(F.size("near")).alias("n_near"),
            F.min(F.array_min("near")).alias("nearest"),
        )
    )


def group_variants(words: DataFrame) -> DataFrame:
    """Lead every word to the spelling that it most likely stands for.

    ``words`` has distinct values of ``word`` with their counts ``n``; rows
    with a null in either are left out.  Adds ``n_near`` (near words), ``form``
    and ``form_n`` (the most frequent near word and its count, if that is at
    least ten times the word's, else null) and ``root`` (where forms lead in
    the end; the word itself if it has none).  An empty table gives an empty one.
    """
    staging = Staging(words.sparkSession, "spelling")
    words = staging.write(words.select("word", "n").dropna(), "words")
    leads = -F.col("nearest.minus_n") >= TIMES * F.col("n")
    found = staging.write(
        words.join(near_words(words), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, F.col("nearest.word")).alias("form"),
            F.when(leads, -F.col("nearest.minus_n")).alias("form_n"),
        ),
        "found",
    )
    # Each step along the forms multiplies the count, so paths are short, and
    # each pass doubles the steps taken.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("last"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        further = roots.join(onward, "root", "left").select("word", F.coalesce("last", "root").alias("root"))
        roots = staging.write(further, "roots")
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
