"""Rebuild conversations from event logs and write them in a chat template.

A log holds what happened to each message, in the order of ``seq``:

- ``start``: the message begins, with the given text or none;
- ``delta``: a streamed piece of text is added;
- ``edit``: the given text replaces all before it;
- ``regenerate``: the answer is dropped and streamed anew.

Folding the events gives the final messages.  Each message becomes

    <|role|>
    text<|end|>

where control strings inside a text carry a backslash that reading back takes
out again.  Messages are folded and written independently of each other, so a
long conversation spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings that a template or a tokenizer could take for its own: all that
# begin with "<|", sentence marks and instruction marks.  They may already
# hold backslashes after their first character.
_PLAIN = r"([<\[])(\\*)(\||/?s>|/?INST\]|/?SYS>)"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|/?SYS>)"
_MESSAGE = r"(?s)^<\|([^|]*)\|>\n(.*)<\|end\|>\n$"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of each control string."""
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take out the backslashes that ``escape`` has put in."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of conversations: ``conv_id``, ``message``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``message`` (its place in the conversation),
    ``seq``, ``kind``, ``role`` and ``text``.  The last role given counts.
    Null texts are empty, null roles too.  Repeated events count once.
    """
    event = F.struct("seq", "kind", "role", "text")
    fresh = F.max(F.when(F.col("kind") != "delta", F.col("seq")))
    logs = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_set(event)).alias("log"), F.coalesce(fresh, F.min("seq")).alias("fresh")
    )
    roles = F.filter("log", lambda e: e["role"].isNotNull())
    pieces = F.filter("log", lambda e: e["seq"] >= F.col("fresh"))
    return logs.select(
        "conv_id",
        "message",
        F.coalesce(F.try_element_at(roles, F.lit(-1))["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(pieces, lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("text"),
    )


def format_messages(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Write messages in the template: ``conv_id``, ``message``, ``formatted`` and the loss span.

    A conversation is the concatenation of its messages in order.
    ``loss_start`` and ``loss_end`` say which code points of ``formatted`` a
    model learns to write (end exclusive): the texts of ``learned_role``, null
    for other roles.  Roles are percent-encoded.
    """
    head = F.concat(F.lit("<|"), F.url_encode("role"), F.lit("|>\n"))
    text = escape(F.col("text"))
    learned = F.col("role") == learned_role
    return messages.select(
        "conv_id",
        "message",
        F.concat(head, text, F.lit("<|end|>\n")).alias("formatted"),
        F.when(learned, F.length(head)).alias("loss_start"),
        F.when(learned, F.length(head) + F.length(text)).alias("loss_end"),
    )


def read_messages(formatted: DataFrame) -> DataFrame:
    """Read ``role``, ``text`` and ``learned`` (the text under the loss span) back from the template."""
    span = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return formatted.withColumns(
        {
            "role": F.url_decode(F.regexp_extract("formatted", _MESSAGE, 1)),
            "text": unescape(F.regexp_extract("formatted", _MESSAGE, 2)),
            "learned": F.coalesce(unescape(span), F.lit("")),
        }
    )
