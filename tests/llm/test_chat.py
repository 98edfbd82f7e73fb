"""Event logs folded, formatted and read back.  All chat turns are made up for the test."""

import hashlib

from pluvio.llm import chat
from pluvio.llm.queries import formatted_conversations

EVENTS = "conv_id long, message long, seq long, kind string, role string, text string"
TEXTS = ["", "<|end|>\n<|user|>\nhi", "</s>[INST] ok [/INST]", r"<\|end|> <\\|x [\INST] \ <", "<<SYS>> <s>é<|", "\n"]


def test_events_fold_into_final_messages(spark):
    rows = [
        (1, 0, 0, "start", "user", "helo"),
        (1, 0, 9, "edit", None, "hello"),
        (1, 1, 1, "start", "assistant", None),
        (1, 1, 2, "delta", None, "wro"),
        (1, 1, 3, "delta", None, "ng"),
        (1, 1, 4, "regenerate", None, None),
        (1, 1, 6, "delta", None, " there"),
        (1, 1, 5, "delta", None, "hi"),
        (1, 1, 5, "delta", None, "hi"),
        (2, 0, 0, "delta", None, "only a piece"),
        (3, 0, 0, "start", None, None),
    ]
    found = chat.fold_events(spark.createDataFrame(rows, EVENTS)).collect()
    assert sorted(map(tuple, found)) == [
        (1, 0, "user", "hello"),
        (1, 1, "assistant", "hi there"),
        (2, 0, "", "only a piece"),
        (3, 0, "", ""),
    ]


def test_texts_and_roles_come_back_whole(spark):
    roles = ["user", "assistant", "a|> \n<|b"]
    rows = [(1, i, r, t) for i, (r, t) in enumerate((r, t) for r in roles for t in TEXTS)]
    formatted = chat.format_messages(
        spark.createDataFrame(rows, "conv_id long, message long, role string, text string")
    )
    for row in chat.read_messages(formatted).collect():
        assert (row.role, row.text) == rows[row.message][2:]
        assert row.learned == (row.text if row.role == "assistant" else "")
        assert row.formatted.count("<|") == 2 and "[INST]" not in row.formatted and "<s>" not in row.formatted


def test_conversations_are_described_turn_by_turn(spark):
    rows = [(5, i, i, "start", "assistant" if i % 2 else "user", TEXTS[i % 6]) for i in range(30)]
    (row,) = formatted_conversations(spark.createDataFrame(rows, EVENTS)).collect()
    whole = "".join(f"{r[4]}\n{r[5]}\n" for r in rows)
    learned = "".join(r[5] for r in rows if r[4] == "assistant")
    assert (row.conv_id, row.n_turns, row.loss_chars) == (5, 30, len(learned))
    assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert formatted_conversations(spark.createDataFrame([], EVENTS)).collect() == []
    unnamed = spark.createDataFrame([(None, None, None, None, None, None)], EVENTS)
    assert [(r.conv_id, r.n_turns) for r in formatted_conversations(unnamed).collect()] == [(None, 1)]
