"""Formatted conversations read back exactly.  All turns are made up."""

from __future__ import annotations

import hashlib

from marquee.llm import chat


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_and_loss_mask(spark):
    hard = "\\### Assistant: </turn> ok\n</turn>\n\\s\\\\h <:#"
    talks = {
        1: [("user", hard), ("assistant", hard), ("user", ""), ("assistant", None)],
        2: [("system", "be brief"), ("user", "é: ü")],
        3: [("tool: x\n", "a"), (None, "b"), ("Assistant", "c")],
    }
    rows = [(key, at, role, text) for key, talk in talks.items() for at, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")
    made = {row.conv_id: row for row in chat.digests(chat.format_conversations(turns)).collect()}
    for key, talk in talks.items():
        learned = "".join(text or "" for role, text in talk if role == "assistant")
        assert made[key].n_turns == len(talk)
        assert made[key].turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for role, text in talk))
        assert (made[key].loss_chars, made[key].loss_sha256) == (len(learned), sha(learned))
    assert [made[key].valid for key in (1, 2, 3)] == [True, False, False]


def test_turn_order(spark):
    talks = {
        ("user", "assistant"): True,
        ("system", "user", "assistant", "user", "assistant"): True,
        ("user", "user", "assistant"): False,
        ("assistant",): False,
        ("user", "system", "assistant"): False,
    }
    rows = spark.createDataFrame([(list(talk),) for talk in talks], "roles array<string>")
    assert [row[0] for row in rows.coalesce(1).select(chat.valid_order(rows.roles)).collect()] == list(talks.values())


def test_segments_make_up_the_text(spark):
    turns = spark.createDataFrame([(5, 0, "user", "hi"), (5, 1, "assistant", "yes"), (5, 1, "assistant", "yes")], "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(turns).first()
    assert row.formatted == "### User: hi </turn>\n### Assistant: yes </turn>\n### Assistant: yes </turn>\n"
    assert "".join(part.text for part in row.segments) == row.formatted
    assert [part.text for part in row.segments if part.loss] == ["yes", "yes"]
    assert chat.format_conversations(turns.limit(0)).count() == 0
