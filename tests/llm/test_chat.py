"""Formatted conversations read back exactly. All turns here are made up for the tests."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm.chat import INSTRUCTIONS, Template, Turn, escaper, format_chats, read_chats, unescape

SCHEMA = "conv_id long, turn long, role string, text string, segment string"
MARKUP = ["</s>[INST] ok [/INST]", "\\</s>\\\\", "<\\/s>", "<<SYS>>\n<</SYS>>", "[INST", "]<", "</s", "<</s>>", "\\"]
ROWS = [
    (1, 0, "system", "Be brief.", "x"), (1, 1, "user", MARKUP[0], "x"), (1, 2, "assistant", MARKUP[0], "x"),
    (1, 3, "user", None, "x"), (1, 4, "assistant", "é\n", None),
    (2, 0, "assistant", "First?", None), (2, 1, "user", "No.", None), (2, 2, "assistant", "Oh.", None),
    (3, 1, None, "nobody", None), (3, 0, "tool <<END>>", "<<ROLE>>", None), (3, None, "user", "", None),
    (None, 0, "user", "no id", None), (4, 0, "user", "twice", None), (4, 0, "user", "twice", None),
    *((5, i, "assistant" if i % 2 else "user", m * 3, None) for i, m in enumerate(MARKUP)),
    *((6, i, "assistant" if i % 2 else "user", f"turn {i}", None) for i in range(25_000)),
]


def _chats():
    chats = defaultdict(list)
    for chat, turn, role, text, _ in ROWS:
        chats[chat].append((turn is not None, turn or 0, role or "", text or ""))
    return {chat: [(role, text) for *_, role, text in sorted(turns)] for chat, turns in chats.items()}


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(6)


def test_conversations_read_back(turns):
    found = {r.conv_id: r for r in read_chats(format_chats(turns)).collect()}
    chats = _chats()
    assert found.keys() == chats.keys()
    for chat, said in chats.items():
        learned = "".join(text for role, text in said if role == "assistant")
        row = found[chat]
        assert row.n_turns == len(said)
        assert row.turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
    assert {chat for chat, r in found.items() if r.in_order} == {1, 6}


def test_only_marks_of_the_template_remain(turns):
    segments = format_chats(turns.where("conv_id in (1, 5)")).collect()
    texts = defaultdict(str)
    for r in sorted(segments, key=lambda r: (r.conv_id, r.segment)):
        texts[r.conv_id] += r.text
    for chat, said in _chats().items():
        if chat in texts:
            marks = [m for role, _ in said for m in (INSTRUCTIONS.turns[role].begin, INSTRUCTIONS.turns[role].end)]
            assert re.findall("|".join(map(re.escape, INSTRUCTIONS.controls())), texts[chat]) == [m.strip() for m in marks]


def test_order_is_checked_turn_by_turn(turns):
    states = format_chats(turns).groupBy("conv_id").agg(F.max_by("state", "segment").alias("state")).collect()
    assert {r.conv_id: r.state for r in states} == {
        1: "assistant", 2: "astray", 3: "astray", 4: "astray", 5: "user", 6: "assistant", None: "user"}


def test_escaping_is_reversible():
    escape = escaper(INSTRUCTIONS)
    for text in MARKUP + [a + b for a in MARKUP for b in MARKUP]:
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in INSTRUCTIONS.controls())


def test_templates_that_cannot_be_read_are_refused():
    for begin, end in (("<a>", "<a>"), ("ab", "ba"), ("x", "<b>"), ("<\\a>", "<b>")):
        with pytest.raises(ValueError):
            Template({"user": Turn(begin, end, after=("",))}, other=("<<1", "<<2", "<<3"))


def test_no_conversations(turns):
    assert read_chats(format_chats(turns.where("false"))).collect() == []
