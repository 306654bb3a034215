"""Write conversations as training text, with the parts that a model should learn marked.

A template is data: for each role, the control strings around its text, whether the text
counts for the loss, and which roles may come before. A finite-state machine over the roles
goes through each conversation once, turn by turn, so a conversation of any length needs no
more memory than a batch of turns.

Control strings inside texts are broken up by a backslash, and backslashes are doubled, so
that a text can't pass for markup and can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: State before the first turn, and after a turn that may not come where it does.
START, ASTRAY = "", "astray"
Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Turn:
    """How turns of a role are written. ``after`` lists the roles that may come before,
    ``START`` for none; ``last`` says whether a conversation may end here."""

    begin: str
    end: str
    after: tuple[str, ...]
    loss: bool = False
    last: bool = False


@dataclass(frozen=True)
class Template:
    """``turns`` by role. Any other role is written between ``other``: before its name,
    between name and text, and after the text; such a turn may come nowhere."""

    turns: dict[str, Turn]
    other: tuple[str, str, str]

    def __post_init__(self) -> None:
        marks = self.controls()
        if any(len(m) < 2 or "\\" in m for m in marks):
            raise ValueError("control strings need two characters or more and no backslash")
        overlaps = (a[-n:] == b[:n] for a in marks for b in marks for n in range(1, min(len(a), len(b)) + (a != b)))
        if len(set(marks)) < len(marks) or any(overlaps):
            raise ValueError("control strings have to differ, and none may begin with the end of another")

    def controls(self) -> list[str]:
        """All control strings, without the white space that sets them apart from texts."""
        return [mark.strip() for turn in self.turns.values() for mark in (turn.begin, turn.end)] + [*map(str.strip, self.other)]

    def allows(self, before: str, role: str) -> bool:
        return before != ASTRAY and role in self.turns and before in self.turns[role].after


INSTRUCTIONS = Template({
    "system": Turn("<<SYS>>\n", "\n<</SYS>>\n", after=(START,)),
    "user": Turn("[INST] ", " [/INST]", after=(START, "system", "assistant")),
    "assistant": Turn("<s>", "</s>", after=("user",), loss=True, last=True),
}, other=("<<ROLE>>", "<</ROLE>>", "<<END>>"))


def escaper(template: Template) -> Callable[[str], str]:
    """Breaks up every control string in a text; :func:`unescape` undoes it."""
    control = re.compile("|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in template.controls()))
    return lambda text: control.sub(r"\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def _segments(template: Template, role: str, text: str, escape: Callable[[str], str]) -> list[tuple[str, bool]]:
    if role in template.turns:
        turn = template.turns[role]
        return [(turn.begin, False), (escape(text), turn.loss), (turn.end, False)]
    before, between, after = template.other
    return [(before, False), (escape(role), False), (between, False), (escape(text), False), (after, False)]


def format_chats(turns: DataFrame, template: Template = INSTRUCTIONS, conversation: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The conversations as segments of text: one row for each, in order.

    Columns: the conversation's id, ``segment`` (from 0), ``text``, ``loss`` (whether a model
    learns to write it) and ``state``: the role just written, or ``astray`` from the first
    turn on that breaks the template's order. Joined together, the texts are the training text.

    Turns go by ``turn``, null first, then by role and text; repeated rows are turns of their
    own. A null text is empty and a null role is a role without a name. Rows with a null id
    are one conversation. An empty table gives no rows; other columns are left out.

    Partitions hold whole conversations in order, so :func:`read_chats` can follow directly.
    """
    ordered = (turns.select(F.col(conversation).alias("_id"), F.col(turn).alias("_turn"),
                            F.coalesce(F.col(role), F.lit("")).alias("_role"),
                            F.coalesce(F.col(text), F.lit("")).alias("_text"))
               .repartition("_id").sortWithinPartitions("_id", "_turn", "_role", "_text"))

    def write(batches: Batches) -> Batches:
        escape, current, state, number = escaper(template), (), START, 0
        for batch in batches:
            rows = []
            for chat, name, said in zip(*(batch[c].to_pylist() for c in ("_id", "_role", "_text"))):
                if current != (chat,):
                    current, state, number = (chat,), START, 0
                state = name if template.allows(state, name) else ASTRAY
                for segment, loss in _segments(template, name, said, escape):
                    rows.append((chat, number, segment, loss, state))
                    number += 1
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch["_id"].type, pa.int64(), pa.string(), pa.bool_(), pa.string()))],
                [conversation, "segment", "text", "loss", "state"])

    kind = dict(ordered.dtypes)["_id"]
    return ordered.mapInArrow(write, f"`{conversation}` {kind}, segment long, text string, loss boolean, state string")


class _Reader:
    """Reads one conversation back, segment by segment, and sums it up."""

    def __init__(self, template: Template):
        self._template = template
        self._roles = {turn.begin: role for role, turn in template.turns.items()}
        self._all, self._learned = sha256(), sha256()
        self._open: list[str] = []
        self.turns = self.loss_chars = self.chars = 0
        self.state = START

    def read(self, segment: str, loss: bool, state: str) -> None:
        self.chars += len(segment)
        self.state = state
        if loss:
            learned = unescape(segment)
            self.loss_chars += len(learned)
            self._learned.update(learned.encode())
        self._open.append(segment)
        role = self._roles.get(self._open[0])
        if len(self._open) == (3 if role is not None else 5):
            name = unescape(self._open[1]) if role is None else role
            self._all.update(f"{name}\n{unescape(self._open[-2])}\n".encode())
            self.turns += 1
            self._open = []

    def result(self) -> tuple[int, str, int, str, int, bool]:
        last = self._template.turns.get(self.state)
        return (self.turns, self._all.hexdigest(), self.loss_chars, self._learned.hexdigest(), self.chars,
                bool(last and last.last))


def read_chats(segments: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Read the output of :func:`format_chats` back: one row for each conversation.

    Columns: its id, ``n_turns``, ``turns_sha256`` (over role and text of every turn, a line end
    after each), ``loss_chars`` and ``loss_sha256`` (all text under the loss mask),
    ``formatted_chars`` and ``in_order`` (whether the turns follow the template to the end).
    """
    conversation = segments.columns[0]
    fields = {"n_turns": "long", "turns_sha256": "string", "loss_chars": "long", "loss_sha256": "string",
              "formatted_chars": "long", "in_order": "boolean"}

    def read(batches: Batches) -> Batches:
        current, reader, done = None, None, []

        def finished(kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*done)) or [[]] * (1 + len(fields))
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *map(pa.array, columns[1:])],
                                              [conversation, *fields])

        for batch in batches:
            kind = batch[conversation].type
            for chat, *segment in zip(*(batch[c].to_pylist() for c in (conversation, "text", "loss", "state"))):
                if current != (chat,):
                    if reader:
                        done.append((*current, *reader.result()))
                    current, reader = (chat,), _Reader(template)
                reader.read(*segment)
            if done:
                yield finished(kind)
        if reader:
            done.append((*current, *reader.result()))
            yield finished(kind)

    schema = ", ".join(f"{name} {kind}" for name, kind in fields.items())
    return segments.mapInArrow(read, f"`{conversation}` {dict(segments.dtypes)[conversation]}, {schema}")
