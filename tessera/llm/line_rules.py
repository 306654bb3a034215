"""Line-first cleaning: judge every line, drop the bad ones, then judge what is left.

A document is rejected when its bad lines hold too much of its text, or when the
whole text is too short or repeats itself.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases of page furniture, lower case. They count only in short lines.
BOILERPLATE = (
    b"all rights reserved", b"click here", b"cookie policy", b"enable javascript", b"log in", b"lorem ipsum",
    b"privacy policy", b"read more", b"share this", b"sign in", b"sign up", b"skip to content",
    b"subscribe to", b"terms of service", b"terms of use",
)
#: What a sentence ends with, closing quotes and brackets included.
SENTENCE_END = tuple(c.encode() for c in ".!?…:;\"')]”’»。！？")
SYMBOLS = b"#*$%&|<>"
_MARKED = re.compile(rb"[^\w\s\x80-\xff]{2,}(?=\s|$)")
_SEPARATORS = frozenset(c.encode() for c in "|/>*-»·•")
_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the rules; shares are of a line's words unless stated."""

    short_line: int = 8        # words; a shorter line must end as a sentence does
    boilerplate_line: int = 20  # words; page furniture is looked for up to this length
    separators: float = 0.2    # navigation: words that only separate
    marked: float = 0.3        # words that end in a run of punctuation
    upper: float = 0.7         # share of A-Z among A-Z and a-z, in lines of short_line words or more
    distinct: float = 0.2      # least share of different words, in lines of 2 * short_line words or more
    lost: float = 0.5          # share of a document's words in bad lines that rejects it
    min_words: int = 50
    repeated: float = 0.5      # share of words in repeated windows of three that rejects a document

    def bad(self, line: bytes, words: list[bytes]) -> bool:
        n = len(words)
        if n < self.short_line and not words[-1].endswith(SENTENCE_END):
            return True
        if n <= self.boilerplate_line:
            low = line.lower()
            if any(p in low for p in BOILERPLATE):
                return True
        if sum(map(_SEPARATORS.__contains__, words)) > self.separators * n:
            return True
        if len(_MARKED.findall(line)) > self.marked * n:
            return True
        if n >= self.short_line:
            upper = len(line) - len(line.translate(None, _UPPER))
            lower = len(line) - len(line.translate(None, _LOWER))
            if upper > self.upper * (upper + lower):
                return True
        return n >= 2 * self.short_line and len(set(words)) < self.distinct * n


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three words that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure(text: bytes | None, rules: LineRules) -> tuple:
    """Words, their characters, symbols, repeated lines, repeated words, words in
    bad lines, and the text without its bad lines."""
    text = text or b""
    words = text.split()
    chars = sum(map(len, words)) if text.isascii() else len(b"".join(words).decode("utf-8", "replace"))
    seen, copies, lost, kept = set(), 0, 0, []
    for line in text.split(b"\n"):
        own = line.split()
        if not own:
            kept.append(line)
            continue
        copies += line in seen
        seen.add(line)
        if rules.bad(line, own):
            lost += len(own)
        else:
            kept.append(line)
    return len(words), chars, sum(map(text.count, _EACH_SYMBOL)), copies, repeated_words(words), lost, b"\n".join(kept)


_EACH_SYMBOL = [bytes([c]) for c in SYMBOLS]
_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words")


def clean_lines(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text",
                with_text: bool = True) -> DataFrame:
    """Keep every column and row of ``docs`` and add the document's measures,
    ``base_failed`` (too short or repetitive as a whole), ``kept`` (false as well
    when bad lines hold over ``rules.lost`` of its words) and, unless ``with_text``
    is off, ``clean_text``: the text without its bad lines.

    A null text counts as empty: all measures 0, not kept. Columns of ``docs`` with
    these names are replaced.
    """
    kind = "struct<" + ",".join(f"{f}:bigint" for f in _FIELDS) + (",clean_text:string>" if with_text else ">")

    @F.arrow_udf(kind)
    def measured(texts: pa.Array) -> pa.Array:
        rows = [measure(t.as_py(), rules) for t in texts]
        columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(len(_FIELDS))]
        names = list(_FIELDS)
        if with_text:
            columns.append(pa.array([r[-1].decode("utf-8", "replace") for r in rows], pa.string()))
            names.append("clean_text")
        return pa.StructArray.from_arrays(columns, names)

    out = docs.withColumn("_m", measured(F.col(text).cast("binary")))
    out = out.withColumns({f: F.col(f"_m.{f}") for f in (*_FIELDS, *["clean_text"] * with_text)}).drop("_m")
    failed = ((F.col("n_words") < rules.min_words)
              | (100 * F.col("n_repeat_words") > 100 * rules.repeated * F.col("n_words")))
    return (out.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("n_lost_words") <= rules.lost * F.col("n_words"))))
