"""What a word is, for every operator of this package: a run of anything but
ASCII white space (blank and U+0009 to U+000D)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WORD_START = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, LOWER)


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, spacing kept."""
    blank_first = text.rlike(r"^[\x20\x09-\x0D]").cast("int")
    parts = F.split(text, WORD_START)
    return F.when(n <= 0, F.lit("")).otherwise(
        F.array_join(F.slice(parts, F.lit(1), (n + blank_first).cast("int")), ""))
