"""Pack tokenized documents into as few fixed-length sequences as possible.

Best fit, longest pieces first, in bulk: pieces of one length are interchangeable,
and so are sequences with the same gap. Each step takes the next length, sweeps
from the smallest gap that fits it upwards, and hands gaps to pieces by rank until
none is left; the gaps then have their new sizes. The steps need only the number
of pieces of each length, so at most ``capacity`` numbers reach the driver, while
ranking the pieces and looking up their places is spread over the cluster.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.running import hash_key, with_total_before
from tessera.llm.stored import stored

CACHED_WORDS = 400_000
#: Signs at the end of a word that are tokenized apart from a letter or digit before them.
END_SIGNS = b"!#$%&*,.:;?"


def word_parts(word: bytes) -> tuple[bytes, bytes]:
    """The word in lower case, A-Z only, and the signs that end it, if these follow a
    letter or digit. Words with a bar stay whole, as special tokens are written with one."""
    if b"|" in word:
        return word, b""
    stem = word.rstrip(END_SIGNS)
    if len(stem) == len(word) or not stem.decode("utf-8", "replace").lower()[-1:].isalnum():
        return word.lower(), b""
    return stem.lower(), word[len(stem):]


class WordTokenizer:
    """Token ids of a text for a tokenizer that lower-cases, never joins words across
    white space and takes letters and signs apart.

    Ids of words and their parts seen before are looked up, so only new parts pass the tokenizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[bytes, bytes] = {}
        self._parts: dict[bytes, bytes] = {b"": b""}

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [t.split() for t in texts]
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        if len(self._parts) > CACHED_WORDS:
            self._parts = {b"": b""}
        new = {w: word_parts(w) for w in set().union(*split).difference(self._known)}
        self._tokenize(list({p for pair in new.values() for p in pair}.difference(self._parts)))
        self._known.update((w, self._parts[stem] + self._parts[signs]) for w, (stem, signs) in new.items())
        return [b"".join(map(self._known.__getitem__, words)) for words in split]

    def _tokenize(self, parts: list[bytes]) -> None:
        for i in range(0, len(parts), 50_000):
            some = parts[i:i + 50_000]
            found = self._tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in some],
                                                      add_special_tokens=False)
            self._parts.update((p, array("I", e.ids).tobytes()) for p, e in zip(some, found, strict=True))


_loaded: dict[int, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row a piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (its token ids as little-endian unsigned 32-bit integers).

    Each document ends in ``end_id`` and is cut only where it is longer than
    ``capacity``. A null or empty text is the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids:binary>>")
    def pieces(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = hash(definition.value)
        if key not in _loaded:
            _loaded[key] = WordTokenizer(definition.value)
        rows = []
        for i in range(0, len(texts), 256):
            for ids in _loaded[key].ids([t or b"" for t in texts[i:i + 256].to_pylist()]):
                ids += end
                cuts = [ids[at:at + 4 * capacity] for at in range(0, len(ids), 4 * capacity)]
                rows.append([{"piece": n, "start": n * capacity, "length": len(c) // 4, "ids": c}
                             for n, c in enumerate(cuts)])
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return (docs.select(doc_id, F.explode(pieces(F.col(text).cast("binary"))).alias("_p"))
            .select(doc_id, "_p.*"))


def best_fit(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Returns (length, first rank, rank after the last, first sequence, pieces in each
    sequence, offset): pieces of that length and those ranks go, so many at a time,
    into the sequences from the first on, behind what these already hold.
    """
    places, next_sequence = [], 0
    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of sequences
    gaps: list[int] = []

    def put(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not open_[gap]:
                insort(gaps, gap)
            open_[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, n = 0, counts[length]
        while rank < n:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, have = open_[gap].pop()
                if not open_[gap]:
                    gaps.pop(at)
            else:
                gap, first, have = capacity, next_sequence, -(-(n - rank) // (capacity // length))
                next_sequence += have
            each = min(gap // length, n - rank)
            used = min(have, (n - rank) // each)
            places.append((length, rank, rank + used * each, first, each, capacity - gap))
            rank += used * each
            put(gap - each * length, first, used)
            put(gap, first + used, have - used)
    return places


def pack(pieces: DataFrame, capacity: int = 4096, seed: int = 1) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces`` (see :func:`token_pieces`).

    Sequences hold ``capacity`` ids at most and have no gaps between pieces: a sequence
    is the ``ids`` of its pieces in order of ``offset``. Repeated rows are pieces of their own. An empty table gives an empty table.
    """
    ties = [c for c in pieces.columns if c != "length"]
    fixed = stored(pieces.withColumn("_key", hash_key(seed, *ties)), "pieces")
    counts = {r["length"]: r["count"] for r in fixed.groupBy("length").count().collect()}
    places = pieces.sparkSession.createDataFrame(
        best_fit(counts, capacity), "_length long, _from long, _to long, _first long, _each long, _offset long")
    ranked = with_total_before(fixed.withColumn("_one", F.lit(1)), "length", "_key", ties, "_one", "_rank")
    own = F.col("_rank") - F.col("_from")
    return (ranked.join(F.broadcast(places), (F.col("length") == F.col("_length"))
                        & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
            .withColumn("sequence_id", F.col("_first") + F.floor(own / F.col("_each")))
            .withColumn("offset", F.col("_offset") + own % F.col("_each") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))
