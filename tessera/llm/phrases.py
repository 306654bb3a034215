"""Phrases whose words occur together far more often than their parts would by chance.

Counting goes by partitioning: a phrase that is frequent in the whole corpus has to be
frequent in at least one shard, measured by the shard's share of all words. So each
shard is mined completely at its own lowered support, the phrases found are united, and
only these are then counted exactly in every shard. Lengths take turns: a phrase can only
be frequent if the phrases one word shorter inside it are.

A shard's support is 2 or, if its share of the support is less than that, 1: it leaves out
at most the phrases that it holds once. So the union also tells how often a phrase can occur
at most, and drops those that stay below the support even so.

Texts are read once. A shard keeps its words as numbers, which stand for 64-bit hashes of
language and word; a phrase is known by the hashes of its words in order. Which phrases
were found is passed on as a table of ``2 ** FILTER_BITS`` bits, whatever the corpus size:
a phrase that shares its bit with another costs time, but is counted exactly all the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.stored import stored
from tessera.llm.words import LOWER, UPPER

#: Words that a task gathers before it closes a shard. Documents are never cut.
SHARD_WORDS = 4_000_000
#: Places of a shard that are looked up together, so that only what is left takes memory.
PLACES_AT_ONCE = 500_000
FILTER_BITS = 26
WORD_BYTES = 8
#: Ends a piece. No UTF-8 text holds this byte.
BREAK = b"\xff"
_PIECES = bytes.maketrans(UPPER.encode() + b".,;:!?\n\x0b\x0c\r", LOWER.encode() + BREAK * 10)
_FACTOR, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)
_SHARD = "n long, vocabulary array<struct<lang:string,word:string,n:bigint>>, hashes binary, numbers binary"

Batches = Iterator[pa.RecordBatch]


class _Numbers(dict):
    """Gives each new word the next number; 0 is the end of a piece."""

    def __init__(self, numbers: Iterator[int]):
        super().__init__({BREAK: 0})
        self._numbers = numbers

    def __missing__(self, word: bytes) -> int:
        self[word] = number = next(self._numbers)
        return number


def _shard(words: dict[str, _Numbers], texts: list[np.ndarray]) -> pa.RecordBatch:
    """One row: the shard's words with their counts and hashes, and its texts as word numbers."""
    numbers = np.concatenate(texts)
    texts.clear()
    counts = np.bincount(numbers)
    hashes, vocabulary = np.zeros(len(counts), np.uint64), []
    for lang, known in words.items():
        del known[BREAK]
        own, seed = np.fromiter(known.values(), np.int64, len(known)), xxh64_intdigest(lang.encode(), 42)
        hashes[own] = np.fromiter((xxh64_intdigest(word, seed) for word in known), np.uint64, len(known))
        vocabulary.append(pa.StructArray.from_arrays(
            [pa.repeat(lang, len(known)), pa.array(list(known), pa.binary()).cast(pa.string()), pa.array(counts[own], pa.int64())],
            ["lang", "word", "n"]))
        known.clear()
    named = pa.concat_arrays(vocabulary)
    return pa.RecordBatch.from_pydict({
        "n": pa.array([int(counts[1:].sum())], pa.int64()),
        "vocabulary": pa.ListArray.from_arrays(pa.array([0, len(named)], pa.int32()), named),
        "hashes": pa.array([hashes.tobytes()]), "numbers": pa.array([zstandard.compress(numbers.tobytes(), 1)])})


def _shards(shard_words: int) -> Callable[[Batches], Batches]:
    def gather(batches: Batches) -> Batches:
        words, texts, gathered, numbers = {}, [], 0, count(1)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                if lang not in words:
                    words[lang] = _Numbers(numbers)
                split = text.as_py().translate(_PIECES).replace(BREAK, b" " + BREAK + b" ").split()
                texts.append(np.array([*map(words[lang].__getitem__, split), 0], np.int32))
                gathered += len(split)
                if gathered >= shard_words:
                    yield _shard(words, texts)
                    words, texts, gathered, numbers = {}, [], 0, count(1)
        if texts:
            yield _shard(words, texts)
    return gather


def _phrase_numbers(hashes: np.ndarray, numbers: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit number for the phrase of ``length`` words at each place; a word's is its hash."""
    found = hashes[numbers[places]]
    for i in range(1, length):
        found = (found ^ (found >> _SHIFT) ^ hashes[numbers[places + i]]) * _FACTOR
    return found


def _is_set(bits: bytes, phrases: np.ndarray) -> np.ndarray:
    """For each phrase number, whether its bit is set."""
    bit = phrases >> np.uint64(64 - FILTER_BITS)
    byte = np.frombuffer(bits, np.uint8)[bit >> np.uint64(3)]
    return (byte >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def count_places(numbers: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different phrase that starts at ``places``, and how often it occurs there."""
    width = int(numbers.max(initial=0)) + 1
    key, span = numbers[places].astype(np.int64), width
    for i in range(1, length):
        if span * width >= 1 << 62:
            different, key = np.unique(key, return_inverse=True)
            span = len(different)
        key, span = key * width + numbers[places + i], span * width
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return places[first], counts


def _mine(shards: DataFrame, length: int, shorter: Broadcast, wanted: Broadcast | None = None) -> DataFrame:
    """Phrases of ``length`` words in each shard, with their counts there: ``phrase``, ``number``, ``a``.

    A phrase needs its two shorter parts in ``shorter``. Then either all phrases in ``wanted``
    are counted, or all that have the shard's own ``least`` count; these have no ``phrase``.
    """
    def fitting(numbers: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Places of phrases within a piece that have the bits they need."""
        found = [np.zeros(0, np.int32)]
        for start in range(0, len(numbers) - length + 1, PLACES_AT_ONCE):
            places = np.arange(start, min(start + PLACES_AT_ONCE, len(numbers) - length + 1), dtype=np.int32)
            for i in range(length):
                places = places[numbers[places + i] != 0]
            for first in (0, 1):
                places = places[_is_set(shorter.value, _phrase_numbers(hashes, numbers, places + first, length - 1))]
            if wanted:
                places = places[_is_set(wanted.value, _phrase_numbers(hashes, numbers, places, length))]
            found.append(places)
        return np.concatenate(found)

    def mine(batches: Batches) -> Batches:
        for batch in batches:
            for least, keys, words in zip(*(batch[c].to_pylist() for c in ("least", "hashes", "numbers"))):
                numbers, hashes = np.frombuffer(zstandard.decompress(words), np.int32), np.frombuffer(keys, np.uint64)
                places, counts = count_places(numbers, fitting(numbers, hashes), length)
                if wanted:
                    found = hashes[numbers[places[:, None] + np.arange(length)]].astype(">u8")
                    names = pa.array([p.tobytes() for p in found], pa.binary())
                else:
                    often = counts >= least
                    places, counts = places[often], counts[often]
                    names = pa.nulls(len(places), pa.binary())
                yield pa.RecordBatch.from_pydict({
                    "phrase": names, "number": pa.array(_phrase_numbers(hashes, numbers, places, length).view(np.int64)),
                    "a": pa.array(counts, pa.int64()), "least": pa.array(np.full(len(places), least), pa.int64())})

    return (shards.select("least", "hashes", "numbers")
            .mapInArrow(mine, "phrase binary, number long, a long, least long"))


def _bits(phrases: DataFrame) -> Broadcast:
    """The bits of all values of ``number``, gathered by aggregation."""
    slots = (phrases.select(F.shiftrightunsigned("number", 64 - FILTER_BITS).alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("slot"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("mask")).toArrow())
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[slots["slot"].to_numpy()] = slots["mask"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(table.tobytes())


def _frequent(shards: DataFrame, words: DataFrame, support: int, longest: int) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``support`` times or more: ``phrase``, ``a``."""
    total = shards.agg(F.sum("n")).first()[0] or 1
    least = F.least(F.lit(2), F.greatest(F.lit(1), F.expr(f"{support} * n div {total}")))
    shards = shards.withColumn("least", least.cast("long"))
    unseen = shards.agg(F.sum(F.col("least") - 1)).first()[0] or 0
    found = [words.select("phrase", "number", "a")]
    for length in range(2, longest + 1):
        shorter = _bits(found[-1])
        # A shard that doesn't name a phrase may still hold it least - 1 times.
        at_most = (_mine(shards, length, shorter).groupBy("number")
                   .agg((F.sum(F.col("a") - F.col("least") + 1) + unseen).alias("a")))
        possible = _bits(at_most.where(F.col("a") >= support))
        counted = _mine(shards, length, shorter, possible).groupBy("phrase").agg(
            F.any_value("number").alias("number"), F.sum("a").alias("a"))
        found.append(stored(counted.where(F.col("a") >= support), "phrases"))
        shorter.destroy()
        possible.destroy()
    return reduce(DataFrame.unionByName, found).select("phrase", "a")


def _part(first: str, words: str) -> str:
    """SQL for some words of a phrase, counted from 0."""
    return f"substring(phrase, {WORD_BYTES} * ({first}) + 1, {WORD_BYTES} * ({words}))"


def collocations(docs: DataFrame, support: int = 100, longest: int = 5, top: int = 2000, inside_percent: int = 100,
                 text: str = "text", lang: str = "lang", shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, best first.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends; words are
    separated by blanks and tabs, and phrases stay inside a piece. Columns: ``lang`` (null
    counts as ``und``), ``rank``, ``phrase``, ``a`` (its occurrences, at least ``support``),
    ``l``, ``r`` and ``n`` (those of the parts it is cut into, and all words), ``score``:
    floor(1000 a n / (l r)) for the cut with the lowest score, the first of equals.

    Phrases inside a longer one that has at least ``inside_percent`` of their occurrences
    are left out. Ties go by occurrences, then by phrase. Null and empty texts have no words;
    repeated rows count each time; an empty table or rare phrases only give no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    shards = stored(texts.mapInArrow(_shards(shard_words), _SHARD), "phrase-shards", rows_per_file=1)
    vocabulary = shards.select(F.explode("vocabulary").alias("v")).select("v.*")
    sizes = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    words = stored(vocabulary.groupBy("lang", "word").agg(F.sum("n").alias("a")).where(F.col("a") >= support)
                   .withColumn("number", F.xxhash64("lang", "word"))
                   .withColumn("phrase", F.unhex(F.lpad(F.hex("number"), 2 * WORD_BYTES, "0"))), "phrase-words")
    counts = _frequent(shards, words, support, longest)

    candidates = (counts.withColumn("length", F.expr(f"octet_length(phrase) div {WORD_BYTES}")).where("length > 1"))
    inner = (candidates.where("length > 2")
             .select(F.explode(F.array(F.expr(_part("0", "length - 1")), F.expr(_part("1", "length - 1")))).alias("phrase"),
                     F.col("a").alias("outer")).groupBy("phrase").agg(F.max("outer").alias("outer")))
    kept = candidates.join(inner, "phrase", "left").where(
        F.coalesce(100 * F.col("outer") < inside_percent * F.col("a"), F.lit(True))).drop("outer")

    spelled = (kept.select("phrase", F.posexplode(F.expr(f"transform(sequence(0, length - 1), i -> {_part('i', '1')})")))
               .join(words.select(F.col("phrase").alias("col"), "lang", "word"), "col")
               .groupBy("phrase").agg(F.max("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("pos", "word")))
                                      .alias("words"))
               .select("phrase", "lang", F.array_join("words.word", " ").alias("spelling")))
    cuts = (kept.join(spelled, "phrase").join(sizes, "lang").withColumn("k", F.explode(F.expr("sequence(1, length - 1)")))
            .withColumn("left", F.expr(_part("0", "k"))).withColumn("right", F.expr(_part("k", "length - k")))
            .join(counts.select(F.col("phrase").alias("left"), F.col("a").alias("l")), "left")
            .join(counts.select(F.col("phrase").alias("right"), F.col("a").alias("r")), "right")
            .withColumn("score", F.expr("(cast(1000 * a as decimal(18, 0)) * cast(n as decimal(19, 0)))"
                                        " div (cast(l as decimal(18, 0)) * cast(r as decimal(19, 0)))")))
    scored = (cuts.groupBy("lang", "phrase", "spelling", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", F.col("spelling").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
