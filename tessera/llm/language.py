"""Score texts with a language model that predicts words bit by bit.

Common words are predicted from the words before them and from what leads the text
(:mod:`tessera.llm.word_contexts`), by counters and mixers that learn from every
text given for it. Other words are spelled: letters are coded as bits, several
hashed contexts (the last few letters of the word) give predictions from all known
words, a logistic mixer combines them with weights chosen by how many contexts have
been seen, and a last table refines the result by how such predictions turned out.
A rare word met before is also predicted by its count.

A word is spelled the same way everywhere, so that is worked out once for each
distinct word, and texts add up those numbers.
"""

from __future__ import annotations

import copy
from collections import Counter
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tessera.llm.stored import stored
from tessera.llm.word_contexts import Learner, WordContexts

END = b" "  # closes a word; an empty word is the end of a text
_MIX = np.uint64(0x9E3779B97F4A7C15)
COMMON_WORDS = 16_384
PART = 1 << 15  # counters that are added up together


@dataclass
class Spelling:
    """Bit predictors of orders ``orders`` with ``2**bits`` hashed counters each."""

    orders: tuple[int, ...] = (1, 2, 3, 4, 6)
    bits: int = 18
    counts: np.ndarray = field(default=None, repr=False)  # (orders * 2**bits, 2)
    weights: np.ndarray = field(default=None, repr=False)  # (gates, orders + 1)
    refined: np.ndarray = field(default=None, repr=False)  # (33, 2)
    ready: tuple[np.ndarray, np.ndarray] | None = field(default=None, repr=False)

    def __post_init__(self):
        if self.counts is None:
            self.counts = np.zeros((len(self.orders) << self.bits, 2), np.float32)
        if self.weights is None:
            self.weights = np.full((len(self.orders) + 1, len(self.orders) + 1), 1.5 / len(self.orders))
            self.weights[:, -1] = 0
        if self.refined is None:
            self.refined = np.zeros((33, 2))

    def events(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counter of each context (orders x letters x 8), bit (letters x 8), word of each letter."""
        sizes = np.array([len(w) + 1 for w in words])
        text = np.frombuffer(END.join(words) + END, np.uint8)
        word = np.repeat(np.arange(len(words)), sizes)
        at = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        bit = np.unpackbits(text[:, None], axis=1)
        node = np.ones((len(text), 8), np.uint64)
        for i in range(1, 8):
            node[:, i] = node[:, i - 1] * np.uint64(2) + bit[:, i - 1]
        slots, seen = [], np.zeros(len(text), np.uint64)
        back = 0
        for k, order in enumerate(self.orders):
            while back < order:
                back += 1
                letter = np.zeros(len(text), np.uint64)
                letter[back:] = text[:-back] if back < len(text) else 0
                letter[at < back] = 0
                seen = (seen + letter + np.uint64(1)) * _MIX
                seen ^= seen >> np.uint64(32)
            slot = ((seen[:, None] + node) * _MIX) >> np.uint64(64 - self.bits)
            slots.append(slot.astype(np.int64) + (k << self.bits))
        return np.stack(slots), bit, word

    def predict(self, slots: np.ndarray, bit: np.ndarray, own: float = 0.0):
        """Inputs, gate and mixed log-odds; ``own`` occurrences of the coded bit are not counted."""
        if own:
            found = self.counts[slots]
            zero = np.maximum(found[..., 0] - np.float32(own) * (bit == 0), 0)
            one = np.maximum(found[..., 1] - np.float32(own) * (bit == 1), 0)
            inputs, seen = np.log((one + 0.05) / (zero + 0.05)), zero + one > 1
        else:  # the counts stay as they are, so each counter's input is known
            if self.ready is None:
                zero, one = self.counts[:, 0], self.counts[:, 1]
                self.ready = np.log((one + 0.05) / (zero + 0.05)).astype(np.float32), zero + one > 1
            inputs, seen = self.ready[0][slots], self.ready[1][slots]
        gate = seen.sum(axis=0)
        weights = self.weights[gate]
        mixed = weights[..., -1] + np.einsum("k...,...k->...", inputs, weights[..., :-1])
        return inputs, gate, np.clip(mixed, -16, 16)

    def learn(self, words: list[bytes], rate: float = 0.05) -> int:
        """One online step of the mixer and the refinement; returns the bits seen."""
        slots, bit, _ = self.events(words)
        inputs, gate, mixed = self.predict(slots, bit, own=1.0)
        place = np.rint(mixed + 16).astype(np.int64) * 2 + bit
        self.refined += np.bincount(place.ravel(), minlength=66).reshape(33, 2)
        error = bit - 1 / (1 + np.exp(-mixed))
        for g in np.unique(gate):
            here = gate == g
            self.weights[g, :-1] += rate * (inputs[:, here] @ error[here]) / here.sum()
            self.weights[g, -1] += rate * error[here].mean()
        return bit.size

    def log10(self, words: list[bytes]) -> np.ndarray:
        """Log10 probability of spelling each word and ending it."""
        if not words:
            return np.zeros(0)
        slots, bit, word = self.events(words)
        mixed = self.predict(slots, bit)[2]
        turned_out = (self.refined[:, 1] + 0.5) / (self.refined.sum(axis=1) + 1)
        prior = 1 / (1 + np.exp(-(np.arange(33) - 16.0)))
        turned_out = np.where(self.refined.sum(axis=1) > 100, turned_out, prior)
        p = (1 / (1 + np.exp(-mixed)) + np.interp(mixed + 16, np.arange(33), turned_out)) / 2
        p = np.clip(np.where(bit == 1, p, 1 - p), 1e-9, 1)
        return np.bincount(word, np.log10(p).sum(axis=1), len(words))


def _tokens(text: bytes | None) -> list[bytes]:
    words = (text or b"").lower().split()
    words.append(b"")
    return words


def _symbols(tokens: list[bytes], symbols: dict[bytes, int]) -> np.ndarray:
    return np.fromiter(map(symbols.get, tokens, repeat(0)), np.int64, len(tokens))


def count_words(docs: DataFrame, learn_from: Column, text: str = "text") -> DataFrame:
    """Each distinct token with its count in all texts (``n``) and in those learned from (``c``)."""
    def count(batches):
        for batch in batches:
            every, learned = Counter(), Counter()
            for t, use in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                (learned if use else every).update(_tokens(t.as_py()))
            every.update(learned)
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(list(every), pa.binary()), "n": pa.array(list(every.values()), pa.int64()),
                "c": pa.array(list(map(learned.get, every, repeat(0))), pa.int64())})

    return (docs.select(F.col(text).cast("binary"), F.coalesce(learn_from, F.lit(False)))
            .mapInArrow(count, "word binary, n long, c long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c")))


def least_common(words: DataFrame) -> int:
    """The least count of the words that get a code: at most ``COMMON_WORDS``, met twice or more."""
    eighths = (words.where("c > 1").groupBy(F.floor(F.log2("c") * 8).alias("k"))
               .agg(F.count("*").alias("n"), F.min("c").alias("c")))
    found, least = 0, 1 << 62
    for r in sorted(eighths.collect(), reverse=True):
        found += r["n"]
        if found > COMMON_WORDS:
            break
        least = r["c"]
    return least


def fit_contexts(docs: DataFrame, text: str, symbols: Broadcast, weights: np.ndarray) -> WordContexts:
    """Learn from every text of ``docs``, in as many tasks as there are cores. Their
    counters are added up in tasks too; the driver gets the sums alone."""
    spark = docs.sparkSession
    model = WordContexts(weights)
    blank = spark.sparkContext.broadcast(model)

    def learn(batches):
        learner = Learner(copy.deepcopy(blank.value))
        for batch in batches:
            for i in range(0, len(batch), 256):
                learner.learn([_symbols(_tokens(t.as_py()), symbols.value) for t in batch.column(0)[i:i + 256]])
        learner.count()
        own = learner.model
        if learner.bits:
            learned = np.rint(np.concatenate([own.mixer.ravel() * 1024.0 * learner.bits, [learner.bits],
                                              own.refined.ravel(), own.leads]))
            yield pa.RecordBatch.from_pydict({"part": pa.array([-1], pa.int32()),
                                              "sums": [learned.astype(np.int64).tobytes()]})
            for k in range(0, len(own.counts), PART):
                yield pa.RecordBatch.from_pydict({"part": pa.array([k // PART], pa.int32()),
                                                  "sums": [own.counts[k:k + PART].astype(np.int64).tobytes()]})

    def add_up(batches):
        total = {}
        for batch in batches:
            for part, sums in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(sums.as_py(), np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(total), pa.int32()),
                                          "sums": pa.array([t.tobytes() for t in total.values()], pa.binary())})

    found = {r["part"]: np.frombuffer(r["sums"], np.int64) for r in
             docs.select(F.col(text).cast("binary")).coalesce(spark.sparkContext.defaultParallelism)
             .mapInArrow(learn, "part int, sums binary").repartition("part")
             .mapInArrow(add_up, "part int, sums binary").collect()}
    if found:
        mixer, bits, refined, leads = np.split(found.pop(-1), np.cumsum([model.mixer.size, 1, model.refined.size]))
        model.mixer = (mixer / 1024.0 / bits).reshape(model.mixer.shape).astype(np.float32)
        model.refined, model.leads = refined.reshape(-1, 2).astype(float), leads.astype(float)
        model.counts = np.concatenate([found[k] for k in sorted(found)])
        model.look_up()
    model.counts = None  # looked up already
    blank.unpersist()
    return model


def fit_spelling(words: DataFrame) -> Spelling:
    """Counters over every distinct word, then mixers trained online in each partition
    and averaged. What reaches the driver is as large as the model, not the corpus."""
    blank = Spelling()

    def counters(batches):
        total = np.zeros_like(blank.counts)
        for batch in batches:
            slots, bit, _ = blank.events(batch.column("word").to_pylist())
            flat = (slots * 2 + bit).ravel()
            total += np.bincount(flat, minlength=total.size).reshape(total.shape)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_pydict({"slot": used, "zero": total[used, 0].astype(np.int64),
                                          "one": total[used, 1].astype(np.int64)})

    found = (words.select("word").mapInArrow(counters, "slot long, zero long, one long")
             .groupBy("slot").agg(F.sum("zero").alias("zero"), F.sum("one").alias("one")).toArrow())
    model = Spelling()
    slots = found["slot"].to_numpy()
    model.counts[slots, 0], model.counts[slots, 1] = found["zero"].to_numpy(), found["one"].to_numpy()
    sent = words.sparkSession.sparkContext.broadcast(model)

    def mixers(batches):
        start = sent.value
        own = Spelling(start.orders, start.bits, start.counts)
        bits = 0
        for batch in batches:
            every = batch.column("word").to_pylist()
            for i in range(0, len(every), 500):
                bits += own.learn(every[i:i + 500])
        if bits:
            yield pa.RecordBatch.from_pydict({"bits": [bits], "weights": [own.weights.tobytes()],
                                              "refined": [own.refined.tobytes()]})

    parts = words.select("word").mapInArrow(mixers, "bits long, weights binary, refined binary").collect()
    if parts:
        shape, share = model.weights.shape, np.array([p["bits"] for p in parts], float)
        every = np.stack([np.frombuffer(p["weights"]).reshape(shape) for p in parts])
        model.weights = np.tensordot(share / share.sum(), every, 1)
        model.refined = sum(np.frombuffer(p["refined"]).reshape(-1, 2) for p in parts)
    return model


def _both(name: str) -> Column:
    """What common and rare words add up to."""
    return F.col(name) + F.coalesce(F.col(f"_{name}"), F.lit(0.0))


def score_texts(docs: DataFrame, learn_from: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row a document: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (smoothed word frequencies), ``score`` (log10 probability of the whole
    text under the model) and ``bits_per_byte``.

    Tokens are words with A-Z lower-cased, and the text's end. Only rows where
    ``learn_from`` holds are learned from. A null or empty text is its end alone.
    Common words, at most ``COMMON_WORDS`` of them, are looked up in each task; the
    others meet their numbers in a join.
    """
    spark = docs.sparkSession
    words = stored(count_words(docs, learn_from, text), "words")
    least = least_common(words)
    is_common = ((F.col("c") >= least) & (F.length("word") <= 64)) | (F.length("word") == 0)
    sums = words.agg(F.sum("c").alias("N"), F.count_if(F.col("c") > 0).alias("V"),
                     F.sum(F.when(~is_common, F.col("c"))).alias("rare"),
                     F.count_if(~is_common & (F.col("c") == 1)).alias("once")).first()
    total, kinds, rarely = sums["N"] or 0, sums["V"] or 0, sums["rare"] or 0
    new = min(0.5, max(1e-4, (sums["once"] or 0) / max(rarely, 1)))
    base = F.log10((F.col("c") + 0.1) / (total + 0.1 * (kinds + 1)))
    valued = words.select("word", "c", (F.col("c") > 0).cast("int").alias("known"), base.alias("base"),
                          (F.length("word") + 1).alias("bytes"))
    sums_of = ["known", "base", "bytes"]

    often = (valued.where(is_common & (F.length("word") > 0)).toArrow()
             .sort_by([("c", "descending"), ("word", "ascending")]))
    end = valued.where(F.length("word") == 0).toArrow()
    listed = often["word"].to_pylist()
    symbols = spark.sparkContext.broadcast({w: i for i, w in enumerate([*listed, b""], 1)})
    weights = np.array([max(rarely, 1), *often["c"].to_pylist(), max([1, *end["c"].to_pylist()])], float)
    numbers = np.zeros((len(weights), len(sums_of)))
    for k, c in enumerate(sums_of):
        numbers[1:, k] = [*often[c].to_pylist(), *(end[c].to_pylist() or [0])]
    looked_up = spark.sparkContext.broadcast((numbers, fit_contexts(docs.where(learn_from), text, symbols, weights)))
    spelling = spark.sparkContext.broadcast(fit_spelling(words.where("c > 0")))

    @F.arrow_udf("double")
    def spelled(word: pa.Array, c: pa.Array) -> pa.Array:
        every = word.to_pylist()
        found = [spelling.value.log10(every[i:i + 2000]) for i in range(0, len(every), 2000)]
        p = 10.0 ** np.concatenate(found) if found else np.zeros(0)
        p = new * p + (1 - new) * c.to_numpy(zero_copy_only=False) / max(rarely, 1)
        return pa.array(np.log10(np.maximum(p, 1e-300)))

    @F.arrow_udf("struct<n:bigint,print:bigint,score:double," + ",".join(f"{c}:double" for c in sums_of) + ">")
    def common_part(texts: pa.Array) -> pa.Array:
        (each, model), n, prints, rows, scores = looked_up.value, [], [], [], []
        for i in range(0, len(texts), 256):
            some = [t.as_py() or b"" for t in texts[i:i + 256]]
            coded = [_symbols(_tokens(t), symbols.value) for t in some]
            n += map(len, coded)
            prints += [xxh3_64_intdigest(t) >> 1 for t in some]
            rows += [each.take(at, axis=0).sum(axis=0) for at in coded]
            scores.append(model.log10(coded))
        parts = np.stack(rows, axis=1) if rows else np.zeros((len(sums_of), 0))
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(prints, pa.int64()),
                                           pa.array(np.concatenate([np.zeros(0), *scores])), *map(pa.array, parts)],
                                          ["n", "print", "score", *sums_of])

    def rare_part(batches):
        for batch in batches:
            ids, prints, firsts, found = [], [], [], []
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rare = [w for w in _tokens(t.as_py()) if w not in symbols.value]
                ids += [i] * len(rare)
                prints += [xxh3_64_intdigest(t.as_py() or b"") >> 1] * len(rare)
                firsts += [1] * bool(rare) + [0] * (len(rare) - 1)
                found += rare
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(ids, pa.int64()), "print": pa.array(prints, pa.int64()),
                "first": pa.array(firsts, pa.int32()), "word": pa.array(found, pa.binary())})

    rare_words = valued.where(~is_common).withColumn("score", spelled("word", "c")).drop("c")
    rare = (docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
            .mapInArrow(rare_part, "id long, print long, first int, word binary").join(rare_words, "word")
            .groupBy(F.col("id").alias("_id"), F.col("print").alias("_print"))
            .agg(F.sum("first").alias("_copies"), *[F.sum(c).alias(f"_{c}") for c in ("score", *sums_of)])
            .withColumns({f"_{c}": F.col(f"_{c}") / F.col("_copies") for c in ("score", *sums_of)}))
    whole = (docs.select(F.col(doc_id).alias("doc_id"), common_part(F.col(text).cast("binary")).alias("p"))
             .select("doc_id", "p.*"))
    return (whole.join(rare, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print")), "left")
            .select("doc_id", F.col("n").alias("n_tokens"), F.round(_both("known")).cast("long").alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), _both("base").alias("base_score"),
                    _both("score").alias("score"),
                    (-_both("score") * float(np.log2(10)) / _both("bytes")).alias("bits_per_byte")))
