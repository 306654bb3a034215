"""Groups of near-copies by word shingles, found with an LSH forest.

A document's shingle set gives a MinHash signature. Each tree of the forest sorts
all signatures from another starting value; documents that stand close together
and share a long enough prefix become candidates. The sort splits dense regions
by ever deeper values, so each region is searched as deep as it needs, and a
group of any size gives each member a bounded number of candidates in each tree.
Links count only after both whole sets are compared.

Regions with more documents than that bound are then searched exactly: sets that
are similar enough share one of their rarest shingles, so an equi-join on these
finds every pair that earlier links don't connect yet.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tessera.llm.links import components
from tessera.llm.stored import stored

_ODD = np.random.default_rng(7).integers(0, 1 << 63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes | None, size: int = 4) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z lower-cased; a text
    with fewer words is one shingle, one without words has none."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    each = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ each[i:len(words) - size + 1 + i]) * _ODD[i]
        runs ^= runs >> np.uint64(31)
    return np.unique(runs)


@dataclass(frozen=True)
class Forest:
    """``trees`` sorted orders over a signature of ``trees * start`` values.

    A pair needs ``start`` equal leading values in a tree to be compared there, and to
    stand within ``reach`` places; larger regions are left to the exact search. With similarity 0.8, 16 trees and a start of
    4, a pair shares such a prefix somewhere with a probability of 0.9998.
    """

    trees: int = 16
    start: int = 4
    depth: int = 12
    reach: int = 4

    @property
    def values(self) -> int:
        return self.trees * self.start

    def signature(self, found: np.ndarray) -> np.ndarray:
        """Least value of each hash function over the set, cut to 16 bits."""
        least = np.full(self.values, np.iinfo(np.uint64).max, np.uint64)
        for i in range(0, len(found), 4096):
            part = found[i:i + 4096, None] * _ODD[None, 64:64 + self.values]
            least = np.minimum(least, part.min(axis=0))
        mixed = (least ^ (least >> np.uint64(29))) * _ODD[5]
        return (mixed >> np.uint64(48)).astype(">u2")

    def orders(self, signature: np.ndarray) -> list[bytes]:
        """The signature's key in each tree: big-endian, so bytes sort like values."""
        turned = np.concatenate((signature, signature))
        return [turned[t * self.start:t * self.start + self.depth].tobytes() for t in range(self.trees)]


def _sets(docs: DataFrame, size: int, forest: Forest) -> DataFrame:
    @F.arrow_udf("struct<n:bigint,print:binary,signature:binary>")
    def describe(texts: pa.Array) -> pa.Array:
        found = [shingles(t.as_py(), size) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([len(s) for s in found], pa.int64()),
             pa.array([xxh3_128_digest(s.tobytes()) for s in found], pa.binary()),
             pa.array([forest.signature(s).tobytes() for s in found], pa.binary())], ["n", "print", "signature"])

    return docs.withColumn("_s", describe("_text")).select("_id", "_s.*")


def _close(classes: DataFrame, forest: Forest) -> DataFrame:
    """Pairs ``a < b`` of nodes that stand close in some tree, and ``a = b`` for each node
    whose region is larger than the reach or may go on in another partition."""
    @F.arrow_udf("array<binary>")
    def orders(signatures: pa.Array) -> pa.Array:
        return pa.array([forest.orders(np.frombuffer(s.as_py(), ">u2")) for s in signatures], pa.list_(pa.binary()))

    width = 2 * forest.start

    def close(batches):
        tables = list(batches)
        if not tables:
            return
        rows = pa.Table.from_batches(tables).combine_chunks()
        if not rows.num_rows:
            return
        node = rows["node"].to_numpy()
        tree = rows["tree"].to_numpy().astype(np.uint64)
        start = np.frombuffer(b"".join(k[:width].ljust(8, b"\0")[:8] for k in rows["order"].to_pylist()), ">u8")
        for step in range(1, min(forest.reach, len(node) - 1) + 1):
            same = np.flatnonzero((start[step:] == start[:-step]) & (tree[step:] == tree[:-step]))
            x, y = node[same], node[same + step]
            yield pa.RecordBatch.from_pydict({"a": np.minimum(x, y), "b": np.maximum(x, y)})
        first = np.flatnonzero(np.concatenate(([True], (start[1:] != start[:-1]) | (tree[1:] != tree[:-1]))))
        members = np.diff(np.append(first, len(node)))
        crowded = members > forest.reach + 1
        crowded[[0, -1]] = True
        whole = np.unique(node[np.repeat(crowded, members)])
        yield pa.RecordBatch.from_pydict({"a": whole, "b": whole})

    grown = (classes.select("node", F.posexplode(orders("signature")).alias("tree", "order"))
             .repartitionByRange("tree", "order", "node").sortWithinPartitions("tree", "order", "node"))
    return grown.mapInArrow(close, "a long, b long").distinct()


def _weighed(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``alike``, the share of equal values in both signatures."""
    @F.arrow_udf("double")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(s.to_pylist()), "u2").reshape(len(s), -1) for s in (left, right))
        return pa.array((x == y).mean(axis=1) if len(x) else [], pa.float64())

    signed = classes.select("node", "signature")
    return (pairs.join(signed.toDF("a", "_x"), "a").join(signed.toDF("b", "_y"), "b")
            .withColumn("alike", alike("_x", "_y")).drop("_x", "_y"))


def _shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How often shingles occur in all ``texts``, by the leading bits of their hashes.

    Shingles that agree in these bits are counted together. The table has about 64 places a
    text, 2 ** 22 at most."""
    bits = min(22, max(16, (64 * texts.count()).bit_length()))

    def count(batches):
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for t in batch.column(0):
                np.add.at(total, shingles(t.as_py(), size) >> np.uint64(64 - bits), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": used, "n": total[used]})

    found = texts.select("_text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << bits, np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts


def _sharing_rare(texts: DataFrame, group: DataFrame | None, size: int, percent: int) -> DataFrame:
    """All pairs of ``texts`` in different components that can be similar enough.

    Each set is put in one common order, rare shingles first. The place of the first
    shingle that two sets share limits how many they can share, so only the leading
    shingles of each set are joined. Counts only decide how many pairs are looked at,
    never which links are found.
    """
    known = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, size))

    @F.arrow_udf("struct<n:bigint,leading:array<bigint>>")
    def leading(found: pa.Array) -> pa.Array:
        counts = known.value
        shift = np.uint64(65 - len(counts).bit_length())
        sizes, out = [], []
        for t in found:
            own = shingles(t.as_py(), size)
            sizes.append(len(own))
            out.append(own[np.lexsort((own, counts[own >> shift]))][:len(own) + 1 + -percent * len(own) // 100].view(np.int64))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(out, pa.list_(pa.int64()))], ["n", "leading"])

    sets = texts.select(F.col("_id").alias("node"), leading("_text").alias("_s"))
    if group is not None:
        sets = sets.join(group, "node", "left")
    else:
        sets = sets.withColumn("component", F.col("node"))
    placed = stored(sets.select("node", F.coalesce("component", "node").alias("component"), "_s.n",
                                F.posexplode("_s.leading").alias("place", "shingle")), "leading-shingles")
    largest = (placed.groupBy("shingle", "component").count().groupBy("shingle")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("several"))
               .where("several > 1").drop("several"))
    # What one set can still share from this place on; the smaller set of a pair needs enough of it for itself.
    shared = stored(placed.join(largest, "shingle").select(
        "shingle", "node", "component", "n", (F.col("n") - F.col("place")).alias("left"),
        (F.col("component") == F.col("largest")).alias("inner")), "shared-shingles")
    smaller = shared.where((100 + percent) * F.col("left") >= 2 * percent * F.col("n"))
    found = None
    # A shingle's largest component is never joined with itself.
    for x, y in ((smaller.where("not inner"), shared), (smaller.where("inner"), shared.where("not inner"))):
        x, y = x.alias("x"), y.alias("y")
        both = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                      & (F.col("x.n") <= F.col("y.n"))
                      & ((100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.n") + F.col("y.n"))))
        pairs = both.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        found = pairs if found is None else found.unionByName(pairs)
    return found.distinct()


def _marked(pairs: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Keeps rows whose ``_id`` may be an end of some of ``pairs``, and all that are.

    The ids set bits of a table by their hashes. It has eight bits an id, 2 ** 28 at most, so
    nearly all other rows are dropped where they are read, before any shuffle.
    """
    width = min(28, max(16, (16 * pairs.count()).bit_length()))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("_id"))
    slots = (ends.select(F.shiftrightunsigned(F.xxhash64("_id"), 64 - width).alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("slot"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("mask")).toArrow())
    table = np.zeros(1 << (width - 6), np.uint64)
    table[slots["slot"].to_numpy()] = slots["mask"].to_numpy().view(np.uint64)
    known = pairs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def is_marked(hashes: pa.Array) -> pa.Array:
        bit = hashes.to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - width)
        return pa.array((known.value[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1)

    return lambda rows: rows.where(is_marked(F.xxhash64("_id")))


def _whole_sets(texts: DataFrame, size: int) -> DataFrame:
    """Each text's whole shingle set, as bytes."""
    @F.arrow_udf("binary")
    def whole(found: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py(), size).tobytes() for t in found], pa.binary())

    return texts.select("_id", whole("_text").alias("set"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole ``sets`` are similar enough."""
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right, strict=True):
            x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    own = _marked(pairs)(sets)
    return (pairs.join(own.toDF("a", "_x"), "a").join(own.toDF("b", "_y"), "b")
            .where(similar("_x", "_y")).select("a", "b"))


def _linked(pairs: DataFrame, group: DataFrame | None, texts: DataFrame, size: int, percent: int) -> DataFrame | None:
    """``group``, the components found so far, with those of ``pairs`` that are similar enough.

    Texts are read once, for the sets of all documents in ``pairs``; the rounds use these."""
    open_ = stored(pairs, "candidates")
    if open_.isEmpty():
        return group
    sets = stored(_whole_sets(_marked(open_)(texts), size), "whole-sets")
    picked = 1
    while not open_.isEmpty():
        likeliest = F.max_by(F.struct("a", "b"), F.struct("alike", F.xxhash64("a", "b"))).alias("p")
        best = open_.groupBy("a").agg(likeliest).unionByName(open_.groupBy(F.col("b").alias("a")).agg(likeliest))
        chosen = open_.select("a", "b") if picked > 3 else best.select("p.*").distinct()
        chosen = stored(chosen, "chosen")
        found = stored(_confirmed(chosen, sets, percent), "confirmed")
        group = components(found if group is None else found.unionByName(group.toDF("a", "b")))
        rest = open_.join(chosen, ["a", "b"], "left_anti")
        for end in ("a", "b"):
            rest = rest.join(group.toDF(end, f"_{end}"), end, "left")
        open_ = stored(rest.where(F.coalesce("_a", "a") != F.coalesce("_b", "b")).drop("_a", "_b"), "candidates")
        picked += 1
    return group


def group_near_copies(docs: DataFrame, size: int = 4, percent: int = 80, forest: Forest = Forest(),
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row a document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when ``100 * shared >= percent * all`` of their shingles.
    ``component_id`` is the smallest id reachable over links, ``kept`` marks it. A text
    that is null, empty or without words has no shingle and links with nothing.
    Rows that repeat an id are judged each by its own text.

    Documents with equal sets are one node from the start. Candidates are compared in
    rounds, each node's likeliest first; pairs that earlier links already connect are
    never compared, so a large group costs about one comparison a member.
    """
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).cast("binary").alias("_text"))
    sets = stored(_sets(texts, size, forest), "shingle-sets")
    classes = (sets.where("n > 0").groupBy("print")
               .agg(F.min("_id").alias("node"), F.first("signature").alias("signature")))
    close = stored(_close(classes, forest), "close")
    likely = _weighed(close.where("a < b"), classes).where(F.col("alike") >= percent / 100 - 0.2)
    group = _linked(likely, None, texts, size, percent)
    alone = close.where("a = b")
    crowded = stored(_marked(alone)(texts).join(alone.select(F.col("a").alias("_id")), "_id"), "crowded")
    group = _linked(_weighed(_sharing_rare(crowded, group, size, percent), classes), group, texts, size, percent)
    found = classes.select("print", "node")
    if group is None:
        named = found.withColumn("component", F.col("node"))
    else:
        named = found.join(group, "node", "left")
    return (sets.join(named, "print", "left")
            .select(F.col("_id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("component", "node")).otherwise(F.col("_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
