"""Nearest vectors by inner product, with a permutation index.

A vector is described by its nearest pivots in order. Blocks of vectors hold an
inverted file: for each pivot, the vectors that list it and at which place. A
query ranks a block by the footrule distance between its own list and theirs,
and compares the original vectors of the best share of the block first. An inner
product is at most the product of both lengths: of the rest, only vectors long
enough to beat what was found are compared, so no nearer vector is missed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.running import hash_key


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> Column:
    """True for vectors with finite components only, not all of them zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray, dtype) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = np.asarray(rows.flatten()).astype(dtype, copy=False)
    return flat.reshape(len(rows), -1) if len(rows) else np.zeros((0, 0), dtype)


class PivotLists:
    """The inverted file of one block: which rows list a pivot, and at which place."""

    def __init__(self, lists: np.ndarray, pivots: int):
        self.rows, self.length = lists.shape
        order = np.argsort(lists, axis=None, kind="stable")
        self._row, self._place = order // self.length, (order % self.length).astype(np.int32)
        self._ends = np.searchsorted(lists.reshape(-1)[order], np.arange(pivots + 1))

    def by_footrule(self, own: np.ndarray) -> np.ndarray:
        """Rows by footrule distance to the list ``own``, ties in row order; a pivot
        missing from a list counts as standing right behind its end."""
        near = np.zeros(self.rows, np.int32)  # half of what the distance falls short of its maximum
        for place, pivot in enumerate(own):
            a, b = self._ends[pivot], self._ends[pivot + 1]
            near[self._row[a:b]] += self.length - np.maximum(self._place[a:b], place)
        return np.argsort(-near, kind="stable")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, pivots: int = 256, listed: int = 32,
            compared: float = 0.5, block_rows: int = 8192, vec_id: str = "vec_id", vector: str = "embedding",
            seed: int = 1) -> DataFrame:
    """The ``k`` nearest other vectors of every query: ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, nearest first and ties by smaller id.

    All usable rows are indexed (see :func:`usable_vectors`; others take no part, nor
    do vectors of another length than the commonest). ``pivots`` of them are drawn as
    pivots. ``compared`` is the share of a block, ``8 * k`` rows at least, whose
    original vectors a query is compared with before lengths rule out others. Blocks hold about ``block_rows`` rows
    by a hash of the id, so copies of one vector spread out. A repeated id is one vector.
    """
    clean = vectors.where(usable_vectors(vectors, vector) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    commonest = clean.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if commonest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean = clean.where(F.size("v") == commonest["width"])
    points = np.array([r["v"] for r in clean.orderBy(hash_key(seed, "id"), "id").limit(pivots).collect()])
    listed = min(listed, len(points))

    @F.arrow_udf("array<int>")
    def pivot_list(rows: pa.Array) -> pa.Array:
        near = np.argsort(-(_matrix(rows, np.float64) @ points.T), axis=1, kind="stable")[:, :listed]
        return pa.array(list(near.astype(np.int32)), pa.list_(pa.int32()))

    index = clean.withColumn("near", pivot_list("v"))
    size = clean.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("q")).first()
    blocks, parts = -(-size["n"] // block_rows), max(1, -(-size["q"] // block_rows))
    held = index.drop("asks").withColumn("block", hash_key(seed + 1, "id") % blocks).withColumn("part", _each(parts))
    asked = (index.where("asks").drop("asks").withColumn("part", hash_key(seed + 2, "id") % parts)
             .withColumn("block", _each(blocks)))
    kinds = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        if not block.num_rows or not queries.num_rows:
            return kinds.empty_table()
        ids, first = np.unique(block["id"].to_numpy(), return_index=True)
        x = _matrix(block["v"], np.float64)[first]
        lengths = np.linalg.norm(x, axis=1) * (1 + 1e-9)
        lists = PivotLists(_matrix(block["near"], np.int32)[first], len(points))
        most = max(8 * k, math.ceil(compared * len(ids)))
        found: list[tuple[np.ndarray, ...]] = []
        asking, once = np.unique(queries["id"].to_numpy(), return_index=True)
        for query, q, own in zip(asking, _matrix(queries["v"], np.float64)[once],
                                 _matrix(queries["near"], np.int32)[once], strict=True):
            rows = lists.by_footrule(own)
            rows = rows[ids[rows] != query]
            rows, rest = rows[:most], rows[most:]
            score = x[rows] @ q
            if len(rest):
                least = np.partition(score, len(score) - k)[len(score) - k]
                rest = rest[lengths[rest] * np.linalg.norm(q) >= least]
                rows, score = np.concatenate([rows, rest]), np.concatenate([score, x[rest] @ q])
            best = np.lexsort((ids[rows], -score))[:k] if len(rows) <= 4 * k else _top(score, ids[rows], k)
            found.append((np.full(len(best), query), ids[rows][best], score[best]))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], schema=kinds)

    nearby = (held.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
               .applyInArrow(search, "query_id long, vec_id long, score double"))
    best = nearby.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("best"))
    return (best.select("query_id", F.posexplode("best"))
            .select("query_id", (F.col("pos") + 1).cast("int").alias("rank"), "col.vec_id",
                    (-F.col("col.far")).alias("score")))


def _each(n: int) -> Column:
    """A row for each number from 0 to ``n - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _top(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest scores in order, ties by smaller id."""
    least = np.partition(score, len(score) - k)[len(score) - k]
    some = np.flatnonzero(score >= least)
    return some[np.lexsort((ids[some], -score[some]))[:k]]
