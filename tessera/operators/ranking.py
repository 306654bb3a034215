"""Exact positions, exact-size splits and contiguous folds without a single-task window.

An unpartitioned ``row_number()`` sends every row to one task. For positions in
an arbitrary order, the rows are range-partitioned and sorted by Spark,
checkpointed to the shared folder (so the two passes below see identical
partitions even after an executor is lost), each partition's size is counted,
and the running offsets - one number per partition, a bound fixed by the
partition count rather than the data - are broadcast back.

Exact-size draws need no order at all: the k-th smallest keyed hash is found by
counting rows per hash range, and rows are flagged by comparing with it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.keyed import keyed_hash
from tessera.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order``, which must be total
    (end it with a unique key) for positions to be reproducible."""
    spark = df.sparkSession
    shared_dir(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = (ordered.withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS)))
    sizes = sorted((r["_part"], r["n"]) for r in
                   tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for part, n in sizes:
        offsets.append((part, running))
        running += n
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    return (tagged.join(F.broadcast(offset_df), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
            .drop("_part", "_local", "_offset"))


def ceil_share(share: float, n: int) -> int:
    """ceil(share * n) computed exactly (0.2 * 400 is 80, never 81)."""
    return math.ceil(Fraction(str(share)) * n)


def round_share(share: float, n: int) -> int:
    """share * n rounded to the nearest integer, halves to even, computed exactly."""
    return round(Fraction(str(share)) * n)


HASH_SPACE = 1 << 32
RANGE_BUCKETS = 4096
FINAL_ROWS = 100_000


def kth_by_hash(df: DataFrame, k: int, hash_col: str, key: str) -> tuple[int, object]:
    """The (hash, key) of the k-th row (1-based) in order of (hash, key).

    The hash is uniform, so the range holding the k-th row is narrowed by
    counting rows per sub-range (one aggregate pass, at most RANGE_BUCKETS rows
    to the driver, no shuffle of the rows themselves) until it holds few rows;
    only those are ordered. Integer ranges keep bucket edges exact.
    """
    lo, hi, need = 0, HASH_SPACE, k
    h = F.col(hash_col)
    while True:
        inside = df.where((h >= F.lit(lo)) & (h < F.lit(hi)))
        width = -(-(hi - lo) // RANGE_BUCKETS)
        counts = sorted((r["b"], r["n"]) for r in inside.groupBy(
            F.floor((h - F.lit(lo)) / F.lit(width)).alias("b")).agg(F.count(F.lit(1)).alias("n")).collect())
        for b, n in counts:
            if need <= n:
                break
            need -= n
        lo, hi = lo + b * width, min(hi, lo + (b + 1) * width)
        if n <= FINAL_ROWS or width == 1:
            break
    row = (df.where((h >= F.lit(lo)) & (h < F.lit(hi))).select(hash_col, key)
           .orderBy(hash_col, key).offset(need - 1).limit(1).first())
    return row[0], row[1]


def draw_head(df: DataFrame, k: int, key: str, seed: int, name: str, n: int | None = None) -> DataFrame:
    """Flag the ``k`` rows first in order of (u, key), u keyed on ``seed``:
    every row at or before the k-th (hash, key) pair."""
    n = df.count() if n is None else n
    if k <= 0 or k >= n:
        return df.withColumn(name, F.lit(k > 0))
    staged = df.withColumn("_h", keyed_hash(seed, key))
    h_k, key_k = kth_by_hash(staged, k, "_h", key)
    h = F.col("_h")
    head = (h < F.lit(h_k)) | ((h == F.lit(h_k)) & (F.col(key) <= F.lit(key_k)))
    return staged.withColumn(name, head).drop("_h")


def split_by_draw(df: DataFrame, share: float, key: str, seed: int, name: str = "split",
                  first: str = "test", rest: str = "train") -> DataFrame:
    """Label the first ceil(share * n) rows in order of (u, key) ``first``, the rest ``rest``."""
    n = df.count()
    flagged = draw_head(df, ceil_share(share, n), key, seed, "_head", n)
    return flagged.withColumn(name, F.when(F.col("_head"), F.lit(first)).otherwise(F.lit(rest))).drop("_head")


def split_three_way(df: DataFrame, test_share: float, val_share: float, key: str,
                    seeds: tuple[int, int], name: str = "split") -> DataFrame:
    """Test first (ceil(test_share n) by the first draw), then validation
    (ceil(val_share m) of the remaining m rows by the second draw), rest train."""
    first = split_by_draw(df, test_share, key, seeds[0], "_s1", "test", "rest")
    test = first.where(F.col("_s1") == "test").drop("_s1").withColumn(name, F.lit("test"))
    rest = first.where(F.col("_s1") == "rest").drop("_s1")
    second = split_by_draw(rest, val_share, key, seeds[1], name, "validation", "train")
    return second.unionByName(test)


def sample_exact(df: DataFrame, frac: float, key: str, seed: int, name: str = "in_sample") -> DataFrame:
    """Flag an exact-size sample: round-half-even(frac n) rows first by (u, key)."""
    n = df.count()
    return draw_head(df, round_share(frac, n), key, seed, name, n)


def fold_of_position(position: Column, n: int, k: int) -> Column:
    """Fold 0..k-1 of a 1-based position: contiguous, the first n mod k folds one larger."""
    q, r = divmod(n, k)
    big = r * (q + 1)
    pos0 = position - F.lit(1)
    small = F.lit(r) + (pos0 - F.lit(big)) / F.lit(max(q, 1))
    return F.when(pos0 < F.lit(big), F.floor(pos0 / F.lit(q + 1))).otherwise(F.floor(small)).cast("int")


def values_at_positions(df: DataFrame, col: str, positions: Sequence[int]) -> dict[int, int]:
    """Values of an integer column at the given 1-based positions of its sorted
    order, all found together: each pass counts rows per sub-range of every
    still-open range (at most RANGE_BUCKETS rows per range reach the driver),
    and ranges shrink until few rows remain, which are then ordered."""
    c = F.col(col)
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    open_ = {p: (lo, hi + 1, p) for p in positions}
    found: dict[int, int] = {}
    while open_:
        ranges = sorted({(a, b) for a, b, _ in open_.values()})
        widths = {r: -(-(r[1] - r[0]) // RANGE_BUCKETS) for r in ranges}
        rid = None
        for i, (a, b) in enumerate(ranges):
            test = (c >= F.lit(a)) & (c < F.lit(b))
            rid = F.when(test, F.lit(i)) if rid is None else rid.when(test, F.lit(i))
        bucket = None
        for i, (a, b) in enumerate(ranges):
            expr = F.floor((c - F.lit(a)) / F.lit(widths[(a, b)]))
            bucket = F.when(F.col("_r") == i, expr) if bucket is None else bucket.when(F.col("_r") == i, expr)
        counted = (df.select(rid.alias("_r"), c).where(F.col("_r").isNotNull()).withColumn("_b", bucket)
                   .groupBy("_r", "_b").agg(F.count(F.lit(1)).alias("n")).collect())
        hist: dict[int, list[tuple[int, int]]] = {}
        for row in counted:
            hist.setdefault(row["_r"], []).append((row["_b"], row["n"]))
        for p, (a, b, need) in list(open_.items()):
            i = ranges.index((a, b))
            w = widths[(a, b)]
            for bk, n in sorted(hist.get(i, [])):
                if need <= n:
                    break
                need -= n
            na, nb = a + bk * w, min(b, a + (bk + 1) * w)
            if n <= FINAL_ROWS or w == 1:
                row = (df.where((c >= F.lit(na)) & (c < F.lit(nb))).select(col).orderBy(col)
                       .offset(need - 1).limit(1).first())
                found[p] = row[0]
                del open_[p]
            else:
                open_[p] = (na, nb, need)
    return found


def fold_starts(n: int, k: int) -> list[int]:
    """1-based first position of folds 1..k-1 (the first n mod k folds one larger)."""
    q, r = divmod(n, k)
    return [f * q + min(f, r) + 1 for f in range(1, k)]


def assign_folds(df: DataFrame, k: int, order: Sequence[Column | str], name: str = "fold",
                 unique_key: bool = True) -> DataFrame:
    """Contiguous, unshuffled folds in ``order``.

    For a single unique integer key the k-1 boundary keys are selected by range
    counting and each row's fold is a comparison with them - no sort of the rows.
    Other orders fall back to exact positions.
    """
    n = df.count()
    single = len(order) == 1 and isinstance(order[0], str)
    if unique_key and single and dict(df.dtypes).get(order[0]) in ("bigint", "int", "smallint", "tinyint") and n >= k:
        col = order[0]
        starts = fold_starts(n, k)
        bounds = values_at_positions(df, col, starts)
        fold = F.lit(0)
        for p in starts:
            fold = fold + (F.col(col) >= F.lit(bounds[p])).cast("int")
        return df.withColumn(name, fold.cast("int"))
    ranked = with_position(df, order, "_pos")
    return ranked.withColumn(name, fold_of_position(F.col("_pos"), n, k)).drop("_pos")


def inner_fold_of_position(position: Column, n: int, outer_k: int, outer: int, inner_k: int) -> Column:
    """Inner fold (contiguous, in the same order) of a row inside the training
    set of outer fold ``outer``; NULL for rows of that outer fold. Outer folds
    are contiguous, so the inner position is the global one shifted past them."""
    q, r = divmod(n, outer_k)
    start = outer * q + min(outer, r)
    size = q + (1 if outer < r else 0)
    pos0 = position - F.lit(1)
    in_outer = (pos0 >= F.lit(start)) & (pos0 < F.lit(start + size))
    inner_pos = F.when(pos0 < F.lit(start), position).otherwise(position - F.lit(size))
    return F.when(~in_outer, fold_of_position(inner_pos, n - size, inner_k))


def fold_by_bounds(col: str, bounds: Sequence) -> Column:
    """Fold number of a key given the first key of each later fold."""
    fold = F.lit(0)
    for b in bounds:
        fold = fold + (F.col(col) >= F.lit(b)).cast("int")
    return fold.cast("int")


def nested_bounds(df: DataFrame, col: str, outer_k: int, inner_k: int) -> tuple[list, dict[int, list]]:
    """Boundary keys of contiguous outer folds and, inside each outer training
    set, of contiguous inner folds - all global order statistics of the unique
    integer key ``col``, selected together in one range-counting search."""
    n = df.count()
    outer_starts = fold_starts(n, outer_k)
    q, r = divmod(n, outer_k)
    wanted = set(outer_starts)
    inner_global: dict[int, list[int]] = {}
    for o in range(outer_k):
        start0, size = o * q + min(o, r), q + (1 if o < r else 0)
        inner_global[o] = [j if j <= start0 else j + size for j in fold_starts(n - size, inner_k)]
        wanted.update(inner_global[o])
    values = values_at_positions(df, col, sorted(wanted))
    return [values[p] for p in outer_starts], {o: [values[p] for p in ps] for o, ps in inner_global.items()}
