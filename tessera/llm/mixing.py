"""Mix sources to target weights, measured in words.

Every document gets a hash-random place inside its source. A source's budget of
words is then filled in that order, going through the source again where the
budget exceeds it, and cut exactly where the budget ends.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.running import hash_key, with_total_before
from tessera.llm.words import first_words, word_count

MAX_SOURCES = 100_000


def cycling_weights(sources: Sequence[str | None], cycle: Sequence[float] = (3, 1, 2)) -> list[float]:
    """Weights that repeat ``cycle`` over the sources in their given order."""
    return [float(cycle[i % len(cycle)]) for i in range(len(sources))]


def shared_targets(sizes: Sequence[int], weights: Sequence[float], total: float,
                   max_epochs: float) -> list[float]:
    """Share ``total`` by weight, no share above ``max_epochs`` times its size.

    What a full source can't take is shared again among the others, by weight,
    until no share is above its limit.
    """
    limits = [max_epochs * s for s in sizes]
    targets = [0.0] * len(sizes)
    open_ = [i for i, w in enumerate(weights) if w > 0]
    left = total
    while open_:
        per_weight = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * per_weight >= limits[i]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * per_weight
            break
        for i in full:
            targets[i] = float(limits[i])
            left -= limits[i]
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def plan_mix(docs: DataFrame, weigh: Callable[[Sequence[str | None]], Sequence[float]] = cycling_weights,
             share: float = 1.5, max_epochs: int = 2, seed: int = 1, doc_id: str = "doc_id",
             text: str = "text", source: str = "source") -> DataFrame:
    """Keep every column of ``docs`` and add what the mix takes of each document:

    ``size`` (words), ``source_size``, ``target`` (words wanted of its source) and
    ``taken`` (words taken, repeats counted). ``weigh`` gets the sources in code
    point order, null last. A null or empty text has size 0 and is never taken; a
    null source is a source of its own; repeated rows are documents of their own.
    Columns of ``docs`` with the names above are replaced. The table of sources is
    held on the driver: more than ``MAX_SOURCES`` of them raise an error.
    """
    sized = docs.withColumn("size", word_count(F.col(text)))
    found = (sized.groupBy(F.col(source).alias("s")).agg(F.sum("size").alias("n"))
             .limit(MAX_SOURCES + 1).collect())
    if len(found) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: give a coarser source column")
    found.sort(key=lambda r: (r["s"] is None, r["s"] or ""))
    sizes = [r["n"] for r in found]
    targets = shared_targets(sizes, weigh([r["s"] for r in found]), share * sum(sizes), max_epochs)
    table = docs.sparkSession.createDataFrame(
        [(i, r["s"], n, t) for i, (r, n, t) in enumerate(zip(found, sizes, targets, strict=True))],
        "_source int, _name string, source_size long, target double")
    placed = (sized.drop("source_size", "target", "taken")
              .join(F.broadcast(table), F.col(source).eqNullSafe(F.col("_name"))).drop("_name")
              .withColumn("_key", hash_key(seed, doc_id)))
    ordered = with_total_before(placed, "_source", "_key", [doc_id, "size"], "size", "_before")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - epochs * F.col("source_size") - F.col("_before")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return (ordered.withColumn("taken", (epochs * F.col("size") + last).cast("long"))
            .drop("_source", "_key", "_before"))


def take_mix(planned: DataFrame, text: str = "text") -> DataFrame:
    """The mixed documents themselves: one row for each time a document is taken.

    The document at the end of a budget comes with its first words only, as many
    as the budget has left. Documents of which nothing is taken are left out.
    """
    size, taken = F.col("size"), F.col("taken")
    times = F.when(size > 0, F.ceil(taken / size)).otherwise(F.lit(0)).cast("int")
    repeated = planned.where(taken > 0).withColumn("_time", F.explode(F.sequence(F.lit(1), times)))
    words = F.least(size, taken - (F.col("_time") - 1) * size)
    return (repeated.withColumn(text, F.when(words < size, first_words(F.col(text), words)).otherwise(F.col(text)))
            .drop("_time", "size", "source_size", "target", "taken"))
