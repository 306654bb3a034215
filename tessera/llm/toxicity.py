"""Toxicity of documents: a linear classifier over hashed character n-grams.

Each n-gram's presence is scaled by its naive Bayes log-count ratio (how much
likelier it is in toxic documents), and logistic regression weighs the scaled
features. The model is one table of numbers, whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.running import hash_key

_MIXER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Grams:
    """Which n-grams are features, and into how many (2**bits) they are hashed."""

    sizes: tuple[int, ...] = (4, 5, 6)
    bits: int = 20

    def of(self, text: bytes | None) -> np.ndarray:
        """The distinct features of a text; white space counts as blanks."""
        chars = np.frombuffer(b" " + b" ".join((text or b"").lower().split()) + b" ", np.uint8).astype(np.uint64)
        found = []
        for n in self.sizes:
            if len(chars) < n:
                continue
            code = np.full(len(chars) - n + 1, n, np.uint64)
            for i in range(n):
                code = (code << np.uint64(8)) | chars[i:len(chars) - n + 1 + i]
            code ^= code >> np.uint64(29)
            found.append((code * _MIXER) >> np.uint64(64 - self.bits))
        if not found:
            return np.zeros(0, np.int32)
        present = np.sort(np.concatenate(found).astype(np.int32))
        return present[np.concatenate(([True], present[1:] != present[:-1]))]


@dataclass(frozen=True)
class ToxicityModel:
    grams: Grams
    weights: np.ndarray
    intercept: float

    def score(self, text: bytes | None) -> float:
        z = self.intercept + float(self.weights[self.grams.of(text)].sum(dtype=np.float64))
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def fit_linear(features: list[np.ndarray], label: np.ndarray, weight: np.ndarray, grams: Grams,
               smoothing: float = 1.0, rate: float = 0.3, epochs: int = 8, seed: int = 1) -> ToxicityModel:
    """Fit on documents given by their features; ``weight`` tells how many documents
    of the corpus each stands for. Without both labels all scores are the mean."""
    width = 1 << grams.bits
    weight = weight / weight.mean() if len(weight) else weight
    base = float((label * weight).mean()) if len(label) else 0.5
    intercept = float(np.log((base + 1e-6) / (1 - base + 1e-6)))
    if not 0 < base < 1:
        return ToxicityModel(grams, np.zeros(width, np.float32), intercept)
    counts = [np.full(width, smoothing), np.full(width, smoothing)]
    for f, y in zip(features, label, strict=True):
        counts[int(y)][f] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    w, squares, bias_squares = np.zeros(width), np.ones(width), 1.0
    order = np.random.default_rng(seed)
    for _ in range(epochs):  # each coordinate's steps shrink with its own past gradients
        for i in order.permutation(len(features)):
            f = features[i]
            x = ratio[f]
            error = weight[i] * (1 / (1 + np.exp(-np.clip(x @ w[f] + intercept, -500, 500))) - label[i])
            step = error * x
            squares[f] += step * step
            w[f] -= rate / np.sqrt(len(f) + 1) * step / np.sqrt(squares[f])
            bias_squares += error * error
            intercept -= rate * error / np.sqrt(bias_squares)
    return ToxicityModel(grams, (w * ratio).astype(np.float32), float(intercept))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 1500, grams: Grams = Grams(bits=19),
                 doc_id: str = "doc_id", text: str = "text", label: str = "toxic", seed: int = 1) -> ToxicityModel:
    """Fit on at most ``per_label`` documents of each label, drawn by a hash of their id.

    ``labels`` has one row a document with ``label`` 0 or 1; null ids or labels and
    ids that ``docs`` lacks are passed over, and repeated rows count once. Only the drawn documents'
    features travel, to one task that returns the finished table of weights.
    """
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1)).select(doc_id, label).distinct()
    totals = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    drawn = None
    for value in totals:
        some = known.where(F.col(label) == value).orderBy(hash_key(seed, doc_id), doc_id).limit(per_label)
        drawn = some if drawn is None else drawn.unionByName(some)
    if drawn is None:
        return fit_linear([], np.zeros(0), np.zeros(0), grams)

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([grams.of(t.as_py()) for t in texts], pa.list_(pa.int32()))

    def fit(batches):
        found, y = [], []
        for batch in batches:
            found += [np.asarray(f.values) for f in batch.column("_features")]
            y += batch.column("_label").to_pylist()
        y = np.array(y, dtype=np.int64)
        have = np.bincount(y, minlength=2)
        weight = np.array([totals[v] / have[v] for v in y]) if len(y) else np.zeros(0)
        model = fit_linear(found, y, weight, grams)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "intercept": [model.intercept]})

    chosen = (docs.join(F.broadcast(drawn.withColumnRenamed(label, "_label")), doc_id)
              .select(doc_id, "_label", features(F.col(text).cast("binary")).alias("_features"))
              .dropDuplicates([doc_id]).repartition(1).sortWithinPartitions(doc_id).drop(doc_id))
    row = chosen.mapInArrow(fit, "weights binary, intercept double").first()
    return ToxicityModel(grams, np.frombuffer(row["weights"], np.float32), row["intercept"])


def toxicity_score(docs: DataFrame, model: ToxicityModel, text: Column | str = "text") -> Column:
    """Score of a text, 0 to 1; null and empty texts get the model's score for no text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([sent.value.score(t.as_py()) for t in texts], pa.float64())

    return score((F.col(text) if isinstance(text, str) else text).cast("binary"))
