"""A tamper-evident manifest of a table: one hash tree per group, and one over the groups.

Every record is a leaf. Inside a group, leaves lie in order and every ``FAN_OUT``
consecutive nodes become the hash of their digests, level by level, until one node is
left; the groups' last nodes are hashed together in the same way. Whoever holds the
root can check any record with its proof alone: the digests beside its path.

Proofs are made for whole blocks of neighbouring leaves. A block first works out which
nodes it can't derive from its own leaves, fetches just these, derives all nodes that
its leaves share once, and then writes out a proof for each leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.llm.stored import stored
from tessera.operators.ranking import with_position

FAN_OUT = 16
DIGEST_CHARS = 64
#: Leaves proved together. A task holds their proofs several times over: as text, as a column and
#: on its way to the next step. Each is about 5 kB.
BLOCK_LEAVES = 1024
#: The tree over the groups, whose leaves are the groups' last nodes.
TOP = -1


def record_digest(*fields: Column | str) -> Column:
    """Hex SHA-256 of a record. Each field is written with its length in bytes before it
    and a null as ``-``, so that different records never read the same."""
    def written(field: Column | str) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(written, fields)), 256)


@dataclass(frozen=True)
class Manifest:
    """``leaves``: the given rows with ``tree`` (number of their group), ``trees``, ``place``
    in it (from 0) and ``size`` (its leaves). ``nodes``: ``tree``, ``level``, ``node``, ``digest``."""

    leaves: DataFrame
    nodes: DataFrame


def _parents(layer: DataFrame) -> DataFrame:
    """The layer above: a node for each run of ``FAN_OUT`` nodes, none for finished trees."""
    run = F.array_sort(F.collect_list(F.struct("node", "digest")))
    return (layer.where("size > 1").groupBy("tree", F.expr(f"node div {FAN_OUT}").alias("above"))
            .agg(F.sha2(F.array_join(F.transform(run, lambda n: n["digest"]), ""), 256).alias("digest"),
                 F.expr(f"(max(size) + {FAN_OUT - 1}) div {FAN_OUT}").alias("size"))
            .withColumnRenamed("above", "node"))


def _layers(leaves: DataFrame) -> list[DataFrame]:
    layers = [leaves]
    while not layers[-1].where("size > 1").isEmpty():
        layers.append(stored(_parents(layers[-1]), "manifest-nodes"))
    return layers


def _numbered(layers: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        layer.select("tree", F.lit(level).alias("level"), "node", "digest") for level, layer in enumerate(layers)])


def build_manifest(records: DataFrame, group: str, order: str, digest: str = "leaf") -> Manifest:
    """Hash trees over ``records``, whose ``digest`` comes from :func:`record_digest`.

    Groups go by value with null first, the leaves of a group by ``order``, null first;
    records equal in both go by digest. Other columns are kept, but those named
    ``tree``, ``trees``, ``place``, ``size`` or ``position`` are replaced. Keep only
    small ones: all rows are sorted. An empty table has no nodes.

    A group may hold any share of all rows: places come from a range sort, and a node
    never needs more than ``FAN_OUT`` rows together.
    """
    given = stored(records.drop("tree", "trees", "place", "size", "position"), "manifest-leaves")
    placed = with_position(given, [group, order, digest]).withColumn("position", F.col("position") - 1)
    groups = placed.groupBy(F.col(group).alias("_group")).agg(
        F.min("position").alias("_first"), F.count(F.lit(1)).alias("size"))
    trees = with_position(groups, ["_first"], "tree").withColumn("tree", F.col("tree") - 1)
    leaves = stored(placed.join(trees, F.col(group).eqNullSafe(F.col("_group")))
                    .withColumn("place", F.col("position") - F.col("_first"))
                    .withColumn("trees", F.lit(trees.count())).drop("_group", "_first"), "manifest-places")
    layers = _layers(leaves.select("tree", F.col("place").alias("node"), F.col(digest).alias("digest"), "size"))
    roots = reduce(DataFrame.unionByName, [layer.where("size = 1") for layer in layers])
    top = _layers(roots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("node"), "digest",
                               F.lit(trees.count()).alias("size")))
    return Manifest(leaves, _numbered(layers).unionByName(_numbered(top)))


def missing_nodes(places: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each level, the nodes that the leaves at ``places`` need and can't derive."""
    known, level = np.unique(places), 0
    while size > 1:
        runs = np.unique(known // FAN_OUT)
        members = (runs[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        yield level, np.setdiff1d(members[members < size], known, assume_unique=True)
        known, size, level = runs, -(-size // FAN_OUT), level + 1


def _missing_of_block(leaves: pd.DataFrame) -> pd.DataFrame:
    found = []
    for tree, own in leaves.groupby("tree"):
        found += [(tree, level, nodes) for level, nodes in missing_nodes(own["place"].to_numpy(), own["size"].iat[0])]
    found += [(TOP, level, nodes) for level, nodes in
              missing_nodes(leaves["tree"].to_numpy(), leaves["trees"].iat[0])]
    wanted = pd.DataFrame([(t, level, n) for t, level, nodes in found for n in nodes.tolist()],
                          columns=["tree", "level", "node"])
    return wanted.assign(block=leaves["block"].iat[0])[["block", "tree", "level", "node"]]


def climb(leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> tuple[str, dict[int, str]]:
    """The root over ``leaves`` (digests by place) and for each the digests beside its path,
    joined from the leaf's level upwards. ``fetched`` holds other nodes by level and number."""
    beside, known, level = [], leaves, 0
    while size > 1:
        siblings, parents = {}, {}
        for run in {node // FAN_OUT for node in known}:
            nodes = range(run * FAN_OUT, min((run + 1) * FAN_OUT, size))
            digests = "".join(known[n] if n in known else fetched[level, n] for n in nodes)
            parents[run] = sha256(digests.encode()).hexdigest()
            for i, node in enumerate(nodes):
                if node in known:
                    siblings[node] = digests[:i * DIGEST_CHARS] + digests[(i + 1) * DIGEST_CHARS:]
        beside.append(siblings)
        known, size, level = parents, -(-size // FAN_OUT), level + 1
    above = dict.fromkeys(known, "")
    for siblings in reversed(beside):
        above = {node: own + above[node // FAN_OUT] for node, own in siblings.items()}
    return known[0], above


def _nodes_by_tree(nodes: pa.Table) -> dict[int, dict[tuple[int, int], str]]:
    found: dict[int, dict[tuple[int, int], str]] = {}
    for tree, level, node, digest in zip(*(nodes[c].to_pylist() for c in ("tree", "level", "node", "digest"))):
        found.setdefault(tree, {})[level, node] = digest
    return found


def prove(manifest: Manifest, leaves: DataFrame | None = None, digest: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to the manifest's leaves, or to some of them.

    ``proof`` is the text of all digests beside the leaf's path, left to right and level by
    level, first up to its group's root and then to the common one; empty for a lone record.
    """
    wanted = manifest.leaves if leaves is None else leaves
    blocks = wanted.drop("subroot", "root", "proof").withColumn("block", F.expr(f"position div {BLOCK_LEAVES}"))
    missing = (blocks.select("block", "tree", "place", "size", "trees").groupBy("block")
               .applyInPandas(_missing_of_block, "block long, tree long, level int, node long"))
    fetched = missing.join(manifest.nodes, ["tree", "level", "node"])

    def expand(own: pa.Table, nodes: pa.Table) -> pa.Table:
        outside = _nodes_by_tree(nodes)
        groups: dict[int, dict[int, str]] = {}
        sizes = dict(zip(own["tree"].to_pylist(), own["size"].to_pylist()))
        rows = list(zip(own["tree"].to_pylist(), own["place"].to_pylist(), own[digest].to_pylist()))
        for tree, place, leaf in rows:
            groups.setdefault(tree, {})[place] = leaf
        climbed = {t: climb(known, outside.get(t, {}), sizes[t]) for t, known in groups.items()}
        root, above = climb({t: subroot for t, (subroot, _) in climbed.items()}, outside.get(TOP, {}),
                            own["trees"][0].as_py()) if rows else ("", {})
        return (own.append_column("subroot", pa.array([climbed[t][0] for t, _, _ in rows], pa.string()))
                .append_column("root", pa.array([root] * len(rows), pa.string()))
                .append_column("proof", pa.array([climbed[t][1][p] + above[t] for t, p, _ in rows], pa.string())))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in blocks.dtypes)
    return (blocks.groupBy("block").cogroup(fetched.groupBy("block"))
            .applyInArrow(expand, f"{schema}, subroot string, root string, proof string").drop("block"))


def fold(digest: str, proof: str, place: int, size: int, tree: int, trees: int) -> str:
    """The root that follows from one leaf and its proof."""
    at = 0
    for node, count in ((place, size), (tree, trees)):
        while count > 1:
            before = at + node % FAN_OUT * DIGEST_CHARS
            end = at + (min(FAN_OUT, count - node // FAN_OUT * FAN_OUT) - 1) * DIGEST_CHARS
            digest = sha256((proof[at:before] + digest + proof[before:end]).encode()).hexdigest()
            at, node, count = end, node // FAN_OUT, -(-count // FAN_OUT)
    return digest


@F.arrow_udf(StringType())
def _folded(digest: pa.Array, proof: pa.Array, place: pa.Array, size: pa.Array, tree: pa.Array,
            trees: pa.Array) -> pa.Array:
    # Row by row, as the proofs of a whole batch take many times the room of its other columns.
    rows = zip(digest, proof, place, size, tree, trees)
    return pa.array([fold(*(value.as_py() for value in row)) for row in rows], pa.string())


def folded_root(digest: Column | str) -> Column:
    """The root recomputed from a record's ``digest`` as it is now and the row's proof.
    It equals ``root`` only if the record is unchanged."""
    return _folded(digest, "proof", "place", "size", "tree", "trees")
