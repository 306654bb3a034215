"""The manifest against a plain recursive version, on made-up records."""

from __future__ import annotations

import tracemalloc
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.manifest import BLOCK_LEAVES, build_manifest, climb, folded_root, missing_nodes, prove, record_digest

SCHEMA = "doc_id long, source string, text string, size string"


def _hash(parts):
    return sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(digests):
    """The root and each leaf's siblings, by hashing runs of 16 until one is left."""
    paths, owners = ["" for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, joined = [], []
        for first in range(0, len(digests), 16):
            run = digests[first:first + 16]
            for j in range(len(run)):
                for leaf in owners[first + j]:
                    paths[leaf] += "".join(run[:j] + run[j + 1:])
            above.append(_hash(run))
            joined.append(sum(owners[first:first + 16], []))
        digests, owners = above, joined
    return digests[0], paths


@pytest.fixture(scope="module")
def records():
    rows = [(i, "big", f"text {i}", "kept") for i in range(300)]
    rows += [(1000 + i, f"s{i}", None if i % 3 else "é", None) for i in range(20)]
    rows += [(2000, None, "", "x"), (2001, None, "lone", "x"), (None, "s1", None, None), (7, "big", "text 7", "kept")]
    return rows


def test_proofs_match_a_recursive_tree(spark, records):
    docs = spark.createDataFrame(records, SCHEMA).repartition(5)
    proved = prove(build_manifest(docs.withColumn("leaf", record_digest("doc_id", "source", "text")), "source", "doc_id"))
    groups = {}
    for i, source, text, _ in records:
        groups.setdefault(source, []).append((i is not None, i or 0, _hash(map(_field, (i, source, text)))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[s])]) for s in order]
    root, tops = _tree([subroot for subroot, _ in trees])
    want = []
    for s, (subroot, paths), top in zip(order, trees, tops):
        want += [(leaf, subroot, root, path + top) for (*_, leaf), path in zip(sorted(groups[s]), paths)]
    found = proved.withColumn("same", folded_root("leaf") == F.col("root")).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == sorted(want)
    assert all(r.same for r in found)


def test_a_changed_record_fails_alone(spark, records):
    docs = spark.createDataFrame(records, SCHEMA)
    manifest = build_manifest(docs.withColumn("leaf", record_digest("doc_id", "text")), "source", "doc_id")
    now = F.when(F.col("doc_id") == 12, F.lit("changed")).otherwise(F.col("text"))
    checked = prove(manifest).withColumn("good", folded_root(record_digest("doc_id", now)) == F.col("root"))
    assert [r.doc_id for r in checked.where("not good").collect()] == [12]


def test_some_leaves_are_proved_with_fetched_nodes(spark, records):
    docs = spark.createDataFrame(records, SCHEMA)
    manifest = build_manifest(docs.withColumn("leaf", record_digest("doc_id", "text")), "source", "doc_id")
    whole = {(r.doc_id, r.leaf): r.proof for r in prove(manifest).collect()}
    some = prove(manifest, manifest.leaves.where("doc_id % 50 = 3 or source is null")).collect()
    assert len(some) == 9
    assert all(r.proof == whole[r.doc_id, r.leaf] for r in some)


def test_one_record_and_none(spark):
    one = spark.createDataFrame([(1, None, None, None)], SCHEMA).withColumn("leaf", record_digest("doc_id", "text"))
    row = prove(build_manifest(one, "source", "doc_id")).first()
    assert row.proof == "" and row.root == row.subroot == row.leaf
    assert prove(build_manifest(one.where("false"), "source", "doc_id")).collect() == []


def test_a_block_of_proofs_is_small_in_a_large_tree():
    size, places = 1_000_000, np.arange(500_000, 500_000 + BLOCK_LEAVES)
    fetched = {(level, n): "0" * 64 for level, nodes in missing_nodes(places, size) for n in nodes.tolist()}
    tracemalloc.start()
    climb(dict.fromkeys(places.tolist(), "1" * 64), fetched, size)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20
