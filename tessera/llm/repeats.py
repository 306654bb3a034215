"""Remove passages that an earlier document already has.

Strings are named by prefix doubling: a name of length 2n combines the names of its
two halves. A string of ``length`` bytes is found through its anchors, the places
inside it whose half-length name is least, so equal strings have equal anchors and
only about one byte in fifteen is one. Two rounds over the cluster follow:

1. Anchors' names are gathered. Those that only one document has drop out, as
   no string around them can occur elsewhere.
2. The others come with the bytes around them, enough for every string that
   contains the anchor. Names of the full length then tell the first document.

Exact copies of a whole text are told by its hash and take no part in this: all of
a copy is in an earlier document. Texts travel in compressed blocks, and each round returns to a block only what
concerns it. No text, name or group has to fit into one task as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored

BLOCK_BYTES = 8 << 20
SEGMENT = 1 << 20
#: Anchors whose strings are named together: about 2 kB each while they are.
ANCHORS_AT_ONCE = 10_000
_LETTER = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    name = left * _A
    name += right
    name ^= name >> np.uint64(32)
    name *= _B
    name ^= name >> np.uint64(29)
    return name


def name_strings(letters: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for the string of ``length`` bytes at each place (last axis)."""
    names, size = _LETTER[letters], 1
    while size < length:
        step = min(size, length - size)
        names = _join(names[..., :-step], names[..., step:])
        size += step
    return names


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        values = best(values[:-step], values[step:])
        size += step
    return values


class Anchors:
    """Anchors of strings of ``length`` bytes in one text.

    ``place``, ``name`` and ``around`` (a name for the bytes on both sides that any
    string with this anchor can reach, and for where the text ends).
    """

    def __init__(self, text: bytes, length: int):
        self.half = length // 2 - 1
        self.reach = length - self.half
        found = [self._segment(text, at, length) for at in range(0, len(text) - length + 1, SEGMENT)]
        if not found:
            found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
        self.place, self.name, self.around = found[0] if len(found) == 1 else (
            np.concatenate(c) for c in zip(*found, strict=True))

    def _segment(self, text: bytes, at: int, length: int):
        """Anchors of the strings that start in one segment."""
        reach, half = self.reach, self.half
        end = min(len(text), at + SEGMENT + length - 1)
        before, after = min(at, reach), min(len(text) - end, reach)
        padded = np.zeros(end - at + 2 * reach, np.uint8)
        padded[reach - before:reach + end - at + after] = np.frombuffer(text, np.uint8)[at - before:end + after]
        names = name_strings(padded, half)
        inner = names[reach:reach + end - at - half + 1]
        least = _sliding(inner, reach + 1, np.minimum)
        edge = np.zeros(reach, np.uint64)
        place = np.flatnonzero(inner == _sliding(np.concatenate((edge, least, edge)), reach + 1, np.maximum))
        left, right = np.minimum(place + at, reach), np.minimum(len(text) - half - place - at, reach)
        return place + at, inner[place], _around(names, place, left, right, half, reach)


def _around(names: np.ndarray, place: np.ndarray, left: np.ndarray, right: np.ndarray, half: int,
            reach: int) -> np.ndarray:
    """A name for all that a string with this anchor can hold, and for how far the text goes."""
    around = (left * 64 + right).astype(np.uint64)
    for step in (*range(0, 2 * reach, half), 2 * reach):
        around = _join(around, names[place + step])
    return around


def _read_names(given: np.ndarray, half: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor's name and the one around it from the bytes themselves, one row an anchor."""
    own, out = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for i in range(0, len(given), ANCHORS_AT_ONCE):
        part = given[i:i + ANCHORS_AT_ONCE]
        names = name_strings(part[:, :-2], half)
        own.append(names[:, reach])
        place = np.arange(len(part)) * names.shape[1]
        out.append(_around(names.ravel(), place, part[:, -2].astype(np.int64), part[:, -1].astype(np.int64), half, reach))
    return np.concatenate(own), np.concatenate(out)


#: Stands for a missing document id, behind all others.
NO_ID = (1 << 63) - 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents packed into compressed blocks with a number of their own."""
    number, ids, texts, size = TaskContext.get().partitionId() << 33, [], [], 0

    def packed():
        return pa.RecordBatch.from_pydict({
            "block": [number], "bytes": [size], "ids": [np.array(ids, np.int64).tobytes()],
            "ends": [np.cumsum([len(t) for t in texts]).astype(np.int64).tobytes()],
            "data": [zstandard.ZstdCompressor(level=3).compress(b"".join(texts))]})

    for batch in batches:
        for i, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(i)
            texts.append(t.as_py() or b"")
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                yield packed()
                number, ids, texts, size = number + 1, [], [], 0
    if ids:
        yield packed()


def _documents(row: dict) -> Iterator[tuple[int, bytes]]:
    data = zstandard.ZstdDecompressor().decompress(row["data"]) if row["bytes"] else b""
    start = 0
    for i, end in zip(np.frombuffer(row["ids"], np.int64).tolist(), np.frombuffer(row["ends"], np.int64).tolist(), strict=True):
        yield i, data[start:end]
        start = end


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {n: batch.column(n)[i].as_py() for n in batch.schema.names}


def _dealt(block: int, key: np.ndarray, buckets: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """The columns' values (rows of bytes), cut by bucket of ``key``."""
    bucket = (key % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, start = np.unique(bucket[order], return_index=True)
    ends = [*start[1:], len(order)]
    sorted_ = {n: c[order] for n, c in columns.items()}
    out = {"bucket": used, "block": np.full(len(used), block, np.int64)}
    for n, c in sorted_.items():
        out[n] = pa.array([zstandard.compress(c[a:b].tobytes(), 3) for a, b in zip(start, ends, strict=True)], pa.binary())
    return pa.RecordBatch.from_pydict(out)


def _first_by(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and where each has its smallest document."""
    order = np.lexsort((doc, key))
    first = np.ones(len(key), bool)
    first[1:] = key[order][1:] != key[order][:-1]
    return key[order][first], order[first]


def _runs(keys: np.ndarray, least: int) -> Iterator[slice]:
    """Parts of sorted ``keys``, each with ``least`` of them or more; equal keys stay together."""
    end = 0
    while end < len(keys):
        start, end = end, int(np.searchsorted(keys, keys[min(end + least, len(keys)) - 1], "right"))
        yield slice(start, end)


def late_strings(name: np.ndarray, doc: np.ndarray, given: np.ndarray, length: int) -> np.ndarray:
    """For each anchor, a bit for each string around it that an earlier document has too.

    ``given`` are the bytes around the anchors, one row each, then how far their texts go to
    both sides. Equal strings have equal anchors at equal places, so anchors are compared name
    by name and place by place: memory beyond the input follows the most frequent name.
    """
    reach = length - (length // 2 - 1)
    found = np.zeros(len(name), np.int64)
    by_name = np.argsort(name, kind="stable")
    for run in _runs(name[by_name], ANCHORS_AT_ONCE):
        own = by_name[run]
        strings = np.concatenate([name_strings(given[own[i:i + ANCHORS_AT_ONCE], :-2], length)
                                  for i in range(0, len(own), ANCHORS_AT_ONCE)])
        for at in range(reach + 1):
            inside = np.flatnonzero((at >= reach - given[own, -2]) & (at <= given[own, -1]))
            string, owner = strings[inside, at], doc[own[inside]]
            kinds, least = _first_by(string, owner)
            late = owner > owner[least][np.searchsorted(kinds, string)]
            found[own[inside[late]]] |= 1 << at
    return found


def mark_repeats(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text",
                 with_text: bool = False) -> DataFrame:
    """One row a document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``.

    A byte is removed when a string of ``length`` bytes around it also starts in a
    document with a smaller id. Strings are judged on the given texts and never cross
    documents. Null and empty texts have no bytes; rows that repeat an id don't count
    as earlier than each other, and rows without an id come after all others. ``with_text`` adds ``text_hash`` (xxhash64 of the given
    text) and ``kept_text``, in which characters that lost a byte are left out.
    """
    spark = docs.sparkSession
    half = length // 2 - 1
    reach = length - half
    wide = length + reach
    blocks = stored(docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)), F.col(text).cast("binary")).mapInArrow(
        _blocks, "block long, bytes long, ids binary, ends binary, data binary"), "text-blocks")
    size = blocks.agg(F.sum("bytes")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // (48 << 20) + 1)

    def prints(batches):
        for row in _rows(batches):
            every = [(at, i, hashlib.sha256(t).digest()) for at, (i, t) in enumerate(_documents(row)) if len(t) >= length]
            at, ids, print_ = zip(*every, strict=True) if every else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([row["block"]] * len(at), pa.int64()), "at": pa.array(at, pa.int32()),
                "id": pa.array(ids, pa.int64()), "print": pa.array(print_, pa.binary())})

    def names(batches):
        for row in _rows(batches):
            each = [np.unique(Anchors(t, length).name) for _, t in _documents(row)]
            name, count = np.unique(np.concatenate(each), return_counts=True)
            name = np.sort(np.concatenate((name, name[count > 1])))  # twice: more than one document here
            if len(name):
                yield _dealt(row["block"], name, buckets, {"names": name.view(np.uint8).reshape(-1, 8)[:, :6]})

    def shared(group: pa.Table) -> pa.Table:
        each = [np.frombuffer(zstandard.decompress(b.as_py()), np.uint8).reshape(-1, 6) for b in group["names"]]
        wide_names = np.zeros((sum(map(len, each)), 8), np.uint8)
        np.concatenate(each, out=wide_names[:, :6])
        every = wide_names.view(np.uint64).ravel()
        order = np.argsort(every, kind="stable")
        same = every[order][1:] == every[order][:-1]
        keep = np.zeros(len(every), bool)
        keep[order[1:][same]] = keep[order[:-1][same]] = True
        out, start = [], 0
        for e in each:
            out.append(np.unique(every[start:start + len(e)][keep[start:start + len(e)]]).tobytes())
            start += len(e)
        return pa.table({"block": group["block"], "found": pa.array(out, pa.binary())})

    def contexts(batches):
        low = np.uint64((1 << 48) - 1)
        for row in _rows(batches):
            known = np.sort(np.frombuffer(b"".join(row["found"] or []), np.uint64))
            if not len(known):
                continue
            parts = []
            copies = set(row["copies"] or [])
            for position, (i, t) in enumerate(_documents(row)):
                if position in copies:
                    continue
                a = Anchors(t, length)
                at = np.minimum(np.searchsorted(known, a.name & low), len(known) - 1)
                here = np.flatnonzero(known[at] == a.name & low)
                if not len(here):
                    continue
                here = here[np.unique(a.around[here], return_index=True)[1]]
                place = a.place[here]
                padded = np.concatenate((np.zeros(reach, np.uint8), np.frombuffer(t, np.uint8), np.zeros(reach, np.uint8)))
                bytes_ = np.lib.stride_tricks.sliding_window_view(padded, wide)[place]
                ends = np.stack((np.minimum(place, reach), np.minimum(len(t) - half - place, reach)), axis=1)
                parts.append((a.name[here], a.around[here], np.full(len(here), i, np.int64),
                              np.concatenate((bytes_, ends.astype(np.uint8)), axis=1)))
            if parts:
                name, around, doc, given = (np.concatenate(c) for c in zip(*parts, strict=True))
                _, first = _first_by(around, doc)
                yield _dealt(row["block"], name[first], buckets, {"doc": doc[first], "given": given[first]})

    def earlier(group: pa.Table) -> pa.Table:
        docs_ = [zstandard.decompress(b.as_py()) for b in group["doc"]]
        doc = np.frombuffer(b"".join(docs_), np.int64)
        given = np.frombuffer(b"".join(zstandard.decompress(b.as_py()) for b in group["given"]), np.uint8).reshape(len(doc), -1)
        name, around = _read_names(given, half, reach)
        distinct, first = _first_by(around, doc)
        mask = np.where(doc > doc[first][np.searchsorted(distinct, around)], (1 << (reach + 1)) - 1, 0)
        sorted_names = np.sort(name[first])
        several = (np.searchsorted(sorted_names, name[first], "right") - np.searchsorted(sorted_names, name[first])) > 1
        open_ = first[several]
        if len(open_):
            found = late_strings(name[open_], doc[open_], given[open_], length)
            same = np.flatnonzero(mask == 0)
            position = np.searchsorted(around[open_], around[same])  # open_ is in order of around
            position = np.minimum(position, len(open_) - 1)
            hit = around[open_][position] == around[same]
            mask[same[hit]] = found[position[hit]]
        out, start = [], 0
        for n in docs_:
            end = start + len(n) // 8
            some = np.flatnonzero(mask[start:end]) + start
            out.append(np.stack((around[some], mask[some].astype(np.uint64)), axis=1).tobytes())
            start = end
        return pa.table({"block": group["block"], "found": pa.array(out, pa.binary())})

    def remove(batches):
        offset = np.arange(reach + 1)
        whole = (1 << (reach + 1)) - 1
        for row in _rows(batches):
            told = np.frombuffer(b"".join(row["found"] or []), np.uint64).reshape(-1, 2)
            told = told[np.argsort(told[:, 0])]
            texts, copies = list(_documents(row)), set(row["copies"] or [])
            anchors = [Anchors(b"" if at in copies else t, length) for at, (_, t) in enumerate(texts)]
            around = np.concatenate([a.around for a in anchors])
            doc = np.repeat([i for i, _ in texts], [len(a.place) for a in anchors])
            distinct, first = _first_by(around, doc)
            mask = np.where(doc > doc[first][np.searchsorted(distinct, around)], whole, 0) if len(doc) else doc
            if len(told):
                at = np.minimum(np.searchsorted(told[:, 0], around), len(told) - 1)
                mask = np.where((mask == 0) & (told[at, 0] == around), told[at, 1].astype(np.int64), mask)
            rows, start = [], 0
            for position, ((i, t), a) in enumerate(zip(texts, anchors, strict=True)):
                own = mask[start:start + len(a.place)]
                start += len(a.place)
                change = np.zeros(len(t) + 1, np.int32)
                some = np.flatnonzero(own)
                if len(some):
                    begin = (a.place[some, None] - reach + offset)[(own[some, None] >> offset) & 1 == 1]
                    begin = np.unique(begin[(begin >= 0) & (begin + length <= len(t))])
                    change[begin] += 1
                    np.subtract.at(change, begin + length, 1)
                gone = np.cumsum(change[:-1]) > 0 if position not in copies else np.ones(len(t), bool)
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(t, np.uint8)[~gone].tobytes() if spans else t
                rows.append((i, len(t), len(t) - len(kept), spans, hashlib.sha256(kept).hexdigest(),
                             *[t, _whole_characters(t, gone)] * with_text))
            kinds = [pa.int64()] * 4 + [pa.string()] + [pa.binary(), pa.string()] * with_text
            fields = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *["given", "kept_text"] * with_text]
            for s in range(0, len(rows), 1000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[c] for r in rows[s:s + 1000]], k) for c, k in enumerate(kinds)], fields)

    one = "block long, found binary"
    printed = blocks.mapInArrow(prints, "block long, at int, id long, print binary")
    first = printed.groupBy("print").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = stored(printed.join(first, "print").where("id > first").groupBy("block")
                    .agg(F.collect_list("at").alias("copies")), "copies")
    told = (blocks.mapInArrow(names, "bucket long, block long, names binary")
            .groupBy("bucket").applyInArrow(shared, one))
    asked = (blocks.join(told.groupBy("block").agg(F.collect_list("found").alias("found")), "block")
             .join(copies, "block", "left").mapInArrow(contexts, "bucket long, block long, doc binary, given binary"))
    answers = asked.groupBy("bucket").applyInArrow(earlier, one).groupBy("block").agg(F.collect_list("found").alias("found"))
    extra = ", given binary, kept_text string" if with_text else ""
    out = blocks.join(answers, "block", "left").join(copies, "block", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + extra)
    out = out.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
    return out.withColumn("text_hash", F.xxhash64(F.col("given").cast("string"))).drop("given") if with_text else out


def _whole_characters(text: bytes, gone: np.ndarray) -> str:
    """What is left of a text without the characters that lost a byte."""
    if not gone.any():
        return text.decode("utf-8", "replace")
    letters = np.frombuffer(text, np.uint8)
    character = np.cumsum((letters & 0xC0) != 0x80)
    broken = np.zeros(character[-1] + 1, bool)
    broken[character[gone]] = True
    return letters[~broken[character]].tobytes().decode("utf-8", "replace")
