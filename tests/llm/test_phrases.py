"""Phrase mining against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tessera.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, n string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["new", "York", "city", "é", "of", "the", "ß x", "|a|", "rain\x85"]
    out = []
    for i in range(150):
        picked = [rng.choice(words) for _ in range(rng.randint(0, 60))]
        if i % 3 == 0:
            picked[5:5] = ["Los", "Angeles", "harbour", "lights", "again"][:rng.randint(2, 5)]
        marks = ["".join(rng.choices([" ", "\t ", "  ", ", ", "\n", ".", "\x0b"], [9, 1, 1, 1, 1, 1, 1])) for _ in picked]
        out.append((i, "".join(w + m for w, m in zip(picked, marks)), rng.choice(["en", "de", None, "und"]), "x"))
    return out + [(200, None, "en", None), (201, "", "en", None), (202, "a " * 3000, "de", None), out[0], out[0]]


def _expected(rows, support, longest, top):
    found, sizes = {}, Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                found.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in found.items():
        n, scored = sizes[lang], []
        frequent = {p: a for p, a in f.items() if a >= support}
        for p, a in frequent.items():
            inside = any(b >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
                         for q, b in frequent.items())
            if len(p) > 1 and not inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i, p.decode(), -a, left, right, n, -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("support, top, shard_words", [(5, 2000, 300), (12, 7, 10**6)])
def test_collocations_match_plain_counting(spark, rows, support, top, shard_words):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = collocations(docs, support=support, top=top, shard_words=shard_words)
    want = _expected(rows, support, 5, top)
    assert sorted(map(tuple, found.collect())) == want
    assert len(want) > 10


def test_nothing_frequent_and_nothing_at_all(spark):
    docs = spark.createDataFrame([(1, "one two", "en", None)], SCHEMA)
    assert collocations(docs).collect() == []
    assert collocations(docs.where("false")).collect() == []
