"""The corpus operators against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import licences, line_rules, mixing, near_copies, neighbours, packing, repeats, toxicity, url_rules
from tessera.llm.jobs import URL_RULES, held_out, tokenizer_file
from tessera.llm.language import score_texts
from tessera.llm.links import components

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def _prose(rng: random.Random, n: int) -> str:
    syllables = ["tho", "ner", "wan", "li", "mo", "ka", "res", "ti", "on", "el"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Texts made up for the test: copies, near-copies, shared passages, none, blanks, a long one."""
    rng = random.Random(3)
    out = [(i, _prose(rng, rng.randint(5, 120))) for i in range(40)]
    words = out[5][1].split()
    out += [(50, out[3][1]), (51, out[3][1]), (52, " ".join(words[:-1] + ["changed."])),
            (53, "é" * 30 + out[7][1][:80] + "ß"), (54, None), (55, ""), (56, " \n\t"), (57, "One two"),
            (58, "one TWO"), (59, "the " * 300), (60, "the " * 400), (61, _prose(rng, 9000)), (61, None), (3, out[3][1])]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}", "kept") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _rows(df, *names):
    return sorted(tuple(r) for r in df.select(*names).collect())


def test_mix_meets_targets(docs):
    planned = mixing.plan_mix(docs)
    rows = planned.collect()
    by_source = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        total = by_source.setdefault(r.source, [r.target, 0])
        total[1] += r.taken
    assert all(abs(t - taken) <= 1 for t, taken in by_source.values())
    mixed = mixing.take_mix(planned)
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert _rows(planned, "doc_id", "taken") == _rows(mixing.plan_mix(docs.repartition(7)), "doc_id", "taken")


def test_shares_stop_at_their_limits():
    assert mixing.shared_targets([10, 100, 100], [3, 1, 2], 315, 2) == [20.0, pytest.approx(98.333, 1e-4), pytest.approx(196.667, 1e-4)]


def test_repeats_match_brute_force(docs, texts):
    first = {}
    for i, t in texts:
        b = (t or "").encode()
        for p in range(len(b) - 49):
            first[b[p:p + 50]] = min(i, first.get(b[p:p + 50], i))
    want = []
    for i, t in texts:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for p in range(len(b) - 49):
            if first[b[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = sum(1 for g, _ in itertools.groupby(gone) if g)
        want.append((i, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert _rows(repeats.mark_repeats(docs), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(want)


def test_near_copies_match_brute_force(docs, texts):
    sets = []
    for i, t in texts:
        w = (t or "").lower().split()
        n = min(4, len(w))
        sets.append((i, set(zip(*[w[k:] for k in range(n)])) if w else set()))
    label = list(range(len(sets)))
    for (a, (_, x)), (b, (_, y)) in itertools.combinations(enumerate(sets), 2):
        if x and y and 100 * len(x & y) >= 80 * len(x | y):
            label = [label[a] if k == label[b] else k for k in label]
    least = {k: min(i for (i, _), own in zip(sets, label) if own == k) for k in label}
    want = sorted((i, len(s), least[k], i == least[k]) for (i, s), k in zip(sets, label))
    got = near_copies.group_near_copies(docs)
    assert _rows(got, "doc_id", "n_shingles", "component_id", "kept") == want


def test_near_copies_among_many_similar_texts(spark):
    """Made-up texts around one template, just too different to be linked, besides pairs that share more."""
    template = [f"t{k}" for k in range(300)]
    rows = []
    for i in range(400):
        shared = [f"p{i // 2}x{k}" for k in range(14)]
        rows.append((i, " ".join(template + shared + [f"d{i}x{k}" for k in range(31)])))
    sets = [set(zip(*[t.split()[k:] for k in range(4)])) for _, t in rows]
    for a, b in itertools.combinations(range(400), 2):
        both = len(sets[a] & sets[b])
        assert (both >= 0.8 * (len(sets[a]) + len(sets[b]) - both)) == (a // 2 == b // 2)
    got = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert _rows(got, "doc_id", "component_id") == [(i, i // 2 * 2) for i in range(400)]


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = dict(_rows(components(chain), "node", "component"))
    assert {got[i] for i in range(1, 61)} == {0} and got[101] == 100


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    packed = packing.pack(packing.token_pieces(docs, tokenizer_file(), 512), 512).collect()
    sizes = sorted(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in texts)
    assert sum(r.length for r in packed) == sum(sizes)
    used = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 512 and len(used) <= -(-sum(sizes) // 512) + 1
    ids = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert len(r.ids) == 4 * r.length
        ids[r.doc_id] = ids.get(r.doc_id, b"") + r.ids
    for i, t in texts:
        if i not in (3, 61):  # given twice
            assert np.frombuffer(ids[i], "<u4").tolist() == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]


def test_word_by_word_ids_equal_whole_texts():
    """Texts made up for the test: cases, marks, signs, blanks and special tokens in any order."""
    with open(tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    whole, words = Tokenizer.from_str(definition), packing.WordTokenizer(definition)
    some = [*"aBc\u00e9\u01301\u0663's.,:;!?#$%*&|<>\u2014\u0301\u03a3\u4e2d \n\t_-()\u00b2", "'re", "<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(some, k=rng.randint(0, 14)))
        expected = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert words.ids([text.encode()]) == [expected], text


def test_neighbours_find_most(spark):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(900, 16)), 6)
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, rows[0][1]), (1004, [None] * 16)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                             F.col("vec_id") % 20 == 0, k=5, block_rows=300).collect()
    usable = {i: np.array(v) for i, v in rows if i < 1000 or i == 1003}
    hits = 0
    for q in range(0, 900, 20):
        want = sorted((-float(v @ usable[q]), i) for i, v in usable.items() if i != q)[:5]
        hits += len({i for _, i in want} & {r.vec_id for r in got if r.query_id == q})
    assert hits >= 0.9 * 5 * 45 and {r.query_id for r in got} == set(range(0, 900, 20))


def test_url_rules(spark):
    urls = ["http://a.COM/x", "https://www.example.com/en/1?q", "http://b.example.com/en/", "http://example.com/english",
            "http://x.net/es/a/b", "http://x.net/es", "http://net/fr/#a", "nothing", None, "http://com", "x://y.com?/en/"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))
    assert [tuple(r)[1:] for r in got.orderBy("page_id").select("page_id", "rule", "verdict").collect()] == [
        ("com/", "allow"), ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"),
        ("net/es/", "block"), (None, "allow"), ("net/fr/", "block"), (None, "allow"), (None, "allow"),
        (None, "allow"), (None, "allow")]


def test_line_rules():
    rng = random.Random(1)
    good, nav = _prose(rng, 60), " | ".join(["menu"] * 40)
    rules = line_rules.LineRules()
    n, chars, symbols, copies, repeated, lost, clean = line_rules.measure(f"{good}\n{nav}\n{good}\n".encode(), rules)
    assert (n, copies, clean.decode().split()) == (60 * 2 + 79, 1, f"{good}\n{good}".split())
    assert (symbols, lost, repeated) == (39, 79, n) and chars == sum(map(len, f"{good} {nav} {good}".split()))
    assert line_rules.measure(None, rules)[:6] == (0, 0, 0, 0, 0, 0)
    assert line_rules.repeated_words(b"a b c x a b c d".split()) == 6


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(5)
    rows = []  # invented insults stand for toxic words
    for i in range(300):
        words = _prose(rng, 40).split()
        if i % 3 == 0:
            words[10] = rng.choice(["zorkface", "zorkhead"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out("doc_id", 5)))
    got = docs.join(labels, "doc_id").where(held_out("doc_id", 5)).withColumn("s", toxicity.toxicity_score(docs, model))
    assert all((r.s >= 0.5) == bool(r.toxic) for r in got.collect())
    assert toxicity.fit_toxicity(docs, labels.limit(0)).score(None) == pytest.approx(0.5)


def test_language_score_beats_word_frequencies(spark):
    """Two made-up languages; texts that were not learned from."""
    rng, other = random.Random(8), str.maketrans("aeiotnl", "uyüäkpz")
    rows = [(i, _prose(rng, 80).translate(other) if i % 2 else _prose(rng, 80)) for i in range(400)]
    rows += [(400, None), (401, ""), (rows[10][0], rows[10][1])]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), ~held_out("doc_id", 10)).collect()
    assert len(got) == len(rows)
    new = [r for r in got if r.doc_id < 400 and r.n_known < r.n_tokens or r.doc_id % 10 == 0]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)
    assert {r.n_tokens for r in got if r.doc_id >= 400} == {1}
    assert len({tuple(r) for r in got if r.doc_id == 10}) == 1


def test_language_score_follows_the_order_of_words(spark):
    """Made-up texts that walk through the alphabet of words in steps; held-out ones also come shuffled."""
    rng, rows = random.Random(4), []
    for i in range(600):
        at, words = rng.randrange(200), []
        for _ in range(100):
            words.append(f"w{at}")
            at = (at * 7 + rng.choice((1, 2))) % 200
        rows.append((i, " ".join(words), i >= 40))
        if i < 40:
            rows.append((1000 + i, " ".join(rng.sample(words, 100)), False))
    rows.append((None, "w1 neverseen", False))
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3)
    got = {r.doc_id: r for r in score_texts(docs, F.col("learn")).collect()}
    assert all(got[i].score > got[1000 + i].score + 50 for i in range(40))
    assert all(got[i].base_score == pytest.approx(got[1000 + i].base_score) for i in range(40))
    counts = Counter(w for _, t, learn in rows if learn for w in [*t.split(), ""])
    total = sum(counts.values())
    for i, t, _ in rows:
        tokens = [*t.split(), ""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)


def test_licence_lines(spark):
    rows = [(1, "A text.\nReleased under the MIT License.\nMore."), (2, None), (3, "He has a driving license."),
            (4, "This work is licensed under the GNU General Public License, version 2.")]
    got = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(x.licence, x.line) for x in r.licences] for r in got] == [[("MIT", 1)], [], [], [("GPL-2.0", 0)]]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert mixing.plan_mix(none).count() == 0
    assert repeats.mark_repeats(none).count() == 0
    assert near_copies.group_near_copies(none).count() == 0
    assert packing.pack(packing.token_pieces(none, tokenizer_file())).count() == 0
    assert score_texts(none, F.lit(True)).count() == 0
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_only_copies_leave_the_pipeline(spark):
    """Made-up rows without an id, and with one id for different texts."""
    import corpus_pipeline

    rng = random.Random(4)
    a, b, c, d = (_prose(rng, 30) for _ in range(4))
    rows = [(None, a), (None, b), (5, c), (5, d), (5, c), (6, c), (None, d), (7, ""), (8, None)]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    got = [tuple(r) for r in left.collect()]
    assert len(got) == 6 and set(got) == {(None, a), (None, b), (5, c), (5, d), (7, ""), (8, None)}


def test_pipeline_on_odd_rows(spark, data_root):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
    assert packed.count() > 500
    assert packed.where("octet_length(ids) = 4 * length").count() == packed.count()
