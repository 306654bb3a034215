"""Strings around anchors are compared in bounded memory."""

from __future__ import annotations

import tracemalloc

import numpy as np

from tessera.llm.repeats import late_strings


def test_strings_are_named_a_few_at_a_time():
    """Made-up bytes around 100,000 anchors; every second one repeats the anchor before it."""
    draw = np.random.default_rng(1)
    given = draw.integers(97, 123, (100_000, 78), np.uint8)
    given[:, -2:] = 26
    given[1::2] = given[::2]
    given[1::2, 0] = 0  # the first string differs, all others are the same
    name, doc = np.arange(100_000, dtype=np.uint64) // 2, np.arange(100_000)
    tracemalloc.start()
    found = late_strings(name, doc, given, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not found[::2].any() and (found[1::2] == (1 << 27) - 2).all()
    assert peak < 8 * given.nbytes
