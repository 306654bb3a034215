"""Predict words from the words before them, bit by bit.

Common words have a binary code, shorter the more frequent they are; one more code
stands for every other word. For each bit, hashed contexts (the text's leading word
and the last one, two and three words) give predictions from counts in the texts
learned from. A logistic mixer combines them with weights chosen by how much each
context has been seen, and a last table refines the result by how such predictions
turned out.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

CONTEXTS = 4  # the leading word, the last one, two and three words
LEADING = 64  # words that can lead a text
CHUNK = 1 << 16  # bits at a time, so that they stay in the processor's cache
_MIX = np.uint32(0x9E3779B1)
_SCALE = 256.0  # steps of stored log-odds
_PLACES = 1024  # steps of mixed log-odds, from -16 to 16


def word_codes(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Huffman codes of at least two symbols: each one's length, then for all codes
    one after the other ``2 * node + bit``; and the weights of both sides of each node."""
    n = len(weights)
    heap = [(float(w), i) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    up, sides = np.zeros(2 * n - 1, np.int64), np.zeros((n - 1, 2))
    for node in range(n - 1):
        for bit in (0, 1):
            sides[node, bit], child = heapq.heappop(heap)
            up[child] = 2 * node + bit
        heapq.heappush(heap, (sides[node].sum(), n + node))
    steps, at, of = [], np.arange(n), np.arange(n)
    while len(at):
        steps.append((of, up[at]))
        at = n + up[at] // 2
        of, at = of[at < 2 * n - 2], at[at < 2 * n - 2]
    of, step = (np.concatenate(x) for x in zip(*steps, strict=True))
    back = np.repeat(np.arange(len(steps)), [len(s[0]) for s in steps])
    order = np.lexsort((-back, of))
    return np.bincount(of, minlength=n), step[order], sides


@dataclass
class WordContexts:
    """Bit predictors over the codes of symbols; ``weights`` says how often each occurs.

    Symbol 0 is any word without a code of its own, the last one ends a text, and
    those between are words, most frequent first. ``2**bits`` hashed counters serve
    all contexts. What leads a text (its most frequent word among the ``LEADING``
    most frequent of all) is coded before the text itself.
    """

    weights: np.ndarray
    bits: int = 20
    counts: np.ndarray = field(default=None, repr=False)  # (2**bits * 2), for bit 0 and 1
    mixer: np.ndarray = field(default=None, repr=False)  # (contexts + 2, gates)
    refined: np.ndarray = field(default=None, repr=False)  # (33, 2)
    leads: np.ndarray = field(default=None, repr=False)  # texts that each word leads; 0: none does

    def __post_init__(self):
        length, step, sides = word_codes(self.weights)
        self.length = np.append(length, 0)  # the last symbol stands before a text and has no code
        self.first = np.cumsum(self.length) - self.length
        self.bit = (step & 1).astype(np.int32)
        # Three bits of a code share eight neighbouring counters: the node where they start is hashed,
        # and the bits since then tell the place inside.
        depth = np.arange(len(step)) - np.repeat(self.first, self.length)[:len(step)]
        start = np.arange(len(step)) - depth % 3
        node = ((step[start] >> 1).astype(np.uint32) + np.uint32(1)) * _MIX
        self.node = (node ^ (node >> np.uint32(15))) * np.uint32(0x85EBCA77)
        last, second = np.roll(self.bit, 1), np.roll(self.bit, 2)
        self.inside = np.choose(depth % 3, [1, 2 + last, 4 + 2 * second + last]).astype(np.uint32)
        self.plain = np.log((sides[:, 1] + 0.4) / (sides[:, 0] + 0.4)).astype(np.float32)[step >> 1]
        if self.counts is None:
            self.counts = np.zeros(2 << self.bits, np.int32)
        if self.mixer is None:
            self.mixer = np.full((CONTEXTS + 2, 4 ** CONTEXTS), 0.25, np.float32)
            self.mixer[-1] = 0
        if self.refined is None:
            self.refined = np.zeros((33, 2))
        if self.leads is None:
            self.leads = np.zeros(LEADING + 1)
        self.look_up()

    @staticmethod
    def lead(symbols: np.ndarray) -> int:
        often = np.bincount(symbols[:-1][symbols[:-1] <= LEADING], minlength=1)
        often[0] = 0
        return int(often.argmax())

    def look_up(self) -> None:
        """Log-odds of each counter and, in the lowest two bits, how much it has seen."""
        zero, one = self.counts[::2], self.counts[1::2]
        seen = zero + one
        odds = np.zeros(len(seen), np.float32)
        used = np.flatnonzero(seen)
        odds[used] = np.log((one[used] + np.float32(0.4)) / (zero[used] + np.float32(0.4)))
        level = (seen > 0).astype(np.int16) + (seen > 3) + (seen > 30)
        self.known = (np.rint(np.clip(odds, -15, 15) * _SCALE).astype(np.int16) << 2) | level.astype(np.int16)
        turned_out = (self.refined[:, 1] + 0.5) / (self.refined.sum(axis=1) + 1)
        edges = np.arange(33) - 16.0
        turned_out = np.where(self.refined.sum(axis=1) > 100, turned_out, 1 / (1 + np.exp(-edges)))
        mixed = np.arange(_PLACES + 1) * (32 / _PLACES) - 16
        one = np.clip((1 / (1 + np.exp(-mixed)) + np.interp(mixed, edges, turned_out)) / 2, 1e-7, 1 - 1e-7)
        self.log10_of = np.log10(np.stack([1 - one, one], axis=1)).astype(np.float32).ravel()
        self.chance = (1 / (1 + np.exp(-mixed))).astype(np.float32)

    def _chunks(self, texts: list[np.ndarray], leads: list[int]):
        """Some texts at a time: the counter of each context and bit, the place of each
        bit in the codes, and where each text's bits start."""
        before = np.full(3, len(self.length) - 1)
        i = 0
        while i < len(texts):
            some, bits, start = [], 0, i
            while i < len(texts) and (not some or bits < CHUNK):
                some += [before, texts[i]]
                bits += 10 * len(texts[i])
                i += 1
            symbol = np.concatenate(some)
            sizes = np.array([len(t) + 3 for t in texts[start:i]])
            coded = symbol.astype(np.uint32) + np.uint32(1)
            context = [(np.repeat(np.array(leads[start:i], np.uint32), sizes) + np.uint32(7)) * _MIX]
            seen = np.full(len(symbol), 77, np.uint32)
            for back in (1, 2, 3):
                seen = seen.copy()
                seen[back:] += coded[:-back]
                seen *= _MIX
                seen ^= seen >> np.uint32(15)
                context.append(seen * np.uint32(0xC2B2AE3D))
            length = self.length[symbol]
            ends = np.cumsum(length)
            place = np.repeat(self.first[symbol] - ends + length, length)
            place += np.arange(len(place))
            node = self.node.take(place, mode="clip")
            inside, shift = self.inside.take(place, mode="clip"), np.uint32(35 - self.bits)
            slots = [((np.repeat(c, length) + node) >> shift << np.uint32(3)) | inside for c in context]
            firsts = np.cumsum(sizes) - sizes
            yield slots, place, ends[firsts]

    def _mix(self, slots: list[np.ndarray], place: np.ndarray):
        inputs, gate = [self.plain.take(place, mode="clip")], np.zeros(len(place), np.int16)
        for k, slot in enumerate(slots):
            known = self.known.take(slot, mode="clip")
            gate |= (known & 3) << (2 * k)
            inputs.append((known >> 2).astype(np.float32))
        gate = gate.astype(np.intp)
        mixed = self.mixer[-1].take(gate, mode="clip")
        for k, x in enumerate(inputs):
            if k:
                x *= np.float32(1 / _SCALE)
            mixed += self.mixer[k].take(gate, mode="clip") * x
        np.clip(mixed, -16, 16, out=mixed)
        return inputs, gate, ((mixed + np.float32(16)) * np.float32(_PLACES / 32) + np.float32(0.5)).astype(np.intp)

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each text's symbols; every text has its end."""
        found, leads = [], list(map(self.lead, texts))
        for slots, place, firsts in self._chunks(texts, leads):
            mixed = self._mix(slots, place)[2]
            each = self.log10_of.take(2 * mixed + self.bit.take(place, mode="clip"), mode="clip")
            found.append(np.add.reduceat(each, firsts, dtype=np.float64))
        share = (self.leads + 0.5) / (self.leads + 0.5).sum()
        return np.concatenate(found) + np.log10(share[leads]) if found else np.zeros(0)


class Learner:
    """Counts and learns in one reading: every text is predicted from those before it."""

    def __init__(self, model: WordContexts, rate: float = 0.02):
        self.model, self.rate = model, rate
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_counted = self.bits = 0
        self.next_look = 1 << 16

    def learn(self, texts: list[np.ndarray]) -> None:
        model, leads = self.model, list(map(self.model.lead, texts))
        model.leads += np.bincount(leads, minlength=LEADING + 1)
        for slots, place, _ in model._chunks(texts, leads):
            inputs, gate, mixed = model._mix(slots, place)
            bit = model.bit.take(place, mode="clip")
            model.refined += np.bincount((mixed + 16) // 32 * 2 + bit, minlength=66).reshape(33, 2)
            error = bit - model.chance.take(mixed, mode="clip")
            n = np.bincount(gate, minlength=model.mixer.shape[1])
            share = self.rate * np.minimum(n, 50) / np.maximum(n, 1)
            for k, x in enumerate([*inputs, None]):
                push = error if x is None else error * x
                model.mixer[k] += share * np.bincount(gate, push, len(n))
            self.bits += len(bit)
            self.waiting += [(slot.astype(np.int32) << 1) | bit for slot in slots]
            self.n_waiting += len(slots) * len(bit)
            if self.n_waiting >= min(self.next_look, 1 << 23):
                self.count()

    def count(self) -> None:
        """Add what waits to the counters; look them up anew when they have doubled."""
        if self.waiting:
            met = np.bincount(np.concatenate(self.waiting), minlength=len(self.model.counts))
            self.model.counts += met.astype(np.int32)
        self.n_counted += self.n_waiting
        self.waiting, self.n_waiting = [], 0
        if self.n_counted >= self.next_look:
            self.model.look_up()
            self.next_look = 2 * self.n_counted
