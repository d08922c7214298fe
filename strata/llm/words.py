"""Hashing the words and word shingles of many texts at once with numpy.

Words are what white space (space, tab, line ends) separates. Hashes depend on
the bytes alone, so they agree between tasks and machines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from strata.functions.shipping import ship_by_value

#: An odd multiplier and its inverse modulo 2**64, for the polynomial over a word's bytes.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly over all 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def lower_case() -> np.ndarray:
    """The byte table that turns A-Z into a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


class Words:
    """The words of a run of texts: ``text`` (index of each word's text), ``start`` and ``end``
    (byte positions in ``data``), and ``hash``. ``bounds`` are the word indexes where texts begin.

    ``table`` gives what each of the 256 byte values is read as."""

    def __init__(self, texts: pa.Array, table: np.ndarray | None = None):
        texts = texts.fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        if table is not None:
            data = table[data]
        self.data, self.offsets = data, offsets
        letter = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
        starts = letter[1:-1] & ~letter[:-2]
        ends = letter[1:-1] & ~letter[2:]
        firsts = offsets[:-1][offsets[:-1] < offsets[1:]]  # a new text begins a new word
        starts[firsts] = letter[1:-1][firsts]
        ends[firsts[1:] - 1] = letter[1:-1][firsts[1:] - 1]
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.start, offsets)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * powers(BASE, len(data)))])
        self.hash = mix((sums[self.end] - sums[self.start]) * powers(INVERSE, len(data) + 1)[self.start])

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside a text, and the index of each run's first word."""
        first = np.arange(max(0, len(self.hash) - size + 1))
        first = first[self.text[first] == self.text[first + size - 1]]
        total = np.zeros(len(first), np.uint64)
        for k, factor in enumerate(powers(BASE, size)):
            total += self.hash[first + k] * factor
        return mix(total), first


ship_by_value(__name__)
