"""Fingerprints of words and shingles of whole Arrow text columns, with numpy.

A word is a run of characters other than space, tab and ``\x0A-\x0D``; ``A-Z``
count as lower case. Words are hashed as polynomials over their bytes, all
words of a block at once. Fingerprints have 64 bits: two different shingles
share one with a chance of about 1 in 10**19.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 1 << 25
PART_BYTES = 1 << 22
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    inverse = pow(base, -1, 1 << 64)
    up, down = (np.full(length, b, dtype=np.uint64) for b in (base, inverse))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def span_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """Fingerprints of the byte spans ``data[starts[i]:ends[i]]``, given in order."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        block = data[base : ends[to - 1]]
        begins, stops = starts[at:to] - base, ends[at:to] - base
        up, down = _powers(1 << max(20, int(len(block)).bit_length()))
        total = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(byte_codes(fold_case)[block] * up[: len(block)], out=total[1:])
        out[at:to] = mix((total[stops] - total[begins]) * down[begins] + (stops - begins).astype(np.uint64))
        at = to
    return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins and ends; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words in order, and where each text's words begin.

    Text ``i`` owns ``words[first[i]:first[i + 1]]``; null and blank texts own none.
    """
    data, offsets = text_bytes(texts)
    if len(data) == 0:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    solid = ~_SPACE[data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = solid[edges]
    stops[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return span_codes(data, starts, ends, fold_case=True), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct ``size``-word shingles of every text.

    A text with fewer words than ``size`` has one shingle, its whole sequence;
    a text without words has none. Words are hashed for about ``PART_BYTES`` of text at a
    time, as their hashes take several times the memory of the text.
    """
    _, offsets = text_bytes(texts)
    return [s for at, to in _cuts(offsets, PART_BYTES) for s in _shingle_sets(texts.slice(at, to - at), size)]


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    words, first = text_words(texts)
    count = max(len(words) - size + 1, 0)
    rolled = np.zeros(count, np.uint64)
    for i in range(size):
        rolled = mix(rolled + words[i : i + count] + np.uint64(i + 1))
    sets = []
    for begin, end in zip(first[:-1], first[1:], strict=True):
        if end - begin >= size:
            sets.append(np.unique(rolled[begin : end - size + 1]))
        elif end > begin:
            code = np.zeros(1, np.uint64)
            for word in words[begin:end]:
                code = mix(code * np.uint64(3) + word)
            sets.append(code)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _cuts(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``most`` bytes; one longer text is a run of its own."""
    at = 0
    while at < len(offsets) - 1:
        to = int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1
        to = min(max(to, at + 1), len(offsets) - 1)
        yield at, to
        at = to


def small_batches(batches: Iterable[pa.RecordBatch], most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of ``text``; one longer text stays whole."""
    for batch in batches:
        for at, to in _cuts(text_bytes(batch.column("text"))[1], most):
            yield batch.slice(at, to - at)
