"""64-bit hashes of the words of many texts at once, on the bytes of an Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text hashed together; a longer text is hashed alone.
BLOCK_BYTES = 200_000

_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the finalizer of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_numbers(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_BYTE = np.where(_SPACES, np.uint64(0), odd_numbers(256, seed=1))


@dataclass
class Words:
    """The words of texts ``first`` to ``first + len(ends)`` of a batch.

    ``hashes`` has one value per word; words ``ends[i - 1]`` to ``ends[i]`` are those
    of text i. ``starts`` and ``stops`` are byte positions in ``data``.
    """

    first: int
    ends: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    data: np.ndarray

    def slices(self) -> Iterator[tuple[int, int]]:
        begin = 0
        for end in self.ends.tolist():
            yield begin, end
            begin = end


def hash_words(texts: pa.Array, lower: bool) -> Iterator[Words]:
    """Words between ASCII white space, block by block; ``lower`` folds A-Z first.
    Null texts have no words."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null("")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _block(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first, lower)
        first = last


def _block(data: np.ndarray, offsets: np.ndarray, first: int, lower: bool) -> Words:
    if lower:
        data = _LOWER.astype(np.uint8)[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACES[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    both = cuts[inside[cuts] & inside[cuts + 1]]  # words that meet where two texts do
    begins[both] = stops[both] = True
    starts, stops = np.flatnonzero(begins), np.flatnonzero(stops)
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return Words(first, np.zeros(len(offsets) - 1, np.int64), none, starts, stops, data)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    factors = odd_numbers(int((stops - starts).max()) + 1, seed=2)
    values = _BYTE[data[starts[0] :]] * factors[np.minimum(place, len(factors) - 1)]
    hashes = mix(np.add.reduceat(values, starts - starts[0]))
    return Words(first, np.searchsorted(starts, offsets[1:]), hashes, starts, stops, data)


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive values."""
    n = len(hashes) - size + 1
    if n <= 0 or size == 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(odd_numbers(size, seed=3)):
        total += hashes[i : i + n] * factor
    return mix(total)
