"""Words of many texts at once, as NumPy arrays over Arrow batches.

A word is a run of bytes other than space and the controls 0x09-0x0D.  Texts are handled
in blocks of about ``BLOCK_BYTES``, so memory does not depend on the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_PRIMES = (2_147_483_647, 2_147_483_629)
_ROOTS = (1_103_515_245, 1_220_703_125)
_powers = [np.ones(1, np.uint64) for _ in range(4)]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text; no text is cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        cuts = [*np.flatnonzero(np.diff(block, prepend=-1)), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and where each text starts and the
    last one ends.  A null counts as empty."""
    column = pc.cast(pc.fill_null(column, ""), pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> list[np.ndarray]:
    """For each prime the powers of its root, and those of the root's inverse."""
    while len(_powers[0]) < size:
        for k in range(4):
            prime = _PRIMES[k // 2]
            root = _ROOTS[k // 2] if k % 2 == 0 else pow(_ROOTS[k // 2], -1, prime)
            further = np.uint64(pow(root, len(_powers[k]), prime))
            _powers[k] = np.concatenate([_powers[k], _powers[k] * further % np.uint64(prime)])
    return [table[:size] for table in _powers]


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 62-bit hash of each byte span ``[begin, end)`` of up to 32 MB, equal for equal bytes.

    It joins two polynomials modulo primes.  A polynomial modulo a power of two would give
    some simple patterns of two letters the same hash, whatever its base.
    """
    tables, values = _power_tables(len(data) + 1), data.astype(np.uint64) + np.uint64(1)
    sums, total = np.zeros(len(data) + 1, np.uint64), np.zeros(len(begin), np.uint64)
    for prime, up, down in zip(map(np.uint64, _PRIMES), tables[::2], tables[1::2]):
        np.cumsum(values * up[:-1], out=sums[1:])
        total = (total << np.uint64(31)) + (sums[end] - sums[begin]) % prime * down[begin] % prime
    return mix(total)


@dataclass
class Words:
    begin: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after it
    text: np.ndarray  # number of the text that it is in
    counts: np.ndarray  # words per text


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    inside = ~_SEPARATOR[data]
    filled = bounds[:-1] < bounds[1:]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    starts, ends = bounds[:-1][filled], bounds[1:][filled] - 1
    first[starts] = inside[starts]
    last[ends] = inside[ends]
    begin = np.flatnonzero(first)
    text = np.searchsorted(bounds, begin, side="right") - 1
    return Words(begin, np.flatnonzero(last) + 1, text, np.bincount(text, minlength=len(bounds) - 1))


_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64) * _BASE) | np.uint64(1)


def window_hashes(hashes: np.ndarray, text: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and each run's first word."""
    size = len(hashes) - width + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(size, np.uint64)
    for k in range(width):
        total += hashes[k : k + size] * _PLACES[k]
    start = np.flatnonzero(text[:size] == text[width - 1 :])
    return mix(total[start]), start


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct hashes of five-word shingles of each text, A-Z in lower case.

    A text of one to four words has one shingle, the whole sequence; one without words has
    none.
    """
    data, bounds = text_bytes(column)
    data = lower_ascii(data)
    words = find_words(data, bounds)
    hashes = span_hashes(data, words.begin, words.end)
    shingles, start = window_hashes(hashes, words.text)
    cuts = np.searchsorted(words.text[start], np.arange(len(bounds)))
    offsets = np.concatenate([[0], np.cumsum(words.counts)])
    sets = []
    for i, count in enumerate(words.counts):
        if 0 < count < SHINGLE_WORDS:
            own = hashes[offsets[i] : offsets[i + 1]] * _PLACES[:count]
            sets.append(mix(np.array([own.sum(dtype=np.uint64) + np.uint64(count)], np.uint64)))
        else:
            sets.append(np.unique(shingles[cuts[i] : cuts[i + 1]]))
    return sets
