"""Hashed word shingles of many texts at once.

A text is lower-cased in ASCII and cut into words at spaces and the five
ASCII control blanks.  Its set holds the 64-bit hashes of its distinct
runs of ``width`` words; a text with fewer words has its whole word
sequence as one shingle, and a text without words has the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are cut into words at a time, and that are hashed in one go.
SLICE = 1 << 20
CHUNK = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""
    if not _powers or len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(1 << max(n, 2 * CHUNK).bit_length(), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _hash_slices(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of ``data[bounds[i]:bounds[i + 1]]`` for every i."""
    found = np.empty(len(bounds) - 1, np.uint64)
    low = 0
    while low < len(found):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + CHUNK, "right")) - 1)
        part, at = data[bounds[low]:bounds[high]], bounds[low:high + 1] - bounds[low]
        up, down = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(np.take(_VALUES, part) * up[:len(part)], out=sums[1:])
        found[low:high] = (sums[at[1:]] - sums[at[:-1]]) * down[at[:-1]]
        low = high
    return mix(found)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, as written, and where each text's words begin and end."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    firsts, values = words.offsets.to_numpy(), words.values
    bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    if not len(values) or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    # Leading and trailing blanks leave empty words, which do not count.
    real = bounds[1:] > bounds[:-1]
    places = np.concatenate(([0], np.cumsum(real)))[firsts]
    data = np.frombuffer(values.buffers()[2], np.uint8)
    return _hash_slices(data, np.append(bounds[:-1][real], bounds[-1])), places


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in consecutive slices of about SLICE bytes, which bounds memory.

    What the work on them leaves unused goes back to the system at the end,
    as workers live on for other steps.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        spent = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, spent + SLICE, "right")))
        yield texts.slice(first, last - first)
        first = last
    pa.default_memory_pool().release_unused()


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for part in text_slices(texts):
        words, places = word_hashes(pc.ascii_lower(part))
        runs = word_runs(words, width)
        for first, last in zip(places[:-1], places[1:]):
            if last - first < width:
                found = word_runs(words[first:last], last - first)
            else:
                found = np.sort(runs[first:last - width + 1])
            fresh = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=fresh[1:])
            yield found[fresh]


def word_runs(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words."""
    n = max(0, len(words) - width + 1) if width else 0
    total = np.full(n, width, np.uint64)
    for i in range(width if n else 0):
        total = mix(total + words[i:n + i])
    return total
