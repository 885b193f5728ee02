"""Sets of word n-grams as sorted arrays of 64-bit hashes, made in bulk.

The texts of an Arrow batch lie in one buffer, so words are found and hashed
for many documents at once with array operations instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text worked on at a time; a longer text is a piece of its own.
PIECE_BYTES = 1 << 21

_random = np.random.default_rng(20240229)
EXACT = _random.integers(0, 2 ** 64, 256, dtype=np.uint64)
FOLDED = EXACT.copy()
FOLDED[65:91] = FOLDED[97:123]  # A to Z count as a to z
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A hash of each number (the splitmix finalizer)."""
    x = x + np.uint64(seed * int(_STEP) % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, letters: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in ``data`` and the text it belongs to.

    ``letters`` has a number for each byte value: ``FOLDED`` or ``EXACT``.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = starts[starts < len(data)]
    begins[first] = inside[first]
    begin = np.flatnonzero(begins)
    if not len(begin):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    at = np.flatnonzero(inside)
    word = np.cumsum(begins[at]) - 1
    place = at - begin[word]
    power = np.full(int(place.max()) + 1, np.uint64(0xD6E8FEB86659FD93))
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    sums = np.add.reduceat(letters[data[at]] * power[place], np.searchsorted(at, begin))
    return mixed(sums), np.searchsorted(starts, begin, side="right") - 1


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text its distinct ``n``-word shingles as a sorted array of hashes.

    A text of fewer words has its whole word sequence as one shingle; a null
    text, or one without words, has none.
    """
    column = pa.array(texts).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + PIECE_BYTES, side="right")) - 1)
        high = min(high, len(column))
        hashes, text = word_hashes(data[offsets[low]:offsets[high]], offsets[low:high] - offsets[low])
        bounds = np.searchsorted(text, np.arange(high - low + 1))
        windows = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
        for k in range(n):
            windows = mixed(windows + hashes[k:k + len(windows)], k + 1)
        for begin, end in zip(bounds[:-1], bounds[1:]):
            if end - begin >= n:
                yield np.unique(windows[begin:end - n + 1])
            elif end > begin:
                whole = np.zeros(1, np.uint64)
                for h in hashes[begin:end]:
                    whole = mixed(whole + h, 100)
                yield whole
            else:
                yield np.empty(0, np.uint64)
        low = high
