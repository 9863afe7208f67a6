"""Words of whole texts as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. The functions work on the UTF-8 bytes of an Arrow string column, so no
Python string is made per word, and they pass over the bytes in blocks, so memory does
not follow the length of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_OTHER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_weights(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd multipliers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the start of each text in them, with the end last."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def _block_ends(space: np.ndarray, starts: np.ndarray) -> list[int]:
    """Cut points about ``BLOCK`` bytes apart that never fall inside a word."""
    ends, at = [], 0
    while at < len(space):
        end = at + BLOCK
        if end >= len(space):
            end = len(space)
        else:
            gap = len(space)
            for width in (1 << 12, len(space)):
                if (found := space[end : end + width]).any():
                    gap = end + int(found.argmax())
                    break
            end = min(gap, int(starts[np.searchsorted(starts, end)]))
        ends.append(end)
        at = end
    return ends


def word_hashes(column: pa.Array, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and per text the index of its first word, with the total last.

    A to Z count as a to z. With ``letters_only``, ASCII punctuation parts words as space
    does. A null text has no words.
    """
    data, starts = text_bytes(column)
    space = (_OTHER if letters_only else _SPACE)[data]
    first = np.zeros(len(data) + 1, bool)
    first[starts] = True
    hashes, begins, at = [], [], 0
    weights = odd_weights(256, 1)
    for end in _block_ends(space, starts):
        inside = ~space[at:end]
        fresh = first[at:end]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | fresh[1:]
        where = np.flatnonzero(opens)
        if len(where):
            chars = np.flatnonzero(inside)
            heads = np.searchsorted(chars, where)
            lengths = np.diff(np.append(heads, len(chars)))
            place = np.arange(len(chars)) - np.repeat(heads, lengths)
            if lengths.max() > len(weights):
                weights = odd_weights(int(lengths.max()), 1)
            block = data[at:end][chars]
            values = _LOWER[block].astype(np.uint64) + np.uint64(1)
            sums = np.add.reduceat(values * weights[place], heads)
            hashes.append(mix(sums + lengths.astype(np.uint64)))
            begins.append(where + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), starts)


def word_places(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes, begin and length of every word of letters and digits, and each text's first word."""
    data, starts = text_bytes(column)
    inside = np.append(~_OTHER[data], False)
    edge = np.zeros(len(inside), bool)
    edge[starts] = True
    before = np.append(False, inside[:-1])
    begins = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return _LOWER[data], begins, ends - begins, np.searchsorted(begins, starts)


def shingle_sets(column: pa.Array, size: int = 5) -> list[np.ndarray]:
    """Per text the sorted hashes of its distinct runs of ``size`` words.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    words, bounds = word_hashes(column)
    weights = odd_weights(size, 2)
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        runs += words[k : k + len(runs)] * weights[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= size:
            found = np.sort(runs[a : b - size + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif b > a:
            whole = (words[a:b] * weights[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
