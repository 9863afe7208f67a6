"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words that equals itself moved by its period, and that no neighbouring
word extends. Every run of at least four periods is found from a grid: for each period the
words at its multiples are compared with those one period further on. How far two places agree is
answered by an index of suffixes of which only those at the places of a difference cover are
sorted: after a few words, any two places both reach such a place, and from there the least
common length between their ranks tells the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from trestle.session import ship_package

STEP = 13
COVER = np.isin(np.arange(STEP), [0, 1, 3, 9])
PERIODS = 4
LEAST_WORDS = 6
GRID = 1 << 20

_AHEAD = np.arange(STEP)
#: Words from a place to where it and a place at some distance both are in the cover, by both remainders.
_SYNC = np.array([[np.argmax(COVER[(at + _AHEAD) % STEP] & COVER[(at + far + _AHEAD) % STEP]) for far in range(STEP)] for at in range(STEP)])


class Agreement:
    """How many words from two places on are the same, for numbered words."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.words = np.concatenate([words, -1 - np.arange(2 * STEP)])

    @cached_property
    def _index(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Rank of the suffix at each place of the cover, and minima of the lengths that neighbours share."""
        places = np.concatenate([np.arange(r, self.size + 1, STEP) for r in np.flatnonzero(COVER)])
        blocks = self.words[places[:, None] + _AHEAD]
        order = np.lexsort(blocks.T[::-1])
        fresh = (blocks[order[1:]] != blocks[order[:-1]]).any(axis=1)
        rank = np.empty(len(places), np.int64)
        rank[order] = np.append(0, np.cumsum(fresh))
        after = np.append(np.where(np.diff(places) > 0, np.arange(1, len(places)), len(places)), [len(places)] * 2)
        levels = []
        while True:
            levels.append((rank, after))
            if rank.max() == len(places) - 1:
                break
            pairs = rank * (len(places) + 1) + np.append(rank, -1)[after[:-1]] + 1
            rank = np.unique(pairs, return_inverse=True)[1]
            after = after[after]
        order = np.argsort(rank)
        a, b = order[:-1], order[1:]
        shared = np.zeros(len(a), np.int64)
        for k in reversed(range(len(levels))):
            ranks, after = levels[k]
            same = ranks[a] == ranks[b]
            shared += same * (STEP << k)
            a, b = np.where(same, after[a], a), np.where(same, after[b], b)
        shared += (blocks[a] != blocks[b]).argmax(axis=1)
        minima = [shared]
        while 2 << (len(minima) - 1) <= len(shared):
            half = 1 << (len(minima) - 1)
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        ranks = np.zeros(self.size + 1, np.int64)
        ranks[places] = rank
        return ranks, minima

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from ``a`` and from ``b`` on; each ``a`` lies before its ``b``."""
        sync = _SYNC[a % STEP, (b - a) % STEP]
        found = sync.copy()
        going = np.arange(len(a))
        for t in range(STEP):
            at = going[sync[going] > t]
            differ = self.words[a[at] + t] != self.words[b[at] + t]
            found[at[differ]] = t
            going = at[~differ]
            if not len(going):
                break
        rest = np.flatnonzero(found == sync)
        if len(rest):
            ranks, minima = self._index
            one, other = ranks[a[rest] + sync[rest]], ranks[b[rest] + sync[rest]]
            low, high = np.minimum(one, other), np.maximum(one, other)
            level = np.frexp((high - low).astype(float))[1] - 1
            for k in np.unique(level):
                at = level == k
                found[rest[at]] += np.minimum(minima[k][low[at]], minima[k][high[at] - (1 << k)])
        return found


def _grid(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Multiples of each period and the period, in parts of about ``GRID`` places."""
    first = 1
    while first <= size // PERIODS:
        periods = np.arange(first, min(first + max(GRID * first // size, 1), size // PERIODS + 1))
        counts = (size - 1) // periods
        starts = np.cumsum(counts) - counts
        period = np.repeat(periods, counts)
        yield (np.arange(len(period)) - np.repeat(starts, counts)) * period, period
        first = int(periods[-1]) + 1


def runs(words: np.ndarray) -> np.ndarray:
    """Rows ``start, length, period`` of all runs of at least 4 periods and 6 words, by start and period.

    ``words`` are numbers, equal for equal words. The period is the smallest that the run has.
    """
    agree = Agreement(words)
    found = [np.zeros((0, 3), np.int64)]
    for at, period in _grid(len(words)):
        same = words[at] == words[at + period]
        hits = np.flatnonzero(same[:-1] & same[1:] & (period[1:] == period[:-1]))
        if not len(hits):
            continue
        at, period = at[hits], period[hits]
        ahead = agree(at, at + period)
        inside = np.append(False, (np.diff(hits) == 1) & (ahead[:-1] >= period[:-1]) & (period[1:] == period[:-1]))
        first = (ahead >= 2 * period) & ~inside
        at, period, ahead = at[first], period[first], ahead[first]
        low, high = np.maximum(at - period + 1, 0), at
        while (low < high).any():
            middle = (low + high) // 2
            reaches = agree(middle, middle + period) >= at - middle
            low, high = np.where(reaches, low, middle + 1), np.where(reaches, middle, high)
            low = np.minimum(low, high)
        length = at + period + ahead - low
        long = length >= np.maximum(PERIODS * period, LEAST_WORDS)
        found.append(np.column_stack([low, length, period])[long])
    every = np.concatenate(found)
    every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
    fresh = np.append(True, (every[1:, :2] != every[:-1, :2]).any(axis=1))[: len(every)]
    every = every[fresh]
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def collapsed(words: list[bytes], found: np.ndarray) -> bytes:
    """The words without those that a run repeats, joined by one space."""
    if not len(found):
        return b" ".join(words)
    start, length, period = found.T
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
REPEATS = T.StructType(
    [T.StructField("runs", T.ArrayType(RUN)), T.StructField("strongest", RUN), T.StructField("collapsed", T.StringType())]
)


def text_repeats(text: bytes | None) -> dict:
    """The ``repeats`` of one text."""
    words = (text or b"").split()
    numbers = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    found = runs(numbers)
    rows = [{"start": s, "length": n, "period": p} for s, n, p in found.tolist()]
    strongest = max(rows, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None)
    return {"runs": rows, "strongest": strongest, "collapsed": collapsed(words, found).decode()}


def repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``repeats`` about each whole text: all its runs by start, the strongest and the text without them.

    Words are parted by ASCII white space and counted from 0. The strongest run has the most
    periods; of equals it is the first, then that with the smallest period. ``collapsed`` keeps
    the first period of each run, and the words outside runs, joined by single spaces. A null or empty text has no
    runs and collapses to an empty one. A ``repeats`` column that ``docs`` already has is replaced.
    """
    ship_package(docs.sparkSession)
    rest = docs.drop("repeats")
    schema = T.StructType([*rest.schema.fields, T.StructField("repeats", REPEATS)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct(
            [("runs", pa.list_(run := pa.struct([(n, pa.int64()) for n in RUN.names]))), ("strongest", run), ("collapsed", pa.string())]
        )
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).cast(pa.large_binary())
            found = pa.array([text_repeats(text.as_py()) for text in texts], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], schema.names)

    return rest.mapInArrow(search, schema)
