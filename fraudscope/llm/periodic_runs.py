"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of words with a period, its smallest, that fits in at least ``REPEATS``
times and that no neighbouring word continues. Such loops come from broken page scripts and
from machine-written text that got stuck.

1. Candidates lie on a grid. A run of period p holds several multiples of p as word numbers,
   with the same word at all of them. Over all periods the grid has about n log n places.
2. Recompression turns the words into a grammar: by turns, repeats of one symbol become one
   symbol, and pairs of different symbols do. Equal stretches get equal symbols but for a few
   at their edges.
3. The grammar tells how far two places of a text agree, ahead and back, in a few steps of
   doubling length. That extends a candidate to its whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudscope.llm.columns import texts_of
from fraudscope.llm.hashing import mixed

REPEATS = 4  # times that a period fits in a run at least
SHORTEST = 6  # words of a run at least
GRID = 1 << 15  # words up to which the grid is kept in memory; that of longer texts is made period by period

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Grammar:
    """Levels of symbols over a sequence, each level naming repeats or pairs of the one below."""

    def __init__(self, symbols: np.ndarray):
        starts = np.arange(len(symbols) + 1)
        symbols = np.unique(symbols, return_inverse=True)[1]
        self.levels = []
        while len(symbols):
            edges = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1], [True])))
            self.levels.append((starts, symbols, edges))
            sizes = np.diff(edges)
            symbols, starts = named(symbols[edges[:-1]], sizes), starts[edges]
            self.levels.append((starts, symbols, np.arange(len(starts))))
            if len(symbols) < 4:
                break
            left = mixed(symbols.astype(np.uint64) + np.uint64(len(self.levels))) & np.uint64(1) == 0
            second = np.concatenate(([False], left[:-1] & ~left[1:]))
            heads = np.flatnonzero(~second)
            partner = np.zeros(len(symbols) + 1, np.int64)
            partner[:-1][second] = symbols[second] + 1
            symbols, starts = named(symbols[heads], partner[heads + 1]), starts[np.append(heads, len(symbols))]

    def agree(self, i: int, j: int, step: int) -> int:
        """How many symbols in a row are equal from the places i < j on, ahead (1) or back (-1)."""
        level, origin = 0, i
        while True:
            sizes = self.repeats(level, i, j, step)
            if sizes:
                i, j = i + sizes * step, j + sizes * step
                level = min(level + 1, len(self.levels) - 1)
            elif level:
                level -= 1
            else:
                return abs(i - origin)

    def repeats(self, level: int, i: int, j: int, step: int) -> int:
        """Length of the repeats of one symbol that follow both places at a level; 0 if there is none."""
        starts, symbols, edges = self.levels[level]
        a, b = starts.searchsorted((i, j))
        if starts[a] != i or starts[b] != j:
            return 0
        after = step > 0
        if not (b < len(symbols) if after else a > 0) or symbols[a - (not after)] != symbols[b - (not after)]:
            return 0
        side = "right" if after else "left"
        rests = [abs(edges[edges.searchsorted(k, side) - (not after)] - k) for k in (a, b)]
        return int(abs(starts[a + min(rests) * step] - i))


def named(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers, equal for equal pairs."""
    return np.unique(first * (second.max() + 1) + second, return_inverse=True)[1]


@lru_cache(1)
def small_grid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and periods for texts of up to ``GRID`` words, by the last word that each needs."""
    periods = np.arange(1, GRID // (REPEATS - 1))
    sizes = (GRID - 1) // periods - REPEATS + 2
    p = np.repeat(periods, sizes)
    i = (np.arange(len(p)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) * p
    last = i + (REPEATS - 1) * p
    order = np.argsort(last, kind="stable")
    return i[order].astype(np.int32), p[order].astype(np.int32), last[order]


def candidates(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of the grid where a run may lie, small periods first.

    ``REPEATS`` places in a row hold the same word there.
    """
    n = len(words)
    if n <= GRID:
        i, p, last = small_grid()
        size = np.searchsorted(last, n)
        i, p = i[:size], p[:size]
        for k in range(1, REPEATS):
            same = words[i] == words[i + k * p]
            i, p = i[same], p[same]
    else:
        places = []
        for period in range(1, (n - 1) // (REPEATS - 1) + 1):
            row = words[::period]
            firsts = len(row) - REPEATS + 1
            same = np.logical_and.reduce([row[k : k + firsts] == row[:firsts] for k in range(1, REPEATS)])
            places.append(np.flatnonzero(same) * period)
        i, p = np.concatenate(places), np.repeat(np.arange(1, len(places) + 1), [len(x) for x in places])
    for k in range(1, REPEATS - 1):  # the next word of a run repeats as well
        same = words[i + 1] == words[i + 1 + k * p]
        i, p = i[same], p[same]
    order = np.lexsort((i, p))
    return i[order], p[order]


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, period, length) of every run in a sequence of word numbers, in this order."""
    places, periods = candidates(words)
    if not len(places):
        return []
    grammar = Grammar(words)
    found, live = {}, np.ones(len(places), bool)
    for k, (i, p) in enumerate(zip(places.tolist(), periods.tolist())):
        if not live[k]:
            continue
        start = i - grammar.agree(i, i + p, -1)
        end = i + p + grammar.agree(i, i + p, 1)
        if end - start >= max(SHORTEST, REPEATS * p) and (start, end) not in found:
            found[start, end] = p
            # other places of this run, also under multiples of its period, find nothing new
            live &= (places < start) | (places + (REPEATS - 1) * periods >= end) | (periods % p != 0)
    return sorted((start, p, end - start) for (start, end), p in found.items())


def find_runs(text: Column) -> Column:
    """Runs of a text and what is left without their repeats.

    Returns (n_words, runs, collapsed). Words are separated by ASCII white space and numbered
    from 0; ``runs`` holds (start, length, period) by start and then period. ``collapsed`` joins
    by single spaces the words that no run contains after its first period. Null, empty and
    blank texts have no words, no runs and an empty ``collapsed``.
    """

    @F.arrow_udf("struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, rows, texts = [], [], []
            for value in texts_of(batch):
                words = value.encode("utf-8", "replace").split()
                found = runs_of(np.fromiter(map({}.setdefault, words, count()), np.int64, len(words)))
                if found:
                    change = np.zeros(len(words) + 1, np.int64)
                    for start, period, length in found:
                        change[start + period] += 1
                        change[start + length] -= 1
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    sizes.append(len(change) - 1)
                else:
                    sizes.append(len(words))
                rows.append([{"start": s, "length": n, "period": p} for s, p, n in found])
                texts.append(b" ".join(words))
            arrays = [pa.array(sizes, pa.int64()), pa.array(rows, pa.list_(RUN)), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.StructArray.from_arrays(arrays, ["n_words", "runs", "collapsed"])

    return runs(text)
