"""Find stretches of a text that repeat the same words over and over.

A run is a stretch of words with a period q (words q apart are the same) that
goes on for at least four periods. Such a run holds a block of 2^k words, at a
multiple of 2^k, that is longer than q but not than 2q, and the block occurs
again exactly q words before or after, no nearer. So the nearest occurrences of
each block tell all periods that a text can have. They are looked up in a
wavelet tree over the text's suffixes in alphabetical order, where suffixes
that begin with the same block stand side by side.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkrank.llm.words import AS_WRITTEN, split_words, with_text_columns

#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4


class Suffixes(NamedTuple):
    """Suffixes of several texts in order: text after text, then by their words.

    ``ranks[k][i]`` is the place of the first suffix that begins with the same
    2^k words as that at ``i``, in the same text; one -1 stands at the end.
    ``groups[k]`` has the first place of each group of two or more such
    suffixes and the place after its last.
    """

    order: np.ndarray
    ranks: list[np.ndarray]
    groups: list[tuple[np.ndarray, np.ndarray]]


def sort_suffixes(ids: np.ndarray, starts: np.ndarray) -> Suffixes:
    """Sort by 1, 2, 4 ... words, each time only suffixes that are not yet told apart."""
    n = len(ids)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    stop = np.repeat(starts[1:], np.diff(starts))
    places, order = np.arange(n), np.arange(n)
    keys = text * (int(ids.max()) + 1 if n else 1) + ids
    rank, ranks, groups = np.full(n + 1, -1, np.int32), [], []
    while True:
        by_key = np.argsort(keys, kind="stable")
        keys = keys[by_key]
        order[places] = order[places][by_key]
        begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else places[:0]
        sizes = np.diff(np.append(begins, len(keys)))
        rank = rank.copy()
        rank[order[places]] = np.repeat(places[begins], sizes)
        ranks.append(rank)
        several = sizes > 1
        groups.append((places[begins[several]], places[begins[several]] + sizes[several]))
        places = places[np.repeat(several, sizes)]
        if not len(places):
            return Suffixes(order, ranks, groups)
        follow = order[places] + (1 << len(ranks) - 1)
        after = np.where(follow < stop[order[places]], rank[np.minimum(follow, n)] + 1, 0)
        keys = rank[order[places]].astype(np.int64) * (n + 1) + after


class WaveletTree:
    """Different numbers below their count, for questions about any stretch of them.

    Each level parts the numbers by one bit, the highest first, and keeps how
    many with a 0 stand before each place. All arguments are arrays.
    """

    def __init__(self, values: np.ndarray):
        self.bits = range(max(1, int(len(values) - 1).bit_length()) - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            ones = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate(([0], np.cumsum(~ones))).astype(np.int32))
            values = np.concatenate((values[~ones], values[ones]))

    def less(self, start: np.ndarray, stop: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many of the numbers from ``start`` to ``stop`` are less than ``bound``."""
        count = np.zeros(len(start), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            one = (bound >> bit & 1).astype(bool)
            a, b = zeros[start], zeros[stop]
            count += np.where(one, b - a, 0)
            start, stop = np.where(one, zeros[-1] + start - a, a), np.where(one, zeros[-1] + stop - b, b)
        return count

    def smallest(self, start: np.ndarray, stop: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The number from ``start`` to ``stop`` that ``nth`` others there are less than."""
        found = np.zeros(len(start), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            a, b = zeros[start], zeros[stop]
            one = nth >= b - a
            nth = np.where(one, nth - (b - a), nth)
            found |= one.astype(np.int64) << bit
            start, stop = np.where(one, zeros[-1] + start - a, a), np.where(one, zeros[-1] + stop - b, b)
        return found


def _candidates(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """(place, period): the words of a block at ``place`` come again ``period`` words later."""
    nothing = np.empty(0, np.int64)
    if len(suffixes.groups) < 2 or not len(suffixes.groups[1][0]):
        return nothing, nothing
    # Only suffixes that share two words with another one matter.
    first, last = suffixes.groups[1]
    slots = np.concatenate([nothing, np.repeat(first - np.concatenate(([0], np.cumsum(last - first)[:-1])), last - first)
                            + np.arange((last - first).sum())])
    at = np.sort(suffixes.order[slots])
    tree = WaveletTree(np.searchsorted(at, suffixes.order[slots]))
    places, periods = [nothing], [nothing]
    for level, (first, last) in enumerate(suffixes.groups[1:], 1):
        if not len(first):
            continue
        size = 1 << level
        number = np.flatnonzero(at % size == 0)
        rank = suffixes.ranks[level][at[number]]
        group = np.searchsorted(first, rank, "right") - 1
        inside = (group >= 0) & (first[group] == rank)  # others have no second occurrence
        number, group = number[inside], group[inside]
        start, stop = np.searchsorted(slots, first[group]), np.searchsorted(slots, last[group] - 1) + 1
        before = tree.less(start, stop, number)
        for step, there in ((1, before + 1 < stop - start), (-1, before > 0)):
            other = at[tree.smallest(start[there], stop[there], before[there] + step)]
            here = at[number[there]]
            period = np.abs(other - here)
            near = (period < size) & (2 * period >= size)
            places.append(np.minimum(here, other)[near])
            periods.append(period[near])
    return np.concatenate(places), np.concatenate(periods)


def find_runs(ids: np.ndarray, starts: np.ndarray, least_words: int = LEAST_WORDS,
              least_periods: int = LEAST_PERIODS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, stop, period) of all runs of word numbers, by start, then period.

    Text ``i`` has ``ids[starts[i]:starts[i + 1]]``. The period is the least
    one, and the run goes as far as it holds.
    """
    if least_periods < 4:
        raise ValueError("runs of fewer than four periods are not all found")
    suffixes = sort_suffixes(ids, starts)
    start, period = _candidates(suffixes)
    stop = start + period
    text_start = starts[np.searchsorted(starts, start, "right") - 1]
    for level in range(len(suffixes.ranks) - 1, -1, -1):
        rank, size = suffixes.ranks[level], 1 << level
        stop = stop + size * (rank[stop - period] == rank[stop])
        earlier = np.maximum(start - size, 0)
        start = np.where((start - size >= text_start) & (rank[earlier] == rank[earlier + period]), earlier, start)
    long = stop - start >= np.maximum(least_words, least_periods * period)
    found = np.unique(np.stack([start[long], stop[long], period[long]]), axis=1)
    # Multiples of a period hold for the same words; the least one comes first.
    least = np.append(True, (np.diff(found[:2]) != 0).any(axis=0))[:found.shape[1]]
    start, stop, period = found[:, least]
    by_start = np.lexsort((period, start))
    return start[by_start], stop[by_start], period[by_start]


def collapse_runs(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS,
                  least_periods: int = LEAST_PERIODS, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``, the text with each run cut down to its first period.

    Words are parted by ASCII white space and compared as written. A run is
    (start, length, period) in words and is listed by start, then period. In
    ``collapsed`` one space stands between words. A null text is an empty one.
    Repeated rows are each searched; columns of ``docs`` with the new names, in
    any case, are replaced.
    """
    def compute(batch: pa.RecordBatch) -> list:
        words = split_words(batch.column(text), AS_WRITTEN)
        start, stop, period = find_runs(words.ids, words.starts, least_words, least_periods)
        owner = np.searchsorted(words.starts, start, "right") - 1
        runs = pa.StructArray.from_arrays([pa.array(values, pa.int64()) for values in (
            start - words.starts[owner], stop - start, period)], ["start", "length", "period"])
        ends = np.searchsorted(start, words.starts).astype(np.int32)
        change = np.zeros(len(words.ids) + 1, np.int32)
        np.add.at(change, start + period, 1)
        np.add.at(change, stop, -1)
        kept = np.cumsum(change[:-1]) == 0
        places = np.concatenate(([0], np.cumsum(kept)))[words.starts].astype(np.int32)
        left = words.vocabulary.take(pa.array(words.ids[kept])).cast(pa.string())
        return [pa.array(np.diff(words.starts), pa.int64()), pa.ListArray.from_arrays(pa.array(ends), runs),
                pc.binary_join(pa.ListArray.from_arrays(pa.array(places), left), " ")]

    return with_text_columns(docs, text, "n_words long, runs array<struct<start: long, length: long, period: long>>, "
                             "collapsed string", compute, keep_text)
