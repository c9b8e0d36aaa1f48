"""Stretches of a text that repeat themselves with a fixed period.

A run is a stretch of words in which words ``period`` apart are equal, that
holds at least three periods and ``LEAST_WORDS`` words, and that no neighbouring
word extends.  The period is the smallest one of the stretch.

The search is internal pattern matching.  A run of period q holds the dyadic
block (a block of ``2 ** k`` words at a multiple of its length) that starts
first in it, with ``2 ** k <= q``, and the same words again q places later.
So every block asks for its occurrences in the window after it: a range
successor query on a wavelet tree over the suffix array.  Occurrences in such a
short window form an arithmetic progression, so the first two and the last one
tell them all.  Their distances are the candidate periods, and comparing both
places word by word, in doubling steps, gives the run.  All blocks of many
texts are asked together in numpy.

A run always repeats a window of eight words within its text, so texts that
don't are never searched.

Words are separated by ASCII white space.  Defined results: a null or empty
text has no words and no runs; rows are independent, so repeated rows get equal
results; texts of any length are searched whole, with about 200 bytes of memory
per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.llm.frames import keyed_text, map_texts
from staylens.llm.hashes import MIX, run_hashes

LEAST_WORDS = 24

#: Level of the smallest blocks, eight words: every run holds one and its
#: repetition, whatever its period.
_FIRST_LEVEL = 3

_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class WaveletTree:
    """Order statistics of the values in any range of an array, for many
    queries at once."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            zero = values >> bit & 1 == 0
            before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(zero, out=before[1:])
            self.levels.append((bit, before))
            values = np.concatenate([values[zero], values[~zero]])

    def below(self, first: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values in ``[first, end)`` are less than ``value``."""
        count = np.zeros(len(first), np.int64)
        count[value >= 1 << len(self.levels)] = (end - first)[value >= 1 << len(self.levels)]
        open_ = value < 1 << len(self.levels)
        for bit, before in self.levels:
            a, b = before[first], before[end]
            one = value >> bit & 1 == 1
            count += np.where(one & open_, b - a, 0)
            first, end = np.where(one, first - a + before[-1], a), np.where(one, end - b + before[-1], b)
        return count

    def ranked(self, first: np.ndarray, end: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with ``rank`` smaller ones in ``[first, end)``."""
        value = np.zeros(len(first), np.int64)
        for bit, before in self.levels:
            a, b = before[first], before[end]
            one = rank >= b - a
            value |= one.astype(np.int64) << bit
            rank = np.where(one, rank - (b - a), rank)
            first, end = np.where(one, first - a + before[-1], a), np.where(one, end - b + before[-1], b)
        return value


class _Text:
    """Words as integers, with the order of all stretches of ``2 ** k`` words
    for each level ``k``."""

    def __init__(self, words: np.ndarray, longest: int):
        self.ranks = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
        size = 1
        while 6 * size <= longest or len(self.ranks) <= _FIRST_LEVEL:
            last = self.ranks[-1]
            next_ = np.zeros(len(last), np.int64)
            next_[: max(len(last) - size, 0)] = last[size:] + 1
            self.ranks.append(np.unique(last * (len(last) + 1) + next_, return_inverse=True)[1].astype(np.int64))
            size *= 2
        self.suffixes = np.argsort(self.ranks[-1], kind="stable")
        self.tree = WaveletTree(self.suffixes)

    def equal_words(self, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``a`` and ``b`` on (or, with ``back``, before
        them) are equal; ``a < b``."""
        total = np.zeros(len(a), np.int64)
        level = len(self.ranks) - 1
        while level >= 0:
            ranks, size = self.ranks[level], 1 << level
            x, y = (a - total - size, b - total - size) if back else (a + total, b + total)
            inside = (x >= 0) & (y < len(ranks))
            same = inside & (ranks[np.where(inside, x, 0)] == ranks[np.where(inside, y, 0)])
            total += size * same
            # Only the longest stretches can be equal more than once in a row.
            if level < len(self.ranks) - 1 or not same.any():
                level -= 1
        return total

    def distances(self, level: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Each block of ``level`` with the distances, ``low`` to ``high``, at
        which its words occur again."""
        ranks = self.ranks[level]
        counts = np.bincount(ranks)
        block = np.arange(0, len(ranks), 1 << level)
        block = block[counts[ranks[block]] > 1]
        end = np.cumsum(counts)[ranks[block]]
        first = end - counts[ranks[block]]

        before = self.tree.below(first, end, block + low)
        until = self.tree.below(first, end, block + high + 1)
        found = until > before
        block, first, end, before, until = (x[found] for x in (block, first, end, before, until))
        start = self.tree.ranked(first, end, before)
        last = self.tree.ranked(first, end, until - 1)
        second = self.tree.ranked(first, end, np.minimum(before + 1, until - 1))
        step = np.maximum(second - start, 1)
        number = (last - start) // step + 1
        index = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        block, start, step = (np.repeat(x, number) for x in (block, start, step))
        return block, start + index * step - block

    def runs(self) -> np.ndarray:
        """Rows of start, end and period, in order of start and period."""
        found = [np.zeros((0, 3), np.int64)]
        for level in range(_FIRST_LEVEL, len(self.ranks)):
            low = 1 if level == _FIRST_LEVEL else 1 << level
            windows = [(low, (1 << level) - 1)] if low == 1 else []
            for window in [*windows, (1 << level, (2 << level) - 1)]:
                block, period = self.distances(level, *window)
                start = block - self.equal_words(block, block + period, back=True)
                end = block + period + self.equal_words(block, block + period, back=False)
                long = end - start >= np.maximum(LEAST_WORDS, 3 * period)
                found.append(np.unique(np.stack([start, end, period], 1)[long], axis=0))
        found = np.unique(np.concatenate(found), axis=0)
        # A stretch also has the multiples of its period.
        smallest = np.ones(len(found), bool)
        smallest[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
        found = found[smallest]
        return found[np.lexsort([found[:, 2], found[:, 0]])]


def _repeating(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of the texts have some window of eight words twice."""
    window = run_hashes(words.astype(np.uint64) * MIX, 1 << _FIRST_LEVEL, MIX)
    order = np.argsort(window)
    again = window[order[1:]] == window[order[:-1]]
    a, b = order[:-1][again], order[1:][again]
    # Equal windows of one text are neighbours in a second order by text.
    owner = np.searchsorted(ends, np.concatenate([a, b]), "right")
    pairs = np.unique(np.stack([owner, np.concatenate([a, b])], 1), axis=0)
    keys = np.stack([pairs[:, 0], window[pairs[:, 1]].view(np.int64)], 1)
    keys = keys[np.lexsort([keys[:, 1], keys[:, 0]])]
    twice = np.zeros(len(starts), bool)
    twice[keys[1:, 0][(keys[1:] == keys[:-1]).all(1)]] = True
    return twice


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, as rows of start, length and period."""
    none = np.zeros((0, 3), np.int64)
    result = [none] * len(texts)
    which = [i for i, words in enumerate(texts) if len(words) >= LEAST_WORDS]
    for round_ in range(2):
        if not which:
            return result
        # A word of its own ends each text, so nothing matches across it.
        number = {w: i for i, w in enumerate(set().union(*[texts[i] for i in which]))}
        ids = [i for t in which for i in [*map(number.__getitem__, texts[t]), -1]]
        ids = np.array(ids, np.int64)
        ends = np.flatnonzero(ids < 0) + 1
        ids[ends - 1] = len(number) + np.arange(len(which))
        starts = np.concatenate([[0], ends[:-1]])
        if round_ == 0:
            which = np.array(which)[_repeating(ids, starts, ends)].tolist()
    runs = _Text(ids, int((ends - starts).max())).runs()
    cuts = np.searchsorted(runs[:, 0], [*starts, len(ids)]).tolist()
    for i, start, first, end in zip(which, starts.tolist(), cuts, cuts[1:]):
        part = runs[first:end]
        result[i] = np.stack([part[:, 0] - start, part[:, 1] - part[:, 0], part[:, 2]], 1)
    return result


def collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` with only the first period of every run."""
    if not len(runs):
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, runs, text`` of every row: the runs by start and period, counted
    in words from 0, and the text with only the first period of each, its words
    joined by single spaces."""

    def search(batch, texts):
        words = [(t or b"").split() for t in texts]
        runs = find_runs(words)
        flat = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
        offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
        parts = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
        kept = pa.array([b" ".join(collapsed(w, r)) for w, r in zip(words, runs)], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays(
            [batch.column(key), pa.ListArray.from_arrays(offsets, parts), kept], [key, "runs", "text"]
        )

    kind = docs.schema[key].dataType.simpleString()
    return map_texts(keyed_text(docs, key, text), f"`{key}` {kind}, runs {_RUNS}, text string", search)
