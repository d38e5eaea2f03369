"""Find passages of a text that repeat themselves over and over, and keep one copy of what they repeat.

A run is a stretch of words that are equal to the words one period earlier, at least four periods long. Any such run
holds a block whose length is a power of two, no less than the period, and whose start is a multiple of half its length.
The next place where that block occurs is one period on. So every block asks for its next occurrence in the window
after it: the suffix array has all occurrences of a block side by side, and a wavelet tree over it finds the nearest
one behind a position. What is found is extended as far as the period holds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cardwatch.llm.text import chunks, whole_text

#: A run has at least so many words, and is at least so many periods long.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: The power of two that is the length of the shortest blocks; they find periods of one to four words.
FIRST_LEVEL = 2
#: Characters of text that share a suffix array; a longer text has one of its own.
CHUNK_CHARS = 400_000


class SuffixArray:
    """The suffixes of a row of numbers in order, by prefix doubling.

    ``places[k]`` tells for each position where in the order the suffixes begin that start with the same 2 ** k numbers.
    ``repeated[k]`` has the positions whose 2 ** k numbers occur elsewhere, in order of their suffixes.
    The row must end with a number that occurs once.
    """

    def __init__(self, numbers: np.ndarray):
        order, size = np.argsort(numbers, kind="stable"), len(numbers)
        self.places, self.repeated = [], []
        slots, starts = np.arange(size), np.diff(numbers[order], prepend=-1) != 0
        place, positions = np.empty(size, dtype=np.int64), order
        while True:
            first = np.maximum.accumulate(np.where(starts, slots, 0))
            place[positions] = first
            self.places.append(place.astype(np.int32))
            alone = starts & np.append(starts[1:], True)
            slots, positions = slots[~alone], positions[~alone]
            self.repeated.append(positions)
            if not len(positions):
                break
            # Suffixes alike so far differ, or not, in as many numbers more.
            keys = place[positions] * size + place[np.minimum(positions + (1 << len(self.places) - 1), size - 1)]
            by_key = np.argsort(keys, kind="stable")
            positions, keys = positions[by_key], keys[by_key]
            order[slots] = positions
            starts = np.diff(keys, prepend=-1) != 0
        self.order = order

    def common(self, one: np.ndarray, other: np.ndarray, back: bool = False) -> np.ndarray:
        """How many numbers from two positions on, or before them, are the same."""
        size, total = len(self.order), np.zeros(len(one), dtype=np.int64)
        for level in range(len(self.places) - 1, -1, -1):
            step, place = 1 << level, self.places[level]
            a, b = (one - total - step, other - total - step) if back else (one + total, other + total)
            inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < size)
            same = inside & (place[np.where(inside, a, 0)] == place[np.where(inside, b, 0)])
            total += np.where(same, step, 0)
        return total


class WaveletTree:
    """A row of the numbers 0 to its length - 1, cut bit by bit, for questions about parts of the row."""

    def __init__(self, row: np.ndarray):
        self.size, self.levels = len(row), []
        for bit in range(max(1, len(row) - 1).bit_length() - 1, -1, -1):
            ones = (row >> bit & 1).astype(bool)
            zeros = np.concatenate(([0], np.cumsum(~ones)))
            self.levels.append((bit, zeros))
            row = np.concatenate((row[~ones], row[ones]))

    def successor(self, first: np.ndarray, last: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest number from ``least`` on in each part [first, last) of the row; the row's length if none."""
        low, high, smaller = first, last, np.zeros(len(first), dtype=np.int64)
        for bit, zeros in self.levels:
            a, b, up = zeros[low], zeros[high], (least >> bit & 1).astype(bool)
            smaller += np.where(up, b - a, 0)
            low, high = np.where(up, zeros[-1] + low - a, a), np.where(up, zeros[-1] + high - b, b)
        # The number wanted has so many smaller ones in its part.
        none = (smaller >= last - first) | (least >= self.size)
        low, high, found = first, last, np.zeros(len(first), dtype=np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            up = smaller >= b - a
            smaller = np.where(up, smaller - (b - a), smaller)
            found += np.where(up, 1 << bit, 0)
            low, high = np.where(up, zeros[-1] + low - a, a), np.where(up, zeros[-1] + high - b, b)
        return np.where(none, self.size, found)


def find_runs(numbers: np.ndarray) -> np.ndarray:
    """Start, length and period of every run in a row of numbers, a row each, by start and then period.

    No run is longer on either side, and none has a shorter period. The last number of the row must occur once.
    """
    suffixes, found = SuffixArray(numbers), []
    blocks = []
    for level in range(FIRST_LEVEL, len(suffixes.places)):
        length, positions = 1 << level, suffixes.repeated[level]
        first = suffixes.places[level][positions]
        last = np.searchsorted(first, first, side="right") - np.searchsorted(first, first) + first
        even = positions % (length // 2) == 0
        blocks.append((positions[even], first[even].astype(np.int64), last[even], np.full(even.sum(), length)))
    if not sum(len(positions) for positions, *_ in blocks):
        return np.empty((0, 3), dtype=np.int64)
    positions, first, last, length = map(np.concatenate, zip(*blocks))
    period = WaveletTree(suffixes.order).successor(first, last, positions + 1) - positions
    near = (period <= length) & (positions + period < len(numbers))
    positions, period = positions[near], period[near]
    start = positions - suffixes.common(positions, positions + period, back=True)
    end = positions + period + suffixes.common(positions, positions + period)
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    found = np.stack((start, period, end - start), axis=1)[long]
    return np.unique(found, axis=0)[:, [0, 2, 1]]


def repeats(texts: pd.Series) -> pd.DataFrame:
    """Starts, lengths and periods of each text's runs, and the text without what a run repeats."""
    rows = []
    for chunk in chunks(texts, CHUNK_CHARS):
        words = [text.encode().split() for text in chunk]
        # Each text is closed by a word of its own, so nothing is found across texts.
        closed = [word for n, text in enumerate(words) for word in (*text, n)]
        runs = find_runs(pd.factorize(np.array(closed, dtype=object))[0]) if closed else np.empty((0, 3), dtype=int)
        bounds = np.cumsum([0, *(len(text) + 1 for text in words)])
        parts = np.searchsorted(runs[:, 0], bounds)
        for n, text in enumerate(words):
            own = runs[parts[n] : parts[n + 1]] - [bounds[n], 0, 0]
            if len(own):
                dropped = np.zeros(len(text) + 1, dtype=np.int64)
                np.add.at(dropped, own[:, 0] + own[:, 2], 1)
                np.add.at(dropped, own[:, 0] + own[:, 1], -1)
                text = [text[at] for at in np.flatnonzero(np.cumsum(dropped)[:-1] == 0)]
            rows.append((*own.T, b" ".join(text).decode()))
    return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])


def repeats_of(text: Column | str) -> Column:
    """A struct for a text column: its runs as parallel lists, and the text with each run cut to one period.

    Words are what ASCII white space separates; positions are word numbers from 0. The words that stay are joined by
    one space. A null text counts as empty and has no runs.
    """
    found = pandas_udf(repeats, "starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    return found(whole_text(text))


def find_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, runs (a list of start, length, period) and collapsed (the text that stays)."""
    found = docs.select("doc_id", repeats_of(docs["text"]).alias("found"))
    runs = F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"),
                        F.col("found.periods").alias("period"))
    return found.select("doc_id", runs.alias("runs"), "found.collapsed")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the one with the most periods, and digests of all runs and the rest."""
    # Quotients of numbers of this size differ as doubles wherever the fractions do.
    strength = F.transform("runs", lambda run: F.struct(
        (run["length"] / run["period"]).alias("exponent"), (-run["start"]).alias("before"),
        (-run["period"]).alias("shorter"), run.alias("run")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    best = find_repeats(docs).select("doc_id", "runs", "collapsed", F.array_max(strength)["run"].alias("best"))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
