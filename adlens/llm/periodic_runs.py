"""Periodic runs of words in a text, and the text without their repeats.

A run is a stretch of words that repeats with a period of q words, at least twice
and over at least ``LEAST_WORDS`` words, and that no neighbouring word extends.

1. For each period, words on a grid as wide as the period are compared with those one
   period later; the grids of all periods make a harmonic series of comparisons.
   Each run holds an equal pair on its grid.  A few words around such a pair tell chance
   hits from repeats, so that most texts need no more.
2. How far a pair stays equal is its longest common extension.  Only the suffixes
   at a difference cover's positions are sorted.  Any two positions reach two of these after
   the same few words, which are compared directly; a sparse table of minima over
   the sorted suffixes gives the rest.
3. The extensions to both sides give the run.  Multiples of a period find the same run
   again, and the smallest period counts.

Defined cases: a null or empty text has no runs and collapses to an empty text;
very long texts are searched whole, many short ones at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import text_bytes, with_columns

LEAST_WORDS = 12
#: Every difference modulo 13 is one between two of these residues.
CYCLE, COVER = 13, (0, 1, 3, 9)
#: Pairs of positions that are extended at once.
PAIRS = 1 << 17


class Extensions:
    """How many words from two positions on are equal, for many pairs at once.

    ``words`` are numbers of at least 0; each text in them ends with a negative
    number of its own.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.full(2 * CYCLE, np.iinfo(np.int64).min)])
        residues = np.zeros(CYCLE, bool)
        residues[list(COVER)] = True
        self.sampled = np.flatnonzero(residues[np.arange(len(words)) % CYCLE])
        self.number = np.full(len(self.words), -1)
        self.number[self.sampled] = np.arange(len(self.sampled))
        self.shift = np.array([[min(d for d in range(CYCLE) if residues[(a + d) % CYCLE] and residues[(b + d) % CYCLE]) for b in range(CYCLE)] for a in range(CYCLE)])
        levels = self._ranked()
        order = np.argsort(levels[-1])
        self.rank = levels[-1]
        # Neighbours in the order: whole blocks by falling size, then single words.
        a, b = self.sampled[order[:-1]], self.sampled[order[1:]]
        common = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            x, y = (self.number[np.minimum(p + common, len(self.words) - 1)] for p in (a, b))
            same = (x >= 0) & (y >= 0) & (levels[level][x] == levels[level][y])
            common += same * (CYCLE << level)
        common += self._equal_words(a + common, b + common, np.full(len(a), CYCLE))
        self.minima = [common]
        while len(self.minima[-1]) > 1 << (len(self.minima) - 1):
            last, step = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def _ranked(self) -> list[np.ndarray]:
        """The ranks of the sampled suffixes by their first CYCLE words, twice as many, and so on."""
        windows = np.lib.stride_tricks.sliding_window_view(self.words, CYCLE)[self.sampled]
        levels = [_ranks(list(windows.T[::-1]))]
        while len(levels[-1]) and levels[-1].max() + 1 < len(self.sampled):
            later = self.number[np.minimum(self.sampled + (CYCLE << (len(levels) - 1)), len(self.words) - 1)]
            levels.append(_ranks([np.where(later >= 0, levels[-1][later], -1), levels[-1]]))
        return levels

    def _equal_words(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """The equal words from each pair on, one after another up to ``most``."""
        found = np.zeros(len(a), np.int64)
        live = np.flatnonzero(most > 0)
        while len(live):
            n = found[live]
            live = live[self.words[a[live] + n] == self.words[b[live] + n]]
            found[live] += 1
            live = live[found[live] < most[live]]
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        shift = self.shift[a % CYCLE, b % CYCLE]
        found = self._equal_words(a, b, shift)
        on = np.flatnonzero((found == shift) & (np.maximum(a, b) + shift < len(self.words) - 2 * CYCLE))
        if len(on):
            x, y = (self.rank[self.number[p[on] + shift[on]]] for p in (a, b))
            low, high = np.minimum(x, y), np.maximum(x, y)
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level):
                at = np.flatnonzero(level == k)
                least = self.minima[k]
                found[on[at]] += np.minimum(least[low[at]], least[high[at] - (1 << k)])
        return found


def _ranks(keys: list[np.ndarray]) -> np.ndarray:
    """The rank of each position by its keys, the last one first; equal ones share a rank."""
    order = np.lexsort(keys)
    apart = np.zeros(len(order), bool)
    for key in keys:
        apart[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(apart)
    return ranks


def grid_pairs(words: np.ndarray, sizes: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Equal pairs (position, period) on the grids of all periods.

    The texts lie one after another, the longest first, each followed by its end.
    """
    ends = np.cumsum(sizes + 1)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)

    def within_texts() -> tuple[np.ndarray, np.ndarray]:
        at, period = (np.concatenate(x) for x in zip(*found, strict=True))
        same = owner[at] == owner[at + period]
        return at[same], period[same]

    held, found = 0, []
    for period in range(1, int(sizes[0]) // 2 + 1 if len(sizes) else 1):
        end = ends[np.searchsorted(-sizes, -max(2 * period, least), side="right") - 1]
        if sizes[0] < least:
            return
        # A run stays equal to itself one period later for at least this many words.
        step = max(period, least - period)
        at = np.flatnonzero(words[: end - period : step] == words[period:end:step]) * step
        if len(at):
            found.append((at, np.full(len(at), period)))
            held += len(at)
        if held > PAIRS:
            yield within_texts()
            held, found = 0, []
    if found:
        yield within_texts()


def _repeats(words: np.ndarray, at: np.ndarray, period: np.ndarray, few: int) -> np.ndarray:
    """Whether at least ``few`` words in a row around each pair equal those one period later."""
    before, after = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    for found, way in ((after, 1), (before, -1)):
        live = np.arange(len(at))
        for k in range(1, few + 1):
            place = at[live] + way * k
            inside = (place >= 0) & (place + period[live] < len(words))
            live, place = live[inside], place[inside]
            live = live[words[place] == words[place + period[live]]]
            found[live] = k
    return 1 + before + after >= few


def runs(words: np.ndarray, sizes: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, smallest period) of all runs, by start and period, in texts laid out as for :func:`grid_pairs`."""
    few = (least + 1) // 2
    ends = np.cumsum(sizes + 1)
    repeating = np.zeros(len(sizes), bool)
    for at, period in grid_pairs(words, sizes, least):
        at = at[_repeats(words, at, period, few)]
        repeating[np.searchsorted(ends, at, side="right")] = True
    found = [np.empty((0, 3), np.int64)]
    if repeating.any():
        inside = np.repeat(repeating, sizes + 1)
        part, origin = words[inside], np.flatnonzero(inside)
        forward, backward, last = Extensions(part), Extensions(part[::-1]), len(part) - 1
        for at, period in grid_pairs(part, sizes[repeating], least):
            real = _repeats(part, at, period, few)
            at, period = at[real], period[real]
            after, before = forward(at, at + period), backward(last - at, last - at - period) - 1
            start, end = at - before, at + period + after
            long = end - start >= np.maximum(least, 2 * period)
            rows = np.stack([start, end, period], axis=1)[long]
            found = [_smallest_periods(np.concatenate([*found, rows]))]
        found[0][:, 0], found[0][:, 1] = origin[found[0][:, 0]], origin[found[0][:, 1] - 1] + 1
    start, end, period = found[0].T
    order = np.lexsort([period, start])
    return start[order], end[order], period[order]


def _smallest_periods(rows: np.ndarray) -> np.ndarray:
    rows = rows[np.lexsort(rows.T[::-1])]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    return rows[first]


def collapse_runs(docs: DataFrame, text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` by start and period, and ``collapsed``.

    The collapsed text keeps the first period of every run, with single spaces
    between all its words.
    """

    def prepare():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            split = [value.split() for value in text_bytes(batch, text)]
            order = sorted(range(len(split)), key=lambda i: -len(split[i]))
            sizes = np.array([len(split[i]) for i in order], np.int64)
            numbers = defaultdict(count().__next__)
            words = np.empty(int(sizes.sum()) + len(sizes), np.int64)
            ends = np.cumsum(sizes + 1)
            for k, i in enumerate(order):
                words[ends[k] - 1 - sizes[k] : ends[k] - 1] = np.fromiter(map(numbers.__getitem__, split[i]), np.int64, len(split[i]))
                words[ends[k] - 1] = -1 - k
            start, end, period = runs(words, sizes, least)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, end, -1)
            gone = np.cumsum(change) > 0
            found, texts = [[] for _ in split], [b" ".join(own) for own in split]
            owner = np.searchsorted(ends, start, side="right")
            for k, s, e, p in zip(owner.tolist(), start.tolist(), end.tolist(), period.tolist(), strict=True):
                found[order[k]].append({"start": s - int(ends[k] - 1 - sizes[k]), "length": e - s, "period": p})
            for k in np.unique(owner):
                own, first = split[order[k]], ends[k] - 1 - sizes[k]
                texts[order[k]] = b" ".join(own[j] for j in np.flatnonzero(~gone[first : first + sizes[k]]))
            run = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
            return [pa.array([len(own) for own in split], pa.int64()), pa.array(found, pa.list_(run)), pa.array(texts, pa.binary()).cast(pa.string())]

        return compute

    added = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return with_columns(docs, text, added, prepare)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its runs' number, the longest of them, and the SHA-256 of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    # The greatest length first, then the smallest start and period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    return (
        collapse_runs(docs.select("doc_id", "text"))
        .withColumn("_longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            (-F.col("_longest.col2")).alias("start"),
            F.col("_longest.length").alias("length"),
            (-F.col("_longest.col3")).alias("period"),
            F.expr("1000 * _longest.length div -_longest.col3").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
