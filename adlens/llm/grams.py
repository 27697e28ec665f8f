"""Byte n-grams of normalised texts: counting them with Spark and scoring texts by them.

A text is normalised to its words, ASCII letters in lower case, joined by one
space and closed by a line feed.  An n-gram of up to seven bytes is one integer
with the oldest byte lowest.  Every byte has one n-gram, the text's first bytes
with line feeds before them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import slices, text_bytes


#: Ranges of keys that are merged one after another.
MERGED_RANGES = 16


def normalised(text: bytes) -> bytes:
    return b" ".join(text.lower().split()) + b"\n"


def packed(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts in one row, and where each text's begin."""
    gap = b"\n" * (order - 1)
    joined = b"\n" * 8 + gap.join(texts)
    windows = np.ndarray(len(joined) - 8, "<u8", joined, 1, (1,)) >> np.uint64(64 - 8 * order)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(lengths) - lengths
    inside = np.ones(len(windows), bool)
    for shift in range(order - 1):
        inside[starts[1:] + (order - 1) * np.arange(len(texts) - 1) + shift] = False
    return windows[inside], starts


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and the place of each value among them; fast where values come in sorted runs."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return values[new], place


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts.

    The parts are merged range by range, which needs little memory beyond the result.
    """
    orders = [None if (k[1:] >= k[:-1]).all() else np.argsort(k, kind="stable") for k, _ in parts]
    parts = [part if order is None else (part[0][order], part[1][order]) for part, order in zip(parts, orders, strict=True)]
    longest = max((k for k, _ in parts), key=len)
    cuts = longest[len(longest) * np.arange(1, MERGED_RANGES) // MERGED_RANGES] if len(longest) else longest
    ends = [[0, *np.searchsorted(k, cuts), len(k)] for k, _ in parts]
    found = [(longest[:0], np.zeros(0, np.int64))]
    for r in range(len(cuts) + 1):
        keys, n = (np.concatenate([part[side][e[r] : e[r + 1]] for part, e in zip(parts, ends, strict=True)]) for side in (0, 1))
        if len(keys):
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            found.append((keys[first], np.add.reduceat(n[order], first).astype(np.int64)))
    return np.concatenate([k for k, _ in found]), np.concatenate([n for _, n in found])


def count_grams(docs: DataFrame, order: int, text: str = "text") -> DataFrame:
    """(gram, n) over the whole texts; each task sends a gram once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for part in slices(batch, text):
                grams, _ = packed([normalised(x) for x in text_bytes(part, text)], order)
                found.append(np.unique(grams, return_counts=True))
                # Merging only what has grown as large as the rest keeps the work in proportion to the text.
                if sum(len(keys) for keys, _ in found[1:]) >= len(found[0][0]):
                    found = [merged(found)]
        for keys, n in [merged(found)] if found else []:
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n)], names=["gram", "n"])

    counts = docs.select(text).mapInArrow(run, "gram bigint, n bigint")
    return counts.groupBy("gram").agg(F.sum("n").alias("n"))


def newest(gram: Column, order: int, kept: int) -> Column:
    """The last ``kept`` bytes of n-grams of ``order`` bytes."""
    return F.shiftright(gram, 8 * (order - kept))


class TextScores:
    """Sums of a score over each text's n-grams.

    ``score`` is asked only for n-grams that the cache doesn't hold.
    """

    def __init__(self, score: Callable[[np.ndarray], np.ndarray], order: int, bits: int = 21):
        self.score, self.order, self.shift = score, order, np.uint64(64 - bits)
        self.keys = np.full(1 << bits, np.iinfo(np.uint64).max)
        self.values = np.zeros(1 << bits)

    def slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def of_grams(self, grams: np.ndarray) -> np.ndarray:
        slots = self.slot(grams)
        found, missed = self.values[slots], self.keys[slots] != grams
        if missed.any():
            wanted = grams[missed]
            keys = np.unique(wanted)
            values = self.score(keys)
            found[missed] = values[np.searchsorted(keys, wanted)]
            slots = self.slot(keys)
            # Where two keys share a slot, either may stay, with its own value.
            order = np.unique(slots, return_index=True)[1]
            self.keys[slots[order]], self.values[slots[order]] = keys[order], values[order]
        return found

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """One sum for each normalised text."""
        if not texts:
            return np.zeros(0)
        grams, starts = packed(texts, self.order)
        return np.add.reduceat(self.of_grams(grams), starts)
