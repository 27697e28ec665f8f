"""How the sources of a language differ in their use of words.

1. Every task indexes its documents in memory: for each language, word and source
   the occurrences and the documents.  A full index leaves as a run in word order.
2. The runs are dealt by a hash of language and word.  Spark merges them in order, and one
   pass over the merged rows turns each word that is common enough into one posting
   list of its sources.
3. A source's share of a word is ``p = 1 + floor(SCALE * (n + 5) / (N + 5 * V))``, with
   N its occurrences of the language's V common words.
4. Two sources differ by the sum of the differences of all shares.  A word that
   neither has gives the same difference each time, so this sum starts from V times
   that value.  The posting lists are then read once, and each corrects the
   sums of the sources that it names.

All sums are whole numbers, so the result doesn't depend on the order of rows.  The
totals of the sources are broadcast; they are one number for each source, while the
result holds one row for each pair of them.

Defined cases: a null text, language or source is read as an empty one; a source
without words has a share of every common word, too; repeated rows count each time.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.batches import slices, text_bytes
from adlens.sources.storage import checkpoint_dir

LEAST_DOCUMENTS = 30
MOST_TERMS = 50
SCALE_STEPS = (1000, 1000, 1000)
#: Entries of a task's index at which it leaves as a run.
HELD = 1 << 18
#: Counts that are compared at once.
CELLS = 1 << 18

#: ASCII letters in lower case; any other ASCII character parts words.
LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


RUNS = pa.schema({"lang": pa.string(), "term": pa.string(), "source": pa.string(), "n": pa.int64(), "documents": pa.int64()})
POSTINGS = pa.schema({"lang": pa.string(), "term": pa.string(), "sources": pa.list_(pa.string()), "counts": pa.list_(pa.int64())})
PARTS = pa.schema({"lang": pa.string(), "source": pa.string(), "part": pa.string(), "item": pa.string(), "value": pa.int64()})


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), schema.types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * n / total), digit by digit, exact for totals up to 9 * 10^15."""
    whole, rest = np.divmod(n, total)
    for step in SCALE_STEPS:
        more, rest = np.divmod(rest * step, total)
        whole = whole * step + more
    return whole + 1


def _run(index: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    """The index's rows in the order of their words."""
    parts = []
    for (lang, source), (occurrences, documents) in index.items():
        n = len(occurrences)
        terms = pa.array(list(occurrences), pa.binary()).cast(pa.string())
        # Both counters got their words in the same order.
        counts = [pa.array(np.fromiter(c.values(), np.int64, n)) for c in (occurrences, documents)]
        parts.append(pa.RecordBatch.from_arrays([pa.repeat(lang, n), terms, pa.repeat(source, n), *counts], schema=RUNS))
    table = pa.Table.from_batches(parts)
    yield from table.take(pc.sort_indices(table["term"])).to_batches(1 << 16)


def indexed(docs: DataFrame) -> DataFrame:
    """Runs of (lang, term, source, n, documents) over the whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = defaultdict(lambda: (Counter(), Counter()))
        held = 0
        for batch in batches:
            for part in slices(batch, "text"):
                groups = zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), strict=True)
                for group, text in zip(groups, text_bytes(part, "text"), strict=True):
                    occurrences, documents = index[group]
                    words = text.translate(LETTERS).split()
                    held -= len(occurrences)
                    occurrences.update(words)
                    documents.update(dict.fromkeys(words).keys())
                    held += len(occurrences)
                if held >= HELD:
                    yield from _run(index)
                    index.clear()
                    held = 0
        if held:
            yield from _run(index)

    return docs.mapInArrow(run, "lang string, term string, source string, n bigint, documents bigint")


def postings(runs: DataFrame, least: int) -> DataFrame:
    """(lang, term, sources, counts) for each word that ``least`` documents of the language hold."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = RUNS.empty_table()
        for batch in chain(batches, [None]):
            table = pa.Table.from_batches([*held.to_batches(), *([batch] if batch else [])], RUNS).combine_chunks()
            if not table.num_rows:
                continue
            apart = [pc.not_equal(table[c][1:], table[c][:-1]).to_numpy() for c in ("lang", "term")]
            starts = np.concatenate([[0], np.flatnonzero(apart[0] | apart[1]) + 1])
            # The last word may go on in the next batch.
            end = starts[-1] if batch else table.num_rows
            starts, held = starts[starts < end], table[end:]
            if not len(starts):
                continue
            ends = np.append(starts[1:], end)
            common = np.add.reduceat(table["documents"].to_numpy()[:end], starts) >= least
            sizes = np.diff(np.append(starts, end))
            rows = table[:end].filter(pa.array(np.repeat(common, sizes))).select(["lang", "term", "source", "n"])
            lang, term, source, n = (c.to_numpy() for c in rows.columns)
            found, start = [], 0
            for size in sizes[common]:
                counts = Counter()
                for k in range(start, start + size):
                    counts[source[k]] += int(n[k])
                found.append((lang[start], term[start], list(counts), list(counts.values())))
                start += size
            if found:
                yield _as_batch(found, POSTINGS)

    merged = runs.repartition("lang", "term").sortWithinPartitions("lang", "term")
    return merged.mapInArrow(merge, "lang string, term string, sources array<string>, counts array<bigint>")


class Language:
    """The smoothed totals of one language's sources, and what its posting lists add up to."""

    def __init__(self, sources: list[str], totals: list[int], terms: int, most: int):
        self.sources, self.most = sources, most
        self.place = {source: i for i, source in enumerate(sources)}
        # The last column stands for the language as a whole.
        self.totals = np.array([*totals, sum(totals)], np.int64) + 5 * terms
        self.absent = shares(np.full(len(self.totals), 5), self.totals)
        self.twice = np.zeros((len(sources), len(sources)), np.int64)
        self.best: list[list[tuple[int, str]]] = [[] for _ in sources]

    def add(self, rows: list[tuple[str, list[str], list[int]]]) -> None:
        """Correct the sums by a block of posting lists (term, sources, counts)."""
        n = np.zeros((len(rows), len(self.totals)), np.int64)
        for i, (_, sources, counts) in enumerate(rows):
            n[i, [self.place[s] for s in sources]] = counts
        n[:, -1] = n.sum(axis=1)
        share, has, base = shares(n + 5, self.totals), n[:, :-1] > 0, self.absent[:-1]
        for a in range(len(self.sources)):
            own = np.flatnonzero(has[:, a])
            if len(own):
                apart = np.abs(share[own, a, None] - share[own, :-1]) - np.abs(base[a] - base)
                # A pair that both have the word meets it from either side.
                self.twice[a] += (apart * (2 - has[own])).sum(axis=0)
                above = share[own, a] - share[own, -1]
                more = [(int(above[k]), rows[own[k]][0]) for k in np.flatnonzero(above > 0)]
                self.best[a] = heapq.nsmallest(self.most, self.best[a] + more, key=lambda x: (-x[0], x[1].encode()))

    def rows(self, lang: str) -> Iterator[tuple[str, str, str, str, int]]:
        both = (self.twice + self.twice.T) // 2
        for a, source in enumerate(self.sources):
            yield from ((lang, source, "term", term, value) for value, term in self.best[a])
            yield from ((lang, source, "pair", self.sources[b], int(both[a, b])) for b in np.flatnonzero(both[a]))


def divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, most: int = MOST_TERMS) -> DataFrame:
    """For each (lang, source): how far it is from every other source of the language
    (part ``pair``), and the words that it uses most above the language (part ``term``).

    ``value`` is in billionths, and ``rank`` counts from the greatest value.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    names = ("lang", "source")
    read = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in names], "text")
    lists = postings(indexed(read), least).checkpoint()
    counted = lists.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("x"))
    totals = counted.groupBy("lang", F.col("x.sources").alias("source")).agg(F.sum("x.counts").alias("total"))
    terms = lists.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = (
        read.select(*names).distinct().join(totals, list(names), "left").join(terms, "lang", "left").na.fill(0, ["total", "terms"]).checkpoint()
    )
    by_lang = defaultdict(list)
    for row in groups.orderBy(*names).collect():
        by_lang[row.lang].append((row.source, row.total, row.terms))
    shared = spark.sparkContext.broadcast(
        {lang: ([s for s, _, _ in rows], [n for _, n, _ in rows], rows[0][2]) for lang, rows in by_lang.items() if rows[0][2]}
    )

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Language] = {}
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for lang, group in groupby(rows, lambda row: row[0]):
                if lang not in found:
                    found[lang] = Language(*shared.value[lang], most)
                block = [row[1:] for row in group]
                size = max(1, CELLS // len(found[lang].totals))
                for start in range(0, len(block), size):
                    found[lang].add(block[start : start + size])
        for lang, state in found.items():
            rows = list(state.rows(lang))
            if rows:
                yield _as_batch(rows, PARTS)

    parts = lists.mapInArrow(correct, "lang string, source string, part string, item string, value bigint").checkpoint()
    # The share of a word that a source lacks.
    base = f"IF(terms > 0, 1 + {5 * math.prod(SCALE_STEPS)}L div (total + 5 * terms), 0L)"
    absent = groups.select("lang", "source", "terms", F.expr(base).alias("base"))
    other = absent.select("lang", F.col("source").alias("item"), F.col("base").alias("other"))
    apart = (F.col("terms") * F.abs(F.col("base") - F.col("other"))).alias("value")
    pairs = (
        absent.join(other, "lang")
        .where("source != item")
        .select("lang", "source", F.lit("pair").alias("part"), "item", apart)
        .unionByName(parts.where("part = 'pair'"))
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)) for rows in (pairs, parts.where("part = 'term'"))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= most))

