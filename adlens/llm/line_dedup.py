"""Dropping lines that another document already holds, found with two Bloom filters.

1. Every task hashes its documents' lines and sends four bytes of each distinct
   line to the line's hash range.
2. Each range keeps a filter of the lines seen once and one of those seen twice.
   A line that the first already holds enters the second.  Only the second is
   broadcast.  It holds little more than the repeated lines and never exceeds
   ``RANGES`` times ``MOST_BITS`` bits.
3. Only lines that the second filter holds are shuffled, by a 128-bit hash.  There
   a line is confirmed as repeated and its first document chosen.
4. Documents with such a line meet the hashes of the lines that they lose.  All
   others pass without a shuffle.

The filters never miss a repeated line.  On inputs too large for them, more lines
are suspected and shuffled, and the result stays the same.

Defined cases: a null or empty text is one empty line; a line shorter than
``least`` characters always stays; rows with the same id are one document; rows
without an id come after all others, and those with equal texts are one document.
A document that loses nothing keeps its text as it is, null included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import slices, text_bytes, with_columns
from adlens.sources.storage import checkpoint_dir

LEAST_CHARS = 10
#: Hash ranges with filters of their own, and the bits of each filter.
RANGES = 256
BITS = 1 << 24
#: Bits of a range's broadcast filter.
MOST_BITS = 1 << 22
#: Hashes that a task holds before it sends them.
HELD = 1 << 21


def line_key(line: bytes, least: int) -> bytes | None:
    """The 128-bit hash of a line without outer white space and ASCII capitals; None if it is too short."""
    line = line.strip().lower()
    if len(line) < least or (len(line) < 4 * least and len(line.decode()) < least):
        return None
    return xxhash.xxh3_128_digest(line)


def line_keys(text: bytes, least: int) -> set[bytes]:
    keys = {line_key(line, least) for line in set(text.split(b"\n"))}
    keys.discard(None)
    return keys


def addresses(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash range of each line key, and the four bytes that stand for the line there."""
    words = np.frombuffer(b"".join(keys), "<u4").reshape(-1, 4)
    return words[:, 0] % RANGES, words[:, 1]


def places(short: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A line's two bits in a filter; halving the filter folds them onto each other."""
    return short & np.uint32(bits - 1), ((short * np.uint32(0x9E3779B1)) >> np.uint32(7)) & np.uint32(bits - 1)


def _sent(keys: list[bytes]) -> Iterator[pa.RecordBatch]:
    """The distinct lines of one task by range: those that one document holds, and the others."""
    ranges, short = addresses(keys)
    packed, n = np.unique(ranges.astype(np.uint64) << np.uint64(32) | short, return_counts=True)
    ends = np.searchsorted(packed, np.arange(RANGES + 1, dtype=np.uint64) << np.uint64(32))
    rows = []
    for part in range(RANGES):
        own, times = packed[ends[part] : ends[part + 1]].astype(np.uint32), n[ends[part] : ends[part + 1]]
        if len(own):
            rows.append((part, own[times == 1].tobytes(), own[times > 1].tobytes()))
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)]
    yield pa.RecordBatch.from_arrays(columns, names=["range", "once", "twice"])


class Filter:
    """A Bloom filter that is emptied at a cost in proportion to what it held."""

    def __init__(self):
        self.bits, self.places, self.held = np.zeros(BITS, bool), [], 0

    def add(self, *places: np.ndarray) -> None:
        for place in places:
            self.bits[place] = True
            self.held += len(place)
            if self.few():
                self.places.append(place)

    def few(self) -> bool:
        """Whether clearing place by place is cheaper than going through all bits."""
        return self.held < BITS >> 5

    def has(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.bits[a] & self.bits[b]

    def emptied(self) -> np.ndarray:
        """The places of all set bits, which are cleared."""
        listed = [np.empty(0, np.uint32), *self.places]
        found = np.unique(np.concatenate(listed)) if self.few() else np.flatnonzero(self.bits)
        self.bits[found] = False
        self.places, self.held = [], 0
        return found


def _repeated_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter of lines seen twice for each range, whose rows arrive one after another."""
    now, once, twice = None, Filter(), Filter()

    def finished() -> pa.RecordBatch:
        once.emptied()
        found = twice.emptied().astype(np.int64)
        # Sixteen bits for each one that is set keep chance hits rare.
        bits = np.zeros(min(MOST_BITS, 1 << max(10, (16 * len(found)).bit_length())), bool)
        bits[found & (len(bits) - 1)] = True
        packed = np.packbits(bits, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([packed], pa.binary())], names=["range", "bits"])

    for batch in batches:
        for part, single, several in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if part != now and now is not None:
                yield finished()
            now = part
            a, b = places(np.frombuffer(single, np.uint32), BITS)
            seen = once.has(a, b)
            once.add(a, b)
            twice.add(a[seen], b[seen])
            a, b = places(np.frombuffer(several, np.uint32), BITS)
            once.add(a, b)
            twice.add(a, b)
    if now is not None:
        yield finished()


class RepeatedLines:
    """The filters of all ranges, asked for many lines at once."""

    def __init__(self, filters: dict[int, bytes]):
        parts = [filters.get(r, b"\0") for r in range(RANGES)]
        self.bits = np.array([8 * len(part) for part in parts], np.uint32)
        self.starts = np.cumsum(self.bits, dtype=np.int64) - self.bits
        self.filters = np.frombuffer(b"".join(parts), np.uint8)

    def has(self, keys: list[bytes]) -> np.ndarray:
        ranges, short = addresses(keys)
        hit = np.ones(len(keys), bool)
        for place in places(short, BITS):
            at = self.starts[ranges] + (place & (self.bits[ranges] - np.uint32(1)))
            hit &= (self.filters[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        return hit


def repeated_filter(docs: DataFrame, text: str = "text", least: int = LEAST_CHARS) -> dict[int, bytes]:
    """By hash range, the filter of the lines that at least two rows may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for part in slices(batch, text):
                for value in text_bytes(part, text):
                    held += line_keys(value, least)
                if len(held) >= HELD:
                    yield from _sent(held)
                    held = []
        if held:
            yield from _sent(held)

    sent = docs.select(text).mapInArrow(run, "range int, once binary, twice binary")
    filters = sent.repartition("range").sortWithinPartitions("range").mapInArrow(_repeated_bits, "range int, bits binary")
    return {r["range"]: bytes(r["bits"]) for r in filters.collect()}


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = LEAST_CHARS) -> DataFrame:
    """``docs`` without lines that a document with a smaller id holds, and with ``n_lines`` and ``n_dropped``.

    ``doc_id`` is a whole number.  Lines are compared without outer white space and
    without regard to ASCII capitals.
    """
    checkpoint_dir(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs, text, least))

    def suspects():
        lines = RepeatedLines(shared.value)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            keys = [list(line_keys(value, least)) for value in text_bytes(batch, text)]
            every = [k for own in keys for k in own]
            hit = iter(lines.has(every).tolist() if every else [])
            return [pa.array([[k for k in own if next(hit)] for own in keys], pa.list_(pa.binary()))]

        return compute

    def drop():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            texts, totals, dropped = [], [], []
            for value, gone in zip(text_bytes(batch, text), batch.column("_gone").to_pylist(), strict=True):
                lines, gone = value.split(b"\n"), set(gone or [])
                kept = [line for line in lines if line_key(line, least) not in gone]
                texts.append(b"\n".join(kept).decode())
                totals.append(len(lines))
                dropped.append(len(lines) - len(kept))
            return [pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())]

        return compute

    # Rows without an id are told apart by their texts.
    same = F.when(F.col(doc_id).isNull(), F.xxhash64(F.coalesce(text, F.lit(""))))
    marked = with_columns(docs, text, "_suspects array<binary>", suspects)
    asked = marked.select(F.col(doc_id).alias("_doc"), same.alias("_same"), F.explode("_suspects").alias("_line")).checkpoint()
    first = (
        asked.groupBy("_line")
        .agg(F.min("_doc").alias("_first"), F.max("_doc").alias("_last"), F.min("_same").alias("_a"), F.max("_same").alias("_b"))
        .where("_first < _last OR _a < _b OR (_first IS NOT NULL AND _a IS NOT NULL)")
        .select("_line", "_first", F.when(F.col("_first").isNull(), F.col("_a")).alias("_first_same"))
        .checkpoint()
    )
    keeps = F.col("_doc").eqNullSafe(F.col("_first")) & F.col("_same").eqNullSafe(F.col("_first_same"))
    losses = asked.join(first, "_line").where(~keeps).groupBy("_doc", "_same").agg(F.collect_set("_line").alias("_gone"))
    this = F.col(doc_id).eqNullSafe(F.col("_doc")) & same.eqNullSafe(F.col("_same"))
    repeating = marked.where(F.size("_suspects") > 0).join(losses, this, "left")
    cleaned = with_columns(
        repeating, text, f"`{text}` string, n_lines bigint, n_dropped bigint", drop, ("_suspects", "_doc", "_same")
    )
    counts = {"n_lines": F.regexp_count(F.coalesce(text, F.lit("")), F.lit("\n")) + F.lit(1).cast("bigint"), "n_dropped": F.lit(0).cast("bigint")}
    untouched = marked.where(F.size("_suspects") == 0).withColumns(counts)
    columns = [c for c in docs.columns if c.lower() not in counts] + list(counts)
    return cleaned.select(columns).unionByName(untouched.select(columns))


def dropped_line_counts(docs: DataFrame) -> DataFrame:
    """Per document its lines, how many are dropped, and the SHA-256 of the text that stays."""
    return drop_repeated_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
