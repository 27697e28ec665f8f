"""Exact Jaccard join of documents on word shingles by T-occurrence search.

1. Every document's distinct shingles are put in one order, by how often the
   rarest of their words occurs in all documents: no shingle occurs more often.  A
   set can only be similar enough to another one that shares a shingle of its
   short prefix, and prefixes of rare words are rarely shared by chance.
2. Sets that share a prefix shingle are candidates.  Each set has a short sketch, the
   parity of its shingles per hash value, and two sketches differ at most as often as
   their sets do.  Candidates that this doesn't rule out are joined into groups, so chance
   meetings of long texts don't tie a whole table together.
3. Inside a group every set looks for partners with DivideSkip (Li, Lu and Lu,
   2008): its short inverted lists are merged and counted, its long ones are
   probed for each candidate by bisection, and documents that reach the required overlap link.
   Documents that are already connected are not compared again.

Groups beyond ``PART_BYTES`` of text are split into bands of set sizes that can be
similar enough, and large bands into parts.  Every pair of a band's parts is
searched, so no link is lost and no task holds a whole large group.  Documents
with equal shingle sets are searched as one.

Defined cases: a null text, or one without words, has an empty set, links with
nothing and is its own component; a text with fewer words than a shingle has them
all as its only shingle; repeated ids share a component; rows without an id link like others.  Shingles are compared by
64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import release_memory, slices
from adlens.llm.key_filter import split_by_keys
from adlens.operators.graph import connected_components
from adlens.operators.links import starred_links
from adlens.sources.storage import checkpoint_dir

COUNTERS = 1 << 21
CHUNK = 1 << 14
PART_BYTES = 24 << 20
MOST_POSTINGS = 1 << 19
#: Rows that a task hands on at once, so that neither side holds large batches.
MOST_SENT = 1 << 16
#: Sets with a common shingle are paired up to this number; more are searched together.
MOST_PAIRED = 8


def row_key() -> Column:
    """Tells rows apart by id and text, since ids may be missing or repeat."""
    return F.xxhash64("doc_id", "text").alias("row")


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words one after the other, ASCII letters in lower case, and how many words each text has."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))
    # Every distinct word is hashed once.
    coded = words.flatten().dictionary_encode()
    known = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))
    return hashes[coded.indices.to_numpy()], pc.list_value_length(words).fill_null(0).to_numpy()


def windows(words: np.ndarray, width: int) -> list[np.ndarray]:
    """The first, second, ... words of all shingles; a short text is one shingle."""
    width = max(min(width, len(words)), 1)
    return [words[i : len(words) - width + i + 1] for i in range(width)]


def by_text(
    words: np.ndarray, lengths: np.ndarray, width: int, combine: Callable[[list[np.ndarray]], np.ndarray]
) -> Iterator[np.ndarray]:
    """What ``combine`` makes of the words of each shingle, text by text."""
    # All texts at once; shingles that begin in one text and end in the next are left out.
    every, end = combine(windows(words, width)), 0
    for length in lengths.tolist():
        start, end = end, end + length
        yield every[start : end - width + 1] if length >= width else combine(windows(words[start:end], width))


def shingle_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """Hashes of shingles from their first, second, ... words."""
    total = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        total = (total ^ part) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for short arrays, sorting is faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def shingle_sets(words: np.ndarray, lengths: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    return [distinct(x) for x in by_text(words, lengths, width, shingle_hashes)]


def sent(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in short runs of rows."""
    for start in range(0, batch.num_rows, MOST_SENT):
        yield batch.slice(start, MOST_SENT)


def needed(size: int, percent: int) -> int:
    """The overlap without which a set of this size reaches no other one."""
    return -(-percent * size // 100)


def sketch(shingles: np.ndarray) -> bytes:
    """Whether an even or odd number of a set's shingles falls on each of up to as many bits as it has shingles."""
    bits = 1 << max(6, len(shingles).bit_length() - 1)
    counts = np.bincount((shingles & np.uint64(bits - 1)).view(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def folded(sketches: np.ndarray) -> np.ndarray:
    """The same sets' sketches of half the length."""
    half = sketches.shape[1] // 2
    return sketches[:, :half] ^ sketches[:, half:]


def may_link(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, percent: int) -> np.ndarray:
    """False where sketches of one length show that the sets aren't similar."""
    apart = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
    both = sizes_a + sizes_b
    near = 100 * np.minimum(sizes_a, sizes_b) >= percent * np.maximum(sizes_a, sizes_b)
    return near & (100 * (both - apart) >= percent * (both + apart))


def shingle_facts(docs: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Each document's set size, set hash and sketch, and how many words fall on each counter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words, lengths = word_hashes(part.column("text"))
                sets = shingle_sets(words, lengths, width)
                np.add.at(counts, (words % np.uint64(COUNTERS)).view(np.int64), 1)
                keys = [xxhash.xxh3_64_intdigest(s.tobytes()) >> 1 for s in sets]
                rest = pa.array(map(sketch, sets), pa.binary()), pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())
                size = pa.array(map(len, sets), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row"), size, pa.array(keys, pa.int64()), part.column("n_bytes"), *rest],
                    names=names,
                )
        if counts.any():
            chunks = [x.astype(np.uint32).tobytes() for x in np.split(counts, COUNTERS // CHUNK)]
            empty = [pa.nulls(len(chunks), pa.int64())] * 5
            empty.append(pa.nulls(len(chunks), pa.binary()))
            yield pa.RecordBatch.from_arrays([*empty, pa.array(range(len(chunks)), pa.int32()), pa.array(chunks)], names=names)
        release_memory()

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(x, np.uint32).astype(np.int64) for b in batches for x in b.column("counts").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], names=["chunk", "total"])

    names = ["doc_id", "row", "n_shingles", "set_key", "n_bytes", "sketch", "chunk", "counts"]
    rows = docs.select(F.col("doc_id").cast("long"), "text", row_key(), F.octet_length("text").cast("long").alias("n_bytes"))
    rows = rows.mapInArrow(
        run, "doc_id bigint, row bigint, n_shingles bigint, set_key bigint, n_bytes bigint, sketch binary, chunk int, counts binary"
    ).checkpoint()
    sums = rows.where("chunk is not null").select("chunk", "counts").groupBy("chunk")
    sums = sums.applyInArrow(add, "chunk int, total binary").orderBy("chunk").toArrow()
    table = np.frombuffer(b"".join(sums["total"].to_pylist()), np.int64)
    return rows.where("chunk is null").drop("chunk", "counts"), table if len(table) else np.zeros(COUNTERS, np.int64)


def candidates(docs: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """(shingle, src, dst) of sets with a common shingle among their rarest ones; linked sets share one of those.

    Few sets with one shingle come as pairs, without it; many come one by one, without ``dst``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, 2**31 - 1).astype(np.int32))

    def combined(found: list[np.ndarray], keys: list[np.ndarray], sizes: list[int]) -> pa.RecordBatch:
        """The postings of a task's texts, copies counted once."""
        sizes = np.repeat(np.array(sizes, np.int32), [len(x) for x in found])
        shingles, sets = np.concatenate(found).view(np.int64), np.concatenate(keys)
        order = np.lexsort((sets, shingles))
        shingles, sets, sizes = shingles[order], sets[order], sizes[order]
        new = np.append(True, (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1]))
        return pa.RecordBatch.from_arrays([pa.array(x[new]) for x in (shingles, sets, sizes)], names=["shingle", "set", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, found, keys, sizes, held = shared.value, [], [], [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                words, lengths = word_hashes(part.column("text"))
                hashes = by_text(words, lengths, width, shingle_hashes)
                rarest = by_text(counts[words % np.uint64(COUNTERS)], lengths, width, partial(reduce, np.minimum))
                for shingles, rare in zip(hashes, rarest, strict=True):
                    if len(shingles):
                        s, first = np.unique(shingles, return_index=True)
                        order = np.lexsort((s, rare[first]))
                        found.append(s[order[: len(s) - needed(len(s), percent) + 1]])
                        keys.append(np.full(len(found[-1]), xxhash.xxh3_64_intdigest(s.tobytes()) >> 1))
                        sizes.append(len(s))
                        held += len(found[-1])
                if held >= MOST_POSTINGS:
                    yield from sent(combined(found, keys, sizes))
                    found, keys, sizes, held = [], [], [], 0
        if found:
            yield from sent(combined(found, keys, sizes))
        found, keys = [], []
        release_memory()

    def met(shingles: np.ndarray, sets: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        """Candidates of whole lists of postings."""
        new = np.append(True, (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1]))[: len(sets)]
        shingles, sets, sizes = shingles[new], sets[new], sizes[new].astype(np.int64)
        first = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])[: len(shingles)])
        lengths = np.diff(np.append(first, len(shingles)))
        many = np.repeat(lengths > MOST_PAIRED, lengths)
        pairs = [np.empty((2, 0), np.int64)]
        for step in range(1, MOST_PAIRED):
            a = np.flatnonzero((shingles[step:] == shingles[:-step]) & ~many[step:])
            near = 100 * np.minimum(sizes[a], sizes[a + step]) >= percent * np.maximum(sizes[a], sizes[a + step])
            pairs.append(np.stack([sets[a[near]], sets[a[near] + step]]))
        src, dst = np.unique(np.concatenate(pairs, axis=1), axis=1)
        alone = pa.nulls(len(src), pa.int64()), pa.nulls(int(many.sum()), pa.int64())
        columns = (alone[0], pa.array(shingles[many])), (pa.array(src), pa.array(sets[many])), (pa.array(dst), alone[1])
        return pa.RecordBatch.from_arrays([pa.concat_arrays(x) for x in columns], names=["shingle", "src", "dst"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append([batch.column(c).to_numpy() for c in ("shingle", "set", "size")])
            size += batch.num_rows
            if size >= MOST_POSTINGS and held[-1][0][-1] != held[0][0][0]:
                # The last list may go on in the next batch.
                whole = [np.concatenate(x) for x in zip(*held, strict=True)]
                end = np.searchsorted(whole[0], whole[0][-1])
                yield from sent(met(*[x[:end] for x in whole]))
                held = [[x[end:] for x in whole]]
                size = len(held[0][0])
        if size:
            yield from sent(met(*[np.concatenate(x) for x in zip(*held, strict=True)]))
        held = []
        release_memory()

    postings = docs.select("text").mapInArrow(run, "shingle bigint, set bigint, size int")
    return postings.repartition("shingle").sortWithinPartitions("shingle", "set").mapInArrow(meet, "shingle bigint, src bigint, dst bigint")


def connecting(sketches: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of sets that may be similar, enough to connect all that are connected."""
    left = np.arange(len(sizes))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = may_link(sketches[x], sketches[left], sizes[x], sizes[left], percent)
            if near.any():
                yield x, left[near]
                reached += left[near].tolist()
                left = left[~near]


def by_length(sketches: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the places of the sketches that have it or twice as much, and them in that length.

    Similar sets' sketches differ in length by a factor of two at most, so they meet.
    """
    lengths = np.array([len(x) for x in sketches])
    for length in np.unique(lengths):
        places = [np.flatnonzero(lengths == n * length) for n in (1, 2)]
        rows = [np.frombuffer(b"".join(sketches[i] for i in at), np.uint8).reshape(-1, n * length) for n, at in enumerate(places, 1)]
        yield np.concatenate(places), np.concatenate([rows[0], folded(rows[1])])


def possible_links(docs: DataFrame, sets: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """(src, dst) links that connect all similar sets, and few others.  ``sets`` holds their set_key, n_shingles and sketch."""
    names, schema = ["src", "dst"], "src bigint, dst bigint"

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch.column(c).to_numpy() for c in ("src_size", "dst_size")]
            sketches = [batch.column(c).to_pylist() for c in ("src_sketch", "dst_sketch")]
            lengths = [np.array([len(x) for x in side]) for side in sketches]
            kept = np.zeros(batch.num_rows, bool)
            for a, b in np.unique(np.stack(lengths), axis=1).T:
                rows = np.flatnonzero((lengths[0] == a) & (lengths[1] == b))
                sides = [np.frombuffer(b"".join(side[i] for i in rows), np.uint8).reshape(len(rows), -1) for side in sketches]
                shorter = min(a, b)
                sides = [folded(x) if x.shape[1] == 2 * shorter else x for x in sides]
                if sides[0].shape == sides[1].shape:
                    kept[rows] = may_link(*sides, sizes[0][rows], sizes[1][rows], percent)
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(kept)) for c in names], names=names)

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        keys, sizes = rows["src"].to_numpy(), rows["src_size"].to_numpy()
        for places, sketches in by_length(rows["src_sketch"].to_pylist()):
            for x, near in connecting(sketches, sizes[places], percent):
                ends = np.full(len(near), keys[places[x]]), keys[places[near]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, ends)], names=names)

    found = candidates(docs, counts, width, percent).checkpoint()
    src, dst = (
        sets.select(F.col("set_key").alias(c), F.col("n_shingles").alias(f"{c}_size"), F.col("sketch").alias(f"{c}_sketch")) for c in names
    )
    pairs = found.where("dst is not null").select("src", "dst").distinct().join(src, "src").join(dst, "dst")
    many = found.where("dst is null").select("shingle", "src").join(src, "src").groupBy("shingle")
    return pairs.mapInArrow(test, schema).unionByName(many.applyInArrow(connect, schema))


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough links between similar sets to connect all that are connected."""
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(every, kind="stable")
    values, lists = np.unique(every, return_inverse=True)
    lengths = np.bincount(lists)
    starts = np.cumsum(lengths) - lengths
    owner, ends = owner[order], np.cumsum(sizes)
    parent, parts, links = list(range(len(sets))), 0, []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def enough(overlap: int, a: int, b: int) -> bool:
        return 100 * overlap >= percent * (sizes[a] + sizes[b] - overlap)

    for x in range(len(sets)):
        parts += 1
        if x and enough(len(np.intersect1d(sets[x], sets[x - 1], assume_unique=True)), x, x - 1):
            links.append((x - 1, x))
            parent[x] = root(x - 1)
            parts -= 1
        if parts == 1:
            continue
        own = lists[ends[x] - sizes[x] : ends[x]]
        own = own[np.argsort(lengths[own], kind="stable")]
        least = needed(int(sizes[x]), percent)
        skipped = min(least - 1, int(least / (0.01 * np.log2(lengths[own[-1]] + 1) + 1)))
        short, long = own[: len(own) - skipped], own[len(own) - skipped :]
        merged = np.concatenate([owner[starts[i] : starts[i] + lengths[i]] for i in short])
        # Sets come by size, so those too small for x are a run at the start.
        smallest = np.searchsorted(sizes, least)
        seen = np.bincount(merged[(merged < x) & (merged >= smallest)], minlength=1)
        probed = values[long]
        for y in np.flatnonzero(seen >= max(least - skipped, 1)):
            if root(y) == root(x):
                continue
            place = np.minimum(np.searchsorted(sets[y], probed), sizes[y] - 1)
            overlap = int(seen[y] + (sets[y][place] == probed).sum())
            if enough(overlap, x, y):
                links.append((int(y), x))
                parent[root(y)] = root(x)
                parts -= 1
    return links


def search(groups: DataFrame, width: int, percent: int) -> DataFrame:
    """(src, dst) links between the set keys of each group of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets = [], []
        for batch in batches:
            keys += batch.column("set_key").to_pylist()
            for part in slices(batch, "text"):
                sets += shingle_sets(*word_hashes(part.column("text")), width)
        order = np.argsort([len(s) for s in sets], kind="stable")
        found = spanning_links([sets[i] for i in order], percent)
        ends = [[keys[order[link[side]]] for link in found] for side in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in ends], names=["src", "dst"])

    return groups.groupBy("group", "band", "a", "b").applyInArrow(run, "src bigint, dst bigint")


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document its set size and the smallest id that it reaches by links."""
    checkpoint_dir(docs.sparkSession)
    facts, counts = shingle_facts(docs, width)
    # One document of each set brings its text.
    first = F.min(F.struct("row", "n_bytes", "n_shingles", "sketch")).alias("d")
    members = facts.where("n_shingles > 0").groupBy("set_key").agg(first).select("set_key", "d.*").checkpoint()
    # Tested and joined in separate stages, so no task needs two Python processes at once.
    near = possible_links(docs, members, counts, width, percent).checkpoint()
    groups = connected_components(starred_links(near)).select(F.col("id").alias("set_key"), F.col("component").alias("group"))
    members = members.drop("sketch").join(groups, "set_key")
    # Sizes of similar sets are at most one step apart, so each set and the next smaller ones meet in a band.
    step = F.floor(F.log("n_shingles") / (math.log(100 / percent) + 0.001)).cast("int")
    sums = members.groupBy("group").agg((F.sum("n_bytes") > PART_BYTES).alias("large"))
    bands = F.when(F.col("large"), F.array(step, step + 1)).otherwise(F.array(F.lit(0)))
    members = members.join(sums, "group").withColumn("band", F.explode(bands))
    parts = members.groupBy("group", "band").agg(F.ceil(F.sum("n_bytes") / PART_BYTES).alias("parts"))
    own = F.pmod(F.xxhash64("set_key"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    members = members.join(parts, ["group", "band"]).select("set_key", "group", "band", "row", "parts", own.alias("own"), other)
    # Two different parts meet once; a part alone is searched as part of each such pair.
    members = members.where("parts = 1 or own != other").select(
        "set_key", "group", "band", "row", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")
    ).checkpoint()
    # Most texts have no possible partner; they are not shuffled.
    texts, _ = split_by_keys(docs.select(row_key(), "text"), "row", members.select("row"))
    texts = texts.join(members, "row").drop("row")
    links = search(texts, width, percent).checkpoint()
    classes = connected_components(starred_links(links)).withColumnRenamed("id", "set_key")
    joined = facts.join(classes, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")).alias("class"),
    )
    smallest = joined.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return joined.join(smallest, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
