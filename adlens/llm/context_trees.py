"""Language-model scores by context-tree weighting over binary-decomposed bytes.

Each byte of a normalised text (see ``grams``) is eight binary decisions.  Every
context of up to ``DEPTH`` preceding bytes estimates a decision from its own
counts with the Krichevsky-Trofimov rule.  The estimates of all depths are mixed
with the weights of Willems, Shtarkov and Tjalkens (1995): what a context's own
estimate and the product of its longer contexts have earned on the corpus.

The tree keeps every context of the training texts.  Texts are dealt into blocks
of about ``BLOCK_BYTES``, and the blocks' distinct n-grams into parts, sorted by
context from its newest byte back.  So each part holds whole subtrees, except for
the contexts of its first and last n-gram, which Spark sums up over the parts.
Each part then sends every block the probabilities of the n-grams it asked for.

The word baseline is a smoothed unigram model.  Words that make up at least one
part in ``MOST_WORDS`` of the training tokens are sent to all executors; all others
are joined to their counts.  A text's words are counted where its bytes are scored, so
a task needs a single Python process.

Defined cases: a null or empty text is a lone end token; without training texts
every decision has probability 1/2; equal texts get equal scores; repeated rows
stay separate rows.  ``bits_per_byte`` is the code length per byte of the normalised text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from adlens.llm.batches import id_remainder, release_memory, slices, text_bytes
from adlens.llm.grams import TextScores, distinct, merged, normalised, packed
from adlens.sources.storage import checkpoint_dir

DEPTH = 6
BLOCK_BYTES = 32 << 20
SAMPLE_BYTES = 4 << 20
#: Text whose n-grams a task lists at once; they take many times its size.
SLICE_BYTES = 1 << 19
PARTS_PER_BLOCK = 4
MOST_WORDS = 1 << 20
END = b"\n"


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving x above 7."""
    below = np.zeros_like(x)
    for step in range(7):
        below += np.log(x + step)
    x = x + 7
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - below


def block_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a block of decisions."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def by_context(grams: np.ndarray, depth: int) -> np.ndarray:
    """N-grams as keys that sort by context, newest byte first, and then by the byte that follows."""
    grams = grams.astype(np.int64)
    return ((grams & ((1 << (8 * depth)) - 1)) << 8) | (grams >> (8 * depth))


def mixed(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log of a node's mixed block probability, and the weight of its own estimate."""
    return np.logaddexp(own, below) - np.log(2), 1 / (1 + np.exp(np.clip(below - own, -700, 700)))


def shorter(nodes: np.ndarray) -> np.ndarray:
    """The same decisions in the contexts without their oldest byte."""
    return ((nodes >> 16) << 8) | (nodes & 255)


@dataclass
class Shared:
    """Nodes whose n-grams lie in several parts, with what all parts together make of them.

    An id is a node's depth above its context's bytes and eight bits that hold a
    leading 1 and the decisions already taken.  ``ids`` are in order; ``ones`` are the
    nodes' own estimates, ``weights`` how much these count against longer contexts.
    """

    ids: np.ndarray
    ones: np.ndarray
    weights: np.ndarray


def shared_nodes(edges: DataFrame, depth: int) -> DataFrame:
    """(id, ones, weight) of the nodes in ``edges`` (id, zeros, ones, below), summed over all parts.

    The longest contexts come first, as each node adds to the one above it.
    """

    def weigh(d: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, zeros, ones, below = (column.to_numpy() for column in batch.columns)
                total, weights = block_log(zeros, ones), np.ones(len(ids))
                if d < depth:
                    total, weights = mixed(total, below)
                above = shorter(ids & ((1 << 56) - 1)) | (max(d - 1, 0) << 56)
                found = ids, (ones + 0.5) / (zeros + ones + 1), weights, above, total
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["id", "ones", "weight", "above", "total"])

        return run

    levels, left = [], edges.select("id", "zeros", "ones", "below")
    passed = left.limit(0)
    for d in range(depth, -1, -1):
        rows = left.where(F.shiftright("id", 56) == d).unionByName(passed)
        sums = rows.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")])
        level = sums.mapInArrow(weigh(d), "id bigint, ones double, weight double, above bigint, total double").checkpoint()
        none = F.lit(0.0)
        passed = level.select(F.col("above").alias("id"), none.alias("zeros"), none.alias("ones"), F.col("total").alias("below"))
        levels.append(level.select("id", "ones", "weight"))
    return reduce(DataFrame.unionByName, levels)


def walk(keys: np.ndarray, n: np.ndarray, depth: int, shared: Shared | None = None) -> np.ndarray:
    """Log10 probabilities of a part's n-grams, which are in order and occur ``n`` times in training.

    Without ``shared``, the part's sums for the shared nodes instead: ids, zeros, ones, and logs of longer contexts.
    """
    scores, sums = np.zeros(len(keys)), []
    for k in range(8):
        bit = (keys >> (7 - k)) & 1
        nodes, place = distinct((keys >> 8 << 8) | ((keys & 255 | 256) >> (8 - k)))
        zeros, ones = (np.bincount(place, n * (bit == b), len(nodes)) for b in (0, 1))
        below, path, p = np.zeros(len(nodes)), place, np.zeros(len(keys))
        for d in range(depth, -1, -1):
            total, own = block_log(zeros, ones), (ones + 0.5) / (zeros + ones + 1)
            weights = np.ones(len(nodes))
            if d < depth:
                total, weights = mixed(total, below)
            context = nodes >> 8
            first, last = (keys[i] >> (8 * (depth - d + 1)) for i in (0, -1))
            edge = np.flatnonzero((context == first) | (context == last))
            ids = nodes[edge] | (d << 56)
            if shared is None:
                sums.append((ids, zeros[edge], ones[edge], below[edge]))
            else:
                at = np.searchsorted(shared.ids, ids)
                own[edge], weights[edge] = shared.ones[at], shared.weights[at]
                p = weights[path] * own[path] + (1 - weights[path]) * p
            if d:
                total[edge] = 0
                nodes, up = distinct(shorter(nodes))
                zeros, ones, below = (np.bincount(up, x, len(nodes)) for x in (zeros, ones, total))
                path = up[path]
        if shared is not None:
            scores += np.log10(np.where(bit, p, 1 - p))
    return scores if shared is not None else [np.concatenate(x) for x in zip(*sums, strict=True)]


def pack(keys: np.ndarray) -> bytes:
    """Keys in order as compressed differences."""
    return zlib.compress(np.diff(keys, prepend=0).astype(np.int64).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(data), np.int64))


def bounds(docs: DataFrame, size: int, parts: int, depth: int) -> np.ndarray:
    """Keys that cut the n-grams into about equal parts, by a sample of the texts; results don't depend on them."""
    chosen = F.pmod(F.xxhash64("text", "doc_id"), F.lit(size // SAMPLE_BYTES + 1)) == 0
    texts = docs.where(chosen).select(F.substring("text", 1, 1 << 16).cast("binary").alias("text")).toArrow()
    found = [normalised(x or b"") for x in texts["text"].to_pylist()]
    if not found or parts < 2:
        return np.zeros(0, np.int64)
    keys = np.unique(by_context(packed(found, depth + 1)[0], depth))
    return np.unique(keys[np.arange(1, parts) * len(keys) // parts])


def with_scores(
    docs: DataFrame, depth: int = DEPTH, added: str = "", facts: Callable[[list[bytes]], pa.RecordBatch] | None = None
) -> DataFrame:
    """``docs`` (doc_id, text, held_out) with each text's ``score`` by the tree of those not held out, and its ``bits_per_byte``.

    With ``facts``, what it makes of the texts takes their place: columns of the DDL schema ``added``.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    cuts = bounds(docs, size, blocks * PARTS_PER_BLOCK, depth)
    # The same rows get the same block whenever Spark computes them.
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block's distinct n-grams and their counts in training, by part."""
        release_memory()
        found, block = [], None
        for batch in batches:
            block = batch.column("block")[0].as_py()
            for rows in slices(batch, "text", SLICE_BYTES):
                texts = [normalised(x) for x in text_bytes(rows, "text")]
                held = rows.column("held_out").to_pylist()
                for out in (False, True):
                    own = [x for x, h in zip(texts, held, strict=True) if h == out]
                    if own:
                        keys, n = np.unique(by_context(packed(own, depth + 1)[0], depth), return_counts=True)
                        found.append((keys, n * (not out)))
                if sum(len(keys) for keys, _ in found[1:]) >= len(found[0][0]):
                    found = [merged(found)]
        keys, n = merged(found)
        ends = [0, *np.searchsorted(keys, cuts), len(keys)]
        rows = [
            (part, block, pack(keys[a:b]), zlib.compress(n[a:b].tobytes(), 1))
            for part, (a, b) in enumerate(zip(ends, ends[1:], strict=False))
            if a < b
        ]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "block", "keys", "n"])

    def gathered(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """What each block asks for, and the part's distinct keys with their counts."""
        release_memory()
        asked = [unpack(x) for x in table["keys"].to_pylist()]
        counts = [np.frombuffer(zlib.decompress(x), np.int64) for x in table["n"].to_pylist()]
        return asked, *merged(list(zip(asked, counts, strict=True)))

    def sum_up(table: pa.Table) -> pa.Table:
        _, keys, n = gathered(table)
        sums = pa.table(dict(zip(("id", "zeros", "ones", "below"), walk(keys, n, depth), strict=True)))
        return sums.add_column(0, "part", pa.repeat(table["part"][0], len(sums)))

    asked = dealt.groupBy("block").applyInArrow(ask, "part bigint, block bigint, keys binary, n binary").checkpoint()
    edges = asked.groupBy("part").applyInArrow(sum_up, "part bigint, id bigint, zeros double, ones double, below double").checkpoint()
    shared = edges.select("part", "id").join(shared_nodes(edges, depth), "id")

    def answer(table: pa.Table, nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("id")
        asked, keys, n = gathered(table)
        scores = walk(keys, n, depth, Shared(*(nodes[c].to_numpy() for c in ("id", "ones", "weight")))).astype(np.float32)
        found = [scores[np.searchsorted(keys, x)].tobytes() for x in asked]
        return table.select(["part", "block", "keys"]).append_column("scores", pa.array(found, pa.binary()))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        release_memory()
        # A task that runs again gets its rows in another order; they leave in the same one.
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).drop_columns("block")
        order = np.argsort(answers["part"].to_numpy()).tolist()
        keys = np.concatenate([unpack(answers["keys"][i].as_py()) for i in order])
        values = np.concatenate([np.frombuffer(answers["scores"][i].as_py(), np.float32) for i in order])
        scores = TextScores(lambda grams: values[np.searchsorted(keys, by_context(grams, depth))], depth + 1)
        found, sizes, own = [], [], []
        for batch in table.to_batches():
            for rows in slices(batch, "text", SLICE_BYTES):
                texts = text_bytes(rows, "text")
                if facts:
                    own.append(facts(texts))
                texts = [normalised(x) for x in texts]
                found.append(scores(texts))
                sizes += map(len, texts)
        if facts:
            table = table.drop_columns("text")
            for name, column in zip(own[0].schema.names, pa.Table.from_batches(own).columns, strict=True):
                table = table.append_column(name, column)
        found = np.concatenate(found)
        bits = -found * np.log2(10) / np.array(sizes)
        return table.append_column("score", pa.array(found)).append_column("bits_per_byte", pa.array(bits))

    answers = asked.groupBy("part").cogroup(shared.groupBy("part"))
    answers = answers.applyInArrow(answer, "part bigint, block bigint, keys binary, scores binary")
    kept = [f for f in docs.schema.fields if f.name != "text" or not facts]
    new = StructType.fromDDL(added).fields if facts else []
    schema = StructType([*kept, *new, *[StructField(c, DoubleType()) for c in ("score", "bits_per_byte")]])
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over the tokens of the whole texts; each task sends a word about once a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for value in text_bytes(batch, text):
                found.update(value.lower().split())
                found[END] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"]
            )

    return docs.select(text).mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def scored(docs: DataFrame, modulus: int = 7, held_out: int = 2) -> DataFrame:
    """Scores of every document; those whose id has the remainder ``held_out`` teach nothing."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = docs.select("doc_id", "text", (id_remainder("doc_id", modulus) == held_out).alias("held_out"))
    training = rows.where(~F.col("held_out"))
    words = count_words(training).checkpoint()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.where(F.col("n") * MOST_WORDS >= total).toArrow()
    logs = [float(np.log10(n + 1)) for n in common["n"].to_pylist()]
    common = spark.sparkContext.broadcast(dict(zip(common["word"].to_pylist(), logs, strict=True)))

    def facts(texts: list[bytes]) -> pa.RecordBatch:
        """Counts of each text's tokens and of its distinct words that aren't common, after a blank first entry."""
        known = common.value
        sums, ends = [], [0]
        words: list[bytes] = []
        times: list[int] = []
        for value in texts:
            tokens = value.lower().split()
            tokens.append(END)
            rare = Counter([token for token in tokens if token not in known])
            base = sum([known[token] for token in tokens if token in known])
            sums.append((len(tokens), len(tokens) - rare.total(), base))
            words += [b"", *rare]
            times += [0, *rare.values()]
            ends.append(len(words))
        listed = pa.StructArray.from_arrays([pa.array(words, pa.binary()), pa.array(times, pa.int64())], names=["word", "times"])
        columns = [pa.array(c, t) for c, t in zip(zip(*sums, strict=True), (pa.int64(), pa.int64(), pa.float64()), strict=True)]
        columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), listed))
        return pa.RecordBatch.from_arrays(columns, names=["n_tokens", "n_known", "base", "words"])

    names = ["doc_id", "held_out", "n_tokens", "n_known", "base", "score", "bits_per_byte"]
    added = "n_tokens bigint, n_known bigint, base double, words array<struct<word binary, times bigint>>"
    found = with_scores(rows, added=added, facts=facts).withColumn("row", F.monotonically_increasing_id())
    found = found.select("row", F.struct(*names).alias("doc"), F.posexplode("words").alias("at", "entry"))
    # The first entry carries the document.  Its word holds a space and so equals no other.
    first = F.col("at") == 0
    word = F.when(first, F.concat(F.lit(" "), F.col("row").cast("string")).cast("binary")).otherwise(F.col("entry.word"))
    found = found.select("row", word.alias("word"), "entry.times", F.when(first, F.col("doc")).alias("doc"))
    seen = F.coalesce("n", F.lit(0))
    sums = (
        found.join(words, "word", "left")
        .select("row", "doc.*", "times", seen.alias("n"))
        .groupBy("row")
        .agg(
            *[F.max(c).alias(c) for c in names],
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_base"),
        )
    )
    return sums.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare_base") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        "score",
        "bits_per_byte",
    )
