"""Quality rules: counts of unwanted patterns, and n-gram perplexity within a language's band.

The language model is an interpolated modified Kneser-Ney model (Chen and
Goodman, 1999) over byte n-grams.  Spark counts the n-grams of all documents and
the contexts of each shorter one, and works out what every n-gram costs, however
rare it is.  N-grams that make up at least one part in ``MOST_GRAMS`` of the corpus, so never
more than that, are sent to all executors in sorted arrays and searched by
bisection.  The texts' other n-grams are joined to their costs.

Perplexity is kept as bits per byte and bits per word.  A document is rejected
when either leaves its language's band: the middle of the quartiles of all
documents that pass the base rules, plus or minus a number of quartile
distances.  The band is wider for texts under ``STEADY_WORDS`` words, whose means vary
more.

Defined cases: a null or empty text has no words and fails the base rules;
documents without a language have a band of their own; a language
without a document that passes the base rules has no band and keeps none;
equal texts get equal results.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.batches import text_bytes, with_columns
from adlens.llm.grams import TextScores, count_grams, newest, normalised, packed
from adlens.sources.storage import checkpoint_dir

ORDER = 5
MOST_GRAMS = 1 << 20
SYMBOLS = b"#*$%&|<>"
STEADY_WORDS = 400
UNIT = 1 << 16


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What is taken off counts of 1, 2, and 3 or more, from how many n-grams have each count."""
    if not (n1 and n2 and n3 and n4):
        return [0.5, 0.75, 0.9]
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.1), k - 0.05) for k, d in enumerate(found, 1)]


def fit(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, n, cost) of every n-gram of the texts: how often it occurs, and what its last byte costs after the others.

    A cost is a whole number of 1 / ``UNIT`` bits, so that sums don't depend on their order.
    """
    checkpoint_dir(docs.sparkSession)
    orders = [count_grams(docs, order).checkpoint()]
    for k in range(order, 1, -1):
        orders.append(orders[-1].groupBy(newest(F.col("gram"), k, k - 1).alias("gram")).agg(F.count("*").alias("n")).checkpoint())
    shorter = None
    for k, counts in enumerate(reversed(orders), 1):
        seen = counts.agg(*[F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4)]).first()
        taken = discounts(*seen)
        # A context has at most 256 n-grams.
        context = Window.partitionBy(F.col("gram").bitwiseAND((1 << (8 * (k - 1))) - 1))
        level = F.least("n", F.lit(3))
        every = F.sum("n").over(context)
        left = sum(F.count_if(level == i).over(context) * d for i, d in enumerate(taken, 1)) / every
        own = (F.col("n") - F.element_at(F.array(*map(F.lit, taken)), level.cast("int"))) / every
        rows = counts.select("gram", "n", own.alias("own"), left.alias("left"), F.shiftright("gram", 8).alias("shorter"))
        if shorter is None:
            rows = rows.withColumn("below", F.lit(1 / 256))
        else:
            rows = rows.join(shorter.select(F.col("gram").alias("shorter"), F.col("p").alias("below")), "shorter")
        shorter = rows.select("gram", "n", (F.col("own") + F.col("left") * F.col("below")).alias("p"))
    return shorter.select("gram", "n", F.round(-F.log2("p") * UNIT).cast("long").alias("cost")).checkpoint()


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside windows of ``width`` words that the text holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    inside, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            inside += i + width - max(i, end)
            end = i + width
    return inside


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measures(docs: DataFrame, model: DataFrame, order: int = ORDER, text: str = "text") -> DataFrame:
    """``docs`` without the text, with the counts of the base rules and the bits per byte and per word."""
    total = model.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = F.col("n") * MOST_GRAMS >= total
    table = model.where(common).orderBy("gram").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((table["gram"].to_numpy().astype(np.uint64), table["cost"].to_numpy()))

    def prepare():
        keys, costs = shared.value

        def known(grams: np.ndarray) -> np.ndarray:
            """Costs of n-grams, -1 for those to be joined."""
            if not len(keys):
                return np.full(len(grams), -1.0)
            place = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
            return np.where(keys[place] == grams, costs[place], -1.0)

        scores = TextScores(known, order)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = text_bytes(batch, text)
            rows = []
            for value in texts:
                words = value.split()
                characters = len(b"".join(words).decode("utf-8", "replace"))
                symbols = len(value) - len(value.translate(None, SYMBOLS))
                rows.append((len(words), characters, symbols, repeated_lines(value), repeated_words(words)))
            plain = [normalised(x) for x in texts]
            grams, starts = packed(plain, order)
            found = scores.of_grams(grams)
            rare = found < 0
            sums = np.add.reduceat(np.where(rare, 0, found), starts).astype(np.int64)
            ends = np.append(np.append(0, np.cumsum(rare))[starts], rare.sum()).astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(ends), pa.array(grams[rare].astype(np.int64)))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
            return [*columns, pa.array(list(map(len, plain)), pa.int64()), pa.array(sums), others]

        return compute

    columns = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
        " _bytes bigint, _cost bigint, _rare array<bigint>"
    )
    rows = with_columns(docs, text, columns, prepare, drop=(text,)).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rare = rows.select("_row", F.explode("_rare").alias("gram")).join(model.where(~common).select("gram", "cost"), "gram")
    rare = rare.groupBy("_row").agg(F.sum("cost").alias("_more"))
    bits = (F.col("_cost") + F.coalesce("_more", F.lit(0))) / UNIT
    return (
        rows.join(rare, "_row", "left")
        .withColumn("bits_per_byte", bits / F.col("_bytes"))
        .withColumn("bits_per_word", bits / F.greatest("n_words", F.lit(1)))
        .drop("_row", "_bytes", "_cost", "_rare", "_more")
    )


def judged(docs: DataFrame, width: float = 2.0) -> DataFrame:
    """Every document's id, measures and verdict."""
    rows = measures(docs.select("doc_id", "lang", "text"), fit(docs)).checkpoint()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    measured = {"bits_per_byte": 3, "bits_per_word": 2}
    # Rounded, so that a language's distinct values stay few at any size.
    bands = (
        rows.where(~F.col("base_failed"))
        .groupBy("lang")
        .agg(*[F.percentile(F.round(c, n), F.array(F.lit(0.25), F.lit(0.75))).alias(f"q_{c}") for c, n in measured.items()])
        .withColumnRenamed("lang", "band")
    )
    scale = width * F.sqrt(F.greatest(F.lit(1.0), STEADY_WORDS / F.greatest("n_words", F.lit(1))))
    inside = ~F.col("base_failed")
    for c in measured:
        low, high = F.col(f"q_{c}")[0], F.col(f"q_{c}")[1]
        inside &= F.abs(F.col(c) - (low + high) / 2) <= scale * (high - low) + 0.01
    return (
        rows.join(bands, F.col("lang").eqNullSafe(F.col("band")), "left")
        .withColumn("kept", F.coalesce(inside, F.lit(False)))
        .drop("lang", "band", *[f"q_{c}" for c in measured])
    )
