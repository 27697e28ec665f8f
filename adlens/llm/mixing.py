"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws the key ``u ** (1 / quality)`` of Efraimidis and Spirakis
(2006) from a seeded hash of its id and text.  A source is taken in complete
epochs first; what is left of its target goes to the documents with the highest
keys, up to the prefix sum of sizes that comes nearest to it.  Prefix sums over
key ranges find the range in which the target ends, so only that range is
sorted, never a whole source.

Defined cases: a null text has size 0; a null source is a source of its own,
last in order; rows equal in id and text share one draw and are taken together;
a source of size 0 has target 0; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.sources.storage import checkpoint_dir

RANGES = 4096
#: Sources whose plan is sent to every task; more than that meet their rows in a shuffle.
MOST_SENT = 100_000
NOISE = "#*$%&|<>"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """Sampling weight from 0.1 to 1: the less of a text is symbols, the higher."""
    length = F.length(text)
    noise = (length - F.length(F.translate(text, NOISE, ""))) / F.greatest(length, F.lit(1))
    return F.greatest(1 - 4 * F.coalesce(noise, F.lit(0.0)), F.lit(0.1))


def sampling_key(seed: int = 17) -> Column:
    """A document's key from 0 to 1, the same in every run."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    return F.pow((draw + 0.5) / float(1 << 53), 1 / text_quality(F.col("text")))


def sampling_rows(docs: DataFrame) -> DataFrame:
    """Each document's id, source, size and key; the key's range is 0 for the highest keys."""
    return docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), sampling_key().alias("key")
    ).withColumn("key_range", F.floor((1 - F.col("key")) * RANGES))


def weighted_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``sizes`` (source, source_size) with the words to take from each source.

    Sources in code-point order, null last, have the weights in turn and share
    ``share`` times all words.  No target exceeds ``most`` times its source; the
    excess is shared again by weight.  With sources in order of cap per weight,
    the shared level is the highest that any number of capped sources leaves.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    rest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = rest.rowsBetween(Window.unboundedPreceding, -1)
    after = rest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0))
    capped = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("total", F.sum("source_size").over(whole) * float(share))
        .withColumn("level", (F.col("total") - capped) / F.sum("weight").over(after))
        .withColumn("level", F.max("level").over(whole))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def source_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source").agg(F.sum("size").alias("source_size"))


def selection(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source its target, complete epochs, and the lowest key taken once more."""
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("epochs", epochs).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    ranges = rows.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    order = Window.partitionBy("source").orderBy("key_range")
    ends = (
        ranges.withColumn("before", F.sum("range_size").over(order) - F.col("range_size"))
        .alias("r")
        .join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("range_size") >= F.col("rest")))
        .select("r.source", "key_range", "before", "rest")
    )
    inside = Window.partitionBy("source").orderBy(F.desc("key"), "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lowest = (
        rows.alias("d")
        .join(
            ends.alias("e"),
            F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.key_range") == F.col("e.key_range")),
        )
        .select("d.source", "d.doc_id", "d.key", "d.size", "d.key_range", "e.before", "e.rest")
        .withColumn("middle", F.col("before") + F.sum("size").over(inside) - F.col("size") / 2)
        .groupBy("source", "key_range")
        .agg(F.min(F.when(F.col("middle") <= F.col("rest"), F.col("key"))).alias("lowest"))
    )
    # Where no key of the last range is taken, the ranges above it are.
    cut = F.coalesce("lowest", 1 - F.col("key_range") / RANGES + 1e-12)
    return (
        plan.alias("p")
        .join(lowest.alias("l"), F.col("p.source").eqNullSafe(F.col("l.source")), "left")
        .select("p.source", "source_size", "target", "epochs", cut.alias("lowest"))
    )


def take(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """``rows`` with their source's size and target and how often each is taken."""
    again = (F.col("key") >= F.col("lowest")).cast("int")
    chosen = chosen.checkpoint()
    if chosen.count() <= MOST_SENT:
        chosen = F.broadcast(chosen)
    return (
        rows.alias("d")
        .join(chosen.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
        .select("d.*", "source_size", "target", (F.col("epochs") + F.coalesce(again, F.lit(0))).alias("copies"))
    )


def mixture(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """Every document with its size, its source's target and the words taken from it."""
    checkpoint_dir(docs.sparkSession)
    rows = sampling_rows(docs).checkpoint()
    targets = weighted_targets(source_sizes(rows), weights, share)
    return take(rows, selection(rows, targets)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def repeated(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """``docs``, each row as often as the mixture takes it, with unchanged columns.

    Every row stays at least once; sources whose weight asks for more are repeated.
    """
    checkpoint_dir(docs.sparkSession)
    rows = sampling_rows(docs).checkpoint()
    targets = weighted_targets(source_sizes(rows), weights, share)
    chosen = selection(rows, targets.withColumn("target", F.greatest("target", F.col("source_size").cast("double"))))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    taken = take(docs.select(row, "source", sampling_key().alias("key")), chosen)
    times = F.explode(F.array_repeat(F.lit(0), F.greatest("copies", F.lit(1)).cast("int"))).alias("copy")
    return taken.select("row", times).select("row.*")
