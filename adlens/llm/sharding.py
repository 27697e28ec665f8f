"""Shards that all hold the same mixture of sources, by proportional interleaving.

Rows are shuffled by a seeded hash and ranked within their source.  Ordered by
the fractional rank (rank - 1/2) / rows of the source, any run of neighbours
holds the sources in their overall proportions, so cutting the order into equal
runs gives shards whose row counts differ by one at most.

Ranks are counted in two steps, over hash ranges and inside them, so that no
source and no shard is ever sorted by a single task.

Defined cases: a null text has size 1 and checksum 0; a null source is a source
of its own; equal rows take neighbouring places; an empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.sources.storage import checkpoint_dir

RANGES = 4096


def _ranked(rows: DataFrame, group: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """``rows`` with their rank from 1 by ``order`` within ``group``, and the group's rows.

    ``bucket`` must rise with ``order``.
    """
    rows = rows.withColumn("bucket", bucket)
    counts = rows.groupBy(*group, "bucket").agg(F.count("*").alias("held"))
    upward = Window.partitionBy(*group or [F.lit(0)]).orderBy("bucket")
    counts = counts.select(
        *[F.col(c).alias(f"g_{c}") for c in group],
        F.col("bucket").alias("g_bucket"),
        (F.sum("held").over(upward) - F.col("held")).alias("before"),
        F.sum("held").over(Window.partitionBy(*group or [F.lit(0)])).alias(f"{name}_rows"),
    )
    same = F.col("bucket") == F.col("g_bucket")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"g_{c}"))
    inside = F.row_number().over(Window.partitionBy(*group, "bucket").orderBy(*order))
    return (
        rows.withColumn("inside", inside)
        .join(counts, same)
        .withColumn(name, F.col("before") + F.col("inside"))
        .drop("bucket", "g_bucket", "before", "inside", *[f"g_{c}" for c in group])
    )


def interleaved(docs: DataFrame, shards: int = 16, seed: int = 29) -> DataFrame:
    """Per document its size, text checksum, shard, and place in the shard from 0."""
    checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = docs.select(
        "doc_id",
        "source",
        size.alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
    )
    rows = rows.withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_id", "text_crc32")).checkpoint()
    high = F.shiftright("shuffled", 64 - RANGES.bit_length() + 1)
    rows = _ranked(rows, ["source"], high, ["shuffled", "doc_id", "size"], "rank")
    rows = rows.withColumn("fraction", (F.col("rank") - 0.5) / F.col("rank_rows"))
    order = ["fraction", "source", "shuffled", "doc_id", "size"]
    rows = _ranked(rows, [], F.floor(F.col("fraction") * RANGES), order, "place")
    shard = F.floor((F.col("place") - 1) * shards / F.col("place_rows"))
    first = F.ceil(F.col("shard") * F.col("place_rows") / shards)
    return rows.withColumn("shard", shard).select(
        "doc_id",
        "size",
        "text_crc32",
        F.col("shard").cast("int").alias("shard"),
        (F.col("place") - 1 - first).cast("long").alias("slot"),
    )


def even_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The shards with the law they keep: row counts at most one apart.

    ``grown_shard`` is null, as another shard count deals all rows anew.
    """
    return interleaved(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
