"""As-of join: for each event the latest fact with the same keys that is not younger.

Time is cut into blocks.  Facts become spans within a block, each ending where the next
begins, and the last fact before a block opens it.  An event then meets at most one
span by an ordinary equi-join on keys and block, which adaptive execution can split
when one key holds much of the events.  No window holds more than one key's facts of
one block, or one row for each of its blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.sources.storage import checkpoint_dir


def latest_fact(events: DataFrame, facts: DataFrame, keys: list[str], block: int, out: str = "fact") -> DataFrame:
    """``events`` with ``out``, the latest fact of their ``keys`` that is not younger, or null.

    Both sides have a whole-number column ``at``.  The other columns of ``facts``
    beside the keys form the struct ``out``; among facts of one time the greatest
    struct counts.  Events with a null key or time find nothing.  ``block`` is in the
    unit of ``at``.
    """
    checkpoint_dir(events.sparkSession)
    known = events.select(*keys, F.floor(F.col("at") / block).alias("_block")).distinct()
    values = F.struct(F.col("at"), *[c for c in facts.columns if c not in (*keys, "at")])
    spans = facts.groupBy(*keys, "at").agg(F.max(values).alias(out)).withColumn("_block", F.floor(F.col("at") / block))
    last = spans.groupBy(*keys, "_block").agg(F.max_by(out, "at").alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        last.join(known, [*keys, "_block"], "full")
        .withColumn(out, F.last("_last", ignorenulls=True).over(before))
        .where(F.col(out).isNotNull())
        .select(*keys, F.lit(None).cast("bigint").alias("at"), out, "_block")
    )
    in_block = Window.partitionBy(*keys, "_block").orderBy(F.asc_nulls_first("at"))
    spans = (
        spans.select(*keys, "at", out, "_block")
        .unionByName(opening)
        .join(known, [*keys, "_block"], "left_semi")
        .withColumn("_until", F.lead("at").over(in_block))
        .withColumnRenamed("at", "_from")
        .checkpoint()
    )
    joined = [*keys, "_block"]
    spans = spans.select(*[F.col(c).alias(f"_of_{c}") for c in joined], "_from", "_until", out)
    same = [F.col(c) == F.col(f"_of_{c}") for c in joined]
    inside = (F.col("_from").isNull() | (F.col("_from") <= F.col("at"))) & (F.col("_until").isNull() | (F.col("at") < F.col("_until")))
    asked = events.withColumn("_block", F.floor(F.col("at") / block))
    return asked.join(spans, [*same, inside], "left").select(*events.columns, out)
