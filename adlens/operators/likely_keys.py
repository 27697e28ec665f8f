"""A filter that drops most rows without a partner before they are grouped and shuffled for a join.

It is a bitmap of hashed keys, one value of the query.  Unlike a semi-join, a condition
on a grouping column is moved below the grouping, down to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of one part of the bitmap, as ``bitmap_construct_agg`` makes them.
PART_BITS = 1 << 15
#: 8 MB at most; with more keys than these bits suit, more rows pass.
MOST_BITS = 1 << 26


def may_be_among(column: str, keys: DataFrame) -> Column:
    """True for every value that is among ``keys``, and for few others.

    ``keys`` has one column of the same type; it is read twice.
    """
    bits = min(MOST_BITS, max(PART_BITS, 1 << (16 * keys.count()).bit_length()))
    place = F.pmod(F.xxhash64(F.col(keys.columns[0])), F.lit(bits))
    parts = keys.select(place.alias("place")).groupBy(F.floor(F.col("place") / PART_BITS).alias("id"))
    parts = parts.agg(F.bitmap_construct_agg(F.col("place") % PART_BITS).alias("bits"))
    # Parts without keys keep their place in the list.
    every = keys.sparkSession.range(bits // PART_BITS).join(parts, "id", "left")
    bitmap = every.agg(F.array_sort(F.collect_list(F.struct("id", "bits")))).scalar()
    own = F.pmod(F.xxhash64(F.col(column)), F.lit(bits))
    part = F.get(bitmap, F.floor(own / PART_BITS).cast("int"))["bits"]
    byte = F.conv(F.hex(F.substring(part, (own % PART_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (own % 8).cast("int")) == 1, F.lit(False))
