"""Telling without a shuffle which rows may have one of many keys.

The keys are hashed into bitmaps, which are broadcast.  Wide rows that surely have none
of the keys pass where they lie, so a join shuffles only the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of one row of the bitmaps, as ``bitmap_construct_agg`` makes them.
ROW_BITS = 1 << 15
#: With more keys than these bits suit, more rows are suspected; joins give the same rows.
MOST_BITS = 1 << 28


def split_by_keys(rows: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``column`` may be among ``keys``, and those where it surely is not.

    ``keys`` has one column of the same type; it is read twice.
    """
    bits = min(MOST_BITS, max(ROW_BITS, 1 << (16 * keys.count()).bit_length()))
    place = F.pmod(F.xxhash64(F.col(keys.columns[0])), F.lit(bits))
    bitmaps = (
        keys.select(place.alias("place"))
        .groupBy(F.floor(F.col("place") / ROW_BITS).alias("_row"))
        .agg(F.bitmap_construct_agg(F.col("place") % ROW_BITS).alias("_bits"))
        .checkpoint()
    )
    # Packed rows keep their columns apart from those of the bitmaps, whatever their names.
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.pmod(F.xxhash64(column), F.lit(bits)).alias("own"))
    marked = packed.join(F.broadcast(bitmaps), F.floor(F.col("own") / ROW_BITS) == F.col("_row"), "left")
    byte = F.substring("_bits", (F.col("own") % ROW_BITS / 8).cast("int") + 1, F.lit(1))
    likely = F.coalesce(F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("own") % 8).cast("int")) == 1, F.lit(False))
    return marked.where(likely).select("row.*"), marked.where(~likely).select("row.*")
