"""Coordinates, the mainland box and 8-character geohash cells, as native
column arithmetic (no Python in the row path)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens import schema
from adlens.schema import GEOHASH_ALPHABET
from adlens.functions.text import trim_white


def coordinate(c: str | Column) -> Column:
    """A decimal-degree string as a double, surrounding white space ignored;
    unreadable or null values give 0.0."""
    return F.coalesce(trim_white(c).try_cast("double"), F.lit(0.0))


def in_box(long: Column, lat: Column, box: dict | None = None) -> Column:
    """True when the point lies in the (inclusive) box; never null."""
    b = box or schema.MAINLAND_BOX
    return F.coalesce(
        long.between(b["min_long"], b["max_long"]) & lat.between(b["min_lat"], b["max_lat"]),
        F.lit(False),
    )


def _spread(v: Column) -> Column:
    """Move bit i of a 20-bit value to bit 2i, leaving zeros between.

    ``v`` should be a plain column reference: each step reads it twice.
    """
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF),
        (8, 0x00FF00FF00FF00FF),
        (4, 0x0F0F0F0F0F0F0F0F),
        (2, 0x3333333333333333),
        (1, 0x5555555555555555),
    ):
        v = F.shiftleft(v, shift).bitwiseOR(v).bitwiseAND(F.lit(mask))
    return v


def _grid(v: Column, lo: float, span: float, bits: int) -> Column:
    top = (1 << bits) - 1
    cell = F.floor((v - F.lit(lo)) / F.lit(span) * F.lit(float(1 << bits))).cast("bigint")
    return F.least(F.greatest(cell, F.lit(0).cast("bigint")), F.lit(top).cast("bigint"))


def with_geohash(df: DataFrame, long: str, lat: str, out: str = "cell", length: int = 8) -> DataFrame:
    """Adds ``out``, the standard geohash of (lat, long) with ``length``
    characters (at most 12); null when either coordinate is null.

    Bits alternate longitude and latitude, longitude first; each group of 5
    bits indexes the base-32 alphabet.  The grid positions and the
    interleaved bits are separate projections, so each is computed once per
    row and the generated code stays small.
    """
    if not 1 <= length <= 12:
        raise ValueError("geohash length must be 1..12")
    nbits = 5 * length
    lon_bits = (nbits + 1) // 2
    lat_bits = nbits // 2
    staged = df.withColumn("_gh_x", _grid(F.col(long), -180.0, 360.0, lon_bits)).withColumn(
        "_gh_y", _grid(F.col(lat), -90.0, 180.0, lat_bits)
    )
    x, y = F.col("_gh_x"), F.col("_gh_y")
    if lon_bits == lat_bits:
        z = F.shiftleft(_spread(x), 1).bitwiseOR(_spread(y))
    else:
        z = _spread(x).bitwiseOR(F.shiftleft(_spread(y), 1))
    staged = staged.withColumn("_gh_z", z)
    chars = [
        F.substring(
            F.lit(GEOHASH_ALPHABET),
            (F.shiftright(F.col("_gh_z"), nbits - 5 * (i + 1)).bitwiseAND(F.lit(31)) + 1).cast("int"),
            F.lit(1),
        )
        for i in range(length)
    ]
    return staged.withColumn(out, F.concat(*chars)).drop("_gh_x", "_gh_y", "_gh_z")
