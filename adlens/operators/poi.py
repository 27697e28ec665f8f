"""Point-of-interest counts from successful geocoder answers.

Counts are per answer by default and over all answers when no grouping key is
given; either way one aggregation, summed per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import split_pieces

EMPTY_AREA = "[]"


def area_counts(pois: DataFrame, by: list[str] | None = None) -> DataFrame:
    """POIs per business area, leaving out '[]' and missing areas.

    ``by`` defaults to ["response_id"]; pass [] for totals over all answers.
    """
    keys = ["response_id"] if by is None else list(by)
    kept = pois.where(F.col("businessarea").isNotNull() & (F.col("businessarea") != EMPTY_AREA))
    return kept.groupBy(*keys, F.col("businessarea").alias("area")).agg(F.count(F.lit(1)).alias("n"))


def type_counts(pois: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Type pieces per answer (or overall): each type split at ';' with
    trailing empty pieces dropped; a null type gives nothing."""
    keys = ["response_id"] if by is None else list(by)
    pieces = pois.select(*keys, F.explode(split_pieces("type", ";")).alias("type"))
    return pieces.groupBy(*keys, "type").agg(F.count(F.lit(1)).alias("n"))
