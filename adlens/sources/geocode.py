"""Stored reverse-geocoder answers (one JSON document per response).

The answers are loosely typed: status may be a string or a number, a POI's
businessarea may be a string or an empty list, and businessAreas may hold
non-objects.  Those values are read as JSON text, so no answer is lost to a
type mismatch, and malformed documents parse to null and are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE_SCHEMA = (
    "status string, "
    "regeocode struct<"
    "addressComponent: struct<businessAreas: array<string>>, "
    "pois: array<struct<businessarea: string, type: string>>>"
)

_NAME_SCHEMA = "struct<name: string>"


def parsed(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """Adds ``doc``, the parsed answer (null when the body is not JSON)."""
    return responses.withColumn("doc", F.from_json(F.col(body_col), RESPONSE_SCHEMA))


def is_success(doc: Column) -> Column:
    """A present status other than '0', and a regeocode with addressComponent or pois."""
    return F.coalesce(
        doc["status"].isNotNull()
        & (doc["status"] != "0")
        & (doc["regeocode"]["addressComponent"].isNotNull() | doc["regeocode"]["pois"].isNotNull()),
        F.lit(False),
    )


def area_names(doc: Column) -> Column:
    """The string ``name`` of each object element of businessAreas, in
    document order, repeats kept; empty when absent."""
    elems = F.coalesce(
        doc["regeocode"]["addressComponent"]["businessAreas"], F.array().cast("array<string>")
    )
    objects = F.filter(elems, lambda e: F.ltrim(e).startswith("{"))
    names = F.transform(objects, lambda e: _string_name(e))
    return F.filter(names, lambda n: n.isNotNull())


def _string_name(elem: Column) -> Column:
    # The name only when the element's own name field holds a JSON string; a
    # number or an object under "name" is not an area name.
    name = F.try_variant_get(F.try_parse_json(elem), "$.name", "variant")
    return F.when(F.schema_of_variant(name) == "STRING", F.get_json_object(elem, "$.name"))


def scan(responses: DataFrame) -> DataFrame:
    """Successful answers: response_id, cell, status as text, and the POIs
    (businessarea, type) in document order, an empty list when absent."""
    p = parsed(responses)
    return p.where(is_success(F.col("doc"))).select(
        "response_id",
        "cell",
        F.col("doc.status").alias("status"),
        F.coalesce(
            F.col("doc.regeocode.pois"),
            F.array().cast("array<struct<businessarea:string,type:string>>"),
        ).alias("pois"),
    )


def business_areas(responses: DataFrame, *keep: str) -> DataFrame:
    """(response_id, cell, areas) and the ``keep`` columns for every successful answer."""
    p = parsed(responses)
    return p.where(is_success(F.col("doc"))).select(
        "response_id", "cell", area_names(F.col("doc")).alias("areas"), *keep
    )


def poi_rows(scanned: DataFrame) -> DataFrame:
    """One row per POI of a successful answer: response_id, businessarea, type."""
    return scanned.select("response_id", F.inline("pois"))


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    """Answers stored one JSON document per line, as (response_id, cell, body);
    the id is unique per line and the asked cell is unknown (null)."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("response_id"),
        F.lit(None).cast("string").alias("cell"),
        F.col("value").alias("body"),
    )
