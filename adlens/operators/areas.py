"""Business areas by geohash cell.

Events inside the mainland box are bucketed into 8-character geohash cells.
The area table maps a cell to its business-area names; it is refreshed from
the stored area cache and the stored geocoder answers before events are
tagged, so a cache miss is filled in the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens import schema
from adlens.functions.geo import coordinate, in_box, with_geohash
from adlens.functions.text import split_all
from adlens.functions.times import event_time, micros
from adlens.operators.as_of import latest_fact
from adlens.sources import geocode

CELL_LENGTH = 8
DAY = 86_400_000_000


def with_cell(log: DataFrame, box: dict | None = None) -> DataFrame:
    """Adds parsed ``_long``, ``_lat``, ``_in_box`` and ``cell`` (null outside the box)."""
    parsed = (
        log.withColumn("_long", coordinate("long"))
        .withColumn("_lat", coordinate("lat"))
        .withColumn("_in_box", in_box(F.col("_long"), F.col("_lat"), box))
    )
    hashed = with_geohash(parsed, "_long", "_lat", "_cell", CELL_LENGTH)
    return hashed.withColumn("cell", F.when(F.col("_in_box"), F.col("_cell"))).drop("_cell")


def in_box_events(log: DataFrame, box: dict | None = None) -> DataFrame:
    """Events in the box with their parsed coordinates and cell."""
    return with_cell(log, box).where(F.col("_in_box"))


def cache_entries(area_cache: DataFrame) -> DataFrame:
    """Good cached entries: (cell, names) with at least one name and no error text."""
    names = F.filter(split_all("areas", ","), lambda n: n != "")
    return (
        area_cache.where(~F.coalesce(F.col("areas").isin(*schema.AREA_CACHE_ERRORS), F.lit(False)))
        .select("cell", names.alias("names"))
        .where(F.size("names") > 0)
    )


def good_cache(area_cache: DataFrame) -> DataFrame:
    """One row per cell with a good cached value.  One value keeps its names in
    stored order; several give their distinct names sorted."""
    entries = cache_entries(area_cache)
    return entries.groupBy("cell").agg(
        F.when(F.count(F.lit(1)) == 1, F.first("names"))
        .otherwise(F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))))
        .alias("areas")
    )


def latest_answers(responses: DataFrame) -> DataFrame:
    """Per cell, the names of its latest successful answer that has at least one
    name (greatest fetched_at, then response_id)."""
    named = geocode.business_areas(responses, "fetched_at").where(F.size("areas") > 0)
    return named.groupBy("cell").agg(F.max_by("areas", F.struct("fetched_at", "response_id")).alias("areas"))


def refresh_for_cells(event_cells: DataFrame, good: DataFrame, answers: DataFrame) -> DataFrame:
    """(cell, areas) from the distinct event cells, the good cache entries and
    the latest answers: the good entries, plus event cells lacking one that
    have an answer."""
    missing = event_cells.join(good.select("cell"), "cell", "left_anti")
    return good.unionByName(missing.join(answers, "cell"))


def refresh_from(log: DataFrame, good: DataFrame, answers: DataFrame) -> DataFrame:
    """The area table for the events of ``log`` from prepared cache entries
    and answers."""
    return refresh_for_cells(in_box_events(log).select("cell").distinct(), good, answers)


def refresh_area_table(log: DataFrame, area_cache: DataFrame, responses: DataFrame) -> DataFrame:
    """(cell, areas): good cached entries, plus event cells lacking one that
    have a stored answer with names."""
    return refresh_from(log, good_cache(area_cache), latest_answers(responses))


def area_lookup(log: DataFrame, area_table: DataFrame) -> DataFrame:
    """In-box events with their cell and the cell's areas (null when none)."""
    return in_box_events(log).join(area_table, "cell", "left")


def areas_at_event_time(log: DataFrame, responses: DataFrame) -> DataFrame:
    """(sessionid, cell, response_id, areas) of every in-box event: the areas that the
    latest answer before the event gave for its cell; null where there was none yet."""
    events = in_box_events(log).select("sessionid", "cell", micros(event_time()).alias("at")).dropDuplicates(["sessionid"])
    answers = geocode.business_areas(responses, "fetched_at").where(F.size("areas") > 0)
    facts = answers.select("cell", micros(F.col("fetched_at")).alias("at"), "response_id", "areas")
    return latest_fact(events, facts, ["cell"], DAY, "answer").select("sessionid", "cell", "answer.response_id", "answer.areas")
