"""Tagging events: every tagger in one pass, then the area tags.

The app dictionary is joined to the log first; it and the stop words are small
files, so the planner broadcasts them from their measured size and the tags
that need only the event are built, exploded and filtered inside the scan's
stage.  Business-area tags need the area table, which grows with the data:
only in-box events join it, narrowed to the columns kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import tags as T
from adlens.operators.areas import with_cell
from adlens.sources.storage import checkpoint_dir


def with_dictionary(log: DataFrame, dictionary: DataFrame | None) -> DataFrame:
    """Adds ``_dict_name``, the dictionary name of the event's appid."""
    if dictionary is None:
        return log.withColumn("_dict_name", F.lit(None).cast("string"))
    return log.join(dictionary.select("appid", F.col("appname").alias("_dict_name")), "appid", "left")


def remove_stop_words(tagged: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """Drops keyword tags whose piece (column ``kw``, null for other tags) is
    exactly a stop word."""
    if stop_words is None:
        return tagged
    return tagged.join(stop_words.select(F.col("word").alias("kw")), "kw", "left_anti")


def _split_taggers(taggers):
    chosen = T.LIVE_TAGGERS if taggers is None else taggers
    wants_areas = T.business_area in chosen
    return [t for t in chosen if t is not T.business_area], wants_areas


def exploded_tags(base: DataFrame, keep: list[str], others: list) -> DataFrame:
    """(keep..., kw, tag) for every tag of the given taggers; ``kw`` is the
    keyword piece of keyword tags and null otherwise."""
    tags, slots = T.tag_list(others)
    rows = base.select(*keep, F.posexplode(tags).alias("_pos", "tag"))
    is_keyword = F.col("_pos") >= slots
    return rows.where(F.col("tag").isNotNull()).select(
        *keep,
        F.when(is_keyword, F.col("tag")).alias("kw"),
        F.when(is_keyword, T.keyword_tag(F.col("tag"))).otherwise(F.col("tag")).alias("tag"),
    )


def area_rows(log: DataFrame, area_table: DataFrame, keep: list[str]) -> DataFrame:
    """One row per area tag of every in-box event: the ``keep`` columns and ``tag``.

    Only in-box events, projected to ``keep`` and their cell, take part in the
    join with the area table.
    """
    cells = with_cell(log.select(*{*keep, "long", "lat"})).where(F.col("cell").isNotNull())
    joined = cells.select(*keep, "cell").join(area_table.select("cell", "areas"), "cell")
    return joined.select(*keep, F.explode("areas").alias("tag"))


def tag_rows(
    log: DataFrame,
    dictionary: DataFrame | None,
    stop_words: DataFrame | None,
    area_table: DataFrame | None,
    keep: list[str],
    taggers: list[Callable[[], Column]] | None = None,
) -> DataFrame:
    """One row per tag of every event: the ``keep`` columns and ``tag``.

    Tags that need only the event and the small dictionary and stop-word
    tables are computed in the scan's stage (both tables are joined by
    broadcast when their measured size allows).  Business-area tags need the
    area table, which grows with the data, so only in-box events join it.
    """
    others, wants_areas = _split_taggers(taggers)
    rows = None
    if others:
        base = with_dictionary(log, dictionary if T.app in others else None)
        rows = remove_stop_words(exploded_tags(base, keep, others), stop_words).drop("kw")
    if wants_areas and area_table is not None:
        areas = area_rows(log, area_table, keep)
        rows = areas if rows is None else rows.unionByName(areas)
    own = [tagger() for tagger in taggers or [] if tagger not in T.TAGGERS.values()]
    if own:
        # The caller's own taggers may give any number of tags.
        found = log.select(*keep, F.explode(F.concat(*own)).alias("tag")).where(F.col("tag").isNotNull())
        rows = found if rows is None else rows.unionByName(found)
    if rows is None:
        return log.select(*keep, F.lit(None).cast("string").alias("tag")).where(F.lit(False))
    return rows


def with_tags(
    log: DataFrame,
    dictionary: DataFrame | None,
    stop_words: DataFrame | None,
    area_table: DataFrame | None,
    keep: list[str],
) -> DataFrame:
    """The ``keep`` columns of every event and its live ``tags``, sorted, repeats kept.

    The stop words, a short file, are one array value of the query.  The dictionary and the
    area table are checkpointed, which leaves adaptive execution free to split the events of
    one app or cell, or of none, over tasks.
    """
    checkpoint_dir(log.sparkSession)
    dictionary, area_table = (table and table.checkpoint() for table in (dictionary, area_table))
    none = F.array().cast("array<string>")
    found, slots = T.tag_list([t for t in T.LIVE_TAGGERS if t is not T.business_area])
    rows = with_cell(with_dictionary(log, dictionary)).select(*keep, "cell", found.alias("_found"))
    stops = none if stop_words is None else stop_words.agg(F.collect_set("word")).scalar()
    rows = rows.withColumn("_stops", stops)
    if area_table is None:
        rows = rows.withColumn("areas", none)
    else:
        rows = rows.join(area_table.select("cell", "areas"), "cell", "left")
    fixed = F.filter(F.slice("_found", 1, slots), lambda t: t.isNotNull())
    pieces = F.slice("_found", F.lit(slots + 1), F.size("_found"))
    pieces = F.filter(pieces, lambda w: ~F.array_contains("_stops", w))
    tags = F.concat(fixed, F.transform(pieces, T.keyword_tag), F.coalesce("areas", none))
    return rows.select(*keep, F.array_sort(tags).alias("tags"))


def tag_events(
    log: DataFrame,
    dictionary: DataFrame | None,
    stop_words: DataFrame | None,
    area_table: DataFrame | None,
    taggers: list[Callable[[], Column]] | None = None,
) -> DataFrame:
    """(sessionid, tag, weight = 1) for every tag of every event, repeats included."""
    rows = tag_rows(log, dictionary, stop_words, area_table, ["sessionid"], taggers)
    return rows.select("sessionid", "tag", F.lit(1).alias("weight"))
