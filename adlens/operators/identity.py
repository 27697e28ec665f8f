"""Identity resolution: device ids seen on one event belong to one user.

Each identified event links its ids as a star from its first id; connected
components of that graph are the users, each labelled by its smallest id.
Ids compare exactly, so a placeholder id shared by many events joins them all.
Counts are summed per id before a shuffle.  The components are checkpointed, so
adaptive execution can split such an id's rows when events join them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids, has_device_id, primary_user_id
from adlens.operators.graph import connected_components
from adlens.operators.tagging import with_tags


def identified_events(log: DataFrame) -> DataFrame:
    """Events with at least one non-blank device id."""
    return log.where(has_device_id())


def with_user_ids(log: DataFrame) -> DataFrame:
    """Identified events with ``user_id`` (primary id) and ``ids`` (all ids)."""
    return identified_events(log).withColumn("user_id", primary_user_id()).withColumn(
        "ids", all_user_ids()
    )


def copies_per_session(events: DataFrame) -> DataFrame:
    """(sessionid, copies): how many rows carry each sessionid."""
    return events.groupBy("sessionid").agg(F.count(F.lit(1)).alias("copies"))


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct (src, dst): the event's first id to each of its ids, itself included."""
    ids = identified_events(log).select(all_user_ids().alias("ids"))
    return ids.select(F.get("ids", 0).alias("src"), F.explode("ids").alias("dst")).distinct()


def identity_components(log: DataFrame) -> DataFrame:
    """(id, component) for every device id; component = smallest id of its user."""
    ids = identified_events(log).select(all_user_ids().alias("ids"))
    # An event's first id needs a link to itself only where it has no other.
    others = F.when(F.size("ids") > 1, F.slice("ids", F.lit(2), F.size("ids"))).otherwise(F.col("ids"))
    links = ids.select(F.get("ids", 0).alias("src"), F.explode(others).alias("dst")).distinct()
    return connected_components(links, src="src", dst="dst", vertex="id")


def identity_vertices(
    log: DataFrame,
    dictionary: DataFrame | None,
    stop_words: DataFrame | None,
    area_table: DataFrame | None,
) -> DataFrame:
    """One row per (identified event, id): sessionid, id, pos; at pos 0 the
    event's sorted tags and full id list, elsewhere empty arrays.

    An event's tags are gathered within its own row, so the log is scanned once
    and copies of an event stay separate rows.
    """
    events = identified_events(log).withColumn("ids", all_user_ids())
    tagged = with_tags(events, dictionary, stop_words, area_table, ["sessionid", "ids"])
    empty = F.array().cast("array<string>")
    return tagged.select("sessionid", "tags", "ids", F.posexplode("ids").alias("pos", "id")).select(
        "sessionid",
        "id",
        "pos",
        F.when(F.col("pos") == 0, F.col("tags")).otherwise(empty).alias("tags"),
        F.when(F.col("pos") == 0, F.col("ids")).otherwise(empty).alias("ids"),
    )


def event_ids(log: DataFrame) -> DataFrame:
    """(sessionid, pos, id) for every id of every identified event."""
    return identified_events(log).select("sessionid", F.posexplode(all_user_ids()).alias("pos", "id"))


def component_join(ids: DataFrame, components: DataFrame) -> DataFrame:
    """Event ids with the component of each id."""
    return ids.join(components, "id").select("sessionid", "id", "pos", "component")


def component_sizes(log: DataFrame, components: DataFrame) -> DataFrame:
    """(user_id, n_ids, n_events) per component.

    Events are counted per primary id first, so the join sees one row per id.
    """
    per_id = (
        identified_events(log)
        .select(primary_user_id().alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    events = per_id.join(components, "id").groupBy("component").agg(F.sum("n").alias("n_events"))
    ids = components.groupBy("component").agg(F.count(F.lit(1)).alias("n_ids"))
    return ids.join(events, "component", "left").select(
        F.col("component").alias("user_id"),
        "n_ids",
        F.coalesce(F.col("n_events"), F.lit(0)).cast("bigint").alias("n_events"),
    )
