"""Reach of ad orders and the interests of people who click."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import kpi
from adlens.functions.ids import all_user_ids, primary_user_id
from adlens.operators.graph import connected_components
from adlens.operators.identity import identified_events
from adlens.operators.likely_keys import may_be_among
from adlens.sources.storage import checkpoint_dir

# An id seen with more other ids than this is a placeholder, not a device.
MOST_COMPANIONS = 50


def _flags() -> dict:
    cond = kpi.conditions("strict")
    return {m: F.coalesce(cond[m], F.lit(False)) for m in ("impressions", "clicks")}


def people(log: DataFrame, most_companions: int = MOST_COMPANIONS) -> DataFrame:
    """(ids, person) for every distinct id list of an event that holds a real device id.

    Placeholders are left out; the other ids of one event belong to one person,
    as do ids linked through further events.  An event has few ids, so pairs
    within one stay few.
    """
    checkpoint_dir(log.sparkSession)
    lists = identified_events(log).select(all_user_ids().alias("ids")).distinct().checkpoint()
    # Ids and their companions are only counted here, so short hashes stand for them.
    met = lists.where(F.size("ids") > 1).select(F.transform("ids", lambda i: F.xxhash64(i)).alias("ids"))
    # Few ids lie in lists long or many enough for so many companions; only theirs are told apart.
    often = (
        met.select(F.explode("ids").alias("_id"), (F.size("ids") - 1).alias("others"))
        .groupBy("_id")
        .agg(F.sum("others").alias("others"))
        .where(F.col("others") > most_companions)
        .select("_id")
        .checkpoint()
    )
    placeholders = (
        met.select(F.explode("ids").alias("_id"), "ids")
        .where(may_be_among("_id", often))
        .select("_id", F.explode("ids").alias("other"))
        .where("other != _id")
        .distinct()
        .groupBy("_id")
        .agg(F.count(F.lit(1)).alias("others"))
        .where(F.col("others") > most_companions)
        .select("_id")
        .checkpoint()
    )
    # Only lists that may hold a placeholder are taken apart and put together again.
    lists = lists.withColumn("_list", F.xxhash64("ids"))
    single = lists.select("ids", "_list", F.explode(F.array_distinct("ids")).alias("id")).withColumn("_id", F.xxhash64("id"))
    suspected = single.where(may_be_among("_id", placeholders)).select("_list").distinct().checkpoint()
    suspect = may_be_among("_list", suspected)
    mended = single.where(suspect).join(placeholders, "_id", "left_anti").groupBy("ids").agg(F.collect_list("id").alias("real"))
    real = (
        lists.where(~suspect)
        .select("ids", F.array_distinct("ids").alias("real"))
        .unionByName(mended)
        .select("ids", "real", F.array_min("real").alias("id"))
        .checkpoint()
    )
    persons = connected_components(real.select(F.col("id").alias("src"), F.explode("real").alias("dst")))
    return real.join(persons, "id").select("ids", F.col("component").alias("person"))


def campaign_reach(log: DataFrame, most_companions: int = MOST_COMPANIONS) -> DataFrame:
    """Impressions, clicks, distinct people and frequency per ad order.

    Events are counted per (order, id list) before they meet their person, so a
    placeholder's events cross the join as one row per order.
    """
    flags = _flags()
    events = log.where((F.col("adorderid") != 0) & (flags["impressions"] | flags["clicks"]))
    counted = events.groupBy("adorderid", all_user_ids().alias("ids")).agg(
        *[F.count_if(flag).alias(name) for name, flag in flags.items()]
    )
    per_person = (
        counted.join(people(log, most_companions), "ids", "left")
        .groupBy("adorderid", "person")
        .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    )
    known = F.col("person").isNotNull()
    return (
        per_person.groupBy("adorderid")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.count_if(known & (F.col("impressions") > 0)).alias("reached_people"),
            F.count_if(known & (F.col("clicks") > 0)).alias("clicking_people"),
            F.sum(F.when(known, F.col("impressions"))).alias("_seen"),
        )
        .withColumn("frequency", kpi.ratio("_seen", "reached_people"))
        .drop("_seen")
    )


def interest_click_lift(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per profile tag, how much likelier than average its exposed users click.

    Most users were never exposed; most of their tags are dropped before ``profiles`` sums them.
    """
    checkpoint_dir(log.sparkSession)
    flags = _flags()
    users = (
        identified_events(log)
        .where(flags["impressions"] | flags["clicks"])
        .groupBy(primary_user_id().alias("user_id"))
        .agg(F.max(flags["impressions"]).alias("exposed"), F.max(flags["clicks"]).alias("clicker"))
        .where("exposed")
        .select("user_id", "clicker")
        .checkpoint()
    )
    exposed, clickers = users.agg(F.count(F.lit(1)), F.count_if("clicker")).first()
    share = clickers / exposed if exposed else 0.0
    return (
        profiles.where(may_be_among("user_id", users.select("user_id")))
        .join(users, "user_id")
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("exposed_users"), F.count_if("clicker").alias("clickers"))
        .withColumn("click_share", kpi.ratio("clickers", "exposed_users"))
        .withColumn("lift", F.col("click_share") / share if share else F.lit(0.0))
    )
