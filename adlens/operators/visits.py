"""Visits of persons and bursts of clicks.

Both cut time into blocks that bound the rows of one window, however many events
one person or device has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids, primary_user_id
from adlens.functions.kpi import conditions
from adlens.functions.times import event_time, seconds
from adlens.operators.audience import MOST_COMPANIONS, people
from adlens.operators.identity import identified_events
from adlens.sources.storage import checkpoint_dir

PAUSE = 1800
BURST = 300


def distinct_events(log: DataFrame, *columns) -> DataFrame:
    """(sessionid, time, columns) of every event with a valid time; repeated rows count once."""
    return log.select("sessionid", event_time().alias("time"), *columns).where("time IS NOT NULL").dropDuplicates(["sessionid"])


def person_events(log: DataFrame, *columns, where: Column | None = None, most_companions: int = MOST_COMPANIONS) -> DataFrame:
    """(person, sessionid, time, columns) of every timed event of a known person, or of those that meet ``where``."""
    asked = log if where is None else log.where(where)
    events = distinct_events(identified_events(asked), all_user_ids().alias("ids"), *columns)
    return events.join(people(log, most_companions), "ids").drop("ids")


def visits(log: DataFrame, pause: int = PAUSE, most_companions: int = MOST_COMPANIONS) -> DataFrame:
    """Each person's events split where ``pause`` seconds or more pass without one.

    Events of one block of ``pause`` seconds always share a visit, so they are
    summed before the window, which sees one row per person and block.
    """
    flags = conditions("strict")
    shown, clicked = (F.coalesce(flags[m], F.lit(False)).cast("int").alias(m) for m in ("impressions", "clicks"))
    second = seconds(F.col("time"))
    blocks = (
        person_events(log, shown, clicked, most_companions=most_companions)
        .groupBy("person", F.floor(second / pause).alias("block"))
        .agg(
            F.min("time").alias("started_at"),
            F.max("time").alias("ended_at"),
            F.count(F.lit(1)).alias("events"),
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
        )
    )
    in_order = Window.partitionBy("person").orderBy("block")
    away = seconds(F.col("started_at")) - seconds(F.lag("ended_at").over(in_order))
    return (
        blocks.withColumn("_new", (F.coalesce(away, F.lit(pause)) >= pause).cast("int"))
        .withColumn("_visit", F.sum("_new").over(in_order))
        .groupBy(F.col("person").alias("person_id"), "_visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[F.sum(c).alias(c) for c in ("events", "impressions", "clicks")],
        )
        .drop("_visit")
    )


def click_bursts(log: DataFrame, within: int = BURST) -> DataFrame:
    """The most clicks of each device within ``within`` seconds, and whether that is abnormal.

    Clicks are counted per second first.  A window holds the seconds of one block of
    time and those up to ``within`` after it, so a placeholder id is spread over many windows.
    """
    checkpoint_dir(log.sparkSession)
    block = 12 * within
    clicked = F.coalesce(conditions("strict")["clicks"], F.lit(False))
    counted = (
        distinct_events(identified_events(log).where(clicked), primary_user_id().alias("user_id"))
        .groupBy("user_id", seconds(F.col("time")).alias("second"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    own = F.floor(F.col("second") / block)
    reached = F.array_distinct(F.array(F.floor((F.col("second") - within) / block), own))
    following = Window.partitionBy("user_id", "block").orderBy("second").rangeBetween(0, within)
    peaks = (
        counted.withColumn("block", F.explode(reached))
        .withColumn("peak", F.sum("n").over(following))
        .where(F.col("block") == own)
        .groupBy("user_id")
        .agg(F.sum("n").alias("clicks"), F.max(F.struct("peak", -F.col("second"))).alias("best"))
        .select("user_id", "clicks", F.col("best.peak").alias("peak_clicks"), (-F.col("best.col2")).alias("second"))
        .checkpoint()
    )
    middle = peaks.agg(F.percentile("peak_clicks", F.lit(0.5))).first()[0] or 0.0
    apart = peaks.agg(F.percentile(F.abs(F.col("peak_clicks") - middle), F.lit(0.5))).first()[0] or 0.0
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    return peaks.select(
        "user_id",
        "clicks",
        "peak_clicks",
        F.date_format(F.timestamp_add("SECOND", F.col("second"), start), "yyyy-MM-dd HH:mm:ss").alias("peak_start"),
        (F.col("peak_clicks") > middle + 3 * max(1.0, apart)).alias("abnormal"),
    )
