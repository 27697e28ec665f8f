"""Clicks matched to impressions while raw lines arrive.

Each micro-batch stores its own distinct events and the matches they make: its
clicks with all impressions so far, and earlier clicks with its impressions.  A
late impression thus still reaches a click that came before it.  The latest match of a click
over all batches is its match overall, so nothing is computed twice and no state has to
wait for a watermark.  Batches replace their own folder, so that a replay after a stop
neither loses nor repeats a click.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import primary_user_id
from adlens.functions.kpi import conditions
from adlens.functions.times import event_time, seconds
from adlens.operators.as_of import latest_fact
from adlens.sources.ingest import parse_log_lines

WITHIN = 86_400
KEYS = ["user_id", "adorderid"]
EVENTS = "sessionid string, clicked boolean, user_id string, adorderid int, at bigint, day bigint"
MATCHES = "click_id string, impression_id string, seconds bigint"


def ad_events(lines: DataFrame, line: str = "line", order: str = "line_id") -> DataFrame:
    """The first line of each sessionid: its kind (null if neither impression nor click), user, order and time."""
    flags = {m: F.coalesce(conditions("strict")[m], F.lit(False)) & (F.col("adorderid") != 0) for m in ("impressions", "clicks")}
    clicked = F.when(flags["clicks"], True).when(flags["impressions"], False)
    at = seconds(event_time())
    event = F.struct(clicked.alias("clicked"), primary_user_id().alias("user_id"), "adorderid", at.alias("at"), F.floor(at / WITHIN).alias("day"))
    log = parse_log_lines(lines, line, order)
    return log.groupBy("sessionid").agg(F.min_by(event, order).alias("e")).select("sessionid", "e.*")


def matched(clicks: DataFrame, impressions: DataFrame, within: int = WITHIN) -> DataFrame:
    """(click_id, impression_id, seconds) for clicks whose user saw the order at most ``within`` seconds before."""
    # Of impressions in the same second the smallest sessionid counts.
    shown = impressions.where("at IS NOT NULL AND user_id IS NOT NULL").groupBy(*KEYS, "at").agg(F.min("sessionid").alias("impression_id"))
    asked = clicks.where("at IS NOT NULL AND user_id IS NOT NULL").select(F.col("sessionid").alias("click_id"), *KEYS, "at")
    found = latest_fact(asked, shown, KEYS, within, "shown").withColumn("seconds", F.col("at") - F.col("shown.at"))
    return found.where(F.col("seconds") <= within).select("click_id", "shown.impression_id", "seconds")


def match_writer(out_path: str, line: str = "line", order: str = "line_id") -> Callable[[DataFrame, int], None]:
    """The function that stores one micro-batch under ``out_path``; give it to ``foreachBatch``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = stored(spark, out_path, "events", EVENTS).where(F.col("batch_id") < batch_id).drop("batch_id")
        new = ad_events(batch, line, order).join(earlier.select("sessionid"), "sessionid", "left_anti")
        path = f"{out_path}/events/batch_id={batch_id}"
        new.write.mode("overwrite").parquet(path)
        new = spark.read.schema(EVENTS).parquet(path)
        first, last = new.where("NOT clicked").agg(F.min("day"), F.max("day")).first()
        clicks = new.where("clicked")
        found = matched(clicks, new.unionByName(earlier).where("NOT clicked"))
        if first is not None:
            # Only clicks up to a day after the new impressions can meet them.
            reached = earlier.where("clicked").where(F.col("day").between(first, last + 1))
            found = found.unionByName(matched(reached, new.where("NOT clicked")))
        found.write.mode("overwrite").parquet(f"{out_path}/matches/batch_id={batch_id}")

    return write


def stored(spark: SparkSession, out_path: str, name: str, schema: str) -> DataFrame:
    """The rows of all batches written so far, with their ``batch_id``; empty before the first."""
    columns = f"{schema}, batch_id bigint"
    try:
        return spark.read.schema(columns).parquet(f"{out_path}/{name}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)


def matched_clicks(spark: SparkSession, out_path: str) -> DataFrame:
    """Every click so far with its latest impression, or nulls."""
    clicks = stored(spark, out_path, "events", EVENTS).where("clicked")
    best = stored(spark, out_path, "matches", MATCHES).groupBy("click_id").agg(
        F.min(F.struct("seconds", "impression_id")).alias("best")
    )
    return clicks.withColumnRenamed("sessionid", "click_id").join(best, "click_id", "left").select(
        "click_id", "user_id", "adorderid", "best.impression_id", "best.seconds"
    )
