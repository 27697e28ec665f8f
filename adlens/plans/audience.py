"""Jobs for campaign planning and for late events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import audience, conversions, overlap, restatement, visits
from adlens.plans.inputs import ad_log
from adlens.plans.profiles import user_profiles
from adlens.sources import sinks
from adlens.sources.ingest import parse_log_lines
from adlens.sources.storage import checkpoint_dir, scratch_path
from adlens.sources.tables import read_table


def campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct people saw and clicked each ad order, and how often."""
    return audience.campaign_reach(ad_log(spark, root))


def interest_click_lift(spark: SparkSession, root: str) -> DataFrame:
    """Which profile tags mark users who click more than average."""
    return audience.interest_click_lift(ad_log(spark, root), user_profiles(spark, root))


def late_report_restatement(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Restate the region report of every day that the raw lines add events to.

    The reports are stored by day; only the restated days are replaced, and a
    rerun leaves the same store.  Returns the restated days.
    """
    checkpoint_dir(spark)
    batch = parse_log_lines(read_table(spark, root, "log_lines"), "line", "line_id")
    report = restatement.restated_days(ad_log(spark, root), batch)
    sinks.replace_day_partition(report, store_path or scratch_path(spark, "daily-region-reports"))
    return report


def conversion_paths(spark: SparkSession, root: str) -> DataFrame:
    """Which ad orders deserve credit for the clicks along people's paths."""
    return conversions.conversion_credit(ad_log(spark, root))


def visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """How long people stay, and what they see and click in one visit."""
    return visits.visits(ad_log(spark, root))


def click_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Devices that click abnormally often within five minutes."""
    return visits.click_bursts(ad_log(spark, root))


def audience_overlap(
    spark: SparkSession,
    root: str,
    ranges: tuple[tuple[str, str], ...] = (("2024-03-01", "2024-03-03"), ("2024-03-02", "2024-03-07")),
    store_path: str | None = None,
) -> DataFrame:
    """How many people two ad orders both reach, for each range of days.

    The daily summaries are stored by day; the ranges are answered from them alone.
    """
    path = store_path or scratch_path(spark, "daily-audiences")
    overlap.daily_audiences(ad_log(spark, root)).write.partitionBy("day").parquet(path)
    stored = spark.read.schema("adorderid int, sketch binary, listed array<bigint>, day string").parquet(path)
    answers = [
        overlap.overlap(stored, first, last).select(F.lit(first).alias("first_day"), F.lit(last).alias("last_day"), "*")
        for first, last in ranges
    ]
    return reduce(DataFrame.unionByName, answers)
