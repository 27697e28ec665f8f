"""Daily region reports restated when a new batch brings late events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import kpi
from adlens.operators.reports import MEASURE_INPUTS
from adlens.sources.storage import checkpoint_dir

KEYS = ["day", "provincename", "cityname"]


def event_day(requestdate: str = "requestdate") -> Column:
    """The event's day as yyyy-MM-dd ('/' reads as '-'), null when it isn't a valid date."""
    day = F.translate(F.substring(requestdate, 1, 10), "/", "-")
    return F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & day.try_cast("date").isNotNull(), day)


def restated_days(stored: DataFrame, batch: DataFrame, order: str = "line_id") -> DataFrame:
    """The strict region report of every day with an event that only ``batch`` holds.

    Events with the same ``sessionid`` count once: the stored row, else the
    batch's first by ``order``.  Each row also counts its new events.  The stored log is
    searched for the batch's ids, and only the days with new events are read whole.
    """
    checkpoint_dir(stored.sparkSession)
    facts = ["requestdate", "provincename", "cityname", *MEASURE_INPUTS]
    first = batch.groupBy("sessionid").agg(F.min_by(F.struct(*facts), order).alias("event"))
    new = first.join(stored.select("sessionid"), "sessionid", "left_anti").select("event.*", F.lit(True).alias("new")).checkpoint()
    days = new.select(event_day().alias("_day")).distinct()
    known = stored.join(days, event_day().eqNullSafe(F.col("_day")), "left_semi").select("sessionid", *facts).dropDuplicates(["sessionid"])
    events = new.unionByName(known.select(*facts, F.lit(False).alias("new")))
    return (
        events.groupBy(event_day().alias("day"), "provincename", "cityname")
        .agg(*kpi.measure_aggregates("strict"), F.count_if("new").alias("new_events"))
        .select(*KEYS, *kpi.MEASURES, *kpi.rate_columns(), "new_events")
        .checkpoint()
    )
