"""Credit of ad orders for the clicks that follow their impressions.

A person's impressions form a path until a click ends it.  All paths together are a
first-order Markov chain over the ad orders.  An order's removal effect is the share of
the chance of a click that is lost when every path through it ends there.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.kpi import conditions
from adlens.operators.audience import MOST_COMPANIONS
from adlens.operators.visits import person_events
from adlens.sources.storage import checkpoint_dir

# The chain's code travels to the executors with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Stand for the start of a path and for its end without a click, beyond all order numbers.
START, END = -(1 << 40), -(1 << 41)
#: Pairs of orders that may follow each other; the chain is sent to every task.
MOST_PAIRS = 20_000_000
#: What is left of a path when the rest of it no longer counts.
PRECISION = 1e-14
#: Orders that a task removes.
ORDERS_PER_TASK = 250


def steps(events: DataFrame) -> DataFrame:
    """(source, target, n): how often an order follows another on the paths.

    A null source is the start of a path, target 0 a click and a null target the end without one.
    ``events`` hold person, sessionid, time, clicked and adorderid.  Each person's events
    are put in order hour by hour, and only an hour's first and last ones meet those of other hours.
    """
    order = F.struct("time", "clicked", "sessionid")
    state = F.when(F.col("clicked"), 0).otherwise(F.col("adorderid"))
    hours = events.select("person", F.substring("time", 1, 13).alias("hour"), order.alias("order"), state.alias("state"))
    within = Window.partitionBy("person", "hour").orderBy("order")
    next_in_hour = hours.select("person", "hour", F.col("state").alias("source"), F.lead("state").over(within).alias("target"))
    ends = hours.groupBy("person", "hour").agg(F.min_by("state", "order").alias("first"), F.max_by("state", "order").alias("last"))
    by_hour = Window.partitionBy("person").orderBy("hour")
    between = ends.select(F.col("last").alias("source"), F.lead("first").over(by_hour).alias("target"))
    first = ends.groupBy("person").agg(F.min_by("first", "hour").alias("target")).select(F.lit(0).alias("source"), "target")
    followed = next_in_hour.where("target IS NOT NULL").select("source", "target").unionByName(between).unionByName(first)
    # What follows a click starts a new path, unless it is another click or nothing.
    return (
        followed.where("source != 0 OR target != 0")
        .groupBy(F.nullif("source", F.lit(0)).alias("source"), "target")
        .agg(F.count(F.lit(1)).alias("n"))
    )


class Chain:
    """The orders from which a click can be reached, with the shares of their steps."""

    def __init__(self, source: np.ndarray, target: np.ndarray, n: np.ndarray):
        """Steps from an order or START to an order, 0 for a click or END."""
        to_order = (target != 0) & (target != END)
        self.orders, place = np.unique(np.concatenate([source, target[to_order]]), return_inverse=True)
        row = place[: len(source)]
        total = np.bincount(row, n, len(self.orders))
        # Repeats of one order only delay what comes after them.
        other = source != target
        total -= np.bincount(row[~other], n[~other], len(self.orders))
        self.share = np.zeros(len(source))
        self.share[other] = n[other] / total[row[other]]
        to_click = target == 0
        self.click = np.bincount(row[to_click], self.share[to_click], len(self.orders))
        between = to_order & other
        self.row, self.share = row[between], self.share[between]
        self.column = np.searchsorted(self.orders, target[between])
        useful = np.isin(np.arange(len(self.orders)), np.flatnonzero(self.chance() > 0))
        kept = useful[self.row] & useful[self.column]
        by_row = np.flatnonzero(kept)[np.argsort(self.row[kept], kind="stable")]
        self.row, self.column, self.share = self.row[by_row], self.column[by_row], self.share[by_row]

    def after(self, values: np.ndarray) -> np.ndarray:
        """For each order, the mean of ``values`` over what follows it; an end counts as 0."""
        return np.bincount(self.row, self.share * values[self.column], len(self.orders))

    def before(self, values: np.ndarray) -> np.ndarray:
        """What reaches each order if ``values`` move on by one step."""
        return np.bincount(self.column, self.share * values[self.row], len(self.orders))

    def chance(self) -> np.ndarray:
        """The chance of a click from each order."""
        return summed(self.after, self.click)

    def visits(self, start: int) -> np.ndarray:
        """How often a path from ``start`` comes to each order on average."""
        return summed(self.before, np.arange(len(self.orders)) == start)

    def main_direction(self) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """What long paths look like: the part of a vector that fades slowest, how to measure it, and its sum over all steps."""
        found = []
        for move in (self.after, self.before):
            x = np.ones(len(self.orders))
            for _ in range(50):
                x = move(x)
                if not x.any():
                    return None
                x /= np.linalg.norm(x)
            found.append(x)
        direction, measure = found
        if direction @ measure < 1e-3:
            return None
        return direction, measure / (direction @ measure), summed(self.after, direction)

    def stays(self, order: int, main: tuple[np.ndarray, np.ndarray, np.ndarray] | None) -> float:
        """How often a path that starts at ``order`` is there on average, its start included.

        The slowest part is taken out in each step and its known sum added, so few steps are left.
        """
        total, x = 0.0, np.zeros(len(self.orders))
        x[order] = 1
        while np.abs(x).max() > PRECISION:
            if main:
                direction, measure, whole = main
                part = measure @ x
                x -= part * direction
                total += part * whole[order]
            total += x[order]
            x = self.after(x)
        return total


def summed(move: Callable[[np.ndarray], np.ndarray], first: np.ndarray) -> np.ndarray:
    """The sum of ``first`` and all that follows from it step by step."""
    total, x = np.zeros(len(first)), first.astype(float)
    while np.abs(x).max() > PRECISION / 100:
        total += x
        x = move(x)
    return total


def conversion_credit(log: DataFrame, most_companions: int = MOST_COMPANIONS) -> DataFrame:
    """Impressions, removal effect and credited clicks of each ad order.

    Each order on a way to a click is removed in turn, in parallel tasks.
    """
    spark = log.sparkSession
    checkpoint_dir(spark)
    flags = {m: F.coalesce(conditions("strict")[m], F.lit(False)) for m in ("impressions", "clicks")}
    counted = (F.col("adorderid") != 0) & (flags["impressions"] | flags["clicks"])
    events = person_events(log, "adorderid", flags["clicks"].alias("clicked"), where=counted, most_companions=most_companions)
    chain = steps(events).checkpoint()
    shown = chain.where("source IS NOT NULL").groupBy(F.col("source").alias("adorderid")).agg(F.sum("n").alias("impressions"))
    pairs, clicks = chain.agg(F.count(F.lit(1)), F.sum(F.when(F.col("target") == 0, F.col("n")))).first()
    if pairs > MOST_PAIRS:
        raise ValueError(f"{pairs} pairs of ad orders follow each other; credit fewer orders at once")
    none = F.lit(0.0)
    if not clicks:
        return shown.select("adorderid", "impressions", none.alias("removal_effect"), none.alias("credited_clicks"))
    rows = chain.select(
        F.coalesce("source", F.lit(START)).alias("source"), F.coalesce("target", F.lit(END)).alias("target"), "n"
    ).toArrow()
    model = Chain(*(rows[c].to_numpy() for c in ("source", "target", "n")))
    start = int(np.searchsorted(model.orders, START))
    whole, visits = model.chance(), model.visits(start)
    useful = np.flatnonzero((whole > 0) & (model.orders != START))
    shared = spark.sparkContext.broadcast((model.__dict__, model.main_direction()))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The chance to come to an order at all, times that of a click from there, is lost without it."""
        held = Chain.__new__(Chain)
        held.__dict__, main = dict(shared.value[0]), shared.value[1]
        for batch in batches:
            stays = np.array([held.stays(place, main) for place in batch["place"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["adorderid"], pa.array(batch["most"].to_numpy() / stays)], names=["adorderid", "removal_effect"])

    most = visits[useful] * whole[useful] / whole[start]
    places = spark.createDataFrame(pa.table({"place": useful, "adorderid": model.orders[useful].astype(np.int32), "most": most}))
    # Few bytes mean much work here, so the number of tasks is given.
    places = places.repartition(len(useful) // ORDERS_PER_TASK + 1, "place")
    effects = places.mapInArrow(remove, "adorderid int, removal_effect double").checkpoint()
    total = effects.agg(F.sum("removal_effect")).first()[0]
    effect = F.coalesce("removal_effect", none)
    return shown.join(effects, "adorderid", "left").select(
        "adorderid", "impressions", effect.alias("removal_effect"), (effect * clicks / total).alias("credited_clicks")
    )
