"""The nearest named cell of each cell, at any distance.

Cells lie in a tree of larger cells, one character of the geohash at a time.  Every
searching cell goes down the tree with the larger cells that may hold its nearest one.  One
that is surely further than the nearest target met so far is left behind before rows are
shuffled, so that a few remain at each step, and no cell meets all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.areas import CELL_LENGTH, in_box_events
from adlens.schema import GEOHASH_ALPHABET
from adlens.sources.storage import checkpoint_dir

RADIUS = 6_371_000.0


def _grid(cell: Column, length: int) -> tuple[Column, Column]:
    """The column and row of a geohash of ``length`` characters, in the grid of its size."""
    x, y = F.lit(0).cast("bigint"), F.lit(0).cast("bigint")
    for i in range(length):
        digit = F.instr(F.lit(GEOHASH_ALPHABET), F.substring(cell, i + 1, 1)) - 1
        for k in range(4, -1, -1):
            bit = F.shiftright(digit, k).bitwiseAND(F.lit(1))
            if (5 * i + 4 - k) % 2 == 0:
                x = x * 2 + bit
            else:
                y = y * 2 + bit
    return x, y


def _box(cell: Column, length: int) -> tuple[Column, Column, Column, Column]:
    """West, south, width and height of a cell in radians."""
    x, y = _grid(cell, length)
    width, height = 360 / 2 ** ((5 * length + 1) // 2), 180 / 2 ** (5 * length // 2)
    return F.radians(x * width - 180), F.radians(y * height - 90), F.radians(F.lit(width)), F.radians(F.lit(height))


def _arc(long_a: Column, lat_a: Column, long_b: Column, lat_b: Column) -> Column:
    """Great-circle distance in metres of two points in radians."""
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((long_b - long_a) / 2), 2)
    return 2 * RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _least_distance(box: str, long: str, lat: str) -> Column:
    """No point of the box is nearer: neither its parallels nor its meridians' great circles are."""
    west, south, width, height = (F.col(f"{box}.{c}") for c in ("west", "south", "width", "height"))
    up = F.greatest(south - F.col(lat), F.col(lat) - south - height, F.lit(0.0))
    a, b = west - F.col(long), west + width - F.col(long)
    # Somewhere in the box lies on the same meridian, or on the one opposite.
    crossed = F.floor(a / F.pi()) != F.floor(b / F.pi())
    side = F.least(F.abs(F.sin(a)), F.abs(F.sin(b)))
    return RADIUS * F.greatest(up, F.when(crossed, 0.0).otherwise(F.asin(F.least(F.cos(lat) * side, F.lit(1.0)))))


def nearest_cells(asked: DataFrame, named: DataFrame) -> DataFrame:
    """(cell, nearest_cell, distance_m) for the cells of ``asked``; of equally near ones the smallest.

    Distances are those of the cells' centres in whole metres.  Names that aren't
    geohashes of eight characters are passed over.
    """
    spark = asked.sparkSession
    checkpoint_dir(spark)
    valid = f"^[{GEOHASH_ALPHABET}]{{{CELL_LENGTH}}}$"
    targets = named.where(F.col("cell").rlike(valid)).select(F.col("cell").alias("node")).distinct().checkpoint()
    west, south, width, height = _box(F.col("cell"), CELL_LENGTH)
    searching = asked.select("cell", (west + width / 2).alias("long"), (south + height / 2).alias("lat")).checkpoint()
    # Nothing on earth is further away than the first bound.
    found = searching.select("*", F.lit(4 * RADIUS).alias("bound"), F.lit("").alias("parent"))
    per_cell = Window.partitionBy("cell")
    for length in range(1, CELL_LENGTH):
        nodes = _nodes(targets, length)
        # The largest cells are few, however many targets they hold.
        found = found.join(F.broadcast(nodes) if length <= 3 else nodes, "parent").withColumn("_least", _least_distance("box", "long", "lat"))
        met = _arc(F.col("long"), F.col("lat"), F.col("_long"), F.col("_lat"))
        found = (
            # Equally far targets differ by up to a metre before rounding.
            found.where("_least <= bound + 2")
            .select("cell", "long", "lat", F.least("bound", met).alias("_met"), "_least", F.col("node").alias("parent"))
            .withColumn("bound", F.min("_met").over(per_cell))
            .where("_least <= bound + 2")
            .select("cell", "long", "lat", "bound", "parent")
        )
        if length % 3 == 0:
            found = found.checkpoint()
    found = found.join(_nodes(targets, CELL_LENGTH), "parent")
    distance = F.round(_arc(F.col("long"), F.col("lat"), F.col("_long"), F.col("_lat"))).cast("bigint")
    return (
        found.select("cell", F.struct(distance.alias("distance_m"), F.col("node").alias("nearest_cell")).alias("near"))
        .groupBy("cell")
        .agg(F.min("near").alias("near"))
        .select("cell", "near.nearest_cell", "near.distance_m")
    )


def _nodes(targets: DataFrame, length: int) -> DataFrame:
    """The cells of ``length`` characters that hold a target, each with its box, the centre of one target and the larger cell around."""
    nodes = targets.groupBy(F.substring("node", 1, length).alias("node")).agg(F.min("node").alias("some"))
    box = F.struct(*[c.alias(n) for c, n in zip(_box(F.col("node"), length), ("west", "south", "width", "height"), strict=True)])
    west, south, width, height = _box(F.col("some"), CELL_LENGTH)
    parent = F.substring("node", 1, length - 1).alias("parent")
    return nodes.select("node", parent, box.alias("box"), (west + width / 2).alias("_long"), (south + height / 2).alias("_lat"))


def nearest_areas(log: DataFrame, area_table: DataFrame) -> DataFrame:
    """For the cells with events but without areas: their events, and the nearest cell that has areas."""
    checkpoint_dir(log.sparkSession)
    events = in_box_events(log).select("sessionid", "cell").dropDuplicates(["sessionid"])
    table = area_table.checkpoint()
    unnamed = events.groupBy("cell").agg(F.count(F.lit(1)).alias("events")).join(table.select("cell"), "cell", "left_anti").checkpoint()
    near = nearest_cells(unnamed, table)
    areas = table.select(F.col("cell").alias("nearest_cell"), "areas")
    return unnamed.join(near, "cell", "left").join(areas, "nearest_cell", "left").select("cell", "events", "nearest_cell", "areas", "distance_m")
