"""Near-duplicate vectors by an epsilon grid order join (Boehm et al., 2001).

Vectors of unit length have a cosine of ``least`` or more exactly where their
distance is at most epsilon = sqrt(2 - 2 * least).  They are projected on the
leading principal axes, put in the order of their cells of a grid of width
epsilon, and cut into blocks.  Two blocks are compared only where no axis keeps
their cells more than one apart; inside a pair, intervals of the two sequences are
halved and tested in the same way before their cosines are computed in double
precision.

Equal vectors are compared once, as one representative with a count.

Defined cases: a vector that is null, empty, zero, or holds a null or non-finite
component links with nothing, and neither does one whose length differs from the
most common length; each keeps its own id as component.  Repeated ids
count as rows of their own.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.graph import connected_components
from adlens.operators.links import roots
from adlens.sources.storage import checkpoint_dir

AXES = 6
BLOCK = 2048
LEAF = 512
#: Blocks that a task holds at a time, and the number of runs of blocks that keeps small tables parallel.
RUN = 16
LEAST_RUNS = 8


def unit(vectors: pa.Array, size: int) -> np.ndarray:
    rows = np.asarray(vectors.flatten(), dtype=np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The leading eigenvectors of the unit vectors' covariance, from sums that Spark adds up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = unit(batch.column("embedding"), size)
            rows = np.hstack([rows, np.ones((len(rows), 1))])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"]
        )

    sums = vectors.select("embedding").mapInArrow(run, "place bigint, value double")
    sums = sums.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toArrow()["value"].to_numpy()
    if not len(sums):
        return np.eye(size)[:, :AXES]
    sums = sums.reshape(size + 1, size + 1)
    mean = sums[-1, :-1] / max(sums[-1, -1], 1)
    values, axes = np.linalg.eigh(sums[:-1, :-1] / max(sums[-1, -1], 1) - np.outer(mean, mean))
    return axes[:, np.argsort(-values)[:AXES]]


def near(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of cells come within one cell of each other on every axis."""
    return bool(((a.min(0) <= b.max(0) + 1) & (b.min(0) <= a.max(0) + 1)).all())


def join(a: np.ndarray, b: np.ndarray, cells: tuple, least: float, at: tuple = (0, 0)) -> Iterator[tuple]:
    """Positions of linked rows of two sequences, by halving the longer interval."""
    if not near(*cells):
        return
    if len(a) <= LEAF and len(b) <= LEAF:
        left, right = np.nonzero(a @ b.T >= least)
        yield left + at[0], right + at[1]
    elif len(a) >= len(b):
        half = len(a) // 2
        yield from join(a[:half], b, (cells[0][:half], cells[1]), least, at)
        yield from join(a[half:], b, (cells[0][half:], cells[1]), least, (at[0] + half, at[1]))
    else:
        half = len(b) // 2
        yield from join(a, b[:half], (cells[0], cells[1][:half]), least, at)
        yield from join(a, b[half:], (cells[0], cells[1][half:]), least, (at[0], at[1] + half))


def grid_blocks(vectors: DataFrame, size: int, width: float) -> DataFrame:
    """Blocks of neighbours in grid order: ids, copies, unit vectors, and bounds of their cells."""
    axes = principal_axes(vectors, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit(batch.column("embedding"), size)
            cells = np.floor(rows @ axes / width).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("rep"), batch.column("copies"), pa.array([x.tobytes() for x in rows]), pa.array(cells.tolist(), pa.list_(pa.int32()))],
                names=["rep", "copies", "unit", "cells"],
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, new]) if held else new
            while len(held) >= BLOCK:
                yield block(held[:BLOCK])
                held = held[BLOCK:]
        if held:
            yield block(held)

    def block(rows: pa.Table) -> pa.RecordBatch:
        cells = np.array(rows["cells"].to_pylist(), np.int32)
        reps = rows["rep"].to_pylist()
        values = [min(reps), reps, rows["copies"].to_pylist(), b"".join(rows["unit"].to_pylist()), cells.tobytes(), cells.min(0).tolist(), cells.max(0).tolist()]
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=names)

    names = ["block", "reps", "copies", "units", "cells", "low", "high"]
    placed = vectors.mapInArrow(place, "rep bigint, copies bigint, unit binary, cells array<int>")
    return (
        placed.repartitionByRange("cells", "rep")
        .sortWithinPartitions("cells", "rep")
        .mapInArrow(pack, "block bigint, reps array<bigint>, copies array<bigint>, units binary, cells binary, low array<bigint>, high array<bigint>")
    )


def close_blocks(blocks: DataFrame, size: int) -> DataFrame:
    """(left, right) of all blocks whose cells may be neighbours.

    Every task reads two runs of stored blocks, so no block is shuffled for each of its pairs.
    """
    number = blocks.count()
    runs = max(1, min(number, max(LEAST_RUNS, -(-number // RUN))))
    left, right = (
        blocks.coalesce(runs).select(
            F.col("block").alias(x), F.col("low").alias(f"{x}_low"), F.col("high").alias(f"{x}_high"), F.struct("reps", "copies", "units", "cells").alias(side)
        )
        for x, side in (("a", "left"), ("b", "right"))
    )
    close = F.col("a") <= F.col("b")
    for k in range(min(AXES, size)):
        close &= (F.col("a_low")[k] <= F.col("b_high")[k] + 1) & (F.col("b_low")[k] <= F.col("a_high")[k] + 1)
    return left.join(right.hint("shuffle_replicate_nl"), close).select("left", "right")


def links_of_size(classes: DataFrame, size: int, least: float) -> DataFrame:
    """(rep, other, links) for the classes of equal vectors with ``size`` components."""
    blocks = grid_blocks(classes.where(F.size("embedding") == size), size, float(np.sqrt(2 - 2 * least))).checkpoint()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield compared(*(batch.column(side)[i] for side in ("left", "right")))

    def compared(one: pa.StructScalar, two: pa.StructScalar) -> pa.RecordBatch:
        """Each row's links into the other block, and the smallest id that it reaches by links of this pair."""
        reps, copies, units, cells = (
            [side[c].as_py() for side in (one, two)] for c in ("reps", "copies", "units", "cells")
        )
        units = [np.frombuffer(x).reshape(-1, size) for x in units]
        cells = [np.frombuffer(x, np.int32).reshape(len(u), -1) for x, u in zip(cells, units, strict=True)]
        same, first = reps[0] == reps[1], len(reps[0])
        ids, weights = np.array(reps[0] + reps[1]), np.array(copies[0] + copies[1])
        counts, found = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for x, y in join(*units, cells, least):
            if same:
                x, y = x[x != y], y[x != y]
            else:
                counts += np.bincount(y + first, weights[x], len(ids)).astype(np.int64)
            counts += np.bincount(x, weights[y + first], len(ids)).astype(np.int64)
            y = y if same else y + first
            found = roots(len(ids), np.concatenate([x, np.arange(len(ids))]), np.concatenate([y, found]))
        linked = counts > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[linked]), pa.array(ids[found[linked]]), pa.array(counts[linked])], names=["rep", "other", "links"]
        )

    return close_blocks(blocks, size).mapInArrow(compare, "rep bigint, other bigint, links bigint").checkpoint()


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Per vector its number of links, component and whether it is the one kept.

    Vectors of different lengths link with nothing of each other; each length is joined on its own.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (F.size("embedding") > 0) & finite & F.exists("embedding", lambda x: x != 0)
    classes = (
        rows.where(F.coalesce(usable, F.lit(False)))
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
        .checkpoint()
    )
    sizes = [row[0] for row in classes.select(F.size("embedding")).distinct().orderBy(F.size("embedding")).collect()]
    met = reduce(DataFrame.unionByName, [links_of_size(classes, size, least) for size in sizes or [1]])
    links = met.groupBy("rep").agg(F.sum("links").alias("links"))
    parts = connected_components(met.select(F.col("rep").alias("src"), F.col("other").alias("dst")))
    known = (
        classes.join(links, "rep", "left")
        .join(parts.withColumnRenamed("id", "rep"), "rep", "left")
        .select(
            F.col("embedding").alias("vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, F.col("embedding") == F.col("vector"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
