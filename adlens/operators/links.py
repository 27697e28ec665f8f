"""Connected rows inside one task: links between positions of a numpy array, or between a task's rows."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# This code travels to the executors with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_HELD = 1 << 21


def roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position reachable from each of ``size`` positions by the given links."""
    found = np.arange(size)
    while True:
        a, b = found[left], found[right]
        apart = a != b
        if not apart.any():
            return found
        a, b = a[apart], b[apart]
        np.minimum.at(found, np.maximum(a, b), np.minimum(a, b))
        while (found[found] != found).any():
            found = found[found]


def starred_links(links: DataFrame) -> DataFrame:
    """Fewer (src, dst) links that connect the same ids, most of them with the smallest id of their component.

    A task joins up to ``MOST_HELD`` of its links at a time.  What the first tasks find is dealt
    out by smallest id and joined again, so components that many tasks saw a part of meet.
    """

    def star(held: list[np.ndarray]) -> pa.RecordBatch:
        ids, place = np.unique(np.concatenate(held, axis=1), return_inverse=True)
        left, right = place.reshape(2, -1)
        found = roots(len(ids), left, right)
        apart = found != np.arange(len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[apart]), pa.array(ids[found[apart]])], names=["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([batch.column(c).to_numpy() for c in ("src", "dst")]))
            if sum(x.shape[1] for x in held) >= MOST_HELD:
                yield star(held)
                held = []
        if held:
            yield star(held)

    schema = "src bigint, dst bigint"
    return links.mapInArrow(run, schema).repartition("dst").mapInArrow(run, schema)
