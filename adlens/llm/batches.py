"""Adding columns that numpy or a Python library computes from a text column.

``with_columns`` sends every row through Arrow batches of bounded text size.
An input column named like an added one, in any letter case, is replaced.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``most`` bytes, one row at least."""
    start, held = 0, 0
    values = batch.column(column)
    size = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    for i, n in enumerate(size(values).fill_null(0).to_pylist()):
        if held and held + n > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < batch.num_rows:
        yield batch.slice(start)


def release_memory() -> None:
    """Give back what a finished task held: its Python process stays for later tasks."""
    gc.collect()
    # Arrow's own memory, and the system's, where numpy and Python keep theirs.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_columns(
    df: DataFrame,
    text: str,
    added: str,
    prepare: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """``df`` without the columns ``drop``, with the columns of the DDL schema ``added``.

    ``prepare`` runs once in each task and returns the function that turns a
    batch of rows into the added columns.
    """
    new = StructType.fromDDL(added)
    gone = {c.lower() for c in (*new.names, *drop)}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, text):
                columns = [part.column(c) for c in names] + compute(part)
                yield pa.RecordBatch.from_arrays(columns, names=names + new.names)
        release_memory()

    return df.mapInArrow(run, StructType(kept + new.fields))


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 bytes of each row's text, empty where it is null."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % modulus
