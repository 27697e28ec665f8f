"""Device ids of an event as prefixed user ids, in priority order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens import schema
from adlens.functions.text import not_blank


def _prefixed(c: str, prefix: str) -> Column:
    return F.when(not_blank(c), F.concat(F.lit(prefix), F.col(c)))


def has_device_id() -> Column:
    """True when at least one of the 15 id columns is not blank."""
    cond = None
    for c, _ in schema.ID_COLUMNS:
        cond = not_blank(c) if cond is None else cond | not_blank(c)
    return cond


def primary_user_id() -> Column:
    """The first non-blank id by priority, with its kind prefix; null if none."""
    return F.coalesce(*[_prefixed(c, p) for c, p in schema.ID_COLUMNS])


def all_user_ids() -> Column:
    """Every non-blank id of the event, prefixed, in priority order."""
    return F.array_compact(F.array(*[_prefixed(c, p) for c, p in schema.ID_COLUMNS]))
