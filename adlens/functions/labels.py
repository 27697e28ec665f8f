"""Code-table labels and tag codes as ``when`` chains built from the tables in
:mod:`adlens.schema`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens import schema


def code_label(c: str | Column, table: Mapping, other: str) -> Column:
    """Look ``c`` up in ``table`` by exact value; any other value or null gives ``other``."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, label in table.items():
        expr = (F.when(col == F.lit(code), F.lit(label)) if expr is None
                else expr.when(col == F.lit(code), F.lit(label)))
    return expr.otherwise(F.lit(other))


def device_class(c: str | Column = "devicetype") -> Column:
    """Phone, tablet or other, from the devicetype code."""
    return code_label(c, schema.DEVICE_CLASSES, schema.DEVICE_OTHER)


def os_class(c: str | Column = "client") -> Column:
    """android, ios, wp or other, from the client code."""
    return code_label(c, schema.OS_CLASSES, schema.OS_OTHER)
