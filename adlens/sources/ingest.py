"""Raw bid-log lines to the typed ad log.

A line is 85 comma-separated fields with no quoting and no header.  Lines with
fewer than 85 fields are dropped, extra fields are ignored, and a field that
does not read as its number type becomes 0.  Text fields are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.schema import AD_LOG_FIELDS

N_FIELDS = len(AD_LOG_FIELDS)


def _typed(fields: Column, i: int, kind: str) -> Column:
    raw = F.get(fields, i)
    if kind == "string":
        return raw
    zero = F.lit(0) if kind == "int" else F.lit(0.0)
    return F.coalesce(raw.try_cast(kind), zero)


def parse_log_lines(lines: DataFrame, line_col: str = "line", *keep: str) -> DataFrame:
    """Typed ad log from a DataFrame of raw lines (one line per row), after its ``keep`` columns.

    One split and one projection, fused into the scan's code-generated stage;
    no shuffle.
    """
    fields = F.split(F.col(line_col), ",", -1)
    with_fields = lines.select(*keep, fields.alias("_f")).where(F.size("_f") >= N_FIELDS)
    return with_fields.select(
        *keep,
        *[_typed(F.col("_f"), i, kind).alias(name) for i, (name, kind) in enumerate(AD_LOG_FIELDS)]
    )


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Typed ad log from text files of raw lines."""
    return parse_log_lines(spark.read.text(path), "value")
