"""Ingest: raw bid-log lines to the typed ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.schema import AD_LOG_FIELDS
from adlens.sources.ingest import parse_log_lines
from adlens.sources.sinks import write_parquet
from adlens.sources.tables import read_table


def log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The typed ad log of the raw lines in table ``log_lines``."""
    return parse_log_lines(read_table(spark, root, "log_lines"))


def ingest_to_parquet(spark: SparkSession, root: str, out_path: str) -> None:
    """Ingest ``log_lines`` and store the typed log as Snappy Parquet at
    ``out_path``; fails when it exists."""
    write_parquet(log_ingest(spark, root), out_path)


_WS = r"[\x00-\x20]*"


def _sql_field(i: int, kind: str) -> str:
    f = f"f[{i + 1}]"
    if kind == "string":
        return f
    if kind == "int":
        return (
            f"coalesce(CASE WHEN regexp_full_match({f}, '{_WS}[+-]?[0-9]+{_WS}') "
            f"THEN TRY_CAST(trim({f}, chr(32) || chr(9) || chr(13) || chr(10)) AS INTEGER) END, 0)"
        )
    return f"coalesce(TRY_CAST(trim({f}, chr(32) || chr(9) || chr(13) || chr(10)) AS DOUBLE), 0.0)"


# Plain-SQL statement of the ingest (integer fields accept only whole numbers).
LOG_INGEST_SQL = (
    "SELECT "
    + ", ".join(f"{_sql_field(i, k)} AS \"{n}\"" for i, (n, k) in enumerate(AD_LOG_FIELDS))
    + " FROM (SELECT string_split(line, ',') AS f FROM log_lines) WHERE len(f) >= 85"
)
