"""Small ad-log DataFrames for tests: every column present, unset columns
empty ('' or 0), so only the columns a test names carry meaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.schema import AD_LOG_FIELDS, AD_LOG_SCHEMA

_DEFAULT = {"string": "", "int": 0, "double": 0.0}


def ad_log(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = []
    for i, r in enumerate(rows):
        full = {name: _DEFAULT[kind] for name, kind in AD_LOG_FIELDS}
        full["sessionid"] = f"s{i}"
        full.update(r)
        data.append(tuple(full[name] for name, _ in AD_LOG_FIELDS))
    return spark.createDataFrame(data, AD_LOG_SCHEMA)


def ad_line(values: dict) -> str:
    """One raw log line with the given field values, others empty or 0."""
    out = []
    for name, kind in AD_LOG_FIELDS:
        v = values.get(name, _DEFAULT[kind] if kind != "double" else 0)
        out.append(str(v))
    return ",".join(out)
