"""Comparison of a Spark result with the rows of a plain-SQL statement."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = [
    "ad_log", "log_lines", "app_dict_lines", "stop_word_lines", "geo_responses", "area_cache",
    "profile_store", "people", "people_links", "documents",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table under ``root``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, Row):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def spark_rows(df: DataFrame, digits: int = 6) -> list[tuple]:
    return [_norm(r, digits) for r in df.collect()]


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> list[tuple]:
    return [_norm(r, digits) for r in con.execute(sql).fetchall()]


def diff(spark_result: list[tuple], sql_result: list[tuple], ordered: bool = False) -> str:
    """'' when equal (as multisets, or as sequences when ``ordered``), else a short report."""
    if ordered:
        if spark_result == sql_result:
            return ""
        for i, (a, b) in enumerate(zip(spark_result, sql_result)):
            if a != b:
                return f"first difference at row {i}: spark={a!r} sql={b!r}"
        return f"lengths differ: spark={len(spark_result)} sql={len(sql_result)}"
    a, b = Counter(spark_result), Counter(sql_result)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return (
        f"rows spark={len(spark_result)} sql={len(sql_result)}; "
        f"only in spark: {only_spark!r}; only in sql: {only_sql!r}"
    )
