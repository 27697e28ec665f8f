"""Streaming jobs run over the ``log_lines`` table until every line is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.plans import sql_parts as S
from adlens.plans.ingest import LOG_INGEST_SQL
from adlens.plans.inputs import app_dictionary, stop_words
from adlens.sources.storage import scratch_path
from adlens.sources.tables import read_table, table_path
from adlens.streaming import incremental, matching


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """Table ``log_lines`` as a stream."""
    table = read_table(spark, root, "log_lines")
    path = table_path(root, "log_lines")
    if any(file.endswith("/log_lines.parquet") for file in table.inputFiles()):
        # The table is one file: watch its folder for that name.
        return incremental.line_stream(spark, root, table.schema, file_glob="log_lines.parquet")
    return incremental.line_stream(spark, path, table.schema)


def _run(spark: SparkSession, root: str, name: str, summarise) -> str:
    out = scratch_path(spark, f"{name}-out")
    ckpt = scratch_path(spark, f"{name}-checkpoint")
    query = incremental.start(_lines(spark, root), out, ckpt, summarise, available_now=True)
    query.awaitTermination()
    return out


def region_report_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw lines into the strict region report."""
    out = _run(spark, root, "region-report-stream", incremental.region_partials())
    return incremental.region_report(spark, out)


def user_profiles_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw lines into per-primary-id tag profiles."""
    summarise = incremental.profile_partials(
        app_dictionary(spark, root),
        stop_words(spark, root),
        read_table(spark, root, "area_cache"),
        read_table(spark, root, "geo_responses"),
    )
    out = _run(spark, root, "user-profiles-stream", summarise)
    return incremental.profiles(spark, out)


def impression_click_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw lines into clicks with the impression that each followed."""
    out = scratch_path(spark, "matched-clicks")
    write = matching.match_writer(out)
    incremental.start_batches(_lines(spark, root), write, scratch_path(spark, "matched-clicks-checkpoint")).awaitTermination()
    return matching.matched_clicks(spark, out)


# Plain-SQL statements of the final stream results (see adlens.plans.sql_parts).
_INGESTED = f"({LOG_INGEST_SQL})"
REGION_REPORT_STREAM_SQL = S.strict_report("provincename, cityname", source=_INGESTED)
USER_PROFILES_STREAM_SQL = S.user_profiles(_INGESTED)
