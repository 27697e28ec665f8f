"""Path-based jobs, as a scheduler runs them: inputs and outputs are paths.

``ingest`` turns raw log text into the typed Parquet log; ``profile_day``
merges device ids into users, sums their tags and stores the day's profiles.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from adlens.operators import identity, profiles
from adlens.operators.areas import refresh_area_table
from adlens.sources import dictionary, sinks, stopwords
from adlens.sources.ingest import read_log_text


def ingest(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Raw log text files to Snappy Parquet; fails when the output exists."""
    sinks.write_parquet(read_log_text(spark, input_path), output_path)


def unified_profiles_from_paths(
    spark: SparkSession,
    log_path: str,
    dictionary_path: str,
    stop_words_path: str,
    area_cache_path: str,
    responses_path: str,
) -> DataFrame:
    """Unified profiles of a typed log (Parquet) with the dictionary and stop
    word text files and the stored area cache and geocoder answers (Parquet)."""
    log = spark.read.parquet(log_path)
    app_dict = dictionary.parse_tab(dictionary.read_files(spark, dictionary_path), None)
    stops = stopwords.read_file(spark, stop_words_path)
    areas = refresh_area_table(log, spark.read.parquet(area_cache_path), spark.read.parquet(responses_path))
    per_id = profiles.user_profiles(log, app_dict, stops, areas, summed=False)
    return profiles.unified_profiles(per_id, identity.identity_components(log))


def profile_day(
    spark: SparkSession,
    log_path: str,
    store_path: str,
    dictionary_path: str,
    stop_words_path: str,
    area_cache_path: str,
    responses_path: str,
    day: str,
    area_table_path: str | None = None,
) -> None:
    """The profile job: store ``day``'s unified profiles in the day-partitioned
    store at ``store_path``, replacing only that day's rows of the same users.

    With ``area_table_path`` the refreshed area table is also written there as
    a new snapshot (the cache being read is never overwritten).
    """
    unified = unified_profiles_from_paths(
        spark, log_path, dictionary_path, stop_words_path, area_cache_path, responses_path
    )
    if area_table_path:
        log = spark.read.parquet(log_path)
        table = refresh_area_table(log, spark.read.parquet(area_cache_path), spark.read.parquet(responses_path))
        sinks.write_parquet(table, area_table_path)
    try:
        store = profiles.read_store(spark, store_path)
        day_rows = store.where(store["day"] == day)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # A new store: no stored rows for the day yet.
        day_rows = spark.createDataFrame([], profiles.STORE_SCHEMA)
    merged = profiles.upsert_day(day_rows, unified, day)
    sinks.replace_day_partition(merged, store_path)
