"""Loading and preparing the shared inputs of the tagging and profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.areas import refresh_area_table
from adlens.sources import dictionary, stopwords
from adlens.sources.tables import read_table


def ad_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_log")


def app_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The app dictionary parsed on tabs from the main dictionary file."""
    return dictionary.parse_tab(read_table(spark, root, "app_dict_lines"))


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return stopwords.stop_words(read_table(spark, root, "stop_word_lines"))


def area_table(spark: SparkSession, root: str, log: DataFrame | None = None) -> DataFrame:
    """The area table refreshed from the cache and the stored answers."""
    log = ad_log(spark, root) if log is None else log
    return refresh_area_table(
        log, read_table(spark, root, "area_cache"), read_table(spark, root, "geo_responses")
    )


def tagging_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(log, dictionary, stop words, refreshed area table)."""
    log = ad_log(spark, root)
    return log, app_dictionary(spark, root), stop_words(spark, root), area_table(spark, root, log)
