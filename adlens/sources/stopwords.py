"""Stop word file: one word per line, kept exactly (no trimming, no case
folding); an empty line is the empty word."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stop_words(lines: DataFrame, word_col: str = "word") -> DataFrame:
    """The distinct stop words as a one-column DataFrame ``word``."""
    return lines.select(lines[word_col].alias("word")).distinct()


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """The distinct stop words of text files, one word per line."""
    return stop_words(spark.read.text(path), "value")
