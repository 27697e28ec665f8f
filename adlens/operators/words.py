"""Word counts over text: lines split at single spaces.

Texts are cut into lines at '\\n' (a final '\\n' adds no line); each line is
split at every single space with trailing empty tokens dropped, so inner empty
tokens count as the empty word and an empty line is one empty word.  Other
white space stays inside words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import split_all, split_pieces


def lines_of(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per line of each text (``line``)."""
    body = F.regexp_replace(F.col(text_col), "\n\\z", "")
    return texts.select(F.explode(split_all(body, "\n")).alias("line"))


def words_of(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per word occurrence (``word``)."""
    return lines.select(F.explode(split_pieces(line_col, " ")).alias("word"))


def word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all texts."""
    return words_of(lines_of(texts, text_col)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_ranking(counts: DataFrame) -> DataFrame:
    """Word counts, most frequent first, ties by word."""
    return counts.orderBy(F.desc("n"), F.asc("word"))
