"""Jobs over text: word counts of documents, dictionaries and stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import words
from adlens.plans import sql_parts as S
from adlens.sources import dictionary, stopwords
from adlens.sources.tables import read_table


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    return words.word_counts(read_table(spark, root, "documents").select("text"))


def word_ranking(spark: SparkSession, root: str) -> DataFrame:
    return words.word_ranking(word_counts(spark, root))


def app_dict_tab(spark: SparkSession, root: str) -> DataFrame:
    return dictionary.parse_tab(read_table(spark, root, "app_dict_lines"))


def app_dict_whitespace(spark: SparkSession, root: str) -> DataFrame:
    return dictionary.parse_whitespace(read_table(spark, root, "app_dict_lines"))


# The later dictionary file merged into the stored dictionary.
UPDATE_FILE = "app_dict_2024-03-08.txt"


def app_dict_publish(spark: SparkSession, root: str, new_file: str = UPDATE_FILE) -> DataFrame:
    lines = read_table(spark, root, "app_dict_lines")
    return dictionary.publish(dictionary.parse_tab(lines), dictionary.parse_tab(lines, new_file))


def stopwords_scan(spark: SparkSession, root: str) -> DataFrame:
    return stopwords.stop_words(read_table(spark, root, "stop_word_lines"))


# Plain-SQL statements of the text jobs (see adlens.plans.sql_parts).
_LINES = (
    "SELECT unnest(string_split(regexp_replace(text, '\\n$', ''), chr(10))) AS line FROM documents"
)
WORD_COUNTS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT unnest({S.split_drop_trailing('line', ' ')}) AS word FROM ({_LINES}))
GROUP BY word
"""
WORD_RANKING_SQL = f"SELECT * FROM ({WORD_COUNTS_SQL}) ORDER BY n DESC, word ASC"
APP_DICT_TAB_SQL = S.APP_DICTIONARY
APP_DICT_PUBLISH_SQL = f"""
WITH stored AS ({S.APP_DICTIONARY}), new AS ({S.APP_DICTIONARY_UPDATE})
SELECT appid, appname FROM new
UNION ALL
SELECT appid, appname FROM stored WHERE appid NOT IN (SELECT appid FROM new)
"""
STOPWORDS_SCAN_SQL = S.STOP_WORDS
