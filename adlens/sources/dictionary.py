"""App dictionary files: lines of fields, field 1 the app name and field 4 the
app id (counting from 0).

Two parsers exist: the tab parser (the default, used for tagging and the media
report) and the white-space parser of the dictionary clean-up job, where a name
holding a space shifts the fields.  In both, the later line wins when an app id
repeats, and keys and names are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.text import LINE_WHITESPACE_CLASS, split_all, split_keep_inner

MAIN_FILE = "app_dict.txt"


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Dictionary text files as (file_name, line_no, line).

    ``line_no`` orders the lines of a file: the start of the file block the
    line was read from, then the line's position within that block (row ids
    increase along a block).  It is a struct, comparable but not dense.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.struct(
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("line_no"),
        F.col("value").alias("line"),
    )


def _latest_per_appid(fields: DataFrame) -> DataFrame:
    return (
        fields.where(F.size("_f") >= 5)
        .select(F.get("_f", 4).alias("appid"), F.get("_f", 1).alias("appname"), "line_no")
        .groupBy("appid")
        .agg(F.max_by("appname", "line_no").alias("appname"))
    )


def dictionary_lines(lines: DataFrame, file_name: str | None = MAIN_FILE) -> DataFrame:
    """The lines of one dictionary file (all files when ``file_name`` is None)."""
    return lines if file_name is None else lines.where(F.col("file_name") == file_name)


def parse_tab(lines: DataFrame, file_name: str | None = MAIN_FILE) -> DataFrame:
    """(appid, appname) from tab-separated lines with at least 5 fields,
    keeping empty fields; the highest line_no wins."""
    src = dictionary_lines(lines, file_name)
    return _latest_per_appid(src.select(split_all("line", "\t").alias("_f"), "line_no"))


def parse_whitespace(lines: DataFrame, file_name: str | None = MAIN_FILE) -> DataFrame:
    """(appid, appname) from lines split at each space, tab, line feed,
    vertical tab, form feed or carriage return; inner empty fields are kept,
    trailing ones dropped."""
    src = dictionary_lines(lines, file_name)
    return _latest_per_appid(
        src.select(split_keep_inner("line", LINE_WHITESPACE_CLASS).alias("_f"), "line_no")
    )


def publish(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert by app id: the new name where the new entries have the id, else
    the stored one."""
    kept = stored.join(new.select("appid"), "appid", "left_anti")
    return kept.unionByName(new.select("appid", "appname"))


def export_lines(dictionary: DataFrame) -> DataFrame:
    """One text line per entry: appid and appname joined by a comma."""
    return dictionary.select(F.concat_ws(",", "appid", "appname").alias("value"))
