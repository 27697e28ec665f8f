"""Per-event jobs: labels, lookups and one job per tagger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import labels
from adlens.functions import tags as T
from adlens.functions.text import split_pieces
from adlens.operators import areas, identity, reports, tagging
from adlens.plans import sql_parts as S
from adlens.plans.inputs import ad_log, app_dictionary, area_table, stop_words, tagging_inputs
from adlens.sources import geocode
from adlens.sources.tables import read_table


def device_class(spark: SparkSession, root: str) -> DataFrame:
    return ad_log(spark, root).select("sessionid", labels.device_class().alias("device_class"))


def os_class(spark: SparkSession, root: str) -> DataFrame:
    return ad_log(spark, root).select("sessionid", labels.os_class().alias("os_class"))


def identified_events(spark: SparkSession, root: str) -> DataFrame:
    return identity.copies_per_session(identity.identified_events(ad_log(spark, root)))


def primary_user_id(spark: SparkSession, root: str) -> DataFrame:
    return identity.with_user_ids(ad_log(spark, root)).select("sessionid", "user_id")


def all_user_ids(spark: SparkSession, root: str) -> DataFrame:
    return identity.with_user_ids(ad_log(spark, root)).select("sessionid", "ids")


def geo_bbox_filter(spark: SparkSession, root: str) -> DataFrame:
    return identity.copies_per_session(areas.in_box_events(ad_log(spark, root)))


def geo_cell_assign(spark: SparkSession, root: str) -> DataFrame:
    return areas.in_box_events(ad_log(spark, root)).select(
        "sessionid", F.col("_long").alias("long"), F.col("_lat").alias("lat"), "cell"
    )


def app_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    log = ad_log(spark, root)
    named = tagging.with_dictionary(log, app_dictionary(spark, root))
    return named.select(
        "sessionid", "appid", "appname",
        reports.fill_app_name(F.col("appname"), F.col("_dict_name")).alias("app_name"),
    )


def stopword_exclusion(spark: SparkSession, root: str) -> DataFrame:
    pieces = ad_log(spark, root).select(
        "sessionid", F.explode(split_pieces("keywords", "|")).alias("word")
    )
    return pieces.join(stop_words(spark, root), "word", "left_anti").select("sessionid", "word")


def area_table_refresh(spark: SparkSession, root: str) -> DataFrame:
    return area_table(spark, root)


def area_lookup(spark: SparkSession, root: str) -> DataFrame:
    log = ad_log(spark, root)
    looked_up = areas.area_lookup(log, area_table(spark, root, log))
    return looked_up.select("sessionid", "cell", "areas")


def business_areas(spark: SparkSession, root: str) -> DataFrame:
    return geocode.business_areas(read_table(spark, root, "geo_responses"))


def _single_tagger(spark: SparkSession, root: str, name: str) -> DataFrame:
    log, dictionary, stops, table = tagging_inputs(spark, root)
    needs_dict = name == "app"
    needs_stop = name == "keywords"
    needs_areas = name == "business_area"
    return tagging.tag_events(
        log,
        dictionary if needs_dict else None,
        stops if needs_stop else None,
        table if needs_areas else None,
        taggers=[T.TAGGERS[name]],
    )


def tag_ad_slot_type(spark: SparkSession, root: str) -> DataFrame:
    return _single_tagger(spark, root, "ad_slot_type")


def tag_ad_slot_name(spark: SparkSession, root: str) -> DataFrame:
    return _single_tagger(spark, root, "ad_slot_name")


def tag_app(spark: SparkSession, root: str) -> DataFrame:
    return _single_tagger(spark, root, "app")


def tag_channel(spark: SparkSession, root: str) -> DataFrame:
    return _single_tagger(spark, root, "channel")


def tag_os(spark: SparkSession, root: str) -> DataFrame:
    return _single_tagger(spark, root, "os")


def tag_network(spark: SparkSession, root: str) -> DataFrame:
    return _single_tagger(spark, root, "network")


def tag_carrier(spark: SparkSession, root: str) -> DataFrame:
    return _single_tagger(spark, root, "carrier")


def tag_keywords(spark: SparkSession, root: str) -> DataFrame:
    return _single_tagger(spark, root, "keywords")


def tag_region(spark: SparkSession, root: str) -> DataFrame:
    return _single_tagger(spark, root, "region")


def tag_business_area(spark: SparkSession, root: str) -> DataFrame:
    return _single_tagger(spark, root, "business_area")


def tag_events(spark: SparkSession, root: str) -> DataFrame:
    log, dictionary, stops, table = tagging_inputs(spark, root)
    return tagging.tag_events(log, dictionary, stops, table)


# Plain-SQL statements of the per-event jobs (see adlens.plans.sql_parts).
DEVICE_CLASS_SQL = f"SELECT sessionid, {S.DEVICE_CLASS} AS device_class FROM ad_log"
OS_CLASS_SQL = f"SELECT sessionid, {S.OS_CLASS} AS os_class FROM ad_log"
IDENTIFIED_EVENTS_SQL = (
    f"SELECT sessionid, CAST(count(*) AS BIGINT) AS copies FROM ad_log WHERE {S.HAS_DEVICE_ID} GROUP BY sessionid"
)
PRIMARY_USER_ID_SQL = f"SELECT sessionid, {S.PRIMARY_USER_ID} AS user_id FROM ad_log WHERE {S.HAS_DEVICE_ID}"
ALL_USER_IDS_SQL = f"SELECT sessionid, {S.ALL_USER_IDS} AS ids FROM ad_log WHERE {S.HAS_DEVICE_ID}"
GEO_BBOX_FILTER_SQL = (
    f"SELECT sessionid, CAST(count(*) AS BIGINT) AS copies FROM ({S.LOG_CELLS}) WHERE in_box GROUP BY sessionid"
)
GEO_CELL_ASSIGN_SQL = f"SELECT sessionid, plong AS long, plat AS lat, cell FROM ({S.LOG_CELLS}) WHERE in_box"
APP_NAME_LOOKUP_SQL = f"""
SELECT l.sessionid, l.appid, l.appname,
  CASE WHEN {S.not_blank('l.appname')} THEN l.appname ELSE coalesce(d.appname, '0') END AS app_name
FROM ad_log l LEFT JOIN ({S.APP_DICTIONARY}) d ON l.appid = d.appid
"""
STOPWORD_EXCLUSION_SQL = f"""
SELECT sessionid, word FROM (
  SELECT sessionid, unnest({S.split_drop_trailing('keywords', '|')}) AS word FROM ad_log)
WHERE word NOT IN (SELECT word FROM stop_word_lines)
"""
AREA_TABLE_REFRESH_SQL = S.AREA_TABLE
AREA_LOOKUP_SQL = f"""
SELECT l.sessionid, l.cell, a.areas FROM ({S.LOG_CELLS}) l
LEFT JOIN ({S.AREA_TABLE}) a ON l.cell = a.cell WHERE l.in_box
"""
BUSINESS_AREAS_SQL = f"SELECT response_id, cell, areas FROM ({S.RESPONSE_AREAS})"
TAG_AD_SLOT_TYPE_SQL = S.tag_events(["ad_slot_type"])
TAG_AD_SLOT_NAME_SQL = S.tag_events(["ad_slot_name"])
TAG_APP_SQL = S.tag_events(["app"])
TAG_CHANNEL_SQL = S.tag_events(["channel"])
TAG_OS_SQL = S.tag_events(["os"])
TAG_NETWORK_SQL = S.tag_events(["network"])
TAG_CARRIER_SQL = S.tag_events(["carrier"])
TAG_KEYWORDS_SQL = S.tag_events(["keywords"])
TAG_REGION_SQL = S.tag_events(["region"])
TAG_BUSINESS_AREA_SQL = S.tag_events(["business_area"])
TAG_EVENTS_SQL = S.tag_events(S.LIVE_TAGGERS)
