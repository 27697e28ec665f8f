"""Report jobs over the ad log (and the app dictionary for the media report)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import reports
from adlens.plans import sql_parts as S
from adlens.plans.inputs import ad_log, app_dictionary
from adlens.sources.storage import checkpoint_dir


def region_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_report(ad_log(spark, root))


def region_report_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The threshold report, run as SQL over the log."""
    return spark.sql(REGION_THRESHOLDS, log=ad_log(spark, root))


# Threshold funnel per province and city, as the SQL report states it.
REGION_THRESHOLDS = """
SELECT provincename, cityname,
  CAST(count_if(coalesce(requestmode = 1 AND processnode >= 1, false)) AS BIGINT) AS raw_requests,
  CAST(count_if(coalesce(requestmode = 1 AND processnode >= 2, false)) AS BIGINT) AS valid_requests,
  CAST(count_if(coalesce(requestmode = 1 AND processnode >= 3, false)) AS BIGINT) AS ad_requests,
  CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1, false)) AS BIGINT) AS bids,
  CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0, false)) AS BIGINT) AS wins,
  CAST(count_if(coalesce(requestmode = 2 AND iseffective = 1, false)) AS BIGINT) AS impressions,
  CAST(count_if(coalesce(requestmode = 3 AND iseffective = 1, false)) AS BIGINT) AS clicks,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice ELSE 0.0 END) / 1000 AS DOUBLE) AS spend,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment ELSE 0.0 END) / 1000 AS DOUBLE) AS cost
FROM {log}
GROUP BY provincename, cityname
"""
REGION_REPORT_THRESHOLD_SQL = REGION_THRESHOLDS.format(log="ad_log")


def carrier_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.carrier_report(ad_log(spark, root))


def network_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.network_report(ad_log(spark, root))


def device_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.device_report(ad_log(spark, root))


def os_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.os_report(ad_log(spark, root))


def channel_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_report(ad_log(spark, root))


def media_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.media_report(ad_log(spark, root), app_dictionary(spark, root))


def region_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_counts(ad_log(spark, root))


def region_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_ranking(ad_log(spark, root))


def region_report_preview(spark: SparkSession, root: str) -> DataFrame:
    return reports.preview(region_report(spark, root), ["provincename", "cityname"], 20)


def daily_report_suite(spark: SparkSession, root: str) -> DataFrame:
    """Six reports from one read of the log, checked to have the same totals."""
    checkpoint_dir(spark)
    suite = reports.daily_report_suite(ad_log(spark, root)).checkpoint()
    if not reports.suite_totals_agree(suite):
        raise ValueError("report totals disagree across dimensions")
    return suite


def event_measures(spark: SparkSession, root: str) -> DataFrame:
    return reports.event_measures(ad_log(spark, root))


# Plain-SQL statements of the report jobs (see adlens.plans.sql_parts).
REGION_REPORT_SQL = S.strict_report("provincename, cityname")
CARRIER_REPORT_SQL = S.strict_report("ispname")
NETWORK_REPORT_SQL = S.strict_report("networkmannername")
DEVICE_REPORT_SQL = S.strict_report(f"{S.DEVICE_CLASS} AS device_class", "device_class")
OS_REPORT_SQL = S.strict_report(f"{S.OS_CLASS} AS os_class", "os_class")
CHANNEL_REPORT_SQL = S.strict_report("adplatformproviderid")
MEDIA_REPORT_SQL = f"""
SELECT r.appid, r.appname,
  CASE WHEN {S.not_blank('r.appname')} THEN r.appname ELSE coalesce(d.appname, '0') END AS media_name,
  raw_requests, valid_requests, ad_requests, bids, wins, impressions, clicks, spend, cost, win_rate, ctr
FROM ({S.strict_report("appid, appname")}) r
LEFT JOIN ({S.APP_DICTIONARY}) d ON r.appid = d.appid
"""
REGION_COUNTS_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS ct, provincename, cityname FROM ad_log GROUP BY provincename, cityname"
)
REGION_RANKING_SQL = """
SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS count FROM ad_log
GROUP BY provincename, cityname
ORDER BY count DESC, provincename ASC NULLS FIRST, cityname ASC NULLS FIRST
"""
REGION_REPORT_PREVIEW_SQL = f"""
SELECT * FROM ({REGION_REPORT_SQL})
ORDER BY provincename ASC NULLS FIRST, cityname ASC NULLS FIRST LIMIT 20
"""
_SUITE_PARTS = [
    ("region", "provincename", "cityname"),
    ("carrier", "ispname", None),
    ("network", "networkmannername", None),
    ("device", S.DEVICE_CLASS, None),
    ("os", S.OS_CLASS, None),
    ("media", "appid", "appname"),
]
DAILY_REPORT_SUITE_SQL = "\nUNION ALL\n".join(
    "SELECT '{name}' AS report, key1, key2, * EXCLUDE (key1, key2) FROM ({body})".format(
        name=name,
        body=S.strict_report(
            f"{k1} AS key1, " + (f"{k2} AS key2" if k2 else "CAST(NULL AS VARCHAR) AS key2"),
            "key1, key2",
        ),
    )
    for name, k1, k2 in _SUITE_PARTS
)
EVENT_MEASURES_SQL = """
SELECT sessionid,
  CAST(coalesce(requestmode = 1 AND processnode IN (1, 2, 3), false) AS INTEGER) AS raw_request,
  CAST(coalesce(requestmode = 1 AND processnode IN (2, 3), false) AS INTEGER) AS valid_request,
  CAST(coalesce(requestmode = 1 AND processnode = 3, false) AS INTEGER) AS ad_request,
  CAST(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1, false) AS INTEGER) AS bid,
  CAST(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0, false) AS INTEGER) AS win,
  CAST(coalesce(requestmode = 2 AND iseffective = 1, false) AS INTEGER) AS impression,
  CAST(coalesce(requestmode = 3 AND iseffective = 1, false) AS INTEGER) AS click,
  CASE WHEN coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0, false)
       THEN winprice / 1000 ELSE 0.0 END AS spend,
  CASE WHEN coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0, false)
       THEN adpayment / 1000 ELSE 0.0 END AS cost
FROM ad_log
"""
