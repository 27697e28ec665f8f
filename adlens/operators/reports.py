"""Funnel reports: the nine measures summed per key, with win rate and click rate.

Every report is one aggregation: Spark sums the measures per task first
(partial aggregation), so only one row per key and task crosses the shuffle,
however skewed the keys are.  Null is a key of its own and keys compare
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import kpi, labels
from adlens.functions.text import not_blank


def kpi_report(log: DataFrame, keys: list, definition: str = "strict", rates: bool = True) -> DataFrame:
    """Measures per key.  ``keys`` are column names or named Column expressions.

    With ``rates`` (the strict reports) win_rate and ctr are appended.
    """
    grouped = log.groupBy(*keys).agg(*kpi.measure_aggregates(definition))
    if not rates:
        return grouped
    return grouped.select("*", *kpi.rate_columns())


def event_measures(log: DataFrame, definition: str = "strict") -> DataFrame:
    """Each event's measures (sessionid and nine values), one row per input row."""
    return log.select("sessionid", *kpi.event_measure_columns(definition))


def region_report(log: DataFrame) -> DataFrame:
    return kpi_report(log, ["provincename", "cityname"])


def region_report_threshold(log: DataFrame) -> DataFrame:
    return kpi_report(log, ["provincename", "cityname"], definition="threshold", rates=False)


def carrier_report(log: DataFrame) -> DataFrame:
    return kpi_report(log, ["ispname"])


def network_report(log: DataFrame) -> DataFrame:
    return kpi_report(log, ["networkmannername"])


def device_report(log: DataFrame) -> DataFrame:
    return kpi_report(log, [labels.device_class().alias("device_class")])


def os_report(log: DataFrame) -> DataFrame:
    return kpi_report(log, [labels.os_class().alias("os_class")])


def channel_report(log: DataFrame) -> DataFrame:
    return kpi_report(log, ["adplatformproviderid"])


def fill_app_name(appname, dict_name):
    """appname when not blank, else the dictionary name, else '0'."""
    return F.when(not_blank(appname), appname).otherwise(F.coalesce(dict_name, F.lit("0")))


def media_report(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Measures per stored (appid, appname), named afterwards from the dictionary.

    The report is aggregated before the lookup, so the join sees one row per
    app rather than one per event.
    """
    return with_media_name(kpi_report(log, ["appid", "appname"]), dictionary)


def with_media_name(report: DataFrame, dictionary: DataFrame) -> DataFrame:
    """A report by (appid, appname) with the name to show for each app."""
    named = report.join(
        dictionary.select("appid", F.col("appname").alias("_dict_name")), "appid", "left"
    )
    cols = ["appid", "appname"]
    return named.select(
        *cols,
        fill_app_name(F.col("appname"), F.col("_dict_name")).alias("media_name"),
        *kpi.MEASURES,
        *kpi.RATES,
    )


def region_counts(log: DataFrame) -> DataFrame:
    """Events per (provincename, cityname), repeats included."""
    return log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct")).select(
        "ct", "provincename", "cityname"
    )


def region_ranking(log: DataFrame) -> DataFrame:
    """Regions by event count, most first, ties by province then city (nulls first)."""
    counts = log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc_nulls_first("provincename"), F.asc_nulls_first("cityname"))


def preview(report: DataFrame, keys: list[str], n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest keys, in key order (nulls first)."""
    return report.orderBy(*[F.asc_nulls_first(k) for k in keys]).limit(n)


# Log columns the measures read.
MEASURE_INPUTS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
]

def suite_dimensions() -> dict:
    """Dimension reports of the daily suite: name -> (key1, key2) expressions."""
    return {
        "region": (F.col("provincename"), F.col("cityname")),
        "carrier": (F.col("ispname"), None),
        "network": (F.col("networkmannername"), None),
        "device": (labels.device_class(), None),
        "os": (labels.os_class(), None),
        "media": (F.col("appid"), F.col("appname")),
    }


def daily_report_suite(log: DataFrame) -> DataFrame:
    """All strict dimension reports from one scan, as one long table.

    One grouping-sets aggregation: each event is expanded once per report and
    partially aggregated in the same stage, so the log is read once and a
    single shuffle carries one row per (report, key, task).
    """
    dims = suite_dimensions()
    names = list(dims)
    key_cols = {}
    for name, (k1, k2) in dims.items():
        key_cols[f"_{name}_1"] = k1
        if k2 is not None:
            key_cols[f"_{name}_2"] = k2
    prepared = log.select(
        *[c.cast("string").alias(a) for a, c in key_cols.items()],
        *MEASURE_INPUTS,
    )
    sets = []
    for name in names:
        sets.append([F.col(f"_{name}_1")] + ([F.col(f"_{name}_2")] if f"_{name}_2" in key_cols else []))
    key_names = list(key_cols)
    agg = prepared.groupingSets(sets, *[F.col(k) for k in key_names]).agg(
        F.grouping_id().alias("_gid"), *kpi.measure_aggregates("strict")
    )
    # grouping_id() sets bit (n - 1 - i) when key i is not grouped.
    n = len(key_names)
    report = None
    key1 = None
    key2 = None
    for name in names:
        members = [k for k in key_names if k.startswith(f"_{name}_")]
        gid = sum(1 << (n - 1 - i) for i, k in enumerate(key_names) if k not in members)
        is_this = F.col("_gid") == gid
        report = F.when(is_this, F.lit(name)) if report is None else report.when(is_this, F.lit(name))
        k1 = F.col(f"_{name}_1")
        k2 = F.col(f"_{name}_2") if f"_{name}_2" in key_cols else F.lit(None).cast("string")
        key1 = F.when(is_this, k1) if key1 is None else key1.when(is_this, k1)
        key2 = F.when(is_this, k2) if key2 is None else key2.when(is_this, k2)
    return agg.select(
        report.alias("report"), key1.alias("key1"), key2.alias("key2"),
        *kpi.MEASURES, *kpi.rate_columns(),
    )


def suite_totals_agree(suite: DataFrame) -> bool:
    """True when every measure sums to the same total in every report.

    Only one row per report reaches the driver.
    """
    totals = suite.groupBy("report").agg(*[F.sum(m).alias(m) for m in kpi.MEASURES]).collect()
    if not totals:
        return True
    first = totals[0]
    for row in totals[1:]:
        for m in kpi.COUNT_MEASURES:
            if row[m] != first[m]:
                return False
        for m in kpi.MONEY_MEASURES:
            a, b = row[m] or 0.0, first[m] or 0.0
            if abs(a - b) > 1e-6 * max(1.0, abs(a), abs(b)):
                return False
    return True
