"""Publishing the reports as relational tables over JDBC.

Each report is written to its own table, which must not exist yet.  The
connection URL and properties (driver, user, password) come from the caller's
configuration; nothing here names a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import kpi
from adlens.operators import reports
from adlens.plans import people
from adlens.plans import reports as report_jobs
from adlens.plans.inputs import app_dictionary
from adlens.sources import sinks

# Table of each report job.
REPORT_TABLES = {
    "region_report": "region",
    "region_report_threshold": "procitysql",
    "carrier_report": "operate",
    "network_report": "networkType",
    "device_report": "devicetype",
    "os_report": "client",
    "media_report": "meta",
    "region_counts": "ProCity",
    "region_ranking": "cou",
}

# Suite report name -> (table, key column names).
SUITE_TABLES = {
    "region": ("region", ["provincename", "cityname"]),
    "carrier": ("operate", ["ispname"]),
    "network": ("networkType", ["networkmannername"]),
    "device": ("devicetype", ["device_class"]),
    "os": ("client", ["os_class"]),
    "media": ("meta", ["appid", "appname"]),
}


def publish_reports(spark: SparkSession, root: str, url: str, properties: dict) -> None:
    """Compute every report job and write each to its table."""
    for job, table in REPORT_TABLES.items():
        sinks.write_jdbc(getattr(report_jobs, job)(spark, root), url, table, properties)


def publish_daily_suite(spark: SparkSession, root: str, url: str, properties: dict) -> None:
    """Run the daily suite from one read of the log and write each report to its
    own table."""
    suite = report_jobs.daily_report_suite(spark, root)
    for name, (table, keys) in SUITE_TABLES.items():
        part = suite.where(F.col("report") == name)
        key_cols = [F.col("key1").alias(keys[0])] + ([F.col("key2").alias(keys[1])] if len(keys) > 1 else [])
        out = part.select(*key_cols, *kpi.MEASURES, *kpi.RATES)
        if name == "media":
            out = reports.with_media_name(out, app_dictionary(spark, root))
        sinks.write_jdbc(out, url, table, properties)


def publish_component_members(spark: SparkSession, root: str, url: str, properties: dict) -> None:
    """Write the people-graph components with their members, as text, to table graph01."""
    members = people.component_members(spark, root)
    sinks.write_jdbc(members.select("component", F.to_json("members").alias("members")), url, "graph01", properties)


def append_region_counts(spark: SparkSession, root: str, url: str, table: str, properties: dict) -> DataFrame:
    """Append this run's region counts to an existing table; rows already there stay."""
    counts = report_jobs.region_counts(spark, root)
    sinks.write_jdbc(counts, url, table, properties, mode="append")
    return counts
