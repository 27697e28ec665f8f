"""Funnel measures under both definitions, report shapes and plans."""

from __future__ import annotations

import contextlib
import io

import pytest

from adlens.operators import reports
from rows import ad_log

# Seven events of one group, each isolating a rule of the two definitions.
KPI_ROWS = [
    dict(requestmode=1, processnode=1, iseffective=1),
    dict(requestmode=1, processnode=2, iseffective=1, isbilling=1, isbid=1, adorderid=7),
    dict(requestmode=1, processnode=3, iseffective=1, isbilling=1, isbid=1, iswin=1, adorderid=7,
         winprice=2000.0, adpayment=1000.0),
    dict(requestmode=1, processnode=4, iseffective=1),
    dict(requestmode=2, processnode=3, iseffective=1, isbilling=1, iswin=1, adorderid=7,
         winprice=3000.0, adpayment=1500.0),
    dict(requestmode=2, processnode=3, iseffective=1, isbilling=1, isbid=1, iswin=1, adorderid=0,
         winprice=5000.0, adpayment=2500.0),
    dict(requestmode=3, processnode=3, iseffective=1, isbilling=1, isbid=1, adorderid=7),
]


def test_strict_measures(spark):
    row = reports.kpi_report(ad_log(spark, KPI_ROWS), ["provincename"]).collect()[0]
    got = [row[m] for m in ["raw_requests", "valid_requests", "ad_requests", "bids", "wins",
                            "impressions", "clicks", "spend", "cost", "win_rate", "ctr"]]
    assert got == [3, 2, 1, 4, 1, 2, 1, 2.0, 1.0, 0.25, 0.5]


def test_threshold_measures(spark):
    row = reports.region_report_threshold(ad_log(spark, KPI_ROWS)).collect()[0]
    got = [row[m] for m in ["raw_requests", "valid_requests", "ad_requests", "bids", "wins",
                            "impressions", "clicks", "spend", "cost"]]
    assert got == [4, 3, 2, 4, 2, 2, 1, 10.0, 5.0]
    assert "win_rate" not in row.asDict()


def test_zero_divisors_give_zero_rates_and_null_keys_group(spark):
    log = ad_log(spark, [dict(requestmode=1, processnode=1, provincename=None, cityname=None)])
    row = reports.region_report(log).collect()[0]
    assert row["provincename"] is None and row["win_rate"] == 0.0 and row["ctr"] == 0.0


def test_null_flags_never_pass(spark):
    log = ad_log(spark, [dict(requestmode=None, processnode=None, iseffective=None)])
    row = reports.region_report(log).collect()[0]
    assert row["raw_requests"] == 0 and row["impressions"] == 0


@pytest.mark.parametrize("code,label", [(1, "手机"), (2, "平板"), (0, "其他"), (None, "其他")])
def test_device_classes(spark, code, label):
    row = reports.device_report(ad_log(spark, [dict(devicetype=code)])).collect()[0]
    assert row["device_class"] == label


def test_suite_totals_agree(spark):
    suite = reports.daily_report_suite(ad_log(spark, KPI_ROWS + [dict(provincename="p", appid="a")]))
    assert reports.suite_totals_agree(suite)
    assert sorted({r["report"] for r in suite.collect()}) == [
        "carrier", "device", "media", "network", "os", "region"]


def test_media_report_names_blank_apps_from_dictionary(spark):
    log = ad_log(spark, [dict(appid="a1", appname=" "), dict(appid="zz", appname=""),
                         dict(appid="a1", appname="Own")])
    dictionary = spark.createDataFrame([("a1", "Demo")], "appid string, appname string")
    got = {(r.appid, r.appname): r.media_name for r in reports.media_report(log, dictionary).collect()}
    assert got == {("a1", " "): "Demo", ("zz", ""): "0", ("a1", "Own"): "Own"}


def test_report_plan_prunes_columns_and_stays_in_jvm(spark, data_dir):
    from adlens.plans import reports as jobs

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        jobs.region_report(spark, f"{data_dir}/sf0.001").explain("formatted")
    plan = buf.getvalue()
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "keywords" not in schema and "provincename" in schema


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", ["tag_events", "user_profiles", "unified_profiles", "identity_vertices"])
def test_profile_plans_stay_in_jvm(spark, data_dir, job):
    from adlens.plans import profiles, tags

    fn = getattr(tags, job, None) or getattr(profiles, job)
    plan = _plan(fn(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_dictionary_and_stop_words_are_broadcast(spark, data_dir):
    from adlens.plans import tags

    plan = _plan(tags.tag_events(spark, f"{data_dir}/sf0.01"))
    tree = plan.split("\n\n")[0]
    assert "BroadcastHashJoin LeftOuter" in tree and "BroadcastHashJoin LeftAnti" in tree
