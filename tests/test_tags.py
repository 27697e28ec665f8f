"""Taggers on single events: codes, lookups, keywords and areas."""

from __future__ import annotations

from collections import Counter

import pytest

from pyspark.sql import functions as F

from adlens.operators.tagging import with_tags
from adlens.functions import tags as T
from adlens.operators import tagging
from rows import ad_log


def _tags(spark, row, taggers, dictionary=None, stop=None, areas=None):
    log = ad_log(spark, [row])
    out = tagging.tag_events(log, dictionary, stop, areas, taggers=taggers)
    return Counter(r.tag for r in out.collect())


@pytest.mark.parametrize("code,tag", [(3, "LC03"), (12, "LC12"), (123, "LC123"), (0, None), (-1, None)])
def test_ad_slot_type(spark, code, tag):
    assert _tags(spark, dict(adspacetype=code), [T.ad_slot_type]) == (Counter([tag]) if tag else Counter())


def test_app_tag_uses_dictionary_for_blank_names(spark):
    dictionary = spark.createDataFrame([("a1", "Demo")], "appid string, appname string")
    assert _tags(spark, dict(appname="X"), [T.app], dictionary) == Counter(["APPX"])
    assert _tags(spark, dict(appname="　", appid="a1"), [T.app], dictionary) == Counter(["APPDemo"])
    assert _tags(spark, dict(appname="", appid="zz"), [T.app], dictionary) == Counter(["APP0"])
    assert _tags(spark, dict(appname="", appid=""), [T.app], dictionary) == Counter()


def test_code_taggers(spark):
    row = dict(client=2, networkmannername="Wifi", ispname="联通", adplatformproviderid=100018)
    got = _tags(spark, row, [T.os, T.network, T.carrier, T.channel])
    assert got == Counter(["D00010002", "D00020005", "D00030002", "CN100018"])


def test_keywords_drop_stop_words_and_bad_lengths_keep_repeats(spark):
    stop = spark.createDataFrame([("the",)], "word string")
    row = dict(keywords="ab|the|drama|drama|toolongword|言情剧|")
    assert _tags(spark, row, [T.keywords], stop=stop) == Counter(["Kdrama", "Kdrama", "K言情剧"])


def test_region_skips_blank_city(spark):
    assert _tags(spark, dict(provincename="北京市", cityname=" \t"), [T.region]) == Counter(["ZP北京市"])


def test_business_area_only_in_box(spark):
    areas = spark.createDataFrame([("wm6n2nq6", ["North", "East"])], "cell string, areas array<string>")
    inside = dict(long="104.0712", lat="30.6647")
    assert _tags(spark, inside, [T.business_area], areas=areas) == Counter(["North", "East"])
    for outside in (dict(long="10.5", lat="30.6647"), dict(long="", lat="")):
        assert _tags(spark, outside, [T.business_area], areas=areas) == Counter()


def test_own_taggers_are_applied_beside_the_built_in_ones(spark):
    from pyspark.sql import functions as F

    def slot_and_client():
        return F.array(F.concat(F.lit("S"), "adspacetype"), F.lit(None), F.concat(F.lit("C"), "client"))

    row = dict(client=2, adspacetype=3)
    assert _tags(spark, row, [T.os, slot_and_client]) == Counter(["D00010002", "S3", "C2"])
    assert _tags(spark, row, [slot_and_client]) == Counter(["S3", "C2"])


def test_grouped_side_tables_are_stored_before_events_join_them(spark, capsys):
    """A join with an unstored group has no shuffle of its own, so a frequent cell's events can't be split over tasks."""
    log = ad_log(spark, [{"appid": "a", "long": "116.4", "lat": "39.9"}])
    apps = spark.createDataFrame([("a", "one")], "appid string, appname string").groupBy("appid").agg(F.max("appname").alias("appname"))
    table = spark.createDataFrame([("wx4g0bm6", ["x"])], "cell string, areas array<string>").groupBy("cell").agg(F.first("areas").alias("areas"))
    with_tags(log, apps, None, table, ["sessionid"]).explain()
    assert "Aggregate" not in capsys.readouterr().out
