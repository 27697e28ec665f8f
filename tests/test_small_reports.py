"""Rankings, packed profiles and rollups on hand-worked rows, made up for the tests."""

from __future__ import annotations

from adlens.operators import areas, reports, words
from adlens.operators import people as graph_people
from adlens.plans import tags
from adlens.sources import dictionary
from rows import ad_log


def test_ranking_breaks_ties_by_name(spark):
    log = ad_log(spark, [dict(provincename=p, cityname=c) for p, c in [("B", "x"), ("A", "y"), ("C", "z"), ("C", "z"), (None, "y")]])
    rows = reports.region_ranking(log).collect()
    assert [(r.provincename, r.cityname, r["count"]) for r in rows] == [("C", "z", 2), (None, "y", 1), ("A", "y", 1), ("B", "x", 1)]
    assert [r.provincename for r in reports.preview(reports.region_ranking(log), ["provincename"], 2).collect()] == [None, "A"]


def test_stop_words_go_only_when_equal(spark, scratch):
    log = ad_log(spark, [dict(sessionid="a", keywords="car|Car| car|the||car||"), dict(sessionid="a", keywords="the"), dict(sessionid="b", keywords=None)])
    log.write.parquet(f"{scratch}/ad_log.parquet")
    spark.createDataFrame([("the",), ("Car",), ("the",)], "word string").write.parquet(f"{scratch}/stop_word_lines.parquet")
    found = tags.stopword_exclusion(spark, scratch).collect()
    assert sorted(tuple(r) for r in found) == [("a", ""), ("a", " car"), ("a", "car"), ("a", "car")]


def test_published_names_replace_stored_ones(spark):
    stored = spark.createDataFrame([("1", "old"), ("2", "stays"), ("A", "upper")], "appid string, appname string")
    new = spark.createDataFrame([("1", ""), ("3", "new"), ("a", "lower")], "appid string, appname string")
    found = {tuple(r) for r in dictionary.publish(stored, new).collect()}
    assert found == {("1", ""), ("2", "stays"), ("3", "new"), ("A", "upper"), ("a", "lower")}


def test_words_rank_by_count_then_code_point(spark):
    texts = spark.createDataFrame([("b a\tx  b \n\n",), ("é B a\n",), (None,)], "text string")
    found = [tuple(r) for r in words.word_ranking(words.word_counts(texts)).collect()]
    assert found == [("", 2), ("b", 2), ("B", 1), ("a", 1), ("a\tx", 1), ("é", 1)]


def test_area_lookup_keeps_repeats_and_unknown_cells(spark):
    """The edge of the box belongs to it; text that isn't a number counts as 0."""
    places = [("a", " 73 ", "3"), ("a", " 73 ", "3"), ("b", "135", "54"), ("c", "abc", "30"), ("d", "135.001", "30"), ("e", "30", "116")]
    log = ad_log(spark, [dict(sessionid=s, long=x, lat=y) for s, x, y in places])
    cell = areas.in_box_events(log).where("sessionid = 'a'").first().cell
    table = spark.createDataFrame([(cell, ["Port", "Port"]), ("other", ["x"])], "cell string, areas array<string>")
    found = areas.area_lookup(log, table).collect()
    assert sorted((r.sessionid, r.cell == cell, r.areas) for r in found) == [("a", True, ["Port", "Port"])] * 2 + [("b", False, None)]


def test_distinct_groups_tell_apart_names_and_ages(spark):
    people = spark.createDataFrame([(1, "A", 5), (2, "A", 5), (3, "A", None), (4, "A", None), (5, "A", 5), (6, "a", 5)], "id long, name string, age int")
    groups = spark.createDataFrame([(i, 5 if i == 5 else 1) for i in range(1, 8)], "id long, component long")
    found = [tuple(r) for r in graph_people.distinct_groups(people, groups).collect()]
    assert sorted(found, key=str) == sorted([(1, "A", 5), (1, "A", None), (1, "a", 5), (5, "A", 5)], key=str)
