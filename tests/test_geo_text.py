"""Geocoder answers, geohash cells, area refresh, word counts, people graph
and dictionaries."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.functions.geo import with_geohash
from adlens.operators import areas, people, poi, words
from adlens.sources import dictionary, geocode
from rows import ad_log

# Geocoder answers made up for the test: a full answer, a numeric status with
# no areas, an error and an empty regeocode, plus a truncated document.
ANSWERS = [
    '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[],{"name":"North"},{"name":"East"},{"id":"9"}]},'
    '"pois":[{"businessarea":"North","type":"food;cafe"},{"businessarea":"North","type":"food;bar;"},'
    '{"businessarea":[],"type":"shop"}]}}',
    '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[]},"pois":[{"businessarea":"North","type":"food"}]}}',
    '{"status":"0"}',
    '{"status":"1","regeocode":{}}',
    '{"status":"1","regeocode":{"addressComp',
]


def _responses(spark):
    rows = [(i, f"c{i}", b) for i, b in enumerate(ANSWERS)]
    return spark.createDataFrame(rows, "response_id long, cell string, body string")


def test_business_areas_and_poi_counts(spark):
    responses = _responses(spark)
    got = {r.response_id: r.areas for r in geocode.business_areas(responses).collect()}
    assert got == {0: ["North", "East"], 1: []}
    pois = geocode.poi_rows(geocode.scan(responses))
    per = {(r.response_id, r.area): r.n for r in poi.area_counts(pois).collect()}
    assert per == {(0, "North"): 2, (1, "North"): 1}
    types = {(r.type): r.n for r in poi.type_counts(pois, by=[]).collect()}
    assert types == {"food": 3, "cafe": 1, "bar": 1, "shop": 1}
    status = {r.response_id: r.status for r in geocode.scan(responses).collect()}
    assert status == {0: "1", 1: "1"}


def test_geohash_cells(spark):
    points = spark.createDataFrame(
        [(104.0712, 30.6647), (113.2653, 23.1318), (10.40744, 57.64911)], "lon double, lat double"
    )
    got = [r.cell for r in with_geohash(points, "lon", "lat").collect()]
    assert got == ["wm6n2nq6", "ws0e97j2", "u4pruydq"]
    five = [r.cell for r in with_geohash(points, "lon", "lat", length=5).collect()]
    assert five == ["wm6n2", "ws0e9", "u4pru"]


def test_area_refresh_prefers_good_cache_then_latest_answer(spark):
    log = ad_log(spark, [dict(long="104.0712", lat="30.6647"), dict(long="113.2653", lat="23.1318")])
    cache = spark.createDataFrame([("wm6n2nq6", "A,,B"), ("ws0e97j2", "status=0")], "cell string, areas string")
    responses = spark.createDataFrame(
        [(1, "ws0e97j2", "2024-03-01 00:00:00", ANSWERS[0]), (2, "ws0e97j2", "2024-02-01 00:00:00", ANSWERS[1])],
        "response_id long, cell string, fetched_at string, body string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = {r.cell: r.areas for r in areas.refresh_area_table(log, cache, responses).collect()}
    assert got == {"wm6n2nq6": ["A", "B"], "ws0e97j2": ["North", "East"]}


def test_word_counts(spark):
    texts = spark.createDataFrame([("red boat\nred sail blue sail\n",), ("boat red",)], "text string")
    got = {r.word: r.n for r in words.word_counts(texts).collect()}
    assert got == {"red": 3, "boat": 2, "sail": 2, "blue": 1}
    odd = spark.createDataFrame([("a  b \n\n \nc\t",)], "text string")
    got = {r.word: r.n for r in words.word_counts(odd).collect()}
    assert got == {"a": 1, "": 2, "b": 1, "c\t": 1}


def test_people_components(spark):
    # A ring of four, a pair, a person without links, and a link to an unknown id.
    ages = {10: 41, 20: None, 30: 8, 40: 8, 52: 77, 54: 30, 60: 19}
    persons = spark.createDataFrame([(i, f"name{i}", age) for i, age in ages.items()], "id long, name string, age int")
    links = spark.createDataFrame(
        [(20, 10), (20, 30), (40, 30), (10, 40), (54, 52), (52, 54), (60, 71)], "src long, dst long"
    )
    comps = people.people_components(persons, links)
    got = {r.id: r.component for r in comps.collect()}
    assert got == {10: 10, 20: 10, 30: 10, 40: 10, 52: 52, 54: 52, 60: 60, 71: 60}
    members = {r.component: [m.id for m in r.members] for r in people.members(persons, comps).collect()}
    assert members == {10: [10, 20, 30, 40], 52: [52, 54], 60: [60]}


def test_dictionary_parsers(spark):
    lines = spark.createDataFrame(
        [(1, "1\tDemo\tx\ty\ta1"), (2, "2\tMy App\tx\ty\ta2"), (3, "3\tShort\tx"), (4, "4\tNoId\tx\ty\t"),
         (5, "5\tDemo2\tx\ty\ta1")],
        "line_no long, line string",
    )
    tab = {r.appid: r.appname for r in dictionary.parse_tab(lines, None).collect()}
    assert tab == {"a1": "Demo2", "a2": "My App", "": "NoId"}
    ws = {r.appid: r.appname for r in dictionary.parse_whitespace(lines, None).collect()}
    assert ws == {"a1": "Demo2", "y": "My"}


def test_dictionary_and_stop_word_files(spark, scratch):
    import os

    from adlens.sources import stopwords

    folder = os.path.join(scratch, "dict")
    os.makedirs(folder)
    with open(os.path.join(folder, "app_dict.txt"), "w", encoding="utf-8") as f:
        f.write("1\tDemo\tx\ty\ta1\n2\tOther\tx\ty\ta2\n3\tDemo2\tx\ty\ta1\n")
    lines = dictionary.read_files(spark, folder)
    got = {r.appid: r.appname for r in dictionary.parse_tab(lines, None).collect()}
    assert got == {"a1": "Demo2", "a2": "Other"}
    stop_path = os.path.join(scratch, "stop.txt")
    with open(stop_path, "w", encoding="utf-8") as f:
        f.write("the\nthe\nThe\n\nnew \n")
    assert sorted(r.word for r in stopwords.read_file(spark, stop_path).collect()) == ["", "The", "new ", "the"]


def test_answers_from_text_lines(spark, scratch):
    import os

    path = os.path.join(scratch, "answers.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(ANSWERS) + "\n")
    areas_by_body = sorted(tuple(r.areas) for r in geocode.business_areas(geocode.read_answers(spark, path)).collect())
    assert areas_by_body == [(), ("North", "East")]


def test_coordinates_ignore_unicode_white_space(spark):
    from adlens.functions.geo import coordinate

    df = spark.createDataFrame([("　116.5 ",), (" abc",), (None,), ("\t39.9\n",)], "v string")
    assert [r.c for r in df.select(coordinate("v").alias("c")).collect()] == [116.5, 0.0, 0.0, 39.9]
