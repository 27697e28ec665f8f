"""Campaign, restatement and profile jobs on hand-worked rows.

Device ids, orders and log rows are made up for the tests.
"""

from __future__ import annotations

from adlens.functions import tags as T
from adlens.operators import audience, identity, restatement
from adlens.operators.likely_keys import may_be_among
from adlens.sources import geocode
from rows import ad_log

SHOWN = dict(requestmode=2, iseffective=1)
CLICKED = dict(requestmode=3, iseffective=1)


def test_reach_ignores_placeholder_ids(spark):
    rows = [dict(SHOWN, adorderid=1, imei="none", mac=f"m{i}") for i in range(4)]
    rows += [
        dict(SHOWN, adorderid=1, imei="none"),
        dict(SHOWN, adorderid=1, mac="m0", idfa="f0"),
        dict(CLICKED, adorderid=1, idfa="f0"),
        dict(CLICKED, adorderid=2),
        dict(SHOWN, adorderid=0, mac="m1"),
    ]
    found = {tuple(r) for r in audience.campaign_reach(ad_log(spark, rows), most_companions=3).collect()}
    assert found == {(1, 6, 1, 4, 1, 5 / 4), (2, 0, 1, 0, 0, 0.0)}


def test_only_lists_with_a_placeholder_are_taken_apart(spark, monkeypatch):
    rows = [dict(imei="none", mac=f"m{i}") for i in range(4)] + [dict(imei="none"), dict(mac="m0", idfa="f0"), dict(mac="m9"), dict(mac="m8", imei="e8"), dict()]
    tested = []

    def among(column, keys):
        tested.append((column, keys.count()))
        return may_be_among(column, keys)

    monkeypatch.setattr(audience, "may_be_among", among)
    found = {tuple(r.ids): r.person for r in audience.people(ad_log(spark, rows), most_companions=3).collect()}
    assert found == {
        ("IM:none", "MAC:m0"): "IDFA:f0", ("IM:none", "MAC:m1"): "MAC:m1", ("IM:none", "MAC:m2"): "MAC:m2", ("IM:none", "MAC:m3"): "MAC:m3",
        ("MAC:m0", "IDFA:f0"): "IDFA:f0", ("MAC:m9",): "MAC:m9", ("IM:e8", "MAC:m8"): "IM:e8",
    }
    # One id has companions enough, and five lists hold it.
    assert tested == [("_id", 1), ("_id", 1), ("_list", 5)]


def test_lift_counts_exposed_users_once(spark):
    log = ad_log(spark, [dict(SHOWN, mac="a"), dict(SHOWN, mac="a"), dict(CLICKED, mac="a"), dict(SHOWN, mac="b"), dict(CLICKED, mac="c")])
    tags = spark.createDataFrame([("MAC:a", "x", 9), ("MAC:b", "y", 1), ("MAC:a", "y", 1), ("MAC:c", "z", 1)], "user_id string, tag string, weight long")
    found = {tuple(r) for r in audience.interest_click_lift(log, tags).collect()}
    assert found == {("x", 1, 1, 1.0, 2.0), ("y", 2, 1, 0.5, 1.0)}


def test_every_key_passes_and_few_others_do(spark):
    ids = spark.range(30000).selectExpr("if(id % 10 = 0, null, concat('u', id)) AS user", "id")
    for keys, most in (("id < 6000", 9000), ("id = 1", 2000), ("id < 0", 0)):
        wanted = ids.where(keys).where("user IS NOT NULL")
        passed = ids.where(may_be_among("user", wanted.select("user")))
        assert wanted.join(passed, "id", "left_anti").count() == 0 and passed.count() <= most


def test_late_events_restate_their_days_only(spark):
    stored = ad_log(spark, [
        dict(SHOWN, sessionid="a", requestdate="2024-03-01 10:00:00", provincename="P"),
        dict(SHOWN, sessionid="a", requestdate="2024-03-01 10:00:00", provincename="P"),
        dict(SHOWN, sessionid="b", requestdate="2024-03-02 10:00:00", provincename="P"),
    ])
    batch = ad_log(spark, [
        dict(SHOWN, sessionid="c", requestdate="2024/03/01", provincename="Q"),
        dict(SHOWN, sessionid="b", requestdate="2024-03-05 10:00:00"),
        dict(SHOWN, sessionid="d", requestdate="2024-13-01"),
    ]).selectExpr("*", "1L AS line_id")
    rows = restatement.restated_days(stored, batch).collect()
    assert {(r.day, r.provincename, r.impressions, r.new_events) for r in rows} == {
        ("2024-03-01", "P", 1, 0), ("2024-03-01", "Q", 1, 1), (None, "", 1, 1),
    }


def test_vertices_keep_repeated_events_apart(spark):
    log = ad_log(spark, [dict(sessionid="s", imei="1", mac="a", keywords="stop|green|green")] * 2 + [dict(mac=" ")])
    stops = spark.createDataFrame([("stop",)], "word string")
    rows = identity.identity_vertices(log, None, stops, None).collect()
    assert sorted((r.id, r.pos) for r in rows) == [("IM:1", 0)] * 2 + [("MAC:a", 1)] * 2
    first = [r for r in rows if r.pos == 0]
    assert all([t for t in r.tags if t.startswith("K")] == ["Kgreen", "Kgreen"] and r.ids == ["IM:1", "MAC:a"] for r in first)
    labels = spark.createDataFrame([("IM:1", "IM:1"), ("MAC:a", "IM:1")], "id string, component string")
    joined = identity.component_join(identity.event_ids(log), labels).collect()
    assert sorted(map(tuple, joined)) == [("s", "IM:1", 0, "IM:1")] * 2 + [("s", "MAC:a", 1, "IM:1")] * 2


def test_only_string_names_are_areas(spark):
    body = '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[{"name":5,"x":{"name":"y"}},{"name":"Old \\"Port"},[],{"id":1}]}}}'
    rows = spark.createDataFrame([(1, "c", body)], "response_id long, cell string, body string")
    assert geocode.business_areas(rows).first().areas == ['Old "Port']
