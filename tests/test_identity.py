"""Identity resolution: id priority, components and merged profiles."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from adlens.operators import graph, identity
from rows import ad_log

# Device ids are made up for the test.
ID_ROWS = [
    dict(imei="1", mac="a", adspacetypename="x"),
    dict(mac="a", idfa="f", adspacetypename="y", keywords="yyy"),
    dict(idfa="f", adspacetypename="y"),
    dict(imei="Aa", adspacetypename="z", keywords="zzz"),
    dict(imei="BB", adspacetypename="x"),
    dict(imei=" ", adspacetypename="x"),
    dict(adspacetypename="x"),
]


def test_primary_and_all_ids(spark):
    rows = identity.with_user_ids(ad_log(spark, ID_ROWS)).select("sessionid", "user_id", "ids").collect()
    got = {r.sessionid: (r.user_id, r.ids) for r in rows}
    assert got == {
        "s0": ("IM:1", ["IM:1", "MAC:a"]),
        "s1": ("MAC:a", ["MAC:a", "IDFA:f"]),
        "s2": ("IDFA:f", ["IDFA:f"]),
        "s3": ("IM:Aa", ["IM:Aa"]),
        "s4": ("IM:BB", ["IM:BB"]),
    }


def _union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in range(n)}


def test_components_match_union_find_on_random_graphs(spark):
    rnd = random.Random(7)
    for n, m in [(40, 30), (200, 150), (300, 400)]:
        edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]
        # A long path and a hub exercise many hops and a skewed vertex.
        edges += [(i, i + 1) for i in range(n // 2, min(n - 1, n // 2 + 25))] + [(0, rnd.randrange(n)) for _ in range(30)]
        edges_df = spark.createDataFrame(edges, "src long, dst long")
        vertices = spark.createDataFrame([(v,) for v in range(n)], "id long")
        got = {r.id: r.component for r in graph.connected_components(edges_df, vertices).collect()}
        assert got == _union_find(n, edges)


def test_distinct_user_estimate_within_five_percent(spark, data_dir):
    from pyspark.sql import functions as F

    from adlens.functions.ids import has_device_id, primary_user_id
    from adlens.plans import profiles as jobs

    root = f"{data_dir}/sf0.01"
    est = jobs.approx_region_devices(spark, root)
    user = F.when(has_device_id(), primary_user_id())
    exact = spark.read.parquet(f"{root}/ad_log.parquet").groupBy("provincename", "cityname").agg(
        F.count_distinct(user).alias("exact"), F.count(F.lit(1)).alias("n"))
    same = est["provincename"].eqNullSafe(exact["provincename"]) & est["cityname"].eqNullSafe(exact["cityname"])
    joined = est.join(exact, same, "full").collect()
    assert len(joined) == est.count() == exact.count()
    assert all(r.events == r.n for r in joined)
    assert all(abs(r.users_est - r.exact) <= 0.05 * r.exact for r in joined)


def test_components_of_text_ids_are_found_by_numbers_without_clashes(spark, monkeypatch):
    """The rounds see numbers only; ids that share a number at first, as simulated here, are numbered again."""
    hashed, tested, calls, seen = F.xxhash64, graph._is_star_forest, [], []

    def clashing(*columns):
        calls.append(columns)
        return hashed(*columns) if len(calls) > 1 else F.lit(1).cast("bigint")

    def watched(edges):
        seen.append({kind for _, kind in edges.dtypes})
        return tested(edges)

    monkeypatch.setattr(F, "xxhash64", clashing)
    monkeypatch.setattr(graph, "_is_star_forest", watched)
    links = spark.createDataFrame([("b", "c"), ("c", "a"), ("x", "x"), ("z", "y"), (None, "q")], "src string, dst string")
    found = {tuple(r) for r in graph.connected_components(links).collect()}
    assert found == {("a", "a"), ("b", "a"), ("c", "a"), ("x", "x"), ("y", "y"), ("z", "y")}
    assert seen and all(kinds == {"bigint"} for kinds in seen)


def test_star_forests_are_told_with_one_shuffle(spark, capsys, monkeypatch):
    """Two parents or a parent above another one are no star; repeated links are."""
    stars = [([(2, 1), (3, 1), (5, 4), (5, 4)], True), ([(3, 1), (3, 2)], False), ([(3, 2), (2, 1)], False), ([], True)]
    for edges, star in stars:
        assert graph._is_star_forest(spark.createDataFrame(edges, "u long, v long")) == star
    rows = spark.createDataFrame(stars[0][0], "u long, v long")
    limit = type(rows).limit
    monkeypatch.setattr(type(rows), "limit", lambda self, n: self.explain() or limit(self, n))
    graph._is_star_forest(rows)
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_vertices_of_one_parent_follow_it_through_the_rounds(spark, monkeypatch):
    """Links that no task has joined first: chains, stars, a pair and a self-link."""
    monkeypatch.setattr(graph, "starred_links", lambda links: links)
    links = [(i, i + 1) for i in range(12)] + [(5, x) for x in range(20, 26)] + [(30, 31), (40, 40), (31, 30)]
    found = graph.connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
    want = {**dict.fromkeys([*range(13), *range(20, 26)], 0), 30: 30, 31: 30, 40: 40}
    assert {r.id: r.component for r in found} == want and len(found) == len(want)
