"""Cores, triangles and nearest cells against plain Python, on made-up graphs and cells."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from adlens.functions.geo import with_geohash
from adlens.operators import circles, nearest


def graphs():
    rng = random.Random(2)
    loose = [(rng.randrange(60), rng.randrange(60)) for _ in range(150)]
    hub = [(0, i) for i in range(1, 80)] + [(i, i + 1) for i in range(1, 30)] + list(combinations(range(40, 47), 2))
    return [loose + [(b, a) for a, b in loose[:30]] + loose[:9], hub, [(i, i + 1) for i in range(12)] + [(5, 5), (None, 3)], []]


@pytest.mark.parametrize("links", graphs(), ids=["random", "hub", "path", "empty"])
def test_cores_and_triangles_equal_brute_force(spark, links):
    near = defaultdict(set)
    for a, b in links:
        if a is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    ids = {x for link in links for x in link if x is not None} | {7, 500}
    core = dict.fromkeys(ids, 0)
    for k in range(1, 80):
        left = set(ids)
        while out := {v for v in left if len(near[v] & left) < k}:
            left -= out
        core |= dict.fromkeys(left, k)
    people = spark.createDataFrame([(7, "a"), (500, "b")], "id long, name string")
    table = spark.createDataFrame(links, "src long, dst long")
    assert {r.id: (r.contacts, r.core) for r in circles.cores(people, table).collect()} == {v: (len(near[v]), core[v]) for v in ids}
    want = {}
    for v in ids:
        closed = sum(b in near[a] for a, b in combinations(near[v], 2))
        want[v] = (len(near[v]), closed, closed / math.comb(len(near[v]), 2) if len(near[v]) > 1 else 0.0)
    assert {r.id: (r.contacts, r.triangles, r.closeness) for r in circles.triangles(people, table).collect()} == want


def test_nearest_cells_equal_brute_force(spark):
    """Targets in dense towns, at their borders, and on the far side of the earth."""
    rng = random.Random(3)
    points = [(t, x + rng.gauss(0, s), y + rng.gauss(0, s)) for t, x, y, s in [(1, 116, 40, 0.001), (1, 121, 31, 0.3), (0, 116, 40, 0.002), (0, 110, 30, 9), (0, 90, 45, 3)] for _ in range(40)]
    points += [(1, -179.99, 10.0), (1, 179.99, -60.0), (1, -64.0, -40.0), (1, 0.0, 89.9)]
    cells = with_geohash(spark.createDataFrame(points, "t int, x double, y double"), "x", "y").select("t", "cell").distinct().collect()
    far = [(0, c) for c in ("zzzzzzzz", "00000000", "bpbpbpbp", "6d000000", "s0000000")]
    asked = sorted({c for t, c in [*map(tuple, cells), *far] if not t})
    named = sorted({c for t, c in map(tuple, cells) if t})

    def centre(cell):
        low, high = [-180.0, -90.0], [180.0, 90.0]
        bits = "".join(f"{'0123456789bcdefghjkmnpqrstuvwxyz'.index(c):05b}" for c in cell)
        for i, bit in enumerate(bits):
            middle = (low[i % 2] + high[i % 2]) / 2
            (low if bit == "1" else high)[i % 2] = middle
        return [math.radians((a + b) / 2) for a, b in zip(low, high, strict=True)]

    def distance(a, b):
        (x, y), (u, v) = centre(a), centre(b)
        return round(2 * 6371000 * math.asin(math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2)))

    want = {a: min((distance(a, b), b) for b in named) for a in asked}
    tables = [spark.createDataFrame([(c,) for c in x], "cell string") for x in (asked, [*named, "short", "ABCDEFGH", "aaaaaaaa"])]
    assert {r.cell: (r.distance_m, r.nearest_cell) for r in nearest.nearest_cells(*tables).collect()} == want
    assert nearest.nearest_cells(tables[0], tables[1].limit(0)).count() == 0


def test_larger_cells_know_a_target_inside(spark):
    """The bound on the search is the distance of a real target, not of a cell's far corner."""
    targets = spark.createDataFrame([("wx4g0bcd",), ("wx4g0bce",), ("wtw3sjq6",)], "node string")
    rows = nearest._nodes(targets, 3).collect()
    assert {(r.parent, r.node) for r in rows} == {("wx", "wx4"), ("wt", "wtw")}
    for r in rows:
        assert 0 < r._long - r.box.west < r.box.width and 0 < r._lat - r.box.south < r.box.height
