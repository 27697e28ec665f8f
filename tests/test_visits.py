"""Visits, click bursts and conversion credit on hand-worked rows and against plain Python.

Device ids, orders and log rows are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import median

import numpy as np
import pytest

from adlens.operators import conversions, visits
from rows import ad_log

SHOWN = dict(requestmode=2, iseffective=1)
CLICKED = dict(requestmode=3, iseffective=1)


def at(minutes: float) -> str:
    return str(datetime(2024, 3, 1, 23) + timedelta(minutes=minutes))


@pytest.fixture(scope="module")
def events():
    """Events of persons with one to three ids, a repeated row, ties, slashes and unusable dates."""
    rng = random.Random(3)
    rows = []
    for i in range(900):
        person = min(int(rng.expovariate(0.3)), 12)
        row = dict(rng.choice([SHOWN, SHOWN, CLICKED, dict(requestmode=1)]), sessionid=f"s{i}", adorderid=rng.randrange(7), requestdate=at(rng.randrange(600) / 2))
        row |= {"mac": f"m{person:02}"} if i % 3 else {"mac": f"m{person:02}", "idfa": f"f{person}"}
        rows.append(row)
    rows += [dict(SHOWN, sessionid=f"x{k}", adorderid=1, mac="m00", requestdate=d) for k, d in enumerate(["", "2024-03-01", "2024-02-30 10:00:00", "2024/03/02 10:00:00"])]
    return rows + rows[:50] + [dict(SHOWN, sessionid="none", adorderid=1, requestdate=at(1))]


def timed(events, keep=lambda r: True):
    """person -> its events in order, as (time, clicked, sessionid, row)."""
    found = defaultdict(dict)
    for r in events:
        date = r["requestdate"].replace("/", "-")
        if "mac" in r and len(date) == 19 and date != "2024-02-30 10:00:00" and keep(r):
            # idfa ids are the smaller ones, and every person has one.
            found["IDFA:f" + str(int(r["mac"][1:]))][r["sessionid"]] = (date, r["requestmode"] == 3, r["sessionid"], r)
    return {person: sorted(rows.values(), key=lambda x: x[:3]) for person, rows in found.items()}


def test_visits_equal_a_scan_in_order(spark, events):
    want = []
    for person, rows in timed(events).items():
        last = None
        for date, _, _, r in rows:
            if last is None or datetime.fromisoformat(date) - datetime.fromisoformat(last) >= timedelta(minutes=30):
                want.append([person, date, date, 0, 0, 0])
            last = want[-1][2] = date
            want[-1][3] += 1
            want[-1][4] += r["requestmode"] == 2
            want[-1][5] += r["requestmode"] == 3
    found = [list(r) for r in visits.visits(ad_log(spark, events)).collect()]
    assert sorted(found) == sorted(want) and len(want) > 20


def test_half_an_hour_ends_a_visit(spark):
    rows = [dict(SHOWN, mac="a", requestdate=at(m)) for m in (0, 29.5, 59, 89)]
    assert sorted(tuple(r)[3:] for r in visits.visits(ad_log(spark, rows)).collect()) == [(1, 1, 0), (3, 3, 0)]


def test_bursts_equal_all_windows(spark, events):
    devices = defaultdict(set)
    for rows in timed(events, lambda r: r["requestmode"] == 3).values():
        for date, _, session, r in rows:
            devices["MAC:" + r["mac"]].add((datetime.fromisoformat(date), session))
    devices["MAC:robot"] = {(datetime.fromisoformat(at(k / 20)), f"r{k}") for k in range(40)}
    log = events + [dict(CLICKED, mac="robot", sessionid=s, requestdate=str(t)) for t, s in devices["MAC:robot"]]
    log = [r if len(r["requestdate"]) != 10 else dict(r, requestdate="") for r in log]
    want = {}
    for device, clicks in devices.items():
        counts = {t: sum(t <= u <= t + timedelta(seconds=300) for u, _ in clicks) for t, _ in clicks}
        most = max(counts.values())
        want[device] = [len(clicks), most, str(min(t for t, n in counts.items() if n == most))]
    middle = median(w[1] for w in want.values())
    apart = median(abs(w[1] - middle) for w in want.values())
    found = {r.user_id: list(r)[1:] for r in visits.click_bursts(ad_log(spark, log)).collect()}
    assert found == {d: [*w, w[1] > middle + 3 * max(1, apart)] for d, w in want.items()} and found["MAC:robot"][3]


def test_credit_equals_solving_the_chain(spark, events):
    steps, shown, clicks = Counter(), Counter(), 0
    for rows in timed(events, lambda r: r["adorderid"] and r["requestmode"] in (2, 3)).values():
        now = "start"
        for _, clicked, _, r in rows:
            if not clicked:
                steps[now, r["adorderid"]] += 1
                now = r["adorderid"]
                shown[now] += 1
            elif now != "start":
                steps[now, "click"] += 1
                now, clicks = "start", clicks + 1
        if now != "start":
            steps[now, "none"] += 1
    states = ["start", *sorted(shown)]
    total = Counter()
    for (a, _), n in steps.items():
        total[a] += n

    def chance(removed=None):
        share = np.array([[steps[a, b] / total[a] * (a != removed) for b in states] for a in states])
        direct = np.array([steps[a, "click"] / total[a] * (a != removed) for a in states])
        return np.linalg.solve(np.eye(len(states)) - share, direct)[0]

    effect = {o: 1 - chance(o) / chance() for o in shown}
    found = {r.adorderid: r for r in conversions.conversion_credit(ad_log(spark, events)).collect()}
    assert {o: r.impressions for o, r in found.items()} == shown
    for o, r in found.items():
        assert abs(r.removal_effect - effect[o]) < 1e-9
        assert abs(r.credited_clicks - clicks * effect[o] / sum(effect.values())) < 1e-9


def test_credit_of_a_worked_path(spark):
    """a -> b -> click, and a alone: a leads to every click, and so does b."""
    rows = [dict(SHOWN, mac="p", adorderid=1, requestdate=at(0)), dict(SHOWN, mac="p", adorderid=2, requestdate=at(60)),
            dict(CLICKED, mac="p", adorderid=9, requestdate=at(90)), dict(SHOWN, mac="q", adorderid=1, requestdate=at(0)), dict(SHOWN, mac="r", adorderid=3, requestdate=at(0))]
    found = {tuple(r) for r in conversions.conversion_credit(ad_log(spark, rows)).collect()}
    assert found == {(1, 2, 1.0, 0.5), (2, 1, 1.0, 0.5), (3, 1, 0.0, 0.0)}
    without = conversions.conversion_credit(ad_log(spark, rows[3:])).collect()
    assert {tuple(r) for r in without} == {(1, 1, 0.0, 0.0), (3, 1, 0.0, 0.0)}


def test_removal_effects_equal_those_of_chains_without_the_order():
    """Paths of up to some dozen steps among 40 invented orders, each removed from a dense matrix in turn."""
    rng = np.random.default_rng(4)
    source = np.repeat([conversions.START, *range(1, 41)], 6)
    target = rng.choice([0, conversions.END, *range(1, 41)], len(source), p=[0.05, 0.05] + [0.9 / 40] * 40)
    model = conversions.Chain(source, target, rng.integers(1, 9, len(source)))
    start, size = int(np.searchsorted(model.orders, conversions.START)), len(model.orders)
    steps = np.zeros((size, size))
    np.add.at(steps, (model.row, model.column), model.share)
    whole, visits, main = model.chance(), model.visits(start), model.main_direction()
    assert main and np.allclose(whole, np.linalg.solve(np.eye(size) - steps, model.click), atol=1e-12)
    for order in np.flatnonzero(model.orders > 0):
        left, click = steps.copy(), model.click.copy()
        left[order], click[order] = 0, 0
        wanted = 1 - np.linalg.solve(np.eye(size) - left, click)[start] / whole[start]
        for known in (main, None):
            assert visits[order] * whole[order] / whole[start] / model.stays(order, known) == pytest.approx(wanted, abs=1e-11)
