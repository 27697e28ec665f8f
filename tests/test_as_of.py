"""The as-of join and the click matching against plain Python, on made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from adlens.operators import areas, as_of
from adlens.streaming import incremental, matching
from rows import ad_line, ad_log


def test_latest_fact_equals_a_search(spark):
    rng = random.Random(1)
    facts = [(rng.choice("aab"), rng.randrange(300), i) for i in range(60)] + [("late", 500, 1), (None, 1, 1)]
    events = [(i, rng.choice(["a", "b", "c", None, "late"]), rng.choice([None, *range(-20, 400)])) for i in range(400)]
    events += [(1000 + i, "a", 150) for i in range(50)]
    found = as_of.latest_fact(
        spark.createDataFrame(events, "id int, k string, at long"), spark.createDataFrame(facts, "k string, at long, v int"), ["k"], 50
    ).collect()
    assert len(found) == len(events)
    for r in found:
        known = [(at, v) for k, at, v in facts if r.at is not None and k is not None and k == r.k and at <= r.at]
        assert (r.fact and tuple(r.fact)) == max(known, default=None)


def test_areas_are_those_of_the_event_time(spark):
    place = dict(long="116.3", lat="39.9")
    log = ad_log(spark, [dict(place, sessionid=f"e{k}", requestdate=d) for k, d in enumerate(["2024-03-01 00:00:00", "2024/03/03 10:00:00", "2024-03-05 10:00:00", "soon"])] + [dict(sessionid="far")])
    cell = areas.in_box_events(log).first().cell
    body = '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[%s]}}}'
    answers = [(1, cell, "2024-03-01 00:00:01", body % '{"name":"Old"}'), (2, cell, "2024-03-05 10:00:00", body % '{"name":"New"},{"name":"New"}'),
               (3, cell, "2024-03-05 10:00:00", body % '{"name":"Newer"}'), (4, cell, "2024-03-04 00:00:00", body % "")]
    responses = spark.createDataFrame(answers, "response_id long, cell string, fetched_at string, body string").selectExpr("* EXCEPT (fetched_at)", "CAST(fetched_at AS timestamp_ntz) AS fetched_at")
    found = {r.sessionid: (r.response_id, r.areas) for r in areas.areas_at_event_time(log, responses).collect()}
    assert found == {"e0": (None, None), "e1": (1, ["Old"]), "e2": (3, ["Newer"]), "e3": (None, None)}


def test_clicks_find_late_impressions_over_restarts(spark, scratch):
    """Lines arrive in three files; the stream stops in between, and one batch is replayed."""
    rng = random.Random(5)
    start, lines, events = datetime(2024, 3, 1), [], {}
    for i in range(360):
        session, kind, order = f"s{rng.randrange(320):03}", rng.choice([1, 2, 2, 3, 3]), rng.randrange(3)
        time = start + timedelta(hours=rng.randrange(80), minutes=rng.choice([0, 0, 30]))
        user = rng.choice(["", "a", "b"])
        lines.append((i, ad_line(dict(sessionid=session, requestmode=kind, iseffective=1, adorderid=order, mac=user, requestdate=str(time).replace("-", rng.choice("-/"))))))
        events.setdefault(session, (kind, user, order, time))
    table = spark.createDataFrame(lines, "line_id long, line string")
    write = matching.match_writer(f"{scratch}/out")
    for k in range(3):
        table.where(f"line_id div 120 = {k}").coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        stream = incremental.line_stream(spark, f"{scratch}/lines", table.schema)
        incremental.start_batches(stream, write, f"{scratch}/ckpt").awaitTermination()
    write(table.where("line_id div 120 = 2"), 2)
    want = {}
    for session, (kind, user, order, time) in events.items():
        if kind == 3 and order:
            seen = [((time - t).total_seconds(), s) for s, (k, u, o, t) in events.items() if k == 2 and user and (u, o) == (user, order) and 0 <= (time - t).total_seconds() <= 86400]
            want[session] = min(seen, default=(None, None))[::-1]
    found = matching.matched_clicks(spark, f"{scratch}/out").collect()
    assert {r.click_id: (r.impression_id, r.seconds) for r in found} == want and len(found) == len(want)
    assert sum(v[0] is None for v in want.values()) > 5
