"""Column rules checked against plain-Python versions on random inputs."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.functions.geo import with_geohash
from adlens.functions.text import not_blank, split_pieces
from adlens.schema import GEOHASH_ALPHABET

# White space as the blank test defines it (no-break spaces excluded).
WHITESPACE = set("\t\n\x0b\f\r\x1c\x1d\x1e\x1f \u1680\u2028\u2029\u205f\u3000") | {
    chr(c) for c in range(0x2000, 0x200B) if c != 0x2007
}
ALPHABET = ["a", "\u4e2d", "|", " ", "\t", "\u3000", "\u00a0", "\u2007", "\u202f", "x", "\r", ";"]
# Values that must always be tried: white space of each kind alone and mixed.
FIXED = ["", " ", "\u3000", "\u00a0", "\u2007", "\u202f", "\u2028", " \t\u3000", "|", "a||", "||a", " | "]


def split_reference(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def geohash_reference(lon: float, lat: float, length: int = 8) -> str:
    lo = [-180.0, 180.0]
    la = [-90.0, 90.0]
    bits, out, even = [], [], True
    while len(out) < length:
        rng, v = (lo, lon) if even else (la, lat)
        mid = (rng[0] + rng[1]) / 2
        if v >= mid:
            bits.append(1)
            rng[0] = mid
        else:
            bits.append(0)
            rng[1] = mid
        even = not even
        if len(bits) == 5:
            out.append(GEOHASH_ALPHABET[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


texts = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=8).map("".join), min_size=1, max_size=60)


@settings(max_examples=25, deadline=None)
@given(texts)
def test_split_and_blank_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values + FIXED], "v string")
    rows = df.select("v", split_pieces("v", "|").alias("p"), not_blank("v").alias("nb")).collect()
    for r in rows:
        assert r.p == split_reference(r.v, "|")
        assert r.nb == any(ch not in WHITESPACE for ch in r.v)


def test_geohash_matches_bisection(spark):
    rnd = random.Random(11)
    points = [(rnd.uniform(73, 135), rnd.uniform(3, 54)) for _ in range(2000)]
    points += [(73.0, 3.0), (135.0, 54.0), (100.0, 45.0)]
    df = spark.createDataFrame(points, "lon double, lat double")
    for r in with_geohash(df, "lon", "lat").collect():
        assert r.cell == geohash_reference(r.lon, r.lat)


def test_null_text_is_blank_and_splits_to_null(spark):
    df = spark.createDataFrame([(None,)], "v string")
    r = df.select(not_blank("v").alias("nb"), split_pieces("v", "|").alias("p")).collect()[0]
    assert r.nb is False and r.p is None
    assert df.select(F.explode(split_pieces("v", "|"))).count() == 0


def test_funnel_orderings_hold_per_region(spark, data_dir):
    from adlens.plans import reports

    for r in reports.region_report(spark, f"{data_dir}/odd").collect():
        assert r.raw_requests >= r.valid_requests >= r.ad_requests
        assert r.wins <= r.bids and 0.0 <= r.win_rate <= 1.0


def test_merging_users_keeps_total_tag_weight(spark, data_dir):
    from adlens.plans import profiles

    root = f"{data_dir}/sf0.01"
    per_id = profiles.user_profiles(spark, root).agg(F.sum("weight")).first()[0]
    merged = profiles.unified_profiles(spark, root).select(F.explode("tags").alias("t")).agg(F.sum("t.weight")).first()[0]
    assert per_id == merged


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from adlens.operators import reports
    from compare import diff, spark_rows

    log = spark.read.parquet(f"{data_dir}/sf0.01/ad_log.parquet")
    base = spark_rows(reports.daily_report_suite(log))
    for n in (1, 7, 23):
        assert diff(spark_rows(reports.daily_report_suite(log.repartition(n))), base) == ""


def words_reference(text: str) -> list[str]:
    body = text[:-1] if text.endswith("\n") else text
    return [w for line in body.split("\n") for w in split_reference(line, " ")]


WORD_ALPHABET = ["a", "b", " ", "\n", "\r", "\t", "　"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORD_ALPHABET), max_size=10).map("".join), min_size=1, max_size=30))
def test_word_split_rules(spark, texts):
    from collections import Counter

    from adlens.operators import words

    df = spark.createDataFrame([(t,) for t in texts + ["a\n\r", "a\n\n", " \n"]], "text string")
    got = Counter({r.word: r.n for r in words.word_counts(df).collect()})
    want = Counter(w for t in texts + ["a\n\r", "a\n\n", " \n"] for w in words_reference(t))
    assert got == want


KEYWORD_ALPHABET = ["a", "中", "|", " ", "\r", "\n", "\U0001F600", "　"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.sampled_from(KEYWORD_ALPHABET), max_size=30).map("".join), min_size=1, max_size=40))
def test_keyword_pieces_follow_the_split_rule(spark, values):
    from adlens.functions import tags as T

    df = spark.createDataFrame([(v,) for v in values], "keywords string")
    for r in df.select("keywords", T.keywords().alias("k")).collect():
        want = [p for p in split_reference(r.keywords, "|") if 3 <= len(p) <= 8]
        assert r.k == want
