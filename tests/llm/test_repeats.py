"""Repeated lines, periodic runs and source divergence against brute force, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from adlens.llm import divergence, line_dedup, periodic_runs

LINES = ["The same old line", "  the SAME old line\t", "another shared line", "short", "Übergrößen", "only here once {}"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    rows = [(i, "\n".join(rng.choice(LINES).format(i) for _ in range(rng.randrange(6))), f"s{i % 4}", "en") for i in range(60)]
    return rows + [(60, None, None, None), (61, "", "s0", ""), (3, rows[3][1], "s3", "en"), (62, "The same old line\n" * 3000, "s1", "en")]


def without_repeats(texts: list[tuple[int, str | None]], least: int = 10) -> dict[int, str]:
    key = {line: re.sub(r"^[ \t-\r]+|[ \t-\r]+$", "", line).replace("Ü", "\0").lower().replace("\0", "Ü") for _, t in texts for line in (t or "").split("\n")}
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key[line]].add(i)
    return {
        i: "\n".join(line for line in (text or "").split("\n") if len(key[line]) < least or min(holders[key[line]]) == i)
        for i, text in texts
    }


def test_repeated_lines_stay_in_their_first_document(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines string").repartition(5)
    found = line_dedup.drop_repeated_lines(docs).collect()
    want = without_repeats([row[:2] for row in rows])
    assert len(found) == len(rows) and {r.doc_id: r.text or "" for r in found} == want
    assert all(r.n_lines == len((text or "").split("\n")) for r in found for i, text, *_ in rows if i == r.doc_id)
    assert any(r.n_dropped for r in found) and next(r for r in found if r.doc_id == 60).text is None


def test_rows_without_id_come_last(spark):
    texts = [(None, "one shared line\nx"), (None, "one shared line\ny"), (None, "one shared line\ny"), (7, "a second line\nz"), (None, "a second line")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    kept = Counter(r.text for r in found)
    assert kept["a second line\nz"] == 1 and kept[""] == 1
    assert sorted(kept[x] for x in ("x", "y", "one shared line\nx", "one shared line\ny")) in ([0, 0, 1, 2], [0, 0, 1, 2])


def test_full_filters_only_cost_time(spark, rows, monkeypatch):
    monkeypatch.setattr(line_dedup, "MOST_BITS", 8)
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    assert {r.doc_id: r.text or "" for r in line_dedup.drop_repeated_lines(docs).collect()} == without_repeats([row[:2] for row in rows])


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least, 2 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [(0, None), (1, ""), (2, "a"), (3, "a " * 3000), (4, "a\nb\x0b" * 6)]
    for i in range(5, 300):
        words = []
        while len(words) < rng.choice([5, 20, 60, 200]):
            words += [rng.choice("ab" if i % 2 else "abcdefgh") for _ in range(rng.choice([1, 2, 5, 14, 30]))] * rng.choice([1, 1, 2, 5])
        texts.append((i, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumnRenamed("doc_id", "runs_id")
    for row in periodic_runs.collapse_runs(docs).collect():
        words = (row.text or "").split()
        want = plain_runs(words, 12)
        assert [tuple(r) for r in row.runs] == want
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_extensions_count_equal_words():
    rng = np.random.default_rng(3)
    for n in (1, 13, 40, 200):
        words = np.append(rng.integers(0, 2, n) * (np.arange(n) > n // 3), -1)
        a, b = rng.integers(0, n + 1, (2, 200))
        a, b = a[a != b], b[a != b]
        extend = periodic_runs.Extensions(words)
        for x, y, found in zip(a, b, extend(a, b), strict=True):
            equal = [*(words[x + k] == words[y + k] for k in range(n + 1 - max(x, y))), False]
            assert found == equal.index(False)


def test_divergence_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD", 20)
    monkeypatch.setattr(divergence, "CELLS", 12)
    rng = random.Random(4)
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "ß", None]), " ".join(rng.choices(["The", "the", "x1y", "é", "Éa", "rare"], [9, 9, 5, 3, 2, 0.2], k=8))) for _ in range(90)]
    rows += [("en", "bare", None), ("xx", "lone", "the the")]
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = [w.replace("T", "t") for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    want = set()
    for lang, held in documents.items():
        terms = [t for t, n in held.items() if n >= 5]
        own = {s: c for (x, s), c in counts.items() if x == lang}
        own[None] = sum(own.values(), Counter())
        share = {s: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in terms) + 5 * len(terms)) for t in terms} for s, c in own.items()}
        for s in own.keys() - {None}:
            pairs = sorted((-sum(abs(share[s][t] - share[o][t]) for t in terms), o) for o in own if o not in (s, None))
            words = sorted((share[None][t] - share[s][t], t) for t in terms if own[s][t] and share[s][t] > share[None][t])[:2]
            for part, ranked in (("pair", pairs), ("term", words)):
                want |= {(lang, s, part, item, -value, k + 1) for k, (value, item) in enumerate(ranked)}
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(3)
    found = [tuple(r) for r in divergence.divergence(docs, least=5, most=2).collect()]
    assert len(found) == len(want) and set(found) == want


def test_shares_are_exact_for_large_totals():
    n, total = np.array([8 * 10**15, 3, 7]), np.array([9 * 10**15, 9 * 10**15, 7])
    assert divergence.shares(n, total).tolist() == [1 + 10**9 * a // b for a, b in zip(n.tolist(), total.tolist(), strict=True)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    for result in (line_dedup.drop_repeated_lines(docs), periodic_runs.collapse_runs(docs), divergence.divergence(docs)):
        assert result.count() == 0
