"""The text and vector operators against brute force, exact round trips and held-out rows.

All texts, credentials and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from adlens.llm import (
    bpe, context_trees, cotraining, credentials, grams, grid_join, jaccard, key_filter, language, mixing, perplexity,
    sharding, subwords,
)

COLUMNS = "doc_id long, text string, source string, lang string, n_tokens int"
WORDS = {"en": "the stone river walks over green hills and sings", "de": "über straße schön gehört durch wälder groß auch"}


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with near copies, a hot source, nulls, an empty text and a clashing column."""
    rng = random.Random(1)
    rows = []
    for i in range(120):
        lang = "en" if i % 3 else "de"
        words = rng.choices(WORDS[lang].split(), k=80) + [f"w{i}x{k}" for k in range(20)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), "big" if i % 2 else f"s{i % 5}", lang, 7))
    rows.append((200, rows[0][1] + " end", "big", "de", 7))
    rows.append((201, rows[0][1], None, None, None))
    rows += [(202, None, None, None, None), (203, "", "big", "en", 1), (204, "two words", "s1", "en", 1), (205, " \n ", "s1", None, 1)]
    return spark.createDataFrame(rows, COLUMNS).repartition(4).cache()


def rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_bpe_round_trip(docs):
    found = bpe.decode(bpe.encode(docs, rank_path()), rank_path()).collect()
    assert len(found) == 126
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in found)


def test_bpe_pieces_give_the_ids_of_the_whole_text():
    with open(rank_path(), "rb") as file:
        encoding = bpe.load_encoding(file.read())
    text = "".join(random.Random(4).choices([" ", "\n", "\t", "ab", "é", "9", "!", "'s", "　", "\x1f"], k=5000))
    parts = bpe.pieces(text, 50)
    assert len(parts) > 10 and "".join(parts) == text
    assert [i for p in parts for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_mixture_meets_its_targets(docs):
    rows = mixing.mixture(docs).collect()
    sizes = {r.doc_id: len((r.text or "").split()) for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    for target in {r.target for r in rows}:
        own = [r for r in rows if r.target == target]
        count = len({r.source_size for r in own})
        if count == 1 and sum(r["size"] for r in own) == own[0].source_size:
            assert abs(sum(r.taken for r in own) - target) <= max(r["size"] for r in own)
    assert all(r.taken <= 2 * r["size"] for r in rows)
    assert sorted(rows) == sorted(mixing.mixture(docs).collect())


def test_shards_are_even_and_gapless(docs):
    rows = sharding.even_shards(docs, 5).collect()
    by_shard = [sorted(r.slot for r in rows if r.shard == s) for s in range(5)]
    assert all(slots == list(range(len(slots))) for slots in by_shard)
    assert max(map(len, by_shard)) - min(map(len, by_shard)) <= 1
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)


def test_perplexity_counts(docs):
    rows = {r.doc_id: r for r in perplexity.judged(docs).collect()}
    assert len(rows) == 126 and rows[1].kept and not rows[202].kept and rows[204].base_failed
    assert perplexity.repeated_words(b"a b c x a b c".split()) == 6
    assert perplexity.repeated_words(b"a a a a".split()) == 4
    assert perplexity.repeated_lines(b"x\n\nx\n \ny") == 1


def test_perplexity_rejects_joined_fragments(spark):
    """Made-up texts, and junk made of their words in fragments joined by ' | '."""
    rng, words = random.Random(1), WORDS["en"].split()
    rows = [(i, "en", " ".join(rng.choices(words, k=80) + [f"w{i}x{k}" for k in range(20)])) for i in range(120)]
    for j in range(1, 11):
        fragments = " | ".join(" ".join(rng.choices(words, k=3)) for _ in range(30))
        rows.append((1000 + j, "en", fragments + " " + " ".join(f"w{j}y{k}" for k in range(2 * j))))
    kept = {r.doc_id for r in perplexity.judged(spark.createDataFrame(rows, "doc_id long, lang string, text string")).where("kept").collect()}
    assert len(kept) >= 108 and max(kept) < 1000


def test_perplexity_equals_brute_force_and_rare_grams_count(spark, monkeypatch):
    """Made-up texts under a small bound, so that most n-grams are joined instead of sent to the executors."""
    monkeypatch.setattr(perplexity, "MOST_GRAMS", 60)
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["stone", "river", "über", "hills", f"w{i}"], k=rng.randrange(12))) for i in range(30)]
    plain = [b"\n" * 4 + grams.normalised(x.encode()) for x in texts]
    counts = {5: Counter(x[i - 4 : i + 1] for x in plain for i in range(4, len(x)))}
    for k in (4, 3, 2, 1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])
    taken = {k: perplexity.discounts(*[sum(n == i for n in c.values()) for i in (1, 2, 3, 4)]) for k, c in counts.items()}

    def p(gram: bytes) -> float:
        if not gram:
            return 1 / 256
        own, cut = counts[len(gram)], taken[len(gram)]
        beside = [n for other, n in own.items() if other[:-1] == gram[:-1]]
        left = sum(cut[min(n, 3) - 1] for n in beside)
        return (own[gram] - cut[min(own[gram], 3) - 1] + left * p(gram[1:])) / sum(beside)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.bits_per_byte for r in perplexity.measures(docs, perplexity.fit(docs)).collect()}
    for i, x in enumerate(plain):
        bits = -sum(math.log2(p(x[k - 4 : k + 1])) for k in range(4, len(x)))
        assert found[i] == pytest.approx(bits / (len(x) - 4), abs=1e-4)


def tree_scores(spark, keys: np.ndarray, n: np.ndarray, depth: int, parts: int) -> np.ndarray:
    cut = [(k, c) for k, c in zip(np.array_split(keys, parts), np.array_split(n, parts), strict=True)]
    sums = [np.concatenate(x) for x in zip(*[context_trees.walk(k, c, depth) for k, c in cut], strict=True)]
    rows = spark.createDataFrame(pa.table(dict(zip(("id", "zeros", "ones", "below"), sums, strict=True))))
    nodes = context_trees.shared_nodes(rows, depth).toArrow().sort_by("id")
    shared = context_trees.Shared(*(nodes[c].to_numpy() for c in ("id", "ones", "weight")))
    return np.concatenate([context_trees.walk(k, c, depth, shared) for k, c in cut])


def test_context_tree_is_a_distribution(spark, docs):
    texts = [grams.normalised((r.text or "").encode()) for r in docs.collect()]
    known = np.unique(context_trees.by_context(grams.packed(texts, 3)[0], 2), return_counts=True)
    asked = [c[0] | c[1] << 8 | b << 16 for c in (b"th", b"zz", b"\n\n") for b in range(256)]
    asked = context_trees.by_context(np.array(asked, np.uint64), 2)
    keys, n = grams.merged([known, (asked, np.zeros(len(asked)))])
    whole = tree_scores(spark, keys, n, 2, 1)
    assert np.allclose((10 ** whole[np.searchsorted(keys, asked)]).reshape(3, 256).sum(axis=1), 1, atol=1e-9)
    assert np.allclose(whole, tree_scores(spark, keys, n, 2, 7), atol=1e-9)


def test_merging_counts_needs_little_memory():
    """Sums over parts of made-up keys, in order or not, with few bytes held beyond parts and result."""
    rng = np.random.default_rng(2)
    parts = [(np.unique(rng.integers(0, 1 << 40, 300_000)), 1), (np.unique(rng.integers(0, 1 << 40, 200_000)), 2)]
    parts = [(k, np.full(len(k), n)) for k, n in parts] + [(np.array([7, 3, 7]), np.array([1, 1, 1]))]
    tracemalloc.start()
    keys, n = grams.merged(parts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (np.diff(keys) > 0).all() and n.sum() == sum(x.sum() for _, x in parts) and n[keys == 7] >= 2
    assert peak < 3 * (keys.nbytes + n.nbytes)


def brute_tree_score(text: bytes, training: list[bytes], depth: int) -> float:
    """Log10 probability of a text by the definition: every context's decisions, counted one by one."""
    counts: dict[tuple, list[int]] = {}
    longer: dict[tuple, set] = {}

    def path(padded: bytes, i: int, taken: str) -> list[tuple]:
        return [(padded[i - d : i], taken) for d in range(depth + 1)]

    for known in training:
        padded = b"\n" * depth + known
        for i in range(depth, len(padded)):
            bits = f"{padded[i]:08b}"
            for k in range(8):
                nodes = path(padded, i, bits[:k])
                for node, child in zip(nodes, nodes[1:] + [None], strict=True):
                    counts.setdefault(node, [0, 0])[int(bits[k])] += 1
                    longer.setdefault(node, set()).add(child)

    @cache
    def logs(node: tuple) -> tuple[float, float]:
        """Logs of a node's own probability of its decisions, and of what its longer contexts make of them."""
        a, b = counts.get(node, (0, 0))
        own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        return own, sum(block(c) for c in longer.get(node, ()) if c)

    def block(node: tuple) -> float:
        own, below = logs(node)
        return own if len(node[0]) == depth else float(np.logaddexp(own, below)) - math.log(2)

    total, padded = 0.0, b"\n" * depth + text
    for i in range(depth, len(padded)):
        bits = f"{padded[i]:08b}"
        for k in range(8):
            p = 0.0
            for node in reversed(path(padded, i, bits[:k])):
                a, b = counts.get(node, (0, 0))
                own, below = logs(node)
                weight = 1.0 if len(node[0]) == depth else 1 / (1 + math.exp(below - own))
                p = weight * (b + 0.5) / (a + b + 1) + (1 - weight) * p
            total += math.log10(p if bits[k] == "1" else 1 - p)
    return total


def test_context_tree_equals_brute_force(spark, monkeypatch):
    """Made-up texts over several blocks and parts, held-out ones with unseen words among them."""
    monkeypatch.setattr(context_trees, "BLOCK_BYTES", 400)
    rng = random.Random(8)
    texts = {i: " ".join(rng.choices(["stone", "river", "über", "hills", f"w{i}"], k=rng.randrange(12))) for i in range(40)}
    rows = context_trees.scored(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    plain = {i: grams.normalised(x.encode()) for i, x in texts.items()}
    training = [plain[r.doc_id] for r in rows if not r.held_out]
    assert len(rows) == 40 > len(training)
    for row in rows:
        wanted = brute_tree_score(plain[row.doc_id], training, context_trees.DEPTH)
        assert row.score == pytest.approx(wanted, rel=1e-5)
        assert row.bits_per_byte == pytest.approx(-wanted * math.log2(10) / len(plain[row.doc_id]), rel=1e-5)


def test_context_tree_keeps_rare_long_contexts(spark):
    """Made-up digits that five texts share are learnt from contexts of several bytes, beside 8 MB of other text."""
    digits = "".join(random.Random(3).choices("0123456789", k=300))
    texts = ["the stone river walks " * 10_000] * 38 + [digits] * 5
    found = context_trees.scored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 1)
    assert min(r.score for r in found.where("doc_id >= 38").collect()) > -0.6 * len(digits)


def test_context_tree_sees_six_bytes_back(spark):
    """In this made-up text only the sixth byte before a digit tells which digit it is."""
    text = "".join(random.Random(5).choices(["baaaaa1", "caaaaa2"], k=3000))
    row = context_trees.scored(spark.createDataFrame([(1, text)], "doc_id long, text string"), 1).first()
    assert row.score > -0.4 * 3000


def test_context_tree_scores_and_counts_words_in_one_process(docs):
    """A second Python step after the scores would double the processes of each task."""
    plan = context_trees.scored(docs)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and not re.search(r"\bMapInArrow\b", plan)


def test_context_tree_rows(docs):
    rows = {r.doc_id: r for r in context_trees.scored(docs).collect()}
    assert len(rows) == 126 and rows[202].n_tokens == 1 and rows[204].n_tokens == 3
    assert rows[202].base_score == rows[203].base_score and rows[1].score < 0


def test_language_and_quality(spark, docs):
    rows = {r.doc_id: r for r in language.predicted(docs).collect()}
    assert rows[202].lang_pred == "und" and rows[203].lang_pred == "und"
    assert sum(rows[i].lang_pred == ("en" if i % 3 else "de") for i in range(120)) >= 114
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 120, 2)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in cotraining.judged(docs, labels).collect()}
    assert sum(kept[i] == (i % 3 > 0) for i in range(120)) >= 108
    assert all(r.kept for r in cotraining.judged(docs, labels.limit(0)).collect())


def test_only_rows_with_a_wanted_key_are_set_apart(spark):
    jaccard.checkpoint_dir(spark)
    rows = spark.range(-2000, 40000).selectExpr("id", "cast(id AS string) AS _row", "if(id = 5, null, id) AS _bits")
    keys = spark.range(-2000, 40000, 20).union(spark.range(3))
    asked, others = ([r.id for r in x.collect()] for x in key_filter.split_by_keys(rows, "id", keys))
    assert sorted(asked + others) == list(range(-2000, 40000))
    assert {r.id for r in keys.collect()} <= set(asked) and len(asked) < 6000
    none, every = key_filter.split_by_keys(rows, "id", keys.limit(0))
    assert none.count() == 0 and every.columns == rows.columns and sorted(every.collect()[0].asDict()) == ["_bits", "_row", "id"]


def test_texts_are_not_shuffled_to_meet_labels(spark, docs, monkeypatch, capsys):
    """With labels too many to broadcast, the texts that teach still come from a plain scan."""
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 120, 2)], "doc_id long, quality int")
    fetched = cotraining.fetched
    monkeypatch.setattr(cotraining, "fetched", lambda rows, *rest: rows.explain() or fetched(rows, *rest))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert cotraining.fit(docs, labels)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plans = capsys.readouterr().out
    shuffles = [line for line in plans.splitlines() if "Exchange hashpartitioning" in line or "SortMergeJoin" in line]
    assert plans.count("Physical Plan") == 4 and all("hashpartitioning(doc_id" in line and "quality" in line for line in shuffles)


def test_samples_are_bounded_in_bytes_and_hold_no_row_twice(spark):
    rows = [(i, "x" * 100) for i in range(20)] * 2 + [(99, "y" * 5000), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert len(subwords.bounded_sample(docs, 50)) == 22
    few = subwords.bounded_sample(docs, 50, 1000)["text"].to_pylist()
    assert len(few) == 11 and sum(len(x or "") for x in few) == 1000


def test_large_batches_are_sent_in_short_runs():
    whole = pa.RecordBatch.from_arrays([pa.array(range(2 * jaccard.MOST_SENT + 1))], names=["n"])
    runs = list(jaccard.sent(whole))
    assert [x.num_rows for x in runs] == [jaccard.MOST_SENT, jaccard.MOST_SENT, 1]
    assert pa.Table.from_batches(runs).to_pydict() == pa.Table.from_batches([whole]).to_pydict()


def test_shingles_of_a_batch_are_those_of_each_text():
    # Made-up texts: null, blank, shorter than a shingle, odd white space, and bytes that are not UTF-8.
    texts = [None, b"", b" \t\n", b"One", b" a\x0bb  C a b c ", b"a\x1cb c\xc2\xa0d E", b"\xff A \xc3 \x00 a", b"a b c a b c a b", None]
    batch = pa.array(texts, pa.binary()).cast(pa.string(), safe=False)
    words = [(x or b"").lower().split() for x in texts]
    hashes, lengths = jaccard.word_hashes(batch)
    assert lengths.tolist() == [len(x) for x in words]
    assert hashes.tolist() == [xxhash.xxh3_64_intdigest(w) for x in words for w in x]
    for width in (1, 3, 5):
        sizes = [len({tuple(x[i : i + width]) for i in range(max(len(x) - width, 0) + 1)}) if x else 0 for x in words]
        together = jaccard.shingle_sets(hashes, lengths, width)
        assert [len(x) for x in together] == sizes
        for i, found in enumerate(together):
            assert found.tolist() == jaccard.shingle_sets(*jaccard.word_hashes(batch[i : i + 1]), width)[0].tolist()


def test_jaccard_components(docs):
    rows = {r.doc_id: r for r in jaccard.similar_texts(docs, 4, 85).collect()}
    assert [rows[i].component_id for i in (0, 200, 201)] == [0, 0, 0]
    assert all(r.component_id == r.doc_id for r in rows.values() if r.doc_id not in (200, 201))
    assert [rows[i].n_shingles for i in (202, 203, 204, 205)] == [0, 0, 1, 0]


@pytest.mark.parametrize("limit", [None, 2000])
def test_jaccard_equals_brute_force(spark, monkeypatch, limit):
    """Chains of near copies, with groups whole and cut into bands and parts."""
    if limit:
        monkeypatch.setattr(jaccard, "PART_BYTES", limit)
        monkeypatch.setattr(jaccard, "MOST_POSTINGS", 50)
    rng = random.Random(7)
    texts = []
    for i in range(12):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([30, 60, 120]))]
        for _ in range(10):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
            words = words + [f"y{rng.randrange(99)}"] * rng.randrange(3)
    sets = [{tuple(t.split()[k : k + 4]) for k in range(len(t.split()) - 3)} for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    rows = jaccard.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, 85).collect()
    assert [r.component_id for r in sorted(rows)] == component and 12 < len(set(component)) < 100


def test_only_similar_sizes_and_sketches_share_a_group(spark):
    """Long texts that each share one rare passage with the next are no candidates; near copies are, in short and long lists."""
    rng = random.Random(3)
    pieces = [[f"p{i}x{k}" for k in range(4)] for i in range(30)]
    words = [pieces[i] + [f"w{rng.randrange(500)}" for _ in range(200)] + pieces[(i + 1) % 30] for i in range(30)]
    texts = [" ".join(x) for x in words]
    for copies, i in ((3, 0), (20, 1)):
        texts += [" ".join([*words[i][:-10], f"end{k}", *words[i][-10:]]) for k in range(copies)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    jaccard.checkpoint_dir(spark)
    facts, counts = jaccard.shingle_facts(docs, 4)
    keys = {r.doc_id: r.set_key for r in facts.collect()}
    found = {frozenset(x) for x in jaccard.possible_links(docs, facts, counts, 4, 85).collect()}
    group = {keys[i]: i for i in range(30)} | {keys[i]: 0 for i in range(30, 33)} | {keys[i]: 1 for i in range(33, 53)}
    assert found and all(len({group[k] for k in link}) == 1 for link in found)
    linked = jaccard.similar_texts(docs, 4, 85).where("component_id != doc_id").collect()
    assert {r.doc_id: r.component_id for r in linked} == {i: int(i >= 33) for i in range(30, 53)}


def test_similar_texts_without_an_id_are_linked(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text), (None, text + " end"), (None, "one text alone"), (7, "some other words here")]
    found = jaccard.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (7, 7)]


def test_secrets():
    value = "q7" * 16
    text = f"é password: {value[:12]} AKIA{'Z' * 12} token=short {'ab12' * 8}"
    found = credentials.by_patterns(text)
    assert [(kind, text[a:b]) for kind, a, b, _ in found] == [
        ("assign", f"password: {value[:12]}"), ("access", f"AKIA{'Z' * 12}"), ("hex", "ab12" * 8),
    ]


def test_inferred_format_tells_keys_from_words():
    rng = random.Random(2)
    keys = ["AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOP0123456789", k=16)) for _ in range(80)]
    automaton = credentials.Automaton(keys[:60])
    least = min(map(automaton.likelihood, keys[60:]))
    assert least > automaton.likelihood("internationalisation2") + 1


def test_few_labelled_values_and_many_copies_still_teach_the_format(spark):
    """Twelve made-up keys, one of them in 700 equal texts, are enough to find another without a marker."""
    rng = random.Random(6)
    keys = ["".join(rng.choices("0123456789abcdef", k=32)) for _ in range(12)]
    rows = [(f"key {k} end",) for k in keys] + [(f"key {keys[0]} end",)] * 700
    automata = credentials.infer(spark.createDataFrame(rows, "text string"))
    asked = spark.createDataFrame([(f"see {keys[3][:15]}7a{keys[5][:12]} there",), ("see internationalisation2 there",)], "text string")
    found = {r.text: [x["kind"] for x in r.secrets] for r in credentials.scan(asked, automata).collect()}
    assert list(found.values()) == [["format"], []]


def test_grid_join_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(60, 8))
    rows = np.vstack([base, base + rng.normal(size=base.shape) * 0.15, base[:5]])
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    data += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, []), (904, [1.0, None])]
    found = {r.vec_id: r for r in grid_join.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    assert [found[i].n_links for i in range(len(rows))] == list((unit @ unit.T >= 0.9).sum(axis=1) - 1)
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(900, 905))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], COLUMNS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        bpe.encode(empty, rank_path()), mixing.mixture(empty), sharding.even_shards(empty), perplexity.judged(empty),
        context_trees.scored(empty), language.predicted(empty), cotraining.judged(empty, labels),
        jaccard.similar_texts(empty), credentials.reported(empty),
        grid_join.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ):
        assert result.count() == 0


@pytest.mark.parametrize("space", [" ", "\t", "\n", " \n"])
@pytest.mark.parametrize("end", ["", "word", "9"])
def test_bpe_takes_long_white_space_as_one_match(space, end):
    with open(rank_path(), "rb") as file:
        encoding = bpe.load_encoding(file.read())
    short = "a  b" + space * 12_000 + end
    assert np.concatenate(bpe.token_ids(encoding, short)).tolist() == encoding.encode_ordinary(short)
    text = "a" + space * 2_000_000 + end
    assert encoding.decode_bytes(np.concatenate(bpe.token_ids(encoding, text)).tolist()) == text.encode()


def test_vectors_of_every_length_are_joined(spark):
    rng = np.random.default_rng(1)
    data = []
    for size in (3, 8, 6):
        base = rng.normal(size=size)
        data += [(len(data) + k, [float(x) for x in base * (k + 1) + 0.01 * k]) for k in range(2)]
    found = grid_join.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(i, 1, i - i % 2) for i in range(6)]


def test_blocks_of_vectors_meet_without_a_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(grid_join, "BLOCK", 16)
    grid_join.checkpoint_dir(spark)
    rng = np.random.default_rng(4)
    rows = [(i, 1, rng.normal(size=3).tolist()) for i in range(400)]
    vectors = spark.createDataFrame(rows, "rep long, copies long, embedding array<double>")
    pairs = grid_join.close_blocks(grid_join.grid_blocks(vectors, 3, 0.45).checkpoint(), 3)
    pairs.explain()
    assert "Exchange" not in capsys.readouterr().out
    units = np.array([x / np.linalg.norm(x) for _, _, x in rows])
    near = {(i, j) for i, j in np.argwhere(units @ units.T >= 0.9).tolist() if i < j}
    met = {tuple(sorted((i, j))) for r in pairs.collect() for i in r.left.reps for j in r.right.reps}
    assert near and near <= met
