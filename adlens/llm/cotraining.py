"""Quality classifier by co-training of two views (Blum and Mitchell, 1998).

One classifier sees the text's content, the other the document's metadata: its
source, language and length.  Both start from labelled documents.  In every round
each classifier scores all unlabelled documents with Spark and labels those that it
is surest of, as many of each class as the labels' proportions give; these teach the other one.  At the
end each view is calibrated on labelled documents that it never saw, and the sum
of the calibrated evidence scores all documents.

The models learn from at most ``MOST_LABELLED`` labelled documents and ``MOST_TAUGHT`` new ones
(or a tenth of the others, if that is less) per view and round, whose texts are bounded in bytes too (see ``subwords``).

Defined cases: a null or empty text counts as an empty one; null metadata is a
value of its own; without labels of both classes every document is kept with
score 1; equal rows get equal scores.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import text_bytes, with_columns
from adlens.llm.subwords import Bag, bag_logits, fetched, held_out, subword_bags, text_logits, train
from adlens.sources.storage import checkpoint_dir

MOST_LABELLED = 3000
MOST_TAUGHT = 200
METADATA_FEATURES = 1 << 12


def metadata_bag(source: str | None, lang: str | None, length: int) -> Bag:
    values = f"source={source}", f"lang={lang}", f"length={length.bit_length()}"
    places = np.array([zlib.crc32(v.encode()) % METADATA_FEATURES for v in values])
    return places, np.full(len(places), 1 / len(places))


def margins(bags: list[Bag], model: tuple) -> np.ndarray:
    """Log odds of good quality."""
    logits = bag_logits(bags, model)
    return logits[:, 1] - logits[:, 0]


def calibration(margin: np.ndarray, good: np.ndarray, steps: int = 500) -> tuple[float, float]:
    """(scale, shift) of a logistic fit, with a weak pull to scale 0."""
    spread = margin.std() or 1.0
    x, a, b = margin / spread, 0.0, 0.0
    for _ in range(steps):
        error = good - 1 / (1 + np.exp(-(a * x + b)))
        a, b = a + 0.5 * ((error * x).mean() - 0.001 * a), b + 0.5 * error.mean()
    return a / spread, b


def view_margins(batch: pa.RecordBatch, texts: list[bytes], models: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Both views' log odds of good quality."""
    facts = zip(batch.column("source").to_pylist(), batch.column("lang").to_pylist(), texts, strict=True)
    content = text_logits(texts, models[0])
    return content[:, 1] - content[:, 0], margins([metadata_bag(s, lang, len(x)) for s, lang, x in facts], models[1])


def bags_of(rows: pa.Table) -> tuple[list[Bag], list[Bag]]:
    """Both views' features."""
    texts = [(x or "").encode() for x in rows["text"].to_pylist()]
    facts = zip(rows["source"].to_pylist(), rows["lang"].to_pylist(), texts, strict=True)
    return subword_bags(texts), [metadata_bag(s, lang, len(x)) for s, lang, x in facts]


def labelled_sample(docs: DataFrame, labels: DataFrame) -> pa.Table:
    """At most ``MOST_LABELLED`` documents with their quality, chosen by a hash of the whole row.

    Labels meet ids, hashes and sizes; only the chosen documents' texts are read again.
    """
    kind = labels.schema["quality"].dataType
    keys = [F.xxhash64(F.lit(5), *docs.columns, F.lit(q).cast(kind)).alias(f"key{q}") for q in (0, 1)]
    narrow = docs.select("doc_id", F.octet_length("text").alias("size"), *keys).join(labels, "doc_id")
    key = F.when(F.col("quality") == 0, F.col("key0")).otherwise(F.col("key1"))
    found = narrow.select(key.alias("key"), "size", "doc_id", "quality").distinct().orderBy("key").limit(MOST_LABELLED).checkpoint()
    rows = docs.join(F.broadcast(found.select("doc_id", "quality").distinct()), "doc_id")
    return fetched(rows.withColumn("key", F.xxhash64(F.lit(5), *rows.columns)), found.select("key", "size").toArrow())


def surest(pool: DataFrame, labels: DataFrame, models: list[tuple], taught: list[int], bad: int, good: int) -> pa.Table:
    """(key, size, view, label) of the documents without a label that each view is surest of, copies counted once."""
    shared = pool.sparkSession.sparkContext.broadcast(models)

    def prepare():
        return lambda batch: [pa.array(x) for x in view_margins(batch, text_bytes(batch, "text"), shared.value)]

    sizes = pool.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)))
    scored = with_columns(sizes, "text", "m0 double, m1 double", prepare, drop=("text", "source", "lang"))
    # Scores are few bytes, so they meet the labels instead of the texts.
    scored = scored.join(labels, "doc_id", "left_anti").groupBy("key").agg(*[F.first(c).alias(c) for c in ("size", "m0", "m1")])
    scored = scored.where(~F.col("key").isin(taught)).checkpoint()
    found = [
        scored.orderBy(order, "key").limit(most).select("key", "size", F.lit(view).alias("view"), F.lit(label).alias("label"))
        for view in (0, 1)
        for label, most, order in ((0, bad, F.asc(f"m{view}")), (1, good, F.desc(f"m{view}")))
    ]
    return reduce(DataFrame.unionByName, found).toArrow()


def fit(docs: DataFrame, labels: DataFrame, rounds: int = 3, share: float = 0.1) -> tuple | None:
    """Both views' models with their calibrations, and the log odds of the labels.

    ``labels`` (doc_id, quality) name the good (1) and bad (0) ones of ``docs`` (doc_id, text, source, lang).
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", "source", "lang")
    judged_before = labels.where("quality in (0, 1)").select("doc_id", "quality")
    known = labelled_sample(docs, judged_before)
    good = np.array(known["quality"].to_pylist(), dtype=int)
    held = held_out(len(good), 3)
    if len(set(good[held])) < 2 or len(set(good[~held])) < 2:
        return None
    views = bags_of(known)
    pool = docs.withColumn("key", F.xxhash64("text", "source", "lang"))
    sizes = {}, {"features": METADATA_FEATURES}
    seen = [[view[i] for i in np.flatnonzero(~held)] for view in views]
    labels, taught = [list(good[~held]), list(good[~held])], []
    new_ones = min(MOST_TAUGHT, int(share * docs.join(judged_before, "doc_id", "left_anti").count()))
    bad = round(new_ones * (1 - good.mean()))
    for turn in range(rounds + 1):
        models = [train(seen[v], np.array(labels[v]), 2, **sizes[v]) for v in (0, 1)]
        if turn == rounds or not new_ones:
            break
        chosen = surest(pool, judged_before, models, taught, bad, new_ones - bad)
        rows = fetched(pool.drop("doc_id"), chosen)
        place = {key: i for i, key in enumerate(rows["key"].to_pylist())}
        bags = bags_of(rows)
        for key, v, label in zip(*(chosen[c].to_pylist() for c in ("key", "view", "label")), strict=True):
            # A document teaches once, by the view that named it first.
            if key in place:
                seen[1 - v].append(bags[1 - v][place.pop(key)])
                labels[1 - v].append(label)
                taught.append(key)
    scales = [calibration(margins([views[v][i] for i in np.flatnonzero(held)], models[v]), good[held]) for v in (0, 1)]
    return models, scales, float(np.log(good.mean() / (1 - good.mean())))


def classify(docs: DataFrame, model: tuple | None, text: str = "text") -> DataFrame:
    """``docs`` with ``quality_score``, the probability of good quality, and ``kept`` from 1/2 on."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        found = shared.value

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            if not found:
                return [pa.array([1.0] * batch.num_rows), pa.array([True] * batch.num_rows)]
            models, scales, prior = found
            views = view_margins(batch, text_bytes(batch, text), models)
            evidence = sum(a * margin + b for margin, (a, b) in zip(views, scales, strict=True)) - prior
            score = 1 / (1 + np.exp(-np.clip(evidence, -500, 500)))
            return [pa.array(score), pa.array(score >= 0.5)]

        return compute

    return with_columns(docs, text, "quality_score double, kept boolean", prepare)


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with score and verdict, after training on the documents that ``labels`` knows."""
    return classify(docs, fit(docs, labels))
