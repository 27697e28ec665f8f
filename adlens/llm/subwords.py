"""Linear softmax over averaged hashed embeddings, trained with numpy on a bounded sample.

A bag is a set of feature numbers with weights that sum to 1.  Training learns an
embedding for each feature and a softmax over their weighted mean.  Both are
linear, so a fitted model is one table of logits per feature, and a text's logits
are the mean of the rows of its byte n-grams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.grams import normalised, packed

ORDER = 3
BITS = 16
MOST_BYTES = 64 << 20
Bag = tuple[np.ndarray, np.ndarray]


def fetched(rows: DataFrame, chosen: pa.Table, most_bytes: int = MOST_BYTES) -> pa.Table:
    """The ``rows`` (with their ``key``) that ``chosen`` (key, size) names, one each, in the order of their keys.

    Rows come in the order of ``chosen`` as long as their texts fit into ``most_bytes`` together; one that doesn't
    fit is passed over.
    """
    held, keys = 0, []
    for key, size in zip(chosen["key"].to_pylist(), chosen["size"].to_pylist(), strict=True):
        if held + (size or 0) <= most_bytes:
            held += size or 0
            keys.append(key)
    wanted = rows.sparkSession.createDataFrame(pa.table({"key": pa.array(keys, pa.int64())}))
    return rows.join(F.broadcast(wanted), "key", "left_semi").dropDuplicates(["key"]).toArrow().sort_by("key")


def bounded_sample(rows: DataFrame, most: int, most_bytes: int = MOST_BYTES) -> pa.Table:
    """At most ``most`` distinct rows with ``most_bytes`` of text, chosen by a hash of the whole row."""
    keyed = rows.withColumn("key", F.xxhash64(F.lit(5), *rows.columns))
    sizes = keyed.select("key", F.octet_length("text").alias("size")).distinct()
    return fetched(keyed, sizes.orderBy("key").limit(most).toArrow(), most_bytes)


def held_out(size: int, parts: int) -> np.ndarray:
    """A seeded choice of one in ``parts`` of ``size`` rows, whatever their order."""
    return np.random.default_rng(11).permutation(size) % parts == parts - 1


def subword_places(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The feature number of every byte n-gram of the normalised texts, and where each text's begin."""
    grams, starts = packed([normalised(x) for x in texts], ORDER)
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS), starts


def subword_bags(texts: list[bytes]) -> list[Bag]:
    bags = []
    for text in texts:
        features, counts = np.unique(subword_places([text])[0], return_counts=True)
        bags.append((features.astype(np.int64), counts / counts.sum()))
    return bags


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    bags: list[Bag], labels: np.ndarray, classes: int, features: int = 1 << BITS, size: int = 8, rate: float = 0.3
) -> tuple[np.ndarray, np.ndarray]:
    """(logits per feature, bias) by stochastic gradient descent over the bags in seeded order."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.1, (features, size))
    weights, bias = rng.normal(0, 0.3, (size, classes)), np.zeros(classes)
    epochs = max(6, 6000 // len(bags))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(bags)):
            places, shares = bags[i]
            mean = shares @ vectors[places]
            error = -softmax(mean @ weights + bias)
            error[labels[i]] += 1
            pull = weights @ error
            # Bounded weights keep a step on few features from overshooting.
            weights = np.clip(weights + step * 0.5 * np.outer(mean, error), -0.7, 0.7)
            bias += step * 0.02 * error
            # The shares are small, so a feature's own step is scaled by how many there are.
            vectors[places] += step * min(len(places), 50) * shares[:, None] * pull
    return (vectors @ weights).astype(np.float32), bias


def bag_logits(bags: list[Bag], model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    table, bias = model
    return np.array([shares @ table[places] for places, shares in bags]).reshape(len(bags), len(bias)) + bias


def text_logits(texts: list[bytes], model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The logits of whole texts."""
    table, bias = model
    places, starts = subword_places(texts)
    sizes = np.diff(np.append(starts, len(places)))
    sums = [np.add.reduceat(column[places], starts, dtype=np.float64) for column in np.ascontiguousarray(table.T)]
    return np.stack(sums, axis=1) / sizes[:, None] + bias
