"""Language identification with averaged hashed subword embeddings and a linear softmax.

The model learns from a bounded sample of labelled texts.  A fifth of the sample
sets the temperature that calibrates the probabilities, and the lowest
probability at which at most ``most_errors`` of the accepted texts are wrong.

Defined cases: a text that is null or has no letter is ``und`` with score 0 and is
not accepted; without labelled texts every document is ``und``; equal texts get
equal results.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import id_remainder, text_bytes, with_columns
from adlens.llm.subwords import bag_logits, bounded_sample, held_out, softmax, subword_bags, text_logits, train

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
MOST_SAMPLED = 3000


def fit(labelled: DataFrame, most_errors: float = 0.01) -> tuple | None:
    """(languages, logits per feature, bias, temperature, lowest accepted score)."""
    sample = bounded_sample(labelled.where("lang is not null and text is not null"), MOST_SAMPLED)
    if not len(sample):
        return None
    texts = [x.encode() for x in sample["text"].to_pylist()]
    names, labels = np.unique(np.array(sample["lang"].to_pylist(), dtype=object), return_inverse=True)
    bags, held = subword_bags(texts), held_out(len(texts), 5)
    table, bias = train([b for b, h in zip(bags, held, strict=True) if not h], labels[~held], len(names))
    if not held.any():
        return list(names), table, bias, 1.0, 0.0
    logits, truth = bag_logits([b for b, h in zip(bags, held, strict=True) if h], (table, bias)), labels[held]

    def loss(t: float) -> float:
        return -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    best = softmax(logits / temperature)
    order = np.argsort(-best.max(axis=1))
    wrong = np.cumsum(best.argmax(axis=1)[order] != truth[order]) / np.arange(1, len(order) + 1)
    fine = np.flatnonzero(wrong <= most_errors)
    lowest = float(best.max(axis=1)[order[fine[-1]]]) if len(fine) else 1.0
    return list(names), table, bias, temperature, lowest


def identify(docs: DataFrame, model: tuple | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its calibrated probability ``score``, and ``accepted``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        found = shared.value

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = text_bytes(batch, text)
            known = [bool(found) and bool(LETTER.search(x.decode("utf-8", "replace"))) for x in texts]
            if not any(known):
                n = len(texts)
                return [pa.array([UNKNOWN] * n), pa.array([0.0] * n), pa.array([False] * n)]
            names, table, bias, temperature, lowest = found
            p = softmax(text_logits(texts, (table, bias)) / temperature)
            score = np.where(known, p.max(axis=1), 0.0)
            names = [names[i] if k else UNKNOWN for i, k in zip(p.argmax(axis=1), known, strict=True)]
            return [pa.array(names), pa.array(score), pa.array((score >= lowest) & known)]

        return compute

    return with_columns(docs, text, "lang_pred string, score double, accepted boolean", prepare)


def predicted(docs: DataFrame, modulus: int = 4, held_out: int = 2) -> DataFrame:
    """Every document's language; those whose id has the remainder ``held_out`` teach nothing."""
    rows = docs.withColumn("held_out", id_remainder("doc_id", modulus) == held_out)
    model = fit(rows.where(~F.col("held_out")).select("doc_id", "lang", "text"))
    return identify(rows.select("doc_id", "held_out", "text"), model).drop("text")
