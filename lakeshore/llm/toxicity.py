"""Toxicity of a text, learned from toxic examples and unlabelled text.

No text is ever confirmed as harmless.  The unlabelled texts hold a known
share of toxic ones, the class prior; the risk of calling unlabelled text
toxic is corrected by that share, and the corrected part is kept from
falling below zero (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.language import Letters, stretches
from lakeshore.llm.samples import fold, sampled_texts
from lakeshore.llm.words import BASE, among, mix, slices, spot
from lakeshore.shipping import ship_by_value
from lakeshore.sources.tables import read_table

#: Toxic examples, and unlabelled texts, that the model is fitted on, about.
TOXIC_DOCS = 2000
UNLABELLED_DOCS = 4000
GRAM = 5
FEATURES = 500
#: Standard errors by which a feature must be more frequent in toxic texts.
LEAST_EXCESS = 5
STEPS = 300
RATE = 0.05
DECAY = 1e-4


class Model(NamedTuple):
    """Weights of words and character n-grams, by sorted hash."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and hashes of the words and n-grams of all texts, with repeats."""
    for rows, starts, text in stretches(texts):
        found = Letters(text)
        own = rows[np.searchsorted(starts, found.starts - 1, "right") - 1]
        grams, word = found.grams(np.arange(len(own)), GRAM)
        yield np.concatenate([own, own[word]]), np.concatenate([found.words(), grams])


def distinct(texts: list[str | None]) -> np.ndarray:
    """Features of all texts, once for each text that has them."""
    parts = [np.zeros((2, 0), np.uint64)]
    for own, keys in features(texts):
        pair = mix(keys + own.astype(np.uint64) * np.uint64(BASE))
        parts.append(np.stack([pair, keys])[:, np.unique(pair, return_index=True)[1]])
    pair, keys = np.concatenate(parts, axis=1)
    return keys[np.unique(pair, return_index=True)[1]]


def telling(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """Features whose share of toxic texts most clearly exceeds that of others."""
    keys, counts = np.unique(toxic, return_counts=True)
    keys, counts = keys[counts > 2], counts[counts > 2]
    seen, times = np.unique(other, return_counts=True)
    place = np.minimum(np.searchsorted(seen, keys), max(len(seen) - 1, 0))
    rest = np.where(seen[place] == keys, times[place], 0) if len(seen) else np.zeros(len(keys))
    share = (counts + rest) / (n_toxic + n_other)
    excess = (counts / n_toxic - rest / n_other) / np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_other) + 1e-12)
    best = np.argsort(-excess, kind="stable")[:FEATURES]
    return np.sort(keys[best[excess[best] > LEAST_EXCESS]])


def presence(texts: list[str | None], keys: np.ndarray) -> np.ndarray:
    table, there = np.zeros((len(texts), len(keys)), np.float32), spot(keys)
    for own, hashes in features(texts):
        at, place = among(hashes, keys, there)
        table[own[at], place] = 1
    return table


def train(toxic: list[str], unlabelled: list[str], prior: float) -> Model:
    """Fit logistic weights to the non-negative risk.

    ``prior`` is the share of toxic texts among the unlabelled.  Without
    toxic examples every text scores the prior.
    """
    none = Model(np.zeros(1, np.uint64), np.zeros(1), float(np.log((prior + 1e-6) / (1 - prior + 1e-6))))
    if not toxic or not unlabelled:
        return none
    keys = telling(distinct(toxic), distinct(unlabelled), len(toxic), len(unlabelled))
    if not len(keys):
        return none
    marked, open_ = presence(toxic, keys), presence(unlabelled, keys)
    weights = np.zeros(len(keys) + 1, np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    chance = lambda table: 1 / (1 + np.exp(-(table @ weights[:-1] + weights[-1])))
    slope = lambda table, error: np.append(error @ table, error.sum()) / np.float32(len(table))
    for step in range(1, STEPS + 1):
        p, u = chance(marked), chance(open_)
        # Logistic loss of calling a text harmless, for the unlabelled less
        # the share of it that toxic texts account for.
        harmless = -np.log(1 - u + 1e-9).mean() + prior * np.log(1 - p + 1e-9).mean()
        corrected = slope(open_, u) - prior * slope(marked, p)
        move = prior * slope(marked, p - 1) + corrected if harmless >= 0 else -corrected
        move[:-1] += DECAY * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * move, 0.999 * square + 0.001 * move ** 2
        weights -= (RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return Model(keys, weights[:-1].astype(np.float64), float(weights[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the toxic rows of ``labels`` and a sample of all ``docs``.

    The labels' share of toxic rows is the class prior.
    """
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = sampled_texts(docs, labels.where("toxic = 1"), "toxic", TOXIC_DOCS)
    unlabelled = sampled_texts(docs, docs.withColumn("kind", F.lit(0)), "kind", UNLABELLED_DOCS, seed=2)
    toxic, unlabelled = ([row.text for row in part.orderBy("doc_id").select("text").collect()] for part in (toxic, unlabelled))
    return train(toxic, unlabelled, prior)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (score >= 0.5) of every text.

    A feature counts once however often it occurs.  A null text is scored as
    an empty one.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        there = spot(model.keys)
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            found = [np.zeros(0, np.int64)]
            for own, hashes in features(texts):
                at, place = among(hashes, model.keys, there)
                found.append(np.unique(own[at] * len(model.keys) + place))
            own, place = np.divmod(np.unique(np.concatenate(found)), len(model.keys))
            total = np.bincount(own, model.weights[place], minlength=len(texts)) + model.bias
            chances = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chances), pa.array((chances >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = learn_toxicity(docs.where(fold(F.col("doc_id"), 5) != 0), labels.where(fold(F.col("doc_id"), 5) != 0))
    return score_toxicity(docs, model).select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")


ship_by_value(__name__)
