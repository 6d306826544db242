"""Bounded samples of labelled documents, and which documents are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document by the checksum of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def class_sample(labels: DataFrame, label: str, per_class: int, seed: int = 1) -> DataFrame:
    """About ``per_class`` ids (``doc_id``, ``label``) of each class, all if fewer.

    Ids are chosen by their hash, so reruns choose the same ones.
    """
    labels = labels.select("doc_id", label).where(F.col(label).isNotNull())
    counts = labels.groupBy(F.col(label).alias("sampled_label")).count()
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (labels.join(F.broadcast(counts), F.col(label) == F.col("sampled_label"))
            .where(chance * F.col("count") < per_class).select("doc_id", label))


def sampled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, seed: int = 1) -> DataFrame:
    """Non-null texts of a class sample, as ``doc_id``, ``text`` and ``label``.

    The ids are chosen before their texts are looked up, so what is sent to
    all tasks is bounded by ``per_class`` and the number of classes.
    """
    chosen = class_sample(labels, label, per_class, seed)
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
