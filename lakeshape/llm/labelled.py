"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket(doc_id: Column | str, buckets: int) -> Column:
    """Remainder of the CRC-32 of the id's decimals: a split that never changes."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % buckets


def sample_labels(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``per_class`` documents labelled 0 and as many labelled 1,
    chosen by a hash of the id. Other labels, null ids and ids with both labels are left out."""
    rows = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id")
    rows = rows.agg(F.min(label).alias("label"), F.max(label).alias("other")).filter("label = other").drop("other")
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [rows.filter(F.col("label") == value).orderBy(*order).limit(per_class) for value in (0, 1)]
    return chosen[0].unionByName(chosen[1])


def sample_documents(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_bytes: int = 50_000) -> DataFrame:
    """``text`` and ``label`` of the sampled labels' documents. Texts over ``max_bytes`` are passed over,
    so that the sample stays within ``2 * per_class * max_bytes``; repeated rows count once."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.filter(F.col("text").isNotNull() & (F.octet_length("text") <= max_bytes))
    chosen = sample_labels(labels, label, per_class)
    found = texts.join(F.broadcast(chosen), "doc_id")  # two classes of ``per_class`` ids at most
    return found.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label")).orderBy("doc_id").drop("doc_id")


def best_cut(raw: np.ndarray, labels: np.ndarray, false_weight: float = 1.0) -> float:
    """Middle of the widest gap among the cuts with the smallest sum of both error rates, where wrongly marking a 0 weighs ``false_weight``."""
    if len(set(labels.tolist())) < 2:
        return 0.0
    order = np.argsort(raw, kind="stable")
    values, marks = raw[order], labels[order]
    missed = np.cumsum(marks) / marks.sum()
    false = 1 - np.cumsum(1 - marks) / (1 - marks).sum()
    errors = (missed + false_weight * false)[:-1] + (np.diff(values) <= 0)
    cuts = np.flatnonzero(errors <= errors.min() + 1e-12)
    k = cuts[np.argmax(values[cuts + 1] - values[cuts])]
    return float((values[k] + values[k + 1]) / 2)
