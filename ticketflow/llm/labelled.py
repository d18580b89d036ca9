"""Bounded samples of labelled documents for fitting classifiers, and probability scaling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, max_rows: int, where: Column | None = None
) -> DataFrame:
    """``doc_id, text, label`` of at most ``max_rows`` labelled documents, spread evenly by a hash of the id.

    ``where`` limits the label rows that may be used. Only the chosen ids, a
    bounded number, are broadcast to the documents. A document labelled twice
    appears once, with its larger label; NULL labels and ids are left out.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if where is not None:
        chosen = chosen.where(where)
    chosen = (
        chosen.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_rows)
        .groupBy("labelled_id")
        .agg(F.max("label").alias("label"))
    )
    texts = documents.select("doc_id", "text")
    return texts.join(F.broadcast(chosen), texts["doc_id"] == chosen["labelled_id"]).select("doc_id", "text", "label")


def in_fixed_order(sample: DataFrame) -> DataFrame:
    """``text, label`` of a bounded sample in one partition, sorted by what they hold, so that every fit gives one model."""
    return sample.select("text", "label").repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities of label 1 (the slope is never negative).

    Labels are softened by the counts of both classes, so that a clean split keeps finite values.
    """
    if len(margins) == 0:
        return 1.0, 0.0
    positive, total = labels.sum(), len(labels)
    aim = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (total - positive + 2))
    spread = margins.std() or 1.0
    x = np.stack([margins / spread, np.ones(total)])
    at = np.array([1.0, np.log((positive + 1) / (total - positive + 1))])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        curve = (x * (p * (1 - p))) @ x.T + 1e-6 * np.eye(2) * total
        at = at - np.clip(np.linalg.solve(curve, x @ (p - aim)), -2, 2)
    return max(float(at[0]) / spread, 0.0), float(at[1])


def probability(margins: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
