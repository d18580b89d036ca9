"""A naive-Bayes support vector machine for document quality.

Each text becomes a set of n-gram indicators: words, word pairs, and runs of up
to four word *shapes* (``THE!!`` and ``IN!!`` share one shape), hashed into a
fixed number of slots. Indicators are scaled by the log of the ratio between
their shares in good and in poor documents; a linear hinge-loss model is then fitted on the
scaled indicators by dual coordinate descent, and a sigmoid fitted on rows kept
apart turns its margins into probabilities.

NULL and empty texts have no n-grams and get the score of the offset alone.
With no labelled rows, or only one class, every score is the share of label 1
(0.5 without rows). Copies of a document score alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.batches import map_batches
from ticketflow.llm.labelled import fit_sigmoid, in_fixed_order, labelled_sample, probability
from ticketflow.llm.words import (buffer_of, distinct, hash_runs, hash_strings, mix, slices, split_words, strings_from,
                                  whole_runs)

SLOT_BITS = 20
MAX_TRAINING_ROWS = 10_000

_KIND = np.arange(256, dtype=np.uint8)
_KIND[48:58] = ord("0")
_KIND[65:91] = ord("A")
_KIND[97:123] = ord("a")
_KIND[128:] = ord("a")


def _shapes(words: pa.StringArray) -> np.ndarray:
    """A hash of each word's shape: its kinds of characters, with runs of one kind shortened to one."""
    data, at = buffer_of(words)
    kinds = _KIND[data]
    new = np.ones(len(kinds), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[at[:-1]] = True
    ends = np.concatenate([[0], np.cumsum(new)])[at]
    return hash_strings(strings_from(kinds[new], np.diff(ends)))


def ngram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of every distinct n-gram of each text, ordered by row."""
    words = split_words(texts)
    if len(words.values) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    coded = words.values.dictionary_encode()
    ids = coded.indices.to_numpy()
    hashes = hash_strings(coded.dictionary)[ids]
    shapes = _shapes(coded.dictionary)[ids]
    rows = words.rows
    again = np.zeros(len(ids), bool)
    again[1:] = (ids[1:] == ids[:-1]) & (rows[1:] == rows[:-1])
    shapes[again] = 1
    found = [(rows, hashes)]
    for values, width in ((hashes, 2), (shapes, 2), (shapes, 4)):
        whole = whole_runs(words, width)
        found.append((rows[: len(whole)][whole], hash_runs(values ^ np.uint64(width * 977), width)[whole]))
    keys = [(r.astype(np.int64) << SLOT_BITS) | (mix(h) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for r, h in found]
    keys = distinct(np.concatenate(keys))
    return keys >> SLOT_BITS, keys & (2**SLOT_BITS - 1)


def log_count_ratios(slots: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The log ratio of each slot's share among documents of label 1 to its share among the others."""
    counts = np.ones((2, 2**SLOT_BITS))
    for own, label in zip(slots, labels):
        counts[label, own] += 1
    totals = np.bincount(labels, minlength=2) + 2
    return np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])


def descend(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, cost: float, rounds: int) -> np.ndarray:
    """Weights of a linear model with hinge loss, by dual coordinate descent over (places, values) rows."""
    weights, alpha = np.zeros(size), np.zeros(len(rows))
    squares = np.array([v @ v for _, v in rows])
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            places, values = rows[i]
            if squares[i] == 0:
                continue
            slope = signs[i] * (weights[places] @ values) - 1
            new = min(max(alpha[i] - slope / squares[i], 0.0), cost)
            if new != alpha[i]:
                weights[places] += (new - alpha[i]) * signs[i] * values
                alpha[i] = new
    return weights


def fit(texts: pa.Array, labels: np.ndarray, cost: float = 1.0, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Weight and squared scale of each slot; the last two weights are the sigmoid's slope and offset."""
    size = 2**SLOT_BITS
    if len(labels) == 0 or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return np.append(np.zeros(size), [1.0, np.log(share / (1 - share))]), np.zeros(size)
    rows, found = ngram_slots(texts)
    slots = np.split(found, np.searchsorted(rows, np.arange(1, len(labels))))
    apart = np.arange(len(labels)) % 5 == 0
    if len(set(labels[~apart])) < 2:
        apart[:] = False
    use = np.flatnonzero(~apart)
    ratios = log_count_ratios([slots[i] for i in use], labels[use])
    scaled = lambda i: (slots[i], ratios[slots[i]] / (np.linalg.norm(ratios[slots[i]]) or 1.0))
    weights = descend([scaled(i) for i in use], 2.0 * labels[use] - 1, size, cost, rounds)
    check = np.flatnonzero(apart) if apart.any() else use
    margins = np.array([weights[p] @ v for p, v in map(scaled, check)])
    return np.append(weights * ratios, fit_sigmoid(margins, labels[check])), ratios**2


def scores(texts: pa.Array, weights: np.ndarray, squares: np.ndarray) -> np.ndarray:
    rows, slots = ngram_slots(texts)
    total, norm = (np.bincount(rows, table[slots], minlength=len(texts)) for table in (weights, squares))
    return probability(total / np.sqrt(np.where(norm > 0, norm, 1)), *weights[-2:])


def train(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model on ``text, label`` rows, a bounded number of them, in one task and in an order of their own."""

    def run(batches):
        parts = pa.Table.from_batches(list(batches), pa.schema([("text", pa.string()), ("label", pa.int32())]))
        model = fit(parts["text"].combine_chunks(), parts["label"].to_numpy().astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([m.astype("<f4").tobytes()]) for m in model], ["weights", "squares"])

    row = map_batches(in_fixed_order(sample), run, "weights binary, squares binary").first()
    return (np.frombuffer(row["weights"], "<f4"), np.frombuffer(row["squares"], "<f4")) if row else fit(
        pa.array([], pa.string()), np.zeros(0, np.int64))


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    usable: Column | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 likelier) of every document.

    ``usable`` says which label rows may be learned from; at most
    ``max_training_rows`` of them are.
    """
    model = documents.sparkSession.sparkContext.broadcast(
        train(labelled_sample(documents, labels, label, max_training_rows, usable))
    )

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores(part.column("text"), *model.value))], ["doc_id", "score"]
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), run, f"doc_id {kind}, score double")
