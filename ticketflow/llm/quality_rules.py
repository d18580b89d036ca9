"""Quality rules over document statistics: fixed limits, then gradient-boosted trees.

Statistics of a text count its words, symbols, repeated lines and repeated
five-word windows. A document fails outright with fewer than 10 words, or when
over a fifth of its words lie in repeated windows. The others are judged by
boosted regression trees on the statistics' ratios, fitted to labelled documents
and flattened into arrays of nodes, so that a batch of documents walks all trees
at once. Chosen ratios may only lower the verdict as they grow: more symbols,
repeated lines or repeated words never make a document better.

NULL and empty texts have no words and fail. Without labels of both classes only
the fixed limits decide. Copies of a document are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticketflow.llm.batches import map_batches
from ticketflow.llm.labelled import labelled_sample
from ticketflow.llm.words import (buffer_of, distinct, hash_runs, hash_words, plain_strings, slices, split_words,
                                  strings_from, whole_runs)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MAX_TRAINING_ROWS = 10_000
WINDOW = 5

# A document is kept when the trees give it at least this probability of being good.
KEEP_FROM = 0.3

# Ratios that may only lower the verdict as they grow (-1), or act freely (0).
RATIOS = {
    "log_words": 0, "mean_word_length": 0, "symbols_per_word": -1, "dup_lines_per_line": -1, "repeated_share": -1,
    "capital_share": -1, "marked_word_share": -1, "repeated_next_share": -1, "distinct_share": 0,
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_row(rows: np.ndarray, flags: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(rows[flags], minlength=size)


def repeated_lines(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """For each text its lines that hold a word, and how many of them equal an earlier line of the text."""
    data, at = buffer_of(texts)
    ends = np.union1d(np.flatnonzero(data == 10) + 1, at[1:][np.diff(at) > 0])
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    # A line's own newline is left out, so that the last line of a text can equal an earlier one.
    newline = data[ends - 1] == 10 if len(ends) else np.zeros(0, bool)
    keep = np.ones(len(data), bool)
    keep[ends[newline] - 1] = False
    lines = strings_from(data[keep], ends - starts - newline)
    rows = np.searchsorted(at, starts, side="right") - 1
    worded = split_words(lines).counts > 0
    rows = rows[worded]
    coded = lines.filter(pa.array(worded)).dictionary_encode()
    keys = distinct((rows.astype(np.int64) << 32) | coded.indices.to_numpy())
    total = np.bincount(rows, minlength=len(texts))
    return total, total - np.bincount(keys >> 32, minlength=len(texts))


def statistics(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text the counts named in ``COUNTS`` and the ratios named in ``RATIOS``."""
    texts = plain_strings(column)
    size = len(texts)
    words = split_words(texts)
    rows, n_words = words.rows, words.counts
    data, at = buffer_of(texts)
    upto = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
    n_symbols, capitals = upto(_SYMBOL[data]), upto((data >= 65) & (data <= 90))
    inner, word_at = buffer_of(words.values)
    characters = np.diff(np.concatenate([[0], np.cumsum((inner & 0xC0) != 0x80)])[word_at[words.firsts]])
    hashes = hash_words(words)
    whole = np.flatnonzero(whole_runs(words, WINDOW))
    # A window repeats when another one of the same text is equal.
    keys = hash_runs(hashes, WINDOW)[whole] ^ (rows[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(hashes) + WINDOW + 1, np.int64)
    np.add.at(edge, whole[twice], 1)
    np.add.at(edge, whole[twice] + WINDOW, -1)
    n_repeat = _per_row(rows, np.cumsum(edge)[: len(hashes)] > 0, size)
    lines, n_dup = repeated_lines(texts)
    marked = _SYMBOL[inner[word_at[1:] - 1]] | (inner[word_at[1:] - 1] == 33) if len(inner) else np.zeros(0, bool)
    following = np.zeros(len(hashes), bool)
    following[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    different = np.bincount((distinct((rows.astype(np.int64) << 40) | (hashes >> np.uint64(24)).astype(np.int64)) >> 40),
                            minlength=size)
    some = np.maximum(n_words, 1)
    counts = np.stack([n_words, characters, n_symbols, n_dup, n_repeat], axis=1)
    ratios = np.stack([
        np.log1p(n_words), characters / some, n_symbols / some, n_dup / np.maximum(lines, 1), n_repeat / some,
        capitals / np.maximum(characters, 1), _per_row(rows, marked, size) / some, _per_row(rows, following, size) / some,
        different / some], axis=1)
    return counts, ratios


@dataclass
class Trees:
    """Boosted trees of one depth as arrays: node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray  # tree x inner node
    limits: np.ndarray  # tree x inner node; greater values go right
    values: np.ndarray  # tree x leaf
    start: float

    def probabilities(self, ratios: np.ndarray) -> np.ndarray:
        total = np.full(len(ratios), self.start)
        every = np.arange(len(ratios))
        for features, limits, values in zip(self.features, self.limits, self.values):
            node = np.zeros(len(ratios), np.int64)
            while len(node) and node[0] < len(features):
                node = 2 * node + 1 + (ratios[every, features[node]] > limits[node])
            total += values[node - len(features)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def grow(ratios: np.ndarray, labels: np.ndarray, directions: np.ndarray, rounds: int = 40, depth: int = 3,
         rate: float = 0.3, bins: int = 64, ridge: float = 1.0) -> Trees:
    """Fit trees to 0/1 labels by Newton boosting on binned ratios.

    ``directions`` holds -1 for ratios that may only lower the outcome, 1 for
    those that may only raise it, 0 for the rest. A split that would break this
    is not taken, and the middle of a split's two values bounds all that grows below it.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in ratios.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, ratios.T)], axis=1)
    inner, leaves, size = 2**depth - 1, 2**depth, ratios.shape[1]
    features, limits = np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf)
    values = np.zeros((rounds, leaves))
    total = np.full(len(labels), start := float(np.log(share / (1 - share))))
    for tree in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        slope, curve = labels - p, np.maximum(p * (1 - p), 1e-6)
        node, bounds = np.zeros(len(labels), np.int64), {0: (-np.inf, np.inf)}
        for place in range(inner):
            own, (low, high) = np.flatnonzero(node == place), bounds[place]
            best = (1e-6, None)
            for f in range(size):
                g, h = (np.bincount(binned[own, f], x[own], minlength=len(edges[f]) + 1) for x in (slope, curve))
                gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
                gr, hr = g.sum() - gl, h.sum() - hl
                left, right = np.clip(gl / (hl + ridge), low, high), np.clip(gr / (hr + ridge), low, high)
                gain = gl * left - (hl + ridge) * left**2 / 2 + gr * right - (hr + ridge) * right**2 / 2
                whole = np.clip(g.sum() / (h.sum() + ridge), low, high)
                gain = gain - (g.sum() * whole - (h.sum() + ridge) * whole**2 / 2)
                gain[(hl < 1) | (hr < 1) | (directions[f] * (right - left) < 0)] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, (left[k] + right[k]) / 2))
            lower, upper = (low, high), (low, high)
            if best[1]:
                f, k, middle = best[1]
                features[tree, place], limits[tree, place] = f, edges[f][k]
                if directions[f]:
                    lower, upper = ((middle, high), (low, middle))[:: 1 if directions[f] < 0 else -1]
            bounds[2 * place + 1], bounds[2 * place + 2] = lower, upper
            node[own] = 2 * place + 1 + (ratios[own, features[tree, place]] > limits[tree, place])
        leaf = node - inner
        raw = np.bincount(leaf, slope, minlength=leaves) / (np.bincount(leaf, curve, minlength=leaves) + ridge)
        low, high = np.array([bounds[inner + k] for k in range(leaves)]).T
        values[tree] = rate * np.clip(raw, low, high)
        total += values[tree][leaf]
    return Trees(features, limits, values, start)


def train(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> Trees | None:
    """Trees fitted on a bounded sample of labelled documents; only its ratios reach the driver."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                ratios = statistics(part.column("text"))[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(ratios), pa.list_(pa.float64())), part.column("label")], ["ratios", "label"])

    sample = labelled_sample(documents, labels, label, max_rows).select("text", "label")
    rows = map_batches(sample, run, "ratios array<double>, label int").toArrow()
    found = rows["label"].to_numpy()
    if len(set(found)) < 2:
        return None
    ratios = np.array(rows["ratios"].to_pylist())
    # Spark returns rows in no fixed order; sorting them makes equal inputs give equal trees.
    order = np.lexsort((found, *ratios.T))
    return grow(ratios[order], found[order], np.array(list(RATIOS.values())))


def judge_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", keep_from: float = KEEP_FROM,
                  max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Every document with its statistics, ``base_failed`` and ``kept``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept``.
    """
    judge = _judge(documents, labels, label, keep_from, max_training_rows)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                counts, failed, kept = judge(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, counts.T), pa.array(failed), pa.array(kept)],
                    ["doc_id", *COUNTS, "base_failed", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), run,
                       f"doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean")


def keep_good(documents: DataFrame, labels: DataFrame, label: str = "quality", keep_from: float = KEEP_FROM,
              max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """The documents, with all their columns, that pass the fixed limits and the trees."""
    judge = _judge(documents, labels, label, keep_from, max_training_rows)
    place = documents.columns.index("text")

    def run(batches):
        for batch in batches:
            for part in slices(batch.rename_columns([str(i) for i in range(batch.num_columns)]), str(place)):
                kept = judge(part.column(place))[2]
                yield pa.RecordBatch.from_arrays(part.filter(pa.array(kept)).columns, batch.schema.names)

    return map_batches(documents, run, documents.schema)


def _judge(documents: DataFrame, labels: DataFrame, label: str, keep_from: float, max_rows: int):
    model = documents.sparkSession.sparkContext.broadcast(train(documents, labels, label, max_rows))

    def judge(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts, ratios = statistics(texts)
        failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
        good = model.value.probabilities(ratios) >= keep_from if model.value else np.ones(len(failed), bool)
        return counts, failed, ~failed & good

    return judge
