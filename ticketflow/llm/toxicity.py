"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

Each model takes an absolute discount off its class's word counts and gives the
freed probability to words in proportion to backoff counts that both classes
share: in how many different contexts a word occurs anywhere in the corpus. Rare
expressions are thereby judged alike by both models, and words that are typical
of one class stand out.

Toxic texts are mostly made of ordinary words. Their likelihood therefore comes
from the toxic model for a small share of the words and from the ordinary model
for the others; chance differences between the two models on common words then
hardly count. A text's margin is the difference of its toxic and its ordinary
log-likelihood divided by its number of words, so that long and short texts are
comparable. A sigmoid fitted on rows kept apart turns margins into probabilities.

The class models are fitted on a bounded sample of labelled documents; the
shared counts cover every document. Words are compared in lower case; all words
that the sample lacks have the same margin. NULL and empty texts get the score of
the offset alone; without labels of both classes every score is the share of
label 1 (0.5 without rows).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.batches import map_batches
from ticketflow.llm.labelled import fit_sigmoid, in_fixed_order, labelled_sample, probability
from ticketflow.llm.storage import materialize
from ticketflow.llm.words import Words, distinct, hash_strings, plain_strings, slices, split_words

MAX_TRAINING_ROWS = 10_000

# The share of a toxic text's words that the toxic model explains.
TOXIC_SHARE = 0.01

# Pairs of a vocabulary word and the word before it are counted in this many ranges of the hash of the word before.
RANGE_BITS = 13


def _placed_words(texts: pa.Array, vocabulary: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of the texts, their hashes, and their places in the sorted vocabulary (its length: not there)."""
    words = split_words(pc.utf8_lower(plain_strings(texts)))
    coded = words.values.dictionary_encode()
    hashes = hash_strings(coded.dictionary)
    places = np.searchsorted(vocabulary, hashes)
    places[np.append(vocabulary, np.uint64(0))[places] != hashes] = len(vocabulary)
    each = coded.indices.to_numpy()
    return words, hashes[each], places[each]


def sample_vocabulary(sample: DataFrame) -> np.ndarray:
    """The hashes of all words of a bounded sample, in ascending order."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                hashes = _placed_words(part.column("text"), np.zeros(0, np.uint64))[1]
                yield pa.RecordBatch.from_arrays([pa.array(distinct(hashes).view(np.int64))], ["word"])

    return np.sort(map_batches(sample.select("text"), run, "word long").distinct().toArrow()["word"].to_numpy().view(np.uint64))


def contexts_of(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every different pair of a vocabulary word and the word before it (or the text's start), range by range.

    Returns where each range starts (and the last one ends) and the pairs: 32 bits that hold
    the word's place in the vocabulary and, below it, as many more bits of the other word's hash as fit.
    """
    words, hashes, places = _placed_words(texts, vocabulary)
    before = np.concatenate([[np.uint64(0)], hashes[:-1]])[: len(hashes)]
    before[words.firsts[:-1][words.counts > 0]] = 0
    lower = 32 - _place_bits(vocabulary)
    context = (before >> np.uint64(64 - RANGE_BITS - lower)).astype(np.int64)
    pairs = ((context >> lower) << 32) | (places << lower) | (context & (2**lower - 1))
    pairs = distinct(pairs[places < len(vocabulary)])
    return np.searchsorted(pairs, np.arange(2**RANGE_BITS + 1) << 32), pairs.astype(np.uint32).view(np.int32)


def _place_bits(vocabulary: np.ndarray) -> int:
    return max(len(vocabulary).bit_length(), 1)


def shared_backoff(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Each vocabulary word's share of the freed probability, from its different contexts in the corpus.

    A last entry stands for words outside the vocabulary. Pairs travel in lists, one
    for each range, and Spark counts the different ones of all documents.
    """
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        for batch in batches:
            for part in slices(batch, size=6_000_000):
                ends, pairs = contexts_of(part.column("text"), known.value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(2**RANGE_BITS, dtype=np.int32)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs))], ["range", "pairs"])

    rows = (
        map_batches(documents.select("text"), run, "range int, pairs array<int>")
        .repartition("range").select("range", F.explode("pairs").alias("pair")).distinct()
        .groupBy(F.shiftrightunsigned("pair", 32 - _place_bits(vocabulary)).alias("place")).count().toArrow()
    )
    counts = np.full(len(vocabulary) + 1, 0.5)
    counts[rows["place"].to_numpy()] += rows["count"].to_numpy()
    return counts / counts.sum()


def _discount(counts: np.ndarray) -> float:
    """The absolute discount, estimated from how many words were seen once and twice."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(once / (once + 2 * twice)) if once else 0.5


def log_probabilities(counts: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """The log-likelihood of each word under the model with these counts."""
    off = _discount(counts)
    return np.log((np.maximum(counts - off, 0) + off * (counts > 0).sum() * shared) / max(counts.sum(), 1))


@dataclass
class ToxicityModel:
    """What the executors need to score texts."""

    vocabulary: np.ndarray
    differences: np.ndarray  # each word's log-likelihood in a toxic text less that in an ordinary one
    slope: float = 0.0
    offset: float = 0.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The mean difference over all words of each text."""
        words, _, places = _placed_words(texts, self.vocabulary)
        return np.bincount(words.rows, self.differences[places], minlength=len(texts)) / np.maximum(words.counts, 1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return probability(self.margins(texts), self.slope, self.offset)


def fit(batches: list[pa.RecordBatch], vocabulary: np.ndarray, shared: np.ndarray) -> ToxicityModel:
    """The model of ``text, label`` rows; every fifth row is kept apart for the sigmoid."""
    size = len(vocabulary) + 1
    labels = np.concatenate([b.column("label").to_numpy() for b in batches] or [np.zeros(0, np.int64)])
    if len(labels) == 0 or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return ToxicityModel(vocabulary, np.zeros(size), 0.0, float(np.log(share / (1 - share))))
    counts, apart = np.zeros((2, size)), []
    for batch in batches:
        checked = np.arange(batch.num_rows) % 5 == 0
        apart.append(batch.filter(pa.array(checked)))
        words, _, places = _placed_words(batch.column("text"), vocabulary)
        for label in (0, 1):
            use = ~checked & (batch.column("label").to_numpy() == label)
            counts[label] += np.bincount(places[use[words.rows]], minlength=size)
    ordinary, toxic = (log_probabilities(own, shared) for own in counts)
    model = ToxicityModel(vocabulary, np.log(1 - TOXIC_SHARE + TOXIC_SHARE * np.exp(toxic - ordinary)))
    found = np.concatenate([model.margins(b.column("text")) for b in apart])
    model.slope, model.offset = fit_sigmoid(found, np.concatenate([b.column("label").to_numpy() for b in apart]))
    return model


def train(sample: DataFrame, vocabulary: np.ndarray, shared: np.ndarray) -> ToxicityModel:
    """Fit both models on ``text, label`` rows, a bounded number of them, in one task."""
    given = sample.sparkSession.sparkContext.broadcast((vocabulary, shared))

    def run(batches):
        model = fit([part for batch in batches for part in slices(batch)], *given.value)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.differences.tobytes()]), pa.array([model.slope]), pa.array([model.offset])],
            ["differences", "slope", "offset"])

    row = map_batches(in_fixed_order(sample), run, "differences binary, slope double, offset double").first()
    if row is None:
        return fit([], vocabulary, shared)
    return ToxicityModel(vocabulary, np.frombuffer(row["differences"]), row["slope"], row["offset"])


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    usable: Column | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 likelier) of every document.

    ``usable`` says which label rows may be learned from; the class models use
    at most ``max_training_rows`` of them.
    """
    sample = materialize(labelled_sample(documents, labels, label, max_training_rows, usable))
    vocabulary = sample_vocabulary(sample)
    model = documents.sparkSession.sparkContext.broadcast(train(sample, vocabulary, shared_backoff(documents, vocabulary)))

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(model.value.scores(part.column("text")))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), run, f"doc_id {kind}, score double")
