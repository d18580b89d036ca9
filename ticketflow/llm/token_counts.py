"""Counting unigram tokens with one forward pass over a trie of pre-tokens.

A text's pre-tokens are its words, each led by the word mark ``▁``. The different
pre-tokens of a slice of documents are visited in sorted order, which walks their
trie depth first: what the forward recursion found for a shared prefix is kept
and only the new end of each pre-token is computed. The best segmentation is the
one with the highest total score of its pieces; the number of its tokens is
stored where a pre-token ends, and documents sum the numbers of their words.

Pieces come from a sentencepiece vocabulary. One that stores ranks rather than
probabilities (as BPE vocabularies do) says nothing about how often a piece is
used, so ``learn_scores`` finds that out from the corpus: it segments all words,
counts the pieces used, and repeats this with the probabilities found. It starts
from Zipf's law, by which a piece's probability falls as one over its rank.
Characters that no piece covers cost one token per UTF-8 byte. Among equally good segmentations the one
with the longest last piece counts.

NULL and empty texts have no tokens.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.batches import map_batches
from ticketflow.llm.storage import materialize
from ticketflow.llm.words import slices, split_words

MARK = "▁"

# Added to the score of each byte of a character without a piece, so that bytes are the last resort.
BYTE_SCORE = -30.0

# Below the score of any segmentation.
LOWEST = -1e300

# How often all words are segmented to learn piece scores.
ROUNDS = 3


def read_scores(model: bytes) -> dict[str, float]:
    """Log-probabilities of the pieces of a serialised sentencepiece model."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [i for i in range(vocabulary.get_piece_size())
              if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i))]
    scores = {vocabulary.id_to_piece(i): vocabulary.get_score(i) for i in pieces}
    if min(scores.values()) > -100:
        return scores
    by_rank = sorted(scores, key=scores.get, reverse=True)
    total = math.log(sum(1 / rank for rank in range(1, len(by_rank) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(by_rank, 1)}


def piece_ends(scores: dict[str, float]) -> dict[str, float]:
    """The pieces with their scores, and all other strings in which a piece ends with minus infinity."""
    return {piece[start:]: -math.inf for piece in scores for start in range(1, len(piece))} | scores


def segment_sorted(pretokens: Iterable[str], ends: dict[str, float]) -> Iterator[tuple[int, list[int]]]:
    """The number of tokens of each pre-token, and for each end within it where the last piece up to there begins.

    ``ends`` comes from ``piece_ends``. Equal prefixes must follow one another, as sorting makes them.
    The list is reused: read it before going on.
    """
    best, tokens, begins, before = [0.0], [0], [0], ""
    find = ends.get
    for pretoken in pretokens:
        shared = 0
        for a, b in zip(before, pretoken):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], tokens[shared + 1 :], begins[shared + 1 :]
        for end in range(shared + 1, len(pretoken) + 1):
            top, count, begin = LOWEST, 0, end - 1
            for start in range(end - 1, -1, -1):
                score = find(pretoken[start:end])
                if score is None:
                    break
                if best[start] + score >= top:
                    top, count, begin = best[start] + score, tokens[start] + 1, start
            if count == 0:
                size = len(pretoken[end - 1].encode())
                top, count = best[end - 1] + size * BYTE_SCORE, tokens[end - 1] + size
            best.append(top)
            tokens.append(count)
            begins.append(begin)
        yield tokens[-1], begins
        before = pretoken


def count_sorted(pretokens: Iterable[str], scores: dict[str, float]) -> list[int]:
    """The number of tokens of each pre-token."""
    return [count for count, _ in segment_sorted(pretokens, piece_ends(scores))]


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, amount``: how often each word occurs in the corpus."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, size=6_000_000):
                found = split_words(part.column("text")).values.value_counts()
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "amount"])

    return map_batches(documents.select("text"), run, "word string, amount long").groupBy("word").agg(F.sum("amount").alias("amount"))


def learn_scores(documents: DataFrame, scores: dict[str, float], rounds: int = ROUNDS) -> dict[str, float]:
    """Log-probabilities of the same pieces by how often the best segmentations of all words use them.

    Each use counts as often as its word occurs, and every piece once more. Only
    one number for each piece reaches the driver.
    """
    words = materialize(word_counts(documents).sortWithinPartitions("word"))
    for _ in range(rounds):
        given = documents.sparkSession.sparkContext.broadcast(scores)

        def run(batches, given=given):
            ends = piece_ends(given.value)
            for batch in batches:
                used = Counter()
                pretokens = [MARK + word for word in batch.column("word").to_pylist()]
                amounts = batch.column("amount").to_pylist()
                for pretoken, amount, (_, begins) in zip(pretokens, amounts, segment_sorted(pretokens, ends)):
                    end = len(pretoken)
                    while end:
                        used[pretoken[begins[end] : end]] += amount
                        end = begins[end]
                pieces = [piece for piece in used if piece in given.value]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pieces, pa.string()), pa.array([used[piece] for piece in pieces], pa.int64())], ["piece", "amount"])

        found = map_batches(words, run, "piece string, amount long").groupBy("piece").agg(F.sum("amount").alias("amount")).toArrow()
        used = dict(zip(found["piece"].to_pylist(), found["amount"].to_pylist()))
        total = math.log(sum(used.values()) + len(scores))
        scores = {piece: math.log(used.get(piece, 0) + 1) - total for piece in scores}
    return scores


def count_tokens(documents: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document."""
    given = documents.sparkSession.sparkContext.broadcast(scores)

    def run(batches):
        ends = piece_ends(given.value)
        for batch in batches:
            for part in slices(batch, size=6_000_000):
                words = split_words(part.column("text"))
                coded = words.values.dictionary_encode()
                pretokens = [MARK + word for word in coded.dictionary.to_pylist()]
                order = sorted(range(len(pretokens)), key=pretokens.__getitem__)
                counts = np.zeros(len(order), np.int64)
                counts[order] = [count for count, _ in segment_sorted((pretokens[i] for i in order), ends)]
                upto = np.concatenate([[0], np.cumsum(counts[coded.indices.to_numpy()])])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.counts), pa.array(np.diff(upto[words.firsts]))],
                    ["doc_id", "n_words", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), run, f"doc_id {kind}, n_words long, n_tokens long")
