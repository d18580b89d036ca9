"""Scoring texts with context-tree weighting over bytes.

A byte is eight binary decisions, and every decision has a tree of contexts: no
byte before it, the last one, the last two, up to ``DEPTH`` bytes. Each node
keeps how often a 0 and a 1 followed, which gives a Krichevsky-Trofimov estimate
of the next bit, and the estimates of all depths are mixed by how well each
node, and the nodes below it, would have coded the training texts. A context
that training never saw has no estimate; the mixture then ends at the longest
one it did see. The result is a probability of every text, or its code length.

A text is scored as its words in lower case (A to Z only), joined by single
spaces and closed by an end mark, which also stands before it. A base score from
plain word counts over the same words comes along for comparison. NULL and
empty texts consist of the end mark alone. Ids may be NULL or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.batches import map_batches
from ticketflow.llm.corpus_counts import (KEY_SCHEMA, apply_to_blocks, block_numbers, corpus_totals, key_list, packed,
                                          summed)
from ticketflow.llm.storage import materialize, write_and_read
from ticketflow.llm.words import Words, buffer_of, distinct, hash_strings, hash_words, plain_strings, slices, split_words

DEPTH = 4
# Nodes of at least so many context bytes are counted in separate tasks; the few above them in one table.
SPLIT = 2

# Documents are gathered and scored in blocks of about this many bytes of text.
BLOCK_BYTES = 32_000_000

SPACE, END = 32, 10
# The end of a text as a word; no word holds a space.
END_KEY = hash_strings(pa.array([" end"]))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for ``x > 0``, by Stirling's series from ``x + 7``."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5)) + np.log(x + 6)
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def log_estimate(total: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logarithm of the Krichevsky-Trofimov probability of a sequence with so many bits and ones."""
    return log_gamma(total - ones + 0.5) + log_gamma(ones + 0.5) - log_gamma(total + 1.0) - np.log(np.pi)


def _next_bit(total: np.ndarray, ones: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return (np.where(bit == 1, ones, total - ones) + 0.5) / (total + 1)


def _mixed(own: np.ndarray, share: np.ndarray, deeper: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """A node's own estimate, mixed with that of the longer context where training saw one."""
    return np.where(seen, share * own + (1 - share) * deeper, own)


@dataclass
class Subtrees:
    """The trees of one of the eight decisions, from ``SPLIT`` context bytes down, over sorted grams."""

    chance: np.ndarray  # of the gram's bit, by gram
    seen: np.ndarray  # whether training saw the gram's context of SPLIT bytes and the bits before, by gram
    first: np.ndarray  # a gram of each node at SPLIT
    total: np.ndarray  # bits counted there, by node
    ones: np.ndarray
    weighted: np.ndarray  # log of the node's weighted probability


def weigh(grams: np.ndarray, counts: np.ndarray, depth: int = DEPTH) -> list[Subtrees]:
    """The mixture below ``SPLIT`` context bytes for each of a byte's eight bits.

    A gram holds the ``depth`` bytes before a byte, the nearest one highest, and
    the byte itself lowest. All grams that share their top ``SPLIT`` bytes must be given together.
    """
    trees: list[Subtrees | None] = [None] * 8
    for length in range(depth, SPLIT - 1, -1):
        own, place = np.unique((grams >> 8 * (depth - length + 1)) << 8 | grams & 255, return_inverse=True)
        amount = np.bincount(place, counts, len(own))
        for k, below in enumerate(trees):
            node, bit = own >> (8 - k), own >> (7 - k) & 1
            group = np.cumsum(np.diff(node, prepend=node[:1]) != 0)
            total, ones = np.bincount(group, amount), np.bincount(group, amount * bit)
            at = group[place]
            chance = _next_bit(total[at], ones[at], bit[place])
            weighted = log_estimate(total, ones)
            if below:
                children = np.bincount(at[below.first], below.weighted, len(total))
                share = 1 / (1 + np.exp(np.clip(children - weighted, -700, 700)))
                chance = _mixed(chance, share[at], below.chance, below.seen)
                weighted = np.logaddexp(weighted, children) - np.log(2)
            first = np.zeros(len(total), np.int64)
            first[at] = np.arange(len(grams))
            trees[k] = Subtrees(chance, total[at] > 0, first, total, ones, weighted)
    return trees


@dataclass
class Upper:
    """The nodes above ``SPLIT``: the estimates and shares of the last byte's trees and of the root."""

    total: np.ndarray  # [last byte, node]
    ones: np.ndarray
    share: np.ndarray
    root_total: np.ndarray  # [node]
    root_ones: np.ndarray
    root_share: np.ndarray


def _node(byte: np.ndarray, k: int) -> np.ndarray:
    """The number of a decision in its byte's tree: a 1 and the ``k`` bits already known."""
    return 1 << k | byte >> (8 - k)


def node_sums(grams: np.ndarray, trees: list[Subtrees], depth: int = DEPTH) -> pa.RecordBatch:
    """The nodes at ``SPLIT`` context bytes, added up by last byte and decision."""
    parts = []
    for k, tree in enumerate(trees):
        gram = grams[tree.first]
        parts.append(((gram >> 8 * depth) << 8 | _node(gram & 255, k), tree.total, tree.ones, tree.weighted))
    place, *values = map(np.concatenate, zip(*parts))
    found, at = np.unique(place, return_inverse=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(found), *(pa.array(np.bincount(at, own, len(found))) for own in values)], ["node", "total", "ones", "weighted"])


def upper_nodes(rows: pa.Table) -> Upper:
    """The two upper levels from the sums of the nodes below them, at most 256 x 255 rows."""
    total, ones, below = np.zeros((3, 256, 256))
    for into, name in ((total, "total"), (ones, "ones"), (below, "weighted")):
        into.reshape(-1)[rows.column("node").to_numpy()] = rows.column(name).to_numpy()
    own = log_estimate(total, ones)
    weighted = np.where(total > 0, np.logaddexp(own, below) - np.log(2), 0)
    root_total, root_ones = total.sum(0), ones.sum(0)
    root = log_estimate(root_total, root_ones)
    share, root_share = (1 / (1 + np.exp(np.clip(children - estimate, -700, 700)))
                         for children, estimate in ((below, own), (weighted.sum(0), root)))
    return Upper(total, ones, share, root_total, root_ones, root_share)


def log10_chances(grams: np.ndarray, trees: list[Subtrees], upper: Upper, depth: int = DEPTH) -> np.ndarray:
    """The log10 probability of each gram's last byte in its context."""
    out = np.zeros(len(grams))
    byte, last = grams & 255, grams >> 8 * depth
    for k, tree in enumerate(trees):
        node, bit = _node(byte, k), byte >> (7 - k) & 1
        total = upper.total[last, node]
        chance = _mixed(_next_bit(total, upper.ones[last, node], bit), upper.share[last, node], tree.chance, tree.seen)
        root = _next_bit(upper.root_total[node], upper.root_ones[node], bit)
        out += np.log10(_mixed(root, upper.root_share[node], chance, total > 0))
    return out


def byte_stream(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bytes to score of all texts, end to end, and how many each text has."""
    data, at = buffer_of(words.values)
    sizes = np.bincount(words.rows, np.diff(at) + 1, len(words.counts)).astype(np.int64)
    sizes[words.counts == 0] = 1
    out = np.full(int(sizes.sum()), SPACE, np.uint8)
    empty_before = np.concatenate([[0], np.cumsum(words.counts == 0)])[words.rows]
    out[np.arange(len(data)) + np.repeat(np.arange(len(words.values)) + empty_before, np.diff(at))] = data
    out[np.cumsum(sizes) - 1] = END
    return out, sizes


def grams_of(stream: np.ndarray, sizes: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Each byte below the ``depth`` bytes before it in its text, the nearest one highest."""
    place = np.arange(len(stream)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = stream.astype(np.int64)
    for back in range(1, depth + 1):
        before = np.full(len(stream), END, np.int64)
        before[back:] = stream[:-back]
        before[place < back] = END
        out |= before << 8 * (depth + 1 - back)
    return out


def _prepared(texts: pa.Array, depth: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their hashes, and the grams of each text with their number."""
    words = split_words(pc.ascii_lower(plain_strings(texts)))
    stream, sizes = byte_stream(words)
    return words, hash_words(words).view(np.int64), grams_of(stream, sizes, depth), sizes


def _tally(keys: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, and how often each is among the counted ones."""
    found, own = distinct(keys), np.sort(keys[counted])
    return found, np.searchsorted(own, found, "right") - np.searchsorted(own, found)


def gather(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Blocks of documents with their different words and grams, and how often training texts hold them."""
    numbers, parts, words, grams, size = block_numbers(), [], [], [], 0

    def block() -> pa.RecordBatch:
        lists = [key_list(*summed(*map(np.concatenate, zip(*own)))) for own in (words, grams)]
        return pa.RecordBatch.from_arrays(
            [pa.array([next(numbers)]), pa.array([packed(pa.Table.from_batches(parts))]), *lists],
            ["block", "documents", "words", "grams"])

    for batch in batches:
        for part in slices(batch):
            own, hashes, bytes_before, sizes = _prepared(part.column("text"), depth)
            learn = part.column("learn").to_numpy(zero_copy_only=False)
            hashes = np.concatenate([hashes, np.repeat(END_KEY.view(np.int64), part.num_rows)])
            words.append(_tally(hashes, learn[np.concatenate([own.rows, np.arange(part.num_rows)])]))
            grams.append(_tally(bytes_before, np.repeat(learn, sizes)))
            parts.append(part.select(["doc_id", "text"]))
            size += len(bytes_before)
            if size >= BLOCK_BYTES:
                yield block()
                parts, words, grams, size = [], [], [], 0
    if parts:
        yield block()


def whole_subtrees(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grams and counts, sorted by gram, in pieces that do not part grams with the same ``SPLIT`` nearest bytes."""
    held, current = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        group = batch.column("key").to_numpy() >> 8 * (depth + 1 - SPLIT)
        cut = int(np.searchsorted(group, group[-1]))
        if cut or (held and group[0] != current):
            yield _columns([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
        current = group[-1]
    if held:
        yield _columns(held)


def _columns(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    rows = pa.Table.from_batches(batches)
    return rows.column("key").to_numpy(), rows.column("amount").to_numpy()


def gram_chances(counts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``key, value``: the log10 probability of each gram's last byte, from how often training texts hold each gram.

    Grams with the same two nearest bytes are weighed in one task; their nodes
    are then added up to the two levels above, a table of bounded size.
    """
    nearest = F.shiftright("key", 8 * (depth + 1 - SPLIT))
    # Both passes below read the partitions as they were written.
    sorted_grams = materialize(counts.repartition(nearest).sortWithinPartitions("key"))

    def add_up(batches):
        for grams, amounts in whole_subtrees(batches, depth):
            yield node_sums(grams, weigh(grams, amounts, depth), depth)

    nodes = map_batches(sorted_grams, add_up, "node long, total double, ones double, weighted double")
    upper = counts.sparkSession.sparkContext.broadcast(upper_nodes(
        nodes.groupBy("node").agg(*(F.sum(name).alias(name) for name in ("total", "ones", "weighted"))).toArrow()))

    def score(batches):
        for grams, amounts in whole_subtrees(batches, depth):
            chances = log10_chances(grams, weigh(grams, amounts, depth), upper.value, depth)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(chances)], ["key", "value"])

    return map_batches(sorted_grams, score, "key long, value double")


def _score_block(documents: pa.Table, found: pa.Table, depth: int, train_tokens: int, train_words: int) -> pa.Table:
    """The finished rows of a block, from the corpus-wide counts of its words and the values of its grams."""
    is_word = found.column("is_word").to_numpy()
    lookups = []
    for chosen in (is_word, ~is_word):
        keys, values = (found.column(name).to_numpy()[chosen] for name in ("key", "value"))
        order = np.argsort(keys)
        lookups.append((keys[order], values[order]))
    (word_keys, word_counts), (gram_keys, gram_values) = lookups
    end = word_counts[np.searchsorted(word_keys, END_KEY.view(np.int64))]
    unit, parts = np.log10(train_tokens + train_words + 1), []
    for batch in documents.to_batches():
        words, hashes, grams, sizes = _prepared(batch.column("text"), depth)
        own = word_counts[np.searchsorted(word_keys, hashes)]
        rows, texts = words.rows, len(sizes)
        base = np.bincount(rows, np.log10(own + 1) - unit, texts) + np.log10(end + 1) - unit
        score = np.bincount(np.repeat(np.arange(texts), sizes), gram_values[np.searchsorted(gram_keys, grams)], texts)
        columns = {
            "doc_id": batch.column("doc_id"), "n_tokens": words.counts + 1,
            "n_known": np.bincount(rows, own > 0, texts).astype(np.int64) + (end > 0),
            "train_tokens": np.full(texts, train_tokens), "base_score": base, "score": score,
            "bits_per_byte": -score * np.log2(10) / sizes}
        parts.append(pa.table({name: pa.array(column) for name, column in columns.items()}))
    return pa.concat_tables(parts)


def score_texts(documents: DataFrame, learn: Column, depth: int = DEPTH) -> DataFrame:
    """The log10 probability of every text under a model of the documents where ``learn`` holds.

    Returns ``doc_id, n_tokens`` (words and the end), ``n_known`` (those found in
    training texts), ``train_tokens`` (tokens of all training texts), ``base_score``
    (log10 probability from word counts, each raised by one), ``score`` and ``bits_per_byte``.
    """
    blocks = write_and_read(map_batches(
        documents.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn")),
        lambda batches: gather(batches, depth),
        f"block long, documents binary, words {KEY_SCHEMA}, grams {KEY_SCHEMA}"), "counted")
    words = blocks.select(F.inline("words")).groupBy("key").agg(F.sum("amount").alias("amount"))
    size = words.agg(F.sum("amount"), F.count_if(F.col("amount") > 0)).first()
    chances = gram_chances(blocks.select(F.inline("grams")).groupBy("key").agg(F.sum("amount").alias("amount")), depth)
    grams = blocks.select("block", F.inline("grams")).select("block", "key").join(chances, "key")
    values = corpus_totals(blocks, "words").select(
        "block", F.lit(True).alias("is_word"), "key", F.col("total").cast("double").alias("value")
    ).union(grams.select("block", F.lit(False), "key", "value"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return apply_to_blocks(
        blocks.select("block", "documents"), values,
        lambda block, found: _score_block(block["documents"], found, depth, size[0] or 0, size[1] or 0),
        f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
