"""Removing passages that occur earlier in the corpus, exact to the word.

Every run of ``WINDOW`` consecutive words is a window. The smallest hash among a
window's five-word runs is its minimiser; consecutive windows that share it form
a super-k-mer, which travels as one packed string to the bucket of its minimiser.
Equal windows have equal minimisers, so they meet in one bucket, where sorting
finds each window's first occurrence. A word is removed when a window that covers
it also starts earlier: in a document with a smaller id, or further up in its own.

Documents are gathered in blocks, and two steps spare most of the traffic. A
minimiser that stands at one place in the whole corpus cannot belong to a repeated
window, so each block first learns which of its minimisers stand elsewhere; only
numbers are shuffled for that. And of equal windows in one block only the earliest
is sent. Windows whose minimiser is very frequent (a common phrase in ever different
surroundings) go to the buckets of their smallest longer run instead, which the
surroundings tell apart, so that no bucket grows with a phrase.

Windows are told apart by 128 bits of hashes. NULL and empty texts have no words.
Rows that share an id and a text count as one document. Other rows with the same
id come in the order of a hash of their texts; a NULL id comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.batches import map_batches
from ticketflow.llm.corpus_counts import (KEY_SCHEMA, apply_to_blocks, block_numbers, corpus_totals, key_list, packed,
                                          summed)
from ticketflow.llm.storage import write_and_read
from ticketflow.llm.words import (Words, buffer_of, hash_runs, hash_words, slices, spans, split_words, strings_from,
                                  whole_runs)

WINDOW = 20
SEED_WORDS = 5

# Documents are gathered in blocks of about this many bytes of text.
BLOCK_BYTES = 3_000_000

# A minimiser that stands at more places than this is too frequent for one bucket.
FREQUENT = 10_000


def _slide(pick: np.ufunc, values: np.ndarray, reach: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``reach`` consecutive values."""
    if len(values) < reach:
        return values[:0]
    width = 1
    while width < reach:
        step = min(width, reach - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def minimisers(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The place of each window within one text, and its minimiser."""
    least = _slide(np.minimum, hash_runs(hashes, SEED_WORDS), window - SEED_WORDS + 1)
    starts = np.flatnonzero(whole_runs(words, window))
    return starts, least[starts]


def minimiser_places(words: Words, hashes: np.ndarray, window: int) -> np.ndarray:
    """The minimiser at each place where one stands."""
    seeds, reach = hash_runs(hashes, SEED_WORDS), window - SEED_WORDS + 1
    starts, least = minimisers(words, hashes, window)
    padded = np.zeros(len(seeds) + reach - 1, np.uint64)
    padded[starts + reach - 1] = least
    return seeds[(_slide(np.maximum, padded, reach) == seeds) & (seeds != 0)] if len(seeds) else seeds


def _runs(starts: np.ndarray, rows: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive starts with equal row (and equal ``same``) begin, and their lengths."""
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(rows) != 0)
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(first, append=len(starts))


def _document_ranks(documents: pa.Table) -> np.ndarray:
    """The place of each row in the order of documents; rows with the same id and text share one."""
    ids, digests = (documents.column(name).to_numpy() for name in ("id", "digest"))
    order = np.lexsort((digests, ids))
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum((np.diff(ids[order]) != 0) | (np.diff(digests[order]) != 0))
    return ranks


def _found_before(documents: pa.Table, words: Words, hashes: np.ndarray, window: int) -> np.ndarray:
    """For each word, whether the window that starts there also starts earlier in these documents."""
    starts, least = minimisers(words, hashes, window)
    keys, rows = hash_runs(hashes, window)[starts], words.rows[starts]
    at = (_document_ranks(documents)[rows] << 32) | (starts - words.firsts[rows])
    order = np.lexsort((at, least, keys))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(keys[order]) != 0) | (np.diff(least[order]) != 0)
    earliest = at[order][new][np.cumsum(new) - 1]
    before = np.zeros(len(words.values), bool)
    before[starts[order]] = at[order] != earliest
    return before


def gather(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Blocks of documents with their different minimisers, and how often each stands there."""
    numbers, parts, size = block_numbers(), [], 0

    def block() -> pa.RecordBatch:
        documents = pa.Table.from_batches(parts).combine_chunks()
        words = split_words(documents.column("text"))
        hashes = hash_words(words)
        places = minimiser_places(words, hashes, window).view(np.int64)
        before = pa.ListArray.from_arrays(pa.array(words.firsts, pa.int32()),
                                          pa.array(_found_before(documents, words, hashes, window)))
        return pa.RecordBatch.from_arrays(
            [pa.array([next(numbers)]), pa.array([packed(documents.append_column("before", before))]),
             key_list(*summed(places, np.ones(len(places), np.int64))),
             key_list(*(documents.column(name).to_numpy() for name in ("id", "digest")))],
            ["block", "documents", "minimisers", "names"])

    for batch in batches:
        for part in slices(batch):
            parts.append(part)
            size += part.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield block()
                parts, size = [], 0
    if parts:
        yield block()


def _strings_of(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
    """Runs of words as strings, each word followed by a space."""
    data, at = buffer_of(words.values)
    spaced = np.full(len(data) + len(words.values), 32, np.uint8)
    spaced[np.arange(len(data)) + np.repeat(np.arange(len(words.values)), np.diff(at))] = data
    at = at + np.arange(len(at))
    sizes = at[starts + lengths] - at[starts]
    return strings_from(spaced[spans(at[starts], sizes)], sizes)


def _flags(documents: pa.Table) -> np.ndarray:
    """What ``_found_before`` noted for each word of a gathered block."""
    return documents.column("before").combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _super_kmers(documents: pa.Table, shared: pa.Table, window: int, frequent: int) -> pa.Table:
    """The runs of windows that may occur in other blocks; ``shared`` lists the minimisers that stand elsewhere too."""
    words = split_words(documents.column("text"))
    hashes = hash_words(words)
    starts, least = minimisers(words, hashes, window)
    keys, totals = shared.column("key").to_numpy().view(np.uint64), shared.column("total").to_numpy()
    order = np.argsort(keys)
    keys, totals = np.append(keys[order], np.uint64(0)), np.append(totals[order], 0)
    found = np.searchsorted(keys[:-1], least)
    longer = (window + SEED_WORDS) // 2
    bucket = np.where(totals[found] > frequent,
                      _slide(np.minimum, hash_runs(hashes, longer), window - longer + 1)[starts], least)
    once = np.zeros(documents.num_rows, bool)
    once[np.unique(_document_ranks(documents), return_index=True)[1]] = True
    sent = (keys[found] == least) & ~_flags(documents)[starts] & once[words.rows[starts]]
    starts, bucket = starts[sent], bucket[sent]
    rows = words.rows[starts]
    first, length = _runs(starts, rows, bucket)
    row = rows[first]
    return pa.table({
        "bucket": bucket[first].view(np.int64), **{name: documents.column(name).to_numpy()[row] for name in ("id", "digest")},
        "place": starts[first] - words.firsts[row], "packed": _strings_of(words, starts[first], length + window - 1)})


def _judge_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows and whether they occur first, from super-k-mers sorted by bucket, document and place."""
    seen, last = np.zeros(0, np.uint64), None
    for batch in batches:
        for part in slices(batch, "packed"):
            words = split_words(part.column("packed"))
            starts = np.flatnonzero(whole_runs(words, window))
            rows = words.rows[starts]
            keys = hash_runs(hash_words(words), window)[starts]
            bucket = part.column("bucket").to_numpy()
            group = np.cumsum(np.diff(bucket, prepend=bucket[0]) != 0)[rows]
            order = np.lexsort((keys, group))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(keys[order]) != 0) | (np.diff(group[order]) != 0)
            first = np.zeros(len(order), bool)
            first[order[new]] = True
            if last == bucket[0]:
                first[(group == 0) & np.isin(keys, seen)] = False
            own = keys[first & (group == group[-1])]
            seen = np.concatenate([seen, own]) if last == bucket[0] == bucket[-1] else own
            last = bucket[-1]
            begin, length = _runs(starts, rows, first)
            row = rows[begin]
            place = part.column("place").to_numpy()[row] + starts[begin] - words.firsts[row]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(part.column(name).to_numpy()[row]) for name in ("id", "digest")), pa.array(place), pa.array(length),
                 pa.array(first[begin])],
                ["id", "digest", "place", "length", "first"])


def _removed_words(documents: pa.Table, words: Words, judged: pa.Table, window: int) -> np.ndarray:
    """Which words go: those in windows found before in their block, or ``judged`` to occur earlier in another."""
    repeated = np.zeros(len(words.values) + window, bool)
    repeated[: len(words.values)] = _flags(documents)
    names = documents.select(["id", "digest"]).append_column("begin", pa.array(words.firsts[:-1]))
    runs = names.join(judged.select(["id", "digest", "place", "length", "first"]), ["id", "digest"], join_type="inner")
    begin, place, length, first = (runs.column(name).to_numpy() for name in ("begin", "place", "length", "first"))
    # Copies of a row in several blocks were judged one by one: a window that is first in one of them is first in all.
    for verdict in (False, True):
        own = first == verdict
        repeated[spans(begin[own] + place[own], length[own])] = not verdict
    change = repeated.astype(np.int64)
    change[window:] -= repeated[:-window]
    return np.cumsum(change)[: len(words.values)] > 0


def _texts_without(words: Words, removed: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The number of removed words of each text, and its other words joined by single spaces."""
    gone = np.bincount(words.rows[removed], minlength=len(words.counts))
    ends = np.concatenate([[0], np.cumsum(words.counts - gone)])
    kept = words.values.filter(pa.array(~removed)) if removed.any() else words.values
    return gone, pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), kept), " ")


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, frequent: int = FREQUENT) -> DataFrame:
    """Every document without the passages that occur earlier.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the kept words
    joined by single spaces). ``doc_id`` must be an integer column. Minimisers
    at more than ``frequent`` places are spread over many buckets.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"),
                             F.xxhash64("text").alias("digest"), "text")
    blocks = write_and_read(map_batches(
        texts, lambda batches: gather(batches, window),
        f"block long, documents binary, minimisers {KEY_SCHEMA}, names {KEY_SCHEMA}"), "passages")
    contents = blocks.select("block", "documents")

    def finish(block: dict[str, pa.Table], judged: pa.Table) -> pa.Table:
        words = split_words(block["documents"].column("text"))
        gone, kept = _texts_without(words, _removed_words(block["documents"], words, judged, window))
        return pa.table({"doc_id": block["documents"].column("doc_id"), "n_words": words.counts, "n_removed": gone, "text": kept})

    judged = map_batches(
        apply_to_blocks(contents, corpus_totals(blocks, "minimisers").where("total > 1"),
                        lambda block, shared: _super_kmers(block["documents"], shared, window, frequent),
                        "bucket long, id long, digest long, place long, packed string")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "id", "digest", "place"),
        lambda batches: _judge_windows(batches, window), "id long, digest long, place long, length long, first boolean")
    homes = blocks.select("block", F.inline("names")).toDF("block", "id", "digest").distinct()
    kind = documents.schema["doc_id"].dataType.simpleString()
    return apply_to_blocks(contents, judged.join(homes, ["id", "digest"]), finish,
                           f"doc_id {kind}, n_words long, n_removed long, text string")
