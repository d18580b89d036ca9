"""Finding benchmark passages in training documents with spaced seeds.

A seed mask such as ``11010111`` is laid over consecutive words; the words under
a ``1`` are hashed, those under a ``0`` may differ. The two default masks
together find every stretch of 13 words in which at most two were substituted.
Seeds of the documents are joined with seeds of the benchmark, and each hit is
then verified word by word on its surroundings.

Letter case and ASCII punctuation are ignored. A document leaks an item when 13
consecutive words of both agree in at least 80 % of places. Items of 8 to 12
words must occur whole and unchanged; shorter items are too ordinary to prove
anything and are not searched. NULL texts hold no words; copies of a document or
an item are each reported; rows whose id is NULL take part like any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.batches import map_batches
from ticketflow.llm.keys import row_key
from ticketflow.llm.words import (Words, buffer_of, hash_words, mix, plain_strings, slices, split_words, strings_from)

MASKS = ("11010111", "11110011")
STRETCH = 13
SHARE = 0.8

# The filter of benchmark seeds has this many bits (8 MB), however large the benchmark is.
FILTER_BITS = 26

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[[b for b in range(128) if not chr(b).isalnum()]] = 32


def folded_words(column: pa.Array) -> Words:
    """Words in lower case, split at white space and ASCII punctuation."""
    data, at = buffer_of(pc.utf8_lower(plain_strings(column)))
    return split_words(strings_from(_FOLD[data], np.diff(at)))


def _seeds(batch: pa.RecordBatch, key: str, masks: tuple[str, ...], stretch: int, keep) -> Iterator[pa.RecordBatch]:
    """Seeds of each text that ``keep`` accepts, with hashes of the words around them.

    ``around`` covers every stretch that holds the seed. Places outside the text are 0.
    """
    words = folded_words(batch.column("text"))
    hashes, firsts = hash_words(words), words.firsts
    rows = words.rows
    ends = firsts[1:][rows]
    short = (hashes >> np.uint64(33)).astype(np.uint32) + np.uint32(1)
    for number, mask in enumerate(masks):
        span, count = len(mask), len(hashes) - len(mask) + 1
        if count <= 0:
            continue
        seed = np.full(count, number + 1, np.uint64)
        for k, used in enumerate(mask):
            if used == "1":
                seed = seed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
        seed = mix(seed)
        found = np.flatnonzero((np.arange(count) + span <= ends[:count]) & keep(seed))
        reach = stretch - span
        places = found[:, None] + np.arange(-reach, stretch)
        own = (places >= firsts[rows[found]][:, None]) & (places < ends[found][:, None])
        around = np.where(own, short[np.clip(places, 0, len(short) - 1)], 0).astype("<u4")
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(key).take(pa.array(rows[found])),
                pa.array(found - firsts[rows[found]]),
                pa.array(seed[found].view(np.int64)),
                pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(around.shape[1] * 4), len(found), [None, pa.py_buffer(np.ascontiguousarray(around))]
                ).cast(pa.binary()),
            ],
            [key, "position", "seed", "around"],
        )


def _seed_rows(texts: DataFrame, key: str, masks: tuple[str, ...], stretch: int, filter_words=None) -> DataFrame:
    def keep(seed: np.ndarray) -> np.ndarray:
        if filter_words is None:
            return np.ones(len(seed), bool)
        slot = seed >> np.uint64(64 - FILTER_BITS)
        return (filter_words.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                yield from _seeds(part, key, masks, stretch, keep)

    kind = texts.schema[key].dataType.simpleString()
    return map_batches(texts.select(key, "text"), run, f"{key} {kind}, position long, seed long, around binary")


def _seed_filter(seeds: DataFrame):
    """A broadcast bitmap with the top bits of every seed; at most 2^20 rows reach the driver."""
    slot = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    words = seeds.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")
    ).toArrow()
    bitmap = np.zeros(2 ** (FILTER_BITS - 6), np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return seeds.sparkSession.sparkContext.broadcast(bitmap)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    masks: tuple[str, ...] = MASKS,
    stretch: int = STRETCH,
    share: float = SHARE,
) -> DataFrame:
    """One row for each document and benchmark item that it leaks.

    Returns ``doc_id``, ``item_id``, ``position`` (the first word of the first
    verified hit) and ``n_equal`` (most equal words in one stretch).
    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are ignored.
    """
    items = _seed_rows(benchmark, "item_id", masks, stretch)
    hits = _seed_rows(documents, "doc_id", masks, stretch, _seed_filter(items)).join(
        items.select("item_id", "seed", F.col("around").alias("item_around")), "seed"
    )
    least = math.ceil(share * stretch - 1e-9)

    def verify(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            text, item = (
                np.frombuffer(b"".join(batch.column(name).to_pylist()), "<u4").reshape(batch.num_rows, -1)
                for name in ("around", "item_around")
            )
            equal = ((text == item) & (item != 0)).astype(np.int64)
            sums = np.pad(np.cumsum(equal, axis=1), ((0, 0), (1, 0)))
            most = (sums[:, stretch:] - sums[:, :-stretch]).max(axis=1)
            length = (item != 0).sum(axis=1)
            good = (most >= least) | ((length < stretch) & (equal.sum(axis=1) == length))
            kept = pa.array(np.flatnonzero(good))
            yield pa.RecordBatch.from_arrays(
                [batch.column(name).take(kept) for name in ("doc_id", "item_id", "position")] + [pa.array(most[good])],
                ["doc_id", "item_id", "position", "n_equal"],
            )

    ids = ", ".join(f"{name} {df.schema[name].dataType.simpleString()}"
                    for name, df in (("doc_id", documents), ("item_id", benchmark)))
    return (
        map_batches(hits.select("doc_id", "item_id", "position", "around", "item_around"), verify,
                    f"{ids}, position long, n_equal long")
        .groupBy("doc_id", "item_id")
        .agg(F.min("position").alias("position"), F.max("n_equal").alias("n_equal"))
    )


def remove_leaks(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that leak no benchmark item, with all their columns.

    Rows are judged one by one, also when they share an id or have none.
    """
    key = row_key(documents["doc_id"], documents["text"])
    leaks = find_leaks(documents.select(key.alias("doc_id"), "text"), benchmark, **settings).select(
        F.col("doc_id").alias("leaking_key")).distinct()
    return documents.join(leaks, key == leaks["leaking_key"], "left_anti")
