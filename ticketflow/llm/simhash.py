"""Near-duplicate documents by SimHash fingerprints, linked with BK-trees.

A fingerprint has a bit for each of 64 places, set when over half of the text's
shingle hashes have it. Fingerprints link when few bits differ. Candidates are
split into shards that share two of six bit blocks (fingerprints with at most
four differing bits always share two), so that no pair is missed. Every shard
gets a BK-tree: children hang from their parent by their integer Hamming
distance, and a search follows only edges within the radius of its own distance.
The trees of a partition form one forest in numpy arrays that is searched for
many fingerprints at once. A shard passes on one link per fingerprint, not all
its pairs, and Spark joins the links into components.

NULL and empty texts have the fingerprint zero and link like any others. Rows
that repeat an id belong to one document. A NULL id never stands for a component
that has another one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.batches import map_batches
from ticketflow.llm.components import connected
from ticketflow.llm.keys import row_key
from ticketflow.llm.storage import materialize
from ticketflow.llm.words import plain_strings, slices, spans

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# Searches are worked off in pieces of about this many (fingerprint, node) pairs.
STEP = 500_000


def fingerprints(texts: list[str], width: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of each text; letters A to Z count as lower case."""
    out, hashes, counts = np.zeros(len(texts), np.uint64), [], []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        words = text.encode().lower().split()
        line = b" ".join(words)
        ends = np.cumsum([len(word) + 1 for word in words]).tolist()
        if len(words) <= width:
            own = [digest(line, SEED)] if words else []
        else:
            own = [digest(line[a : b - 1], SEED) for a, b in zip([0, *ends], ends[width - 1 :])]
        hashes += own
        counts.append(len(own))
    counts = np.array(counts, np.int64)
    filled = np.flatnonzero(counts)
    if len(filled):
        bits = np.unpackbits(np.array(hashes, np.uint64).astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        firsts = (np.cumsum(counts) - counts)[filled]
        votes = np.add.reduceat(bits, firsts, axis=0, dtype=np.int32) * 2 > counts[filled][:, None]
        out[filled] = np.packbits(votes, axis=1).view(">u8").ravel()
    return out


class BkForest:
    """One BK-tree for each group of different values."""

    def __init__(self, values: np.ndarray, groups: np.ndarray) -> None:
        """``groups`` is ascending; a group's first value is its root."""
        self.values = values
        first = np.ones(len(values), bool)
        first[1:] = groups[1:] != groups[:-1]
        self.roots = np.flatnonzero(first)[np.cumsum(first) - 1]
        waiting, above = np.flatnonzero(~first), self.roots[~first]
        keys, nodes = [], []
        while len(waiting):
            edge = above * 65 + np.bitwise_count(values[waiting] ^ values[above])
            order = np.argsort(edge, kind="stable")
            edge, waiting = edge[order], waiting[order]
            new = np.ones(len(edge), bool)
            new[1:] = edge[1:] != edge[:-1]
            keys.append(edge[new])
            nodes.append(waiting[new])
            above = waiting[new][np.cumsum(new) - 1][~new]
            waiting = waiting[~new]
        self.keys = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        order = np.argsort(self.keys)
        self.keys, self.nodes = self.keys[order], (np.concatenate(nodes) if nodes else self.keys)[order]

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places in one group whose values differ in at most ``radius`` bits."""
        every = np.arange(len(self.values))
        todo = [(every[start : start + STEP], self.roots[start : start + STEP]) for start in range(0, len(every), STEP)]
        while todo:
            query, node = todo.pop()
            apart = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            hit = (apart <= radius) & (node < query)
            yield query[hit], node[hit]
            low = np.searchsorted(self.keys, node * 65 + np.maximum(apart - radius, 0))
            count = np.searchsorted(self.keys, node * 65 + np.minimum(apart + radius, 64), side="right") - low
            upto = np.cumsum(count)
            cuts = [0, *np.searchsorted(upto, np.arange(STEP, upto[-1] if len(upto) else 0, STEP)).tolist(), len(query)]
            for start, end in zip(cuts, cuts[1:]):
                if end > start and count[start:end].any():
                    part = slice(start, end)
                    todo.append((np.repeat(query[part], count[part]), self.nodes[spans(low[part], count[part])]))


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the classes of ``a`` and ``b``; a label is the place of an earlier member of the class."""
    while len(a):
        for side in (a, b):
            while not np.array_equal(up := labels[side], side):
                side[:] = up
        differ = a != b
        a, b = a[differ], b[differ]
        labels[np.maximum(a, b)] = np.minimum(a, b)


def links(values: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A link from each value to an earlier member of its class within the group, if it has one."""
    labels = np.arange(len(values))
    for a, b in BkForest(values, groups).near(radius):
        _merge(labels, a.copy(), b.copy())
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return values[linked], values[labels[linked]]


def _shards(fingerprint: str, radius: int) -> Column:
    """Keys of the shards of a fingerprint: two more blocks than bits may differ, any two of which are shared."""
    blocks = radius + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [F.shiftrightunsigned(fingerprint, a).bitwiseAND(2 ** (b - a) - 1) for a, b in zip(edges, edges[1:])]
    return F.array(*[F.struct(F.lit(n).alias("table"), parts[i].alias("one"), parts[j].alias("two"))
                     for n, (i, j) in enumerate(combinations(range(blocks), 2))])


def _link_shards(distinct: DataFrame, radius: int) -> DataFrame:
    keyed = distinct.select("fingerprint", F.inline(_shards("fingerprint", radius))).select(
        F.xxhash64("table", "one", "two").alias("shard"), "fingerprint")

    def run(batches):
        held, size = [], 0

        def flush(parts: list[pa.RecordBatch], last: bool) -> tuple[pa.RecordBatch | None, list]:
            table = pa.Table.from_batches(parts)
            shards, values = (table[name].to_numpy() for name in ("shard", "fingerprint"))
            whole = len(shards) if last else int(np.searchsorted(shards, shards[-1]))
            if whole == 0:
                return None, parts
            pairs = links(values[:whole].view(np.uint64), shards[:whole], radius)
            out = pa.RecordBatch.from_arrays([pa.array(side.view(np.int64)) for side in pairs], ["a", "b"])
            return out, table.slice(whole).to_batches()

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
            if size >= STEP:
                out, held = flush(held, False)
                size = 0
                if out:
                    yield out
        if held:
            yield flush(held, True)[0]

    return map_batches(keyed.repartition("shard").sortWithinPartitions("shard", "fingerprint"), run, "a long, b long")


def group_near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    ``component_id`` is the smallest id that a chain of links reaches. ``width``
    is the number of words in a shingle, ``max_bits`` how many bits of linked
    fingerprints may differ.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, size=1_000_000):
                found = fingerprints(plain_strings(part.column("text")).to_pylist(), width)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))],
                                                 ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    marked = materialize(map_batches(documents.select("doc_id", "text"), run, f"doc_id {kind}, fingerprint long"))
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    joined = connected(_link_shards(distinct.select("fingerprint"), max_bits))
    classes = distinct.join(joined, distinct["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("class"))
    least = classes.groupBy("class").agg(F.min("least_id").alias("component_id"))
    named = classes.join(least, "class").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each component, with all its columns: the one with the smallest id.

    Documents without an id come last. Of several texts with that id one stays,
    and of rows that repeat both id and text any one.
    """
    # Repeated rows are dropped first, by a partial aggregate, so that they never meet in one task.
    keyed = documents.select(
        row_key(documents["doc_id"], documents["text"]).alias("key"), F.struct(*documents.columns).alias("row")
    ).dropDuplicates(["key"])
    extra = group_near_duplicates(
        documents.select(row_key(documents["doc_id"], documents["text"]).alias("doc_id"), "text"), width, max_bits
    ).where("doc_id != component_id").select(F.col("doc_id").alias("extra_key")).distinct()
    return keyed.join(extra, keyed["key"] == extra["extra_key"], "left_anti").select("row.*")
