"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers encode a space and the text. Where a token of each ends at the
same byte, the text is cut; the tokens between two cuts form a group, and every
token of the first tokenizer in it is linked with every one of the second. Common
ends are found by galloping: each end of the shorter list steps through the
longer one in doubling strides and then halves the last stride. How many
documents of the corpus link two ids tells how well they match.

Texts are cut before a space that follows another character, where neither
tokenizer joins anything, so equal words of a block are encoded and aligned once.

NULL and empty texts have no tokens, nor do texts that a tokenizer does not give
back byte for byte (such as those with the character that stands for a space in
sentencepiece models). Documents that repeat an id count separately.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.batches import map_batches
from ticketflow.llm.byte_bpe import stretches
from ticketflow.llm.corpus_counts import (KEY_SCHEMA, apply_to_blocks, block_numbers, corpus_totals, key_list, packed,
                                          sums)
from ticketflow.llm.storage import write_and_read
from ticketflow.llm.words import distinct, plain_strings, slices, spans

# Documents are encoded and counted in blocks of about this many bytes of text.
BLOCK_BYTES = 4_000_000

# Words handed to a tokenizer at once; its results are larger than the ids taken from them.
ENCODED_AT_ONCE = 20_000

# Words whose pairs are told apart at once.
COUNTED_AT_ONCE = 50_000

SPACE_MARK = "▁"

# Ids of both tokenizers fit in so many bits.
ID_BITS = 20


class Codec:
    """One tokenizer: ids of texts that start with a space, and the bytes of each id."""

    tokens: pa.BinaryArray

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of bytes that each id stands for."""
        return pc.binary_length(self.tokens).to_numpy()

    def ids(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each word, which starts with a space.

        Most words are encoded many at a time, joined by line ends, which is much
        quicker. A word that ends in white space could melt into the line end, and
        one with the space mark changes its length, so those go one by one.
        """
        last = pc.utf8_rtrim_whitespace(words)
        joins = pc.and_(pc.equal(last, words), pc.invert(pc.match_substring(words, SPACE_MARK)))
        joins = joins.to_numpy(zero_copy_only=False)
        plain = words.filter(pa.array(joins))
        parts = [self._encode_joined(plain[at : at + ENCODED_AT_ONCE]) for at in range(0, len(plain), ENCODED_AT_ONCE)]
        parts.append(pa.array(self.ids(words.filter(pa.array(~joins)).to_pylist()), pa.list_(pa.int32())))
        return pa.concat_arrays(parts).take(pa.array(np.argsort(np.argsort(~joins, kind="stable"))))

    def _encode_joined(self, words: pa.StringArray) -> pa.ListArray:
        ids = np.array(self.ids(["\n".join(words.to_pylist())])[0], np.int32)
        ends = np.cumsum(self.sizes[ids])
        upto = np.cumsum(pc.binary_length(words).to_numpy() + 1)
        # Ids of each word, without the line end after it.
        first = np.concatenate([[0], np.searchsorted(ends, upto[:-1]) + 1])
        last = np.searchsorted(ends, upto - 1) + 1
        return pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(last - first)]), pa.int32()), pa.array(ids[spans(first, last - first)]))


class ByteLevelCodec(Codec):
    """A byte-level BPE tokenizer from the JSON text that describes it."""

    def __init__(self, model: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in shown]
        # Bytes that have no visible character of their own are written as the characters from U+0100 on.
        bytes_of = {chr(byte): byte for byte in shown} | {chr(256 + n): byte for n, byte in enumerate(hidden)}
        vocabulary = {place: token for token, place in self.tokenizer.get_vocab().items()}
        self.tokens = pa.array(
            [bytes(bytes_of.get(c, 0) for c in vocabulary.get(place, "")) for place in range(max(vocabulary) + 1)], pa.binary())

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class PieceCodec(Codec):
    """A sentencepiece model, which puts a space before each text by itself."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(self.model.get_piece_size())
        self.tokens = pa.array(
            [bytes([int(piece[3:5], 16)]) if self.model.is_byte(place) else piece.replace(SPACE_MARK, " ").encode()
             for place, piece in ((place, self.model.id_to_piece(place)) for place in numbers)], pa.binary())
        self.space = [self.model.piece_to_id(SPACE_MARK)]

    def ids(self, texts: list[str]) -> list[list[int]]:
        found = self.model.encode([text[1:] for text in texts], num_threads=1)
        return [ids if len(text) > 1 else self.space for text, ids in zip(texts, found)]


def common_ends(first: pa.ListArray, second: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Places, in the flattened lists, of the values that both lists of a row hold; lists ascend strictly."""
    a, b = (np.asarray(side.offsets).astype(np.int64) for side in (first, second))
    values = np.concatenate([np.asarray(first.flatten()), np.asarray(second.flatten())])
    b = b - b[0] + a[-1] - a[0]
    a = a - a[0]
    swap = np.diff(a) > np.diff(b)
    short, long = np.where(swap, b[:-1], a[:-1]), np.where(swap, a[:-1], b[:-1])
    sizes = np.minimum(np.diff(a), np.diff(b))
    place = spans(short, sizes)
    wanted = values[place]
    low, top = np.repeat(long, sizes), np.repeat(long + np.maximum(np.diff(a), np.diff(b)), sizes)
    # Gallop: the wanted value lies at or after ``low`` and before ``high``.
    stride, active = 1, np.arange(len(place))
    high = top.copy()
    while len(active):
        probe = low[active] + stride
        inside = probe < top[active]
        active, probe = active[inside], probe[inside]
        passed = values[probe] > wanted[active]
        high[active[passed]] = probe[passed]
        active = active[~passed]
        low[active] = probe[~passed]
        stride *= 2
    # Halve what is left between the last two strides.
    while True:
        active = np.flatnonzero(high - low > 1)
        if not len(active):
            break
        middle = (low[active] + high[active]) // 2
        passed = values[middle] > wanted[active]
        high[active[passed]] = middle[passed]
        low[active[~passed]] = middle[~passed]
    held = low < top
    held[held] = values[low[held]] == wanted[held]
    place, low, swapped = place[held], low[held], np.repeat(swap, sizes)[held]
    return np.where(swapped, low, place), np.where(swapped, place, low) - a[-1]


def _ends(ids: pa.ListArray, sizes: np.ndarray) -> pa.ListArray:
    """Where each token ends, in bytes from the start of its row."""
    at = np.asarray(ids.offsets)
    upto = np.concatenate([[0], np.cumsum(sizes[ids.values.to_numpy()])])
    return pa.ListArray.from_arrays(ids.offsets, pa.array(upto[1:] - np.repeat(upto[at[:-1]], np.diff(at))))


@dataclass
class Groups:
    """Groups of aligned tokens: how many each row has, and each one's first token (and the end) on both sides."""

    counts: np.ndarray
    first: tuple[np.ndarray, np.ndarray]

    @property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return np.diff(self.first[0]), np.diff(self.first[1])


def group_tokens(ids: tuple[pa.ListArray, pa.ListArray], sizes: tuple[np.ndarray, np.ndarray]) -> Groups:
    """The groups between common ends; both sides of every row must stand for the same bytes.

    ``sizes`` are the numbers of bytes that each id of both tokenizers stands for.
    """
    cuts = common_ends(*map(_ends, ids, sizes))
    rows = np.searchsorted(np.asarray(ids[0].offsets), cuts[0], "right") - 1
    return Groups(np.bincount(rows, minlength=len(ids[0])), tuple(np.concatenate([[0], own + 1]) for own in cuts))


def links(ids: tuple[pa.ListArray, pa.ListArray], groups: Groups) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, key and number of the linked id pairs of each group; the key holds the first id above the second."""
    sides = []
    for own, size in zip(ids, groups.sizes):
        group = np.repeat(np.arange(len(size)), size)
        found, amount = np.unique(group << ID_BITS | own.values.to_numpy(), return_counts=True)
        sides.append((found >> ID_BITS, found & (2**ID_BITS - 1), amount, np.bincount(found >> ID_BITS, minlength=len(size))))
    (group, id_a, amount_a, _), (_, id_b, amount_b, count_b) = sides
    first_b = np.concatenate([[0], np.cumsum(count_b)])[:-1]
    b = spans(first_b[group], count_b[group])
    a = np.repeat(np.arange(len(group)), count_b[group])
    rows = np.repeat(np.arange(len(groups.counts)), groups.counts)
    return rows[group[a]], id_a[a] << ID_BITS | id_b[b], amount_a[a] * amount_b[b]


def _listed_groups(ids: tuple[pa.ListArray, pa.ListArray], groups: Groups) -> pa.StringArray:
    """``a1,a2|b1`` of each group, joined by semicolons, for each row."""
    sides = []
    for own, first in zip(ids, groups.first):
        decimal = own.values.cast(pa.string())
        sides.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), decimal), ","))
    ends = np.concatenate([[0], np.cumsum(groups.counts)])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pc.binary_join_element_wise(*sides, "|")), ";")


def _encode_both(codecs: tuple[Codec, Codec], words: pa.StringArray) -> tuple[tuple[pa.ListArray, pa.ListArray], np.ndarray]:
    """Both tokenizers' ids of each word, and whether both stand for exactly its bytes (else there are none)."""
    ids, exact = [], np.ones(len(words), bool)
    for codec in codecs:
        own = codec.encode(words)
        spelt = pc.binary_join(pa.ListArray.from_arrays(own.offsets, codec.tokens.take(own.values)), b"")
        exact &= pc.equal(spelt, words.cast(pa.binary())).to_numpy(zero_copy_only=False)
        ids.append(own)
    if not exact.all():
        ids = [pc.if_else(pa.array(exact), own, pa.scalar([], own.type)) for own in ids]
        ids = [pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(own.value_lengths())]).astype(np.int32), own.flatten())
               for own in ids]
    return tuple(ids), exact


def align(codecs: tuple[Codec, Codec], part: pa.RecordBatch, block: int) -> pa.RecordBatch:
    """One block: its aligned documents, and each linked id pair with the number of documents that hold it."""
    texts = plain_strings(part.column("text"))
    parts, counts = stretches(pc.binary_join_element_wise("", texts, " "))
    coded = parts.dictionary_encode()
    order = coded.indices.to_numpy()
    ids, exact = _encode_both(codecs, coded.dictionary)
    rows = np.repeat(np.arange(len(texts)), counts)
    whole = (np.bincount(rows, ~exact[order], minlength=len(texts)) == 0) & (pc.binary_length(texts).to_numpy() > 0)
    order, rows = order[whole[rows]], rows[whole[rows]]
    counts = np.where(whole, counts, 0)
    groups = group_tokens(ids, tuple(codec.sizes for codec in codecs))
    row, pair, _ = links(ids, groups)
    # Each document's different words, and from them its different pairs, some documents at a time.
    upto = np.searchsorted(row, np.arange(len(coded.dictionary) + 1))
    found = distinct(pair)
    number, amount = np.searchsorted(found, pair).astype(np.int32), np.zeros(len(found), np.int64)
    ends = np.concatenate([[0], np.cumsum(counts)])
    cuts = np.searchsorted(ends, np.arange(0, ends[-1], COUNTED_AT_ONCE))
    for start, end in zip(ends[cuts], [*ends[cuts[1:]], ends[-1]]):
        used = distinct(rows[start:end] << 32 | order[start:end])
        word = used & 0xFFFFFFFF
        size = upto[word + 1] - upto[word]
        held = distinct(np.repeat(used >> 32 << 32, size) | number[spans(upto[word], size)])
        amount += np.bincount(held & 0xFFFFFFFF, minlength=len(found))
    ends = pa.array(ends, pa.int32())
    listed = pc.binary_join(pa.ListArray.from_arrays(ends, _listed_groups(ids, groups).take(pa.array(order))), ";")
    digests = [sha256(text.encode()).hexdigest() if own else "" for text, own in zip(listed.to_pylist(), whole)]
    documents = pa.table({
        "doc_id": part.column("doc_id"), "groups_sha256": pa.array(digests, pa.string()),
        "words": pa.ListArray.from_arrays(ends, pa.array(order.astype(np.int32)))})
    # Lengths and ids on their own compress better than lists, whose offsets never repeat.
    parts = [documents, pa.table([own.value_lengths() for own in ids], ["a", "b"]), *(pa.table([own.values], ["id"]) for own in ids)]
    return pa.RecordBatch.from_arrays(
        [pa.array([block]), *(pa.array([packed(part)]) for part in parts), key_list(found[amount > 0], amount[amount > 0])],
        ["block", "documents", "lengths", "a", "b", "pairs"])



def _finish(block: dict[str, pa.Table], found: pa.Table, best: np.ndarray, sizes: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """The finished rows of a block, from the corpus-wide count of each of its id pairs and the highest of each first id."""
    documents = block["documents"].combine_chunks()
    ids = tuple(pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(block["lengths"].column(side))]), pa.int32()),
        block[side].column("id").combine_chunks()) for side in ("a", "b"))
    groups = group_tokens(ids, sizes)
    row, pair, amount = links(ids, groups)
    total = np.zeros(len(pair), np.int64)
    if found.num_rows:
        order = np.argsort(found.column("key").to_numpy())
        place = np.searchsorted(found.column("key").to_numpy()[order], pair)
        # Pairs only of words whose documents have no tokens were not counted, and are not used below.
        total = found.column("total").to_numpy()[order][np.minimum(place, len(order) - 1)]
    words = documents.column("words").combine_chunks()
    upto = np.searchsorted(row, np.arange(len(ids[0]) + 1))
    columns = {
        "n_a": ids[0].value_lengths().to_numpy(), "n_b": ids[1].value_lengths().to_numpy(), "n_groups": groups.counts,
        "n_links": sums(amount, upto), "n_best": sums(amount * (total == best[pair >> ID_BITS]), upto),
        "count_sum": sums(amount * total, upto)}
    used, ends = words.values.to_numpy(), np.asarray(words.offsets)
    return pa.table({
        "doc_id": documents.column("doc_id"),
        **{name: pa.array(sums(own.astype(np.int64)[used], ends)) for name, own in columns.items()},
        "groups_sha256": documents.column("groups_sha256")})


def align_tokens(documents: DataFrame, byte_level_model: str, piece_model: bytes) -> DataFrame:
    """Per document: tokens on both sides, groups, links, and how common its links are in the corpus.

    ``byte_level_model`` is the JSON text of a byte-level BPE tokenizer,
    ``piece_model`` a serialised sentencepiece model. Returns ``doc_id, n_a, n_b,
    n_groups, n_links, n_best`` (links to the partner that most documents link the
    first id with), ``count_sum`` (documents that hold a link, summed over links) and
    ``groups_sha256``.
    """
    context = documents.sparkSession.sparkContext
    models = context.broadcast((byte_level_model, piece_model))

    def encode(batches):
        codecs, numbers = (ByteLevelCodec(models.value[0]), PieceCodec(models.value[1])), block_numbers()
        for batch in batches:
            for part in slices(batch, size=BLOCK_BYTES):
                yield align(codecs, part, next(numbers))

    blocks = write_and_read(map_batches(
        documents.select("doc_id", "text"), encode,
        f"block long, documents binary, lengths binary, a binary, b binary, pairs {KEY_SCHEMA}"), "aligned")
    counts = blocks.select(F.inline("pairs")).groupBy("key").agg(F.sum("amount").alias("total"))
    # One row for each id of the first tokenizer that occurs, so never more than its vocabulary holds.
    highest = counts.groupBy(F.shiftright("key", ID_BITS).alias("id")).agg(F.max("total").alias("total")).toArrow()
    codecs = ByteLevelCodec(byte_level_model), PieceCodec(piece_model)
    best = np.zeros(len(codecs[0].tokens), np.int64)
    best[highest["id"].to_numpy()] = highest["total"].to_numpy()
    given = context.broadcast((best, tuple(codec.sizes for codec in codecs)))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return apply_to_blocks(
        blocks.drop("pairs"), corpus_totals(blocks, "pairs"), lambda block, found: _finish(block, found, *given.value),
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
