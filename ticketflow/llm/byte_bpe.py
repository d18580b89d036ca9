"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

The vocabulary (``.tiktoken``: a base64 token and its rank on each line) is
serialised directly as a sentencepiece BPE model: every byte becomes one
character, every token one piece whose score is its negative rank, and text is
left as it is (identity normalisation). Texts are split into pre-tokens by the
tokenizer's pattern, each pre-token is encoded on its own, and ids are decoded by
mapping pieces back to bytes. A pre-token that is itself in the vocabulary gets
its own id, as the format's reference encoder does. Special tokens are not used.

NULL texts are encoded as empty ones: no ids. Any text, whatever its length or
characters, decodes to exactly its UTF-8 bytes.
"""

from __future__ import annotations

import base64
import struct
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame

from ticketflow.llm.batches import map_batches
from ticketflow.llm.words import SPACE, buffer_of, plain_strings, slices, spans, strings_from

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts are encoded in slices of about this many bytes; equal words of a slice are encoded once.
SLICE_BYTES = 3_000_000

# Bytes 0 to 255 stand as the characters U+0100 to U+01FF, none of which is white space or a control character.
_TO_CHARACTERS = {byte: 0x100 + byte for byte in range(256)}


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a local rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: an integer, a float or a length-prefixed string or message."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARACTERS)


def serialised_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece model whose piece ids are the ranks; one unknown piece, never used, follows them."""
    tokens = {rank: token for token, rank in ranks.items()}
    size = max(tokens) + 1
    pieces = []
    for rank in range(size):
        token = tokens.get(rank)
        text, kind = (characters(token), 1) if token is not None else (f"unused {rank}", 5)
        pieces.append(_field(1, _field(1, text.encode()) + _field(2, -float(rank)) + _field(3, kind)))
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(4, size + 1) + _field(40, size) + _field(41, 2**64 - 1)
                     + _field(42, 2**64 - 1) + _field(43, 2**64 - 1))
    normaliser = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + unknown + trainer + normaliser


def stretches(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The texts cut into parts that hold whole pre-tokens, and how many parts each text has.

    A space after another character starts a pre-token, so texts are cut there:
    most parts are then words that repeat and need encoding once. Where the
    space may belong to a longer gap (ASCII or other white space) nothing is cut.
    """
    data, at = buffer_of(texts)
    gap, high = SPACE[data] | ((data >= 28) & (data <= 31)), data >= 128
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        cut[1:-1] = (data[1:] == 32) & ~gap[:-1]
        cut[1:-2] &= ~high[:-2] | ~(gap[2:] | high[2:])
    cut[at[:-1]] = True
    starts = np.flatnonzero(cut[:-1])
    return strings_from(data, np.diff(starts, append=len(data))), np.diff(np.searchsorted(starts, at))


class ByteBpe:
    """Encodes and decodes texts with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.split = regex.compile(pattern)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialised_model(ranks))
        tokens = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())
        merged = self.model.encode([characters(token) for token in ranks], num_threads=1)
        # Tokens that merging does not yield; a pre-token that equals one still gets its id.
        self.whole = {characters(token): [rank] for (token, rank), ids in zip(ranks.items(), merged) if ids != [rank]}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text."""
        parts, counts = stretches(plain_strings(texts))
        coded = parts.dictionary_encode()
        split = [self.split.findall(part) for part in coded.dictionary.to_pylist()]
        pieces = [characters(piece.encode()) for piece in chain.from_iterable(split)]
        ids = self.model.encode(pieces, num_threads=1)
        if self.whole:
            ids = [self.whole.get(piece, own) for piece, own in zip(pieces, ids)]
        # From ids of pieces to ids of the different parts, then to those of all parts in order.
        upto = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))])
        flat = np.fromiter(chain.from_iterable(ids), np.int32, upto[-1])
        first = upto[np.concatenate([[0], np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))])]
        order = coded.indices.to_numpy()
        lengths = np.diff(first)[order]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat[spans(first[:-1][order], lengths)]))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of ids stands for."""
        return _joined(self.tokens, ids, b"")


def _joined(names: pa.Array, ids: pa.ListArray, between: bytes) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names.take(ids.values)), between)


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` (the token ids) of every document."""
    return _with_codec(documents, ranks, pattern, "ids array<int>", lambda codec, texts: [codec.encode(texts)])


def round_trip_digests(documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """For each document its number of tokens, a digest of its ids and one of the bytes they decode to."""

    def columns(codec: ByteBpe, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        decimal = pa.array([str(rank).encode() for rank in range(len(codec.tokens))], pa.binary())
        digests = ([sha256(text).hexdigest() for text in joined.to_pylist()]
                   for joined in (_joined(decimal, ids, b","), codec.decode(ids)))
        return [ids.value_lengths().cast(pa.int64()), *(pa.array(own, pa.string()) for own in digests)]

    return _with_codec(documents, ranks, pattern, "n_tokens long, ids_sha256 string, decoded_sha256 string", columns)


def _with_codec(documents: DataFrame, ranks: dict[bytes, int], pattern: str, schema: str, columns) -> DataFrame:
    given = documents.sparkSession.sparkContext.broadcast(ranks)
    names = ["doc_id", *(part.split()[0] for part in schema.split(", "))]

    def run(batches):
        codec = ByteBpe(given.value, pattern)
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns(codec, part.column("text"))], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), run, f"doc_id {kind}, {schema}")
