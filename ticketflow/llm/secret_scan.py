"""Scanning documents for credentials.

One pass of an Aho-Corasick automaton over the lower-cased text finds the
keywords that every kind of credential but one starts with; regular expressions
are tried only at those places. Access tokens that carry a checksum are kept
only if it is right, which tells real ones from look-alikes. Long runs of
hexadecimal digits have no keyword and are searched for directly.

Kinds: ``assign`` (a value given to a password, secret, token or API key),
``access`` (cloud access key ids), ``hex`` (24 or more hexadecimal digits), and
``github`` and ``npm`` (tokens whose last six characters are the CRC-32 of the
thirty before them, in base 62). NULL texts hold none. Overlapping finds of
different kinds are all reported.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from ticketflow.llm.batches import map_batches
from ticketflow.llm.spans import Span, digest, listed, replaced
from ticketflow.llm.words import slices

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm")

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# Each keyword with the kind whose expression is tried where it starts.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access", "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github",
    "ghr_": "github", "npm_": "npm",
}


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for keyword, kind in KEYWORDS.items():
        found.add_word(keyword, (len(keyword), kind))
    found.make_automaton()
    return found


def checksum(text: str) -> str:
    """The CRC-32 of the text in six base-62 digits."""
    value, out = zlib.crc32(text.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _DIGITS[digit] + out
    return out


def find_secrets(text: str, keywords: ahocorasick.Automaton) -> list[Span]:
    found = [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    done = dict.fromkeys(KINDS, 0)
    # Dotted capital I is the only character that lower() makes longer, which would shift the places.
    for last, (length, kind) in keywords.iter(text.replace("İ", "I").lower()):
        start = last + 1 - length
        if start < done[kind]:
            continue
        if kind == "assign":
            match = _ASSIGN.match(text, start)
            good = match and len(match[1]) >= 6
        elif kind == "access":
            match = _ACCESS.match(text, start)
            good = match and match.end() - start >= 20
        else:
            match = _CHECKED.match(text, start)
            good = match and checksum(match[1]) == match[2]
        if match:
            done[kind] = match.end()
        if good:
            found.append((start, kind, match.end()))
    return found


def scan_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: counts of the base kinds, a digest of their spans, and all spans.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = automaton()
        for batch in batches:
            for part in slices(batch):
                found = [find_secrets(text, keywords) if text else [] for text in part.column("text").to_pylist()]
                base = [[span for span in own if span[1] in BASE_KINDS] for own in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        *(pa.array([sum(s[1] == kind for s in own) for own in base], pa.int64()) for kind in BASE_KINDS),
                        pa.array([digest(listed(own, KINDS)) for own in base], pa.string()),
                        pa.array([listed(own, KINDS) for own in found], pa.string()),
                    ],
                    ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), run,
                       f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents, with all their columns, and every secret in ``text`` replaced by ``mark``."""
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = automaton()
        for batch in batches:
            for part in slices(batch):
                texts = pa.array([text and replaced(text, find_secrets(text, keywords), mark)
                                  for text in part.column("text").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [texts if i == place else part.column(i) for i in range(part.num_columns)], part.schema.names)

    return map_batches(documents, run, documents.schema)
