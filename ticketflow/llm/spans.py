"""Spans found in texts: places in code points, end exclusive, with a kind."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

Span = tuple[int, str, int]  # start, kind, end


def listed(spans: Iterable[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span, by start and then in the order of ``kinds``, joined by commas."""
    order = {kind: place for place, kind in enumerate(kinds)}
    found = sorted(spans, key=lambda span: (span[0], order[span[1]], span[2]))
    return ",".join([f"{kind}:{start}:{end}" for start, kind, end in found])


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def replaced(text: str, spans: Iterable[Span], mark: str) -> str:
    """The text with each span, or run of overlapping spans, replaced by ``mark``."""
    out, done = [], 0
    for start, _, end in sorted(spans, key=lambda span: span[0]):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])
