"""Column expressions for text cleaning, all evaluated inside the JVM.

``strip_ws`` removes the same characters as Python's ``str.strip()``: the
Unicode White_Space set plus the four information separators U+001C-U+001F.
Spark's ``trim`` only removes spaces, so the set is passed to ``btrim``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points stripped from both ends of every text field: tab, newline, vertical
# tab, form feed, carriage return, U+001C-U+001F, space, next line, no-break
# space, ogham space mark, U+2000-U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space. These are
# exactly the characters for which Python's str.isspace() holds.
WHITESPACE_CODE_POINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)


def strip_ws(c: Column | str) -> Column:
    """Strip Unicode white space from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def token_pattern(token: str) -> str:
    """Java regex matching ``token`` literally, ignoring ASCII letter case."""
    return "(?i)\\Q" + token + "\\E"


def contains_token(c: Column | str, token: str) -> Column:
    """True when the text holds ``token`` with ASCII case ignored; NULL for NULL."""
    return _col(c).rlike(token_pattern(token))


def replace_token_literally(text: Column | str, value: Column | str, token: str) -> Column:
    """Replace every case-insensitive ``token`` in ``text`` with ``value``.

    The value is inserted literally: ``$`` and backslashes have no special
    meaning, and a value holding the token is not expanded again. Splitting on
    the token and joining with the value does this in one pass. A NULL value
    counts as the empty string; a NULL text stays NULL.
    """
    parts = F.split(_col(text), token_pattern(token), -1)
    return F.call_function("array_join", parts, F.coalesce(_col(value), F.lit("")))


def casefold(c: Column | str) -> Column:
    """Approximate Unicode case folding: upper-case, then lower-case.

    Dotless i folds to itself, but its upper case is the common I; a private-use
    character stands in for it meanwhile.
    """
    shielded = F.translate(_col(c), "\u0131", "\ue000")
    return F.translate(F.lower(F.upper(shielded)), "\ue000", "\u0131")


def folded_equal(pred: Column | str, truth: Column | str) -> Column:
    """Case-insensitive equality where a NULL on either side is False."""
    return F.coalesce(casefold(pred) == casefold(truth), F.lit(False))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
