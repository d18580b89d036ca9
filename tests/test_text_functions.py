"""Text expressions against Python on seeded random strings."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ticketflow.functions.text import WHITESPACE, contains_token, folded_equal, replace_token_literally, strip_ws
from ticketflow.schemas import PRODUCT_PLACEHOLDER

TOKEN = re.compile(re.escape(PRODUCT_PLACEHOLDER), re.IGNORECASE | re.ASCII)
# Pieces the random strings are built from: every white-space character, the token in several
# letter cases, replacement metacharacters and non-ASCII text (all made up for the test).
PIECES = list(WHITESPACE) + [
    "{product_purchased}", "{PRODUCT_PURCHASED}", "{Product_Purchased}", "{product_purchase}", "{",
    "}", "$1", "\\", "\\1", "ß", "ſ", "Ｋ", "🙂", "a", "b c", "\n\n", "\"", ",",
]


def _strings(rng: random.Random, n: int) -> list[str | None]:
    out: list[str | None] = [None, ""]
    for _ in range(n):
        out.append("".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))))
    return out


def test_fill_and_strip_match_python(spark):
    rng = random.Random(20260110)
    texts = _strings(rng, 400)
    products = _strings(rng, len(texts) - 2)
    rows = list(zip(texts, products))
    df = spark.createDataFrame(rows, "t string, p string")
    got = df.select(
        strip_ws("t").alias("stripped"),
        strip_ws(replace_token_literally("t", "p", PRODUCT_PLACEHOLDER)).alias("filled"),
        contains_token("t", PRODUCT_PLACEHOLDER).alias("has"),
    ).collect()
    for (t, p), row in zip(rows, got):
        want_strip = None if t is None else t.strip(WHITESPACE)
        want_fill = None if t is None else TOKEN.sub(lambda _m: p or "", t).strip(WHITESPACE)
        want_has = None if t is None else bool(TOKEN.search(t))
        assert (row["stripped"], row["filled"], row["has"]) == (want_strip, want_fill, want_has), (t, p)
    assert df.where(F.col("t").isNotNull()).count() == len(rows) - 1


def test_dotless_i_is_a_letter_of_its_own(spark):
    row = spark.range(1).select(folded_equal(F.lit("\u0131"), F.lit("i")), folded_equal(F.lit("\u0131A"), F.lit("\u0131a")),
                                folded_equal(F.lit("I"), F.lit("i"))).first()
    assert tuple(row) == (False, True, True)
