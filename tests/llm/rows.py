"""Small made-up document tables, with odd rows and columns whose names the operators use themselves."""

from __future__ import annotations

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, id long, label int, seed long, "
          "position long, fingerprint string, leaking_id long, extra_id long, score double")

WORDS = [f"{a}{b}" for a in ("ba", "co", "du", "fé", "gi", "Ha") for b in ("ra", "lo.", "mi", "nu,", "pe")]


def sentence(rng: random.Random, low: int, high: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(rng.randint(low, high)))


def frame(spark, rows):
    """A table of (doc_id, text) rows with the columns of ``SCHEMA``."""
    filled = [(i, text, "xx", None, None if text is None else len(text), 7, 1, 3, 9, "f", i, i, 0.5) for i, text in rows]
    return spark.createDataFrame(filled, SCHEMA).repartition(3) if filled else spark.createDataFrame([], SCHEMA)


# Texts that are easily handled wrongly: none, blank, other white space, one very long word, many equal words.
ODD = [None, "", " \n\t ", "a b　c\x1cd", "x" * 30_000, "same " * 3_000, "\x00 \U0001f600 İı", "one"]
