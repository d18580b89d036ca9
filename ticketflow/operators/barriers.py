"""Keeping expensive computed columns from being recomputed by later filters.

Catalyst pushes a filter below a projection by substituting the projected
expressions into the filter condition. For cheap expressions that is a win;
for expensive ones (regex fills over long texts, JSON parsing) the work is
then done once in the filter and again in the projection, and large
expressions can outgrow the code generator. Re-emitting the rows through a
one-element ``inline`` makes the columns generator outputs, which cannot be
substituted, so filters stay above the computation and each value is
computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_computed(df: DataFrame) -> DataFrame:
    """``df`` unchanged, with its columns shielded from filter substitution."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, when the session has a checkpoint folder.

    Multi-pass steps (strata check then draw, bucket counts then ranks, check
    then append) read the result more than once. With a checkpoint folder
    (``spark.checkpoint.dir``) the result is written there once; without one
    each pass recomputes it, which gives the same rows because every order
    used here is a deterministic function of the data.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        return df.checkpoint()
    return df
