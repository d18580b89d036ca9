"""Seeded orders and dense positions that scale past one partition.

A global ``row_number()`` moves every row into a single task. Instead, rows are
ordered by a 64-bit seeded hash of their values. Because the hash is uniform,
its top bits split the rows into ordered buckets of about equal size with no
sampling pass. Positions are then

    offset(bucket) + row_number() within the bucket

where the offsets come from a small table of bucket counts (groups x buckets
rows). A hot group spreads over all buckets, so no single task holds it.

The order depends only on the seed and the row values, never on partitioning
or input order, so reruns and retried tasks give the same positions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(seed: int, salt: str, cols: Sequence[str]) -> Column:
    """A 64-bit hash of ``cols`` under ``seed`` and ``salt``.

    NULL flags are hashed too, so rows differing only in which column is NULL
    hash apart. Different salts give independent orders from one seed.
    """
    nulls = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), nulls, *[F.col(c) for c in cols])


def default_bucket_bits(df: DataFrame) -> int:
    """Enough buckets for several per shuffle partition, at least 1,024."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(10, min(20, math.ceil(math.log2(max(parts, 1) * 8))))


def add_positions(
    df: DataFrame,
    order_col: str,
    tie_cols: Sequence[str] = (),
    group_cols: Sequence[str] = (),
    out: str = "position",
    start: int = 1,
    keep_first: int | None = None,
    bucket_bits: int | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``out``: dense positions ``start, start+1, ...`` per group.

    Rows are ordered by the long column ``order_col`` (a seeded hash), then by
    ``tie_cols`` so equal hashes still order the same way on every run. With
    ``keep_first`` only rows whose position within the group is at most that
    many are returned, and buckets past the cutoff are dropped before the
    window, so a sample of ``n`` rows ranks about ``n`` rows per group. An
    ``order_col`` that is no uniform hash needs its own ``bucket``, an expression
    that never falls as ``order_col`` rises.
    """
    if bucket is None:
        bucket = F.shiftright(F.col(order_col), 64 - (bucket_bits or default_bucket_bits(df)))
    with_bucket = df.withColumn("_bucket", bucket)

    counts = with_bucket.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    if keep_first is not None:
        offsets = offsets.where(F.col("_offset") < F.lit(int(keep_first)))

    cond = [with_bucket["_bucket"] == offsets["_bucket"]] + [
        with_bucket[c].eqNullSafe(offsets[c]) for c in group_cols
    ]
    joined = with_bucket.join(offsets, cond, "inner").select(with_bucket["*"], offsets["_offset"])

    within = Window.partitionBy(*group_cols, "_bucket").orderBy(F.col(order_col), *[F.col(c) for c in tie_cols])
    ranked = joined.withColumn(out, F.col("_offset") + F.row_number().over(within) + F.lit(int(start) - 1))
    if keep_first is not None:
        ranked = ranked.where(F.col(out) < F.lit(int(start) + int(keep_first)))
    return ranked.drop("_bucket", "_offset")
