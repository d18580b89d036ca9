"""Exact stratified samples, seeded shuffles and dense ids.

Selection and order depend only on the seed and the row values: each row gets
a seeded 64-bit hash and rows are ranked by it with ``add_positions``. The
sample and the shuffle use different salts, so the order of a sample is
independent of which rows were chosen. ``sampleBy`` is not used because its
per-stratum counts are only approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.operators.barriers import materialize as compute_once
from ticketflow.operators.ordering import add_positions, seeded_hash

SAMPLE_SALT = "sample"
SHUFFLE_SALT = "shuffle"


class SamplingError(ValueError):
    """The requested stratified sample cannot be drawn exactly."""


def check_strata(clean: DataFrame, size: int, by: str = "true_category") -> int:
    """The number of rows to draw from each stratum, for ``size`` rows in all.

    Fails on empty input, on a size that the strata cannot share equally, and on
    a stratum with fewer rows than its share. One row, with the number of strata
    and the smallest of them, reaches the driver.
    """
    strata = clean.groupBy(F.col(by).cast("string").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    found = strata.agg(F.count(F.lit(1)).alias("strata"), F.min(F.struct("rows", "name")).alias("smallest")).first()
    if not found["strata"]:
        raise SamplingError("There are no rows to draw from.")
    share, rest = divmod(size, found["strata"])
    if rest:
        raise SamplingError(f"{size} rows cannot be shared equally by {found['strata']} values of {by!r}.")
    if found["smallest"]["rows"] < share:
        raise SamplingError(f"{by} = {found['smallest']['name']!r} can give {found['smallest']['rows']} of {share} rows.")
    return share


def stratified_sample(rows: DataFrame, size: int = 200, seed: int = 42, by: str = "true_category") -> DataFrame:
    """Exactly ``size / k`` distinct rows from each of the ``k`` strata; repeated rows count once.

    Rows with the smallest seeded hash in each stratum are kept. A size of 0
    or less returns every distinct row. The strata are checked first and a clear
    error is raised when the draw is impossible.

    Rows are told apart, counted and ranked by 128 bits of hashes and their stratum
    alone; the whole rows are read again for the few that were drawn. The draw ranks
    only the hash buckets that its last row can lie in (see ``add_positions``), so no
    task holds a whole stratum.
    """
    cols = list(rows.columns)
    if size <= 0:
        return rows.dropDuplicates(cols)
    hashed = rows.select("*", seeded_hash(seed, SAMPLE_SALT, cols).alias("_h"), seeded_hash(seed, "row", cols).alias("_row"))
    keys = compute_once(hashed.select(by, "_h", "_row").distinct())
    share = check_strata(keys, size, by)
    chosen = add_positions(keys, "_h", tie_cols=["_row"], group_cols=[by], out="_rank", keep_first=share)
    # As many rows as the caller asked for.
    drawn = hashed.join(F.broadcast(chosen.select("_h", "_row")), ["_h", "_row"], "left_semi")
    return drawn.select(*cols).dropDuplicates(cols)


def seeded_shuffle(
    df: DataFrame, seed: int = 42, start: int = 1, out: str = "position", materialize: bool = True
) -> DataFrame:
    """Number the rows ``start..start+n-1`` in a seeded random order.

    The same seed gives every row the same position whatever the partitioning
    or input order. Positions need two passes (bucket counts, then ranks);
    with ``materialize`` the input is computed once (see ``compute_once``).
    """
    cols = list(df.columns)
    if materialize:
        df = compute_once(df)
    hashed = df.withColumn("_h", seeded_hash(seed, SHUFFLE_SALT, cols))
    ranked = add_positions(hashed, "_h", tie_cols=cols, out=out, start=start)
    return ranked.select(F.col(out).cast("bigint").alias(out), *cols)


def next_ticket_id(tickets: DataFrame) -> int:
    """1 + the largest stored ticket id, or 1 for an empty table."""
    top = tickets.agg(F.max("id").alias("m")).collect()[0]["m"]
    return 1 if top is None else int(top) + 1


def assign_ids(df: DataFrame, seed: int = 42, start: int = 1, materialize: bool = True) -> DataFrame:
    """Dense ids ``start..start+n-1`` in the order of ``seeded_shuffle``."""
    shuffled = seeded_shuffle(df, seed=seed, start=start, out="id", materialize=materialize)
    return shuffled.select("id", *[c for c in df.columns])
