"""Spreading CPU-heavy row work over the cluster.

A Parquet file with a single row group is read by a single task. Per-row work
that is expensive (JSON parsing, regex cleaning of long texts) would then run
on one core while the others idle. ``spread`` repartitions such an input
round-robin to the default parallelism (at most ``MAX_FAN_OUT`` pieces per
input partition); an input that already has enough partitions (any large
table) is returned unchanged, so no shuffle is added at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# A split holds at most spark.sql.files.maxPartitionBytes (128 MB by default), so fanning one out
# into more than this many pieces only adds empty tasks.
MAX_FAN_OUT = 128


def spread(df: DataFrame) -> DataFrame:
    """``df`` with at least the default parallelism of partitions.

    Pass a table scan or a narrow transformation of one (filters,
    projections): counting its partitions only lists files. On a plan with
    joins or aggregates, adaptive execution would run those stages to count
    the partitions, so such inputs should be repartitioned explicitly instead.
    """
    if df.isStreaming:
        return df
    current = df.rdd.getNumPartitions()
    target = min(df.sparkSession.sparkContext.defaultParallelism, MAX_FAN_OUT * max(current, 1))
    if current >= target:
        return df
    return df.repartition(target)
