"""Running a Python function over the Arrow batches of a DataFrame on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

import ticketflow
from ticketflow.session import ship_packages


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``df.mapInArrow`` with this package importable on the executors."""
    ship_packages(df.sparkSession, ticketflow)
    return df.mapInArrow(function, schema)
