"""Counting keys over the whole corpus and handing the counts back to the documents they came from.

Documents are gathered in blocks. A block names each of its different keys once,
however often its documents use it, and those rows alone are shuffled: no key
brings more rows to a task than there are blocks. The corpus-wide values then
meet their block again, where a Python function applies them to its documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY_TYPE = pa.list_(pa.struct([("key", pa.int64()), ("amount", pa.int64())]))
KEY_SCHEMA = "array<struct<key: long, amount: long>>"


def block_numbers() -> Iterator[int]:
    """Numbers for the blocks of this task that no other task of the job gives."""
    return count(TaskContext.get().partitionId() << 32)


def packed(rows: pa.Table) -> bytes:
    """A table as one compressed value."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(rows)
    return out.getvalue().to_pybytes()


def unpacked(data: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(data.as_buffer()).read_all()


def key_list(keys: np.ndarray, amounts: np.ndarray) -> pa.Array:
    """A list column of one row that names every key with its amount."""
    pairs = pa.StructArray.from_arrays([pa.array(keys.view(np.int64)), pa.array(amounts.astype(np.int64))], ["key", "amount"])
    return pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), pairs)


def summed(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in ascending order, and the sum of each one's amounts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(amounts[order], first) if len(first) else amounts[:0]


def corpus_totals(blocks: DataFrame, column: str) -> DataFrame:
    """``block, key, total``: each key that a block names, with the sum of its amounts in all blocks."""
    total = F.sum("amount").over(Window.partitionBy("key"))
    return blocks.select("block", F.inline(column)).select("block", "key", total.alias("total"))


def apply_to_blocks(
    blocks: DataFrame, values: DataFrame, function: Callable[[dict[str, pa.Table], pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call ``function`` with the packed columns of each block, unpacked by name, and its rows of ``values``."""

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        return function({name: unpacked(block.column(name)[0]) for name in block.column_names if name != "block"}, found)

    # Under another name the column is not mixed up with that of the blocks it was derived from.
    return blocks.groupBy("block").cogroup(values.withColumnRenamed("block", "home").groupBy("home")).applyInArrow(run, schema)


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each stretch of ``values`` between two ends."""
    upto = np.concatenate([[0], np.cumsum(values)])[ends]
    return np.diff(upto)
