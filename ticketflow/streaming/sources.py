"""Streaming reads of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketflow.sources.tables import LOAD_COLUMN, SHARED_TABLES, store_root, table_path


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the rows of table ``name`` under ``folder``: those there already and those added later.

    One pattern covers the file that a table was delivered as and the loads
    appended beside it, so the stream sees what ``read_table`` sees; loads are
    moved in whole, so it never sees part of one.
    ``max_files_per_trigger`` bounds the work of each micro-batch.
    """
    if table_path(spark, folder, name) is None:
        raise FileNotFoundError(f"no table {name!r} under {folder}")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    root = folder if name in SHARED_TABLES else store_root(spark, folder)
    return reader.parquet(f"{root}/{name}{{.parquet,/*.parquet,/{LOAD_COLUMN}=*}}")
