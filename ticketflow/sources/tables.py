"""Reading and writing the store's tables.

A *table folder* is any folder holding tables either as single Parquet files
(``<folder>/<name>.parquet``) or as Parquet directories (``<folder>/<name>``).
A *store* is a table folder this library writes to, and it is append-only:
nothing the library writes there is ever deleted or overwritten.

* Every append is written where no reader looks, under ``_staged``, and then moved
  in whole as the partition ``load_id=<load>``. Batch readers and file streams
  thus see complete loads only: an interrupted write stays invisible and its load
  can simply be written again, and a load that is already there (a retried job, a
  replayed micro-batch) is skipped. The file system must move a folder in one
  step, as HDFS and local disks do.
* Replacing the tickets starts a new *generation*: tickets, results, calls and
  stream checkpoints live under ``<store>/<generation>/``, published by a marker
  in ``<store>/_generations`` once they are complete. Readers use the newest
  generation, so results and calls of the old tickets disappear from view
  without being deleted. Templates, prices and raw exports belong to all generations.

Store tables are always read with the fixed schemas of ``ticketflow.schemas``:
columns missing from older files read as NULL, extra columns are dropped, and
a table that was never written reads as an empty DataFrame.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketflow import schemas

LOAD_COLUMN = "load_id"
STAGED = "_staged"
GENERATIONS = "_generations"

# Tables that every generation of a store shares.
SHARED_TABLES = ("prompt_templates", "cost_profiles", "raw_tickets")


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The sorted names of files and folders in ``path``; none when it does not exist."""
    fs, hpath = _file_system(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []


def table_paths(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Where the rows of table ``name`` lie: a delivered file, a folder of loads, or both."""
    root = folder if name in SHARED_TABLES else store_root(spark, folder)
    return [path for path in (f"{root}/{name}.parquet", f"{root}/{name}") if path_exists(spark, path)]


def table_path(spark: SparkSession, folder: str, name: str) -> str | None:
    """The first of ``table_paths``, or None."""
    return next(iter(table_paths(spark, folder, name)), None)


def read_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Scan table ``name`` of ``folder`` under ``schema``.

    With no schema the store schema of that name is used when there is one;
    other tables (templates, cost profiles, raw exports) read as stored. A
    missing table with a known schema reads as empty. Rows appended to a table
    that was delivered as a file are read together with the file.
    """
    schema = schema or schemas.STORE_SCHEMAS.get(name)
    paths = table_paths(spark, folder, name)
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"table {name!r} not found under {folder}")
        return spark.createDataFrame([], schema)
    parts = [_read_loads(spark, path, schema).drop(LOAD_COLUMN) for path in paths]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _read_loads(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    """The rows under ``path``, with their load when it holds loads."""
    if path.endswith(".parquet") or schema is None:
        return spark.read.parquet(path) if schema is None else spark.read.schema(schema).parquet(path)
    return spark.read.schema(T.StructType(schema.fields + [T.StructField(LOAD_COLUMN, T.StringType())])).parquet(path)


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """The prediction log under the current 15-column schema.

    Rows written before ``provider`` and ``model`` existed read them as NULL;
    a store with no results reads as an empty table. Nothing is filtered or
    deduplicated.
    """
    return read_table(spark, folder, "triage_results", schemas.TRIAGE_RESULTS)


def read_loads(spark: SparkSession, store: str, name: str, load: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows of store table ``name`` whose load id starts with ``load``; empty when there are none."""
    schema = schema or schemas.STORE_SCHEMAS[name]
    path = table_dir(spark, store, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return _read_loads(spark, path, schema).where(F.col(LOAD_COLUMN).startswith(load)).drop(LOAD_COLUMN)


def read_committed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all loads under ``path``; empty when there are none."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return _read_loads(spark, path, schema).drop(LOAD_COLUMN)


def new_load_id() -> str:
    """A fresh, unique load id for one append."""
    return uuid.uuid4().hex


def append_to_store(df: DataFrame, store: str, name: str, load_id: str, root: str | None = None) -> DataFrame:
    """Append ``df`` to store table ``name`` as load ``load_id``, once; return the load's rows as stored.

    ``root`` names a generation that is not published yet.
    """
    spark = df.sparkSession
    schema = schemas.STORE_SCHEMAS.get(name, df.schema)
    folder = f"{root}/{name}" if root else table_dir(spark, store, name)
    target = f"{folder}/{LOAD_COLUMN}={load_id}"
    if not path_exists(spark, target):
        staged = f"{folder}/{STAGED}/{uuid.uuid4().hex}"
        df.select(*schema.fieldNames()).write.parquet(staged)
        _move_in(spark, staged, target)
    return spark.read.schema(schema).parquet(target)


def loads_of(spark: SparkSession, store: str, name: str) -> set[str]:
    """The ids of the loads that store table ``name`` holds now."""
    names = names_in(spark, table_dir(spark, store, name))
    return {found.partition("=")[2] for found in names if found.startswith(f"{LOAD_COLUMN}=")}


def read_loads_since(spark: SparkSession, store: str, name: str, known: set[str]) -> DataFrame:
    """Rows of the loads that came after ``loads_of`` gave ``known``; no other file is read."""
    schema, folder = schemas.STORE_SCHEMAS[name], table_dir(spark, store, name)
    added = sorted(loads_of(spark, store, name) - known)
    if not added:
        # Known to be empty when a query is planned, so joins with it cost nothing.
        return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(*(f"{folder}/{LOAD_COLUMN}={load}" for load in added))


def _move_in(spark: SparkSession, staged: str, target: str) -> None:
    """Move a finished folder to its place in one step; fails when something is there already."""
    jvm = spark.sparkContext._jvm
    fs, source = _file_system(spark, staged)
    place = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(target))
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(place.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    plain = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context.rename(fs.makeQualified(source), place, plain)


def _touch(spark: SparkSession, path: str) -> None:
    fs, hpath = _file_system(spark, path)
    fs.create(hpath, False).close()


def create_table(df: DataFrame, store: str, name: str, load_id: str = "base") -> None:
    """Write the first rows of store table ``name``; fails if the table exists."""
    if path_exists(df.sparkSession, table_dir(df.sparkSession, store, name)):
        raise FileExistsError(f"The store already has a table {name!r}.")
    append_to_store(df, store, name, load_id)


def table_dir(spark: SparkSession, store: str, name: str) -> str:
    """The directory of store table ``name`` in the store's newest generation."""
    return f"{store_root(spark, store)}/{name}"


def current_generation(spark: SparkSession, store: str) -> str | None:
    """The store's newest generation, or None for a store never replaced.

    Generation names start with a zero-padded start time, so the newest sorts
    last; markers are only ever added.
    """
    names = names_in(spark, f"{store}/{GENERATIONS}")
    return names[-1] if names else None


def store_root(spark: SparkSession, folder: str) -> str:
    """``folder`` itself, or its newest generation when it has one."""
    gen = current_generation(spark, folder)
    return f"{folder}/{gen}" if gen else folder


def new_generation() -> str:
    """The name of a new generation; ``publish_generation`` makes it current."""
    return f"g{time.time_ns():020d}-{new_load_id()[:8]}"


def publish_generation(spark: SparkSession, store: str, generation: str) -> None:
    """Let readers use ``generation``, whose tables are complete."""
    _touch(spark, f"{store}/{GENERATIONS}/{generation}")


def checkpoint_location(spark: SparkSession, store: str, query_name: str) -> str:
    """Where stream ``query_name`` over ``store`` keeps its checkpoint (per generation)."""
    return f"{store_root(spark, store)}/_checkpoints/{query_name}"


class StoredTypeError(ValueError):
    """A stored column has another type than the store's schema."""


def setup_store(spark: SparkSession, store: str) -> DataFrame:
    """Create missing store tables empty and describe the resulting schemas.

    Idempotent: existing tables are never rewritten; older result tables that
    lack ``provider`` and ``model`` read them as NULL through ``read_table``.
    A stored column whose type differs from the store's schema is an error.
    Returns one row per column: ``table_name, position, column_name, data_type``.
    """
    rows = []
    for name in ("tickets", "triage_results"):
        schema = schemas.STORE_SCHEMAS[name]
        if not table_paths(spark, store, name):
            create_table(spark.createDataFrame([], schema), store, name)
        stored = {}
        for path in table_paths(spark, store, name):
            if path.endswith(".parquet") or any(n.startswith(f"{LOAD_COLUMN}=") or n.endswith(".parquet")
                                                for n in names_in(spark, path)):
                stored |= {f.name: f.dataType for f in spark.read.option("mergeSchema", True).parquet(path).schema}
        for position, field in enumerate(schema.fields, start=1):
            found = stored.get(field.name, field.dataType)
            if found != field.dataType:
                raise StoredTypeError(f"{name}.{field.name} is stored as {found.simpleString()}, "
                                      f"not {field.dataType.simpleString()}")
            rows.append((name, position, field.name, found.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )
