"""The raw help-desk export as a source.

The export may arrive as Parquet or as a headed CSV. Either way the five
required columns are checked before any other work, and they come back as
strings with their values unchanged: nothing is trimmed, NULL stays NULL, and
tokens such as ``NA`` stay text unless the caller lists them as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.schemas import RAW_REQUIRED_COLUMNS


class MissingColumnsError(ValueError):
    """The raw export lacks one or more required columns."""


def validate_columns(df: DataFrame, required: Sequence[str] = RAW_REQUIRED_COLUMNS) -> None:
    """Fail, listing what the export has and what it lacks, unless every required column is there."""
    if lacking := sorted(set(required).difference(df.columns)):
        raise MissingColumnsError(f"The raw export has no column {', '.join(lacking)}; it has {', '.join(df.columns)}.")


def select_required(
    df: DataFrame,
    na_values: Sequence[str] = (),
    keep: Sequence[str] = (),
    required: Sequence[str] = RAW_REQUIRED_COLUMNS,
) -> DataFrame:
    """Validate, then keep ``keep`` plus the required columns as strings.

    Values equal to one of ``na_values`` become NULL in the required columns.
    """
    validate_columns(df, required)
    cols = [F.col(c) for c in keep if c in df.columns]
    for c in required:
        value = F.col(c).cast("string")
        if na_values:
            value = F.when(value.isin(list(na_values)), F.lit(None).cast("string")).otherwise(value)
        cols.append(value.alias(c))
    return df.select(*cols)


def read_raw_tickets(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    na_values: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read the raw export at ``path`` (``parquet`` or headed ``csv``).

    CSV is read with every column as a string, quoted newlines and doubled
    quotes intact, and no NULL token other than an unquoted empty field.
    Quoted newlines need multi-line parsing, which cannot split a file, so
    each CSV file is read by one task: deliver a large export as many files,
    or convert it to Parquet once and read that.
    """
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("inferSchema", False)
            .csv(path)
        )
    else:
        df = spark.read.parquet(path)
    return select_required(df, na_values=na_values, keep=keep)
