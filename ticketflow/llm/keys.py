"""Telling the rows of a table apart when ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(doc_id: Column, text: Column) -> Column:
    """A key that is never NULL and equal only for rows with the same id and text; rows without an id come last."""
    return F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"))
