"""Ingest: from the raw export to a ticket store.

The query functions read ``raw_tickets`` from a table folder and return one
cleaning stage each. ``ingest_tickets`` is the job: validate, clean, check for
placeholder residue, draw an exact stratified sample, number it in shuffled
order and store it as pending tickets, either replacing the store's tickets
(results, calls and stream checkpoints then start anew) or appending to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.operators import ingest as ig
from ticketflow.operators.barriers import materialize
from ticketflow.operators import sampling as sm
from ticketflow.plans.inputs import Tables
from ticketflow.functions.text import WHITESPACE_CODE_POINTS
from ticketflow.schemas import CLEAN_TICKET_COLUMNS, RAW_REQUIRED_COLUMNS
from ticketflow.sources.raw import read_raw_tickets as read_raw_export
from ticketflow.sources.tables import append_to_store, new_generation, new_load_id, publish_generation, read_table

SAMPLE_SIZE = 200
SEED = 42


class PlaceholderResidueError(ValueError):
    """Cleaned descriptions still hold the product placeholder."""


def read_raw_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).raw()


def fill_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    return ig.fill_placeholders(Tables(spark, folder).raw(keep=("ticket_id",)))


def normalize_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return ig.normalize_tickets(Tables(spark, folder).raw())


def drop_blank_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return ig.drop_blank_tickets(normalize_tickets(spark, folder))


def dedupe_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return ig.dedupe_tickets(drop_blank_tickets(spark, folder))


def placeholder_residue(spark: SparkSession, folder: str) -> DataFrame:
    return ig.placeholder_residue(fill_placeholders(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ig.category_counts(dedupe_tickets(spark, folder))


def raw_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ig.raw_quality_profile(Tables(spark, folder).raw())


def repeated_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ig.repeated_raw_rows(Tables(spark, folder).raw(keep=("ticket_id",)))


def conflicting_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label noise over the cleaned tickets; repeats collapse inside the operator."""
    return ig.conflicting_labels(drop_blank_tickets(spark, folder))


def stratified_sample(spark: SparkSession, folder: str, size: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    return sm.stratified_sample(drop_blank_tickets(spark, folder), size=size, seed=seed)


def seeded_shuffle(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    return sm.seeded_shuffle(dedupe_tickets(spark, folder), seed=seed)


def assign_ids(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Dense ids for the cleaned set, starting after the folder's largest ticket id."""
    start = sm.next_ticket_id(Tables(spark, folder).tickets())
    return sm.assign_ids(dedupe_tickets(spark, folder), seed=seed, start=start)


def check_residue(raw: DataFrame) -> None:
    """Fail when any filled description still holds the placeholder."""
    row = ig.placeholder_residue(ig.fill_placeholders(raw, keep=())).collect()[0]
    if row["residue"] > 0:
        raise PlaceholderResidueError(
            f"The product name was not filled in everywhere: {row['residue']} descriptions keep the token.")


def ingest_tickets(
    spark: SparkSession,
    raw_path: str,
    store: str,
    sample_path: str,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
    replace: bool = True,
    raw_format: str = "parquet",
) -> DataFrame:
    """Load a fresh stratified sample of the raw export into ``store`` as pending tickets.

    Replace mode numbers from 1 in a new store generation, so the previous
    results and calls (which would point at reused ids) drop out of view.
    Append mode numbers after the largest stored id and keeps everything
    stored; new rows are not compared with stored tickets. The sample is also
    written as headed CSV to ``sample_path``. Returns the rows written.
    """
    raw = read_raw_export(spark, raw_path, fmt=raw_format)
    check_residue(raw)
    sample = sm.stratified_sample(ig.drop_blank_tickets(ig.normalize_tickets(raw)), size=size, seed=seed)
    start = 1 if replace else sm.next_ticket_id(read_table(spark, store, "tickets"))
    numbered = materialize(sm.assign_ids(sample.select(*CLEAN_TICKET_COLUMNS), seed=seed, start=start))
    drawn = numbered.count()
    if size > 0 and drawn != size:
        raise sm.SamplingError(f"The draw gave {drawn} tickets where {size} were asked for.")
    export_sample(numbered, sample_path)
    return load_tickets(spark, numbered, store, replace)


def load_tickets(spark: SparkSession, rows: DataFrame, store: str, replace: bool = True) -> DataFrame:
    """Store numbered ticket rows (``id`` plus the four fields) as pending; return them as written.

    Replace writes the tickets as a new store generation and publishes it when
    they are complete: the previous tickets, results, calls and stream
    checkpoints then drop out of view (their ticket ids would otherwise point at
    the new tickets) but are kept on storage. Append adds the rows as a new load
    of the current generation and keeps everything stored, without comparing
    them with stored tickets.
    """
    pending = rows.select("id", *CLEAN_TICKET_COLUMNS).withColumn("status", F.lit("pending"))
    generation = new_generation() if replace else None
    written = append_to_store(pending, store, "tickets", new_load_id(), f"{store}/{generation}" if generation else None)
    if generation:
        publish_generation(spark, store, generation)
    return written.select("id", *CLEAN_TICKET_COLUMNS, "status")


def export_sample(tickets: DataFrame, path: str) -> None:
    """Write ``text, true_category, true_priority, source`` as headed CSV to a new ``path``.

    Quotes are doubled inside quoted fields, so texts with commas, quotes and
    newlines read back unchanged with ``read_raw_tickets(fmt='csv')``-style
    options. An existing ``path`` is an error, never overwritten.
    """
    (
        tickets.select(*CLEAN_TICKET_COLUMNS)
        .write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .csv(path)
    )


# The same results stated in plain SQL; the tests run these in DuckDB and compare. The strip set
# is spelled as chr() calls of the same code points; backslashes in the product are doubled so
# the regex rewrite inserts it literally.

_WS = " || ".join(f"chr({c})" for c in WHITESPACE_CODE_POINTS)
_FILLED = (
    "trim(regexp_replace(ticket_description, '(?i)\\{product_purchased\\}', "
    "replace(coalesce(product_purchased, ''), '\\', '\\\\'), 'g'), " + _WS + ")"
)

READ_RAW_TICKETS_SQL = """
SELECT ticket_description, product_purchased, ticket_type, ticket_priority, ticket_channel FROM raw_tickets
"""

FILL_PLACEHOLDERS_SQL = f"""
SELECT ticket_id, {_FILLED} AS text FROM raw_tickets
"""

NORMALIZE_TICKETS_SQL = f"""
SELECT {_FILLED} AS text, trim(ticket_type, {_WS}) AS true_category,
       trim(ticket_priority, {_WS}) AS true_priority, trim(ticket_channel, {_WS}) AS source
FROM raw_tickets
"""

DROP_BLANK_TICKETS_SQL = f"""
SELECT * FROM ({NORMALIZE_TICKETS_SQL}) n
WHERE text IS NOT NULL AND text <> '' AND true_category IS NOT NULL AND true_category <> ''
"""

DEDUPE_TICKETS_SQL = f"""
SELECT DISTINCT text, true_category, true_priority, source FROM ({DROP_BLANK_TICKETS_SQL}) b
"""

PLACEHOLDER_RESIDUE_SQL = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE regexp_matches(text, '(?i)\\{{product_purchased\\}}')) AS residue
FROM ({FILL_PLACEHOLDERS_SQL}) f
"""

CATEGORY_COUNTS_SQL = f"""
SELECT true_category, count(*) AS tickets, sum(count(*)) OVER () AS total
FROM ({DEDUPE_TICKETS_SQL}) d GROUP BY true_category
"""

REPEATED_RAW_ROWS_SQL = """
SELECT ticket_id, count(*) AS copies FROM raw_tickets GROUP BY ticket_id HAVING count(*) > 1
"""

CONFLICTING_LABELS_SQL = f"""
SELECT text, list_sort(list(DISTINCT true_category)) AS categories, count(*) AS rows
FROM ({DEDUPE_TICKETS_SQL}) d GROUP BY text HAVING count(DISTINCT true_category) >= 2
"""

RAW_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, {_WS}) = '') AS blank,
       count(*) FILTER (WHERE trim({c}, {_WS}) <> '' AND trim({c}, {_WS}) <> {c}) AS padded,
       count(*) FILTER (WHERE regexp_matches({c}, '(?i)\\{{product_purchased\\}}')) AS with_placeholder
FROM raw_tickets"""
    for c in RAW_REQUIRED_COLUMNS
)
