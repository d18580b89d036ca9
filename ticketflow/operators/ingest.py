"""Cleaning the raw help-desk export into ticket records.

The raw export carries five columns this library needs: the description, the
product, and three labels (category, priority, channel). Cleaning fills the
product placeholder, strips white space, drops rows without text or category
and removes exact repeats. Each step is a narrow projection or filter except
the distinct, which Spark aggregates map-side before it shuffles, so a text
repeated on a third of all rows still sends one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions.text import contains_token, replace_token_literally, strip_ws
from ticketflow.operators.barriers import keep_computed
from ticketflow.operators.parallelism import spread
from ticketflow.schemas import CLEAN_TICKET_COLUMNS, PRODUCT_PLACEHOLDER, RAW_REQUIRED_COLUMNS


def fill_placeholders(
    raw: DataFrame,
    text_col: str = "ticket_description",
    value_col: str = "product_purchased",
    token: str = PRODUCT_PLACEHOLDER,
    keep: tuple[str, ...] = ("ticket_id",),
) -> DataFrame:
    """Fill every ``token`` (ASCII case ignored) with the row's product, then strip.

    The product is inserted literally and a NULL product counts as empty. A
    NULL description stays NULL. Returns ``keep`` columns plus ``text``.
    """
    text = strip_ws(replace_token_literally(text_col, value_col, token))
    return keep_computed(spread(raw).select(*[c for c in keep if c in raw.columns], text.alias("text")))


def normalize_tickets(raw: DataFrame, token: str = PRODUCT_PLACEHOLDER) -> DataFrame:
    """Project raw rows onto ``text, true_category, true_priority, source``.

    Text is filled as in ``fill_placeholders``; the labels are stripped of
    white space with letter case kept. NULL stays NULL and tokens such as
    ``NA`` stay text.
    """
    desc, product, category, priority, channel = RAW_REQUIRED_COLUMNS
    normalized = spread(raw).select(
        strip_ws(replace_token_literally(desc, product, token)).alias("text"),
        strip_ws(category).alias("true_category"),
        strip_ws(priority).alias("true_priority"),
        strip_ws(channel).alias("source"),
    )
    # Later blank filters must test the cleaned text, not recompute it.
    return keep_computed(normalized)


def drop_blank_tickets(df: DataFrame) -> DataFrame:
    """Keep rows whose text and category are both non-NULL and non-empty."""
    return df.where(
        F.col("text").isNotNull()
        & (F.col("text") != "")
        & F.col("true_category").isNotNull()
        & (F.col("true_category") != "")
    )


def dedupe_tickets(df: DataFrame) -> DataFrame:
    """One row per distinct cleaned ticket, compared exactly on all four fields."""
    return df.select(*CLEAN_TICKET_COLUMNS).dropDuplicates(list(CLEAN_TICKET_COLUMNS))


def clean_tickets(raw: DataFrame, token: str = PRODUCT_PLACEHOLDER) -> DataFrame:
    """normalize, drop blanks and dedupe: the cleaned set ingest samples from."""
    return dedupe_tickets(drop_blank_tickets(normalize_tickets(raw, token)))


def placeholder_residue(texts: DataFrame, token: str = PRODUCT_PLACEHOLDER, text_col: str = "text") -> DataFrame:
    """One row: ``rows`` checked and ``residue``, those still holding ``token``."""
    return texts.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(contains_token(text_col, token), F.lit(False))).alias("residue"),
    )


def category_counts(clean: DataFrame) -> DataFrame:
    """Rows per exact ``true_category`` and the overall total on every row."""
    per = clean.groupBy("true_category").agg(F.count(F.lit(1)).alias("tickets"))
    # The grouped table has one row per category, so this window is small.
    return per.withColumn("total", F.sum("tickets").over(Window.partitionBy()).cast("bigint"))


def raw_quality_profile(raw: DataFrame, token: str = PRODUCT_PLACEHOLDER) -> DataFrame:
    """Missing, blank, padded and placeholder-bearing values per required column.

    One pass over the export computes every count; the wide result is then
    unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in RAW_REQUIRED_COLUMNS:
        stripped = strip_ws(c)
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count_if(F.col(c).isNotNull() & (stripped == "")).alias(f"{c}__blank"),
            F.count_if((stripped != "") & (stripped != F.col(c))).alias(f"{c}__padded"),
            F.count_if(F.coalesce(contains_token(c, token), F.lit(False))).alias(f"{c}__with_placeholder"),
        ]
    wide = spread(raw).agg(*aggs)
    per_column = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("rows"),
            F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__blank").alias("blank"),
            F.col(f"{c}__padded").alias("padded"),
            F.col(f"{c}__with_placeholder").alias("with_placeholder"),
        )
        for c in RAW_REQUIRED_COLUMNS
    ]
    return wide.select(F.inline(F.array(*per_column)))


def repeated_raw_rows(raw: DataFrame) -> DataFrame:
    """Export ids that occur on more than one raw row, with their copy count."""
    return (
        raw.groupBy("ticket_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def conflicting_labels(clean: DataFrame) -> DataFrame:
    """Texts carrying two or more distinct categories, a measure of label noise.

    ``categories`` is sorted by code point; ``rows`` counts the distinct
    cleaned tickets with that text. Exact repeats in the input count once, so
    cleaned rows need not be deduplicated first: one shuffle by text collects
    each text's distinct label triples, a set bounded by the label values and
    built map-side, so a text repeated on a third of all rows stays cheap.
    """
    labels = F.struct("true_category", "true_priority", "source")
    grouped = clean.groupBy("text").agg(F.collect_set(labels).alias("_labels"))
    categories = F.array_sort(F.array_distinct(F.transform("_labels", lambda x: x["true_category"])))
    return (
        grouped.select("text", categories.alias("categories"), F.size("_labels").cast("bigint").alias("rows"))
        .where(F.size("categories") >= 2)
    )
