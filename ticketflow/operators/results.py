"""Checks and merges on the prediction log.

The log's rules are those of the store schema: ids not NULL and unique,
allowed variant and flag values, and results pointing at existing tickets.
Nothing enforces them at write time in Parquet, so they are checked as
aggregates: one pass per table computes every rule, and uniqueness is a
grouped count. New results are merged by anti-join on the result key, which
makes a rerun add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.operators.ordering import add_positions
from ticketflow.schemas import RESULT_KEY, STATUSES, TRIAGE_RESULTS, VARIANTS


def _violations(table: str, counts: dict[str, Column], df: DataFrame) -> DataFrame:
    wide = df.agg(*[c.alias(rule) for rule, c in counts.items()])
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in counts])
    return wide.select(F.lit(table).alias("table_name"), F.inline(rows))


def _duplicate_ids(table: str, df: DataFrame) -> DataFrame:
    dup = (
        df.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations"))
    )
    return dup.select(F.lit(table).alias("table_name"), F.lit("id_unique").alias("rule"), "violations")


def constraint_violations(tickets: DataFrame, results: DataFrame) -> DataFrame:
    """One row per rule with its count of offending rows (0 when clean).

    A NULL passes the allowed-value rules; values compare exactly.
    """
    t_rules = _violations(
        "tickets",
        {
            "id_not_null": F.count_if(F.col("id").isNull()),
            "text_not_null": F.count_if(F.col("text").isNull()),
            "true_category_not_null": F.count_if(F.col("true_category").isNull()),
            "status_allowed": F.count_if(~F.col("status").isin(list(STATUSES))),
        },
        tickets,
    )
    r_rules = _violations(
        "triage_results",
        {
            "id_not_null": F.count_if(F.col("id").isNull()),
            "ticket_id_not_null": F.count_if(F.col("ticket_id").isNull()),
            "variant_not_null": F.count_if(F.col("variant").isNull()),
            "variant_allowed": F.count_if(~F.col("variant").isin(list(VARIANTS))),
            "escalated_allowed": F.count_if(~F.col("escalated").isin([0, 1])),
        },
        results,
    )
    ids = tickets.where(F.col("id").isNotNull()).select(F.col("id").alias("ticket_id")).distinct()
    missing = (
        results.where(F.col("ticket_id").isNotNull())
        .join(ids, "ticket_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("triage_results").alias("table_name"), F.lit("ticket_exists").alias("rule"), "violations")
    )
    return (
        t_rules.unionByName(_duplicate_ids("tickets", tickets))
        .unionByName(r_rules)
        .unionByName(_duplicate_ids("triage_results", results))
        .unionByName(missing)
        .select("table_name", "rule", F.col("violations").cast("bigint").alias("violations"))
    )


def orphan_results(results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Stored results whose ticket no longer exists."""
    ids = tickets.select(F.col("id").alias("ticket_id"))
    return results.join(ids, "ticket_id", "left_anti").select("id", "ticket_id", "provider", "model", "variant")


def duplicate_results(results: DataFrame) -> DataFrame:
    """Result keys stored more than once, with their row count and id range."""
    return (
        results.groupBy(*RESULT_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .where(F.col("rows") > 1)
    )


class ConstraintError(ValueError):
    """Rows about to be written break the store's table rules."""


def check_new_results(new_rows: DataFrame) -> None:
    """Fail before writing when new result rows break a table rule.

    Checks only the new rows (not the whole log): NULL keys, unknown variants
    and flags other than 0/1. One aggregate job.
    """
    row = new_rows.agg(
        F.count_if(F.col("ticket_id").isNull()).alias("ticket_id_not_null"),
        F.count_if(F.col("variant").isNull()).alias("variant_not_null"),
        F.count_if(~F.col("variant").isin(list(VARIANTS))).alias("variant_allowed"),
        F.count_if(~F.col("escalated").isin([0, 1])).alias("escalated_allowed"),
    ).collect()[0]
    broken = {k: v for k, v in row.asDict().items() if v}
    if broken:
        raise ConstraintError(f"New results break table rules: {broken}")


def number_new_results(new_rows: DataFrame, first_id: int) -> DataFrame:
    """Give new result rows dense ids from ``first_id`` and a creation time.

    Ids follow a hash of the result key, so a replayed batch gets the same ids.
    """
    keyed = new_rows.withColumn(
        "_h",
        F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in RESULT_KEY]),
    )
    numbered = add_positions(keyed, "_h", tie_cols=list(RESULT_KEY), out="id", start=first_id)
    return numbered.withColumn("created_at", F.current_timestamp()).select(
        *[f.name for f in TRIAGE_RESULTS.fields]
    )


def next_result_id(results: DataFrame) -> int:
    """1 + the largest stored result id (1 for an empty log)."""
    top = results.agg(F.max("id")).collect()[0][0]
    return 1 if top is None else int(top) + 1
