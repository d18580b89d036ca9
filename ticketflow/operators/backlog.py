"""Work selection: which tickets still need scoring, and ticket status.

A result's identity is its ticket and experiment ``(provider, model,
variant)``. A ticket is pending for an experiment when no result with that
exact key exists; the stored ``status`` column is ignored for this and is
only refreshed by ``mark_processed``. All membership tests are anti- or
semi-joins on the ticket id, which Spark shuffles by id (or broadcasts when
one side is measured small).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.operators.ordering import add_positions
from ticketflow.schemas import EXPERIMENT, TICKET_SLOT, VARIANTS

def selected_variants(variant: str | Sequence[str] = "both") -> list[str]:
    """``both`` means zero-shot and few-shot; otherwise the named variant(s)."""
    if isinstance(variant, str):
        return list(VARIANTS) if variant == "both" else [variant]
    return list(variant)


def expand_variants(tickets: DataFrame, templates: DataFrame, variant: str | Sequence[str] = "both") -> DataFrame:
    """One work row per ticket and selected variant, carrying that variant's template.

    Each ticket is exploded into the selected variant names (a narrow step),
    then equi-joined to the selected templates.
    """
    return add_templates(ticket_variants(tickets, variant), templates, variant).select("id", "text", "variant", "template")


def ticket_variants(tickets: DataFrame, variant: str | Sequence[str] = "both") -> DataFrame:
    """``id, text, variant``: one row per ticket and selected variant."""
    return tickets.select("id", "text", F.explode(F.array(*[F.lit(v) for v in selected_variants(variant)])).alias("variant"))


def add_templates(work: DataFrame, templates: DataFrame, variant: str | Sequence[str] = "both") -> DataFrame:
    """``work`` with the ``template`` of each row's variant.

    The selected templates are broadcast after a check that there is exactly one for
    each selected variant, since a missing one would lose work and a repeated one
    would pay for each prompt again.
    """
    names = selected_variants(variant)
    chosen = templates.where(F.col("variant").isin(names)).select("variant", "template")
    found = sorted(row["variant"] for row in chosen.select("variant").take(len(names) + 1))
    if found != sorted(names):
        raise ValueError(f"Expected one prompt template for each of {sorted(names)}, found {found}.")
    return work.join(F.broadcast(chosen), "variant", "inner")


def render_prompts(work: DataFrame, slot: str = TICKET_SLOT) -> DataFrame:
    """Fill every exact ``slot`` in the row's template with the ticket text.

    Literal, case-sensitive and one pass: a slot inside the ticket text is not
    filled again; nothing is escaped or trimmed.
    """
    return work.withColumn("prompt", F.replace(F.col("template"), F.lit(slot), F.col("text")))


def experiment_results(results: DataFrame, provider: str, model: str, variant: str | None = None) -> DataFrame:
    """Result keys of one experiment; NULL provider or model never match."""
    cond = (F.col("provider") == provider) & (F.col("model") == model)
    if variant is not None:
        cond = cond & (F.col("variant") == variant)
    return results.where(cond)


def pending_tickets(
    tickets: DataFrame, results: DataFrame, provider: str, model: str, variant: str
) -> DataFrame:
    """``id, text`` of tickets with no result for this exact experiment."""
    done = experiment_results(results, provider, model, variant).select(F.col("ticket_id"))
    return tickets.join(done, tickets["id"] == done["ticket_id"], "left_anti").select("id", "text")


def pending_work(work: DataFrame, results: DataFrame, provider: str, model: str) -> DataFrame:
    """Work rows (one per ticket and variant) not yet scored by this model.

    Each row is matched on its own variant; other columns are kept.
    """
    done = experiment_results(results, provider, model).select(
        F.col("ticket_id").alias("_tid"), F.col("variant").alias("_v")
    )
    cond = (work["id"] == done["_tid"]) & (work["variant"] == done["_v"])
    return work.join(done, cond, "left_anti")


# Ticket ids are ranked within ranges of this many.
ID_RANGE = 10_000


def next_batch(pending: DataFrame, limit: int | None = None) -> DataFrame:
    """The ``limit`` lowest pending ids per variant; None, 0 or less means all.

    Only ids and variants are ranked, range by range, up to the range that the
    last row lies in; other columns are joined to the chosen rows.
    """
    if not limit or limit <= 0:
        return pending
    keys = add_positions(pending.select("id", "variant"), "id", group_cols=["variant"], out="_rank",
                         keep_first=int(limit), bucket=F.floor(F.col("id") / ID_RANGE)).select("id", "variant")
    return keys if set(pending.columns) == {"id", "variant"} else pending.join(keys, ["id", "variant"], "left_semi")


def completed_tickets(results: DataFrame, n_variants: int = 2) -> DataFrame:
    """Ticket ids with exactly ``n_variants`` distinct variants, across all models."""
    return (
        results.groupBy("ticket_id")
        .agg(F.count_distinct("variant").alias("_n"))
        .where(F.col("_n") == n_variants)
        .select("ticket_id")
    )


def refresh_status(tickets: DataFrame, results: DataFrame, n_variants: int = 2) -> DataFrame:
    """All ticket columns with the refreshed status, for writing a new version.

    ``processed`` once the ticket is in ``completed_tickets``; otherwise the
    stored status, so a processed ticket never goes back to pending.
    """
    done = completed_tickets(results, n_variants).select(F.col("ticket_id").alias("_done"))
    joined = tickets.join(done, tickets["id"] == done["_done"], "left")
    status = F.when(F.col("_done").isNotNull(), F.lit("processed")).otherwise(F.col("status"))
    return joined.select(*[status.alias("status") if c == "status" else F.col(c) for c in tickets.columns])


def mark_processed(tickets: DataFrame, results: DataFrame, n_variants: int = 2) -> DataFrame:
    """Refreshed ``id, status``: processed once complete, never back to pending."""
    return refresh_status(tickets, results, n_variants).select("id", "status")


def backlog_by_experiment(tickets: DataFrame, results: DataFrame, ticket_count: int | None = None) -> DataFrame:
    """Per experiment seen in the log: tickets, how many scored, how many pending.

    ``scored`` counts existing tickets with at least one result of that
    experiment; ``pending`` is the rest. Rows with NULL provider or model are
    not experiments.
    """
    if ticket_count is None:
        ticket_count = tickets.count()
    known = results.where(F.col("provider").isNotNull() & F.col("model").isNotNull())
    experiments = known.select(*EXPERIMENT).distinct()
    ids = tickets.select(F.col("id").alias("ticket_id"))
    scored = (
        known.select("ticket_id", *EXPERIMENT)
        .distinct()
        .join(ids, "ticket_id", "left_semi")
        .groupBy(*EXPERIMENT)
        .agg(F.count(F.lit(1)).alias("scored"))
    )
    total = F.lit(int(ticket_count)).cast("bigint")
    return (
        experiments.join(scored, list(EXPERIMENT), "left")
        .select(
            *EXPERIMENT,
            total.alias("tickets"),
            F.coalesce(F.col("scored"), F.lit(0)).cast("bigint").alias("scored"),
        )
        .withColumn("pending", F.col("tickets") - F.col("scored"))
    )
