"""Backlog queries over a table folder: what is pending, complete or failing.

The default experiment is the scheduled one: provider ``groq`` with model
``lm-swift-8b``. ``refresh_ticket_status`` is the job that stores refreshed
ticket status, always to a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.operators import backlog as bl
from ticketflow.operators import completions as cp
from ticketflow.plans.inputs import Tables
from ticketflow.schemas import VARIANTS

PROVIDER = "groq"
MODEL = "lm-swift-8b"
BATCH_LIMIT = 5


def expand_variants(spark: SparkSession, folder: str, variant: str = "both") -> DataFrame:
    t = Tables(spark, folder)
    return bl.expand_variants(t.tickets(), t.templates(), variant)


def render_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return bl.render_prompts(expand_variants(spark, folder, "both")).select("id", "variant", "prompt")


def pending_tickets(
    spark: SparkSession, folder: str, provider: str = PROVIDER, model: str = MODEL, variant: str = "few_shot"
) -> DataFrame:
    t = Tables(spark, folder)
    return bl.pending_tickets(t.tickets(), t.results(), provider, model, variant)


def next_batch(
    spark: SparkSession, folder: str, provider: str = PROVIDER, model: str = MODEL, limit: int | None = BATCH_LIMIT
) -> DataFrame:
    t = Tables(spark, folder)
    # Keys first: both variants in one anti-join, then the lowest ids; the text joins only the chosen rows.
    work = t.tickets().select("id", F.explode(F.array(*[F.lit(v) for v in VARIANTS])).alias("variant"))
    chosen = bl.next_batch(bl.pending_work(work, t.results(), provider, model), limit)
    return chosen.join(t.tickets(), "id").select("variant", "id", "text")


def completed_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return bl.completed_tickets(Tables(spark, folder).results())


def mark_processed(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return bl.mark_processed(t.tickets(), t.results())


def refresh_ticket_status(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Write every ticket with its refreshed status to ``out_path`` and return ``id, status``.

    ``out_path`` must be a new location: the tickets being read are never
    overwritten.
    """
    t = Tables(spark, folder)
    refreshed = bl.refresh_status(t.tickets(), t.results())
    refreshed.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path).select("id", "status")


def backlog_by_experiment(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return bl.backlog_by_experiment(t.tickets(), t.results())


def failed_call_backlog(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cp.failed_call_backlog(t.completions(), t.results(), t.tickets())


# The same results stated in plain SQL; the tests run these in DuckDB and compare.

EXPAND_VARIANTS_SQL = """
SELECT t.id, t.text, p.variant, p.template
FROM tickets t JOIN prompt_templates p ON p.variant IN ('zero_shot', 'few_shot')
"""

RENDER_PROMPTS_SQL = """
SELECT t.id, p.variant, replace(p.template, '{{ticket_text}}', t.text) AS prompt
FROM tickets t JOIN prompt_templates p ON p.variant IN ('zero_shot', 'few_shot')
"""

PENDING_TICKETS_SQL = """
SELECT t.id, t.text FROM tickets t
WHERE NOT EXISTS (SELECT 1 FROM triage_results r WHERE r.ticket_id = t.id AND r.provider = 'groq'
                  AND r.model = 'lm-swift-8b' AND r.variant = 'few_shot')
"""

NEXT_BATCH_SQL = """
SELECT variant, id, text FROM (
  SELECT v.variant, t.id, t.text, row_number() OVER (PARTITION BY v.variant ORDER BY t.id) AS rn
  FROM tickets t, (VALUES ('zero_shot'), ('few_shot')) v(variant)
  WHERE NOT EXISTS (SELECT 1 FROM triage_results r WHERE r.ticket_id = t.id AND r.provider = 'groq'
                    AND r.model = 'lm-swift-8b' AND r.variant = v.variant)
) WHERE rn <= 5
"""

COMPLETED_TICKETS_SQL = """
SELECT ticket_id FROM triage_results GROUP BY ticket_id HAVING count(DISTINCT variant) = 2
"""

MARK_PROCESSED_SQL = f"""
SELECT id, CASE WHEN id IN ({COMPLETED_TICKETS_SQL}) THEN 'processed' ELSE status END AS status
FROM tickets
"""

BACKLOG_BY_EXPERIMENT_SQL = """
WITH e AS (
  SELECT DISTINCT provider, model, variant FROM triage_results
  WHERE provider IS NOT NULL AND model IS NOT NULL
), s AS (
  SELECT provider, model, variant, count(DISTINCT ticket_id) AS scored FROM triage_results
  WHERE ticket_id IN (SELECT id FROM tickets) GROUP BY 1, 2, 3
)
SELECT e.provider, e.model, e.variant, (SELECT count(*) FROM tickets) AS tickets,
       coalesce(s.scored, 0) AS scored, (SELECT count(*) FROM tickets) - coalesce(s.scored, 0) AS pending
FROM e LEFT JOIN s USING (provider, model, variant)
"""
