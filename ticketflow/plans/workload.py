"""Queries and jobs over a table folder that plan work: dispatch, waiting times, forecasts, request exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.operators import evaluation as ev
from ticketflow.operators import workload as wl
from ticketflow.operators.inference import TEMPERATURE
from ticketflow.plans.backlog import BACKLOG_BY_EXPERIMENT_SQL, MODEL, PROVIDER, backlog_by_experiment
from ticketflow.plans.experiment import select_work
from ticketflow.plans.inputs import Tables
from ticketflow.sources.tables import read_table

REQUEST_SCHEMA = (
    "id bigint, variant string, model string, messages array<struct<role: string, content: string>>, "
    "temperature double, response_format struct<type: string>"
)


def dispatch_tickets(
    spark: SparkSession, folder: str, provider: str = PROVIDER, model: str = MODEL, variant: str = "zero_shot"
) -> DataFrame:
    t = Tables(spark, folder)
    return wl.dispatch_tickets(t.tickets(), t.results(), provider, model, variant)


def time_to_score(spark: SparkSession, folder: str) -> DataFrame:
    return wl.time_to_score(Tables(spark, folder).results(), read_table(spark, folder, "ticket_arrivals"))


def backlog_forecast(spark: SparkSession, folder: str, profile: str = ev.DEFAULT_PROFILE) -> DataFrame:
    t = Tables(spark, folder)
    prices = ev.cost_rates(t.cost_profiles(), profile)
    arrivals = read_table(spark, folder, "ticket_arrivals")
    return wl.backlog_forecast(backlog_by_experiment(spark, folder), t.tickets(), t.results(), arrivals, *prices)


def export_chat_requests(spark: SparkSession, folder: str, out_path: str, provider: str, model: str) -> DataFrame:
    """Write the chat request of every pending ticket and variant as JSON lines to a new ``out_path``.

    Each line carries the ticket id and the variant beside the fields that the
    model is called with, so that replies can be matched. Returns the lines as written.
    """
    requests = select_work(spark, folder, provider, model).select(
        "id", "variant", F.lit(model).alias("model"),
        F.array(F.struct(F.lit("user").alias("role"), F.col("prompt").alias("content"))).alias("messages"),
        F.lit(TEMPERATURE).alias("temperature"),
        F.struct(F.lit("json_object").alias("type")).alias("response_format"))
    requests.write.mode("errorifexists").json(out_path)
    return spark.read.schema(REQUEST_SCHEMA).json(out_path)


# The same results stated in plain SQL; the tests run these in DuckDB and compare.

DISPATCH_TICKETS_SQL = """
WITH latest AS (
  SELECT * FROM triage_results WHERE provider = 'groq' AND model = 'lm-swift-8b' AND variant = 'zero_shot'
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY created_at DESC, id DESC) = 1
)
SELECT t.id, CASE WHEN r.id IS NULL THEN 'waiting'
                  WHEN r.escalated = 1 OR NOT regexp_matches(coalesce(r.draft_response, ''), '[^\\s\\x0B\\x1C-\\x1F\\x{85}\\p{Z}]')
                    THEN 'review' ELSE 'reply' END AS route,
       r.pred_category, r.pred_priority, r.pred_sentiment, r.draft_response
FROM tickets t LEFT JOIN latest r ON r.ticket_id = t.id
"""

TIME_TO_SCORE_SQL = """
WITH w AS (
  SELECT coalesce(provider, 'unknown') AS provider, coalesce(model, 'unknown') AS model, variant,
         (epoch_us(min(created_at)) - epoch_us(any_value(arrived_at))) / 3600000000.0 AS hours
  FROM triage_results JOIN ticket_arrivals USING (ticket_id) WHERE arrived_at IS NOT NULL
  GROUP BY 1, 2, 3, ticket_id
)
SELECT provider, model, variant, count(*) AS tickets, avg(hours) AS avg_hours,
       quantile_disc(hours, 0.5) AS median_hours, quantile_disc(hours, 0.9) AS p90_hours, max(hours) AS max_hours
FROM w GROUP BY 1, 2, 3
"""

BACKLOG_FORECAST_SQL = f"""
WITH b AS ({BACKLOG_BY_EXPERIMENT_SQL}), m AS (
  SELECT provider, model, variant, avg(latency_ms) AS latency,
         avg(coalesce(prompt_tokens, 0) / 1000.0 * p.prompt_per_1k
             + coalesce(completion_tokens, 0) / 1000.0 * p.completion_per_1k) AS cost
  FROM triage_results, (SELECT * FROM cost_profiles WHERE profile = 'openai_gpt_4o_mini') p GROUP BY 1, 2, 3
)
SELECT provider, model, variant, pending, pending * cost AS expected_cost_usd,
       pending * latency / 3600000 AS expected_hours,
       (SELECT min(a.arrived_at) FROM ticket_arrivals a JOIN tickets t ON t.id = a.ticket_id
        WHERE NOT EXISTS (SELECT 1 FROM triage_results r WHERE r.ticket_id = t.id AND r.provider = b.provider
                          AND r.model = b.model AND r.variant = b.variant)) AS oldest_arrival
FROM b JOIN m USING (provider, model, variant)
"""
