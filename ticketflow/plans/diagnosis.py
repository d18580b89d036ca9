"""Queries over a table folder that explain how experiments differ and where they fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketflow.operators import diagnosis as dg
from ticketflow.operators import evaluation as ev
from ticketflow.plans.evaluation import JOIN_LABELS_SQL
from ticketflow.plans.inputs import Tables


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dg.compare_models(ev.latest_results(t.results().select(*ev.LATEST_CATEGORY_COLUMNS)), t.tickets())


def collapse_words(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dg.collapse_words(t.results(), t.tickets())


# The same results stated in plain SQL; the tests run these in DuckDB and compare.

COMPARE_MODELS_SQL = """
WITH latest AS (
  SELECT * FROM triage_results WHERE provider IS NOT NULL AND model IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticket_id, provider, model, variant ORDER BY created_at DESC, id DESC) = 1
), s AS (
  SELECT r.variant, r.provider, r.model, r.ticket_id,
         CAST(coalesce(lower(upper(r.pred_category)) = lower(upper(t.true_category)), false) AS INTEGER) AS ok
  FROM latest r JOIN tickets t ON t.id = r.ticket_id
), p AS (
  SELECT a.variant, a.provider AS provider_a, a.model AS model_a, b.provider AS provider_b, b.model AS model_b,
         count(*) AS tickets, avg(a.ok) AS accuracy_a, avg(b.ok) AS accuracy_b,
         CAST(sum(a.ok * (1 - b.ok)) AS BIGINT) AS only_a, CAST(sum(b.ok * (1 - a.ok)) AS BIGINT) AS only_b
  FROM s a JOIN s b ON a.ticket_id = b.ticket_id AND a.variant = b.variant
       AND (a.provider < b.provider OR (a.provider = b.provider AND a.model < b.model))
  GROUP BY ALL
)
SELECT *, CASE WHEN only_a + only_b > 0 THEN (only_a - only_b) / sqrt(only_a + only_b) END AS z FROM p
"""

COLLAPSE_WORDS_SQL = f"""
WITH j AS (
  SELECT provider, model, variant, ticket_id,
         CAST(lower(upper(pred_category)) = 'technical issue' AS INTEGER) AS wrong
  FROM ({JOIN_LABELS_SQL}) l
  WHERE pred_category IS NOT NULL AND lower(upper(true_category)) <> 'technical issue'
), usual AS (SELECT provider, model, variant, avg(wrong) AS share FROM j GROUP BY ALL
), w AS (
  SELECT id, unnest(list_distinct(list_transform(regexp_extract_all(text, '[A-Za-z]+'), lambda x: lower(x)))) AS word
  FROM tickets
)
SELECT provider, model, variant, word, count(*) AS results, CAST(sum(wrong) AS BIGINT) AS collapsed,
       CASE WHEN any_value(share) > 0 THEN avg(wrong) / any_value(share) END AS lift
FROM j JOIN w ON w.id = j.ticket_id JOIN usual USING (provider, model, variant)
GROUP BY provider, model, variant, word
"""
