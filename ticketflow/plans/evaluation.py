"""Evaluation queries over a table folder: join, score, price, aggregate.

Each function takes a session and the folder holding ``tickets``,
``triage_results`` and ``cost_profiles`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in plain SQL over tables of those
names; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketflow.operators import evaluation as ev
from ticketflow.plans.inputs import Tables

PROFILE = ev.DEFAULT_PROFILE


def scored_and_priced(spark: SparkSession, folder: str, profile: str = PROFILE) -> DataFrame:
    """``join_labels`` with scores and prices: the one table the metrics read."""
    t = Tables(spark, folder)
    p, c = ev.cost_rates(t.cost_profiles(), profile)
    return ev.with_cost(ev.with_scores(ev.join_labels(t.results(), t.tickets())), p, c)


def join_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ev.join_labels(t.results(), t.tickets())


def score_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return ev.score_predictions(join_labels(spark, folder))


def estimate_cost(spark: SparkSession, folder: str, profile: str = PROFILE) -> DataFrame:
    t = Tables(spark, folder)
    p, c = ev.cost_rates(t.cost_profiles(), profile)
    return ev.estimate_cost(join_labels(spark, folder), p, c)


def variant_summary(spark: SparkSession, folder: str, profile: str = PROFILE) -> DataFrame:
    return ev.variant_summary(scored_and_priced(spark, folder, profile))


def category_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return ev.category_accuracy(ev.with_scores(join_labels(spark, folder)))


def prediction_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return ev.prediction_distribution(join_labels(spark, folder))


def confusion_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_rows(join_labels(spark, folder))


def priority_confusion_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ev.priority_confusion_rows(join_labels(spark, folder))


def sentiment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return ev.sentiment_distribution(join_labels(spark, folder))


def prediction_share(spark: SparkSession, folder: str) -> DataFrame:
    return ev.prediction_share(prediction_distribution(spark, folder))


def pivot_variants(spark: SparkSession, folder: str, profile: str = PROFILE) -> DataFrame:
    return ev.pivot_variants(variant_summary(spark, folder, profile))


def variant_delta(spark: SparkSession, folder: str, profile: str = PROFILE) -> DataFrame:
    return ev.variant_delta(pivot_variants(spark, folder, profile))


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return ev.majority_baseline(confusion_rows(spark, folder))


def flag_escalations(spark: SparkSession, folder: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    return ev.flag_escalations(Tables(spark, folder).results(), threshold)


def paired_variant_delta(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ev.paired_variant_delta(ev.latest_results(t.results().select(*ev.LATEST_CATEGORY_COLUMNS)), t.tickets())


def escalation_queue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ev.escalation_queue(t.results(), t.tickets())


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return ev.threshold_sweep(Tables(spark, folder).results())


def confidence_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confidence_calibration(ev.with_scores(join_labels(spark, folder)))


def cost_by_day(spark: SparkSession, folder: str, profile: str = PROFILE) -> DataFrame:
    t = Tables(spark, folder)
    p, c = ev.cost_rates(t.cost_profiles(), profile)
    return ev.cost_by_day(t.results(), p, c)


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ev.approx_latency_quantiles(Tables(spark, folder).results())


# The same results stated in plain SQL; the tests run these in DuckDB and compare.

JOIN_LABELS_SQL = """
SELECT t.id AS ticket_id, t.true_category, t.true_priority, r.variant,
       coalesce(r.provider, 'unknown') AS provider, coalesce(r.model, 'unknown') AS model,
       r.pred_category, r.pred_priority, r.pred_sentiment, r.confidence, r.escalated,
       r.latency_ms, r.prompt_tokens, r.completion_tokens
FROM triage_results r JOIN tickets t ON t.id = r.ticket_id
"""

SCORE_PREDICTIONS_SQL = f"""
SELECT ticket_id, provider, model, variant,
       coalesce(lower(upper(pred_category)) = lower(upper(true_category)), false) AS category_correct,
       coalesce(lower(upper(pred_priority)) = lower(upper(coalesce(true_priority, ''))), false)
         AS priority_correct,
       provider || ':' || model || ':' || variant AS experiment
FROM ({JOIN_LABELS_SQL}) j
"""

ESTIMATE_COST_SQL = f"""
SELECT ticket_id, provider, model, variant,
       CAST(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0) AS BIGINT) AS total_tokens,
       coalesce(prompt_tokens, 0) / 1000.0 * (SELECT prompt_per_1k FROM cost_profiles
                                              WHERE profile = 'openai_gpt_4o_mini')
       + coalesce(completion_tokens, 0) / 1000.0 * (SELECT completion_per_1k FROM cost_profiles
                                                    WHERE profile = 'openai_gpt_4o_mini')
         AS estimated_cost_usd
FROM ({JOIN_LABELS_SQL}) j
"""

_SCORED_PRICED_SQL = f"""
SELECT j.*,
       coalesce(lower(upper(pred_category)) = lower(upper(true_category)), false) AS category_correct,
       coalesce(lower(upper(pred_priority)) = lower(upper(coalesce(true_priority, ''))), false)
         AS priority_correct,
       CAST(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0) AS BIGINT) AS total_tokens,
       coalesce(prompt_tokens, 0) / 1000.0 * p.prompt_per_1k
       + coalesce(completion_tokens, 0) / 1000.0 * p.completion_per_1k AS estimated_cost_usd
FROM ({JOIN_LABELS_SQL}) j, (SELECT * FROM cost_profiles WHERE profile = 'openai_gpt_4o_mini') p
"""

VARIANT_SUMMARY_SQL = f"""
SELECT provider, model, variant, count(*) AS tickets,
       avg(CAST(category_correct AS INTEGER)) AS category_accuracy,
       avg(CAST(priority_correct AS INTEGER)) AS priority_accuracy,
       avg(confidence) AS avg_confidence, avg(CAST(escalated AS DOUBLE)) AS escalation_rate,
       avg(CAST(latency_ms AS DOUBLE)) AS avg_latency_ms, avg(CAST(total_tokens AS DOUBLE)) AS avg_tokens,
       sum(estimated_cost_usd) AS total_estimated_cost_usd
FROM ({_SCORED_PRICED_SQL}) s
GROUP BY provider, model, variant
"""

CATEGORY_ACCURACY_SQL = f"""
SELECT provider, model, true_category, variant, count(*) AS tickets,
       avg(CAST(category_correct AS INTEGER)) AS category_accuracy, avg(confidence) AS avg_confidence
FROM ({_SCORED_PRICED_SQL}) s
GROUP BY provider, model, true_category, variant
"""

PREDICTION_DISTRIBUTION_SQL = f"""
SELECT provider, model, variant, pred_category, count(*) AS tickets,
       CAST(row_number() OVER (PARTITION BY provider, model, variant
                               ORDER BY count(*) DESC, pred_category COLLATE "binary") AS INTEGER) AS rank
FROM ({JOIN_LABELS_SQL}) j
WHERE pred_category IS NOT NULL
GROUP BY provider, model, variant, pred_category
"""

CONFUSION_ROWS_SQL = f"""
SELECT provider, model, variant, true_category, pred_category, count(*) AS tickets,
       CAST(row_number() OVER (PARTITION BY provider, model, variant, true_category
                               ORDER BY count(*) DESC, pred_category COLLATE "binary") AS INTEGER) AS rank
FROM ({JOIN_LABELS_SQL}) j
WHERE pred_category IS NOT NULL
GROUP BY provider, model, variant, true_category, pred_category
"""

PRIORITY_CONFUSION_ROWS_SQL = f"""
SELECT provider, model, variant, true_priority, pred_priority, count(*) AS tickets,
       CAST(row_number() OVER (PARTITION BY provider, model, variant, true_priority
                               ORDER BY count(*) DESC, pred_priority COLLATE "binary") AS INTEGER) AS rank
FROM ({JOIN_LABELS_SQL}) j
WHERE pred_priority IS NOT NULL
GROUP BY provider, model, variant, true_priority, pred_priority
"""

SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT provider, model, variant, pred_sentiment, count(*) AS tickets,
       count(*) / sum(count(*)) OVER (PARTITION BY provider, model, variant) AS share
FROM ({JOIN_LABELS_SQL}) j
WHERE pred_sentiment IS NOT NULL
GROUP BY provider, model, variant, pred_sentiment
"""

PREDICTION_SHARE_SQL = f"""
SELECT provider, model, variant, pred_category, tickets,
       tickets / sum(tickets) OVER (PARTITION BY provider, model, variant) AS share
FROM ({PREDICTION_DISTRIBUTION_SQL}) d
"""

PIVOT_VARIANTS_SQL = f"""
SELECT provider, model,
       max(CASE WHEN variant = 'zero_shot' THEN category_accuracy END) AS zero_shot_category_accuracy,
       max(CASE WHEN variant = 'few_shot' THEN category_accuracy END) AS few_shot_category_accuracy,
       max(CASE WHEN variant = 'zero_shot' THEN avg_tokens END) AS zero_shot_avg_tokens,
       max(CASE WHEN variant = 'few_shot' THEN avg_tokens END) AS few_shot_avg_tokens
FROM ({VARIANT_SUMMARY_SQL}) s
GROUP BY provider, model
HAVING count(*) FILTER (WHERE variant = 'zero_shot') > 0 AND count(*) FILTER (WHERE variant = 'few_shot') > 0
"""

VARIANT_DELTA_SQL = f"""
SELECT provider, model,
       (few_shot_category_accuracy - zero_shot_category_accuracy) * 100.0 AS accuracy_delta_points,
       few_shot_avg_tokens - zero_shot_avg_tokens AS token_delta,
       row_number() OVER (ORDER BY provider COLLATE "binary", model COLLATE "binary") = 1 AS headline
FROM ({PIVOT_VARIANTS_SQL}) p
"""

MAJORITY_BASELINE_SQL = f"""
WITH per AS (
  SELECT true_category, sum(tickets) AS n FROM ({CONFUSION_ROWS_SQL}) c GROUP BY true_category
)
SELECT true_category, CAST(n AS DOUBLE) / (SELECT sum(n) FROM per) AS baseline_accuracy
FROM per ORDER BY n DESC, true_category COLLATE "binary" LIMIT 1
"""

FLAG_ESCALATIONS_SQL = """
SELECT id, coalesce(confidence, 0.0) AS confidence,
       CAST(coalesce(confidence, 0.0) < CAST(0.70 AS DOUBLE) AS INTEGER) AS escalated
FROM triage_results
"""

ESCALATION_QUEUE_SQL = """
SELECT r.id AS result_id, r.ticket_id, coalesce(r.provider, 'unknown') AS provider,
       coalesce(r.model, 'unknown') AS model, r.variant, r.confidence, r.pred_category, t.text
FROM triage_results r JOIN tickets t ON t.id = r.ticket_id
WHERE r.escalated = 1
"""

THRESHOLD_SWEEP_SQL = """
SELECT coalesce(provider, 'unknown') AS provider, coalesce(model, 'unknown') AS model, variant,
       t.threshold, count(*) AS results,
       count(*) FILTER (WHERE coalesce(confidence, 0.0) < t.threshold) AS escalated_rows,
       count(*) FILTER (WHERE coalesce(confidence, 0.0) < t.threshold) / count(*) AS escalation_rate
FROM triage_results,
     (SELECT CAST(x AS DOUBLE) AS threshold
      FROM (VALUES ('0.50'), ('0.55'), ('0.60'), ('0.65'), ('0.70'),
                   ('0.75'), ('0.80'), ('0.85'), ('0.90'), ('0.95')) v(x)) t
GROUP BY 1, 2, 3, 4
"""

CONFIDENCE_CALIBRATION_SQL = f"""
SELECT provider, model, variant, CAST(least(floor(confidence * 10.0), 9) AS INTEGER) AS bucket,
       count(*) AS rows, avg(confidence) AS avg_confidence,
       avg(CAST(category_correct AS INTEGER)) AS category_accuracy
FROM ({_SCORED_PRICED_SQL}) s
WHERE confidence BETWEEN 0.0 AND 1.0
GROUP BY 1, 2, 3, 4
"""

COST_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day,
       coalesce(provider, 'unknown') AS provider, coalesce(model, 'unknown') AS model, variant,
       count(*) AS results,
       CAST(sum(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0)) AS BIGINT) AS total_tokens,
       sum(coalesce(prompt_tokens, 0) / 1000.0 * p.prompt_per_1k
           + coalesce(completion_tokens, 0) / 1000.0 * p.completion_per_1k) AS estimated_cost_usd
FROM triage_results, (SELECT * FROM cost_profiles WHERE profile = 'openai_gpt_4o_mini') p
GROUP BY 1, 2, 3, 4
"""

PAIRED_VARIANT_DELTA_SQL = """
WITH latest AS (
  SELECT * FROM triage_results
  QUALIFY row_number() OVER (PARTITION BY ticket_id, provider, model, variant
                             ORDER BY created_at DESC, id DESC) = 1
), scored AS (
  SELECT coalesce(r.provider, 'unknown') AS provider, coalesce(r.model, 'unknown') AS model, r.variant,
         r.ticket_id, r.pred_category,
         coalesce(lower(upper(r.pred_category)) = lower(upper(t.true_category)), false) AS ok
  FROM latest r JOIN tickets t ON t.id = r.ticket_id
), per_ticket AS (
  SELECT provider, model, ticket_id,
         bool_or(ok) FILTER (WHERE variant = 'zero_shot') AS z_ok,
         bool_or(ok) FILTER (WHERE variant = 'few_shot') AS f_ok,
         max(pred_category) FILTER (WHERE variant = 'zero_shot') AS z_pred,
         max(pred_category) FILTER (WHERE variant = 'few_shot') AS f_pred
  FROM scored GROUP BY 1, 2, 3
  HAVING count(*) FILTER (WHERE variant = 'zero_shot') > 0 AND count(*) FILTER (WHERE variant = 'few_shot') > 0
)
SELECT provider, model, count(*) AS paired_tickets,
       avg(CAST(z_ok AS INTEGER)) AS zero_shot_accuracy, avg(CAST(f_ok AS INTEGER)) AS few_shot_accuracy,
       (avg(CAST(f_ok AS INTEGER)) - avg(CAST(z_ok AS INTEGER))) * 100.0 AS accuracy_delta_points,
       avg(CAST(coalesce(lower(upper(z_pred)) = lower(upper(f_pred)), false) AS INTEGER)) AS agreement_rate
FROM per_ticket GROUP BY 1, 2
"""
