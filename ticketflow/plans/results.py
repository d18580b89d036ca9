"""Queries and jobs over stored model calls and the prediction log.

``score_completions`` and ``merge_results`` share one job,
``merge_completions``: parse the store's calls, keep those not yet in the log,
check them, append them under a new load id with fresh result ids, and store
a refreshed ticket status snapshot. Rerunning adds nothing because the anti-join
on the result key finds every row already there. ``quarantine_completions``
writes unusable calls to their own table; they never reach the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.operators import backlog as bl
from ticketflow.operators import completions as cp
from ticketflow.operators import evaluation as ev
from ticketflow.operators import results as rs
from ticketflow.operators.barriers import materialize
from ticketflow.plans.inputs import Tables
from ticketflow.sources import tables as st


def unpack_completions(spark: SparkSession, folder: str) -> DataFrame:
    return cp.unpack_completions(Tables(spark, folder).completions())


def parse_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return cp.parse_predictions(Tables(spark, folder).completions())


def quarantine_bad_completions(spark: SparkSession, folder: str) -> DataFrame:
    return cp.quarantine_bad_completions(Tables(spark, folder).completions())


def call_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cp.call_error_summary(Tables(spark, folder).completions())


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return cp.retry_outcomes(Tables(spark, folder).completions())


def score_completions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cp.score_completions(t.completions(), t.results(), t.tickets())


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    return st.read_results(spark, folder)


def latest_results(spark: SparkSession, folder: str) -> DataFrame:
    return ev.latest_results(Tables(spark, folder).results())


def duplicate_results(spark: SparkSession, folder: str) -> DataFrame:
    return rs.duplicate_results(Tables(spark, folder).results())


def orphan_results(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rs.orphan_results(t.results(), t.tickets())


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rs.constraint_violations(t.tickets(), t.results())


def setup_store(spark: SparkSession, store: str) -> DataFrame:
    return st.setup_store(spark, store)


def quarantine_completions(spark: SparkSession, store: str, load_id: str | None = None) -> DataFrame:
    """Write the store's unusable calls as a new load of its ``quarantine`` table; return them.

    Each run adds a snapshot of the calls that failed or cannot be used, with
    the reason; they never reach the prediction log.
    """
    load_id = load_id or st.new_load_id()
    bad = cp.quarantine_bad_completions(Tables(spark, store).completions())
    return st.append_to_store(bad, store, "quarantine", load_id)


def merge_completions(
    spark: SparkSession, store: str, threshold: float = ev.DEFAULT_THRESHOLD, load_id: str | None = None
) -> DataFrame:
    """Append the results of newly parsed calls to the store's log.

    Returns the appended rows. Stored rows are never changed, even when a
    newer call exists for their key. The new rows are checked against the
    table rules before anything is written, and written under their own load
    id; a refreshed ticket status snapshot is stored afterwards.
    """
    t = Tables(spark, store)
    results = t.results()
    new_rows = materialize(cp.score_completions(t.completions(), results, t.tickets(), threshold))
    load_id = load_id or st.new_load_id()
    if new_rows.isEmpty():
        return new_rows.limit(0)
    added = append_results(spark, store, new_rows, load_id, rs.next_result_id(results))
    store_status_snapshot(spark, store, added, load_id)
    return added


def append_results(
    spark: SparkSession, store: str, new_rows: DataFrame, load_id: str, first_id: int
) -> DataFrame:
    """Append new result rows to the store's log as load ``load_id``; return them as written.

    ``new_rows`` must already exclude stored result keys (``score_completions``
    does). They are checked against the table rules first, then given result
    ids from ``first_id`` on and a creation time. Writing the
    same load again is skipped, so a retried append leaves one copy.
    """
    rs.check_new_results(new_rows)
    numbered = rs.number_new_results(new_rows, first_id)
    return st.append_to_store(numbered, store, "triage_results", load_id)


def store_status_snapshot(spark: SparkSession, store: str, added: DataFrame, load_id: str) -> None:
    """Note which tickets of the ``added`` results are processed now, as ``mark_processed`` defines it."""
    ids = added.select("ticket_id").distinct()
    results = Tables(spark, store).results().select("ticket_id", "variant")
    store_processed(results.join(ids, "ticket_id", "left_semi"), store, load_id)


def store_processed(scored: DataFrame, store: str, load_id: str) -> None:
    """Note the tickets that ``scored`` (``ticket_id, variant``) completes; ``Tables.tickets`` shows them as processed."""
    done = bl.completed_tickets(scored).select(F.col("ticket_id").alias("id"), F.lit("processed").alias("status"))
    st.append_to_store(done, store, "ticket_status", load_id)


def merged_log(spark: SparkSession, store: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Run ``merge_completions`` and return the whole log after the merge."""
    merge_completions(spark, store, threshold)
    return st.read_results(spark, store)


# The same results stated in plain SQL; the tests run these in DuckDB and compare.

DUPLICATE_RESULTS_SQL = """
SELECT ticket_id, provider, model, variant, count(*) AS rows, min(id) AS first_id, max(id) AS last_id
FROM triage_results GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

ORPHAN_RESULTS_SQL = """
SELECT id, ticket_id, provider, model, variant FROM triage_results r
WHERE NOT EXISTS (SELECT 1 FROM tickets t WHERE t.id = r.ticket_id)
"""

LATEST_RESULTS_SQL = """
SELECT id, ticket_id, variant, provider, model, pred_category, pred_priority, pred_sentiment, draft_response,
       confidence, escalated, latency_ms, prompt_tokens, completion_tokens, created_at
FROM triage_results
QUALIFY row_number() OVER (PARTITION BY ticket_id, provider, model, variant ORDER BY created_at DESC, id DESC) = 1
"""

READ_RESULTS_SQL = """
SELECT id, ticket_id, variant, provider, model, pred_category, pred_priority, pred_sentiment, draft_response,
       confidence, escalated, latency_ms, prompt_tokens, completion_tokens, created_at
FROM triage_results
"""

CALL_ERROR_SUMMARY_COUNTS_SQL = """
SELECT provider, model, variant, count(*) AS calls, count(*) FILTER (WHERE body IS NULL) AS failed,
       count(*) FILTER (WHERE attempts > 1) AS retried, max(attempts) AS max_attempts,
       avg(CAST(latency_ms AS DOUBLE)) AS avg_latency_ms
FROM completions GROUP BY 1, 2, 3
"""

RETRY_OUTCOME_COUNTS_SQL = """
SELECT provider, model, variant, attempts, count(*) AS calls, count(*) FILTER (WHERE body IS NOT NULL) AS answered,
       count(*) FILTER (WHERE body IS NULL AND regexp_matches(coalesce(error, ''), '(?i)rate limit')) AS rate_limited,
       count(*) FILTER (WHERE body IS NULL AND NOT regexp_matches(coalesce(error, ''), '(?i)rate limit')
                        AND regexp_matches(coalesce(error, ''), '(?i)timeout|timed out')) AS timed_out,
       count(*) FILTER (WHERE body IS NULL AND NOT regexp_matches(coalesce(error, ''), '(?i)rate limit')
                        AND NOT regexp_matches(coalesce(error, ''), '(?i)timeout|timed out')
                        AND regexp_matches(coalesce(error, ''), 'HTTP 5[0-9][0-9]')) AS server_error,
       count(*) FILTER (WHERE body IS NULL AND NOT regexp_matches(coalesce(error, ''), '(?i)rate limit')
                        AND NOT regexp_matches(coalesce(error, ''), '(?i)timeout|timed out')
                        AND NOT regexp_matches(coalesce(error, ''), 'HTTP 5[0-9][0-9]')) AS other_failed
FROM completions GROUP BY 1, 2, 3, 4
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'tickets' AS table_name, 'id_not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM tickets
UNION ALL SELECT 'tickets', 'id_unique', coalesce(sum(n), 0) FROM
  (SELECT count(*) AS n FROM tickets WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'tickets', 'text_not_null', count(*) FILTER (WHERE text IS NULL) FROM tickets
UNION ALL SELECT 'tickets', 'true_category_not_null', count(*) FILTER (WHERE true_category IS NULL) FROM tickets
UNION ALL SELECT 'tickets', 'status_allowed', count(*) FILTER (WHERE status NOT IN ('pending', 'processed'))
  FROM tickets
UNION ALL SELECT 'triage_results', 'id_not_null', count(*) FILTER (WHERE id IS NULL) FROM triage_results
UNION ALL SELECT 'triage_results', 'id_unique', coalesce(sum(n), 0) FROM
  (SELECT count(*) AS n FROM triage_results WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'triage_results', 'ticket_id_not_null', count(*) FILTER (WHERE ticket_id IS NULL)
  FROM triage_results
UNION ALL SELECT 'triage_results', 'variant_not_null', count(*) FILTER (WHERE variant IS NULL) FROM triage_results
UNION ALL SELECT 'triage_results', 'variant_allowed',
  count(*) FILTER (WHERE variant NOT IN ('zero_shot', 'few_shot')) FROM triage_results
UNION ALL SELECT 'triage_results', 'escalated_allowed', count(*) FILTER (WHERE escalated NOT IN (0, 1))
  FROM triage_results
UNION ALL SELECT 'triage_results', 'ticket_exists', count(*) FROM triage_results r
  WHERE ticket_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tickets t WHERE t.id = r.ticket_id)
"""
