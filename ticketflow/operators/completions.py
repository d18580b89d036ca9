"""Turning stored model responses into predictions, and their health checks.

``completions`` keeps one row per model call with the raw body. Parsing is a
pure projection (no shuffle): each body is read strictly, its first choice's
content is unfenced and read strictly again, and any failure becomes a row
error instead of stopping the job. Calls that fail stay out of the prediction
log, so their tickets remain pending and can be retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.replies import (
    confidence_value,
    first_choice_content,
    lone_json_value,
    reply_confidence,
    unfence,
    usage_tokens,
    variant_type,
)
from ticketflow.operators.barriers import keep_computed
from ticketflow.operators.evaluation import DEFAULT_THRESHOLD
from ticketflow.operators.parallelism import spread
from ticketflow.schemas import EXPERIMENT, RESULT_KEY

PREDICTION_COLUMNS = ("pred_category", "pred_priority", "pred_sentiment", "draft_response", "confidence")


def unpack_completions(completions: DataFrame, body_col: str = "body") -> DataFrame:
    """First choice's content and both token counts of each non-NULL body.

    ``content`` is NULL when the body is not one JSON object with a string
    content in a non-empty ``choices``; token counts are 0 when absent.
    """
    return (
        _unpacked(spread(completions.where(F.col(body_col).isNotNull())), body_col)
        .select("call_id", "content", "prompt_tokens", "completion_tokens")
    )


def _unpacked(completions: DataFrame, body_col: str = "body") -> DataFrame:
    return (
        completions.withColumn("_body", lone_json_value(F.col(body_col)))
        .withColumns(
            {
                "content": first_choice_content(F.col("_body")),
                "prompt_tokens": usage_tokens(F.col("_body"), "prompt_tokens"),
                "completion_tokens": usage_tokens(F.col("_body"), "completion_tokens"),
            }
        )
        .drop("_body")
    )


def with_replies(completions: DataFrame, body_col: str = "body") -> DataFrame:
    """Every call row with its parse outcome.

    Adds ``content``, the token counts, ``parsed``, ``reason`` (NULL when
    parsed; ``call_failed`` for a NULL body) and the five prediction fields
    (NULL unless parsed). Each stage is its own projection, so each JSON text
    is parsed once per row and the generated code stays small; the result is
    passed through ``keep_computed`` so later filters on ``parsed`` or
    ``reason`` test the stored outcome instead of parsing again.
    """
    staged = (
        _unpacked(completions, body_col)
        .withColumn("_text", unfence(F.col("content")))
        .withColumn("_reply", lone_json_value(F.col("_text")))
        .withColumn("_is_obj", F.coalesce(variant_type(F.col("_reply")) == "OBJECT", F.lit(False)))
        .withColumn("_cv", confidence_value(F.col("_reply")))
        .withColumn("_conf", reply_confidence(F.col("_cv")))
    )
    parsed = F.col(body_col).isNotNull() & F.col("_is_obj") & F.col("_conf").isNotNull()
    reason = (
        F.when(F.col(body_col).isNull(), F.lit("call_failed"))
        .when(F.col("content").isNull(), F.lit("bad_body"))
        .when(F.col("_is_obj") & F.col("_conf").isNull(), F.lit("bad_confidence"))
        .when(~F.col("_is_obj"), F.lit("bad_content"))
    )

    def field(name: str):
        return F.when(F.col("parsed"), F.try_variant_get(F.col("_reply"), f"$.{name}", "string"))

    out = (
        staged.withColumns({"parsed": parsed, "reason": reason})
        .withColumns(
            {
                "pred_category": field("category"),
                "pred_priority": field("priority"),
                "pred_sentiment": field("sentiment"),
                "draft_response": field("draft_response"),
                "confidence": F.when(F.col("parsed"), F.col("_conf")),
            }
        )
        .drop("_text", "_reply", "_is_obj", "_cv", "_conf")
    )
    return keep_computed(out)


def parse_completions(completions: DataFrame, body_col: str = "body") -> DataFrame:
    """Calls with a non-NULL body and their parse outcome (see ``with_replies``)."""
    return with_replies(spread(completions.where(F.col(body_col).isNotNull())), body_col)


def parse_predictions(completions: DataFrame, body_col: str = "body") -> DataFrame:
    """Category, priority, sentiment, confidence and draft response per call.

    ``parsed`` is false for malformed replies, whose other outputs except the
    token counts are NULL.
    """
    return parse_completions(completions, body_col).select(
        "call_id",
        "ticket_id",
        *EXPERIMENT,
        "parsed",
        "pred_category",
        "pred_priority",
        "pred_sentiment",
        "draft_response",
        "confidence",
        "prompt_tokens",
        "completion_tokens",
    )


def quarantine_bad_completions(completions: DataFrame) -> DataFrame:
    """Calls that failed or cannot be used, with the first matching reason.

    ``call_failed`` (no body), ``bad_body`` (no string content in a first
    choice), ``bad_confidence`` (a valid object with an unusable confidence)
    or ``bad_content`` (anything else).
    """
    return (
        with_replies(spread(completions))
        .where(~F.col("parsed"))
        .select("call_id", "ticket_id", "provider", "model", "variant", "reason", "error")
    )


def call_error_summary(completions: DataFrame) -> DataFrame:
    """Per experiment: calls, failures, unusable responses, retries and latency."""
    return (
        with_replies(spread(completions))
        .groupBy(*EXPERIMENT)
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("reason") == "call_failed").alias("failed"),
            F.count_if(F.col("body").isNotNull() & ~F.col("parsed")).alias("unparsed"),
            F.count_if(F.col("attempts") > 1).alias("retried"),
            F.max("attempts").cast("int").alias("max_attempts"),
            F.avg(F.col("latency_ms").cast("double")).alias("avg_latency_ms"),
        )
    )


# Failure kinds read from a failed call's stored error text, first match wins.
RATE_LIMIT_PATTERN = "(?i)rate limit"
TIMEOUT_PATTERN = "(?i)timeout|timed out"
SERVER_ERROR_PATTERN = "HTTP 5[0-9][0-9]"


def retry_outcomes(completions: DataFrame) -> DataFrame:
    """Call outcomes per experiment and attempt count, to size retries and pacing.

    ``answered`` calls returned a body and ``usable`` ones also parsed; failed
    calls (no body) are split by their error text into ``rate_limited``,
    ``timed_out``, ``server_error`` and ``other_failed``.
    """
    failed = F.col("body").isNull()
    err = F.coalesce(F.col("error"), F.lit(""))
    kind = (
        F.when(~failed, F.lit(None))
        .when(err.rlike(RATE_LIMIT_PATTERN), F.lit("rate_limited"))
        .when(err.rlike(TIMEOUT_PATTERN), F.lit("timed_out"))
        .when(err.rlike(SERVER_ERROR_PATTERN), F.lit("server_error"))
        .otherwise(F.lit("other_failed"))
    )
    return (
        with_replies(spread(completions))
        .withColumn("_kind", kind)
        .groupBy(*EXPERIMENT, "attempts")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(~failed).alias("answered"),
            F.count_if(F.col("parsed")).alias("usable"),
            *[F.count_if(F.col("_kind") == k).alias(k) for k in
              ("rate_limited", "timed_out", "server_error", "other_failed")],
        )
    )


def failed_call_backlog(completions: DataFrame, results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Ticket and experiment pairs whose every call failed and that have no result.

    ``failed_calls`` counts the pair's calls; ``last_error`` is the error of
    the latest call (ties to the larger call id), NULL when that call
    returned a body. Only pairs of existing tickets are listed.
    """
    error = F.when(F.col("body").isNull(), F.col("error"))
    latest = F.struct("requested_at", "call_id", error.alias("err"))
    ids = tickets.select(F.col("id").alias("ticket_id"))
    stored = results.select(*RESULT_KEY)
    # Key-only joins first, so only calls that could still be listed are parsed.
    open_calls = (
        spread(completions).join(ids, "ticket_id", "left_semi").join(stored, list(RESULT_KEY), "left_anti")
    )
    return (
        with_replies(open_calls)
        .groupBy(*RESULT_KEY)
        .agg(
            F.count(F.lit(1)).alias("failed_calls"),
            F.max(F.col("parsed").cast("int")).alias("_any_ok"),
            F.max(latest).alias("_last"),
        )
        .where(F.col("_any_ok") == 0)
        .select(*RESULT_KEY, "failed_calls", F.col("_last.err").alias("last_error"))
    )


def score_completions(
    completions: DataFrame, results: DataFrame, tickets: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """New prediction-log rows from parsed calls not yet in the log.

    Candidates are parsed calls of existing tickets whose result key is not
    stored (plain equality, so NULL-provider rows never block). Per key the
    latest call wins, ties to the larger call id. ``escalated`` is 1 when the
    confidence is strictly below ``threshold``.
    """
    ids = tickets.select(F.col("id").alias("ticket_id"))
    stored = results.select(*RESULT_KEY)
    # Key-only joins first: a rerun parses only calls whose key is not yet stored.
    open_calls = (
        spread(completions).join(ids, "ticket_id", "left_semi").join(stored, list(RESULT_KEY), "left_anti")
    )
    parsed = with_replies(open_calls.where(F.col("body").isNotNull()))
    return latest_call_per_key(parsed.where(F.col("parsed")), threshold)


def latest_call_per_key(parsed: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One result row per key from the latest parsed call (ties: larger call id)."""
    keep = [*PREDICTION_COLUMNS, "latency_ms", "prompt_tokens", "completion_tokens"]
    latest = F.struct("requested_at", "call_id", *keep)
    top = parsed.groupBy(*RESULT_KEY).agg(F.max(latest).alias("_c"))
    return top.select(
        *RESULT_KEY,
        *[F.col(f"_c.{c}").alias(c) for c in PREDICTION_COLUMNS[:4]],
        F.col("_c.confidence").alias("confidence"),
        (F.col("_c.confidence") < F.lit(float(threshold))).cast("int").alias("escalated"),
        F.col("_c.latency_ms").alias("latency_ms"),
        F.col("_c.prompt_tokens").alias("prompt_tokens"),
        F.col("_c.completion_tokens").alias("completion_tokens"),
    )
