"""Evaluation queries: SQL statements, the published report, and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from ticketflow.operators import evaluation as ev
from ticketflow.plans import evaluation as pe
from ticketflow.schemas import TICKETS, TRIAGE_RESULTS

CHECKED = [
    "join_labels", "score_predictions", "estimate_cost", "variant_summary", "category_accuracy",
    "prediction_distribution", "confusion_rows", "prediction_share", "pivot_variants", "variant_delta",
    "majority_baseline", "flag_escalations", "escalation_queue", "threshold_sweep", "confidence_calibration",
    "cost_by_day", "paired_variant_delta", "priority_confusion_rows", "sentiment_distribution",
]


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_query_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(pe, name)(spark, folder), folder, getattr(pe, name.upper() + "_SQL"))


def test_latency_quantiles_within_rank_error(spark, sf001):
    got = {
        (r["provider"], r["model"], r["variant"]): r
        for r in pe.approx_latency_quantiles(spark, sf001).collect()
    }
    results = spark.read.parquet(f"{sf001}/triage_results.parquet").toPandas()
    results["provider"] = results["provider"].fillna("unknown")
    results["model"] = results["model"].fillna("unknown")
    for key, group in results.groupby(["provider", "model", "variant"]):
        values = group["latency_ms"].dropna().sort_values().to_numpy()
        row = got[key]
        assert row["results"] == len(group)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            at_most = (values <= v).mean()
            below = (values < v).mean()
            assert at_most >= q - 0.01 and below <= q + 0.01, (key, name, v)


def _published_results(spark):
    """The published confusion counts, expanded into one result per ticket and variant."""
    counts = {
        "Billing inquiry": (35, 5, 34, 6),
        "Cancellation request": (39, 1, 37, 3),
        "Product inquiry": (36, 4, 34, 6),
        "Refund request": (38, 2, 33, 7),
        "Technical issue": (37, 3, 30, 10),
    }
    tickets, results = [], []
    tid = rid = 0
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    for cat, (zt, zp, ft, fp) in counts.items():
        zero = ["Technical issue"] * zt + ["Product inquiry"] * zp
        few = ["Technical issue"] * ft + ["Product inquiry"] * fp
        for z, f in zip(zero, few):
            tid += 1
            tickets.append((tid, f"ticket {tid}", cat, "Low", "Email", "processed"))
            for variant, pred in (("zero_shot", z), ("few_shot", f)):
                rid += 1
                results.append((rid, tid, variant, "groq", "llama-3.1-8b-instant", pred, "Low", "Calm", "ok",
                                0.9, 0, 3000, 500, 40, ts))
    return spark.createDataFrame(tickets, TICKETS), spark.createDataFrame(results, TRIAGE_RESULTS)


def _one_result(spark, pred, truth, prompt=1000, completion=500, variant="zero_shot", priority="Low"):
    tickets = spark.createDataFrame([(1, "t", truth, priority, "Email", "pending")], TICKETS)
    results = spark.createDataFrame(
        [(1, 1, variant, "openai", "m", pred, "low", "Calm", "d", 0.5, 1, 10, prompt, completion, None)],
        TRIAGE_RESULTS,
    )
    return ev.join_labels(results, tickets)


def test_case_insensitive_but_not_space_insensitive(spark):
    ok = ev.score_predictions(_one_result(spark, "REFUND REQUEST", "Refund request")).collect()[0]
    assert ok["category_correct"] is True and ok["priority_correct"] is True
    bad = ev.score_predictions(_one_result(spark, "Refund request ", "Refund request")).collect()[0]
    assert bad["category_correct"] is False
    missing = ev.score_predictions(_one_result(spark, None, "Refund request")).collect()[0]
    assert missing["category_correct"] is False
    assert ev.prediction_distribution(_one_result(spark, None, "Refund request")).count() == 0


def test_cost_of_one_call(spark):
    row = ev.estimate_cost(_one_result(spark, "x", "y"), 0.00015, 0.0006).collect()[0]
    assert row["estimated_cost_usd"] == pytest.approx(0.00045)
    assert row["total_tokens"] == 1500


def test_threshold_is_strict(spark):
    results = spark.createDataFrame(
        [(1, 1, "zero_shot", None, None, None, None, None, None, c, 0, 1, 1, 1, None)
         for c in (0.70, 0.69, None, 85.0)], TRIAGE_RESULTS).withColumn("id", F.monotonically_increasing_id())
    got = sorted((r["confidence"], r["escalated"]) for r in ev.flag_escalations(results).collect())
    assert got == [(0.0, 1), (0.69, 1), (0.70, 0), (85.0, 0)]
