"""Scoring stored predictions against human labels.

Everything starts from ``join_labels``: the prediction log inner-joined to the
tickets' labels. Scoring and pricing are narrow projections of that join; the
metric tables are grouped aggregates on the experiment key. All aggregates are
algebraic (count, sum, avg) or mergeable sketches, so Spark combines them
map-side and an experiment holding a third of all rows costs no more than any
other. Windows only run over already-aggregated tables, whose size is bounded
by experiments x labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions.text import casefold, folded_equal
from ticketflow.schemas import EXPERIMENT, RESULT_KEY

DEFAULT_PROFILE = "openai_gpt_4o_mini"
DEFAULT_THRESHOLD = 0.70
# Candidate escalation thresholds for the sweep: 0.50 to 0.95 in steps of 0.05.
SWEEP_THRESHOLDS = (0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.95)
# Latency quantiles reported per experiment, with the sketch accuracy used.
LATENCY_QUANTILES = (0.50, 0.90, 0.99)
QUANTILE_ACCURACY = 10_000
# What judging the latest category of each ticket takes from the prediction log.
LATEST_CATEGORY_COLUMNS = ("id", "ticket_id", "provider", "model", "variant", "created_at", "pred_category")


def experiment_cols(provider: str = "provider", model: str = "model") -> list[Column]:
    """Provider and model with NULL (rows older than those columns) as ``unknown``."""
    return [
        F.coalesce(F.col(provider), F.lit("unknown")).alias("provider"),
        F.coalesce(F.col(model), F.lit("unknown")).alias("model"),
    ]


def join_labels(results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Each stored prediction with its ticket's labels (orphans drop out).

    An inner equi-join on ``ticket_id = id``; repeated results all stay.
    Spark plans it as a sort-merge join, or a broadcast when the ticket side
    is measured small at run time.
    """
    t = tickets.select(
        F.col("id").alias("_tid"), F.col("true_category"), F.col("true_priority")
    )
    joined = results.join(t, results["ticket_id"] == t["_tid"], "inner")
    return joined.select(
        F.col("_tid").alias("ticket_id"),
        "true_category",
        "true_priority",
        "variant",
        *experiment_cols(),
        "pred_category",
        "pred_priority",
        "pred_sentiment",
        "confidence",
        "escalated",
        "latency_ms",
        "prompt_tokens",
        "completion_tokens",
    )


def with_scores(joined: DataFrame) -> DataFrame:
    """Add ``category_correct``, ``priority_correct`` and ``experiment``.

    Comparison ignores letter case but not spacing; a NULL prediction is
    wrong and a NULL true priority compares as the empty string.
    """
    return joined.withColumns(
        {
            "category_correct": folded_equal("pred_category", "true_category"),
            "priority_correct": folded_equal("pred_priority", F.coalesce(F.col("true_priority"), F.lit(""))),
            "experiment": F.concat_ws(":", "provider", "model", "variant"),
        }
    )


def score_predictions(joined: DataFrame) -> DataFrame:
    """Right or wrong per joined prediction, with the experiment label."""
    return with_scores(joined).select(
        "ticket_id", "provider", "model", "variant", "category_correct", "priority_correct", "experiment"
    )


def cost_rates(profiles: DataFrame, profile: str = DEFAULT_PROFILE) -> tuple[float, float]:
    """Prompt and completion price per 1,000 tokens of ``profile``.

    Only the one matching row of the price table reaches the driver.
    """
    rows = profiles.where(F.col("profile") == profile).select("prompt_per_1k", "completion_per_1k").take(2)
    if len(rows) != 1:
        raise ValueError(f"Cost profile {profile!r} must appear exactly once, found {len(rows)}.")
    return float(rows[0][0]), float(rows[0][1])


def with_cost(df: DataFrame, prompt_per_1k: float, completion_per_1k: float) -> DataFrame:
    """Add ``total_tokens`` and ``estimated_cost_usd``; NULL token counts are 0."""
    p = F.coalesce(F.col("prompt_tokens"), F.lit(0))
    c = F.coalesce(F.col("completion_tokens"), F.lit(0))
    return df.withColumns(
        {
            "total_tokens": (p + c).cast("bigint"),
            "estimated_cost_usd": p / F.lit(1000.0) * F.lit(prompt_per_1k)
            + c / F.lit(1000.0) * F.lit(completion_per_1k),
        }
    )


def estimate_cost(joined: DataFrame, prompt_per_1k: float, completion_per_1k: float) -> DataFrame:
    """Tokens and estimated price per joined prediction under one profile."""
    return with_cost(joined, prompt_per_1k, completion_per_1k).select(
        "ticket_id", "provider", "model", "variant", "total_tokens", "estimated_cost_usd"
    )


def _rate(flag: str) -> Column:
    return F.avg(F.col(flag).cast("int"))


def variant_summary(scored_priced: DataFrame) -> DataFrame:
    """Per experiment: rows, accuracies, confidence, escalation, latency, tokens, cost.

    Input is ``join_labels`` with ``with_scores`` and ``with_cost`` applied.
    Means skip NULLs; NULL predictions are already counted as wrong.
    """
    return scored_priced.groupBy(*EXPERIMENT).agg(
        F.count(F.lit(1)).alias("tickets"),
        _rate("category_correct").alias("category_accuracy"),
        _rate("priority_correct").alias("priority_accuracy"),
        F.avg("confidence").alias("avg_confidence"),
        F.avg(F.col("escalated").cast("double")).alias("escalation_rate"),
        F.avg(F.col("latency_ms").cast("double")).alias("avg_latency_ms"),
        F.avg(F.col("total_tokens").cast("double")).alias("avg_tokens"),
        F.sum("estimated_cost_usd").alias("total_estimated_cost_usd"),
    )


def category_accuracy(scored: DataFrame) -> DataFrame:
    """Per-class recall: accuracy per experiment and true category."""
    return scored.groupBy("provider", "model", "true_category", "variant").agg(
        F.count(F.lit(1)).alias("tickets"),
        _rate("category_correct").alias("category_accuracy"),
        F.avg("confidence").alias("avg_confidence"),
    )


# Sums and counts that every metric of the report can be computed from.
CELL_KEYS = (*EXPERIMENT, "true_category", "pred_category")
CELL_MEANS = ("confidence", "escalated", "latency_ms", "total_tokens")


def result_cells(scored_priced: DataFrame) -> DataFrame:
    """One row per experiment, true and predicted label, with the sums and counts behind all report metrics."""
    means = [(F.sum(name).cast("double").alias(f"{name}_sum"), F.count(name).alias(f"{name}_count")) for name in CELL_MEANS]
    return scored_priced.groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if("category_correct").alias("category_right"),
        F.count_if("priority_correct").alias("priority_right"),
        F.sum("estimated_cost_usd").alias("cost"),
        *[column for pair in means for column in pair],
    )


def summarise_cells(cells: DataFrame, *keys: str) -> DataFrame:
    """The columns of ``variant_summary`` for each value of ``keys``, from ``result_cells``."""
    def mean(name: str, out: str) -> Column:
        return F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(out)

    return cells.groupBy(*keys).agg(
        F.sum("tickets").alias("tickets"),
        (F.sum("category_right") / F.sum("tickets")).alias("category_accuracy"),
        (F.sum("priority_right") / F.sum("tickets")).alias("priority_accuracy"),
        mean("confidence", "avg_confidence"),
        mean("escalated", "escalation_rate"),
        mean("latency_ms", "avg_latency_ms"),
        mean("total_tokens", "avg_tokens"),
        F.sum("cost").alias("total_estimated_cost_usd"),
    )


def _ranked_counts(joined: DataFrame, keys: Sequence[str], rank_within: Sequence[str]) -> DataFrame:
    # Rows of result_cells stand for several results each.
    amount = F.sum("tickets") if "tickets" in joined.columns else F.count(F.lit(1))
    counts = joined.where(F.col("pred_category").isNotNull()).groupBy(*keys).agg(amount.alias("tickets"))
    order = Window.partitionBy(*rank_within).orderBy(F.desc("tickets"), F.asc("pred_category"))
    return counts.withColumn("rank", F.row_number().over(order))


def prediction_distribution(joined: DataFrame) -> DataFrame:
    """Predictions per experiment and exact label, ranked by count then label; also takes ``result_cells``."""
    return _ranked_counts(joined, [*EXPERIMENT, "pred_category"], EXPERIMENT)


def confusion_rows(joined: DataFrame) -> DataFrame:
    """Long-form confusion matrix: results per experiment, true and predicted label; also takes ``result_cells``."""
    keys = [*EXPERIMENT, "true_category", "pred_category"]
    return _ranked_counts(joined, keys, [*EXPERIMENT, "true_category"])


def priority_confusion_rows(joined: DataFrame) -> DataFrame:
    """Long-form priority confusion: results per experiment, true and predicted priority.

    Rows with a NULL predicted priority are left out; a NULL true priority is
    its own group. Ranked within the true priority by count, then label.
    """
    counts = (
        joined.where(F.col("pred_priority").isNotNull())
        .groupBy(*EXPERIMENT, "true_priority", "pred_priority")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    order = Window.partitionBy(*EXPERIMENT, "true_priority").orderBy(F.desc("tickets"), F.asc("pred_priority"))
    return counts.withColumn("rank", F.row_number().over(order))


def sentiment_distribution(joined: DataFrame) -> DataFrame:
    """Predicted sentiment per experiment: count and share of non-NULL answers."""
    counts = (
        joined.where(F.col("pred_sentiment").isNotNull())
        .groupBy(*EXPERIMENT, "pred_sentiment")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    total = F.sum("tickets").over(Window.partitionBy(*EXPERIMENT))
    return counts.withColumn("share", F.col("tickets") / total)


def prediction_share(distribution: DataFrame) -> DataFrame:
    """Each predicted label's share of its experiment's non-NULL predictions."""
    total = F.sum("tickets").over(Window.partitionBy(*EXPERIMENT))
    return distribution.select(
        *EXPERIMENT, "pred_category", "tickets", (F.col("tickets") / total).alias("share")
    )


def pivot_variants(summary: DataFrame) -> DataFrame:
    """Zero-shot and few-shot accuracy and tokens side by side, per model.

    Models lacking either variant are left out.
    """
    def pick(variant: str, col: str) -> Column:
        return F.max(F.when(F.col("variant") == variant, F.col(col)))

    return (
        summary.groupBy("provider", "model")
        .agg(
            pick("zero_shot", "category_accuracy").alias("zero_shot_category_accuracy"),
            pick("few_shot", "category_accuracy").alias("few_shot_category_accuracy"),
            pick("zero_shot", "avg_tokens").alias("zero_shot_avg_tokens"),
            pick("few_shot", "avg_tokens").alias("few_shot_avg_tokens"),
            F.count_if(F.col("variant") == "zero_shot").alias("_z"),
            F.count_if(F.col("variant") == "few_shot").alias("_f"),
        )
        .where((F.col("_z") > 0) & (F.col("_f") > 0))
        .drop("_z", "_f")
    )


def variant_delta(pivoted: DataFrame) -> DataFrame:
    """Few-shot minus zero-shot, per model; ``headline`` marks the first model.

    The means are unpaired and may cover different tickets. The headline row
    is the first by provider, then model.
    """
    first = Window.orderBy("provider", "model")  # one row per model: a small table
    return pivoted.select(
        "provider",
        "model",
        ((F.col("few_shot_category_accuracy") - F.col("zero_shot_category_accuracy")) * F.lit(100.0)).alias(
            "accuracy_delta_points"
        ),
        (F.col("few_shot_avg_tokens") - F.col("zero_shot_avg_tokens")).alias("token_delta"),
        (F.row_number().over(first) == 1).alias("headline"),
    )


def majority_baseline(confusion: DataFrame) -> DataFrame:
    """Accuracy of always predicting the commonest true category.

    Pools the confusion rows of all experiments, so results are counted, not
    tickets. Ties go to the category first by code point. No row when empty.
    """
    per = confusion.groupBy("true_category").agg(F.sum("tickets").alias("n"))
    best = per.agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("true_category").alias("c"))).alias("best"),
        F.sum("n").alias("total"),
    )
    return best.where(F.col("best").isNotNull()).select(
        F.col("best.c").alias("true_category"),
        (-F.col("best.neg") / F.col("total")).cast("double").alias("baseline_accuracy"),
    )


def flag_escalations(results: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Recompute ``escalated``: confidence (NULL as 0) strictly below ``threshold``.

    Confidence is not clamped, so a percent-style 85.0 stays 85.0.
    """
    conf = F.coalesce(F.col("confidence").cast("double"), F.lit(0.0))
    return results.select(
        "id",
        conf.alias("confidence"),
        (conf < F.lit(float(threshold))).cast("int").alias("escalated"),
    )


def latest_results(results: DataFrame) -> DataFrame:
    """One row per ticket and experiment: the latest write, ties to the larger id.

    A grouped max over a struct keeps the whole winning row; it combines
    map-side, so a key repeated many times never gathers in one task.
    NULL provider or model group together.
    """
    cols = results.columns
    ordered = F.struct(F.col("created_at"), F.col("id"), *[F.col(c) for c in cols if c not in ("created_at", "id")])
    top = results.groupBy(*RESULT_KEY).agg(F.max(ordered).alias("_row"))
    return top.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def correct_categories(results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Each result's predicted category and whether it is the ticket's (orphans drop out)."""
    truth = tickets.select(F.col("id").alias("ticket_id"), "true_category")
    return results.join(truth, "ticket_id").select(
        *experiment_cols(), "variant", "ticket_id", "pred_category",
        folded_equal("pred_category", "true_category").alias("category_correct"))


def paired_variant_delta(latest: DataFrame, tickets: DataFrame) -> DataFrame:
    """A/B on the same tickets: few-shot vs zero-shot accuracy and agreement.

    Uses the latest result per ticket and experiment. A ticket is paired for a
    model when it has both variants; models with no paired ticket are absent.
    """
    scored = correct_categories(latest, tickets)

    def pick(variant: str, col: str) -> Column:
        return F.max(F.when(F.col("variant") == variant, F.col(col)))

    per_ticket = (
        scored.groupBy("provider", "model", "ticket_id")
        .agg(
            pick("zero_shot", "category_correct").alias("z_ok"),
            pick("few_shot", "category_correct").alias("f_ok"),
            pick("zero_shot", "pred_category").alias("z_pred"),
            pick("few_shot", "pred_category").alias("f_pred"),
            F.count_if(F.col("variant") == "zero_shot").alias("_z"),
            F.count_if(F.col("variant") == "few_shot").alias("_f"),
        )
        .where((F.col("_z") > 0) & (F.col("_f") > 0))
    )
    agree = F.coalesce(casefold("z_pred") == casefold("f_pred"), F.lit(False))
    return (
        per_ticket.groupBy("provider", "model")
        .agg(
            F.count(F.lit(1)).alias("paired_tickets"),
            F.avg(F.col("z_ok").cast("int")).alias("zero_shot_accuracy"),
            F.avg(F.col("f_ok").cast("int")).alias("few_shot_accuracy"),
            F.avg(agree.cast("int")).alias("agreement_rate"),
        )
        .withColumn(
            "accuracy_delta_points",
            (F.col("few_shot_accuracy") - F.col("zero_shot_accuracy")) * F.lit(100.0),
        )
        .select(
            "provider", "model", "paired_tickets", "zero_shot_accuracy", "few_shot_accuracy",
            "accuracy_delta_points", "agreement_rate",
        )
    )


def escalation_queue(results: DataFrame, tickets: DataFrame) -> DataFrame:
    """Escalated results of existing tickets, with the ticket text for review."""
    t = tickets.select(F.col("id").alias("_tid"), "text")
    esc = results.where(F.col("escalated") == 1)
    return esc.join(t, esc["ticket_id"] == t["_tid"], "inner").select(
        F.col("id").alias("result_id"),
        "ticket_id",
        *experiment_cols(),
        "variant",
        "confidence",
        "pred_category",
        "text",
    )


def threshold_sweep(results: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Escalation rate per experiment at each candidate threshold.

    One pass counts every threshold as its own conditional aggregate; the
    wide row per experiment is then unpivoted. No cross join is needed.
    """
    conf = F.coalesce(F.col("confidence"), F.lit(0.0))
    base = results.select(*experiment_cols(), "variant", conf.alias("_c"))
    aggs = [F.count(F.lit(1)).alias("results")] + [
        F.count_if(F.col("_c") < F.lit(float(t))).alias(f"_t{i}") for i, t in enumerate(thresholds)
    ]
    wide = base.groupBy(*EXPERIMENT).agg(*aggs)
    per_t = F.array(
        *[
            F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_t{i}").alias("escalated_rows"))
            for i, t in enumerate(thresholds)
        ]
    )
    return (
        wide.select(*EXPERIMENT, "results", F.explode(per_t).alias("_x"))
        .select(
            *EXPERIMENT,
            F.col("_x.threshold").alias("threshold"),
            "results",
            F.col("_x.escalated_rows").alias("escalated_rows"),
            (F.col("_x.escalated_rows") / F.col("results")).alias("escalation_rate"),
        )
    )


def confidence_calibration(scored: DataFrame) -> DataFrame:
    """Category accuracy by confidence decile, for confidences within [0, 1]."""
    inside = scored.where(F.col("confidence").between(0.0, 1.0))
    bucket = F.least(F.floor(F.col("confidence") * F.lit(10.0)), F.lit(9)).cast("int")
    return (
        inside.withColumn("bucket", bucket)
        .groupBy(*EXPERIMENT, "bucket")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("confidence").alias("avg_confidence"),
            _rate("category_correct").alias("category_accuracy"),
        )
    )


def utc_day(ts: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.expr(f"date_from_unix_date(cast(floor(unix_micros({ts}) / 86400000000) as int))")


def cost_by_day(results: DataFrame, prompt_per_1k: float, completion_per_1k: float) -> DataFrame:
    """Daily result count, tokens and estimated spend per experiment (orphans kept)."""
    priced = with_cost(results.select(*experiment_cols(), "variant", "created_at", "prompt_tokens",
                                      "completion_tokens"), prompt_per_1k, completion_per_1k)
    return (
        priced.withColumn("day", utc_day("created_at"))
        .groupBy("day", *EXPERIMENT)
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.sum("total_tokens").cast("bigint").alias("total_tokens"),
            F.sum("estimated_cost_usd").alias("estimated_cost_usd"),
        )
    )


def approx_latency_quantiles(results: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 call latency per experiment.

    ``percentile_approx`` keeps a mergeable sketch per group; the relative
    rank error is 1 / ``accuracy``.
    """
    qs = F.percentile_approx(F.col("latency_ms"), list(LATENCY_QUANTILES), accuracy)
    return (
        results.select(*experiment_cols(), "variant", "latency_ms")
        .groupBy(*EXPERIMENT)
        .agg(F.count(F.lit(1)).alias("results"), qs.alias("_q"))
        .select(
            *EXPERIMENT,
            "results",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )
