"""Planning the support desk's work: routes for answered tickets, waiting times, and what the backlog will take."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions.text import strip_ws
from ticketflow.operators.backlog import experiment_results
from ticketflow.operators.evaluation import experiment_cols, latest_results, with_cost
from ticketflow.schemas import EXPERIMENT

ANSWER_COLUMNS = ("pred_category", "pred_priority", "pred_sentiment", "draft_response")
MICROS_PER_HOUR = 3_600_000_000


def dispatch_tickets(tickets: DataFrame, results: DataFrame, provider: str, model: str, variant: str) -> DataFrame:
    """Every ticket with the route its latest answer of one experiment allows.

    ``waiting``: no answer yet. ``review``: the answer was escalated or has no
    draft. ``reply``: the draft can go out. The stored status is ignored.
    """
    answers = latest_results(experiment_results(results, provider, model, variant).select(
        "id", "ticket_id", "provider", "model", "variant", "created_at", "escalated", *ANSWER_COLUMNS))
    answers = answers.select("ticket_id", "escalated", *ANSWER_COLUMNS)
    no_draft = F.coalesce(strip_ws("draft_response"), F.lit("")) == ""
    route = (
        F.when(F.col("ticket_id").isNull(), "waiting")
        .when((F.col("escalated") == 1) | no_draft, "review")
        .otherwise("reply")
    )
    ids = tickets.select("id")
    return ids.join(answers, ids["id"] == answers["ticket_id"], "left").select("id", route.alias("route"), *ANSWER_COLUMNS)


def _experiment_key() -> Column:
    return F.struct(*EXPERIMENT)


def oldest_pending(tickets: DataFrame, results: DataFrame, arrivals: DataFrame, experiments: DataFrame) -> DataFrame:
    """The earliest known arrival among each experiment's pending tickets.

    Each ticket lists the experiments that still lack it, and Spark keeps the
    earliest arrival of each before it shuffles. ``experiments`` has one row per
    model and variant; its names reach the driver.
    """
    every = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in row.asDict().items()])
                      for row in experiments.select(*EXPERIMENT).collect()])
    done = results.where("provider is not null and model is not null").groupBy("ticket_id").agg(
        F.collect_set(_experiment_key()).alias("done"))
    known = arrivals.where("arrived_at is not null").select(F.col("ticket_id").alias("id"), "arrived_at")
    waiting = known.join(tickets.select("id"), "id", "left_semi").join(
        done.withColumnRenamed("ticket_id", "id"), "id", "left")
    lacking = F.when(F.col("done").isNull(), every).otherwise(F.array_except(every, F.col("done")))
    return waiting.select("arrived_at", F.inline(lacking)).groupBy(*EXPERIMENT).agg(
        F.min("arrived_at").alias("oldest_arrival"))


def backlog_forecast(
    backlog: DataFrame, tickets: DataFrame, results: DataFrame, arrivals: DataFrame,
    prompt_per_1k: float, completion_per_1k: float,
) -> DataFrame:
    """What scoring each experiment's pending tickets will cost, how long it takes, and the age of its backlog.

    ``backlog`` comes from ``backlog_by_experiment``. Pending tickets are
    expected to cost and take as much as the experiment's stored results did on
    average, with one call at a time.
    """
    so_far = with_cost(results, prompt_per_1k, completion_per_1k).groupBy(*EXPERIMENT).agg(
        F.avg("estimated_cost_usd").alias("cost"), F.avg("latency_ms").alias("latency"))
    return (
        backlog.join(so_far, list(EXPERIMENT), "left")
        .join(oldest_pending(tickets, results, arrivals, backlog), list(EXPERIMENT), "left")
        .select(*EXPERIMENT, "pending", (F.col("pending") * F.col("cost")).alias("expected_cost_usd"),
                (F.col("pending") * F.col("latency") / 3_600_000).alias("expected_hours"), "oldest_arrival")
    )


def time_to_score(results: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per experiment, how many hours tickets waited from arrival to their first result.

    Median and 90th percentile are exact: the smallest wait that at least that
    share of tickets does not exceed. Waits are counted by minute first, so that
    only the minutes which hold the two are ranked, however many tickets an
    experiment has.
    """
    first = results.select("ticket_id", *experiment_cols(), "variant", "created_at").groupBy(
        "ticket_id", *EXPERIMENT).agg(F.min("created_at").alias("scored_at"))
    wait = F.unix_micros("scored_at") - F.unix_micros("arrived_at")
    waits = (
        first.join(arrivals.where("arrived_at is not null").select("ticket_id", "arrived_at"), "ticket_id")
        .groupBy(*EXPERIMENT, wait.alias("wait"))
        .agg(F.count("*").alias("n"))
        .withColumn("minute", F.floor(F.col("wait") / 60_000_000))
    )
    whole = Window.partitionBy(*EXPERIMENT)
    minutes = (
        waits.groupBy(*EXPERIMENT, "minute").agg(F.sum("n").alias("in_minute"))
        .withColumn("upto", F.sum("in_minute").over(whole.orderBy("minute")))
        .withColumn("total", F.sum("in_minute").over(whole))
        .withColumn("before", F.col("upto") - F.col("in_minute"))
    )
    # Shares in tenths keep the comparison in whole numbers.
    holds = [(F.col("before") * 10 < F.col("total") * tenths) & (F.col("upto") * 10 >= F.col("total") * tenths)
             for tenths in (5, 9)]
    within = Window.partitionBy(*EXPERIMENT, "minute").orderBy("wait")
    ranked = waits.join(minutes.where(holds[0] | holds[1]), [*EXPERIMENT, "minute"]).withColumn(
        "reached", (F.col("before") + F.sum("n").over(within)) * 10)
    quantiles = ranked.groupBy(*EXPERIMENT).agg(*[
        (F.min(F.when(F.col("reached") >= F.col("total") * tenths, F.col("wait"))) / MICROS_PER_HOUR).alias(name)
        for tenths, name in ((5, "median_hours"), (9, "p90_hours"))])
    hours = F.col("wait") / MICROS_PER_HOUR
    overall = waits.groupBy(*EXPERIMENT).agg(
        F.sum("n").alias("tickets"), (F.sum(hours * F.col("n")) / F.sum("n")).alias("avg_hours"),
        F.max(hours).alias("max_hours"))
    return overall.join(quantiles, list(EXPERIMENT)).select(
        *EXPERIMENT, "tickets", "avg_hours", "median_hours", "p90_hours", "max_hours")
