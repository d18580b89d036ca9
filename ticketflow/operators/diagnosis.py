"""Why experiments differ: models compared on shared tickets, and words that go with wrong answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.text import casefold
from ticketflow.operators.evaluation import correct_categories, experiment_cols
from ticketflow.schemas import EXPERIMENT

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def compare_models(latest: DataFrame, tickets: DataFrame) -> DataFrame:
    """Pairs of models under one variant, compared on the tickets that both have scored.

    ``latest`` comes from ``latest_results``; ``z`` beyond 1.96 either way is
    significant at 5 %. Tickets are first counted by which models scored them
    and which of these were right; only this small table is paired up.
    """
    named = latest.where("provider is not null and model is not null")
    outcomes = correct_categories(named, tickets).groupBy("variant", "ticket_id").agg(
        F.sort_array(F.collect_list(F.struct("provider", "model", F.col("category_correct").alias("right")))).alias("models"))
    patterns = outcomes.groupBy("variant", "models").agg(F.count("*").alias("n"))
    pairs = patterns.select("variant", "n", "models", F.posexplode("models").alias("place", "a")).select(
        "variant", "n", "a", F.explode(F.slice("models", F.col("place") + 2, F.size("models"))).alias("b"))
    counted = pairs.groupBy("variant", F.col("a.provider").alias("provider_a"), F.col("a.model").alias("model_a"),
                            F.col("b.provider").alias("provider_b"), F.col("b.model").alias("model_b")).agg(
        F.sum("n").alias("tickets"),
        *[F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name) for name, condition in (
            ("right_a", F.col("a.right")), ("right_b", F.col("b.right")),
            ("only_a", F.col("a.right") & ~F.col("b.right")), ("only_b", F.col("b.right") & ~F.col("a.right")))])
    return counted.select(
        "variant", "provider_a", "model_a", "provider_b", "model_b", "tickets",
        (F.col("right_a") / F.col("tickets")).alias("accuracy_a"), (F.col("right_b") / F.col("tickets")).alias("accuracy_b"),
        "only_a", "only_b",
        F.try_divide(F.col("only_a") - F.col("only_b"), F.sqrt(F.col("only_a") + F.col("only_b"))).alias("z"))


def collapse_words(results: DataFrame, tickets: DataFrame, label: str = "Technical issue") -> DataFrame:
    """Words of tickets that are not ``label``, with how often such tickets were predicted as it.

    ``lift`` sets a word's share of wrong predictions against the experiment's.
    A word is a run of ASCII letters in lower case and counts once per result.
    """
    other = tickets.where(casefold("true_category") != casefold(F.lit(label)))
    words = F.array_distinct(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit("[a-z]+"), F.lit(0)))
    answers = results.where("pred_category is not null").select(
        F.col("ticket_id").alias("id"), *experiment_cols(), "variant",
        (casefold("pred_category") == casefold(F.lit(label))).alias("wrong"))
    counts = (F.count("*").alias("results"), F.count_if("wrong").alias("collapsed"))
    totals = answers.join(other.select("id"), "id").groupBy(*EXPERIMENT).agg(
        (F.count_if("wrong") / F.count("*")).alias("usual"))
    found = answers.join(other.select("id", words.alias("words")), "id").select(
        *EXPERIMENT, "wrong", F.explode("words").alias("word")).groupBy(*EXPERIMENT, "word").agg(*counts)
    return found.join(totals, list(EXPERIMENT)).select(
        *EXPERIMENT, "word", "results", "collapsed",
        F.try_divide(F.col("collapsed") / F.col("results"), F.col("usual")).alias("lift"))
