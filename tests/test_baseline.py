"""The text baseline: held-out accuracy well above always guessing the commonest class."""

from __future__ import annotations

from pyspark.sql import functions as F

from ticketflow.plans.baseline import text_baseline_classifier


def test_text_baseline_beats_twice_the_majority_share(spark, sf001):
    out = text_baseline_classifier(spark, sf001).cache()
    held = spark.read.parquet(f"{sf001}/tickets.parquet").where(F.col("id") % 5 == 0)
    assert out.count() == held.count()
    labels = {r[0] for r in spark.read.parquet(f"{sf001}/tickets.parquet").where(F.col("id") % 5 != 0)
              .select("true_category").distinct().collect()}
    assert {r[0] for r in out.select("pred_category").distinct().collect()} <= labels
    acc = out.agg(F.avg((F.col("true_category") == F.col("pred_category")).cast("int"))).first()[0]
    share = out.groupBy("true_category").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert acc >= 2 * share
