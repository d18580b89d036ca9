"""The text baseline over a table folder's stored tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketflow.operators.classifier import text_baseline
from ticketflow.plans.inputs import Tables


def text_baseline_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out tickets (``id % 5 = 0``) with the category predicted from text alone."""
    return text_baseline(Tables(spark, folder).tickets())
