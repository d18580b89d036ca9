"""Scoring tickets with the scheduled model as they arrive.

The streaming form of the scheduled zero-shot batch: tickets stream in, and
each micro-batch is scored whole by ``run_experiment`` restricted to that
batch's tickets. A file source limits files, not rows, and a row cut by a
limit would be lost once its offset commits, so no limit is applied; bound
the batch size with ``max_files_per_trigger`` instead. Tickets whose calls
fail stay pending and are picked up by a later batch run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketflow import schemas
from ticketflow.operators import evaluation as ev
from ticketflow.operators.inference import CallSettings
from ticketflow.plans.experiment import ClientFactory, run_experiment
from ticketflow.streaming.sources import read_stream


def triage_stream(
    spark: SparkSession,
    tickets_folder: str,
    store: str,
    client_factory: ClientFactory,
    model: str,
    checkpoint: str,
    provider: str = "groq",
    variant: str = "zero_shot",
    threshold: float = ev.DEFAULT_THRESHOLD,
    settings: CallSettings | None = None,
    available_now: bool = False,
    interval: str = "30 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; every trigger scores the newly arrived pending tickets.

    A replayed micro-batch finds its tickets already scored and makes no
    calls for them.
    """
    tickets = read_stream(spark, tickets_folder, "tickets", schemas.TICKETS, max_files_per_trigger)

    def score_batch(batch: DataFrame, _batch_id: int) -> None:
        run_experiment(batch.sparkSession, store, client_factory, provider, model, variant, None, threshold,
                       settings, tickets=batch.select("id", "text"))

    writer = tickets.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
