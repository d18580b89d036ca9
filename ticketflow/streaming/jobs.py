"""Structured Streaming jobs over the ticket store.

Every job keeps a checkpoint, so a restart resumes from the last committed
micro-batch. Exactly-once output comes from the sink:

* appended rows (results, prompts, alerts) go through ``foreachBatch`` and land
  in a load named after the stream and the batch; a replayed batch finds its
  load committed and adds nothing, an interrupted one is written again;
* the experiment summary appends each batch's sums and counts in the same way, and
  is added up when it is read;
* running aggregates (hourly counts) keep their state in the checkpoint and write their small, complete result table in a new
  folder for every attempt at a batch; ``latest_snapshot`` reads the newest complete one.

Stored tables that a batch is compared with are read inside the batch, so rows
that arrive while a stream runs are seen.

No watermark is used: results arriving days late must still be counted, and
the aggregate state is bounded by hours x experiments, not by rows.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticketflow import schemas
from ticketflow.functions.text import contains_token
from ticketflow.operators import completions as cp
from ticketflow.operators import evaluation as ev
from ticketflow.operators import ingest as ig
from ticketflow.operators import sampling as sm
from ticketflow.operators.barriers import materialize
from ticketflow.operators.results import next_result_id
from ticketflow.plans.experiment import select_work
from ticketflow.plans.inputs import Tables
from ticketflow.plans.results import append_results, store_status_snapshot
from ticketflow.sources import tables as st
from ticketflow.streaming.sources import read_stream


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when its checkpoint was started."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def _append_each_batch(rows_of, out_path: str, checkpoint: str):
    """Append what ``rows_of`` makes of each batch to ``out_path``, once per batch."""
    folder, _, name = out_path.rstrip("/").rpartition("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        load_id = f"stream-{_stream_id(batch.sparkSession, checkpoint)}-{batch_id}"
        st.append_to_store(rows_of(batch), folder, name, load_id, root=folder)

    return write


def read_output(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """The rows a stream has appended to ``out_path``."""
    return st.read_committed(spark, out_path, T.StructType.fromDDL(schema))


def score_completions_stream(
    spark: SparkSession,
    calls_folder: str,
    store: str,
    checkpoint: str,
    threshold: float = ev.DEFAULT_THRESHOLD,
    available_now: bool = True,
    interval: str = "30 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score model responses as they land and append new results to ``store``.

    Each micro-batch is parsed and checked against the store's tickets and
    results; a key already in the log is skipped, so a key is written at most
    once over the life of the stream. The batch's rows are written as load
    ``stream-<stream id>-<batch id>``, which makes a replayed batch idempotent.
    """
    calls = read_stream(spark, calls_folder, "completions", schemas.COMPLETIONS, max_files_per_trigger)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        load_id = f"stream-{_stream_id(session, checkpoint)}-{batch_id}"
        stored = st.read_results(session, store)
        # Only the log rows and tickets of this batch's tickets take part in the joins; the
        # batch's distinct ids are small enough to broadcast, so the log is filtered, not shuffled.
        batch_ids = batch.select("ticket_id").distinct()
        relevant = stored.join(batch_ids, "ticket_id", "left_semi")
        tickets = Tables(session, store).tickets()
        tickets = tickets.join(batch_ids.withColumnRenamed("ticket_id", "id"), "id", "left_semi")
        new_rows = materialize(cp.score_completions(batch, relevant, tickets, threshold))
        if not new_rows.isEmpty():
            added = append_results(session, store, new_rows, load_id, next_result_id(stored))
            store_status_snapshot(session, store, added, load_id)

    writer = calls.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def ingest_stream(
    spark: SparkSession,
    raw_folder: str,
    store: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "30 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clean help-desk rows as they arrive and add each new ticket to ``store`` once, as pending.

    A ticket is new when no earlier row of the stream had the same four cleaned
    fields, however long ago that was. The stream therefore keeps a digest of every
    ticket it has seen for good: 32 bytes each, spread over the shuffle partitions
    that it started with. Rows whose text still holds the product placeholder go to
    the store's ``unfilled_tickets`` table instead. Tickets stored before the stream
    began are not compared.
    """
    raw = read_stream(spark, raw_folder, "raw_tickets",
                      T.StructType([T.StructField(name, T.StringType()) for name in schemas.RAW_REQUIRED_COLUMNS]),
                      max_files_per_trigger)
    # JSON leaves NULL fields out, so a missing value and an empty one have different digests.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*schemas.CLEAN_TICKET_COLUMNS)), 256))
    tickets = ig.drop_blank_tickets(ig.normalize_tickets(raw)).withColumn("digest", digest).dropDuplicates(["digest"])

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        load_id = f"stream-{_stream_id(session, checkpoint)}-{batch_id}"
        unfilled = contains_token("text", schemas.PRODUCT_PLACEHOLDER)
        rows = materialize(batch.select(*schemas.CLEAN_TICKET_COLUMNS, unfilled.alias("unfilled")))
        st.append_to_store(rows.where("unfilled").drop("unfilled"), store, "unfilled_tickets", load_id)
        start = sm.next_ticket_id(st.read_table(session, store, "tickets"))
        numbered = sm.assign_ids(rows.where("not unfilled").drop("unfilled"), start=start, materialize=False)
        st.append_to_store(numbered.withColumn("status", F.lit("pending")), store, "tickets", load_id)

    writer = tickets.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def pending_prompts_stream(
    spark: SparkSession,
    tickets_folder: str,
    results_folder: str,
    out_path: str,
    checkpoint: str,
    provider: str = "groq",
    model: str = "lm-swift-8b",
    variant: str = "zero_shot",
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Emit the rendered prompt of each arriving ticket the model has not scored.

    Tickets stream in; each batch is compared with the results stored by then,
    so no state is kept and a ticket arriving late or out of id order is emitted
    like any other. ``read_output`` reads the ``id, prompt`` rows.
    """
    tickets = read_stream(spark, tickets_folder, "tickets", schemas.TICKETS)

    def prompts(batch: DataFrame) -> DataFrame:
        return select_work(batch.sparkSession, results_folder, provider, model, variant, tickets=batch).select("id", "prompt")

    writer = tickets.writeStream.foreachBatch(_append_each_batch(prompts, out_path, checkpoint)).option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def escalation_alerts_stream(
    spark: SparkSession,
    results_folder: str,
    tickets_folder: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Emit each escalated result with its ticket text as results land.

    ``read_output`` reads the rows, which have the columns of ``escalation_queue``.
    """
    results = read_stream(spark, results_folder, "triage_results", schemas.TRIAGE_RESULTS)

    def alerts(batch: DataFrame) -> DataFrame:
        ids = batch.where("escalated = 1").select(F.col("ticket_id").alias("id")).distinct()
        tickets = Tables(batch.sparkSession, tickets_folder).tickets().join(ids, "id", "left_semi")
        return ev.escalation_queue(batch, tickets)

    writer = results.writeStream.foreachBatch(_append_each_batch(alerts, out_path, checkpoint)).option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def _snapshot_each_batch(out_path: str):
    """Write each batch's complete result in a folder of its own; a repeated batch writes another."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{out_path}/{batch_id:020d}-{time.time_ns():020d}")

    return write


def latest_snapshot(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest complete result written by a running-aggregate stream."""
    complete = [name for name in st.names_in(spark, out_path) if st.path_exists(spark, f"{out_path}/{name}/_SUCCESS")]
    if not complete:
        raise FileNotFoundError(f"The stream has not finished a batch in {out_path} yet.")
    return spark.read.parquet(f"{out_path}/{complete[-1]}")


def results_per_hour_stream(
    spark: SparkSession,
    results_folder: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Results written per UTC hour and experiment, late rows included.

    Windows are one hour, aligned to whole hours. The counts live in the
    checkpointed state; each batch writes the complete (small) table once.
    """
    results = read_stream(spark, results_folder, "triage_results", schemas.TRIAGE_RESULTS)
    counts = (
        results.select(*ev.experiment_cols(), "variant", "created_at")
        .groupBy(F.window("created_at", "1 hour").alias("w"), *schemas.EXPERIMENT)
        .agg(F.count(F.lit(1)).alias("results"))
        .select(F.col("w.start").alias("window_start"), *schemas.EXPERIMENT, "results")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_each_batch(out_path))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def variant_summary_stream(
    spark: SparkSession,
    results_folder: str,
    tickets_folder: str,
    out_path: str,
    checkpoint: str,
    profile: str = ev.DEFAULT_PROFILE,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the per-experiment comparison current while results stream in.

    Each batch is joined to its own tickets as they are stored by then, and adds its
    sums and counts to ``out_path``; ``live_summary`` turns them into the comparison.
    """
    results = read_stream(spark, results_folder, "triage_results", schemas.TRIAGE_RESULTS)
    p, c = ev.cost_rates(Tables(spark, tickets_folder).cost_profiles(), profile)

    def cells(batch: DataFrame) -> DataFrame:
        ids = batch.select(F.col("ticket_id").alias("id")).distinct()
        tickets = st.read_table(batch.sparkSession, tickets_folder, "tickets").join(ids, "id", "left_semi")
        return ev.result_cells(ev.with_cost(ev.with_scores(ev.join_labels(batch, tickets)), p, c))

    writer = results.writeStream.foreachBatch(_append_each_batch(cells, out_path, checkpoint)).option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def live_summary(spark: SparkSession, out_path: str) -> DataFrame:
    """The comparison of ``variant_summary`` over all results that ``variant_summary_stream`` has seen."""
    return ev.summarise_cells(spark.read.parquet(out_path), *schemas.EXPERIMENT)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` stream to consume everything, then raise its error if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# Final results of the streams stated in plain SQL; the tests run these in DuckDB and compare.

RESULTS_PER_HOUR_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS window_start,
       coalesce(provider, 'unknown') AS provider, coalesce(model, 'unknown') AS model, variant,
       count(*) AS results
FROM triage_results GROUP BY 1, 2, 3, 4
"""

PENDING_PROMPTS_SQL = """
SELECT t.id, replace(p.template, '{{ticket_text}}', t.text) AS prompt
FROM tickets t JOIN prompt_templates p ON p.variant = 'zero_shot'
WHERE NOT EXISTS (SELECT 1 FROM triage_results r WHERE r.ticket_id = t.id AND r.provider = 'groq'
                  AND r.model = 'lm-swift-8b' AND r.variant = 'zero_shot')
"""
