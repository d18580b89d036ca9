"""The resumable scoring job and its scheduled and draining forms.

``run_experiment`` works through the pending tickets of one ``(provider, model)``
in batches, which it ranks once at the start. Each batch joins the text to its keys,
numbers them and calls the model once per rendered prompt; the raw responses
are stored in ``completions`` before they are parsed, and the batch's results are
appended to the log before the next batch starts. Every commit has a fixed cost, so
batches grow by a quarter each: a backlog of any size takes a few dozen commits. A run
that breaks off keeps everything it has stored, and the replies of its open batch are
stored from the journal of calls (``take_over_calls`` does it for a run whose process
was lost). A second run of a finished experiment finds no pending
work and makes no calls. Calls that fail stay out of the log and are tried once
per run, so a later run retries them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow import schemas
from ticketflow.operators import backlog as bl
from ticketflow.operators import completions as cp
from ticketflow.operators import evaluation as ev
from ticketflow.operators.barriers import materialize
from ticketflow.operators.inference import CallSettings, Reply, classify, noted_calls
from ticketflow.operators.ordering import add_positions
from ticketflow.plans.inputs import Tables
from ticketflow.plans.results import append_results, merge_completions, store_processed
from ticketflow.sources import tables as st

ClientFactory = Callable[[], Callable[[dict, int], Reply]]


class ModelCallError(RuntimeError):
    """Some model calls of a run failed and the run was asked to fail on errors."""

# Request bounds of the scheduled entry point.
SCHEDULED_PROVIDERS = ("groq", "openai")
SCHEDULED_VARIANTS = ("zero_shot", "few_shot", "both")


# Prompts per variant in a run's first commit, and how much larger each following one is.
BATCH_SIZE = 5000
BATCH_GROWTH = 1.25

# What a noted reply must tell besides its outcome.
CALL_LABELS = ("ticket_id", "provider", "model", "variant")


def pending_keys(
    spark: SparkSession, store: str, provider: str, model: str, variant: str = "both", limit: int | None = None,
    tickets: DataFrame | None = None,
) -> DataFrame:
    """``id, variant`` of the pending work; ``limit`` keeps the lowest ids per variant (None or <= 0: all)."""
    t = Tables(spark, store)
    results, source = t.results(), t.ticket_texts() if tickets is None else tickets
    if tickets is not None:
        # A given set of tickets (a micro-batch) is small: filter the log to it before the
        # anti-join instead of shuffling every stored key.
        results = results.join(tickets.select(F.col("id").alias("ticket_id")).distinct(), "ticket_id", "left_semi")
    variants = F.array(*[F.lit(name) for name in bl.selected_variants(variant)])
    keys = bl.pending_work(source.select("id", F.explode(variants).alias("variant")), results, provider, model)
    return bl.next_batch(keys, limit)


def select_work(
    spark: SparkSession, store: str, provider: str, model: str, variant: str = "both", limit: int | None = None,
    tickets: DataFrame | None = None,
) -> DataFrame:
    """Rendered prompts of the pending work: ``id, variant, prompt`` (see ``pending_keys``)."""
    t = Tables(spark, store)
    chosen = pending_keys(spark, store, provider, model, variant, limit, tickets)
    return _render(t.ticket_texts() if tickets is None else tickets, t.templates(), chosen, variant)


def _render(tickets: DataFrame, templates: DataFrame, keys: DataFrame, variant: str) -> DataFrame:
    work = bl.expand_variants(tickets.join(keys.select("id").distinct(), "id", "left_semi"), templates, variant)
    return bl.render_prompts(work.join(keys, ["id", "variant"], "left_semi")).select("id", "variant", "prompt")


class GrowingTable:
    """A store table that a run adds to: read once as it was at the start, then only what came since.

    No two batches of a run hold the same key, so a batch is compared with what other
    runs have added, not with the run's own rows, which grow with every batch.
    """

    def __init__(self, spark: SparkSession, store: str, name: str, id_column: str) -> None:
        self.spark, self.store, self.name, self.id_column = spark, store, name, id_column
        self.known, self.own = st.loads_of(spark, store, name), set()
        self.top = self._largest(st.read_table(spark, store, name))

    def _largest(self, rows: DataFrame) -> int:
        return rows.agg(F.max(self.id_column)).first()[0] or 0

    def since(self) -> DataFrame:
        """Rows added since the start, by this run or another."""
        return st.read_loads_since(self.spark, self.store, self.name, self.known)

    def by_others(self) -> DataFrame:
        """Rows that other runs have added since the start."""
        return st.read_loads_since(self.spark, self.store, self.name, self.known | self.own)

    def add(self, load_id: str, rows: DataFrame) -> None:
        """Note that this run has stored ``rows`` as load ``load_id``."""
        self.own.add(load_id)
        self.top = max(self.top, self._largest(rows))

    def next_id(self) -> int:
        return max(self.top, self._largest(self.by_others())) + 1


def rank_work(
    spark: SparkSession, store: str, keys: DataFrame, batch_size: int | None, run_id: str
) -> DataFrame:
    """Deal the pending keys into batches of ``batch_size`` ids per variant, in ascending id, and store the list.

    Without ``batch_size`` the first batch has ``BATCH_SIZE`` ids and each next one is ``BATCH_GROWTH`` times as large.
    ``scored`` holds the variants of the ticket that any model has scored before.
    The list is sorted by batch, so that reading one batch skips the others.
    """
    placed = add_positions(materialize(keys.distinct()), "id", group_cols=["variant"], out="place",
                           bucket=F.floor(F.col("id") / bl.ID_RANGE))
    log = Tables(spark, store).results().select(F.col("ticket_id").alias("id"), F.col("variant").alias("before"))
    scored = log.join(keys.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.collect_set("before").alias("scored"))
    before = F.col("place") - 1
    batch = before / batch_size if batch_size else F.log1p(before * (BATCH_GROWTH - 1) / BATCH_SIZE) / math.log(BATCH_GROWTH)
    listed = placed.join(scored, "id", "left").select("id", "variant", F.floor(batch).alias("batch"), "scored")
    return st.append_to_store(listed.repartitionByRange("batch", "id").sortWithinPartitions("batch", "id"), store, "work_lists", run_id)


def journal_folder(spark: SparkSession, store: str, load_id: str = "") -> str:
    """Where the calls of load ``load_id`` are noted as they are answered."""
    return f"{st.table_dir(spark, store, 'completions')}/_journal/{load_id}"


def call_and_store(
    work: DataFrame,
    templates: DataFrame,
    store: str,
    client_factory: ClientFactory,
    provider: str,
    model: str,
    variant: str,
    settings: CallSettings,
    parallelism: int | None,
    load_id: str,
    first_id: int,
) -> DataFrame:
    """Call the model once for every row of ``work`` (``id, text, variant``) and append the raw calls to ``completions``.

    Rows are numbered before the calls, because numbering reads its input twice.
    Prompts are many times longer than the texts, so they are rendered last, by the
    tasks that send them. Returns the stored calls of this load, read back from the store.
    """
    keyed = work.withColumn("_h", F.xxhash64("id", "variant"))
    numbered = materialize(add_positions(keyed, "_h", tie_cols=["id", "variant"], out="call_id", start=first_id).drop("_h"))
    if parallelism:
        numbered = numbered.repartition(int(parallelism))
    prompts = bl.render_prompts(bl.add_templates(numbered, templates, variant))
    prompts = prompts.select("call_id", F.col("id").alias("ticket_id"), F.lit(provider).alias("provider"),
                             F.lit(model).alias("model"), "variant", "prompt")
    calls = classify(prompts, client_factory, model, settings, label_cols=CALL_LABELS,
                     journal=journal_folder(work.sparkSession, store, load_id))
    return st.append_to_store(calls, store, "completions", load_id)


def store_noted_calls(spark: SparkSession, store: str, load_id: str) -> DataFrame:
    """Append the calls that were answered before load ``load_id`` broke off; return them."""
    journal = journal_folder(spark, store, load_id)
    if not st.path_exists(spark, journal):
        return spark.createDataFrame([], schemas.COMPLETIONS)
    calls = noted_calls(spark, journal, CALL_LABELS)
    return st.append_to_store(calls.withColumn("ticket_id", F.col("ticket_id").cast("long")), store, "completions", load_id)


def take_over_calls(spark: SparkSession, store: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Store and score the replies that runs had received when their process was lost; return the results added.

    Only for a store on which no run is at work: the open batch of a live run would be closed.
    """
    for load_id in sorted(set(st.names_in(spark, journal_folder(spark, store))) - st.loads_of(spark, store, "completions")):
        store_noted_calls(spark, store, load_id)
    return merge_completions(spark, store, threshold)


def run_experiment(
    spark: SparkSession,
    store: str,
    client_factory: ClientFactory,
    provider: str,
    model: str,
    variant: str = "both",
    limit: int | None = None,
    threshold: float = ev.DEFAULT_THRESHOLD,
    settings: CallSettings | None = None,
    parallelism: int | None = None,
    tickets: DataFrame | None = None,
    on_error: str = "keep",
    batch_size: int | None = None,
) -> DataFrame:
    """Score the pending tickets of one experiment; return the results added.

    The provider name is lower-cased. With ``tickets`` only those tickets are
    considered (the streaming form passes each micro-batch). ``limit`` bounds the
    tickets per variant, ``batch_size`` how many of them are committed together
    (None: ``BATCH_SIZE`` at first, then a quarter more each time).
    The backlog is compared with the log and ranked once; each batch then reads its
    own range of tickets and what was stored since the run began.

    A failed call is stored with its error and its ticket stays pending
    (``on_error='keep'``). With ``on_error='fail'`` the run stores the first batch in
    which a call failed, sends nothing more and raises, so a dead service costs one
    batch and nothing already paid for is lost. When the calls break off altogether,
    the replies received so far are stored and scored before the error is raised.
    """
    unknown = set(bl.selected_variants(variant)).difference(schemas.VARIANTS)
    if unknown:
        raise ValueError(f"The result log has no variant {', '.join(sorted(unknown))}.")
    provider, settings, run_id = provider.lower(), settings or CallSettings(), st.new_load_id()
    calls_made = GrowingTable(spark, store, "completions", "call_id")
    log = GrowingTable(spark, store, "triage_results", "id")
    t = Tables(spark, store)
    source = t.ticket_texts() if tickets is None else tickets.select("id", "text")
    work = rank_work(spark, store, pending_keys(spark, store, provider, model, variant, limit, tickets), batch_size, run_id)
    last = work.agg(F.max("batch")).first()[0]
    for number in range(0 if last is None else last + 1):
        load_id = f"{run_id}-{number}"
        # The batch's rows, without those that another run has scored in the meantime.
        keys = bl.pending_work(work.where(F.col("batch") == number), log.by_others(), provider, model)
        ends = keys.agg(F.min("id").alias("low"), F.max("id").alias("high")).first()
        if ends["low"] is None:
            continue
        texts = source.where(F.col("id").between(ends["low"], ends["high"]))
        asked = bl.ticket_variants(texts, variant).join(keys.select("id", "variant"), ["id", "variant"], "left_semi")
        broken = None
        try:
            calls = call_and_store(asked, t.templates(), store, client_factory, provider, model, variant, settings,
                                   parallelism, load_id, calls_made.next_id())
        except Exception as error:
            calls, broken = store_noted_calls(spark, store, load_id), error
        calls_made.add(load_id, calls)
        new_rows = materialize(cp.score_completions(calls, log.by_others(), keys.select("id").distinct(), threshold))
        if not new_rows.isEmpty():
            log.add(load_id, append_results(spark, store, new_rows, load_id, log.next_id()))
            before = keys.select(F.col("id").alias("ticket_id"), F.explode("scored").alias("variant"))
            since = log.since().join(keys.select(F.col("id").alias("ticket_id")), "ticket_id", "left_semi")
            store_processed(before.union(since.select("ticket_id", "variant")), store, load_id)
        if broken:
            raise broken
        failed = calls.where(F.col("error").isNotNull()).select("ticket_id", "variant", "error").take(5)
        if failed and on_error == "fail":
            raise ModelCallError(f"Stopped after batch {number + 1} of {last + 1}, in which calls failed: {failed}")
    return st.read_loads(spark, store, "triage_results", run_id)


def drain_backlog(
    spark: SparkSession,
    store: str,
    client_factory: ClientFactory,
    provider: str,
    model: str,
    variant: str = "both",
    batch_size: int | None = None,
    threshold: float = ev.DEFAULT_THRESHOLD,
    settings: CallSettings | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """Try every pending ticket of an experiment once, batch by batch.

    What is pending afterwards are tickets whose calls fail. Returns the backlog
    of the experiment (one row per variant).
    """
    run_experiment(spark, store, client_factory, provider, model, variant, None, threshold, settings, parallelism,
                   batch_size=batch_size)
    t = Tables(spark, store)
    return experiment_backlog(t.tickets(), t.results(), provider.lower(), model, bl.selected_variants(variant))


def experiment_backlog(tickets: DataFrame, results: DataFrame, provider: str, model: str, variants) -> DataFrame:
    """Scored and pending ticket counts of one model, per variant."""
    total = tickets.count()
    rows = []
    for v in variants:
        pending = bl.pending_tickets(tickets, results, provider, model, v).count()
        rows.append((provider, model, v, total, total - pending, pending))
    return tickets.sparkSession.createDataFrame(
        rows, "provider string, model string, variant string, tickets bigint, scored bigint, pending bigint"
    )


def scheduled_triage_batch(
    spark: SparkSession,
    store: str,
    client_factory: ClientFactory,
    model: str,
    provider: str = "groq",
    variant: str = "zero_shot",
    limit: int = 5,
    settings: CallSettings | None = None,
    threshold: float = ev.DEFAULT_THRESHOLD,
) -> DataFrame:
    """One firing of the timed entry point: score up to ``limit`` pending tickets.

    Rejects out-of-range requests the way the scheduled endpoint does: an
    unknown provider or variant, a limit below 1, a timeout below 1, or a
    negative retry count, retry wait or pause. A scheduler calls this every
    30 seconds; ``triage_stream`` is the streaming form.
    """
    settings = settings or CallSettings()
    problems = []
    if provider.lower() not in SCHEDULED_PROVIDERS:
        problems.append(f"provider must be one of {SCHEDULED_PROVIDERS}")
    if variant not in SCHEDULED_VARIANTS:
        problems.append(f"variant must be one of {SCHEDULED_VARIANTS}")
    if limit is None or limit < 1:
        problems.append("limit must be at least 1")
    if settings.timeout < 1:
        problems.append("timeout must be at least 1")
    if settings.max_retries < 0 or settings.max_retry_wait < 0 or settings.sleep_seconds < 0:
        problems.append("max_retries, max_retry_wait and sleep_seconds must not be negative")
    if problems:
        raise ValueError("; ".join(problems))
    return run_experiment(spark, store, client_factory, provider, model, variant, limit, threshold, settings)
