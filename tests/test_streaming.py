"""Streams equal their batch twins, and restarts or replayed batches add nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import assert_same
from ticketflow.operators import backlog as bl
from ticketflow.plans import evaluation as pe
from ticketflow.plans import results as prs
from ticketflow.plans.inputs import Tables
from ticketflow.sources import tables as st
from ticketflow.streaming import jobs as sj

KEY = ["ticket_id", "provider", "model", "variant"]


def _stage(spark, folder, scratch, names):
    store = f"{scratch}/store"
    for name in names:
        st.create_table(st.read_table(spark, folder, name), store, name)
    return store


def test_escalation_alerts_equal_batch_and_survive_restart(spark, sf001, scratch):
    out, ckpt = f"{scratch}/alerts", f"{scratch}/ckpt"
    sj.run_to_end(sj.escalation_alerts_stream(spark, sf001, sf001, out, ckpt))
    assert_same(sj.read_output(spark, out, pe.escalation_queue(spark, sf001).schema.toDDL()), sf001, pe.ESCALATION_QUEUE_SQL)
    sj.run_to_end(sj.escalation_alerts_stream(spark, sf001, sf001, out, ckpt))
    assert_same(sj.read_output(spark, out, pe.escalation_queue(spark, sf001).schema.toDDL()), sf001, pe.ESCALATION_QUEUE_SQL)


def test_scored_stream_equals_batch_without_duplicates(spark, sf001, scratch):
    store = _stage(spark, sf001, scratch, ("tickets", "triage_results"))
    ckpt = f"{scratch}/ckpt"
    sj.run_to_end(sj.score_completions_stream(spark, sf001, store, ckpt, max_files_per_trigger=1))
    log = spark.read.parquet(st.table_dir(spark, store, "triage_results"))
    added = log.where(log.load_id.startswith("stream-"))
    want = {tuple(r) for r in prs.score_completions(spark, sf001).select(*KEY).collect()}
    got = [tuple(r) for r in added.select(*KEY).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    ids = [r[0] for r in log.select("id").collect()]
    assert len(ids) == len(set(ids))
    before = len(ids)

    # Restart: nothing new arrives, nothing is added.
    sj.run_to_end(sj.score_completions_stream(spark, sf001, store, ckpt))
    assert spark.read.parquet(st.table_dir(spark, store, "triage_results")).count() == before

    # Replay: forget the commit of the last batch; it runs again and replaces its own rows.
    commits = sorted(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    sj.run_to_end(sj.score_completions_stream(spark, sf001, store, ckpt))
    again = spark.read.parquet(st.table_dir(spark, store, "triage_results"))
    assert again.count() == before
    replayed = [tuple(r) for r in again.where(again.load_id.startswith("stream-")).select(*KEY).collect()]
    assert len(replayed) == len(set(replayed)) and set(replayed) == want


def test_hourly_counts_and_summary_streams(spark, sf001, scratch):
    sj.run_to_end(sj.results_per_hour_stream(spark, sf001, f"{scratch}/h", f"{scratch}/c1"))
    hourly = sj.RESULTS_PER_HOUR_SQL
    assert_same(sj.latest_snapshot(spark, f"{scratch}/h"), sf001, hourly)
    sj.run_to_end(sj.results_per_hour_stream(spark, sf001, f"{scratch}/h", f"{scratch}/c1"))
    assert_same(sj.latest_snapshot(spark, f"{scratch}/h"), sf001, hourly)
    sj.run_to_end(sj.variant_summary_stream(spark, sf001, sf001, f"{scratch}/s", f"{scratch}/c2"))
    assert_same(sj.live_summary(spark, f"{scratch}/s"), sf001, pe.VARIANT_SUMMARY_SQL)


def test_live_summary_counts_results_of_tickets_stored_later(spark, sf0001, scratch):
    store, tickets = f"{scratch}/store", st.read_table(spark, sf0001, "tickets")
    results = st.read_results(spark, sf0001)
    spark.read.parquet(f"{sf0001}/cost_profiles.parquet").write.parquet(f"{store}/cost_profiles.parquet")
    for part in (0, 1):
        st.append_to_store(tickets.where(f"id % 2 = {part}"), store, "tickets", f"half{part}")
        st.append_to_store(results.where(f"ticket_id % 2 = {part}"), store, "triage_results", f"half{part}")
        sj.run_to_end(sj.variant_summary_stream(spark, store, store, f"{scratch}/s", f"{scratch}/c"))
    assert_same(sj.live_summary(spark, f"{scratch}/s"), sf0001, pe.VARIANT_SUMMARY_SQL)


def test_pending_prompts_stream(spark, sf001, scratch):
    out, ckpt = f"{scratch}/p", f"{scratch}/c"
    sj.run_to_end(sj.pending_prompts_stream(spark, sf001, sf001, out, ckpt))
    t = Tables(spark, sf001)
    work = bl.expand_variants(t.tickets(), t.templates(), "zero_shot")
    want = bl.render_prompts(bl.pending_work(work, t.results(), "groq", "lm-swift-8b")).select("id", "prompt")
    got = sj.read_output(spark, out, "id long, prompt string")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    assert_same(got, sf001, sj.PENDING_PROMPTS_SQL)
    sj.run_to_end(sj.pending_prompts_stream(spark, sf001, sf001, out, ckpt))
    assert sj.read_output(spark, out, "id long, prompt string").count() == want.count()


def test_two_scoring_streams_share_a_store(spark, sf0001, scratch):
    store = _stage(spark, sf0001, scratch, ("tickets", "triage_results"))
    calls = spark.read.parquet(f"{sf0001}/completions.parquet")
    for part in (0, 1):
        st.create_table(calls.where(f"ticket_id % 2 = {part}"), f"{scratch}/calls{part}", "completions")
        sj.run_to_end(sj.score_completions_stream(spark, f"{scratch}/calls{part}", store, f"{scratch}/ckpt{part}"))
    got = st.read_loads(spark, store, "triage_results", "stream-").select(*KEY).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, prs.score_completions(spark, sf0001).select(*KEY).collect()))


def test_aggregate_stream_restarts_after_an_uncommitted_batch(spark, sf0001, scratch):
    out, ckpt = f"{scratch}/h", f"{scratch}/c"
    sj.run_to_end(sj.results_per_hour_stream(spark, sf0001, out, ckpt))
    for name in os.listdir(f"{ckpt}/commits"):
        os.remove(f"{ckpt}/commits/{name}")
    sj.run_to_end(sj.results_per_hour_stream(spark, sf0001, out, ckpt))
    assert_same(sj.latest_snapshot(spark, out), sf0001, sj.RESULTS_PER_HOUR_SQL)


def test_streams_see_what_the_tables_hold(spark, sf0001, scratch):
    """A delivered file with a load appended beside it, after a first try at that load was interrupted."""
    store, rows = f"{scratch}/store", st.read_results(spark, sf0001)
    rows.write.parquet(f"{store}/triage_results.parquet")
    rows.limit(50).write.parquet(f"{store}/triage_results/{st.STAGED}/broken")
    more = rows.limit(100).withColumn("id", F.col("id") + 1_000_000)
    st.append_to_store(more, store, "triage_results", "later")
    st.create_table(st.read_table(spark, sf0001, "tickets"), store, "tickets")
    st.read_table(spark, sf0001, "cost_profiles").write.parquet(f"{store}/cost_profiles.parquet")
    sj.run_to_end(sj.results_per_hour_stream(spark, store, f"{scratch}/h", f"{scratch}/c1"))
    hourly = sj.latest_snapshot(spark, f"{scratch}/h")
    assert hourly.agg(F.sum("results")).first()[0] == st.read_results(spark, store).count() == rows.count() + 100
    # What is appended while the stream rests is picked up when it goes on.
    st.append_to_store(more.withColumn("id", F.col("id") + 1_000_000), store, "triage_results", "last")
    sj.run_to_end(sj.results_per_hour_stream(spark, store, f"{scratch}/h", f"{scratch}/c1"))
    assert sj.latest_snapshot(spark, f"{scratch}/h").agg(F.sum("results")).first()[0] == rows.count() + 200
    sj.run_to_end(sj.escalation_alerts_stream(spark, store, store, f"{scratch}/a", f"{scratch}/c2"))
    want = pe.escalation_queue(spark, store)
    got = sj.read_output(spark, f"{scratch}/a", want.schema.toDDL())
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_ingest_stream_adds_each_ticket_once(spark, sf0001, scratch):
    """Made-up raw rows: repeats far apart, in other files and after restarts, and an unfilled placeholder."""
    raw, store, ckpt = f"{scratch}/raw", f"{scratch}/store", f"{scratch}/ckpt"
    st.create_table(st.read_table(spark, sf0001, "tickets").limit(5), store, "tickets")
    before = {row["id"]: row for row in st.read_table(spark, store, "tickets").collect()}
    columns = "ticket_description string, product_purchased string, ticket_type string, ticket_priority string, ticket_channel string"
    a = ("My {Product_Purchased} broke ", "Hub", " Refund request", None, "Chat")
    b = ("My Hub broke", "Hub", "Refund request", "", "Chat")
    held = ("See {product_purchased}", "{PRODUCT_purchased}", "Refund request", None, "Chat")
    for name, rows in (("one", [a, a, b, held, (None, "Hub", "x", None, None)]), ("two", [b, a, ("new", None, "y", "Low", None)])):
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{raw}/raw_tickets/load_id={name}")
        sj.run_to_end(sj.ingest_stream(spark, raw, store, ckpt, max_files_per_trigger=1))
    # The last batch runs again as if the stream had broken off before it was noted as done.
    last = max(int(name) for name in os.listdir(f"{ckpt}/commits") if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{ckpt}/commits/{name}")
    sj.run_to_end(sj.ingest_stream(spark, raw, store, ckpt))
    added = [row for row in st.read_table(spark, store, "tickets").collect() if row["id"] not in before]
    assert sorted((row["text"], row["true_category"], str(row["true_priority"]), str(row["source"])) for row in added) == [
        ("My Hub broke", "Refund request", "", "Chat"), ("My Hub broke", "Refund request", "None", "Chat"),
        ("new", "y", "Low", "None")]
    assert {row["status"] for row in added} == {"pending"} and min(row["id"] for row in added) > max(before)
    assert len({row["id"] for row in added}) == 3
    aside = spark.read.parquet(f"{store}/unfilled_tickets").select("text").collect()
    assert [row["text"].lower() for row in aside] == ["see {product_purchased}"]
