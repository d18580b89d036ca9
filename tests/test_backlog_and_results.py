"""Backlog and result-log queries: SQL statements, brute-force checks and store behaviour."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from ticketflow.operators import backlog as bl
from ticketflow.operators import results as rs
from ticketflow.plans import backlog as pb
from ticketflow.plans import results as prs
from ticketflow.schemas import COMPLETIONS, TICKETS, TRIAGE_RESULTS
from ticketflow.sources import tables as st

BACKLOG = ["expand_variants", "render_prompts", "pending_tickets", "next_batch", "completed_tickets",
           "mark_processed", "backlog_by_experiment"]
RESULTS = ["duplicate_results", "orphan_results", "latest_results", "read_results", "constraint_violations"]


@pytest.mark.parametrize("name", BACKLOG)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_backlog_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(pb, name)(spark, folder), folder, getattr(pb, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", RESULTS)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_results_match_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(prs, name)(spark, folder), folder, getattr(prs, name.upper() + "_SQL"))


def test_two_models_complete_a_ticket_and_status_never_reverts(spark):
    tickets = spark.createDataFrame(
        [(1, "a", "c", None, None, "pending"), (2, "b", "c", None, None, "processed"),
         (3, "c", "c", None, None, "pending")], TICKETS)
    results = spark.createDataFrame(
        [(1, 1, "zero_shot", "groq", "m1", None, None, None, None, 0.9, 0, 1, 1, 1, None),
         (2, 1, "few_shot", "openai", "m2", None, None, None, None, 0.9, 0, 1, 1, 1, None),
         (3, 3, "zero_shot", "groq", "m1", None, None, None, None, 0.9, 0, 1, 1, 1, None),
         (4, 3, "zero_shot", None, None, None, None, None, None, 0.9, 0, 1, 1, 1, None)], TRIAGE_RESULTS)
    status = {r["id"]: r["status"] for r in bl.mark_processed(tickets, results).collect()}
    assert status == {1: "processed", 2: "processed", 3: "pending"}
    # Rows with NULL provider or model never count as done for an experiment.
    pending = {r["id"] for r in bl.pending_tickets(tickets, results, "groq", "m1", "zero_shot").collect()}
    assert pending == {2}


def test_refreshed_status_goes_to_a_new_location(spark, sf001, scratch):
    out = f"{scratch}/status_v2"
    got = pb.refresh_ticket_status(spark, sf001, out)
    assert got.count() == spark.read.parquet(f"{sf001}/tickets.parquet").count()
    with pytest.raises(Exception):
        pb.refresh_ticket_status(spark, sf001, out)


def test_next_batch_limit_means_all_when_not_positive(spark, sf001):
    all_rows = pb.next_batch(spark, sf001, limit=None).count()
    assert pb.next_batch(spark, sf001, limit=0).count() == all_rows
    assert pb.next_batch(spark, sf001, limit=-3).count() == all_rows
    assert pb.next_batch(spark, sf001, limit=5).count() == 10


def test_failed_call_backlog_matches_brute_force(spark, sf001):
    from ticketflow.operators.completions import with_replies

    calls = spark.read.schema(COMPLETIONS).parquet(f"{sf001}/completions.parquet")
    parsed = with_replies(calls).select("call_id", "parsed").toPandas()
    c = calls.toPandas().merge(parsed, on="call_id")
    tickets = set(spark.read.parquet(f"{sf001}/tickets.parquet").toPandas()["id"])
    res = spark.read.parquet(f"{sf001}/triage_results.parquet").toPandas()
    stored = {tuple(r) for r in res[["ticket_id", "provider", "model", "variant"]].dropna().itertuples(index=False)}
    want = {}
    for key, g in c.groupby(["ticket_id", "provider", "model", "variant"]):
        if g["parsed"].any() or key[0] not in tickets or key in stored:
            continue
        last = g.sort_values(["requested_at", "call_id"]).iloc[-1]
        err = last["error"] if pd.isna(last["body"]) else None
        want[key] = (len(g), None if err is None or pd.isna(err) else err)
    got = {(r[0], r[1], r[2], r[3]): (r[4], r[5]) for r in pb.failed_call_backlog(spark, sf001).collect()}
    assert got == want


def test_store_reads_old_empty_and_missing_tables(spark, scratch):
    old = spark.createDataFrame([(1, 5, "zero_shot", "x")], "id long, ticket_id long, variant string, pred_category string")
    old.write.parquet(f"{scratch}/triage_results/load_id=old")
    got = st.read_results(spark, scratch).collect()
    assert got[0]["provider"] is None and got[0]["model"] is None and got[0]["ticket_id"] == 5
    assert st.read_table(spark, scratch, "tickets").count() == 0
    described = prs.setup_store(spark, scratch)
    assert described.where(F.col("table_name") == "triage_results").count() == 15
    assert [r["column_name"] for r in described.where(F.col("table_name") == "tickets").orderBy("position")
            .collect()] == [f.name for f in TICKETS.fields]
    # Setup again changes no rows.
    prs.setup_store(spark, scratch)
    assert st.read_results(spark, scratch).count() == 1


def test_appends_are_idempotent_per_load(spark, sf0001, scratch):
    rows = st.read_results(spark, sf0001)
    st.append_to_store(rows.limit(7), scratch, "triage_results", "a")
    st.append_to_store(rows.limit(7), scratch, "triage_results", "a")
    st.append_to_store(rows.limit(3), scratch, "triage_results", "b")
    assert st.read_results(spark, scratch).count() == 10
    assert st.read_loads(spark, scratch, "triage_results", "a").count() == 7


def test_merging_twice_into_delivered_files_adds_rows_once(spark, sf0001, scratch):
    for name in ("tickets", "triage_results", "completions"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before, new = st.read_results(spark, scratch).count(), prs.score_completions(spark, scratch).count()
    assert prs.merge_completions(spark, scratch).count() == new > 0
    assert prs.merge_completions(spark, scratch).count() == 0
    assert st.read_results(spark, scratch).count() == before + new


def test_quarantine_of_good_calls_is_empty(spark, sf0001, scratch):
    good = prs.parse_predictions(spark, sf0001).where("parsed").select("call_id")
    st.create_table(st.read_table(spark, sf0001, "completions").join(good, "call_id", "left_semi"), scratch, "completions")
    assert prs.quarantine_completions(spark, scratch).count() == 0


def test_setup_refuses_a_stored_column_of_another_type(spark, scratch):
    spark.createDataFrame([("1", "a")], "id string, text string").write.parquet(f"{scratch}/tickets.parquet")
    with pytest.raises(st.StoredTypeError):
        prs.setup_store(spark, scratch)


def test_one_violation_each(spark):
    tickets = spark.createDataFrame([(1, "a", "c", None, None, "pending"), (1, "b", "c", None, None, "odd")], TICKETS)
    results = spark.createDataFrame(
        [(1, 1, "one_shot", "g", "m", None, None, None, None, 0.9, 0, 1, 1, 1, None),
         (2, 1, "zero_shot", "g", "m", None, None, None, None, 0.9, 2, 1, 1, 1, None),
         (3, 9, "zero_shot", "g", "m", None, None, None, None, 0.9, 0, 1, 1, 1, None)], TRIAGE_RESULTS)
    got = {(r[0], r[1]): r[2] for r in rs.constraint_violations(tickets, results).collect()}
    assert got[("tickets", "id_unique")] == 2
    assert got[("tickets", "status_allowed")] == 1
    assert got[("triage_results", "variant_allowed")] == 1
    assert got[("triage_results", "escalated_allowed")] == 1
    assert got[("triage_results", "ticket_exists")] == 1
    assert sum(got.values()) == 6


def test_call_error_counts_match_sql(spark, sf001):
    got = prs.call_error_summary(spark, sf001).drop("unparsed")
    assert_same(got, sf001, prs.CALL_ERROR_SUMMARY_COUNTS_SQL)


def test_missing_template_is_an_error(spark, sf0001):
    t = spark.read.parquet(f"{sf0001}/tickets.parquet")
    only_zero = spark.read.parquet(f"{sf0001}/prompt_templates.parquet").where("variant = 'zero_shot'")
    with pytest.raises(ValueError):
        bl.expand_variants(t, only_zero, "both")
    assert bl.expand_variants(t, only_zero, "zero_shot").count() == t.count()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_retry_outcomes(spark, request, which):
    folder = request.getfixturevalue(which)
    got = prs.retry_outcomes(spark, folder)
    assert_same(got.drop("usable"), folder, prs.RETRY_OUTCOME_COUNTS_SQL)
    usable = got.agg(F.sum("usable")).first()[0]
    assert usable == prs.parse_predictions(spark, folder).where("parsed").count()
    total = got.agg(F.sum("calls"), F.sum(F.col("answered") + F.col("rate_limited") + F.col("timed_out")
                                          + F.col("server_error") + F.col("other_failed"))).first()
    assert total[0] == total[1]


def test_interrupted_load_is_invisible_and_written_again(spark, sf0001, scratch):
    rows = st.read_results(spark, sf0001).limit(3)
    # An interrupted write never left the folder where loads are prepared.
    rows.write.parquet(f"{scratch}/triage_results/{st.STAGED}/1")
    assert st.read_results(spark, scratch).count() == 0
    assert st.append_to_store(rows, scratch, "triage_results", "x").count() == 3
    assert st.append_to_store(rows, scratch, "triage_results", "x").count() == 3
    assert st.read_results(spark, scratch).count() == 3


def test_generations_switch_tables_and_checkpoints(spark, sf0001, scratch):
    rows = st.read_table(spark, sf0001, "tickets")
    st.create_table(rows.limit(4), scratch, "tickets")
    assert st.checkpoint_location(spark, scratch, "q") == f"{scratch}/_checkpoints/q"
    new = st.new_generation()
    st.append_to_store(rows.limit(2), scratch, "tickets", "a", f"{scratch}/{new}")
    assert st.read_table(spark, scratch, "tickets").count() == 4
    st.publish_generation(spark, scratch, new)
    assert st.current_generation(spark, scratch) == new < st.new_generation()
    assert st.read_table(spark, scratch, "tickets").count() == 2
    assert st.checkpoint_location(spark, scratch, "q") == f"{scratch}/{new}/_checkpoints/q"
    # Earlier generations stay on storage.
    assert spark.read.parquet(f"{scratch}/tickets").count() == 4
