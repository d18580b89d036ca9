"""Edge cases of sources, sinks, merges and plans."""

from __future__ import annotations

import csv
import re

import pytest
from pyspark.sql import functions as F

from ticketflow.plans import backlog as pb
from ticketflow.plans import evaluation as pe
from ticketflow.plans import ingest as pi
from ticketflow.plans import results as prs
from ticketflow.sources import tables as st
from ticketflow.sources.raw import read_raw_tickets

HEADER = ["ticket_id", "ticket_description", "product_purchased", "ticket_type", "ticket_priority",
          "ticket_channel", "extra"]


def test_csv_export_keeps_quotes_commas_and_newlines(spark, scratch):
    # Made-up raw rows for the test.
    rows = [
        ["1", 'Line one,\nline "two" {product_purchased}', "Plan, \"Pro\"", "Billing inquiry", "NA", "Email", "x"],
        ["2", "plain", "", "Technical issue", "", "Chat", "y"],
    ]
    path = f"{scratch}/raw.csv"
    with open(path, "w", newline="", encoding="utf-8") as fh:
        writer = csv.writer(fh)
        writer.writerow(HEADER)
        writer.writerows(rows)
    raw = read_raw_tickets(spark, path, fmt="csv").collect()
    assert [r["ticket_description"] for r in raw] == [rows[0][1], "plain"]
    assert raw[0]["product_purchased"] == 'Plan, "Pro"' and raw[0]["ticket_priority"] == "NA"
    assert raw[1]["product_purchased"] is None
    missing = read_raw_tickets(spark, path, fmt="csv", na_values=["NA"]).collect()
    assert missing[0]["ticket_priority"] is None


def test_ingest_size_zero_keeps_every_row(spark, sf001, scratch):
    rows = pi.ingest_tickets(spark, f"{sf001}/raw_tickets.parquet", f"{scratch}/s", f"{scratch}/c", size=0)
    n = pi.dedupe_tickets(spark, sf001).count()
    assert sorted(r["id"] for r in rows.collect()) == list(range(1, n + 1))


def test_replace_clears_results(spark, sf0001, sf001, scratch):
    store = f"{scratch}/s"
    st.create_table(st.read_results(spark, sf0001), store, "triage_results")
    assert st.read_results(spark, store).count() > 0
    before = st.read_results(spark, store).count()
    pi.ingest_tickets(spark, f"{sf001}/raw_tickets.parquet", store, f"{scratch}/c")
    assert st.read_results(spark, store).count() == 0
    assert st.read_table(spark, store, "completions").count() == 0
    # The earlier generation is out of view but still on storage.
    assert spark.read.parquet(f"{store}/triage_results").count() == before


def test_merge_adds_once_and_changes_no_stored_row(spark, sf001, scratch):
    store = f"{scratch}/s"
    for name in ("tickets", "triage_results", "completions"):
        st.create_table(st.read_table(spark, sf001, name), store, name)
    before = {r["id"]: tuple(r) for r in st.read_results(spark, store).collect()}
    added = prs.merge_completions(spark, store).count()
    after = {r["id"]: tuple(r) for r in st.read_results(spark, store).collect()}
    assert added > 0 and len(after) == len(before) + added
    assert all(after[i] == row for i, row in before.items())
    assert prs.merge_completions(spark, store).count() == 0
    assert st.read_results(spark, store).count() == len(after)
    keys = st.read_results(spark, store).where(F.col("provider").isNotNull()).groupBy(
        "ticket_id", "provider", "model", "variant").count()
    stored_dupes = st.read_results(spark, sf001).where(F.col("provider").isNotNull()).groupBy(
        "ticket_id", "provider", "model", "variant").count().where("count > 1").count()
    assert keys.where("count > 1").count() == stored_dupes


def test_shares_sum_to_one(spark, sf001):
    sums = pe.prediction_share(spark, sf001).groupBy("provider", "model", "variant").agg(F.sum("share"))
    assert all(abs(r[3] - 1.0) < 1e-9 for r in sums.collect())


PLANNED = {
    "variant_summary": pe.variant_summary, "paired_variant_delta": pe.paired_variant_delta,
    "threshold_sweep": pe.threshold_sweep, "confusion_rows": pe.confusion_rows,
    "parse_predictions": prs.parse_predictions, "failed_call_backlog": pb.failed_call_backlog,
    "next_batch": pb.next_batch, "dedupe_tickets": pi.dedupe_tickets, "latest_results": prs.latest_results,
}


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_plans_run_no_python_on_rows(spark, sf0001, name):
    plan = PLANNED[name](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert marker not in plan, (name, marker)


def test_unpaired_delta_uses_only_small_windows(spark, sf0001):
    # The single-partition windows run over one row per model, after aggregation.
    plan = pe.variant_delta(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    window_at = plan.find("Window")
    assert window_at >= 0 and "Aggregate" in plan[window_at:]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_properties(spark, sf0001):
    # Rows are only ever ranked within a bucket of their stratum, never a whole stratum in one task.
    sample = pi.stratified_sample(spark, sf0001, size=100)._jdf.queryExecution().optimizedPlan().toString()
    ranking = next(line for line in sample.splitlines() if "row_number()" in line and "Window" in line)
    assert re.search(r"windowspecdefinition\(true_category#\d+, _bucket#\d+L?,", ranking)
    # The next batch is ranked by keys; no text is shuffled before the last join.
    batch = pb.next_batch(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert all("text#" not in line for line in batch.splitlines() if "LeftAnti" in line or "row_number()" in line)
    pending = _plan(pb.pending_tickets(spark, sf0001))
    assert "PushedFilters: [IsNotNull(provider), IsNotNull(model), IsNotNull(variant), EqualTo(provider,groq)" in pending
    summary = _plan(pe.variant_summary(spark, sf0001))
    assert "partial_count" in summary and "partial_avg" in summary
    assert "ReadSchema: struct<ticket_id:bigint,variant:string,provider:string,model:string" in summary


def test_shipped_archive_lands_in_the_shared_folder(spark):
    import ticketflow
    from ticketflow.session import _write_archive, _zip_package

    path = _write_archive(spark, "ticketflow", _zip_package(ticketflow))
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert path.endswith("ticketflow.zip") and st.path_exists(spark, path)
    assert path.startswith(shared.rstrip("/")) or shared.startswith("file:")


def test_materialize_without_a_checkpoint_folder_keeps_the_plan():
    from types import SimpleNamespace

    from ticketflow.operators.barriers import materialize

    class Plan:
        def checkpoint(self):
            raise AssertionError("no checkpoint folder: the plan must be kept, not checkpointed")

    plan = Plan()
    plan.sparkSession = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default=None: default),
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    assert materialize(plan) is plan


def test_materialize_with_a_checkpoint_folder_cuts_lineage(spark, sf0001):
    from ticketflow.operators.barriers import materialize

    df = pi.dedupe_tickets(spark, sf0001)
    done = materialize(df)
    assert done is not df and done.count() == df.count()
    assert "Exchange" not in done._jdf.queryExecution().executedPlan().toString()
