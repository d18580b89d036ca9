"""Cleaning, sampling and the ingest job, checked against plain-Python versions of the rules."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from ticketflow.operators import ingest as ig
from ticketflow.operators import sampling as sm
from ticketflow.plans import ingest as pi
from ticketflow.plans.experiment import select_work
from ticketflow.sources.tables import read_table
from ticketflow.sources import tables as st
from ticketflow.sources.raw import MissingColumnsError, select_required

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
TOKEN = re.compile(re.escape("{product_purchased}"), re.IGNORECASE | re.ASCII)


def py_fill(desc, product):
    if desc is None:
        return None
    return TOKEN.sub(lambda _m: product or "", desc).strip(WS)


def py_strip(v):
    return None if v is None else v.strip(WS)


SQL_CHECKED = ["read_raw_tickets", "fill_placeholders", "normalize_tickets", "drop_blank_tickets", "dedupe_tickets",
               "placeholder_residue", "category_counts", "repeated_raw_rows", "conflicting_labels",
               "raw_quality_profile"]


@pytest.mark.parametrize("name", SQL_CHECKED)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_cleaning_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(pi, name)(spark, folder), folder, getattr(pi, name.upper() + "_SQL"))


def _raw_rows(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/raw_tickets.parquet").collect()]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_cleaning_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = _raw_rows(spark, folder)
    want_norm = Counter(
        (py_fill(r["ticket_description"], r["product_purchased"]), py_strip(r["ticket_type"]),
         py_strip(r["ticket_priority"]), py_strip(r["ticket_channel"]))
        for r in raw
    )
    got_norm = Counter(tuple(r) for r in pi.normalize_tickets(spark, folder).collect())
    assert got_norm == want_norm
    want_kept = {k for k in want_norm if k[0] and k[1]}
    got_dedup = [tuple(r) for r in pi.dedupe_tickets(spark, folder).collect()]
    assert len(got_dedup) == len(set(got_dedup)) and set(got_dedup) == want_kept
    assert pi.drop_blank_tickets(spark, folder).count() == sum(n for k, n in want_norm.items() if k[0] and k[1])
    counts = {r["true_category"]: (r["tickets"], r["total"]) for r in pi.category_counts(spark, folder).collect()}
    want_counts = Counter(k[1] for k in want_kept)
    assert counts == {c: (n, len(want_kept)) for c, n in want_counts.items()}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_profiles_and_repeats_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = _raw_rows(spark, folder)
    residue = pi.placeholder_residue(spark, folder).collect()[0]
    filled = [py_fill(r["ticket_description"], r["product_purchased"]) for r in raw]
    assert (residue["rows"], residue["residue"]) == (len(raw), sum(1 for t in filled if t and TOKEN.search(t)))
    profile = {r["column_name"]: r for r in pi.raw_quality_profile(spark, folder).collect()}
    for col, row in profile.items():
        values = [r[col] for r in raw]
        assert row["rows"] == len(raw)
        assert row["nulls"] == sum(v is None for v in values)
        assert row["blank"] == sum(v is not None and v.strip(WS) == "" for v in values)
        assert row["padded"] == sum(v is not None and v.strip(WS) != "" and v.strip(WS) != v for v in values)
        assert row["with_placeholder"] == sum(v is not None and bool(TOKEN.search(v)) for v in values)
    ids = Counter(r["ticket_id"] for r in raw)
    got = {r["ticket_id"]: r["copies"] for r in pi.repeated_raw_rows(spark, folder).collect()}
    assert got == {k: n for k, n in ids.items() if n > 1}
    clean = {tuple(r) for r in pi.dedupe_tickets(spark, folder).collect()}
    by_text = {}
    for text, cat, *_ in clean:
        by_text.setdefault(text, []).append(cat)
    want = {t: (sorted(set(c)), len(c)) for t, c in by_text.items() if len(set(c)) >= 2}
    got = {r["text"]: (list(r["categories"]), r["rows"]) for r in pi.conflicting_labels(spark, folder).collect()}
    assert got == want


def test_literal_fill_and_strip(spark):
    # Made-up raw rows for the test.
    rows = [
        ("\u3000\tIssue with {Product_Purchased} \u00a0", "$5 plan", "Refund request ", "Low", " Email"),
        ("{PRODUCT_PURCHASED} at c:\\dir", "c:\\dir\\$1", "Billing inquiry", None, "Chat"),
        ("{product_purchased}", None, "Product inquiry", "NA", "Phone"),
        ("x", "{product_purchased}", "Technical issue", "", "Chat"),
        (None, "p", "Technical issue", "Low", "Chat"),
        (" \t", "p", "Technical issue", "Low", "Chat"),
    ]
    raw = spark.createDataFrame(rows, "ticket_description string, product_purchased string, ticket_type string, "
                                      "ticket_priority string, ticket_channel string")
    got = [tuple(r) for r in ig.normalize_tickets(raw).collect()]
    assert got[0] == ("Issue with $5 plan", "Refund request", "Low", "Email")
    assert got[1][0] == "c:\\dir\\$1 at c:\\dir"
    assert got[2] == ("", "Product inquiry", "NA", "Phone")
    assert got[3][0] == "x"
    assert got[4][0] is None and got[5][0] == ""
    assert ig.drop_blank_tickets(ig.normalize_tickets(raw)).count() == 3
    residue = ig.placeholder_residue(ig.fill_placeholders(raw, keep=())).collect()[0]
    assert residue["residue"] == 0
    token_product = raw.where(F.col("ticket_description") == "x").withColumn(
        "ticket_description", F.lit("{product_purchased}"))
    with pytest.raises(pi.PlaceholderResidueError):
        pi.check_residue(token_product)


def test_missing_column_is_named(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_tickets.parquet").drop("ticket_type")
    with pytest.raises(MissingColumnsError) as err:
        select_required(raw)
    assert "ticket_type" in str(err.value) and "ticket_description" in str(err.value)


def test_sample_is_exact_and_independent_of_partitioning(spark, sf001):
    clean = pi.dedupe_tickets(spark, sf001)
    a = sm.stratified_sample(clean.repartition(1), size=200, seed=42)
    b = sm.stratified_sample(clean.repartition(7), size=200, seed=42)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert len(rows_a) == len(set(rows_a)) == 200
    assert set(Counter(r[1] for r in rows_a).values()) == {40}
    other = sorted(tuple(r) for r in sm.stratified_sample(clean, size=200, seed=7).collect())
    assert other != rows_a


def test_sample_errors_and_all_rows(spark, sf001):
    clean = pi.dedupe_tickets(spark, sf001)
    with pytest.raises(sm.SamplingError):
        sm.stratified_sample(clean, size=7)
    with pytest.raises(sm.SamplingError):
        sm.stratified_sample(clean, size=5 * 100_000)
    with pytest.raises(sm.SamplingError):
        sm.stratified_sample(clean.where(F.lit(False)), size=10)
    assert sm.stratified_sample(clean, size=0).count() == clean.count()


def test_shuffle_is_a_seeded_permutation(spark, sf001):
    clean = pi.dedupe_tickets(spark, sf001)
    n = clean.count()
    a = {tuple(r[1:]): r[0] for r in sm.seeded_shuffle(clean.repartition(3), seed=42).collect()}
    b = {tuple(r[1:]): r[0] for r in sm.seeded_shuffle(clean.repartition(8), seed=42).collect()}
    assert a == b and sorted(a.values()) == list(range(1, n + 1))
    ids = [r["id"] for r in sm.assign_ids(clean, seed=42, start=101).collect()]
    assert sorted(ids) == list(range(101, 101 + n))


def test_ingest_replace_then_append(spark, sf001, scratch):
    raw_path = f"{sf001}/raw_tickets.parquet"
    store = f"{scratch}/store"
    first = pi.ingest_tickets(spark, raw_path, store, f"{scratch}/csv1")
    rows = first.collect()
    assert sorted(r["id"] for r in rows) == list(range(1, 201))
    assert {r["status"] for r in rows} == {"pending"}
    assert set(Counter(r["true_category"] for r in rows).values()) == {40}
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch}/csv1")
    # CSV cannot tell an empty field from a missing one, so compare them as equal.
    def blank_as_none(row):
        return tuple(None if v == "" else v for v in row)

    assert sorted(blank_as_none(r) for r in back.collect()) == sorted(
        blank_as_none((r["text"], r["true_category"], r["true_priority"], r["source"])) for r in rows)
    added = pi.ingest_tickets(spark, raw_path, store, f"{scratch}/csv2", replace=False).collect()
    assert sorted(r["id"] for r in added) == list(range(201, 401))
    assert st.read_table(spark, store, "tickets").count() == 400
    again = pi.ingest_tickets(spark, raw_path, store, f"{scratch}/csv3").collect()
    assert sorted(r["id"] for r in again) == list(range(1, 201))
    assert st.read_table(spark, store, "tickets").count() == 200


def test_ingest_refuses_placeholder_residue(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/raw_tickets.parquet")
    # A made-up product name that itself holds the placeholder, on one raw row.
    first = raw.limit(1).withColumn("product_purchased", F.lit("Pack {product_purchased}")).withColumn(
        "ticket_description", F.lit("Issue with {product_purchased}"))
    raw.unionByName(first).write.parquet(f"{scratch}/raw")
    with pytest.raises(pi.PlaceholderResidueError):
        pi.ingest_tickets(spark, f"{scratch}/raw", f"{scratch}/store", f"{scratch}/csv")


def test_draws_do_not_depend_on_partitioning(spark, sf001):
    clean = pi.dedupe_tickets(spark, sf001)
    a = sorted(tuple(r) for r in sm.stratified_sample(clean.repartition(2), size=500, seed=3).collect())
    b = sorted(tuple(r) for r in sm.stratified_sample(clean.repartition(9), size=500, seed=3).collect())
    assert a == b and len(set(a)) == 500
    assert set(Counter(r[1] for r in a).values()) == {100}


def test_strata_by_another_column(spark):
    rows = spark.createDataFrame([(f"t{i}", "c", "ab"[i % 2]) for i in range(10)],
                                 "text string, true_category string, source string")
    drawn = sm.stratified_sample(rows, size=4, by="source").collect()
    assert Counter(r["source"] for r in drawn) == {"a": 2, "b": 2}
    with pytest.raises(sm.SamplingError):
        sm.stratified_sample(rows, size=5, by="source")
    with pytest.raises(sm.SamplingError):
        sm.stratified_sample(rows, size=12, by="source")


def test_failed_ingest_leaves_the_store_and_a_good_one_can_be_scored(spark, sf001, scratch):
    """An ingest whose export cannot be written changes nothing; after a good one, templates are still found."""
    store = f"{scratch}/store"
    spark.read.parquet(f"{sf001}/prompt_templates.parquet").write.parquet(f"{store}/prompt_templates")
    raw = f"{sf001}/raw_tickets.parquet"
    pi.ingest_tickets(spark, raw, store, f"{scratch}/csv", size=50)
    first = sorted(tuple(r) for r in read_table(spark, store, "tickets").collect())
    with pytest.raises(Exception):
        pi.ingest_tickets(spark, raw, store, f"{scratch}/csv", size=100)
    assert sorted(tuple(r) for r in read_table(spark, store, "tickets").collect()) == first
    assert select_work(spark, store, "groq", "m", "both").count() == 100
