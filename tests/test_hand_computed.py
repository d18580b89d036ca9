"""Metrics and log checks on a made-up log of nine results, with answers worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from ticketflow import schemas
from ticketflow.operators import evaluation as ev
from ticketflow.operators import results as rs

TICKETS = [(1, "late parcel", "Refund request"), (2, "no sound", "Technical issue"), (3, "two bills", "Billing inquiry")]

# id, ticket, variant, provider, model, category, confidence, escalated, prompt and completion tokens, written at
LOG = [
    (1, 1, "zero_shot", "p", "m", "refund request", 0.95, 0, 100, 50, "2026-03-01 23:59"),
    (2, 1, "few_shot", "p", "m", "Refund request", 0.55, 1, 300, 50, "2026-03-02 00:00"),
    (3, 2, "zero_shot", "p", "m", "Refund request", 0.65, 1, 100, None, "2026-03-02 08:00"),
    (4, 2, "few_shot", "p", "m", "Technical issue", 1.0, 0, 300, 100, "2026-03-02 09:00"),
    # A second answer to the same ticket, written later but with an older time.
    (5, 2, "few_shot", "p", "m", "Billing inquiry", 0.9, 0, 300, 100, "2026-03-01 09:00"),
    (6, 3, "zero_shot", "p", "m", None, None, 1, 100, 50, "2026-03-02 10:00"),
    # From before experiments had names, twice at the same time.
    (7, 3, "zero_shot", None, None, "Billing inquiry", 85.0, 0, 10, 10, "2026-03-03 10:00"),
    (8, 3, "zero_shot", None, None, "Technical issue", 0.2, 1, 10, 10, "2026-03-03 10:00"),
    # Its ticket was deleted.
    (9, 99, "few_shot", "p", "m", "Refund request", 0.1, 1, 1000, 1000, "2026-03-02 11:00"),
]


@pytest.fixture(scope="module")
def tickets(spark):
    return spark.createDataFrame([(i, text, c, None, None, "pending") for i, text, c in TICKETS], schemas.TICKETS)


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(
        [(i, t, v, p, m, c, None, None, None, conf, esc, 10, pt, ct, datetime.fromisoformat(f"{at}+00:00"))
         for i, t, v, p, m, c, conf, esc, pt, ct, at in LOG], schemas.TRIAGE_RESULTS)


def rows(df):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in df.collect()), key=str)


def test_latest_results(log):
    assert sorted(row["id"] for row in ev.latest_results(log).collect()) == [1, 2, 3, 4, 6, 8, 9]


def test_duplicate_and_orphan_results(log, tickets):
    assert rows(rs.duplicate_results(log)) == [(2, "p", "m", "few_shot", 2, 4, 5), (3, None, None, "zero_shot", 2, 7, 8)]
    assert rows(rs.orphan_results(log, tickets)) == [(9, 99, "p", "m", "few_shot")]


def test_escalation_queue(log, tickets):
    assert rows(ev.escalation_queue(log, tickets)) == [
        (2, 1, "p", "m", "few_shot", 0.55, "Refund request", "late parcel"),
        (3, 2, "p", "m", "zero_shot", 0.65, "Refund request", "no sound"),
        (6, 3, "p", "m", "zero_shot", None, None, "two bills"),
        (8, 3, "unknown", "unknown", "zero_shot", 0.2, "Technical issue", "two bills")]


def test_paired_variant_delta(log, tickets):
    # Tickets 1 and 2 have both variants: zero-shot is right once, few-shot twice, and they agree on ticket 1.
    assert rows(ev.paired_variant_delta(ev.latest_results(log), tickets)) == [("p", "m", 2, 0.5, 1.0, 50.0, 0.5)]


def test_threshold_sweep(log):
    # A missing confidence counts as 0, and a threshold does not include its own value.
    assert rows(ev.threshold_sweep(log, [0.65, 0.9])) == [
        ("p", "m", "few_shot", 0.65, 4, 2, 0.5), ("p", "m", "few_shot", 0.9, 4, 2, 0.5),
        ("p", "m", "zero_shot", 0.65, 3, 1, 0.333333333), ("p", "m", "zero_shot", 0.9, 3, 2, 0.666666667),
        ("unknown", "unknown", "zero_shot", 0.65, 2, 1, 0.5), ("unknown", "unknown", "zero_shot", 0.9, 2, 1, 0.5)]


def test_confidence_calibration(log, tickets):
    # 1.0 belongs to the last tenth; the answer in percent and the one without a confidence are left out.
    assert rows(ev.confidence_calibration(ev.with_scores(ev.join_labels(log, tickets)))) == [
        ("p", "m", "few_shot", 5, 1, 0.55, 1.0), ("p", "m", "few_shot", 9, 2, 0.95, 0.5),
        ("p", "m", "zero_shot", 6, 1, 0.65, 0.0), ("p", "m", "zero_shot", 9, 1, 0.95, 1.0),
        ("unknown", "unknown", "zero_shot", 2, 1, 0.2, 0.0)]


def test_cost_by_day(log):
    # One dollar per 1,000 prompt tokens and two per 1,000 completion tokens; days are UTC.
    assert rows(ev.cost_by_day(log, 1.0, 2.0)) == [
        (date(2026, 3, 1), "p", "m", "few_shot", 1, 400, 0.5), (date(2026, 3, 1), "p", "m", "zero_shot", 1, 150, 0.2),
        (date(2026, 3, 2), "p", "m", "few_shot", 3, 2750, 3.9), (date(2026, 3, 2), "p", "m", "zero_shot", 2, 250, 0.3),
        (date(2026, 3, 3), "unknown", "unknown", "zero_shot", 2, 40, 0.06)]


def test_sums_by_label_give_the_same_summary(log, tickets):
    scored = ev.with_cost(ev.with_scores(ev.join_labels(log, tickets)), 1.0, 2.0)
    cells = ev.result_cells(scored)
    assert rows(ev.summarise_cells(cells, *schemas.EXPERIMENT)) == rows(ev.variant_summary(scored))
    assert rows(ev.confusion_rows(cells)) == rows(ev.confusion_rows(scored))
    assert rows(ev.prediction_distribution(cells)) == rows(ev.prediction_distribution(scored))
