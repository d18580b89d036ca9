"""Dispatch, waiting times, forecasts, request exports, model comparison and telling words."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from compare import assert_same
from ticketflow.operators import diagnosis as dg
from ticketflow.operators import workload as wl
from ticketflow.plans import backlog as pb
from ticketflow.plans import diagnosis as pd
from ticketflow.plans import workload as pw
from ticketflow.schemas import TICKETS, TRIAGE_RESULTS

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name", ["dispatch_tickets", "time_to_score", "backlog_forecast", "compare_models", "collapse_words"])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_query_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    module = pw if hasattr(pw, name) else pd
    assert assert_same(getattr(module, name)(spark, folder), folder, getattr(module, name.upper() + "_SQL")) > 0


def _results(spark, *rows):
    """Made-up results: ticket, model, category, draft, escalated, hours after the first of March."""
    return spark.createDataFrame(
        [(i, ticket, "zero_shot", "groq", model, category, "Low", "Calm", draft, 0.9, escalated, 1000, 1000, 0,
          DAY + dt.timedelta(hours=hours)) for i, (ticket, model, category, draft, escalated, hours) in enumerate(rows)],
        TRIAGE_RESULTS)


def _tickets(spark, *rows):
    return spark.createDataFrame([(i, text, category, "Low", "Email", "pending") for i, text, category in rows], TICKETS)


def test_routes(spark):
    tickets = _tickets(spark, *[(i, "t", "Refund request") for i in range(1, 6)])
    results = _results(spark, (1, "m", "x", "draft", 0, 0), (2, "m", "x", "draft", 1, 0), (3, "m", "x", " 　\x1c", 0, 0),
                       (4, "m", "x", "draft", 1, 0), (4, "m", "x", "later", 0, 1), (5, "other", "x", "draft", 0, 0))
    got = {r["id"]: r["route"] for r in wl.dispatch_tickets(tickets, results, "groq", "m", "zero_shot").collect()}
    assert got == {1: "reply", 2: "review", 3: "review", 4: "reply", 5: "waiting"}


def test_waits_and_forecast(spark):
    arrivals = spark.createDataFrame([(i, DAY if i < 11 else None) for i in range(1, 12)], "ticket_id long, arrived_at timestamp")
    results = _results(spark, *[(i, "m", "x", "d", 0, i) for i in range(1, 11)], (1, "m", "x", "d", 0, 99), (11, "m", "x", "d", 0, 1),
                       (12, "m", "x", "d", 0, 1))
    row = wl.time_to_score(results, arrivals).first()
    assert tuple(row)[3:] == (10, 5.5, 5.0, 9.0, 10.0)

    tickets = _tickets(spark, (1, "t", "x"), (2, "t", "x"), (20, "t", "x"), (21, "t", "x"))
    arrived = spark.createDataFrame([(1, DAY), (20, DAY + dt.timedelta(hours=2)), (21, None)], "ticket_id long, arrived_at timestamp")
    backlog = spark.createDataFrame([("groq", "m", "zero_shot", 4, 2, 2)],
                                    "provider string, model string, variant string, tickets long, scored long, pending long")
    row = wl.backlog_forecast(backlog, tickets, results, arrived, 0.5, 0.0).selectExpr("*", "unix_micros(oldest_arrival) as at").first()
    assert row["expected_cost_usd"] == pytest.approx(1.0) and row["expected_hours"] == pytest.approx(2 / 3600)
    assert row["at"] == int((DAY + dt.timedelta(hours=2)).timestamp()) * 10**6


def test_models_compared_on_shared_tickets(spark):
    tickets = _tickets(spark, *[(i, "t", "Refund request") for i in range(1, 5)])
    right, wrong = "REFUND REQUEST", None
    results = _results(spark, (1, "a", right, "d", 0, 0), (1, "b", right, "d", 0, 0), (2, "a", right, "d", 0, 0), (2, "b", wrong, "d", 0, 0),
                       (3, "a", wrong, "d", 0, 0), (3, "b", wrong, "d", 0, 0), (4, "a", right, "d", 0, 0))
    rows = dg.compare_models(results, tickets).collect()
    assert [tuple(r) for r in rows] == [("zero_shot", "groq", "a", "groq", "b", 3, 2 / 3, 1 / 3, 1, 0, 1.0)]


def test_words_of_collapsed_tickets(spark):
    tickets = _tickets(spark, (1, "Refund, REFUND café K", "Refund request"), (2, "refund me", "Refund request"),
                       (3, "refund", "Technical Issue"))
    results = _results(spark, (1, "m", "technical ISSUE", "d", 0, 0), (2, "m", "Refund request", "d", 0, 0),
                       (2, "m", None, "d", 0, 0), (3, "m", "Technical issue", "d", 0, 0))
    got = {r["word"]: (r["results"], r["collapsed"], r["lift"]) for r in dg.collapse_words(results, tickets).collect()}
    assert got == {"refund": (2, 1, 1.0), "caf": (1, 1, 2.0), "me": (1, 0, 0.0)}


def test_exported_requests_hold_the_exact_prompts(spark, sf0001, scratch):
    out = f"{scratch}/requests"
    rows = pw.export_chat_requests(spark, sf0001, out, "openai", "oa-mini-2").collect()
    prompts = {(r["id"], r["variant"]): r["prompt"] for r in pb.render_prompts(spark, sf0001).collect()}
    pending = {(r["id"], v) for v in ("zero_shot", "few_shot")
               for r in pb.pending_tickets(spark, sf0001, "openai", "oa-mini-2", v).collect()}
    assert len(rows) == len(pending) and {(r["id"], r["variant"]): r["messages"][0]["content"] for r in rows} == {
        key: prompts[key] for key in pending}
    name = next(n for n in os.listdir(out) if n.startswith("part-"))
    with open(f"{out}/{name}", encoding="utf-8") as lines:
        line = json.loads(lines.readline())
    assert line["response_format"] == {"type": "json_object"} and line["temperature"] == 0.1 and len(line["messages"]) == 1
