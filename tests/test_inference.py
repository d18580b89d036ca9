"""Model calls: retry rules with a scripted client, and the resumable experiment job."""

from __future__ import annotations

import hashlib
import json
import os
import sys
import tracemalloc
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from ticketflow.operators import backlog as bl
from ticketflow.operators.inference import CallSettings, Reply, call_with_retries, classify
from ticketflow.plans import experiment as px
from ticketflow.plans.inputs import Tables
from ticketflow.sources import tables as st
from ticketflow.streaming.jobs import run_to_end
from ticketflow.streaming.triage import triage_stream

# Executors receive the fake client below by value, not by module name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Scripted:
    """Replies in order; records nothing but what it is given."""

    def __init__(self, replies):
        self.replies = list(replies)
        self.calls = 0

    def __call__(self, prompt, timeout):
        self.calls += 1
        return self.replies.pop(0)


def _run(replies, **kw):
    sleeps, now = [], [0.0]
    client = Scripted(replies)

    def sleep(s):
        sleeps.append(s)
        now[0] += s

    out = call_with_retries(client, "p", CallSettings(**kw), clock=lambda: now[0], sleep=sleep)
    return out, sleeps, client.calls


OK = Reply(200, '{"choices": []}')


def test_backoff_then_success():
    (body, latency, attempts, error), sleeps, _ = _run([Reply(429), Reply(429), OK])
    assert (sleeps, attempts, error, body is not None, latency) == ([1, 2], 3, None, True, 3000)


def test_retry_after_header():
    assert _run([Reply(429, headers={"Retry-After": "7"}), OK])[1] == [7]
    assert _run([Reply(429, headers={"Retry-After": "1.5"}), OK])[1] == [1]
    (body, _, attempts, error), sleeps, _ = _run([Reply(429, headers={"Retry-After": "121"})])
    assert (body, sleeps, attempts) == (None, [], 1) and "121" in error


def test_gives_up_after_the_last_attempt():
    (body, _, attempts, error), sleeps, calls = _run([Reply(429)] * 5)
    assert (body, sleeps, attempts, calls) == (None, [1, 2, 4, 8], 5, 5) and error


def test_server_error_is_a_row_error():
    (body, _, attempts, error), sleeps, _ = _run([Reply(500)])
    assert (body, sleeps, attempts, error) == (None, [], 1, "HTTP 500")


def _h(text, salt):
    return int(hashlib.md5(f"{salt}:{text}".encode()).hexdigest()[:8], 16)


class FakeModel:
    """A made-up model for the test: fails for some prompts, answers the rest by hash."""

    def __call__(self, request, timeout):
        prompt = request["messages"][0]["content"]
        if _h(prompt, "fail") % 7 == 0:
            return Reply(500)
        content = json.dumps({"category": "Refund request", "priority": "Low", "sentiment": "Calm",
                              "confidence": (_h(prompt, "c") % 100) / 100, "draft_response": "ok"})
        body = {"choices": [{"message": {"content": content}}], "usage": {"prompt_tokens": 10,
                                                                         "completion_tokens": 5}}
        return Reply(200, json.dumps(body))


class LoggingModel(FakeModel):
    """Leaves one empty file per request in ``folder``."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, request, timeout):
        assert request["temperature"] == 0.1 and request["response_format"] == {"type": "json_object"}
        open(f"{self.folder}/{uuid.uuid4().hex}", "w").close()
        return super().__call__(request, timeout)


def fake_factory():
    return FakeModel()


def _small_store(spark, folder, scratch):
    store = f"{scratch}/store"
    t = Tables(spark, folder)
    st.create_table(t.tickets().limit(40), store, "tickets")
    st.create_table(spark.createDataFrame([], st.schemas.TRIAGE_RESULTS), store, "triage_results")
    t.templates().write.parquet(f"{store}/prompt_templates")
    return store


def test_run_experiment_is_resumable(spark, sf0001, scratch):
    store = _small_store(spark, sf0001, scratch)
    added = px.run_experiment(spark, store, fake_factory, "GROQ", "m", "both", parallelism=4)
    calls = Tables(spark, store).completions()
    n_calls = calls.count()
    assert n_calls == 80
    failed = calls.where(F.col("body").isNull()).count()
    assert added.count() == 80 - failed > 0
    assert added.select("provider").distinct().collect()[0][0] == "groq"
    escalated = added.where((F.col("confidence") < 0.7) != (F.col("escalated") == 1)).count()
    assert escalated == 0
    # A second run calls only for the failed tickets, which still fail.
    px.run_experiment(spark, store, fake_factory, "groq", "m", "both", parallelism=4)
    assert Tables(spark, store).completions().count() == n_calls + failed
    assert Tables(spark, store).results().count() == 80 - failed
    left = px.drain_backlog(spark, store, fake_factory, "groq", "m", "both", batch_size=5)
    assert sum(r["pending"] for r in left.collect()) == failed


def test_one_request_per_prompt_and_none_when_finished(spark, sf0001, scratch):
    store, log = _small_store(spark, sf0001, scratch), f"{scratch}/requests"
    os.mkdir(log)
    px.run_experiment(spark, store, lambda: LoggingModel(log), "groq", "m", batch_size=7)
    assert len(os.listdir(log)) == Tables(spark, store).completions().count() == 80
    t = Tables(spark, store)
    done = t.results().select(F.col("ticket_id").alias("id")).distinct()
    finished = t.tickets().join(done, "id", "left_semi")
    scored = finished.join(t.results().groupBy(F.col("ticket_id").alias("id")).count().where("count = 2"), "id", "left_semi")
    again = px.run_experiment(spark, store, lambda: LoggingModel(log), "groq", "m", tickets=scored.select("id", "text"))
    assert again.count() == 0 and len(os.listdir(log)) == 80
    with pytest.raises(ValueError):
        px.run_experiment(spark, store, lambda: LoggingModel(log), "groq", "m", "one_shot")
    assert len(os.listdir(log)) == 80


class BreaksDown(FakeModel):
    """Answers the first batch, whose file it finds, and then takes the run down."""

    def __init__(self, marker):
        if os.path.exists(marker):
            raise RuntimeError("made-up breakdown")


def test_a_broken_run_keeps_its_finished_batches(spark, sf0001, scratch):
    store, marker = _small_store(spark, sf0001, scratch), f"{scratch}/down"
    px.run_experiment(spark, store, fake_factory, "groq", "m", "zero_shot", limit=10)
    open(marker, "w").close()
    before = Tables(spark, store).results().count()
    with pytest.raises(Exception, match="made-up breakdown"):
        px.run_experiment(spark, store, lambda: BreaksDown(marker), "groq", "m", "zero_shot")
    assert Tables(spark, store).results().count() == before > 0
    px.run_experiment(spark, store, fake_factory, "groq", "m", "zero_shot")
    assert Tables(spark, store).completions().select("ticket_id").distinct().count() == 40


def test_scheduled_batch_bounds_and_limit(spark, sf0001, scratch):
    store = _small_store(spark, sf0001, scratch)
    for bad in ({"limit": 0}, {"provider": "other"}, {"variant": "one_shot"}):
        with pytest.raises(ValueError):
            px.scheduled_triage_batch(spark, store, fake_factory, "m", **bad)
    with pytest.raises(ValueError):
        px.scheduled_triage_batch(spark, store, fake_factory, "m", settings=CallSettings(timeout=0))
    px.scheduled_triage_batch(spark, store, fake_factory, "m")
    calls = Tables(spark, store).completions()
    assert calls.count() == 5 and {r[0] for r in calls.select("variant").distinct().collect()} == {"zero_shot"}
    lowest = sorted(r[0] for r in Tables(spark, store).tickets().select("id").collect())[:5]
    assert sorted(r[0] for r in calls.select("ticket_id").collect()) == lowest


def test_triage_stream_scores_arriving_tickets(spark, sf0001, scratch):
    store = _small_store(spark, sf0001, scratch)
    run_to_end(triage_stream(spark, store, store, fake_factory, "m", f"{scratch}/ckpt", available_now=True))
    calls = Tables(spark, store).completions()
    assert calls.count() == 40
    scored = Tables(spark, store).results().count()
    assert scored == calls.where(F.col("body").isNotNull()).count()
    run_to_end(triage_stream(spark, store, store, fake_factory, "m", f"{scratch}/ckpt", available_now=True))
    assert Tables(spark, store).completions().count() == 40


def test_fail_on_error_raises_after_storing(spark, sf0001, scratch):
    store = _small_store(spark, sf0001, scratch)
    with pytest.raises(px.ModelCallError):
        px.run_experiment(spark, store, fake_factory, "groq", "m", "both", on_error="fail")
    calls = Tables(spark, store).completions()
    assert calls.count() == 80
    assert Tables(spark, store).results().count() == calls.where(F.col("body").isNotNull()).count()


class StopsTheTask(LoggingModel):
    """Takes its whole task down, as a lost executor would, after six requests of the test."""

    def __call__(self, request, timeout):
        if len(os.listdir(self.folder)) >= 6:
            raise SystemExit("made-up loss of an executor")
        return super().__call__(request, timeout)


def test_a_repeated_task_sends_no_prompt_twice(spark, scratch):
    log, prompts = f"{scratch}/requests", spark.range(20).selectExpr("id as call_id", "concat('p', id) as prompt").coalesce(1)
    os.mkdir(log)
    with pytest.raises(Exception):
        classify(prompts, lambda: StopsTheTask(log), "m", journal=f"{scratch}/journal").collect()
    rows = classify(prompts, lambda: LoggingModel(log), "m", journal=f"{scratch}/journal").collect()
    assert len(os.listdir(log)) == 20 == len(rows)
    plain = {row["prompt"]: row["body"] for row in classify(prompts, fake_factory, "m").collect()}
    assert {row["prompt"]: row["body"] for row in rows} == plain


class WeighingModel:
    """Answers its first request with the number of bytes that the worker's Python objects took up by then."""

    def __init__(self):
        tracemalloc.start()

    def __call__(self, request, timeout):
        held = tracemalloc.get_traced_memory()[0]
        tracemalloc.stop()
        return Reply(200, str(held))


def test_a_task_holds_few_prompts_at_a_time(spark):
    prompts = spark.range(4000).selectExpr("concat(id, repeat(' made-up prompt', 600)) as prompt").coalesce(1)
    calls = classify(prompts, WeighingModel, "m")
    held, answered = calls.agg(F.max(F.col("body").cast("long")), F.count("body")).first()
    # The batch read from Spark has 36 MB; strings of all its prompts would double that.
    assert answered == 4000 and 0 < held < 50_000_000


def test_calls_keep_every_column_of_the_prompts(spark):
    prompts = spark.range(1203).selectExpr(
        "id", "if(id % 3 = 0, null, id + 9007199254740993) as big", "timestamp_micros(id) as at", "array(id, null) as list",
        "cast(id as decimal(20, 3)) as amount", "if(id = 7, null, concat('p', id)) as prompt")
    calls = classify(prompts, fake_factory, "m", parallelism=2)
    assert sorted(calls.select(prompts.columns).collect(), key=lambda row: row["id"]) == prompts.collect()
    assert calls.where("requested_at between now() - interval 1 hour and now() + interval 1 hour").count() == 1203
    assert calls.where("(body is null) = (error is null) or attempts <> 1 or latency_ms < 0").count() == 0


def test_stops_at_the_first_batch_with_failures_and_shows_the_status(spark, sf0001, scratch):
    store, log = _small_store(spark, sf0001, scratch), f"{scratch}/requests"
    os.mkdir(log)
    with pytest.raises(px.ModelCallError):
        px.run_experiment(spark, store, lambda: LoggingModel(log), "groq", "m", on_error="fail", batch_size=20)
    assert len(os.listdir(log)) == 40
    px.run_experiment(spark, store, lambda: LoggingModel(log), "groq", "m", batch_size=9)
    t = Tables(spark, store)
    stored = st.read_table(spark, store, "tickets")
    want = {tuple(row) for row in bl.mark_processed(stored, t.results()).collect()}
    assert {tuple(row) for row in t.tickets().select("id", "status").collect()} == want
    assert sum(status == "processed" for _, status in want) > stored.where("status = 'processed'").count()


def test_batches_grow_with_the_backlog(spark, scratch):
    keys = spark.range(1, 200_001).selectExpr("id", "'zero_shot' as variant")
    sizes = px.rank_work(spark, f"{scratch}/store", keys, None, "run").groupBy("batch").agg(
        F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high")).orderBy("batch").collect()
    assert [row["batch"] for row in sizes] == list(range(11))  # 40 of a fixed size
    assert abs(sizes[0]["n"] - 5000) <= 1 and all(b["n"] <= 1.25 * a["n"] + 2 for a, b in zip(sizes, sizes[1:]))
    assert all(a["high"] + 1 == b["low"] for a, b in zip(sizes, sizes[1:])) and sum(row["n"] for row in sizes) == 200_000


def test_replies_of_a_batch_that_breaks_off_are_stored_and_scored(spark, sf0001, scratch):
    store, log = _small_store(spark, sf0001, scratch), f"{scratch}/requests"
    os.mkdir(log)
    with pytest.raises(Exception):
        px.run_experiment(spark, store, lambda: StopsTheTask(log), "groq", "m", parallelism=1)
    t = Tables(spark, store)
    answered = t.completions().where("body is not null").count()
    assert t.completions().count() == 6 and t.results().count() == answered > 0
    px.run_experiment(spark, store, lambda: LoggingModel(log), "groq", "m")
    assert len(os.listdir(log)) == 80 + 6 - answered


def test_replies_of_a_lost_process_are_taken_over(spark, sf0001, scratch, monkeypatch):
    store, log = _small_store(spark, sf0001, scratch), f"{scratch}/requests"
    os.mkdir(log)
    with monkeypatch.context() as lost, pytest.raises(SystemExit):
        lost.setattr(px, "store_noted_calls", lambda *_: sys.exit("made-up loss of the process"))
        px.run_experiment(spark, store, lambda: StopsTheTask(log), "groq", "m", parallelism=1)
    assert Tables(spark, store).completions().count() == 0
    added = px.take_over_calls(spark, store)
    calls = Tables(spark, store).completions()
    assert calls.count() == 6 and added.count() == calls.where("body is not null").count() > 0
    assert px.take_over_calls(spark, store).count() == 0 and calls.count() == 6


def test_a_batch_is_compared_with_the_results_of_other_runs_only(spark, scratch):
    def row(key):
        return spark.range(key, key + 1).selectExpr("id", *(f"cast(null as {f.dataType.simpleString()}) as {f.name}"
                                                            for f in st.schemas.TRIAGE_RESULTS.fields[1:]))

    st.append_to_store(row(3), f"{scratch}/store", "triage_results", "before")
    log = px.GrowingTable(spark, f"{scratch}/store", "triage_results", "id")
    log.add("own", st.append_to_store(row(7), f"{scratch}/store", "triage_results", "own"))
    assert log.by_others().count() == 0 and log.since().count() == 1 and log.next_id() == 8
    st.append_to_store(row(9), f"{scratch}/store", "triage_results", "other")
    assert [r["id"] for r in log.by_others().collect()] == [9] and log.next_id() == 10


class NeverAnswers(LoggingModel):
    """Made up for the test: fails every request."""

    def __call__(self, request, timeout):
        super().__call__(request, timeout)
        return Reply(500)


def test_a_repeated_ticket_is_in_one_batch(spark, sf0001, scratch):
    store, log = _small_store(spark, sf0001, scratch), f"{scratch}/requests"
    os.mkdir(log)
    twice = Tables(spark, store).ticket_texts().orderBy("id").limit(1)
    px.run_experiment(spark, store, lambda: NeverAnswers(log), "groq", "m", "zero_shot", tickets=twice.union(twice), batch_size=1)
    assert len(os.listdir(log)) == 2
