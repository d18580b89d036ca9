"""Calling a chat model for every rendered prompt.

``classify`` is the only operator that runs Python on rows: each partition
creates one client from ``client_factory`` and sends its prompts one by one
as a single user message asking for a JSON object. Rate limits (HTTP 429) are
retried with the server's ``Retry-After`` when it is all digits, else with
exponential backoff capped at 60 seconds; a requested wait above
``max_retry_wait`` gives up. Any other failure becomes a row error (``body``
NULL, ``error`` set) rather than stopping the job, so the ticket simply stays
pending. Pacing (``sleep_seconds`` between calls) is per partition, so the
overall request rate grows with ``parallelism``.

Model calls are not idempotent and Spark may rerun a task. Callers should write
the output once (see ``run_experiment``) and parse from the stored copy, and name
a ``journal`` folder that all executors share: each reply is noted there as it
comes in, and a task that is tried again takes over the replies it already has.

A task hands its rows on in slices of ``SLICE_ROWS``. Prompts stay in Spark's Arrow
batch; only those of one slice become Python strings, so a worker's memory depends
on the size of a batch, not on the number of prompts.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from itertools import repeat

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEMPERATURE = 0.1
SLICE_ROWS = 500


@dataclass
class Reply:
    """What a client returns for one request."""

    status: int
    body: str | None = None
    headers: dict[str, str] = field(default_factory=dict)


@dataclass
class CallSettings:
    """Retry and pacing settings of ``classify``."""

    timeout: int = 60
    max_retries: int = 4
    max_retry_wait: int = 120
    sleep_seconds: float = 0.0


def chat_request(model: str, prompt: str) -> dict:
    """The request body for one prompt: a single user message, JSON-object mode."""
    return {
        "model": model,
        "messages": [{"role": "user", "content": prompt}],
        "temperature": TEMPERATURE,
        "response_format": {"type": "json_object"},
    }


def retry_wait(reply: Reply, attempt: int) -> int:
    """Seconds to wait after a rate-limited attempt (0-based)."""
    header = reply.headers.get("Retry-After") or reply.headers.get("retry-after")
    if header and header.isdigit():
        return int(header)
    return min(60, 2**attempt)


def call_with_retries(
    send: Callable[[dict, int], Reply],
    request: dict,
    settings: CallSettings,
    clock: Callable[[], float] = time.perf_counter,
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[str | None, int, int, str | None]:
    """One request through the retry loop: ``(body, latency_ms, attempts, error)``.

    Latency includes the waits. No wait follows the last attempt.
    """
    started = clock()
    attempts = 0
    error: str | None = None
    body: str | None = None
    for attempt in range(settings.max_retries + 1):
        attempts = attempt + 1
        try:
            reply = send(request, settings.timeout)
        except Exception as exc:  # a transport failure is a row error
            error = f"{type(exc).__name__}: {exc}"
            break
        if reply.status == 429:
            wait = retry_wait(reply, attempt)
            if wait > settings.max_retry_wait:
                error = f"rate limit wait of {wait}s exceeds max_retry_wait={settings.max_retry_wait}s"
                break
            if attempt == settings.max_retries:
                error = f"rate limited after {attempts} attempts"
                break
            sleep(wait)
            continue
        if 200 <= reply.status < 300:
            body = reply.body
        else:
            error = f"HTTP {reply.status}"
        break
    latency_ms = int(round((clock() - started) * 1000))
    return body, latency_ms, attempts, error


class Journal:
    """The outcomes of one task's model calls, one JSON line each, kept for the case that the task is tried again.

    A line holds the call's key, its outcome (``CALL_FIELDS``) and the labels that tell what was asked.

    Needs a file system that keeps what was flushed to an open file (local or
    mounted disks, HDFS). Files of earlier attempts are read, never changed.
    """

    def __init__(self, folder: str) -> None:
        # Hadoop writes local addresses with one slash, pyarrow with three or none.
        files, path = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))
        files.create_dir(path)
        task = f"{path}/{TaskContext.get().partitionId()}-"
        self.outcomes: dict[int, list] = {}
        for found in files.get_file_info(pyarrow.fs.FileSelector(path)):
            if found.path.startswith(task):
                with files.open_input_stream(found.path) as lines:
                    # A line that was cut off has no line end; its reply did not get through whole.
                    for line in lines.read().decode().split("\n")[:-1]:
                        key, *outcome = json.loads(line)
                        self.outcomes[key] = outcome[:len(CALL_FIELDS)]
        self.out = files.open_output_stream(f"{task}{uuid.uuid4().hex}")

    def note(self, key: int, outcome: list) -> None:
        self.out.write((json.dumps([key, *outcome]) + "\n").encode())
        self.out.flush()

    def close(self) -> None:
        self.out.close()


CALL_FIELDS = [
    T.StructField("body", T.StringType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
]
CALL_TYPES = [pa.string(), pa.int64(), pa.int32(), pa.string(), pa.timestamp("us", "UTC")]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``SLICE_ROWS`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def with_outcomes(rows: pa.RecordBatch, outcomes: list[list]) -> pa.RecordBatch:
    """``rows`` with the columns of ``CALL_FIELDS``; an outcome's time of request is an ISO string."""
    *values, requested = zip(*outcomes)
    columns = [*values, [datetime.fromisoformat(moment) for moment in requested]]
    added = [pa.array(column, kind) for column, kind in zip(columns, CALL_TYPES)]
    return pa.RecordBatch.from_arrays([*rows.columns, *added], [*rows.schema.names, *(f.name for f in CALL_FIELDS)])


def classify(
    prompts: DataFrame,
    client_factory: Callable[[], Callable[[dict, int], Reply]],
    model: str,
    settings: CallSettings | None = None,
    parallelism: int | None = None,
    prompt_col: str = "prompt",
    journal: str | None = None,
    key_col: str = "call_id",
    label_cols: Sequence[str] = (),
) -> DataFrame:
    """Send each prompt to the model; add ``body, latency_ms, attempts, error, requested_at``.

    ``client_factory`` is called once per partition on the executor and must
    return ``send(request, timeout) -> Reply``, where ``request`` is the complete
    body that ``chat_request`` builds for ``model``; its module must be importable
    there (see ``ticketflow.session.ship_packages``). The rows are spread over
    ``parallelism`` partitions first (round-robin), which is also the number
    of concurrent callers. With ``journal``, a new folder for this call, rows need a
    unique integer ``key_col``, and a task that is tried again sends only the
    prompts it has no outcome for. ``noted_calls`` reads the outcomes back with
    the values of ``label_cols``.
    """
    import ticketflow
    from ticketflow.session import ship_packages

    ship_packages(prompts.sparkSession, ticketflow)
    settings = settings or CallSettings()
    schema = T.StructType(prompts.schema.fields + CALL_FIELDS)
    if parallelism:
        prompts = prompts.repartition(int(parallelism))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send, notes = client_factory(), Journal(journal) if journal else None
        first = True
        for rows in slices(batches):
            outcomes = []
            labels = zip(*(rows[name].to_pylist() for name in label_cols)) if label_cols else repeat(())
            keys = rows[key_col].to_pylist() if notes else repeat(None)
            for key, prompt, label in zip(keys, rows[prompt_col].to_pylist(), labels):
                if notes and int(key) in notes.outcomes:
                    outcomes.append(notes.outcomes[int(key)])
                    continue
                if not first and settings.sleep_seconds > 0:
                    time.sleep(settings.sleep_seconds)
                first = False
                requested = datetime.now(timezone.utc).isoformat()
                outcomes.append([*call_with_retries(send, chat_request(model, prompt), settings), requested])
                if notes:
                    notes.note(int(key), [*outcomes[-1], *(None if value is None or value != value else str(value)
                                                           for value in label)])  # NaN is noted as NULL
            yield with_outcomes(rows, outcomes)
        if notes:
            notes.close()

    return prompts.mapInArrow(run, schema)


def noted_calls(spark: SparkSession, journal: str, label_cols: Sequence[str] = (), key_col: str = "call_id") -> DataFrame:
    """The calls noted in a ``journal`` folder of ``classify``, one row per key; labels are strings."""
    # A line that was cut off is no whole array and reads as NULL.
    line = F.from_json("value", "array<string>", {"mode": "PERMISSIVE"}).alias("line")
    names = [key_col, *(f.name for f in CALL_FIELDS), *label_cols]
    types = ["long", *(f.dataType for f in CALL_FIELDS), *["string"] * len(label_cols)]
    whole = spark.read.text(journal).select(line).where(F.size("line") == len(names))
    return whole.select(*[F.col("line")[i].cast(kind).alias(name) for i, (name, kind) in enumerate(zip(names, types))]
                        ).dropDuplicates([key_col])
