"""Model test doubles that record calls from Spark tasks, and small builders for test rows."""

import itertools
import json
import math
import time
import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark import TaskContext

from tests.awkward_tables import arrow_table
from topicloom.models.completers import PROBE_TITLE, CompletionError, EchoCompleter
from topicloom.models.embedders import DigestEmbedder
from topicloom.schemas import VARIANTS
from topicloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CallLog:
    """A JSON Lines log that any Python worker in a local session can append to."""

    path: Path

    def add(self, record):
        with self.path.open("a") as log_file:
            log_file.write(json.dumps(record) + "\n")

    def items(self):
        return (
            sorted(map(json.loads, self.path.read_text().splitlines()))
            if self.path.exists()
            else []
        )


@dataclass(frozen=True)
class LoggingEmbedder:
    log: CallLog
    name: str = "Logged"
    dims: int = 16

    def load(self):
        def embed(texts):
            for text in texts:
                self.log.add(text)
            return DigestEmbedder(self.dims).load()(texts)

        return embed


@dataclass(frozen=True)
class LoggingCompleter:
    """Echoes titles, but fails the call for titles in ``failing`` and the whole job for titles in ``fatal``.

    Health check probes are not logged.
    """

    log: CallLog
    failing: tuple = ()
    fatal: tuple = ()

    def connect(self, prompt):
        def complete(text):
            title = text.removeprefix(prompt.text)
            if title in self.fatal:
                raise PermissionError("stopped by the test")
            if title != PROBE_TITLE:
                self.log.add(title)
            if title in self.failing:
                raise CompletionError("HTTP 503")
            return EchoCompleter().connect(prompt)(text)

        return complete


@dataclass(frozen=True)
class OutageCompleter:
    """Echoes and logs the first ``answers`` titles in each task, then simulates a service outage."""

    log: CallLog
    answers: int

    def connect(self, prompt):
        echo = LoggingCompleter(self.log).connect(prompt)
        remaining_calls = iter(range(self.answers))

        def complete(text):
            if next(remaining_calls, None) is None:
                raise CompletionError("HTTP 503")
            return echo(text)

        return complete


@dataclass(frozen=True)
class RecoveringCompleter:
    """Fails calls whose zero-based index within the task is in ``down``, and delegates the rest to ``client``."""

    client: object
    down: range

    def connect(self, prompt):
        delegate = self.client.connect(prompt)
        call_counter = itertools.count()

        def complete(text):
            if next(call_counter) in self.down:
                raise CompletionError("HTTP 503")
            return delegate(text)

        return complete


@dataclass(frozen=True)
class SlowCompleter:
    """Simulates latency and logs the start and end time of each call."""

    log: CallLog

    def connect(self, prompt):
        def complete(text):
            self.log.add([time.time(), 1])
            time.sleep(0.05)
            self.log.add([time.time(), -1])
            return [text]

        return complete


@dataclass(frozen=True)
class BrokenCompleter:
    """Logs every call, then raises a non-retryable error if ``error`` is set and returns no choices otherwise."""

    log: CallLog
    error: str | None

    def connect(self, prompt):
        def complete(text):
            self.log.add(text.removeprefix(prompt.text))
            if self.error:
                raise CompletionError(self.error, retry=False)
            return []

        return complete


@dataclass(frozen=True)
class MeteredCompleter:
    """Logs the clock time and token count of each call, as a service would, then delegates to ``client``."""

    log: CallLog
    clock: object
    client: object

    def connect(self, prompt):
        delegate = self.client.connect(prompt)

        def complete(text):
            self.log.add(
                [
                    self.clock.now(),
                    prompt.max_tokens + math.ceil(len(text.encode()) / 4),
                ]
            )
            return delegate(text)

        return complete


@dataclass(frozen=True)
class RaisingCompleter:
    message: str

    def connect(self, prompt):
        def complete(text):
            raise ConnectionError(self.message)

        return complete


def moment(hours=0.0):
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def create_df(spark, table, *rows):
    """Create a DataFrame with the schema of ``table`` from dicts. Omitted columns are null."""
    return spark.createDataFrame(arrow_table(table, list(rows)))


def entry(entry_id, title, content="", hours=0.0):
    return {
        "entry_id": entry_id,
        "title": title,
        "content": content,
        "created_at": None if hours is None else moment(hours),
    }


def scored_row(title="T", model="m", labels='["a", "b"]', **changes):
    row = {
        "feed_title": title,
        "feed_content": "C",
        "feed_title_and_content": f"{title}.C",
        "model_name": model,
    }
    for variant in VARIANTS:
        row |= {variant.labels: labels, variant.scores: "[0.9, 0.8]"}
    return row | {"created_at": date(2024, 3, 1)} | changes


def general_row(title="T", model="m", topics='["x"]'):
    return {
        "feed_title": title,
        "model_name": model,
        "related_topic_with_title": topics,
        "created_at": date(2024, 3, 1),
    }


def reopen_warehouse(warehouse):
    """Reopen the warehouse location, simulating a new process with an empty catalog."""
    return Warehouse(
        warehouse.spark, f"reopened_{uuid.uuid4().hex}", warehouse.location
    )


def count(warehouse, name):
    return warehouse.spark.table(warehouse.name(name)).count()


def fail_first_task_attempts(rows):
    """Return the same rows, but fail the first attempt of every task after it yields its last batch."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost by the test")

    return rows.mapInArrow(yield_then_fail, rows.schema)
