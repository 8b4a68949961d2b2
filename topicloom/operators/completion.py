"""Call a language model from Spark tasks and parse previously recorded completions.

A failed call doesn't show whether the title or the service caused the failure, so a health probe with a known-safe
title is sent before giving up on a title. The failed attempts only count if the probe succeeds. Otherwise the service
is considered down, regardless of the error, run size or task count. If the probe succeeds only on a retry, the service
has just recovered from a brief outage, and the title is retried with its attempt count reset.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.answers import first_choice, free_topics, split_topics
from topicloom.models.completers import PROBE_TITLE, CompletionError, Completer, Prompt
from topicloom.operators.pacing import (
    MINUTE,
    Clock,
    RateLimits,
    SystemClock,
    TokenBucket,
)

# Possible outcomes of a prompt. Only interrupted prompts should be resubmitted.
ANSWERED = "answered"
GIVEN_UP = "given up"
TOO_LARGE = "too large"
INTERRUPTED = "interrupted"

ANSWER_COLUMNS = {
    "choices": "array<string>",
    "error": "string",
    "outcome": "string",
    "attempts": "int",
    "calls": "array<struct<at: double, tokens: bigint>>",
}

_CALLS_TYPE = pa.list_(pa.struct([("at", pa.float64()), ("tokens", pa.int64())]))
_ANSWER_TYPE = pa.struct(
    zip(
        ANSWER_COLUMNS,
        (pa.list_(pa.string()), pa.string(), pa.string(), pa.int32(), _CALLS_TYPE),
    )
)


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, retry and rate limit settings for calls to a model service.

    ``max_concurrent_calls`` and ``limits`` apply cluster-wide and include retries. Concurrency defaults to one call
    per core. Each prompt is tried up to ``attempts`` times with exponential backoff.
    """

    max_concurrent_calls: int | None = None
    attempts: int = 4
    first_wait_seconds: float = 1.0
    max_wait_seconds: float = 60.0
    limits: RateLimits | None = None
    clock: Clock = SystemClock()

    def __post_init__(self) -> None:
        if any(
            limit is not None and limit < 1
            for limit in (self.max_concurrent_calls, self.attempts)
        ):
            raise ValueError("max_concurrent_calls and attempts must be at least 1.")


@dataclass
class _Answer:
    choices: list[str] | None = None
    error: str | None = None
    outcome: str = INTERRUPTED
    attempts: int = 0
    calls: list[tuple[float, int]] = field(default_factory=list)


class _RateLimitedCaller:
    """Applies a call policy within one task, using that task's own rate ``limits``."""

    def __init__(
        self,
        client: Completer,
        prompt: Prompt,
        policy: CallPolicy,
        limits: RateLimits | None,
    ):
        self._complete = client.connect(prompt)
        self._policy = policy
        self._bucket = TokenBucket(limits, policy.clock)
        self._is_down = False
        self._most_tokens = limits.tokens if limits else float("inf")
        self._probe = prompt.text + PROBE_TITLE
        self._probe_tokens = min(
            prompt.max_tokens + -(-len(self._probe.encode()) // 4), self._most_tokens
        )

    def ask_all(
        self, prompts: list[str], token_counts: list[int], num_threads: int
    ) -> list[_Answer]:
        """Send all prompts. An outage leaves the rest interrupted, so the job can still save the answers it paid for."""
        too_large = _Answer(error="more tokens than a minute allows", outcome=TOO_LARGE)
        answers = [
            _Answer() if tokens <= self._most_tokens else too_large
            for tokens in token_counts
        ]
        pending = sorted(
            (tokens, index)
            for index, tokens in enumerate(token_counts)
            if tokens <= self._most_tokens
        )

        def run_worker(_: int) -> None:
            while not self._is_down and (permit := self._bucket.take(pending)):
                index, now = permit
                answers[index] = self._settle(prompts[index], token_counts[index], now)

        with ThreadPoolExecutor(num_threads) as pool:
            list(pool.map(run_worker, range(num_threads)))
        return answers

    def _settle(
        self, prompt: str, tokens: int, now: float, may_start_again: bool = True
    ) -> _Answer:
        """Send a prompt and probe the service on failure. Restart at most once to bound the cost of a flaky service."""
        answer = self._ask(prompt, tokens, now)
        if answer.outcome == ANSWERED:
            return answer
        if not self._is_down:
            probe = self._ask(
                self._probe, self._probe_tokens, self._wait_for(self._probe_tokens)
            )
            answer.calls += probe.calls
            if probe.outcome == ANSWERED:
                if probe.attempts == 1 or not may_start_again:
                    return answer
                retry_answer = self._settle(
                    prompt, tokens, self._wait_for(tokens), may_start_again=False
                )
                return replace(retry_answer, calls=answer.calls + retry_answer.calls)
        self._is_down = True
        return _Answer(error=answer.error, calls=answer.calls)

    def _ask(self, prompt: str, tokens: int, now: float) -> _Answer:
        policy, calls = self._policy, []
        while True:
            calls.append((now, tokens))
            try:
                if choices := self._complete(prompt):
                    return _Answer(choices, None, ANSWERED, len(calls), calls)
                failure = CompletionError("no choices", retry=False)
            except PermissionError:
                self._is_down = True
                raise
            except Exception as error:
                # Other clients may include the request in their error messages, so only the exception type is kept.
                failure = (
                    error
                    if isinstance(error, CompletionError)
                    else CompletionError(type(error).__name__)
                )
            if not failure.retry or len(calls) == policy.attempts:
                return _Answer(None, str(failure), GIVEN_UP, len(calls), calls)
            backoff = max(
                policy.first_wait_seconds * 2 ** len(calls) * random.uniform(0.25, 0.5),
                failure.wait_seconds,
            )
            policy.clock.sleep_until(
                policy.clock.now() + min(backoff, policy.max_wait_seconds)
            )
            now = self._wait_for(tokens)

    def _wait_for(self, tokens: int) -> float:
        return self._bucket.take([(tokens, 0)])[1]


def build_prompt(title: Column | str, prompt: Prompt = Prompt()) -> Column:
    return F.concat(F.lit(prompt.text), title)


def prompt_key(title: Column | str, prompt: Prompt = Prompt()) -> Column:
    """Return the SHA-256 digest of a cleaned title's prompt, used as the lookup key for its answer."""
    return F.unhex(F.sha2(build_prompt(title, prompt), 256))


def complete_prompts(
    rows: DataFrame,
    client: Completer,
    prompt: Prompt = Prompt(),
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Send each row's ``prompt`` to the model, and add its ``reserved_tokens`` and the ``ANSWER_COLUMNS``.

    Each request reserves the maximum completion tokens plus one token per four prompt bytes. ``calls`` logs the clock
    time of every call made for the row. Each evaluation calls the model again, so write the result before reusing it.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    limits = policy.limits
    concurrency = policy.max_concurrent_calls or num_cores
    num_tasks = min(concurrency, num_cores)
    rows = rows.withColumn(
        "reserved_tokens",
        F.expr(f"{prompt.max_tokens} + (octet_length(prompt) + 3L) DIV 4"),
    )
    if limits:
        max_reserved = (
            rows.filter(f"reserved_tokens <= {limits.tokens}")
            .agg(F.max("reserved_tokens"))
            .first()[0]
        )
        num_tasks = min(num_tasks, limits.most_shares(max_reserved or 1))

    def complete_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        if limits and TaskContext.get().attemptNumber():
            # The previous task attempt may have just used up this task's share of the rate limit.
            policy.clock.sleep_until(policy.clock.now() + MINUTE)
        caller = _RateLimitedCaller(
            client, prompt, policy, limits and limits.share(num_tasks)
        )
        for prompts, token_counts in batches:
            answers = caller.ask_all(
                prompts.to_pylist(), token_counts.to_pylist(), concurrency // num_tasks
            )
            yield pa.array(list(map(vars, answers)), _ANSWER_TYPE)

    answer_type = f"struct<{', '.join(map(': '.join, ANSWER_COLUMNS.items()))}>"
    answer = F.arrow_udf(complete_batches, answer_type).asNondeterministic()(
        "prompt", "reserved_tokens"
    )
    return (
        rows.repartition(num_tasks)
        .withColumn("_answer", answer)
        .select(*rows.columns, "_answer.*")
    )


def get_latest_answers(completions: DataFrame) -> DataFrame:
    """Return ``entry_id``, ``completion_id`` and ``choices`` for each entry's latest completion with any choices."""
    return (
        completions.filter("size(choices) > 0")
        .groupBy("entry_id")
        .agg(
            F.expr("max(completion_id) AS completion_id"),
            F.expr("max_by(choices, completion_id) AS choices"),
        )
    )


def _get_first_choices(completions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the first choice of each answered completion as ``answer``, deduplicating repeated deliveries."""
    answered = completions.filter("size(choices) > 0")
    return answered.select(
        "completion_id", *extra_cols, first_choice("choices").alias("answer")
    ).distinct()


def explode_answer_topics(completions: DataFrame) -> DataFrame:
    """Explode each completion's first choice into one row per verbatim topic, with a 1-based ``position``."""
    return (
        _get_first_choices(completions, "entry_id")
        .select("completion_id", "entry_id", F.posexplode(split_topics("answer")))
        .selectExpr("completion_id", "pos + 1 AS position", "entry_id", "col AS topic")
    )


def parse_free_topic_lists(completions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each answered completion's distinct lowercase ``topics`` (possibly empty) and its ``extra_cols``."""
    return _get_first_choices(completions, *extra_cols).select(
        free_topics("answer").alias("topics"), *extra_cols
    )
