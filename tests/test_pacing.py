"""Tests for per-minute rate limits, measured from the service's side using a simulated clock."""

import time
from itertools import accumulate

import numpy as np
import pytest

from tests.doubles import MeteredCompleter, entry, create_df
from tests.results import assert_matches_sql, rows_of
from topicloom.models.completers import EchoCompleter, FlakyCompleter
from topicloom.operators.completion import CallPolicy
from topicloom.operators.pacing import (
    RateLimits,
    SimulatedClock,
    SystemClock,
    TokenBucket,
)
from topicloom.plans.tagging import (
    LanguageModel,
    read_call_log,
    read_retry_list,
    tag_titles,
)
from topicloom.queries import tagging, tagging_sql
from topicloom.schemas import ENTRIES


def run(
    spark, warehouse, calls, titles, limits, client=EchoCompleter(), wave_titles=20_000
):
    """Tag titles, check the rate limits, and return (staged rows, elapsed minutes, theoretical minimum minutes)."""
    clock = SimulatedClock()
    entries_df = create_df(
        spark, ENTRIES, *(entry(*id_and_title) for id_and_title in enumerate(titles))
    )
    policy = CallPolicy(attempts=3, first_wait_seconds=0, limits=limits, clock=clock)
    model = LanguageModel(
        MeteredCompleter(calls, clock, client), policy=policy, wave_titles=wave_titles
    )
    staged_df = tag_titles(warehouse, entries_df, model, "one")
    assert rows_of(read_call_log(warehouse, "one"), "at", "tokens") == list(
        map(tuple, calls.items())
    )
    times, tokens = np.array(calls.items()).T
    window_starts = np.searchsorted(times, times)
    window_ends = np.searchsorted(times, times + 60)
    cumulative_tokens = [0, *accumulate(tokens)]
    assert (window_ends - window_starts).max() <= limits.requests
    assert (
        np.take(cumulative_tokens, window_ends)
        - np.take(cumulative_tokens, window_starts)
    ).max() <= limits.tokens
    return (
        staged_df,
        times[-1] / 60,
        max(len(times) / limits.requests, cumulative_tokens[-1] / limits.tokens),
    )


@pytest.mark.parametrize(
    "limits",
    [RateLimits(150, 1_000_000), RateLimits(1_000, 150_000), RateLimits(3, 5_000)],
)
def test_rate_limits_hold_across_tasks_batches_and_retries(
    spark, warehouse, calls, limits
):
    titles = [f"title {i} {'é' * (i % 300)}" for i in range(3_000)]
    staged_df, elapsed_minutes, min_minutes = run(
        spark, warehouse, calls, titles, limits, FlakyCompleter(), wave_titles=1_500
    )
    assert (
        staged_df.count() + read_retry_list(warehouse, "one").count()
        == 3_000
        < len(calls.items())
    )
    assert elapsed_minutes <= 1.25 * min_minutes + 1


def test_small_requests_use_spare_capacity_and_oversized_requests_are_reported(
    spark, warehouse, calls
):
    max_size_title = "x" * (4 * 49_000 - 154)
    oversized_title = "y" * (4 * 49_000 - 153)
    titles = [
        *(f"{i} {'z' * 110_000}" for i in range(20)),
        *map(str, range(400)),
        max_size_title,
        oversized_title,
    ]
    staged_df, elapsed_minutes, min_minutes = run(
        spark, warehouse, calls, titles, RateLimits(200, 50_000)
    )
    assert {title for (title,) in rows_of(staged_df, "feed_title")} == set(
        titles[:-1]
    ) and elapsed_minutes <= min_minutes + 1
    retry_rows = rows_of(read_retry_list(warehouse, "one"), "feed_title", "error")
    assert retry_rows == [(oversized_title, "more tokens than a minute allows")]


def test_token_bucket_refills_on_sliding_one_minute_window():
    bucket = TokenBucket(RateLimits(2, 100), SimulatedClock(50))
    assert bucket.take([(10, 0)]) == (0, 50)
    bucket.clock.sleep_until(70)
    pending_requests = [(5, 1), (90, 2), (95, 3)]
    assert [bucket.take(pending_requests) for _ in range(4)] == [
        (2, 70),
        (1, 110),
        (3, 130),
        None,
    ]


def test_system_clock_sleeps_until_deadline():
    SystemClock().sleep_until(deadline := time.time() + 0.05)
    assert time.time() >= deadline


def test_pace_model_calls_schedules_all_titles_efficiently_within_rate_limits(
    spark, data_dir
):
    schedule_df = tagging.pace_model_calls(spark, data_dir)
    assert_matches_sql(
        schedule_df.drop("send_minute"), tagging_sql.RESERVED_TOKENS, data_dir
    )
    per_minute_df = (
        schedule_df.selectExpr("*", "1 AS requests")
        .groupBy("send_minute")
        .sum("requests", "reserved_tokens")
    )
    minutes, requests, tokens = zip(*rows_of(per_minute_df))
    assert minutes[0] == 0 and max(requests) <= 200 and max(tokens) <= 210_000
    assert minutes[-1] <= 1.25 * max(sum(requests) / 200, sum(tokens) / 210_000) + 1
