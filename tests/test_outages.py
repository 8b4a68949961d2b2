"""Tests for distinguishing model service outages from persistent per-title failures, and restarting after either."""

import pytest

from tests.doubles import (
    BrokenCompleter,
    LoggingCompleter,
    RaisingCompleter,
    RecoveringCompleter,
    entry,
    create_df,
    reopen_warehouse,
)
from tests.results import rows_of
from topicloom.models.completers import UnreachableCompleter
from topicloom.operators.completion import CallPolicy
from topicloom.operators.pacing import SimulatedClock
from topicloom.plans.tagging import (
    LanguageModel,
    ServiceUnavailableError,
    read_call_log,
    outcomes,
    read_retry_list,
    run_history,
    tag_titles,
)
from topicloom.schemas import ENTRIES, GENERAL_STAGING

CONCURRENCY = pytest.mark.parametrize("concurrent", [1, 32])


def make_entries_df(spark, count):
    return create_df(spark, ENTRIES, *(entry(i, f"title {i}") for i in range(count)))


def model(client, concurrent, wave_titles=20_000):
    return LanguageModel(
        client,
        policy=CallPolicy(concurrent, 3, clock=SimulatedClock()),
        wave_titles=wave_titles,
    )


def history(warehouse):
    return [row[1:] for row in rows_of(run_history(warehouse).drop("run_id"))]


@CONCURRENCY
@pytest.mark.parametrize("titles", [1, 917])
def test_outage_fails_run_without_consuming_attempts(
    spark, warehouse, calls, titles, concurrent
):
    broken_clients = (BrokenCompleter(calls, "HTTP 404"), BrokenCompleter(calls, None))
    for client in (
        UnreachableCompleter(),
        RaisingCompleter("refused"),
        *broken_clients,
    ):
        with pytest.raises(ServiceUnavailableError):
            tag_titles(
                warehouse,
                make_entries_df(spark, titles),
                model(client, concurrent),
                "one",
            )
    assert (
        warehouse.stored(GENERAL_STAGING) == {}
        and len(calls.items()) <= len(broken_clients) * 2 * concurrent
    )

    reopened_warehouse = reopen_warehouse(warehouse)
    start_event = ("started", 0, 0)
    tag_titles(
        reopened_warehouse,
        make_entries_df(spark, titles),
        model(LoggingCompleter(calls), concurrent),
        "one",
    )
    assert rows_of(outcomes(reopened_warehouse, "one").groupBy("attempts").count()) == [
        (1, titles)
    ]
    assert history(reopened_warehouse) == [start_event, ("outage", 0, 0)] * 4 + [
        start_event,
        ("asked", 0, 0),
        ("finished", titles, 0),
    ]


@CONCURRENCY
def test_restart_skips_titles_with_exhausted_retries(
    spark, warehouse, calls, crash, concurrent
):
    failing_titles = tuple(f"title {i}" for i in range(0, 1_500, 5))
    flaky_model = model(
        LoggingCompleter(calls, failing_titles), concurrent, wave_titles=800
    )
    crash(GENERAL_STAGING)
    with pytest.raises(OSError):
        tag_titles(warehouse, make_entries_df(spark, 1_500), flaky_model, "one")
    assert len(calls.items()) == 1_200 + 3 * 300 and history(warehouse)[-1] == (
        "asked",
        0,
        300,
    )

    reopened_warehouse = reopen_warehouse(warehouse)
    assert (
        tag_titles(
            reopened_warehouse, make_entries_df(spark, 1_500), flaky_model, "one"
        ).count()
        == 1_200
    )
    assert len(calls.items()) == 1_200 + 3 * 300 and history(reopened_warehouse)[
        -1
    ] == ("finished", 1_200, 300)
    assert dict(
        rows_of(read_retry_list(reopened_warehouse, "one"), "feed_title", "error")
    ) == dict.fromkeys(failing_titles, "HTTP 503")
    assert rows_of(outcomes(reopened_warehouse, "one").groupBy("attempts").count()) == [
        (1, 1_200),
        (3, 300),
    ]


def test_all_titles_failing_is_not_an_outage_if_probe_succeeds(spark, warehouse, calls):
    staged_df = tag_titles(
        warehouse,
        make_entries_df(spark, 2),
        model(LoggingCompleter(calls, ("title 0", "title 1")), 1),
        "one",
    )
    assert staged_df.isEmpty() and history(warehouse)[-1] == ("finished", 0, 2)


def test_all_titles_succeed_if_service_recovers_during_probe(spark, warehouse, calls):
    # The outage covers all three attempts for the first title and the first probe attempt.
    client = RecoveringCompleter(LoggingCompleter(calls), down=range(4))
    assert (
        tag_titles(
            warehouse, make_entries_df(spark, 5), model(client, 1), "one"
        ).count()
        == 5
    )
    assert rows_of(outcomes(warehouse, "one").groupBy("attempts").count()) == [(1, 5)]
    assert read_call_log(warehouse, "one").count() == 3 + 2 + 5


def test_flaky_service_resets_attempts_only_once_per_title(spark, warehouse, calls):
    # The first attempt of every probe fails.
    client = RecoveringCompleter(
        LoggingCompleter(calls, ("title 0",)), down=range(3, 1_000, 5)
    )
    assert tag_titles(
        warehouse, make_entries_df(spark, 1), model(client, 1), "one"
    ).isEmpty()
    assert (
        rows_of(outcomes(warehouse, "one"), "attempts") == [(3,)]
        and len(calls.items()) == 6
    )
