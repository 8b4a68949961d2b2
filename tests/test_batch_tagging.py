"""Tests for batch tagging via request and response files. All responses, including malformed ones, are synthetic."""

import json
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.doubles import entry, create_df, reopen_warehouse
from tests.results import rows_of
from topicloom.models.completers import Prompt
from topicloom.plans.batch_tagging import (
    BATCH_ANSWERS,
    BATCH_REQUESTS,
    TaggingBatch,
    pack_lines,
)
from topicloom.schemas import ENTRIES, GENERAL_STAGING, TITLE

TITLES = [
    "",
    "A",
    "a",
    "B",
    "C",
    'é "quoted"\n\\',
    "long " * 999 + "title",
    *map(str, range(40)),
]


@pytest.fixture
def batch(spark, warehouse):
    tagging_batch = TaggingBatch(warehouse, "june", max_file_bytes=2_000)
    tagging_batch.submit(
        create_df(
            spark,
            ENTRIES,
            *(entry(*row) for row in enumerate([*TITLES, "<b>A</b>", None])),
        )
    )
    return tagging_batch


def list_part_files(folder):
    return list(Path(urlparse(folder.current()).path).glob("*/part-*"))


def read_request_ids(folder):
    requests = [
        json.loads(line)
        for path in list_part_files(folder)
        for line in path.read_bytes().splitlines()
    ]
    assert all(
        (request["max_tokens"], request["n"], request["temperature"]) == (1000, 1, 0.8)
        for request in requests
    )
    return {
        request["prompt"].removeprefix(Prompt().text): request["request_id"]
        for request in requests
    }


def write_batch_responses(path, request_ids, responses, *extra_lines):
    """Write the responses as JSON Lines along with any extra lines, duplicating and shuffling all lines."""
    records = (
        {
            "request_id": request_ids[title],
            "completion_id": completion_id,
            "choices": choices,
        }
        for title, completion_id, choices in responses
    )
    lines = [*map(json.dumps, records), *extra_lines] * 2
    path.write_text("\n".join(random.Random(0).sample(lines, len(lines))))
    return str(path)


def test_requests_are_tracked_by_file_and_ids_are_stable_across_batches(
    spark, warehouse, batch
):
    file_sizes = {
        f"{path.parent.name}/{path.name}": path.stat().st_size
        for path in list_part_files(batch.request_files)
    }
    assert (
        dict(
            rows_of(
                warehouse.read(BATCH_REQUESTS)
                .groupBy("request_file")
                .sum("request_bytes")
            )
        )
        == file_sizes
    )
    assert (
        sorted(read_request_ids(batch.request_files)) == sorted(TITLES)
        and sorted(file_sizes.values())[-2] <= 2_000
    )
    other_batch = TaggingBatch(warehouse, "july")
    other_batch.submit(create_df(spark, ENTRIES, entry(99, "<i>B</i>")))
    assert read_request_ids(other_batch.request_files) == {
        "B": read_request_ids(batch.request_files)["B"]
    }


@pytest.mark.parametrize("longest", [10, 49, 60, 300])
def test_packed_files_respect_size_limit_and_average_at_least_half_full(spark, longest):
    rng = random.Random(longest)
    lines = [
        (str(i).ljust(rng.choice([3, longest, rng.randint(3, longest)]), "x"),)
        for i in range(200)
    ]
    packed_df = pack_lines(spark.createDataFrame(lines, "line string"), 100)
    line_sizes_df = packed_df.selectExpr(
        "file", "length(line) + 1 AS size", "1 AS lines"
    )
    file_stats = sorted(
        row[1:] for row in rows_of(line_sizes_df.groupBy("file").sum("size", "lines"))
    )
    assert sum(count for _, count in file_stats) == 200 and all(
        size <= 100 or count == 1 for size, count in file_stats
    )
    assert sum(size for size, _ in file_stats[1:]) >= 50 * len(file_stats[1:])


def test_out_of_order_duplicate_and_late_responses_are_staged_exactly_once(
    warehouse, batch, tmp_path
):
    request_ids = read_request_ids(batch.request_files)
    responses = [
        ("A", 1, ["old"]),
        ("A", 2, [":x, y,", "z"]),
        ("A", 3, None),
        ("B", 4, []),
        ("", 5, [None]),
    ]
    invalid_lines = [
        '{"request_id": "nobody", "choices": ["x"]}',
        '{"choices": ["x"]}',
        f'{{"request_id": "{request_ids["C"]}", "cho',
    ]
    first_path = write_batch_responses(
        tmp_path / "first", request_ids, responses, *invalid_lines
    )
    actual = rows_of(
        batch.reconcile(first_path, "1"),
        "feed_title",
        "outcome",
        "completion_id",
        "free_topics",
    )
    expected_received = [
        ("", "answered", 5, []),
        ("A", "answered", 2, ["x", "y"]),
        ("B", "failed", None, None),
    ]
    assert [
        row for row in actual if row[1:] != ("missing", None, None)
    ] == expected_received and len(actual) == len(TITLES)
    reasons = ["unknown request", "damaged", "damaged"]
    assert rows_of(batch.quarantine("1").read()) == sorted(
        [*zip(invalid_lines, reasons)] * 2
    )
    assert read_request_ids(batch.files_to_resend("1")) == {
        title: request_ids[title] for title in TITLES[2:]
    }

    batch.reconcile(first_path, "again")
    batch.reconcile(
        write_batch_responses(
            tmp_path / "second",
            request_ids,
            [(title, 9, ["late"]) for title in TITLES[1:]],
        ),
        "2",
    )
    expected_staged = [
        ("", "[]"),
        ("A", '["x","y"]'),
        *((title, '["late"]') for title in TITLES[2:]),
    ]
    assert rows_of(
        warehouse.read(GENERAL_STAGING), "feed_title", TITLE.labels
    ) == sorted(expected_staged)
    assert read_request_ids(batch.files_to_resend("2")) == {}


@pytest.mark.parametrize(
    "table", [BATCH_ANSWERS, GENERAL_STAGING], ids=lambda table: table.name
)
def test_reconcile_resumes_after_crash(warehouse, batch, tmp_path, crash, table):
    responses_path = write_batch_responses(
        tmp_path / "answers", read_request_ids(batch.request_files), [("A", 1, ["x"])]
    )
    crash(table, after=True)
    with pytest.raises(OSError):
        batch.reconcile(responses_path, "1")
    restarted = TaggingBatch(reopen_warehouse(warehouse), "june")
    restarted.reconcile(responses_path, "1")
    assert rows_of(restarted.warehouse.read(GENERAL_STAGING), "feed_title") == [("A",)]
    assert len(read_request_ids(restarted.files_to_resend("1"))) == len(TITLES) - 1


def test_reconcile_requires_submitted_batch(warehouse, tmp_path):
    with pytest.raises(ValueError, match="submitted"):
        TaggingBatch(warehouse, "unheard-of").reconcile(str(tmp_path), "1")
