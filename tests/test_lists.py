"""Tests for parsing and serializing staged lists against Python's JSON parser. Malformed inputs are synthetic."""

import json
import random

import pytest

from tests.awkward_tables import LABEL_LISTS, SCORE_LISTS
from tests.results import evaluate
from topicloom.functions import lists


def parsed_array(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, list) else None


@pytest.fixture(scope="module")
def texts():
    tokens = [
        "[",
        "]",
        "]",
        ",",
        ",",
        " ",
        '"a"',
        '"a"',
        '"\\n"',
        '"',
        "1",
        "-2.5e1",
        "null",
        "NaN",
        "{",
        "}",
        '"k":',
        "'b'",
    ]
    rng = random.Random(0)
    fuzz_inputs = {
        "[" + "".join(rng.choices(tokens, k=rng.randint(0, 6))) + "]"
        for _ in range(20_000)
    }
    return [
        *LABEL_LISTS,
        *SCORE_LISTS,
        *sorted(fuzz_inputs),
        json.dumps(["x\\"] * 50_000),
    ]


def test_json_length_accepts_only_valid_arrays(spark, texts):
    expected = [
        None if array is None else len(array) for array in map(parsed_array, texts)
    ]
    assert dict(zip(texts, evaluate(spark, lists.json_length, texts))) == dict(
        zip(texts, expected)
    )


def test_json_strings_accepts_only_string_arrays(spark, texts):
    expected = [
        array if all(isinstance(x, str) for x in array or []) else None
        for array in map(parsed_array, texts)
    ]
    assert evaluate(spark, lists.json_strings, texts) == expected


def test_json_numbers_preserve_positions_in_mixed_arrays(spark, texts):
    expected = [
        array and [x if type(x) in (int, float) else None for x in array]
        for array in map(parsed_array, texts)
    ]
    assert evaluate(spark, lists.json_numbers_by_position, texts) == expected


def test_typed_lists_parse_json_and_flat_formats(spark):
    labels = {
        None: None,
        "": [],
        "(, )": [],
        '["", ""]': [],
        '["a"]': ["a"],
        "a,b,  c": ["a,b", " c"],
        '["a"': None,
    }
    scores = {
        "(, )": [],
        '["", ""]': [],
        "[1, 0.5]": [1.0, 0.5],
        "1e-2, 3": [0.01, 3.0],
        "1,2": None,
        '["1"]': None,
    }
    assert evaluate(spark, lists.typed_labels, labels) == list(labels.values())
    assert evaluate(spark, lists.typed_scores, scores) == list(scores.values())


def test_to_flat_strips_quotes_and_brackets_from_labels(spark):
    labels = [["Women's health", 'a[1] {"b"}'], [""], []]
    assert evaluate(spark, lists.to_flat, labels, "array<string>") == [
        "Womens health, a1 b",
        "",
        "",
    ]
