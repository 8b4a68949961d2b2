"""Tests for the embedding models and language model clients."""

import hashlib
import io
import json
import urllib.error
import urllib.request
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from tests.doubles import LoggingCompleter, RaisingCompleter, SlowCompleter
from tests.results import rows_of
from topicloom.models.completers import (
    PROBE_TITLE,
    CompletionError,
    HttpCompleter,
    Prompt,
)
from topicloom.models.configured import get_configured_completer
from topicloom.models.embedders import FakeEmbedder, HashedWordsEmbedder, OnnxEmbedder
from topicloom.operators.completion import INTERRUPTED, CallPolicy, complete_prompts
from topicloom.queries.classifying import classify_entries_live_model
from topicloom.queries.tagging import tag_titles_live_model
from topicloom.schemas import ENTRIES, TITLE
from topicloom.sources.tables import read_table

VOCABULARY = ["[UNK]", "[CLS]", "alpha", "beta", "gamma", "delta", "omega", "Hot"]
NO_BACKOFF = {"first_wait_seconds": 0.0}
# The API key and URL are dummy values; these tests make no network requests.
FAKE_API_KEY = "not-a-real-key"
SERVICE = HttpCompleter(
    "https://models.invalid/v1/completions", "some-model", "TOPICLOOM_TEST_KEY"
)


def message(*fields):
    """Encode (field number, value) pairs as a protobuf message, the format used by ONNX files."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number * 8) + encode_varint(value)
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(field_number, value) for field_number, value in fields)


@pytest.fixture(scope="module")
def encoder_folder(tmp_path_factory):
    """Write an ONNX encoder with one-hot token embeddings (zero for [UNK] and [CLS]) and return its directory."""
    model_dir = tmp_path_factory.mktemp("encoder")
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: token_id for token_id, word in enumerate(VOCABULARY)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        single="[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.enable_truncation(4)
    tokenizer.save(str(model_dir / "tokenizer.json"))

    def encode_value_info(name, element_type):
        return message((1, name), (2, message((1, message((1, element_type))))))

    weights = np.diag([0, 0, 1, 1, 1, 1, 1, 1]).astype(np.float32)
    graph = message(
        (
            1,
            message((1, b"weights"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")),
        ),
        (2, b"lookup"),
        (5, message((1, 8), (1, 8), (2, 1), (8, b"weights"), (9, weights.tobytes()))),
        (11, encode_value_info(b"input_ids", 7)),
        (12, encode_value_info(b"tokens", 1)),
    )
    (model_dir / "model.onnx").write_bytes(
        message((1, 8), (7, graph), (8, message((2, 13))))
    )
    return str(model_dir)


def test_onnx_embedder_mean_pools_all_tokens_of_long_text(encoder_folder):
    embed = OnnxEmbedder(encoder_folder, dims=8, window=5, windows_per_call=3).load()
    long_emb, short_emb, empty_emb = embed(["alpha " * 39 + "omega", "beta", ""])
    assert long_emb[[2, 6]] == pytest.approx([39 / 50, 1 / 50])
    assert short_emb.tolist() == [0, 0, 0, 0.5, 0, 0, 0, 0] and not empty_emb.any()


def test_live_classifier_uses_configured_encoder(
    spark, awkward_dir, encoder_folder, settings
):
    settings(
        {
            "embedding.folder": encoder_folder,
            "embedding.dims": "8",
            "embedding.name": "Lookup",
        }
    )
    staged_rows = rows_of(
        classify_entries_live_model(spark, awkward_dir),
        "model_name",
        "feed_title",
        TITLE.labels,
    )
    assert len(staged_rows) == read_table(spark, awkward_dir, ENTRIES).count()
    assert ("Lookup", "Hot", [" Hot "]) in staged_rows and (
        "Lookup",
        "",
        [],
    ) in staged_rows


def test_hashed_words_fallback_predicts_most_primary_tags(spark, sample_dir):
    staged_df = classify_entries_live_model(spark, sample_dir).filter(
        "feed_content != ''"
    )
    tagged_df = staged_df.join(
        read_table(spark, sample_dir, ENTRIES).filter("size(tags) > 0"), "entry_id"
    )
    model_name, hit_rate = tagged_df.selectExpr(
        "max(model_name)",
        "avg(int(array_contains(related_topic_with_title_and_content, tags[0])))",
    ).first()
    assert model_name == HashedWordsEmbedder.name and hit_rate > 0.5


def test_tagging_falls_back_to_echo_without_configured_service(spark, awkward_dir):
    tagged_rows = rows_of(
        tag_titles_live_model(spark, awkward_dir),
        "feed_title",
        "model_name",
        TITLE.labels,
    )
    titles = {
        title or ""
        for (title,) in rows_of(read_table(spark, awkward_dir, ENTRIES), "title")
    }
    assert [row[0] for row in tagged_rows] == sorted(titles) and (
        "<b>Hot</b>",
        "Echo",
        ["Hot"],
    ) in tagged_rows


def test_http_completer_is_built_from_settings(spark, settings):
    settings(
        {
            "completion.url": SERVICE.url,
            "completion.model": SERVICE.model,
            "completion.keyVariable": SERVICE.key_variable,
        }
    )
    assert get_configured_completer(spark) == SERVICE


def test_fake_embedder_matches_formula_without_overflow():
    digest = hashlib.md5("é".encode()).hexdigest()
    a, b = int(digest[:7], 16), int(digest[7:14], 16)
    expected = [(a * i * i + b * i) % 65521 - 32760 for i in range(1, 70_001)]
    assert FakeEmbedder(70_000).load()(["é"]).tolist() == [expected]


def test_http_client_sends_prompt_and_parameters(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(b'{"choices": [{"text": "a, b"}]}')

    monkeypatch.setenv(SERVICE.key_variable, FAKE_API_KEY)
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert SERVICE.connect(Prompt())("Title") == ["a, b"]
    assert json.loads(sent_requests[0].data) == {
        "model": "some-model",
        "prompt": "Title",
        "max_tokens": 1000,
        "n": 1,
        "temperature": 0.8,
    }
    assert sent_requests[0].get_header("Authorization") == f"Bearer {FAKE_API_KEY}"


@pytest.mark.parametrize(
    ("status", "error", "retry"),
    [
        (429, CompletionError, True),
        (503, CompletionError, True),
        (400, CompletionError, False),
        (401, PermissionError, None),
    ],
)
def test_http_client_distinguishes_transient_from_permanent_errors(
    monkeypatch, status, error, retry
):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            SERVICE.url, status, FAKE_API_KEY, {"Retry-After": "2"}, None
        )

    monkeypatch.setenv(SERVICE.key_variable, FAKE_API_KEY)
    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    with pytest.raises(error) as exc_info:
        SERVICE.connect(Prompt())("Title")
    assert getattr(exc_info.value, "retry", None) is retry and FAKE_API_KEY not in str(
        exc_info.value
    )


def test_missing_api_key_fails_before_any_request(monkeypatch):
    monkeypatch.delenv(SERVICE.key_variable, raising=False)
    with pytest.raises(PermissionError):
        SERVICE.connect(Prompt())


def make_prompts_df(spark, count):
    return spark.range(count).selectExpr("string(id) AS prompt")


def test_retries_are_bounded_and_failures_reported(spark, calls):
    completions_df = complete_prompts(
        make_prompts_df(spark, 2),
        LoggingCompleter(calls, failing=("1",)),
        policy=CallPolicy(attempts=3, **NO_BACKOFF),
    )
    expected = [("0", [":\n\n0,"], None, 1), ("1", None, "HTTP 503", 3)]
    assert rows_of(completions_df, "prompt", "choices", "error", "attempts") == expected
    assert calls.items() == ["0", "1", "1", "1"]


def test_outage_marks_prompts_as_interrupted_instead_of_failed(spark, calls):
    client = LoggingCompleter(calls, failing=(PROBE_TITLE, *map(str, range(20))))
    completions_df = complete_prompts(
        make_prompts_df(spark, 20),
        client,
        policy=CallPolicy(1, attempts=2, **NO_BACKOFF),
    )
    assert rows_of(completions_df, "outcome", "attempts", "error") == [
        (INTERRUPTED, 0, None)
    ] * 19 + [(INTERRUPTED, 0, "HTTP 503")]
    assert len(calls.items()) == 2


def test_third_party_exception_messages_are_not_stored(spark):
    completions_df = complete_prompts(
        make_prompts_df(spark, 1),
        RaisingCompleter(FAKE_API_KEY),
        policy=CallPolicy(**NO_BACKOFF),
    )
    assert rows_of(completions_df, "error") == [("ConnectionError",)]


@pytest.mark.parametrize("limit", [2, 24])
def test_concurrent_calls_stay_within_limit(spark, calls, limit):
    completions_df = complete_prompts(
        make_prompts_df(spark, 5 * limit),
        SlowCompleter(calls),
        policy=CallPolicy(limit),
    )
    assert all(
        choices == [prompt]
        for prompt, choices in rows_of(completions_df, "prompt", "choices")
    )
    assert max(accumulate(delta for _, delta in calls.items())) <= limit
