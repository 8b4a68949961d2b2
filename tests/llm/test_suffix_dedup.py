"""Tests for byte-level substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter
from hashlib import sha256
from itertools import compress, groupby

import numpy as np
import pytest

from tests.doubles import fail_first_task_attempts
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.results import rows_of
from topicloom.llm import queries
from topicloom.llm.suffix_dedup import BUCKET_ROWS, remove_duplicate_substrings
from topicloom.llm.suffix_sort import MODULUS, sort_suffixes


def brute_force_dedup(texts, length):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[offset : offset + length]
        for data in encoded
        for offset in range(len(data) - length + 1)
    )
    for doc_id, data in enumerate(encoded):
        keep_mask = np.ones(len(data), bool)
        spans = []
        start = 0
        for offset in range(len(data) - length + 1):
            if counts[data[offset : offset + length]] > 1:
                keep_mask[offset : offset + length] = False
        for is_kept, run in groupby(keep_mask):
            end = start + len(list(run))
            spans += [] if is_kept else [{"start": start, "end": end}]
            start = end
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": spans,
            "kept": bytes(compress(data, keep_mask)),
        }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    passage = random_text(rng, 90)
    line = random_text(rng, 14)
    base = random_text(rng, 400)
    unique = random_text(rng, 400)
    return [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{random_text(rng, rng.randint(0, 80))} {passage} {random_text(rng, rng.randint(0, 80))}"
            for _ in range(40)
        ),
        *(f"{random_text(rng, 70)}\n{line}\n{random_text(rng, 70)}" for _ in range(30)),
        *(apply_random_edits(rng, base, rng.randint(0, 8)) for _ in range(25)),
        *(
            f"<{unique[:400]}>",
            f"[{unique[:400]}]",
            f"<{unique[500:899]}>",
            f"[{unique[500:899]}]",
        ),
        *(unique[1000:1250], unique[1250:1500], unique[1000:1500]),
        *(
            "a" * 400,
            "b" * 401,
            "é" * 40_000,
            "tick tock " * 500 + "end",
            "".join(rng.choices("01", k=9_000)),
        ),
        random_text(rng, 100_000) + passage,
    ]


@pytest.mark.parametrize(
    "length, bucket_rows", [(400, BUCKET_ROWS), (400, 6), (21, 30)]
)
def test_spans_and_kept_bytes_match_brute_force(spark, texts, length, bucket_rows):
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, texts)), length, bucket_rows
    )
    rows = deduped_df.drop("text").toArrow().sort_by("doc_id").to_pylist()
    for row, expected in zip(rows, brute_force_dedup(texts, length), strict=True):
        assert row == expected


def test_deduplicates_rows_and_replaces_truncated_utf8_characters(spark):
    rows = [
        (1, "only here, twice"),
        (1, "only here, twice"),
        (None, "only here"),
        (2, "abcdefghé"),
        (3, "abcdefghè"),
    ]
    deduped_df = remove_duplicate_substrings(
        spark.createDataFrame(rows, DOCS_SCHEMA), length=8
    )
    assert rows_of(deduped_df, "doc_id", "text") == [
        (1, "only here, twice"),
        (2, "�"),
        (3, "�"),
    ]


def test_task_retries_do_not_create_false_duplicates(spark, texts):
    deduped_df = remove_duplicate_substrings(
        fail_first_task_attempts(
            spark.createDataFrame(list(enumerate(texts[:90])), DOCS_SCHEMA)
        )
    )
    assert deduped_df.drop("text").toArrow().sort_by("doc_id").to_pylist() == list(
        brute_force_dedup(texts[:90], 400)
    )


def count_words_in_repeated_ngrams(texts, length):
    tokenized = [tuple(text.encode().split()) for text in texts]
    hashes_by_doc = [
        [
            hash(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        for words in tokenized
    ]
    counts = Counter(
        ngram_hash for doc_hashes in hashes_by_doc for ngram_hash in doc_hashes
    )
    for doc_hashes in hashes_by_doc:
        yield len(
            {
                start + offset
                for start, ngram_hash in enumerate(doc_hashes)
                if counts[ngram_hash] > 1
                for offset in range(length)
            }
        )


def test_query_deduplicates_sample_and_reports_repeated_ngrams_below_byte_threshold(
    spark, sample_dir
):
    ids, texts = zip(
        *rows_of(
            queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    actual = rows_of(queries.repeated_byte_removal(spark, sample_dir))
    expected = list(brute_force_dedup(texts, 400))
    assert [row[:5] for row in actual] == [
        (
            doc_id,
            row["n_bytes"],
            row["n_bytes"] - len(row["kept"]),
            len(row["spans"]),
            sha256(row["kept"]).hexdigest(),
        )
        for doc_id, row in zip(ids, expected)
    ]
    assert [row[5:] for row in actual] == [
        (word_count, word_count > 0, row["spans"], row["kept"].decode(errors="replace"))
        for word_count, row in zip(count_words_in_repeated_ngrams(texts, 51), expected)
    ]
    assert any(row[6] and not row[2] for row in actual)


@pytest.mark.parametrize("modulus", [MODULUS, 101])
def test_suffix_sort_handles_frequent_hash_collisions(modulus):
    for seed in range(20):
        suffixes = np.pad(
            np.random.default_rng(seed).integers(1, 3, (24, 9), np.int16),
            ((0, 0), (0, 1)),
        )
        order, lcp_lengths = sort_suffixes(suffixes, np.array([0, 1, 11, 24]), modulus)
        rows = suffixes.tolist()
        assert suffixes[order].tolist() == [
            rows[0],
            *sorted(rows[1:11]),
            *sorted(rows[11:]),
        ]
        assert np.flatnonzero(lcp_lengths < 0).tolist() == [0, 1, 11]
