"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    reference_connected_components,
    random_text,
    with_conflicting_columns,
)
from tests.results import assert_matches_sql, rows_of
from topicloom.llm import queries, queries_sql
from topicloom.llm.jaccard_join import TILE_TOKENS, drop_near_duplicates, jaccard_join
from topicloom.llm.set_trie import SetTrie


def brute_force_jaccard_join(texts, words, percent):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + words])
            for i in range(max(len(tokens) - words + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    pairs = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap, total in pairs
        if overlap and 100 * overlap >= percent * (total - overlap)
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in range(len(texts))
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    frequent_text = random_text(rng, 300)
    shared_passage = random_text(rng, 60)
    edit_chain = [random_text(rng, 150)]
    long_text = random_text(rng, 120_000)
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    base_texts = [random_text(rng, rng.randint(3, 120)) for _ in range(25)]
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *[frequent_text] * 20,
        *(
            apply_random_edits(rng, frequent_text, rng.randint(1, 7))
            for _ in range(120)
        ),
        *(
            apply_random_edits(rng, base, rng.randint(0, 2))
            for base in base_texts
            for _ in range(3)
        ),
        *(
            f"{random_text(rng, rng.randint(1, 40))} {shared_passage}"
            for _ in range(50)
        ),
        "the same words again " * 30,
        "THE same words again " * 7,
    ]
    rng.shuffle(corpus)
    return [*corpus, long_text, apply_random_edits(rng, long_text, 50)]


@pytest.mark.parametrize(
    "words, percent, tile_tokens",
    [(4, 85, TILE_TOKENS), (5, 80, 4_000), (1, 50, 4_000)],
)
def test_components_and_degrees_match_brute_force(
    spark, texts, words, percent, tile_tokens
):
    result_df = jaccard_join(
        with_conflicting_columns(documents(spark, texts)), words, percent, tile_tokens
    )
    assert rows_of(result_df) == brute_force_jaccard_join(texts, words, percent)


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(
    spark, texts
):
    docs_df = with_conflicting_columns(documents(spark, texts))
    deduplicated_df = drop_near_duplicates(docs_df, tile_tokens=4_000)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df, "doc_id") == [
        (doc_id,)
        for doc_id, _, component_id, _ in brute_force_jaccard_join(texts, 5, 80)
        if doc_id == component_id
    ]


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [
        (1, words),
        (2, words[:17]),
        (3, words[4:]),
        (2, words[:17]),
        (None, words),
        (1, ["a"]),
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, " ".join(tokens)) for doc_id, tokens in rows], DOCS_SCHEMA
    )
    assert rows_of(jaccard_join(docs_df, 1, 85)) == [
        (1, 20, 1, 1),
        (2, 17, 1, 1),
        (3, 16, 3, 0),
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicate_components(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_COMPONENTS, sample_dir)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=14),
    st.integers(1, 100),
)
def test_trie_search_matches_brute_force(sets, percent):
    arrays = [np.array(sorted(token_set)) for token_set in sets]
    sizes = np.array(list(map(len, sets)))
    midpoint = len(sets) // 2
    matches = SetTrie(arrays[:midpoint], sizes[:midpoint]).matches(
        arrays[midpoint:], sizes[midpoint:], percent
    )
    assert sorted(
        (indexed_id, probe_id)
        for indexed_id, probe_ids in matches
        for probe_id in probe_ids
    ) == [
        (indexed_id, probe_id)
        for indexed_id, x in enumerate(sets[:midpoint])
        for probe_id, y in enumerate(sets[midpoint:])
        if len(y) >= len(x) and 100 * len(x & y) >= percent * len(x | y)
    ]
