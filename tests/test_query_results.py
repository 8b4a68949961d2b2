"""Validate each query against its reference SQL on sample and edge-case tables."""

import json
from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.results import (
    assert_matches_sql,
    assert_rows_equal,
    rows_of,
    run_sql,
    get_reference_sql,
)
from topicloom.cli import named_queries
from topicloom.functions.lists import FLAT_STRIP_CHARS, FLAT_PLACEHOLDER
from topicloom.queries import (
    classifying,
    classifying_sql,
    matching,
    matching_sql,
    staging,
    staging_sql,
    tagging,
    tagging_sql,
    vault,
    vault_sql,
)
from topicloom.schemas import LIST_TYPES, TITLE, VARIANTS
from topicloom.sources.vault import LINK_ID

READABLE_LISTS_FILTER = "unreadable_lists = 0"
SQL_REFERENCE_CASES = [
    pytest.param(query, sql, id=name)
    for name, query in named_queries().items()
    if (sql := get_reference_sql(query))
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since small queries spend most of their time waiting."""

    def compare(query, sql, data_dir):
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    selected_items = [
        item
        for item in request.session.items
        if item.function is test_result_equals_its_sql
    ]
    executor, futures = ThreadPoolExecutor(4), {}
    for item in selected_items:
        params = item.callspec.params
        data_dir = request.getfixturevalue(params["tables"])
        futures[params["query"], params["sql"], params["tables"]] = executor.submit(
            compare, params["query"], params["sql"], data_dir
        )
    yield futures
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), SQL_REFERENCE_CASES)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_result_equals_its_sql(comparisons, query, sql, tables):
    comparisons[query, sql, tables].result()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (vault.load_vault_scored, vault_sql.SCORED_LINK_VALUES),
        (vault.load_vault_general, vault_sql.GENERAL_LINK_VALUES),
    ],
    ids=["scored", "general"],
)
def test_loaded_links_have_staged_values_unique_keys_and_same_audit_fields(
    spark, data_dir, query, sql
):
    links = query(spark, data_dir).toArrow()
    expected = run_sql(sql, data_dir)
    assert_rows_equal(rows_of(links, *expected.column_names), rows_of(expected))
    keys = {
        key
        for row in rows_of(links, LINK_ID, "hub_content_id", "hub_classification_id")
        for key in row
    }
    assert None not in keys and len(keys) == 3 * len(links)
    (audit_fields,) = set(rows_of(links, "created_at", "created_by"))
    assert None not in audit_fields


def test_job_runs_have_expected_counts_and_unique_keys(spark, data_dir):
    jobs = vault.record_job_runs(spark, data_dir).toArrow()
    expected = run_sql(vault_sql.JOB_RUN_COUNTS, data_dir)
    assert_rows_equal(rows_of(jobs, *expected.column_names), rows_of(expected))
    assert len(jobs["hub_job_id"].drop_null().unique()) == len(jobs)


def test_flat_staging_has_expected_labels_and_scores_per_variant(spark, data_dir):
    flat_table = classifying.classify_entries_default_flat(spark, data_dir).toArrow()
    expected_labels = run_sql(classifying_sql.DEFAULT_MODEL_FLAT_LABELS, data_dir)
    assert_rows_equal(
        rows_of(flat_table, *expected_labels.column_names), rows_of(expected_labels)
    )
    typed_table = run_sql(classifying_sql.CLASSIFY_ENTRIES_SENTENCE_MODEL, data_dir)
    for actual, expected in zip(
        flat_table.sort_by("entry_id").to_pylist(),
        typed_table.sort_by("entry_id").to_pylist(),
    ):
        for variant in VARIANTS:
            if variant is TITLE or expected["feed_content"]:
                assert json.loads(f"[{actual[variant.scores]}]") == pytest.approx(
                    expected[variant.scores], abs=1e-12
                )
            else:
                assert actual[variant.scores] == FLAT_PLACEHOLDER


def test_json_encoded_lists_decode_to_typed_lists(spark, data_dir):
    encoded_rows = rows_of(
        staging.encode_json(spark, data_dir).filter(READABLE_LISTS_FILTER), *LIST_TYPES
    )
    typed_table = run_sql(
        f"FROM ({staging_sql.MIGRATE_STAGING_TO_TYPED_LISTS}) WHERE {READABLE_LISTS_FILTER}",
        data_dir,
    )
    assert_rows_equal(
        [tuple(text and json.loads(text) for text in row) for row in encoded_rows],
        rows_of(typed_table, *LIST_TYPES),
    )


@pytest.mark.parametrize("query", [staging.encode_json, staging.encode_flat])
def test_encoding_preserves_and_counts_malformed_lists(spark, data_dir, query):
    encoded_table = query(spark, data_dir).toArrow()
    staging_table = run_sql("FROM scored_staging", data_dir)
    typed_table = run_sql(staging_sql.MIGRATE_STAGING_TO_TYPED_LISTS, data_dir)
    assert rows_of(encoded_table, "feed_title", "unreadable_lists") == rows_of(
        typed_table, "feed_title", "unreadable_lists"
    )
    for column_name in LIST_TYPES:
        before, after = (
            [
                text
                for (text,) in rows_of(table, column_name)
                if text is None or (text[:1] == "[" and "]" not in text)
            ]
            for table in (staging_table, encoded_table)
        )
        assert after == before


def test_flat_encoding_strips_only_quotes_and_brackets(spark, data_dir):
    valid_table = run_sql(
        f"FROM ({staging_sql.MIGRATE_STAGING_TO_TYPED_LISTS}) WHERE {READABLE_LISTS_FILTER}",
        data_dir,
    )
    typed_rows = rows_of(valid_table, TITLE.labels, TITLE.scores)
    translation_table = str.maketrans("", "", FLAT_STRIP_CHARS)
    flat_rows = rows_of(
        staging.encode_flat(spark, data_dir).filter(READABLE_LISTS_FILTER),
        TITLE.labels,
        TITLE.scores,
    )
    assert_rows_equal(
        [
            (labels, None if scores is None else json.loads(f"[{scores}]"))
            for labels, scores in flat_rows
        ],
        [
            (
                (
                    None
                    if labels is None
                    else ", ".join(labels).translate(translation_table)
                ),
                scores,
            )
            for labels, scores in typed_rows
        ],
    )


def test_approx_matches_have_high_precision_recall_and_exact_scores(spark, data_dir):
    actual = rows_of(matching.approx_match_topics(spark, data_dir))
    exact_pairs = set(
        rows_of(run_sql(matching_sql.MATCH_TOPICS, data_dir), "vector_id", "label")
    )
    approx_pairs = {row[:2] for row in actual}
    assert len(approx_pairs) == len(actual)
    assert len(approx_pairs & exact_pairs) >= 0.95 * max(
        len(exact_pairs), len(approx_pairs)
    )
    exact_scores = {
        row[:3]: row[3]
        for row in rows_of(run_sql(matching_sql.WIDE_BAND_SCORES, data_dir))
    }
    assert_rows_equal(actual, [(*row[:3], exact_scores[row[:3]]) for row in actual])


def test_approx_score_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    scores_by_group = {
        row[:2]: row[2]
        for row in rows_of(run_sql(staging_sql.SORTED_BEST_SCORES, data_dir))
    }
    actual = rows_of(staging.approx_score_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == list(scores_by_group)
    for model, content_type, count, *quantiles in actual:
        scores = scores_by_group[model, content_type]
        assert count == len(scores) and quantiles == sorted(quantiles)
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            ranks = range(
                bisect_left(scores, value) + 1, bisect_right(scores, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_approx_distinct_title_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = rows_of(staging.approx_distinct_titles_per_label(spark, data_dir))
    expected = rows_of(run_sql(staging_sql.DISTINCT_TITLES_PER_LABEL, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=0.05
    )


def test_approx_frequent_free_topics_satisfy_error_bounds(spark, data_dir):
    approx_counts = dict(rows_of(tagging.approx_frequent_free_topics(spark, data_dir)))
    exact_counts = rows_of(run_sql(tagging_sql.FREE_TOPIC_COUNTS, data_dir))
    assert approx_counts.keys() <= {topic for topic, _, _ in exact_counts}
    for topic, count, total in exact_counts:
        if topic in approx_counts:
            assert (
                count >= 0.004 * total
                and abs(approx_counts[topic] - count) <= 0.001 * total
            )
        else:
            assert count < 0.005 * total
