"""Test benchmark decontamination against brute-force n-gram matching, using synthetic texts."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pytest

from tests.doubles import fail_first_task_attempts
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.results import assert_matches_sql, get_executed_plan, rows_of
from topicloom.llm import decontamination, queries, queries_sql
from topicloom.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    find_contamination,
    remove_documents,
    remove_spans,
)

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "text")
JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, 2_000], ids=["broadcast", "joined"]
)


def find_words(text):
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force(docs, items, ngram_size):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tuple(match[0] for match in find_words(text))
        for pos in range(max(len(words) - ngram_size, 0) + 1 if words else 0):
            item_ids_by_ngram.setdefault(words[pos : pos + ngram_size], set()).add(
                item_id
            )
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        word_matches = find_words(text)
        words, hit_positions, matched_item_ids = (
            tuple(match[0] for match in word_matches),
            set(),
            set(),
        )
        for length in lengths:
            for pos in range(len(words) - length + 1):
                if words[pos : pos + length] in item_ids_by_ngram:
                    hit_positions.update(range(pos, pos + length))
                    matched_item_ids |= item_ids_by_ngram[words[pos : pos + length]]
        starts, ends = (
            sorted(pos for pos in hit_positions if pos + offset not in hit_positions)
            for offset in (-1, 1)
        )
        for first, last in reversed(list(zip(starts, ends))):
            text = (
                text[: word_matches[first].start()] + text[word_matches[last].end() :]
            )
        yield doc_id, len(words), len(hit_positions), sorted(
            str(item_id) for item_id in matched_item_ids - {None}
        ), text


@JOIN_STRATEGIES
@pytest.mark.parametrize("size", [10, 3])
def test_span_detection_and_removal_match_brute_force(spark, size, limit):
    rng = random.Random(size)
    passages = [random_text(rng, rng.randint(10, 40)) for _ in range(12)]
    edge_cases = [
        (20, "x, Y"),
        (20, "Ünï CÖDé"),
        (21, None),
        (22, "?!"),
        (None, "no id"),
        *[(23, passages[2])] * 2,
    ]
    items = [
        *enumerate(passages),
        *edge_cases,
        (100, long_text := random_text(rng, 70_000)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"é {random_text(rng, 30)} {rng.choice(passages)[rng.randint(0, 60) :]}\n{random_text(rng, 5)}"
            for _ in range(60)
        ),
        passages[1].upper().replace(" ", " _\n"),
        f"{passages[10]} {passages[2]}, «own» {passages[10]}.",
        *(
            " ".join(passages[3].split()[word_slice])
            for word_slice in (slice(5), slice(5, 12))
        ),
        "NO ID; Ünï cÖdé but not ünï cödé",
        f"{random_text(rng, 60_000)} {long_text}",
    ]
    rows = [
        *enumerate(texts),
        (70, passages[4]),
        (70, passages[4]),
        (None, passages[5]),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA)
    ).selectExpr("*", "1 AS found", "2 AS n_hit")
    result_df = remove_spans(
        find_contamination(
            docs_df, spark.createDataFrame(items, ITEMS_SCHEMA), size, limit
        )
    )
    assert result_df.columns == [
        *docs_df.columns[:-1],
        "n_words",
        "n_hit",
        "item_ids",
        "spans",
    ]
    assert sorted(map(repr, rows_of(result_df, *RESULT_COLUMNS))) == sorted(
        map(repr, brute_force(rows, items, size))
    )


@JOIN_STRATEGIES
def test_hash_collisions_cause_no_false_positives_or_negatives(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(decontamination, "scramble", lambda hashes: hashes >> 62)
    rng = random.Random(1)
    items = list(enumerate(random_text(rng, 20) for _ in range(5)))
    rows = list(enumerate([random_text(rng, 50), f"a {items[3][1]} b"]))
    result_df = find_contamination(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        10,
        limit,
    )
    assert rows_of(remove_spans(result_df), *RESULT_COLUMNS) == [
        (0, 50, 0, [], rows[0][1]),
        (1, 22, 20, ["3"], "a  b"),
    ]


def test_removes_documents_by_contamination_ratio_despite_task_retries(spark):
    docs_df = fail_first_task_attempts(
        documents(spark, ["a b c d", "a b c d e f g h", "clean", None], partitions=8)
    )
    result_df = find_contamination(
        docs_df, spark.createDataFrame([("q-1", "B, c")], "item_id string, text string")
    )
    assert rows_of(remove_documents(result_df), "doc_id") == [(2,), (3,)]
    assert rows_of(remove_documents(result_df, max_share=0.25), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("items", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_benchmark_flags_nothing(spark, items):
    result_df = find_contamination(
        documents(spark, ["a b", None]), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert rows_of(remove_spans(result_df), *RESULT_COLUMNS) == [
        (0, 2, 0, [], "a b"),
        (1, 0, 0, [], None),
    ]


def test_scans_corpus_once_without_shuffle(spark):
    docs_df = spark.range(0, 100, numPartitions=64).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    plan = get_executed_plan(
        remove_documents(
            find_contamination(docs_df, spark.createDataFrame([(1, "7")], ITEMS_SCHEMA))
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.benchmark_contamination(spark, sample_dir).drop("text")
    assert_matches_sql(result_df, queries_sql.BENCHMARK_CONTAMINATION, sample_dir)
    assert 0 < result_df.filter("contaminated").count() < 100
