"""Test temperature-based mixing: the exponent meets its targets and the sampled documents meet the token quotas."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.results import rows_of
from topicloom.llm.mixing import MixTarget, mix_sources, solve_exponent

SIZES = np.array([10, 300, 9_000])
COUNTS = np.array([3, 1, 1])
SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def expected_weights(exponent):
    powers = np.repeat(SIZES, COUNTS) ** exponent
    return powers / powers.sum()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    sources = rng.choices(
        ["web", "books", "code", None, ""], [70, 15, 8, 5, 2], k=1_500
    )
    return [
        (doc_id, "word " * rng.randint(1, 30), source)
        for doc_id, source in enumerate(sources)
    ]


def test_exponent_meets_target_entropy():
    weights = expected_weights(
        solve_exponent(SIZES, COUNTS, 1_000, MixTarget(entropy=0.8, max_epochs=1_000))
    )
    assert -(weights @ np.log(weights)) / np.log(5) == pytest.approx(0.8)
    assert solve_exponent(SIZES, COUNTS, 1_000, MixTarget(entropy=0.01)) == 1


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = expected_weights(
        solve_exponent(SIZES, COUNTS, 9_000, MixTarget(entropy=1, max_epochs=3))
    )
    assert 9_000 * weights[0] / 10 == pytest.approx(3)
    with pytest.raises(ValueError, match="repeat the corpus"):
        solve_exponent(SIZES, COUNTS, 30_000, MixTarget(max_epochs=3))


def test_each_source_fills_its_quota_with_whole_epochs_first(spark, rows):
    edge_cases = [
        (None, "no id", "web"),
        (5_000, None, "web"),
        (5_001, " ", "silent"),
        *rows[:20],
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame([*rows, *edge_cases], SOURCE_DOCS_SCHEMA)
    ).selectExpr("*", "'old' AS epoch")
    mixture = mix_sources(docs_df, MixTarget(entropy=0.9, max_epochs=6), block_docs=16)
    assert mixture.documents.columns == [
        *docs_df.columns[:-1],
        "n_tokens",
        "epoch",
        "position",
    ]
    sampled_rows = mixture.documents.orderBy("position").collect()
    sources = mixture.sources.collect()
    assert 0 < mixture.exponent < 1 and sum(
        source.weight for source in sources
    ) == pytest.approx(1)
    assert {source.source for source in sources} == {"web", "books", "code", None, ""}
    for source, total_tokens, _, quota, epochs in sources:
        source_sample, source_rows = [
            row for row in sampled_rows if row.source == source
        ], [row for row in rows if row[2] == source]
        token_counts, sample_counts = np.array(
            [row.n_tokens for row in source_sample]
        ), Counter(row.doc_id for row in source_sample)
        assert (
            total_tokens == sum(len(text.split()) for _, text, _ in source_rows)
            and abs(token_counts.sum() - quota) <= 15
        )
        assert {sample_counts[doc_id] for doc_id, _, _ in source_rows} <= {
            int(epochs),
            int(epochs) + 1,
        }
        assert [row.position for row in source_sample] == pytest.approx(
            (token_counts.cumsum() - token_counts / 2) / quota
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark, rows):
    docs_df = spark.createDataFrame(rows, SOURCE_DOCS_SCHEMA)
    samples = [
        rows_of(
            mix_sources(docs_df.repartition(num_partitions), seed=seed).documents,
            "doc_id",
            "epoch",
            "position",
        )
        for num_partitions, seed in ((1, 0), (7, 0), (7, 1))
    ]
    assert samples[0] == samples[1] != samples[2]


def test_sampling_matches_sequential_scan_of_permuted_blocks(spark, rows):
    tied_source_rows = [(8_000 + i, "word " * 9, f"twin {i % 2}") for i in range(40)]
    docs_df = spark.createDataFrame(
        [*rows, *tied_source_rows, (9_000, "word " * 200_000, "one long text")],
        SOURCE_DOCS_SCHEMA,
    )
    mixture = mix_sources(docs_df, MixTarget(max_epochs=3), block_docs=16)
    expected = []
    candidates_df = docs_df.selectExpr(
        "*",
        "explode(sequence(0, 3)) AS epoch",
        f"pmod(xxhash64(doc_id, 0), {docs_df.count() // 16 + 1}) AS block",
    )
    sort_keys = (
        "xxhash64(ifnull('=' || source, ''), epoch, block, 0)",
        "xxhash64(epoch, doc_id, 0)",
    )
    quotas = dict(rows_of(mixture.sources, "source", "quota"))
    text_by_id = dict(rows_of(docs_df, "doc_id", "text"))
    cumulative_tokens = Counter()
    for source, epoch, _, _, doc_id in rows_of(
        candidates_df.selectExpr("source", "epoch", *sort_keys, "doc_id")
    ):
        if (
            cumulative_tokens[source] + len(text_by_id[doc_id].split()) / 2
            <= quotas[source]
        ):
            expected.append((doc_id, epoch))
        cumulative_tokens[source] += len(text_by_id[doc_id].split())
    assert (
        rows_of(mixture.documents, "doc_id", "epoch") == sorted(expected)
        and quotas["twin 0"] == quotas["twin 1"]
    )
