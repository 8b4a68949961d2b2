"""Test the Merkle manifest against a pure-Python reference implementation."""

import random
from hashlib import sha256
from itertools import groupby

import pytest

from tests.doubles import fail_first_task_attempts
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.results import assert_rows_equal, rows_of
from topicloom.llm.manifest import (
    Manifest,
    build_manifest,
    root_from_proof,
    sibling_digests,
)
from topicloom.llm.queries import manifest_audit

ROWS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(nodes, fan_out):
    """Return the Merkle root and each node's inclusion proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, pos in zip(proofs, positions):
            group, offset = groups[pos // fan_out], pos % fan_out
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [digest(*group) for group in groups], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], proofs


def reference_proofs(rows, fan_out=16):
    """Yield the expected ID, leaf digest, subroot, root and inclusion proof for each row."""

    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_of(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        tree(list(map(leaf_of, source_rows)), fan_out) for source_rows in source_groups
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fan_out)
    for source_rows, (subroot, proofs), subroot_proof in zip(
        source_groups, subtrees, subroot_proofs
    ):
        for row, proof in zip(source_rows, proofs):
            yield row[0], leaf_of(row), subroot, root, proof + subroot_proof


def make_corpus(sizes):
    rng = random.Random(len(sizes))
    sources = [None, "", "Z", "a", "\uffff", "\U0001f643", *map(str, range(len(sizes)))]
    doc_ids = iter(rng.sample(range(-50, 100_000), sum(sizes)))
    return [
        (
            next(doc_ids),
            source,
            rng.choice(["en", "-", None]),
            rng.choice([0, -7, None]),
            rng.choice(EDGE_CASE_TEXTS),
        )
        for source, size in zip(sources, sizes)
        for _ in range(size)
    ]


@pytest.mark.parametrize(
    "sizes, fan_out",
    [
        ([1], 16),
        ([1, 1], 16),
        ([17], 16),
        ([3, 1, 16, 17, 257, 256, *[2] * 27], 16),
        ([2_100, 1, 5, 8, 9], 2),
    ],
    ids=[
        "one leaf",
        "two lone leaves",
        "one source",
        "many sources",
        "deep and skewed",
    ],
)
def test_digests_and_proofs_match_reference_tree(spark, no_broadcasts, sizes, fan_out):
    rows = make_corpus(sizes)
    if len(sizes) > 2:
        long_row = (7, "a", "en", 1, random_text(random.Random(0), 200_000))
        rows += [
            rows[0],
            (*rows[1][:4], "a rival"),
            (None, *rows[2][1:]),
            (None,) * 5,
            long_row,
        ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, ROWS)).selectExpr(
        "*", "1 AS digest", "2 AS before"
    )
    proofs_df = build_manifest(docs_df, fan_out=fan_out).proofs()
    result_df = proofs_df.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sibling_digests("proof"),
        root_from_proof("leaf", "proof"),
    )
    expected = [
        (*row, "".join(map("".join, proof)), row[-1])
        for *row, proof in reference_proofs(rows, fan_out)
    ]
    assert_rows_equal(rows_of(result_df), expected)


def test_proof_join_count_is_logarithmic_in_tree_depth(spark, plans):
    manifest = build_manifest(
        spark.createDataFrame(make_corpus([256]), ROWS), fan_out=2
    )
    plans.clear()
    assert rows_of(manifest.proofs().selectExpr("size(proof)").distinct()) == [(8,)]
    assert len(plans) == 1 + 3


def test_stored_manifest_verifies_only_unchanged_rows(spark, folder):
    rows = [
        *make_corpus([40, 1]),
        (-99, "a", "en", 1, "one"),
        (-99, "b", "en", 1, "rival"),
        (None, "a", None, None, None),
    ]
    manifest = build_manifest(
        fail_first_task_attempts(spark.createDataFrame(rows, ROWS))
    )
    # Tamper with rows: change each field in turn, shift a character across a field boundary, and use an unknown ID.
    changes = [(1, "x"), (2, "x"), (3, 1), (4, "x")]
    tampered_rows = [
        (*row[:i], value, *row[i + 1 :]) for row, (i, value) in zip(rows, changes)
    ]
    tampered_rows += [(-99, "ae", "n", 1, "one"), (-98, "a", "en", 1, "one")]
    result = Manifest(folder.store(manifest.nodes)).verify(
        spark.createDataFrame([*tampered_rows, *rows[4:], rows[4]], ROWS)
    )
    expected = [
        *((row[0], False) for row in tampered_rows),
        *((row[0], True) for row in [*rows[4:], rows[4]]),
    ]
    assert_rows_equal(
        rows_of(result := result.toArrow(), "doc_id", "verified"), expected
    )
    assert [
        doc_id
        for doc_id, root in rows_of(result, "doc_id", "folded_root")
        if root is None
    ] == [-98]


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    empty_df = spark.createDataFrame([], ROWS)
    manifest = build_manifest(empty_df)
    assert manifest.root is None and manifest_audit(empty_df, empty_df).collect() == []
    assert rows_of(
        manifest.verify(spark.createDataFrame(make_corpus([1]), ROWS)), "verified"
    ) == [(False,)]
