"""Small synthetic corpora with exact duplicates, near-duplicates and edge cases."""

import random

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "One",
    "Ünï cödé \U0001f643 文字",
    "a\x00b",
    "\n\n",
    "x y",
    "x  Y\r\n",
]
INTERNAL_COLUMN_NAMES = (
    "id",
    "row",
    "count",
    "key",
    "group",
    "size",
    "removed",
    "rare",
    "pool",
    "lot",
    "a.b",
)


def random_text(rng: random.Random, words: int) -> str:
    syllables = "ka lo mi nu pe ra si tu vo we an el ir om us".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random words replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def documents(spark, texts, partitions=3):
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA).repartition(
        partitions
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in INTERNAL_COLUMN_NAMES)
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using naive label propagation."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
