"""Small input tables made up mostly of edge cases: nulls, ties, duplicates, hot keys and boundary values.

All values are synthetic, including the deliberately malformed lists.
"""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from topicloom import schemas

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
    schemas.COMPLETIONS.columns["token_usage"]: pa.struct(
        {"prompt_tokens": pa.int32(), "completion_tokens": pa.int32()}
    ),
}

TITLES = [
    *[None, "", " ", "\u3000\u00a0", "<b></b>"],
    *["Hot", "Hot", "Hot", "<b>Hot</b>", "hot", " Hot\n", "&lt;b&gt;Hot&lt;/b&gt;"],
    *[
        "alpha beta gamma delta",
        "a,b : c:  d",
        'Say "so" \\ {x}',
        "Émile ΟΔΟΣ 🍂",
        "\uffee last",
        "line\r\nbreak\u2028x",
    ],
]
CONTENTS = [
    *[None, "", "<p>&nbsp;</p>", "<script>alpha < beta</script>"],
    *[
        "<p>alpha</p><p> gamma gamma</p>",
        '<a href="x>y">beta &amp; delta</a> 1 < 2',
        "omega x² 42 " * 300,
        "Hot",
    ],
]
TOPICS = [
    *[
        "A:alpha",
        "B:alpha",
        "A:alpha",
        "C: beta:x",
        "gamma",
        "GAMMA",
        "delta",
        "omega",
        "A:",
        ":beta",
        "",
        None,
    ],
    *['D:it\'s [odd], "very"', "D:🍂", "D:\uffee", "E: Hot "],
]
LABEL_LISTS = [
    *[None, "", "(, )", '["", ""]', "[]", "[ ]", '[""]'],
    *[
        '["a"]',
        '["a", "b"]',
        '["a", "b"]',
        '["b","a","a"]',
        '["", "c", "a"]',
        '[ "x, y" , "\\u00e9\\"\\ud83c\\udf42" ]\n',
    ],
    *["a", "a, b", "a,b, , c", ' ["a"]', '{"a": 1}', "null", '["\uffee", "🍂"]'],
    *[
        '["a"',
        '["a", 1]',
        '["a", null]',
        "['a']",
        '["a"] x',
        '["a"]["b"]',
        '[["a"], {"b": []}]',
        '["a\tb"]',
    ],
]
SCORE_LISTS = [
    *[
        None,
        "",
        "(, )",
        '["", ""]',
        "[]",
        "[0.5]",
        "[0.9, 0.8]",
        "[1,-2.5e-3,0]",
        "0.5",
        "0.25, 1E2",
    ],
    *[
        "[0.5",
        '[0.5, "0.4", 0.3]',
        "[null, 0.1]",
        "[[0.5], 0.2]",
        "[01]",
        "0.5,0.4",
        "+1",
        ".5",
        "0.5, x",
        "[0.5]]",
    ],
]
ANSWERS = [
    *[None, [], [None], [""], [" , ,"], [None, "second"]],
    *[
        ["\n\nAlpha, news, NEWS,"],
        [":news:, :sport, alpha\r\n", "other\n"],
        ["sport, rules"],
        ["rules, referee"],
    ],
    *[
        ["island, reef"],
        ["alone"],
        ["Beta, hot, news"],
        ["ΟΔΟΣ,\u00a0🍂, news, \uffee"],
    ],
]
MODELS = ["m", "m", "m", "n", "n", "Random Vectors", "", "M", "m ", None]
INSTANTS = [
    boundary + timedelta(microseconds=offset)
    for boundary in (
        datetime(2024, month, day, tzinfo=UTC)
        for month, day in ((3, 4), (3, 10), (3, 11), (4, 1), (6, 1))
    )
    for offset in (-1, 0, 1)
]
DAYS = [
    date(2024, 1, 31),
    date(2024, 2, 1),
    date(2024, 2, 29),
    date(2024, 5, 31),
    date(2024, 6, 1),
]


def arrow_table(table: schemas.Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)

    def write_table(table, num_rows, **column_specs):
        make_key = (
            (lambda i: i)
            if table.columns.get(table.key) == "bigint"
            else (lambda i: f"k{i * 37 % 1009}")
        )
        rows = [
            {table.key: make_key(i)}
            | {
                name: spec(i) if callable(spec) else rng.choice(spec)
                for name, spec in column_specs.items()
            }
            for i in range(num_rows)
        ]
        rows += [] if table.key else rng.choices(rows, k=num_rows // 4)
        rng.shuffle(rows)
        pq.write_table(arrow_table(table, rows), output_dir / f"{table.name}.parquet")

    def add_noise(vector, spread):
        return [x + rng.randint(-spread, spread) / 64 for x in vector]

    bases = [add_noise([0.0] * 64, 16) for _ in range(6)]
    valid_vectors = [
        *bases,
        *(add_noise(base, 5) for base in bases),
        [2 * x for x in bases[0]],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        [0.0] * 64,
        *(
            [invalid_value] + [1.0] * 63
            for invalid_value in (None, math.nan, -math.inf)
        ),
    ]
    vectors = [
        *valid_vectors,
        *(add_noise(base, 30) for base in bases * 4),
        [-x for x in bases[1]],
        *invalid_vectors,
    ]
    content_types = [variant.content_type for variant in schemas.VARIANTS] * 2 + [
        "other"
    ]
    entry_ids = [7] * 20 + list(range(64))
    keys = ["k0"] * 6 + [f"k{i * 37 % 1009}" for i in range(90)]
    audit_columns = {
        "created_at": INSTANTS,
        "created_by": ["a", "b"],
        "provenance": ["taxonomy"] * 3 + ["general", "other"],
    }
    tags = [
        None,
        [],
        [None],
        [""],
        ["alpha"],
        ["gamma", "alpha", "alpha"],
        ["unknown", None, " beta"],
        ["", "delta"],
    ]
    non_null_label_lists = [text for text in LABEL_LISTS if text is not None]

    write_table(
        schemas.ENTRIES,
        60,
        feed_id=[None, 1, 1, 2, 3],
        title=TITLES,
        content=CONTENTS,
        tags=tags,
        created_at=[None, *INSTANTS],
    )
    write_table(
        schemas.TOPICS,
        40,
        topic=TOPICS,
        added_at=[None, *INSTANTS],
        topic_emb=valid_vectors * 3 + invalid_vectors,
    )
    write_table(
        schemas.ENTRY_VECTORS,
        250,
        entry_id=entry_ids,
        content_type=content_types,
        embedding=vectors,
        embedded_at=INSTANTS,
    )
    write_table(
        schemas.COMPLETIONS,
        120,
        completion_id=lambda i: i,
        entry_id=entry_ids,
        requested_at=INSTANTS,
        status=["ok", "ok", "OK", "error"],
        choices=ANSWERS,
        token_usage=[
            None,
            {"prompt_tokens": 2**31 - 1},
            {"prompt_tokens": 3, "completion_tokens": 5},
        ],
    )
    write_table(
        schemas.SCORED_ROWS,
        200,
        feed_title=TITLES,
        model_name=MODELS,
        feed_content=[None, "", "C", "C", "Hot"],
        feed_title_and_content=[None] + ["T.C"] * 9,
        **{variant.labels: LABEL_LISTS for variant in schemas.VARIANTS},
        **{variant.scores: SCORE_LISTS for variant in schemas.VARIANTS},
        created_at=DAYS,
    )
    write_table(
        schemas.GENERAL_ROWS,
        24,
        feed_title=TITLES,
        model_name=MODELS,
        related_topic_with_title=[*LABEL_LISTS, ":a:, :b,\u00a0,"],
        created_at=DAYS,
    )
    write_table(
        schemas.ALGORITHMS,
        4,
        algorithm_id=["m", "n", "Random Vectors", ""].__getitem__,
        algorithm_name=["", "old"],
    )
    write_table(
        schemas.ALGORITHM_CALLS,
        30,
        algorithm_id=MODELS,
        algorithm_name=[None, "", "old", "new"],
        called_at=INSTANTS[:3],
    )
    write_table(
        schemas.LINKS,
        80,
        hub_content_id=keys,
        hub_classification_id=keys,
        **audit_columns,
    )
    write_table(
        schemas.CONTENTS,
        120,
        hub_content_id=keys,
        content=["", "Hot", "Hot", "C"],
        content_type=content_types[:2],
        **audit_columns,
    )
    write_table(
        schemas.CLASSIFICATIONS,
        120,
        hub_classification_id=keys,
        classification=non_null_label_lists,
        **audit_columns,
    )
    write_table(
        schemas.LINK_ALGORITHMS,
        120,
        link_content_classification_id=keys,
        algorithm=MODELS[:-1],
        scores=SCORE_LISTS,
        **audit_columns,
    )
