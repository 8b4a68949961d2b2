"""DuckDB reference queries that compute the expected results of ``staging``."""

from topicloom.queries.shared_sql import (
    CLEANED_ENTRIES_CTE,
    FACTS_CTE,
    is_json_array_sql,
    parse_json_array_sql,
    parse_labels_sql,
    lower_sql,
    pieces,
    strip_sql,
)
from topicloom.schemas import LIST_TYPES, VARIANTS

_PARSED_LABELS_CTE = f"""listed AS (
    SELECT *, {parse_labels_sql('related_topic_with_title')} AS title_labels,
           {parse_labels_sql('related_topic_with_content')} AS content_labels,
           {parse_labels_sql('related_topic_with_title_and_content')} AS combined_labels
    FROM scored_staging
)"""
_JACCARD_EXPR = "len(list_intersect(a, b)) / len(list_distinct(a || b))"


def _length(text: str) -> str:
    return f"CASE WHEN {is_json_array_sql(text)} THEN json_array_length({text}) END"


def _parse_typed_list_sql(column: str) -> str:
    if LIST_TYPES[column] == "array<string>":
        json_expr = parse_json_array_sql(column)
        flat_expr = f"string_split({column}, ', ')"
    else:
        number_pattern = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
        json_expr = parse_json_array_sql(column, "DOUBLE")
        flat_expr = f"if(regexp_full_match({column}, '{number_pattern}(, {number_pattern})*'), string_split({column}, ', ')::DOUBLE[], NULL)"
    return f"""CASE WHEN {column} IN ('', '(, )', '["", ""]') THEN []
                    WHEN starts_with({column}, '[') THEN {json_expr} ELSE {flat_expr} END"""


_HAS_NON_JSON_LIST = " OR ".join(
    f"({column} IS NOT NULL AND NOT {is_json_array_sql(column)})"
    for column in LIST_TYPES
)
_HAS_LENGTH_MISMATCH = " OR ".join(
    f"{_length(labels)} != {_length(scores)}" for _, labels, scores in VARIANTS
)

CREATE_STAGING = """
SELECT 'scored_staging' AS table_name, count(*) AS row_count FROM scored_staging
UNION ALL SELECT 'general_staging', count(*) FROM general_staging
"""

VALIDATE_SCORED_STAGING = f"""
WITH judged AS (
    SELECT model_name, list_distinct([
        if(list_count([feed_title, model_name, feed_content, feed_title_and_content, {', '.join(LIST_TYPES)}]) < 10,
           'null_field', NULL),
        if(model_name IS NOT NULL AND model_name NOT IN (SELECT algorithm_id FROM algorithms),
           'unregistered_model', NULL),
        if({_HAS_NON_JSON_LIST}, 'not_json', NULL),
        if({_HAS_LENGTH_MISMATCH}, 'length_mismatch', NULL)
    ]) AS problems FROM scored_staging
)
SELECT *, count(*) AS staged_rows
FROM (SELECT model_name, unnest(if(problems = [], ['none'], problems)) AS problem FROM judged) GROUP BY ALL
"""

_TYPED_LIST_COLUMNS = ", ".join(
    f"{_parse_typed_list_sql(column)} AS {column}" for column in LIST_TYPES
)
_UNPARSEABLE_LIST_COUNT = " + ".join(
    f"({column} IS NOT NULL AND {_parse_typed_list_sql(column)} IS NULL)::INT"
    for column in LIST_TYPES
)

MIGRATE_STAGING_TO_TYPED_LISTS = f"""
SELECT * REPLACE ({_TYPED_LIST_COLUMNS}), {_UNPARSEABLE_LIST_COUNT} AS unreadable_lists FROM scored_staging
"""

UNPIVOT_PREDICTIONS = f"WITH scored AS (FROM scored_staging), general AS (FROM general_staging), {FACTS_CTE} FROM facts"

NORMALIZE_GENERAL_STAGING = f"""
SELECT feed_title, model_name, created_at,
       CASE WHEN text IS NULL THEN 'missing' WHEN NOT starts_with(text, '[') THEN 'comma'
            WHEN {parse_json_array_sql('text')} IS NULL THEN 'unreadable' ELSE 'json' END AS source_format,
       if(starts_with(text, '['), {parse_json_array_sql('text')}, {pieces('text')}) AS free_topics
FROM (SELECT *, related_topic_with_title AS text FROM general_staging)
"""

COMPACT_STAGING_RERUNS = """
SELECT DISTINCT *, count(*) OVER result AS group_rows, min(created_at) OVER result AS first_day
FROM scored_staging WINDOW result AS (PARTITION BY feed_title, feed_content, model_name)
QUALIFY created_at = max(created_at) OVER result
"""

MODEL_AGREEMENT = f"""
WITH {_PARSED_LABELS_CTE}, label_sets AS (
    SELECT feed_title, model_name, list_sort(list_distinct(flatten(list(title_labels)))) AS labels
    FROM listed WHERE title_labels != [] GROUP BY ALL
), pairs AS (
    SELECT x.model_name AS model_a, y.model_name AS model_b, x.labels AS a, y.labels AS b
    FROM label_sets x JOIN label_sets y USING (feed_title) WHERE x.model_name < y.model_name
)
SELECT model_a, model_b, count(*) AS shared_titles, count(*) FILTER (a = b) AS equal_titles,
       avg({_JACCARD_EXPR}) AS mean_jaccard
FROM pairs GROUP BY ALL
"""

VARIANT_AGREEMENT = f"""
WITH {_PARSED_LABELS_CTE}, pairs (model_name, type_a, type_b, a, b) AS (
    SELECT model_name, 'feed_content', 'feed_title', content_labels, title_labels FROM listed
    UNION ALL SELECT model_name, 'feed_content', 'feed_title_and_content', content_labels, combined_labels FROM listed
    UNION ALL SELECT model_name, 'feed_title', 'feed_title_and_content', title_labels, combined_labels FROM listed
)
SELECT model_name, type_a, type_b, count(*) AS compared_rows, count(*) FILTER (a[1] = b[1]) AS same_first,
       avg({_JACCARD_EXPR}) AS mean_jaccard
FROM pairs WHERE model_name IS NOT NULL AND a != [] AND b != [] GROUP BY ALL
"""

CONSENSUS_LABELS = f"""
WITH {_PARSED_LABELS_CTE}, given AS (
    SELECT feed_title, model_name, unnest(title_labels) AS label, generate_subscripts(title_labels, 1) AS place
    FROM listed WHERE model_name IS NOT NULL
)
SELECT feed_title, label, count(DISTINCT model_name) AS votes, models, min(place)::INT AS best_position
FROM given JOIN (SELECT feed_title, count(DISTINCT model_name) AS models FROM given GROUP BY ALL) USING (feed_title)
GROUP BY ALL HAVING models >= 2 AND votes > models / 2
"""

LABEL_DRIFT = f"""
WITH {_PARSED_LABELS_CTE}, counts AS (
    SELECT model_name, date_trunc('month', created_at)::DATE AS month_start, title_labels[1] AS label, count(*) AS n
    FROM listed WHERE model_name IS NOT NULL AND title_labels != [] GROUP BY ALL
), present AS (
    SELECT *, n / sum(n) OVER (PARTITION BY model_name, month_start) AS present_share FROM counts
), past AS (
    SELECT model_name, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, label, present_share AS past_share
    FROM present
)
SELECT model_name, month_start, sum(n)::BIGINT AS staged_rows, count(n) AS distinct_labels,
       if(count(past_share) = 0, NULL, sum(abs(coalesce(present_share, 0) - coalesce(past_share, 0))) / 2) AS drift
FROM present FULL JOIN past USING (model_name, month_start, label) GROUP BY ALL HAVING count(n) > 0
"""

LABEL_COOCCURRENCE = f"""
WITH {_PARSED_LABELS_CTE}, given AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY feed_title, feed_content) AS story, label
    FROM (SELECT *, unnest(title_labels || content_labels || combined_labels) AS label FROM listed)
), counted AS (SELECT *, count(*) OVER (PARTITION BY label) AS n FROM given)
SELECT a.label AS label_a, b.label AS label_b, count(*) AS stories, a.n AS stories_a, b.n AS stories_b,
       count(*) * (SELECT count(DISTINCT story) FROM given) / (a.n * b.n) AS lift
FROM counted a JOIN counted b USING (story) WHERE a.label < b.label GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
"""

_BEST_SCORES = " UNION ALL ".join(
    f"SELECT model_name, '{content_type}' AS content_type, ({_parse_typed_list_sql(scores)})[1] AS score FROM scored_staging"
    for content_type, _, scores in VARIANTS
)

SORTED_BEST_SCORES = f"""
SELECT model_name, content_type, list(score ORDER BY score) AS scores
FROM ({_BEST_SCORES}) WHERE model_name IS NOT NULL AND score IS NOT NULL GROUP BY ALL
"""

DISTINCT_TITLES_PER_LABEL = f"""
WITH {_PARSED_LABELS_CTE}
SELECT label, period, count(DISTINCT feed_title) AS distinct_titles
FROM listed, unnest(title_labels) AS given (label), unnest([strftime(created_at, '%Y-%m'), 'all']) AS periods (period)
WHERE feed_title IS NOT NULL GROUP BY ALL
"""


def _normalize_labels_sql(labels: str) -> str:
    return f"list_filter([{lower_sql(strip_sql('name'))} FOR name IN coalesce({labels}, [])], lambda name: name != '')"


MODEL_SCORECARD = f"""
WITH {CLEANED_ENTRIES_CTE}, staged AS (
    SELECT 'taxonomy' AS provenance, feed_title, model_name, related_topic_with_title AS text, created_at
    FROM scored_staging
    UNION ALL SELECT 'general', feed_title, model_name, related_topic_with_title, created_at FROM general_staging
), titles AS (
    SELECT entry_id, tags, unnest([title, feed_title]) AS feed_title FROM cleaned
), latest AS (
    SELECT provenance, model_name, tags,
           CASE WHEN starts_with(text, '[') THEN {parse_json_array_sql('text')} ELSE {pieces('text')} END AS listed
    FROM titles JOIN staged USING (feed_title)
    WHERE feed_title != '' AND model_name IS NOT NULL AND text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry_id, provenance, model_name ORDER BY created_at DESC, text) = 1
), compared AS (
    SELECT provenance, model_name, list_distinct({_normalize_labels_sql('tags')}) AS truth, {_normalize_labels_sql('listed')} AS found
    FROM latest
)
SELECT provenance, model_name, count(*) AS entry_count, count(*) FILTER (list_contains(truth, found[1])) AS first_hits,
       avg(2 * len(list_intersect(found, truth)) / (len(list_distinct(found)) + len(truth))) AS mean_f1
FROM compared WHERE len(truth) > 0 GROUP BY ALL
"""


def _is_in_vault_sql(
    provenance: str, content_type: str, labels: str, scores: str
) -> str:
    fact_key = f"to_json(['{provenance}', {content_type}, '{content_type}', model_name, {labels}, {scores}])"
    return f"({fact_key} IN (FROM held))::INT"


ARCHIVE_LOADED_STAGING = f"""
WITH held AS (
    SELECT to_json([a.provenance, content, content_type, algorithm, classification, scores])
    FROM link_classified_content
    JOIN sat_link_algorithm a USING (link_content_classification_id)
    JOIN sat_content USING (hub_content_id)
    JOIN sat_classification USING (hub_classification_id)
), shares (provenance, staged_day, share) AS (
    SELECT 'taxonomy', created_at, ({' + '.join(_is_in_vault_sql('taxonomy', *variant) for variant in VARIANTS)}) / 3
    FROM scored_staging
    UNION ALL SELECT 'general', created_at, {_is_in_vault_sql('general', 'feed_title', 'related_topic_with_title', 'NULL')}
    FROM general_staging
)
SELECT provenance, staged_day, count(*) FILTER (share = 1) AS archived_rows,
       count(*) FILTER (share > 0 AND share < 1) AS partly_loaded_rows, count(*) FILTER (share = 0) AS unloaded_rows
FROM shares GROUP BY ALL
"""
