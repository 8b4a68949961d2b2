"""DuckDB reference SQL for the ``vault`` queries. Randomly generated keys and audit values are excluded."""

from topicloom.queries.shared_sql import (
    CLEANED_ENTRIES_CTE,
    UPSERTED_REGISTRY_CTE,
    STAGED_FACTS_CTES,
    VALID_EMBEDDINGS_CTES,
    cosine,
    is_json_array_sql,
    parse_json_array_sql,
    lower_sql,
    strip_sql,
    to_utc_sql,
)
from topicloom.schemas import SCORED_ROWS

_JOINED_VAULT_CTE = f"""combinations AS (
    SELECT link_content_classification_id AS link_id, link_sat_id, sat_content_id, sat_classification_id,
           content, content_type, classification, algorithm, scores, a.provenance, l.created_at AS loaded_at,
           greatest(l.created_at, a.created_at, c.created_at, k.created_at) AS completed_at,
           algorithm IN (SELECT algorithm_id FROM algorithms) AS registered, {parse_json_array_sql('classification')} AS labels
    FROM link_classified_content l
    JOIN sat_link_algorithm a USING (link_content_classification_id)
    JOIN sat_content c USING (hub_content_id)
    JOIN sat_classification k USING (hub_classification_id)
), elements AS (
    SELECT *, unnest(labels) AS label, generate_subscripts(labels, 1)::INT AS place
    FROM combinations WHERE provenance = 'taxonomy'
)"""

CREATE_WAREHOUSE_TABLES = """
SELECT *, if(table_name = 'algorithm', (SELECT count(*) FROM algorithms), 0) AS row_count
FROM (VALUES
    ('scored_staging', NULL), ('general_staging', NULL), ('algorithm', 'algorithm_id'),
    ('hub_content', 'hub_content_id'), ('hub_classification', 'hub_classification_id'), ('hub_job', 'hub_job_id'),
    ('sat_content_content_attribute', 'sat_content_id'),
    ('sat_classification_classification_attribute', 'sat_classification_id'),
    ('sat_job_job_detail', 'sat_job_id'),
    ('link_classified_content', 'link_content_classification_id'),
    ('link_classified_content_job', 'link_content_classification_job_id'),
    ('sat_classified_content_classified_content_algorithm', 'content_classification_link_sat_id'),
    ('sat_classified_content_classified_general_topics', 'general_content_classification_link_sat_id')
) AS installed (table_name, key_column)
"""

CREATE_VAULT = """
SELECT 'algorithm' AS table_name, count(*) AS row_count FROM algorithms
UNION ALL SELECT 'link_classified_content', count(*) FROM link_classified_content
UNION ALL SELECT 'sat_content_content_attribute', count(*) FROM sat_content
UNION ALL SELECT 'sat_classification_classification_attribute', count(*) FROM sat_classification
UNION ALL SELECT 'hub_content', count(DISTINCT hub_content_id)
FROM link_classified_content FULL JOIN sat_content USING (hub_content_id)
UNION ALL SELECT 'hub_classification', count(DISTINCT hub_classification_id)
FROM link_classified_content FULL JOIN sat_classification USING (hub_classification_id)
UNION ALL SELECT 'sat_classified_content_classified_content_algorithm', count(*)
FROM sat_link_algorithm WHERE provenance != 'general' OR scores IS NOT NULL
UNION ALL SELECT 'sat_classified_content_classified_general_topics', count(*)
FROM sat_link_algorithm WHERE provenance = 'general' AND scores IS NULL
UNION ALL SELECT unnest(['hub_job', 'sat_job_job_detail', 'link_classified_content_job']), 0
"""

UPSERT_ALGORITHMS = f"""
WITH {UPSERTED_REGISTRY_CTE}
SELECT algorithm_id, coalesce(called_name, algorithm_name) AS algorithm_name,
       CASE WHEN registry.algorithm_name IS NULL THEN 'inserted'
            WHEN called_name != registry.algorithm_name THEN 'updated' ELSE 'unchanged' END AS outcome
FROM registry
"""

SCORED_LINK_VALUES = (
    f"WITH {STAGED_FACTS_CTES} FROM facts WHERE provenance = 'taxonomy'"
)

GENERAL_LINK_VALUES = f"WITH {STAGED_FACTS_CTES} SELECT * EXCLUDE (scores) FROM facts WHERE provenance = 'general'"

LOAD_VAULT_ALL = f"""
WITH {STAGED_FACTS_CTES}, loaded AS (
    SELECT provenance, unnest([
        'hub_content', 'hub_classification', 'sat_content_content_attribute',
        'sat_classification_classification_attribute', 'link_classified_content', link_satellite
    ]) AS table_name
    FROM (VALUES
        ('taxonomy', 'sat_classified_content_classified_content_algorithm'),
        ('general', 'sat_classified_content_classified_general_topics')
    ) AS routes (provenance, link_satellite)
)
SELECT table_name, provenance, count(content) AS row_count, count(content) AS distinct_keys, 0::BIGINT AS orphan_rows
FROM loaded LEFT JOIN facts USING (provenance) GROUP BY ALL
"""

RESUME_VAULT_LOAD = f"""
WITH {STAGED_FACTS_CTES}, loads AS (
    SELECT load_id,
           (SELECT count(*) FROM scored WHERE (created_at < '2024-06-01') = (load_id = 'earlier')) AS accepted_rows,
           (SELECT count(*) FROM scored_staging WHERE (created_at < '2024-06-01') = (load_id = 'earlier')) AS all_rows
    FROM (VALUES ('earlier'), ('later')) AS ids (load_id)
)
SELECT load_id, accepted_rows, all_rows - accepted_rows AS rejected_rows,
       if(load_id = 'later', 0, 3 * accepted_rows) AS links_at_stop, 3 * accepted_rows AS links_at_end,
       18 * accepted_rows AS vault_rows
FROM loads
"""

_MISSING_VALUE_CASES = " ".join(
    f"WHEN {column} IS NULL THEN 'missing {column}'" for column in SCORED_ROWS.columns
)

RELOAD_REJECTED_ROWS = f"""
WITH {STAGED_FACTS_CTES}, respelled AS (
    SELECT *, (
        SELECT min(algorithm_id) FROM algorithms
        WHERE {lower_sql(strip_sql('algorithm_id'))} = {lower_sql(strip_sql('model_name'))} HAVING count(*) = 1
    ) AS meant FROM (FROM scored_staging EXCEPT ALL FROM scored)
)
SELECT coalesce(meant, model_name) AS model_name,
       CASE {_MISSING_VALUE_CASES} WHEN meant IS NULL THEN 'unregistered model' ELSE 'loaded' END AS outcome,
       count(*) AS staged_rows
FROM respelled GROUP BY 1, 2
"""

LOAD_VAULT_INCREMENTAL = f"""
WITH {STAGED_FACTS_CTES}, {_JOINED_VAULT_CTE}
SELECT *, count(*) AS staged_rows FROM facts f
WHERE NOT EXISTS (
    FROM combinations c
    WHERE c.provenance = f.provenance AND c.content = f.content AND c.content_type = f.content_type
      AND c.algorithm = f.algorithm AND c.classification = f.classification AND c.scores IS NOT DISTINCT FROM f.scores
) GROUP BY ALL
"""

JOB_RUN_COUNTS = f"""
WITH links AS (
    SELECT provenance, {to_utc_sql('created_at')} AS loaded_at, (
        SELECT count(DISTINCT algorithm) FROM sat_link_algorithm a JOIN algorithms ON algorithm = algorithm_id
        WHERE a.link_content_classification_id = l.link_content_classification_id
    ) AS models FROM link_classified_content l
)
SELECT provenance AS hub_job_name, loaded_at, loaded_at::DATE AS run_date_time,
       if(min(models) > 0, 'complete', 'partial') AS status, count(*) AS links, sum(models)::BIGINT AS job_links
FROM links GROUP BY provenance, loaded_at
"""

_REMAINING_ROWS_SQL = """links AS (
    FROM link_classified_content WHERE link_content_classification_id NOT IN (
        SELECT link_content_classification_id FROM sat_link_algorithm
        EXCEPT SELECT link_content_classification_id FROM models
    )
)
SELECT 'algorithms' AS table_name, algorithm_id AS row_id FROM registry
UNION ALL SELECT 'sat_link_algorithm', link_sat_id FROM models
UNION ALL SELECT 'link_classified_content', link_content_classification_id FROM links
UNION ALL SELECT 'sat_content', sat_content_id FROM sat_content WHERE hub_content_id NOT IN (
    SELECT hub_content_id FROM link_classified_content EXCEPT SELECT hub_content_id FROM links
)
UNION ALL SELECT 'sat_classification', sat_classification_id FROM sat_classification
WHERE hub_classification_id NOT IN (
    SELECT hub_classification_id FROM link_classified_content EXCEPT SELECT hub_classification_id FROM links
)"""

RETIRE_ALGORITHM = f"""
WITH registry AS (FROM algorithms WHERE algorithm_id != 'Random Vectors'),
models AS (FROM sat_link_algorithm WHERE algorithm != 'Random Vectors'), {_REMAINING_ROWS_SQL}
"""

PRUNE_REPEATED_LINKS = f"""
WITH {_JOINED_VAULT_CTE}, repeats AS (
    FROM (FROM combinations QUALIFY count(*) OVER (PARTITION BY link_id) = 1)
    QUALIFY row_number() OVER (
        PARTITION BY provenance, content, content_type, algorithm, classification, scores ORDER BY loaded_at, link_id
    ) > 1
), registry AS (FROM algorithms), models AS (FROM sat_link_algorithm ANTI JOIN repeats USING (link_sat_id)),
{_REMAINING_ROWS_SQL}
"""

CONSOLIDATE_VAULT_CONTENTS = """
WITH current_rows AS (
    FROM sat_content
    QUALIFY row_number() OVER (PARTITION BY hub_content_id ORDER BY created_at DESC, sat_content_id DESC) = 1
), hubs AS (
    SELECT hub_content_id, count(*) OVER (PARTITION BY content, content_type) AS group_hubs,
           first_value(hub_content_id)
               OVER (PARTITION BY content, content_type ORDER BY created_at, hub_content_id) AS survivor
    FROM current_rows
)
SELECT link_content_classification_id, l.hub_content_id AS old_hub_content_id,
       coalesce(survivor, l.hub_content_id) AS hub_content_id, coalesce(group_hubs, 1) AS group_hubs
FROM link_classified_content l LEFT JOIN hubs USING (hub_content_id)
"""

TAXONOMY_TOPICS_VIEW = f"""
WITH {_JOINED_VAULT_CTE}
SELECT content, content_type, algorithm AS algorithm_id,
       string_agg(label, ', ' ORDER BY link_id, link_sat_id, sat_content_id, sat_classification_id, place)
           AS classification
FROM elements WHERE registered GROUP BY content, content_type, algorithm
"""

VAULT_JOIN = f"""
WITH {_JOINED_VAULT_CTE}
SELECT link_id AS link_content_classification_id, provenance, content, content_type, algorithm, classification, scores,
       {to_utc_sql('loaded_at')} AS loaded_at
FROM combinations
"""

TAXONOMY_LABEL_COUNTS = f"""
WITH {_JOINED_VAULT_CTE}
SELECT content, content_type, algorithm AS algorithm_id, label, count(*) AS mentions
FROM elements WHERE registered GROUP BY ALL
"""

GENERAL_TOPICS_VIEW = f"""
WITH {_JOINED_VAULT_CTE}
SELECT content, algorithm AS algorithm_id, classification FROM combinations WHERE provenance = 'general' AND registered
"""

VAULT_LABEL_SCORES = f"""
WITH {_JOINED_VAULT_CTE}, aligned AS (
    SELECT *, CASE WHEN {is_json_array_sql('scores')} THEN json_extract(scores, '$[*]')[place] END AS stored FROM elements
)
SELECT link_sat_id, sat_content_id, sat_classification_id, place AS position, content_type, algorithm, label,
       CASE WHEN json_type(stored) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN stored::DOUBLE END AS score
FROM aligned WHERE label != ''
"""

_LINK_INTEGRITY_CHECKS = " UNION ALL ".join(
    f"""
    SELECT 'link_classified_content', link_content_classification_id, '{problem_code}' FROM link_classified_content
    WHERE {join_key} NOT IN (SELECT {join_key} FROM {satellite})
    UNION ALL SELECT '{satellite}', {primary_key}, 'orphan' FROM {satellite}
    WHERE {join_key} NOT IN (SELECT {join_key} FROM link_classified_content)
    UNION ALL SELECT '{satellite}', {primary_key}, 'multiple' FROM {satellite}
    QUALIFY count(*) OVER (PARTITION BY {join_key}) > 1"""
    for satellite, primary_key, join_key, problem_code in (
        ("sat_content", "sat_content_id", "hub_content_id", "no_content"),
        (
            "sat_classification",
            "sat_classification_id",
            "hub_classification_id",
            "no_classification",
        ),
        (
            "sat_link_algorithm",
            "link_sat_id",
            "link_content_classification_id",
            "no_algorithm",
        ),
    )
)

AUDIT_VAULT_INTEGRITY = f"""
SELECT 'sat_link_algorithm' AS table_name, link_sat_id AS row_id, 'unregistered' AS problem FROM sat_link_algorithm
WHERE algorithm NOT IN (SELECT algorithm_id FROM algorithms)
UNION ALL SELECT 'sat_link_algorithm', link_sat_id, 'no_scores' FROM sat_link_algorithm
WHERE provenance = 'taxonomy' AND scores IS NULL
UNION ALL SELECT 'sat_classification', sat_classification_id, 'not_json' FROM sat_classification
WHERE provenance = 'taxonomy' AND {parse_json_array_sql('classification')} IS NULL
UNION ALL {_LINK_INTEGRITY_CHECKS}
"""

VAULT_TOPICS_AS_OF = f"""
WITH {_JOINED_VAULT_CTE}
SELECT content, content_type, algorithm,
       last(classification ORDER BY loaded_at, link_id, sat_classification_id) AS classification,
       {to_utc_sql('max(loaded_at)')} AS loaded_at, count(DISTINCT link_id) AS links
FROM combinations WHERE {to_utc_sql('completed_at')} < '2024-04-01' GROUP BY content, content_type, algorithm
"""

CLASSIFICATION_HISTORY = f"""
WITH {_JOINED_VAULT_CTE}, per_load AS (
    SELECT content, content_type, algorithm, {to_utc_sql('loaded_at')} AS moment, min(classification) AS classification
    FROM combinations GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY content, content_type, algorithm ORDER BY moment)
            - row_number() OVER (PARTITION BY content, content_type, algorithm, classification ORDER BY moment)
            AS island
    FROM per_load
), periods AS (
    SELECT * EXCLUDE (moment), min(moment) AS valid_from, count(*) AS loads FROM numbered GROUP BY ALL
)
SELECT content, content_type, algorithm, (row_number() OVER in_order)::INT AS version, classification,
       valid_from, lead(valid_from) OVER in_order AS valid_to, loads
FROM periods WINDOW in_order AS (PARTITION BY content, content_type, algorithm ORDER BY valid_from)
"""


def _latest_rows_sql(rows: str, parent_key: str, key: str) -> str:
    return f"FROM {rows} QUALIFY row_number() OVER (PARTITION BY {parent_key} ORDER BY created_at DESC, {key} DESC) = 1"


REPAIR_VAULT = f"""
WITH readable AS (
    SELECT *, CASE WHEN provenance != 'taxonomy' THEN NULL
                   WHEN starts_with(classification, '[') THEN {parse_json_array_sql('classification')}
                   WHEN classification IN ('', '(, )') THEN [] ELSE string_split(classification, ', ') END AS decoded
    FROM sat_classification WHERE provenance != 'taxonomy' OR decoded IS NOT NULL
), fit AS (
    FROM sat_link_algorithm
    WHERE algorithm IN (SELECT algorithm_id FROM algorithms) AND (provenance != 'taxonomy' OR scores IS NOT NULL)
), whole AS (
    SELECT link_content_classification_id AS link_id, sat_content_id, sat_classification_id, link_sat_id, decoded
    FROM link_classified_content
    JOIN ({_latest_rows_sql('sat_content', 'hub_content_id', 'sat_content_id')}) USING (hub_content_id)
    JOIN ({_latest_rows_sql('readable', 'hub_classification_id', 'sat_classification_id')}) USING (hub_classification_id)
    JOIN ({_latest_rows_sql('fit', 'link_content_classification_id', 'link_sat_id')}) USING (link_content_classification_id)
)
SELECT 'sat_classification' AS table_name, sat_classification_id AS row_id, decoded AS labels FROM whole
UNION SELECT 'link_classified_content', link_id, NULL FROM whole
UNION SELECT 'sat_content', sat_content_id, NULL FROM whole
UNION SELECT 'sat_link_algorithm', link_sat_id, NULL FROM whole
"""

WITHDRAW_FEED = f"""
WITH {CLEANED_ENTRIES_CTE}, deleted AS (
    SELECT entry_id FROM entries WHERE feed_id = (
        SELECT feed_id FROM entries WHERE feed_id IS NOT NULL GROUP BY feed_id ORDER BY count(*) DESC, feed_id LIMIT 1
    )
), texts AS (
    SELECT entry_id, unnest([title, feed_title, feed_content, feed_title || '.' || feed_content]) AS text FROM cleaned
), remaining AS (SELECT text FROM texts ANTI JOIN deleted USING (entry_id)
), own AS (SELECT text FROM texts WHERE text != '' EXCEPT FROM remaining
), staged AS (
    SELECT *, EXISTS (FROM own WHERE list_contains(held, text)) AS goes FROM (
        SELECT 'scored_staging' AS name, feed_title, [feed_title, feed_content, feed_title_and_content] AS held
        FROM scored_staging UNION ALL SELECT 'general_staging', feed_title, [feed_title] FROM general_staging
    )
), withdrawn AS (
    FROM own UNION (
        SELECT unnest(held) FROM staged WHERE goes
        EXCEPT SELECT unnest(held) FROM staged WHERE NOT goes EXCEPT FROM remaining
    )
), hubs AS (SELECT hub_content_id FROM sat_content JOIN withdrawn ON content = text WHERE text != ''
), links AS (FROM link_classified_content ANTI JOIN hubs USING (hub_content_id)
), lost AS (FROM link_classified_content SEMI JOIN hubs USING (hub_content_id))
SELECT name AS table_name, feed_title AS row_id FROM staged WHERE NOT goes
UNION ALL SELECT 'entries', entry_id::VARCHAR FROM entries ANTI JOIN deleted USING (entry_id)
UNION ALL SELECT 'entry_vectors', vector_id::VARCHAR FROM entry_vectors ANTI JOIN deleted USING (entry_id)
UNION ALL SELECT 'completions', completion_id::VARCHAR FROM completions ANTI JOIN deleted USING (entry_id)
UNION ALL SELECT 'link_classified_content', link_content_classification_id FROM links
UNION ALL SELECT 'sat_content', sat_content_id FROM sat_content ANTI JOIN hubs USING (hub_content_id)
UNION ALL SELECT 'sat_link_algorithm', link_sat_id
          FROM sat_link_algorithm ANTI JOIN lost USING (link_content_classification_id)
UNION ALL SELECT 'sat_classification', sat_classification_id FROM sat_classification
          ANTI JOIN (FROM lost ANTI JOIN links USING (hub_classification_id)) USING (hub_classification_id)
"""

MERGE_SYNONYM_LABELS = f"""
WITH RECURSIVE {VALID_EMBEDDINGS_CTES}, named AS (FROM taxonomy WHERE label != ''), neighbours AS (
    SELECT a.topic_id AS source, b.topic_id AS target FROM named a, named b
    WHERE a.label = b.label OR {cosine('a.topic_vector', 'b.topic_vector')} >= 0.9
), reach (label, source) AS (
    SELECT label, topic_id FROM named UNION SELECT label, target FROM reach JOIN neighbours USING (source)
), survivors AS (
    SELECT reach.label, arg_min(named.label, source) AS survivor FROM reach JOIN named ON topic_id = source GROUP BY ALL
), results AS (
    SELECT link_sat_id, sat_classification_id, {parse_json_array_sql('classification')} AS listed,
           CASE WHEN {is_json_array_sql('scores')} THEN scores END AS numbers
    FROM link_classified_content JOIN sat_classification USING (hub_classification_id)
    JOIN sat_link_algorithm model USING (link_content_classification_id)
    WHERE model.provenance = 'taxonomy' AND listed IS NOT NULL
), firsts AS (
    SELECT link_sat_id, sat_classification_id, coalesce(survivor, label) AS merged, min(place) AS first_place
    FROM (SELECT *, unnest(listed) AS label, unnest(range(len(listed))) AS place FROM results)
    LEFT JOIN survivors USING (label) WHERE label != '' GROUP BY ALL
)
SELECT link_sat_id, sat_classification_id,
       coalesce(list(merged ORDER BY first_place) FILTER (merged IS NOT NULL), []) AS labels,
       coalesce(list(
           TRY_CAST(json_extract(numbers, '$[' || first_place || ']')::VARCHAR AS DOUBLE) ORDER BY first_place
       ) FILTER (merged IS NOT NULL), []) AS label_scores
FROM results LEFT JOIN firsts USING (link_sat_id, sat_classification_id) GROUP BY link_sat_id, sat_classification_id
"""

MAINTAIN_TAXONOMY_REPORT = f"""
WITH {_JOINED_VAULT_CTE}, mentions AS (
    SELECT *, {to_utc_sql('loaded_at')} < '2024-06-01' AS early, {to_utc_sql('loaded_at')} >= '2024-05-01' AND early AS in_may,
           algorithm != 'Random Vectors' AS active
    FROM elements WHERE registered
), rebuilds AS (
    SELECT content, content_type, algorithm AS algorithm_id, label,
           [0, count(*) FILTER (early), count(*),
            count(*) FILTER (active), count(*) FILTER (active AND NOT in_may)] AS n
    FROM mentions GROUP BY ALL
)
SELECT step::INT AS change_number, content, content_type, algorithm_id, label, n[step] old_count, n[step + 1] new_count
FROM rebuilds, range(1, 5) AS steps (step) WHERE old_count != new_count
"""

COLOCATED_VAULT_JOIN = f"""
WITH {_JOINED_VAULT_CTE}, {STAGED_FACTS_CTES}
FROM facts UNION ALL SELECT provenance, content, content_type, algorithm, classification, scores FROM combinations
"""

VAULT_LOAD_COUNTS = f"""
WITH {STAGED_FACTS_CTES}
SELECT if(provenance = 'general', 'general_staging', 'scored_staging') AS load_source, table_name, row_count
FROM ({LOAD_VAULT_ALL})
UNION ALL SELECT 'scored_staging', 'quarantine', count(*) - (SELECT count(*) FROM scored) FROM scored_staging
UNION ALL SELECT 'general_staging', 'quarantine', count(*) - (SELECT count(*) FROM general) FROM general_staging
"""
