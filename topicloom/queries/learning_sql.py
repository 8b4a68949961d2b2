"""DuckDB reference queries for ``learning``, covering the models whose fit can be reproduced exactly."""

from topicloom.queries.shared_sql import (
    CLEANED_ENTRIES_CTE,
    LABEL_EXPR,
    SCORES_CTES,
    VALID_EMBEDDINGS_CTES,
    build_band_ctes,
    lower_sql,
)

TITLE_EXAMPLES = f"""
WITH {VALID_EMBEDDINGS_CTES}
SELECT entry_id, created_at, tags[1] AS tag, arg_max(vector, vector_id) AS vector
FROM vectors JOIN entries USING (entry_id) WHERE content_type = 'feed_title' GROUP BY ALL
"""

BEST_TOPICS = f"""
WITH {SCORES_CTES} FROM scores QUALIFY row_number() OVER (PARTITION BY vector_id ORDER BY score DESC, topic_id) = 1
"""

# Isotonic regression (max-min formula): over ranges containing a bucket, take the min hit rate per start, then the max.
CALIBRATE_MATCH_SCORES = f"""
WITH counts AS MATERIALIZED (
    SELECT content_type, floor(50 * score + 0.5)::INT AS score_bucket, count(*) AS vectors,
           count(*) FILTER (list_contains(tags, label)) AS hits
    FROM ({BEST_TOPICS}) JOIN entry_vectors USING (vector_id, entry_id) JOIN entries USING (entry_id)
    WHERE list_max(tags) != '' GROUP BY ALL
), spans AS (
    SELECT content_type, a.score_bucket AS low, b.score_bucket AS high, sum(c.hits) / sum(c.vectors) AS rate
    FROM counts a JOIN counts b USING (content_type) JOIN counts c USING (content_type)
    WHERE c.score_bucket BETWEEN a.score_bucket AND b.score_bucket GROUP BY ALL
)
SELECT * EXCLUDE (low, rate), max(rate) AS probability
FROM (
    SELECT counts.*, low, min(rate) AS rate FROM counts JOIN spans USING (content_type)
    WHERE score_bucket BETWEEN low AND high GROUP BY ALL
) GROUP BY ALL
"""

CALIBRATED_BEST_LABELS = f"""
WITH fitted AS MATERIALIZED ({CALIBRATE_MATCH_SCORES})
SELECT vector_id, content_type, label, score,
       coalesce(max(probability) FILTER (score_bucket <= floor(50 * score + 0.5)), min(probability)) AS probability
FROM ({BEST_TOPICS}) JOIN entry_vectors USING (vector_id) LEFT JOIN fitted USING (content_type) GROUP BY ALL
"""


def _unit_vector_sql(vector: str) -> str:
    return f"[part / sqrt(list_dot_product({vector}, {vector})) FOR part IN {vector}]"


_REFINEMENT_CTES = ", ".join(f"""pass{iteration} AS MATERIALIZED (
        WITH nearest AS (
            SELECT vector_id, arg_max(topic_id, (list_dot_product(direction, centre), -topic_id)) AS topic_id
            FROM directions, pass{iteration - 1} GROUP BY vector_id
        ), sums AS (
            SELECT topic_id, max(n) AS members, list(total ORDER BY i) AS moved FROM (
                SELECT topic_id, i, count(*) AS n, any_value(centre[i]) + avg(direction[i]) AS total
                FROM nearest JOIN directions USING (vector_id) JOIN pass0 USING (topic_id), range(1, 65) AS places (i)
                GROUP BY topic_id, i
            ) GROUP BY topic_id
        )
        SELECT topic_id, members, if(list_dot_product(moved, moved) > 0, {_unit_vector_sql('moved')}, centre) AS centre
        FROM pass0 LEFT JOIN sums USING (topic_id)
    )""" for iteration in range(1, 6))

REFINE_TOPIC_VECTORS = f"""
WITH {VALID_EMBEDDINGS_CTES}, directions AS MATERIALIZED (SELECT vector_id, {_unit_vector_sql('vector')} AS direction FROM vectors),
pass0 AS MATERIALIZED (
    SELECT min(topic_id) AS topic_id, {_unit_vector_sql('topic_vector')} AS centre FROM taxonomy GROUP BY topic_vector
), {_REFINEMENT_CTES}
SELECT topic_id, coalesce(members, 0) AS members, list_dot_product(pass5.centre, pass0.centre) AS cosine_to_original
FROM pass5 JOIN pass0 USING (topic_id)
"""

_WORD_TOKEN_EXPR = lower_sql(r"unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))")

CLASSIFY_BY_TERM_WEIGHTS = f"""
WITH {CLEANED_ENTRIES_CTE}, texts AS (
    SELECT true AS is_entry, entry_id AS id, feed_title || ' ' || feed_content AS text FROM cleaned
    UNION ALL SELECT false, topic_id, topic FROM topics
), counts AS (
    SELECT *, count(*) AS n FROM (SELECT is_entry, id, {_WORD_TOKEN_EXPR} AS word FROM texts) GROUP BY ALL
), terms AS (
    SELECT *, n * (1 + ln((1 + (SELECT count(*) FROM entries))
                          / (1 + sum(is_entry::INT) OVER (PARTITION BY word)))) AS weight
    FROM counts
), lengths AS (
    SELECT is_entry, id, sqrt(sum(weight * weight)) AS length FROM terms GROUP BY ALL
), products AS (
    SELECT e.id AS entry_id, t.id AS topic_id, sum(e.weight * t.weight) AS product
    FROM terms e JOIN terms t USING (word) WHERE e.is_entry AND NOT t.is_entry GROUP BY ALL
), scores AS (
    SELECT entry_id, topic_id, {LABEL_EXPR} AS label, coalesce(product, 0) / lengths AS score
    FROM (
        SELECT e.id AS entry_id, t.id AS topic_id, e.length * t.length AS lengths
        FROM lengths e, lengths t WHERE e.is_entry AND NOT t.is_entry
    ) LEFT JOIN products USING (entry_id, topic_id) JOIN topics USING (topic_id)
), {build_band_ctes('entry_id')}
SELECT entry_id, label, score FROM matches
"""
