"""DuckDB reference queries that compute the expected final results of ``streams``."""

from topicloom.queries.classifying_sql import embedded_matches_sql
from topicloom.queries.shared_sql import (
    CLEANED_ENTRIES_CTE,
    MATCHES_CTES,
    UPSERTED_REGISTRY_CTE,
    STAGED_FACTS_CTES,
    digest_vectors,
    echo_topics_sql,
    pieces,
    to_utc_sql,
)

STREAM_CLASSIFY_ENTRIES = f"""
WITH {embedded_matches_sql(digest_vectors)} SELECT entry_id, content_type, label, rank, score FROM found
"""

STREAM_TAG_NEW_TITLES = f"""
WITH {CLEANED_ENTRIES_CTE} SELECT DISTINCT feed_title, {echo_topics_sql('feed_title')} AS free_topics FROM cleaned
"""

STREAM_JOIN_ENTRIES_COMPLETIONS = f"""
SELECT DISTINCT completion_id, entry_id, title AS feed_title, coalesce({pieces('choices[1]')}, []) AS free_topics
FROM completions JOIN entries USING (entry_id)
WHERE len(choices) > 0 AND epoch_us(requested_at) - epoch_us(created_at) BETWEEN 0 AND 86400000000
"""

STREAM_LOAD_VAULT = f"WITH {STAGED_FACTS_CTES} SELECT * EXCLUDE (scores), count(*) AS links FROM facts GROUP BY ALL"

STREAM_UPSERT_ALGORITHMS = f"""
WITH {UPSERTED_REGISTRY_CTE}
SELECT algorithm_id, coalesce(called_name, algorithm_name) AS algorithm_name, {to_utc_sql('called_at')} AS updated_at,
       coalesce(calls, 0) AS calls
FROM registry
"""

STREAM_DAILY_LABEL_COUNTS = f"""
WITH {MATCHES_CTES}
SELECT {to_utc_sql('embedded_at')}::DATE AS embedded_day, content_type, label, count(*) AS vectors, avg(score) AS mean_score
FROM matches JOIN vectors USING (vector_id) GROUP BY ALL
"""

STREAM_CURRENT_LABELS = f"""
WITH {MATCHES_CTES}, latest AS (
    SELECT entry_id, content_type, last(vector_id ORDER BY embedded_at, vector_id) AS vector_id
    FROM vectors GROUP BY ALL
)
SELECT latest.*, coalesce(labels, []) AS current_labels
FROM latest
LEFT JOIN (SELECT vector_id, list(label ORDER BY rank) AS labels FROM matches GROUP BY ALL) USING (vector_id)
"""
