"""DuckDB reference queries for ``entries``."""

from topicloom.queries.shared_sql import (
    CLEANED_ENTRIES_CTE,
    TEXT_VARIANTS_CTES,
    digest_vectors,
    parse_json_array_sql,
    usable,
    to_utc_sql,
)

LATEST_ENTRIES = f"""
SELECT entry_id, row_number() OVER (ORDER BY entries.created_at DESC NULLS FIRST, entry_id DESC)::INT AS position,
       title, content, {to_utc_sql('created_at')} AS created_at
FROM entries QUALIFY position <= 50
"""

EXTRACT_TEXT = (
    f"WITH {CLEANED_ENTRIES_CTE} SELECT entry_id, feed_title, feed_content FROM cleaned"
)

TEXT_VARIANTS = f"WITH {TEXT_VARIANTS_CTES} FROM variants"

DEDUPE_TITLES = f"""
WITH {CLEANED_ENTRIES_CTE}
SELECT feed_title, first(entry_id ORDER BY created_at NULLS LAST, entry_id) AS entry_id FROM cleaned GROUP BY feed_title
"""

EMBEDDING_BACKLOG = f"""
WITH {TEXT_VARIANTS_CTES}, latest AS (
    FROM entry_vectors QUALIFY vector_id = max(vector_id) OVER (PARTITION BY entry_id, content_type)
)
SELECT entry_id, content_type,
       CASE WHEN vector_id IS NULL THEN 'never_embedded'
            WHEN embedding IS NULL THEN 'missing'
            WHEN len(embedding) != 64 THEN 'wrong_length'
            WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 64 THEN 'not_finite'
            WHEN list_filter(embedding, lambda x: x != 0) = [] THEN 'zero' END AS reason
FROM variants LEFT JOIN latest USING (entry_id, content_type) WHERE embed_text IS NOT NULL AND reason IS NOT NULL
"""

PROCESSING_DELAYS = f"""
WITH stages AS (
    SELECT created_at, 'embedded' AS stage, (
        SELECT min(embedded_at) FROM entry_vectors v WHERE v.entry_id = e.entry_id AND {usable('embedding')}
    ) AS done_at FROM entries e
    UNION ALL SELECT created_at, 'answered', (
        SELECT min(requested_at) FROM completions c WHERE c.entry_id = e.entry_id AND len(choices) > 0
    ) FROM entries e
)
SELECT {to_utc_sql('created_at')}::DATE AS created_day, stage, count(*) AS entry_count, count(*) - count(delay) AS waiting,
       count(*) FILTER (delay <= 3600) AS within_an_hour, avg(delay) AS mean_seconds, max(delay) AS max_seconds
FROM (SELECT *, (epoch_us(done_at) - epoch_us(created_at)) / 1000000 AS delay FROM stages)
WHERE created_at IS NOT NULL GROUP BY ALL
"""

EMBED_DISTINCT_TEXTS = f"""
WITH {TEXT_VARIANTS_CTES}, texts AS (
    SELECT text, md5(text) AS text_md5, count(*) AS uses
    FROM (SELECT embed_text AS text FROM variants UNION ALL SELECT topic FROM topics)
    WHERE text IS NOT NULL GROUP BY text
)
SELECT text_md5, uses, vector::FLOAT[] AS embedding FROM ({digest_vectors('texts')})
"""


def _latest_staged_sql(table: str) -> str:
    return f"""
    SELECT entry_id, day, list_sort(list_distinct(list_filter(flatten(list(labels)), lambda x: x != ''))) AS labels
    FROM (
        SELECT entry_id, staged.created_at AS day, {parse_json_array_sql('related_topic_with_title')} AS labels
        FROM (SELECT entry_id, unnest([title, feed_title]) AS feed_title FROM cleaned)
        JOIN {table} staged USING (feed_title)
        WHERE feed_title != '' AND labels IS NOT NULL
        QUALIFY day = max(day) OVER (PARTITION BY entry_id)
    ) GROUP BY entry_id, day"""


ENRICH_ENTRIES_WITH_TOPICS = f"""
WITH {CLEANED_ENTRIES_CTE}, scored AS ({_latest_staged_sql('scored_staging')}), general AS ({_latest_staged_sql('general_staging')})
SELECT entry_id, coalesce(scored.labels, []) AS taxonomy_labels, scored.day AS scored_on,
       coalesce(general.labels, []) AS free_topics, general.day AS tagged_on
FROM entries LEFT JOIN scored USING (entry_id) LEFT JOIN general USING (entry_id)
"""
