"""DuckDB reference queries for ``classifying``."""

from collections.abc import Callable

from topicloom.queries.shared_sql import (
    LABEL_EXPR,
    MATCHES_CTES,
    TEXT_VARIANTS_CTES,
    build_band_ctes,
    cosine,
    digest_vectors,
    fake_vectors,
    pieces,
)
from topicloom.schemas import VARIANTS as LIST_COLUMNS

_RECORDED_MATCH_CTES = f"""{TEXT_VARIANTS_CTES}, {MATCHES_CTES}, found AS (
    SELECT variants.*, label, rank, score
    FROM variants
    JOIN (SELECT entry_id, content_type, max(vector_id) AS vector_id FROM entry_vectors GROUP BY ALL)
        USING (entry_id, content_type)
    JOIN matches USING (vector_id)
    WHERE embed_text IS NOT NULL
)"""

_LATEST_ENTRIES_FILTER = "entry_id IN (SELECT entry_id FROM entries ORDER BY created_at DESC NULLS FIRST, entry_id DESC LIMIT 20)"


def embedded_matches_sql(
    embed_sql: Callable[[str], str],
    prefix: str = "",
    chosen: str = "true",
    topic_filter: str = "true",
) -> str:
    """Build CTEs ending in ``found``: a stub model's ranked labels for ``chosen`` entries within ``topic_filter``."""
    return f"""{TEXT_VARIANTS_CTES}, entry_texts AS (
        SELECT entry_id, content_type, '{prefix}' || embed_text AS text
        FROM variants WHERE text IS NOT NULL AND {chosen}
    ), topic_texts AS (
        SELECT topic_id, {LABEL_EXPR} AS label, '{prefix}' || topic AS text
        FROM topics WHERE topic IS NOT NULL AND {topic_filter}
    ), scores AS (
        SELECT entry_id, content_type, topic_id, label, {cosine('e.vector', 't.vector')} AS score
        FROM ({embed_sql('entry_texts')}) e, ({embed_sql('topic_texts')}) t
    ), {build_band_ctes('entry_id, content_type')}, found AS (FROM matches)"""


def _ranked_list_sql(field: str, content_type: str) -> str:
    return f"coalesce(list({field} ORDER BY rank) FILTER (content_type = '{content_type}'), [])"


def _typed_rows_sql(model_name: str) -> str:
    list_exprs = ", ".join(
        f"{_ranked_list_sql('label', content_type)} AS {labels_col}, {_ranked_list_sql('score', content_type)} AS {scores_col}"
        for content_type, labels_col, scores_col in LIST_COLUMNS
    )
    return f"""
    SELECT entry_id, feed_title, feed_content, feed_title || '.' || feed_content AS feed_title_and_content,
           '{model_name}' AS model_name, {list_exprs}
    FROM cleaned LEFT JOIN found USING (entry_id) GROUP BY entry_id, feed_title, feed_content"""


def _flat_labels_sql(
    model_name: str, chosen: str = "true", topic_filter: str = "true"
) -> str:
    list_exprs = ", ".join(
        rf"""if(feed_content = '' AND '{content_type}' != 'feed_title', '(, )',
               regexp_replace(coalesce(array_to_string({_ranked_list_sql('label', content_type)}, ', '), ''),
                              '[{{}}\[\]"'']', '', 'g')
            ) AS {labels_col}""" for content_type, labels_col, _ in LIST_COLUMNS
    )
    return f"""
    SELECT entry_id, '{model_name}' AS model_name, {list_exprs}
    FROM cleaned LEFT JOIN found USING (entry_id) WHERE {chosen} GROUP BY entry_id, feed_content"""


CLASSIFY_ENTRIES_SENTENCE_MODEL = (
    f"WITH {_RECORDED_MATCH_CTES} {_typed_rows_sql('Sentence Transformers Embeddings')}"
)

CLASSIFY_ENTRIES_FAKE_MODEL = (
    f"WITH {embedded_matches_sql(fake_vectors)} {_typed_rows_sql('Fake Embeddings')}"
)

CLASSIFY_BY_EMBEDDING = f"WITH {embedded_matches_sql(digest_vectors)} {_typed_rows_sql('Digest Embeddings')}"

DEFAULT_MODEL_FLAT_LABELS = (
    f"WITH {_RECORDED_MATCH_CTES} {_flat_labels_sql('Hugging Face Hub')}"
)

CLASSIFY_ENTRIES_INSTRUCT_FLAT = f"""
WITH {embedded_matches_sql(digest_vectors, 'Represent the query for retrieval: ')} {_flat_labels_sql('Instruct Embeddings')}
"""

CLASSIFY_NEWEST_FAKE_FLAT = f"""
WITH {embedded_matches_sql(fake_vectors, chosen=_LATEST_ENTRIES_FILTER)} {_flat_labels_sql('Fake Embeddings', _LATEST_ENTRIES_FILTER)}
"""

ENTRIES_TO_TAXONOMY_REPORT = f"""
WITH {_RECORDED_MATCH_CTES}
SELECT stored_text AS content, content_type, 'Sentence Transformers Embeddings' AS algorithm_id,
       string_agg(label, ', ' ORDER BY label) AS classification
FROM found GROUP BY stored_text, content_type
"""

CLASSIFY_WITH_LLM_FALLBACK = f"""
WITH {MATCHES_CTES}, titles AS (
    SELECT entry_id, max(vector_id) AS vector_id FROM vectors WHERE content_type = 'feed_title' GROUP BY entry_id
), answers AS (
    SELECT entry_id, coalesce(arg_max(choices, completion_id)[1], '') AS answer
    FROM completions WHERE len(choices) > 0 GROUP BY entry_id
)
SELECT entry_id,
       CASE WHEN best_score >= 0.5 THEN 'taxonomy' WHEN answer IS NULL THEN 'pending' ELSE 'general' END AS route,
       best_score, CASE WHEN best_score >= 0.5 THEN coalesce(matched, []) ELSE {pieces('answer')} END AS labels
FROM entries LEFT JOIN titles USING (entry_id) LEFT JOIN answers USING (entry_id)
LEFT JOIN (SELECT vector_id, max(score) AS best_score FROM scores GROUP BY vector_id) USING (vector_id)
LEFT JOIN (SELECT vector_id, list(label ORDER BY rank) AS matched FROM matches GROUP BY vector_id) USING (vector_id)
"""
