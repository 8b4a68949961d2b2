"""SQL fragments shared by the DuckDB reference queries. They favour simplicity over speed and score all pairs."""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]+"
_HTML_TAG_PATTERN = r"""<[a-z](?:[^>"']|"[^"]*"|'[^']*')*>|<[/!?][^>]*>"""
_MARKUP_PATTERN = (
    rf"(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>|{_HTML_TAG_PATTERN}"
)

# HTML entities common in feeds, with the ampersand decoded last. The library itself supports all HTML5 entities.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#x27;": "'",
    "&nbsp;": " ",
    "&#x2014;": "—",
    "&#8217;": "’",
    "&ldquo;": "“",
    "&rdquo;": "”",
    "&hellip;": "…",
    "&amp;?": "&",
}


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def lower_sql(text: str) -> str:
    """Build SQL that lowercases ``text``, applying the Unicode final-sigma rule that DuckDB's ``lower`` lacks."""
    return rf"lower(regexp_replace({text}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def cleaned(html: str) -> str:
    text = f"regexp_replace(coalesce({html}, ''), {_quote_literal(_MARKUP_PATTERN)}, '', 'g')"
    for entity, character in _HTML_ENTITIES.items():
        text = f"regexp_replace({text}, '{entity}', chr({ord(character)}), 'g')"
    return strip_sql(text)


def pieces(completion: str) -> str:
    trimmed = strip_sql("trim(piece, ':')")
    return f"list_filter([{trimmed} FOR piece IN string_split({completion}, ',')], lambda topic: topic != '')"


def echo_topics_sql(title: str) -> str:
    return pieces(
        f"':' || chr(10) || chr(10) || array_to_string(string_split({title}, ' ')[:3], ', ') || ','"
    )


def to_utc_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def is_json_array_sql(text: str) -> str:
    return f"coalesce(CASE WHEN json_valid({text}) THEN json_type({text}) = 'ARRAY' END, false)"


def parse_json_array_sql(text: str, sql_type: str = "VARCHAR") -> str:
    """Build SQL that parses a JSON array of strings (or numbers for ``DOUBLE``). Any other input yields null."""
    json_types = (
        "['VARCHAR']" if sql_type == "VARCHAR" else "['DOUBLE', 'BIGINT', 'UBIGINT']"
    )
    return f"""CASE WHEN {is_json_array_sql(text)} THEN
        CASE WHEN list_has_all({json_types}, json_type({text}, '$[*]'))
             THEN json_extract_string({text}, '$[*]')::{sql_type}[] END
    END"""


def parse_labels_sql(text: str) -> str:
    parsed = f"""CASE WHEN starts_with({text}, '[') THEN {parse_json_array_sql(text)}
                      WHEN {text} != '(, )' THEN string_split({text}, ', ') END"""
    return f"list_filter(coalesce({parsed}, []), lambda element: element != '')"


def usable(vector: str) -> str:
    return f"""(len({vector}) = 64 AND len(list_filter({vector}, lambda x: isfinite(x))) = 64
                AND len(list_filter({vector}, lambda x: x != 0)) > 0)"""


def cosine(left: str, right: str) -> str:
    return f"""list_dot_product({left}, {right})
               / (sqrt(list_dot_product({left}, {left})) * sqrt(list_dot_product({right}, {right})))"""


def build_band_ctes(partition_keys: str, percent: str = "10") -> str:
    """Build the ``band`` and ``matches`` CTEs from ``scores``, partitioned by ``partition_keys``."""
    return f"""
    band AS (
        FROM scores WINDOW item AS (PARTITION BY {partition_keys})
        QUALIFY score > max(score) OVER item - (max(score) OVER item - min(score) OVER item) * {percent} / 100
    ), matches AS (
        SELECT *, row_number() OVER (PARTITION BY {partition_keys} ORDER BY score DESC, topic_id)::INT AS rank
        FROM (FROM band QUALIFY row_number() OVER (PARTITION BY {partition_keys}, label ORDER BY score DESC, topic_id) = 1)
    )"""


def digest_vectors(texts: str) -> str:
    """Build a query over ``texts`` that replaces its ``text`` column with the digest model's ``vector``."""
    return f"""
    SELECT * EXCLUDE (text, seed),
           [(('0x' || left(md5(seed || ':' || i), 4))::INT - 32768)::DOUBLE FOR i IN range(16)] AS vector
    FROM (SELECT *, md5(text) AS seed FROM {texts})"""


def fake_vectors(texts: str) -> str:
    """Build a query over ``texts`` that replaces its ``text`` column with the fake model's ``vector``."""
    return f"""
    SELECT * EXCLUDE (text, a, b), [((a * i * i + b * i) % 65521 - 32760)::DOUBLE FOR i IN range(1, 1353)] AS vector
    FROM (SELECT *, ('0x' || md5(text)[1:7])::BIGINT AS a, ('0x' || md5(text)[8:14])::BIGINT AS b FROM {texts})"""


LABEL_EXPR = (
    "CASE WHEN contains(topic, ':') THEN split_part(topic, ':', 2) ELSE topic END"
)

CLEANED_ENTRIES_CTE = f"cleaned AS (SELECT *, {cleaned('title')} AS feed_title, {cleaned('content')} AS feed_content FROM entries)"

TEXT_VARIANTS_CTES = f"""{CLEANED_ENTRIES_CTE}, variants AS (
    SELECT entry_id, 'feed_title' AS content_type, feed_title AS stored_text, feed_title AS embed_text FROM cleaned
    UNION ALL SELECT entry_id, 'feed_content', feed_content, nullif(feed_content, '') FROM cleaned
    UNION ALL SELECT entry_id, 'feed_title_and_content', feed_title || '.' || feed_content,
                     feed_title || nullif(feed_content, '') FROM cleaned
)"""

VALID_EMBEDDINGS_CTES = f"""taxonomy AS (
    SELECT topic_id, topic, added_at, {LABEL_EXPR} AS label, topic_emb::DOUBLE[] AS topic_vector
    FROM topics WHERE topic IS NOT NULL AND {usable('topic_emb')}
), vectors AS (
    SELECT vector_id, entry_id, content_type, embedded_at, embedding::DOUBLE[] AS vector
    FROM entry_vectors WHERE {usable('embedding')}
)"""

SCORES_CTES = f"""{VALID_EMBEDDINGS_CTES}, scores AS (
    SELECT vector_id, entry_id, topic_id, label, {cosine('vector', 'topic_vector')} AS score FROM vectors, taxonomy
)"""

MATCHES_CTES = f"{SCORES_CTES}, {build_band_ctes('vector_id')}, entry_labels AS (SELECT DISTINCT entry_id, label FROM matches)"

MENTIONS_CTE = f"""mentions AS (
    SELECT DISTINCT completion_id, entry_id, requested_at, {lower_sql('listed')} AS free_topic
    FROM (SELECT *, unnest({pieces('choices[1]')}) AS listed FROM completions)
)"""

FACTS_CTE = """facts (provenance, content, content_type, algorithm, classification, scores) AS (
    SELECT 'taxonomy', feed_title, 'feed_title', model_name, related_topic_with_title, prediction_score_title
    FROM scored
    UNION ALL SELECT 'taxonomy', feed_content, 'feed_content', model_name,
                     related_topic_with_content, prediction_score_content FROM scored
    UNION ALL SELECT 'taxonomy', feed_title_and_content, 'feed_title_and_content', model_name,
                     related_topic_with_title_and_content, prediction_score_title_content FROM scored
    UNION ALL SELECT 'general', feed_title, 'feed_title', model_name, related_topic_with_title, NULL FROM general
)"""

STAGED_FACTS_CTES = f"""scored AS (
    FROM scored_staging WHERE COLUMNS(*) IS NOT NULL AND model_name IN (SELECT algorithm_id FROM algorithms)
), general AS (
    FROM general_staging WHERE COLUMNS(*) IS NOT NULL AND model_name IN (SELECT algorithm_id FROM algorithms)
), {FACTS_CTE}"""

UPSERTED_REGISTRY_CTE = """registry AS (
    FROM algorithms FULL JOIN (
        SELECT algorithm_id, last(algorithm_name ORDER BY called_at, call_id) AS called_name,
               max(called_at) AS called_at, count(*) AS calls
        FROM algorithm_calls WHERE algorithm_id IS NOT NULL AND algorithm_name IS NOT NULL GROUP BY algorithm_id
    ) USING (algorithm_id)
)"""
