"""DuckDB reference queries that compute the expected results of ``tagging``."""

from topicloom.queries.shared_sql import (
    CLEANED_ENTRIES_CTE,
    LABEL_EXPR,
    MATCHES_CTES,
    MENTIONS_CTE,
    echo_topics_sql,
    lower_sql,
    pieces,
    strip_sql,
    to_utc_sql,
)

_FIRST_CHOICE_TOPICS = pieces("coalesce(choices[1], '')")
_COMMA_TEXT = "array_to_string([replace(coalesce(choice, ''), chr(10), '') || ',' FOR choice IN choices], '')"
_KNOWN_LABELS = (
    f"SELECT {lower_sql(strip_sql(LABEL_EXPR))} FROM topics WHERE topic IS NOT NULL"
)
_EDGES_CTE = """edges AS MATERIALIZED (
    SELECT a.free_topic AS source, b.free_topic AS target, count(*) AS weight
    FROM mentions a JOIN mentions b USING (completion_id) WHERE a.free_topic != b.free_topic GROUP BY ALL
)"""


def _build_answered_titles_ctes(title_expr: str) -> str:
    return f"""{CLEANED_ENTRIES_CTE}, answered AS (
        FROM (
            SELECT {title_expr} AS feed_title, first(entry_id ORDER BY created_at NULLS LAST, entry_id) AS entry_id
            FROM cleaned GROUP BY 1
        ) LEFT JOIN (
            SELECT entry_id, arg_max(choices, completion_id) AS choices
            FROM completions WHERE len(choices) > 0 GROUP BY 1
        ) USING (entry_id)
    )"""


_RAW_TITLE = "coalesce(title, '')"

TAG_TITLES_JSON = f"""
WITH {_build_answered_titles_ctes(_RAW_TITLE)}
SELECT feed_title, entry_id, 'OpenAI' AS model_name,
       if(choices IS NULL, NULL, {_FIRST_CHOICE_TOPICS}) AS related_topic_with_title
FROM answered
"""

TAG_TITLES_COMMA_TEXT = f"""
WITH {_build_answered_titles_ctes('feed_title')}
SELECT feed_title, entry_id, 'OpenAI' AS model_name, {_COMMA_TEXT} AS related_topic_with_title FROM answered
"""

CLASSIFY_BY_LLM = f"""
WITH {CLEANED_ENTRIES_CTE}
SELECT {_RAW_TITLE} AS feed_title, first(entry_id ORDER BY created_at NULLS LAST, entry_id) AS entry_id,
       'Echo' AS model_name, first({echo_topics_sql('newest.feed_title')}) AS related_topic_with_title
FROM (FROM cleaned ORDER BY created_at DESC NULLS FIRST, entry_id DESC LIMIT 50) newest GROUP BY 1
"""

EXPORT_TITLE_TOPIC_JSON = f"""
WITH {_build_answered_titles_ctes('feed_title')}
SELECT feed_title, {_COMMA_TEXT} AS topic_text, json_object(feed_title, topic_text)::VARCHAR AS json_line
FROM answered WHERE choices IS NOT NULL
"""

TITLES_TO_GENERAL_REPORT = f"""
WITH {CLEANED_ENTRIES_CTE}
SELECT DISTINCT {_RAW_TITLE} AS content, 'OpenAI' AS algorithm_id, {echo_topics_sql('feed_title')} AS classification
FROM cleaned
"""

RESUME_TITLE_TAGGING = f"""
WITH {CLEANED_ENTRIES_CTE}, titles AS (
    SELECT feed_title, max(completion_id) AS completion_id, arg_max(choices, completion_id) AS choices
    FROM cleaned LEFT JOIN (FROM completions WHERE len(choices) > 0) USING (entry_id) GROUP BY feed_title
)
SELECT feed_title, if(completion_id IS NULL, 'asked', 'recorded') AS origin, completion_id,
       if(completion_id IS NULL, {echo_topics_sql('feed_title')}, {_FIRST_CHOICE_TOPICS}) AS free_topics
FROM titles
"""

BUILD_BACKLOG_PROMPTS = f"""
WITH {CLEANED_ENTRIES_CTE}, tagged AS (
    SELECT cleaned.feed_title FROM cleaned JOIN general_staging staged ON staged.feed_title = cleaned.title
    UNION SELECT feed_title FROM general_staging
)
SELECT feed_title, count(*) AS entry_count,
       'Please provide a list of related topics for the following content in descending order of relevance. '
       || 'No need for newlines. Separate the topics with commas.' || feed_title AS prompt,
       1000 AS max_tokens, 1 AS n, 0.8::DOUBLE AS temperature
FROM cleaned ANTI JOIN tagged USING (feed_title) WHERE feed_title != '' GROUP BY feed_title
"""

PARSE_COMPLETIONS = f"""
SELECT completion_id, generate_subscripts(listed, 1)::INT AS position, entry_id, unnest(listed) AS topic
FROM (SELECT DISTINCT completion_id, entry_id, {_FIRST_CHOICE_TOPICS} AS listed FROM completions)
"""

COMPLETION_USAGE = f"""
WITH calls AS (FROM (SELECT DISTINCT * FROM completions) LEFT JOIN entries USING (entry_id)), judged AS (
    SELECT *, EXISTS (
        FROM calls earlier
        WHERE earlier.title = calls.title AND earlier.status = 'ok' AND earlier.completion_id < calls.completion_id
    ) AS redundant FROM calls
)
SELECT {to_utc_sql('requested_at')}::DATE AS request_day, count(*) AS calls, count(*) FILTER (status != 'ok') AS failed_calls,
       sum(coalesce(token_usage.prompt_tokens, 0))::BIGINT AS prompt_tokens,
       sum(coalesce(token_usage.completion_tokens, 0))::BIGINT AS completion_tokens,
       count(*) FILTER (redundant) AS redundant_calls
FROM judged GROUP BY 1
"""

COMPLETION_FAILURE_BURSTS = f"""
WITH failed AS (
    SELECT DISTINCT completion_id, status, date_trunc('minute', {to_utc_sql('requested_at')}) AS moment
    FROM completions WHERE status != 'ok'
), marked AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY status ORDER BY moment) > INTERVAL 60 MINUTES AS after_gap
    FROM failed
)
SELECT status, min(moment) AS first_minute, max(moment) AS last_minute, count(*) AS failed_calls
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY status ORDER BY moment) AS burst FROM marked)
GROUP BY status, burst HAVING failed_calls >= 2
"""

ANSWER_STABILITY = f"""
WITH {MENTIONS_CTE}, listed AS (FROM mentions JOIN entries USING (entry_id)), answers AS (
    SELECT title, completion_id, list(free_topic) AS topics FROM listed GROUP BY ALL
)
SELECT title, count(DISTINCT listed.completion_id) AS answers, count(DISTINCT free_topic) AS distinct_topics,
       avg(list_contains(topics, free_topic)::INT) AS agreement
FROM listed JOIN answers USING (title) WHERE listed.completion_id != answers.completion_id GROUP BY title
"""

TAXONOMY_CANDIDATES = f"""
WITH {MENTIONS_CTE}
SELECT free_topic, count(DISTINCT entry_id) AS entry_count, count(DISTINCT feed_id) AS feed_count,
       {to_utc_sql('min(requested_at)')} AS first_seen
FROM mentions JOIN entries USING (entry_id) WHERE free_topic NOT IN ({_KNOWN_LABELS})
GROUP BY free_topic HAVING entry_count >= 3
"""

MAP_FREE_TOPICS_TO_LABELS = f"""
WITH {MATCHES_CTES}, {MENTIONS_CTE}, shared AS (
    SELECT free_topic, label, count(DISTINCT entry_id) AS shared_entries
    FROM mentions JOIN entry_labels USING (entry_id) GROUP BY ALL
)
SELECT free_topic, label, shared_entries, shared_entries / total AS share
FROM shared JOIN (SELECT free_topic, count(DISTINCT entry_id) AS total FROM mentions GROUP BY ALL) USING (free_topic)
WHERE shared_entries >= 2 QUALIFY row_number() OVER (PARTITION BY free_topic ORDER BY shared_entries DESC, label) = 1
"""

FREE_TOPIC_COUNTS = f"""
WITH {MENTIONS_CTE}
SELECT free_topic, count(*) AS calls, (SELECT count(DISTINCT completion_id) FROM mentions) AS all_calls
FROM mentions GROUP BY free_topic
"""

_PAGERANK_ITERATION_CTES = ", ".join(f"""step{step} AS MATERIALIZED (
        SELECT target AS source, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * weight / strength) AS score
        FROM edges JOIN nodes USING (source) JOIN step{step - 1} USING (source) GROUP BY target
    )""" for step in range(1, 11))

FREE_TOPIC_CENTRALITY = f"""
WITH {MENTIONS_CTE}, {_EDGES_CTE},
nodes AS MATERIALIZED (SELECT source, count(*) AS neighbours, sum(weight) AS strength FROM edges GROUP BY source),
step0 AS (SELECT source, 1 / count(*) OVER () AS score FROM nodes), {_PAGERANK_ITERATION_CTES}
SELECT source AS free_topic, neighbours, score AS centrality FROM nodes JOIN step10 USING (source)
"""

ATTACH_FREE_TOPICS_TO_TAXONOMY = f"""
WITH RECURSIVE {MENTIONS_CTE}, {_EDGES_CTE}, placed (free_topic, anchor, hops) USING KEY (free_topic) AS (
    SELECT DISTINCT free_topic, free_topic, 0 FROM mentions WHERE free_topic IN ({_KNOWN_LABELS})
    UNION ALL
    SELECT target, min(anchor), min(hops) + 1 FROM placed JOIN edges ON source = free_topic
    WHERE target NOT IN (SELECT free_topic FROM recurring.placed) GROUP BY target
)
FROM (SELECT DISTINCT free_topic FROM mentions) LEFT JOIN placed USING (free_topic)
"""

SURVIVE_MODEL_OUTAGE = f"""
WITH {CLEANED_ENTRIES_CTE}
SELECT DISTINCT feed_title, CASE md5(feed_title)[1] WHEN '0' THEN 3 WHEN '1' THEN 2 ELSE 1 END AS attempts,
       if(attempts = 3, NULL, {echo_topics_sql('feed_title')}) AS free_topics
FROM cleaned
"""

RESERVED_TOKENS = f"""
WITH {CLEANED_ENTRIES_CTE} SELECT DISTINCT feed_title, 1000 + (154 + strlen(feed_title) + 3) // 4 AS reserved_tokens FROM cleaned
"""

LOOK_UP_STAGED_TITLES = f"""
WITH {CLEANED_ENTRIES_CTE}
SELECT feed_title, count(created_at) AS staged_rows, max(created_at) AS last_staged_on
FROM (SELECT DISTINCT feed_title FROM cleaned) LEFT JOIN general_staging USING (feed_title) GROUP BY feed_title
"""
