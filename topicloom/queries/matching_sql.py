"""DuckDB reference queries that compute the expected results of ``matching``."""

from topicloom.queries.shared_sql import (
    LABEL_EXPR,
    MATCHES_CTES,
    SCORES_CTES,
    VALID_EMBEDDINGS_CTES,
    build_band_ctes,
    cosine,
    to_utc_sql,
)

MATCH_TOPICS = (
    f"WITH {MATCHES_CTES} SELECT vector_id, label, topic_id, rank, score FROM matches"
)

WIDE_BAND_SCORES = f"WITH {SCORES_CTES}, {build_band_ctes('vector_id', '25')} SELECT vector_id, label, topic_id, score FROM band"

SCORE_BAND_FILTER = f"""
WITH {MATCHES_CTES}
SELECT vector_id, label, topic_id,
       row_number() OVER (PARTITION BY vector_id ORDER BY score DESC, topic_id)::INT AS rank, score
FROM band
"""

RANK_TOPICS = f"""
WITH {SCORES_CTES}
SELECT vector_id, row_number() OVER (PARTITION BY vector_id ORDER BY score DESC, topic_id)::INT AS rank,
       topic_id, label, score
FROM scores QUALIFY rank <= 5
"""

_SCORE_RANGES_CTE = """ranges AS (
    SELECT vector_id, min(score) AS min_score, max(score) AS max_score FROM scores GROUP BY vector_id
)"""

SCORE_THRESHOLDS = f"""
WITH {SCORES_CTES}, {_SCORE_RANGES_CTE}, limits AS (SELECT *, max_score - (max_score - min_score) * 10 / 100 AS threshold FROM ranges)
SELECT vector_id, min_score, max_score, threshold, count(*) FILTER (score > threshold) AS band_topics
FROM scores JOIN limits USING (vector_id) GROUP BY ALL
"""

BAND_PERCENT_SWEEP = f"""
WITH {SCORES_CTES}, {_SCORE_RANGES_CTE}, sizes AS (
    SELECT vector_id, width,
           count(DISTINCT label) FILTER (score > max_score - (max_score - min_score) * width / 100) AS n
    FROM scores JOIN ranges USING (vector_id), unnest([1, 2, 5, 10, 20, 50]) AS widths (width) GROUP BY ALL
)
SELECT content_type, width AS percent, count(*) AS vectors, sum(n)::BIGINT AS total_labels, max(n) AS max_labels,
       count(*) FILTER (n = 1) AS single_label_vectors
FROM sizes JOIN vectors USING (vector_id) GROUP BY ALL
"""

RECLASSIFY_AFTER_TAXONOMY_CHANGE = f"""
WITH {VALID_EMBEDDINGS_CTES}, versions AS (
    SELECT *, 'gained' AS change FROM taxonomy
    UNION ALL SELECT *, 'lost' FROM taxonomy WHERE added_at IS NULL OR {to_utc_sql('added_at')} < '2024-04-01'
), scores AS (
    SELECT vector_id, change, topic_id, label, {cosine('vector', 'topic_vector')} AS score FROM vectors, versions
), {build_band_ctes('vector_id, change')}
SELECT vector_id, label, change, score FROM matches QUALIFY count(*) OVER (PARTITION BY vector_id, label) = 1
"""

TAXONOMY_COVERAGE = f"""
WITH {MATCHES_CTES}, reached AS (
    SELECT topic_id, taxonomy.label, if(contains(topic, ':'), split_part(topic, ':', 1), '') AS category, entry_id
    FROM taxonomy LEFT JOIN band USING (topic_id)
)
SELECT CASE grouping(category, label) WHEN 0 THEN 'label' WHEN 1 THEN 'category' ELSE 'all' END AS level,
       category, label, count(DISTINCT topic_id) AS topic_count, count(DISTINCT entry_id) AS entry_count
FROM reached GROUP BY ROLLUP (category, label)
"""

TOP_ENTRIES_PER_LABEL = f"""
WITH {MATCHES_CTES}, best AS (SELECT entry_id, label, max(score) AS score FROM matches GROUP BY ALL)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY score DESC, entry_id DESC)::INT AS rank,
       entry_id, title, score
FROM best JOIN entries USING (entry_id) QUALIFY rank <= 20
"""

WEEKLY_TOPIC_TRENDS = f"""
WITH {MATCHES_CTES}, weeks AS (
    SELECT label, date_trunc('week', {to_utc_sql('created_at')})::DATE AS week_start, count(*) AS entry_count
    FROM entry_labels JOIN entries USING (entry_id) WHERE created_at IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(past.entry_count), 0) / 4 FROM weeks past
        WHERE past.label = weeks.label AND weeks.week_start - past.week_start BETWEEN 7 AND 28
    ) AS baseline FROM weeks
)
SELECT *, (entry_count + 1) / (baseline + 1) AS lift FROM compared
"""

FEED_TOPIC_PROFILES = f"""
WITH {MATCHES_CTES}, counts AS (
    SELECT feed_id, label, count(*) AS entry_count FROM entry_labels JOIN entries USING (entry_id) GROUP BY ALL
)
SELECT feed_id, label, row_number() OVER (PARTITION BY feed_id ORDER BY entry_count DESC, label)::INT AS rank,
       entry_count, entry_count / total AS share
FROM counts JOIN (SELECT feed_id, count(*) AS total FROM entries GROUP BY ALL) USING (feed_id) QUALIFY rank <= 5
"""

_GROUND_TRUTH_CTE = """truth AS (
    SELECT DISTINCT *, true AS is_true FROM (SELECT entry_id, unnest(tags) AS label FROM entries)
    WHERE label IN (SELECT label FROM taxonomy)
)"""

EVALUATE_AGAINST_TAGS = f"""
WITH {MATCHES_CTES}, {_GROUND_TRUTH_CTE}, found AS (
    SELECT *, true AS is_found FROM entry_labels WHERE entry_id IN (SELECT entry_id FROM truth)
)
SELECT label, count(*) FILTER (is_true AND is_found) AS hits, count(*) FILTER (is_true IS NULL) AS extra,
       count(*) FILTER (is_found IS NULL) AS missed,
       hits / nullif(hits + extra, 0) AS label_precision, hits / nullif(hits + missed, 0) AS label_recall
FROM truth FULL JOIN found USING (entry_id, label) GROUP BY label
"""

BAND_ACCURACY_SWEEP = f"""
WITH {SCORES_CTES}, {_SCORE_RANGES_CTE}, {_GROUND_TRUTH_CTE}, found AS (
    SELECT DISTINCT entry_id, label, width
    FROM scores JOIN ranges USING (vector_id), unnest([1, 2, 5, 10, 15, 20]) AS widths (width)
    WHERE score > max_score - (max_score - min_score) * width / 100 AND entry_id IN (SELECT entry_id FROM truth)
), counts AS (
    SELECT width AS percent, count(*) AS matched_labels, count(is_true) AS hits,
           (SELECT count(*) FROM truth) AS true_labels
    FROM found LEFT JOIN truth USING (entry_id, label) GROUP BY width
)
SELECT *, hits / matched_labels AS label_precision, hits / true_labels AS label_recall,
       2 * hits / (matched_labels + true_labels) AS f1
FROM counts
"""

LABEL_CONFUSIONS = f"""
WITH {SCORES_CTES}, best AS (
    FROM scores QUALIFY row_number() OVER (PARTITION BY vector_id ORDER BY score DESC, topic_id) = 1
), judged AS (
    SELECT tags[1] AS main_tag, label, score, count(*) OVER (PARTITION BY tags[1]) AS total
    FROM best JOIN entries USING (entry_id) WHERE main_tag IN (SELECT label FROM taxonomy)
)
SELECT main_tag, label, count(*) AS vectors, avg(score) AS mean_score, count(*) / max(total) AS share
FROM judged WHERE label != main_tag GROUP BY ALL
"""

TOPIC_LABEL = f"""
SELECT topic_id, topic, if(contains(topic, ':'), split_part(topic, ':', 1), left(topic, 0)) AS category, label,
       (SELECT count(*) FROM entries WHERE list_contains(tags, label)) AS tagged_entries
FROM (SELECT *, {LABEL_EXPR} AS label FROM topics)
"""

TOPIC_SYNONYM_GROUPS = f"""
WITH RECURSIVE {VALID_EMBEDDINGS_CTES}, neighbours AS (
    SELECT a.topic_id AS source, b.topic_id AS target FROM taxonomy a, taxonomy b
    WHERE {cosine('a.topic_vector', 'b.topic_vector')} >= 0.9
), reach (topic_id, source) AS (
    SELECT topic_id, topic_id FROM taxonomy UNION SELECT topic_id, target FROM reach JOIN neighbours USING (source)
), grouped AS (SELECT topic_id, min(source) AS group_id FROM reach GROUP BY topic_id)
SELECT grouped.topic_id, group_id, topic AS group_topic, count(*) OVER (PARTITION BY group_id) AS group_size
FROM grouped JOIN taxonomy ON taxonomy.topic_id = group_id
"""

ENTRY_STORIES = f"""
WITH {VALID_EMBEDDINGS_CTES}, chosen AS (
    SELECT entry_id, vector FROM vectors JOIN entries USING (entry_id)
    WHERE content_type IN ('feed_title', 'feed_title_and_content')
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY content_type DESC, vector_id DESC) = 1
)
SELECT entry_id, min(entry_id) OVER (PARTITION BY vector) AS story, vector FROM chosen
"""

MATCH_TOPICS_BY_CONES = MATCH_TOPICS
