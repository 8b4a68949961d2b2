"""Reports on the labels assigned to entries by vector similarity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.dates import utc_date
from topicloom.functions.text import topic_category, topic_label
from topicloom.operators.cosine import ScoreBand, TopK
from topicloom.operators.matching import explode_matches, score_vectors
from topicloom.operators.skew import salted_join
from topicloom.operators.taxonomy import Taxonomy, filter_valid_topics


def taxonomy_coverage(
    vectors: DataFrame, topics: DataFrame, dims: int, percent: float = 10
) -> DataFrame:
    """Count topics and distinct entries per label, per category and for the whole taxonomy."""
    node = F.struct(
        topic_category("topic").alias("category"), topic_label("topic").alias("label")
    ).alias("node")
    nodes = filter_valid_topics(topics, dims).select("topic_id", node)
    entry_nodes = (
        score_vectors(
            vectors,
            Taxonomy.from_topics(topics, dims),
            ScoreBand(percent, distinct_labels=False),
        )
        .selectExpr("entry_id", "explode(matches.topic_id) AS topic_id")
        .join(nodes, "topic_id")
        .groupBy("entry_id")
        .agg(F.expr("collect_set(node) AS nodes"))
        .selectExpr("nodes", "0 AS topic_count", "1 AS entry_count")
    )
    # Roll up the counts: each entry and topic is counted once per label, once per category and once at the root.
    categories_sql = "array_distinct(transform(nodes, node -> (node.category AS category, string(NULL) AS label)))"
    default_root_row = topics.sparkSession.sql("VALUES (NULL, NULL, 0, 0)")
    return (
        entry_nodes.union(nodes.selectExpr("array(node)", "1", "0"))
        .selectExpr(
            f"inline(array_append(nodes || {categories_sql}, NULL))",
            "topic_count",
            "entry_count",
        )
        .union(default_root_row)
        .groupBy("category", "label")
        .agg(
            F.expr("sum(topic_count) AS topic_count"),
            F.expr("sum(entry_count) AS entry_count"),
        )
        .selectExpr(
            "if(category IS NULL, 'all', if(label IS NULL, 'category', 'label')) AS level",
            "*",
        )
    )


def top_entries_per_label(
    vectors: DataFrame,
    entries: DataFrame,
    taxonomy: Taxonomy,
    count: int = 20,
    band: ScoreBand = ScoreBand(),
) -> DataFrame:
    """Return the top ``count`` entries per label by score, breaking ties by newest entry (highest ``entry_id``).

    Spark limits each task to ``count`` rows per label before the shuffle, so common labels do not cause skew.
    """
    return (
        explode_matches(score_vectors(vectors, taxonomy, band), "entry_id")
        .groupBy("entry_id", "label")
        .agg(F.expr("max(score) AS score"))
        .join(entries.select("entry_id", "title"), "entry_id")
        .withColumn(
            "rank",
            F.expr(
                "row_number() OVER (PARTITION BY label ORDER BY score DESC, entry_id DESC)"
            ),
        )
        .filter(f"rank <= {count}")
        .select("label", "rank", "entry_id", "title", "score")
    )


def weekly_topic_trends(
    labelled_entries: DataFrame, entries: DataFrame, baseline_weeks: int = 4
) -> DataFrame:
    """Count entries per label and UTC week, with the lift over the label's trailing ``baseline_weeks`` average.

    ``labelled_entries`` has the ``entry_id`` and ``labels`` columns returned by ``entry_labels``.
    """
    window_spec = f"PARTITION BY label ORDER BY week_start RANGE BETWEEN {7 * baseline_weeks} PRECEDING AND 1 PRECEDING"
    return (
        entries.filter("created_at IS NOT NULL")
        .select("entry_id", F.trunc(utc_date("created_at"), "week").alias("week_start"))
        .join(labelled_entries, "entry_id")
        .selectExpr("explode(labels) AS label", "week_start")
        .groupBy("label", "week_start")
        .agg(F.expr("count(*) AS entry_count"))
        .selectExpr(
            "*",
            f"ifnull(sum(entry_count) OVER ({window_spec}), 0) / {baseline_weeks} AS baseline",
        )
        .selectExpr("*", "(entry_count + 1) / (baseline + 1) AS lift")
    )


def feed_topic_profiles(
    labelled_entries: DataFrame, entries: DataFrame, count: int = 5
) -> DataFrame:
    """Return each feed's most frequent labels, with their ``share`` of all the feed's entries."""
    entry_feeds = entries.select("entry_id", "feed_id").filter("feed_id IS NOT NULL")
    return (
        entry_feeds.join(labelled_entries, "entry_id")
        .selectExpr("feed_id", "explode(labels) AS label")
        .groupBy("feed_id", "label")
        .agg(F.expr("count(*) AS entry_count"))
        .withColumn(
            "rank",
            F.expr(
                "row_number() OVER (PARTITION BY feed_id ORDER BY entry_count DESC, label)"
            ),
        )
        .filter(f"rank <= {count}")
        .join(
            entry_feeds.groupBy("feed_id").agg(F.expr("count(*) AS feed_entries")),
            "feed_id",
        )
        .selectExpr(
            "feed_id",
            "label",
            "rank",
            "entry_count",
            "entry_count / feed_entries AS share",
        )
    )


def evaluate_against_tags(
    labelled_entries: DataFrame, entries: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Compute precision and recall per label over entries tagged with at least one taxonomy label."""
    return (
        _get_ground_truth_labels(entries, taxonomy)
        .join(labelled_entries, "entry_id", "left")
        .selectExpr("true_labels", "ifnull(labels, array()) AS labels")
        .selectExpr("*", "explode(array_union(true_labels, labels)) AS label")
        .selectExpr(
            "label",
            "array_contains(true_labels, label) AS is_true",
            "array_contains(labels, label) AS matched",
        )
        .groupBy("label")
        .agg(
            F.expr("count_if(matched AND is_true) AS hits"),
            F.expr("count_if(NOT is_true) AS extra"),
            F.expr("count_if(NOT matched) AS missed"),
        )
        .selectExpr(
            "*",
            "try_divide(hits, hits + extra) AS label_precision",
            "try_divide(hits, hits + missed) AS label_recall",
        )
    )


def band_accuracy_sweep(
    vectors: DataFrame, entries: DataFrame, taxonomy: Taxonomy, percents: Sequence[int]
) -> DataFrame:
    """Compute micro-averaged precision, recall and F1 against publisher tags for each band width.

    Entries and labels are counted as in ``evaluate_against_tags``. Only vectors of tagged entries are scored, and each
    is scored once.
    """
    min_score = F.col("min_score")
    max_score = F.col("max_score")
    score = F.col("score")
    min_matching_percent = F.coalesce(
        *(
            F.when(score > ScoreBand(percent).threshold(min_score, max_score), percent)
            for percent in sorted(percents)
        )
    )
    ground_truth = _get_ground_truth_labels(entries, taxonomy)
    predictions = (
        score_vectors(
            salted_join(vectors, ground_truth, "entry_id", "inner", ["vector_id"]),
            taxonomy,
            ScoreBand(max(percents)),
        )
        .selectExpr("*", "inline(matches)")
        .groupBy(
            "entry_id", "label", F.expr("array_contains(true_labels, label) AS is_true")
        )
        .agg(F.min(min_matching_percent).alias("narrowest"))
    )
    return (
        predictions.groupBy("is_true", "narrowest")
        .count()
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .groupBy("percent")
        .agg(
            F.expr("sum(if(narrowest <= percent, count, 0)) AS matched_labels"),
            F.expr("sum(if(narrowest <= percent AND is_true, count, 0)) AS hits"),
        )
        .withColumn(
            "true_labels", ground_truth.selectExpr("sum(size(true_labels))").scalar()
        )
        .selectExpr(
            "*",
            "try_divide(hits, matched_labels) AS label_precision",
            "hits / true_labels AS label_recall",
            "2 * hits / (matched_labels + true_labels) AS f1",
        )
    )


def label_confusions(
    vectors: DataFrame, entries: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Count misclassified vectors by ``main_tag`` and top-scoring ``label``, where the tag is a taxonomy label.

    ``share`` is relative to all vectors with that main tag.
    """
    main_tags = entries.selectExpr("entry_id", "get(tags, 0) AS main_tag").filter(
        "main_tag IS NOT NULL"
    )
    top_matches = explode_matches(
        score_vectors(vectors, taxonomy, TopK(1)), "entry_id", "vector_id"
    )
    return (
        salted_join(
            top_matches, main_tags, "entry_id", "inner", ["vector_id"], hot=vectors
        )
        .groupBy("main_tag", "label")
        .agg(F.expr("count(*) AS vectors"), F.expr("avg(score) AS mean_score"))
        .selectExpr("*", "vectors / sum(vectors) OVER (PARTITION BY main_tag) AS share")
        .filter("label != main_tag")
        .join(taxonomy.topics.selectExpr("label AS main_tag"), "main_tag", "left_semi")
    )


def tagged_entries_per_topic(topics: DataFrame, entries: DataFrame) -> DataFrame:
    """Return every topic, including duplicates, with its category, label and count of entries tagged with the label."""
    tag_counts = (
        entries.selectExpr("explode(array_distinct(tags)) AS label")
        .groupBy("label")
        .count()
    )
    return (
        topics.withColumns(
            {"category": topic_category("topic"), "label": topic_label("topic")}
        )
        .join(tag_counts, "label", "left")
        .selectExpr(
            "topic_id",
            "topic",
            "category",
            "label",
            "ifnull(count, 0) AS tagged_entries",
        )
    )


def _get_ground_truth_labels(entries: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    return (
        entries.selectExpr("entry_id", "explode(tags) AS label")
        .join(taxonomy.topics, "label", "left_semi")
        .groupBy("entry_id")
        .agg(F.expr("collect_set(label) AS true_labels"))
    )
