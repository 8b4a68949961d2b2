"""Model comparison reports over the scored staging table."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.keys import digest
from topicloom.functions.lists import first_score, parse_labels
from topicloom.operators.pairs import generate_member_pairs
from topicloom.schemas import TITLE, VARIANTS
from topicloom.session import checkpoint_and_clean_shuffles

# 2**14 buckets give a standard error of 0.8% in at most 16 KB per sketch.
_SKETCH_BITS = 14


def _jaccard_sql(left: str, right: str) -> str:
    return (
        f"size(array_intersect({left}, {right})) / size(array_union({left}, {right}))"
    )


def _explode_title_labels(scored: DataFrame) -> DataFrame:
    """Explode each title's label list into one row per label, with its zero-based index in ``place``."""
    labels = F.posexplode(parse_labels(F.col(TITLE.labels))).alias("place", "label")
    return scored.filter("feed_title IS NOT NULL").select(
        "feed_title", "model_name", "created_at", labels
    )


def model_agreement(scored: DataFrame) -> DataFrame:
    """Compute the shared title count, exact match count and mean Jaccard similarity for each pair of models.

    Titles staged multiple times are first aggregated into one label set per model.
    """
    label_sets_by_title = (
        _explode_title_labels(scored.filter("model_name IS NOT NULL"))
        .groupBy("feed_title", "model_name")
        .agg(F.expr("collect_set(label) AS labels"))
        .groupBy("feed_title")
        .agg(F.expr("sort_array(collect_list(struct(model_name, labels))) AS members"))
    )
    return (
        generate_member_pairs(label_sets_by_title)
        .selectExpr(
            "a.model_name AS model_a",
            "b.model_name AS model_b",
            f"{_jaccard_sql('a.labels', 'b.labels')} AS overlap",
        )
        .groupBy("model_a", "model_b")
        .agg(
            F.expr("count(*) AS shared_titles"),
            F.expr("count_if(overlap = 1) AS equal_titles"),
            F.expr("avg(overlap) AS mean_jaccard"),
        )
    )


def variant_agreement(scored: DataFrame) -> DataFrame:
    """Compute first-label agreement and mean Jaccard similarity per model and pair of content types."""
    label_columns = [
        parse_labels(F.col(variant.labels)).alias(variant.content_type)
        for variant in VARIANTS
    ]
    type_pairs = list(
        combinations(sorted(variant.content_type for variant in VARIANTS), 2)
    )
    stack_args = ", ".join(f"'{a}', '{b}', {a}, {b}" for a, b in type_pairs)
    return (
        scored.filter("model_name IS NOT NULL")
        .select("model_name", *label_columns)
        .selectExpr(
            "model_name",
            f"stack({len(type_pairs)}, {stack_args}) AS (type_a, type_b, a, b)",
        )
        .filter("size(a) > 0 AND size(b) > 0")
        .groupBy("model_name", "type_a", "type_b")
        .agg(
            F.expr("count(*) AS compared_rows"),
            F.expr("count_if(a[0] = b[0]) AS same_first"),
            F.expr(f"avg({_jaccard_sql('a', 'b')}) AS mean_jaccard"),
        )
    )


def consensus_labels(scored: DataFrame) -> DataFrame:
    """Return labels assigned by a strict majority of a title's models, for titles labelled by at least two models."""
    # The first aggregation leaves at most one row per title, model and label, so windowing by title is safe from skew.
    return (
        _explode_title_labels(scored.filter("model_name IS NOT NULL"))
        .groupBy("feed_title", "model_name", "label")
        .agg(F.expr("min(place) + 1 AS position"))
        .selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY feed_title ORDER BY model_name) AS model_number",
        )
        .groupBy("feed_title", "label")
        .agg(
            F.expr("count(*) AS votes"),
            F.expr(
                "bigint(max(max(model_number)) OVER (PARTITION BY feed_title)) AS models"
            ),
            F.expr("min(position) AS best_position"),
        )
        .filter("models >= 2 AND 2 * votes > models")
    )


def label_drift(scored: DataFrame) -> DataFrame:
    """Compute the month-over-month total variation distance of each model's distribution of first title labels."""
    first_label = F.explode(F.slice(parse_labels(F.col(TITLE.labels)), 1, 1)).alias(
        "label"
    )
    window = "OVER (PARTITION BY model_name, month_start)"
    return (
        scored.filter("model_name IS NOT NULL")
        .select(
            "model_name", F.expr("trunc(created_at, 'month') AS month"), first_label
        )
        .groupBy("model_name", "month", "label")
        .count()
        # Emit each count twice: as the current value for its month and as the baseline for the next month.
        .selectExpr(
            "model_name",
            "label",
            "stack(2, month, count, 0L, add_months(month, 1), 0L, count) AS (month_start, present, past)",
        )
        .repartition("model_name", "month_start")
        .groupBy("model_name", "month_start", "label")
        .agg(F.expr("sum(present) AS present"), F.expr("sum(past) AS past"))
        .selectExpr(
            "*",
            f"try_divide(present, sum(present) {window}) - try_divide(past, sum(past) {window}) AS shift",
        )
        .groupBy("model_name", "month_start")
        .agg(
            F.expr("sum(present) AS staged_rows"),
            F.expr("count_if(present > 0) AS distinct_labels"),
            F.expr("sum(abs(shift)) / 2 AS drift"),
        )
        .filter("staged_rows > 0")
    )


def label_cooccurrence(scored: DataFrame) -> DataFrame:
    """Return label pairs that co-occur in at least two stories (distinct title-content pairs), with their ``lift``.

    Duplicate stories are aggregated into one label set, and identical sets are merged. A heavily duplicated story
    can cover most of the taxonomy, so the story with the largest set is excluded from pair generation. Every reported
    pair also occurs in another story, so a membership check against the largest set is enough to correct its count.
    """
    labels = F.concat(*(parse_labels(F.col(variant.labels)) for variant in VARIANTS))
    label_sets = checkpoint_and_clean_shuffles(
        scored.select(
            digest("feed_title", "feed_content").alias("story"),
            *(variant.labels for variant in VARIANTS),
        )
        .select("story", F.explode(F.array_distinct(labels)).alias("label"))
        .groupBy("story")
        .agg(F.expr("sort_array(collect_set(label)) AS members"))
        .groupBy("members")
        .agg(F.expr("count(*) AS stories"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    story_count, largest_set_id = label_sets.selectExpr(
        "double(sum(stories))", "max_by(set_id, size(members))"
    ).first()
    label_sets = label_sets.withColumn("is_largest", F.col("set_id") == largest_set_id)
    label_stats = (
        label_sets.withColumn("label", F.explode("members"))
        .groupBy("label")
        .agg(F.expr("sum(stories)"), F.expr("any(is_largest)"))
    )
    other_sets = label_sets.selectExpr(
        "members", "stories - int(is_largest) AS stories"
    ).filter("stories > 0")
    return (
        generate_member_pairs(other_sets, "stories")
        .groupBy(F.expr("a AS label_a"), F.expr("b AS label_b"))
        .agg(F.expr("sum(stories) AS stories"))
        .join(label_stats.toDF("label_a", "stories_a", "a_in_largest"), "label_a")
        .join(label_stats.toDF("label_b", "stories_b", "b_in_largest"), "label_b")
        .withColumn("stories", F.expr("stories + int(a_in_largest AND b_in_largest)"))
        .filter("stories >= 2")
        .select("label_a", "label_b", "stories", "stories_a", "stories_b")
        .withColumn(
            "lift",
            F.col("stories") * story_count / F.expr("double(stories_a) * stories_b"),
        )
    )


def best_score_quantiles(scored: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p05, p50 and p95 of the best scores per model and content type, within ``1/accuracy`` rank error."""
    best_scores = [
        first_score(F.col(variant.scores)).alias(variant.content_type)
        for variant in VARIANTS
    ]
    return (
        scored.filter("model_name IS NOT NULL")
        .select("model_name", *best_scores)
        .unpivot("model_name", None, "content_type", "score")
        .groupBy("model_name", "content_type")
        .agg(
            F.expr("count(score) AS score_count"),
            F.expr(
                f"percentile_approx(score, array(0.05, 0.5, 0.95), {accuracy}) AS found"
            ),
        )
        .filter("score_count > 0")
        .selectExpr(
            "* EXCEPT (found)", "found[0] AS p05", "found[1] AS p50", "found[2] AS p95"
        )
    )


def title_sketches(scored: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the titles per label and month. Sketches can be merged across runs."""
    # Hash the titles first because the sketch ignores empty strings.
    return (
        _explode_title_labels(scored)
        .groupBy("label", F.expr("trunc(created_at, 'month') AS month_start"))
        .agg(F.expr(f"hll_sketch_agg(xxhash64(feed_title), {_SKETCH_BITS}) AS sketch"))
    )


def estimate_distinct_titles(sketches: DataFrame) -> DataFrame:
    """Estimate ``distinct_titles`` per label and ``period`` (each month and ``all``) from ``title_sketches`` output."""
    return (
        sketches.selectExpr(
            "label",
            "explode(array(date_format(month_start, 'yyyy-MM'), 'all')) AS period",
            "sketch",
        )
        .groupBy("label", "period")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_titles"))
    )
