"""Match entries to topics with TF-IDF vectors, which need no pretrained weights.

The vectors are sparse, so entries are joined to topics on shared words. All other pairs have a cosine similarity
of 0 and are accounted for without being computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.text import topic_label, words
from topicloom.operators.cosine import ScoreBand
from topicloom.operators.entries import clean_entries
from topicloom.operators.skew import salted_join, ensure_min_partitions
from topicloom.session import get_parallelism
from topicloom.sources.folders import materialize_with_size_stats


def _entry_texts(entries: DataFrame) -> DataFrame:
    return clean_entries(entries).selectExpr(
        "entry_id", "feed_title || ' ' || feed_content AS text"
    )


def fit_word_weights(entries: DataFrame) -> DataFrame:
    """Compute the smoothed IDF ``weight`` of each ``word``. The null word holds the out-of-vocabulary weight."""
    oov_row = entries.sparkSession.sql("VALUES (NULL, 0)")
    return (
        _entry_texts(
            ensure_min_partitions(entries.select("entry_id", "title", "content"))
        )
        .select(F.explode(F.array_distinct(words("text"))).alias("word"))
        .groupBy("word")
        .count()
        .union(oov_row)
        .selectExpr("word", f"1 + ln({1 + entries.count()} / (1 + count)) AS weight")
    )


def _weighted_terms(texts: DataFrame, weights: DataFrame, key: str) -> DataFrame:
    oov_weight = weights.filter("word IS NULL").select("weight").scalar()
    term_counts = (
        texts.select(key, F.explode(words("text")).alias("word"))
        .groupBy(key, "word")
        .count()
    )
    terms_with_idf = salted_join(term_counts, weights, "word", "left", [key])
    return terms_with_idf.select(
        key, "word", (F.col("count") * F.coalesce("weight", oov_weight)).alias("weight")
    )


def match_by_word_weights(
    entries: DataFrame,
    topics: DataFrame,
    weights: DataFrame,
    band: ScoreBand = ScoreBand(),
) -> DataFrame:
    """Return the labels in each entry's score band with their highest ``score``. Texts without words are skipped.

    Pass ``weights`` as a materialised table so that Spark has size statistics. A small vocabulary is then broadcast,
    and frequent words in a larger one are salted.
    """
    topics = topics.select(
        "topic_id", topic_label("topic").alias("label"), F.expr("topic AS text")
    )
    topic_count = (
        topics.filter(F.size(words("text")) > 0).selectExpr("count(*)").scalar()
    )
    postings = materialize_with_size_stats(
        _weighted_terms(topics, weights, "topic_id")
        .selectExpr(
            "*",
            "weight / sqrt(sum(weight * weight) OVER (PARTITION BY topic_id)) AS factor",
        )
        .drop("weight")
    )
    # Repartition by entry_id up front so that the per-entry steps below don't shuffle the exploded words.
    partitioned_texts = _entry_texts(entries).repartition(
        get_parallelism(entries.sparkSession), "entry_id"
    )
    entry_window = "OVER (PARTITION BY entry_id)"
    entry_terms = _weighted_terms(partitioned_texts, weights, "entry_id").selectExpr(
        "*", f"sqrt(sum(weight * weight) {entry_window}) length"
    )
    dot_products = (
        salted_join(entry_terms, postings, "word", "inner", ["entry_id"])
        .groupBy("entry_id", "topic_id")
        .agg(F.expr("sum(weight * factor) AS product"), F.expr("max(length) AS length"))
    )
    min_product = F.when(F.col("topics_met") == topic_count, F.col("lowest")).otherwise(
        0.0
    )
    return (
        dot_products.selectExpr(
            "*",
            f"count(product) {entry_window} AS topics_met",
            f"min(product) {entry_window} AS lowest",
            f"max(product) {entry_window} AS highest",
        )
        .filter(F.col("product") > band.threshold(min_product, F.col("highest")))
        .join(topics.select("topic_id", "label"), "topic_id")
        .groupBy("entry_id", "label")
        .agg(F.expr("max(product / length) AS score"))
    )
