"""A lightweight bag-of-words title classifier distilled from the embedding classifiers.

Each word contributes a weighted vote for a label, based on the label's frequency among titles containing that word.
The model is a table of these votes, so it scales with the vocabulary and inference is a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.lists import json_strings
from topicloom.functions.text import words
from topicloom.operators.skew import salted_join
from topicloom.schemas import TITLE
from topicloom.session import checkpoint_and_clean_shuffles

_SMOOTHING = 2


def staged_targets(scored: DataFrame) -> DataFrame:
    """Return ``feed_title``, ``created_at`` and ``target`` (the first label) for rows with valid JSON title labels."""
    target = F.explode(F.slice(json_strings(F.col(TITLE.labels)), 1, 1)).alias("target")
    return scored.select("feed_title", "created_at", target).filter(
        "feed_title IS NOT NULL AND target != ''"
    )


def _explode_words(titles: DataFrame) -> DataFrame:
    return titles.withColumn("word", F.explode(F.array_distinct(words("feed_title"))))


def fit_title_model(targets: DataFrame) -> DataFrame:
    """Compute the ``vote`` weight per ``word`` and ``label`` from the distinct (title, target) pairs.

    The row with a null word holds the most frequent label, the fallback for titles with no in-vocabulary words.
    """
    pairs = targets.selectExpr("feed_title", "target AS label").distinct()
    most_frequent_label = (
        pairs.groupBy("label").count().orderBy(F.desc("count"), "label").limit(1)
    )
    return (
        _explode_words(pairs)
        .groupBy("word", "label")
        .count()
        .selectExpr("*", "sum(count) OVER (PARTITION BY word) AS titles")
        .selectExpr("word", "label", f"count / (titles + {_SMOOTHING}) AS vote")
        .union(most_frequent_label.selectExpr("NULL", "label", "0D"))
    )


def predict_labels(
    titles: DataFrame, model: DataFrame, vote_threshold: float = 0.02
) -> DataFrame:
    """Return the ``predicted_label`` with the highest vote total per distinct ``feed_title``, breaking ties by name.

    Frequent words have a small vote for nearly every label, so votes below ``vote_threshold`` are joined only for
    labels that could still rank first. This pruning saves work and never changes the result. Return no rows if the
    model is empty.
    """
    titles = titles.select("feed_title").distinct()
    # Sum votes as decimals so that summation order can't affect tie-breaking.
    votes = model.filter("word IS NOT NULL").withColumn(
        "vote", F.col("vote").cast("decimal(8, 7)")
    )
    candidates = checkpoint_and_clean_shuffles(
        _candidate_labels(titles, votes, vote_threshold)
    )
    unpruned_votes = _join_word_votes(
        candidates.filter("label IS NULL").drop("label"), votes
    )
    join_key = F.struct("word", "label").alias("pair")
    candidate_keys = _explode_words(candidates.filter("label IS NOT NULL")).select(
        "feed_title", join_key
    )
    candidate_votes = salted_join(
        candidate_keys,
        votes.select(join_key, "label", "vote"),
        "pair",
        "inner",
        ["feed_title"],
    ).drop("pair")
    top_label_expr = F.expr("min_by(label, (-votes, label)) AS predicted_label")
    top_labels = (
        _sum_votes(unpruned_votes.unionByName(candidate_votes))
        .groupBy("feed_title")
        .agg(top_label_expr)
    )
    label_with_fallback = F.coalesce(
        "predicted_label", model.filter("word IS NULL").select("label").scalar()
    )
    predictions = titles.join(top_labels, "feed_title", "left").withColumn(
        "predicted_label", label_with_fallback
    )
    return predictions.filter("predicted_label IS NOT NULL")


def _candidate_labels(
    titles: DataFrame, votes: DataFrame, vote_threshold: float
) -> DataFrame:
    """Return each ``label`` that could rank first for a title, or a single null label if none can be pruned.

    ``slack`` sums each word's largest vote below ``vote_threshold``, giving an upper bound on what such votes can
    add to any label.
    """
    label_or_null = F.when(F.col("vote") >= vote_threshold, F.col("label")).alias(
        "label"
    )
    bounds = (
        votes.select("word", label_or_null, "vote")
        .groupBy("word", "label")
        .agg(F.max("vote").alias("vote"))
    )
    vote_totals = _sum_votes(_join_word_votes(titles, bounds)).selectExpr(
        "*",
        "max(if(label IS NULL, 0, votes)) OVER (PARTITION BY feed_title) AS lead",
        "max(if(label IS NULL, votes, 0)) OVER (PARTITION BY feed_title) AS slack",
    )
    is_candidate = (
        "if(slack >= lead, label IS NULL, label IS NOT NULL AND votes + slack >= lead)"
    )
    return vote_totals.filter(is_candidate).select("feed_title", "label")


def _join_word_votes(titles: DataFrame, votes: DataFrame) -> DataFrame:
    return salted_join(
        _explode_words(titles), votes, "word", "inner", ["feed_title"]
    ).drop("word")


def _sum_votes(word_votes: DataFrame) -> DataFrame:
    return word_votes.groupBy("feed_title", "label").agg(F.sum("vote").alias("votes"))


def label_accuracy(predictions: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row with the prediction count and the fraction that match any of their title's targets."""
    ground_truth = targets.selectExpr(
        "feed_title", "target AS predicted_label", "1 AS hit"
    ).distinct()
    evaluated = predictions.join(
        ground_truth, ["feed_title", "predicted_label"], "left"
    )
    return evaluated.selectExpr("count(*) AS judged", "avg(ifnull(hit, 0)) AS accuracy")
