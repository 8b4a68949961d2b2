"""Merge synonymous labels in existing vault results without rerunning any model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.lists import json_numbers_by_position, json_strings
from topicloom.operators.skew import salted_join
from topicloom.reports.views import skipped_lists
from topicloom.schemas import TAXONOMY
from topicloom.sources.folders import Folder
from topicloom.sources.vault import LINK_ID, Vault


def merge_labels(vault: Vault, label_map: DataFrame, folder: Folder) -> DataFrame:
    """Write and return the vault's taxonomy results with each mapped ``label`` replaced by its ``surviving_label``.

    The map may come from ``synonym_label_map`` or be curated manually. The applied ``label_map``, the ``results`` and
    the ``skipped_lists`` that aren't valid JSON are written under ``folder``. The vault itself is not modified.
    """
    label_map = label_map.select("label", "surviving_label").distinct()
    if ambiguous := label_map.groupBy("label").count().filter("count > 1").first():
        raise ValueError(
            f"The map gives {ambiguous.label!r} more than one surviving label."
        )
    label_map = (folder / "label_map").store(label_map)
    (folder / "skipped_lists").publish(skipped_lists(vault).hint("rebalance"))
    return (folder / "results").store(apply_label_map(vault, label_map))


def apply_label_map(vault: Vault, label_map: DataFrame) -> DataFrame:
    """Remap the ``labels`` of each parseable taxonomy result. Merged labels keep the first occurrence's score."""
    keys = ("hub_classification_id", "sat_classification_id")
    parsed = vault.classifications.select(
        *keys, json_strings(F.col("classification")).alias("listed")
    )
    exploded = parsed.filter("listed IS NOT NULL").selectExpr(
        *keys, "posexplode_outer(listed) AS (place, label)"
    )
    deduplicated = (
        salted_join(exploded, label_map, "label", "left", keys)
        .groupBy(*keys, F.expr("ifnull(surviving_label, label) AS label"))
        .agg(F.expr("min(place) AS place"))
        .groupBy(*keys)
        .agg(
            F.expr(
                "sort_array(collect_list(if(label != '', struct(place, label), NULL))) AS kept"
            )
        )
    )
    link_algorithms = vault.link_algorithms.filter(f"provenance = '{TAXONOMY}'")
    scored = vault.links.join(link_algorithms, LINK_ID).select(
        "hub_classification_id", "link_sat_id", "scores"
    )
    return (
        salted_join(
            scored,
            deduplicated,
            "hub_classification_id",
            "inner",
            ["link_sat_id"],
            hot=vault.links,
        )
        .withColumn(
            "numbers", F.explode(F.array(json_numbers_by_position(F.col("scores"))))
        )
        .selectExpr(
            "link_sat_id",
            "sat_classification_id",
            "kept.label AS labels",
            "transform(kept.place, place -> get(numbers, place)) AS label_scores",
        )
    )
