"""JSON Lines exports for downstream systems: the title-to-topics mapping and batch inference requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.text import html_to_text
from topicloom.models.completers import Prompt
from topicloom.operators.completion import build_prompt
from topicloom.schemas import TITLE
from topicloom.sources.folders import Folder

_SINGLE_KEY_JSON_PATTERN = r'(?s)\A\{("(?:[^"\\]++|\\.)*+"):(.*)\}\z'


def export_title_topics(staged: DataFrame, folder: Folder) -> DataFrame:
    """Export general staging rows as ``{title: topics}`` JSON lines, overwriting the folder's previous export.

    One object per line keeps the output splittable. Returns the lines read back, with the parsed title and topic text.
    """
    folder.publish(
        staged.selectExpr(f"to_json(map(feed_title, {TITLE.labels}))"), "text"
    )
    lines = folder.read("json_line string", "text", lineSep="\n")
    # The JSON parser limits key length, so parse each line as a two-element array.
    key_value = F.from_json(
        F.regexp_replace("json_line", _SINGLE_KEY_JSON_PATTERN, "[$1,$2]"),
        "array<string>",
    )
    return lines.withColumn("member", key_value).selectExpr(
        "member[0] AS feed_title", "member[1] AS topic_text", "json_line"
    )


def find_backlog_titles(entries: DataFrame, general_staging: DataFrame) -> DataFrame:
    """Return non-empty cleaned titles not yet staged in either raw or cleaned form, with their ``entry_count``."""
    staged_titles = general_staging.select("feed_title").distinct()
    return (
        entries.groupBy("title")
        .count()
        .join(
            staged_titles.selectExpr("feed_title AS title", "true AS staged"),
            "title",
            "left",
        )
        .select(html_to_text("title").alias("feed_title"), "count", "staged")
        .groupBy("feed_title")
        .agg(
            F.expr("sum(count) AS entry_count"), F.expr("count(staged) AS staged_forms")
        )
        .filter("feed_title != '' AND staged_forms = 0")
        .join(staged_titles, "feed_title", "left_anti")
        .drop("staged_forms")
    )


def build_request_fields(title_column: str, prompt: Prompt) -> dict[str, Column]:
    """Build the request payload columns for a cleaned title."""
    return {
        "prompt": build_prompt(title_column, prompt),
        "max_tokens": F.lit(prompt.max_tokens),
        "n": F.lit(prompt.n),
        "temperature": F.lit(float(prompt.temperature)),
    }


def export_requests(
    titles: DataFrame, folder: Folder, prompt: Prompt = Prompt()
) -> DataFrame:
    """Export one model request per ``feed_title`` and return the requests read back from ``folder``."""
    requests = titles.withColumns(build_request_fields("feed_title", prompt))
    folder.publish(requests, "json")
    return folder.read(requests.schema, "json", mode="FAILFAST")
