"""Parse topics from raw LLM responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicloom.functions.text import strip_white_space


def split_topics(text: Column | str) -> Column:
    """Split on commas, strip surrounding colons and then whitespace from each topic, and drop empty topics.

    Order, case and duplicates are preserved. Stripping runs once, so ``'a, :b, c:'`` yields ``a``, ``:b`` and ``c``.
    """
    topics = F.transform(
        F.split(text, ","), lambda topic: strip_white_space(F.btrim(topic, F.lit(":")))
    )
    return F.array_remove(topics, "")


def first_choice(choices: Column | str) -> Column:
    """Return the first choice in a response, or ``''`` if it is missing or null."""
    return F.coalesce(F.get(choices, 0), F.lit(""))


def answer_topics(choices: Column | str) -> Column:
    """Parse topics from the first choice in a response, preserving order, case and duplicates."""
    return split_topics(first_choice(choices))


def free_topics(text: Column | str) -> Column:
    """Return the distinct lowercased topics in one choice, for comparison across responses."""
    return F.array_distinct(
        F.transform(split_topics(text), lambda topic: F.lower(topic))
    )


def join_choices(choices: Column | str) -> Column:
    """Concatenate the unparsed choices, appending a comma to each and removing line feeds."""
    comma_terminated = F.transform(
        choices, lambda choice: F.concat_ws("", choice, F.lit(","))
    )
    return F.replace(F.array_join(comma_terminated, ""), F.lit("\n"), F.lit(""))
