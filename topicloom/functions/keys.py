"""Fixed-length hash keys for long values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_digest(*columns: str) -> Column:
    """Return the SHA-256 hex digest of the given string columns.

    Values are length-prefixed, so null, ``''`` and different splits of the same text all hash differently.
    """
    return F.expr(_hex_digest_sql(columns))


def digest(*columns: str) -> Column:
    """Return ``hex_digest`` as 32 bytes, for use as a grouping or join key that avoids shuffling the full text."""
    return F.expr(digest_sql(*columns))


def digest_sql(*columns: str) -> str:
    return f"unhex({_hex_digest_sql(columns)})"


def _hex_digest_sql(columns: tuple[str, ...]) -> str:
    parts = ", ".join(
        f"string(ifnull(octet_length({name}), -1)), ':', {name}" for name in columns
    )
    return f"sha2(concat_ws('', {parts}), 256)"
