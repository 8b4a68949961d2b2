"""Expressions over vectors stored as arrays. Each vector is given as a column name or a SQL expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_validation_error(vector: str, dims: int) -> Column:
    """Return a validation error code, or null if the vector is non-zero and has ``dims`` finite components."""
    # array_contains returns null if the value is absent and any element is null, so one check covers NaN and null.
    return F.expr(f"""CASE
            WHEN {vector} IS NULL THEN 'missing'
            WHEN size({vector}) != {dims} THEN 'wrong_length'
            WHEN array_contains({vector}, float('NaN')) IS NOT FALSE THEN 'not_finite'
            WHEN greatest(array_max({vector}), -array_min({vector})) = float('Infinity') THEN 'not_finite'
            WHEN array_max({vector}) = 0 AND array_min({vector}) = 0 THEN 'zero'
        END""")


def is_valid_vector(vector: str, dims: int) -> Column:
    return F.isnull(vector_validation_error(vector, dims))


def dot(left: str, right: str) -> Column:
    """Compute the dot product in double precision."""
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (total, term) -> total + term)"
    )


def l2_normalise(vector: str) -> Column:
    """Scale a vector to unit L2 norm in double precision. Return null for the zero vector."""
    return F.expr(f"""aggregate(
            {vector}, 0D, (squares, part) -> squares + double(part) * part,
            squares -> if(squares > 0, transform({vector}, part -> part / sqrt(squares)), NULL)
        )""")


def vector_sum(vector: str, dims: int, divisor: str = "1") -> Column:
    """Aggregate vectors into an element-wise sum, dividing each by its row's ``divisor`` first.

    One ``sum`` per component allows partial aggregation, so each task shuffles one row per group of any size.
    """
    return F.expr(
        f"array({', '.join(f'sum({vector}[{index}] / {divisor})' for index in range(dims))})"
    )
