"""Numeric column expressions that are codegen-friendly and safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
    zip_with,
)

# Unrolling more terms makes the generated methods too large to JIT-compile, so longer sums use a loop.
_MAX_UNROLLED_TERMS = 32


def double_literal(value: float | None) -> Column:
    """Return a literal of type double, even if the value is null."""
    return lit(value).cast("double")


def is_finite(column: str) -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return (col(column) > float("-inf")) & (col(column) < float("inf"))


def total(column: Column | str, condition: Column | None = None) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if there are none."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(
        F.sum(column if condition is None else when(condition, column)), lit(0)
    )


def percentage(numerator: str, denominator: str) -> Column:
    """Return one count as a percentage of another, rounded half up to two decimals; null if ``denominator`` is 0."""
    unrounded = try_divide(col(numerator).cast("decimal(19,0)") * 100, col(denominator))
    return F.round(unrounded, 2).cast("double")


def dot_product(left: str, right: str, dim: int, start: int = 0) -> Column:
    """Return the dot product of ``dim`` elements of two array columns, summed in order in double precision."""
    if dim <= _MAX_UNROLLED_TERMS:
        return expr(
            " + ".join(
                f"double(`{left}`[{i}]) * `{right}`[{i}]"
                for i in range(start, start + dim)
            )
        )
    slices = (F.slice(column, start + 1, dim) for column in (left, right))
    products = zip_with(*slices, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def l2_norm(column: str, dim: int) -> Column:
    """Return the L2 norm of an array column."""
    return sqrt(dot_product(column, column, dim))


def unit_vector(column: str, dim: int) -> Column:
    """L2-normalize a non-zero array column in double precision."""
    # Compute the norm outside the lambda to avoid re-evaluating it for every element.
    return zip_with(
        column,
        array_repeat(l2_norm(column, dim), dim),
        lambda value, norm: value / norm,
    )
