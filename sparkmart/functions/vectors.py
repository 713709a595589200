"""Double-precision arithmetic on embedding vectors stored as array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _add_square(sum_so_far: Column, value: Column) -> Column:
    value = F.coalesce(value.cast("double"), F.lit(0.0))
    return sum_so_far + value * value


def vector_norm(vector: Column | str) -> Column:
    """Return the L2 norm, treating null elements as 0."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), _add_square))


def unit_vector(vector: Column | str) -> Column:
    """Normalize a non-zero vector to unit length."""
    # Scale in the finish function so the sum of squares is computed once, not per element.
    return F.aggregate(
        vector,
        F.lit(0.0),
        _add_square,
        lambda sum_squares: F.transform(
            vector, lambda value: value / F.sqrt(sum_squares)
        ),
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors of the same dimension."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(
        products, F.lit(0.0), lambda sum_so_far, product: sum_so_far + product
    )


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two vectors, or null if either is a zero vector."""
    return F.try_divide(dot(left, right), vector_norm(left) * vector_norm(right))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two vectors of the same dimension."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a - b), F.lit(0.0), _add_square
    )


def is_valid_vector(vector: Column | str, dimensions: int) -> Column:
    """Check that the vector has exactly ``dimensions`` finite values and is not all zero."""
    # NaN sorts above infinity; array_contains returns null if there are nulls and no match.
    max_abs = F.greatest(F.abs(F.array_min(vector)), F.abs(F.array_max(vector)))
    no_nulls = F.array_contains(vector, float("inf")).isNotNull()
    return (
        no_nulls
        & (F.size(vector) == dimensions)
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def vector_sum(vector: str, dimensions: int, weight: str = "1") -> Column:
    """Sum a vector column element-wise, weighting each row by the SQL expression ``weight``.

    Each dimension uses a built-in sum, enabling codegen and partial aggregation before the shuffle.
    """
    sums = ", ".join(
        f"sum(double({vector}[{i}]) * ({weight}))" for i in range(dimensions)
    )
    return F.expr(f"array({sums})")
