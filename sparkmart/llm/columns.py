"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word delimiters: space and the ASCII control characters from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with the empty string."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty()).toDF(
        "doc_id", "text"
    )


def document_join_key() -> Column:
    """Build a compact join key that distinguishes documents even with null or duplicate ids.

    The key sorts by id, nulls last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("has_no_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def pack_row_struct(df: DataFrame, **derived_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    aliased_cols = [column.alias(name) for name, column in derived_cols.items()]
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_row_struct(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Undo ``pack_row_struct``. ``extra_cols`` are appended or replace columns of the same name."""
    row = F.col("row")
    for name, column in extra_cols.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return F.get(F.transform(F.array(value), func), 0)


def constant_array(values: Sequence[int | str], element_type: str) -> Column:
    """Build an array of numbers or comma-free strings from one literal instead of one per value."""
    array_col = F.split(F.lit(",".join(map(str, values))), ",") if values else F.array()
    return array_col.cast(f"array<{element_type}>")


def bucket_index(
    value: Column, bounds: Sequence[int | str], element_type: str
) -> Column:
    """Count the ascending ``bounds`` that are at most ``value``, using binary search."""
    if not bounds:
        return F.lit(0)
    bounds_col = constant_array(bounds, element_type)
    steps = constant_array(
        [2**bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_col, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
