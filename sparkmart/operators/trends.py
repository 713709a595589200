"""Period-over-period trend logic shared by customer revenue and reader click metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXPANSION = "Expansion"
CONTRACTION = "Contraction"
FLAT = "Flat"

# Round changes before comparing them with the threshold, so that 1.00 to 1.10 is exactly 10%.
_COMPARED_DECIMALS = 12


def with_trend(
    df: DataFrame,
    user_col: str,
    period_col: str,
    value_col: str,
    threshold: float,
    increase_label: str = EXPANSION,
    decrease_label: str = CONTRACTION,
) -> DataFrame:
    """Compare each of a user's active periods with their previous one.

    ``df`` has one row per user and period, so window size is bounded by the number of periods.
    Missing periods are skipped, not treated as zero. Adds ``period_number``, ``active_periods``,
    ``previous_period``, ``previous_value``, ``change`` (a fraction) and ``trend``.
    """
    window = Window.partitionBy(user_col).orderBy(period_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current = F.col(value_col)
    previous = F.col("previous_value")
    change = F.try_divide(current - previous, previous)
    rounded_change = F.round(change, _COMPARED_DECIMALS)
    trend = (
        F.when(F.col("active_periods") < 2, "Insufficient history")
        .when(F.col("period_number") == 1, "Baseline")
        .when(
            ((previous == 0) & (current > 0)) | (rounded_change > threshold),
            increase_label,
        )
        .when(rounded_change < -threshold, decrease_label)
        .otherwise(FLAT)
    )
    with_history = df.withColumns(
        {
            "period_number": F.row_number().over(window).cast("long"),
            "active_periods": F.count("*").over(unbounded_window),
            "previous_period": F.lag(period_col).over(window),
            "previous_value": F.lag(value_col).over(window),
        }
    )
    return with_history.withColumns({"change": change, "trend": trend})
