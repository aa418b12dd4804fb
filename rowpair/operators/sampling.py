"""Keeping any n rows of a table, repeatably."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def sample_any(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep min(n, count) rows, the same ones on every run.

    The rows kept are the first n in the order of `order_by` (default: all
    columns), so the choice does not depend on partitioning. Spark plans
    this as a per-task top-n followed by a merge, so no task holds more than
    n rows.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    cols = list(order_by) if order_by else df.columns
    return df.orderBy(*cols).limit(int(n))
