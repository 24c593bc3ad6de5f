"""Exact medians per group from counts of distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_middle_values(counts: DataFrame, keys: list[str], value: str, times: str) -> DataFrame:
    """Add ``low`` and ``high``, the two middle values of each group; equal where their number is odd.

    ``counts`` has each distinct value of a group once, with how often it occurs.
    Counting comes first, so a group's rows never meet in one task: what does is a
    row for each distinct value, of which measured data has few.
    """
    group = Window.partitionBy(*keys)
    up_to = F.sum(times).over(group.orderBy(value))
    ranked = counts.withColumns({"_all": F.sum(times).over(group), "_up_to": up_to})
    return ranked.withColumns({
        "low": F.min(F.when(2 * F.col("_up_to") >= F.col("_all"), F.col(value))).over(group),
        "high": F.min(F.when(2 * F.col("_up_to") > F.col("_all"), F.col(value))).over(group),
    }).drop("_all", "_up_to")
