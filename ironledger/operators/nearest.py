"""Nearest-date join: each left date gets the right row closest in date.

Both sides are reduced to one row per group and date and stacked; two running
``last(ignorenulls)`` windows, one ascending and one descending, carry the
nearest right row at or before and at or after each left row. Per group the
window holds at most one row per calendar date, so a heavy group costs no more
than a light one with the same date span, and no pair of rows is compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    by: list[str],
    left_on: str,
    right_on: str,
    value_cols: list[str],
) -> DataFrame:
    """Inner join of distinct left dates to the nearest right row, before or after.

    ``right`` must already hold at most one row per ``by`` and date. On equal
    distance the earlier right date wins. Left dates with no right row at all
    are dropped.
    """
    lhs = left.select(*by, F.col(left_on).alias("_d")).distinct().select(
        *by, "_d", F.lit(1).alias("_side"), F.lit(None).cast("struct<_rd:date," + ",".join(
            f"{c}:{right.schema[c].dataType.simpleString()}" for c in value_cols) + ">").alias("_r")
    )
    rhs = right.select(
        *by,
        F.col(right_on).alias("_d"),
        F.lit(0).alias("_side"),
        F.struct(F.col(right_on).alias("_rd"), *[F.col(c) for c in value_cols]).alias("_r"),
    )
    stacked = lhs.unionByName(rhs)
    before = Window.partitionBy(*by).orderBy(F.col("_d").asc(), F.col("_side").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    after = Window.partitionBy(*by).orderBy(F.col("_d").desc(), F.col("_side").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    marked = stacked.select(
        "*",
        F.last("_r", ignorenulls=True).over(before).alias("_prev"),
        F.last("_r", ignorenulls=True).over(after).alias("_next"),
    ).filter(F.col("_side") == 1)
    gap_prev = F.datediff(F.col("_d"), F.col("_prev._rd"))
    gap_next = F.datediff(F.col("_next._rd"), F.col("_d"))
    pick = (
        F.when(F.col("_prev").isNull(), F.col("_next"))
        .when(F.col("_next").isNull(), F.col("_prev"))
        .when(gap_prev <= gap_next, F.col("_prev"))
        .otherwise(F.col("_next"))
    )
    return marked.select(*by, F.col("_d").alias(left_on), pick.alias("_pick")).filter(
        F.col("_pick").isNotNull()
    ).select(*by, left_on, *[F.col(f"_pick.{c}").alias(c) for c in value_cols])
