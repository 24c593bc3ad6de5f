"""Finding the interval that holds a point in time, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A key's history is swept in slices of this length, so that no task holds a whole history.
SLICE_DAYS = 30


def containing_intervals(
    points: DataFrame, intervals: DataFrame, keys: list[str], at: str, start: str, end: str, interval_id: str,
    slice_days: int = SLICE_DAYS,
) -> DataFrame:
    """``points`` with ``candidates``, the number of intervals that hold each, and the id of the only one.

    Both ends belong to an interval. Starts, points and ends are swept in time
    order with a running count of the open intervals and a running sum of their
    ids; where one is open, the sum is its id. Each slice of time begins with what
    is open from before, so the sweep is exact across slices. The id column is null
    unless exactly one interval holds the point. Null times never match, nor do
    intervals that end before they start.
    """
    number, none = F.col(interval_id).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)")
    whole = intervals.filter(F.col(start) <= F.col(end))
    events = points.select(*keys, F.col(at).alias("_at"), F.lit(1).alias("_kind"), F.lit(0).alias("_open"), none.alias("_ids"),
                           F.struct(*[c for c in points.columns if c not in keys]).alias("_point"))
    for time, kind, sign in ((start, 0, 1), (end, 2, -1)):
        events = events.unionByName(whole.select(
            *keys, F.col(time).alias("_at"), F.lit(kind).alias("_kind"), F.lit(sign).alias("_open"),
            (number * sign).cast("decimal(20,0)").alias("_ids")), allowMissingColumns=True)
    # Points without a time get a slice before all others, where nothing is open.
    slice_no = F.coalesce(F.floor(F.unix_seconds("_at") / F.lit(86400 * slice_days)), F.lit(-(1 << 62)))
    events = events.withColumn("_slice", slice_no)
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*keys, "_slice").agg(F.sum("_open").alias("_open"), F.sum("_ids").alias("_ids")).select(
        *keys, "_slice", F.coalesce(F.sum("_open").over(before), F.lit(0)).alias("_open_before"),
        F.coalesce(F.sum("_ids").over(before), none).alias("_ids_before"))
    so_far = Window.partitionBy(*keys, "_slice").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumns({"_open": F.sum("_open").over(so_far), "_ids": F.sum("_ids").over(so_far)})
    found = swept.filter("_kind = 1").join(carried, [*keys, "_slice"])
    candidates = F.col("_open") + F.col("_open_before")
    return found.select(
        *keys, "_point.*", candidates.cast("bigint").alias("candidates"),
        F.when(candidates == 1, (F.col("_ids") + F.col("_ids_before")).cast("bigint")).alias(interval_id))
