"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task numbers at a time, on average.
BUCKET_ROWS = 100_000


def numbered(rows: DataFrame, group: str, order: list[str], name: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add a column that numbers the rows of each group from 0 without gaps.

    A group is dealt out to buckets by a hash of its rows, and each bucket
    starts where those before it end, so no task holds a whole group. ``rows``
    should be a stored table, since it is read more than once.
    """
    buckets = max(1, -(-rows.count() // bucket_rows))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "_bucket").count().select(
        group, "_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (
        dealt.withColumn("_place", F.row_number().over(within) - 1)
        .join(starts, [group, "_bucket"])
        .withColumn(name, (F.col("_start") + F.col("_place")).cast("long"))
        .select(*rows.columns, name)
    )
