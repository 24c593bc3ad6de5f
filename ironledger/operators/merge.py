"""Keyed merges of a batch into a stored table, written as a new version.

Plain Parquet has no MERGE, so a merge is a DataFrame transform: every stored
and incoming row is tagged with its precedence (stored rows lowest, incoming
files in their order), and per key the highest-precedence row survives. The
whole batch, however many files it holds, is merged in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironledger.sources.landed import keep_last

ORDER = ["_src", "_file", "_arrived"]


def tag_stored(df: DataFrame) -> DataFrame:
    return df.withColumns({"_src": F.lit(0), "_file": F.lit(""), "_arrived": F.lit(0).cast("bigint")})


def tag_incoming(df: DataFrame, file_col: str = "export_id", arrived_col: str = "received_at",
                 arrival_first: bool = False) -> DataFrame:
    """Tag rows of incoming files; later files take precedence.

    Files are ordered by name then arrival time, or by arrival time then name
    when ``arrival_first`` (a stream applies files as they arrive).
    """
    arrived = F.unix_micros(F.col(arrived_col))
    if arrival_first:
        return df.withColumns({"_src": F.lit(1), "_file": F.lpad(arrived.cast("string"), 20, "0"),
                               "_arrived": F.lit(0).cast("bigint")}).withColumn(
            "_file", F.concat(F.col("_file"), F.lit("|"), F.col(file_col)))
    return df.withColumns({"_src": F.lit(1), "_file": F.col(file_col), "_arrived": arrived})


def _order() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def upsert_by_key(stored: DataFrame, incoming: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key, the row of the latest incoming file carrying it, else the stored row.

    An incoming row overwrites every column, NULLs included; stored keys absent
    from the batch stay; new keys are added. Both inputs must be tagged.
    """
    both = stored.select(*columns, *ORDER).unionByName(incoming.select(*columns, *ORDER))
    both = both.withColumn("_order", _order())
    return keep_last(both, keys, order="_order").select(*columns)


def first_by_key(stored: DataFrame, incoming: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key, the stored row, else the row of the first incoming file carrying it."""
    both = stored.select(*columns, *ORDER).unionByName(incoming.select(*columns, *ORDER))
    both = both.withColumn("_order", _order())
    return keep_last(both, keys, order="_order", descending=False).select(*columns)


def replace_child_rows(stored: DataFrame, incoming: DataFrame, parent_keys: list[str],
                       columns: list[str]) -> DataFrame:
    """All child rows of each parent come from the latest source that has any.

    A parent with rows in the batch loses all its stored rows; a parent with
    none in the batch keeps them. Both inputs must be tagged.
    """
    both = stored.select(*columns, *ORDER).unionByName(incoming.select(*columns, *ORDER))
    winner = both.groupBy(*parent_keys).agg(F.max(_order()).alias("_w")).select(
        *parent_keys, *[F.col(f"_w.{c}").alias(c) for c in ORDER])
    return both.join(winner, [*parent_keys, *ORDER], "left_semi").select(*columns)
