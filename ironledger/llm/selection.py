"""Leaving out documents by id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ironledger.session import materialize


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id isn't among those of ``ids``; rows without one stay.

    The ids are stored first, so that Spark knows their size when it plans the
    join: few of them are broadcast and the texts stay where they are; more are
    shuffled, and the texts once with them.
    """
    left_out = materialize(ids.select("doc_id").filter("doc_id is not null").distinct(), "left-out")
    return docs.join(left_out, "doc_id", "left_anti").select(*docs.columns)
