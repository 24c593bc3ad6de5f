"""Copy typed tables into a relational database for dashboards, over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                 properties: dict | None = None, batch_size: int = 10000, writers: int | None = None) -> None:
    """Write a DataFrame to a database table with batched inserts.

    ``writers`` caps the number of concurrent connections; by default each
    partition writes through its own connection.
    """
    out = df.coalesce(writers) if writers else df
    props = {"batchsize": str(batch_size), **(properties or {})}
    out.write.mode(mode).jdbc(url, table, properties=props)
