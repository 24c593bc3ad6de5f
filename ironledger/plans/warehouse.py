"""A versioned folder of typed tables with an append-only commit log.

Every publish writes all tables into a new, uniquely named version folder and
only then appends one commit row per table to ``_commits``. Readers take the
highest committed version, so a stopped or failed run leaves no partial
version visible, and nothing already written is ever overwritten.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

# Sort keys of each table within its files: athlete, then a date or id, so
# that readers filtering on an athlete or date range skip whole row groups.
CLUSTER_KEYS = {
    "sessions": ["athlete_id", "id"],
    "exercise_logs": ["athlete_id", "workout_date", "id"],
    "sets": ["athlete_id", "exercise_log_id", "set_seq"],
    "records": ["athlete_id", "eid", "id"],
    "bodyweight": ["athlete_id", "mydate", "id"],
    "notes": ["athlete_id", "id"],
    "custom_exercises": ["athlete_id", "id"],
    "exercises": ["athlete_id", "eid"],
    "exercise_muscle_map": ["athlete_id", "eid"],
    "settings": ["athlete_id", "row_id"],
}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits_path = f"{self.root}/_commits"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def latest_version(self, tag: str | None = None) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        if tag is not None:
            commits = commits.filter(F.col("tag") == tag)
        row = commits.agg(F.max("version").alias("v")).collect()[0]
        return row["v"]

    def has_tag(self, tag: str) -> bool:
        commits = self._commits()
        return commits is not None and commits.filter(F.col("tag") == tag).limit(1).count() > 0

    def tables(self, version: int | None = None) -> dict[str, DataFrame] | None:
        """The tables of a committed version (default: the latest), or None."""
        commits = self._commits()
        if commits is None:
            return None
        if version is None:
            version = self.latest_version()
            if version is None:
                return None
        rows = commits.filter(F.col("version") == version).collect()
        return {
            r["table_name"]: self.spark.read.schema(T.StructType.fromJson(json.loads(r["schema_json"]))).parquet(
                r["path"])
            for r in rows
        }

    def begin(self) -> "Version":
        """Start a new version; nothing is visible until it is committed."""
        version = (self.latest_version() or 0) + 1
        return Version(self, version, f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:8]}")

    def publish(self, tables: dict[str, DataFrame], tag: str = "") -> int:
        """Write every table into a new version folder, then commit it."""
        v = self.begin()
        for name, df in tables.items():
            v.write(name, df)
        return v.commit(tag)


class Version:
    """One version being written: tables first, the commit rows last."""

    def __init__(self, warehouse: Warehouse, version: int, folder: str):
        self.warehouse = warehouse
        self.version = version
        self.folder = folder
        self.written: list[tuple] = []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table, sorted by athlete and key within each file, and return it read back."""
        path = f"{self.folder}/{name}"
        keys = [k for k in CLUSTER_KEYS.get(name, ["athlete_id"]) if k in df.columns]
        out = df.sortWithinPartitions(*keys) if keys else df
        out.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        self.written.append((self.version, name, path, df.schema.json()))
        return self.warehouse.spark.read.schema(df.schema).parquet(path)

    def commit(self, tag: str = "") -> int:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(*w, tag, now) for w in self.written]
        spark = self.warehouse.spark
        spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.warehouse.commits_path)
        return self.version
