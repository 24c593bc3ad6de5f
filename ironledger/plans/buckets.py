"""Tables dealt out to buckets of athletes, whose versions share unchanged files.

A version lists the files of every table and bucket. A load writes only the buckets
of the athletes it touches and lists the former files for all others, so its cost
follows the batch, not the history. The list is written last: a stopped load leaves
the version before it in place.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ironledger.plans.warehouse import CLUSTER_KEYS

# One row per folder of a bucket, and one without a bucket per table for its schema.
_FILES = "version long, tag string, buckets int, table_name string, schema_json string, bucket int, path string"


class BucketedTables:
    """``buckets`` counts for a new folder; an existing one keeps its own number."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root = spark, root.rstrip("/")
        known = self._files()
        self.buckets = known.select("buckets").first()[0] if known is not None else buckets

    def _files(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_FILES).parquet(f"{self.root}/_versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def latest_version(self) -> int:
        """The number of the last published version, 0 before the first."""
        files = self._files()
        return 0 if files is None else files.agg(F.max("version")).first()[0]

    def has_tag(self, tag: str) -> bool:
        files = self._files()
        return files is not None and not files.filter(F.col("tag") == tag).isEmpty()

    def listing(self) -> list:
        """The files of the latest version."""
        files = self._files()
        return [] if files is None else files.filter(F.col("version") == self.latest_version()).collect()

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("athlete_id"), F.lit(self.buckets)).cast("int")

    def buckets_of(self, athletes: DataFrame) -> set[int]:
        return {row[0] for row in athletes.select(self.bucket()).distinct().collect()}

    def tables(self, buckets: set[int] | None = None) -> dict[str, DataFrame] | None:
        """All tables of the latest version, or only their rows in some buckets; None before the first."""
        schemas, paths = {}, defaultdict(list)
        for row in self.listing():
            schemas[row["table_name"]] = T.StructType.fromJson(json.loads(row["schema_json"]))
            if row["path"] and (buckets is None or row["bucket"] in buckets):
                paths[row["table_name"]].append(row["path"])
        return {name: read(self.spark, schema, paths[name]) for name, schema in schemas.items()} or None

    def begin(self, buckets: set[int]) -> Change:
        """Start a version that replaces the given buckets; nothing is visible until it is committed."""
        return Change(self, buckets)


def read(spark: SparkSession, schema: T.StructType, paths: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


class Change:
    """A version being written. All rows of a replaced bucket have to be written anew."""

    def __init__(self, state: BucketedTables, buckets: set[int]):
        self.state, self.buckets = state, buckets
        self.before = state.listing()
        self.version = state.latest_version() + 1
        self.folder = f"{state.root}/v{self.version:08d}-{uuid.uuid4().hex[:8]}"
        self.schemas: dict[str, T.StructType] = {}
        self.paths: dict[str, dict[int, list[str]]] = defaultdict(lambda: defaultdict(list))

    def write(self, name: str, df: DataFrame, lie_together: bool = False) -> DataFrame:
        """Add rows to a table's replaced buckets and return them read back.

        ``lie_together`` says that rows come straight from files of their buckets and needn't be dealt out.
        """
        folder = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        keys = [k for k in CLUSTER_KEYS.get(name, ["athlete_id"]) if k in df.columns]
        rows = df.withColumn("_bucket", self.state.bucket())
        if not lie_together:
            # Small buckets share tasks and a large one is split, as their sizes turn out.
            rows = rows.hint("rebalance", "_bucket")
        rows.sortWithinPartitions("_bucket", *keys).write.partitionBy("_bucket").parquet(folder)
        self.schemas[name] = df.schema
        written = self.state.spark.read.schema(T.StructType([*df.schema, T.StructField("_bucket", T.IntegerType())])).parquet(folder)
        paths = {row[0]: f"{folder}/_bucket={row[0]}" for row in written.select("_bucket").distinct().collect()}
        for bucket, path in paths.items():
            self.paths[name][bucket].append(path)
        return read(self.state.spark, df.schema, list(paths.values()))

    def current(self, name: str, buckets: set[int]) -> DataFrame:
        """What has been written to some buckets of a table so far."""
        return read(self.state.spark, self.schemas[name], [p for b in buckets for p in self.paths[name][b]])

    def take_back(self, athletes: DataFrame, names: tuple[str, ...]) -> None:
        """Give athletes their former rows of some tables again; only their buckets are written once more."""
        buckets = self.state.buckets_of(athletes)
        former = self.state.tables(buckets) or {}
        for name in names if buckets else ():
            rows = self.current(name, buckets).join(athletes, "athlete_id", "left_anti")
            if name in former:
                rows = rows.unionByName(former[name].join(athletes, "athlete_id", "left_semi").select(*rows.columns))
            for bucket in buckets:
                self.paths[name].pop(bucket, None)
            self.write(name, rows)

    def commit(self, tag: str = "") -> int:
        head = (self.version, tag, self.state.buckets)
        schemas = {row["table_name"]: row["schema_json"] for row in self.before} | {n: s.json() for n, s in self.schemas.items()}
        rows = [(*head, name, schema, None, None) for name, schema in schemas.items()]
        rows += [(*head, row["table_name"], schemas[row["table_name"]], row["bucket"], row["path"])
                 for row in self.before if row["path"] and row["bucket"] not in self.buckets]
        rows += [(*head, name, schemas[name], bucket, path)
                 for name, found in self.paths.items() for bucket, paths in found.items() for path in paths]
        self.state.spark.createDataFrame(rows, _FILES).coalesce(1).write.mode("append").parquet(f"{self.state.root}/_versions")
        return self.version
