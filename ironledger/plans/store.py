"""Typed tables built once per landed folder and reused by every view.

Views and reports read the stored typed tables, as dashboards read a loaded
database; only the builders themselves work from the raw landed strings. A table
is built when it is first read, with those it is made from, so a view of notes
never waits for sets. The store is keyed by a fingerprint of the landed files (path, size, modification
time), so new or changed files lead to a new build, never a stale read.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironledger.operators.sets import SET_COLUMNS, sets_with_logs, with_set_metrics
from ironledger.plans.model import Model
from ironledger.plans.warehouse import Warehouse
from ironledger.session import configure, shared_dir
from ironledger.sources.landed import (
    ATHLETE_SCOPE,
    LOOKUP_TABLES,
    SECTION_TABLES,
    Landed,
    Lookups,
    landed_snapshot,
    read_lookups,
)

# Part of the store's key: raise it when the typed tables change, so that old stores are not read.
BUILD_VERSION = b"6"

_OPEN: dict = {}


def fingerprint(spark: SparkSession, data_dir: str) -> str:
    """A digest of the landed tables' file listing (not their contents)."""
    base = data_dir.rstrip("/")
    paths = [f"{base}/{name}.parquet" for name in (*SECTION_TABLES, *LOOKUP_TABLES)]
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
        .select("path", "length", F.unix_millis("modificationTime").alias("mtime"))
        .orderBy("path").collect()
    )
    digest = hashlib.sha256(BUILD_VERSION)
    for row in listing:
        digest.update(f"{row['path']}|{row['length']}|{row['mtime']}\n".encode())
    return digest.hexdigest()[:20]


# Write order: every table after the tables it is built from, so that each
# is computed once and later tables read earlier ones back from storage.
BUILD_ORDER = (
    ("athletes", "athletes"),
    ("settings", "settings"),
    ("sessions", "sessions"),
    ("exercise_logs", "exercise_logs"),
    ("records", "records"),
    ("bodyweight", "bodyweight"),
    ("notes", "notes"),
    ("custom_exercises", "custom_exercises"),
    ("latest_names", "latest_names"),
    ("base_exercises", "base_exercises"),
    ("exercise_muscle_map", "exercise_muscle_map"),
    ("exercises", "exercises"),
    ("sets", "sets"),
    ("orphans", "orphan_set_rows"),
)


def build_model_tables(m: Model, version) -> None:
    """Write a model's tables in dependency order, swapping in the stored copies."""
    for attr, name in BUILD_ORDER:
        m.__dict__[attr] = version.write(name, m.table(attr))
    m.__dict__["clean_sets"] = m.sets.filter(F.col("source") == "set_log")


def _stored(attr: str, name: str, build=None) -> cached_property:
    """A table of the model that is built and written when it is first read."""

    def table(m: StoredModel) -> DataFrame:
        root = f"{m.root}/{name}"
        key = (m.spark.sparkContext.applicationId, root)
        if key not in _OPEN:
            warehouse = Warehouse(m.spark, root)
            tables = warehouse.tables()
            if tables is None:
                built = (build or getattr(Model, attr).func)(m)
                tables = warehouse.tables(warehouse.publish({name: built}, tag="typed_store"))
            _OPEN[key] = tables[name]
        return _OPEN[key]

    return cached_property(table)


class StoredModel(Model):
    """A model whose typed tables are kept in the store; views are derived lazily.

    The landed tables and lookups are only opened by reports and builds that ask for them.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        configure(spark)
        self.spark, self._source = spark, (spark, data_dir)
        self.root = f"{shared_dir(spark)}/typed-{fingerprint(spark, data_dir)}"
        self.stored_map, self.scope = None, ATHLETE_SCOPE

    athletes = _stored("athletes", "athletes")
    settings = _stored("settings", "settings")
    sessions = _stored("sessions", "sessions")
    exercise_logs = _stored("exercise_logs", "exercise_logs")
    records = _stored("records", "records")
    bodyweight = _stored("bodyweight", "bodyweight")
    notes = _stored("notes", "notes")
    custom_exercises = _stored("custom_exercises", "custom_exercises")
    latest_names = _stored("latest_names", "latest_names")
    base_exercises = _stored("base_exercises", "base_exercises")
    exercise_muscle_map = _stored("exercise_muscle_map", "exercise_muscle_map")
    exercises = _stored("exercises", "exercises")
    orphans = _stored("orphans", "orphan_set_rows")
    # Sets are stored with what their logs say, so that no view has to join the two;
    # readers of the plain table leave those columns in the file. Volume and estimated
    # 1RM follow from weight and reps, so they are worked out when sets are read.
    typed_sets = _stored("typed_sets", "sets", lambda m: sets_with_logs(m.landed, m.exercise_logs).drop("volume", "est_1rm"))

    @cached_property
    def set_facts(self) -> DataFrame:
        return with_set_metrics(self.typed_sets)

    @cached_property
    def sets(self) -> DataFrame:
        return self.set_facts.select("athlete_id", *SET_COLUMNS, "volume", "est_1rm")

    @cached_property
    def clean_sets(self) -> DataFrame:
        return self.sets.filter(F.col("source") == "set_log")

    @cached_property
    def landed(self) -> Landed:
        return landed_snapshot(*self._source)

    @cached_property
    def lookups(self) -> Lookups:
        return read_lookups(*self._source)


def stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All typed tables of a landed folder, building and storing those that are missing."""
    m = StoredModel(spark, data_dir)
    return {name: m.set_facts if name == "sets" else m.table(attr) for attr, name in BUILD_ORDER}
