"""Landed section tables: one string table per export section.

Each ``*_rows`` table keeps every cell as the text the export held, plus
``athlete_id``, ``export_id`` (the file name; a later name is a newer snapshot
of the same history) and ``row_no`` (the record's position in its section).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ironledger.session import materialize

SECTION_TABLES = (
    "setting_rows",
    "session_rows",
    "exercise_log_rows",
    "set_log_rows",
    "record_rows",
    "profile_rows",
    "note_rows",
    "custom_exercise_rows",
)

LOOKUP_TABLES = ("muscle_seed", "label_overrides", "label_rules")

ATHLETE_SCOPE = ("athlete_id",)
FILE_SCOPE = ("athlete_id", "export_id", "received_at")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, with all files that are there now."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def latest_export(rows: DataFrame) -> DataFrame:
    """Keep, per athlete, only the rows of its greatest export_id.

    The list of newest exports, one row per athlete, is written first: Spark then
    knows its size when it plans the semi join, and broadcasts a small list instead
    of dealing out all landed rows to find that out.
    """
    newest = materialize(rows.groupBy("athlete_id").agg(F.max("export_id").alias("export_id")), "newest-exports")
    return rows.join(newest, ["athlete_id", "export_id"], "left_semi")


class LatestExports(Mapping):
    """Landed tables by name, each cut down to the newest exports when it is first asked for."""

    def __init__(self, raw: dict[str, DataFrame]):
        self.raw, self.found = raw, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.found:
            self.found[name] = latest_export(self.raw[name])
        return self.found[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self.raw)

    def __len__(self) -> int:
        return len(self.raw)


@dataclass
class Landed:
    """Section tables for one build, restricted to the rows that build uses.

    ``scope`` lists the columns that identify one independent build unit: the
    athlete for a history snapshot, or the athlete and file when every export
    file is built on its own. Every key, join and group of the builders is
    prefixed with these columns.
    """

    tables: Mapping[str, DataFrame]
    scope: tuple[str, ...] = ATHLETE_SCOPE
    athletes: DataFrame | None = field(default=None)

    def rows(self, name: str) -> DataFrame:
        return self.tables[name]


def landed_snapshot(spark: SparkSession, data_dir: str) -> Landed:
    """Each athlete's newest export, per section table, from a landing folder."""
    raw = {name: read_table(spark, data_dir, name) for name in SECTION_TABLES}
    return Landed(
        tables=LatestExports(raw),
        scope=ATHLETE_SCOPE,
        athletes=landed_athletes(raw.values()),
    )


def landed_athletes(tables) -> DataFrame:
    """Every athlete with at least one landed row in any section table."""
    ids = None
    for df in tables:
        part = df.select("athlete_id")
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def keep_last(df: DataFrame, keys: list[str], order: str = "row_no", descending: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` value.

    A ``row_number() = 1`` filter lets Spark insert a partial per-key limit
    before the shuffle, so even a key holding many rows ships one per task.
    """
    o = F.col(order).desc() if descending else F.col(order).asc()
    w = Window.partitionBy(*keys).orderBy(o)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


@dataclass
class Lookups:
    seed: DataFrame
    overrides: DataFrame
    rules: DataFrame


def read_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    return Lookups(
        seed=read_table(spark, data_dir, "muscle_seed"),
        overrides=read_table(spark, data_dir, "label_overrides"),
        rules=read_table(spark, data_dir, "label_rules"),
    )
