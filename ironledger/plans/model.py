"""One build of the typed tables and views, wired lazily.

Every attribute is a lazy DataFrame built on first use and reused after, so a
query that needs several views shares one plan for their common inputs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ironledger.operators import builders, labels, sets
from ironledger.plans import views
from ironledger.sources.landed import Landed, Lookups, landed_snapshot, read_lookups

TYPED_TABLES = (
    "settings",
    "sessions",
    "exercise_logs",
    "sets",
    "records",
    "bodyweight",
    "notes",
    "custom_exercises",
    "exercises",
    "exercise_muscle_map",
)


class Model:
    def __init__(self, landed: Landed, lookups: Lookups, stored_map: DataFrame | None = None):
        self.landed = landed
        self.lookups = lookups
        self.stored_map = stored_map
        self.scope = landed.scope

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "Model":
        return cls(landed_snapshot(spark, data_dir), read_lookups(spark, data_dir))

    # typed tables -----------------------------------------------------------
    @cached_property
    def athletes(self) -> DataFrame:
        return self.landed.athletes

    @cached_property
    def settings(self) -> DataFrame:
        return builders.build_settings(self.landed)

    @cached_property
    def sessions(self) -> DataFrame:
        return builders.build_sessions(self.landed)

    @cached_property
    def latest_names(self) -> DataFrame:
        return builders.latest_exercise_names(self.landed)

    @cached_property
    def base_exercises(self) -> DataFrame:
        return builders.build_exercises(self.landed, self.latest_names)

    @cached_property
    def exercise_logs(self) -> DataFrame:
        return builders.build_exercise_logs(self.landed, self.sessions)

    @cached_property
    def clean_sets(self) -> DataFrame:
        return sets.clean_set_logs(self.landed, self.exercise_logs)

    @cached_property
    def orphans(self) -> DataFrame:
        return sets.orphan_set_rows(self.landed, self.exercise_logs)

    @cached_property
    def packed_sets(self) -> DataFrame:
        return sets.expand_packed_sets(self.exercise_logs, self.scope)

    @cached_property
    def sets(self) -> DataFrame:
        return sets.unify_sets(self.landed, self.exercise_logs)

    @cached_property
    def records(self) -> DataFrame:
        return builders.build_records(self.landed)

    @cached_property
    def bodyweight(self) -> DataFrame:
        return builders.build_bodyweight(self.landed)

    @cached_property
    def notes(self) -> DataFrame:
        return builders.build_notes(self.landed)

    @cached_property
    def custom_exercises(self) -> DataFrame:
        return builders.build_custom_exercises(self.landed)

    @cached_property
    def classified(self) -> DataFrame:
        return labels.classify_exercises(self.base_exercises, self.lookups.rules, self.scope)

    @cached_property
    def exercise_muscle_map(self) -> DataFrame:
        merged = labels.merge_muscle_map(
            self.base_exercises, self.classified, self.lookups.seed, self.lookups.overrides,
            self.stored_map, self.scope,
        )
        return labels.keep_stored_map(merged, self.stored_map, self.scope)

    @cached_property
    def exercises(self) -> DataFrame:
        return labels.enrich_exercises(self.base_exercises, self.exercise_muscle_map, self.scope)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    # views ------------------------------------------------------------------
    @cached_property
    def set_facts(self) -> DataFrame:
        return views.set_facts(self.sets, self.exercise_logs)

    @cached_property
    def wide_sets(self) -> DataFrame:
        return views.wide_sets(self.set_facts, self.exercises)

    @cached_property
    def exercise_days(self) -> DataFrame:
        return views.exercise_days(self.set_facts)

    @cached_property
    def daily_full(self) -> DataFrame:
        return views.labelled(self.exercise_days, self.exercises)

    @cached_property
    def daily_exercise(self) -> DataFrame:
        return self.daily_full.select(*views.DAILY_COLUMNS)

    @cached_property
    def date_bodyweight(self) -> DataFrame:
        return views.date_bodyweight(self.exercise_logs, self.bodyweight)

    @cached_property
    def strength_score(self) -> DataFrame:
        return views.strength_score(self.daily_full, self.date_bodyweight)

    @cached_property
    def sets_relative(self) -> DataFrame:
        return views.sets_relative(self.set_facts, self.exercises, self.date_bodyweight)

    @cached_property
    def rel_strength_week(self) -> DataFrame:
        return views.rel_strength_week(self.set_facts, self.exercises, self.date_bodyweight)
