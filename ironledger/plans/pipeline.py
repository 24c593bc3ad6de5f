"""Load pipelines: build, gate and publish the ten typed tables.

* :func:`landed_history_build` builds every athlete's newest landed snapshot.
* :func:`full_refresh_load` loads each athlete's newest export file and
  replaces only the athletes it carries.
* :func:`incremental_upsert_load` merges every export file by key, replacing
  the sets of touched logs, without a wipe.

Athletes are gated before publishing: one that fails keeps its previous rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironledger.operators import merge
from ironledger.operators.labels import enrich_exercises, merge_muscle_map
from ironledger.operators.sets import SET_COLUMNS
from ironledger.plans import quality
from ironledger.plans.buckets import BucketedTables, Change
from ironledger.plans.model import TYPED_TABLES, Model
from ironledger.plans.warehouse import Warehouse
from ironledger.sources.exports import FILE_KEY, export_sections, records_to_landed, section_records
from ironledger.session import materialize, scratch_path
from ironledger.sources.landed import ATHLETE_SCOPE, FILE_SCOPE, Landed, Lookups, keep_last

A = ["athlete_id"]

TABLE_KEYS = {
    "settings": ["row_id"],
    "sessions": ["id"],
    "exercise_logs": ["id"],
    "records": ["id"],
    "bodyweight": ["id"],
    "notes": ["id"],
    "custom_exercises": ["id"],
    "exercises": ["eid"],
    "exercise_muscle_map": ["eid"],
}


# Every table after those it is built from, so that each is computed once.
LOAD_ORDER = ("settings", "sessions", "exercise_logs", "records", "bodyweight", "notes", "custom_exercises",
              "exercise_muscle_map", "exercises", "sets")


def model_tables(m: Model) -> dict[str, DataFrame]:
    return {name: m.table(name) for name in TYPED_TABLES}


def newest_files(files: DataFrame) -> DataFrame:
    """Each athlete's file with the greatest export_id (ties: latest received_at)."""
    keys = files.select(*FILE_KEY).withColumn("_o", F.struct("export_id", "received_at"))
    chosen = keep_last(keys, A, order="_o").drop("_o")
    return files.join(chosen, FILE_KEY, "left_semi")


def landed_from_files(files: DataFrame, scope=ATHLETE_SCOPE, stage: bool = False) -> Landed:
    """Export files cut, parsed and reshaped like the landed section tables.

    With ``stage`` the parsed records are written once to the shared folder,
    so every table built from them reads the parse instead of repeating it.
    """
    records = section_records(export_sections(files))
    athletes = files.select("athlete_id").distinct()
    if stage:
        records = materialize(records, "export-records")
        athletes = materialize(athletes, "export-athletes")
    return Landed(tables=records_to_landed(records), scope=tuple(scope), athletes=athletes)


def staged_tables(spark: SparkSession, m: Model) -> dict[str, DataFrame]:
    """Write a model's tables once, in dependency order, to a scratch folder."""
    from ironledger.plans.store import build_model_tables

    build_model_tables(m, Warehouse(spark, scratch_path(spark, "staging")).begin())
    return model_tables(m)


def gates(athletes: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    counts = quality.wide_counts(athletes, tables)
    check = quality.epley_crosscheck(athletes, tables["sets"], tables["exercise_logs"])
    return quality.quality_gates(counts, check)


def landed_history_build(spark: SparkSession, landed: Landed, lookups: Lookups,
                         warehouse: Warehouse) -> tuple[int, DataFrame]:
    """Build the ten tables from landed snapshots, write them with the orphan
    quarantine and validation report, and return (version, row counts)."""
    from ironledger.plans.store import build_model_tables

    m = Model(landed, lookups)
    version = warehouse.begin()
    build_model_tables(m, version)
    tables = model_tables(m)
    report = quality.validation_report(m.athletes, tables, m.clean_sets, m.orphans,
                                       landed.rows("exercise_log_rows"))
    version.write("validation_report", report)
    stored = warehouse.tables(version.commit(tag="landed_history_build"))
    athletes = stored["validation_report"].select(*A)
    return version, quality.table_counts(athletes, stored, TYPED_TABLES)


def full_refresh_load(spark: SparkSession, files: DataFrame, lookups: Lookups, state: BucketedTables) -> DataFrame:
    """Load each athlete's newest export file end to end and report per athlete.

    Every table is written once, in the buckets of the loaded athletes; the label
    map of earlier loads is kept.
    """
    chosen = newest_files(files)
    landed = landed_from_files(chosen, stage=True)
    athletes = landed.athletes
    change = state.begin(state.buckets_of(athletes))
    previous = state.tables(change.buckets) or {}
    stored_map = previous["exercise_muscle_map"].join(athletes, A, "left_semi") if previous else None
    m = Model(landed, lookups, stored_map=stored_map)
    m.base_exercises = materialize(m.base_exercises, "base-exercises")
    for name in LOAD_ORDER:
        setattr(m, name, change.write(name, m.table(name)))
    built = model_tables(m)
    gate = materialize(gates(athletes, built), "gates")
    counts = quality.wide_counts(athletes, built)
    span = quality.date_span(athletes, built["exercise_logs"])
    export_ids = chosen.groupBy(*A).agg(F.max("export_id").alias("export_id"))
    report = change.write("load_report", counts.join(span, A).join(gate, A).join(export_ids, A).select(
        *A, "export_id", *quality.COUNTED_TABLES, "first_workout", "last_workout", "ok", "problems"))
    for name, rows in previous.items():
        change.write(name, rows.join(athletes, A, "left_anti"))
    change.take_back(gate.filter("not ok").select(*A), LOAD_ORDER)
    change.commit("full_refresh_load")
    return report


def _file_build(files: DataFrame, lookups: Lookups) -> Model:
    """Every file built on its own: keys and joins are scoped to the file."""
    m = Model(landed_from_files(files, FILE_SCOPE, stage=True), lookups)
    staged_tables(files.sparkSession, m)
    return m


def merge_files(target: dict[str, DataFrame], files: DataFrame, lookups: Lookups,
                arrival_first: bool = False) -> dict[str, DataFrame]:
    """Merge every export file into the target tables by key, in file order.

    Keyed tables take, per key, the row of the last file carrying it; a log's
    sets come from the last file that has any for it; the label map only
    gains exercise ids it lacks, labelled by their name in the first file that
    carries them. So merging files together equals merging them one by one.
    """
    fb = _file_build(files, lookups)
    out = {}
    for name in ("settings", "sessions", "exercise_logs", "records", "bodyweight", "notes", "custom_exercises"):
        cols = target[name].columns
        incoming = merge.tag_incoming(fb.table(name), arrival_first=arrival_first)
        out[name] = merge.upsert_by_key(merge.tag_stored(target[name]), incoming, [*A, *TABLE_KEYS[name]], cols)
    base_cols = ["athlete_id", "eid", "canonical_name", "is_system"]
    base_target = target["exercises"].select(*base_cols)
    incoming = merge.tag_incoming(fb.base_exercises, arrival_first=arrival_first)
    base = merge.upsert_by_key(merge.tag_stored(base_target), incoming, [*A, "eid"], base_cols)
    first_named = merge.first_by_key(merge.tag_stored(base_target), incoming, [*A, "eid"], base_cols)
    set_cols = ["athlete_id", *SET_COLUMNS, "volume", "est_1rm"]
    out["sets"] = merge.replace_child_rows(
        merge.tag_stored(target["sets"]), merge.tag_incoming(fb.sets, arrival_first=arrival_first),
        [*A, "exercise_log_id"], set_cols)
    classified = _classify(first_named, lookups)
    merged_map = merge_muscle_map(base, classified, lookups.seed, lookups.overrides,
                                  stored=target["exercise_muscle_map"])
    keep = target["exercise_muscle_map"].join(merged_map.select(*A, "eid"), [*A, "eid"], "left_anti")
    out["exercise_muscle_map"] = merged_map.unionByName(keep.select(*merged_map.columns))
    out["exercises"] = enrich_exercises(base, out["exercise_muscle_map"])
    return {name: out[name] for name in TYPED_TABLES}


def _classify(base: DataFrame, lookups: Lookups) -> DataFrame:
    from ironledger.operators.labels import classify_exercises
    return classify_exercises(base, lookups.rules)


def merge_into_buckets(change: Change, target: dict[str, DataFrame], files: DataFrame, lookups: Lookups,
                       arrival_first: bool = False) -> dict[str, DataFrame]:
    """Write the replaced buckets with the files merged in; returns the rows of the files' athletes.

    Only these are compared with the files. Others in the same buckets are copied as they are.
    """
    # Written first, so that Spark knows how short the list is and sends it to the rows.
    athletes = materialize(files.select(*A).distinct(), "merged-athletes")
    own = {name: target[name].join(athletes, A, "left_semi") for name in TYPED_TABLES}
    merged = merge_files(own, files, lookups, arrival_first)
    merged = {name: change.write(name, rows) for name, rows in merged.items()}
    for name in TYPED_TABLES:
        change.write(name, target[name].join(athletes, A, "left_anti"), lie_together=True)
    return merged


def incremental_upsert_load(files: DataFrame, lookups: Lookups, state: BucketedTables) -> DataFrame:
    """Merge all export files into the stored tables, gate the athletes they touch, publish, count.

    Only the buckets of these athletes are read and written.
    """
    touched = files.select(*A).distinct()
    change = state.begin(state.buckets_of(touched))
    merged = merge_into_buckets(change, state.tables(change.buckets), files, lookups)
    failing = materialize(gates(touched, merged).filter("not ok").select(*A), "failing")
    change.take_back(failing, TYPED_TABLES)
    change.commit("incremental_upsert_load")
    stored = state.tables()
    athletes = reduce(DataFrame.unionByName, [touched, *[stored[name].select(*A) for name in TYPED_TABLES]]).distinct()
    return quality.table_counts(athletes, stored, TYPED_TABLES)


def store_tables(tables: dict[str, DataFrame], state: BucketedTables) -> None:
    """Publish whole tables as the first version that later batches are merged into."""
    change = state.begin(set(range(state.buckets)))
    for name in TYPED_TABLES:
        change.write(name, tables[name])
    change.commit("initial")
