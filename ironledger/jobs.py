"""Runnable jobs: each takes a SparkSession and a folder of landed tables.

The folder holds one Parquet table per landed section (``session_rows``,
``exercise_log_rows`` ...), the raw ``export_files`` and the three label
lookups. Every job returns a lazy DataFrame over the whole folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironledger.functions.cleanse import cleanse_all
from ironledger.operators import merge as merge_ops
from ironledger.operators.intervals import containing_intervals
from ironledger.plans import changes, dashboard, insights, intake, pipeline, quality, refresh, training, views
from ironledger.plans.buckets import BucketedTables
from ironledger.plans.model import TYPED_TABLES, Model
from ironledger.plans.warehouse import Warehouse
from ironledger.session import configure, materialize, scratch_path, shared_dir
from ironledger.sources import exports
from ironledger.sources.landed import SECTION_TABLES, landed_snapshot, read_lookups, read_table
from ironledger.streaming import loads


def model(spark: SparkSession, data_dir: str) -> Model:
    """Builders over the raw landed strings of the folder."""
    configure(spark)
    return Model.from_dir(spark, data_dir)


def stored(spark: SparkSession, data_dir: str) -> Model:
    """Views over the folder's typed tables, built once and stored."""
    from ironledger.plans.store import StoredModel

    configure(spark)
    return StoredModel(spark, data_dir)


# typed tables ---------------------------------------------------------------

def settings_table(spark, data_dir) -> DataFrame:
    return model(spark, data_dir).settings


def sessions_table(spark, data_dir) -> DataFrame:
    return model(spark, data_dir).sessions


def latest_names_table(spark, data_dir) -> DataFrame:
    return model(spark, data_dir).latest_names


def exercise_list(spark, data_dir) -> DataFrame:
    return model(spark, data_dir).base_exercises


def exercise_logs_table(spark, data_dir) -> DataFrame:
    return model(spark, data_dir).exercise_logs


def packed_sets(spark, data_dir) -> DataFrame:
    return model(spark, data_dir).packed_sets


def _published(spark, root: str | None, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables as a new version under ``root`` (default: a new folder) and read them back."""
    warehouse = Warehouse(spark, root or scratch_path(spark, next(iter(tables))))
    return warehouse.tables(warehouse.publish(tables))


def clean_sets(spark, data_dir, warehouse_root: str | None = None) -> DataFrame:
    """Set rows of built logs; those without one are written beside them as ``orphan_set_rows``."""
    m = model(spark, data_dir)
    return _published(spark, warehouse_root, clean_set_rows=m.clean_sets, orphan_set_rows=m.orphans)["clean_set_rows"]


def sets_table(spark, data_dir, warehouse_root: str | None = None) -> DataFrame:
    return _published(spark, warehouse_root, sets=model(spark, data_dir).sets)["sets"]


def records_table(spark, data_dir) -> DataFrame:
    return model(spark, data_dir).records


def bodyweight_table(spark, data_dir) -> DataFrame:
    return model(spark, data_dir).bodyweight


def notes_table(spark, data_dir) -> DataFrame:
    return model(spark, data_dir).notes


def custom_exercises_table(spark, data_dir) -> DataFrame:
    return model(spark, data_dir).custom_exercises


def classified_exercises(spark, data_dir) -> DataFrame:
    return model(spark, data_dir).classified


def muscle_map(spark, data_dir, map_root: str | None = None) -> DataFrame:
    """The label map, merged into the one stored under ``map_root``, which no refresh of other tables touches."""
    configure(spark)
    root = map_root or scratch_path(spark, "muscle-map")
    before = Warehouse(spark, root).tables()
    m = Model(landed_snapshot(spark, data_dir), read_lookups(spark, data_dir),
              stored_map=before and before["exercise_muscle_map"])
    return _published(spark, root, exercise_muscle_map=m.exercise_muscle_map)["exercise_muscle_map"]


def exercises_table(spark, data_dir, warehouse_root: str | None = None) -> DataFrame:
    return _published(spark, warehouse_root, exercises=model(spark, data_dir).exercises)["exercises"]


# views ----------------------------------------------------------------------

def muscle_areas(spark, data_dir) -> DataFrame:
    return views.muscle_area(stored(spark, data_dir).exercises)


def wide_set_facts(spark, data_dir) -> DataFrame:
    return stored(spark, data_dir).wide_sets


def daily_exercise(spark, data_dir) -> DataFrame:
    return stored(spark, data_dir).daily_exercise


def session_stats(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    return views.session_stats(m.sessions, m.wide_sets)


def weekly_volume(spark, data_dir) -> DataFrame:
    return views.weekly_volume(stored(spark, data_dir).wide_sets)


def muscle_volume_week(spark, data_dir) -> DataFrame:
    return views.muscle_volume_week(stored(spark, data_dir).wide_sets)


def movement_volume_week(spark, data_dir) -> DataFrame:
    return views.movement_volume_week(stored(spark, data_dir).wide_sets)


def exercise_totals(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    return views.exercise_totals(m.exercise_days, m.exercises)


def consistency_week(spark, data_dir) -> DataFrame:
    return views.consistency_week(stored(spark, data_dir).sessions)


def consistency_month(spark, data_dir) -> DataFrame:
    return views.consistency_month(stored(spark, data_dir).sessions)


def bodyweight_series(spark, data_dir) -> DataFrame:
    return views.bodyweight_series(stored(spark, data_dir).bodyweight)


def date_bodyweight(spark, data_dir) -> DataFrame:
    return stored(spark, data_dir).date_bodyweight


def strength_score(spark, data_dir) -> DataFrame:
    return stored(spark, data_dir).strength_score


def personal_records(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    return views.personal_records(m.set_facts, m.exercises, m.records)


def overview(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    return views.overview(m.athletes, m.sessions, m.wide_sets, m.bodyweight, m.exercise_logs)


def sets_relative(spark, data_dir) -> DataFrame:
    return stored(spark, data_dir).sets_relative


def rel_strength_week(spark, data_dir) -> DataFrame:
    return stored(spark, data_dir).rel_strength_week


def muscle_rel_strength_week(spark, data_dir) -> DataFrame:
    return views.muscle_rel_strength_week(stored(spark, data_dir).sets_relative)


def strength_curve(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    return views.strength_curve(m.set_facts, m.exercises)


def one_rep_max(spark, data_dir) -> DataFrame:
    return views.one_rep_max(stored(spark, data_dir).wide_sets)


def current_streak(spark, data_dir, as_of: dt.date | None = None) -> DataFrame:
    m = stored(spark, data_dir)
    return views.current_streak(m.athletes, m.sessions, as_of)


def training_streaks(spark, data_dir) -> DataFrame:
    return views.training_streaks(stored(spark, data_dir).sessions)


def personal_record_timeline(spark, data_dir) -> DataFrame:
    return views.personal_record_timeline(stored(spark, data_dir).daily_exercise)


def recovered_session_links(spark, data_dir) -> DataFrame:
    """The session of each exercise log that lost its link, where exactly one was under way at the time."""
    m = stored(spark, data_dir)
    logs = m.exercise_logs.filter("session_id is null").select(
        "athlete_id", F.col("id").alias("exercise_log_id"), "workout_date", "log_time")
    sessions = m.sessions.select("athlete_id", F.col("id").alias("session_id"), "starttime", "endtime")
    return containing_intervals(logs, sessions, ["athlete_id"], "log_time", "starttime", "endtime", "session_id")


def suspect_sets(spark, data_dir, factor=2) -> DataFrame:
    return training.suspect_sets(stored(spark, data_dir).wide_sets, factor)


def training_load_ratio(spark, data_dir) -> DataFrame:
    return training.training_load_ratio(stored(spark, data_dir).wide_sets)


def goal_progress(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    return training.goal_progress(m.records, m.daily_full)


def year_in_review(spark, data_dir) -> DataFrame:
    return training.year_in_review(stored(spark, data_dir).set_facts)


def dashboard_refresh(spark, data_dir, warehouse_root: str | None = None) -> DataFrame:
    """Compute and publish every dashboard view of the loaded tables."""
    warehouse = Warehouse(spark, warehouse_root or scratch_path(spark, "dashboard"))
    return refresh.refresh_dashboard(stored(spark, data_dir), warehouse)


# quality --------------------------------------------------------------------


def record_units(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    return quality.record_units(m.athletes, m.sets, m.exercise_logs)


def table_counts(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    return quality.table_counts(m.athletes, {n: m.table(n) for n in quality.COUNTED_TABLES})


def date_span(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    return quality.date_span(m.athletes, m.exercise_logs)


def set_source_stats(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    return quality.set_source_stats(m.athletes, m.clean_sets, m.sets, m.orphans)


def renamed_exercises(spark, data_dir) -> DataFrame:
    m = model(spark, data_dir)
    return quality.renamed_exercises(m.athletes, m.landed.rows("exercise_log_rows"))


def epley_crosscheck(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    return quality.epley_crosscheck(m.athletes, m.sets, m.exercise_logs)


def quality_gates(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    tables = {n: m.table(n) for n in quality.COUNTED_TABLES}
    return quality.quality_gates(quality.wide_counts(m.athletes, tables),
                                 quality.epley_crosscheck(m.athletes, m.sets, m.exercise_logs))


def constraint_violations(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    tables = {n: m.table(n) for n in ("sets", "exercises", "exercise_logs")}
    return quality.constraint_violations(quality.typed_key_rows(m.landed), tables, m.orphans)


def validation_report(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    tables = {n: m.table(n) for n in quality.COUNTED_TABLES}
    return quality.validation_report(m.athletes, tables, m.clean_sets, m.orphans,
                                     m.landed.rows("exercise_log_rows"))


# dashboard ------------------------------------------------------------------

# Default lifts followed by the lift-progression panels: one pull, one leg
# curl, one row and one press, among the most logged system exercises.
PROGRESSION_LIFTS = ["Biceps Curl (Barbell) - Wide Grip", "Leg Curl (Trap Bar) (Tempo)",
                     "Seated Row (Band) (Tempo)", "Leg Press (Dumbbell) (Tempo)"]


def drill_down(spark, data_dir, area=None, muscle="chest", exercise=None) -> DataFrame:
    return dashboard.drill_down(stored(spark, data_dir).rel_strength_week, area, muscle, exercise)


def filter_set_type(spark, data_dir, mode: str = "working") -> DataFrame:
    return dashboard.filter_set_type(stored(spark, data_dir).wide_sets, mode)


def score_series(spark, data_dir, basis: str = "heaviest") -> DataFrame:
    return dashboard.score_series(stored(spark, data_dir).rel_strength_week, basis)


def time_range(spark, data_dir, start=None, end=None) -> DataFrame:
    return dashboard.time_range(views.weekly_volume(stored(spark, data_dir).wide_sets), "week", start, end)


def dashboard_score_panel(spark, data_dir, area="Legs", muscle=None, exercise=None, start=None, end=None,
                          basis="heaviest") -> DataFrame:
    return dashboard.dashboard_score_panel(stored(spark, data_dir).rel_strength_week, area, muscle, exercise,
                                           start, end, basis)


def note_annotations(spark, data_dir) -> DataFrame:
    return dashboard.note_annotations(stored(spark, data_dir).notes)


def lift_progression(spark, data_dir, names=None) -> DataFrame:
    return dashboard.lift_progression(stored(spark, data_dir).daily_exercise,
                                      PROGRESSION_LIFTS if names is None else names)


def lift_progression_panel(spark, data_dir, names=None, start=None, end=None) -> DataFrame:
    m = stored(spark, data_dir)
    return dashboard.lift_progression_panel(m.daily_exercise, m.strength_score,
                                            PROGRESSION_LIFTS if names is None else names, start, end)


def filter_options(spark, data_dir) -> DataFrame:
    return dashboard.filter_options(stored(spark, data_dir).exercises)


# exports and loads ----------------------------------------------------------



def export_files(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def export_sections(spark, data_dir) -> DataFrame:
    configure(spark)
    return exports.export_sections(export_files(spark, data_dir))


def section_records(spark, data_dir) -> DataFrame:
    configure(spark)
    return exports.section_records(exports.export_sections(export_files(spark, data_dir)))


def export_intake(spark, data_dir, warehouse_root: str | None = None) -> DataFrame:
    """The check of every landed file; those that aren't whole are written beside it as ``files_set_aside``."""
    configure(spark)
    report = materialize(intake.export_intake(export_files(spark, data_dir)), "intake")
    aside = report.filter("not is_whole").drop("is_whole", "load_this")
    return _published(spark, warehouse_root, export_intake=report, files_set_aside=aside)["export_intake"]


def export_changes(spark, data_dir) -> DataFrame:
    configure(spark)
    return changes.export_changes(export_files(spark, data_dir), read_lookups(spark, data_dir))


def landed_history_build(spark, data_dir, warehouse_root: str | None = None) -> DataFrame:
    m = model(spark, data_dir)
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "landed-history"))
    return pipeline.landed_history_build(spark, m.landed, m.lookups, wh)[1]


def full_refresh_load(spark, data_dir, warehouse_root: str | None = None) -> DataFrame:
    configure(spark)
    state = BucketedTables(spark, warehouse_root or scratch_path(spark, "full-refresh"))
    return pipeline.full_refresh_load(spark, export_files(spark, data_dir), read_lookups(spark, data_dir), state)


def incremental_upsert_load(spark, data_dir, warehouse_root: str | None = None) -> DataFrame:
    """Merge the export files into the stored tables, which start as the landed history."""
    m = stored(spark, data_dir)
    state = BucketedTables(spark, warehouse_root or scratch_path(spark, "incremental"))
    if not state.latest_version():
        pipeline.store_tables(pipeline.model_tables(m), state)
    return pipeline.incremental_upsert_load(export_files(spark, data_dir), m.lookups, state)


# insights -------------------------------------------------------------------



def exercise_popularity(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    return insights.exercise_popularity(m.exercises, m.exercise_logs, m.sets, m.lookups.seed)


def athlete_retention(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    return insights.athlete_retention(m.exercise_logs, m.landed.rows("exercise_log_rows"))


def exercise_pairs(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    return insights.exercise_pairs(m.exercise_logs, m.exercises)


def strength_leaderboard(spark, data_dir, k: int = 10) -> DataFrame:
    m = stored(spark, data_dir)
    return insights.strength_leaderboard(m.strength_score, m.exercises, k)


def cohort_strength_percentiles(spark, data_dir) -> DataFrame:
    m = stored(spark, data_dir)
    return insights.cohort_strength_percentiles(m.strength_score, m.exercises, m.settings, m.athletes)


def approx_weekly_active_athletes(spark, data_dir) -> DataFrame:
    """Sessions come from their landed rows: ids and start times are far less than the whole typed table."""
    return insights.approx_weekly_active_athletes(model(spark, data_dir).sessions)


def exercise_rename_components(spark, data_dir) -> DataFrame:
    m = model(spark, data_dir)
    shared_dir(spark)
    return insights.exercise_rename_components(m.landed.rows("exercise_log_rows"))


def learned_muscle_labels(spark, data_dir, warehouse_root: str | None = None) -> DataFrame:
    """Predicted labels; the model's agreement with the seed is written beside them as ``label_quality``.

    The landed rows are read once, for the few exercises that no name rule labels.
    """
    m = model(spark, data_dir)
    m.latest_names = materialize(m.latest_names, "latest-names")
    label_model = insights.train_label_model(m.lookups.seed)
    unlabelled = materialize(m.classified.filter(F.col("muscle_group") == "Other"), "unlabelled-exercises")
    labels = insights.learned_muscle_labels(unlabelled, unlabelled, m.lookups.seed, m.lookups.overrides, label_model)
    quality_row = spark.createDataFrame(
        [(insights.seed_agreement(label_model, m.lookups.seed),)], "seed_agreement double")
    return _published(spark, warehouse_root, learned_labels=labels, label_quality=quality_row)["learned_labels"]


# streams --------------------------------------------------------------------



def _table_glob(data_dir: str, name: str) -> str:
    # A file-stream source lists a folder or glob; a glob matching the one
    # table file lets a single-file table stream as it is.
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def stream_weekly_volume(spark, data_dir, state_root: str | None = None) -> DataFrame:
    configure(spark)
    root = state_root or scratch_path(spark, "stream-weekly-volume")
    return loads.stream_weekly_volume(spark, _table_glob(data_dir, "set_log_rows"), landed_snapshot(spark, data_dir),
                                      read_lookups(spark, data_dir), root)


def export_stream_load(spark, data_dir, state_root: str | None = None) -> DataFrame:
    configure(spark)
    root = state_root or scratch_path(spark, "export-stream")
    files = export_files(spark, data_dir)
    tables = loads.export_stream_load(spark, _table_glob(data_dir, "export_files"), files.schema,
                                      read_lookups(spark, data_dir), root)
    athletes = tables["merged_files"].select("athlete_id").distinct()
    return quality.table_counts(athletes, tables, TYPED_TABLES)


# typing and merges ------------------------------------------------------------



def cleanse_values(spark, data_dir) -> DataFrame:
    """Every landed row with typed columns; a cell that can't be read as its type is NULL."""
    configure(spark)
    return cleanse_all({name: read_table(spark, data_dir, name) for name in SECTION_TABLES})


def _newest_file_model(spark, data_dir) -> Model:
    files = pipeline.newest_files(export_files(spark, data_dir))
    return Model(pipeline.landed_from_files(files, pipeline.FILE_SCOPE, stage=True), read_lookups(spark, data_dir))


def upsert_by_key(spark, data_dir, warehouse_root: str | None = None) -> DataFrame:
    """Sessions of the landed history merged with those of each athlete's newest export file."""
    target = model(spark, data_dir).sessions
    batch = _newest_file_model(spark, data_dir).sessions
    merged = merge_ops.upsert_by_key(merge_ops.tag_stored(target), merge_ops.tag_incoming(batch),
                                     ["athlete_id", "id"], target.columns)
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "upsert-sessions"))
    return wh.tables(wh.publish({"sessions": merged}, tag="upsert_by_key"))["sessions"]


def replace_child_sets(spark, data_dir, warehouse_root: str | None = None) -> DataFrame:
    """Landed sets with every log that has sets in the newest export file replaced by those."""
    target = model(spark, data_dir).sets
    batch = _newest_file_model(spark, data_dir).sets
    merged = merge_ops.replace_child_rows(merge_ops.tag_stored(target), merge_ops.tag_incoming(batch),
                                          ["athlete_id", "exercise_log_id"], target.columns)
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "replace-sets"))
    return wh.tables(wh.publish({"sets": merged}, tag="replace_child_sets"))["sets"]
