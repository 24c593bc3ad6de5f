"""Jobs leave their tables and side reports in the folder they are given."""

from decimal import Decimal

import pytest

from ironledger import jobs
from ironledger.functions.cleanse import SPECS, cleanse_all, cleanse_report
from ironledger.plans import views
from ironledger.plans.warehouse import Warehouse
from ironledger.session import scratch_path


@pytest.mark.parametrize(("job", "tables"), [
    (jobs.clean_sets, {"clean_set_rows", "orphan_set_rows"}),
    (jobs.sets_table, {"sets"}),
    (jobs.exercises_table, {"exercises"}),
    (jobs.muscle_map, {"exercise_muscle_map"}),
    (jobs.learned_muscle_labels, {"learned_labels", "label_quality"}),
])
def test_tables_are_written(spark, data_root, job, tables):
    root = scratch_path(spark, "t-written")
    result = job(spark, f"{data_root}/sf0.001", root)
    stored = Warehouse(spark, root).tables()
    assert set(stored) == tables
    assert stored[min(tables - {"label_quality"})].count() == result.count()
    if "orphan_set_rows" in stored:
        assert {"athlete_id", "export_id", "row_no", "exercise_log_id"} <= set(stored["orphan_set_rows"].columns)
        assert stored["orphan_set_rows"].count() > 0
    if "label_quality" in stored:
        assert stored["label_quality"].first()[0] >= 0.8


def test_stored_muscle_map_is_kept_on_the_next_merge(spark, data_root):
    root = scratch_path(spark, "t-map")
    first = sorted(map(tuple, jobs.muscle_map(spark, f"{data_root}/sf0.001", root).collect()), key=str)
    again = sorted(map(tuple, jobs.muscle_map(spark, f"{data_root}/sf0.001", root).collect()), key=str)
    assert first == again
    assert Warehouse(spark, root).latest_version() == 2


def test_typed_rows_of_all_tables(spark):
    tables = {}
    for name, spec in SPECS.items():
        cells = ["12.9"] * len({src for _, src, _ in spec})
        columns = ", ".join(f"{src} string" for src in dict.fromkeys(src for _, src, _ in spec))
        tables[name] = spark.createDataFrame(
            [(1, "a", 1, *cells), (1, "a", 2, *["abc"] * len(cells))],
            f"athlete_id bigint, export_id string, row_no int, {columns}")
    rows = {(r["table_name"], r["row_no"]): r for r in cleanse_all(tables).collect()}
    assert len(rows) == 2 * len(SPECS)
    assert rows["set_log_rows", 1]["reps"] == 12 and rows["set_log_rows", 1]["weight_lbs"] == Decimal("12.9")
    assert rows["set_log_rows", 2]["reps"] is None and rows["set_log_rows", 2]["set_type"] == "abc"
    assert rows["session_rows", 1]["reps"] is None
    report = {(r["table_name"], r["column"]): r for r in cleanse_report(tables).collect()}
    assert report["set_log_rows", "reps"]["rejected"] == 1


def test_weekly_mean_between_two_results_is_rounded_up(spark):
    sets = spark.sql("""
        SELECT 1L AS athlete_id, DATE'2024-01-01' AS workout_date, 'chest' AS muscle_group, true AS is_working,
               CAST(w AS DECIMAL(12,4)) AS weight_lbs, CAST(300 AS DECIMAL(12,4)) AS bodyweight_lbs
        FROM VALUES (37), (37), (37.15) AS t(w)""")
    row = views.muscle_rel_strength_week(sets).first()
    assert (row["heaviest_score"], row["avg_score"]) == (Decimal("0.124"), Decimal("0.124"))
