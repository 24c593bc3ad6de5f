"""Stored typed tables: each is built when a view first reads it."""

import pytest

from golden import golden_model
from ironledger import jobs
from ironledger.plans.warehouse import Warehouse


def stored_names(spark, m):
    names = ("notes", "sessions", "exercise_logs", "sets", "exercises", "exercise_muscle_map", "orphan_set_rows")
    return {name for name in names if Warehouse(spark, f"{m.root}/{name}").tables()}


@pytest.fixture(scope="module")
def m(spark):
    return golden_model(spark)


def land(m, tmp_path):
    for name, rows in m.landed.tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    for name, rows in (("muscle_seed", m.lookups.seed), ("label_overrides", m.lookups.overrides), ("label_rules", m.lookups.rules)):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")


def test_a_view_builds_only_the_tables_it_reads(spark, m, tmp_path):
    land(m, tmp_path)
    store = jobs.stored(spark, str(tmp_path))
    assert jobs.note_annotations(spark, str(tmp_path)).count() == m.notes.count()
    assert stored_names(spark, store) == {"notes"}
    assert jobs.epley_crosscheck(spark, str(tmp_path)).first()["checked"] > 0
    assert stored_names(spark, store) == {"notes", "sessions", "exercise_logs", "sets"}
    facts = jobs.stored(spark, str(tmp_path)).set_facts
    assert sorted(map(tuple, facts.select(*m.set_facts.columns).collect()), key=str) == sorted(
        map(tuple, m.set_facts.collect()), key=str)
    # What follows from weight and reps takes no space in the store.
    assert not {"volume", "est_1rm"} & set(Warehouse(spark, f"{store.root}/sets").tables()["sets"].columns)


@pytest.mark.parametrize("job", [jobs.approx_weekly_active_athletes, jobs.learned_muscle_labels])
def test_jobs_that_need_little_of_a_table_build_none(spark, tmp_path, job):
    land(golden_model(spark, seed=[(1, "Bench Press", "chest", "push", True), (2, "Squat", "quads", "legs", True)]), tmp_path)
    job(spark, str(tmp_path)).collect()
    assert stored_names(spark, jobs.stored(spark, str(tmp_path))) == set()


def test_violations_are_found_in_stored_tables(spark, m, tmp_path):
    land(m, tmp_path)
    jobs.constraint_violations(spark, str(tmp_path)).collect()
    assert {"sets", "exercises", "exercise_logs", "orphan_set_rows"} <= stored_names(spark, jobs.stored(spark, str(tmp_path)))


def test_exercise_names_are_found_once(spark, m, tmp_path):
    land(m, tmp_path)
    store = jobs.stored(spark, str(tmp_path))
    jobs.strength_leaderboard(spark, str(tmp_path)).collect()
    assert Warehouse(spark, f"{store.root}/latest_names").tables()["latest_names"].count() == m.latest_names.count()
