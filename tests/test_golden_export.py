"""The hand-checked golden export, loaded end to end from its text."""

import datetime as dt
from decimal import Decimal

import pytest

from golden import golden_model
from ironledger.plans import  views

D = dt.date


@pytest.fixture(scope="module")
def m(spark):
    return golden_model(spark)


def rows(df, *cols, key=None):
    out = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(out, key=key or (lambda t: tuple((x is None, x) for x in t)))


def test_exercises_labelled(m):
    assert rows(m.exercises, "eid", "canonical_name", "muscle_group", "movement", "is_compound") == [
        (2001, "Flat Bench Press", "chest", "push", True),
        (2002, "Front Squat", "quads", "legs", True),
        (2003, "Exercise 2003", "Other", "other", False),
    ]


def test_logs_and_sessions(m):
    assert rows(m.exercise_logs, "id", "session_id") == [(10, 1), (11, 2), (12, None)]


def test_sets_from_one_source_per_log(m):
    got = rows(m.sets, "exercise_log_id", "set_index", "weight_lbs", "reps", "set_type", "source")
    assert got == [
        (10, 0, Decimal("100.0000"), 10, "default", "parsed_string"),
        (10, 1, Decimal("120.0000"), 5, "default", "parsed_string"),
        (11, 0, Decimal("60.0000"), 10, "warm-up", "set_log"),
        (11, 1, Decimal("150.0000"), 1, "default", "set_log"),
        (12, 0, Decimal("200.0000"), 6, "default", "parsed_string"),
    ]


def test_session_stats(m):
    got = rows(views.session_stats(m.sessions, m.wide_sets), "session_id", "computed_volume", "total_sets",
               "total_reps", "rest_to_work_ratio")
    assert got == [(1, Decimal("1600.0000"), 2, 15, 0.5), (2, Decimal("150.0000"), 1, 1, 0.25),
                   (3, Decimal("0.0000"), 0, 0, None)]


def test_weekly_volume(m):
    got = rows(views.weekly_volume(m.wide_sets), "week", "volume", "reps", "sets")
    assert got == [(D(2024, 1, 1), Decimal("1600.0000"), 15, 2), (D(2024, 1, 8), Decimal("150.0000"), 1, 1),
                   (D(2024, 1, 22), Decimal("1200.0000"), 6, 1)]


def test_strength_score_and_date_bodyweight(m):
    assert rows(m.date_bodyweight, "workout_date", "bodyweight_lbs") == [
        (D(2024, 1, 1), Decimal("200.0000")), (D(2024, 1, 8), Decimal("180.0000")),
        (D(2024, 1, 22), Decimal("180.0000"))]
    assert rows(m.strength_score, "workout_date", "strength_score") == [
        (D(2024, 1, 1), Decimal("0.700")), (D(2024, 1, 8), Decimal("0.861")), (D(2024, 1, 22), Decimal("1.333"))]


def test_personal_records(m):
    got = rows(views.personal_records(m.set_facts, m.exercises, m.records), "eid", "computed_best_1rm", "heaviest_set",
               "best_1rm_date", "reported_best_1rm", "reported_reach_date", "delta_vs_reported")
    assert got == [
        (2001, Decimal("155.00"), Decimal("150.0000"), D(2024, 1, 8), Decimal("155.0000"), D(2024, 1, 8),
         Decimal("0.00")),
        (2002, Decimal("240.00"), Decimal("200.0000"), D(2024, 1, 22), None, None, None),
    ]


def test_overview(m):
    r = views.overview(m.athletes, m.sessions, m.wide_sets, m.bodyweight, m.exercise_logs).collect()[0]
    assert (r["total_workouts"], r["total_sets"], r["total_reps"], r["lifetime_volume"], r["total_hours"],
            r["current_bodyweight"], r["distinct_exercises"]) == (
        3, 4, 22, Decimal("2950.0000"), 1.5, Decimal("180.0000"), 2)


def test_rel_strength_week(m):
    got = rows(m.rel_strength_week, "week", "heaviest_score", "avg_score")
    assert got == [(D(2024, 1, 1), Decimal("0.600"), Decimal("0.550")),
                   (D(2024, 1, 8), Decimal("0.833"), Decimal("0.833")),
                   (D(2024, 1, 22), Decimal("1.111"), Decimal("1.111"))]


def test_one_rep_max(m):
    got = rows(views.one_rep_max(m.wide_sets), "canonical_name", "best_single", "heaviest_set", "actual_1rm",
               "has_true_single", "est_1rm")
    assert got == [
        ("Flat Bench Press", Decimal("150.0000"), Decimal("150.0000"), Decimal("150.0000"), True, Decimal("155.0")),
        ("Front Squat", None, Decimal("200.0000"), Decimal("200.0000"), False, Decimal("240.0")),
    ]


@pytest.mark.parametrize("as_of,expected", [(D(2024, 1, 10), 2), (D(2024, 1, 24), 1), (D(2024, 2, 7), 0)])
def test_current_streak(m, as_of, expected):
    assert views.current_streak(m.athletes, m.sessions, as_of).collect()[0]["streak_weeks"] == expected
