"""Dashboard reads on a few rows made up here."""

import datetime as dt

import pytest

from golden import golden_model
from ironledger.plans import views


@pytest.fixture(scope="module")
def weeks(spark):
    return spark.sql("""
        SELECT 1L AS athlete_id, DATE(w) AS week, eid, name AS canonical_name, muscle AS muscle_group, area AS muscle_area,
               CAST(h AS DECIMAL(10,3)) AS heaviest_score, CAST(a AS DECIMAL(10,3)) AS avg_score
        FROM VALUES ('2024-01-01', 1, 'Squat', 'quads', 'Legs', 1.5, 1.2), ('2024-01-08', 2, 'Leg Curl', 'hamstrings', 'Legs', 0.5, 0.4),
                    ('2024-01-15', 3, 'Bench Press', 'chest', 'Chest', 1.1, 1.0) AS t(w, eid, name, muscle, area, h, a)""")


def eids(df):
    return sorted(r["eid"] for r in df.collect())


def test_settings_are_typed(spark):
    row = golden_model(spark).settings.first()
    assert (row["athlete_id"], row["row_id"], row["gender"], row["dob"], row["mass_unit"], row["week_start"]) == (
        7, 1, None, dt.date(1990, 5, 4), "lbs", 0)


def test_record_days_name_the_best_they_beat(spark):
    daily = spark.sql("""
        SELECT 1L AS athlete_id, 1 AS eid, 'Squat' AS canonical_name, DATE(d) AS workout_date, CAST(b AS DOUBLE) AS best_1rm
        FROM VALUES ('2024-01-01', 200), ('2024-01-02', NULL), ('2024-02-01', 200), ('2024-03-01', 210), ('2024-04-01', 205) AS t(d, b)""")
    rows = sorted((r["pr_number"], r["workout_date"].month, r["previous_best"], r["gain"]) for r in views.personal_record_timeline(daily).collect())
    assert rows == [(1, 1, None, None), (2, 3, 200.0, 10.0)]
