"""All dashboard views computed in one run and published together."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ironledger.plans import quality, views
from ironledger.plans.model import Model
from ironledger.plans.warehouse import Warehouse
from ironledger.session import materialize

# Each view with the function that makes it. Views are written in this order, and
# later ones read the stored copies of those they build on.
DASHBOARD_VIEWS = {
    "muscle_area": lambda m: views.muscle_area(m.exercises),
    "wide_sets": lambda m: m.wide_sets,
    "date_bodyweight": lambda m: m.date_bodyweight,
    "daily_exercise": lambda m: m.daily_exercise,
    "sets_relative": lambda m: m.sets_relative,
    "rel_strength_week": lambda m: m.rel_strength_week,
    "muscle_rel_strength_week": lambda m: views.muscle_rel_strength_week(m.sets_relative),
    "session_stats": lambda m: views.session_stats(m.sessions, m.wide_sets),
    "weekly_volume": lambda m: views.weekly_volume(m.wide_sets),
    "muscle_volume_week": lambda m: views.muscle_volume_week(m.wide_sets),
    "movement_volume_week": lambda m: views.movement_volume_week(m.wide_sets),
    "exercise_totals": lambda m: views.exercise_totals(m.exercise_days, m.exercises),
    "consistency_week": lambda m: views.consistency_week(m.sessions),
    "consistency_month": lambda m: views.consistency_month(m.sessions),
    "bodyweight_series": lambda m: views.bodyweight_series(m.bodyweight),
    "strength_score": lambda m: m.strength_score,
    "personal_records": lambda m: views.personal_records(m.set_facts, m.exercises, m.records),
    "overview": lambda m: views.overview(m.athletes, m.sessions, m.wide_sets, m.bodyweight, m.exercise_logs),
    "strength_curve": lambda m: views.strength_curve(m.set_facts, m.exercises),
    "one_rep_max": lambda m: views.one_rep_max(m.wide_sets),
    "current_streak": lambda m: views.current_streak(m.athletes, m.sessions),
}


def refresh_dashboard(m: Model, warehouse: Warehouse) -> DataFrame:
    """Store every dashboard view and publish them as one version; returns rows per athlete and view.

    Nothing is visible before the last view is written, so readers find either the
    former views or the new ones, also after a run that stopped halfway.
    """
    version = warehouse.begin()
    for name, view in DASHBOARD_VIEWS.items():
        if name == "daily_exercise":
            m.exercise_days = materialize(m.exercise_days, "exercise-days")
        stored = version.write(name, view(m))
        if name in ("wide_sets", "date_bodyweight", "sets_relative"):
            setattr(m, name, stored)
    published = warehouse.tables(version.commit(tag="dashboard_refresh"))
    return quality.table_counts(m.athletes, published, tuple(DASHBOARD_VIEWS)).withColumnRenamed("table_name", "view_name")
