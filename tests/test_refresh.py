"""The dashboard's views are published together or not at all."""

from copy import copy

import pytest

from golden import golden_model
from ironledger.plans import refresh
from ironledger.plans.pipeline import staged_tables
from ironledger.plans.warehouse import Warehouse
from ironledger.session import scratch_path


def contents(warehouse):
    return {name: sorted(map(tuple, df.collect()), key=str) for name, df in warehouse.tables().items()}


def test_views_are_published_together(spark, monkeypatch):
    m = golden_model(spark)
    staged_tables(spark, m)
    warehouse = Warehouse(spark, scratch_path(spark, "t-dashboard"))
    counts = {r.view_name: r.row_count for r in refresh.refresh_dashboard(copy(m), warehouse).collect()}
    before = contents(warehouse)
    assert len(before) == 21 and counts == {name: len(rows) for name, rows in before.items()}
    assert counts["wide_sets"] == 5 and counts["overview"] == counts["current_streak"] == 1
    assert before["daily_exercise"] == sorted(map(tuple, m.daily_exercise.collect()), key=str)
    assert before["rel_strength_week"] == sorted(map(tuple, m.rel_strength_week.collect()), key=str)

    def stops(_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setitem(refresh.DASHBOARD_VIEWS, "daily_exercise", stops)
        refresh.refresh_dashboard(copy(m), warehouse)
    assert contents(warehouse) == before
    refresh.refresh_dashboard(copy(m), warehouse)
    assert contents(warehouse) == before and warehouse.latest_version() == 2
