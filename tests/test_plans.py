"""Plan shape: no pairwise joins, no Python outside the CSV reader."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from golden import golden_model
from ironledger import jobs
from ironledger.operators.builders import build_exercise_logs
from ironledger.operators.sets import unify_sets
from ironledger.plans import views
from ironledger.session import configure, materialize

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.fixture(scope="module")
def m(spark):
    return golden_model(spark)


def test_sets_are_summed_up_before_they_are_dealt_out(spark, m):
    """Over stored sets, nothing but sums per task reaches the first exchange."""
    facts, exercises = materialize(m.set_facts, "t-facts"), materialize(m.exercises, "t-exercises")
    for df in (views.daily_exercise_full(facts, exercises), views.strength_curve(facts, exercises),
               views.personal_records(facts, exercises, m.records)):
        plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
        scan = next(k for k, line in enumerate(plan) if "FileScan" in line and "weight_lbs" in line)
        exchange = max(k for k in range(scan) if "Exchange" in plan[k])
        assert any("functions=[partial_" in line for line in plan[exchange:scan]), "\n".join(plan)


def test_set_rows_are_read_and_dealt_out_once(spark, m):
    tables = {name: materialize(m.landed.rows(name), f"t-{name}") for name in ("set_log_rows", "exercise_log_rows")}
    landed = replace(m.landed, tables={**m.landed.tables, **tables})
    plan = unify_sets(landed, materialize(m.exercise_logs, "t-logs"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2, plan
    assert plan.count("Window [row_number()") == 1, plan


def test_packed_texts_are_dealt_out_once(spark, m):
    """Finding the sessions of logs moves ids, not the logs' texts."""
    landed = replace(m.landed, tables={**m.landed.tables, "exercise_log_rows": materialize(m.landed.rows("exercise_log_rows"), "t-logs")})
    sessions = materialize(m.sessions, "t-sessions")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = build_exercise_logs(landed, sessions)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = [line for line in text.split("\n") if re.match(r"[ :]*[+:]- \w", line)]
    depth = [len(line) - len(line.lstrip(" :+-*")) for line in plan]
    scan = next(k for k, line in enumerate(plan) if "FileScan" in line and ",logs#" in line)
    above, level = [], depth[scan]
    for k in range(scan - 1, -1, -1):
        if depth[k] < level:
            above, level = [*above, plan[k]], depth[k]
    assert sum("Exchange" in line for line in above) == 1, "\n".join(plan)


def test_shuffles_start_with_many_partitions(spark):
    """With few, the rows of one task would grow with the tables."""
    configure(spark)
    plan = spark.range(100).groupBy((F.col("id") % 10).alias("id")).count()._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan and ", 1000)" in plan, plan


def test_a_task_reads_at_most_32_mb_of_a_file(spark):
    assert configure(spark).conf.get("spark.sql.files.maxPartitionBytes") == "32m"


def summed_texts(df):
    """Aggregates that carry text along, which needs a sort and shuffles names."""
    return [x for x in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Aggregate(" in x and "any_value" in x]


def test_totals_carry_no_text(m):
    assert not summed_texts(views.exercise_totals(m.exercise_days, m.exercises))


def test_sets_meet_bodyweights_before_labels(m):
    plan = m.sets_relative._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [line for line in plan if " Join " in line or line.startswith("Join ")]
    assert "eid" in joins[0] and "workout_date" not in joins[0] and "workout_date" in joins[1], joins


def test_weekly_scores_carry_no_text(m):
    assert not summed_texts(m.rel_strength_week)


def test_small_partitions_are_joined_up_to_16_mb_a_task(spark):
    assert configure(spark).conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


def test_newest_exports_are_parsed_once(spark, data_root):
    plan = jobs._newest_file_model(spark, f"{data_root}/sf0.001").sets._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan
