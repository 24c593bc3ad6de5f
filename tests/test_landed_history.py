"""The build from landed tables, its report, and exercise ranks against independent statements."""

import os
from collections import Counter

import duckdb
import pytest

from ironledger import jobs
from ironledger.reference_sql import reference_queries
from ironledger.sources.landed import LOOKUP_TABLES, SECTION_TABLES, latest_export

PARTS = ("table_counts", "date_span", "set_source_stats", "renamed_exercises", "epley_crosscheck", "quality_gates")
COUNTED = ("sessions", "exercise_logs", "sets", "exercises", "records", "bodyweight", "notes", "custom_exercises")


@pytest.fixture
def data_dir(data_root):
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("odd is not in TEST_DATA_DIR")
    return folder


@pytest.fixture
def statements(data_dir):
    """A connection with the reference statements as tables named ``expected_...``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in (*SECTION_TABLES, *LOOKUP_TABLES):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    for name in (*PARTS, "merge_muscle_map"):
        con.execute(f"CREATE TABLE expected_{name} AS {reference_queries()[name].strip().rstrip(';')}")
    return con


def test_exercise_popularity_counts_what_athletes_log(spark, data_dir):
    system = {(r.athlete_id, r.eid) for r in jobs.exercise_list(spark, data_dir).collect() if r.is_system}
    sets = Counter((r.athlete_id, r.exercise_log_id) for r in jobs.sets_table(spark, data_dir).collect())
    athletes, logs, set_rows = {eid: set() for _, eid in system}, Counter(), Counter()
    for log in jobs.exercise_logs_table(spark, data_dir).collect():
        if (log.athlete_id, log.eid) in system:
            athletes[log.eid].add(log.athlete_id)
            logs[log.eid] += 1
            set_rows[log.eid] += sets[log.athlete_id, log.id]
    order = sorted(athletes, key=lambda eid: (-len(athletes[eid]), -logs[eid], eid))
    names = {r.eid: r.exercise_name for r in spark.read.parquet(f"{data_dir}/muscle_seed.parquet").collect()}
    expected = [(eid, names.get(eid), len(athletes[eid]), logs[eid], set_rows[eid], k) for k, eid in enumerate(order, 1)]
    assert [tuple(r) for r in jobs.exercise_popularity(spark, data_dir).orderBy("rank").collect()] == expected


def test_rows_are_not_dealt_out_to_find_the_newest_exports(spark, tmp_path):
    """A short list of newest exports is broadcast, however large the landed table is."""
    rows = spark.range(20000).selectExpr("id % 3 as athlete_id", "concat('export_', id % 2) as export_id", "id as row_no")
    rows.write.parquet(f"{tmp_path}/rows")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        newest = latest_export(spark.read.parquet(f"{tmp_path}/rows"))
        plan = newest._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan, plan
        assert {r[0] for r in newest.select("export_id").distinct().collect()} == {"export_1"}
        assert newest.count() == 10000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
