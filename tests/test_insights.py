"""Cross-athlete insights against brute-force Python over the same inputs."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ironledger import jobs
from ironledger.functions.kinds import int_kind, text_or_empty
from ironledger.plans import insights


@pytest.fixture(scope="module")
def folder(data_root):
    path = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("sf0.01 is not in TEST_DATA_DIR")
    return path


@pytest.fixture(scope="module")
def m(spark, folder):
    return jobs.stored(spark, folder)


def best_scores(m):
    return [tuple(r) for r in insights.best_scores(m.strength_score, m.exercises).select(
        "eid", "athlete_id", "best_score").collect()]


def test_leaderboard_ranks_with_ties(m):
    k = 3
    got = {(r["eid"], r["athlete_id"]): r["rank"] for r in insights.strength_leaderboard(
        m.strength_score, m.exercises, k).collect()}
    by_eid = defaultdict(list)
    for eid, athlete, score in best_scores(m):
        by_eid[eid].append((athlete, score))
    expected = {}
    for eid, rows in by_eid.items():
        for athlete, score in rows:
            rank = 1 + sum(1 for _, s in rows if s > score)
            if rank <= k:
                expected[(eid, athlete)] = rank
    assert got == expected


def test_cohort_percentiles_nearest_rank(m):
    cohorts = {r["athlete_id"]: r["cohort"] for r in insights.athlete_cohorts(m.settings, m.athletes).collect()}
    groups = defaultdict(list)
    for eid, athlete, score in best_scores(m):
        groups[(eid, cohorts[athlete])].append(score)
    got = {(r["eid"], r["cohort"]): r for r in insights.cohort_strength_percentiles(
        m.strength_score, m.exercises, m.settings, m.athletes).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for name, q in (("p50", 50), ("p90", 90), ("p99", 99)):
            expected = values[max(math.ceil(q * n / 100), 1) - 1]
            assert got[key][name] == expected, (key, name)
        assert got[key]["athletes"] == n and got[key]["max_score"] == values[-1]


def test_active_athletes_within_five_percent(m):
    from ironledger.functions.metrics import utc_date, week_of

    exact = {r["week"]: r["n"] for r in m.sessions.filter(F.col("starttime").isNotNull()).groupBy(
        week_of(utc_date(F.col("starttime"))).alias("week")).agg(F.count_distinct("athlete_id").alias("n")).collect()}
    got = {r["week"]: r["active_athletes"] for r in insights.approx_weekly_active_athletes(m.sessions).collect()}
    assert set(got) == set(exact)
    for week, n in exact.items():
        assert got[week] >= 1 and abs(got[week] - n) <= 0.05 * n


def test_name_components_match_union_find(spark, m):
    rows = m.landed.rows("exercise_log_rows").select(
        "athlete_id", int_kind(F.col("eid"), "int").alias("eid"), text_or_empty(F.col("ename")).alias("name")).filter(
        F.col("eid").isNotNull() & (F.col("name") != "")).distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for r in rows:
        groups[(r["athlete_id"], r["eid"])].append(r["name"])
        find(r["name"])
    for names in groups.values():
        for other in names[1:]:
            a, b = find(names[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for name in parent:
        members[find(name)].append(name)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r["name"]: (r["component"], r["names_in_component"]) for r in
           insights.exercise_rename_components(m.landed.rows("exercise_log_rows")).collect()}
    assert got == expected


def test_learned_labels_agree_with_seed(m):
    model = insights.train_label_model(m.lookups.seed)
    assert insights.seed_agreement(model, m.lookups.seed) >= 0.8
    groups = {r["muscle_group"] for r in m.lookups.seed.select("muscle_group").distinct().collect()}
    out = insights.learned_muscle_labels(m.exercises, m.classified, m.lookups.seed, m.lookups.overrides, model)
    for r in out.collect():
        assert r["predicted_group"] in groups and 0.0 <= r["confidence"] <= 1.0
