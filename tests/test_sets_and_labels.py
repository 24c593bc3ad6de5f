"""Packed strings, set types, label precedence and the nearest-date join."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from golden import lookups
from ironledger.operators.labels import classify_exercises, enrich_exercises, merge_muscle_map
from ironledger.operators.nearest import nearest_join
from ironledger.operators.sets import normalise_set_type, parsed_pieces


def pieces(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    return [(r["weight_lbs"], r["reps"]) for r in df.select(F.explode(parsed_pieces(F.col("t"))).alias("p")).select(
        "p.*").collect()]


def test_packed_pieces(spark):
    got = pieces(spark, "bad,5x,1x2x3,x8,22.5x8.9,12,5x8,135X5, 95 x 8 ,,0x10,nanx3")
    assert [(float(w), r) for w, r in got] == [(22.5, 8), (5.0, 8), (135.0, 5), (95.0, 8), (0.0, 10)]
    assert pieces(spark, "") == []


@pytest.mark.parametrize("raw,expected", [("Warm Up", "warm-up"), (" warm up", "warm-up"), ("WARMUP", "warm-up"),
                                          ("dropset", "default"), ("drop", "drop"), ("", "default"),
                                          (None, "default"), ("mystery", "default"), ("FAILURE ", "failure")])
def test_set_types(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(normalise_set_type(F.col("t")).alias("x")).collect()[0]["x"] == expected


RULES = [
    (1, "exact", "Deadlift (Trap Bar)", "quads", "legs", True),
    (2, "pattern", "deadlift", "hamstrings", "legs", True),
    (3, "pattern", "\\bfly|flye|pec ?deck", "chest", "push", False),
    (4, "pattern", "rear delt|reverse fly|face pull", "rear delts", "pull", False),
]


def test_rule_order_exact_and_blank(spark):
    ex = spark.createDataFrame([(1, 1, "Reverse Fly"), (1, 2, "Deadlift (Trap Bar)"), (1, 3, "deadlift (trap bar)"),
                                (1, 4, ""), (1, 5, "Face Pull")], "athlete_id bigint, eid int, canonical_name string")
    got = {r["eid"]: r["muscle_group"] for r in classify_exercises(ex, lookups(spark, RULES).rules).collect()}
    assert got == {1: "chest", 2: "quads", 3: "hamstrings", 4: "Other", 5: "rear delts"}


def test_label_precedence_and_idempotence(spark):
    ts = dt.datetime(2024, 1, 1)
    lk = lookups(spark, RULES,
                 seed=[(10, "x", "seeded", "push", True), (11, "y", "seeded", "push", True)],
                 overrides=[(11, "edited", "pull", False, "hand_edit", ts),
                            (12, "forced", "pull", None, "forced", ts), (12, "edited", "legs", True, "hand_edit", ts)])
    ex = spark.createDataFrame([(1, 10, "Face Pull", True), (1, 11, "Face Pull", True), (1, 12, "Face Pull", True),
                                (1, 13, "Face Pull", True)],
                               "athlete_id bigint, eid int, canonical_name string, is_system boolean")
    cls = classify_exercises(ex, lk.rules)
    first = merge_muscle_map(ex, cls, lk.seed, lk.overrides)
    got = {r["eid"]: (r["muscle_group"], r["is_compound"]) for r in first.collect()}
    assert got == {10: ("seeded", True), 11: ("edited", False), 12: ("forced", True), 13: ("rear delts", False)}
    again = merge_muscle_map(ex, cls, lk.seed, lk.overrides, stored=first)
    assert sorted(again.collect()) == sorted(first.collect())
    enriched = enrich_exercises(ex, first).filter("eid = 13").collect()[0]
    assert enriched["equipment"] is None and enriched["movement"] == "pull"


def brute_nearest(left, right):
    out = {}
    for (a, d) in left:
        cands = [(abs((rd - d).days), rd, v) for (ra, rd, v) in right if ra == a]
        if cands:
            best = min(cands, key=lambda c: (c[0], c[1]))
            out[(a, d)] = best[2]
    return out


def test_nearest_join_equals_brute_force(spark):
    rnd = random.Random(7)
    base = dt.date(2024, 1, 1)
    left = {(a, base + dt.timedelta(days=rnd.randint(0, 60))) for a in range(4) for _ in range(25)}
    right = {}
    for a in range(3):
        for _ in range(6):
            right[(a, base + dt.timedelta(days=rnd.randint(0, 60)))] = rnd.randint(100, 300)
    right_rows = [(a, d, v) for (a, d), v in right.items()]
    ldf = spark.createDataFrame(sorted(left), "athlete_id bigint, workout_date date")
    rdf = spark.createDataFrame(right_rows, "athlete_id bigint, mydate date, bodyweight_lbs int")
    got = {(r["athlete_id"], r["workout_date"]): r["bodyweight_lbs"]
           for r in nearest_join(ldf, rdf, ["athlete_id"], "workout_date", "mydate", ["bodyweight_lbs"]).collect()}
    assert got == brute_nearest(sorted(left), right_rows)
