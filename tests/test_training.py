"""Training advice against plain Python; all sets, logs and sessions are made up here."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

import pytest

from ironledger.operators.intervals import containing_intervals
from ironledger.plans import training, views

DAY = dt.date(2023, 12, 20)
WIDE = ("athlete_id long, set_id string, eid int, canonical_name string, muscle_group string, movement string, workout_date date, "
        "set_time timestamp, weight_lbs decimal(12,4), reps int, is_working boolean, volume decimal(23,4), est_1rm double, "
        "set_type string, log_time timestamp")


def a_set(athlete, n, eid, day, weight, reps, working=True):
    weight = None if weight is None else Decimal(weight)
    volume = None if weight is None or reps is None else weight * reps
    estimate = None if volume is None else float(weight * (30 + reps)) / 30
    return (athlete, f"{n}:0", eid, f"lift {eid}", "abs", "core", DAY + dt.timedelta(day), None, weight, reps, working, volume, estimate,
            "drop" if working else "warm-up", None)


def daily(spark, sets):
    facts = spark.createDataFrame(sets, WIDE)
    labels = facts.selectExpr("athlete_id", "eid", "canonical_name", "muscle_group", "movement", "true AS is_compound").distinct()
    return views.daily_exercise_full(facts.drop("canonical_name", "muscle_group", "movement", "is_working"), labels)


def random_sets(seed, n=400):
    draw = random.Random(seed)
    return [a_set(draw.choice([1, 1, 1, 2]), k, draw.randrange(3), draw.choice([*range(80), 200, 201]),
                  draw.choice([None, "0", "45.5", "100", "135", "210", "420"]), draw.choice([None, 1, 5, 8]), draw.random() > 0.1)
            for k in range(n)]


@pytest.mark.parametrize("factor", [2, Decimal("1.5")])
def test_suspect_sets_lie_far_above_the_median(spark, factor):
    # Three sets at 100, one at exactly double and one just above.
    edge = [a_set(3, k, 9, 0, weight, 30) for k, weight in enumerate(["100", "100", "100", "200", "200.0001"])]
    sets = random_sets(1) + edge
    groups = defaultdict(list)
    for s in sets:
        if s[10] and s[12]:
            groups[s[0], s[2]].append((s[8] * (30 + s[9]), s[1]))
    expected = {}
    for (athlete, _), own in groups.items():
        usual = median(num for num, _ in own)
        clean = max(num for num, _ in own if num <= factor * usual)
        for num, set_id in own:
            if num > factor * usual:
                expected[athlete, set_id] = (pytest.approx(float(usual) / 30), pytest.approx(float(clean) / 30))
    wide = spark.createDataFrame(sets, WIDE)
    found = {(r.athlete_id, r.set_id): (r.typical_1rm, r.clean_best_1rm) for r in training.suspect_sets(wide, factor).collect()}
    assert found == expected
    assert ((3, "3:0") in found) == (factor < 2) and (3, "4:0") in found


def test_load_ratio_spans_calendar_days(spark):
    sets = random_sets(2)
    days = defaultdict(dict)
    for s in sets:
        if s[10]:
            days[s[0]][s[6]] = days[s[0]].get(s[6], 0) + (s[11] or 0)
    found = training.training_load_ratio(spark.createDataFrame(sets, WIDE)).collect()
    assert len(found) == sum(map(len, days.values()))
    for r in found:
        own = days[r.athlete_id]
        week, month = (sum(v for d, v in own.items() if 0 <= (r.workout_date - d).days < n) for n in (7, 28))
        assert (r.day_volume, r.volume_7d, r.volume_28d) == (own[r.workout_date], week, month)
        known = month > 0 and (r.workout_date - min(own)).days >= 27
        assert r.load_ratio == (pytest.approx(float(4 * week / month)) if known else None)


def test_equal_loads_give_a_ratio_of_one(spark):
    sets = [a_set(1, k, 1, k, "33.3333", 7) for k in range(60)]
    ratios = [r.load_ratio for r in training.training_load_ratio(spark.createDataFrame(sets, WIDE)).orderBy("workout_date").collect()]
    assert ratios == [None] * 27 + [1.0] * 33


def test_goals_follow_the_trend_of_the_last_year(spark):
    sets = [
        *[a_set(1, k, 1, 7 * k, str(100 + k), 30) for k in range(60)],  # two pounds of estimate a week, for over a year
        a_set(1, 90, 2, 0, "50", 30), a_set(1, 91, 2, 10, "50", 30), a_set(1, 92, 3, 0, "100", 30), a_set(1, 93, 3, 5, "90", 30),
    ]
    goals = spark.createDataFrame(
        [(1, 1, Decimal(400)), (1, 1, Decimal(300)), (1, 2, Decimal(200)), (1, 3, Decimal(200)), (1, 4, Decimal(50)),
         (1, None, Decimal(50)), (1, 5, Decimal(0)), (2, 1, Decimal(90))], "athlete_id long, eid int, target_1rm decimal(12,4)")
    found = {(r.athlete_id, r.eid): tuple(r)[2:] for r in training.goal_progress(goals, daily(spark, sets)).collect()}
    assert found == {
        (1, 1): (400, 318.0, None, pytest.approx(2), pytest.approx(41)),
        (1, 2): (200, 100.0, None, 0.0, None),
        (1, 3): (200, 200.0, DAY, pytest.approx(-28), 0.0),
        (1, 4): (50, None, None, None, None),
        (2, 1): (90, None, None, None, None),
    }


def test_points_find_the_intervals_that_hold_them(spark):
    draw = random.Random(4)
    start = dt.datetime(2024, 1, 30)

    def time(spread):
        return draw.choice([None, *[start + dt.timedelta(hours=draw.randrange(spread)) for _ in range(9)]])

    intervals = [(draw.randrange(3), k + (1 << 62), begin := time(200), begin and draw.choice([begin, begin - dt.timedelta(hours=1), time(200)]))
                 for k in range(60)]
    points = [(draw.randrange(4), k, time(220)) for k in range(300)]
    expected = {}
    for athlete, log, at in points:
        held = [i for a, i, begin, end in intervals if a == athlete and None not in (begin, end, at) and begin <= at <= end]
        expected[log] = (len(held), held[0] if len(held) == 1 else None)
    found = containing_intervals(
        spark.createDataFrame(points, "athlete_id long, log long, at timestamp"),
        spark.createDataFrame(intervals, "athlete_id long, session_id long, begin timestamp, finish timestamp"),
        ["athlete_id"], "at", "begin", "finish", "session_id", slice_days=1)
    assert {r.log: (r.candidates, r.session_id) for r in found.collect()} == expected


def test_scores_are_rounded_once(spark):
    # 306.6667 / 221.5 is 1.3844996.
    weights = spark.sql(f"SELECT 1L AS athlete_id, DATE'{DAY}' AS workout_date, CAST(221.5 AS DECIMAL(12,4)) AS bodyweight_lbs")
    assert views.strength_score(daily(spark, [a_set(1, 1, 1, 0, "230", 10)]), weights).first().strength_score == Decimal("1.384")
