"""Yearly reviews, retention and exercise pairs against plain Python; all rows are made up here."""

import calendar
import datetime as dt
import itertools
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ironledger.plans import insights, training


def test_a_year_in_review(spark):
    draw = random.Random(6)
    start = dt.date(2021, 12, 1)
    sets = []
    for _ in range(600):
        weight = draw.choice([None, Decimal(0), Decimal(50), Decimal("72.5"), Decimal(90)])
        sets.append((draw.choice([1, 2]), draw.randrange(5), start + dt.timedelta(draw.choice([*range(70), 400, 407, 800])), weight, 8,
                     draw.choice(["default", "drop", "warm-up"]), None if weight is None else weight * 8))
    expected = {}
    working = [s for s in sets if s[5] != "warm-up"]
    for athlete, year in {(s[0], s[2].year) for s in working}:
        own = [s for s in working if s[0] == athlete and s[2].year == year]
        weeks = {s[2] - dt.timedelta(s[2].weekday()) for s in own}
        run = max(next(n for n in itertools.count(1) if w + dt.timedelta(7 * n) not in weeks) for w in weeks)
        eids = {s[1] for s in own}
        favourite = min(eids, key=lambda e: (-len({s[2] for s in own if s[1] == e}), -len([s for s in own if s[1] == e]), e))
        gains = []
        for eid in eids:
            now, before = ([s[3] * 38 for s in working if s[:2] == (athlete, eid) and s[3] is not None and (s[2].year == year if k else s[2].year < year)]
                           for k in (1, 0))
            if now and before and max(now) > max(before) > 0:
                gains.append((-(max(now) / max(before) - 1).quantize(Decimal("0.0001"), ROUND_HALF_UP), eid))
        top = min(gains, default=(None, None))
        expected[athlete, year] = (len({s[2] for s in own}), sum(s[6] or 0 for s in own), favourite, run, len(gains), top[1], top[0] and -top[0])
    facts = spark.createDataFrame(
        sets, "athlete_id long, eid int, workout_date date, weight_lbs decimal(12,4), reps int, set_type string, volume decimal(23,4)")
    assert {tuple(r)[:2]: tuple(r)[2:] for r in training.year_in_review(facts).collect()} == expected


def test_retention_counts_only_months_that_are_over(spark):
    draw = random.Random(7)
    ends = {k: draw.choice(["2023-04-30", "2023-04-29", "2023-12-31", "2023-01-05", "2023-02-30", "x"]) for k in range(40)}
    logs = [(k, dt.date(2022 + draw.randrange(2), draw.randrange(1, 13), 3)) for k in range(40) for _ in range(5)]
    observed, active = defaultdict(int), defaultdict(int)
    for athlete, end in ends.items():
        months = {d.year * 12 + d.month - 1 for a, d in logs if a == athlete}
        try:
            day = dt.date.fromisoformat(end)
        except ValueError:
            continue
        for month in range(min(months), 2024 * 12):
            if dt.date(month // 12, month % 12 + 1, calendar.monthrange(month // 12, month % 12 + 1)[1]) <= day:
                key = (dt.date(min(months) // 12, min(months) % 12 + 1, 1), month - min(months))
                observed[key] += 1
                active[key] += month in months
    rows = [(k, f"athlete_id={k}/export_{day}.csv") for k, end in ends.items() for day in ("2022-01-01", end)]
    found = insights.athlete_retention(spark.createDataFrame(logs, "athlete_id long, workout_date date"),
                                       spark.createDataFrame(rows, "athlete_id long, export_id string")).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {k: (n, active[k], active[k] / n) for k, n in observed.items()}


def test_exercises_of_the_same_day_are_paired(spark):
    draw = random.Random(8)
    logs = [(draw.randrange(3), dt.date(2024, 1, draw.randrange(1, 9)), draw.choice([None, 1, 2, 3, 4, 5])) for _ in range(80)]
    exercises = [(a, e, e != 5 and (a, e) != (0, 1)) for a in range(3) for e in range(1, 6)]
    system = {(a, e) for a, e, s in exercises if s}
    days = defaultdict(set)
    for athlete, day, eid in logs:
        if (athlete, eid) in system:
            days[athlete, day].add(eid)
    expected = {}
    for a, b in itertools.combinations(range(1, 6), 2):
        both = [key for key, eids in days.items() if {a, b} <= eids]
        n_a, n_b = (sum(e in eids for eids in days.values()) for e in (a, b))
        if both:
            expected[a, b] = (len(both), len({k[0] for k in both}), n_a, n_b, pytest.approx(len(both) * len(days) / (n_a * n_b)))
    found = insights.exercise_pairs(spark.createDataFrame(logs, "athlete_id long, workout_date date, eid int"),
                                    spark.createDataFrame(exercises, "athlete_id long, eid int, is_system boolean")).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected
