"""Analytics views over the typed tables, one lazy DataFrame function each.

Working sets are all sets except warm-ups. Filtered aggregates keep groups
whose sets are all warm-ups (with NULL measures) where the view says so;
filtered inputs drop them. Every key carries ``athlete_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironledger.functions.metrics import muscle_area as area_of
from ironledger.functions.metrics import round_dec, utc_date, utc_midnight, week_of
from ironledger.operators.nearest import nearest_join
from ironledger.operators.sets import LOG_COLUMNS, epley_numerator

A = ["athlete_id"]


def _working(col):
    return F.when(F.col("is_working"), col)


def muscle_area(exercises: DataFrame) -> DataFrame:
    """Each muscle group in use mapped to its body area."""
    groups = exercises.filter(F.col("muscle_group").isNotNull()).select(*A, "muscle_group").distinct()
    return groups.select(*A, "muscle_group", area_of(F.col("muscle_group")).alias("muscle_area"))


def set_facts(sets: DataFrame, logs: DataFrame) -> DataFrame:
    """Every set with what its log says about it."""
    lg = logs.select(*A, F.col("id").alias("exercise_log_id"), *LOG_COLUMNS)
    return sets.join(lg, [*A, "exercise_log_id"])


def labelled(rows: DataFrame, exercises: DataFrame) -> DataFrame:
    """Rows of an athlete's exercises with their names and labels; those of no exercise drop out."""
    return rows.join(exercises.select(*A, "eid", "canonical_name", "muscle_group", "movement", "is_compound"), [*A, "eid"])


def is_working() -> Column:
    return F.col("set_type") != "warm-up"


def wide_sets(facts: DataFrame, exercises: DataFrame, *more: str) -> DataFrame:
    """Every set with its log, exercise, labels and working flag, and further columns of the facts."""
    return labelled(facts, exercises).select(
        *A,
        F.concat_ws(":", F.col("exercise_log_id").cast("string"), F.col("set_seq").cast("string")).alias("set_id"),
        "exercise_log_id",
        "session_id",
        "eid",
        "canonical_name",
        "muscle_group",
        area_of(F.col("muscle_group")).alias("muscle_area"),
        "movement",
        "is_compound",
        "workout_date",
        set_time().alias("set_time"),
        "set_index",
        "weight_lbs",
        "reps",
        "set_type",
        is_working().alias("is_working"),
        "volume",
        "est_1rm",
        "source",
        *more,
    )


def set_time() -> Column:
    """When a set was done: by its own time, else its log's, else midnight of the workout's date."""
    return F.coalesce(F.col("set_time"), F.col("log_time"), utc_midnight(F.col("workout_date")))


def exercise_days(facts: DataFrame) -> DataFrame:
    """Daily bests and working totals by exercise id, plus the exact best 1RM numerator."""
    num = epley_numerator(F.col("weight_lbs"), F.col("reps"))
    return facts.withColumn("is_working", is_working()).groupBy(*A, "eid", "workout_date").agg(
        F.max(set_time()).alias("day_ts"),
        F.max(_working(F.col("est_1rm"))).alias("best_1rm"),
        F.max(_working(F.col("weight_lbs"))).alias("heaviest_weight"),
        F.sum(_working(F.col("volume"))).alias("working_volume"),
        F.count_if(F.col("is_working")).alias("working_sets"),
        F.sum(_working(F.col("reps"))).alias("working_reps"),
        F.max(_working(num)).alias("_best_num"),
    )


def daily_exercise_full(facts: DataFrame, exercises: DataFrame) -> DataFrame:
    """The same with labels. Sets are summed up before they meet the labels of their exercise."""
    return labelled(exercise_days(facts), exercises)


DAILY_COLUMNS = [
    "athlete_id", "eid", "canonical_name", "muscle_group", "movement", "workout_date", "day_ts",
    "best_1rm", "heaviest_weight", "working_volume", "working_sets", "working_reps",
]


def session_stats(sessions: DataFrame, wide: DataFrame) -> DataFrame:
    """Every session with its working-set totals and rest-to-work ratio."""
    totals = wide.filter(F.col("is_working") & F.col("session_id").isNotNull()).groupBy(*A, "session_id").agg(
        F.sum("volume").alias("_vol"), F.count(F.lit(1)).alias("_sets"), F.sum("reps").alias("_reps")
    )
    s = sessions.select(*A, F.col("id").alias("session_id"), "starttime", "endtime", "workout_time_s",
                        "rest_time_s", "workout_minutes", "total_exercise")
    j = s.join(totals, [*A, "session_id"], "left")
    return j.select(
        *A, "session_id", "starttime", "endtime", "workout_time_s", "rest_time_s", "workout_minutes",
        "total_exercise",
        F.coalesce(F.col("_vol"), F.lit(0).cast("decimal(33,4)")).alias("computed_volume"),
        F.coalesce(F.col("_sets"), F.lit(0).cast("bigint")).alias("total_sets"),
        F.coalesce(F.col("_reps"), F.lit(0).cast("bigint")).alias("total_reps"),
        F.when(F.col("workout_time_s") > 0,
               F.col("rest_time_s").cast("double") / F.col("workout_time_s").cast("double")).alias("rest_to_work_ratio"),
    )


def weekly_volume(wide: DataFrame) -> DataFrame:
    """Working volume, reps and sets per athlete and Monday-starting week."""
    w = wide.filter(F.col("is_working")).withColumn("week", week_of(F.col("workout_date")))
    return w.groupBy(*A, "week").agg(
        F.sum("volume").alias("volume"), F.sum("reps").alias("reps"), F.count(F.lit(1)).alias("sets")
    )


def muscle_volume_week(wide: DataFrame) -> DataFrame:
    w = wide.filter(F.col("is_working")).select(
        *A, week_of(F.col("workout_date")).alias("week"),
        F.coalesce(F.col("muscle_group"), F.lit("Other")).alias("muscle_group"), "volume")
    return w.groupBy(*A, "week", "muscle_group").agg(F.sum("volume").alias("volume"))


def movement_volume_week(wide: DataFrame) -> DataFrame:
    w = wide.filter(F.col("is_working")).select(
        *A, week_of(F.col("workout_date")).alias("week"),
        F.coalesce(F.col("movement"), F.lit("other")).alias("movement"), "volume")
    return w.groupBy(*A, "week", "movement").agg(F.sum("volume").alias("volume"))


def exercise_totals(days: DataFrame, exercises: DataFrame) -> DataFrame:
    """Lifetime working totals per exercise, rolled up from its days; labels are joined to the totals.

    Summing daily working totals avoids a distinct-count expansion over sets:
    days_trained is simply the number of days with a working set.
    """
    totals = days.filter(F.col("working_sets") > 0).groupBy(*A, "eid").agg(
        F.sum("working_volume").cast("decimal(33,4)").alias("lifetime_volume"),
        F.sum("working_sets").alias("total_sets"),
        F.sum("working_reps").alias("total_reps"),
        F.count(F.lit(1)).alias("days_trained"),
        F.max("best_1rm").alias("best_1rm"),
        F.max("heaviest_weight").alias("heaviest_weight"),
    )
    return labelled(totals, exercises).select(
        *A, "eid", "canonical_name", "muscle_group", "movement", "lifetime_volume", "total_sets", "total_reps",
        "days_trained", "best_1rm", "heaviest_weight")


def consistency(sessions: DataFrame, unit: str) -> DataFrame:
    """Sessions per athlete and UTC calendar week or month of their start."""
    s = sessions.filter(F.col("starttime").isNotNull()).select(
        *A, F.trunc(utc_date(F.col("starttime")), unit).alias("period"))
    return s.groupBy(*A, "period").agg(F.count(F.lit(1)).alias("workouts"))


def consistency_week(sessions: DataFrame) -> DataFrame:
    return consistency(sessions, "week")


def consistency_month(sessions: DataFrame) -> DataFrame:
    return consistency(sessions, "month")


BODY_COLUMNS = ["weight_lbs", "fat_pct", "chest", "arms", "waist", "calves", "hips", "thighs",
                "shoulders", "neck", "forearms"]


def bodyweight_series(bodyweight: DataFrame) -> DataFrame:
    """Measurements that have a weight, in date order (undated last)."""
    return bodyweight.filter(F.col("weight_lbs").isNotNull()).select(*A, "id", "mydate", *BODY_COLUMNS).orderBy(
        F.col("athlete_id"), F.col("mydate").asc_nulls_last(), F.col("id"))


def daily_bodyweight(bodyweight: DataFrame) -> DataFrame:
    """One weight per athlete and date: the measurement with the highest id."""
    bw = bodyweight.filter(F.col("weight_lbs").isNotNull() & F.col("mydate").isNotNull())
    return bw.groupBy(*A, "mydate").agg(F.max_by("weight_lbs", "id").alias("bodyweight_lbs"))


def date_bodyweight(logs: DataFrame, bodyweight: DataFrame) -> DataFrame:
    """Nearest recorded bodyweight for each date an athlete logged exercise."""
    return nearest_join(logs, daily_bodyweight(bodyweight), A, "workout_date", "mydate", ["bodyweight_lbs"])


def strength_score(daily_full: DataFrame, date_bw: DataFrame) -> DataFrame:
    """Daily best estimated 1RM over the nearest bodyweight, to 3 places."""
    d = daily_full.filter(F.col("best_1rm").isNotNull())
    j = d.join(date_bw, [*A, "workout_date"], "inner")
    # Narrowed so that the quotient keeps 16 places; with fewer it would be rounded twice.
    score = F.try_divide(F.col("_best_num").cast("decimal(22,4)"), F.col("bodyweight_lbs") * F.lit(30))
    return j.select(*A, "eid", "canonical_name", "workout_date", "best_1rm", "bodyweight_lbs",
                    round_dec(score, 3, "decimal(10,3)").alias("strength_score"))


def personal_records(facts: DataFrame, exercises: DataFrame, records: DataFrame) -> DataFrame:
    """Best working 1RM per exercise beside the app's highest reported record."""
    num = epley_numerator(F.col("weight_lbs"), F.col("reps"))
    best = facts.filter(is_working()).groupBy(*A, "eid").agg(
        F.max(num).alias("_num"),
        F.max("weight_lbs").alias("heaviest_set"),
        F.max_by(F.col("workout_date"),
                 F.when(num.isNotNull(), F.struct(num.alias("n"), (-F.unix_date("workout_date")).alias("d")))
                 ).alias("best_1rm_date"),
    )
    rw = Window.partitionBy(*A, "eid").orderBy(F.col("record").desc_nulls_last(), F.col("id").asc())
    top = records.filter(F.col("eid").isNotNull()).withColumn("_r", F.row_number().over(rw)).filter("_r = 1").select(
        *A, "eid", F.col("record").alias("reported_best_1rm"),
        utc_date(F.col("record_reach_time")).alias("reported_reach_date"))
    j = labelled(best, exercises).join(top, [*A, "eid"], "left")
    return j.select(
        *A, "eid", "canonical_name",
        round_dec(F.col("_num") / F.lit(30), 2, "decimal(14,2)").alias("computed_best_1rm"),
        "heaviest_set", "best_1rm_date", "reported_best_1rm", "reported_reach_date",
        round_dec((F.col("_num") - F.col("reported_best_1rm") * F.lit(30)) / F.lit(30), 2,
                  "decimal(14,2)").alias("delta_vs_reported"),
    )


def overview(athletes: DataFrame, sessions: DataFrame, wide: DataFrame, bodyweight: DataFrame,
             logs: DataFrame) -> DataFrame:
    """One headline row per athlete, zeros when there is no data."""
    s = sessions.groupBy(*A).agg(F.count(F.lit(1)).alias("total_workouts"),
                                 F.sum("workout_time_s").alias("_work_s"))
    w = wide.filter(F.col("is_working")).groupBy(*A).agg(
        F.count(F.lit(1)).alias("total_sets"), F.sum("reps").alias("total_reps"),
        F.sum("volume").alias("lifetime_volume"))
    bw = bodyweight.filter(F.col("weight_lbs").isNotNull() & F.col("mydate").isNotNull()).groupBy(*A).agg(
        F.max_by("weight_lbs", F.struct("mydate", "id")).alias("current_bodyweight"))
    lg = logs.filter(F.col("eid").isNotNull()).groupBy(*A).agg(
        F.count_distinct("eid").alias("distinct_exercises"))
    j = athletes.select(*A).join(s, A, "left").join(w, A, "left").join(bw, A, "left").join(lg, A, "left")
    return j.select(
        *A,
        F.coalesce("total_workouts", F.lit(0).cast("bigint")).alias("total_workouts"),
        F.coalesce("total_sets", F.lit(0).cast("bigint")).alias("total_sets"),
        F.coalesce("total_reps", F.lit(0).cast("bigint")).alias("total_reps"),
        F.coalesce("lifetime_volume", F.lit(0).cast("decimal(33,4)")).alias("lifetime_volume"),
        F.coalesce(F.col("_work_s").cast("double") / F.lit(3600.0), F.lit(0.0)).alias("total_hours"),
        "current_bodyweight",
        F.coalesce("distinct_exercises", F.lit(0).cast("bigint")).alias("distinct_exercises"),
    )


REL_DEC = "decimal(29,17)"


def sets_relative(facts: DataFrame, exercises: DataFrame, date_bw: DataFrame) -> DataFrame:
    """Every set with the nearest bodyweight and weight lifted relative to it.

    Sets are dealt out by date before they get the long labels of their exercise.
    """
    j = wide_sets(facts.join(date_bw, [*A, "workout_date"]), exercises, "bodyweight_lbs")
    return j.select(
        *A, "set_id", "eid", "canonical_name", "muscle_group", "muscle_area", "movement", "workout_date",
        "set_time", "weight_lbs", "reps", "set_type", "is_working", "volume", "est_1rm", "bodyweight_lbs",
        F.try_divide(F.col("weight_lbs"), F.col("bodyweight_lbs")).cast("double").alias("rel_weight"),
    )


def _rel_scores(rel: DataFrame, keys: list[str]) -> DataFrame:
    # Each ratio is exact to 17 places. The mean is first rounded to 12, so that one which
    # lies exactly between two results, such as 0.1235, is still rounded up.
    exact = F.try_divide(F.col("weight_lbs"), F.col("bodyweight_lbs"))
    r = rel.withColumn("week", week_of(F.col("workout_date")))
    return r.groupBy(*keys).agg(
        F.max(_working(exact)).alias("_max"),
        F.avg(_working(exact)).alias("_avg"),
    ).select(*keys,
             round_dec(F.col("_max"), 3, "decimal(10,3)").alias("heaviest_score"),
             round_dec(F.round("_avg", 12), 3, "decimal(10,3)").alias("avg_score"))


def rel_strength_week(facts: DataFrame, exercises: DataFrame, date_bw: DataFrame) -> DataFrame:
    """Weekly heaviest and mean relative weight per exercise over working sets.

    Sets meet only the bodyweight of their date; labels are joined to the scores.
    """
    rel = facts.withColumn("is_working", is_working()).join(date_bw, [*A, "workout_date"])
    return labelled(_rel_scores(rel, [*A, "week", "eid"]), exercises).select(
        *A, "week", "eid", "canonical_name", "muscle_group", area_of(F.col("muscle_group")).alias("muscle_area"),
        "movement", "heaviest_score", "avg_score")


def muscle_rel_strength_week(rel: DataFrame) -> DataFrame:
    """The same per muscle group, straight from the sets."""
    return _rel_scores(rel, [*A, "week", "muscle_group"])


def strength_curve(facts: DataFrame, exercises: DataFrame) -> DataFrame:
    """Heaviest working weight at each exact rep count from 1 to 20."""
    g = facts.filter(is_working() & F.col("reps").between(1, 20)).groupBy(*A, "eid", "reps").agg(
        F.max("weight_lbs").alias("max_weight"),
        F.count(F.lit(1)).alias("times_done"),
    )
    return labelled(g, exercises).select(
        *A, "eid", "canonical_name",
        F.coalesce(F.col("muscle_group"), F.lit("Other")).alias("muscle_group"),
        area_of(F.col("muscle_group")).alias("muscle_area"),
        F.coalesce(F.col("movement"), F.lit("other")).alias("movement"),
        "reps", "max_weight", "times_done",
    )


def one_rep_max(wide: DataFrame) -> DataFrame:
    """Best true single and estimated 1RM per exercise name and area."""
    num = epley_numerator(F.col("weight_lbs"), F.col("reps"))
    w = wide.filter(F.col("is_working"))
    g = w.groupBy(*A, "canonical_name", "muscle_area").agg(
        F.max(F.when(F.col("reps") == 1, F.col("weight_lbs"))).alias("best_single"),
        F.max("weight_lbs").alias("heaviest_set"),
        F.max(num).alias("_num"),
    )
    return g.select(
        *A, "canonical_name", "muscle_area", "best_single", "heaviest_set",
        F.coalesce("best_single", "heaviest_set").alias("actual_1rm"),
        F.col("best_single").isNotNull().alias("has_true_single"),
        round_dec(F.col("_num") / F.lit(30), 1, "decimal(10,1)").alias("est_1rm"),
    )


def training_weeks(sessions: DataFrame) -> DataFrame:
    """Sessions per athlete and UTC training week (Monday)."""
    s = sessions.filter(F.col("starttime").isNotNull()).select(
        *A, week_of(utc_date(F.col("starttime"))).alias("week"))
    return s.groupBy(*A, "week").agg(F.count(F.lit(1)).alias("sessions"))


def week_runs(sessions: DataFrame) -> DataFrame:
    """Maximal runs of consecutive training weeks per athlete.

    Weeks minus 7 days times their rank are constant along a run. The window
    holds one row per athlete and week, so it stays small for any athlete.
    """
    wk = training_weeks(sessions)
    w = Window.partitionBy(*A).orderBy("week")
    keyed = wk.withColumn("_run", F.date_sub(F.col("week"), (F.row_number().over(w) * 7).cast("int")))
    return keyed.groupBy(*A, "_run").agg(
        F.min("week").alias("first_week"), F.max("week").alias("last_week"),
        F.count(F.lit(1)).cast("int").alias("weeks"), F.sum("sessions").alias("sessions"))


def training_streaks(sessions: DataFrame) -> DataFrame:
    """Every run of consecutive training weeks, numbered by first week."""
    runs = week_runs(sessions)
    w = Window.partitionBy(*A).orderBy("first_week")
    return runs.select(*A, F.row_number().over(w).cast("int").alias("run_no"), "first_week", "last_week",
                       "weeks", "sessions")


def current_streak(athletes: DataFrame, sessions: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Longest run whose last week is on or after the Monday before as_of's week."""
    as_of_col = F.lit(as_of) if as_of is not None else F.current_date()
    cutoff = F.date_sub(week_of(as_of_col.cast("date")), 7)
    live = week_runs(sessions).filter(F.col("last_week") >= cutoff).groupBy(*A).agg(
        F.max("weeks").alias("_streak"))
    return athletes.select(*A).join(live, A, "left").select(
        *A, F.coalesce(F.col("_streak"), F.lit(0)).cast("int").alias("streak_weeks"))


def personal_record_timeline(daily: DataFrame) -> DataFrame:
    """Each day a new best estimated 1RM was set, with the best it beat."""
    d = daily.filter(F.col("best_1rm").isNotNull())
    w = Window.partitionBy(*A, "eid").orderBy("workout_date").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("previous_best", F.max("best_1rm").over(w))
    rec = d.filter(F.col("previous_best").isNull() | (F.col("best_1rm") > F.col("previous_best")))
    n = Window.partitionBy(*A, "eid").orderBy("workout_date")
    return rec.select(
        *A, "eid", "canonical_name", "workout_date", "best_1rm", "previous_best",
        (F.col("best_1rm") - F.col("previous_best")).alias("gain"),
        F.row_number().over(n).cast("int").alias("pr_number"),
    )
