"""Training advice from the stored history: suspect entries, sudden loads and goals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.operators.medians import with_middle_values
from ironledger.operators.sets import epley_numerator

A = ["athlete_id"]


def suspect_sets(wide: DataFrame, factor: Decimal | int = 2) -> DataFrame:
    """Working sets whose estimated 1RM is more than ``factor`` times the usual one.

    The usual one is the median over all working sets of the athlete and exercise.
    Such sets are likely typing errors, which would become false records. Values are
    compared exactly, as 30 x estimate. Each comes with the best set that isn't suspect.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1")
    counting = wide.filter("is_working").withColumn("_num", epley_numerator(F.col("weight_lbs"), F.col("reps"))).filter("_num > 0")
    counts = counting.groupBy(*A, "eid", "_num").agg(F.count("*").alias("_times"))
    levels = with_middle_values(counts, [*A, "eid"], "_num", "_times")
    suspect = 2 * F.col("_num") > F.lit(Decimal(factor)) * (F.col("low") + F.col("high"))
    best = F.max(F.when(~suspect, F.col("_num"))).over(Window.partitionBy(*A, "eid"))
    found = levels.withColumn("_best", best).filter(suspect).select(
        *A, "eid", "_num", ((F.col("low") + F.col("high")).cast("double") / 60).alias("typical_1rm"),
        (F.col("_best").cast("double") / 30).alias("clean_best_1rm"))
    return counting.join(found, [*A, "eid", "_num"]).select(
        *A, "set_id", "eid", "canonical_name", "workout_date", "weight_lbs", "reps", "est_1rm", "typical_1rm", "clean_best_1rm")


def training_load_ratio(wide: DataFrame) -> DataFrame:
    """Each training day's load, and that of the last week against the mean week of the last four.

    Frames span calendar days, so days without training count as 0. There is no
    ratio before an athlete has 28 days of history, or without any load in them.
    """
    days = wide.filter("is_working").groupBy(*A, "workout_date").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("decimal(33,4)").alias("day_volume"))
    history = Window.partitionBy(*A).orderBy(F.unix_date("workout_date"))

    def last(n):
        return F.sum("day_volume").over(history.rangeBetween(1 - n, 0)).cast("decimal(33,4)")

    days = days.select("*", last(7).alias("volume_7d"), last(28).alias("volume_28d"),
                       F.date_diff("workout_date", F.min("workout_date").over(history)).alias("_since"))
    ratio = 4 * F.col("volume_7d").cast("double") / F.col("volume_28d").cast("double")
    return days.withColumn(
        "load_ratio", F.when((F.col("volume_28d") > 0) & (F.col("_since") >= 27), ratio)).drop("_since")


TREND_DAYS = 364


def goal_progress(records: DataFrame, daily_full: DataFrame) -> DataFrame:
    """How far each athlete is from the target 1RM of an exercise, and when the trend reaches it.

    The trend is the least-squares line through the daily bests of the year up to the
    exercise's latest day, so the result doesn't depend on today's date.
    """
    key = [*A, "eid"]
    goals = records.filter("eid is not null and target_1rm > 0").groupBy(*key).agg(F.max("target_1rm").alias("target_1rm"))
    days = daily_full.filter("best_1rm is not null").select(*key, "workout_date", "best_1rm", "_best_num").join(goals, key)
    days = days.withColumn("_day", F.date_diff("workout_date", F.max("workout_date").over(Window.partitionBy(*key))))
    recent = F.col("_day") >= -TREND_DAYS
    reached = F.col("_best_num") >= F.col("target_1rm") * 30
    trend = days.groupBy(*key).agg(
        F.max("best_1rm").alias("best_1rm"), F.min(F.when(reached, F.col("workout_date"))).alias("reached_date"),
        F.regr_slope(F.when(recent, F.col("best_1rm")), F.when(recent, F.col("_day"))).alias("_slope"))
    gain = F.when(F.abs("_slope") < 0.000001, 0.0).otherwise(7 * F.col("_slope"))
    left = F.when(F.col("reached_date").isNotNull(), 0.0).when(
        F.col("weekly_gain") > 0, (F.col("target_1rm").cast("double") - F.col("best_1rm")) / F.col("weekly_gain"))
    return goals.join(trend, key, "left").withColumn("weekly_gain", gain).select(
        *key, "target_1rm", "best_1rm", "reached_date", "weekly_gain", left.alias("weeks_left"))


def _longest_runs(days: DataFrame) -> DataFrame:
    """The most consecutive weeks with training per athlete and year; a week counts by its days in that year."""
    weeks = days.select(*A, "year", F.trunc("workout_date", "week").alias("week")).distinct()
    place = F.row_number().over(Window.partitionBy(*A, "year").orderBy("week"))
    runs = weeks.withColumn("_run", F.date_sub("week", 7 * place)).groupBy(*A, "year", "_run").agg(F.count("*").alias("n"))
    return runs.groupBy(*A, "year").agg(F.max("n").cast("int").alias("longest_week_run"))


def _yearly_gains(days: DataFrame) -> DataFrame:
    """Exercises whose best of a year beats that of all earlier years, and the greatest gain among them."""
    bests = days.groupBy(*A, "eid", "year").agg(F.max("best").cast("decimal(22,4)").alias("best"))
    earlier = Window.partitionBy(*A, "eid").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    better = bests.withColumn("before", F.max("best").over(earlier)).filter("before > 0 and best > before")
    gain = F.round((F.col("best") - F.col("before")) / F.col("before"), 4).cast("decimal(28,4)")
    top = F.max(F.struct(gain.alias("gain"), (-F.col("eid")).alias("eid")))
    return better.groupBy(*A, "year").agg(F.count("*").alias("new_bests"), top.alias("_top"))


def year_in_review(facts: DataFrame) -> DataFrame:
    """Each athlete's training year from working sets: days, volume, favourite exercise, longest run, gains.

    The favourite is trained on most days, then with most sets. Gains compare exact
    1RM estimates with all earlier years, so later sets never change a year.
    """
    days = facts.filter("set_type <> 'warm-up' and eid is not null").groupBy(*A, "eid", "workout_date").agg(
        F.count("*").alias("sets"), F.sum("volume").alias("volume"),
        F.max(epley_numerator(F.col("weight_lbs"), F.col("reps"))).alias("best"),
    ).withColumn("year", F.year("workout_date"))
    exercises = days.groupBy(*A, "year", "eid").agg(
        F.count("*").alias("days"), F.sum("sets").alias("sets"), F.sum("volume").alias("volume"))
    years = exercises.groupBy(*A, "year").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("decimal(33,4)").alias("volume"),
        (-F.max(F.struct("days", "sets", (-F.col("eid")).alias("eid")))["eid"]).alias("favourite_eid"))
    trained = days.select(*A, "year", "workout_date").distinct().groupBy(*A, "year").agg(F.count("*").alias("training_days"))
    key = [*A, "year"]
    joined = trained.join(years, key).join(_longest_runs(days), key).join(_yearly_gains(days), key, "left")
    return joined.select(
        *key, "training_days", "volume", "favourite_eid", "longest_week_run",
        F.coalesce("new_bests", F.lit(0).cast("bigint")).alias("new_bests"),
        (-F.col("_top.eid")).alias("top_gain_eid"), F.col("_top.gain").alias("top_gain"))
