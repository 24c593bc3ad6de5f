"""Checking landed export files before they are loaded.

A torn upload must not replace a full history, so a file is only loaded when it is
whole: it wasn't cut off, and it has the sections that the athlete's files have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.plans.model import Model
from ironledger.plans.pipeline import landed_from_files
from ironledger.sources.exports import FILE_KEY, is_cut_off, section_names
from ironledger.sources.landed import FILE_SCOPE, keep_last

A = ["athlete_id"]

# Sections that every file has, and those that it has once an earlier file had them.
ALWAYS = ("EXERCISE LOGS", "WORKOUT SESSIONS")
ONCE_SEEN = ("CUSTOM EXERCISES", "EXERCISE RECORDS", "EXERCISE SET LOGS", "NOTES", "PROFILE", "SETTING")


def _lost_logs(logs: DataFrame, order: DataFrame) -> DataFrame:
    """For each file, how many log ids of earlier files it lacks.

    Each id is counted once, where it first appears. What a file lacks is the number
    of ids that appeared before it, less those of them that it has.
    """
    first = F.min("_place").over(Window.partitionBy(*A, "id"))
    seen = logs.select(*FILE_KEY, "id").join(order, FILE_KEY).withColumn("_first", first)
    kept = seen.groupBy(*FILE_KEY).agg(F.count_if(F.col("_first") < F.col("_place")).alias("_kept"))
    new = seen.filter("_first = _place").select(*A, "_place", "id").distinct().groupBy(*A, "_place").agg(F.count("*").alias("_new"))
    before = Window.partitionBy(*A).orderBy("_place").rangeBetween(Window.unboundedPreceding, -1)
    places = order.select(*A, "_place").distinct().join(new, [*A, "_place"], "left").withColumn("_before", F.sum("_new").over(before))
    zero = F.lit(0).cast("bigint")
    return order.join(places, [*A, "_place"]).join(kept, FILE_KEY, "left").select(
        *FILE_KEY, (F.coalesce("_before", zero) - F.coalesce("_kept", zero)).alias("lost_logs"))


def export_intake(files: DataFrame) -> DataFrame:
    """Whether each landed file is whole, what it lacks, and which file of an athlete to load.

    Lost logs don't count against a file, as athletes may delete logs. Of files alike
    in athlete, name and arrival the one with the greatest body counts.
    """
    files = keep_last(files, FILE_KEY, order="body")
    logs = Model(landed_from_files(files, FILE_SCOPE, stage=True), None).exercise_logs
    place = F.dense_rank().over(Window.partitionBy(*A).orderBy("export_id"))
    read = files.select(*FILE_KEY, place.alias("_place"), section_names(F.col("body")).alias("_names"), is_cut_off(F.col("body")).alias("cut_off"))
    earlier = Window.partitionBy(*A).orderBy("_place").rangeBetween(Window.unboundedPreceding, -1)

    def lacks(name):
        return ~F.array_contains("_names", name)

    missing = [F.when(lacks(name), name) for name in ALWAYS] + [
        F.when(lacks(name) & F.max(~lacks(name)).over(earlier), name) for name in ONCE_SEEN]
    found = read.withColumn("missing_sections", F.array_sort(F.array_compact(F.array(*missing))))
    found = found.withColumn("is_whole", ~F.col("cut_off") & (F.size("missing_sections") == 0))
    newest = F.row_number().over(Window.partitionBy(*A, "is_whole").orderBy(F.desc("export_id"), F.desc("received_at")))
    return found.withColumn("load_this", F.col("is_whole") & (newest == 1)).join(
        _lost_logs(logs, read.select(*FILE_KEY, "_place")), FILE_KEY).select(
        *FILE_KEY, "cut_off", "missing_sections", "lost_logs", "is_whole", "load_this")
