"""Sets from two sources, never both for one log.

Before a switch-over date the app kept a log's sets only as packed text such as
``45x20,95x20``; later it also writes one row per set. A log uses its set rows
when it has any, otherwise its parsed text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironledger.functions.kinds import dec_kind, epoch_kind, int_kind, trim_ws
from ironledger.sources.landed import Landed

SET_COLUMNS = (
    "exercise_log_id",
    "set_seq",
    "set_index",
    "weight_lbs",
    "reps",
    "set_type",
    "set_time",
    "source",
)

# What a log says about each of its sets.
LOG_COLUMNS = ("session_id", "eid", "workout_date", "log_time")

SET_TYPES = ("default", "warm-up", "failure", "drop")
SOURCES = ("set_log", "parsed_string")


def parsed_pieces(raw_logs: Column) -> Column:
    """Valid ``weight x reps`` pieces of a packed string, as an array of structs.

    Pieces are split at commas and trimmed; empty ones are skipped. A piece is
    valid when splitting at ``x``/``X`` gives exactly two parts, a decimal
    weight and a number of reps truncated toward zero.
    """
    pieces = F.filter(F.transform(F.split(raw_logs, ","), lambda p: trim_ws(p)), lambda p: p != "")
    parts = F.transform(pieces, lambda p: F.split(p, "[xX]", -1))
    typed = F.transform(
        parts,
        lambda a: F.when(
            F.size(a) == 2,
            F.struct(
                dec_kind(F.try_element_at(a, F.lit(1))).alias("weight_lbs"),
                int_kind(F.try_element_at(a, F.lit(2)), "int").alias("reps"),
            ),
        ),
    )
    return F.filter(typed, lambda s: s.isNotNull() & s["weight_lbs"].isNotNull() & s["reps"].isNotNull())


def packed_sets(raw_logs: Column, log_time: Column) -> Column:
    """The sets of a log's packed text, numbered from 0, as an array of structs."""
    return F.transform(parsed_pieces(raw_logs), lambda piece, place: F.struct(
        place.alias("set_seq"), place.alias("set_index"), piece["weight_lbs"].alias("weight_lbs"),
        piece["reps"].alias("reps"), F.lit("default").alias("set_type"), log_time.alias("set_time"),
        F.lit("parsed_string").alias("source")))


def expand_packed_sets(logs: DataFrame, scope: tuple[str, ...] = ("athlete_id",)) -> DataFrame:
    """One row per valid piece of each log's packed text, numbered from 0."""
    return logs.select(
        *scope, F.col("id").alias("exercise_log_id"), F.inline(packed_sets(F.col("raw_logs"), F.col("log_time"))))


def normalise_set_type(raw: Column) -> Column:
    """Lower-cased and trimmed; warm-up spellings unified; unknown types become default."""
    s = F.lower(trim_ws(F.coalesce(raw, F.lit(""))))
    s = F.when(s.isin("warmup", "warm up"), F.lit("warm-up")).otherwise(s)
    return F.when(s.isin(*SET_TYPES), s).otherwise(F.lit("default"))


def _parent_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("exercise_log_id", int_kind(F.col("exercise_log_id"))).filter("exercise_log_id is not null")


def typed_set_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Set rows with typed values and some further columns as they are."""
    return rows.select(
        *columns,
        int_kind(F.col("exercise_log_id")).alias("exercise_log_id"),
        int_kind(F.col("set_index"), "int").alias("set_index"),
        dec_kind(F.col("weight_lbs")).alias("weight_lbs"),
        int_kind(F.col("reps"), "int").alias("reps"),
        normalise_set_type(F.col("set_type")).alias("set_type"),
        epoch_kind(F.col("log_time")).alias("set_time"),
    )


def _parents(landed: Landed, logs: DataFrame) -> DataFrame:
    return logs.select(*landed.scope, F.col("id").alias("exercise_log_id"))


def _keyed_set_rows(landed: Landed) -> DataFrame:
    return typed_set_rows(landed.rows("set_log_rows"), *landed.scope, "row_no").filter("exercise_log_id is not null")


def _numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Set rows numbered per log by set index then file order.

    Rows landed twice (same row number; a build reads one export of an athlete) are
    kept once. They fall into the same log and sort next to each other, so the copy
    check shares the shuffle and sort that number the sets.
    """
    w = Window.partitionBy(*keys).orderBy(F.coalesce(F.col("set_index"), F.lit(0)), F.col("row_no"))
    copy = F.lag("row_no").over(w) == F.col("row_no")
    rows = rows.withColumn("_copy", F.coalesce(copy, F.lit(False))).filter(~F.col("_copy"))
    return rows.withColumn("set_seq", F.row_number().over(w).cast("int"))


def clean_set_logs(landed: Landed, logs: DataFrame) -> DataFrame:
    """Set rows of built logs, each once, numbered per log."""
    keys = [*landed.scope, "exercise_log_id"]
    rows = _keyed_set_rows(landed).join(_parents(landed, logs), keys, "left_semi")
    return _numbered(rows, keys).select(*landed.scope, *SET_COLUMNS[:-1], F.lit("set_log").alias("source"))


def orphan_set_rows(landed: Landed, logs: DataFrame) -> DataFrame:
    """Set rows whose parent log id is not a built log of the same athlete."""
    keys = [*landed.scope, "exercise_log_id"]
    cols = list(dict.fromkeys([*landed.scope, "athlete_id", "export_id", "row_no", "exercise_log_id"]))
    rows = _parent_id(landed.rows("set_log_rows")).select(*cols).join(_parents(landed, logs), keys, "left_anti")
    return rows.distinct().select(*cols, F.lit("parent log not built").alias("reason"))


def with_set_metrics(sets: DataFrame) -> DataFrame:
    """Volume (weight x reps, exact) and Epley estimated 1RM as a double."""
    return sets.withColumn("volume", F.col("weight_lbs") * F.col("reps")).withColumn(
        "est_1rm", epley_numerator(F.col("weight_lbs"), F.col("reps")).cast("double") / F.lit(30.0)
    )


def epley_numerator(weight: Column, reps: Column) -> Column:
    """30 x the Epley estimate, exact: weight x (30 + reps)."""
    return weight * (reps.cast("bigint") + F.lit(30))


def sets_with_logs(landed: Landed, logs: DataFrame) -> DataFrame:
    """Per log, its set rows when it has any, else its parsed packed text; each set with what its log says.

    Set rows and logs are dealt out once, by log: the join that brings them together
    also tells which logs need their text, and the sets are numbered where they lie.
    """
    keys = [*landed.scope, "exercise_log_id"]
    parents = logs.select(*landed.scope, F.col("id").alias("exercise_log_id"), *LOG_COLUMNS, "raw_logs")
    rows = parents.join(_keyed_set_rows(landed).withColumn("_is_row", F.lit(True)), keys, "left")
    # Only a log without set rows still needs its text.
    rows = _numbered(rows.withColumn("raw_logs", F.when(F.col("_is_row").isNull(), F.col("raw_logs"))), keys)
    own = F.array(F.struct(*SET_COLUMNS[1:-1], F.lit("set_log").alias("source")))
    found = F.when(F.col("_is_row"), own).otherwise(packed_sets(F.col("raw_logs"), F.col("log_time")))
    return with_set_metrics(rows.select(*keys, *LOG_COLUMNS, F.inline(found)))


def unify_sets(landed: Landed, logs: DataFrame) -> DataFrame:
    """Per log, its set rows when it has any, else its parsed packed text."""
    return sets_with_logs(landed, logs).select(*landed.scope, *SET_COLUMNS, "volume", "est_1rm")
