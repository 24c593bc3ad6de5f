"""Declarative typing of raw section rows.

A spec lists, per output column, the raw column it reads and its kind (see
:mod:`ironledger.functions.kinds`). :func:`cleanse` projects a raw table to
typed columns in one ``select``; :func:`cleanse_all` does so for several tables;
:func:`cleanse_report` counts, per column, how many non-blank cells were kept
and how many became NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.functions.kinds import KINDS, blank_null

# (output column, raw column, kind) per landed section table.
SPECS = {
    "setting_rows": [("row_id", "row_id", "bigint"), ("userid", "userid", "bigint"), ("gender", "gender", "text"),
                     ("dob", "dob", "date"),
                     ("mass_unit", "mass", "text"), ("length_unit", "length", "text"),
                     ("week_start", "week_start", "int"), ("raw_timestamp", "raw_timestamp", "datetime")],
    "session_rows": [("id", "_id", "bigint"), ("userid", "userid", "bigint"), ("day_id", "day_id", "bigint"),
                     ("total_time_s", "total_time", "int"), ("workout_time_s", "workout_time", "int"),
                     ("rest_time_s", "rest_time", "int"), ("wasted_time_s", "wasted_time", "int"),
                     ("total_exercise", "total_exercise", "int"), ("total_weight", "total_weight", "dec"),
                     ("recordbreak", "recordbreak", "int"), ("starttime", "starttime", "epoch"),
                     ("endtime", "endtime", "epoch"), ("workout_mode", "workout_mode", "int"),
                     ("calories", "calories", "dec"), ("avg_heart_rate", "avg_heart_rate", "dec"),
                     ("edit_time", "edit_time", "epoch")],
    "exercise_log_rows": [("id", "_id", "bigint"), ("userid", "userid", "bigint"), ("eid", "eid", "int"),
                          ("ename", "ename", "text"), ("session_id", "belongsession", "bigint"), ("workout_date", "mydate", "date"),
                          ("est_1rm_reported", "record", "dec"), ("is_system", "belongsys", "flag"),
                          ("log_time", "logtime", "epoch"), ("raw_logs", "logs", "text_keep")],
    "set_log_rows": [("exercise_log_id", "exercise_log_id", "bigint"), ("set_index", "set_index", "int"),
                     ("weight_lbs", "weight_lbs", "dec"), ("reps", "reps", "int"),
                     ("set_type", "set_type", "text"),
                     ("set_time", "log_time", "epoch")],
    "record_rows": [("id", "_id", "bigint"), ("userid", "userid", "bigint"), ("eid", "eid", "int"),
                    ("is_system", "belongsys", "flag"), ("record", "record", "dec"),
                    ("target_1rm", "target1rm", "dec"), ("mydate", "mydate", "date"),
                    ("record_reach_time", "recordreachtime", "epoch"), ("sort_order", "sort_order", "int")],
    "profile_rows": [("id", "_id", "bigint"), ("userid", "userid", "bigint"), ("mydate", "mydate", "date"),
                     *[(dst, src, "nonzero") for src, dst in (
                         ("weight", "weight_lbs"), ("fatpercent", "fat_pct"), ("chest", "chest"), ("arms", "arms"),
                         ("waist", "waist"), ("calves", "calves"), ("height", "height"), ("hips", "hips"),
                         ("thighs", "thighs"), ("shoulders", "shoulders"), ("neck", "neck"),
                         ("forearms", "forearms"))],
                     ("log_time", "logtime", "epoch")],
    "note_rows": [("id", "_id", "bigint"), ("userid", "userid", "bigint"), ("eid", "eid", "int"),
                  ("is_system", "belongsys", "flag"), ("mynote", "mynote", "text"), ("title", "title", "text"),
                  ("mydate", "mydate", "date"), ("log_time", "logtime", "epoch"), ("label", "label", "int"),
                  ("type", "type", "int")],
    "custom_exercise_rows": [("id", "_id", "int"), ("userid", "userid", "bigint"), ("name", "name", "text"),
                             ("description", "description", "text"),
                             *[(c, c, "int") for c in ("bodypart", "bodypart2", "bodypart3", "equip1", "equip2",
                                                       "recordtype", "unilateral")]],
}

PREFIX = ["athlete_id", "export_id", "row_no"]


def cleanse(raw: DataFrame, spec, keep=PREFIX) -> DataFrame:
    """Typed columns from a raw table by a spec of (output, raw column, kind)."""
    present = set(raw.columns)
    cols = [F.col(c) for c in keep if c in present]
    for out, src, kind in spec:
        cell = F.col(src) if src in present else F.lit(None).cast("string")
        cols.append(KINDS[kind](cell).alias(out))
    return raw.select(*cols)


def cleanse_all(tables: dict[str, DataFrame], specs=SPECS) -> DataFrame:
    """The typed rows of all tables, one for each raw row, with the name of their table.

    The columns are those of all specs; a row is NULL in those its table lacks.
    """
    parts = [cleanse(tables[name], spec).select(F.lit(name).alias("table_name"), "*") for name, spec in specs.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def cleanse_report(tables: dict[str, DataFrame], specs=SPECS) -> DataFrame:
    """Per table and column: non-blank raw cells, typed values kept, values turned NULL.

    One aggregation pass per table; the counts are partial sums combined
    across tasks.
    """
    parts = []
    for table, spec in specs.items():
        raw = tables[table]
        present = set(raw.columns)
        entries = []
        for out, src, kind in spec:
            cell = F.col(src) if src in present else F.lit(None).cast("string")
            filled = blank_null(cell).isNotNull()
            entries.append(F.struct(
                F.lit(table).alias("table_name"), F.lit(out).alias("column"), F.lit(kind).alias("kind"),
                F.count_if(filled).alias("cells"),
                F.count_if(filled & KINDS[kind](cell).isNotNull()).alias("typed"),
            ))
        row = raw.agg(F.array(*entries).alias("_cols")).select(F.inline("_cols"))
        parts.append(row.withColumn("rejected", F.col("cells") - F.col("typed")))
    return reduce(DataFrame.unionByName, parts)
