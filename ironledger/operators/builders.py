"""Typed tables built from landed section rows.

Each builder reads one section table of a :class:`Landed` build, types every
cell with the value kinds, drops rows without a key, and keeps one row per
key (the one latest in the file). Keys are always prefixed by the build scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironledger.functions.kinds import (
    blank_null,
    date_kind,
    datetime_kind,
    dec_kind,
    epoch_kind,
    flag_kind,
    int_kind,
    nonzero_kind,
    text_or_empty,
)
from ironledger.sources.landed import Landed, keep_last


def _scoped(landed: Landed, *cols) -> list:
    return [*landed.scope, *cols]


def _keyed(landed: Landed, table: str, key: Column, key_name: str, extra_filter: Column | None = None) -> DataFrame:
    """Rows of ``table`` with a typed key, one per key, greatest row_no winning."""
    df = landed.rows(table).withColumn(key_name + "__k", key)
    cond = F.col(key_name + "__k").isNotNull()
    if extra_filter is not None:
        cond = cond & extra_filter
    return keep_last(df.filter(cond), _scoped(landed, key_name + "__k"))


def build_settings(landed: Landed) -> DataFrame:
    """App settings, one row per row_id; a NULL row_id is a key of its own."""
    df = landed.rows("setting_rows").withColumn("row_id__k", int_kind(F.col("row_id")))
    df = keep_last(df, _scoped(landed, "row_id__k"))
    return df.select(
        *landed.scope,
        F.col("row_id__k").alias("row_id"),
        int_kind(F.col("userid")).alias("userid"),
        F.when(F.col("gender") != "", F.col("gender")).alias("gender"),
        date_kind(F.col("dob")).alias("dob"),
        blank_null(F.col("mass")).alias("mass_unit"),
        blank_null(F.col("length")).alias("length_unit"),
        int_kind(F.col("week_start"), "int").alias("week_start"),
        datetime_kind(F.col("raw_timestamp")).alias("raw_timestamp"),
    )


def build_sessions(landed: Landed) -> DataFrame:
    """Training sessions, one row per session id, with workout minutes."""
    workout = int_kind(F.col("workout_time"), "int")
    df = landed.rows("session_rows").select(
        *landed.scope,
        "row_no",
        int_kind(F.col("_id")).alias("id"),
        int_kind(F.col("userid")).alias("userid"),
        int_kind(F.col("day_id")).alias("day_id"),
        int_kind(F.col("total_time"), "int").alias("total_time_s"),
        workout.alias("workout_time_s"),
        int_kind(F.col("rest_time"), "int").alias("rest_time_s"),
        int_kind(F.col("wasted_time"), "int").alias("wasted_time_s"),
        int_kind(F.col("total_exercise"), "int").alias("total_exercise"),
        dec_kind(F.col("total_weight")).alias("total_weight"),
        int_kind(F.col("recordbreak"), "int").alias("recordbreak"),
        epoch_kind(F.col("starttime")).alias("starttime"),
        epoch_kind(F.col("endtime")).alias("endtime"),
        int_kind(F.col("workout_mode"), "int").alias("workout_mode"),
        dec_kind(F.col("calories")).alias("calories"),
        dec_kind(F.col("avg_heart_rate")).alias("avg_heart_rate"),
        epoch_kind(F.col("edit_time")).alias("edit_time"),
        (workout.cast("double") / F.lit(60.0)).alias("workout_minutes"),
    )
    return keep_last(df.filter(F.col("id").isNotNull()), _scoped(landed, "id")).drop("row_no")


def latest_exercise_names(landed: Landed) -> DataFrame:
    """Each exercise id's name and system flag from its latest log row.

    Reads raw log rows, including those the log builder rejects. A missing log
    time counts as 0; ties go to the later file row.
    """
    df = landed.rows("exercise_log_rows").select(
        *landed.scope,
        "row_no",
        int_kind(F.col("eid"), "int").alias("eid"),
        F.coalesce(int_kind(F.col("logtime")), F.lit(0)).alias("_logtime"),
        text_or_empty(F.col("ename")).alias("latest_name"),
        flag_kind(F.col("belongsys")).alias("is_system"),
    ).filter(F.col("eid").isNotNull())
    df = df.withColumn("_order", F.struct("_logtime", "row_no"))
    df = keep_last(df, _scoped(landed, "eid"), order="_order")
    return df.select(*landed.scope, "eid", "latest_name", "is_system")


def build_exercises(landed: Landed, latest: DataFrame | None = None) -> DataFrame:
    """Logged exercises under their latest name, plus custom ones never logged."""
    if latest is None:
        latest = latest_exercise_names(landed)
    logged = latest.select(
        *landed.scope, "eid", F.col("latest_name").alias("canonical_name"), "is_system"
    )
    custom = landed.rows("custom_exercise_rows").withColumn("eid", int_kind(F.col("_id"), "int"))
    custom = custom.filter(F.col("eid").isNotNull())
    custom = custom.join(logged.select(*landed.scope, "eid"), _scoped(landed, "eid"), "left_anti")
    custom = keep_last(custom, _scoped(landed, "eid"), descending=False)
    name = blank_null(F.col("name"))
    custom = custom.select(
        *landed.scope,
        "eid",
        F.coalesce(name, F.concat(F.lit("Exercise "), F.col("eid").cast("string"))).alias("canonical_name"),
        F.lit(False).alias("is_system"),
    )
    return logged.unionByName(custom)


def build_exercise_logs(landed: Landed, sessions: DataFrame | None = None) -> DataFrame:
    """Exercise logs with a key and a real date; links to absent sessions cleared.

    Only ids travel to the sessions and back, so that the long packed texts are dealt out once.
    """
    if sessions is None:
        sessions = build_sessions(landed)
    # Undated rows must not shadow an earlier dated row with the same id, so
    # the key rule applies to dated rows only.
    rows = landed.rows("exercise_log_rows")
    log_id, session_ref = int_kind(F.col("_id")).alias("id"), int_kind(F.col("belongsession")).alias("_session_ref")
    df = rows.select("*", log_id, date_kind(F.col("mydate")).alias("workout_date")).filter(
        F.col("id").isNotNull() & F.col("workout_date").isNotNull())
    df = keep_last(df, _scoped(landed, "id")).select(
        *landed.scope,
        "id",
        int_kind(F.col("userid")).alias("userid"),
        int_kind(F.col("eid"), "int").alias("eid"),
        session_ref,
        "workout_date",
        dec_kind(F.col("record")).alias("est_1rm_reported"),
        flag_kind(F.col("belongsys")).alias("is_system"),
        epoch_kind(F.col("logtime")).alias("log_time"),
        text_or_empty(F.col("logs")).alias("raw_logs"),
    )
    # Rows that share an id may name different sessions; the kept row looks for its own.
    known = sessions.select(*landed.scope, F.col("id").alias("_session_ref"))
    links = rows.select(*landed.scope, log_id, session_ref).filter("id is not null").join(
        known, _scoped(landed, "_session_ref"), "left_semi")
    links = links.groupBy(*_scoped(landed, "id")).agg(F.collect_set("_session_ref").alias("_known"))
    df = df.join(links, _scoped(landed, "id"), "left")
    return df.select(
        *landed.scope,
        "id",
        "userid",
        "eid",
        F.when(F.array_contains("_known", F.col("_session_ref")), F.col("_session_ref")).alias("session_id"),
        "workout_date",
        "est_1rm_reported",
        "is_system",
        "log_time",
        "raw_logs",
    )


def build_records(landed: Landed) -> DataFrame:
    """App-reported personal records; several per exercise are kept."""
    df = _keyed(landed, "record_rows", int_kind(F.col("_id")), "id")
    return df.select(
        *landed.scope,
        F.col("id__k").alias("id"),
        int_kind(F.col("userid")).alias("userid"),
        int_kind(F.col("eid"), "int").alias("eid"),
        flag_kind(F.col("belongsys")).alias("is_system"),
        dec_kind(F.col("record")).alias("record"),
        dec_kind(F.col("target1rm")).alias("target_1rm"),
        date_kind(F.col("mydate")).alias("mydate"),
        epoch_kind(F.col("recordreachtime")).alias("record_reach_time"),
        int_kind(F.col("sort_order"), "int").alias("sort_order"),
    )


MEASURES = (
    ("weight", "weight_lbs"),
    ("fatpercent", "fat_pct"),
    ("chest", "chest"),
    ("arms", "arms"),
    ("waist", "waist"),
    ("calves", "calves"),
    ("height", "height"),
    ("hips", "hips"),
    ("thighs", "thighs"),
    ("shoulders", "shoulders"),
    ("neck", "neck"),
    ("forearms", "forearms"),
)


def build_bodyweight(landed: Landed) -> DataFrame:
    """Body measurements; a 0 means not measured and becomes NULL."""
    df = _keyed(landed, "profile_rows", int_kind(F.col("_id")), "id")
    return df.select(
        *landed.scope,
        F.col("id__k").alias("id"),
        int_kind(F.col("userid")).alias("userid"),
        date_kind(F.col("mydate")).alias("mydate"),
        *[nonzero_kind(F.col(src)).alias(dst) for src, dst in MEASURES],
        epoch_kind(F.col("logtime")).alias("log_time"),
    )


def build_notes(landed: Landed) -> DataFrame:
    """Free-text notes; blank title or text becomes NULL, inner text kept as is."""
    df = _keyed(landed, "note_rows", int_kind(F.col("_id")), "id")
    return df.select(
        *landed.scope,
        F.col("id__k").alias("id"),
        int_kind(F.col("userid")).alias("userid"),
        int_kind(F.col("eid"), "int").alias("eid"),
        flag_kind(F.col("belongsys")).alias("is_system"),
        blank_null(F.col("mynote")).alias("mynote"),
        blank_null(F.col("title")).alias("title"),
        date_kind(F.col("mydate")).alias("mydate"),
        epoch_kind(F.col("logtime")).alias("log_time"),
        int_kind(F.col("label"), "int").alias("label"),
        int_kind(F.col("type"), "int").alias("type"),
    )


CUSTOM_CODES = ("bodypart", "bodypart2", "bodypart3", "equip1", "equip2", "recordtype", "unilateral")


def build_custom_exercises(landed: Landed) -> DataFrame:
    """User-made exercises; body-part and equipment codes stay undecoded."""
    df = _keyed(landed, "custom_exercise_rows", int_kind(F.col("_id"), "int"), "id")
    return df.select(
        *landed.scope,
        F.col("id__k").alias("id"),
        int_kind(F.col("userid")).alias("userid"),
        blank_null(F.col("name")).alias("name"),
        blank_null(F.col("description")).alias("description"),
        *[int_kind(F.col(c), "int").alias(c) for c in CUSTOM_CODES],
    )
