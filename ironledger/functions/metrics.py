"""Shared measures: body areas, weeks, UTC dates and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body area of each muscle group; anything else (case-sensitive) is Other.
AREAS = {
    "Legs": ("quads", "hamstrings", "calves", "glutes"),
    "Chest": ("chest",),
    "Back": ("back", "rear delts"),
    "Shoulders": ("shoulders", "traps"),
    "Arms": ("biceps", "triceps", "forearms"),
    "Core": ("abs",),
}


def muscle_area(group: Column) -> Column:
    """Body area of a muscle group; NULL and unknown groups give Other."""
    expr = None
    for area, groups in AREAS.items():
        expr = (F.when(group.isin(*groups), F.lit(area)) if expr is None
                else expr.when(group.isin(*groups), F.lit(area)))
    return expr.otherwise(F.lit("Other"))


def week_of(d: Column) -> Column:
    """Monday on or before a date."""
    return F.trunc(d, "week")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_midnight(d: Column) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * F.lit(86400))


def round_dec(value: Column, places: int, type_name: str) -> Column:
    """Half-up rounding of an exact decimal, cast to the output type."""
    return F.round(value, places).try_cast(type_name)
