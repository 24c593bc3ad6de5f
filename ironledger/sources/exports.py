"""Raw export files: cut into named sections, then into header-keyed records.

An export is a run of CSV tables, each opened by a banner ``### NAME ######``
and closed by a line of six or more ``#``. Cutting is done with column
expressions on each file row (no shuffle, no window); only reading a section's
cells uses Python, in Arrow batches.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ironledger.sources.landed import SECTION_TABLES

FILE_KEY = ["athlete_id", "export_id", "received_at"]

# Lines end at LF, CRLF or CR. Inside a file, the (?md) flags make ^ and $
# match at LF only and keep '.' on one line.
_H = r"[^\S\n]"
BANNER = rf"(?md)^###{_H}+(.+?){_H}+#+{_H}*$"
FOOTER = rf"(?md)^#{{6,}}{_H}*$"


def read_export_dir(spark: SparkSession, path: str) -> DataFrame:
    """Export files landed as ``.../athlete_id=N/export_YYYY-MM-DD.csv``.

    Each file becomes one row (athlete_id, export_id, received_at, body);
    ``export_id`` is the path from the athlete folder on and ``received_at``
    the file's modification time.
    """
    raw = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    raw = raw.select("value", "_metadata.file_path", "_metadata.file_modification_time")
    export_id = F.regexp_extract("file_path", r"(athlete_id=[^/]+/[^/]+)$", 1)
    return raw.select(
        F.regexp_extract("file_path", r"athlete_id=(\d+)", 1).cast("bigint").alias("athlete_id"),
        export_id.alias("export_id"),
        F.col("file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )


def _normalised_text(body) -> F.Column:
    text = F.make_valid_utf8(body)
    text = F.regexp_replace(text, "^﻿", "")
    return F.regexp_replace(text, "\r\n?", "\n")


def section_names(body) -> F.Column:
    """The names of a file's sections, in its order."""
    return F.transform(F.regexp_extract_all(_normalised_text(body), F.lit(BANNER), 1), lambda n: F.upper(F.trim(n)))


def is_cut_off(body) -> F.Column:
    """Whether a file has sections and ends before the last one is closed."""
    chunks = F.split(_normalised_text(body), BANNER.replace("(.+?)", ".+?"))
    return (F.size(chunks) > 1) & ~F.element_at(chunks, -1).rlike(FOOTER)


def export_sections(files: DataFrame) -> DataFrame:
    """One row per file row and section name; the last section of a name wins.

    ``body`` is the section's lines after its banner up to the next footer,
    banner or the end of the file, joined by LF.
    """
    text = _normalised_text(F.col("body"))
    chunks = F.split(text, BANNER.replace("(.+?)", ".+?"))
    # A small table file can hold many exports: they are dealt out, or one task would cut and parse them all.
    df = files.select(*FILE_KEY, "body").hint("rebalance").select(*FILE_KEY, section_names(F.col("body")).alias("_names"), chunks.alias("_chunks"))
    # Chunk 0 precedes the first banner; chunk i+1 follows banner i.
    sections = F.filter(
        F.transform(
            F.col("_names"),
            lambda n, i: F.struct(
                n.alias("section"),
                F.element_at(F.col("_chunks"), i + 2).alias("chunk"),
                F.array_contains(F.slice(F.col("_names"), i + 2, F.size(F.col("_names"))), n).alias("_later"),
            ),
        ),
        lambda s: ~s["_later"],
    )
    out = df.select(*FILE_KEY, F.explode(sections).alias("s"))
    # Keep what precedes the first footer line, then drop the newline that
    # ends the banner and the one that precedes the footer or next banner.
    body = F.element_at(F.split(F.col("s.chunk"), FOOTER, 2), 1)
    body = F.regexp_replace(F.regexp_replace(body, r"^\n", ""), r"\n\z", "")
    return out.select(*FILE_KEY, F.col("s.section").alias("section"), body.alias("body"))


RECORD_SCHEMA = T.StructType([
    T.StructField("athlete_id", T.LongType()),
    T.StructField("export_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("section", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("_keys", T.ArrayType(T.StringType())),
    T.StructField("_values", T.ArrayType(T.StringType())),
])


# One cell and what ends it. Quotes count only at a cell's start; a doubled one
# stands for itself, and a cell whose quote never closes takes the rest of the text.
CELL = re.compile(r'(?:"((?:[^"]++|"")*+)(?:"|\Z)([^,\n]*+)|([^,\n]*+))(,|\n|\Z)')


def _rows(text: str) -> Iterator[list[str]]:
    """The trimmed cells of each record."""
    cells = []
    for quoted, after, plain, end in CELL.findall(text):
        cells.append((plain or quoted.replace('""', '"') + after).strip())
        if end != ",":
            yield cells
            cells = []
            if not end:
                return


def section_table(body: str) -> tuple[list[str], list[list[str]]]:
    """Header names and records of one section's text, as many cells each.

    Blank lines don't count, even inside quoted cells, and neither do records
    with blank cells only.
    """
    head, _, rest = "\n".join(filter(str.strip, body.split("\n"))).partition("\n")
    if not head:
        return [], []
    header = next(_rows(head))
    width = len(header)
    return header, [(cells + [""] * width)[:width] for cells in _rows(rest) if any(cells)]


def _records_batches(batches):
    arrow_schema = pa.schema([
        ("athlete_id", pa.int64()), ("export_id", pa.string()), ("received_at", pa.timestamp("us", tz="UTC")),
        ("section", pa.string()), ("row_no", pa.int32()), ("_keys", pa.list_(pa.string())),
        ("_values", pa.list_(pa.string())),
    ])
    for batch in batches:
        cols = {name: [] for name in arrow_schema.names}
        d = batch.to_pydict()
        for i in range(batch.num_rows):
            header, records = section_table(d["body"][i] or "")
            for n, rec in enumerate(records, start=1):
                cols["athlete_id"].append(d["athlete_id"][i])
                cols["export_id"].append(d["export_id"][i])
                cols["received_at"].append(d["received_at"][i])
                cols["section"].append(d["section"][i])
                cols["row_no"].append(n)
                cols["_keys"].append(header)
                cols["_values"].append(rec)
                if len(cols["row_no"]) >= 4096:
                    yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)
                    cols = {name: [] for name in arrow_schema.names}
        if cols["row_no"]:
            yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)


def section_records(sections: DataFrame) -> DataFrame:
    """Header-keyed records of each section, numbered from 1 in file order.

    When two header names are equal the later column wins.
    """
    # Executors need not have this package installed: the reader and its
    # helpers are shipped by value with the task.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    raw = sections.select(*FILE_KEY, "section", "body").mapInArrow(_records_batches, RECORD_SCHEMA)
    fields = F.map_from_entries(
        F.filter(
            F.arrays_zip(F.col("_keys").alias("k"), F.col("_values").alias("v")),
            lambda e, i: ~F.array_contains(F.slice(F.col("_keys"), i + 2, F.size(F.col("_keys"))), e["k"]),
        )
    )
    return raw.select(*FILE_KEY, "section", "row_no", fields.alias("fields"))


# Landed column -> export header name, per section. Header names are
# case-sensitive; a column missing from a file is NULL.
SECTION_COLUMNS = {
    "setting_rows": ("SETTING", {
        "row_id": "row_id", "userid": "USERID", "gender": "gender", "dob": "DOB", "mass": "mass",
        "length": "length", "week_start": "week_start", "raw_timestamp": "TIMESTAMP"}),
    "session_rows": ("WORKOUT SESSIONS", {
        "_id": "_id", "userid": "USERID", "day_id": "day_id", "total_time": "total_time",
        "workout_time": "workout_time", "rest_time": "rest_time", "wasted_time": "wasted_time",
        "total_exercise": "total_exercise", "total_weight": "total_weight", "recordbreak": "recordbreak",
        "starttime": "starttime", "endtime": "endtime", "workout_mode": "workout_mode",
        "calories": "calories", "avg_heart_rate": "avg_heart_rate", "edit_time": "edit_time"}),
    "exercise_log_rows": ("EXERCISE LOGS", {
        "_id": "_id", "userid": "USERID", "eid": "eid", "ename": "ename", "belongsys": "belongSys",
        "belongsession": "belongsession", "mydate": "mydate", "logtime": "logTime", "record": "record",
        "logs": "logs"}),
    "set_log_rows": ("EXERCISE SET LOGS", {
        "exercise_log_id": "exercise_log_id", "set_index": "set_index", "weight_lbs": "weight_lbs",
        "reps": "reps", "set_type": "set_type", "log_time": "log_time"}),
    "record_rows": ("EXERCISE RECORDS", {
        "_id": "_id", "userid": "USERID", "eid": "eid", "belongsys": "belongSys", "record": "record",
        "target1rm": "target1RM", "mydate": "mydate", "recordreachtime": "recordReachTime",
        "sort_order": "sort_order"}),
    "profile_rows": ("PROFILE", {
        "_id": "_id", "userid": "USERID", "mydate": "mydate", "weight": "weight", "fatpercent": "fatpercent",
        "chest": "chest", "arms": "arms", "waist": "waist", "calves": "calves", "height": "height",
        "hips": "hips", "thighs": "thighs", "shoulders": "shoulders", "neck": "neck", "forearms": "forearms",
        "logtime": "logTime"}),
    "note_rows": ("NOTES", {
        "_id": "_id", "userid": "USERID", "eid": "eid", "belongsys": "belongSys", "title": "title",
        "mynote": "mynote", "mydate": "mydate", "logtime": "logTime", "label": "label", "type": "type"}),
    "custom_exercise_rows": ("CUSTOM EXERCISES", {
        "_id": "_id", "userid": "USERID", "name": "name", "description": "description",
        "bodypart": "bodypart", "bodypart2": "bodypart2", "bodypart3": "bodypart3", "equip1": "equip1",
        "equip2": "equip2", "recordtype": "recordtype", "unilateral": "unilateral"}),
}


def records_to_landed(records: DataFrame) -> dict[str, DataFrame]:
    """Section records reshaped like the landed ``*_rows`` tables (plus received_at)."""
    out = {}
    for table in SECTION_TABLES:
        section, cols = SECTION_COLUMNS[table]
        part = records.filter(F.col("section") == section)
        out[table] = part.select(
            *FILE_KEY, "row_no", *[F.col("fields").getItem(h).alias(c) for c, h in cols.items()])
    return out
