"""Cutting export text into sections and records."""

import datetime as dt

from golden import files_frame
from ironledger.sources.exports import export_sections, section_table, section_records

# Made-up export text for the tests.
MESSY = (
    "﻿### SETTING ######\r\n"
    "row_id,x\r\n1,a\r\n"
    "######\r\n"
    "stray line\n"
    "### notes ######\n"
    "_id,mynote,mynote\n"
    '1,"first, line\n\nsecond ""q""",kept\n'
    '2,5\'10" tall,\n'
    "\n"
    ",,\n"
    "3\n"
    "### EMPTY ######\n"
    "######\n"
    "### NOTES ######\n"
    "_id,mynote\n"
    "9,last wins\n"
)


def sections(spark, body):
    df = export_sections(files_frame(spark, [(1, "athlete_id=1/export_2024-01-01.csv", dt.datetime(2024, 1, 2), body)]))
    return {r["section"]: r["body"] for r in df.collect()}


def test_sections_last_name_wins_and_bom_crlf(spark):
    got = sections(spark, MESSY)
    assert set(got) == {"SETTING", "NOTES", "EMPTY"}
    assert got["SETTING"] == "row_id,x\n1,a"
    assert got["NOTES"] == "_id,mynote\n9,last wins"
    assert got["EMPTY"] == ""


def test_section_table_quotes_blank_lines_and_ragged_rows():
    header, records = section_table(
        "\n_id, mynote ,mynote\n" '1,"first, line\n\nsecond ""q""",kept\n' "2,5'10\" tall\n\n,,\n3\n")
    assert header == ["_id", "mynote", "mynote"]
    assert records == [["1", 'first, line\nsecond "q"', "kept"], ["2", "5'10\" tall", ""], ["3", "", ""]]


def test_records_later_duplicate_header_wins(spark):
    body = "### NOTES ######\n_id,mynote,mynote\n1,a,b\n"
    df = section_records(export_sections(files_frame(
        spark, [(1, "athlete_id=1/export_2024-01-01.csv", dt.datetime(2024, 1, 2), body)])))
    r = df.collect()[0]
    assert r["row_no"] == 1 and r["fields"] == {"_id": "1", "mynote": "b"}


def test_banner_inside_quotes_still_cuts(spark):
    body = '### NOTES ######\n_id,mynote\n1,"x\n### SETTING ######\nrow_id\n7\n'
    got = sections(spark, body)
    assert set(got) == {"NOTES", "SETTING"}


def test_cells_of_any_length_and_unclosed_quotes():
    long = "x" * 1_000_000
    assert section_table(f'a,b\n"{long}",2') == (["a", "b"], [[long, "2"]])
    assert section_table('a,b\n1,"never closed\n2,3') == (["a", "b"], [["1", "never closed\n2,3"]])
    assert section_table('a\n"say ""hi"""x') == (["a"], [['say "hi"x']])
