"""Differences between successive exports, and the rules of the typed tables."""

import datetime as dt
from collections import Counter, defaultdict


from golden import GOLDEN_EXPORT, files_frame, lookups
from ironledger.plans import changes, intake
from ironledger.plans.model import Model
from ironledger.plans.pipeline import landed_from_files


def name(day):
    return f"athlete_id=7/export_2024-01-{day}.csv"


def test_changes_between_exports(spark):
    at = dt.datetime(2024, 1, 23)
    # Made up: the second export edits a session and drops a note, the third brings the note back and has no sets.
    second = GOLDEN_EXPORT.replace("1,7,1800,900", "1,7,2400,").replace('1,7,2001,PR,"easy, ""clean"" single",2024-01-08\n', "")
    third = GOLDEN_EXPORT.split("### EXERCISE SET LOGS")[0].replace("60x10,150x1", "") + "### NOTES ######\n_id,title\n1,PR\n"
    files = [(7, name(22), at, GOLDEN_EXPORT), (7, name(24), at, "torn"), (7, name(24), at + dt.timedelta(1), second), (7, name(26), at, third)]
    found = changes.export_changes(files_frame(spark, [*files, files[0]]), lookups(spark)).collect()
    events = defaultdict(set)
    for r in found:
        events[r.export_id, r.table_name].add((r.key_text, r.change, tuple(r.changed_columns)))
    assert events[name(24), "sessions"] == {("1", "changed", ("rest_time_s", "workout_minutes", "workout_time_s"))}
    assert events[name(24), "notes"] == {("1", "removed", ())}
    assert events[name(26), "notes"] == {("1", "added", ())}
    assert ("11:1", "removed", ()) in events[name(26), "sets"]
    assert not [r for r in found if r.export_id == name(24) and r.table_name not in ("sessions", "notes")]
    assert len({(r.export_id, r.table_name, r.key_text) for r in found}) == len(found)
    balance = Counter()
    for r in found:
        balance[r.table_name] += {"added": 1, "removed": -1}.get(r.change, 0)
    newest = Model(landed_from_files(files_frame(spark, files[3:])), lookups(spark))
    for table, (source, _) in changes.COMPARED.items():
        assert balance[table] == newest.table(source).count(), table


def test_torn_files_are_not_loaded(spark):
    at = dt.datetime(2024, 1, 23)
    # Made up: a whole file, one cut off in its notes, one without notes, a whole one that lost a log, and an empty one.
    whole = GOLDEN_EXPORT + "######\n"
    no_notes = whole.split("### NOTES")[0] + "### CUSTOM EXERCISES ######\n_id\n######\n"
    fewer = whole.replace("10,7,2001,Flat Press", ",7,2001,Flat Press")
    bodies = {20: whole, 21: GOLDEN_EXPORT, 22: no_notes, 23: fewer, 24: "", 25: no_notes}
    rows = [(7, name(day), at, body) for day, body in bodies.items()]
    rows += [(7, name(23), at - dt.timedelta(1), whole), (8, name(20), at, no_notes), (8, name(20), at, "")]
    found = {(r.athlete_id, r.export_id[-6:-4], r.received_at == at): tuple(r)[3:]
             for r in intake.export_intake(files_frame(spark, rows)).collect()}
    everything = sorted([*intake.ALWAYS, *intake.ONCE_SEEN])
    assert found == {
        (7, "20", True): (False, [], 0, True, False),
        (7, "21", True): (True, [], 0, False, False),
        (7, "22", True): (False, ["NOTES"], 0, False, False),
        (7, "23", True): (False, [], 1, True, True),
        (7, "23", False): (False, [], 0, True, False),
        (7, "24", True): (False, everything, 3, False, False),
        (7, "25", True): (False, ["NOTES"], 0, False, False),
        (8, "20", True): (False, [], 0, True, True),
    }
