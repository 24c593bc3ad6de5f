"""Loads: idempotence, gating, keyed merges and streaming equal to batch."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from golden import GOLDEN_EXPORT, files_frame, golden_files, lookups
from ironledger.plans import pipeline, views
from ironledger.plans.buckets import BucketedTables
from ironledger.plans.model import Model
from ironledger.session import scratch_path
from ironledger.sources.landed import latest_export
from ironledger.streaming import loads

TABLES = ("sessions", "exercise_logs", "sets", "exercises", "exercise_muscle_map", "bodyweight")


def snapshot(wh):
    t = wh.tables()
    return {n: sorted(map(tuple, t[n].collect()), key=str) for n in TABLES}


def test_full_refresh_twice_is_idempotent(spark):
    wh = BucketedTables(spark, scratch_path(spark, "t-full"))
    first = pipeline.full_refresh_load(spark, golden_files(spark), lookups(spark), wh).collect()
    s1 = snapshot(wh)
    second = pipeline.full_refresh_load(spark, golden_files(spark), lookups(spark), wh).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in second]
    assert snapshot(wh) == s1
    r = first[0]
    assert (r["sessions"], r["exercise_logs"], r["sets"], r["ok"]) == (3, 3, 5, True)


def test_failing_athlete_keeps_previous_rows(spark):
    wh = BucketedTables(spark, scratch_path(spark, "t-gate"))
    pipeline.full_refresh_load(spark, golden_files(spark), lookups(spark), wh)
    before = snapshot(wh)
    # A later, made-up export of the same athlete with no sessions fails the gates.
    broken = GOLDEN_EXPORT.split("### WORKOUT SESSIONS")[0] + "### NOTES ######\n_id,title\n5,x\n"
    files = files_frame(spark, [(7, "athlete_id=7/export_2024-02-01.csv", dt.datetime(2024, 2, 2), broken)])
    report = pipeline.full_refresh_load(spark, files, lookups(spark), wh).collect()[0]
    assert not report["ok"] and "no_sessions" in report["problems"]
    assert snapshot(wh) == before


def test_incremental_merge_latest_file_wins_and_reapply_changes_nothing(spark):
    wh = BucketedTables(spark, scratch_path(spark, "t-inc"))
    pipeline.full_refresh_load(spark, golden_files(spark), lookups(spark), wh)
    target = wh.tables()
    # A made-up newer file: session 1 now lasts 2400 s, log 10 has new set rows.
    newer = GOLDEN_EXPORT.replace("1,7,1800,900,1704103200", "1,7,2400,900,1704103200").replace(
        "exercise_log_id,set_index,weight_lbs,reps,set_type,log_time\n",
        "exercise_log_id,set_index,weight_lbs,reps,set_type,log_time\n10,0,105,8,default,0\n")
    files = files_frame(spark, [(7, "athlete_id=7/export_2024-03-01.csv", dt.datetime(2024, 3, 2), newer)])
    merged = pipeline.merge_files(target, files, lookups(spark))
    s = {r["id"]: r["workout_time_s"] for r in merged["sessions"].collect()}
    assert s[1] == 2400
    sets10 = [(float(r["weight_lbs"]), r["reps"], r["source"]) for r in
              merged["sets"].filter("exercise_log_id = 10").collect()]
    assert sets10 == [(105.0, 8, "set_log")]
    again = pipeline.merge_files({n: merged[n] for n in merged}, files, lookups(spark))
    for name in ("sessions", "sets", "exercise_logs"):
        assert sorted(map(tuple, again[name].collect()), key=str) == sorted(map(tuple, merged[name].collect()), key=str)


def test_a_batch_touches_only_its_athletes_buckets(spark):
    state = BucketedTables(spark, scratch_path(spark, "t-buckets"), buckets=4)
    at = dt.datetime(2024, 1, 23)

    def export(athlete, month, body=GOLDEN_EXPORT):
        return (athlete, f"athlete_id={athlete}/export_2024-0{month}-01.csv", at, body)

    pipeline.full_refresh_load(spark, files_frame(spark, [export(k, 1) for k in range(6)]), lookups(spark), state)
    before, rows = state.listing(), snapshot(state)
    # Made up: athlete 3 sends one more session.
    more = GOLDEN_EXPORT.replace("3,7,0,0,1705917600", "3,7,0,0,1705917600\n9,7,60,0,1705917600")
    found = pipeline.incremental_upsert_load(files_frame(spark, [export(3, 2, more)]), lookups(spark), state).collect()
    assert {(r.athlete_id, r.row_count) for r in found if r.table_name == "sessions"} == {(k, 3 + (k == 3)) for k in range(6)}
    own = state.buckets_of(spark.createDataFrame([(3,)], "athlete_id long"))

    def others(listing):
        return {(r.table_name, r.path) for r in listing if r.path and r.bucket not in own}

    assert others(state.listing()) == others(before) != set()
    assert not {r.path for r in before if r.path and r.bucket in own and r.table_name == "sessions"} & {r.path for r in state.listing()}
    assert [r for r in snapshot(state)["sessions"] if r[0] != 3] == [r for r in rows["sessions"] if r[0] != 3]


def test_only_athletes_with_files_are_merged(spark, monkeypatch):
    state = BucketedTables(spark, scratch_path(spark, "t-own"), buckets=1)

    def export(athlete, month):
        return (athlete, f"athlete_id={athlete}/export_2024-0{month}-01.csv", dt.datetime(2024, 1, 23), GOLDEN_EXPORT)

    pipeline.full_refresh_load(spark, files_frame(spark, [export(k, 1) for k in range(4)]), lookups(spark), state)
    before, met, merge_files = snapshot(state), set(), pipeline.merge_files

    def watched(target, *rest):
        met.update(r[0] for rows in target.values() for r in rows.select("athlete_id").distinct().collect())
        return merge_files(target, *rest)

    monkeypatch.setattr(pipeline, "merge_files", watched)
    pipeline.incremental_upsert_load(files_frame(spark, [export(3, 2)]), lookups(spark), state)
    assert met == {3} and snapshot(state) == before


def test_stream_weekly_volume_equals_batch(spark, data_root):
    from ironledger import jobs

    data_dir = f"{data_root}/sf0.001"
    streamed = jobs.stream_weekly_volume(spark, data_dir, scratch_path(spark, "t-stream"))
    batch = views.weekly_volume(jobs.model(spark, data_dir).wide_sets)
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(
        map(tuple, batch.select(*streamed.columns).collect()), key=str)


def test_stream_has_athletes_whose_logs_only_hold_packed_text(spark):
    # Athlete 8 is made up: the same export without any set row.
    packed = "\n".join(line for line in GOLDEN_EXPORT.splitlines() if not line.startswith(("11,0,", "11,1,", "13,0,", ",0,")))
    arrived = dt.datetime(2024, 1, 23)
    files = files_frame(spark, [(7, "athlete_id=7/export_2024-01-22.csv", arrived, GOLDEN_EXPORT),
                                (8, "athlete_id=8/export_2024-01-22.csv", arrived, packed)])
    landed = pipeline.landed_from_files(files, stage=True)
    source = scratch_path(spark, "t-set-rows")
    landed.rows("set_log_rows").write.parquet(source)
    streamed = loads.stream_weekly_volume(spark, source, landed, lookups(spark), scratch_path(spark, "t-packed"))
    batch = views.weekly_volume(Model(landed, lookups(spark)).wide_sets)
    rows = sorted(map(tuple, streamed.collect()))
    assert {r[0] for r in rows} == {7, 8}
    assert rows == sorted(map(tuple, batch.select(*streamed.columns).collect()))


def test_new_exercise_is_labelled_by_its_first_name(spark):
    wh = BucketedTables(spark, scratch_path(spark, "t-names"))
    pipeline.full_refresh_load(spark, golden_files(spark), lookups(spark), wh)

    def export(month, name):
        # Made up: one more log, of an exercise that is renamed between the files.
        row = f"14,7,2050,{name},1,1,2024-01-02,1704103600,,50x10\n"
        body = GOLDEN_EXPORT.replace("13,7,2002,", row + "13,7,2002,")
        return (7, f"athlete_id=7/export_2024-0{month}-01.csv", dt.datetime(2024, month, 2), body)

    both = files_frame(spark, [export(3, "Face Pull"), export(4, "Leg Press")])
    merged = pipeline.merge_files(wh.tables(), both, lookups(spark))
    row = merged["exercises"].filter("eid = 2050").first()
    assert (row["canonical_name"], row["muscle_group"]) == ("Leg Press", "rear delts")


def test_streamed_volume_follows_late_repeated_and_superseded_rows(spark):
    # Made-up set rows: athlete 7 sends a second export, rows come late and twice, logs 11 and 99 are packed or unknown.
    files = files_frame(spark, [(k, f"athlete_id={k}/export_2024-01-22.csv", dt.datetime(2024, 1, 23), GOLDEN_EXPORT) for k in (7, 8)])
    landed = pipeline.landed_from_files(files, stage=True)
    columns = landed.rows("set_log_rows").columns
    source, root = scratch_path(spark, "t-late-rows"), scratch_path(spark, "t-late")

    def row(athlete, export, number, log, weight="100", reps="5", kind="default"):
        values = {"athlete_id": athlete, "export_id": f"e{export}", "row_no": number, "exercise_log_id": log, "set_index": "0",
                  "weight_lbs": weight, "reps": reps, "set_type": kind, "log_time": "0"}
        return tuple(values.get(c) for c in columns)

    batches = [
        [row(7, 1, 1, "10"), row(7, 1, 1, "10"), row(7, 1, 2, "11", kind="warmup"), row(8, 1, 1, "10", reps=None)],
        [row(7, 1, 1, "10"), row(7, 1, 3, "10", "55.5"), row(8, 1, 2, "13"), row(8, 1, 3, "99"), row(8, 1, 4, None)],
        [row(7, 2, 1, "11", "80")],
        [row(7, 1, 9, "13", "900"), row(7, 2, 2, "11", "70"), row(7, 2, 1, "11", "80")],
        [row(8, 3, 1, None)],
    ]
    landed_so_far = []
    for batch in batches:
        landed_so_far += batch
        schema = landed.rows("set_log_rows").schema
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(source)
        # Each call starts the stream anew on the state that the last one left.
        streamed = loads.stream_weekly_volume(spark, source, landed, lookups(spark), root)
        rows = latest_export(spark.createDataFrame(landed_so_far, schema)).dropDuplicates(["athlete_id", "export_id", "row_no"])
        whole = Model(replace(landed, tables={**landed.tables, "set_log_rows": rows}), lookups(spark))
        expected = views.weekly_volume(whole.wide_sets)
        assert [f.dataType for f in streamed.schema] == [f.dataType for f in expected.select(*streamed.columns).schema]
        assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, expected.select(*streamed.columns).collect()))


def test_a_streamed_batch_leaves_other_athletes_totals_alone(spark):
    files = files_frame(spark, [(k, f"athlete_id={k}/export_2024-01-22.csv", dt.datetime(2024, 1, 23), GOLDEN_EXPORT) for k in range(6)])
    landed = pipeline.landed_from_files(files, stage=True)
    source, root = scratch_path(spark, "t-few-rows"), scratch_path(spark, "t-few")
    rows = landed.rows("set_log_rows")
    rows.filter("athlete_id < 5").coalesce(1).write.parquet(source)
    loads.stream_weekly_volume(spark, source, landed, lookups(spark), root)
    state = BucketedTables(spark, f"{root}/state")
    before = {(r.bucket, r.path) for r in state.listing() if r.path}
    rows.filter("athlete_id = 5").coalesce(1).write.mode("append").parquet(source)
    loads.stream_weekly_volume(spark, source, landed, lookups(spark), root)
    own = state.buckets_of(spark.createDataFrame([(5,)], "athlete_id long"))
    after = {(r.bucket, r.path) for r in state.listing() if r.path}
    assert {x for x in before if x[0] not in own} == {x for x in after if x[0] not in own} != set()
    assert not {x for x in before if x[0] in own} & after


def test_waiting_files_are_streamed_together(spark):
    # Made up: three exports of one athlete, of which the last to arrive is the oldest.
    arrived = [(1, 5), (2, 6), (1, 7)]
    bodies = [GOLDEN_EXPORT, GOLDEN_EXPORT.replace("1,7,1800,900,1704103200", "1,7,2400,900,1704103200"),
              GOLDEN_EXPORT.replace("3,7,0,0,1705917600", "3,7,0,0,1705917600\n9,7,60,0,1705917600")]
    files = files_frame(spark, [(7, f"athlete_id=7/export_2024-0{month}-01.csv", dt.datetime(2024, 3, day), body)
                                for (month, day), body in zip(arrived, bodies)])
    source = scratch_path(spark, "t-exports")
    for _, day in arrived:
        files.filter(F.dayofmonth("received_at") == day).coalesce(1).write.mode("append").parquet(source)
    found = {}
    for name, number in (("together", None), ("singly", 1)):
        root = scratch_path(spark, f"t-{name}")
        tables = loads.export_stream_load(spark, source, files.schema, lookups(spark), root, number)
        found[name] = {n: sorted(map(tuple, tables[n].collect()), key=str) for n in TABLES}
        assert BucketedTables(spark, f"{root}/state").latest_version() == (3 if number else 1)
    assert found["together"] == found["singly"]


def test_waiting_set_rows_are_streamed_together(spark):
    landed = pipeline.landed_from_files(golden_files(spark), stage=True)
    source, root = scratch_path(spark, "t-set-files"), scratch_path(spark, "t-set-batch")
    rows = landed.rows("set_log_rows")
    for k in range(2):
        rows.filter(F.col("row_no") % 2 == k).coalesce(1).write.mode("append").parquet(source)
    streamed = loads.stream_weekly_volume(spark, source, landed, lookups(spark), root)
    expected = views.weekly_volume(Model(landed, lookups(spark)).wide_sets).select(*streamed.columns)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, expected.collect()))
    state = BucketedTables(spark, f"{root}/state")
    assert state.has_tag("batch-0") and not state.has_tag("batch-1")
