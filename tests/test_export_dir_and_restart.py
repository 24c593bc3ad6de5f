"""Raw export folders, and streams resumed on the same state."""

import os

from golden import GOLDEN_EXPORT
from ironledger import jobs
from ironledger.plans.buckets import BucketedTables
from ironledger.session import scratch_path
from ironledger.sources.exports import export_sections, read_export_dir


def test_read_export_dir(spark, tmp_path):
    folder = tmp_path / "landing" / "athlete_id=7"
    folder.mkdir(parents=True)
    (folder / "export_2024-01-22.csv").write_text(GOLDEN_EXPORT)
    files = read_export_dir(spark, str(tmp_path / "landing")).collect()
    assert [(r["athlete_id"], r["export_id"]) for r in files] == [(7, "athlete_id=7/export_2024-01-22.csv")]
    names = {r["section"] for r in export_sections(read_export_dir(spark, str(tmp_path / "landing"))).collect()}
    assert names == {"SETTING", "WORKOUT SESSIONS", "EXERCISE LOGS", "EXERCISE SET LOGS", "EXERCISE RECORDS",
                     "PROFILE", "NOTES", "CUSTOM EXERCISES"}


def test_export_stream_resumes_without_merging_twice(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    root = scratch_path(spark, "t-export-stream")
    first = sorted(map(tuple, jobs.export_stream_load(spark, data_dir, root).collect()))
    versions = BucketedTables(spark, f"{root}/state").latest_version()
    again = sorted(map(tuple, jobs.export_stream_load(spark, data_dir, root).collect()))
    assert again == first
    assert BucketedTables(spark, f"{root}/state").latest_version() == versions
