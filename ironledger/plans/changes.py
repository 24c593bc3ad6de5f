"""What each newer export of an athlete changed against the one before it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.plans.model import Model
from ironledger.plans.pipeline import landed_from_files
from ironledger.sources.landed import FILE_SCOPE, Lookups, keep_last

A = ["athlete_id"]
FILE = ["athlete_id", "export_id"]

# The typed tables that are compared, with their keys; exercises are compared without labels.
COMPARED = {
    "sessions": ("sessions", ["id"]),
    "exercise_logs": ("exercise_logs", ["id"]),
    "sets": ("sets", ["exercise_log_id", "set_seq"]),
    "records": ("records", ["id"]),
    "bodyweight": ("bodyweight", ["id"]),
    "notes": ("notes", ["id"]),
    "custom_exercises": ("custom_exercises", ["id"]),
    "exercises": ("base_exercises", ["eid"]),
}


def snapshot_changes(rows: DataFrame, snapshots: DataFrame, keys: list[str]) -> DataFrame:
    """Rows added, changed or removed from one snapshot of an athlete to the next.

    ``rows`` has athlete_id, export_id, the keys and values; ``snapshots`` numbers
    each athlete's exports (``number``) and names the next one (``next_export``).
    The versions of a row meet in the order of their snapshots, so each is compared
    with its neighbours only. Null equals null.
    """
    values = sorted(c for c in rows.columns if c not in (*FILE, *keys))
    versions = Window.partitionBy(*A, *keys).orderBy("number")
    row = F.struct(*values)
    seen = rows.join(snapshots, FILE).select(
        *FILE, F.concat_ws(":", *[F.col(k).cast("string") for k in keys]).alias("key_text"), "next_export",
        row.alias("new"), F.lag(row).over(versions).alias("old"),
        (F.coalesce(F.lag("number").over(versions), F.lit(-1)) == F.col("number") - 1).alias("was"),
        (F.coalesce(F.lead("number").over(versions), F.lit(-1)) == F.col("number") + 1).alias("stays"))
    unequal = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), c) for c in values]))
    none = F.array().cast("array<string>")

    def event(export, change, columns):
        return F.struct(export.alias("export_id"), F.lit(change).alias("change"), columns.alias("changed_columns"))

    events = F.array(
        F.when(~F.col("was"), event(F.col("export_id"), "added", none)).when(
            F.size(unequal) > 0, event(F.col("export_id"), "changed", unequal)),
        F.when(~F.col("stays") & F.col("next_export").isNotNull(), event(F.col("next_export"), "removed", none)))
    return seen.select(*A, "key_text", F.explode(F.array_compact(events)).alias("event")).select(*A, "key_text", "event.*")


def export_changes(files: DataFrame, lookups: Lookups) -> DataFrame:
    """The differences between each athlete's successive exports, table by table.

    The first export is compared with nothing. Of files that share a name, the one
    received last counts, then the one with the greatest body.
    """
    files = keep_last(files.withColumn("_order", F.struct("received_at", "body")), FILE, order="_order").drop("_order")
    exports = Window.partitionBy(*A).orderBy("export_id")
    snapshots = files.select(*FILE, F.row_number().over(exports).alias("number"), F.lead("export_id").over(exports).alias("next_export"))
    m = Model(landed_from_files(files, FILE_SCOPE, stage=True), lookups)
    parts = [
        snapshot_changes(m.table(source).drop("received_at"), snapshots, keys).withColumn("table_name", F.lit(name))
        for name, (source, keys) in COMPARED.items()
    ]
    return reduce(DataFrame.unionByName, parts).select(*FILE, "table_name", "key_text", "change", "changed_columns")
