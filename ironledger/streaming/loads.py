"""Streaming loads with exactly-once results across restarts.

Both jobs process micro-batches with ``foreachBatch``. Each batch reads the
last committed state from a versioned folder, merges the batch into it with
ordinary DataFrame operations, and commits a new version tagged with the batch
id. A batch replayed after a restart finds its tag and does nothing, so no
input is applied twice or skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ironledger.functions.metrics import week_of
from ironledger.operators.sets import expand_packed_sets, typed_set_rows, with_set_metrics
from ironledger.plans.buckets import BucketedTables
from ironledger.plans.model import Model
from ironledger.plans.pipeline import gates, landed_from_files, merge_files, model_tables
from ironledger.plans.views import is_working
from ironledger.session import materialize
from ironledger.sources.landed import Landed, Lookups, keep_last

A = ["athlete_id"]
VOLUME = "decimal(33,4)"
# The tag of what is stored before a stream's first batch.
BEFORE = "before-stream"


# A batch takes as many waiting files as fit: each batch has a cost of its own, which many small files would multiply.
BATCH_BYTES = 1 << 30

# Keeps what a stream remembers on disk: the rows seen so far outgrow an executor's memory.
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _arriving(spark: SparkSession, schema, source: str, files_per_batch: int | None) -> DataFrame:
    """The files of a folder (or glob) as a stream, in batches of a number of files or else of a size."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    conf, store = stream.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    former = conf.get(store)
    conf.set(store, _ON_DISK)
    try:
        query = (
            stream.writeStream.foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        conf.set(store, former)
    query.awaitTermination()


def log_weeks(model: Model) -> DataFrame:
    """The week of every log of a known exercise, with the totals of the sets in its packed text."""
    logs = model.exercise_logs.join(model.base_exercises.select(*A, "eid"), [*A, "eid"], "left_semi")
    text = with_set_metrics(expand_packed_sets(logs)).groupBy(*A, "exercise_log_id").agg(
        F.sum("volume").alias("text_volume"), F.sum("reps").alias("text_reps"), F.count("*").alias("text_sets"))
    weeks = logs.select(*A, F.col("id").alias("exercise_log_id"), week_of(F.col("workout_date")).alias("week"))
    return weeks.join(text, [*A, "exercise_log_id"], "left").withColumn("text_sets", F.coalesce("text_sets", F.lit(0)))


def first_arrivals(set_rows: DataFrame) -> DataFrame:
    """Each set row of a stream once, and a row for each log once an export has set rows of it.

    ``is_set`` tells the two apart. Both are found by one stateful step, which
    keeps only keys and forgets none, however late a row comes.
    """
    rows = typed_set_rows(set_rows, *A, "export_id", "row_no")
    both = rows.withColumn("is_set", F.explode(F.array(F.lit(True), F.lit(False))))
    return both.withColumn("row_no", F.when(F.col("is_set"), F.col("row_no"))).withColumn(
        "of_log", F.when(~F.col("is_set"), F.col("exercise_log_id"))).dropDuplicates(
        [*A, "export_id", "is_set", "row_no", "of_log"])


def _total(column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def week_changes(arrived: DataFrame, logs: DataFrame) -> DataFrame:
    """What new set rows change in the weeks of their logs, per export.

    A working set adds to its week. The first set row of a log takes away the sets
    of its packed text, which no longer count. Rows of unknown logs change nothing,
    but an export without any other row still shows up, since it replaces older ones.
    """
    rows = with_set_metrics(arrived).join(logs, [*A, "exercise_log_id"], "left")
    adds = F.col("is_set") & is_working() & F.col("text_sets").isNotNull()
    replaces = ~F.col("is_set")

    def change(own: Column, text: str) -> Column:
        return F.when(replaces, -F.col(text)).when(adds, own)

    return rows.groupBy(*A, "export_id", "week").agg(
        _total(change(F.col("volume"), "text_volume")).cast(VOLUME).alias("volume"),
        _total(change(F.col("volume").isNotNull().cast("long"), "text_sets")).alias("volumes"),
        _total(change(F.col("reps").cast("long"), "text_reps")).alias("reps"),
        _total(change(F.col("reps").isNotNull().cast("long"), "text_sets")).alias("rep_counts"),
        _total(change(F.lit(1).cast("long"), "text_sets")).alias("sets"),
    )


def _summed(weeks: DataFrame, *keys: str) -> DataFrame:
    return weeks.groupBy(*A, *keys).agg(
        F.sum("volume").cast(VOLUME).alias("volume"), *[F.sum(c).alias(c) for c in ("volumes", "reps", "rep_counts", "sets")])


def of_newest_export(weeks: DataFrame) -> DataFrame:
    """Totals of packed texts, which have no export, and of each athlete's newest export."""
    newest = F.max("export_id").over(Window.partitionBy(*A))
    return weeks.withColumn("_newest", newest).filter("export_id is null or export_id = _newest").drop("_newest")


def weekly_totals(weeks: DataFrame) -> DataFrame:
    """Working volume, reps and sets per athlete and week, from the totals that a stream keeps."""
    return _summed(weeks, "week").filter("sets > 0").select(
        *A, "week", F.when(F.col("volumes") > 0, F.col("volume")).alias("volume"),
        F.when(F.col("rep_counts") > 0, F.col("reps")).alias("reps"), "sets")


def weekly_volume_batch(state: BucketedTables, logs: BucketedTables):
    """The micro-batch handler for first arrivals of set rows.

    A batch reads the logs and weekly totals in the buckets of its athletes and
    writes their weekly totals. It never reads earlier set rows.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Written before anything else: the stream's state moves on only when a batch is read to its end, once.
        arrived = materialize(batch, "arrived-sets")
        tag = f"batch-{batch_id}"
        if state.has_tag(tag):
            return
        change = state.begin(state.buckets_of(arrived))
        if change.buckets:
            changes = week_changes(arrived, logs.tables(change.buckets)["logs"])
            stored = state.tables(change.buckets)["weeks"]
            change.write("weeks", of_newest_export(_summed(stored.unionByName(changes), "export_id", "week")))
        change.commit(tag)

    return handle


def stream_weekly_volume(spark: SparkSession, set_rows_source: str, landed: Landed, lookups: Lookups,
                         state_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Weekly working volume kept current while set rows stream in.

    ``set_rows_source`` is a folder (or glob) where set-row files land. The other
    section tables of ``landed`` are read whole when the stream first starts; what
    they say about each log is kept with the stream's state.
    """
    logs = BucketedTables(spark, f"{state_root}/logs")
    if not logs.has_tag(BEFORE):
        known = logs.begin(set())
        known.write("logs", log_weeks(Model(landed, lookups)))
        known.commit(BEFORE)
    state = BucketedTables(spark, f"{state_root}/state", logs.buckets)
    if not state.has_tag(BEFORE):
        # All athletes are there from the start, as if no set row existed.
        text = logs.tables()["logs"].filter("text_sets > 0")
        first = text.groupBy(*A, "week").agg(
            F.sum("text_volume").cast(VOLUME).alias("volume"), F.sum("text_sets").alias("volumes"),
            F.sum("text_reps").alias("reps"), F.sum("text_sets").alias("rep_counts"), F.sum("text_sets").alias("sets"))
        start = state.begin(set())
        start.write("weeks", first.select(*A, F.lit(None).cast("string").alias("export_id"), "week", *first.columns[2:]))
        start.commit(BEFORE)
    stream = _arriving(spark, landed.rows("set_log_rows").schema, set_rows_source, files_per_batch)
    _run(first_arrivals(stream), weekly_volume_batch(state, logs), f"{state_root}/_checkpoint")
    return weekly_totals(state.tables()["weeks"])


def _empty_tables(files: DataFrame, lookups: Lookups) -> dict[str, DataFrame]:
    return model_tables(Model(landed_from_files(files.limit(0)), lookups))


def export_merge_batch(spark: SparkSession, state: BucketedTables, lookups: Lookups):
    """The micro-batch handler for streamed export files.

    A batch reads and writes only the buckets of its athletes. Those that fail the
    quality gates are reported in ``gate_results``; their merged rows stay.
    """
    file_key = ["athlete_id", "export_id", "body_sha"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if state.has_tag(tag):
            return
        files = batch.select("athlete_id", "export_id", "received_at", "body").withColumn(
            "body_sha", F.sha2(F.col("body"), 256))
        # A file equal in athlete, name and content to one already merged is skipped.
        files = keep_last(files, file_key, order="received_at", descending=False)
        change = state.begin(state.buckets_of(files))
        target = state.tables(change.buckets) or _empty_tables(batch, lookups)
        seen = target.get("merged_files", files.select(*file_key).limit(0))
        fresh = files.join(seen, file_key, "left_anti")
        merged = merge_files(target, fresh.drop("body_sha"), lookups, arrival_first=True)
        merged = {name: change.write(name, df) for name, df in merged.items()}
        change.write("merged_files", seen.unionByName(fresh.select(*file_key)))
        athletes = fresh.select(*A).distinct()
        change.write("gate_results", gates(athletes, merged))
        if "gate_results" in target:
            change.write("gate_results", target["gate_results"].join(athletes, A, "left_anti"))
        change.commit(tag)

    return handle


def export_stream_load(spark: SparkSession, files_source: str, schema, lookups: Lookups,
                       state_root: str, files_per_batch: int | None = None) -> dict[str, DataFrame]:
    """Merge export files into stored tables as they arrive; returns the final tables."""
    stream = _arriving(spark, schema, files_source, files_per_batch)
    state = BucketedTables(spark, f"{state_root}/state")
    _run(stream, export_merge_batch(spark, state, lookups), f"{state_root}/_checkpoint")
    return state.tables()
