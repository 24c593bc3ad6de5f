"""Cross-athlete insights: exercise popularity, leaderboards, cohort
percentiles, weekly active athletes, name groups and learned labels.

Rankings over many athletes never sort one exercise's athletes in one task:
scores are first counted per distinct value (a bounded set for scores with
three decimals), ranks and percentiles come from running sums over those
counts, and only the qualifying rows are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironledger.functions.kinds import trim_ws
from ironledger.operators.components import connected_components

A = ["athlete_id"]


def exercise_popularity(exercises: DataFrame, logs: DataFrame, sets: DataFrame, seed: DataFrame) -> DataFrame:
    """System exercises ranked by athletes training them, then logs, then id.

    The ranking window runs over one row per system exercise id, whose number
    is bounded by the app's exercise catalogue, not by the data.
    """
    system = exercises.filter(F.col("is_system")).select(*A, "eid")
    ids = system.select("eid").distinct()
    lg = logs.filter(F.col("eid").isNotNull()).join(system, [*A, "eid"], "left_semi").select(
        *A, "eid", F.col("id").alias("exercise_log_id"))
    set_counts = sets.groupBy(*A, "exercise_log_id").agg(F.count(F.lit(1)).alias("_sets"))
    per_log = lg.join(set_counts, [*A, "exercise_log_id"], "left")
    per_eid = per_log.groupBy("eid").agg(
        F.count_distinct("athlete_id").alias("athletes"),
        F.count(F.lit(1)).alias("logs"),
        F.sum(F.coalesce(F.col("_sets"), F.lit(0))).alias("sets"))
    out = ids.join(per_eid, "eid", "left").join(
        seed.select("eid", F.col("exercise_name")), "eid", "left")
    out = out.select(
        "eid", "exercise_name",
        F.coalesce("athletes", F.lit(0).cast("bigint")).alias("athletes"),
        F.coalesce("logs", F.lit(0).cast("bigint")).alias("logs"),
        F.coalesce("sets", F.lit(0).cast("bigint")).cast("bigint").alias("sets"))
    w = Window.orderBy(F.col("athletes").desc(), F.col("logs").desc(), F.col("eid").asc())
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def best_scores(scores: DataFrame, exercises: DataFrame) -> DataFrame:
    """Each athlete's best strength score per system exercise and its first date."""
    system = exercises.filter(F.col("is_system")).select(*A, "eid")
    s = scores.filter(F.col("strength_score").isNotNull()).join(system, [*A, "eid"], "left_semi")
    return s.groupBy(*A, "eid").agg(
        F.max("strength_score").alias("best_score"),
        F.max_by(F.col("workout_date"), F.struct(F.col("strength_score"), (-F.unix_date("workout_date")))).alias(
            "best_date"),
    )


def strength_leaderboard(scores: DataFrame, exercises: DataFrame, k: int = 10) -> DataFrame:
    """Top-k athletes per system exercise by best score; ties share a rank (1, 1, 3)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    best = best_scores(scores, exercises)
    per_value = best.groupBy("eid", "best_score").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("eid").orderBy(F.col("best_score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_value.withColumn("rank", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int"))
    top = ranked.filter(F.col("rank") <= k).select("eid", "best_score", "rank")
    return best.join(top, ["eid", "best_score"], "inner").select("eid", *A, "best_score", "best_date", "rank")


def athlete_cohorts(settings: DataFrame, athletes: DataFrame) -> DataFrame:
    """Gender cohort per athlete from its settings row with the greatest row_id."""
    w = Window.partitionBy(*A).orderBy(F.col("row_id").desc_nulls_last())
    first = settings.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    g = F.lower(trim_ws(F.col("gender")))
    cohort = F.when(g.isin("m", "f"), g).otherwise(F.lit("unknown"))
    return athletes.select(*A).join(first.select(*A, cohort.alias("cohort")), A, "left").select(
        *A, F.coalesce(F.col("cohort"), F.lit("unknown")).alias("cohort"))


PERCENTILES = (("p50", 50), ("p90", 90), ("p99", 99))


def cohort_strength_percentiles(scores: DataFrame, exercises: DataFrame, settings: DataFrame,
                                athletes: DataFrame) -> DataFrame:
    """Nearest-rank percentiles of best scores per system exercise and gender cohort.

    For q, the value is the least v such that at least q x n of the n scores
    are at most v; it is found from running counts over distinct values.
    """
    best = best_scores(scores, exercises).join(athlete_cohorts(settings, athletes), A, "inner")
    per_value = best.groupBy("eid", "cohort", "best_score").agg(F.count(F.lit(1)).alias("_n"))
    g = Window.partitionBy("eid", "cohort")
    upto = g.orderBy("best_score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_value = per_value.withColumn("_le", F.sum("_n").over(upto)).withColumn("_total", F.sum("_n").over(g))
    aggs = [F.min(F.when(F.col("_le") * 100 >= F.col("_total") * q, F.col("best_score"))).alias(name)
            for name, q in PERCENTILES]
    out = per_value.groupBy("eid", "cohort").agg(
        F.max("_total").alias("athletes"), *aggs, F.max("best_score").alias("max_score"))
    return out.select("eid", "cohort", "athletes", "p50", "p90", "p99", "max_score")


def approx_weekly_active_athletes(sessions: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact sessions and an estimated count of distinct athletes per UTC week.

    HyperLogLog++ sketches are built per task and merged, so a week's heavy
    users cost no more than light ones.
    """
    from ironledger.functions.metrics import utc_date, week_of

    s = sessions.filter(F.col("starttime").isNotNull()).select(
        week_of(utc_date(F.col("starttime"))).alias("week"), *A)
    return s.groupBy("week").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.greatest(F.approx_count_distinct("athlete_id", relative_sd), F.lit(1)).cast("double").alias(
            "active_athletes"))


def rename_edges(log_rows: DataFrame) -> DataFrame:
    """Name links: every name used for an (athlete, eid) is linked to that group's least name.

    Star edges give the same components as linking every pair of names in a
    group, with one edge per name instead of one per pair.
    """
    from ironledger.functions.kinds import int_kind, text_or_empty

    used = log_rows.select(*A, int_kind(F.col("eid"), "int").alias("eid"),
                           text_or_empty(F.col("ename")).alias("name")).filter(
        F.col("eid").isNotNull() & (F.col("name") != "")).distinct()
    hub = used.groupBy(*A, "eid").agg(F.min("name").alias("hub"))
    star = used.join(hub, [*A, "eid"]).select(F.col("name").alias("src"), F.col("hub").alias("dst")).filter(
        F.col("src") != F.col("dst"))
    return star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def exercise_rename_components(log_rows: DataFrame) -> DataFrame:
    """Groups of exercise names linked by athletes using them for one exercise id."""
    from ironledger.functions.kinds import int_kind, text_or_empty

    used = log_rows.select(*A, int_kind(F.col("eid"), "int").alias("eid"),
                           text_or_empty(F.col("ename")).alias("name")).filter(
        F.col("eid").isNotNull() & (F.col("name") != ""))
    per_name = used.groupBy("name").agg(F.count_distinct("athlete_id").alias("athletes"))
    linked = connected_components(rename_edges(log_rows), "src", "dst").withColumnRenamed("node", "name")
    comps = per_name.select("name").join(linked, "name", "left").select(
        "name", F.coalesce("component", "name").alias("comp"))
    sizes = comps.groupBy("comp").agg(F.count(F.lit(1)).alias("names_in_component"))
    return per_name.join(comps, "name").join(sizes, "comp").select(
        "name", F.col("comp").alias("component"), "names_in_component", "athletes")


def _label_pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, StringIndexer, VectorAssembler

    return Pipeline(stages=[
        StringIndexer(inputCol="muscle_group", outputCol="label", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[^a-z0-9]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="w_tf", numFeatures=1 << 14),
        HashingTF(inputCol="pairs", outputCol="p_tf", numFeatures=1 << 14),
        VectorAssembler(inputCols=["w_tf", "p_tf"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5, modelType="multinomial"),
    ])


def train_label_model(seed: DataFrame):
    """A multinomial naive Bayes model of muscle group from exercise name words."""
    train = seed.select(F.col("exercise_name").alias("text"), "muscle_group")
    return _label_pipeline().fit(train)


def _predict(model, df: DataFrame, text_col: str) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    groups = model.stages[0].labels
    scored = model.transform(df.withColumn("text", F.col(text_col)).withColumn(
        "muscle_group", F.lit(groups[0])))
    probs = vector_to_array(F.col("probability"))
    return scored.withColumn("predicted_group", F.element_at(F.array(*[F.lit(g) for g in groups]),
                                                             F.col("prediction").cast("int") + 1)).withColumn(
        "confidence", F.array_max(probs))


def seed_agreement(model, seed: DataFrame) -> float:
    """Share of seed names whose predicted group equals the seed's group."""
    p = _predict(model, seed.select("exercise_name", F.col("muscle_group").alias("_truth")), "exercise_name")
    row = p.agg(F.avg((F.col("predicted_group") == F.col("_truth")).cast("double")).alias("rate")).collect()[0]
    return float(row["rate"])


def learned_muscle_labels(exercises: DataFrame, classified: DataFrame, seed: DataFrame,
                          overrides: DataFrame, model=None) -> DataFrame:
    """Predicted muscle group for exercises no rule, seed row or override labels."""
    if model is None:
        model = train_label_model(seed)
    known = seed.select("eid").unionByName(overrides.select("eid")).distinct()
    todo = classified.filter(F.col("muscle_group") == "Other").select(*A, "eid").join(
        known, "eid", "left_anti")
    rows = exercises.join(todo, [*A, "eid"], "left_semi").filter(F.trim(F.col("canonical_name")) != "")
    names = rows.select("canonical_name").distinct()
    scored = _predict(model, names, "canonical_name").select("canonical_name", "predicted_group", "confidence")
    return rows.select(*A, "eid", "canonical_name").join(scored, "canonical_name").select(
        *A, "eid", "canonical_name", "predicted_group", "confidence")


def _month_no(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def athlete_retention(logs: DataFrame, log_rows: DataFrame) -> DataFrame:
    """How many athletes who began in the same month still train some months later.

    A month counts for an athlete only if it was over when the newest export, whose
    name ends in its date, was made. Athletes without such a date are left out.
    """
    exported = F.try_to_date(F.regexp_extract(F.max("export_id"), r"(\d{4}-\d{2}-\d{2})\.csv$", 1), "yyyy-MM-dd")
    ends = log_rows.groupBy("athlete_id").agg(exported.alias("_date")).filter("_date is not null").select(
        "athlete_id", (_month_no(F.col("_date")) - F.when(F.col("_date") == F.last_day("_date"), 0).otherwise(1)).alias("_end"))
    months = logs.select("athlete_id", _month_no(F.col("workout_date")).alias("_month")).distinct()
    spans = months.groupBy("athlete_id").agg(F.min("_month").alias("_first")).join(ends, "athlete_id").filter("_end >= _first")
    active = months.join(spans, "athlete_id").filter("_month <= _end").groupBy(
        "_first", (F.col("_month") - F.col("_first")).alias("months_since")).agg(F.count("*").alias("active"))
    # Athletes with the same first and last month are counted before the months between are listed.
    observed = spans.groupBy("_first", "_end").count().select(
        "_first", "count", F.explode(F.sequence(F.lit(0), F.col("_end") - F.col("_first"))).alias("months_since"),
    ).groupBy("_first", "months_since").agg(F.sum("count").alias("observed"))
    n = F.coalesce("active", F.lit(0).cast("bigint"))
    month = F.make_date(F.floor(F.col("_first") / 12).cast("int"), F.col("_first") % 12 + 1, F.lit(1))
    return observed.join(active, ["_first", "months_since"], "left").select(
        month.alias("cohort_month"), "months_since", "observed", n.alias("active"),
        (n.cast("double") / F.col("observed")).alias("retention"))


def exercise_pairs(logs: DataFrame, exercises: DataFrame) -> DataFrame:
    """System exercises trained on the same day, and how much more often than chance.

    A day's exercises are paired within the day, and days are counted per athlete
    first, so what is shuffled grows with the pairs that an athlete trains.
    """
    system = exercises.filter("is_system").select("athlete_id", "eid")
    trained = logs.select("athlete_id", "workout_date", "eid").distinct().join(system, ["athlete_id", "eid"], "left_semi")
    days = trained.groupBy("athlete_id", "workout_date").agg(F.sort_array(F.collect_list("eid")).alias("eids"))
    total = days.count()
    each = trained.groupBy("eid").agg(F.count("*").alias("_days"))
    later = F.transform("eids", lambda a, k: F.transform(
        F.slice("eids", k + 2, F.size("eids")), lambda b: F.struct(a.alias("eid_a"), b.alias("eid_b"))))
    pairs = days.select("athlete_id", F.explode(F.flatten(later)).alias("_pair")).select("athlete_id", "_pair.*")
    together = pairs.groupBy("eid_a", "eid_b", "athlete_id").count().groupBy("eid_a", "eid_b").agg(
        F.sum("count").alias("days_together"), F.count("*").alias("athletes"))
    joined = together.join(each.toDF("eid_a", "days_a"), "eid_a").join(each.toDF("eid_b", "days_b"), "eid_b")
    lift = F.col("days_together").cast("double") * total / (F.col("days_a").cast("double") * F.col("days_b"))
    return joined.select("eid_a", "eid_b", "days_together", "athletes", "days_a", "days_b", lift.alias("lift"))
